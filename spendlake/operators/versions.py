"""Latest-version selection for versioned billing events.

A correction repeats an ``event_id`` with a later ``ingestion_date`` and replaces
the whole row. The surviving version of an id is the greatest by

    ingestion_date, cost_usd, usage_date, account_id, service_name

compared in that order, each descending with NULL lowest. That is a total order
over distinct rows, so the result does not depend on row order or partitioning,
and exact replays collapse. All NULL ids form one id.

The selection is an aggregate, ``max(struct(...))`` per id, not a window: Spark
runs it as a partial aggregate before the shuffle, so a hot id (the NULL id, a
replayed batch) is reduced on the map side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import BILLING_COLUMNS

RANK_ORDER = ("ingestion_date", "cost_usd", "usage_date", "account_id", "service_name")
"""Columns that decide the surviving version, most significant first."""


def version_rank(prefix: str = "") -> Column:
    """The comparable rank of a row: a struct ordered as ``RANK_ORDER``."""
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in RANK_ORDER])


def latest_versions(raw: DataFrame, key: str = "event_id") -> DataFrame:
    """One row per ``key`` holding its surviving version's six columns unchanged."""
    best = raw.groupBy(key).agg(F.max(version_rank()).alias("_v"))
    return best.select(
        *[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in BILLING_COLUMNS]
    )
