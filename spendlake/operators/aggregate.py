"""The two money grains: account-service-day and account-day.

Sums stay decimal and exact, widened to DECIMAL(38,6). NULL keys form groups of
their own; NULL costs are skipped and an all-NULL group sums to NULL. Both are
hash aggregates with a partial step before the shuffle, so a payer account that
bills a large share of all rows is combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import MONEY_SUM

FACT_KEYS = ("account_id", "service_name", "usage_date")
ACCOUNT_DAY_KEYS = ("account_id", "usage_date")


def exact_sum(column: str) -> F.Column:
    return F.sum(F.col(column)).cast(MONEY_SUM)


def service_day_cost(events: DataFrame, *parts: str) -> DataFrame:
    """Sum normalized events per account, service and day as ``total_cost_usd``.

    ``parts`` are columns that follow from the account, by which ``events`` are dealt out already (see ``files.deal_by_day``).
    """
    return events.groupBy(*FACT_KEYS, *parts).agg(exact_sum("cost_usd").alias("total_cost_usd")).drop(*parts)


def account_day_cost(fact: DataFrame, *parts: str) -> DataFrame:
    """Sum the service-day fact over services, per account and day; ``parts`` as for ``service_day_cost``."""
    return fact.groupBy(*ACCOUNT_DAY_KEYS, *parts).agg(exact_sum("total_cost_usd").alias("total_cost_usd")).drop(*parts)


def publish_stamp(account_day: DataFrame, published_at: dt.datetime | None = None) -> DataFrame:
    """Add ``data_complete = true`` and one publish timestamp for the whole run.

    Pass ``published_at`` to stamp several writes of one run alike; without it
    the query's start time is used, which Spark folds to one constant.
    """
    stamp = F.lit(published_at).cast("timestamp") if published_at else F.current_timestamp()
    return account_day.withColumns({"data_complete": F.lit(True), "published_at": stamp})
