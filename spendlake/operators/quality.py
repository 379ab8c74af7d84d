"""Quality checks over the published account-day table and the raw versions.

Checks are one aggregate each (a partial count per task, then one tiny merge),
never one scan per check, and return ``(check, violations, passed)`` rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlake.schemas import BILLING_COLUMNS


class QualityCheckFailed(RuntimeError):
    """Raised by ``enforce`` when any check has violations."""


def _unpivot_counts(wide: DataFrame, names: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {pairs}) AS (check, violations)")


def published_checks(published: DataFrame) -> DataFrame:
    """The four published-table checks in one pass.

    ``null_account_id`` and ``null_usage_date`` count NULL keys;
    ``negative_total`` counts daily totals below zero (zero and NULL pass, so a
    credit inside a day that nets to zero or more passes); ``non_empty`` is 1
    when the table has no rows.
    """
    wide = published.agg(
        F.count_if(F.col("account_id").isNull()).alias("null_account_id"),
        F.count_if(F.col("usage_date").isNull()).alias("null_usage_date"),
        F.count_if(F.col("total_cost_usd") < 0).alias("negative_total"),
        F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("non_empty"),
    )
    checks = _unpivot_counts(wide, ["null_account_id", "null_usage_date", "negative_total", "non_empty"])
    return checks.withColumn("passed", F.col("violations") == 0)


def enforce(checks: DataFrame) -> None:
    """Raise ``QualityCheckFailed`` naming every failed check (the check table is tiny)."""
    failed = [(r["check"], r["violations"]) for r in checks.filter(~F.col("passed")).collect()]
    if failed:
        detail = ", ".join(f"{c}={v}" for c, v in failed)
        raise QualityCheckFailed(f"quality checks failed: {detail}")


def daily_checks(published: DataFrame) -> DataFrame:
    """Per-day checks so each day passes or fails on its own, empty days included.

    Days run from the earliest to the latest non-NULL date; a day with no rows
    fails. Rows with a NULL date get their own row, which never passes.
    """
    per_day = published.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("account_id").isNull()).alias("null_account_rows"),
        F.count_if(F.col("total_cost_usd") < 0).alias("negative_total_rows"),
    )
    bounds = per_day.filter(F.col("usage_date").isNotNull()).agg(
        F.min("usage_date").alias("lo"), F.max("usage_date").alias("hi")
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("usage_date"))
    dated = calendar.join(per_day, "usage_date", "left")
    undated = per_day.filter(F.col("usage_date").isNull())
    out = dated.unionByName(undated).fillna(0, ["rows", "null_account_rows", "negative_total_rows"])
    passed = (
        F.col("usage_date").isNotNull()
        & (F.col("rows") > 0)
        & (F.col("null_account_rows") == 0)
        & (F.col("negative_total_rows") == 0)
    )
    return out.select(
        "usage_date", "rows", "null_account_rows", "negative_total_rows", passed.alias("passed")
    )


def missing_days(events: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Calendar days in ``[start, end]`` on which no row has that usage date."""
    spark = events.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("usage_date")
    )
    present = events.select("usage_date").filter(F.col("usage_date").isNotNull()).distinct()
    return calendar.join(present, "usage_date", "left_anti")


def raw_defects(raw: DataFrame) -> DataFrame:
    """Defects that dedup and aggregation would hide: NULL columns and exact replays.

    Replays are counted per group of rows equal in all six columns (NULLs equal)
    as the group size minus one; the grouping is a partial aggregate, so a
    heavily replayed row does not overload one task.
    """
    nulls = raw.agg(
        F.count_if(F.col("event_id").isNull()).alias("null_event_id"),
        F.count_if(F.col("account_id").isNull()).alias("null_account_id"),
        F.count_if(F.col("usage_date").isNull()).alias("null_usage_date"),
        F.count_if(F.col("ingestion_date").isNull()).alias("null_ingestion_date"),
        F.count_if(F.col("cost_usd").isNull()).alias("null_cost_usd"),
    )
    replays = (
        raw.groupBy(*BILLING_COLUMNS)
        .agg((F.count(F.lit(1)) - 1).alias("extra"))
        .agg(F.coalesce(F.sum("extra"), F.lit(0)).cast("bigint").alias("exact_replays"))
    )
    names = ["null_event_id", "null_account_id", "null_usage_date", "null_ingestion_date",
             "null_cost_usd"]
    return _unpivot_counts(nulls, names).unionByName(_unpivot_counts(replays, ["exact_replays"]))
