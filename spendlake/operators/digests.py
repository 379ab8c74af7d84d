"""Digests of days: two versions of a table are compared day by day without reading them again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = "usage_date"


def _row_hash(columns: list[str], seed: int) -> Column:
    # the hash passes over NULLs, so whether a column is NULL is hashed as well
    marked = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.xxhash64(F.lit(seed), *marked).cast("decimal(20,0)")


def day_digests(df: DataFrame) -> DataFrame:
    """(usage_date, digest): equal for equal rows in any order, different for different ones but for chance.

    A digest holds the number of rows and two sums of 64-bit row hashes. Sums are built up by every
    task before anything is shuffled, and repeated rows do not cancel out.
    """
    columns = sorted(df.columns)
    parts = [F.count(F.lit(1)), F.sum(_row_hash(columns, 1)), F.sum(_row_hash(columns, 2))]
    return df.groupBy(DAY).agg(F.concat_ws(":", *(p.cast("string") for p in parts)).alias("digest"))


def compare_digests(before: DataFrame, after: DataFrame) -> DataFrame:
    """(usage_date, change, digest) for each day of either side: added, removed, changed or unchanged."""
    sides = before.select(DAY, F.col("digest").alias("old"), F.lit(None).cast("string").alias("new")).unionByName(
        after.select(DAY, F.lit(None).cast("string").alias("old"), F.col("digest").alias("new")))
    days = sides.groupBy(DAY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.col("old") == F.col("new"), "unchanged").otherwise("changed"))
    return days.select(DAY, change.alias("change"), F.col("new").alias("digest"))
