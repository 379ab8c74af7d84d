"""Monthly books of published spend.

A month is closed with the run of the 2nd of the next month. What stands published then is booked; when later runs
change a closed month, the difference is booked in the month being closed. Each close adds its bookings
to the ledger and leaves earlier ones as they are; a month that is closed already books nothing again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake import schemas
from spendlake.plans import replay
from spendlake.session import run_dir
from spendlake.sources import files, tables

FIRST_MONTH, LAST_MONTH = dt.date(2025, 1, 1), dt.date(2025, 6, 1)
MONTH = "booking_month"

LEDGER = T.StructType([
    T.StructField(MONTH, T.DateType()), T.StructField("account_id", T.StringType()),
    T.StructField("usage_month", T.DateType()), T.StructField("amount_usd", schemas.MONEY_SUM),
])


def _next(month: dt.date) -> dt.date:
    return (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)


def bookings(history: DataFrame, months: list[dt.date]) -> DataFrame:
    """What each close books, from all published versions of the account-days (see ``replay.published_history``)."""
    closes = F.array(*(F.struct(F.lit(m).alias(MONTH), F.lit(_next(m) + dt.timedelta(days=1)).alias("run")) for m in months))
    usage_month = F.trunc("usage_date", "month").alias("usage_month")
    stood = history.select("account_id", usage_month, "total_cost_usd", "valid_from", "valid_to", F.explode(closes).alias("c"))
    counts = (F.col("valid_from") <= F.col("c.run")) & F.coalesce(F.col("valid_to") > F.col("c.run"), F.lit(True))
    # every version takes part in every close, with nothing where it did not stand, so that vanished spend is booked back
    amount = F.when(counts, F.coalesce("total_cost_usd", F.lit(0))).otherwise(0)
    published = stood.filter(F.col("usage_month") <= F.col(f"c.{MONTH}")).groupBy(F.col(f"c.{MONTH}").alias(MONTH), "account_id", "usage_month").agg(
        F.sum(amount).cast(schemas.MONEY_SUM).alias("published"))
    before = F.lag("published", 1).over(Window.partitionBy("account_id", "usage_month").orderBy(MONTH))
    booked = (F.col("published") - F.coalesce(before, F.lit(0))).cast(schemas.MONEY_SUM).alias("amount_usd")
    return published.select(MONTH, "account_id", "usage_month", booked).filter("amount_usd != 0")


def close_books(raw: DataFrame, ledger: str, last_month: dt.date) -> DataFrame:
    """Close every month up to ``last_month`` that is still open in the ledger table."""
    spark = raw.sparkSession
    months = [FIRST_MONTH]
    while months[-1] < last_month:
        months.append(_next(months[-1]))
    closed = set(files.names_in(spark, ledger))
    still_open = [m for m in months if f"close={m.isoformat()}" not in closed]
    if still_open:
        history = replay.published_history(raw, replay.FIRST_RUN, _next(last_month) + dt.timedelta(days=1))
        staged = files.parquet_overwrite(bookings(history, months), run_dir(spark, "bookings"))
        for month in still_open:
            path = f"{ledger}/close={month.isoformat()}"
            staged.filter(F.col(MONTH) == F.lit(month)).write.mode("overwrite").parquet(path)
    return spark.read.schema(LEDGER).parquet(*(f"{ledger}/close={m.isoformat()}" for m in months))


def close_books_monthly(spark: SparkSession, tables_dir: str, last_month: dt.date = LAST_MONTH, out_dir: str | None = None) -> DataFrame:
    """Book every account's published spend once, and later corrections to closed months as adjustments."""
    return close_books(tables.billing_events(spark, tables_dir), out_dir or run_dir(spark, "ledger"), last_month)
