"""Next month's spend per account, with a backtest on the month before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.aggregate import exact_sum
from spendlake.plans import layers, reports
from spendlake.schemas import MONEY_SUM

MONTH = dt.date(2025, 7, 1)


def forecast_spend(account_days: DataFrame, month: dt.date) -> DataFrame:
    """Each account's mean monthly spend since its first month, as the forecast for ``month``.

    Months without spend count as 0. ``backtest_cost`` is what the same forecast gave for the last month, to be compared with
    ``actual_cost``; it is NULL for an account that was new then. Everything comes from one sum per account.
    """
    last = (month - dt.timedelta(days=1)).replace(day=1)
    past = account_days.filter(F.col("account_id").isNotNull() & F.col("total_cost_usd").isNotNull() & (F.col("usage_date") < F.lit(month)))
    recent = F.when(F.col("usage_date") >= F.lit(last), F.col("total_cost_usd")).otherwise(0)
    sums = past.groupBy("account_id").agg(
        F.months_between(F.lit(month), F.trunc(F.min("usage_date"), "month")).cast("long").alias("history_months"),
        exact_sum("total_cost_usd").alias("total"), F.sum(recent).cast(MONEY_SUM).alias("actual_cost"))
    earlier = (F.col("total") - F.col("actual_cost")).cast("double")
    return sums.select(
        "account_id", "history_months", (F.col("total").cast("double") / F.col("history_months")).alias("forecast_cost"), "actual_cost",
        F.when(F.col("history_months") > 1, earlier / (F.col("history_months") - 1)).alias("backtest_cost"))


def spend_forecast_by_account(spark: SparkSession, tables_dir: str, month: dt.date = MONTH) -> DataFrame:
    """Forecast each account's spend for ``month``, and show how far last month's forecast was off."""
    return forecast_spend(reports.account_day(spark, tables_dir), month)


# Reference SQL (DuckDB dialect), for tests.
SPEND_FORECAST_BY_ACCOUNT_SQL = f"""
WITH d AS (SELECT * FROM ({layers.ACCOUNT_DAY_COST_SQL})
           WHERE account_id IS NOT NULL AND total_cost_usd IS NOT NULL AND usage_date < DATE '2025-07-01'),
m AS (SELECT a.account_id, CAST(g.month AS DATE) AS month,
             coalesce((SELECT sum(total_cost_usd) FROM d WHERE d.account_id = a.account_id AND date_trunc('month', d.usage_date) = g.month), 0) AS cost
      FROM (SELECT account_id, date_trunc('month', min(usage_date)) AS first_month FROM d GROUP BY account_id) a,
           unnest(generate_series(CAST(a.first_month AS TIMESTAMP), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) g(month))
SELECT account_id, count(*) AS history_months, CAST(sum(cost) AS DOUBLE) / count(*) AS forecast_cost,
       CAST(sum(cost) FILTER (WHERE month = DATE '2025-06-01') AS DECIMAL(38,6)) AS actual_cost,
       CAST(sum(cost) FILTER (WHERE month < DATE '2025-06-01') AS DOUBLE) / nullif(count(*) - 1, 0) AS backtest_cost
FROM m GROUP BY account_id
"""
