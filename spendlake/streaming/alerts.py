"""Alerts about spend that newly jumped, kept up to date while billing messages arrive.

The job keeps layers of its own, started from the stored history, and never touches the published tables.
Every micro-batch is merged into them. For the days that it changed and the days after these, the
alerts are then computed anew and replace the stored ones, so an alert that later messages undo goes away.
As an alert depends only on the events merged so far, it does not matter how messages are split, ordered or repeated.
"""

from __future__ import annotations

import datetime as dt
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake import schemas
from spendlake.operators import anomalies
from spendlake.plans import incremental, layers
from spendlake.plans.anomalies import DAY_OVER_DAY_ANOMALIES_SQL
from spendlake.session import run_dir
from spendlake.sources import files, messages, tables
from spendlake.sources.journal import Journal
from spendlake.streaming import topics
from spendlake.streaming.jobs import BILLING_DECODED_SQL, BILLING_TOPIC
from spendlake.streaming.running import run

SERIES_DAY = ["account_id", "service_name", "usage_date"]

ALERTS = T.StructType([
    T.StructField("account_id", T.StringType()), T.StructField("service_name", T.StringType()),
    T.StructField("usage_date", T.DateType()), T.StructField("total_cost_usd", schemas.MONEY_SUM),
    T.StructField("previous_cost", schemas.MONEY_SUM), T.StructField("pct_change", T.DoubleType()),
])


def start_alerts(history: DataFrame, root: str) -> None:
    """Build the job's layers at ``root`` from stored billing versions and note the jumps known already.

    Only the first call does so; a start that was stopped is made again.
    """
    spark = history.sparkSession
    ready = Journal(spark, f"{root}/started")
    if ready.last():
        return
    layers.write_normalized(history, root)
    layers.write_fact(layers.read_normalized(spark, root), root)
    known = anomalies.day_over_day(layers.read_fact(spark, root)).filter("flagged")
    files.parquet_overwrite(known.select(*SERIES_DAY), f"{root}/known_jumps")
    ready.append({"started": True})


def update_alerts(rows: DataFrame, root: str) -> None:
    """Merge new billing versions and replace the alerts of every day that they can change."""
    spark = rows.sparkSession
    days, _ = incremental.merge_into_normalized(spark, root, rows)
    if not days:
        return
    incremental.rebuild_fact(spark, root, days)
    dated, one = {d for d in days if d is not None}, dt.timedelta(days=1)
    judged = sorted(dated | {d + one for d in dated})
    if judged:
        fact = layers.read_fact(spark, root).filter(F.col("usage_date").isin(*{d - one for d in judged}, *judged))
        jumps = anomalies.day_over_day(fact).filter(F.col("flagged") & F.col("usage_date").isin(*judged))
        known = spark.read.parquet(f"{root}/known_jumps")
        files.overwrite_days(jumps.join(known, SERIES_DAY, "left_anti"), f"{root}/alerts", judged, ALERTS.fieldNames())
    incremental.DaysToRebuild(spark, root).write([])


def watch_spend(stream: DataFrame, history: DataFrame, root: str, trigger: dict | None = None,
                stop: threading.Event | None = None) -> DataFrame:
    """Keep the alert table at ``root`` up to date with billing messages from ``stream``; returns it when the stream ends."""
    start_alerts(history, root)

    def update(batch: DataFrame, batch_id: int) -> None:
        update_alerts(batch.filter("parsed").select(*schemas.BILLING_COLUMNS), root)

    run(messages.decode_billing_events(stream).writeStream.foreachBatch(update), f"{root}/_checkpoint", trigger, stop)
    return files.parquet_scan(history.sparkSession, f"{root}/alerts", ALERTS)


def stream_spend_alerts(spark: SparkSession, tables_dir: str, out_dir: str | None = None, bootstrap_servers: str | None = None,
                        trigger: dict | None = None, stop: threading.Event | None = None) -> DataFrame:
    """Account-service days whose cost jumps against the day before since billing messages were added to the stored history."""
    stream = topics.read_topic_stream(spark, BILLING_TOPIC, tables_dir, bootstrap_servers)
    return watch_spend(stream, tables.billing_events(spark, tables_dir), out_dir or run_dir(spark, "spend_alerts"), trigger, stop)


# Reference SQL (DuckDB dialect), for tests.
STREAM_SPEND_ALERTS_SQL = f"""
WITH every_event AS (
  SELECT event_id, usage_date, account_id, service_name, cost_usd, ingestion_date FROM billing_events
  UNION ALL SELECT event_id, usage_date, account_id, service_name, cost_usd, ingestion_date FROM ({BILLING_DECODED_SQL})),
known AS ({DAY_OVER_DAY_ANOMALIES_SQL}),
now AS ({DAY_OVER_DAY_ANOMALIES_SQL.replace("billing_events", "every_event")})
SELECT account_id, service_name, usage_date, total_cost_usd, previous_cost, pct_change FROM now
WHERE flagged AND (account_id, service_name, usage_date) NOT IN (SELECT (account_id, service_name, usage_date) FROM known WHERE flagged)
"""
