"""Explanation-service telemetry, questions and corpus housekeeping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.functions.dates import utc_date
from spendlake.functions.text import squeeze_spaces
from spendlake.sources import tables

METRIC_BY_EVENT = {"retrieval": "similarity_score", "generation": "latency_seconds"}
"""Which log field is the metric of each event type."""


def log_metric(log: DataFrame) -> DataFrame:
    """Add ``day`` (UTC) and ``metric``: the score of retrievals, the latency of generations."""
    metric = F.when(F.col("event_type") == "retrieval", F.col("data.similarity_score")).when(
        F.col("event_type") == "generation", F.col("data.latency_seconds"))
    return log.withColumns({"day": utc_date("timestamp"), "metric": metric})


def log_summary(log: DataFrame) -> DataFrame:
    """Per UTC day and event type: lines, and count, mean, max, median and p95 of the metric.

    Percentiles are exact with linear interpolation between closest ranks,
    found by histogram narrowing (``operators.quantiles``) so no task holds a
    whole day's values; statistics are NULL when a group has no metric value.
    """
    from spendlake.operators.quantiles import exact_percentiles

    rows = log_metric(log)
    keys = ["day", "event_type"]
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("metric").alias("n"),
        F.avg("metric").alias("mean"),
        F.max("metric").alias("max"),
    )
    pct = exact_percentiles(rows, keys, "metric", {"p50": 0.5, "p95": 0.95})
    return base.join(pct, keys, "left").select(*keys, "lines", "n", "mean", "max", "p50", "p95")


def rag_log_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume, similarity and latency statistics of the explanation service per day and event type."""
    return log_summary(tables.rag_log(spark, tables_dir))


def approx_latency_quantiles_by_day(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated daily median, 95th and 99th percentile generation latency (rank error <= 1/accuracy)."""
    log = tables.rag_log(spark, tables_dir)
    rows = log.filter((F.col("event_type") == "generation") & F.col("data.latency_seconds").isNotNull())
    q = F.percentile_approx(F.col("data.latency_seconds"), [0.5, 0.95, 0.99], accuracy)
    agg = rows.groupBy(utc_date("timestamp").alias("day")).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("day", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))


def distinct_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated questions grouped by their white-space-normalised text, to explain each once."""
    q = tables.cost_questions(spark, tables_dir).filter(F.col("query").isNotNull())
    return q.groupBy(squeeze_spaces(F.col("query")).alias("question")).agg(
        F.min("query_id").alias("first_query_id"), F.count(F.lit(1)).alias("asked")
    )


def dedup_chunk_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chunks with identical text collapsed to the smallest id, counting the copies."""
    chunks = tables.chunk_vectors(spark, tables_dir)
    return chunks.groupBy("text").agg(F.min("chunk_id").alias("chunk_id"), F.count(F.lit(1)).alias("copies"))


# Reference SQL (DuckDB dialect), for tests.
RAG_LOG_SUMMARY_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, event_type,
         CASE event_type WHEN 'retrieval' THEN data.similarity_score
                         WHEN 'generation' THEN data.latency_seconds END AS metric
  FROM rag_log)
SELECT day, event_type, count(*) AS lines, count(metric) AS n, avg(metric) AS mean, max(metric) AS max,
       quantile_cont(metric, 0.5) AS p50, quantile_cont(metric, 0.95) AS p95
FROM r GROUP BY day, event_type
"""

DISTINCT_QUESTIONS_SQL = """
SELECT regexp_replace(regexp_replace(query, '\\s+', ' ', 'g'), '^ | $', '', 'g') AS question,
       min(query_id) AS first_query_id, count(*) AS asked
FROM cost_questions WHERE query IS NOT NULL GROUP BY 1
"""

DEDUP_CHUNK_CORPUS_SQL = """
SELECT text, min(chunk_id) AS chunk_id, count(*) AS copies FROM chunk_vectors GROUP BY text
"""
