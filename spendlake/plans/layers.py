"""Build the three daily layers from raw billing versions.

    raw versions ──latest per id──▶ normalized events   (one row per event_id)
                 ──sum──────────▶ service-day fact     (account, service, day)
                 ──sum──────────▶ published table      (account, day) + stamp

Each layer is written as Parquet with one folder per ``usage_date`` and the next
layer is computed from the written files, so all layers come from one reading
of the input and a lost executor never forces a recompute from raw.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import aggregate, quality, versions
from spendlake.session import run_dir
from spendlake.sources import files, tables

log = logging.getLogger(__name__)

NORMALIZED = "normalized"
FACT = "facts/account_service_day_cost"
PUBLISHED = "published/daily_account_cost"


@dataclass
class DailyRun:
    """Where one run wrote its layers, and what its checks found."""

    root: str
    normalized: DataFrame
    fact: DataFrame
    published: DataFrame
    checks: DataFrame | None = None
    null_event_ids: int | None = None
    counts: dict[str, files.DayCounts] = field(default_factory=dict)
    """Rows written to each layer for each day, counted by the writes."""

    @property
    def passed(self) -> bool:
        if self.checks is None:
            return True
        return self.checks.filter(~F.col("passed")).limit(1).count() == 0


def read_normalized(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    return files.parquet_scan(spark, f"{root}/{NORMALIZED}", schemas.BILLING_EVENTS, start, end)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return files.parquet_scan(spark, f"{root}/{FACT}", schemas.SERVICE_DAY_FACT)


def read_published(spark: SparkSession, root: str) -> DataFrame:
    return files.parquet_scan(spark, f"{root}/{PUBLISHED}", schemas.PUBLISHED)


BUCKET = "id_bucket"
"""Second partition column of the normalized layer: a hash bucket of the event id."""

LAYOUT_FILE = "_layout.txt"
BYTES_PER_FOLDER = 256 * 1024 * 1024
ASSUMED_DAYS = 180
MAX_BUCKETS = 1024


def bucket_count(raw: DataFrame) -> int:
    """Buckets per day so that one (day, bucket) folder holds about ``BYTES_PER_FOLDER``.

    Sized from Catalyst's estimate of the input (the files' total size), so a
    small table gets one bucket and a large one up to ``MAX_BUCKETS``.
    """
    size = int(str(raw._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 1 << 60:
        log.warning("input size unknown; writing one bucket per day (pass buckets= to choose)")
        return 1
    return max(1, min(MAX_BUCKETS, -(-size // (BYTES_PER_FOLDER * ASSUMED_DAYS))))


def id_bucket(buckets: int) -> F.Column:
    """The bucket of an event id; every version of an id (the NULL id too) shares it."""
    return F.pmod(F.xxhash64("event_id"), F.lit(buckets)).cast("int")


def normalized_buckets(spark: SparkSession, root: str) -> int:
    """The bucket count recorded with a normalized layer.

    A merge under a wrong count would replace folders that hold other ids, so a layer
    without its record (its first write did not finish) is refused.
    """
    text = files.read_small_text(spark, f"{root}/{NORMALIZED}/{LAYOUT_FILE}")
    if not text:
        raise FileNotFoundError(f"{root}/{NORMALIZED} has no {LAYOUT_FILE}; write the layer again before merging into it")
    return int(text)


def write_normalized(raw: DataFrame, root: str, buckets: int | None = None) -> tuple[int, files.DayCounts]:
    """Stage one: keep the latest version per id and write it.

    Returns the number of raw rows with a NULL id and the rows written for each day.

    The layer is partitioned by usage day and by a hash bucket of the event id,
    so a later merge rewrites only the (day, bucket) folders its ids touch.
    """
    spark = raw.sparkSession
    buckets = buckets or bucket_count(raw)
    obs = Observation("raw_billing")
    observed = raw.observe(obs, F.count_if(F.col("event_id").isNull()).alias("null_event_ids"))
    latest = versions.latest_versions(observed).withColumn(BUCKET, id_bucket(buckets))
    counts = files.partitioned_write(latest, f"{root}/{NORMALIZED}", [files.DAY, BUCKET])
    files.write_small_text(spark, f"{root}/{NORMALIZED}/{LAYOUT_FILE}", str(buckets))
    null_ids = int(obs.get["null_event_ids"])
    log.info("normalized events written to %s; raw rows with NULL event_id: %d", root, null_ids)
    return null_ids, counts


def write_fact(normalized: DataFrame, root: str) -> files.DayCounts:
    """Stage two: sum normalized events to the account-service-day fact and write it."""
    fact = aggregate.service_day_cost(files.deal_by_day(normalized), files.DAY_PART)
    return files.partitioned_write(fact, f"{root}/{FACT}", dealt=True)


def write_published(fact: DataFrame, root: str, published_at: dt.datetime | None) -> files.DayCounts:
    """Stage three: roll the fact up to account-day, stamp it and write it."""
    account_day = aggregate.account_day_cost(files.deal_by_day(fact), files.DAY_PART)
    return files.partitioned_write(aggregate.publish_stamp(account_day, published_at), f"{root}/{PUBLISHED}", dealt=True)


def build_layers(
    spark: SparkSession,
    raw: DataFrame,
    root: str,
    published_at: dt.datetime | None = None,
    check: bool = True,
) -> DailyRun:
    """Write all three layers under ``root`` and run the published-table checks."""
    published_at = published_at or dt.datetime.now(dt.timezone.utc)
    counts = {}
    null_ids, counts["normalized"] = write_normalized(raw, root)
    # Each layer is listed once and that DataFrame is reused: a listing of many
    # day folders is itself a Spark job.
    normalized = read_normalized(spark, root)
    counts["service_day"] = write_fact(normalized, root)
    fact = read_fact(spark, root)
    counts["account_day"] = write_published(fact, root, published_at)
    published = read_published(spark, root)
    checks = quality.published_checks(published) if check else None
    return DailyRun(
        root=root,
        normalized=normalized,
        fact=fact,
        published=published,
        checks=checks,
        null_event_ids=null_ids,
        counts=counts,
    )


def layers_for(spark: SparkSession, tables_dir: str, name: str, raw: DataFrame | None = None,
               published_at: dt.datetime | None = None) -> DailyRun:
    """Build the layers of ``billing_events`` (or of ``raw``) in a new run folder."""
    raw = raw if raw is not None else tables.billing_events(spark, tables_dir)
    return build_layers(spark, raw, run_dir(spark, name), published_at, check=False)


def normalize_billing_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage one: the latest version of every billing event, written by day.

    Reads ``billing_events`` with its declared schema (ids stay text), keeps one
    row per ``event_id`` (all NULL ids count as one), writes the normalized
    dataset with one folder per usage day and logs how many raw rows had a NULL id.
    """
    root = out_dir or run_dir(spark, "normalize")
    write_normalized(tables.billing_events(spark, tables_dir), root)
    return read_normalized(spark, root)


def aggregate_service_day_cost(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage two: the account-service-day cost fact, written by day.

    The fact sums surviving versions only, never raw rows; names group exactly
    as stored, so 'EC2' and 'ec2' are two services.
    """
    root = out_dir or run_dir(spark, "aggregate")
    write_normalized(tables.billing_events(spark, tables_dir), root)
    write_fact(read_normalized(spark, root), root)
    return read_fact(spark, root)


def publish_daily_account_cost(
    spark: SparkSession,
    tables_dir: str,
    published_at: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Stage three: the published account-day table, stamped and written by day."""
    run = build_layers(spark, tables.billing_events(spark, tables_dir),
                       out_dir or run_dir(spark, "publish"), published_at, check=False)
    return run.published


def daily_account_cost_run(
    spark: SparkSession,
    tables_dir: str,
    published_at: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Entry point: raw versions to normalized, service-day and published layers in one run.

    Writes all three layers, runs the four published-table checks and logs a
    failure when one fails; ``run_daily_cost`` returns the status for callers
    (and the command line) that must stop on failure.
    """
    run = run_daily_cost(spark, tables_dir, published_at, out_dir)
    if not run.passed:
        log.error("daily run at %s failed its published-table checks", run.root)
    return run.published


def run_daily_cost(
    spark: SparkSession,
    tables_dir: str,
    published_at: dt.datetime | None = None,
    out_dir: str | None = None,
) -> DailyRun:
    """Like ``daily_account_cost_run`` but returns the whole run, checks included."""
    return build_layers(spark, tables.billing_events(spark, tables_dir),
                        out_dir or run_dir(spark, "daily"), published_at, check=True)


def validate_daily_account_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four published-table checks, one row each: (check, violations, passed).

    ``quality.enforce`` turns a failed check into an error for a scheduled run.
    """
    raw = tables.billing_events(spark, tables_dir)
    account_day = aggregate.account_day_cost(aggregate.service_day_cost(versions.latest_versions(raw)))
    return quality.published_checks(account_day)


# Reference SQL (DuckDB dialect) stating what the layers hold, for tests.
SURVIVING_VERSIONS_SQL = """
SELECT event_id, usage_date, account_id, service_name, cost_usd, ingestion_date
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingestion_date DESC NULLS LAST, cost_usd DESC NULLS LAST, usage_date DESC NULLS LAST,
             account_id DESC NULLS LAST, service_name DESC NULLS LAST) AS rn
  FROM billing_events)
WHERE rn = 1
"""

SERVICE_DAY_COST_SQL = f"""
SELECT account_id, service_name, usage_date, CAST(sum(cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM ({SURVIVING_VERSIONS_SQL})
GROUP BY account_id, service_name, usage_date
"""

ACCOUNT_DAY_COST_SQL = f"""
SELECT account_id, usage_date, CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM ({SERVICE_DAY_COST_SQL})
GROUP BY account_id, usage_date
"""

PUBLISHED_CHECKS_SQL = f"""
WITH p AS ({ACCOUNT_DAY_COST_SQL}),
c AS (
  SELECT count(*) FILTER (WHERE account_id IS NULL) AS null_account_id,
         count(*) FILTER (WHERE usage_date IS NULL) AS null_usage_date,
         count(*) FILTER (WHERE total_cost_usd < 0) AS negative_total,
         CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS non_empty
  FROM p)
SELECT * , violations = 0 AS passed FROM (
  SELECT 'null_account_id' AS "check", CAST(null_account_id AS BIGINT) AS violations FROM c
  UNION ALL SELECT 'null_usage_date', null_usage_date FROM c
  UNION ALL SELECT 'negative_total', negative_total FROM c
  UNION ALL SELECT 'non_empty', non_empty FROM c)
"""
