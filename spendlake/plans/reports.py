"""Spend reports over the normalized events, the service-day fact and the
account-day table.

The layers are built lazily in each plan (latest version per id, then the two
sums) so a report pays for exactly the shuffles it needs. Per-account windows
run over the aggregated tables, whose rows per account are bounded by the
calendar (days x services), never by raw volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.functions import dates
from spendlake.functions.text import fold_name
from spendlake.operators import aggregate, dimensions, versions
from spendlake.plans.layers import ACCOUNT_DAY_COST_SQL, SERVICE_DAY_COST_SQL, SURVIVING_VERSIONS_SQL
from spendlake.schemas import MONEY_SUM
from spendlake.sources import tables

SERVICE_CATEGORIES = (
    "compute", "storage", "database", "network", "analytics",
    "ml", "management", "integration", "security", "commitment",
)
"""The service categories that get their own column in the monthly pivot."""


def surviving(spark: SparkSession, tables_dir: str) -> DataFrame:
    return versions.latest_versions(tables.billing_events(spark, tables_dir))


def fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.service_day_cost(surviving(spark, tables_dir))


def account_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregate.account_day_cost(fact(spark, tables_dir))


def _money_sum(col: str | F.Column) -> F.Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c).cast(MONEY_SUM)


def account_first_last_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lifetime summary per account: first and last billed day, active days, total spend."""
    ad = account_day(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("usage_date").isNotNull()
    )
    return ad.groupBy("account_id").agg(
        F.min("usage_date").alias("first_usage_date"),
        F.max("usage_date").alias("last_usage_date"),
        F.count(F.lit(1)).alias("active_days"),
        _money_sum("total_cost_usd").alias("total_cost_usd"),
    )


def accounts_without_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts of the account dimension with no surviving billing version at all."""
    billed = surviving(spark, tables_dir).select("account_id").filter(F.col("account_id").isNotNull()).distinct()
    listed = tables.accounts(spark, tables_dir).select("account_id").distinct()
    return listed.join(billed, "account_id", "left_anti")


def credits_by_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly credits (negative charges) per account, after corrections."""
    credits = surviving(spark, tables_dir).filter(
        (F.col("cost_usd") < 0) & F.col("usage_date").isNotNull()
    )
    return credits.groupBy("account_id", dates.month_start("usage_date").alias("month")).agg(
        F.count(F.lit(1)).alias("credit_rows"),
        _money_sum("cost_usd").alias("credit_total"),
    )


def _final_and_initial(raw: DataFrame) -> DataFrame:
    """Per event id, its surviving and its first-delivered version, in one aggregate."""
    first_day = F.coalesce(F.col("ingestion_date"), F.lit(dt.date(9999, 12, 31)))
    initial_rank = F.struct(
        (-F.unix_date(first_day)).alias("neg_day"),
        *[F.col(c) for c in versions.RANK_ORDER[1:]],
    )
    return raw.groupBy("event_id").agg(
        F.max(versions.version_rank()).alias("final"),
        F.max(initial_rank).alias("initial"),
        F.count_distinct("usage_date").alias("usage_dates"),
    )


def correction_impact_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day, spend of first deliveries versus final versions, and the change."""
    both = _final_and_initial(tables.billing_events(spark, tables_dir))
    sides = both.select(
        F.explode(F.array(
            F.struct(F.lit("i").alias("side"), F.col("initial.usage_date").alias("usage_date"),
                     F.col("initial.cost_usd").alias("cost_usd")),
            F.struct(F.lit("f").alias("side"), F.col("final.usage_date").alias("usage_date"),
                     F.col("final.cost_usd").alias("cost_usd")),
        )).alias("s")
    ).select("s.*")
    per_day = sides.groupBy("usage_date").agg(
        _money_sum(F.when(F.col("side") == "i", F.col("cost_usd"))).alias("initial_total"),
        _money_sum(F.when(F.col("side") == "f", F.col("cost_usd"))).alias("final_total"),
    )
    delta = F.coalesce("final_total", F.lit(0)) - F.coalesce("initial_total", F.lit(0))
    return per_day.withColumn("delta", delta.cast(MONEY_SUM))


def moved_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events whose versions carry more than one usage day, with first and final day."""
    raw = tables.billing_events(spark, tables_dir).filter(F.col("event_id").isNotNull())
    both = _final_and_initial(raw).filter(F.col("usage_dates") > 1)
    return both.select(
        "event_id",
        F.col("initial.usage_date").alias("first_usage_date"),
        F.col("final.usage_date").alias("final_usage_date"),
        F.col("usage_dates"),
    )


def ingestion_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How late rows arrive: rows and cost per usage day and days of lag (replays included)."""
    raw = tables.billing_events(spark, tables_dir).filter(
        F.col("usage_date").isNotNull() & F.col("ingestion_date").isNotNull()
    )
    lag = F.datediff("ingestion_date", "usage_date").cast("int")
    return raw.groupBy("usage_date", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"), _money_sum("cost_usd").alias("cost_usd")
    )


def replay_and_correction_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingestion day: delivered rows, exact replays, and corrections of earlier deliveries."""
    raw = tables.billing_events(spark, tables_dir)
    distinct_rows = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))
    # NULL ids are never corrections; keeping them out of the window keeps them out of one task.
    with_id = distinct_rows.filter(F.col("event_id").isNotNull())
    first_delivery = F.min("ingestion_date").over(Window.partitionBy("event_id"))
    is_correction = F.coalesce(first_delivery < F.col("ingestion_date"), F.lit(False))
    flagged = with_id.withColumn("correction", is_correction).unionByName(
        distinct_rows.filter(F.col("event_id").isNull()).withColumn("correction", F.lit(False)))
    return flagged.groupBy("ingestion_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("replays"),
        F.count_if("correction").alias("corrections"),
    )


def spend_by_service_category_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total daily spend per service category (unmatched names fall in the NULL category)."""
    svc = dimensions.small_lookup(tables.services(spark, tables_dir), "service_name")
    enriched = fact(spark, tables_dir).join(svc.select("service_name", "service_category"),
                                            "service_name", "left")
    return enriched.groupBy("usage_date", "service_category").agg(
        _money_sum("total_cost_usd").alias("total_cost_usd"),
        F.count_distinct("service_name").alias("services"),
    )


def spend_by_pricing_model_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total monthly spend per pricing model of the billed services."""
    svc = dimensions.small_lookup(tables.services(spark, tables_dir), "service_name")
    enriched = (
        fact(spark, tables_dir).filter(F.col("usage_date").isNotNull())
        .join(svc.select("service_name", "pricing_model"), "service_name", "left")
    )
    return enriched.groupBy(dates.month_start("usage_date").alias("month"), "pricing_model").agg(
        _money_sum("total_cost_usd").alias("total_cost_usd")
    )


def spend_by_org_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total monthly spend per owning organisation; fails on conflicting account rows."""
    accts = dimensions.checked_dimension(tables.accounts(spark, tables_dir), "account_id")
    ad = account_day(spark, tables_dir).filter(F.col("usage_date").isNotNull())
    enriched = dimensions.enrich(ad, accts, ["org"])
    return enriched.groupBy(dates.month_start("usage_date").alias("month"), "org").agg(
        _money_sum("total_cost_usd").alias("total_cost_usd"),
        F.count_distinct("account_id").alias("accounts"),
    )


def category_pivot_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account and month, spend spread over fixed category columns plus other."""
    svc = dimensions.small_lookup(tables.services(spark, tables_dir), "service_name")
    rows = (
        fact(spark, tables_dir)
        .filter(F.col("account_id").isNotNull() & F.col("usage_date").isNotNull())
        .join(svc.select("service_name", "service_category"), "service_name", "left")
    )
    cat = F.col("service_category")
    sums = [
        F.coalesce(_money_sum(F.when(cat == c, F.col("total_cost_usd"))), F.lit(0).cast(MONEY_SUM)).alias(c)
        for c in SERVICE_CATEGORIES
    ]
    listed = cat.isin(*SERVICE_CATEGORIES)
    other = F.coalesce(
        _money_sum(F.when(cat.isNull() | ~listed, F.col("total_cost_usd"))), F.lit(0).cast(MONEY_SUM)
    ).alias("other")
    return rows.groupBy("account_id", dates.month_start("usage_date").alias("month")).agg(*sums, other)


def top_accounts_per_month(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` accounts with the highest spend in each month.

    The rank filter lets Spark keep only the top rows per month in every task
    before the shuffle, so a month's whole account list never meets in one task.
    """
    ad = account_day(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("usage_date").isNotNull() & F.col("total_cost_usd").isNotNull()
    )
    monthly = ad.groupBy(dates.month_start("usage_date").alias("month"), "account_id").agg(
        _money_sum("total_cost_usd").alias("total_cost_usd")
    )
    order = Window.partitionBy("month").orderBy(F.desc("total_cost_usd"), F.asc("account_id"))
    ranked = monthly.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("month", F.col("rank").cast("int"), "account_id", "total_cost_usd")


def service_share_of_account_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each service's share of its account's monthly spend (credits may push it past 0..100)."""
    rows = fact(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("service_name").isNotNull() & F.col("usage_date").isNotNull()
    )
    per_service = rows.groupBy("account_id", dates.month_start("usage_date").alias("month"), "service_name").agg(
        _money_sum("total_cost_usd").alias("service_total")
    )
    account_total = F.sum("service_total").over(Window.partitionBy("account_id", "month")).cast(MONEY_SUM)
    with_total = per_service.withColumn("account_total", account_total)
    share = F.when(
        F.col("account_total") != 0,
        F.col("service_total").cast("double") / F.col("account_total").cast("double") * 100,
    )
    return with_total.withColumn("share_pct", share)


def month_to_date_account_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running month-to-date spend per account for every billed day."""
    ad = account_day(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("usage_date").isNotNull()
    )
    w = (
        Window.partitionBy("account_id", dates.month_start("usage_date"))
        .orderBy("usage_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ad.withColumn("mtd_cost", F.sum("total_cost_usd").over(w).cast(MONEY_SUM))


def rolling_7day_service_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing seven-calendar-day spend per account and service, for every billed day."""
    rows = fact(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("service_name").isNotNull() & F.col("usage_date").isNotNull()
    )
    w = (
        Window.partitionBy("account_id", "service_name")
        .orderBy(dates.day_number("usage_date"))
        .rangeBetween(-6, 0)
    )
    return rows.select(
        "account_id", "service_name", "usage_date",
        F.sum("total_cost_usd").over(w).cast(MONEY_SUM).alias("cost_7d"),
        F.count(F.lit(1)).over(w).alias("days_present"),
    )


def weekly_account_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly spend per account, weeks starting on Monday."""
    ad = account_day(spark, tables_dir).filter(
        F.col("account_id").isNotNull() & F.col("usage_date").isNotNull()
    )
    return ad.groupBy("account_id", dates.week_start("usage_date").alias("week_start")).agg(
        _money_sum("total_cost_usd").alias("total_cost_usd"), F.count(F.lit(1)).alias("days")
    )


def service_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billed service names that differ from exactly one listed name only by case or padding."""
    per_name = surviving(spark, tables_dir).groupBy("service_name").agg(
        F.count(F.lit(1)).alias("rows"), _money_sum("cost_usd").alias("total_cost_usd")
    )
    svc = tables.services(spark, tables_dir).select("service_name")
    folded = svc.select(F.col("service_name").alias("listed_name"), fold_name(F.col("service_name")).alias("folded"))
    unique_folds = folded.groupBy("folded").agg(
        F.count(F.lit(1)).alias("n"), F.min("listed_name").alias("listed_name")
    ).filter("n = 1").drop("n")
    lookup = dimensions.small_lookup(unique_folds, "folded")
    unlisted = per_name.join(dimensions.small_lookup(svc, "service_name"), "service_name", "left_anti")
    matched = unlisted.withColumn("folded", fold_name(F.col("service_name"))).join(lookup, "folded")
    return matched.select("service_name", "listed_name", "rows", "total_cost_usd")


def enrich_fact_with_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service-day fact with account and service attributes, grain unchanged.

    Both dimensions are checked for conflicting keys before any join.
    """
    accts = dimensions.checked_dimension(tables.accounts(spark, tables_dir), "account_id")
    svcs = dimensions.checked_dimension(tables.services(spark, tables_dir), "service_name")
    out = dimensions.enrich(fact(spark, tables_dir), accts, ["org", "billing_owner"])
    out = dimensions.enrich(out, svcs, ["service_category", "pricing_model"])
    return out.select(
        "account_id", "service_name", "usage_date", "total_cost_usd",
        "org", "billing_owner", "service_category", "pricing_model",
    )


def unmatched_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys with no account or service dimension row, with the spend they carry."""
    f = fact(spark, tables_dir)
    per_account = f.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("fact_rows"), _money_sum("total_cost_usd").alias("total_cost_usd"))
    per_service = f.groupBy("service_name").agg(
        F.count(F.lit(1)).alias("fact_rows"), _money_sum("total_cost_usd").alias("total_cost_usd"))
    accts = tables.accounts(spark, tables_dir).select("account_id").distinct()
    svcs = dimensions.small_lookup(tables.services(spark, tables_dir).select("service_name"), "service_name")
    lost_accounts = per_account.join(accts, "account_id", "left_anti").select(
        F.lit("account").alias("dimension"), F.col("account_id").alias("key"), "fact_rows", "total_cost_usd")
    lost_services = per_service.join(svcs, "service_name", "left_anti").select(
        F.lit("service").alias("dimension"), F.col("service_name").alias("key"), "fact_rows", "total_cost_usd")
    return lost_accounts.unionByName(lost_services)


def approx_distinct_accounts_per_day(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct billed accounts per usage day, from a HyperLogLog++ sketch.

    Each task keeps a fixed-size sketch per day, so memory does not grow with
    the number of accounts.
    """
    rows = surviving(spark, tables_dir).filter(F.col("usage_date").isNotNull())
    return rows.groupBy("usage_date").agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts")
    )


def approx_cost_quantiles_by_service(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile of service-day cost per service.

    ``percentile_approx`` keeps a mergeable summary per service in each task; its
    rank error is at most ``1 / accuracy`` of the row count.
    """
    rows = fact(spark, tables_dir).filter(F.col("total_cost_usd").isNotNull())
    q = F.percentile_approx(F.col("total_cost_usd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = rows.groupBy("service_name").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select("service_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def missing_usage_days(
    spark: SparkSession, tables_dir: str,
    start: dt.date = dt.date(2025, 1, 1), end: dt.date = dt.date(2025, 6, 30),
) -> DataFrame:
    """Calendar days of the period with no surviving billing version."""
    from spendlake.operators.quality import missing_days
    return missing_days(surviving(spark, tables_dir), start, end)


def daily_quality_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published-table checks per usage day, empty days included (they fail)."""
    from spendlake.operators.quality import daily_checks
    return daily_checks(account_day(spark, tables_dir))


def raw_key_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of raw defects that dedup and aggregation would hide."""
    from spendlake.operators.quality import raw_defects
    return raw_defects(tables.billing_events(spark, tables_dir))


def layer_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per usage day: raw, normalized, fact and published totals, and whether the last three agree.

    Each layer is aggregated on its own; the four per-day totals then meet in
    one union and one small aggregate rather than a chain of outer joins.
    """
    raw = tables.billing_events(spark, tables_dir)
    norm = versions.latest_versions(raw)
    f = aggregate.service_day_cost(norm)
    pub = aggregate.account_day_cost(f)

    def per_day(df: DataFrame, amount: str, layer: str) -> DataFrame:
        return df.groupBy("usage_date").agg(
            F.lit(layer).alias("layer"), _money_sum(amount).alias("total"))

    allday = (
        per_day(raw, "cost_usd", "raw")
        .unionByName(per_day(norm, "cost_usd", "normalized"))
        .unionByName(per_day(f, "total_cost_usd", "fact"))
        .unionByName(per_day(pub, "total_cost_usd", "published"))
    )
    def pick(name: str) -> F.Column:
        return F.max(F.when(F.col("layer") == name, F.col("total"))).cast(MONEY_SUM)

    out = allday.groupBy("usage_date").agg(
        pick("raw").alias("raw_total"),
        pick("normalized").alias("normalized_total"),
        pick("fact").alias("fact_total"),
        pick("published").alias("published_total"),
    )
    balanced = (
        F.col("normalized_total").eqNullSafe(F.col("fact_total"))
        & F.col("fact_total").eqNullSafe(F.col("published_total"))
    )
    return out.withColumn("balanced", balanced)


def late_spend_share_by_day(spark: SparkSession, tables_dir: str, on_time_days: int = 1) -> DataFrame:
    """Per usage day, how much of the final spend arrived after the T+1 publish.

    Over surviving versions with a usage date: ``late`` versions were ingested
    more than ``on_time_days`` days after their usage day (or have no ingestion
    date); ``late_share_pct`` is late spend over the day's total (NULL when the
    total is 0 or NULL). It measures what a T+1 publish of that day misses.
    """
    rows = surviving(spark, tables_dir).filter(F.col("usage_date").isNotNull())
    on_time = F.col("ingestion_date") <= F.date_add("usage_date", on_time_days)
    late = ~F.coalesce(on_time, F.lit(False))
    per_day = rows.groupBy("usage_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        _money_sum("cost_usd").alias("total_cost_usd"),
        F.coalesce(_money_sum(F.when(late, F.col("cost_usd"))), F.lit(0).cast(MONEY_SUM)).alias("late_cost_usd"),
    )
    share = F.when(F.col("total_cost_usd") != 0,
                   F.col("late_cost_usd").cast("double") / F.col("total_cost_usd").cast("double") * 100)
    return per_day.withColumn("late_share_pct", share)


def service_month_over_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly spend per service with the previous calendar month's spend and the change in percent.

    The window runs over one row per service and month, so it stays small.
    """
    rows = fact(spark, tables_dir).filter(F.col("usage_date").isNotNull())
    monthly = rows.groupBy("service_name", dates.month_start("usage_date").alias("month")).agg(
        _money_sum("total_cost_usd").alias("total_cost_usd"))
    w = Window.partitionBy("service_name").orderBy("month")
    prev_month = F.lag("month").over(w)
    previous = F.when(prev_month == F.add_months("month", -1), F.lag("total_cost_usd").over(w)).cast(MONEY_SUM)
    out = monthly.withColumn("previous_cost_usd", previous)
    change = F.when(
        (F.col("previous_cost_usd") != 0) & F.col("total_cost_usd").isNotNull(),
        (F.col("total_cost_usd") - F.col("previous_cost_usd")).cast("double")
        / F.col("previous_cost_usd").cast("double") * 100,
    )
    return out.withColumn("change_pct", change)


# Reference SQL (DuckDB dialect) for the reports above, for tests.
NORMALIZED_CTE = f"normalized AS ({SURVIVING_VERSIONS_SQL})"
FACT_CTE = f"fact AS ({SERVICE_DAY_COST_SQL})"
ACCOUNT_DAY_CTE = f"account_day AS ({ACCOUNT_DAY_COST_SQL})"

ACCOUNT_FIRST_LAST_USAGE_SQL = f"""
WITH {ACCOUNT_DAY_CTE}
SELECT account_id, min(usage_date) AS first_usage_date, max(usage_date) AS last_usage_date,
       count(*) AS active_days, CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM account_day WHERE account_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY account_id
"""

ACCOUNTS_WITHOUT_SPEND_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT DISTINCT account_id FROM accounts
WHERE account_id NOT IN (SELECT account_id FROM normalized WHERE account_id IS NOT NULL)
"""

CREDITS_BY_ACCOUNT_MONTH_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, count(*) AS credit_rows,
       CAST(sum(cost_usd) AS DECIMAL(38,6)) AS credit_total
FROM normalized WHERE cost_usd < 0 AND usage_date IS NOT NULL GROUP BY ALL
"""

INITIAL_VERSIONS_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY coalesce(ingestion_date, DATE '9999-12-31') ASC, cost_usd DESC NULLS LAST,
             usage_date DESC NULLS LAST, account_id DESC NULLS LAST, service_name DESC NULLS LAST) AS rn
  FROM billing_events) WHERE rn = 1
"""

CORRECTION_IMPACT_BY_DAY_SQL = f"""
WITH {NORMALIZED_CTE}, initial AS ({INITIAL_VERSIONS_SQL}),
i AS (SELECT usage_date, CAST(sum(cost_usd) AS DECIMAL(38,6)) AS t FROM initial GROUP BY usage_date),
f AS (SELECT usage_date, CAST(sum(cost_usd) AS DECIMAL(38,6)) AS t FROM normalized GROUP BY usage_date)
SELECT coalesce(i.usage_date, f.usage_date) AS usage_date, i.t AS initial_total, f.t AS final_total,
       CAST(coalesce(f.t, 0) - coalesce(i.t, 0) AS DECIMAL(38,6)) AS delta
FROM i FULL OUTER JOIN f ON i.usage_date IS NOT DISTINCT FROM f.usage_date
"""

MOVED_EVENTS_REPORT_SQL = f"""
WITH {NORMALIZED_CTE}, initial AS ({INITIAL_VERSIONS_SQL}),
moved AS (SELECT event_id, count(DISTINCT usage_date) AS usage_dates FROM billing_events
          WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(DISTINCT usage_date) > 1)
SELECT m.event_id, i.usage_date AS first_usage_date, n.usage_date AS final_usage_date, m.usage_dates
FROM moved m JOIN initial i USING (event_id) JOIN normalized n USING (event_id)
"""

INGESTION_LAG_PROFILE_SQL = """
SELECT usage_date, CAST(ingestion_date - usage_date AS INTEGER) AS lag_days, count(*) AS rows,
       CAST(sum(cost_usd) AS DECIMAL(38,6)) AS cost_usd
FROM billing_events WHERE usage_date IS NOT NULL AND ingestion_date IS NOT NULL GROUP BY ALL
"""

REPLAY_AND_CORRECTION_COUNTS_SQL = """
WITH g AS (
  SELECT event_id, usage_date, account_id, service_name, cost_usd, ingestion_date, count(*) AS c
  FROM billing_events GROUP BY ALL),
m AS (SELECT event_id, min(ingestion_date) AS first_day FROM billing_events
      WHERE event_id IS NOT NULL GROUP BY event_id)
SELECT g.ingestion_date, CAST(sum(c) AS BIGINT) AS rows, CAST(sum(c - 1) AS BIGINT) AS replays,
       count(*) FILTER (WHERE m.first_day < g.ingestion_date) AS corrections
FROM g LEFT JOIN m ON g.event_id = m.event_id GROUP BY g.ingestion_date
"""

SPEND_BY_SERVICE_CATEGORY_DAY_SQL = f"""
WITH {FACT_CTE}
SELECT f.usage_date, s.service_category, CAST(sum(f.total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd,
       count(DISTINCT f.service_name) AS services
FROM fact f LEFT JOIN services s ON f.service_name = s.service_name GROUP BY ALL
"""

SPEND_BY_PRICING_MODEL_MONTH_SQL = f"""
WITH {FACT_CTE}
SELECT CAST(date_trunc('month', f.usage_date) AS DATE) AS month, s.pricing_model,
       CAST(sum(f.total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM fact f LEFT JOIN services s ON f.service_name = s.service_name
WHERE f.usage_date IS NOT NULL GROUP BY ALL
"""

SPEND_BY_ORG_MONTH_SQL = f"""
WITH {ACCOUNT_DAY_CTE}, a AS (SELECT DISTINCT * FROM accounts)
SELECT CAST(date_trunc('month', d.usage_date) AS DATE) AS month, a.org,
       CAST(sum(d.total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd, count(DISTINCT d.account_id) AS accounts
FROM account_day d LEFT JOIN a ON d.account_id = a.account_id
WHERE d.usage_date IS NOT NULL GROUP BY ALL
"""

CATEGORY_PIVOT_ACCOUNT_MONTH_SQL = f"""
WITH {FACT_CTE},
r AS (SELECT f.account_id, CAST(date_trunc('month', f.usage_date) AS DATE) AS month, s.service_category AS c,
             f.total_cost_usd AS t
      FROM fact f LEFT JOIN services s ON f.service_name = s.service_name
      WHERE f.account_id IS NOT NULL AND f.usage_date IS NOT NULL)
SELECT account_id, month,
""" + ",\n".join(
    f"  CAST(coalesce(sum(t) FILTER (WHERE c = '{c}'), 0) AS DECIMAL(38,6)) AS {c}" for c in SERVICE_CATEGORIES
) + """,
  CAST(coalesce(sum(t) FILTER (WHERE c IS NULL OR c NOT IN (""" + ", ".join(
    f"'{c}'" for c in SERVICE_CATEGORIES) + """)), 0) AS DECIMAL(38,6)) AS other
FROM r GROUP BY account_id, month
"""

TOP_ACCOUNTS_PER_MONTH_SQL = f"""
WITH {ACCOUNT_DAY_CTE},
m AS (SELECT CAST(date_trunc('month', usage_date) AS DATE) AS month, account_id,
             CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
      FROM account_day WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND total_cost_usd IS NOT NULL
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_cost_usd DESC, account_id) AS INTEGER) AS rank
      FROM m)
SELECT month, rank, account_id, total_cost_usd FROM r WHERE rank <= 10
"""

SERVICE_SHARE_OF_ACCOUNT_MONTH_SQL = f"""
WITH {FACT_CTE},
s AS (SELECT account_id, CAST(date_trunc('month', usage_date) AS DATE) AS month, service_name,
             CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS service_total
      FROM fact WHERE account_id IS NOT NULL AND service_name IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL),
t AS (SELECT *, CAST(sum(service_total) OVER (PARTITION BY account_id, month) AS DECIMAL(38,6)) AS account_total FROM s)
SELECT *, CASE WHEN account_total <> 0 THEN CAST(service_total AS DOUBLE) / CAST(account_total AS DOUBLE) * 100 END
       AS share_pct FROM t
"""

MONTH_TO_DATE_ACCOUNT_COST_SQL = f"""
WITH {ACCOUNT_DAY_CTE}
SELECT account_id, usage_date, total_cost_usd,
       CAST(sum(total_cost_usd) OVER (PARTITION BY account_id, date_trunc('month', usage_date)
            ORDER BY usage_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS mtd_cost
FROM account_day WHERE account_id IS NOT NULL AND usage_date IS NOT NULL
"""

ROLLING_7DAY_SERVICE_COST_SQL = f"""
WITH {FACT_CTE}
SELECT account_id, service_name, usage_date,
       CAST(sum(total_cost_usd) OVER w AS DECIMAL(38,6)) AS cost_7d, count(*) OVER w AS days_present
FROM fact WHERE account_id IS NOT NULL AND service_name IS NOT NULL AND usage_date IS NOT NULL
WINDOW w AS (PARTITION BY account_id, service_name ORDER BY usage_date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

WEEKLY_ACCOUNT_COST_SQL = f"""
WITH {ACCOUNT_DAY_CTE}
SELECT account_id, CAST(date_trunc('week', usage_date) AS DATE) AS week_start,
       CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd, count(*) AS days
FROM account_day WHERE account_id IS NOT NULL AND usage_date IS NOT NULL GROUP BY ALL
"""

SERVICE_NAME_VARIANTS_SQL = f"""
WITH {NORMALIZED_CTE},
folds AS (SELECT lower(regexp_replace(service_name, '^\\s+|\\s+$', '', 'g')) AS folded,
                 min(service_name) AS listed_name, count(*) AS n
          FROM services GROUP BY 1)
SELECT n.service_name, f.listed_name, count(*) AS rows, CAST(sum(n.cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM normalized n JOIN folds f ON lower(regexp_replace(n.service_name, '^\\s+|\\s+$', '', 'g')) = f.folded
WHERE f.n = 1 AND n.service_name NOT IN (SELECT service_name FROM services)
GROUP BY n.service_name, f.listed_name
"""

ENRICH_FACT_WITH_DIMENSIONS_SQL = f"""
WITH {FACT_CTE}, a AS (SELECT DISTINCT * FROM accounts)
SELECT f.account_id, f.service_name, f.usage_date, f.total_cost_usd, a.org, a.billing_owner,
       s.service_category, s.pricing_model
FROM fact f LEFT JOIN a ON f.account_id = a.account_id LEFT JOIN services s ON f.service_name = s.service_name
"""

UNMATCHED_DIMENSION_KEYS_SQL = f"""
WITH {FACT_CTE}
SELECT 'account' AS dimension, account_id AS key, count(*) AS fact_rows,
       CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
FROM fact WHERE account_id IS NULL OR account_id NOT IN (SELECT account_id FROM accounts) GROUP BY account_id
UNION ALL
SELECT 'service', service_name, count(*), CAST(sum(total_cost_usd) AS DECIMAL(38,6))
FROM fact WHERE service_name IS NULL OR service_name NOT IN (SELECT service_name FROM services) GROUP BY service_name
"""

MISSING_USAGE_DAYS_SQL = f"""
WITH {NORMALIZED_CTE}
SELECT CAST(d AS DATE) AS usage_date FROM range(DATE '2025-01-01', DATE '2025-07-01', INTERVAL 1 DAY) t(d)
WHERE CAST(d AS DATE) NOT IN (SELECT usage_date FROM normalized WHERE usage_date IS NOT NULL)
"""

DAILY_QUALITY_CHECKS_SQL = f"""
WITH {ACCOUNT_DAY_CTE},
p AS (SELECT usage_date, count(*) AS rows, count(*) FILTER (WHERE account_id IS NULL) AS null_account_rows,
             count(*) FILTER (WHERE total_cost_usd < 0) AS negative_total_rows
      FROM account_day GROUP BY usage_date),
cal AS (SELECT CAST(unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY)) AS DATE) AS usage_date
        FROM p WHERE usage_date IS NOT NULL),
j AS (SELECT cal.usage_date, coalesce(p.rows, 0) AS rows, coalesce(p.null_account_rows, 0) AS null_account_rows,
             coalesce(p.negative_total_rows, 0) AS negative_total_rows
      FROM cal LEFT JOIN p ON cal.usage_date = p.usage_date
      UNION ALL SELECT * FROM p WHERE usage_date IS NULL)
SELECT *, usage_date IS NOT NULL AND rows > 0 AND null_account_rows = 0 AND negative_total_rows = 0 AS passed FROM j
"""

RAW_KEY_QUALITY_SQL = """
SELECT 'null_event_id' AS "check", count(*) FILTER (WHERE event_id IS NULL) AS violations FROM billing_events
UNION ALL SELECT 'null_account_id', count(*) FILTER (WHERE account_id IS NULL) FROM billing_events
UNION ALL SELECT 'null_usage_date', count(*) FILTER (WHERE usage_date IS NULL) FROM billing_events
UNION ALL SELECT 'null_ingestion_date', count(*) FILTER (WHERE ingestion_date IS NULL) FROM billing_events
UNION ALL SELECT 'null_cost_usd', count(*) FILTER (WHERE cost_usd IS NULL) FROM billing_events
UNION ALL SELECT 'exact_replays', CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
  SELECT count(*) AS c FROM billing_events
  GROUP BY event_id, usage_date, account_id, service_name, cost_usd, ingestion_date)
"""

LAYER_RECONCILIATION_SQL = f"""
WITH {NORMALIZED_CTE}, {FACT_CTE}, {ACCOUNT_DAY_CTE},
t AS (
  SELECT 'raw' AS layer, usage_date, sum(cost_usd) AS total FROM billing_events GROUP BY usage_date
  UNION ALL SELECT 'normalized', usage_date, sum(cost_usd) FROM normalized GROUP BY usage_date
  UNION ALL SELECT 'fact', usage_date, sum(total_cost_usd) FROM fact GROUP BY usage_date
  UNION ALL SELECT 'published', usage_date, sum(total_cost_usd) FROM account_day GROUP BY usage_date),
w AS (SELECT usage_date,
        CAST(max(total) FILTER (WHERE layer = 'raw') AS DECIMAL(38,6)) AS raw_total,
        CAST(max(total) FILTER (WHERE layer = 'normalized') AS DECIMAL(38,6)) AS normalized_total,
        CAST(max(total) FILTER (WHERE layer = 'fact') AS DECIMAL(38,6)) AS fact_total,
        CAST(max(total) FILTER (WHERE layer = 'published') AS DECIMAL(38,6)) AS published_total
      FROM t GROUP BY usage_date)
SELECT *, normalized_total IS NOT DISTINCT FROM fact_total AND fact_total IS NOT DISTINCT FROM published_total
       AS balanced FROM w
"""

LATE_SPEND_SHARE_BY_DAY_SQL = f"""
WITH {NORMALIZED_CTE},
r AS (SELECT *, NOT coalesce(ingestion_date <= usage_date + 1, false) AS late FROM normalized WHERE usage_date IS NOT NULL),
d AS (SELECT usage_date, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
             CAST(sum(cost_usd) AS DECIMAL(38,6)) AS total_cost_usd,
             CAST(coalesce(sum(cost_usd) FILTER (WHERE late), 0) AS DECIMAL(38,6)) AS late_cost_usd
      FROM r GROUP BY usage_date)
SELECT *, CASE WHEN total_cost_usd <> 0 THEN CAST(late_cost_usd AS DOUBLE) / CAST(total_cost_usd AS DOUBLE) * 100 END
       AS late_share_pct FROM d
"""

SERVICE_MONTH_OVER_MONTH_SQL = f"""
WITH {FACT_CTE},
m AS (SELECT service_name, CAST(date_trunc('month', usage_date) AS DATE) AS month,
             CAST(sum(total_cost_usd) AS DECIMAL(38,6)) AS total_cost_usd
      FROM fact WHERE usage_date IS NOT NULL GROUP BY ALL),
p AS (SELECT m.*, q.total_cost_usd AS previous_cost_usd FROM m LEFT JOIN m q
      ON q.service_name IS NOT DISTINCT FROM m.service_name AND q.month = m.month - INTERVAL 1 MONTH)
SELECT service_name, month, total_cost_usd, CAST(previous_cost_usd AS DECIMAL(38,6)) AS previous_cost_usd,
       CASE WHEN previous_cost_usd <> 0 AND total_cost_usd IS NOT NULL
            THEN CAST(total_cost_usd - previous_cost_usd AS DOUBLE) / CAST(previous_cost_usd AS DOUBLE) * 100 END
       AS change_pct
FROM p
"""
