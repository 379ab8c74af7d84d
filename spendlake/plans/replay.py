"""What replaying the daily gated publish over a whole period gives, in one pass.

Replaying means: for each run date A in order, build the account-day table from
rows ingested before A, and for every day D < A either replace D's published
rows with its rows in run A, or, when D has a NULL account or a negative total
in run A, keep what D had. Running that loop once per day would re-aggregate
the whole history ~180 times; this job computes its outcome directly.

* For an event id, the version current in run A is the best version among those
  with the latest ingestion date before A. So each (id, ingestion date) winner
  is current over the runs (ingestion date, next ingestion date of the id].
* A day's content changes only where such an interval starts or ends. Sweeping
  +cost/-cost and +1/-1 at those points (running sums per day and account)
  gives, per account, the runs in which its total is negative or it is NULL.
* Sweeping those failing stretches per day gives the runs in which the day
  passes; the last run of the last passing stretch is the run that last
  replaced the day, and the day's rows are the versions current in that run.

Every window runs over pre-aggregated keys (one row per id and ingestion date,
or per day, account and run date), so no partition grows with raw volume.
The daily job itself is ``gated_publish_t_plus_1``; this job answers what a
season of it leaves behind, and is checked against a run-by-run replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendlake.schemas import MONEY_SUM
from spendlake.session import materialize
from spendlake.sources import tables

FIRST_RUN = dt.date(2025, 1, 2)
LAST_RUN = dt.date(2025, 7, 1)


def current_versions(raw: DataFrame, first_run: dt.date, last_run: dt.date) -> DataFrame:
    """Each (id, ingestion date) winner with the run interval [start, stop) in which it is current.

    Runs are day numbers; only versions on a dated day D that is due in some run
    (D < run) inside [first_run, last_run] are kept.
    """
    first, last = F.lit(first_run), F.lit(last_run)
    dated = raw.filter(F.col("ingestion_date").isNotNull())
    winners = dated.groupBy("event_id", "ingestion_date").agg(
        F.max(F.struct("cost_usd", "usage_date", "account_id", "service_name")).alias("w"))
    nxt = F.lead("ingestion_date").over(Window.partitionBy("event_id").orderBy("ingestion_date"))
    with_next = winners.withColumn("next_ingestion", nxt).select(
        "ingestion_date", "next_ingestion", "w.*")
    start = F.greatest(F.unix_date(F.date_add("ingestion_date", 1)), F.unix_date(F.date_add("usage_date", 1)),
                       F.unix_date(first))
    stop = F.least(F.coalesce(F.unix_date(F.date_add("next_ingestion", 1)), F.unix_date(last) + 1),
                   F.unix_date(last) + 1)
    spans = with_next.filter(F.col("usage_date").isNotNull()).select(
        "usage_date", "account_id", "cost_usd", start.alias("start"), stop.alias("stop"))
    return spans.filter(F.col("start") < F.col("stop"))


def _sweep(intervals: DataFrame, keys: list[str], values: dict[str, Column], end: Column) -> DataFrame:
    """Running totals of what is live, per key: (keys, run, until, values) for each stretch between two changes.

    ``values`` are the amounts that each interval [start, stop) adds while it lasts.
    """
    changes = intervals.select(*keys, F.explode(F.array(
        F.struct(F.col("start").alias("run"), *(v.alias(n) for n, v in values.items())),
        F.struct(F.col("stop").alias("run"), *((-v).alias(n) for n, v in values.items())))).alias("e")).select(*keys, "e.*")
    points = changes.groupBy(*keys, "run").agg(*(F.sum(n).alias(n) for n in values))
    order = Window.partitionBy(*keys).orderBy("run")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return points.select(*keys, "run", F.coalesce(F.lead("run").over(order), end).alias("until"),
                         *(F.sum(n).over(so_far).alias(n) for n in values)).filter(F.col("run") < F.col("until"))


def account_stretches(spans: DataFrame, last_run: dt.date) -> DataFrame:
    """What each run would publish: (usage_date, account_id, run, until, total), constant over runs [run, until)."""
    cost = F.coalesce("cost_usd", F.lit(0))
    amounts = {"total": cost, "rows": F.lit(1), "costs": F.col("cost_usd").isNotNull().cast("int")}
    live = _sweep(spans, ["usage_date", "account_id"], amounts, F.unix_date(F.lit(last_run)) + 1).filter("rows > 0")
    return live.select("usage_date", "account_id", "run", "until", F.when(F.col("costs") > 0, F.col("total")).cast(MONEY_SUM).alias("total"))


def day_stretches(accounts: DataFrame, last_run: dt.date) -> DataFrame:
    """How the checks of each day go: (usage_date, run, until, failing, present), constant over runs [run, until).

    ``failing`` counts the accounts that make the day fail, ``present`` all that have rows.
    """
    fails = F.col("account_id").isNull() | F.coalesce(F.col("total") < 0, F.lit(False))
    intervals = accounts.select("usage_date", F.col("run").alias("start"), F.col("until").alias("stop"), fails.cast("int").alias("fails"))
    return _sweep(intervals, ["usage_date"], {"failing": F.col("fails"), "present": F.lit(1)}, F.unix_date(F.lit(last_run)) + 1)


def passing_stretches(days: DataFrame) -> DataFrame:
    """The unbroken stretches [run, until) in which each day passes, from the results of ``day_stretches``.

    Late rows change a day again and again while it passes; these changes end no stretch.
    """
    order = Window.partitionBy("usage_date").orderBy("run")
    starts = F.coalesce(F.lag("until").over(order) < F.col("run"), F.lit(True)).cast("int")
    numbered = days.filter("failing = 0").select("usage_date", "run", "until", starts.alias("starts"))
    stretches = numbered.select("usage_date", "run", "until", F.sum("starts").over(order).alias("stretch"))
    return stretches.groupBy("usage_date", "stretch").agg(F.min("run").alias("run"), F.max("until").alias("until")).drop("stretch")


def last_passing_run(spans: DataFrame, last_run: dt.date) -> DataFrame:
    """Per usage day, the last run (day number) in which the day passed its checks."""
    passing = day_stretches(account_stretches(spans, last_run), last_run).filter("failing = 0")
    return passing.groupBy("usage_date").agg((F.max("until") - 1).alias("last_run"))


def published_history(raw: DataFrame, first_run: dt.date = FIRST_RUN, last_run: dt.date = LAST_RUN) -> DataFrame:
    """Every version of each published account-day, with the runs from which and until which it stood.

    While a day passes, its rows are those of the run. When it fails, those of the last passing run stand until
    the next one. Versions that follow each other without a gap and have the same total are one.
    """
    accounts = materialize(account_stretches(current_versions(raw, first_run, last_run), last_run))
    end = F.unix_date(F.lit(last_run)) + 1
    passing = passing_stretches(day_stretches(accounts, last_run)).select("usage_date", F.struct("run", "until").alias("s"))
    passing = passing.groupBy("usage_date").agg(F.array_sort(F.collect_list("s")).alias("passing"))
    # one row for each day of the calendar; an account-day is repeated only where its day fails in between
    on_day = accounts.join(F.broadcast(passing), "usage_date")
    stood = on_day.select("usage_date", "account_id", "total", "run", "until", "passing", F.posexplode("passing").alias("i", "s"))
    stood = stood.filter((F.col("run") < F.col("s.until")) & (F.col("until") > F.col("s.run")))
    following = F.coalesce(F.try_element_at("passing", F.col("i") + 2)["run"], end)
    stood = stood.select("usage_date", "account_id", "total", F.greatest("run", "s.run").alias("start"),
                         F.when(F.col("until") >= F.col("s.until"), following).otherwise(F.col("until")).alias("stop"))
    order = Window.partitionBy("usage_date", "account_id").orderBy("start")
    same = (F.lag("stop").over(order) == F.col("start")) & F.lag("total").over(order).eqNullSafe(F.col("total"))
    series = stood.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("series", F.sum("new").over(order))
    joined = series.groupBy("account_id", "usage_date", "series").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.first("total").alias("total_cost_usd"))
    return joined.select("account_id", "usage_date", F.date_from_unix_date("start").alias("valid_from"),
                         F.when(F.col("stop") < end, F.date_from_unix_date("stop")).alias("valid_to"), "total_cost_usd")


def publish_freshness(raw: DataFrame, first_run: dt.date = FIRST_RUN, last_run: dt.date = LAST_RUN) -> DataFrame:
    """Per usage day, the run that first published it and the number of runs that withheld it."""
    days = day_stretches(account_stretches(current_versions(raw, first_run, last_run), last_run), last_run).filter("present > 0")
    published = F.min(F.when(F.col("failing") == 0, F.col("run")))
    withheld = F.sum(F.when(F.col("failing") > 0, F.col("until") - F.col("run")).otherwise(0))
    return days.groupBy("usage_date").agg(F.date_from_unix_date(published).alias("first_published"),
                                          withheld.cast("long").alias("runs_withheld"))


def replay_gated_publish(raw: DataFrame, first_run: dt.date = FIRST_RUN, last_run: dt.date = LAST_RUN) -> DataFrame:
    """The published rows after replaying the daily gated publish from ``first_run`` to ``last_run``."""
    spans = current_versions(raw, first_run, last_run)
    last = last_passing_run(spans, last_run)
    live = spans.join(last, "usage_date").filter(
        (F.col("start") <= F.col("last_run")) & (F.col("last_run") < F.col("stop")))
    return live.groupBy("account_id", "usage_date", "last_run").agg(
        F.sum("cost_usd").cast(MONEY_SUM).alias("total_cost_usd")
    ).select("account_id", "usage_date", "total_cost_usd", F.date_from_unix_date("last_run").alias("last_as_of"))


def daily_publish_replay(spark: SparkSession, tables_dir: str, first_run: dt.date = FIRST_RUN,
                         last_run: dt.date = LAST_RUN) -> DataFrame:
    """Published rows after a daily gated publish from ``first_run`` to ``last_run``, each run seeing
    only rows ingested before its date; ``last_as_of`` is the run that last replaced the day."""
    return replay_gated_publish(tables.billing_events(spark, tables_dir), first_run, last_run)


def published_cost_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every published version of each account-day and when it stood, for audits of what was reported on a past date."""
    return published_history(tables.billing_events(spark, tables_dir))


def publish_freshness_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each usage day was first published, and how often its publication was withheld."""
    return publish_freshness(tables.billing_events(spark, tables_dir))
