import datetime as dt
import decimal
import functools

import duckdb
import pytest

from spendlake import schemas
from spendlake.plans import replay
from spendlake.plans.layers import ACCOUNT_DAY_COST_SQL
from tests.oracle import TABLES

D = dt.date
M = decimal.Decimal


@functools.cache
def every_run(tables_dir, first, last):
    """Replay the gated publish one run at a time with DuckDB (the loop the jobs avoid).

    Gives, for each run, (run, published rows per day with the run that set them, failing days, days with rows).
    """
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    published, runs, day = {}, [], first
    while day <= last:
        sql = ACCOUNT_DAY_COST_SQL.replace(
            "FROM billing_events)", f"FROM billing_events WHERE ingestion_date < DATE '{day.isoformat()}')")
        by_day = {}
        for account, usage, total in con.execute(sql).fetchall():
            if usage is not None and usage < day:
                by_day.setdefault(usage, []).append((account, total))
        failing = {d for d, rows in by_day.items() if any(a is None or (t is not None and t < 0) for a, t in rows)}
        published |= {d: (day, by_day.get(d, [])) for d in (set(published) | set(by_day)) - failing}
        runs.append((day, dict(published), failing, set(by_day)))
        day += dt.timedelta(days=1)
    return runs


def run_by_run(tables_dir, first, last):
    published = every_run(tables_dir, first, last)[-1][1]
    return {(a, d, None if t is None else float(t), run) for d, (run, rs) in published.items() for a, t in rs}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_equals_run_by_run(spark, data_root, folder):
    want, open_rows = [], {}
    for run, published, _, _ in every_run(f"{data_root}/{folder}", replay.FIRST_RUN, replay.LAST_RUN):
        now = {(a, d): t for d, (_, rows) in published.items() for a, t in rows}
        for key in [k for k, (_, total) in open_rows.items() if k not in now or now[k] != total]:
            since, total = open_rows.pop(key)
            want.append((*key, since, run, total))
        open_rows |= {key: (run, total) for key, total in now.items() if key not in open_rows}
    want += [(*key, since, None, total) for key, (since, total) in open_rows.items()]
    got = [tuple(r) for r in replay.published_cost_history(spark, f"{data_root}/{folder}").collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_freshness_equals_run_by_run(spark, data_root, folder):
    first, withheld = {}, {}
    for run, _, failing, present in every_run(f"{data_root}/{folder}", replay.FIRST_RUN, replay.LAST_RUN):
        for d in present:
            withheld[d] = withheld.get(d, 0) + (d in failing)
            if d not in failing:
                first.setdefault(d, run)
    got = {r.usage_date: (r.first_published, r.runs_withheld) for r in replay.publish_freshness_by_day(spark, f"{data_root}/{folder}").collect()}
    assert got == {d: (first.get(d), n) for d, n in withheld.items()}


def as_set(df):
    return {(r.account_id, r.usage_date, None if r.total_cost_usd is None else float(r.total_cost_usd), r.last_as_of)
            for r in df.collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_replay_equals_run_by_run(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    got = as_set(replay.daily_publish_replay(spark, tables_dir))
    assert got == run_by_run(tables_dir, replay.FIRST_RUN, replay.LAST_RUN)


def test_replay_small_story(spark):
    rows = [
        ("e1", D(2025, 1, 1), "A", "EC2", M("5"), D(2025, 1, 2)),
        ("e2", D(2025, 1, 1), "A", "S3", M("-9"), D(2025, 1, 3)),    # makes 01-01 negative from run 01-04
        ("e2", D(2025, 1, 1), "A", "S3", M("1"), D(2025, 1, 5)),     # corrected: passes again from run 01-06
        ("e3", D(2025, 1, 2), None, "EC2", M("1"), D(2025, 1, 3)),   # NULL account blocks 01-02 for good
        ("e4", D(2025, 1, 2), "B", "EC2", M("2"), D(2025, 1, 2)),
    ]
    raw = spark.createDataFrame(rows, schemas.BILLING_EVENTS)
    out = as_set(replay.replay_gated_publish(raw, D(2025, 1, 2), D(2025, 1, 7)))
    assert out == {("A", D(2025, 1, 1), 6.0, D(2025, 1, 7)), ("B", D(2025, 1, 2), 2.0, D(2025, 1, 3))}


def test_late_rows_do_not_end_a_passing_stretch(spark):
    rows = [("e%d" % n, D(2025, 1, 1), "A", "EC2", M("1"), D(2025, 1, n)) for n in range(2, 10)]   # the day changes in every run
    rows += [("bad", D(2025, 1, 1), "A", "S3", M("-99"), D(2025, 1, 4)), ("bad", D(2025, 1, 1), "A", "S3", M("0"), D(2025, 1, 6))]
    first, last = D(2025, 1, 2), D(2025, 1, 12)
    spans = replay.current_versions(spark.createDataFrame(rows, schemas.BILLING_EVENTS), first, last)
    found = replay.passing_stretches(replay.day_stretches(replay.account_stretches(spans, last), last)).collect()
    day = dt.timedelta(days=1)
    assert sorted((D(1970, 1, 1) + r.run * day, D(1970, 1, 1) + r.until * day) for r in found) == [
        (D(2025, 1, 3), D(2025, 1, 5)), (D(2025, 1, 7), D(2025, 1, 13))]
