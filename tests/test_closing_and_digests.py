"""Monthly books, day digests and traced anomalies against plain versions."""

import datetime as dt
import decimal

import pytest

from spendlake import schemas
from spendlake.operators import digests
from spendlake.plans import closing, replay
from spendlake.sources import tables
from tests.test_replay import every_run

D, M = dt.date, decimal.Decimal


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_books_equal_closing_run_by_run(spark, data_root, out_dir, folder):
    booked = {}
    for run, published, _, _ in every_run(f"{data_root}/{folder}", replay.FIRST_RUN, D(2025, 7, 2)):
        if run.day != 2 or run < D(2025, 2, 1):
            continue
        month, now = (run - dt.timedelta(days=2)).replace(day=1), {}
        for day, (_, rows) in published.items():
            for account, total in rows:
                if day.replace(day=1) <= month:
                    key = account, day.replace(day=1)
                    now[key] = now.get(key, 0) + (total or 0)
        for key in set(now) | {k[1:] for k in booked}:
            change = now.get(key, 0) - sum(amount for k, amount in booked.items() if k[1:] == key)
            if change:
                booked[(month, *key)] = change
    got = closing.close_books_monthly(spark, f"{data_root}/{folder}", out_dir=f"{out_dir}/ledger").collect()
    assert {tuple(r)[:3]: r.amount_usd for r in got} == booked and len(got) == len(booked)


def test_closed_months_stay_as_they_are(spark, out_dir):
    rows = [("e1", D(2025, 1, 5), "A", "S3", M(10), D(2025, 1, 6)), ("e1", D(2025, 1, 5), "A", "S3", M(7), D(2025, 2, 9))]
    early, all_rows = (spark.createDataFrame(r, schemas.BILLING_EVENTS) for r in (rows[:1], rows))
    assert [tuple(r) for r in closing.close_books(early, out_dir + "/l", D(2025, 1, 1)).collect()] == [(D(2025, 1, 1), "A", D(2025, 1, 1), M(10))]
    for _ in range(2):
        got = sorted(tuple(r) for r in closing.close_books(all_rows, out_dir + "/l", D(2025, 2, 1)).collect())
        assert got == [(D(2025, 1, 1), "A", D(2025, 1, 1), M(10)), (D(2025, 2, 1), "A", D(2025, 1, 1), M(-3))]


def test_digests_see_nulls_and_repeats_but_not_order(spark):
    day, schema = D(2025, 1, 1), "usage_date date, a string, b string"

    def digest(rows):
        return digests.day_digests(spark.createDataFrame([(day, *r) for r in rows], schema).repartition(3)).first()["digest"]

    assert digest([("x", None), ("y", "z")]) == digest([("y", "z"), ("x", None)])
    assert len({digest(r) for r in ([("x", None)], [(None, "x")], [("x", None)] * 2, [("x", "")], [("x", None)] * 3)}) == 5
