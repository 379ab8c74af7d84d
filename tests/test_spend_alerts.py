"""The alert table must not depend on how messages are split, ordered or repeated, nor on stops in between."""

import datetime as dt
import decimal
import json
import threading
import time

import pytest

from spendlake import schemas
from spendlake.sources import tables
from spendlake.streaming import alerts
from tests.oracle import assert_matches_sql

D, M = dt.date, decimal.Decimal
MESSAGES = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_match_reference_sql(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_matches_sql(alerts.stream_spend_alerts(spark, tables_dir), tables_dir, alerts.STREAM_SPEND_ALERTS_SQL)


def event(event_id, day, cost, ingested, account="A"):
    return {"event_id": event_id, "usage_date": f"2025-01-{day:02d}", "account_id": account, "service_name": "EC2",
            "cost_usd": cost, "ingestion_date": f"2025-02-{ingested:02d}"}


# made-up billing messages: a jump on the 3rd that corrections undo, and one on the 5th because the day before got cheaper
SENT = [event("n1", 3, 90, 1), event("n1", 3, 1, 2), event("e4", 4, 2, 3), event("n2", 7, 1, 1), event("n3", 8, 9, 2),
        event("n3", 8, 9, 2), event("e2", 1, 10, 4)]
JUMPS = [(5, 10, 2), (8, 9, 1)]


def history(spark):
    rows = [(f"e{d}", D(2025, 1, d), "A", "EC2", M(10), D(2025, 1, 20)) for d in range(1, 6)]
    return spark.createDataFrame(rows, schemas.BILLING_EVENTS)


def deliver(spark, folder, sent, first=0):
    rows = [("billing-events", 0, first + i, dt.datetime(2025, 2, 1), None, json.dumps(m).encode()) for i, m in enumerate(sent)]
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", 1).parquet(folder)


def rows_of(df):
    return sorted((r.usage_date.day, r.total_cost_usd, r.previous_cost) for r in df.collect())


@pytest.mark.parametrize("parts", [[SENT], [SENT[::-1]], [SENT[4:], SENT[:2], SENT[1:5]]])
def test_split_order_and_redelivery_do_not_matter(spark, out_dir, parts):
    for part in parts:
        deliver(spark, f"{out_dir}/topic", part)
    got = alerts.watch_spend(stream(spark, f"{out_dir}/topic"), history(spark), f"{out_dir}/alerts")
    assert rows_of(got) == JUMPS
