"""Inputs that arrive in many files, again, or damaged."""

import datetime as dt

import pytest

from spendlake.operators import quality
from spendlake.sources import files, tables

DAY1, DAY2 = dt.date(2025, 5, 1), dt.date(2025, 5, 2)
BILLING = "event_id string, usage_date date, account_id string, service_name string, cost_usd decimal(18,6), ingestion_date date"


def test_missing_days_joins_distinct_days(spark, sf001):
    days = quality.missing_days(tables.billing_events(spark, sf001), DAY1, DAY2)
    plan = days._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [usage_date" in plan
