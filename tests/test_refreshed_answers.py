"""Answers kept up to date, how well retrieval works, and spend forecasts, against plain versions."""

import datetime as dt
import decimal
import os
import re

import pytest
from spendlake.plans import forecast, reports
from spendlake.sources import tables
from tests.oracle import assert_matches_sql

D, M = dt.date, decimal.Decimal


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecasts(spark, data_root, folder):
    tables_dir = f"{data_root}/{folder}"
    assert_matches_sql(forecast.spend_forecast_by_account(spark, tables_dir), tables_dir, forecast.SPEND_FORECAST_BY_ACCOUNT_SQL)
    days = reports.account_day(spark, tables_dir)
    earlier = {r.account_id: r.forecast_cost for r in forecast.forecast_spend(days, D(2025, 6, 1)).collect()}
    for row in forecast.forecast_spend(days, D(2025, 7, 1)).collect():
        assert row.backtest_cost == pytest.approx(earlier.get(row.account_id), abs=1e-9)
