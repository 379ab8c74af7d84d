import pytest
from pyspark.sql import functions as F

from spendlake.plans import reports
from tests.oracle import assert_matches_sql

EXACT = [
    "account_first_last_usage", "accounts_without_spend", "credits_by_account_month",
    "correction_impact_by_day", "moved_events_report", "ingestion_lag_profile",
    "replay_and_correction_counts", "spend_by_service_category_day", "spend_by_pricing_model_month",
    "spend_by_org_month", "category_pivot_account_month", "top_accounts_per_month",
    "service_share_of_account_month", "month_to_date_account_cost", "rolling_7day_service_cost",
    "weekly_account_cost", "service_name_variants", "enrich_fact_with_dimensions",
    "unmatched_dimension_keys", "missing_usage_days", "daily_quality_checks", "raw_key_quality",
    "layer_reconciliation", "late_spend_share_by_day", "service_month_over_month",
]


@pytest.mark.parametrize("name", EXACT)
def test_report_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(reports, name)(spark, sf001), sf001, getattr(reports, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", EXACT)
def test_report_on_odd_rows(spark, data_root, name):
    odd = f"{data_root}/odd"
    try:
        df = getattr(reports, name)(spark, odd)
    except Exception as exc:  # a conflicting dimension key must stop the job
        assert "conflicting" in str(exc)
        return
    assert_matches_sql(df, odd, getattr(reports, f"{name.upper()}_SQL"))


def test_approx_distinct_within_five_percent(spark, sf01):
    est = reports.approx_distinct_accounts_per_day(spark, sf01)
    exact = reports.surviving(spark, sf01).filter(F.col("usage_date").isNotNull()).groupBy("usage_date").agg(
        F.count_distinct("account_id").alias("exact"))
    worst = est.join(exact, "usage_date").select(
        F.max(F.abs(F.col("accounts") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1)))).first()[0]
    assert worst <= 0.05


def test_approx_quantiles_rank_error(spark, sf01):
    est = {r.service_name: r for r in reports.approx_cost_quantiles_by_service(spark, sf01).collect()}
    rows = reports.fact(spark, sf01).filter(F.col("total_cost_usd").isNotNull()).select(
        "service_name", F.col("total_cost_usd").cast("double").alias("v")).collect()
    by_service = {}
    for r in rows:
        by_service.setdefault(r.service_name, []).append(r.v)
    for name, values in by_service.items():
        values.sort()
        n = len(values)
        assert est[name].n == n
        for q, got in ((0.5, est[name].p50), (0.9, est[name].p90), (0.99, est[name].p99)):
            lo = values[max(0, int((q - 0.01) * n) - 1)]
            hi = values[min(n - 1, int((q + 0.01) * n))]
            assert lo <= got <= hi
