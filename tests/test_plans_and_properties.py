import datetime as dt
import decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import aggregate, versions
from spendlake.plans import reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(reports.ingestion_lag_profile(spark, sf001))
    assert "ReadSchema: struct<usage_date:date,cost_usd:decimal(18,6),ingestion_date:date>" in plan


def test_top_k_per_month_limits_before_shuffle(spark, sf001):
    plan = plan_text(reports.top_accounts_per_month(spark, sf001))
    assert "WindowGroupLimit" in plan


D = dt.date
days = st.sampled_from([D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), None])
money = st.one_of(st.none(), st.integers(-500, 500).map(lambda c: decimal.Decimal(c) / 100))
rows = st.lists(
    st.tuples(st.sampled_from(["e1", "e2", "e3", None]), days, st.sampled_from(["A", "B", None]),
              st.sampled_from(["EC2", "S3", "ec2"]), money, days),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows, st.randoms())
def test_dedup_ignores_order_and_partitioning(spark, data, rnd):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = versions.latest_versions(spark.createDataFrame(data, schemas.BILLING_EVENTS))
    b = versions.latest_versions(spark.createDataFrame(shuffled, schemas.BILLING_EVENTS).repartition(3))
    assert sorted(a.collect(), key=repr) == sorted(b.collect(), key=repr)
    again = versions.latest_versions(a)
    assert sorted(again.collect(), key=repr) == sorted(a.collect(), key=repr)
    totals = [
        a.agg(F.sum("cost_usd")).first()[0],
        aggregate.service_day_cost(a).agg(F.sum("total_cost_usd")).first()[0],
        aggregate.account_day_cost(aggregate.service_day_cost(a)).agg(F.sum("total_cost_usd")).first()[0],
    ]
    assert totals[0] == totals[1] == totals[2]


late_rows = st.lists(
    st.tuples(st.sampled_from(["e1", "e2", "e3", "e4", None]),
              st.sampled_from([D(2025, 1, 1), D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 4), None]),
              st.sampled_from(["A", "B", None]), st.sampled_from(["EC2", "S3"]), money,
              st.sampled_from([D(2025, 1, 2), D(2025, 1, 3), D(2025, 1, 5), D(2025, 1, 6), None])),
    min_size=1, max_size=20,
)


def test_broadcasts_are_decided_by_bytes(spark):
    from pyspark.sql import functions as F

    from spendlake.operators import dimensions

    wide = spark.range(300).select(F.col("id").cast("string").alias("k"), F.repeat(F.lit("x"), 1000).alias("name"))
    checked = dimensions.checked_dimension(wide, "k")
    assert 300_000 < checked.size < 320_000

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(checked.for_join()) and not hinted(checked.for_join(200_000))
    assert hinted(dimensions.small_lookup(wide, "k")) and not hinted(dimensions.small_lookup(wide, "k", 200_000))
