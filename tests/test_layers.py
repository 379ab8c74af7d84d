import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import aggregate, quality, versions
from spendlake.plans import layers
from spendlake.sources import files
from tests.oracle import assert_matches_sql

D = dt.date
M = decimal.Decimal


def sample_raw(spark):
    rows = [
        ("e1", D(2025, 1, 1), "A1", "EC2", M("10.0"), D(2025, 1, 2)),
        ("e2", D(2025, 1, 1), "A1", "S3", M("5.0"), D(2025, 1, 2)),
        ("e3", D(2025, 1, 1), "A2", "EC2", M("7.0"), D(2025, 1, 2)),
        ("e1", D(2025, 1, 1), "A1", "EC2", M("12.0"), D(2025, 1, 3)),
        ("e4", D(2025, 1, 2), "A1", "EC2", M("8.0"), D(2025, 1, 3)),
    ]
    return spark.createDataFrame(rows, schemas.BILLING_EVENTS)


def test_sample_layers(spark):
    raw = sample_raw(spark)
    norm = versions.latest_versions(raw)
    assert norm.count() == 4
    assert norm.filter("event_id = 'e1'").first()["cost_usd"] == M("12.000000")
    fact = aggregate.service_day_cost(norm)
    pub = aggregate.account_day_cost(fact)
    got = {(r.account_id, r.usage_date): r.total_cost_usd for r in pub.collect()}
    assert got == {("A1", D(2025, 1, 1)): M("17"), ("A2", D(2025, 1, 1)): M("7"),
                   ("A1", D(2025, 1, 2)): M("8")}
    for df in (norm.withColumnRenamed("cost_usd", "t"), fact.withColumnRenamed("total_cost_usd", "t"),
               pub.withColumnRenamed("total_cost_usd", "t")):
        assert df.agg(F.sum("t")).first()[0] == M("32")


def test_dedup_edge_cases(spark):
    rows = [
        # same ingestion day: the higher cost wins
        ("t", D(2025, 1, 1), "A", "EC2", M("1"), D(2025, 1, 2)),
        ("t", D(2025, 1, 1), "A", "EC2", M("3"), D(2025, 1, 2)),
        # a NULL ingestion date ranks below every date
        ("n", D(2025, 1, 5), "A", "EC2", M("9"), None),
        ("n", D(2025, 1, 4), "A", "EC2", M("2"), D(2025, 1, 6)),
        # NULL ids collapse into one id
        (None, D(2025, 1, 1), "A", "EC2", M("4"), D(2025, 1, 2)),
        (None, D(2025, 1, 1), "B", "EC2", M("4"), D(2025, 1, 2)),
        # leading zeros are kept
        ("z", D(2025, 1, 1), "001234567890", "S3", None, D(2025, 1, 2)),
    ]
    raw = spark.createDataFrame(rows, schemas.BILLING_EVENTS)
    out = {r.event_id: r for r in versions.latest_versions(raw).collect()}
    assert out["t"].cost_usd == M("3")
    assert out["n"].usage_date == D(2025, 1, 4)
    assert out[None].account_id == "B"
    assert out["z"].account_id == "001234567890"
    assert len(out) == 4


def test_dedup_is_idempotent_and_partition_independent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/billing_events.parquet")
    once = versions.latest_versions(raw)
    twice = versions.latest_versions(once)
    shuffled = versions.latest_versions(raw.repartition(13, "account_id"))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0


def test_checks(spark):
    pub = spark.createDataFrame(
        [("A", D(2025, 1, 1), M("2")), ("A", D(2025, 1, 2), M("-3")), (None, None, None)],
        schemas.ACCOUNT_DAY,
    )
    got = {r.check: (r.violations, r.passed) for r in quality.published_checks(pub).collect()}
    assert got == {"null_account_id": (1, False), "null_usage_date": (1, False),
                   "negative_total": (1, False), "non_empty": (0, True)}
    empty = spark.createDataFrame([], schemas.ACCOUNT_DAY)
    got = {r.check: r.violations for r in quality.published_checks(empty).collect()}
    assert got["non_empty"] == 1
    with pytest.raises(quality.QualityCheckFailed):
        quality.enforce(quality.published_checks(pub))


@pytest.mark.parametrize("name,sql", [
    ("normalize_billing_events", layers.SURVIVING_VERSIONS_SQL),
    ("aggregate_service_day_cost", layers.SERVICE_DAY_COST_SQL),
    ("validate_daily_account_cost", layers.PUBLISHED_CHECKS_SQL),
])
def test_layers_match_reference_sql(spark, sf01, name, sql):
    assert_matches_sql(getattr(layers, name)(spark, sf01), sf01, sql)


def test_daily_run_writes_day_folders(spark, sf001, out_dir):
    stamp = dt.datetime(2025, 7, 1, 6, 0)
    run = layers.run_daily_cost(spark, sf001, published_at=stamp, out_dir=out_dir)
    import os
    for layer in (layers.NORMALIZED, layers.FACT, layers.PUBLISHED):
        assert any(p.startswith("usage_date=") for p in os.listdir(f"{out_dir}/{layer}"))
    pub = run.published
    assert pub.filter(F.col("published_at") != F.lit(stamp)).count() == 0
    assert pub.filter(~F.col("data_complete")).count() == 0
    totals = [run.normalized.agg(F.sum("cost_usd")).first()[0],
              run.fact.agg(F.sum("total_cost_usd")).first()[0],
              pub.agg(F.sum("total_cost_usd")).first()[0]]
    assert totals[0] == totals[1] == totals[2]
    assert_matches_sql(pub.drop("data_complete", "published_at"), sf001, layers.ACCOUNT_DAY_COST_SQL)


def test_days_are_summed_and_written_in_one_shuffle(spark, out_dir, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_TASK", 50)
    day, other = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = [(f"e{i}", d, None if i % 9 == 0 else f"acc{i % 9}", "EC2", decimal.Decimal(i), day)
            for d, n in ((day, 180), (None, 90), (other, 20)) for i in range(n)]
    events = spark.createDataFrame(rows, schemas.BILLING_EVENTS)
    dealt = files.deal_by_day(events)
    assert {r.usage_date: r.parts > 1 for r in dealt.groupBy("usage_date").agg(F.countDistinct(files.DAY_PART).alias("parts")).collect()} == {
        day: True, None: True, other: False}
    fact = aggregate.service_day_cost(dealt, files.DAY_PART)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    counts = layers.write_fact(events, out_dir)
    assert counts == {day: 9, None: 9, other: 9}
    want = aggregate.service_day_cost(events).select(*schemas.SERVICE_DAY_FACT.fieldNames())
    assert sorted(map(repr, layers.read_fact(spark, out_dir).collect())) == sorted(map(repr, want.collect()))
