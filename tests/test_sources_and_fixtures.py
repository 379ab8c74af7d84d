import datetime as dt
import decimal
import json
import os

from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.operators import aggregate
from spendlake.plans import ingest, telemetry
from spendlake.sources import files

D = dt.date
M = decimal.Decimal


def test_csv_scan_keeps_leading_zeros(spark, out_dir):
    path = os.path.join(out_dir, "billing.csv")
    with open(path, "w") as fh:
        fh.write("event_id,usage_date,account_id,service_name,cost_usd,ingestion_date\n")
        fh.write("e1,2025-01-01,001234567890,EC2,10.0,2025-01-02\n")
    row = files.csv_scan(spark, path).first()
    assert row.account_id == "001234567890" and row.cost_usd == M("10") and row.usage_date == D(2025, 1, 1)


def test_four_line_log_summary(spark):
    stamp = dt.datetime(2026, 2, 15, 10, 0)
    q = "Why did EC2 costs increase significantly?"
    rows = [(stamp, "retrieval", (q, 0.6376003623008728, None)), (stamp, "generation", (q, None, 0.1089)),
            (stamp, "retrieval", (q, 12.473917007446289, None)), (stamp, "generation", (q, None, 0.1108))]
    log = spark.createDataFrame(rows, schemas.RAG_LOG)
    out = {r.event_type: r for r in telemetry.log_summary(log).collect()}
    assert out["retrieval"].n == 2 and abs(out["retrieval"].mean - 6.555759) < 1e-6
    assert out["generation"].n == 2 and abs(out["generation"].mean - 0.10985) < 1e-9
    assert out["generation"].day == D(2026, 2, 15)


def test_exact_percentiles_match_numpy_when_narrowing(spark):
    import numpy as np

    from spendlake.operators.quantiles import exact_percentiles

    rng = np.random.default_rng(3)
    data = [("a", float(v)) for v in rng.lognormal(size=500)] + [("b", 1.0)] * 50 + [("b", 2.0)] * 7 \
        + [("c", float(v)) for v in np.round(rng.normal(size=300), 2)] + [("d", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r for r in exact_percentiles(df, ["g"], "v", {"p50": 0.5, "p95": 0.95, "p0": 0.0},
                                             buckets=4, exact_rows=5).collect()}
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in data if k == g])
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p0", 0.0)):
            assert abs(getattr(got[g], name) - float(np.quantile(vals, q))) < 1e-12
    assert "d" not in got


def test_csv_ingest_writes_its_report_per_file(spark, sf001, out_dir):
    ingest.ingest_billing_csv(spark, sf001, out_dir=out_dir)
    written = spark.read.parquet(f"{out_dir}/file_report")
    expected = ingest.csv_file_quality_report(spark, sf001)
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
