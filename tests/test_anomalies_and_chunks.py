import csv
import datetime as dt
import decimal
import re

import pytest
from pyspark.sql import functions as F

from spendlake import schemas
from spendlake.plans import ingest, telemetry
from tests.oracle import assert_matches_sql, duckdb_rows

D = dt.date
M = decimal.Decimal


@pytest.mark.parametrize("module,name", [
    
     (telemetry, "rag_log_summary"),
    (telemetry, "distinct_questions"), (telemetry, "dedup_chunk_corpus"),
])
def test_job_matches_reference_sql(spark, sf001, module, name):
    assert_matches_sql(getattr(module, name)(spark, sf001), sf001, getattr(module, f"{name.upper()}_SQL"))


def series(spark, costs):
    rows = [("A", "EC2", D(2025, 1, 1) + dt.timedelta(days=i), M(c)) for i, c in enumerate(costs)]
    return spark.createDataFrame(rows, schemas.SERVICE_DAY_FACT)


def test_csv_ingest_matches_python_csv(spark, sf01):
    good = {(r.file_name, r.line_no): r for r in ingest.ingest_billing_csv(spark, sf01).collect()}
    _, lines = duckdb_rows(sf01, "SELECT file_name, line_no, line FROM billing_csv_lines")
    header = "event_id,usage_date,account_id,service_name,cost_usd,ingestion_date"
    expected = set()
    for file_name, line_no, line in lines:
        text = line[:-1] if line.endswith("\r") else line
        text = text[1:] if text.startswith("﻿") else text
        if text == header or text == "":
            continue
        fields = next(csv.reader([text]))
        def date_ok(s):
            if s == "":
                return True
            try:
                return bool(re.fullmatch(r"\d{4}-\d{2}-\d{2}", s)) and dt.date.fromisoformat(s) is not None
            except ValueError:
                return False
        cost_ok = fields[4:5] and (fields[4] == "" or re.fullmatch(r"-?\d+(\.\d{1,6})?", fields[4]))
        if len(fields) == 6 and date_ok(fields[1]) and date_ok(fields[5]) and cost_ok:
            expected.add((file_name, line_no))
            assert good[(file_name, line_no)].account_id == (fields[2] or None)
    assert set(good) == expected
    report = ingest.csv_file_quality_report(spark, sf01)
    assert report.filter(F.col("lines") != F.col("header_lines") + F.col("blank_lines")
                         + F.col("good_lines") + F.col("bad_lines")).count() == 0
