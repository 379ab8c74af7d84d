import datetime as dt
import decimal

from spendlake import cli, schemas
from spendlake.operators import aggregate
from spendlake.sources import files


def test_daily_run_exit_status_follows_checks(spark, sf001, out_dir):
    # the sample tables hold NULL accounts, so the published-table checks fail
    assert cli.main(["daily-run", "--tables", sf001, "--out", out_dir]) == 1


def test_validate_exit_status(spark, out_dir):
    good = spark.createDataFrame([("A", dt.date(2025, 1, 1), decimal.Decimal("2"))], schemas.ACCOUNT_DAY)
    files.partitioned_write(aggregate.publish_stamp(good), f"{out_dir}/good")
    assert cli.main(["validate", "--published", f"{out_dir}/good"]) == 0
    bad = spark.createDataFrame([("A", dt.date(2025, 1, 1), decimal.Decimal("-2"))], schemas.ACCOUNT_DAY)
    files.partitioned_write(aggregate.publish_stamp(bad), f"{out_dir}/bad")
    assert cli.main(["validate", "--published", f"{out_dir}/bad"]) == 1


def test_gate_exit_status(spark, sf001, out_dir):
    assert cli.main(["gate", "--tables", sf001, "--out", out_dir, "--as-of", "2025-07-01"]) == 1
