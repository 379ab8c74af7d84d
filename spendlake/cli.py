"""Command line for scheduled runs: each command exits non-zero when its checks fail.

    python -m spendlake.cli night      --tables DIR --out DIR --warehouse URL [--as-of YYYY-MM-DD]
    python -m spendlake.cli alerts     --tables DIR --out DIR [--every "1 minute"]
    python -m spendlake.cli daily-run  --tables DIR --out DIR
    python -m spendlake.cli gate       --tables DIR --out DIR [--as-of YYYY-MM-DD]
    python -m spendlake.cli backfill   --out DIR --new-rows PATH --since YYYY-MM-DD [--window-days N]
    python -m spendlake.cli validate   --published DIR

``night`` lands, merges, checks, publishes and loads everything that was delivered; it fails if days are
withheld. ``alerts`` ends when all messages are processed, or with ``--every`` when it is told to terminate.

The Spark session comes from ``spark-submit`` (or a local session when run
directly); staged data goes under the cluster's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging
import signal
import sys
import threading

from pyspark.sql import SparkSession

from spendlake import schemas
from spendlake.operators import quality
from spendlake.plans import incremental, layers, nightly
from spendlake.plans.reports import account_day
from spendlake.sources import files
from spendlake.streaming import alerts


def _date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spendlake")
    sub = parser.add_subparsers(dest="command", required=True)
    night = sub.add_parser("night", help="do everything of one night, or complete one that was stopped")
    night.add_argument("--tables", required=True, help="folder with the history, CSV exports and messages")
    night.add_argument("--out", required=True)
    night.add_argument("--as-of", type=_date, default=dt.date.today())
    night.add_argument("--warehouse", required=True, help="JDBC url of the warehouse")
    night.add_argument("--brokers", help="Kafka brokers to read messages from")
    watch = sub.add_parser("alerts", help="keep the table of newly jumped spend up to date")
    watch.add_argument("--tables", required=True)
    watch.add_argument("--out", required=True)
    watch.add_argument("--every", help="keep running with this interval, such as '1 minute'")
    watch.add_argument("--brokers", help="Kafka brokers to read messages from")
    run = sub.add_parser("daily-run", help="build normalized, service-day and published layers and check them")
    run.add_argument("--tables", required=True)
    run.add_argument("--out", required=True)
    gate = sub.add_parser("gate", help="publish every due day that validates (T+1)")
    gate.add_argument("--tables", required=True)
    gate.add_argument("--out", required=True)
    gate.add_argument("--as-of", type=_date, default=dt.date.today())
    back = sub.add_parser("backfill", help="recompute the days touched by late or corrected versions")
    back.add_argument("--out", required=True)
    back.add_argument("--new-rows", required=True, help="Parquet folder of newly arrived billing versions")
    back.add_argument("--since", type=_date, required=True)
    back.add_argument("--window-days", type=int, default=30)
    val = sub.add_parser("validate", help="run the published-table checks")
    val.add_argument("--published", required=True)
    args = parser.parse_args(argv)

    logging.basicConfig(level=logging.INFO, format="%(levelname)s %(name)s: %(message)s")
    spark = SparkSession.builder.appName(f"spendlake-{args.command}").getOrCreate()
    if args.command == "night":
        quality_ok = nightly.run_night(spark, args.tables, args.out, args.as_of, nightly.Warehouse(args.warehouse), args.brokers).ok
    elif args.command == "alerts":
        stop = threading.Event()
        signal.signal(signal.SIGTERM, lambda *_: stop.set())
        alerts.stream_spend_alerts(spark, args.tables, args.out, args.brokers, {"processingTime": args.every} if args.every else None, stop)
        quality_ok = True
    elif args.command == "daily-run":
        result = layers.run_daily_cost(spark, args.tables, out_dir=args.out)
        quality_ok = result.passed
    elif args.command == "gate":
        result = incremental.gated_publish(spark, account_day(spark, args.tables),
                                           f"{args.out}/{layers.PUBLISHED}", args.as_of)
        quality_ok = result.ok
    elif args.command == "backfill":
        new_rows = spark.read.schema(schemas.BILLING_EVENTS).parquet(args.new_rows)
        incremental.backfill(spark, args.out, new_rows, args.since, args.window_days)
        quality_ok = True
    else:
        published = files.parquet_scan(spark, args.published, schemas.PUBLISHED)
        try:
            quality.enforce(quality.published_checks(published))
            quality_ok = True
        except quality.QualityCheckFailed as exc:
            logging.error("%s", exc)
            quality_ok = False
    return 0 if quality_ok else 1


if __name__ == "__main__":
    sys.exit(main())
