"""Ingest delivered CSV exports into the raw billing table, with a quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlake import schemas
from spendlake.session import materialize, run_dir
from spendlake.sources import csv_lines, tables

LANDED = T.StructType(
    [schemas.BILLING_CSV_LINES["file_name"], schemas.BILLING_CSV_LINES["line_no"]]
    + list(schemas.BILLING_EVENTS.fields)
)


@dataclass
class CsvIngest:
    raw_path: str
    quarantine_path: str
    report: DataFrame


def ingest_csv(lines: DataFrame, raw_path: str, quarantine_path: str, report_path: str) -> CsvIngest:
    """Append good lines, typed, to the raw table and bad lines, with reasons, to the quarantine.

    The counts of good and bad lines per file are appended to the report table. The classification is staged once (checkpointed) so both writes and the report
    see the same classification without re-reading the lines.
    """
    classified = materialize(csv_lines.classify_lines(lines))
    csv_lines.good_rows(classified).write.mode("append").parquet(raw_path)
    csv_lines.quarantine_rows(classified).write.mode("append").parquet(quarantine_path)
    report = csv_lines.file_report(classified)
    report.write.mode("append").parquet(report_path)
    return CsvIngest(raw_path, quarantine_path, report)


def ingest_billing_csv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed billing rows from every well-formed CSV export line, with file and line number.

    Bad and blank lines go to a quarantine table with a reason, and the counts of good
    and bad lines per file to a report table beside it.
    """
    root = out_dir or run_dir(spark, "csv_ingest")
    ingest_csv(tables.billing_csv_lines(spark, tables_dir), f"{root}/raw_billing", f"{root}/quarantine", f"{root}/file_report")
    return spark.read.schema(LANDED).parquet(f"{root}/raw_billing")


def csv_file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per CSV export file: all lines, header, blank, good and bad lines."""
    return csv_lines.file_report(csv_lines.classify_lines(tables.billing_csv_lines(spark, tables_dir)))
