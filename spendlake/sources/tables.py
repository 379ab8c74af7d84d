"""Read the billing tables of a folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake import schemas

MICRO_BATCH_BYTES = 8 * 1024 ** 3
"""About the most bytes of new files in one micro-batch."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` with its declared schema (no inference)."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def billing_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_events")


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "accounts")


def services(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "services")


def cost_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_messages")


def cost_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cost_questions")


def chunk_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chunk_vectors")


def rag_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rag_log")


def billing_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "billing_csv_lines")


def stream_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of ``tables_dir``, one file or a folder of files, as a file stream.

    New files become new micro-batches, limited by their bytes: a merge rewrites every folder that its batch
    touches, so many small files must not make many batches. The path is a pattern that only the table's own name
    matches, because Spark refuses to stream a plain path to a single file.
    """
    return (
        spark.readStream.schema(schemas.TABLES[name])
        .option("maxBytesPerTrigger", MICRO_BATCH_BYTES)
        .parquet(f"{table_path(tables_dir, name)[:-1]}[t]")
    )
