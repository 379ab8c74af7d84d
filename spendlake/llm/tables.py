"""Reading the text tables and choosing bounded training samples from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.session import run_dir


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_of(doc_id: str, folds: int) -> Column:
    """Fold number of a document: crc32 of its id as text, modulo ``folds`` (0 for a NULL id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(0)) % folds


def hash_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows, chosen by a hash of ``key``; all rows if there are fewer.

    For fitting models only: the bound keeps what reaches the Spark driver
    independent of the table's size.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1_000_000)) < int(1_000_000 * rows / total))


class Steps:
    """Writes the steps of one run as tables in the shared folder, so that no step is computed twice."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.folder, self.written = spark, run_dir(spark, name), 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.written += 1
        path = f"{self.folder}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
