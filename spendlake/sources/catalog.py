"""Catalog tables over day-partitioned Parquet folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def register_external_table(
    spark: SparkSession, path: str, schema: T.StructType, name: str | None = None,
    partition_by: str = "usage_date",
) -> str:
    """Register ``path`` as an external Parquet table and discover its day partitions.

    Without partition discovery the catalog lists no partitions and the table
    reads as empty. Returns the table name.
    """
    name = name or f"spendlake_{uuid.uuid4().hex[:12]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({partition_by}) LOCATION '{path}'"
    )
    spark.catalog.recoverPartitions(name)
    return name
