"""Parquet layers partitioned by day, and JSON chunk documents.

A layer is a Parquet dataset with one folder per ``usage_date``. Writes cluster
rows by day with the ``rebalance`` hint, so adaptive execution splits a large
day over several tasks instead of sending it to one.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "usage_date"
MOST_DAYS = 20_000
"""Distinct days that one write counts exactly."""

ROWS_PER_TASK = 4_000_000
"""About the most rows of one day that one task sums."""

DAY_PART = "day_part"

_EPOCH, _NO_DAY = dt.date(1970, 1, 1), -10_000_000

DayCounts = dict[dt.date | None, int]
"""Rows for each day; rows without a day have the key None."""


def count_days(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df``, observed so that whatever consumes it also counts its rows for each day (see ``counted_days``)."""
    seen = Observation(f"days_{uuid.uuid4().hex}")
    day = F.coalesce(F.unix_date(DAY), F.lit(_NO_DAY))
    return df.observe(seen, F.call_function("histogram_numeric", day, F.lit(MOST_DAYS)).alias("days")), seen


def counted_days(seen: Observation) -> DayCounts:
    """The rows for each day that an observed write had."""
    counts: Counter = Counter()
    for part in seen.get.get("days") or []:
        counts[None if part["x"] == _NO_DAY else _EPOCH + dt.timedelta(days=int(part["x"]))] += int(part["y"])
    return dict(counts)


def deal_by_day(df: DataFrame) -> DataFrame:
    """Bring the rows of a stored layer together by day, so that they are summed and written by day in one shuffle.

    A day with many rows is dealt out by account over several tasks; ``DAY_PART`` tells them apart.
    """
    large = {r[DAY]: -(-r["count"] // ROWS_PER_TASK) for r in df.groupBy(DAY).count().filter(F.col("count") > ROWS_PER_TASK).collect()}
    parts = F.lit(1)
    if large:
        day = F.coalesce(F.unix_date(DAY), F.lit(_NO_DAY))
        known = F.create_map(*(F.lit(v) for d, n in large.items() for v in (_NO_DAY if d is None else (d - _EPOCH).days, n)))
        parts = F.coalesce(F.try_element_at(known, day), parts)
    return df.withColumn(DAY_PART, F.pmod(F.xxhash64("account_id"), parts).cast("int")).repartition(DAY, DAY_PART)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a few bytes of metadata to ``path`` through the Hadoop file system (no Spark job)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, path: str, target: str) -> bool:
    """Move a file to a name that is free; False if it is taken."""
    jvm = spark.sparkContext._jvm
    source, goal = jvm.org.apache.hadoop.fs.Path(path), jvm.org.apache.hadoop.fs.Path(target)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(goal) and fs.rename(source, goal)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def read_small_text(spark: SparkSession, path: str) -> str | None:
    """Read metadata written by ``write_small_text``; None when the file is missing."""
    if not path_exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(jpath)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def parquet_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    start: dt.date | None = None,
    end: dt.date | None = None,
    by: str = DAY,
) -> DataFrame:
    """Read a layer with its declared schema; a day range prunes day folders.

    A missing folder reads as an empty table of the schema, so the first run of
    an incremental job needs no special case.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    if start is not None:
        df = df.filter(F.col(by) >= F.lit(start))
    if end is not None:
        df = df.filter(F.col(by) <= F.lit(end))
    return df


def parquet_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace a whole unpartitioned dataset and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partitioned_write(df: DataFrame, path: str, by: str | list[str] = DAY, dealt: bool = False) -> DayCounts:
    """Replace the whole dataset, with one folder per value of ``by`` (a column or columns).

    Rows that are ``dealt`` out by day already are written where they are. Returns the rows written for each day,
    counted by the write itself.
    """
    cols = [by] if isinstance(by, str) else list(by)
    counted, seen = count_days(df if dealt else df.hint("rebalance", *cols))
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*cols)
        .parquet(path)
    )
    return counted_days(seen)


def _literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return str(int(value))


def _folder(by: list[str], part: tuple) -> str:
    """Where Spark keeps a partition."""
    return "/".join(f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}" for column, value in zip(by, part))


def overwrite_partitions(
    df: DataFrame,
    path: str,
    parts: Iterable[tuple],
    columns: list[str],
    by: list[str],
    dealt: bool = False,
) -> DayCounts:
    """Replace only the given partition folders of a dataset with the rows of ``df``; returns the rows written for each day.

    ``parts`` are tuples of values of the ``by`` columns. Partitions present in
    ``df`` are replaced with dynamic partition overwrite; every other folder
    stays untouched. Stored partitions among the listed ones with no row in ``df`` are emptied by a
    static partition overwrite with no rows, which makes Spark drop the
    folder; an emptied partition would otherwise keep stale rows. ``df`` must
    not be a lazy plan over ``path`` itself: stage it first. Rows that are ``dealt`` out by ``by`` already are written
    where they are.
    """
    spark = df.sparkSession
    parts = [tuple(p) for p in parts]
    rows = df.select(*columns) if dealt else df.select(*columns).hint("rebalance", *by)
    counted, seen = count_days(rows) if DAY in columns else (rows, None)
    (
        counted.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )
    counts = counted_days(seen) if seen else {}
    written = {(day,) for day in counts} if by == [DAY] else {tuple(r) for r in df.select(*by).distinct().collect()}
    emptied = [p for p in parts if p not in written and path_exists(spark, f"{path}/{_folder(by, p)}")]
    if not emptied:
        return counts
    schema = df.select(*columns).schema
    table = f"spendlake_layer_{uuid.uuid4().hex[:12]}"
    cols_ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE {table} ({cols_ddl}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'"
    )
    try:
        spark.catalog.recoverPartitions(table)
        data_cols = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema.fields
            if f.name not in by
        )
        for part in emptied:
            spec = ", ".join(f"{c} = {_literal(v)}" for c, v in zip(by, part))
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({spec}) SELECT {data_cols} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    return counts


def overwrite_days(
    df: DataFrame,
    path: str,
    days: Iterable[dt.date | None],
    columns: list[str],
    by: str = DAY,
    dealt: bool = False,
) -> DayCounts:
    """Replace only the given day folders of a day-partitioned layer (see ``overwrite_partitions``)."""
    return overwrite_partitions(df, path, [(d,) for d in days], columns, [by], dealt)


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read billing CSV files with a header row.

    The schema is declared (the billing schema by default), never inferred, so
    ids stay text and an account id such as ``001234567890`` keeps its zeros.
    """
    from spendlake.schemas import BILLING_EVENTS
    return spark.read.option("header", True).schema(schema or BILLING_EVENTS).csv(path)


def write_json_documents(df: DataFrame, path: str) -> None:
    """Store a chunk document as JSON lines (splittable, unlike one JSON array)."""
    df.write.mode("overwrite").json(path)


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    """Read JSON lines (splittable) or, with ``multi_line``, files holding one JSON array each."""
    return spark.read.schema(schema).option("multiLine", multi_line).json(path)
