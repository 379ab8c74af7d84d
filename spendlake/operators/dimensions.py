"""Dimension lookups that never change the fact's grain.

A dimension is first reduced to distinct rows; a key that still has two
different rows fails the job before any join, because joining it would
duplicate fact rows. The same pass measures the dimension, and it is broadcast
only when its measured bytes are under ``broadcast_bytes``; a larger dimension is
shuffle-joined, where adaptive execution splits a hot fact key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 64 * 1024 * 1024
"""Largest dimension, in bytes of its rows as text, that is shipped to every task."""


def _bytes_of(df: DataFrame) -> Column:
    """The size of the rows as text, which grows with long values as their size in memory does."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct(*df.columns)))), F.lit(0))


class DimensionKeyConflict(ValueError):
    """A dimension key has more than one distinct row."""


@dataclass
class CheckedDimension:
    rows: DataFrame
    key: str
    size: int

    def for_join(self, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
        return F.broadcast(self.rows) if self.size <= broadcast_bytes else self.rows


def checked_dimension(dim: DataFrame, key: str) -> CheckedDimension:
    """Distinct dimension rows, after proving each non-NULL key has one row."""
    distinct = dim.filter(F.col(key).isNotNull()).distinct()
    stats = (
        distinct.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"), _bytes_of(distinct).alias("bytes"))
        .agg(F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"), F.coalesce(F.max("n"), F.lit(0)).alias("worst"))
        .first()
    )
    if stats["worst"] > 1:
        conflicts = (
            distinct.groupBy(key).count().filter("count > 1").select(key).limit(5).collect()
        )
        raise DimensionKeyConflict(
            f"dimension key {key} has conflicting rows, e.g. {[r[0] for r in conflicts]}"
        )
    return CheckedDimension(distinct, key, int(stats["bytes"]))


def enrich(fact: DataFrame, dim: CheckedDimension, attributes: list[str]) -> DataFrame:
    """Left-join dimension attributes onto the fact; unmatched keys get NULLs."""
    side = dim.for_join().select(dim.key, *attributes)
    return fact.join(side, dim.key, "left")


def small_lookup(dim: DataFrame, key: str, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A dimension with unique keys (promised by its table), broadcast when its measured size allows."""
    return F.broadcast(dim) if dim.agg(_bytes_of(dim)).first()[0] <= max_bytes else dim
