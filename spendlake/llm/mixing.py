"""Mixing sources to target weights by Poisson replication.

Every source gets a mean repetition rate, its target share over its present share. Each
document's number of copies is drawn from the Poisson distribution with that mean by
inverting it at a hash of the document, so the draw is reproducible and needs no state.
Documents are exploded by their counts and dealt out in a random order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.tables import read

#: Share of the mixed rows for named sources; all other sources together get the rest.
SOURCE_WEIGHTS = {"src0": 0.2, "src1": 0.1, "src2": 0.1}
_REST = ""
#: Resolution of the uniform draw, 2^-52: a double's.
_DRAWS = 1 << 52


def poisson_steps(mean: float) -> tuple[int, list[float]]:
    """Where the distribution function of a Poisson variable rises: first count, then P(X <= k).

    Counts with a probability under 1e-17 on either side are beyond a double's resolution
    and left out.
    """
    if mean <= 0:
        return 0, []
    log_p = lambda k: k * math.log(mean) - mean - math.lgamma(k + 1)
    first, steps, total = int(mean), [], 0.0
    while first > 0 and log_p(first - 1) > -39:
        first -= 1
    k = first
    while k <= mean or log_p(k) > -39:
        total += math.exp(log_p(k))
        steps.append(min(total, 1.0))
        k += 1
    return first, steps


def copies(group: Column, draw: Column, means: Mapping[str, float]) -> Column:
    """Poisson count of a row: the distribution of its group, inverted at ``draw`` in [0, 1)."""
    count = F.lit(0)
    for name, mean in means.items():
        first, steps = poisson_steps(mean)
        if steps:
            passed = F.aggregate(F.array(*map(F.lit, steps)), F.lit(first), lambda n, step: n + (step <= draw).cast("int"))
            count = F.when(group == name, passed).otherwise(count)
    return count


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] = SOURCE_WEIGHTS, rows_out: float = 1.0, seed: int = 17
) -> DataFrame:
    """Repeat or drop rows of ``docs`` so that sources reach their target weights, shuffled globally.

    ``docs`` needs doc_id, text and source; all columns are returned, and ``copy`` numbers a
    row's copies from 0 (a column of that name is replaced). ``weights`` gives target shares,
    summing to at most 1; sources it does not name, and NULL, share the remainder in
    proportion to their size. About ``rows_out`` times as many rows come out as go in. Rows
    equal in doc_id and text are repeated alike. A named source without rows adds nothing.
    """
    rest = 1 - math.fsum(weights.values())
    if min([*weights.values(), 0]) < 0 or rest < -1e-9:
        raise ValueError("weights must be non-negative and sum to at most 1")
    named = [name for name in weights if name != _REST]
    group = F.when(F.col("source").isin(named), F.col("source")).otherwise(_REST) if named else F.lit(_REST)
    # at most one row for each named source and one for the rest
    sizes = {r["name"]: r["n"] for r in docs.groupBy(group.alias("name")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    share = {**{name: weights[name] for name in named}, _REST: max(0.0, rest)}
    means = {name: share[name] * total * rows_out / n for name, n in sizes.items()}
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    draw = F.pmod(key, F.lit(_DRAWS)) / F.lit(float(_DRAWS))
    numbered = F.sequence(F.lit(0), copies(group, draw, means) - 1)
    kept = docs.drop("copy").where(copies(group, draw, means) > 0)
    return shuffle_rows(kept.withColumn("copy", F.explode(numbered)), seed)


def shuffle_rows(df: DataFrame, seed: int) -> DataFrame:
    """Random global order: rows are dealt to tasks by one hash and sorted there by another."""
    place = F.xxhash64("doc_id", "text", "copy", F.lit(seed + 1))
    return df.repartition(place).sortWithinPartitions(F.xxhash64("doc_id", "copy", F.lit(seed + 2)))


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture: documents repeated or thinned so that no single source dominates."""
    return mix_sources(read(spark, tables_dir, "documents"))
