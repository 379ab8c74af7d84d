"""Exact percentiles with bounded memory per task.

Spark's exact ``percentile`` merges a value-to-count map per group in one task,
so its memory grows with the distinct values of the largest group. This
operator finds the same values by narrowing instead:

1. per group, count the values; each percentile q needs the values at ranks
   floor(q (n - 1)) and the next one (linear interpolation between closest ranks);
2. per target rank, split the value range still in play into ``buckets``
   equal-width buckets, count them (a partial aggregate), and keep the bucket
   holding the rank, using its actual smallest and largest value as the new range;
3. once a range holds at most ``exact_rows`` values, rank them with a window
   (at most ``exact_rows`` rows per partition) and read off the value.

Each round is one Spark job; only one small row per target reaches the Spark
driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 4096
EXACT_ROWS = 100_000
MAX_ROUNDS = 12


def exact_percentiles(
    df: DataFrame, group_cols: list[str], value_col: str, qs: dict[str, float],
    buckets: int = BUCKETS, exact_rows: int = EXACT_ROWS,
) -> DataFrame:
    """One row per group with a column per name in ``qs`` holding its exact percentile.

    Groups with no non-NULL value get NULLs (they are absent from the result of
    the inner computation and come back through the caller's left join).
    """
    spark = df.sparkSession
    values = df.select(*group_cols, F.col(value_col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = values.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"))
    rank_rows = []
    for name, q in qs.items():
        pos = F.lit(q) * (F.col("n") - 1)
        base = F.floor(pos).cast("long")
        rank_rows.append(stats.select(*group_cols, F.lit(name).alias("q"), pos.alias("pos"),
                                      F.array(base, F.least(base + 1, F.col("n") - 1)).alias("ranks"),
                                      "n", "lo", "hi"))
    targets = rank_rows[0]
    for extra in rank_rows[1:]:
        targets = targets.unionByName(extra)
    targets = (targets.select(*group_cols, "q", "pos", F.explode("ranks").alias("rank"), "n", "lo", "hi")
               .dropDuplicates([*group_cols, "q", "rank"])
               .withColumn("tid", F.monotonically_increasing_id())
               .withColumn("below", F.lit(0).cast("long"))
               .withColumn("in_range", F.col("n")))
    state = _stage(targets)
    for _ in range(MAX_ROUNDS):
        open_targets = state.filter((F.col("in_range") > exact_rows) & (F.col("lo") < F.col("hi")))
        if open_targets.limit(1).count() == 0:
            break
        joined = values.join(open_targets.select(*group_cols, "tid", "lo", "hi", "below", "rank"), group_cols)
        inside = joined.filter((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
        width = F.col("hi") - F.col("lo")
        bucket = F.least(F.lit(buckets - 1), F.floor((F.col("v") - F.col("lo")) / width * buckets).cast("int"))
        counts = inside.withColumn("b", bucket).groupBy("tid", "b").agg(
            F.count(F.lit(1)).alias("c"), F.min("v").alias("b_lo"), F.max("v").alias("b_hi"),
            F.first("below").alias("below"), F.first("rank").alias("rank"))
        w = Window.partitionBy("tid").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
        cum = counts.withColumn("before", F.coalesce(F.sum("c").over(w), F.lit(0)))
        chosen = cum.filter((F.col("below") + F.col("before") <= F.col("rank"))
                            & (F.col("rank") < F.col("below") + F.col("before") + F.col("c")))
        narrowed = chosen.select("tid", F.col("b_lo").alias("n_lo"), F.col("b_hi").alias("n_hi"),
                                 (F.col("below") + F.col("before")).alias("n_below"), F.col("c").alias("n_in"))
        state = _stage(
            state.join(narrowed, "tid", "left").select(
                *[c for c in state.columns if c not in ("lo", "hi", "below", "in_range")],
                F.coalesce("n_lo", "lo").alias("lo"), F.coalesce("n_hi", "hi").alias("hi"),
                F.coalesce("n_below", "below").alias("below"), F.coalesce("n_in", "in_range").alias("in_range"))
        )
    # Final pick: a range of equal values is its own answer; otherwise rank the few values left.
    flat = state.filter(F.col("lo") == F.col("hi")).select("tid", F.col("lo").alias("value"))
    rest = state.filter(F.col("lo") < F.col("hi"))
    cand = values.join(rest.select(*group_cols, "tid", "lo", "hi", "below", "rank"), group_cols).filter(
        (F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
    order = Window.partitionBy("tid").orderBy("v")
    picked = cand.withColumn("r", F.row_number().over(order) - 1 + F.col("below")).filter(
        F.col("r") == F.col("rank")).select("tid", F.col("v").alias("value"))
    found = state.join(flat.unionByName(picked), "tid")
    per_q = found.groupBy(*group_cols, "q", "pos").agg(
        F.min_by("value", "rank").alias("v0"), F.max_by("value", "rank").alias("v1"))
    interp = F.col("v0") + (F.col("pos") - F.floor("pos")) * (F.col("v1") - F.col("v0"))
    result = per_q.select(*group_cols, "q", interp.alias("value"))
    return result.groupBy(*group_cols).pivot("q", list(qs)).agg(F.first("value"))


def _stage(df: DataFrame) -> DataFrame:
    """Cut the narrowing loop's lineage with a reliable checkpoint in the shared folder."""
    from spendlake.session import materialize
    return materialize(df)
