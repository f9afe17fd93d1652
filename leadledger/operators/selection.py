"""Exact order statistics per group without holding a group's values in one task.

The value at a given rank is found by narrowing a bucket, coarse to fine:
values are integer microseconds; a pass counts values per (group, bucket),
a running sum over the buckets of each group finds the bucket holding the
rank, and the next pass counts only inside that bucket with a finer width.
Every pass is an aggregation that combines map-side; the running sums run
over bucket rows (at most 1,000 inside the chosen bucket at the finer
levels), never over the values themselves.  With widths of a minute, a
second, a millisecond and a microsecond the last bucket is one exact value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths in microseconds, coarse to fine; the last width is one value.
WIDTHS = (60_000_000, 1_000_000, 1_000, 1)


def value_at_ranks(values: DataFrame, group: str, value: str, targets: DataFrame) -> DataFrame:
    """Exact ``value`` at each (group, which, rank) of ``targets`` (ranks 1-based, ascending).

    ``values`` holds (group, value) with ``value`` a non-null bigint; each
    target must satisfy 1 <= rank <= the group's count.  Returns
    (group, which, value).  ``targets`` is a handful of rows per group.
    """
    state = targets.select(group, "which", F.col("rank").cast("bigint").alias("rank"),
                           F.lit(None).cast("bigint").alias("lo"), F.lit(None).cast("bigint").alias("hi"))
    for width in WIDTHS:
        cond = (F.col("v._g") == F.col("t." + group)) & (
            F.col("t.lo").isNull() | ((F.col("v._x") >= F.col("t.lo")) & (F.col("v._x") < F.col("t.hi"))))
        inside = (values.select(F.col(group).alias("_g"), F.col(value).alias("_x")).alias("v")
                  .join(F.broadcast(state.alias("t")), cond)
                  .select(F.col("t." + group).alias(group), "t.which", "t.rank",
                          F.floor(F.col("v._x") / F.lit(width)).cast("bigint").alias("bucket")))
        hist = inside.groupBy(group, "which", "rank", "bucket").agg(F.count(F.lit(1)).alias("n"))
        w = Window.partitionBy(group, "which").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
        ranked = hist.withColumn("upto", F.sum("n").over(w)).withColumn("before", F.col("upto") - F.col("n"))
        chosen = ranked.filter((F.col("before") < F.col("rank")) & (F.col("rank") <= F.col("upto")))
        state = chosen.select(group, "which", (F.col("rank") - F.col("before")).alias("rank"),
                              (F.col("bucket") * F.lit(width)).alias("lo"),
                              ((F.col("bucket") + 1) * F.lit(width)).alias("hi")).checkpoint()
    return state.select(group, "which", F.col("lo").alias(value))


def exact_median(values: DataFrame, group: str, value: str) -> DataFrame:
    """Exact median of integer ``value`` per group: (group, median as double).

    For an even count the two middle values are averaged.
    """
    counts = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    lower = counts.select(group, F.lit("lower").alias("which"), F.floor((F.col("n") + 1) / 2).alias("rank"))
    upper = counts.select(group, F.lit("upper").alias("which"), (F.floor(F.col("n") / 2) + 1).alias("rank"))
    picked = value_at_ranks(values, group, value, lower.unionByName(upper))
    return picked.groupBy(group).agg((F.sum(value).cast("double") / 2.0).alias("median"))
