"""Exact quantiles per group without holding a group in one task.

Spark's exact ``percentile`` (and ``median``) keeps every distinct value of a
group in one aggregation buffer, so one large group -- a category of a very
large panel -- would have to fit in a single task. Here equal values are counted
first, which also takes the weight out of a very common one. The counted values
are split into blocks by their magnitude, so a value's block follows from the
value alone and in the order of the values. Ranks come from the sums of the
blocks before and the running count inside the block. The result is the same
linear interpolation as ``percentile``: position ``p * (n - 1)``, interpolated
between its floor and ceiling ranks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Blocks for each factor of e in the magnitude of a value.
BLOCKS_PER_E = 64
# More than the natural logarithm of any double is below zero.
LOG_SHIFT = 750


def value_block(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises."""
    size = F.floor((F.ln(F.abs(value)) + LOG_SHIFT) * BLOCKS_PER_E)
    return F.when(F.isnan(value), F.lit(2**62)).when(value == 0, F.lit(0)).when(value > 0, size).otherwise(-size)


def exact_quantiles(rows: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group of ``keys`` with one column per entry of ``probs``.

    NULL values are ignored; a group whose values are all NULL is absent from
    the result (callers left-join it, which gives NULL like ``percentile``).
    NULL keys form their own group. With no keys the result is one row for the
    whole table (absent if the table has no values).
    """
    values = (
        rows.select(*keys, F.col(value).cast("double").alias("_v"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
        .withColumn("_block", value_block(F.col("_v")))
    )
    group = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    before = group.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    names = {k: f"_key{i}" for i, k in enumerate(keys)}
    blocks = (
        values.groupBy(*keys, F.col("_block").alias("_b")).agg(F.sum("_c").alias("_size"))
        .withColumns({"_start": F.coalesce(F.sum("_size").over(before), F.lit(0)), "_n": F.sum("_size").over(group)})
        .select(*[F.col(k).alias(n) for k, n in names.items()], "_b", "_start", "_n")
    )
    inside = Window.partitionBy(*keys, "_block").orderBy("_v")
    same = F.col("_block") == F.col("_b")
    for key, name in names.items():
        same &= F.col(key).eqNullSafe(F.col(name))
    end = F.col("_start") + F.col("_upto")
    ranked = values.withColumn("_upto", F.sum("_c").over(inside)).join(blocks, same).select(
        *keys, "_v", "_n", (end - F.col("_c")).alias("_from"), end.alias("_to"))

    out = []
    for name, p in probs.items():
        position = F.lit(float(p)) * (F.col("_n") - 1)

        def at(rank: Column) -> Column:
            return F.max(F.when((rank >= F.col("_from")) & (rank < F.col("_to")), F.col("_v")))

        low, high = at(F.floor(position)), at(F.ceil(position))
        out.append((low + (high - low) * F.max(position - F.floor(position))).alias(name))
    if keys:
        return ranked.groupBy(*keys).agg(*out)
    return ranked.agg(*out).filter(F.col(next(iter(probs))).isNotNull())
