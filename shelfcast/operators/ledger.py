"""Inventory ledgers over day-by-day price plans, and plan comparisons.

A series is (plan, product_id). Stock carries from one day to the next with
restocking and lost sales, which no prefix sum can express, so the roll-forward
is a sequential scan: rows are hash-partitioned by series, sorted within each
partition, and streamed through ``mapInPandas``, which steps all series of a
batch together and carries the stock from batch to batch. No series is ever
materialised as one group, so a long series costs time, not memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.config import DEFAULT_ECONOMICS, DEFAULT_GATES, Economics, Gates
from shelfcast.operators.quantiles import exact_quantiles
from shelfcast.operators.stock import roll_series

SERIES = ["plan", "product_id"]
PLAN_NAMES = ["low", "mid", "high", "random", "median", "greedy", "agent_v1"]


def plan_rows(plans: DataFrame) -> DataFrame:
    """Deduplicated plan rows with null demand as 0 and a position per series by (day, price, demand)."""
    distinct = plans.select("plan", "product_id", "category", "day", "price", "demand").distinct()
    filled = distinct.withColumn("demand", F.coalesce(F.col("demand"), F.lit(0.0)))
    order = Window.partitionBy(*SERIES).orderBy("day", "price", "demand", "category")
    return filled.withColumn("position", F.row_number().over(order).cast("int"))


def with_streaks(rows: DataFrame, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Run length of unchanged prices, stagnation penalty and change bonus per row."""
    w = Window.partitionBy(*SERIES).orderBy("position")
    prev_price = F.lag("price").over(w)
    changed = F.when(prev_price.isNull() | (prev_price != F.col("price")), 1).otherwise(0)
    grouped = rows.withColumn("_changed", changed).withColumn(
        "_run_id", F.sum("_changed").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    run = F.row_number().over(Window.partitionBy(*SERIES, "_run_id").orderBy("position"))
    with_run = grouped.withColumn("run", run.cast("int"))
    penalty = F.when(
        F.col("run") > econ.stale_after,
        F.lit(-econ.stale_penalty) * (F.col("run") - econ.stale_after).cast("double") * F.lit(econ.profit_scale),
    ).otherwise(F.lit(0.0))
    prev_run = F.lag("run").over(w)
    bonus = F.when(
        (F.col("_changed") == 1) & prev_run.isNotNull() & (prev_run >= econ.stale_after),
        F.lit(econ.change_bonus * econ.profit_scale),
    ).otherwise(F.lit(0.0))
    return with_run.withColumns({"penalty": penalty, "bonus": bonus}).drop("_changed", "_run_id")


def inventory_ledger(rows: DataFrame, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Roll stock forward over each series: opening, sales, closing and daily profit per row."""
    ordered = rows.repartition(*SERIES).sortWithinPartitions(*SERIES, "position")
    schema = T.StructType(
        ordered.schema.fields
        + [
            T.StructField("opening", T.LongType()),
            T.StructField("sales", T.LongType()),
            T.StructField("closing", T.LongType()),
            T.StructField("profit", T.DoubleType()),
        ]
    )
    return ordered.mapInPandas(roll_series(econ), schema)


def ledger_totals(ledger: DataFrame, econ: Economics = DEFAULT_ECONOMICS, scored: bool = True) -> DataFrame:
    """Per series: days, revenue, profit, units, mean and distinct prices and, if wanted, the score.

    The score needs ledger rows that also carry ``penalty`` and ``bonus``.
    """
    score = F.sum(F.lit(econ.profit_scale) * F.col("profit") + F.col("penalty") + F.col("bonus")).alias("score")
    return ledger.groupBy(*SERIES).agg(
        F.min_by("category", "position").alias("category"),
        F.count(F.lit(1)).alias("days"),
        F.sum(F.col("price") * F.col("sales")).alias("revenue"),
        F.sum("profit").alias("profit"),
        F.sum("sales").cast("long").alias("units"),
        F.avg("price").alias("mean_price"),
        F.count_distinct("price").alias("distinct_prices"),
        *([score] if scored else []),
    )


def running_totals(ledger: DataFrame) -> DataFrame:
    """Cumulative revenue and profit along each series."""
    w = Window.partitionBy(*SERIES).orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    return ledger.select(
        "plan", "product_id", "position", "day",
        F.sum(F.col("price") * F.col("sales")).over(w).alias("cum_revenue"),
        F.sum("profit").over(w).alias("cum_profit"),
    )


def plan_leaderboard(totals: DataFrame) -> DataFrame:
    """Per (plan, category): profit level, spread and quartiles across series, ranked within the category."""
    board = totals.groupBy("plan", "category").agg(
        F.count(F.lit(1)).alias("series"),
        F.avg("profit").alias("mean_profit"),
        F.stddev_pop("profit").alias("std_profit"),
        F.avg("revenue").alias("mean_revenue"),
        F.avg("units").alias("mean_units"),
        F.avg("mean_price").alias("mean_price"),
    )
    quartiles = exact_quantiles(totals, ["plan", "category"], "profit", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    quartiles = quartiles.select(F.col("plan").alias("_qp"), F.col("category").alias("_qc"), "q1", "median", "q3")
    board = board.join(
        quartiles, board["plan"].eqNullSafe(quartiles["_qp"]) & board["category"].eqNullSafe(quartiles["_qc"]), "left"
    )
    ranked = board.withColumn(
        "rank", F.rank().over(Window.partitionBy("category").orderBy(F.col("mean_profit").desc())).cast("int")
    )
    return ranked.select(
        "plan", "category", "series", "mean_profit", "std_profit", "mean_revenue", "mean_units", "mean_price",
        "q1", "median", "q3", "rank",
    )


def plan_gates(board: DataFrame, gates: Gates = DEFAULT_GATES) -> DataFrame:
    """Each plan against the mid, random and greedy baselines of its category."""
    baselines = board.groupBy("category").agg(
        F.max(F.when(F.col("plan") == "mid", F.col("mean_profit"))).alias("_mid"),
        F.max(F.when(F.col("plan") == "random", F.col("mean_profit"))).alias("_random"),
        F.max(F.when(F.col("plan") == "greedy", F.col("mean_profit"))).alias("_greedy"),
    )
    joined = board.join(baselines, "category")
    greedy = F.col("_greedy")
    ratio = F.when(greedy > 0, F.col("mean_profit") / greedy)
    beats = (F.col("mean_profit") > F.coalesce(F.col("_mid"), F.lit(0.0))) & (
        F.col("mean_profit") > F.coalesce(F.col("_random"), F.lit(0.0))
    )
    return joined.select(
        "plan", "category", "mean_profit", beats.alias("beats_baselines"), ratio.alias("greedy_ratio"),
        F.when(ratio.isNotNull(), ratio >= F.lit(gates.near_greedy)).alias("near_greedy"),
    )


def pivot_results(board: DataFrame, plans: list[str] = PLAN_NAMES) -> DataFrame:
    """Category x plan matrix of mean profit; the plan list is fixed, so no extra pass finds it."""
    return board.groupBy("category").pivot("plan", plans).agg(F.first("mean_profit")).select(
        "category", *[F.col(p).cast("double").alias(p) for p in plans]
    )
