"""Planning ahead with the trained demand model: demand, stock and profit of every
series day by day, where each day's forecast feeds the next day's lags and each
closing stock is the next opening.

All that a forecast needs beside the two lags depends on category, price, weekday
and month only, so it is worked out once for each such choice. One day is then one
job over all series at once; the written table of a day is the state from which the
next one starts, and a lost executor costs no more than the day at hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_ECONOMICS, DEFAULT_GRID, Economics, PriceGrid
from shelfcast.functions.columns import weekday
from shelfcast.operators import context, models, panel, pricing
from shelfcast.plans.modeling import TrainedModel, saved_model, scenario_features
from shelfcast.plans.panel import conformed
from shelfcast.session import materialize

SERIES = ["store_id", "category"]
HORIZON_DAYS = 30
#: Latest demands whose mean is a lag feature.
RECENT_DAYS = 7
#: What a series chooses its price from on a given day.
CHOICE = ["plan", "category", "day_of_week", "month", "own_price"]
PLAN_COLUMNS = ["plan", *SERIES, "day", "date", "price", "demand_lag1", "demand_roll7_mean", "demand", "opening", "sales", "closing", "profit"]


def closing_stock(opening: Column, sales: Column, econ: Economics) -> Column:
    """Stock after the day's sales, filled up where little is left."""
    left = opening - sales
    return F.when(left <= econ.restock_threshold, F.least(left + econ.restock_amount, F.lit(econ.max_stock))).otherwise(left).cast("long")


def price_choices(series: DataFrame, trained: TrainedModel, horizon: int, grid: PriceGrid) -> DataFrame:
    """Every price open to a plan on a kind of day, with the model's features but for the lags.

    A series on plan ``hold`` has its own price alone, one on ``greedy`` the whole grid.
    """
    days = series.select("plan", "category", "own_price", F.explode(F.transform(
        F.sequence(F.lit(1), F.lit(horizon)), lambda day: F.date_add("last_day", day))).alias("date"))
    kinds = days.select("plan", "category", weekday("date").alias("day_of_week"), F.month("date").alias("month"), "own_price").distinct()
    levels = pricing.price_grid(series.sparkSession, grid).agg(F.sort_array(F.collect_list("price"))).scalar()
    priced = kinds.withColumn("price", F.explode(F.when(F.col("plan") == "greedy", levels).otherwise(F.array("own_price"))))
    unset = {"discount_rate": "double", "transaction_count": "long", "is_weekend": "int", "is_holiday_season": "int"}
    rows = priced.withColumns({name: F.lit(None).cast(kind) for name, kind in unset.items()}).withColumns(
        {"demand_lag1": F.lit(0.0), "demand_roll7_mean": F.lit(0.0), "scenario_id": F.struct(*CHOICE)})
    features = context.with_elasticity(scenario_features(rows, trained), trained.elasticity, trained.stats)
    return features.select(F.col("scenario_id").alias("choice"), F.struct(
        "price", "el_median", "el_beta", *[name for name in trained.feature_names if name not in ("price", "demand_lag1", "demand_roll7_mean")]
    ).alias("level"))


def plan_day(state: DataFrame, choices: DataFrame, trained: TrainedModel, day: int, econ: Economics) -> DataFrame:
    """One day of every series: the price that earns most on the opening stock among those open to it, and what follows."""
    date = F.date_add("last_day", day)
    today = state.withColumns({"day": F.lit(day), "date": date}).withColumn("choice", F.struct(
        "plan", "category", weekday("date").alias("day_of_week"), F.month("date").alias("month"), "own_price"))
    recent_mean = F.aggregate("recent", F.lit(0.0), lambda total, demand: total + demand) / F.size("recent")
    open_levels = today.join(choices, "choice").select(
        "plan", "store_id", today["category"], "own_price", "last_day", "day", "date", "opening", "recent",
        F.element_at("recent", -1).alias("demand_lag1"), recent_mean.alias("demand_roll7_mean"), "level.*")
    scored = models.predict(trained.model, open_levels, trained.feature_names, column="raw_prediction", floor=False)
    demand = context.calibrated(F.col("raw_prediction"), F.col("price"), F.col("el_median"), F.col("el_beta"))
    valued = pricing.unit_economics(scored.withColumns({"demand": demand, "inventory": F.col("opening")}), econ)
    # The least of (-profit, price) is the highest profit, at the lowest price among equals.
    best = valued.groupBy("plan", *SERIES).agg(F.min(F.struct(
        (-F.col("profit")).alias("cost"), "price", "demand", "sales", "own_price", "last_day", "day", "date", "opening", "recent",
        "demand_lag1", "demand_roll7_mean")).alias("best")).select("plan", *SERIES, "best.*")
    closed = best.withColumn("closing", closing_stock(F.col("opening"), F.col("sales"), econ))
    return closed.withColumn("profit", pricing.day_profit(F.col("price"), F.col("demand"), F.col("sales"), F.col("closing"), econ))


def plan_series(history: DataFrame, trained: TrainedModel, horizon: int = HORIZON_DAYS,
                grid: PriceGrid = DEFAULT_GRID, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Plans ``hold`` (the last price stays) and ``greedy`` (the best price each day) for every series of a conformed panel."""
    latest = panel.latest_lags(history, with_recent=True)
    plans = latest.withColumn("plan", F.explode(F.array(F.lit("hold"), F.lit("greedy")))).select(
        "plan", *SERIES, "last_day", "recent", F.when(F.col("plan") == "hold", F.col("last_price")).otherwise(0.0).alias("own_price"),
        F.lit(econ.opening_stock).cast("long").alias("opening"))
    state = materialize(plans, "plan_start")
    choices = materialize(price_choices(state, trained, horizon, grid), "plan_choices")
    days = []
    for day in range(1, horizon + 1):
        days.append(materialize(plan_day(state, choices, trained, day, econ), "plan_days"))
        state = days[-1].select("plan", *SERIES, "last_day", "own_price", F.col("closing").alias("opening"), F.slice(
            F.concat("recent", F.array("demand")), F.greatest(F.size("recent") + 2 - RECENT_DAYS, F.lit(1)), RECENT_DAYS).alias("recent"))
    return reduce(DataFrame.unionByName, days).select(*PLAN_COLUMNS)


def plan_next_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole planning job: the next 30 days of every series at today's price and at the best daily price, written as a table."""
    return materialize(plan_series(conformed(spark, data_dir), saved_model(spark, data_dir)), "next_month")
