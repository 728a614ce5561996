"""Pricing operators over scenario tables: grid, context demand curves, unit
economics, best price and baseline price rules.

Demand curves depend only on (category, weekday), so they are computed once per
distinct context and grid level (a table of at most categories x 7 x levels
rows) and then joined to the scenarios. The best price is chosen inside each
scenario row from its context's curve, held as a 39-element array, so choosing
needs no shuffle of the scenario table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.config import (
    DEFAULT_CONTEXT,
    DEFAULT_ECONOMICS,
    DEFAULT_GATES,
    DEFAULT_GRID,
    ContextRules,
    Economics,
    Gates,
    LinearDemand,
    PriceGrid,
)
from shelfcast.functions.columns import grid_price, scalar_columns, snap_index
from shelfcast.operators.context import calibrated, with_elasticity


def price_grid(spark: SparkSession, grid: PriceGrid = DEFAULT_GRID) -> DataFrame:
    """(price_idx, price) for every level of the grid."""
    return spark.range(grid.levels).select(
        F.col("id").cast("int").alias("price_idx"), grid_price(F.col("id"), grid.low, grid.step).alias("price")
    )


def evenly_spaced_prices(spark: SparkSession, low: float, high: float, n: int) -> DataFrame:
    """n prices from low to high, both included: (price_idx, price)."""
    step = (high - low) / (n - 1) if n > 1 else 0.0
    return spark.range(n).select(
        F.col("id").cast("int").alias("price_idx"),
        F.when(F.col("id") == n - 1, F.lit(float(high)))
        .otherwise(F.lit(float(low)) + F.col("id").cast("double") * F.lit(step))
        .alias("price"),
    )


def snap_to_grid(scenarios: DataFrame, grid: PriceGrid = DEFAULT_GRID) -> DataFrame:
    """Nearest grid level of each scenario price (ties to the lower level)."""
    idx = snap_index("price", grid.low, grid.step, grid.levels)
    return scenarios.select("scenario_id", "price", idx.alias("price_idx")).withColumn(
        "grid_price", grid_price("price_idx", grid.low, grid.step)
    )


def context_raw_demand(contexts: DataFrame, train: DataFrame) -> DataFrame:
    """Contexts (category, day_of_week) plus ``raw_demand``: the train mean for that
    category and weekday, else the category's train mean, else the overall one."""
    by_weekday = train.groupBy("category", "day_of_week").agg(F.avg("demand").alias("_wd"))
    by_category = train.groupBy("category").agg(F.avg("demand").alias("_cat"))
    overall = train.agg(F.avg("demand").alias("_all"))
    return (
        contexts.join(by_weekday, ["category", "day_of_week"], "left")
        .join(by_category, "category", "left")
        .withColumns(scalar_columns(overall))
        .withColumn("raw_demand", F.coalesce("_wd", "_cat", "_all"))
        .drop("_wd", "_cat", "_all")
    )


def context_curves(contexts: DataFrame, prices: DataFrame, train: DataFrame, elasticity: DataFrame,
                   stats: DataFrame, rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Demand of each distinct context at each price: (category, day_of_week, price_idx, price, demand)."""
    raw = context_raw_demand(contexts.select("category", "day_of_week").distinct(), train)
    with_el = with_elasticity(raw, elasticity, stats, rules)
    # The candidate prices are a short fixed list (grid levels or probe prices): one
    # scalar array, expanded per context by a generator instead of a join.
    levels = prices.agg(F.sort_array(F.collect_list(F.struct("price_idx", "price"))).alias("_levels")).scalar()
    curve = with_el.select("*", F.inline(levels))
    demand = calibrated(F.col("raw_demand"), F.col("price"), F.col("el_median"), F.col("el_beta"), rules)
    return curve.select("category", "day_of_week", "price_idx", "price", demand.alias("demand"))


def demand_curves(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame,
                  grid: PriceGrid = DEFAULT_GRID, rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Context demand at every grid level for every scenario."""
    curves = context_curves(scenarios, price_grid(scenarios.sparkSession, grid), train, elasticity, stats, rules)
    return scenarios.select("scenario_id", "category", "day_of_week").join(
        curves, ["category", "day_of_week"]
    ).select("scenario_id", "price_idx", "price", "demand")


def context_demand_at_price(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame,
                            rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Scenarios plus ``demand``: their context demand at their own price."""
    raw = context_raw_demand(scenarios.select("category", "day_of_week").distinct(), train)
    params = with_elasticity(raw, elasticity, stats, rules).select(
        "category", "day_of_week", "raw_demand", "el_median", "el_beta"
    )
    joined = scenarios.join(params, ["category", "day_of_week"], "left")
    demand = calibrated(F.col("raw_demand"), F.col("price"), F.col("el_median"), F.col("el_beta"), rules)
    return joined.withColumn("demand", demand).drop("raw_demand", "el_median", "el_beta")


def what_if_margin(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame,
                   econ: Economics = DEFAULT_ECONOMICS, rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Demand at each scenario's own price and its margin (price - unit cost) * max(0, demand)."""
    priced = context_demand_at_price(scenarios, train, elasticity, stats, rules)
    margin = (F.col("price") - F.lit(econ.unit_cost)) * F.greatest(F.col("demand"), F.lit(0.0))
    return priced.select("scenario_id", "category", "price", "demand", margin.alias("margin"))


def units_sold(demand: Column, stock: Column) -> Column:
    """0 without demand, else ceil(demand) capped by the stock on hand (never below 0)."""
    return F.when(demand <= 0, F.lit(0).cast("long")).otherwise(
        F.least(F.ceil(demand).cast("long"), F.greatest(stock.cast("long"), F.lit(0).cast("long")))
    )


def day_profit(price: Column, demand: Column, sales: Column, stock: Column, econ: Economics = DEFAULT_ECONOMICS) -> Column:
    """price*sales - cost*sales - holding*stock - penalty*max(0, demand - sales)."""
    return (
        price * sales
        - F.lit(econ.unit_cost) * sales
        - F.lit(econ.holding_cost) * stock
        - F.lit(econ.stockout_penalty) * F.greatest(demand - sales, F.lit(0.0))
    )


def unit_economics(priced: DataFrame, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """Units sold and one-day profit of scenarios with ``demand`` and opening ``inventory``."""
    sales = units_sold(F.col("demand"), F.col("inventory"))
    return priced.withColumn("sales", sales).withColumn(
        "profit", day_profit(F.col("price"), F.col("demand"), F.col("sales"), F.col("inventory").cast("double"), econ)
    )


def best_price(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame,
               grid: PriceGrid = DEFAULT_GRID, econ: Economics = DEFAULT_ECONOMICS,
               rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Grid level with the highest one-day profit for each scenario; ties go to the lowest price.

    Each context's curve is an array of ``levels`` structs; profits are scored
    with ``transform`` and the winner is ``array_min`` of (-profit, idx), all
    inside one row, so the scenario table is never shuffled for the choice.
    """
    curves = context_curves(scenarios, price_grid(scenarios.sparkSession, grid), train, elasticity, stats, rules)
    arrays = curves.groupBy("category", "day_of_week").agg(
        F.array_sort(F.collect_list(F.struct("price_idx", "price", "demand"))).alias("curve")
    )
    joined = scenarios.select("scenario_id", "category", "day_of_week", "inventory").join(
        arrays, ["category", "day_of_week"]
    )
    return joined.select("scenario_id", best_level("curve", F.col("inventory"), econ).alias("b")).select(
        "scenario_id", "b.price_idx", "b.price", "b.demand", "b.sales", "b.profit"
    )


def best_level(curve: str, stock: Column, econ: Economics = DEFAULT_ECONOMICS) -> Column:
    """The level of a curve (array of price_idx, price, demand) that earns most on a day's stock; ties go to the lowest price."""

    def score(level: Column) -> Column:
        sales = units_sold(level["demand"], stock)
        profit = day_profit(level["price"], level["demand"], sales, stock.cast("double"), econ)
        return F.struct(
            (-profit).alias("neg_profit"),
            level["price_idx"].alias("price_idx"),
            level["price"].alias("price"),
            level["demand"].alias("demand"),
            sales.alias("sales"),
            profit.alias("profit"),
        )

    return F.array_min(F.transform(curve, score))


def monotonicity_audit(elasticity: DataFrame, train: DataFrame, stats: DataFrame, day_of_week: int = 2,
                       n_prices: int = 15, low: float = 25.0, high: float = 975.0,
                       rules: ContextRules = DEFAULT_CONTEXT, gates: Gates = DEFAULT_GATES) -> DataFrame:
    """Per category, how often context demand rises between consecutive probe prices."""
    contexts = elasticity.select("category", F.lit(day_of_week).cast("int").alias("day_of_week"))
    prices = evenly_spaced_prices(elasticity.sparkSession, low, high, n_prices)
    return audit_curves(context_curves(contexts, prices, train, elasticity, stats, rules), n_prices, gates)


def audit_curves(curves: DataFrame, n_prices: int = 15, gates: Gates = DEFAULT_GATES) -> DataFrame:
    """Whether each category's demand (``category, price_idx, demand``) falls often enough as the price rises."""
    step = Window.partitionBy("category").orderBy("price_idx")
    rises = F.col("demand") - F.lag("demand").over(step) > F.lit(gates.rise_tolerance)
    flagged = curves.withColumn("rise", rises)
    per_category = flagged.groupBy("category").agg(F.count_if(F.col("rise")).cast("int").alias("violations"))
    rate = F.col("violations").cast("double") / F.lit(float(max(1, n_prices - 1)))
    return per_category.select(
        "category",
        F.lit(n_prices).cast("int").alias("n_prices"),
        "violations",
        rate.alias("violation_rate"),
        (rate <= F.lit(gates.max_violation_rate)).alias("passed"),
    )


def linear_demand(scenarios: DataFrame, params: LinearDemand = LinearDemand()) -> DataFrame:
    """max(0, base - slope*(price - floor) + amplitude*sin(2*pi*weekday/7))."""
    season = F.lit(params.amplitude) * F.sin(F.col("day_of_week").cast("double") * F.lit(2.0 * math.pi / 7.0))
    demand = F.lit(params.base) - F.lit(params.slope) * (F.col("price") - F.lit(params.floor_price)) + season
    return scenarios.select("scenario_id", F.greatest(demand, F.lit(0.0)).alias("demand"))


def product_best_price(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame,
                       product_fits: DataFrame, grid: PriceGrid = DEFAULT_GRID, econ: Economics = DEFAULT_ECONOMICS,
                       rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Best grid price per scenario with the curve bent by the scenario's own product.

    The demand level is the context's (category and weekday) as in ``best_price``;
    the price response uses the product's fitted elasticity around the product's
    median price when ``product_fits`` (``fit_elasticity`` per product with
    ``flag_fitted``) has a usable fit for it, and the category's otherwise.
    Products differ, so there is no shared curve per context: each scenario
    scores the grid inside its own row (``transform`` over the array of grid
    levels) and keeps the most profitable level, ties to the lowest price.
    """
    raw = context_raw_demand(scenarios.select("category", "day_of_week").distinct(), train)
    ctx = with_elasticity(raw, elasticity, stats, rules).select(
        "category", "day_of_week", "raw_demand", "el_median", "el_beta"
    )
    own = product_fits.filter(F.col("fitted")).select(
        "product_id", "category", F.col("median_price").alias("_own_median"),
        F.col("demand_elasticity").alias("_own_beta"),
    )
    rows = (
        scenarios.select("scenario_id", "product_id", "category", "day_of_week", "inventory")
        .join(ctx, ["category", "day_of_week"])
        .join(own, ["product_id", "category"], "left")
    )
    median = F.when(F.col("_own_beta").isNotNull(), F.col("_own_median")).otherwise(F.col("el_median"))
    beta = F.coalesce(F.col("_own_beta"), F.col("el_beta"))
    # The grid comes from its parameters, so its levels are one literal array.
    levels = F.array(*[
        F.struct(F.lit(i).alias("price_idx"), grid_price(F.lit(i), grid.low, grid.step).alias("price"))
        for i in range(grid.levels)
    ])
    stock = F.col("inventory")

    # Demand is computed once per level; scoring then reads it as a field, so the
    # demand formula is not repeated inside every profit term.
    curve = F.transform(levels, lambda level: F.struct(
        level["price_idx"].alias("price_idx"), level["price"].alias("price"),
        calibrated(F.col("raw_demand"), level["price"], median, beta, rules).alias("demand"),
    ))

    def score(level: Column) -> Column:
        sales = units_sold(level["demand"], stock)
        profit = day_profit(level["price"], level["demand"], sales, stock.cast("double"), econ)
        return F.struct(
            (-profit).alias("neg_profit"), level["price_idx"].alias("price_idx"), level["price"].alias("price"),
            level["demand"].alias("demand"), sales.alias("sales"), profit.alias("profit"),
        )

    best = F.array_min(F.transform("_curve", score))
    return rows.select("scenario_id", "product_id", "inventory", curve.alias("_curve"),
                       F.col("_own_beta").isNotNull().alias("own_elasticity")).select(
        "scenario_id", "product_id", best.alias("b"), "own_elasticity"
    ).select("scenario_id", "product_id", "b.price_idx", "b.price", "b.demand", "b.sales", "b.profit", "own_elasticity")


def rule_prices(categories: DataFrame, stats: DataFrame, grid: PriceGrid = DEFAULT_GRID) -> DataFrame:
    """Fixed price rules per category: low, mid and high grid levels and the snapped median."""
    mid = grid.levels // 2
    per_category = stats.filter(F.col("category").isNotNull()).select("category", "median_price")
    base = categories.select("category").distinct().join(per_category, "category", "left")
    median_idx = F.when(F.col("median_price").isNull(), F.lit(mid)).otherwise(
        snap_index("median_price", grid.low, grid.step, grid.levels)
    )
    rules = F.array(
        F.struct(F.lit("low").alias("rule"), F.lit(0).alias("price_idx")),
        F.struct(F.lit("mid").alias("rule"), F.lit(mid).alias("price_idx")),
        F.struct(F.lit("high").alias("rule"), F.lit(grid.levels - 1).alias("price_idx")),
        F.struct(F.lit("median").alias("rule"), median_idx.cast("int").alias("price_idx")),
    )
    return base.select("category", F.inline(rules)).select(
        "category", "rule", F.col("price_idx").cast("int"), grid_price("price_idx", grid.low, grid.step).alias("price")
    )


def random_prices(scenarios: DataFrame, seed: int = 42, grid: PriceGrid = DEFAULT_GRID) -> DataFrame:
    """Uniform grid level per scenario from a hash of (seed, scenario_id); layout-independent."""
    idx = F.pmod(F.xxhash64(F.lit(int(seed)), F.col("scenario_id")), F.lit(grid.levels)).cast("int")
    return scenarios.select("scenario_id", idx.alias("price_idx")).withColumn(
        "price", grid_price("price_idx", grid.low, grid.step)
    )


def scenario_inputs_from_history(latest: DataFrame) -> DataFrame:
    """Next-day scenarios per series from its latest lags and last price."""
    day = F.date_add("last_day", 1)
    return latest.select("store_id", "category", day.alias("day"), "last_price", "demand_lag1",
                         "demand_roll7_mean").select(
        "store_id",
        "category",
        "day",
        F.weekday("day").cast("int").alias("day_of_week"),
        F.month("day").cast("int").alias("month"),
        F.when(F.weekday("day") >= 5, 1).otherwise(0).cast("int").alias("is_weekend"),
        F.when(F.month("day").isin(11, 12), 1).otherwise(0).cast("int").alias("is_holiday_season"),
        F.col("last_price").alias("price"),
        "demand_lag1",
        "demand_roll7_mean",
    )

