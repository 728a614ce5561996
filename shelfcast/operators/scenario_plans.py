"""Price plans made up from what-if scenarios, rolled forward day by day.

Demand depends on category, weekday and price only. The demands of a category over
the week and the grid are one short array, joined to its scenarios; each scenario's
days then follow inside its own row, so scenarios are never shuffled or gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_ECONOMICS, DEFAULT_GRID, Economics, PriceGrid
from shelfcast.operators.pricing import context_curves, price_grid, rule_prices
from shelfcast.operators.stock import PLAN_LEDGER_SCHEMA, roll_scenarios

RULES = ["low", "mid", "high", "median"]


def scenario_ledgers(scenarios: DataFrame, train: DataFrame, elasticity: DataFrame, stats: DataFrame, horizon: int = 30,
                     seed: int = 42, grid: PriceGrid = DEFAULT_GRID, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """One row per plan, scenario and day 1 to ``horizon``: price, demand, stock and profit.

    Plans are the fixed levels of ``rule_prices``; ``random``, a level drawn each day from the
    scenario's id, the day and ``seed``; and ``greedy``, the level that earns most on the day's stock.
    """
    categories = scenarios.select("category").distinct()
    contexts = categories.select("category", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("day_of_week"))
    curves = context_curves(contexts, price_grid(scenarios.sparkSession, grid), train, elasticity, stats)
    weeks = curves.groupBy("category").agg(
        F.sort_array(F.collect_list(F.struct("day_of_week", "price_idx", "demand"))).getField("demand").alias("week"))
    days = F.sequence(F.lit(1), F.lit(horizon))
    fixed = rule_prices(categories, stats, grid).groupBy("category").agg(*[
        F.array_repeat(F.max(F.when(F.col("rule") == rule, F.col("price_idx"))), horizon).alias(rule) for rule in RULES])
    drawn = F.transform(days, lambda day: F.pmod(F.xxhash64(F.lit(int(seed)), "scenario_id", day), F.lit(grid.levels)).cast("int"))
    rows = scenarios.select("scenario_id", "product_id", "category", "day_of_week", "inventory").join(
        weeks.join(fixed, "category"), "category").withColumns({"random": drawn, "greedy": F.lit(None).cast("array<int>")})
    return rows.mapInArrow(roll_scenarios([*RULES, "random", "greedy"], horizon, grid, econ), PLAN_LEDGER_SCHEMA)
