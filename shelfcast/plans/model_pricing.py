"""Pricing questions answered by the trained demand model: demand curves over the
price grid, the best grid price, and an audit of the curves.

Every job uses the saved model; one is trained only where the data has none yet.
Scenarios that agree in all that the model sees but the price share one curve, so each
distinct context is scored once a level and the curve is an array of 39 levels in the
scenario's row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_ECONOMICS, DEFAULT_GRID, Economics, PriceGrid
from shelfcast.operators import pricing
from shelfcast.plans.modeling import TrainedModel, saved_model, score_scenario_table
from shelfcast.session import materialize
from shelfcast.sources.tables import read_scenarios

log = logging.getLogger("shelfcast.pricing")

#: What a forecast depends on beside the price.
CONTEXT_COLUMNS = ["category", "day_of_week", "month", "discount_rate", "transaction_count", "is_weekend", "is_holiday_season",
                   "demand_lag1", "demand_roll7_mean"]


def score_levels(contexts: DataFrame, prices: DataFrame, trained: TrainedModel) -> DataFrame:
    """``context, price_idx, price, raw_prediction, demand`` of each ``context`` at each of a few prices."""
    levels = prices.agg(F.sort_array(F.collect_list(F.struct("price_idx", "price")))).scalar()
    rows = contexts.select("context", F.inline(levels)).select(
        F.struct("context", "price_idx", "price").alias("scenario_id"), "context.*", "price")
    return score_scenario_table(rows, trained).select("scenario_id.*", "raw_prediction", "demand")


def with_model_curves(scenarios: DataFrame, trained: TrainedModel, grid: PriceGrid = DEFAULT_GRID) -> DataFrame:
    """Scenarios plus ``curve``, the model's demand at every grid level: an array of price_idx, price, raw_prediction, demand."""
    keyed = scenarios.withColumn("context", F.struct(*CONTEXT_COLUMNS))
    scored = score_levels(keyed.select("context").distinct(), pricing.price_grid(scenarios.sparkSession, grid), trained)
    curves = scored.groupBy("context").agg(
        F.array_sort(F.collect_list(F.struct("price_idx", "price", "raw_prediction", "demand"))).alias("curve"))
    return keyed.join(curves, "context").drop("context")


def audit_model(spark: SparkSession, trained: TrainedModel, day_of_week: int = 2, month: int = 6, n_prices: int = 15,
                low: float = 25.0, high: float = 975.0) -> DataFrame:
    """Per category the model was trained on, how often its demand rises with the price, all optional fields unset."""
    fixed = {"category": "string", "day_of_week": "int", "month": "int", "discount_rate": "double", "transaction_count": "long",
             "is_weekend": "int", "is_holiday_season": "int", "demand_lag1": "double", "demand_roll7_mean": "double"}
    given = {"category": F.col("category"), "day_of_week": F.lit(day_of_week), "month": F.lit(month)}
    contexts = trained.elasticity.select(
        F.struct(*[given.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fixed.items()]).alias("context"))
    scored = score_levels(contexts, pricing.evenly_spaced_prices(spark, low, high, n_prices), trained)
    return pricing.audit_curves(scored.select("context.category", "price_idx", "demand"), n_prices)


def model_demand_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's demand for every scenario at every grid price; the audit of its curves is written and logged."""
    trained = saved_model(spark, data_dir)
    audit = materialize(audit_model(spark, trained), "model_curve_audit")
    for row in audit.orderBy("category").collect():
        log.info("demand of %s rises at %s of %s price steps: %s", row["category"], row["violations"], row["n_prices"] - 1,
                 "passed" if row["passed"] else "failed")
    return with_model_curves(read_scenarios(spark, data_dir), trained).select("scenario_id", F.inline("curve"))


def model_best_price(spark: SparkSession, data_dir: str, econ: Economics = DEFAULT_ECONOMICS) -> DataFrame:
    """For each scenario, the grid price that earns most on its opening stock by the model's demand."""
    scenarios = with_model_curves(read_scenarios(spark, data_dir), saved_model(spark, data_dir))
    best = pricing.best_level("curve", F.col("inventory"), econ)
    return scenarios.select("scenario_id", best.alias("b")).select(
        "scenario_id", "b.price_idx", "b.price", "b.demand", "b.sales", "b.profit")
