"""Scenario context: filling unset fields, price rules, power-law fallbacks and
elasticity calibration.

Statistics tables have one row per category plus one overall row, so every
join here is an equi-join to a table whose size is the number of categories;
AQE broadcasts it after measuring it, or keeps a sort-merge join if it is not
small. The single overall row is broadcast explicitly: it is one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_CONTEXT, ContextRules
from shelfcast.functions.columns import is_finite, is_holiday_season, is_weekend, scalar_columns
from shelfcast.operators.stats import overall_stats


def with_stats(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows plus their category's statistics (``cat_*``) and the overall ones (``all_*``)."""
    per_category = stats.filter(F.col("category").isNotNull()).select(
        "category", *[F.col(c).alias(f"cat_{c}") for c in stats.columns if c != "category"]
    )
    return rows.join(per_category, "category", "left").withColumns(scalar_columns(overall_stats(stats)))


def power_law_columns(price: Column, rules: ContextRules = DEFAULT_CONTEXT) -> tuple[Column, Column]:
    """Power-law discount rate and count around the median; expects ``cat_*``/``all_*`` columns."""
    median = F.coalesce(F.col("cat_median_price"), F.col("all_median_price"))
    mean_rate = F.coalesce(F.col("cat_mean_discount_rate"), F.col("all_mean_discount_rate"),
                           F.lit(rules.default_discount_rate))
    mean_count = F.coalesce(F.col("cat_mean_transaction_count"), F.col("all_mean_transaction_count"),
                            F.lit(rules.default_transaction_count))
    ratio = median / F.greatest(price, F.lit(1.0))
    usable = median.isNotNull() & (median > 0)
    rate = F.when(
        usable,
        F.least(F.greatest(mean_rate * F.pow(ratio, F.lit(rules.discount_exponent)), F.lit(0.0)),
                F.lit(rules.discount_cap)),
    ).otherwise(mean_rate)
    count = F.when(
        usable,
        F.least(F.greatest(mean_count * F.pow(ratio, F.lit(rules.count_exponent)), F.lit(rules.count_low)),
                F.lit(rules.count_high)),
    ).otherwise(mean_count)
    return rate.cast("double"), count.cast("double")


def power_law_context(scenarios: DataFrame, stats: DataFrame, rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Fallback discount rate and transaction count of each scenario price."""
    rate, count = power_law_columns(F.col("price"), rules)
    return with_stats(scenarios, stats).select(
        "scenario_id", rate.alias("discount_rate"), count.alias("transaction_count")
    )


def _with_rules(rows: DataFrame, price_rules: DataFrame) -> DataFrame:
    return rows.join(
        price_rules.select("category", "discount_slope", "discount_intercept", "txn_slope", "txn_intercept"),
        "category",
        "left",
    )


def price_context_columns(price: Column, rules: ContextRules = DEFAULT_CONTEXT) -> tuple[Column, Column]:
    """Rule-based discount rate and count; power law where no rule exists or the rule is not finite."""
    x = F.log1p(F.greatest(price, F.lit(0.0)))
    raw_rate = F.col("discount_slope") * x + F.col("discount_intercept")
    raw_count = F.col("txn_slope") * x + F.col("txn_intercept")
    law_rate, law_count = power_law_columns(price, rules)
    rate = F.when(
        is_finite(raw_rate), F.least(F.greatest(raw_rate, F.lit(0.0)), F.lit(rules.discount_cap))
    ).otherwise(law_rate)
    count = F.when(
        is_finite(raw_count), F.least(F.greatest(raw_count, F.lit(rules.count_low)), F.lit(rules.count_high))
    ).otherwise(law_count)
    return rate.cast("double"), count.cast("double")


def price_context(scenarios: DataFrame, stats: DataFrame, price_rules: DataFrame,
                  rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Discount rate and transaction count implied by each scenario price."""
    rate, count = price_context_columns(F.col("price"), rules)
    joined = _with_rules(with_stats(scenarios, stats), price_rules)
    return joined.select("scenario_id", rate.alias("discount_rate"), count.alias("transaction_count"))


def calibrated(raw: Column, price: Column, median: Column, beta: Column,
               rules: ContextRules = DEFAULT_CONTEXT) -> Column:
    """raw * clip((max(price, 1) / median)^beta, low, high)^blend; max(0, raw) if raw or median <= 0."""
    factor = F.pow(F.greatest(price, F.lit(1.0)) / median, beta)
    factor = F.least(F.greatest(factor, F.lit(rules.calibration_low)), F.lit(rules.calibration_high))
    plain = F.greatest(raw, F.lit(0.0))
    return F.when((raw <= 0) | median.isNull() | (median <= 0), plain).otherwise(
        raw * F.pow(factor, F.lit(rules.calibration_blend))
    )


def with_elasticity(rows: DataFrame, elasticity: DataFrame, stats: DataFrame,
                    rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Rows plus ``el_median``, ``el_beta`` and ``el_mean_demand`` with the unseen-category fallbacks."""
    el = elasticity.select(
        "category",
        F.col("median_price").alias("_el_median"),
        F.col("mean_demand").alias("_el_mean"),
        F.col("demand_elasticity").alias("_el_beta"),
    )
    overall = overall_stats(stats).select(
        F.col("all_median_price").alias("_all_median"), F.col("all_mean_demand").alias("_all_mean")
    )
    joined = rows.join(el, "category", "left").withColumns(scalar_columns(overall))
    return joined.withColumns(
        {
            "el_median": F.coalesce(F.col("_el_median"), F.col("_all_median")),
            "el_beta": F.coalesce(F.col("_el_beta"), F.lit(rules.default_elasticity)),
            "el_mean_demand": F.coalesce(F.col("_el_mean"), F.col("_all_mean")),
        }
    ).drop("_el_median", "_el_mean", "_el_beta", "_all_median", "_all_mean")


def calibrate_demand(scenarios: DataFrame, elasticity: DataFrame, stats: DataFrame,
                     rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Category mean demand bent by the fitted elasticity at each scenario's price."""
    joined = with_elasticity(scenarios, elasticity, stats, rules)
    raw = F.col("el_mean_demand")
    return joined.select(
        "scenario_id",
        raw.alias("raw_demand"),
        calibrated(raw, F.col("price"), F.col("el_median"), F.col("el_beta"), rules).alias("demand"),
    )


COMPLETE_COLUMNS = [
    "scenario_id", "category", "price", "day_of_week", "month", "discount_rate", "transaction_count",
    "is_weekend", "is_holiday_season", "demand_lag1", "demand_roll7_mean",
]


def complete_scenarios(scenarios: DataFrame, stats: DataFrame, price_rules: DataFrame,
                       rules: ContextRules = DEFAULT_CONTEXT) -> DataFrame:
    """Keep given scenario fields and fill every unset one.

    Lag from the category's mean demand (else overall), rolling mean from the
    filled lag, discount and count from the price rules, calendar flags from
    weekday and month.
    """
    joined = _with_rules(with_stats(scenarios, stats), price_rules)
    rate, count = price_context_columns(F.col("price"), rules)
    lag1 = F.coalesce(F.col("demand_lag1"), F.col("cat_mean_demand"), F.col("all_mean_demand"))
    return joined.select(
        "scenario_id",
        "category",
        "price",
        "day_of_week",
        "month",
        F.coalesce(F.col("discount_rate"), rate).alias("discount_rate"),
        F.coalesce(F.col("transaction_count").cast("double"), count).alias("transaction_count"),
        F.coalesce(F.col("is_weekend"), is_weekend("day_of_week")).cast("int").alias("is_weekend"),
        F.coalesce(F.col("is_holiday_season"), is_holiday_season("month")).cast("int").alias("is_holiday_season"),
        lag1.alias("demand_lag1"),
        F.coalesce(F.col("demand_roll7_mean"), lag1).alias("demand_roll7_mean"),
    )


def relative_price(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Rows plus price over their category's training median (overall median if unseen; 1 if <= 0)."""
    joined = with_stats(rows, stats)
    median = F.coalesce(F.col("cat_median_price"), F.col("all_median_price"))
    median = F.when(median.isNull() | (median <= 0), F.lit(1.0)).otherwise(median)
    extra = [c for c in joined.columns if c.startswith("cat_") or c.startswith("all_")]
    return joined.withColumn("price_vs_category_median", F.col("price") / median).drop(*extra)
