"""The numeric feature table of the demand model."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.context import relative_price

BASE_FEATURES = [
    "price", "log_price", "price_vs_category_median", "discount_rate", "transaction_count", "day_of_week",
    "month", "is_weekend", "is_holiday_season", "dow_sin", "dow_cos", "month_sin", "month_cos",
    "demand_lag1", "demand_roll7_mean",
]


def vocabulary_columns(vocabulary: DataFrame) -> list[tuple[str, str]]:
    """(category, column_name) in vocabulary order; the only statistics collected to the driver.

    Spark can't tell columns apart by case, so of names that differ only in case
    all but the first get their position as a suffix.
    """
    columns, taken = [], set()
    for row in vocabulary.orderBy("position").collect():
        name = row["column_name"]
        if name.lower() in taken:
            name = f"{name}_{row['position']}"
        taken.add(name.lower())
        columns.append((row["category"], name))
    return columns


def feature_names(vocabulary: list[tuple[str, str]]) -> list[str]:
    return BASE_FEATURES + [name for _, name in vocabulary]


def feature_columns(vocabulary: list[tuple[str, str]]) -> list[F.Column]:
    """The 15 base features and one indicator per vocabulary category, all double.

    Expects price, price_vs_category_median, discount_rate, transaction_count,
    day_of_week, month, is_weekend, is_holiday_season, demand_lag1,
    demand_roll7_mean and category columns.
    """
    dow = F.col("day_of_week").cast("double")
    month = F.col("month").cast("double")
    dow_angle = dow * F.lit(2.0 * math.pi / 7.0)
    month_angle = (month - F.lit(1.0)) * F.lit(2.0 * math.pi / 12.0)
    base = [
        F.col("price").cast("double").alias("price"),
        F.log1p("price").alias("log_price"),
        F.col("price_vs_category_median").cast("double").alias("price_vs_category_median"),
        F.col("discount_rate").cast("double").alias("discount_rate"),
        F.col("transaction_count").cast("double").alias("transaction_count"),
        dow.alias("day_of_week"),
        month.alias("month"),
        F.col("is_weekend").cast("double").alias("is_weekend"),
        F.col("is_holiday_season").cast("double").alias("is_holiday_season"),
        F.sin(dow_angle).alias("dow_sin"),
        F.cos(dow_angle).alias("dow_cos"),
        F.sin(month_angle).alias("month_sin"),
        F.cos(month_angle).alias("month_cos"),
        F.col("demand_lag1").cast("double").alias("demand_lag1"),
        F.col("demand_roll7_mean").cast("double").alias("demand_roll7_mean"),
    ]
    indicators = [
        F.when(F.col("category") == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)).alias(name)
        for cat, name in vocabulary
    ]
    return base + indicators


def feature_matrix(split_rows: DataFrame, stats: DataFrame, vocabulary: list[tuple[str, str]]) -> DataFrame:
    """One row per panel row: keys, split, demand and the model features."""
    rel = relative_price(split_rows, stats).withColumnRenamed("avg_discount_rate", "discount_rate")
    return rel.select("store_id", "category", "position", "split", "day", "demand", *feature_columns(vocabulary))
