"""Readers for the four input tables and the shared table layout.

Each table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers select columns by name, so Catalyst prunes the scan to what a
query uses and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PURCHASES_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("discount", T.DoubleType()),
        T.StructField("purchase_timestamp", T.StringType()),
        T.StructField("purchase_probability", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

PURCHASE_COLUMNS = [f.name for f in PURCHASES_SCHEMA.fields]
REQUIRED_PURCHASE_COLUMNS = ["product_id", "product_category", "price", "purchase_timestamp", "purchase_probability"]

DEMAND_HISTORY_COLUMNS = [
    "date", "store_id", "category", "price", "avg_price", "avg_discount", "avg_discount_rate",
    "transaction_count", "demand", "day_of_week", "month", "is_weekend", "is_holiday_season",
]
REQUIRED_HISTORY_COLUMNS = ["date", "store_id", "category", "demand", "day_of_week", "month", "is_weekend"]
# Columns that a panel may lack; of the two prices it needs one.
OPTIONAL_HISTORY_COLUMNS = {
    "price": "double", "avg_price": "double", "avg_discount": "double", "avg_discount_rate": "double",
    "transaction_count": "long", "is_holiday_season": "int",
}

SCENARIO_COLUMNS = [
    "scenario_id", "product_id", "category", "price", "day_of_week", "month", "discount_rate",
    "transaction_count", "is_weekend", "is_holiday_season", "demand_lag1", "demand_roll7_mean", "inventory",
]

PLAN_COLUMNS = ["plan", "product_id", "category", "day", "price", "demand"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purchase log, one row per interaction, in arrival order."""
    return read_table(spark, data_dir, "purchases")


def read_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered daily demand panel by (date, store, category)."""
    return read_table(spark, data_dir, "demand_history")


def read_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if pricing scenarios."""
    return read_table(spark, data_dir, "pricing_scenarios")


def read_price_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-by-day price plans with demand."""
    return read_table(spark, data_dir, "price_plans")


def missing_columns(df: DataFrame, required: list[str]) -> list[str]:
    present = set(df.columns)
    return [c for c in required if c not in present]
