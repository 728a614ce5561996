"""Readers and writers for exchanged files: raw transaction CSVs and mart tables.

CSV columns are bound by header name, never by position, and typed with
``try_cast``: a reordered file still lands in the right columns and a bad
value becomes NULL (and is then rejected by cleaning) instead of failing the
job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfcast.operators.cleaning import DataQualityError
from shelfcast.operators.marts import PRODUCT_DAILY_COLUMNS, PRODUCT_MONTHLY_COLUMNS
from shelfcast.sources.tables import PURCHASES_SCHEMA
from shelfcast.sources.storage import path_exists

# Header names of raw transaction files, each mapped to the raw-log column it fills.
TRANSACTION_HEADERS = {
    "Transaction_ID": "transaction_id",
    "Product_ID": "product_id",
    "Product_Category": "product_category",
    "Price": "price",
    "Discount": "discount",
    "Purchase_Timestamp": "purchase_timestamp",
    "Purchase Probability": "purchase_probability",
    "purchase_probability": "purchase_probability",
}


def read_transactions_csv(spark: SparkSession, path: str, received_at: str | None = None) -> DataFrame:
    """Raw transactions from CSV files with a header, in the raw-log layout.

    Every column is read as text and renamed by header; the probability may
    be headed either ``Purchase Probability`` or ``purchase_probability``.
    Missing optional columns (transaction id, discount) become NULL; a file
    without a probability, price, product, category or timestamp column is
    rejected. ``received_at`` defaults to NULL (files carry no arrival time).
    """
    text = spark.read.option("header", True).option("inferSchema", False).csv(path)
    renamed = {}
    for header in text.columns:
        target = TRANSACTION_HEADERS.get(header.strip())
        if target and target not in renamed.values():
            renamed[header] = target
    required = {"product_id", "product_category", "price", "purchase_timestamp", "purchase_probability"}
    missing = sorted(required - set(renamed.values()))
    if missing:
        raise DataQualityError(f"transaction file lacks columns: {missing}")
    by_target = {target: header for header, target in renamed.items()}
    columns = []
    for field in PURCHASES_SCHEMA.fields:
        if field.name == "received_at":
            value = F.lit(received_at).try_cast(T.TimestampNTZType()) if received_at else F.lit(None).cast(
                T.TimestampNTZType())
        elif field.name in by_target:
            value = F.trim(F.col(f"`{by_target[field.name]}`"))
            value = value if isinstance(field.dataType, T.StringType) else value.try_cast(field.dataType)
        else:
            value = F.lit(None).cast(field.dataType)
        columns.append(value.alias(field.name))
    return text.select(*columns)


def _empty(spark: SparkSession, columns: list[str], types: dict[str, T.DataType]) -> DataFrame:
    schema = T.StructType([T.StructField(c, types[c]) for c in columns])
    return spark.createDataFrame([], schema)


_MART_TYPES = {
    "date": T.DateType(), "year": T.IntegerType(), "month": T.IntegerType(), "product_id": T.StringType(),
    "category": T.StringType(), "demand": T.DoubleType(), "transaction_count": T.LongType(),
    "avg_price": T.DoubleType(), "avg_discount_rate": T.DoubleType(), "revenue_proxy": T.DoubleType(),
    "day_of_week": T.IntegerType(), "is_weekend": T.IntegerType(),
}


def read_product_daily(spark: SparkSession, path: str) -> DataFrame:
    """A written product-daily mart; an absent table reads as an empty one with the mart's columns."""
    if not path_exists(spark, path):
        return _empty(spark, PRODUCT_DAILY_COLUMNS, _MART_TYPES)
    return spark.read.parquet(path).select(*PRODUCT_DAILY_COLUMNS)


def read_product_monthly(spark: SparkSession, path: str) -> DataFrame:
    """A written product-monthly mart (partitioned by year); absent reads as empty."""
    if not path_exists(spark, path):
        return _empty(spark, PRODUCT_MONTHLY_COLUMNS, _MART_TYPES)
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast(_MART_TYPES[c]).alias(c) for c in PRODUCT_MONTHLY_COLUMNS])
