"""Ingest jobs: raw purchase log to cleaned purchases and demand marts.

Each function takes a session and the folder holding the input tables and
returns a DataFrame. Marts are published under fixed names below the shared work
folder, where each run replaces them whole; other tables go to a new folder of
their own run. Jobs return the table read back, which also cuts the lineage.
"""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.sql import with_views
from shelfcast.operators import cleaning, marts
from shelfcast.session import checkpoint_root, new_run_folder
from shelfcast.sources.published import publish, read_published
from shelfcast.sources.storage import write_json, write_table
from shelfcast.sources.tables import REQUIRED_PURCHASE_COLUMNS, missing_columns, read_purchases

log = logging.getLogger("shelfcast.ingest")


def cleaned(spark: SparkSession, data_dir: str, observation: Observation | None = None) -> DataFrame:
    return cleaning.clean_purchases(read_purchases(spark, data_dir), observation)


def clean_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned purchases, the base of every mart, written as a table.

    The number of dropped rows is counted on the same scan, logged, and kept in
    ``report.json`` beside the table.
    """
    rows, observation = clean_purchases_with_report(spark, data_dir)
    folder = new_run_folder(spark, "clean_purchases")
    write_table(rows, f"{folder}/purchases")
    report = observation.get
    log.info("dropped %s of %s purchase rows", report["rows_dropped"], report["rows_in"])
    write_json(spark, f"{folder}/report.json", report)
    return spark.read.parquet(f"{folder}/purchases")


def clean_purchases_with_report(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Observation]:
    """Cleaned purchases and an observation that, after the first action on them,
    holds ``rows_in`` and ``rows_dropped`` counted on the same scan."""
    observation = Observation("purchase_cleaning")
    return cleaned(spark, data_dir, observation), observation


def quarantine_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected raw rows with their first broken rule, written to a quarantine table."""
    rejected = cleaning.quarantine_purchases(read_purchases(spark, data_dir))
    folder = new_run_folder(spark, "quarantine")
    write_table(rejected, f"{folder}/purchases_rejected")
    return spark.read.parquet(f"{folder}/purchases_rejected")


def validate_purchases(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return cleaning.validate_purchases(read_purchases(spark, data_dir), strict=strict)


def category_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The category-daily mart as a plan (not written)."""
    return marts.category_daily(cleaned(spark, data_dir))


def product_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_daily(cleaned(spark, data_dir))


def product_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.product_monthly(product_daily_mart(spark, data_dir))


def _checked_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_purchases(spark, data_dir)
    missing = missing_columns(raw, REQUIRED_PURCHASE_COLUMNS)
    if missing:
        raise cleaning.DataQualityError(f"purchases lacks required columns: {missing}")
    if raw.isEmpty():
        raise cleaning.DataQualityError("purchases is empty")
    return raw


def marts_place(spark: SparkSession, data_dir: str, list_prices: bool = False) -> str:
    """Where the marts of a data folder are published; those at list prices have a place of their own."""
    key = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shelfcast/marts/{key}/{'list_prices' if list_prices else 'effective_prices'}"


def read_mart(spark: SparkSession, place: str, name: str) -> DataFrame:
    """A published mart (``category_daily``, ``product_daily``, ``product_monthly``), empty if it was never published."""
    mart = read_published(spark, place, name, marts.MART_SCHEMAS[name])
    kinds = dict(column.split() for column in marts.MART_SCHEMAS[name].split(", "))
    return mart.select(*[F.col(column).cast(kind).alias(column) for column, kind in kinds.items()])


def _publish(spark: SparkSession, data_dir: str, names: list[str], list_prices: bool = False,
             observation: Observation | None = None) -> str:
    """Build marts from the purchase log and replace them together; returns their place."""
    raw, place, folders = _checked_raw(spark, data_dir), marts_place(spark, data_dir, list_prices), {}

    def category_daily(folder: str) -> None:
        mart = marts.category_daily(cleaning.clean_purchases(raw, observation, list_prices))
        write_table(mart, folder, order_by=["date", "category"])

    def product_daily(folder: str) -> None:
        mart = marts.product_daily(cleaning.clean_purchases(raw, list_prices=list_prices))
        write_table(mart, folder, order_by=["date", "category", "product_id"])
        folders["daily"] = folder

    def product_monthly(folder: str) -> None:
        """Partitioned by year; within the files, rows run by month, category and demand descending."""
        daily = spark.read.parquet(folders["daily"]) if folders else marts.product_daily(
            cleaning.clean_purchases(raw, list_prices=list_prices))
        write_table(marts.product_monthly(daily), folder, order_by=["year", "month", "category", F.col("demand").desc()],
                    partition_by=["year"])

    writers = {"category_daily": category_daily, "product_daily": product_daily, "product_monthly": product_monthly}
    publish(spark, place, {name: writers[name] for name in names})
    return place


def build_category_daily_mart(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Whole ingest job: check input, clean, roll up, replace the published mart, validate.

    The dropped-row count and the mart's rule violations are logged; with
    ``strict`` a violation raises.
    """
    observation = Observation("category_daily_cleaning")
    written = read_mart(spark, _publish(spark, data_dir, ["category_daily"], observation=observation), "category_daily")
    report = observation.get
    log.info("cleaning dropped %s of %s purchase rows", report.get("rows_dropped"), report.get("rows_in"))
    violations = {r["rule"]: r["violations"] for r in marts.validate_category_daily(written).collect()}
    log.info("category-daily mart violations: %s", violations)
    if strict and any(violations.values()):
        raise cleaning.DataQualityError(f"category-daily mart breaks rules: {violations}")
    return written


def build_product_daily_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: raw purchases to the published product-daily mart."""
    return read_mart(spark, _publish(spark, data_dir, ["product_daily"]), "product_daily")


def build_product_monthly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: product-daily rolled up to months, published partitioned by year."""
    return read_mart(spark, _publish(spark, data_dir, ["product_monthly"]), "product_monthly")


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole publishing job: build all three marts, replace them in one step, and return the totals read back from each."""
    place = _publish(spark, data_dir, list(marts.MART_SCHEMAS))
    totals = []
    for name in marts.MART_SCHEMAS:
        mart = read_mart(spark, place, name)
        revenue = F.sum("revenue_proxy") if "revenue_proxy" in mart.columns else F.lit(None).cast("double")
        totals.append(mart.agg(F.lit(name).alias("mart"), F.count("*").alias("rows"), F.sum("demand").alias("demand"),
                               F.sum("transaction_count").alias("transaction_count"), revenue.alias("revenue")))
    return totals[0].unionByName(totals[1]).unionByName(totals[2]).select("mart", "rows", "demand", "transaction_count", "revenue")


def build_list_price_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole ingest job at list prices: all three marts, published apart from those at effective prices; returns the category mart."""
    return read_mart(spark, _publish(spark, data_dir, list(marts.MART_SCHEMAS), list_prices=True), "category_daily")


CLEAN_PURCHASES_SQL = cleaning.CLEAN_PURCHASES_SQL
QUARANTINE_PURCHASES_SQL = cleaning.QUARANTINE_PURCHASES_SQL
VALIDATE_PURCHASES_SQL = cleaning.VALIDATE_PURCHASES_SQL

# Reference SQL (DuckDB): category-daily mart from the raw log.
CATEGORY_DAILY_MART_SQL = with_views([("clean", CLEAN_PURCHASES_SQL)], marts.CATEGORY_DAILY_FROM_CLEAN_SQL)
# Reference SQL (DuckDB): product-daily mart from the raw log.
PRODUCT_DAILY_MART_SQL = with_views([("clean", CLEAN_PURCHASES_SQL)], marts.PRODUCT_DAILY_FROM_CLEAN_SQL)
# Reference SQL (DuckDB): product-monthly mart from the raw log.
PRODUCT_MONTHLY_MART_SQL = with_views(
    [("clean", CLEAN_PURCHASES_SQL), ("product_daily", marts.PRODUCT_DAILY_FROM_CLEAN_SQL)],
    marts.PRODUCT_MONTHLY_FROM_DAILY_SQL,
)
