"""Product catalog job: settle each product's category and repair the purchase log with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalog
from shelfcast.session import new_run_folder
from shelfcast.sources.storage import write_table
from shelfcast.sources.tables import read_purchases


def repair_purchases(spark: SparkSession, data_dir: str) -> str:
    """Write the catalog and the repaired purchases; returns their folder.

    The folder holds ``catalog`` and ``purchases.parquet``, so every job that needs purchases only
    (``ingest.build_category_daily_mart``, ``ingest.publish_marts``) runs on it as its data folder.
    """
    raw, folder = read_purchases(spark, data_dir), new_run_folder(spark, "product_catalog")
    write_table(catalog.product_catalog(raw), f"{folder}/catalog")
    write_table(catalog.repair_categories(raw, spark.read.parquet(f"{folder}/catalog")), f"{folder}/purchases.parquet")
    return folder


def build_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole job: one category per product, with how many of its purchases lacked or misspelled it."""
    return spark.read.parquet(f"{repair_purchases(spark, data_dir)}/catalog")


# Reference SQL (DuckDB): the catalog from ranked counts.
PRODUCT_CATALOG_SQL = r"""
WITH keyed AS (
  SELECT product_id, product_category AS text,
    nullif(replace(lower(regexp_replace(product_category, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')), '&', 'and'), '') AS key
  FROM purchases
), names AS (
  SELECT key, text AS name FROM keyed WHERE key IS NOT NULL GROUP BY key, text
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY count(*) DESC, text) = 1
), chosen AS (
  SELECT product_id, name AS category FROM keyed JOIN names USING (key) WHERE product_id IS NOT NULL GROUP BY product_id, name
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, name) = 1
)
SELECT product_id, category, count(*) AS rows, count(*) FILTER (WHERE key IS NULL) AS missing,
  count(*) FILTER (WHERE key IS NOT NULL AND text <> category) AS corrected
FROM keyed LEFT JOIN chosen USING (product_id) WHERE product_id IS NOT NULL GROUP BY product_id, category
"""
