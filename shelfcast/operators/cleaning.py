"""Cleaning, quarantine and quality checks of the raw purchase log.

One expression, ``rejection_reason``, decides the fate of every raw row; the
clean table, the quarantine table and the dropped-row count all derive from
it, so they always add up to the raw row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.columns import ISO_DATETIME_PATTERN, is_weekend, iso_timestamp, timestamp_in_layout, weekday
from shelfcast.sources.tables import PURCHASE_COLUMNS, REQUIRED_PURCHASE_COLUMNS, missing_columns

CLEAN_COLUMNS = [
    "transaction_id", "product_id", "category", "price", "discount", "ts", "purchase_probability",
    "received_at", "date", "year", "month", "day_of_week", "is_weekend", "effective_price", "revenue_proxy",
]

# Quarantine reasons, in the order the rules are tried.
REASON_MISSING = "missing_field"
REASON_PRICE = "non_positive_price"
REASON_TIMESTAMP = "bad_timestamp"


class DataQualityError(ValueError):
    """Raised in strict mode when an input breaks a hard rule."""


def rejection_reason(ts: Column) -> Column:
    """First broken rule of a raw row, NULL for a row that survives cleaning."""
    missing = (
        F.col("product_id").isNull()
        | F.col("product_category").isNull()
        | F.col("price").isNull()
        | F.col("purchase_probability").isNull()
        | F.col("purchase_timestamp").isNull()
    )
    return (
        F.when(missing, F.lit(REASON_MISSING))
        .when(F.col("price") <= 0, F.lit(REASON_PRICE))
        .when(ts.isNull(), F.lit(REASON_TIMESTAMP))
    )


def tag_purchases(raw: DataFrame) -> DataFrame:
    """Raw rows plus the parsed event time ``ts`` and the rejection ``reason``."""
    ts = iso_timestamp("purchase_timestamp")
    return raw.withColumn("ts", ts).withColumn("reason", rejection_reason(F.col("ts")))


def clean_tagged(tagged: DataFrame, list_prices: bool = False) -> DataFrame:
    discount = F.least(F.greatest(F.coalesce(F.col("discount"), F.lit(0.0)), F.lit(0.0)), F.col("price"))
    probability = F.least(F.greatest(F.col("purchase_probability"), F.lit(0.0)), F.lit(1.0))
    date = F.to_date(F.col("ts"))
    return (
        tagged.select(
            "transaction_id",
            "product_id",
            F.col("product_category").alias("category"),
            "price",
            discount.alias("discount"),
            "ts",
            probability.alias("purchase_probability"),
            "received_at",
            date.alias("date"),
        )
        .withColumns(
            {
                "year": F.year("date").cast("int"),
                "month": F.month("date").cast("int"),
                "day_of_week": weekday("date"),
            }
        )
        .withColumns(
            {
                "is_weekend": is_weekend("day_of_week"),
                "effective_price": F.col("price") if list_prices else F.col("price") - F.col("discount"),
            }
        )
        .withColumn("revenue_proxy", F.col("effective_price") * F.col("purchase_probability"))
        .select(*CLEAN_COLUMNS)
    )


def clean_purchases(raw: DataFrame, observation: Observation | None = None, list_prices: bool = False) -> DataFrame:
    """Typed, cleaned purchases with calendar parts and effective price.

    Drops rows missing a product, category, price, probability or a valid ISO
    event time, and rows with price <= 0. A null discount becomes 0 and is
    clipped to [0, price]; the probability is clipped to [0, 1]. Nothing is
    deduplicated. With an ``observation``, the same scan also counts input and
    dropped rows (``rows_in``, ``rows_dropped``). With ``list_prices`` the discount
    isn't taken off the effective price.
    """
    tagged = tag_purchases(raw)
    if observation is not None:
        tagged = tagged.observe(
            observation,
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col("reason").isNotNull()).alias("rows_dropped"),
        )
    return clean_tagged(tagged.filter(F.col("reason").isNull()), list_prices)


def quarantine_purchases(raw: DataFrame) -> DataFrame:
    """Every raw row that cleaning rejects, unchanged, with the first rule it breaks."""
    return tag_purchases(raw).filter(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")


def reparse_quarantined(quarantined: DataFrame, layouts: list[str]) -> DataFrame:
    """Quarantined rows plus ``ts``, their time by the first of the further ``layouts`` that fits.

    It is NULL where none fits, and for rows that another rule rejected.
    """
    times = [timestamp_in_layout("purchase_timestamp", layout) for layout in layouts]
    found = F.coalesce(F.lit(None).cast("timestamp_ntz"), *times)
    return quarantined.withColumn("ts", F.when(F.col("reason") == REASON_TIMESTAMP, found))


def raw_from_clean(clean: DataFrame) -> DataFrame:
    """Turn clean rows back into the raw layout (for re-cleaning and replays)."""
    return clean.select(
        "transaction_id",
        "product_id",
        F.col("category").alias("product_category"),
        "price",
        "discount",
        F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("purchase_timestamp"),
        "purchase_probability",
        "received_at",
    )


PURCHASE_RULES = [
    "null_transaction_id", "null_product_id", "null_category", "null_price", "null_probability",
    "null_timestamp", "bad_timestamp", "non_positive_price", "negative_discount", "discount_above_price",
    "probability_out_of_range", "repeated_row", "empty_table",
]


def validate_purchases(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Rule-by-rule violation counts of the raw purchase log.

    Rows are first grouped on all columns (nulls equal), which both counts
    repeated rows and lets every other rule be a weighted count over the
    groups; one shuffle, with map-side partial aggregation.
    """
    missing = missing_columns(raw, REQUIRED_PURCHASE_COLUMNS)
    if strict and missing:
        raise DataQualityError(f"purchases lacks required columns: {missing}")
    if strict and raw.isEmpty():
        raise DataQualityError("purchases is empty")

    # Few rows repeat, so counting them before the shuffle would only fill each task's memory with its whole share of the log.
    groups = raw.repartition(*PURCHASE_COLUMNS).groupBy(*PURCHASE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    ts_text = F.col("purchase_timestamp")
    bad_ts = ts_text.isNotNull() & iso_timestamp(ts_text).isNull()
    rules = {
        "null_transaction_id": F.col("transaction_id").isNull(),
        "null_product_id": F.col("product_id").isNull(),
        "null_category": F.col("product_category").isNull(),
        "null_price": F.col("price").isNull(),
        "null_probability": F.col("purchase_probability").isNull(),
        "null_timestamp": ts_text.isNull(),
        "bad_timestamp": bad_ts,
        "non_positive_price": F.col("price") <= 0,
        "negative_discount": F.col("discount") < 0,
        "discount_above_price": F.col("discount") > F.col("price"),
        "probability_out_of_range": (F.col("purchase_probability") < 0) | (F.col("purchase_probability") > 1),
    }
    aggs = [
        F.coalesce(F.sum(F.when(cond, F.col("n")).otherwise(F.lit(0))), F.lit(0)).cast("long").alias(name)
        for name, cond in rules.items()
    ]
    aggs.append(F.coalesce(F.sum(F.col("n") - F.lit(1)), F.lit(0)).cast("long").alias("repeated_row"))
    aggs.append(F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("empty_table"))
    totals = groups.agg(*aggs)
    stacked = totals.unpivot([], PURCHASE_RULES, "rule", "violations")
    return stacked.select("rule", F.col("violations").cast("long"))


# Reference SQL (DuckDB) for the cleaned purchases.
CLEAN_PURCHASES_SQL = r"""
WITH tagged AS (
  SELECT *,
    CASE WHEN regexp_full_match(purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM purchases
), kept AS (
  SELECT *, least(greatest(coalesce(discount, 0.0), 0.0), price) AS d,
         least(greatest(purchase_probability, 0.0), 1.0) AS p
  FROM tagged
  WHERE product_id IS NOT NULL AND product_category IS NOT NULL AND price IS NOT NULL
    AND purchase_probability IS NOT NULL AND purchase_timestamp IS NOT NULL AND price > 0 AND ts IS NOT NULL
)
SELECT transaction_id, product_id, product_category AS category, price, d AS discount, ts,
       p AS purchase_probability, received_at, CAST(ts AS DATE) AS date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(isodow(ts) - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow(ts) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       price - d AS effective_price, (price - d) * p AS revenue_proxy
FROM kept
"""

# Reference SQL (DuckDB) for the quarantined rows.
QUARANTINE_PURCHASES_SQL = r"""
WITH tagged AS (
  SELECT *,
    CASE WHEN regexp_full_match(purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(replace(purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS ts
  FROM purchases
), reasoned AS (
  SELECT *, CASE
    WHEN product_id IS NULL OR product_category IS NULL OR price IS NULL OR purchase_probability IS NULL
         OR purchase_timestamp IS NULL THEN 'missing_field'
    WHEN price <= 0 THEN 'non_positive_price'
    WHEN ts IS NULL THEN 'bad_timestamp' END AS reason
  FROM tagged
)
SELECT transaction_id, product_id, product_category, price, discount, purchase_timestamp,
       purchase_probability, received_at, reason
FROM reasoned WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for the purchase-log quality report.
VALIDATE_PURCHASES_SQL = r"""
WITH t AS (
  SELECT *,
    purchase_timestamp IS NOT NULL AND NOT coalesce(
      regexp_full_match(purchase_timestamp, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
      AND try_strptime(replace(purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false) AS bad_ts
  FROM purchases
), c AS (
  SELECT
    count(*) FILTER (WHERE transaction_id IS NULL) AS null_transaction_id,
    count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
    count(*) FILTER (WHERE product_category IS NULL) AS null_category,
    count(*) FILTER (WHERE price IS NULL) AS null_price,
    count(*) FILTER (WHERE purchase_probability IS NULL) AS null_probability,
    count(*) FILTER (WHERE purchase_timestamp IS NULL) AS null_timestamp,
    count(*) FILTER (WHERE bad_ts) AS bad_timestamp,
    count(*) FILTER (WHERE price <= 0) AS non_positive_price,
    count(*) FILTER (WHERE discount < 0) AS negative_discount,
    count(*) FILTER (WHERE discount > price) AS discount_above_price,
    count(*) FILTER (WHERE purchase_probability < 0 OR purchase_probability > 1) AS probability_out_of_range,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchases)) AS repeated_row,
    CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS empty_table
  FROM t
)
SELECT rule, CAST(violations AS BIGINT) AS violations FROM c
UNPIVOT (violations FOR rule IN (null_transaction_id, null_product_id, null_category, null_price,
  null_probability, null_timestamp, bad_timestamp, non_positive_price, negative_discount,
  discount_above_price, probability_out_of_range, repeated_row, empty_table))
"""

__all__ = [
    "CLEAN_COLUMNS", "DataQualityError", "clean_purchases", "quarantine_purchases", "validate_purchases",
    "tag_purchases", "raw_from_clean", "ISO_DATETIME_PATTERN",
]
