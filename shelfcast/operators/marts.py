"""Daily and monthly roll-ups of cleaned purchases.

Each mart is one ``groupBy``. That by category adds up within each task before the
shuffle; that by product shuffles first, as its groups are small. Calendar parts are
derived from the grouping date, never carried through the aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.columns import is_holiday_season, is_weekend, log1p, weekday

CATEGORY_DAILY_COLUMNS = [
    "date", "category", "demand", "avg_price", "log_avg_price", "transaction_count", "avg_discount",
    "avg_discount_rate", "day_of_week", "month", "is_weekend", "is_holiday_season",
]
PRODUCT_DAILY_COLUMNS = [
    "date", "product_id", "category", "demand", "transaction_count", "avg_price", "avg_discount_rate",
    "revenue_proxy", "day_of_week", "month", "is_weekend",
]
PRODUCT_MONTHLY_COLUMNS = [
    "year", "month", "product_id", "category", "demand", "transaction_count", "avg_price", "revenue_proxy",
]

MART_SCHEMAS = {
    "category_daily": "date date, category string, demand double, avg_price double, log_avg_price double, transaction_count long, "
                      "avg_discount double, avg_discount_rate double, day_of_week int, month int, is_weekend int, is_holiday_season int",
    "product_daily": "date date, product_id string, category string, demand double, transaction_count long, avg_price double, "
                     "avg_discount_rate double, revenue_proxy double, day_of_week int, month int, is_weekend int",
    "product_monthly": "year int, month int, product_id string, category string, demand double, transaction_count long, "
                       "avg_price double, revenue_proxy double",
}


def _discount_rate(avg_discount: F.Column, avg_price: F.Column) -> F.Column:
    """clip(avg_discount / avg_price, 0, 1), 0 when the price is 0."""
    ratio = F.try_divide(avg_discount, avg_price)
    return F.when(avg_price == 0, F.lit(0.0)).otherwise(F.least(F.greatest(ratio, F.lit(0.0)), F.lit(1.0)))


def category_daily(clean: DataFrame) -> DataFrame:
    """Per (date, category): demand, mean price and discount, counts, calendar parts."""
    agg = clean.groupBy("date", "category").agg(
        F.sum("purchase_probability").alias("demand"),
        F.avg("effective_price").alias("avg_price"),
        F.count("transaction_id").alias("transaction_count"),
        F.avg("discount").alias("avg_discount"),
    )
    return (
        agg.withColumns(
            {
                "log_avg_price": log1p("avg_price"),
                "avg_discount_rate": _discount_rate(F.col("avg_discount"), F.col("avg_price")),
                "day_of_week": weekday("date"),
                "month": F.month("date").cast("int"),
            }
        )
        .withColumns({"is_weekend": is_weekend("day_of_week"), "is_holiday_season": is_holiday_season("month")})
        .select(*CATEGORY_DAILY_COLUMNS)
    )


def product_daily(clean: DataFrame) -> DataFrame:
    """Per (date, product, category): demand, counts, mean price, discount rate, revenue."""
    # Most groups are a row or two: summed before the shuffle they would fill each task's memory with its whole share of the log.
    agg = clean.repartition("date", "product_id", "category").groupBy("date", "product_id", "category").agg(
        F.sum("purchase_probability").alias("demand"),
        F.count("transaction_id").alias("transaction_count"),
        F.avg("effective_price").alias("avg_price"),
        F.avg("discount").alias("avg_discount"),
        F.sum("revenue_proxy").alias("revenue_proxy"),
    )
    return (
        agg.withColumns(
            {
                "avg_discount_rate": _discount_rate(F.col("avg_discount"), F.col("avg_price")),
                "day_of_week": weekday("date"),
                "month": F.month("date").cast("int"),
            }
        )
        .withColumn("is_weekend", is_weekend("day_of_week"))
        .select(*PRODUCT_DAILY_COLUMNS)
    )


def product_monthly(daily: DataFrame) -> DataFrame:
    """Roll the product-daily mart up to months; the price is a mean of daily means."""
    return (
        daily.withColumn("year", F.year("date").cast("int"))
        .groupBy("year", "month", "product_id", "category")
        .agg(
            F.sum("demand").alias("demand"),
            F.sum("transaction_count").alias("transaction_count"),
            F.avg("avg_price").alias("avg_price"),
            F.sum("revenue_proxy").alias("revenue_proxy"),
        )
        .select(*PRODUCT_MONTHLY_COLUMNS)
    )


MART_RULES = ["duplicate_key", "negative_demand", "non_positive_avg_price"]


def validate_category_daily(mart: DataFrame) -> DataFrame:
    """(rule, violations) for a category-daily mart: unique keys, demand >= 0, price > 0."""
    keys = mart.groupBy("date", "category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("demand") < 0).alias("neg"),
        F.count_if(F.col("avg_price") <= 0).alias("nonpos"),
    )
    totals = keys.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("duplicate_key"),
        F.coalesce(F.sum("neg"), F.lit(0)).cast("long").alias("negative_demand"),
        F.coalesce(F.sum("nonpos"), F.lit(0)).cast("long").alias("non_positive_avg_price"),
    )
    return totals.unpivot([], MART_RULES, "rule", "violations")


# Reference SQL (DuckDB) for the category-daily mart, over the cleaned purchases.
CATEGORY_DAILY_FROM_CLEAN_SQL = r"""
SELECT date, category, demand, avg_price, ln(1 + avg_price) AS log_avg_price, transaction_count,
       avg_discount,
       CASE WHEN avg_price = 0 THEN 0.0 ELSE least(greatest(avg_discount / avg_price, 0.0), 1.0) END
         AS avg_discount_rate,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN month(date) IN (11, 12) THEN 1 ELSE 0 END AS INTEGER) AS is_holiday_season
FROM (
  SELECT date, category, sum(purchase_probability) AS demand, avg(effective_price) AS avg_price,
         count(transaction_id) AS transaction_count, avg(discount) AS avg_discount
  FROM clean GROUP BY date, category
)
"""

# Reference SQL (DuckDB) for the product-daily mart, over the cleaned purchases.
PRODUCT_DAILY_FROM_CLEAN_SQL = r"""
SELECT date, product_id, category, demand, transaction_count, avg_price,
       CASE WHEN avg_price = 0 THEN 0.0 ELSE least(greatest(avg_discount / avg_price, 0.0), 1.0) END
         AS avg_discount_rate,
       revenue_proxy,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week, CAST(month(date) AS INTEGER) AS month,
       CAST(CASE WHEN isodow(date) - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend
FROM (
  SELECT date, product_id, category, sum(purchase_probability) AS demand,
         count(transaction_id) AS transaction_count, avg(effective_price) AS avg_price,
         avg(discount) AS avg_discount, sum(revenue_proxy) AS revenue_proxy
  FROM clean GROUP BY date, product_id, category
)
"""

# Reference SQL (DuckDB) for the product-monthly mart, over the product-daily mart.
PRODUCT_MONTHLY_FROM_DAILY_SQL = r"""
SELECT CAST(year(date) AS INTEGER) AS year, month, product_id, category, sum(demand) AS demand,
       CAST(sum(transaction_count) AS BIGINT) AS transaction_count, avg(avg_price) AS avg_price,
       sum(revenue_proxy) AS revenue_proxy
FROM product_daily GROUP BY 1, 2, 3, 4
"""
