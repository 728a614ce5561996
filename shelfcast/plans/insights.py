"""Dashboard jobs over the purchase marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import with_views
from shelfcast.operators import insights, marts
from shelfcast.operators.cleaning import CLEAN_PURCHASES_SQL
from shelfcast.plans.ingest import category_daily_mart, cleaned, product_daily_mart, product_monthly_mart, read_mart

DEFAULT_TREND_PRODUCT = "SKU-00-000000"
DEFAULT_TREND_CATEGORY = "Electronics"


def _daily(spark: SparkSession, data_dir: str, published: str | None) -> DataFrame:
    """The product-daily mart: the one published at a place, or built from the purchase log."""
    return read_mart(spark, published, "product_daily") if published else product_daily_mart(spark, data_dir)


def _monthly(spark: SparkSession, data_dir: str, published: str | None) -> DataFrame:
    return read_mart(spark, published, "product_monthly") if published else product_monthly_mart(spark, data_dir)


def top_products(spark: SparkSession, data_dir: str, top_n: int = 10, sort_by: str = "demand",
                 published: str | None = None) -> DataFrame:
    """Best sellers per category and month with their share of the top group."""
    return insights.top_products(_monthly(spark, data_dir, published), top_n, sort_by)


def top_products_yearly(spark: SparkSession, data_dir: str, top_n: int = 10, sort_by: str = "demand",
                        published: str | None = None) -> DataFrame:
    """Best sellers per category over each whole year."""
    return insights.top_products_yearly(_monthly(spark, data_dir, published), top_n, sort_by)


def top_products_summary(spark: SparkSession, data_dir: str, top_n: int = 10, published: str | None = None) -> DataFrame:
    """Totals, leader and leader share of each month's top products per category."""
    return insights.top_products_summary(top_products(spark, data_dir, top_n, published=published))


def dataset_profile(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    return insights.dataset_profile(_daily(spark, data_dir, published))


def discount_payoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether discounted purchases sell better than full-price ones of the same product and month, per category."""
    return insights.discount_payoff(cleaned(spark, data_dir))


def suggest_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.suggest_price_grid(category_daily_mart(spark, data_dir))


def approx_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.approx_price_grid(cleaned(spark, data_dir))


def available_periods(spark: SparkSession, data_dir: str, published: str | None = None) -> DataFrame:
    return insights.available_periods(_monthly(spark, data_dir, published))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    return insights.price_histogram(category_daily_mart(spark, data_dir), "avg_price", bins)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.monthly_revenue(cleaned(spark, data_dir))


def product_trend(spark: SparkSession, data_dir: str, product_id: str = DEFAULT_TREND_PRODUCT,
                  category: str = DEFAULT_TREND_CATEGORY, published: str | None = None) -> DataFrame:
    return insights.product_trend(_daily(spark, data_dir, published), product_id, category)


_CLEAN = ("clean", CLEAN_PURCHASES_SQL)
_DAILY = ("product_daily", marts.PRODUCT_DAILY_FROM_CLEAN_SQL)
_MONTHLY = ("monthly", marts.PRODUCT_MONTHLY_FROM_DAILY_SQL)
_CATEGORY_DAILY = ("category_daily", marts.CATEGORY_DAILY_FROM_CLEAN_SQL)

_TOP_PRODUCTS_BODY = """
SELECT category, year, month, CAST(rank AS INTEGER) AS rank, product_id, demand, transaction_count, avg_price,
       revenue_proxy,
       CASE WHEN sum(demand) OVER (PARTITION BY category, year, month) <= 0 THEN 0.0
            ELSE 100.0 * demand / sum(demand) OVER (PARTITION BY category, year, month) END AS share_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY category, year, month ORDER BY demand DESC, product_id) AS rank
  FROM monthly
) WHERE rank <= 10
"""

# Reference SQL (DuckDB): monthly top ten products per category.
TOP_PRODUCTS_SQL = with_views([_CLEAN, _DAILY, _MONTHLY], _TOP_PRODUCTS_BODY)

# Reference SQL (DuckDB): yearly top ten products per category.
TOP_PRODUCTS_YEARLY_SQL = with_views(
    [_CLEAN, _DAILY, _MONTHLY],
    """
SELECT category, year, CAST(rank AS INTEGER) AS rank, product_id, demand, transaction_count, avg_price,
       revenue_proxy,
       CASE WHEN sum(demand) OVER (PARTITION BY category, year) <= 0 THEN 0.0
            ELSE 100.0 * demand / sum(demand) OVER (PARTITION BY category, year) END AS share_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY category, year ORDER BY demand DESC, product_id) AS rank
  FROM (
    SELECT category, year, product_id, sum(demand) AS demand,
           CAST(sum(transaction_count) AS BIGINT) AS transaction_count, avg(avg_price) AS avg_price,
           sum(revenue_proxy) AS revenue_proxy
    FROM monthly GROUP BY category, year, product_id
  )
) WHERE rank <= 10
""",
)

# Reference SQL (DuckDB): headline figures of each month's top products.
TOP_PRODUCTS_SUMMARY_SQL = with_views(
    [_CLEAN, _DAILY, _MONTHLY, ("top", _TOP_PRODUCTS_BODY)],
    """
SELECT category, year, month, sum(demand) AS top_demand, CAST(sum(transaction_count) AS BIGINT) AS top_transactions,
       arg_min(product_id, rank) AS leader, arg_min(share_pct, rank) AS leader_share_pct
FROM top GROUP BY category, year, month
""",
)

# Reference SQL (DuckDB): one-row profile of the product-daily mart.
DATASET_PROFILE_SQL = with_views(
    [_CLEAN, _DAILY],
    """
SELECT count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       list_sort(list(DISTINCT category)) AS categories, avg(demand) AS mean_demand,
       avg(avg_price) AS mean_price, avg(CASE WHEN demand = 0 THEN 1.0 ELSE 0.0 END) AS zero_demand_share,
       count(DISTINCT product_id) AS products
FROM product_daily
""",
)

# Reference SQL (DuckDB): price grid from exact percentiles of daily average prices.
SUGGEST_PRICE_GRID_SQL = with_views(
    [_CLEAN, _CATEGORY_DAILY,
     ("q", "SELECT quantile_cont(avg_price, 0.05) AS p5, quantile_cont(avg_price, 0.95) AS p95 FROM category_daily")],
    """
SELECT p5, p95, lo, hi, CASE WHEN hi - lo > 200 THEN 25.0 ELSE 10.0 END AS step
FROM (SELECT p5, p95, greatest(1.0, 5.0 * floor(p5 / 5.0)) AS lo, 10.0 * ceil(p95 / 10.0) AS hi FROM q)
""",
)

# Reference SQL (DuckDB): periods present per category with product counts.
AVAILABLE_PERIODS_SQL = with_views(
    [_CLEAN, _DAILY, _MONTHLY],
    "SELECT category, year, month, count(DISTINCT product_id) AS products FROM monthly GROUP BY 1, 2, 3",
)

# Reference SQL (DuckDB): 30-bin histogram of daily average prices.
PRICE_HISTOGRAM_SQL = with_views(
    [_CLEAN, _CATEGORY_DAILY,
     ("b", "SELECT min(avg_price) AS lo, (max(avg_price) - min(avg_price)) / 30.0 AS w FROM category_daily"),
     ("edges", "SELECT CAST(range AS INTEGER) AS bin, lo + CAST(range - 1 AS DOUBLE) * w AS lower, "
               "lo + CAST(range AS DOUBLE) * w AS upper, w FROM range(1, 31), b")],
    """
SELECT bin, lower, upper, CAST(count(x) AS BIGINT) AS count
FROM edges LEFT JOIN (SELECT avg_price AS x FROM category_daily WHERE avg_price IS NOT NULL) v
  ON CASE WHEN w = 0 THEN bin = 1 ELSE x >= lower AND (bin = 30 OR x < upper) END
GROUP BY bin, lower, upper
""",
)

# Reference SQL (DuckDB): revenue per calendar month with empty months as 0.
MONTHLY_REVENUE_SQL = with_views(
    [_CLEAN,
     ("m", "SELECT last_day(date) AS month_end, sum(revenue_proxy) AS revenue FROM clean GROUP BY 1"),
     ("months", "SELECT CAST(last_day(unnest(generate_series(date_trunc('month', min(date)), "
                "date_trunc('month', max(date)), INTERVAL 1 MONTH))) AS DATE) AS month_end FROM clean")],
    """
SELECT months.month_end, coalesce(m.revenue, 0.0) AS revenue
FROM months LEFT JOIN m ON m.month_end = months.month_end
""",
)

# Reference SQL (DuckDB): daily series of the default product and category.
PRODUCT_TREND_SQL = with_views(
    [_CLEAN, _DAILY],
    f"""
SELECT date, demand, avg_price, transaction_count, revenue_proxy FROM product_daily
WHERE product_id = '{DEFAULT_TREND_PRODUCT}' AND category = '{DEFAULT_TREND_CATEGORY}'
ORDER BY date
""",
)

# Reference SQL (DuckDB): discounted against full-price purchases within each product and month.
DISCOUNT_PAYOFF_SQL = with_views([("clean", CLEAN_PURCHASES_SQL)], """
SELECT d.category, count(DISTINCT (d.product_id, d.year, d.month)) AS cells, count(*) AS discounted_rows,
  avg(d.purchase_probability) AS sale_rate, avg(f.sale_rate) AS full_price_sale_rate,
  avg(d.revenue_proxy) AS revenue, avg(f.revenue) AS full_price_revenue
FROM clean d JOIN (
  SELECT product_id, category, year, month, avg(purchase_probability) AS sale_rate, avg(revenue_proxy) AS revenue
  FROM clean WHERE NOT discount > 0 GROUP BY ALL
) f USING (product_id, category, year, month)
WHERE d.discount > 0 GROUP BY d.category
""")
