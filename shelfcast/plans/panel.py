"""Jobs over the delivered demand panel: checks, lag features, splits, fitted
statistics, scenario context and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.sql import with_views
from shelfcast.operators import context, features, panel, stats
from shelfcast.operators.cleaning import CLEAN_PURCHASES_SQL
from shelfcast.operators.marts import PRODUCT_DAILY_FROM_CLEAN_SQL
from shelfcast.plans.ingest import product_daily_mart
from shelfcast.session import materialize
from shelfcast.sources.tables import read_demand_history, read_scenarios


def conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.conform_demand_history(read_demand_history(spark, data_dir))


def lagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed panel rows with positions and lag features, written once to the checkpoint folder."""
    return materialize(panel.demand_lags(conformed(spark, data_dir)))


def split_rows(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    """Every panel row with its lag features and its time-split label.

    The lagged panel is materialised, so statistics, features and forecasts
    that all branch from it scan the written copy instead of recomputing the
    lag windows; the split itself is two filters and a window over one day.
    """
    return panel.time_split(lagged(spark, data_dir), test_size)


def fitted(table: DataFrame, name: str) -> DataFrame:
    """A fitted statistics table written once to the shared folder.

    Statistics feed several branches of one job (joins, fallback subqueries,
    saved side tables); reading the small written copy keeps each branch from
    repeating the fit and its sorts.
    """
    return materialize(table, f"fitted/{name}")


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_rows(spark, data_dir).filter(F.col("split") == "train")


def conform_demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with optional fields filled by their training defaults."""
    return conformed(spark, data_dir).select(*panel.CONFORMED_COLUMNS)


def validate_demand_history(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return panel.validate_demand_history(read_demand_history(spark, data_dir), strict)


def demand_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return lagged(spark, data_dir).select(*panel.LAG_COLUMNS)


def latest_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.latest_lags(conformed(spark, data_dir)).select(
        "store_id", "category", "last_day", "demand_lag1", "demand_roll7_mean"
    )


def time_split(spark: SparkSession, data_dir: str, test_size: float = 0.2) -> DataFrame:
    return split_rows(spark, data_dir, test_size).select("store_id", "category", "position", "day", "demand", "split")


def random_split(spark: SparkSession, data_dir: str, seed: int = 42, test_size: float = 0.2) -> DataFrame:
    return panel.random_split(lagged(spark, data_dir), seed, test_size).select(
        "store_id", "category", "position", "split"
    )


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return panel.split_profile(split_rows(spark, data_dir))


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.category_stats(train_rows(spark, data_dir))


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.category_vocabulary(train_rows(spark, data_dir))


def fit_price_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fit_price_rules(train_rows(spark, data_dir))


def fit_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.fit_elasticity(train_rows(spark, data_dir), ["category"]).drop("days")


def product_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elasticity per (product, category) over the product-daily mart of the purchase log."""
    return stats.fit_elasticity(product_daily_mart(spark, data_dir), ["product_id", "category"], price="avg_price",
                                daily_keys=True)


def relative_price(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = split_rows(spark, data_dir)
    return context.relative_price(rows, stats.category_stats(rows.filter(F.col("split") == "train"))).select(
        "store_id", "category", "position", "price", "price_vs_category_median"
    )


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    train = train_rows(spark, data_dir)
    return fitted(stats.category_stats(train), "category_stats"), fitted(stats.fit_price_rules(train), "price_rules")


def power_law_context(spark: SparkSession, data_dir: str) -> DataFrame:
    cat_stats, _ = _fitted(spark, data_dir)
    return context.power_law_context(read_scenarios(spark, data_dir), cat_stats)


def price_context(spark: SparkSession, data_dir: str) -> DataFrame:
    cat_stats, rules = _fitted(spark, data_dir)
    return context.price_context(read_scenarios(spark, data_dir), cat_stats, rules)


def calibrate_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    train = train_rows(spark, data_dir)
    elasticity = fitted(stats.fit_elasticity(train, ["category"]), "elasticity")
    return context.calibrate_demand(
        read_scenarios(spark, data_dir), elasticity, fitted(stats.category_stats(train), "category_stats"))


def complete_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    cat_stats, rules = _fitted(spark, data_dir)
    return context.complete_scenarios(read_scenarios(spark, data_dir), cat_stats, rules)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of every panel row, with one indicator per training category."""
    rows = split_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    vocab = features.vocabulary_columns(stats.category_vocabulary(train))
    return features.feature_matrix(rows, fitted(stats.category_stats(train), "category_stats"), vocab).drop("day")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB). Views build on each other in the order below.

CONFORMED_SQL = """
SELECT CAST(date AS DATE) AS day, store_id, category, coalesce(price, avg_price) AS price, avg_price,
  coalesce(avg_discount_rate,
    CASE WHEN avg_discount IS NOT NULL AND coalesce(price, avg_price) > 0
         THEN least(greatest(avg_discount / coalesce(price, avg_price), 0.0), 1.0) ELSE 0.0 END) AS avg_discount_rate,
  coalesce(transaction_count, 1) AS transaction_count, demand, day_of_week, month, is_weekend,
  CAST(coalesce(is_holiday_season, CASE WHEN month IN (11, 12) THEN 1 ELSE 0 END) AS INTEGER) AS is_holiday_season,
  date
FROM demand_history
"""

LAGS_SQL = """
SELECT *,
  CASE WHEN position = 1 THEN series_mean ELSE lag(demand) OVER w END AS demand_lag1,
  CASE WHEN position = 1 THEN series_mean
       ELSE avg(demand) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) END AS demand_roll7_mean
FROM (
  SELECT *, row_number() OVER w AS position, avg(demand) OVER (PARTITION BY store_id, category) AS series_mean
  FROM conformed
  WINDOW w AS (PARTITION BY store_id, category ORDER BY day, demand, date, price, avg_price, avg_discount_rate,
               transaction_count, is_holiday_season, day_of_week, month, is_weekend)
)
WINDOW w AS (PARTITION BY store_id, category ORDER BY position)
"""

SPLIT_SQL = """
SELECT *, CASE WHEN row_number() OVER (ORDER BY day DESC, store_id DESC, category DESC, demand DESC, position DESC)
                    <= greatest(1, floor(count(*) OVER () * 0.2)) THEN 'test' ELSE 'train' END AS split
FROM lags
"""

STATS_SQL = """
SELECT category, count(*) AS rows, median(price) AS median_price, avg(avg_discount_rate) AS mean_discount_rate,
       avg(transaction_count) AS mean_transaction_count, avg(demand) AS mean_demand
FROM split WHERE split = 'train' GROUP BY ROLLUP (category)
"""

RULES_SQL = """
SELECT category, median(price) AS median_price, avg(avg_discount_rate) AS mean_discount_rate,
  avg(transaction_count) AS mean_transaction_count,
  CASE WHEN ok THEN ds ELSE 0.0 END AS discount_slope, CASE WHEN ok THEN di ELSE avg(avg_discount_rate) END AS discount_intercept,
  CASE WHEN ok THEN ts ELSE 0.0 END AS txn_slope, CASE WHEN ok THEN ti ELSE avg(transaction_count) END AS txn_intercept
FROM (
  SELECT *, count(x) OVER c >= 8 AND coalesce(stddev_samp(x) OVER c > 1e-6, false) AS ok,
    regr_slope(avg_discount_rate, x) OVER c AS ds, regr_intercept(avg_discount_rate, x) OVER c AS di,
    regr_slope(transaction_count, x) OVER c AS ts, regr_intercept(transaction_count, x) OVER c AS ti
  FROM (SELECT *, ln(1 + price) AS x FROM split WHERE split = 'train')
  WINDOW c AS (PARTITION BY category)
) GROUP BY category, ok, ds, di, ts, ti
"""

ELASTICITY_SQL = """
SELECT category, coalesce(median(p), 1.0) AS median_price, coalesce(avg(d), 1.0) AS mean_demand,
  CASE WHEN count(x) >= 10 AND coalesce(stddev_samp(x) > 1e-6, false)
       THEN least(greatest(regr_slope(y, x), -1.5), 0.05) ELSE -0.35 END AS demand_elasticity
FROM (
  SELECT category,
    CASE WHEN price > 0 AND demand >= 0 THEN ln(1 + price) END AS x,
    CASE WHEN price > 0 AND demand >= 0 THEN ln(1 + demand) END AS y,
    CASE WHEN price > 0 AND demand >= 0 THEN price END AS p,
    CASE WHEN price > 0 AND demand >= 0 THEN demand END AS d
  FROM split WHERE split = 'train'
) GROUP BY category
"""

VOCABULARY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY CASE category WHEN 'Books' THEN 1 WHEN 'Clothing' THEN 2
         WHEN 'Electronics' THEN 3 WHEN 'Home & Kitchen' THEN 4 ELSE 5 END, category) AS INTEGER) AS position,
       category, 'category_' || replace(replace(category, ' ', '_'), '&', 'and') AS column_name
FROM (SELECT DISTINCT category FROM split WHERE split = 'train')
"""

_PANEL = [("conformed", CONFORMED_SQL), ("lags", LAGS_SQL), ("split", SPLIT_SQL)]
_FITTED = _PANEL + [
    ("stats", STATS_SQL),
    ("overall", "SELECT * FROM stats WHERE category IS NULL"),
    ("rules", RULES_SQL),
    ("elasticity", ELASTICITY_SQL),
]

CONFORM_DEMAND_HISTORY_SQL = with_views(
    _PANEL[:1],
    "SELECT day, store_id, category, price, avg_price, avg_discount_rate, transaction_count, demand, day_of_week, "
    "month, is_weekend, is_holiday_season FROM conformed",
)

VALIDATE_DEMAND_HISTORY_SQL = """
SELECT rule, CAST(violations AS BIGINT) AS violations FROM (
  SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT CAST(date AS DATE), store_id, category FROM demand_history))
           AS duplicate_key,
         count(*) FILTER (WHERE demand < 0) AS negative_demand,
         count(*) FILTER (WHERE avg_price <= 0) AS non_positive_avg_price,
         count(*) FILTER (WHERE price IS NULL) AS null_price,
         CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS empty_table
  FROM demand_history
) UNPIVOT (violations FOR rule IN (duplicate_key, negative_demand, non_positive_avg_price, null_price, empty_table))
"""

DEMAND_LAGS_SQL = with_views(
    _PANEL[:2],
    "SELECT store_id, category, CAST(position AS BIGINT) AS position, day, demand, demand_lag1, demand_roll7_mean "
    "FROM lags",
)

LATEST_LAGS_SQL = with_views(
    _PANEL[:2],
    """
SELECT store_id, category, arg_max(day, position) AS last_day, arg_max(demand, position) AS demand_lag1,
       avg(demand) FILTER (WHERE position > n - 7) AS demand_roll7_mean
FROM (SELECT *, count(*) OVER (PARTITION BY store_id, category) AS n FROM lags)
GROUP BY store_id, category
""",
)

TIME_SPLIT_SQL = with_views(
    _PANEL, "SELECT store_id, category, CAST(position AS BIGINT) AS position, day, demand, split FROM split"
)

SPLIT_PROFILE_SQL = with_views(
    _PANEL,
    """
SELECT count(*) FILTER (WHERE split = 'train') AS train_rows, count(*) FILTER (WHERE split = 'test') AS test_rows,
       min(day) FILTER (WHERE split = 'test') AS test_start, max(day) FILTER (WHERE split = 'test') AS test_end,
       CAST(count(*) FILTER (WHERE split = 'test' AND demand = 0) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE split = 'test'), 0) AS zero_share_test
FROM split
""",
)

CATEGORY_STATS_SQL = with_views(_FITTED[:4], "SELECT * FROM stats")
CATEGORY_VOCABULARY_SQL = with_views(_PANEL, VOCABULARY_SQL)
FIT_PRICE_RULES_SQL = with_views(_FITTED, "SELECT * FROM rules")
FIT_ELASTICITY_SQL = with_views(_FITTED, "SELECT * FROM elasticity")

RELATIVE_PRICE_SQL = with_views(
    _FITTED,
    """
SELECT s.store_id, s.category, CAST(s.position AS BIGINT) AS position, s.price,
       s.price / CASE WHEN coalesce(c.median_price, o.median_price) IS NULL
                        OR coalesce(c.median_price, o.median_price) <= 0 THEN 1.0
                      ELSE coalesce(c.median_price, o.median_price) END AS price_vs_category_median
FROM split s LEFT JOIN (SELECT * FROM stats WHERE category IS NOT NULL) c ON c.category = s.category CROSS JOIN overall o
""",
)

_SCENARIO_STATS = """
SELECT sc.*, coalesce(c.median_price, o.median_price) AS med,
       coalesce(c.mean_discount_rate, o.mean_discount_rate, 0.08) AS mdr,
       coalesce(c.mean_transaction_count, o.mean_transaction_count, 2.0) AS mtc,
       coalesce(c.mean_demand, o.mean_demand) AS mdem,
       r.discount_slope, r.discount_intercept, r.txn_slope, r.txn_intercept
FROM pricing_scenarios sc
LEFT JOIN (SELECT * FROM stats WHERE category IS NOT NULL) c ON c.category = sc.category
CROSS JOIN overall o
LEFT JOIN rules r ON r.category = sc.category
"""

_POWER_LAW = """
SELECT *,
  CASE WHEN med IS NOT NULL AND med > 0 THEN least(greatest(mdr * pow(med / greatest(price, 1.0), 0.55), 0.0), 0.45)
       ELSE mdr END AS law_rate,
  CASE WHEN med IS NOT NULL AND med > 0 THEN least(greatest(mtc * pow(med / greatest(price, 1.0), 0.35), 1.0), 25.0)
       ELSE mtc END AS law_count,
  discount_slope * ln(1 + greatest(price, 0.0)) + discount_intercept AS rule_rate,
  txn_slope * ln(1 + greatest(price, 0.0)) + txn_intercept AS rule_count
FROM scenario_stats
"""

_CONTEXT = """
SELECT *,
  CASE WHEN rule_rate IS NOT NULL AND isfinite(rule_rate) THEN least(greatest(rule_rate, 0.0), 0.45)
       ELSE law_rate END AS ctx_rate,
  CASE WHEN rule_count IS NOT NULL AND isfinite(rule_count) THEN least(greatest(rule_count, 1.0), 25.0)
       ELSE law_count END AS ctx_count
FROM power_law
"""

_SCENARIOS = _FITTED + [("scenario_stats", _SCENARIO_STATS), ("power_law", _POWER_LAW), ("ctx", _CONTEXT)]

POWER_LAW_CONTEXT_SQL = with_views(
    _SCENARIOS, "SELECT scenario_id, law_rate AS discount_rate, CAST(law_count AS DOUBLE) AS transaction_count FROM ctx"
)
PRICE_CONTEXT_SQL = with_views(
    _SCENARIOS, "SELECT scenario_id, ctx_rate AS discount_rate, CAST(ctx_count AS DOUBLE) AS transaction_count FROM ctx"
)

CALIBRATION_VIEW = """
SELECT sc.*, coalesce(e.median_price, o.median_price) AS el_median, coalesce(e.demand_elasticity, -0.35) AS el_beta,
       coalesce(e.mean_demand, o.mean_demand) AS el_mean
FROM pricing_scenarios sc LEFT JOIN elasticity e ON e.category = sc.category CROSS JOIN overall o
"""


def calibrated_sql(raw: str, price: str, median: str = "el_median", beta: str = "el_beta") -> str:
    """SQL text of the calibration formula."""
    return (
        f"CASE WHEN {raw} <= 0 OR {median} IS NULL OR {median} <= 0 THEN greatest({raw}, 0.0) "
        f"ELSE {raw} * pow(least(greatest(pow(greatest({price}, 1.0) / {median}, {beta}), 0.25), 2.5), 0.55) END"
    )


CALIBRATE_DEMAND_SQL = with_views(
    _FITTED + [("cal", CALIBRATION_VIEW)],
    f"SELECT scenario_id, el_mean AS raw_demand, {calibrated_sql('el_mean', 'price')} AS demand FROM cal",
)

COMPLETE_SCENARIOS_SQL = with_views(
    _SCENARIOS,
    """
SELECT scenario_id, category, price, day_of_week, month, coalesce(discount_rate, ctx_rate) AS discount_rate,
  coalesce(CAST(transaction_count AS DOUBLE), ctx_count) AS transaction_count,
  CAST(coalesce(is_weekend, CASE WHEN day_of_week >= 5 THEN 1 ELSE 0 END) AS INTEGER) AS is_weekend,
  CAST(coalesce(is_holiday_season, CASE WHEN month IN (11, 12) THEN 1 ELSE 0 END) AS INTEGER) AS is_holiday_season,
  coalesce(demand_lag1, mdem) AS demand_lag1, coalesce(demand_roll7_mean, demand_lag1, mdem) AS demand_roll7_mean
FROM ctx
""",
)


def feature_matrix_sql(categories: list[tuple[str, str]]) -> str:
    """Reference SQL (DuckDB) of the feature table for a given vocabulary."""
    indicators = ", ".join(
        f"CASE WHEN s.category = '{cat.replace(chr(39), chr(39) * 2)}' THEN 1.0 ELSE 0.0 END AS {name}"
        for cat, name in categories
    )
    return with_views(
        _FITTED,
        f"""
SELECT s.store_id, s.category, CAST(s.position AS BIGINT) AS position, s.split, s.demand, s.price,
  ln(1 + s.price) AS log_price,
  s.price / CASE WHEN coalesce(c.median_price, o.median_price) IS NULL
                   OR coalesce(c.median_price, o.median_price) <= 0 THEN 1.0
                 ELSE coalesce(c.median_price, o.median_price) END AS price_vs_category_median,
  s.avg_discount_rate AS discount_rate, CAST(s.transaction_count AS DOUBLE) AS transaction_count,
  CAST(s.day_of_week AS DOUBLE) AS day_of_week, CAST(s.month AS DOUBLE) AS month,
  CAST(s.is_weekend AS DOUBLE) AS is_weekend, CAST(s.is_holiday_season AS DOUBLE) AS is_holiday_season,
  sin(2 * pi() * s.day_of_week / 7) AS dow_sin, cos(2 * pi() * s.day_of_week / 7) AS dow_cos,
  sin(2 * pi() * (s.month - 1) / 12) AS month_sin, cos(2 * pi() * (s.month - 1) / 12) AS month_cos,
  s.demand_lag1, s.demand_roll7_mean, {indicators}
FROM split s LEFT JOIN (SELECT * FROM stats WHERE category IS NOT NULL) c ON c.category = s.category
CROSS JOIN overall o
""",
    )


# Indicator columns of the categories present in the panel tables.
PANEL_CATEGORIES = [
    ("Books", "category_Books"),
    ("Clothing", "category_Clothing"),
    ("Electronics", "category_Electronics"),
    ("Home & Kitchen", "category_Home_and_Kitchen"),
    ("Sports & Outdoors", "category_Sports_and_Outdoors"),
    ("Toys & Games", "category_Toys_and_Games"),
]
FEATURE_MATRIX_SQL = feature_matrix_sql(PANEL_CATEGORIES)

# Views of the product-daily mart built from the raw log, for SQL over products.
PRODUCT_DAILY_VIEWS = [("clean", CLEAN_PURCHASES_SQL), ("product_daily", PRODUCT_DAILY_FROM_CLEAN_SQL)]

# Reference SQL (DuckDB): elasticity per product over the product-daily mart.
PRODUCT_ELASTICITY_SQL = with_views(
    PRODUCT_DAILY_VIEWS,
    """
SELECT product_id, category, count(x) AS days, coalesce(median(p), 1.0) AS median_price,
  coalesce(avg(d), 1.0) AS mean_demand,
  CASE WHEN count(x) >= 10 AND coalesce(stddev_samp(x) > 1e-6, false)
       THEN least(greatest(regr_slope(y, x), -1.5), 0.05) ELSE -0.35 END AS demand_elasticity
FROM (
  SELECT product_id, category,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN ln(1 + avg_price) END AS x,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN ln(1 + demand) END AS y,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN avg_price END AS p,
    CASE WHEN avg_price > 0 AND demand >= 0 THEN demand END AS d
  FROM product_daily
) GROUP BY product_id, category
""",
)
