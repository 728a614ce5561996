"""Forecast baselines, their accuracy and walk-forward backtests over the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.sql import with_views
from shelfcast.operators import forecast
from shelfcast.plans.panel import _PANEL, lagged, split_rows


def forecast_global_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_global_mean(split_rows(spark, data_dir)).select(*forecast.FORECAST_COLUMNS)


def forecast_series_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_series_mean(split_rows(spark, data_dir)).select(*forecast.FORECAST_COLUMNS)


def forecast_last_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_last_value(split_rows(spark, data_dir)).select(*forecast.FORECAST_COLUMNS)


def forecast_weekday_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.forecast_weekday_mean(split_rows(spark, data_dir)).select(*forecast.FORECAST_COLUMNS)


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.all_baselines(split_rows(spark, data_dir))


def baseline_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the four naive forecasters on the time-split hold-out."""
    return forecast.forecast_metrics(baseline_predictions(spark, data_dir), ["model"]).select(
        "model", "n", "n_positive", *forecast.METRIC_NAMES
    )


def forecast_metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.metrics_by_category(baseline_predictions(spark, data_dir))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.walk_forward_folds(lagged(spark, data_dir)).drop("m0")


def walk_forward_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = lagged(spark, data_dir)
    return forecast.walk_forward_baseline_backtest(rows, forecast.walk_forward_folds(rows))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_PREDICTIONS = """
WITH train AS (SELECT * FROM split WHERE split = 'train'), test AS (SELECT * FROM split WHERE split = 'test'),
g AS (SELECT avg(demand) AS gm FROM train),
sm AS (SELECT store_id, category, avg(demand) AS sm FROM train GROUP BY 1, 2),
wm AS (SELECT store_id, category, day_of_week, avg(demand) AS wm FROM train GROUP BY 1, 2, 3),
prev AS (SELECT store_id, category, position,
                lag(demand) OVER (PARTITION BY store_id, category ORDER BY position) AS pv FROM split)
SELECT 'global_mean' AS model, t.store_id, t.category, t.position, t.day, t.demand, g.gm AS prediction
FROM test t CROSS JOIN g
UNION ALL
SELECT 'series_mean', t.store_id, t.category, t.position, t.day, t.demand, coalesce(sm.sm, g.gm)
FROM test t LEFT JOIN sm USING (store_id, category) CROSS JOIN g
UNION ALL
SELECT 'last_value', t.store_id, t.category, t.position, t.day, t.demand, coalesce(prev.pv, sm.sm, g.gm)
FROM test t LEFT JOIN prev USING (store_id, category, position) LEFT JOIN sm USING (store_id, category) CROSS JOIN g
UNION ALL
SELECT 'weekday_mean', t.store_id, t.category, t.position, t.day, t.demand, coalesce(wm.wm, sm.sm, g.gm)
FROM test t LEFT JOIN wm USING (store_id, category, day_of_week) LEFT JOIN sm USING (store_id, category) CROSS JOIN g
"""


def metrics_sql(source: str, keys: str) -> str:
    """SQL of the accuracy metrics of ``source`` grouped by ``keys``."""
    return f"""
SELECT {keys}, count(*) AS n, count(*) FILTER (WHERE demand > 0) AS n_positive, sqrt(avg(e * e)) AS rmse,
  avg(abs(e)) AS mae,
  CASE WHEN var_pop(demand) * count(*) = 0 THEN CASE WHEN max(abs(e)) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) / (var_pop(demand) * count(*)) END AS r2,
  CASE WHEN count(*) FILTER (WHERE demand > 0) < 2 THEN NULL
       WHEN var_pop(demand) FILTER (WHERE demand > 0) * count(*) FILTER (WHERE demand > 0) = 0
         THEN CASE WHEN max(abs(e)) FILTER (WHERE demand > 0) = 0 THEN 1.0 ELSE 0.0 END
       ELSE 1 - sum(e * e) FILTER (WHERE demand > 0)
              / (var_pop(demand) FILTER (WHERE demand > 0) * count(*) FILTER (WHERE demand > 0)) END AS r2_positive,
  avg(abs(e) / demand) FILTER (WHERE demand > 0) AS mape,
  CASE WHEN sum(demand) <= 0 THEN NULL ELSE sum(abs(e)) / sum(demand) END AS wmape
FROM (SELECT *, greatest(prediction, 0.0) - demand AS e FROM {source}) GROUP BY {keys}
"""


_WITH_PREDICTIONS = _PANEL + [("preds", _PREDICTIONS)]


def _baseline_sql(model: str) -> str:
    return with_views(
        _WITH_PREDICTIONS,
        "SELECT store_id, category, CAST(position AS BIGINT) AS position, day, demand, prediction FROM preds "
        f"WHERE model = '{model}'",
    )


FORECAST_GLOBAL_MEAN_SQL = _baseline_sql("global_mean")
FORECAST_SERIES_MEAN_SQL = _baseline_sql("series_mean")
FORECAST_LAST_VALUE_SQL = _baseline_sql("last_value")
FORECAST_WEEKDAY_MEAN_SQL = _baseline_sql("weekday_mean")

BASELINE_FORECAST_METRICS_SQL = with_views(_WITH_PREDICTIONS, metrics_sql("preds", "model"))

FORECAST_METRICS_BY_CATEGORY_SQL = with_views(
    _WITH_PREDICTIONS + [("m", metrics_sql("preds", "model, category"))],
    "SELECT model, category, n, r2, wmape FROM m WHERE n >= 2",
)

_FOLDS = [
    ("months", "SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS month_rows, "
               "row_number() OVER (ORDER BY CAST(date_trunc('month', day) AS DATE)) AS month_no FROM lags GROUP BY 1"),
    ("params", "SELECT k, CAST(greatest(2, floor(m / (k + 1))) AS INTEGER) AS m0 FROM "
               "(SELECT m, greatest(1, least(4, m - 1)) AS k FROM (SELECT count(*) AS m FROM months))"),
    ("fold_stats", """
SELECT fold, m0,
  sum(CASE WHEN month_no <= m0 + fold THEN month_rows ELSE 0 END) AS train_rows,
  sum(CASE WHEN month_no = m0 + fold + 1 THEN month_rows ELSE 0 END) AS test_rows,
  max(CASE WHEN month_no = m0 + fold + 1 THEN month END) AS test_month
FROM (SELECT CAST(range AS INTEGER) AS fold, m0 FROM range(4), params WHERE range < k) CROSS JOIN months
GROUP BY fold, m0
"""),
    ("folds", "SELECT * FROM fold_stats WHERE test_month IS NOT NULL AND train_rows >= 20 AND test_rows >= 5"),
]

WALK_FORWARD_FOLDS_SQL = with_views(
    _PANEL[:2] + _FOLDS,
    "SELECT fold, CAST(train_rows AS BIGINT) AS train_rows, CAST(test_rows AS BIGINT) AS test_rows, test_month "
    "FROM folds",
)

WALK_FORWARD_BASELINE_BACKTEST_SQL = with_views(
    _PANEL[:2] + _FOLDS + [
        ("fr", """
SELECT f.fold, l.*, CASE WHEN m.month_no <= f.m0 + f.fold THEN 'train' ELSE 'test' END AS split
FROM lags l JOIN months m ON m.month = CAST(date_trunc('month', l.day) AS DATE)
JOIN folds f ON m.month_no <= f.m0 + f.fold + 1
"""),
        ("fp", """
WITH train AS (SELECT * FROM fr WHERE split = 'train'), test AS (SELECT * FROM fr WHERE split = 'test'),
g AS (SELECT fold, avg(demand) AS gm FROM train GROUP BY fold),
sm AS (SELECT fold, store_id, category, avg(demand) AS sm FROM train GROUP BY 1, 2, 3),
wm AS (SELECT fold, store_id, category, day_of_week, avg(demand) AS wm FROM train GROUP BY 1, 2, 3, 4)
SELECT t.fold, t.demand, coalesce(wm.wm, sm.sm, g.gm) AS prediction
FROM test t LEFT JOIN wm USING (fold, store_id, category, day_of_week) LEFT JOIN sm USING (fold, store_id, category)
LEFT JOIN g USING (fold)
"""),
        ("per_fold", metrics_sql("fp", "fold")),
    ],
    """
SELECT fold, n, rmse, mae, r2, wmape FROM per_fold
UNION ALL
SELECT NULL, CAST(sum(n) AS BIGINT), avg(rmse), avg(mae), avg(r2), avg(wmape) FROM per_fold
""",
)
