import pytest

from shelfcast.operators import forecast
from shelfcast.plans import forecasting as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.forecast_global_mean, jobs.FORECAST_GLOBAL_MEAN_SQL),
    (jobs.forecast_series_mean, jobs.FORECAST_SERIES_MEAN_SQL),
    (jobs.forecast_last_value, jobs.FORECAST_LAST_VALUE_SQL),
    (jobs.forecast_weekday_mean, jobs.FORECAST_WEEKDAY_MEAN_SQL),
    (jobs.baseline_forecast_metrics, jobs.BASELINE_FORECAST_METRICS_SQL),
    (jobs.forecast_metrics_by_category, jobs.FORECAST_METRICS_BY_CATEGORY_SQL),
    (jobs.walk_forward_folds, jobs.WALK_FORWARD_FOLDS_SQL),
    (jobs.walk_forward_baseline_backtest, jobs.WALK_FORWARD_BASELINE_BACKTEST_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def _metrics(spark, actual, predicted):
    df = spark.createDataFrame([(float(a), float(p)) for a, p in zip(actual, predicted)], "demand double, prediction double")
    return df.agg(*forecast.metric_columns()).first()


def test_metric_example(spark):
    m = _metrics(spark, [0, 2, 4], [-1, 3, 2])
    assert m["rmse"] == pytest.approx(1.290994, abs=1e-6)
    assert m["mae"] == pytest.approx(1.0)
    assert m["r2"] == pytest.approx(0.375)
    assert m["r2_positive"] == pytest.approx(-1.5)
    assert m["mape"] == pytest.approx(0.5)
    assert m["wmape"] == pytest.approx(0.5)


def test_metric_edge_cases(spark):
    constant_exact = _metrics(spark, [3, 3, 3], [3, 3, 3])
    assert constant_exact["r2"] == 1.0
    assert _metrics(spark, [3, 3, 3], [2, 3, 3])["r2"] == 0.0
    zeros = _metrics(spark, [0, 0], [1, 1])
    assert zeros["wmape"] is None and zeros["mape"] is None and zeros["r2_positive"] is None


def test_single_month_has_no_fold(spark):
    import datetime as dt

    rows = spark.createDataFrame(
        [(dt.date(2024, 1, 1 + i), 1.0) for i in range(25)], "day date, demand double"
    )
    assert forecast.walk_forward_folds(rows).count() == 0
