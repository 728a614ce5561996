"""Naive forecasters, accuracy metrics and walk-forward folds.

Every forecaster is fitted on train rows and adds ``prediction`` to test rows.
Fitted means are aggregates joined back by key; the global mean is one row.
Walk-forward folds become a group key, so all folds are fitted and scored in
one pass instead of a driver loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.columns import scalar_columns

SERIES = ["store_id", "category"]
FORECAST_COLUMNS = ["store_id", "category", "position", "day", "demand", "prediction"]
METRIC_NAMES = ["rmse", "mae", "r2", "r2_positive", "mape", "wmape"]


def _train_test(split: DataFrame) -> tuple[DataFrame, DataFrame]:
    return split.filter(F.col("split") == "train"), split.filter(F.col("split") == "test")


def _means(train: DataFrame, keys: list[str], name: str, group: list[str]) -> DataFrame:
    return train.groupBy(*group, *keys).agg(F.avg("demand").alias(name))


def forecast_global_mean(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Every test row gets the mean demand of all train rows (per ``group``, e.g. a fold)."""
    group = group or []
    train, test = _train_test(split)
    overall = _means(train, [], "_global", group)
    joined = test.join(overall, group, "left") if group else test.withColumns(scalar_columns(overall))
    return joined.withColumn("prediction", F.col("_global")).drop("_global")


def forecast_series_mean(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Series train mean, else the global train mean."""
    group = group or []
    train, test = _train_test(split)
    joined = _with_fallbacks(test, train, group)
    return joined.withColumn("prediction", F.coalesce("_series", "_global")).drop("_series", "_global")


def _with_fallbacks(test: DataFrame, train: DataFrame, group: list[str]) -> DataFrame:
    series = _means(train, SERIES, "_series", group)
    overall = _means(train, [], "_global", group)
    joined = test.join(series, group + SERIES, "left")
    return joined.join(overall, group, "left") if group else joined.withColumns(scalar_columns(overall))


def forecast_last_value(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Previous actual of the series over train and test rows; first rows fall back to train means."""
    group = group or []
    w = Window.partitionBy(*group, *SERIES).orderBy("position")
    with_prev = split.withColumn("_prev", F.lag("demand").over(w))
    train, test = _train_test(with_prev)
    joined = _with_fallbacks(test, train, group)
    return joined.withColumn("prediction", F.coalesce("_prev", "_series", "_global")).drop(
        "_prev", "_series", "_global"
    )


def forecast_weekday_mean(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Series train mean for the row's weekday, else the series mean, else the global mean."""
    group = group or []
    train, test = _train_test(split)
    weekday = _means(train, SERIES + ["day_of_week"], "_weekday", group)
    joined = _with_fallbacks(test.join(weekday, group + SERIES + ["day_of_week"], "left"), train, group)
    return joined.withColumn("prediction", F.coalesce("_weekday", "_series", "_global")).drop(
        "_weekday", "_series", "_global"
    )


BASELINES = {
    "global_mean": forecast_global_mean,
    "series_mean": forecast_series_mean,
    "last_value": forecast_last_value,
    "weekday_mean": forecast_weekday_mean,
}


def all_baselines(split: DataFrame, group: list[str] | None = None) -> DataFrame:
    """The four naive forecasts stacked, with a ``model`` column."""
    cols = (group or []) + FORECAST_COLUMNS
    frames = [fn(split, group).select(F.lit(name).alias("model"), *cols) for name, fn in BASELINES.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _r2(sse: Column, sst: Column, max_abs_error: Column) -> Column:
    return F.when(sst == 0, F.when(max_abs_error == 0, F.lit(1.0)).otherwise(F.lit(0.0))).otherwise(
        F.lit(1.0) - sse / sst
    )


def metric_columns() -> list[Column]:
    """Aggregates over rows with ``demand`` and ``prediction``; predictions are floored at 0 first."""
    y = F.col("demand")
    e = F.greatest(F.col("prediction"), F.lit(0.0)) - y
    pos = y > 0
    n = F.count(F.lit(1))
    n_pos = F.count_if(pos)
    sse = F.sum(e * e)
    sst = F.var_pop(y) * n
    pos_sse = F.sum(F.when(pos, e * e))
    pos_sst = F.var_pop(F.when(pos, y)) * n_pos
    total = F.sum(y)
    return [
        n.alias("n"),
        n_pos.alias("n_positive"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"),
        _r2(sse, sst, F.max(F.abs(e))).alias("r2"),
        F.when(n_pos < 2, F.lit(None).cast("double"))
        .otherwise(_r2(pos_sse, pos_sst, F.max(F.when(pos, F.abs(e)))))
        .alias("r2_positive"),
        F.avg(F.when(pos, F.abs(e) / y)).alias("mape"),
        F.when(total <= 0, F.lit(None).cast("double")).otherwise(F.sum(F.abs(e)) / total).alias("wmape"),
    ]


def forecast_metrics(predictions: DataFrame, keys: list[str]) -> DataFrame:
    """n, n_positive, rmse, mae, r2, r2_positive, mape and wmape per key."""
    return predictions.groupBy(*keys).agg(*metric_columns())


def metrics_by_category(predictions: DataFrame) -> DataFrame:
    """n, r2 and wmape per (model, category), for groups of at least two rows."""
    return forecast_metrics(predictions, ["model", "category"]).filter(F.col("n") >= 2).select(
        "model", "category", "n", "r2", "wmape"
    )


def month_index(rows: DataFrame) -> DataFrame:
    """Distinct calendar months of ``day`` numbered from 1, with row counts (one row per month)."""
    months = rows.groupBy(F.trunc("day", "month").alias("month")).agg(F.count(F.lit(1)).alias("month_rows"))
    return months.withColumn("month_no", F.row_number().over(Window.orderBy("month")))


def _fold_range(first: Column, last: Column) -> Column:
    """Fold numbers first..last as an array; empty when first > last or either is NULL."""
    return F.when(first <= last, F.sequence(first.cast("int"), last.cast("int"))).otherwise(
        F.array().cast("array<int>"))


def walk_forward_folds(rows: DataFrame, n_folds: int = 4, min_train: int = 20, min_test: int = 5) -> DataFrame:
    """Expanding monthly folds: fold f trains on the first m0 + f months and tests on the next.

    k = max(1, min(n_folds, M - 1)) and m0 = max(2, M // (k + 1)); folds without
    a test month or with too few rows are absent. Everything here is one row per
    month or per fold.
    """
    months = month_index(rows)
    total = months.agg(F.count(F.lit(1)).alias("m"))
    k = F.greatest(F.lit(1), F.least(F.lit(n_folds), F.col("m") - 1))
    params = total.select(k.alias("k"), F.greatest(F.lit(2), F.floor(F.col("m") / (k + 1))).cast("int").alias("m0"))
    # A month belongs to every fold whose test month is at or after it: folds
    # max(0, month_no - m0 - 1) .. k - 1, generated per month instead of joined.
    p = scalar_columns(params)
    member_of = _fold_range(F.greatest(F.lit(0), F.col("month_no") - p["m0"] - 1), p["k"] - 1)
    last_train = F.col("m0") + F.col("fold")
    per_fold = months.select("*", F.explode(member_of).alias("fold"), p["m0"].alias("m0")).groupBy("fold", "m0").agg(
        F.sum(F.when(F.col("month_no") <= last_train, F.col("month_rows")).otherwise(0)).alias("train_rows"),
        F.sum(F.when(F.col("month_no") == last_train + 1, F.col("month_rows")).otherwise(0)).alias("test_rows"),
        F.max(F.when(F.col("month_no") == last_train + 1, F.col("month"))).alias("test_month"),
    )
    return per_fold.filter(
        F.col("test_month").isNotNull() & (F.col("train_rows") >= min_train) & (F.col("test_rows") >= min_test)
    ).select("fold", F.col("train_rows").cast("long"), F.col("test_rows").cast("long"), "test_month", "m0")


def fold_rows(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """Each row once per fold it belongs to, with ``split`` set to that fold's role.

    The fold table has at most ``n_folds`` rows, so it is broadcast; the
    non-equi join multiplies rows by at most the number of folds.
    """
    months = month_index(rows).select("month", "month_no")
    numbered = rows.withColumn("month", F.trunc("day", "month")).join(F.broadcast(months), "month")
    last_train = F.col("m0") + F.col("fold")
    joined = numbered.join(
        F.broadcast(folds.select("fold", "m0")), F.col("month_no") <= last_train + 1, "inner"
    )
    return joined.withColumn(
        "split", F.when(F.col("month_no") <= last_train, F.lit("train")).otherwise(F.lit("test"))
    ).drop("month", "month_no", "m0")


def fold_summary(per_fold: DataFrame) -> DataFrame:
    """Fold rows plus one row with fold NULL: unweighted means over folds, total n."""
    summary = per_fold.agg(
        F.sum("n").cast("long").alias("n"),
        F.avg("rmse").alias("rmse"),
        F.avg("mae").alias("mae"),
        F.avg("r2").alias("r2"),
        F.avg("wmape").alias("wmape"),
    ).select(F.lit(None).cast("int").alias("fold"), "n", "rmse", "mae", "r2", "wmape")
    return per_fold.select("fold", "n", "rmse", "mae", "r2", "wmape").unionByName(summary)


def walk_forward_baseline_backtest(rows: DataFrame, folds: DataFrame) -> DataFrame:
    """The weekday-mean forecaster fitted and scored on every fold at once."""
    by_fold = fold_rows(rows, folds)
    predictions = forecast_weekday_mean(by_fold, group=["fold"])
    return fold_summary(forecast_metrics(predictions, ["fold"]))
