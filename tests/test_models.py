import datetime as dt
import math
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings
from shelfcast.operators import features, forecast, models
from shelfcast.operators.boosting import LEAF, BoostedTrees
from shelfcast.plans import forecasting, modeling, panel
from shelfcast.sources import storage

FAST = BoostingSettings(max_trees=8, step_size=0.3)


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 3)) * [1.0, 5.0, 0.1]
    y = 3 + x @ [1.5, -0.4, 8.0] + rng.normal(size=200)
    rows = spark.createDataFrame(
        [(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)], "a double, b double, c double, demand double"
    )
    fitted = models.fit_ridge(rows, ["a", "b", "c"], alpha=1.0)
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    w = np.linalg.solve(xc.T @ xc + np.eye(3), xc.T @ yc)
    b = y.mean() - x.mean(axis=0) @ w
    assert np.allclose(fitted.coefficients.toArray(), w, rtol=1e-6, atol=1e-8)
    assert fitted.intercept == pytest.approx(b, rel=1e-6)


def _training_inputs(spark, data_dir):
    rows = panel.split_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    cat_stats = panel.stats.category_stats(train)
    vocab = features.vocabulary_columns(panel.stats.category_vocabulary(train))
    return features.feature_matrix(rows, cat_stats, vocab), features.feature_names(vocab)


def test_boosted_model_is_deterministic_and_beats_global_mean(spark, sf_mid):
    matrix, names = _training_inputs(spark, sf_mid)
    train = matrix.filter(F.col("split") == "train")
    test = matrix.filter(F.col("split") == "test")
    a = models.predict(models.fit_boosted(train, names, FAST), test, names).select("store_id", "category", "position", "prediction")
    b = models.predict(models.fit_boosted(train.repartition(3), names, FAST), test, names).select(
        "store_id", "category", "position", "prediction")
    assert a.exceptAll(b).isEmpty()
    scored = a.join(test.select("store_id", "category", "position", "demand"), ["store_id", "category", "position"])
    model_wmape = scored.agg(*forecast.metric_columns()).first()["wmape"]
    baseline = forecast.forecast_global_mean(panel.split_rows(spark, sf_mid))
    base_wmape = baseline.agg(*forecast.metric_columns()).first()["wmape"]
    assert model_wmape < base_wmape


def test_model_with_default_settings_beats_the_weekday_mean(spark, sf_mid):
    trained, predictions = modeling.train_and_save(spark, sf_mid)
    found = predictions.agg(*forecast.metric_columns()).first()
    weekday = forecasting.forecast_weekday_mean(spark, sf_mid).agg(*forecast.metric_columns()).first()
    assert found["r2"] >= 0.30 and found["wmape"] < weekday["wmape"]
    assert 20 < storage.read_json(spark, f"{trained.folder}/metadata.json")["trees"] <= 500


def test_saved_model_reloads_and_predicts_identically(spark, sf_small):
    trained, predictions = modeling.train_and_save(spark, sf_small, FAST)
    reloaded = modeling.load_model(spark.newSession(), trained.folder)
    scenarios = spark.read.parquet(f"{sf_small}/pricing_scenarios.parquet")
    before = modeling.score_scenario_table(scenarios, trained)
    after = modeling.score_scenario_table(scenarios, reloaded)
    assert before.exceptAll(after).isEmpty() and before.count() == scenarios.count()
    assert before.filter(F.col("demand").isNull() | (F.col("demand") < 0)).isEmpty()
    assert before.filter((F.col("raw_prediction") <= 0) & (F.col("demand") != 0)).isEmpty()
    assert predictions.filter(F.col("prediction") < 0).isEmpty()


def test_feature_importance_ranks(spark, sf_small):
    ranked = modeling.feature_importance(spark, sf_small).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1)) and len(ranked) <= 10
    values = [r["importance"] for r in ranked]
    assert values == sorted(values, reverse=True) and all(v >= 0 for v in values)


def test_walk_forward_backtest_scores_every_fold(spark, sf_mid):
    result = {r["fold"]: r for r in modeling.walk_forward_backtest(spark, sf_mid).collect()}
    folds = {r["fold"]: r for r in forecasting.walk_forward_folds(spark, sf_mid).collect()}
    assert folds and set(result) == set(folds) | {None}
    for f, fold in folds.items():
        assert result[f]["n"] == fold["test_rows"]
        assert math.isfinite(result[f]["r2"]) and math.isfinite(result[f]["wmape"])
    baseline = {r["fold"]: r for r in forecasting.walk_forward_baseline_backtest(spark, sf_mid).collect()}
    assert result[None]["wmape"] <= baseline[None]["wmape"]
    assert result[None]["n"] == sum(fold["test_rows"] for fold in folds.values())


def test_backtest_fits_its_folds_at_the_same_time(spark, tmp_path, monkeypatch):
    days = [dt.datetime(2024, 1, 1) + dt.timedelta(days=i) for i in range(182)]
    rows = [(day, "s1", "Books", 20.0 + i % 5, 21.0, 1.0, 0.05, 3, float(i % 4), day.weekday(), day.month, int(day.weekday() > 4), 0)
            for i, day in enumerate(days)]
    spark.createDataFrame(rows, "date timestamp, store_id string, category string, price double, avg_price double, avg_discount double, "
                                "avg_discount_rate double, transaction_count long, demand double, day_of_week int, month int, is_weekend int, "
                                "is_holiday_season int").write.parquet(f"{tmp_path}/demand_history.parquet")
    together = threading.Barrier(4)

    def fit(train, names, settings, seed):
        together.wait(120)  # Breaks unless all four folds get here.
        return BoostedTrees([(0, 0, LEAF, 0.0, 0, 0, math.log(seed - settings.seed + 1), 0.0)])

    monkeypatch.setattr(models, "fit_boosted", fit)
    found = {r["fold"]: r for r in modeling.walk_forward_backtest(spark, str(tmp_path)).collect()}
    # Each fold is scored by its own model on its own month: March to June.
    for fold in range(4):
        month = [row[8] for row in rows if row[0].month == fold + 3]
        assert found[fold]["n"] == len(month)
        assert found[fold]["mae"] == pytest.approx(np.mean([abs(demand - fold - 1) for demand in month]))


def test_categories_that_differ_in_case_get_columns_of_their_own(spark):
    train = spark.createDataFrame([("Clothing",), ("clothing",), ("Books",)], "category string")
    columns = features.vocabulary_columns(panel.stats.category_vocabulary(train))
    assert {category for category, _ in columns} == {"Clothing", "clothing", "Books"}
    assert len({name.lower() for _, name in columns}) == 3


def test_new_data_in_a_folder_has_no_saved_model(spark, tmp_path):
    table = f"{tmp_path}/demand_history.parquet"
    spark.range(3).write.parquet(table)
    before = modeling._model_home(spark, str(tmp_path))
    assert modeling._model_home(spark, f"{tmp_path}/") == before
    spark.range(5).write.mode("append").parquet(table)
    assert modeling._model_home(spark, str(tmp_path)) != before
