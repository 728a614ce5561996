"""Model jobs: train, save, reload and score the demand model; ridge baseline;
the whole forecast benchmark and the walk-forward backtest of the model.

A trained model lives in its own run folder: the boosted trees, the category
statistics, price rules and elasticities it was fitted with, and a JSON
metadata file with the feature list, vocabulary and training metrics. A small
pointer file, written last, names the latest complete folder for a data set,
so a reader never sees a half-written model.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings
from shelfcast.functions.columns import scalar_columns
from shelfcast.operators import context, features, forecast, models, stats
from shelfcast.operators.boosting import BoostedTrees
from shelfcast.operators.panel import conform_demand_history, demand_lags, time_split
from shelfcast.plans.ingest import build_category_daily_mart
from shelfcast.plans.panel import conformed, fitted, split_rows
from shelfcast.session import checkpoint_root, materialize, new_run_folder
from shelfcast.sources.storage import fingerprint, path_exists, read_json, read_text, write_json, write_table, write_text
from shelfcast.sources.tables import read_scenarios, table_path

FORECAST_COLUMNS = forecast.FORECAST_COLUMNS


@dataclass
class TrainedModel:
    folder: str
    model: BoostedTrees
    feature_names: list[str]
    vocabulary: list[tuple[str, str]]
    stats: DataFrame
    price_rules: DataFrame
    elasticity: DataFrame


def _model_home(spark: SparkSession, data_dir: str) -> str:
    """Where the pointer to the latest model stands; new data in the same folder has a new place."""
    home = data_dir.rstrip("/")
    state = fingerprint(spark, table_path(home, "demand_history"))
    key = hashlib.sha1(f"{home} {state}".encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/shelfcast/models/{key}"


def _feature_tables(train: DataFrame) -> tuple[DataFrame, list[tuple[str, str]]]:
    """Category statistics (written once) and indicator columns: what the feature matrix needs."""
    return fitted(stats.category_stats(train), "category_stats"), features.vocabulary_columns(
        stats.category_vocabulary(train))


def _fitted_tables(train: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, list[tuple[str, str]]]:
    cat_stats = fitted(stats.category_stats(train), "category_stats")
    rules = fitted(stats.fit_price_rules(train), "price_rules")
    elasticity = fitted(stats.fit_elasticity(train, ["category"]).drop("days"), "elasticity")
    vocab = features.vocabulary_columns(stats.category_vocabulary(train))
    return cat_stats, rules, elasticity, vocab


def train_and_save(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()
                   ) -> tuple[TrainedModel, DataFrame]:
    """Fit the demand model on the delivered panel and make it the data's latest; returns it and its test predictions."""
    trained, predictions = fit_and_save(split_rows(spark, data_dir), data_dir, settings)
    write_text(spark, f"{_model_home(spark, data_dir)}/LATEST", trained.folder)
    return trained, predictions.select(*FORECAST_COLUMNS)


def fit_and_save(rows: DataFrame, source: str, settings: BoostingSettings = BoostingSettings()) -> tuple[TrainedModel, DataFrame]:
    """Fit on the train rows of a split panel and save the model with its tables; returns it and the scored test rows."""
    spark = rows.sparkSession
    train = rows.filter(F.col("split") == "train")
    cat_stats, rules, elasticity, vocab = _fitted_tables(train)
    names = features.feature_names(vocab)
    matrix = features.feature_matrix(rows, cat_stats, vocab).persist()
    try:
        model = models.fit_boosted(matrix.filter(F.col("split") == "train"), names, settings)
        folder = new_run_folder(spark, "demand_model")
        model.save(spark, f"{folder}/model")
        for name, table in (("category_stats", cat_stats), ("price_rules", rules), ("elasticity", elasticity)):
            write_table(table, f"{folder}/{name}")
        test = matrix.filter(F.col("split") == "test")
        predicted = models.predict(model, test, names).select(*FORECAST_COLUMNS, "demand_lag1", "demand_roll7_mean")
        write_table(predicted, f"{folder}/test_predictions")
    finally:
        matrix.unpersist()
    predictions = spark.read.parquet(f"{folder}/test_predictions")
    metrics = forecast.forecast_metrics(predictions.withColumn("model", F.lit("model")), ["model"]).first()
    write_json(spark, f"{folder}/metadata.json", {
        "data_dir": source,
        "features": names,
        "vocabulary": [list(v) for v in vocab],
        "metrics": {k: metrics[k] for k in ["n", "n_positive", *forecast.METRIC_NAMES]},
        "settings": settings.__dict__,
        "trees": model.tree_count,
        "trained_at": dt.datetime.now(dt.timezone.utc).isoformat(),
    })
    return TrainedModel(folder, model, names, vocab, cat_stats, rules, elasticity), predictions


def load_model(spark: SparkSession, folder: str) -> TrainedModel:
    """Read a saved model folder back (works in any session on the same file system)."""
    meta = read_json(spark, f"{folder}/metadata.json")
    return TrainedModel(
        folder=folder,
        model=BoostedTrees.load(spark, f"{folder}/model"),
        feature_names=list(meta["features"]),
        vocabulary=[tuple(v) for v in meta["vocabulary"]],
        stats=spark.read.parquet(f"{folder}/category_stats"),
        price_rules=spark.read.parquet(f"{folder}/price_rules"),
        elasticity=spark.read.parquet(f"{folder}/elasticity"),
    )


def saved_model(spark: SparkSession, data_dir: str) -> TrainedModel:
    """The latest saved model for a data set, training one first if there is none."""
    pointer = f"{_model_home(spark, data_dir)}/LATEST"
    if path_exists(spark, pointer):
        folder = read_text(spark, pointer).strip()
        if path_exists(spark, f"{folder}/metadata.json"):
            return load_model(spark, folder)
    trained, _ = train_and_save(spark, data_dir)
    return trained


def train_demand_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole training job; returns the floored predictions on the test rows."""
    _, predictions = train_and_save(spark, data_dir)
    return predictions


def train_from_purchases(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings()) -> DataFrame:
    """Whole job from the raw purchase log to a saved forecaster of daily demand per category; returns the scored test rows.

    The category-daily mart is read as the panel of a single store.
    """
    mart = build_category_daily_mart(spark, data_dir).withColumn("store_id", F.lit("all"))
    rows = time_split(materialize(demand_lags(conform_demand_history(mart)), "purchase_panel"))
    _, predictions = fit_and_save(rows, f"{data_dir} (purchases)", settings)
    return predictions.select(F.col("day").alias("date"), "category", "demand", "demand_lag1", "demand_roll7_mean", "prediction")


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every panel row (train and test) with the saved model; floored at 0."""
    trained = saved_model(spark, data_dir)
    matrix = features.feature_matrix(split_rows(spark, data_dir), trained.stats, trained.vocabulary)
    return models.predict(trained.model, matrix, trained.feature_names).select(
        "store_id", "category", "position", "split", "prediction"
    )


def scenario_features(scenarios: DataFrame, trained: TrainedModel) -> DataFrame:
    """Completed scenarios with the model's feature columns."""
    completed = context.complete_scenarios(scenarios, trained.stats, trained.price_rules)
    return context.relative_price(completed, trained.stats).select(
        "scenario_id", "category", "price", *features.feature_columns(trained.vocabulary)[1:]
    )


def score_scenario_table(scenarios: DataFrame, trained: TrainedModel) -> DataFrame:
    """Raw model demand of each scenario and its elasticity-calibrated demand (>= 0)."""
    rows = scenario_features(scenarios, trained)
    scored = models.predict(trained.model, rows, trained.feature_names, column="raw_prediction", floor=False)
    joined = context.with_elasticity(scored, trained.elasticity, trained.stats)
    demand = context.calibrated(F.col("raw_prediction"), F.col("price"), F.col("el_median"), F.col("el_beta"))
    return joined.select("scenario_id", "raw_prediction", demand.alias("demand"))


def score_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_scenario_table(read_scenarios(spark, data_dir), saved_model(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most important model features, importances normalised to sum to 1."""
    trained = saved_model(spark, data_dir)
    ranked = models.feature_importance(trained.model, trained.feature_names)
    return spark.createDataFrame(ranked, "rank int, feature string, importance double")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save, reload in a new session, and score every scenario with both."""
    trained, _ = train_and_save(spark, data_dir)
    before = score_scenario_table(read_scenarios(spark, data_dir), trained)
    fresh = spark.newSession()
    reloaded = load_model(fresh, trained.folder)
    after = score_scenario_table(read_scenarios(fresh, data_dir), reloaded)
    folder = new_run_folder(spark, "model_roundtrip")
    write_table(after.select("scenario_id", F.col("demand").alias("after")), f"{folder}/after")
    after_back = spark.read.parquet(f"{folder}/after")
    return before.select("scenario_id", F.col("demand").alias("before")).join(after_back, "scenario_id")


def forecast_ridge(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    """Ridge baseline on the unscaled feature table; predictions on test rows, floored at 0."""
    rows = split_rows(spark, data_dir)
    train = rows.filter(F.col("split") == "train")
    cat_stats, vocab = _feature_tables(train)
    names = features.feature_names(vocab)
    # The fit makes several passes (scale, normal equations) and the test rows are
    # scored afterwards: all of them read one written feature table.
    matrix = materialize(features.feature_matrix(rows, cat_stats, vocab), "ridge_features")
    model = models.fit_ridge(matrix.filter(F.col("split") == "train"), names, alpha)
    return models.predict(model, matrix.filter(F.col("split") == "test"), names).select(*FORECAST_COLUMNS)


BENCHMARK_COLUMNS = ["section", "model", "metric", "value", "passed"]


def forecast_results(predictions: DataFrame, min_r2: float = 0.30) -> DataFrame:
    """(model, metric) rows with pass flags for the candidate ``model``."""
    per_model = forecast.forecast_metrics(predictions, ["model"])
    best_baseline = per_model.filter(F.col("model") != "model").agg(F.min("wmape").alias("best_wmape"))
    long = per_model.withColumns(scalar_columns(best_baseline)).select(
        "model", "best_wmape", F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in forecast.METRIC_NAMES
        ]))
    )
    is_model = F.col("model") == "model"
    passed = (
        F.when(is_model & (F.col("metric") == "r2"), F.col("value") >= min_r2)
        .when(is_model & (F.col("metric") == "wmape"), F.col("value") < F.col("best_wmape"))
    )
    return long.select(F.lit("demand").alias("section"), "model", "metric", "value", passed.alias("passed"))


def forecast_benchmark(spark: SparkSession, data_dir: str, run_tag: str | None = None) -> DataFrame:
    """Whole evaluation job: the model against the four naive baselines and ridge on one hold-out."""
    run_tag = run_tag or f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:6]}"
    _, model_predictions = train_and_save(spark, data_dir)
    baselines = forecast.all_baselines(split_rows(spark, data_dir))
    ridge = forecast_ridge(spark, data_dir).select(F.lit("ridge").alias("model"), *FORECAST_COLUMNS)
    model = model_predictions.select(F.lit("model").alias("model"), *FORECAST_COLUMNS)
    results = forecast_results(baselines.unionByName(ridge).unionByName(model))
    folder = new_run_folder(spark, "forecast_benchmark")
    write_table(results.withColumn("run_tag", F.lit(run_tag)), f"{folder}/results", partition_by=["run_tag", "section"])
    write_json(spark, f"{folder}/run_metadata.json", {"run_tag": run_tag, "data_dir": data_dir, "section": "demand"})
    return spark.read.parquet(f"{folder}/results").select(*BENCHMARK_COLUMNS)


def walk_forward_backtest(spark: SparkSession, data_dir: str, settings: BoostingSettings = BoostingSettings(patience=30)
                          ) -> DataFrame:
    """Refit statistics, lag fill and model on each fold's train months; score its test month.

    Each fold is one distributed fit (at most four). A fit is a chain of short jobs that leave
    cores idle in between, so the folds are fitted at the same time. Fold metrics are
    computed by Spark and only the per-fold metric rows are unioned.
    """
    base = materialize(conformed(spark, data_dir), "backtest_panel")
    lagged_all = demand_lags(base)
    folds = forecast.walk_forward_folds(lagged_all).collect()

    def fold_metrics(fold: Row) -> list[Row]:
        f, m0 = fold["fold"], fold["m0"]
        tagged = forecast.fold_rows(lagged_all, spark.createDataFrame([(f, m0)], "fold int, m0 int"))
        train_fill = tagged.filter(F.col("split") == "train").groupBy("store_id", "category").agg(
            F.avg("demand").alias("fill_demand")
        )
        fold_split = tagged.select("store_id", "category", "position", "split")
        relagged = demand_lags(base, fill=train_fill).join(fold_split, ["store_id", "category", "position"])
        overall = relagged.filter(F.col("split") == "train").agg(F.avg("demand").alias("_all"))
        relagged = relagged.withColumns(scalar_columns(overall)).withColumns({
            "demand_lag1": F.coalesce("demand_lag1", "_all"),
            "demand_roll7_mean": F.coalesce("demand_roll7_mean", "_all"),
        }).drop("_all")
        relagged = materialize(relagged, "backtest_fold")
        train = relagged.filter(F.col("split") == "train")
        cat_stats, vocab = _feature_tables(train)
        names = features.feature_names(vocab)
        matrix = features.feature_matrix(relagged, cat_stats, vocab).persist()
        try:
            model = models.fit_boosted(matrix.filter(F.col("split") == "train"), names, settings,
                                       seed=settings.seed + f)
            scored = models.predict(model, matrix.filter(F.col("split") == "test"), names)
            return forecast.forecast_metrics(scored.withColumn("fold", F.lit(f)), ["fold"]).collect()
        finally:
            matrix.unpersist()

    with ThreadPoolExecutor(max(1, len(folds))) as pool:
        per_fold = [pool.submit(inheritable_thread_target(spark)(fold_metrics), fold) for fold in folds]
    schema = "fold int, n long, rmse double, mae double, r2 double, wmape double"
    rows = [(r["fold"], r["n"], r["rmse"], r["mae"], r["r2"], r["wmape"]) for done in per_fold for r in done.result()]
    return forecast.fold_summary(spark.createDataFrame(rows, schema))
