"""Demand models: boosted trees with Tweedie loss, and a ridge baseline on MLlib.

Features stay named double columns; only MLlib's ridge packs them into a vector.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings
from shelfcast.operators.boosting import BoostedTrees, fit_boosted_trees, score_rows
from shelfcast.operators.panel import time_split

KEYS = ["store_id", "category", "position"]


def assemble(rows: DataFrame, feature_names: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=feature_names, outputCol="features", handleInvalid="keep").transform(rows)


def mark_validation_tail(train: DataFrame, share: float) -> DataFrame:
    """Flag the latest ``share`` of training rows by time as the early-stopping set (never test rows)."""
    return time_split(train.drop("split"), share).withColumn(
        "is_validation", F.col("split") == "test"
    ).drop("split")


def fit_boosted(train: DataFrame, feature_names: list[str], settings: BoostingSettings = BoostingSettings(),
                seed: int | None = None) -> BoostedTrees:
    """Gradient-boosted trees on demand, stopping early on the tail of the training rows."""
    rows = mark_validation_tail(train, settings.validation_tail)
    return fit_boosted_trees(rows, feature_names, KEYS, settings, settings.seed if seed is None else seed)


def predict(model: BoostedTrees | LinearRegressionModel, rows: DataFrame, feature_names: list[str], column: str = "prediction",
            floor: bool = True) -> DataFrame:
    """Rows plus the model's prediction, floored at 0 unless ``floor`` is off."""
    if isinstance(model, BoostedTrees):
        return score_rows(model, rows, feature_names, column)
    scored = model.transform(assemble(rows, feature_names)).drop("features")
    if column != "prediction":
        scored = scored.withColumnRenamed("prediction", column)
    if floor:
        scored = scored.withColumn(column, F.greatest(F.col(column), F.lit(0.0)))
    return scored


def fit_ridge(train: DataFrame, feature_names: list[str], alpha: float = 1.0) -> LinearRegressionModel:
    """Ridge regression minimising sum of squared errors + alpha * |w|^2 on unscaled features.

    MLlib's normal-equation solver minimises (1/2n) SSE + (lambda/2) |w|^2 with
    the label scaled by its standard deviation, so lambda = alpha * std(y) / n
    gives the unscaled ridge solution; the intercept is not penalised.
    """
    scale = train.agg(F.stddev_pop("demand").alias("s"), F.count(F.lit(1)).alias("n")).first()
    std_y, n = (scale["s"] or 0.0), scale["n"]
    reg = alpha * std_y / n if n and std_y > 0 else 0.0
    lr = LinearRegression(
        featuresCol="features", labelCol="demand", solver="normal", standardization=False,
        elasticNetParam=0.0, regParam=reg, fitIntercept=True,
    )
    return lr.fit(assemble(train, feature_names).select("features", "demand"))


def feature_importance(model: BoostedTrees, feature_names: list[str], top: int = 10) -> list[tuple]:
    """(rank, feature, importance) of the ``top`` features; importances sum to 1 over all features."""
    weights = model.importances(len(feature_names))
    total = float(weights.sum()) or 1.0
    pairs = sorted(((-float(w) / total, name) for name, w in zip(feature_names, weights)))
    return [(i + 1, name, -neg) for i, (neg, name) in enumerate(pairs[:top])]
