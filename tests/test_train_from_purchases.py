import pytest
from pyspark.sql import functions as F

from shelfcast.operators import forecast
from shelfcast.operators.cleaning import DataQualityError
from shelfcast.operators.panel import conform_demand_history, demand_lags, time_split
from shelfcast.plans import ingest, modeling


def test_forecaster_from_purchases_passes_both_marks(spark, sf_mid):
    found = modeling.train_from_purchases(spark, sf_mid).cache()
    mart = ingest.category_daily_mart(spark, sf_mid)
    rows = mart.count()
    assert found.count() == rows // 5 and found.filter("prediction IS NULL OR prediction < 0").isEmpty()
    assert found.select("date", "category").distinct().count() == found.count()
    assert found.agg(F.min("date")).first()[0] >= mart.join(found, ["date", "category"], "left_anti").agg(F.max("date")).first()[0]
    panel = time_split(demand_lags(conform_demand_history(mart.withColumn("store_id", F.lit("all")))))
    weekday = forecast.forecast_weekday_mean(panel).agg(*forecast.metric_columns()).first()
    model = found.agg(*forecast.metric_columns()).first()
    assert model["r2"] >= 0.30 and model["wmape"] < weekday["wmape"]


@pytest.mark.parametrize("absent", ["price", "avg_price", "avg_discount", "avg_discount_rate", "transaction_count", "is_holiday_season"])
def test_panels_may_lack_optional_columns(spark, sf_small, absent):
    history = spark.read.parquet(f"{sf_small}/demand_history.parquet")
    found = conform_demand_history(history.drop(absent))
    assert found.count() == history.count()
    same = conform_demand_history(history.withColumn(absent, F.lit(None).cast(dict(history.dtypes)[absent])))
    if absent != "avg_price":
        assert found.exceptAll(same).isEmpty()
    assert found.filter("price IS NULL AND avg_price IS NOT NULL OR avg_discount_rate IS NULL OR transaction_count IS NULL OR is_holiday_season IS NULL").isEmpty()


def test_panels_need_a_price_and_the_required_columns(spark, sf_small):
    history = spark.read.parquet(f"{sf_small}/demand_history.parquet")
    for absent in (["price", "avg_price"], ["demand"], ["date"]):
        with pytest.raises(DataQualityError):
            conform_demand_history(history.drop(*absent))
