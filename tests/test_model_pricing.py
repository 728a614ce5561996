import pytest
from pyspark.sql import functions as F

from shelfcast.operators import pricing
from shelfcast.plans import model_pricing, modeling


@pytest.fixture(scope="module")
def curves(spark, sf_small):
    return model_pricing.model_demand_curves(spark, sf_small).cache()


def test_curve_at_a_scenario_s_own_price_is_its_forecast(spark, sf_small, curves):
    scenarios = spark.read.parquet(f"{sf_small}/pricing_scenarios.parquet")
    own = modeling.score_scenarios(spark, sf_small).join(scenarios.select("scenario_id", "price"), "scenario_id")
    met = own.join(curves.withColumnsRenamed({"raw_prediction": "raw", "demand": "level_demand"}), ["scenario_id", "price"])
    assert met.count() == scenarios.filter("price BETWEEN 25 AND 975 AND price % 25 = 0").count() > 0
    assert met.filter("raw != raw_prediction OR level_demand != demand").isEmpty()
    assert curves.count() == 39 * scenarios.count() and curves.filter("demand IS NULL OR demand < 0").isEmpty()


def test_no_other_level_earns_more(spark, sf_small, curves):
    stock = spark.read.parquet(f"{sf_small}/pricing_scenarios.parquet").select("scenario_id", "inventory")
    levels = pricing.unit_economics(curves.join(stock, "scenario_id")).groupBy("scenario_id").agg(
        F.max("profit").alias("most"), F.min_by("price_idx", F.struct(-F.col("profit"), F.col("price_idx"))).alias("level"))
    best = model_pricing.model_best_price(spark, sf_small).join(levels, "scenario_id")
    assert best.count() == stock.count() and best.filter("profit != most OR price_idx != level").isEmpty()


def test_audit_covers_every_category(spark, sf_small):
    trained = modeling.saved_model(spark, sf_small)
    audit = model_pricing.audit_model(spark, trained).collect()
    assert {r["category"] for r in audit} == {r["category"] for r in trained.elasticity.collect()}
    assert all(r["passed"] == (r["violations"] / 14 <= 0.15) for r in audit)
