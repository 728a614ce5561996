import pytest
from pyspark.sql import functions as F

from shelfcast.operators import panel, pricing
from shelfcast.plans import modeling, planning
from shelfcast.plans.panel import conformed


@pytest.fixture(scope="module")
def plan(spark, sf_small):
    return planning.plan_next_month(spark, sf_small).toPandas().sort_values(["plan", "store_id", "category", "day"])


def test_each_day_follows_from_the_one_before(spark, sf_small, plan):
    latest = {(r["store_id"], r["category"]): r for r in panel.latest_lags(conformed(spark, sf_small), with_recent=True).collect()}
    assert len(plan) == 2 * 30 * len(latest) and not plan.isna().any().any() and (plan["demand"] >= 0).all()
    for (name, *series), days in plan.groupby(["plan", "store_id", "category"]):
        start = latest[tuple(series)]
        recent, stock = list(start["recent"]), 100
        assert days["demand_roll7_mean"].iloc[0] == pytest.approx(start["demand_roll7_mean"])
        for day in days.itertuples():
            assert (day.date - start["last_day"]).days == day.day and day.opening == stock
            assert day.demand_lag1 == recent[-1] and day.demand_roll7_mean == pytest.approx(sum(recent[-7:]) / len(recent[-7:]))
            assert name == "greedy" or day.price == start["last_price"]
            left = day.opening - day.sales
            stock = min(left + 100, 500) if left <= 20 else left
            assert day.closing == stock
            assert day.profit == pytest.approx((day.price - 75) * day.sales - 0.5 * stock - 10 * max(0, day.demand - day.sales))
            recent.append(day.demand)


def test_demand_is_the_model_s_and_greedy_prices_are_the_best(spark, sf_small, plan):
    rows = spark.createDataFrame(plan[plan["day"].isin([1, 9, 30])]).withColumns({
        "day_of_week": F.weekday("date").cast("int"), "month": F.month("date").cast("int"), "inventory": F.col("opening"),
        "key": F.struct("plan", "store_id", "day"), **{n: F.lit(None).cast("double") for n in ("discount_rate", "transaction_count")},
        **{n: F.lit(None).cast("int") for n in ("is_weekend", "is_holiday_season")}})
    trained = modeling.saved_model(spark, sf_small)
    levels = rows.withColumnRenamed("price", "chosen").crossJoin(F.broadcast(pricing.price_grid(spark).select("price").union(
        rows.filter("plan = 'hold'").select("price").distinct())))
    asked = levels.filter("plan = 'greedy' AND price % 25 = 0 OR price = chosen").withColumn("scenario_id", F.struct("key", "category", "price"))
    scored = modeling.score_scenario_table(asked.drop("demand").distinct(), trained).select("scenario_id.*", F.col("demand").alias("model_demand"))
    own = rows.join(scored, ["key", "category", "price"])
    assert own.select("key", "category").distinct().count() == rows.count()
    assert own.filter(F.abs(F.col("demand") - F.col("model_demand")) > 1e-9).isEmpty()
    valued = pricing.unit_economics(scored.withColumnRenamed("model_demand", "demand").join(rows.select("key", "category", "inventory"), ["key", "category"]))
    best = valued.filter("key.plan = 'greedy'").groupBy("key", "category").agg(F.max_by("price", F.struct("profit", -F.col("price"))).alias("best"))
    assert best.join(rows, ["key", "category"]).filter("best != price").isEmpty()
