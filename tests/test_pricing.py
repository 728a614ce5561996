import math
import random

import pytest
from pyspark.sql import functions as F

from shelfcast.config import LinearDemand
from shelfcast.operators import ledger, pricing, scenario_plans
from shelfcast.plans import pricing as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.snap_to_grid, jobs.SNAP_TO_GRID_SQL),
    (jobs.demand_curves, jobs.DEMAND_CURVES_SQL),
    (jobs.what_if_margin, jobs.WHAT_IF_MARGIN_SQL),
    (jobs.unit_economics, jobs.UNIT_ECONOMICS_SQL),
    (jobs.best_price, jobs.BEST_PRICE_SQL),
    (jobs.product_best_price, jobs.PRODUCT_BEST_PRICE_SQL),
    (jobs.monotonicity_audit, jobs.MONOTONICITY_AUDIT_SQL),
    (jobs.linear_demand, jobs.LINEAR_DEMAND_SQL),
    (jobs.rule_prices, jobs.RULE_PRICES_SQL),
    (jobs.scenario_inputs_from_history, jobs.SCENARIO_INPUTS_FROM_HISTORY_SQL),
    (jobs.inventory_ledger, jobs.INVENTORY_LEDGER_SQL),
    (jobs.price_streaks, jobs.PRICE_STREAKS_SQL),
    (jobs.ledger_totals, jobs.LEDGER_TOTALS_SQL),
    (jobs.running_plan_totals, jobs.RUNNING_PLAN_TOTALS_SQL),
    (jobs.plan_leaderboard, jobs.PLAN_LEADERBOARD_SQL),
    (jobs.plan_gates, jobs.PLAN_GATES_SQL),
    (jobs.pivot_results, jobs.PIVOT_RESULTS_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_snap_examples(spark):
    df = spark.createDataFrame([(i, p) for i, p in enumerate([1.0, 37.5, 37.51, 2000.0])], "scenario_id long, price double")
    got = [r["price_idx"] for r in pricing.snap_to_grid(df).orderBy("scenario_id").collect()]
    assert got == [0, 0, 1, 38]


def _plan(spark, rows):
    return spark.createDataFrame(
        [("p", "sku", "Books", day, price, demand) for day, price, demand in rows],
        "plan string, product_id string, category string, day int, price double, demand double",
    )


def test_ledger_example(spark):
    plans = _plan(spark, [(1, 100.0, 30.2), (2, 100.0, 49.0), (3, 100.0, 0.0), (4, 100.0, 130.5)])
    rows = ledger.inventory_ledger(ledger.plan_rows(plans)).orderBy("position").collect()
    assert [r["sales"] for r in rows] == [31, 49, 0, 120]
    assert [r["closing"] for r in rows] == [69, 120, 120, 100]
    assert [r["profit"] for r in rows] == pytest.approx([740.5, 1165.0, -60.0, 2845.0])


def test_ledger_stock_balances_and_repeats(spark):
    # Repeated rows count once; a null demand counts as 0.
    plans = _plan(spark, [(1, 50.0, 10.0), (1, 50.0, 10.0), (2, 60.0, None), (3, 70.0, 500.0)])
    rows = ledger.inventory_ledger(ledger.plan_rows(plans)).orderBy("position").collect()
    assert len(rows) == 3 and rows[1]["demand"] == 0.0
    for r in rows:
        restock = r["closing"] - (r["opening"] - r["sales"])
        assert restock in (0, min(100, 500 - (r["opening"] - r["sales"])))


def test_streak_example(spark):
    plans = _plan(spark, [(d, 100.0, 1.0) for d in range(1, 8)] + [(8, 125.0, 1.0)])
    rows = ledger.with_streaks(ledger.plan_rows(plans)).orderBy("position").collect()
    assert [r["run"] for r in rows] == [1, 2, 3, 4, 5, 6, 7, 1]
    assert [r["penalty"] for r in rows] == pytest.approx([0, 0, 0, 0, 0, -0.015, -0.03, 0])
    assert [r["bonus"] for r in rows] == pytest.approx([0, 0, 0, 0, 0, 0, 0, 0.04])


def test_best_price_beats_every_level(spark, sf_mid):
    best = jobs.best_price(spark, sf_mid)
    curves = jobs.demand_curves(spark, sf_mid)
    scen = spark.read.parquet(f"{sf_mid}/pricing_scenarios.parquet").select("scenario_id", "inventory")
    scored = pricing.unit_economics(curves.join(scen, "scenario_id"))
    top = scored.groupBy("scenario_id").agg(F.max("profit").alias("top"))
    bad = best.join(top, "scenario_id").filter(F.abs(F.col("profit") - F.col("top")) > 1e-9)
    assert bad.isEmpty()
    assert best.count() == scen.count()


def test_best_price_on_formula_demand_is_inside_grid(spark):
    scenarios = spark.createDataFrame([(1, "Books", 2, 200)], "scenario_id long, category string, day_of_week int, inventory long")
    grid = pricing.price_grid(spark)
    formula = LinearDemand(base=60.0, slope=0.05, amplitude=0.0)
    curve = pricing.linear_demand(grid.withColumn("scenario_id", F.col("price_idx")).withColumn("day_of_week", F.lit(2)), formula)
    curve = curve.join(grid.withColumn("scenario_id", F.col("price_idx")), "scenario_id")
    scored = pricing.unit_economics(curve.crossJoin(scenarios.select("inventory")))
    best = scored.orderBy(F.col("profit").desc(), "price_idx").first()
    assert 0 < best["price_idx"] < 38


def test_random_prices_are_uniform_and_stable(spark):
    ids = spark.range(200_000).withColumnRenamed("id", "scenario_id")
    a = pricing.random_prices(ids, seed=1)
    shares = a.groupBy("price_idx").count().collect()
    assert len(shares) == 39
    assert all(abs(r["count"] / 200_000 - 1 / 39) <= 0.005 for r in shares)
    b = pricing.random_prices(ids.repartition(7), seed=1)
    assert a.exceptAll(b).isEmpty()
    assert not a.exceptAll(pricing.random_prices(ids, seed=2)).isEmpty()


def test_pricing_benchmark_writes_results(spark, sf_mid):
    out = jobs.pricing_benchmark(spark, sf_mid)
    sections = {r["section"] for r in out.select("section").distinct().collect()}
    assert sections == {"pricing", "curve"}
    assert out.columns == jobs.RESULT_COLUMNS


def test_product_best_price_uses_own_fit_only_where_usable(spark):
    # Made-up statistics and fits: sku-a has a usable fit, sku-b's fit is not usable
    # and sku-c has none, so both fall back to the category's elasticity.
    train = spark.createDataFrame(
        [("Books", d, 40.0) for d in range(7)], "category string, day_of_week int, demand double")
    elasticity = spark.createDataFrame([("Books", 100.0, 40.0, -0.2)],
                                       "category string, median_price double, mean_demand double, "
                                       "demand_elasticity double")
    stats = spark.createDataFrame([("Books", 7, 100.0, 0.1, 2.0, 40.0), (None, 7, 100.0, 0.1, 2.0, 40.0)],
                                  "category string, rows long, median_price double, mean_discount_rate double, "
                                  "mean_transaction_count double, mean_demand double")
    fits = spark.createDataFrame([("sku-a", "Books", 30, 300.0, 5.0, -1.5, True),
                                  ("sku-b", "Books", 3, 300.0, 5.0, -0.35, False)],
                                 "product_id string, category string, days long, median_price double, "
                                 "mean_demand double, demand_elasticity double, fitted boolean")
    scenarios = spark.createDataFrame([(1, "sku-a", "Books", 2, 100), (2, "sku-b", "Books", 2, 100),
                                       (3, "sku-c", "Books", 2, 100)],
                                      "scenario_id long, product_id string, category string, day_of_week int, "
                                      "inventory long")
    got = {r["scenario_id"]: r for r in pricing.product_best_price(scenarios, train, elasticity, stats, fits).collect()}
    assert got[1]["own_elasticity"] and not got[2]["own_elasticity"] and not got[3]["own_elasticity"]
    assert got[2]["price"] == got[3]["price"] and got[2]["profit"] == pytest.approx(got[3]["profit"])

    def bent(price, median, beta):
        return 40.0 * min(max((max(price, 1.0) / median) ** beta, 0.25), 2.5) ** 0.55

    assert got[1]["demand"] == pytest.approx(bent(got[1]["price"], 300.0, -1.5))
    assert got[3]["demand"] == pytest.approx(bent(got[3]["price"], 100.0, -0.2))
    grid = pricing.price_grid(spark).collect()
    assert len(grid) == 39 and all(0 <= got[i]["price_idx"] <= 38 for i in got)


def _daily_ledger(rows, opening=100):
    """Stock rolled forward one row at a time."""
    out, stock = [], opening
    for demand in rows:
        sales = 0 if demand <= 0 else min(math.ceil(demand), max(0, stock))
        left = stock - sales
        closing = min(left + 100, 500) if left <= 20 else left
        out.append((stock, sales, closing))
        stock = closing
    return out


def test_ledger_of_uneven_series_equals_a_row_by_row_fold(spark):
    draw = random.Random(5)
    demands = {f"sku{i}": [draw.choice([0.0, -3.0, draw.uniform(0, 90)]) for _ in range(length)]
               for i, length in enumerate([1, 2, 700, 30, 30, 7])}
    rows = [("p", sku, "Books", day, 50.0, demand) for sku, series in demands.items() for day, demand in enumerate(series)]
    plans = spark.createDataFrame(rows, "plan string, product_id string, category string, day int, price double, demand double")
    batch_rows = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    try:
        got = ledger.inventory_ledger(ledger.plan_rows(plans)).orderBy("product_id", "position").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    for sku, series in demands.items():
        assert [(r["opening"], r["sales"], r["closing"]) for r in got if r["product_id"] == sku] == _daily_ledger(series)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_generated_plans_match_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    made = jobs.plan_ledger_from_scenarios(spark, data_dir)
    assert_same(made.filter("plan != 'random'"), data_dir, jobs.PLAN_LEDGER_FROM_SCENARIOS_SQL)
    curves = jobs.demand_curves(spark, data_dir)
    first = made.filter("plan = 'random' AND day = 1").join(curves.withColumnRenamed("demand", "expected"), ["scenario_id", "price_idx"])
    assert first.count() == first.filter("demand = expected").count() == made.select("scenario_id").distinct().count()


def test_random_plans_use_every_level_alike_and_ignore_the_layout(spark, sf_mid):
    made = jobs.plan_ledger_from_scenarios(spark, sf_mid).filter("plan = 'random'")
    shares = [r["count"] / made.count() for r in made.groupBy("price_idx").count().collect()]
    assert len(shares) == 39 and max(abs(share - 1 / 39) for share in shares) < 0.005
    scenarios = jobs.read_scenarios(spark, sf_mid).repartition(5, "price")
    again = scenario_plans.scenario_ledgers(scenarios, *jobs._fits(spark, sf_mid)).filter("plan = 'random'")
    chosen = ["scenario_id", "day", "price_idx", "closing"]
    assert made.select(*chosen).exceptAll(again.select(*chosen)).isEmpty()


def test_benchmark_keeps_generated_plans_apart(spark, sf_small):
    sections = jobs.pricing_benchmark(spark, sf_small, with_generated=True).groupBy("section").agg(F.collect_set("model").alias("m"))
    models = {r["section"]: set(r["m"]) for r in sections.collect()}
    assert models["generated_pricing"] == {"low", "mid", "high", "median", "random", "greedy"}
    assert set(models) == {"pricing", "generated_pricing", "curve"}
