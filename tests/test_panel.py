import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import context, panel, stats
from shelfcast.plans import panel as jobs
from tests.oracle import assert_same

HISTORY_SCHEMA = (
    "date timestamp_ntz, store_id string, category string, price double, avg_price double, avg_discount double, "
    "avg_discount_rate double, transaction_count long, demand double, day_of_week int, month int, "
    "is_weekend int, is_holiday_season int"
)

CASES = [
    (jobs.conform_demand_history, jobs.CONFORM_DEMAND_HISTORY_SQL),
    (jobs.validate_demand_history, jobs.VALIDATE_DEMAND_HISTORY_SQL),
    (jobs.demand_lags, jobs.DEMAND_LAGS_SQL),
    (jobs.latest_lags, jobs.LATEST_LAGS_SQL),
    (jobs.time_split, jobs.TIME_SPLIT_SQL),
    (jobs.split_profile, jobs.SPLIT_PROFILE_SQL),
    (jobs.category_stats, jobs.CATEGORY_STATS_SQL),
    (jobs.category_vocabulary, jobs.CATEGORY_VOCABULARY_SQL),
    (jobs.fit_price_rules, jobs.FIT_PRICE_RULES_SQL),
    (jobs.fit_elasticity, jobs.FIT_ELASTICITY_SQL),
    (jobs.product_elasticity, jobs.PRODUCT_ELASTICITY_SQL),
    (jobs.relative_price, jobs.RELATIVE_PRICE_SQL),
    (jobs.power_law_context, jobs.POWER_LAW_CONTEXT_SQL),
    (jobs.price_context, jobs.PRICE_CONTEXT_SQL),
    (jobs.calibrate_demand, jobs.CALIBRATE_DEMAND_SQL),
    (jobs.complete_scenarios, jobs.COMPLETE_SCENARIOS_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_feature_matrix_matches_reference_sql(spark, request, which):
    from shelfcast.operators.features import vocabulary_columns

    data_dir = request.getfixturevalue(which)
    vocab = vocabulary_columns(jobs.category_vocabulary(spark, data_dir))
    assert_same(jobs.feature_matrix(spark, data_dir), data_dir, jobs.feature_matrix_sql(vocab))


def test_feature_matrix_indicators_follow_vocabulary(spark, sf_mid):
    vocab = [r["column_name"] for r in jobs.category_vocabulary(spark, sf_mid).orderBy("position").collect()]
    names = [c for c in jobs.feature_matrix(spark, sf_mid).columns if c.startswith("category_")]
    assert names == vocab
    assert names == [name for _, name in jobs.PANEL_CATEGORIES if name in names]


def _history(spark, demands, category="Books"):
    day0 = dt.datetime(2024, 1, 1)
    rows = [
        (day0 + dt.timedelta(days=i), "ST-1", category, 10.0, 10.0, 1.0, 0.1, 2, float(d), (i % 7), 1, 0, 0)
        for i, d in enumerate(demands)
    ]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_lag_worked_example(spark):
    lagged = panel.demand_lags(panel.conform_demand_history(_history(spark, [2, 0, 4, 1, 3, 5, 0, 6, 6])))
    got = lagged.orderBy("position").collect()
    assert [r["demand_lag1"] for r in got] == pytest.approx([3, 2, 0, 4, 1, 3, 5, 0, 6])
    assert [r["demand_roll7_mean"] for r in got] == pytest.approx(
        [3, 2, 1, 2, 1.75, 2, 2.5, 2.142857, 2.714286], abs=1e-6
    )


def test_time_split_cut_inside_day(spark):
    # Two series over five days: n = 10, so the last two rows by order are test,
    # which is both rows of the last day; with test_size 0.3 the cut falls inside day 4.
    rows = _history(spark, [1, 2, 3, 4, 5]).unionByName(
        _history(spark, [5, 4, 3, 2, 1]).withColumn("store_id", F.lit("ST-2"))
    )
    lagged = panel.demand_lags(panel.conform_demand_history(rows))
    split = panel.time_split(lagged, 0.3).filter(F.col("split") == "test").orderBy("day", "store_id").collect()
    assert [(r["day"].day, r["store_id"]) for r in split] == [(4, "ST-2"), (5, "ST-1"), (5, "ST-2")]
    assert panel.time_split(lagged, 0.01).filter(F.col("split") == "test").count() == 1


def test_splits_are_disjoint_and_complete(spark, sf_mid):
    lagged = jobs.lagged(spark, sf_mid)
    n = lagged.count()
    for split in (panel.time_split(lagged), panel.random_split(lagged, seed=7)):
        assert split.count() == n
        assert split.select("store_id", "category", "position").distinct().count() == n


def test_random_split_independent_of_partitioning(spark, sf_mid):
    lagged = jobs.lagged(spark, sf_mid)
    a = panel.random_split(lagged, seed=3).select("store_id", "category", "position", "split")
    b = panel.random_split(lagged.repartition(3), seed=3).select("store_id", "category", "position", "split")
    c = panel.random_split(lagged, seed=4).select("store_id", "category", "position", "split")
    assert a.exceptAll(b).isEmpty()
    assert not a.exceptAll(c).isEmpty()


def test_random_split_share_on_large_input(spark):
    big = spark.range(200_000).select(
        F.lit("ST").alias("store_id"), F.lit("Books").alias("category"), F.col("id").alias("position")
    )
    share = panel.random_split(big).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01


def test_power_law_and_calibration_examples(spark):
    stats_df = spark.createDataFrame(
        [("Books", 10, 100.0, 0.08, 2.0, 2.0), (None, 10, 100.0, 0.08, 2.0, 2.0)],
        "category string, rows long, median_price double, mean_discount_rate double, "
        "mean_transaction_count double, mean_demand double",
    )
    scen = spark.createDataFrame([(1, "Books", 25.0)], "scenario_id long, category string, price double")
    row = context.power_law_context(scen, stats_df).first()
    assert row["discount_rate"] == pytest.approx(0.171484, abs=1e-6)
    assert row["transaction_count"] == pytest.approx(3.249010, abs=1e-6)

    elasticity = spark.createDataFrame([("Books", 100.0, 2.0, -1.0)],
                                       "category string, median_price double, mean_demand double, demand_elasticity double")
    prices = spark.createDataFrame([(i, "Books", p) for i, p in enumerate([25.0, 100.0, 200.0, 975.0])],
                                   "scenario_id long, category string, price double")
    got = [r["demand"] for r in context.calibrate_demand(prices, elasticity, stats_df).orderBy("scenario_id").collect()]
    assert got == pytest.approx([3.310526, 2.0, 1.366040, 0.933033], abs=1e-6)


def test_rule_guards(spark):
    # 7 rows are too few for a price rule, 8 are enough; 9 rows too few for an elasticity.
    def rows(n, cat):
        return [(cat, 10.0 + i, 0.1 + 0.01 * i, 2 + i, float(i)) for i in range(n)]

    df = spark.createDataFrame(rows(7, "A") + rows(8, "B") + rows(9, "C") + rows(10, "D"),
                               "category string, price double, avg_discount_rate double, transaction_count long, "
                               "demand double")
    rules = {r["category"]: r for r in stats.fit_price_rules(df).collect()}
    assert rules["A"]["discount_slope"] == 0.0 and rules["A"]["discount_intercept"] == pytest.approx(0.13)
    assert rules["B"]["discount_slope"] != 0.0
    el = {r["category"]: r for r in stats.fit_elasticity(df, ["category"]).collect()}
    assert el["C"]["demand_elasticity"] == -0.35 and el["D"]["demand_elasticity"] != -0.35


def test_validate_history_strict(spark, odd_dir):
    from shelfcast.operators.cleaning import DataQualityError

    with pytest.raises(DataQualityError):
        jobs.validate_demand_history(spark, odd_dir, strict=True)
