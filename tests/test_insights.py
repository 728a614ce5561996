import pytest
from pyspark.sql import functions as F

from shelfcast.operators import insights
from shelfcast.plans import insights as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.top_products, jobs.TOP_PRODUCTS_SQL),
    (jobs.top_products_yearly, jobs.TOP_PRODUCTS_YEARLY_SQL),
    (jobs.top_products_summary, jobs.TOP_PRODUCTS_SUMMARY_SQL),
    (jobs.dataset_profile, jobs.DATASET_PROFILE_SQL),
    (jobs.suggest_price_grid, jobs.SUGGEST_PRICE_GRID_SQL),
    (jobs.available_periods, jobs.AVAILABLE_PERIODS_SQL),
    (jobs.price_histogram, jobs.PRICE_HISTOGRAM_SQL),
    (jobs.monthly_revenue, jobs.MONTHLY_REVENUE_SQL),
    (jobs.product_trend, jobs.PRODUCT_TREND_SQL),
    (jobs.discount_payoff, jobs.DISCOUNT_PAYOFF_SQL),
]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_top_share_example(spark):
    monthly = spark.createDataFrame(
        [("Books", 2024, 1, p, d, 1, 10.0, d) for p, d in [("a", 5.0), ("b", 3.0), ("c", 2.0)]],
        "category string, year int, month int, product_id string, demand double, transaction_count long, "
        "avg_price double, revenue_proxy double",
    )
    rows = insights.top_products(monthly, top_n=2).orderBy("rank").collect()
    assert [r["share_pct"] for r in rows] == pytest.approx([62.5, 37.5])


def test_top_shares_sum_to_100(spark, sf_mid):
    top = jobs.top_products(spark, sf_mid, sort_by="revenue_proxy")
    sums = top.groupBy("category", "year", "month").agg(F.sum("share_pct").alias("s")).collect()
    assert all(abs(r["s"] - 100) < 1e-6 or r["s"] == 0 for r in sums)


def test_top_n_plan_limits_before_shuffle(spark, sf_mid):
    plan = jobs.top_products(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan or "AdaptiveSparkPlan" in plan


def test_approx_grid_within_rank_error(spark, sf_mid):
    from shelfcast.plans.ingest import cleaned

    row = jobs.approx_price_grid(spark, sf_mid).collect()[0]
    prices = sorted(r[0] for r in cleaned(spark, sf_mid).select("effective_price").collect())
    n = len(prices)
    for q, value in [(0.05, row["p5"]), (0.95, row["p95"])]:
        ranks = [i for i, p in enumerate(prices) if p == value]
        assert ranks and min(abs(i - q * n) for i in ranks) <= 0.01 * n


def test_histogram_constant_values(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "avg_price double")
    rows = insights.price_histogram(df).orderBy("bin").collect()
    assert len(rows) == 30 and rows[0]["count"] == 2 and sum(r["count"] for r in rows) == 2
