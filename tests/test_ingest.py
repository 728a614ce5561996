import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning, marts
from shelfcast.plans import ingest
from tests.oracle import assert_same

RAW_SCHEMA = (
    "transaction_id string, product_id string, product_category string, price double, discount double, "
    "purchase_timestamp string, purchase_probability double, received_at timestamp_ntz"
)
T0 = dt.datetime(2024, 12, 31)

# Worked example: three Books rows on one day, a null id, a negative discount,
# and three rows that cleaning must drop.
WORKED = [
    ("t1", "sku1", "Books", 100.0, 10.0, "2024-01-06 09:00:00", 1.0, T0),
    ("t2", "sku2", "Books", 200.0, None, "2024-01-06 23:59:59", 0.0, T0),
    ("t3", "sku1", "Books", 50.0, 80.0, "2024-01-06T12:00:00", 1.7, T0),
    (None, "sku1", "Books", 120.0, -5.0, "2024-01-08 08:00:00", 1.0, T0),
    ("t5", "sku3", "Home & Kitchen", 400.0, 40.0, "2024-11-29 10:00:00", -0.2, T0),
    ("t6", "sku3", "Home & Kitchen", 0.0, 0.0, "2024-11-29 11:00:00", 1.0, T0),
    ("t7", "sku3", "Home & Kitchen", 300.0, 0.0, "not-a-date", 1.0, T0),
    ("t8", None, "Books", 90.0, 0.0, "2024-01-06 10:00:00", 1.0, T0),
    ("t9", "sku3", "Books", 90.0, 0.0, "2023-02-30 10:00:00", 1.0, T0),
    ("t10", "sku3", "Books", 90.0, 0.0, "06/01/2024 10:00", 1.0, T0),
]


@pytest.fixture(scope="module")
def worked(spark):
    return spark.createDataFrame(WORKED, RAW_SCHEMA)


def test_category_daily_worked_example(worked):
    rows = {(r["date"].isoformat(), r["category"]): r for r in marts.category_daily(cleaning.clean_purchases(worked)).collect()}
    assert set(rows) == {("2024-01-06", "Books"), ("2024-01-08", "Books"), ("2024-11-29", "Home & Kitchen")}
    books = rows[("2024-01-06", "Books")]
    assert books["demand"] == pytest.approx(2.0)
    assert books["avg_price"] == pytest.approx(96.666667, abs=1e-6)
    assert books["transaction_count"] == 3
    assert books["avg_discount"] == pytest.approx(20.0)
    assert books["avg_discount_rate"] == pytest.approx(0.206897, abs=1e-6)
    assert (books["day_of_week"], books["is_weekend"], books["is_holiday_season"]) == (5, 1, 0)
    monday = rows[("2024-01-08", "Books")]
    assert (monday["transaction_count"], monday["avg_discount"], monday["day_of_week"]) == (0, 0.0, 0)
    home = rows[("2024-11-29", "Home & Kitchen")]
    assert home["demand"] == 0.0 and home["avg_price"] == pytest.approx(360.0)
    assert home["avg_discount_rate"] == pytest.approx(0.111111, abs=1e-6) and home["is_holiday_season"] == 1


def test_monthly_is_mean_of_daily_means(worked):
    monthly = marts.product_monthly(marts.product_daily(cleaning.clean_purchases(worked)))
    row = monthly.filter((F.col("product_id") == "sku1") & (F.col("month") == 1)).collect()[0]
    assert (row["demand"], row["transaction_count"]) == (3.0, 2)
    assert row["revenue_proxy"] == pytest.approx(210.0)
    assert row["avg_price"] == pytest.approx(82.5)


def test_quarantine_reasons_and_counts(worked):
    reasons = {r["transaction_id"]: r["reason"] for r in cleaning.quarantine_purchases(worked).collect()}
    assert reasons == {
        "t6": "non_positive_price", "t7": "bad_timestamp", "t8": "missing_field",
        "t9": "bad_timestamp", "t10": "bad_timestamp",
    }
    assert cleaning.clean_purchases(worked).count() + len(reasons) == worked.count()


def test_cleaning_is_idempotent(spark, odd_dir):
    once = ingest.clean_purchases(spark, odd_dir)
    twice = cleaning.clean_purchases(cleaning.raw_from_clean(once))
    assert once.count() == twice.count()
    assert once.exceptAll(twice).isEmpty()


def test_observed_drop_count(spark, odd_dir):
    df, observation = ingest.clean_purchases_with_report(spark, odd_dir)
    kept = df.count()
    report = observation.get
    assert report["rows_in"] - report["rows_dropped"] == kept


def test_cleaning_job_reports_dropped_rows(spark, odd_dir, caplog):
    with caplog.at_level("INFO", logger="shelfcast.ingest"):
        kept = ingest.clean_purchases(spark, odd_dir).count()
    total = ingest.read_purchases(spark, odd_dir).count()
    assert f"dropped {total - kept} of {total} purchase rows" in caplog.text


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (ingest.clean_purchases, ingest.CLEAN_PURCHASES_SQL),
        (ingest.validate_purchases, ingest.VALIDATE_PURCHASES_SQL),
        (ingest.category_daily_mart, ingest.CATEGORY_DAILY_MART_SQL),
        (ingest.product_daily_mart, ingest.PRODUCT_DAILY_MART_SQL),
        (ingest.build_product_monthly_mart, ingest.PRODUCT_MONTHLY_MART_SQL),
        (ingest.quarantine_purchases, ingest.QUARANTINE_PURCHASES_SQL),
    ],
)
def test_matches_reference_sql(spark, request, which, query, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(query(spark, data_dir), data_dir, sql)


def test_strict_validation_rejects_empty(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    with pytest.raises(cleaning.DataQualityError):
        cleaning.validate_purchases(empty, strict=True)
    report = {r["rule"]: r["violations"] for r in cleaning.validate_purchases(empty).collect()}
    assert report["empty_table"] == 1 and report["repeated_row"] == 0


def below_the_shuffle(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    return plan.split("REPARTITION_BY_COL")[-1]


def test_quality_report_groups_rows_after_the_shuffle(spark):
    # A group for almost every row must not fill the memory of the task that scans them.
    assert "Aggregate" not in below_the_shuffle(cleaning.validate_purchases(spark.createDataFrame(WORKED, RAW_SCHEMA)))


def test_product_mart_groups_rows_after_the_shuffle(spark):
    clean = cleaning.clean_purchases(spark.createDataFrame(WORKED, RAW_SCHEMA))
    assert "Aggregate" not in below_the_shuffle(marts.product_daily(clean))
