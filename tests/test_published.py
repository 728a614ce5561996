import pytest
from pyspark.sql import functions as F

from shelfcast.operators import cleaning
from shelfcast.plans import ingest, insights
from shelfcast.sources.published import catalog, publish, read_published


def test_a_failed_run_leaves_what_was_published(spark, tmp_path):
    place = f"{tmp_path}/place"

    def rows(count):
        return lambda folder: spark.range(count).write.parquet(folder)

    def fails(folder):
        raise RuntimeError("stopped")

    assert read_published(spark, place, "a", "id long").isEmpty()
    with pytest.raises(LookupError):
        read_published(spark, place, "a")
    publish(spark, place, {"a": rows(3), "b": rows(4)})
    opened = read_published(spark, place, "a")
    with pytest.raises(RuntimeError):
        publish(spark, place, {"a": rows(5), "b": fails})
    assert [read_published(spark, place, name).count() for name in "ab"] == [3, 4]
    publish(spark, place, {"a": rows(6)})
    assert [read_published(spark, place, name).count() for name in "ab"] == [6, 4] and opened.count() == 3


def test_marts_keep_their_names_and_totals(spark, odd_dir):
    first = ingest.publish_marts(spark, odd_dir)
    rows = {r["mart"]: r for r in first.collect()}
    assert len({round(r["demand"], 6) for r in rows.values()}) == len({r["transaction_count"] for r in rows.values()}) == 1
    assert rows["category_daily"]["revenue"] is None
    assert rows["product_daily"]["revenue"] == pytest.approx(rows["product_monthly"]["revenue"])
    again = {r["mart"]: r for r in ingest.publish_marts(spark, odd_dir).collect()}
    assert all(again[name]["rows"] == r["rows"] and again[name]["demand"] == pytest.approx(r["demand"]) for name, r in rows.items())
    place = ingest.marts_place(spark, odd_dir)
    assert set(catalog(spark, place)) == set(rows)
    for query in (insights.top_products, insights.available_periods):
        published, built = query(spark, odd_dir, published=place), query(spark, odd_dir)
        assert published.columns == built.columns and published.count() == built.count() > 0
    assert insights.top_products(spark, odd_dir, published=f"{place}/none").isEmpty()


def test_list_price_marts(spark, odd_dir, tmp_path):
    keys = ["date", "category"]
    listed = ingest.build_list_price_marts(spark, odd_dir).select(*keys, "demand", "avg_discount", F.col("avg_price").alias("list_price"))
    both = listed.join(ingest.build_category_daily_mart(spark, odd_dir).drop("demand", "avg_discount"), keys)
    assert both.count() == listed.count() > 0 and both.filter("list_price <= 0 OR list_price < avg_price - 1e-9").isEmpty()
    raw = spark.createDataFrame(
        [("Books", 100.0, 10.0), ("Books", 200.0, None), ("Books", 50.0, 80.0)], "product_category string, price double, discount double"
    ).selectExpr("'t' AS transaction_id", "'p' AS product_id", "*", "'2024-01-06 09:00:00' AS purchase_timestamp",
                 "1D AS purchase_probability", "TIMESTAMP_NTZ'2024-01-07' AS received_at")
    row = ingest.marts.category_daily(cleaning.clean_purchases(raw, list_prices=True)).first()
    assert (row["avg_price"], row["avg_discount"], row["avg_discount_rate"]) == pytest.approx((350 / 3, 20.0, 6 / 35))
