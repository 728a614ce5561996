import pytest
from pyspark.sql import functions as F

from shelfcast.operators import catalog as operators
from shelfcast.plans import catalog, ingest
from shelfcast.sources.tables import read_purchases
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_catalog_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(catalog.build_product_catalog(spark, data_dir), data_dir, catalog.PRODUCT_CATALOG_SQL)


def test_spellings_and_ties(spark):
    # Made-up spellings: a no-break space, another case, "and" for "&", blanks, and two ties.
    named = {"a": ["Home & Kitchen", "home and kitchen ", "Books"], "b": ["Toys", "Books"], "c": [None, "  "], "d": ["Home & Kitchen"],
             None: ["Toys"]}
    rows = [(product, category) for product, categories in named.items() for category in categories]
    raw = spark.createDataFrame(rows, "product_id string, product_category string")
    found = {r["product_id"]: tuple(r)[1:] for r in operators.product_catalog(raw).collect()}
    assert found == {"a": ("Home & Kitchen", 3, 0, 2), "b": ("Books", 2, 0, 1), "c": (None, 2, 2, 0), "d": ("Home & Kitchen", 1, 0, 0)}
    repaired = operators.repair_categories(raw, operators.product_catalog(raw)).groupBy("product_id").agg(
        F.count("*").alias("n"), F.collect_set("product_category").alias("categories"))
    assert {r["product_id"]: (r["n"], r["categories"]) for r in repaired.collect()} == {
        "a": (3, ["Home & Kitchen"]), "b": (2, ["Books"]), "c": (2, []), "d": (1, ["Home & Kitchen"]), None: (1, ["Toys"])}


def test_marts_run_on_repaired_purchases(spark, odd_dir):
    folder = catalog.repair_purchases(spark, odd_dir)
    assert read_purchases(spark, folder).count() == read_purchases(spark, odd_dir).count()
    mart = ingest.build_category_daily_mart(spark, folder)
    names = {r["category"] for r in spark.read.parquet(f"{folder}/catalog").select("category").distinct().collect()}
    loose = {r["product_category"] for r in read_purchases(spark, odd_dir).filter("product_id IS NULL").select("product_category").collect()}
    assert {r["category"] for r in mart.select("category").distinct().collect()} <= names | loose
