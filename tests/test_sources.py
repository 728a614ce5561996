import tempfile

import pytest

from shelfcast.operators import cleaning, marts
from shelfcast.operators.cleaning import DataQualityError
from shelfcast.plans import ingest
from shelfcast.sources import files


def _write_csv(lines):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return folder


def test_reordered_csv_columns_bind_by_name(spark):
    # Made-up transactions for the test; the header order differs from the usual one.
    folder = _write_csv([
        "Purchase Probability,Price,Product_Category,Product_ID,Purchase_Timestamp,Discount,Transaction_ID",
        "1,100,Books,sku1,2024-01-06 09:00:00,10,t1",
        "0,200,Books,sku2,2024-01-06 23:59:59,,t2",
        "1.7,50,Books,sku1,2024-01-06T12:00:00,80,t3",
        "1,abc,Books,sku9,2024-01-06 12:00:00,0,t4",
    ])
    raw = files.read_transactions_csv(spark, folder)
    rows = {r["transaction_id"]: r for r in raw.collect()}
    assert rows["t1"]["price"] == 100.0 and rows["t1"]["product_id"] == "sku1"
    assert rows["t2"]["discount"] is None and rows["t4"]["price"] is None
    mart = marts.category_daily(cleaning.clean_purchases(raw)).collect()
    assert len(mart) == 1 and mart[0]["avg_price"] == pytest.approx(96.666667, abs=1e-6)


def test_csv_without_required_column_is_rejected(spark):
    folder = _write_csv(["Transaction_ID,Product_ID,Price", "t1,sku1,10"])
    with pytest.raises(DataQualityError):
        files.read_transactions_csv(spark, folder)


def test_missing_mart_reads_empty(spark):
    missing = tempfile.mkdtemp(prefix="nomart-") + "/absent"
    assert files.read_product_daily(spark, missing).count() == 0
    assert files.read_product_monthly(spark, missing).columns == marts.PRODUCT_MONTHLY_COLUMNS


def test_written_monthly_mart_reads_back(spark, sf_small):
    written = ingest.build_product_monthly_mart(spark, sf_small)
    assert written.count() == ingest.product_monthly_mart(spark, sf_small).count()
