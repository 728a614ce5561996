import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.columns import timestamp_in_layout
from shelfcast.operators import cleaning, marts
from shelfcast.plans import incremental
from shelfcast.plans.ingest import CATEGORY_DAILY_MART_SQL
from shelfcast.sources.tables import PURCHASES_SCHEMA, read_purchases
from shelfcast.streaming.marts import read_stream_mart, read_stream_quarantine, start_daily_mart_stream
from tests.oracle import assert_same


def _write_arrivals(raw, folder, cut_points):
    """Write arrival-ordered chunks of the log, one folder per chunk, oldest first."""
    edges = [None, *cut_points, None]
    for i in range(len(edges) - 1):
        part = raw
        if edges[i] is not None:
            part = part.filter(F.col("received_at") >= F.lit(edges[i]))
        if edges[i + 1] is not None:
            part = part.filter(F.col("received_at") < F.lit(edges[i + 1]))
        part.coalesce(1).write.parquet(f"{folder}/arrivals-{i:04d}")


def test_stream_survives_restart_and_matches_batch(spark, odd_dir):
    raw = read_purchases(spark, odd_dir)
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    cut = dt.datetime(2024, 1, 1)
    _write_arrivals(raw.filter(F.col("received_at") < F.lit(cut)), source, [dt.datetime(2023, 7, 1)])
    start_daily_mart_stream(spark, f"{source}/arrivals-*", state).awaitTermination()
    # Later arrivals land while the stream is stopped; the restarted stream reads only them.
    raw.filter(F.col("received_at") >= F.lit(cut)).coalesce(1).write.parquet(f"{source}/arrivals-0002")
    start_daily_mart_stream(spark, f"{source}/arrivals-*", state).awaitTermination()
    assert_same(read_stream_mart(spark, state), odd_dir, CATEGORY_DAILY_MART_SQL)
    rejected = read_stream_quarantine(spark, state).count()
    assert rejected == cleaning.quarantine_purchases(raw).count()


def test_stream_restart_after_partial_input(spark, sf_small):
    raw = read_purchases(spark, sf_small)
    source = tempfile.mkdtemp(prefix="arrivals-")
    state = tempfile.mkdtemp(prefix="stream-state-")
    raw.filter(F.col("received_at") < F.lit(dt.datetime(2024, 1, 1))).coalesce(1).write.parquet(f"{source}/arrivals-0000")
    start_daily_mart_stream(spark, f"{source}/arrivals-*", state, grain="product").awaitTermination()
    raw.filter(F.col("received_at") >= F.lit(dt.datetime(2024, 1, 1))).coalesce(1).write.parquet(f"{source}/arrivals-0001")
    start_daily_mart_stream(spark, f"{source}/arrivals-*", state, grain="product").awaitTermination()
    expected = marts.product_daily(cleaning.clean_purchases(raw))
    got = read_stream_mart(spark, state, "product")
    assert got.count() == expected.count()
    diff = got.join(expected, ["date", "product_id", "category"]).filter(
        (F.abs(got["demand"] - expected["demand"]) > 1e-9) | (got["transaction_count"] != expected["transaction_count"])
        | (F.abs(got["avg_price"] - expected["avg_price"]) > 1e-9)
    )
    assert diff.isEmpty()


def test_incremental_refresh_any_cutoff(spark, odd_dir):
    for cutoff in [dt.datetime(2023, 3, 1), dt.datetime(2024, 6, 15), dt.datetime(2030, 1, 1)]:
        mart = incremental.incremental_category_daily_refresh(spark, odd_dir, cutoff)
        assert mart.groupBy("date", "category").count().filter(F.col("count") > 1).isEmpty()
        assert_same(mart, odd_dir, CATEGORY_DAILY_MART_SQL)


def test_incremental_rerun_without_arrivals_keeps_mart(spark, sf_small):
    raw = read_purchases(spark, sf_small)
    state = tempfile.mkdtemp(prefix="incremental-")
    first = incremental.refresh_category_daily(spark, raw, state)
    again = incremental.refresh_category_daily(spark, raw, state)
    assert first.exceptAll(again).isEmpty() and again.exceptAll(first).isEmpty()


def test_incremental_refresh_in_three_runs(spark, odd_dir):
    raw = read_purchases(spark, odd_dir)
    state = tempfile.mkdtemp(prefix="incremental-")
    incremental.refresh_category_daily(spark, raw, state, until=dt.datetime(2023, 9, 1))
    incremental.refresh_category_daily(spark, raw, state, until=dt.datetime(2024, 5, 1))
    mart = incremental.refresh_category_daily(spark, raw, state)
    assert_same(mart, odd_dir, CATEGORY_DAILY_MART_SQL)


def test_incremental_refresh_retried_after_a_stop(spark, odd_dir, monkeypatch):
    raw = read_purchases(spark, odd_dir)
    state = tempfile.mkdtemp(prefix="incremental-")
    incremental.refresh_category_daily(spark, raw, state, until=dt.datetime(2024, 1, 1))

    def stop(*args, **kwargs):
        raise RuntimeError("stopped before the state was saved")

    # The second run writes its tables, then stops before naming them current.
    with monkeypatch.context() as patch:
        patch.setattr(incremental, "write_json", stop)
        try:
            incremental.refresh_category_daily(spark, raw, state)
        except RuntimeError:
            pass
    mart = incremental.refresh_category_daily(spark, raw, state)
    assert_same(mart, odd_dir, CATEGORY_DAILY_MART_SQL)


def _purchase(number, time, received, probability=0.5, product="sku", price=10.0):
    return (f"t{number}", product, "Books", price, 0.0, time, probability, received)


def test_rows_that_arrive_at_the_last_time_seen_count_once(spark):
    state = tempfile.mkdtemp(prefix="incremental-")
    early, last = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    rows = [_purchase(1, "2024-01-01 10:00:00", early), _purchase(2, "2024-01-01 11:00:00", last)]
    first = incremental.refresh_category_daily(spark, spark.createDataFrame(rows, PURCHASES_SCHEMA), state)
    assert first.first()["transaction_count"] == 2
    # Rows become visible later, but with the arrival time up to which the first run had read.
    rows += [_purchase(3, "2024-01-01 12:00:00", last), _purchase(4, "2024-01-02 12:00:00", last)]
    for _ in range(2):
        mart = incremental.refresh_category_daily(spark, spark.createDataFrame(rows, PURCHASES_SCHEMA), state)
        assert [(r["transaction_count"], r["demand"]) for r in mart.orderBy("date").collect()] == [(3, 1.5), (1, 0.5)]


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_replayed_mart_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_same(incremental.replay_quarantine(spark, data_dir), data_dir, incremental.REPLAY_QUARANTINE_SQL)


def test_replay_without_layouts_leaves_the_plain_mart(spark, odd_dir):
    assert_same(incremental.replay_quarantine(spark, odd_dir, layouts=[]), odd_dir, CATEGORY_DAILY_MART_SQL)


def test_replaying_again_changes_nothing(spark):
    # Rejected rows made up for the test: day first, an impossible day, US order, a missing product, a price of 0.
    arrived = dt.datetime(2024, 5, 1)
    texts = ["03/04/2024 09:05", "31/02/2024 09:05", "04/13/2024 09:05", "03/04/2024 09:05\n", "03/04/2024 24:00"]
    rows = [_purchase(0, "2024-04-03 08:00:00", arrived), *[_purchase(i + 1, text, arrived) for i, text in enumerate(texts)],
            _purchase(8, texts[0], arrived, product=None), _purchase(9, texts[0], arrived, price=0.0)]
    raw = spark.createDataFrame(rows, PURCHASES_SCHEMA)
    state = tempfile.mkdtemp(prefix="incremental-")
    incremental.refresh_category_daily(spark, raw, state, until=dt.datetime(2024, 6, 1), keep_rejected=True)
    assert incremental.replay_rejected(spark, state, ["dd/MM/yyyy HH:mm"]) == {"recovered": 1, "remaining": 4}
    merged = incremental.current_mart(spark, state).collect()
    assert [(r["date"], r["transaction_count"]) for r in merged] == [(dt.date(2024, 4, 3), 2)]
    assert incremental.replay_rejected(spark, state, ["dd/MM/yyyy HH:mm"]) == {"recovered": 0, "remaining": 4}
    assert incremental.current_mart(spark, state).collect() == merged
    # A further layout recovers one more row later; rows that arrive afterwards are still merged.
    assert incremental.replay_rejected(spark, state, ["dd/MM/yyyy HH:mm", "MM/dd/yyyy HH:mm"]) == {"recovered": 1, "remaining": 3}
    late = raw.unionByName(spark.createDataFrame([_purchase(10, "2024-04-03 20:00:00", dt.datetime(2024, 6, 2))], PURCHASES_SCHEMA))
    counts = {r["date"]: r["transaction_count"] for r in incremental.refresh_category_daily(spark, late, state).collect()}
    assert counts == {dt.date(2024, 4, 3): 3, dt.date(2024, 4, 13): 1}


def test_replay_keeps_rows_of_the_last_arrival_time(spark):
    # Made-up rows: the replay touches a day that also has a row of the latest arrival time.
    rows = [_purchase(1, "03/04/2024 09:05", dt.datetime(2024, 5, 1)), _purchase(2, "2024-04-03 10:00:00", dt.datetime(2024, 5, 2))]
    raw, state = spark.createDataFrame(rows, PURCHASES_SCHEMA), tempfile.mkdtemp(prefix="incremental-")
    incremental.refresh_category_daily(spark, raw, state, keep_rejected=True)
    incremental.replay_rejected(spark, state, ["dd/MM/yyyy HH:mm"])
    assert incremental.current_mart(spark, state).first()["transaction_count"] == 2
    assert incremental.refresh_category_daily(spark, raw, state, keep_rejected=True).first()["transaction_count"] == 2


def test_layouts_need_a_whole_date():
    for layout in ["HH:mm", "dd/MM", "dd/MM/yyyy dd"]:
        with pytest.raises(ValueError, match="layout"):
            timestamp_in_layout("purchase_timestamp", layout)
