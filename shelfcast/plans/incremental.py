"""Incremental refresh of the category-daily mart as late purchases keep arriving.

State lives in one folder: numbered versions of the mart and of its additive
partial sums per (date, category) (demand, price and discount sums, row and id
counts), and a small JSON file naming the current tables and the arrival time
processed so far. A run reads only rows that arrived at or after that time,
finds the keys they touch, adds their partial sums to those keys' sums, and
recomputes just those mart rows; rows of untouched keys are carried over. So
a refresh costs work in proportion to the new arrivals and the mart, never a
rescan of the whole log, and a touched key's row equals the one computed from
all its clean rows, because the sums are additive.

More rows may still arrive at the latest time seen. Rows of that time count in the
mart, but not yet in the sums, and the next run reads that time again.

Rows that cleaning rejected can be kept beside the mart and replayed later, when
their times can be read; they are merged in the same way.

The JSON file is written last: a run that stops midway leaves the previous
version current, and the next run redoes the same work.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.sql import with_views
from shelfcast.operators import cleaning, marts
from shelfcast.session import new_run_folder
from shelfcast.sources.storage import path_exists, read_json, write_json, write_table
from shelfcast.sources.tables import read_purchases
from shelfcast.streaming.marts import mart_from_partials, partial_sums

log = logging.getLogger("shelfcast.incremental")

KEYS = ["date", "category"]
# Arrival mark of an empty first run: the next run then reads every row.
EARLIEST = dt.datetime(1970, 1, 1)
SUMS = ["demand_sum", "price_sum", "rows", "ids", "discount_sum", "revenue_sum"]
#: Day first, 24 hours, no seconds.
FURTHER_LAYOUTS = ["dd/MM/yyyy HH:mm"]


def _state(spark: SparkSession, state_dir: str) -> dict | None:
    path = f"{state_dir}/state.json"
    return read_json(spark, path) if path_exists(spark, path) else None


def _new_version(state_dir: str, state: dict | None) -> tuple[int, str]:
    """Number and folder of the next version.

    Every attempt writes below its own folder; the state file names the tables
    that are current, so a retry after a stop never meets a half-written table.
    """
    version = 0 if state is None else state["version"] + 1
    return version, f"{state_dir}/v={version}-{uuid.uuid4().hex[:8]}"


def _merge(spark: SparkSession, state: dict | None, fresh: DataFrame, attempt: str) -> dict:
    """Write the sums and the mart with ``fresh`` partial sums added; rows that aren't ``settled`` stay out of the sums."""
    settled = fresh.filter("settled").drop("settled")
    if state is None:
        sums, mart = settled, mart_from_partials(fresh, "category")
    else:
        old_sums = spark.read.parquet(state["sums"])
        old_mart = spark.read.parquet(state["mart"])
        touched = fresh.select(*KEYS).distinct()
        kept = old_sums.join(touched, KEYS, "left_semi")
        merged = kept.unionByName(settled).groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
        sums = old_sums.join(touched, KEYS, "left_anti").unionByName(merged)
        mart = old_mart.join(touched, KEYS, "left_anti").unionByName(
            mart_from_partials(kept.unionByName(fresh.drop("settled")), "category"))
    write_table(sums, f"{attempt}/sums")
    write_table(mart, f"{attempt}/mart", order_by=KEYS)
    return {"sums": f"{attempt}/sums", "mart": f"{attempt}/mart"}


def refresh_category_daily(spark: SparkSession, raw: DataFrame, state_dir: str,
                           until: dt.datetime | None = None, keep_rejected: bool = False) -> DataFrame:
    """One refresh run over ``raw`` (the log as it stands); returns the mart version it leaves current.

    The first run loads rows with received_at < ``until`` (all rows if None);
    later runs load rows with received_at >= the processed time (and < ``until``).
    With ``keep_rejected``, rows that cleaning rejects are kept for ``replay_rejected``,
    those of the latest arrival time from the next run on, unless ``until`` is past it.
    """
    state = _state(spark, state_dir)
    arrived = F.col("received_at")
    window = F.lit(True) if until is None else arrived < F.lit(until)
    if state is not None:
        window = window & (arrived >= F.lit(dt.datetime.fromisoformat(state["processed_until"])))
    new_rows = raw.filter(window)
    version, attempt = _new_version(state_dir, state)
    processed = new_rows.agg(F.max("received_at")).first()[0]
    if state is not None and processed is None:
        return spark.read.parquet(state["mart"])
    mark = until or processed or EARLIEST

    # The new arrivals are cleaned once: their partial sums are written, and both
    # the sums and the mart below read that small copy.
    fresh_path = f"{attempt}/arrivals"
    settled = F.coalesce(arrived < F.lit(mark), F.lit(True)).alias("settled")
    write_table(partial_sums(cleaning.clean_purchases(new_rows), "category", settled), fresh_path)
    tables = _merge(spark, state, spark.read.parquet(fresh_path), attempt)
    rejected = [] if state is None else state["rejected"]
    if keep_rejected:
        write_table(cleaning.quarantine_purchases(new_rows.filter(arrived < F.lit(mark))), f"{attempt}/rejected")
        rejected = [*rejected, f"{attempt}/rejected"]
    write_json(spark, f"{state_dir}/state.json", {
        "version": version, "processed_until": mark.isoformat(), **tables, "arrivals": fresh_path, "rejected": rejected,
        "recovered": [] if state is None else state["recovered"],
    })
    return spark.read.parquet(tables["mart"])


def replay_rejected(spark: SparkSession, state_dir: str, layouts: list[str]) -> dict[str, int]:
    """Merge rejected rows whose time fits one of the further ``layouts`` into the mart.

    They are cleaned like all others and kept as clean purchases; the rest stays rejected.
    Both, and the mart, become current in one step, so a row is never merged twice. Returns
    how many rows were recovered, and how many with an unreadable time remain.
    """
    state = _state(spark, state_dir)
    if state is None or not state["rejected"]:
        return {"recovered": 0, "remaining": 0}
    version, attempt = _new_version(state_dir, state)
    rows = cleaning.reparse_quarantined(spark.read.parquet(*state["rejected"]), layouts)
    write_table(cleaning.clean_tagged(rows.filter("ts IS NOT NULL")), f"{attempt}/recovered")
    write_table(rows.filter("ts IS NULL").drop("ts"), f"{attempt}/rejected")
    recovered, remaining = spark.read.parquet(f"{attempt}/recovered"), spark.read.parquet(f"{attempt}/rejected")
    report = {"recovered": recovered.count(), "remaining": remaining.filter(F.col("reason") == cleaning.REASON_TIMESTAMP).count()}
    if report["recovered"]:
        # Rows of the latest arrival time are in the mart but not in the sums, so they are added once more.
        unsettled = spark.read.parquet(state["arrivals"]).filter("NOT settled")
        fresh = partial_sums(recovered, "category", F.lit(True).alias("settled")).unionByName(unsettled)
        tables = _merge(spark, state, fresh, attempt)
        write_json(spark, f"{state_dir}/state.json", {
            **state, **tables, "version": version, "rejected": [f"{attempt}/rejected"],
            "recovered": [*state["recovered"], f"{attempt}/recovered"],
        })
    return report


def current_mart(spark: SparkSession, state_dir: str) -> DataFrame:
    """The mart as the last finished run left it."""
    return spark.read.parquet(_state(spark, state_dir)["mart"])


def default_cutoff(raw: DataFrame) -> dt.datetime:
    """Midpoint of the arrival times: both runs then have work to do."""
    row = raw.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2


def incremental_category_daily_refresh(spark: SparkSession, data_dir: str, cutoff: dt.datetime | None = None
                                       ) -> DataFrame:
    """First run up to ``cutoff``, then a later run that merges everything that arrived since."""
    raw = read_purchases(spark, data_dir)
    cutoff = cutoff or default_cutoff(raw)
    state_dir = new_run_folder(spark, "category_daily_incremental")
    refresh_category_daily(spark, raw, state_dir, until=cutoff)
    return refresh_category_daily(spark, raw, state_dir)


def replay_quarantine(spark: SparkSession, data_dir: str, layouts: list[str] | None = None) -> DataFrame:
    """The category-daily mart after quarantined purchases with further date ``layouts`` were merged into it.

    How many rows were recovered and how many remain is logged, and kept in ``report.json``
    beside the tables.
    """
    raw = read_purchases(spark, data_dir)
    state_dir = new_run_folder(spark, "category_daily_replay")
    last = raw.agg(F.max("received_at")).first()[0] or EARLIEST
    refresh_category_daily(spark, raw, state_dir, until=last + dt.timedelta(microseconds=1), keep_rejected=True)
    report = replay_rejected(spark, state_dir, FURTHER_LAYOUTS if layouts is None else layouts)
    log.info("recovered %s quarantined purchases, %s remain", report["recovered"], report["remaining"])
    write_json(spark, f"{state_dir}/report.json", report)
    return current_mart(spark, state_dir)


# Reference SQL (DuckDB): the mart over clean purchases and those with a day-first time.
REPLAY_QUARANTINE_SQL = with_views([
    ("readable", r"""
SELECT * REPLACE (CASE WHEN regexp_full_match(purchase_timestamp, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}')
    THEN coalesce(strftime(try_strptime(purchase_timestamp, '%d/%m/%Y %H:%M'), '%Y-%m-%d %H:%M:%S'), purchase_timestamp)
    ELSE purchase_timestamp END AS purchase_timestamp)
FROM purchases
"""),
    ("clean", cleaning.CLEAN_PURCHASES_SQL.replace("FROM purchases", "FROM readable")),
], marts.CATEGORY_DAILY_FROM_CLEAN_SQL)
