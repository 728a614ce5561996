import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.quantiles import exact_quantiles

PROBS = {"p0": 0.0, "q1": 0.25, "med": 0.5, "p90": 0.9, "p100": 1.0}


def _rows():
    rng = random.Random(7)
    rows = []
    # One hot group holding most rows, with many repeated values.
    rows += [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [("single", 3.5)]
    rows += [("nulls", None), ("nulls", None)]
    rows += [("mixed", None), ("mixed", 2.0), ("mixed", 1.0), ("mixed", None)]
    rows += [(None, 10.0), (None, 20.0)]
    rng.shuffle(rows)
    return rows


def _expected(df, keys, probs):
    aggs = [F.percentile("v", F.lit(p)).alias(n) for n, p in probs.items()]
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def test_matches_spark_percentile(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
    want = {r["g"]: r for r in _expected(df, ["g"], PROBS).collect()}
    assert "nulls" not in got and want["nulls"]["med"] is None
    for g, row in want.items():
        if g == "nulls":
            continue
        for name in PROBS:
            assert got[g][name] == pytest.approx(row[name], rel=1e-12, abs=1e-9), (g, name)


def test_whole_table_quantiles(spark):
    df = spark.createDataFrame(_rows(), "g string, v double")
    got = exact_quantiles(df, [], "v", PROBS).collect()
    want = _expected(df, [], PROBS).collect()[0]
    assert len(got) == 1
    for name in PROBS:
        assert got[0][name] == pytest.approx(want[name], rel=1e-12)


def test_empty_input_gives_no_rows(spark):
    df = spark.createDataFrame([("a", None)], "g string, v double")
    assert exact_quantiles(df, [], "v", {"med": 0.5}).count() == 0
    assert exact_quantiles(df, ["g"], "v", {"med": 0.5}).count() == 0


def test_random_inputs_match_numpy(spark):
    rng = np.random.default_rng(11)
    for trial in range(6):
        n = int(rng.integers(1, 400))
        groups = rng.choice(["a", "b", "c"], size=n, p=[0.7, 0.2, 0.1])
        values = np.round(rng.normal(0, 10, size=n), int(rng.integers(0, 3)))
        rows = [(str(g), None if rng.random() < 0.05 else float(v)) for g, v in zip(groups, values)]
        df = spark.createDataFrame(rows, "g string, v double")
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", PROBS).collect()}
        for g in set(groups):
            vals = np.array([v for k, v in rows if k == g and v is not None])
            if len(vals) == 0:
                assert g not in got
                continue
            for name, p in PROBS.items():
                assert got[g][name] == pytest.approx(np.percentile(vals, p * 100), rel=1e-9, abs=1e-9), (trial, g, name)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_large_group_without_exchange_reuse(spark, reuse):
    """Ranks come from the values alone, whether or not Spark shares a shuffle between branches."""
    n = 1_200_000
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        # 7919 and n have no common factor, so the values are 0 to n - 1 in mixed order.
        rows = spark.range(n).select(F.lit("all").alias("g"), ((F.col("id") * 7919) % n - 1000).alias("v"))
        got = exact_quantiles(rows, ["g"], "v", PROBS).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    for name, p in PROBS.items():
        assert got[name] == pytest.approx(p * (n - 1) - 1000, abs=1e-6)
