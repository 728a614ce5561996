import gc
import shutil
import time
from dataclasses import replace

import numpy as np
import pytest
from pyspark import RDD, cloudpickle
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings
from shelfcast.operators import boosting

NAMES = ["a", "b", "c"]
SMALL = BoostingSettings(max_trees=15, step_size=0.2, leaves=6)


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(3000, 3)).round(2)
    x[:, 2] = x[:, 2] > 0
    demand = rng.poisson(np.exp(1 + 0.6 * x[:, 0] * x[:, 2]))
    table = [(i, *map(float, line), float(d), i >= 2700) for i, (line, d) in enumerate(zip(x, demand))]
    return spark.createDataFrame(table, "id long, a double, b double, c double, demand double, is_validation boolean").cache()


def fit(rows, settings, seed=1):
    return boosting.fit_boosted_trees(rows, NAMES, ["id"], settings, seed)


def walk(model, row):
    """The forecast of one row, tree by tree."""
    trees, score = {}, 0.0
    for tree, node, *rest in model.nodes:
        trees.setdefault(tree, {})[node] = rest
    for tree in trees.values():
        node = tree[0]
        while node[0] != boosting.LEAF:
            node = tree[node[2] if row[NAMES[node[0]]] <= node[1] else node[3]]
        score += node[4]
    return np.exp(score)


def test_all_trees_at_once_score_as_one_by_one(rows):
    model = fit(rows, SMALL)
    found = boosting.score_rows(model, rows, NAMES, "forecast").limit(300).collect()
    assert np.allclose([r["forecast"] for r in found], [walk(model, r) for r in found], rtol=1e-12)


def test_several_tasks_grow_the_same_trees_as_one(rows):
    one, several = fit(rows, replace(SMALL, max_trees=3)), fit(rows, replace(SMALL, max_trees=3, task_rows=1200))
    assert [n[:6] for n in one.nodes] == [n[:6] for n in several.nodes]
    assert np.allclose([n[6] for n in one.nodes], [n[6] for n in several.nodes])
    assert fit(rows.repartition(7), replace(SMALL, max_trees=3)).nodes == one.nodes != fit(rows, replace(SMALL, max_trees=3), seed=2).nodes


def test_spread_rows_need_no_barrier(rows, monkeypatch):
    # Every barrier exchange takes about a second, several a tree. Scores are also computed from the start again.
    monkeypatch.setattr(boosting, "REPLAY_TREES", 2)
    began = time.time()
    spread = fit(rows, replace(SMALL, max_trees=12, task_rows=2500))
    assert time.time() - began < 45
    assert [n[:6] for n in spread.nodes] == [n[:6] for n in fit(rows, replace(SMALL, max_trees=12)).nodes]


def test_spread_rows_stay_on_their_executors_and_are_prepared_again_where_lost(spark, rows, monkeypatch):
    monkeypatch.setattr(boosting, "REPLAY_TREES", 2)
    settings, cached, count = replace(SMALL, max_trees=6), [], boosting._ManyTasks.count

    def watched(spread, *args):
        cached.append(sum(info.memSize() + info.diskSize() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()
                          if info.id() == spread.parts.id()))
        if len(cached) == 8:  # In the middle of a tree one part loses its rows.
            run = spread.run
            spread.parts.filter(lambda part: part == 1).foreach(lambda part: shutil.rmtree(boosting._folder(run, part)))
        return count(spread, *args)

    monkeypatch.setattr(boosting._ManyTasks, "count", watched)
    spread = fit(rows, replace(settings, task_rows=2500))
    assert len(cached) > 8 and 0 < max(cached) < 5000
    assert [n[:6] for n in spread.nodes] == [n[:6] for n in fit(rows, settings).nodes]


def test_jobs_of_spread_rows_start_without_delay(rows, monkeypatch):
    # A tree takes several jobs, so what each waits for adds up over hundreds of trees.
    sent, frozen, map_parts, run = [], [], RDD.map, boosting._ManyTasks._run

    def watched(spread, act, scores=False):
        with monkeypatch.context() as patch:
            patch.setattr(RDD, "map", lambda parts, f, *args: sent.append(len(cloudpickle.dumps(f))) or map_parts(parts, f, *args))
            found = run(spread, lambda part: (act(part), gc.get_freeze_count()), scores)
        frozen.extend(count for _, count in found)
        return [result for result, _ in found]

    monkeypatch.setattr(boosting._ManyTasks, "_run", watched)
    fit(rows, replace(SMALL, max_trees=2, task_rows=2500))
    assert min(sent) > 65_536 and min(frozen) > 0


def test_features_counted_together_keep_their_sums():
    rng = np.random.default_rng(3)
    codes = np.column_stack([rng.integers(0, 9, 500), rng.integers(0, 9, 500), rng.integers(0, 2, 500)]).astype(np.uint8)
    bundles = boosting._bundle(codes, 30)
    assert [members for members, *_ in bundles] == [[0, 2], [1]]
    for members, joint, cells in bundles:
        assert (cells[joint] == codes[:, members]).all()


def test_leaves_hold_enough_rows_and_training_stops_early(rows):
    model = fit(rows, replace(SMALL, max_trees=400, patience=5))
    assert 5 < model.tree_count < 400
    sizes = [sum(n[2] == boosting.LEAF for n in model.nodes if n[0] == tree) for tree in range(1, model.tree_count + 1)]
    assert max(sizes) == 6
    held_out = boosting.score_rows(model, rows.filter("is_validation"), NAMES, "forecast").toPandas()
    loss = boosting.tweedie_loss(held_out["demand"], np.log(held_out["forecast"]), 1.5).mean()
    plain = boosting.tweedie_loss(held_out["demand"], np.log(rows.filter("NOT is_validation").agg(F.avg("demand")).first()[0]), 1.5).mean()
    assert loss < plain
    assert model.importances(3)[[0, 2]].min() > model.importances(3)[1]


def test_rows_without_demand(spark, rows):
    model = fit(rows.withColumn("demand", F.lit(0.0)), SMALL)
    assert boosting.score_rows(model, rows, NAMES, "forecast").agg(F.max("forecast")).first()[0] < 1e-6
    few = fit(rows.limit(3).withColumn("is_validation", F.lit(False)), SMALL)
    assert boosting.score_rows(few, rows, NAMES, "forecast").filter("forecast IS NULL").isEmpty()
