"""Gradient-boosted trees with Tweedie loss, for counts with many zeros such as daily demand.

Training rows are kept as small bin numbers. Up to ``task_rows`` of them are fitted in one
task, without any exchange. More are spread over tasks, and each level of a tree is then one
job: the tasks count their histograms of gradients, and the best splits come from the sum.
Between the jobs the rows and their scores stay in Spark's local folders of the executor that
prepared them, so that a job moves histograms only; what an executor loses is computed again
from the written feature table and the trees so far.

Which rows a tree sees follows from a hash of the row's keys and the tree's number, so
a seed gives the same model however the rows are spread, up to rounding in
the sums of several tasks.
"""

from __future__ import annotations

import gc
import mmap
import os
import pickle
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import BoostingSettings

NODE_SCHEMA = "tree int, node int, feature int, threshold double, left int, right int, value double, gain double"
LEAF = -1
#: Lower limit of scores, so that a training set without any demand still has a finite model.
LOWEST_SCORE = -20.0
#: Gains up to this are rounding.
LEAST_GAIN = 1e-9
#: Rows whose bins are counted at once.
CHUNK_ROWS = 1 << 16
#: Values that features counted together may take.
MOST_CELLS = 4096
#: Trees that one job repeats where lost rows are prepared again.
REPLAY_TREES = 50
#: Times that lost rows are prepared again for one job before training gives up.
MOST_LAYOUTS = 3
#: Length that a job's function is filled up to, more than one network segment. What is shorter is held back for some 40 ms,
#: until the Python worker has confirmed the beginning of its task.
FILLED_BYTES = 80_000
#: A split: node, feature, highest bin that goes left, number of the left child; the right one follows it.
Cut = tuple[int, int, int, int]


def tweedie_gradients(demand: np.ndarray, score: np.ndarray, power: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the Tweedie deviance by the score, the logarithm of the forecast."""
    low, high = demand * np.exp((1 - power) * score), np.exp((2 - power) * score)
    return high - low, (2 - power) * high - (1 - power) * low


def tweedie_loss(demand: np.ndarray, score: np.ndarray, power: float) -> np.ndarray:
    return np.exp((2 - power) * score) / (2 - power) - demand * np.exp((1 - power) * score) / (1 - power)


def _draw(keys: np.ndarray, number: int) -> np.ndarray:
    """A uniform number in [0, 1) for each key, another for each ``number``."""
    mixed = keys ^ np.uint64((number * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return (mixed ^ mixed >> np.uint64(31)) / 2.0**64


def _bundle(codes: np.ndarray, most_cells: int) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
    """Features whose bins take few values together share one code, so that a row is counted once for all of them.

    Each bundle has its features, a code for each row, and the features' bins of each code.
    """
    bundles: list[tuple[list[int], np.ndarray, np.ndarray]] = []
    for feature, column in enumerate(codes.T):
        for i, (members, joint, cells) in enumerate([*bundles, ([], np.zeros(len(codes), np.uint16), np.zeros((1, 0), np.uint8))]):
            pairs = joint.astype(np.int32) * 256 + column
            found = np.flatnonzero(np.bincount(pairs, minlength=1))
            if len(found) > most_cells and members:
                continue
            number = np.zeros(len(cells) * 256, np.uint16)
            number[found] = np.arange(len(found))
            bundles[i:i + 1] = [([*members, feature], number[pairs], np.column_stack([cells[found // 256], found % 256]).astype(np.uint8))]
            break
    return bundles


class _Rows:
    """One task's training rows: bin numbers, demand, scores so far and, while a tree grows, the rows in each of its leaves."""

    def __init__(self, batches: Iterator[pa.RecordBatch], edges: list[np.ndarray], settings: BoostingSettings):
        parts = [(np.zeros((0, len(edges)), np.uint8), np.zeros(0), np.zeros(0, np.uint64), np.zeros(0, bool))]
        for batch in batches:
            codes = [np.searchsorted(edge, batch.column(f"f{i}").to_numpy()) for i, edge in enumerate(edges)]
            parts.append((np.column_stack(codes).astype(np.uint8), np.maximum(batch.column("demand").to_numpy(), 0.0),
                          batch.column("row_key").to_numpy().view(np.uint64), batch.column("is_validation").to_numpy(zero_copy_only=False)))
        codes, self.demand, self.keys, self.tail = map(np.concatenate, zip(*parts))
        # Few rows are counted feature by feature: joint codes would have more values than they save.
        self.bundles = _bundle(codes, MOST_CELLS if len(codes) > CHUNK_ROWS else 0)
        self.shape = len(edges), max(map(len, edges)) + 1
        self.score, self.gradient, self.curvature = np.zeros((3, len(self.demand)))
        self.settings = settings
        self.leaves: dict[int, list[np.ndarray]] = {}

    def totals(self) -> np.ndarray:
        """Demand and number of the rows to fit, number of those held out."""
        return np.array([self.demand[~self.tail].sum(), (~self.tail).sum(), self.tail.sum()], dtype=np.float64)

    def loss(self) -> float:
        return tweedie_loss(self.demand[self.tail], self.score[self.tail], self.settings.tweedie_power).sum()

    def plant(self, number: int, seed: int) -> None:
        """Begin a tree: its root holds the rows drawn for it, and apart from them the others."""
        drawn, (self.gradient, self.curvature) = ~self.tail, np.zeros((2, len(self.demand)))
        for part in (slice(start, start + CHUNK_ROWS) for start in range(0, len(self.demand), CHUNK_ROWS)):
            drawn[part] &= _draw(self.keys[part], seed * 1_000_003 + number) < self.settings.row_share
            self.gradient[part], self.curvature[part] = tweedie_gradients(self.demand[part], self.score[part], self.settings.tweedie_power)
        self.leaves = {0: [np.flatnonzero(drawn), np.flatnonzero(~drawn)]}

    def split(self, cuts: list[Cut]) -> None:
        for node, feature, highest, left in cuts:
            members, codes, cells = next(bundle for bundle in self.bundles if feature in bundle[0])
            stays = cells[:, members.index(feature)] <= highest
            self.leaves[left], self.leaves[left + 1] = [], []
            for rows in self.leaves.pop(node):
                is_left = stays.take(codes.take(rows))
                self.leaves[left].append(rows.take(np.flatnonzero(is_left)))
                self.leaves[left + 1].append(rows.take(np.flatnonzero(~is_left)))

    def histograms(self, nodes: list[int]) -> np.ndarray:
        """Number of drawn rows and their sums of gradient and curvature, by leaf, feature and bin."""
        width, bins = self.shape
        sums = np.zeros((3, len(nodes), width, bins))
        counted = [np.zeros((3, len(nodes), len(cells))) for _, _, cells in self.bundles]
        for i, node in enumerate(nodes):
            for start in range(0, len(self.leaves[node][0]), CHUNK_ROWS):
                rows = self.leaves[node][0][start:start + CHUNK_ROWS]
                gradient, curvature = self.gradient[rows], self.curvature[rows]
                for (_, codes, cells), total in zip(self.bundles, counted):
                    places = codes[rows].astype(np.int64)
                    for kind, weights in enumerate((None, gradient, curvature)):
                        total[kind, i] += np.bincount(places, weights, len(cells))
        first = np.arange(3 * len(nodes))[:, None] * bins
        for (members, _, cells), total in zip(self.bundles, counted):
            for column, feature in enumerate(members):
                by_bin = np.bincount((first + cells[:, column]).ravel(), total.ravel(), first.size * bins)
                sums[:, :, feature] = by_bin.reshape(3, len(nodes), bins)
        return sums

    def add(self, cuts: list[Cut], values: list[float]) -> None:
        """Make the last splits of a tree and add its values to the scores. Without a planted tree, ``cuts`` are all its splits."""
        self.leaves = self.leaves or {0: [np.arange(len(self.demand))]}
        self.split(cuts)
        for node, parts in self.leaves.items():
            for rows in parts:
                self.score[rows] += values[node]
        self.leaves = {}


class _OneTask:
    """Rows that are all at hand."""

    def __init__(self, rows: _Rows):
        self.rows = rows

    def totals(self) -> np.ndarray:
        return self.rows.totals()

    def plant(self, number: int, seed: int) -> tuple[float, np.ndarray]:
        """Begin a tree; returns the loss of the trees before it and the histograms of its root."""
        loss = self.rows.loss()
        self.rows.plant(number, seed)
        return loss, self.rows.histograms([0])

    def count(self, cuts: list[Cut], nodes: list[int]) -> np.ndarray:
        """Split further; returns the histograms of some of the new leaves."""
        self.rows.split(cuts)
        return self.rows.histograms(nodes)

    def add(self, cuts: list[Cut], values: list[float]) -> None:
        self.rows.add(cuts, values)


def _folder(run: str, part: int) -> str:
    """Where an executor keeps a part of the rows: in one of Spark's local folders, which end with the executor."""
    homes = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir()).split(",")
    return os.path.join(homes[part % len(homes)], f"boosting-{run}-{part}")


def _keep(path: str, value: Any) -> None:
    """Write a value whole or not at all, its arrays apart from it and aligned."""
    arrays: list[pickle.PickleBuffer] = []
    head = pickle.dumps(value, protocol=5, buffer_callback=arrays.append)
    with tempfile.NamedTemporaryFile(dir=os.path.dirname(path), delete=False) as file:
        pickle.dump((head, [array.raw().nbytes for array in arrays]), file)
        for array in arrays:
            file.write(bytes(-file.tell() % 64))
            file.write(array.raw())
    os.replace(file.name, path)


def _kept(path: str) -> Any:
    """A written value. Its arrays are read as they are used, and changes to them stay in memory."""
    with open(path, "rb") as file:
        head, sizes = pickle.load(file)
        place, arrays = file.tell(), []
        content = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_COPY))
    for size in sizes:
        place += -place % 64
        arrays.append(content[place:place + size])
        place += size
    return pickle.loads(head, buffers=arrays)


class _ManyTasks:
    """Rows spread over tasks, with the methods of ``_OneTask``. Sums are taken in the order of the parts, so that they repeat to the last bit.

    Each job finds the rows as the job before it left them. The two latest states are kept, so that a task can be tried again.
    """

    def __init__(self, laid_out: DataFrame, edges: list[np.ndarray], settings: BoostingSettings):
        self.laid_out, self.edges, self.settings = laid_out, edges, settings
        self.trees: list[tuple[list[Cut], list[float]]] = []
        self.planted: tuple[int, int] | None = None
        self.cuts: list[Cut] = []
        self.added: tuple[list[Cut], list[float]] = [], []
        self._lay_out()

    def _lay_out(self) -> None:
        self.run, self.step, self.scored = uuid.uuid4().hex, 0, 0
        run, edges, settings = self.run, self.edges, self.settings

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            part = TaskContext.get().partitionId()
            rows = _Rows(batches, edges, settings)
            os.makedirs(_folder(run, part), exist_ok=True)
            _keep(f"{_folder(run, part)}/rows", rows)
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32())], ["part"])

        # The cached part numbers tie each part to the executor that has its rows.
        self.parts: RDD = self.laid_out.mapInArrow(pack, "part int").rdd.map(lambda row: row["part"]).persist(StorageLevel.MEMORY_AND_DISK)

    def _job(self, act: Callable[[_Rows], Any], scores: bool) -> list:
        """What ``act`` returns for each part, None where the rows are not at hand. ``scores`` tells that it changes scores and gradients."""
        run, step, scored = self.run, self.step, self.scored

        def work(part: int, filling: bytes = bytes(FILLED_BYTES)) -> tuple[int, Any]:
            if not gc.get_freeze_count():
                gc.freeze()  # Workers look for garbage after each task: the loaded packages are left out from now on.
            folder = _folder(run, part)
            try:
                rows = _kept(f"{folder}/rows")
                if step:
                    (at, rows.leaves), (scored_at, *state) = _kept(f"{folder}/leaves-{step % 2}"), _kept(f"{folder}/scores-{scored % 2}")
                    if (at, scored_at) != (step, scored):
                        return part, None
                    rows.score, rows.gradient, rows.curvature = state
            except FileNotFoundError:
                return part, None
            result = act(rows)
            if scores:
                _keep(f"{folder}/scores-{(scored + 1) % 2}", (scored + 1, rows.score, rows.gradient, rows.curvature))
            _keep(f"{folder}/leaves-{(step + 1) % 2}", (step + 1, rows.leaves))
            return part, result

        found = [result for _, result in sorted(self.parts.map(work).collect(), key=lambda pair: pair[0])]
        self.step, self.scored = step + 1, scored + int(scores)
        return found

    def _run(self, act: Callable[[_Rows], Any], scores: bool = False) -> list:
        found = self._job(act, scores)
        for _ in range(MOST_LAYOUTS):
            if all(result is not None for result in found):
                return found
            # An executor was lost, or a task ran apart from its rows: prepare them anew and repeat the trees so far.
            self.close()
            self._lay_out()
            for start in range(0, len(self.trees), REPLAY_TREES):
                self._repeat(self.trees[start:start + REPLAY_TREES], None, [])
            self._repeat([], self.planted, self.cuts)
            found = self._job(act, scores)
        raise RuntimeError("training rows were lost again and again")

    def _repeat(self, trees: list[tuple[list[Cut], list[float]]], planted: tuple[int, int] | None, cuts: list[Cut]) -> None:
        def again(rows: _Rows) -> None:
            for tree in trees:
                rows.add(*tree)
            if planted:
                rows.plant(*planted)
                rows.split(cuts)

        self._job(again, scores=True)

    def totals(self) -> np.ndarray:
        return sum(self._run(lambda rows: rows.totals(), scores=True))

    def plant(self, number: int, seed: int) -> tuple[float, np.ndarray]:
        added = self.added

        def begin(rows: _Rows) -> tuple[float, np.ndarray]:
            rows.add(*added)
            loss = rows.loss()
            rows.plant(number, seed)
            return loss, rows.histograms([0])

        losses, sums = zip(*self._run(begin, scores=True))
        self.trees = [*self.trees, ([*self.cuts, *added[0]], added[1])]
        self.planted, self.cuts = (number, seed), []
        return sum(losses), sum(sums)

    def count(self, cuts: list[Cut], nodes: list[int]) -> np.ndarray:
        def split(rows: _Rows) -> np.ndarray:
            rows.split(cuts)
            return rows.histograms(nodes)

        sums = sum(self._run(split))
        self.cuts = [*self.cuts, *cuts]
        return sums

    def add(self, cuts: list[Cut], values: list[float]) -> None:
        """The next tree's first job does it, as it has the rows at hand."""
        self.added = cuts, values

    def close(self) -> None:
        """Remove the rows that this training wrote."""
        run = self.run
        self.parts.foreach(lambda part: shutil.rmtree(_folder(run, part), ignore_errors=True))
        self.parts.unpersist()


def _strength(gradient: np.ndarray, l1: float) -> np.ndarray:
    return np.sign(gradient) * np.maximum(np.abs(gradient) - l1, 0.0)


@dataclass
class _Split:
    """The best split of a leaf: rows up to a bin of a feature go left. ``left`` and ``total`` are count, gradient and curvature."""

    node: int
    gain: float
    feature: int
    bin: int
    left: np.ndarray
    total: np.ndarray
    sums: np.ndarray


def _best_splits(nodes: list[int], sums: np.ndarray, features: np.ndarray, settings: BoostingSettings) -> list[_Split]:
    """The best split of each leaf over the given features, where one helps."""
    left = np.cumsum(sums[:, :, features], axis=3)
    total = left[:, :, :1, -1:]
    left = left[:, :, :, :-1]
    right = total - left

    def worth(part: np.ndarray) -> np.ndarray:
        return _strength(part[1], settings.l1) ** 2 / (np.maximum(part[2], 0.0) + settings.l2)

    enough = (left[0] >= settings.min_leaf_rows) & (right[0] >= settings.min_leaf_rows)
    gain = np.where(enough, worth(left) + worth(right) - worth(total), 0.0).reshape(len(nodes), -1)
    if not gain.shape[1]:
        return []
    found = []
    for i, best in enumerate(gain.argmax(axis=1)):
        if gain[i, best] > LEAST_GAIN:
            feature, cut = divmod(int(best), left.shape[3])
            found.append(_Split(nodes[i], float(gain[i, best]), int(features[feature]), cut, left[:, i, feature, cut], total[:, i, 0, 0], sums[:, i]))
    return found


def _grow_tree(rows: _OneTask | _ManyTasks, sums: np.ndarray, number: int, seed: int, settings: BoostingSettings) -> list[list]:
    """Grow one tree level by level from its root's histograms, add its values to the scores and return its nodes as [feature, bin, left, right, value, gain].

    Where a level has more splits than the tree may have leaves, those with the highest gain are made.
    """
    width = sums.shape[2]
    features = np.sort(np.random.default_rng([seed, number]).permutation(width)[:max(1, round(width * settings.feature_share))])
    totals, nodes = [sums[:, 0, 0].sum(axis=1)], [[LEAF, 0, 0, 0, 0.0, 0.0]]
    splits, cuts = _best_splits([0], sums, features, settings), []
    leaves = 1
    while splits and leaves < settings.leaves:
        splits = sorted(splits, key=lambda split: -split.gain)[:settings.leaves - leaves]
        leaves += len(splits)
        cuts, smaller = [], []
        for split in splits:
            first = len(nodes)
            nodes[split.node] = [split.feature, split.bin, first, first + 1, 0.0, split.gain]
            cuts.append((split.node, split.feature, split.bin, first))
            smaller.append(first + int(2 * split.left[0] > split.total[0]))
            totals += [split.left, split.total - split.left]
            nodes += [[LEAF, 0, 0, 0, 0.0, 0.0], [LEAF, 0, 0, 0, 0.0, 0.0]]
        if leaves >= settings.leaves:
            break
        sums, children, below = rows.count(cuts, smaller), [], []
        for i, split in enumerate(splits):
            first, other = nodes[split.node][2], split.sums - sums[:, i]
            children += [first, first + 1]
            below += [sums[:, i], other] if smaller[i] == first else [other, sums[:, i]]
        splits, cuts = _best_splits(children, np.stack(below, axis=1), features, settings), []
    for node, total in zip(nodes, totals):
        if node[0] == LEAF:
            node[4] = -settings.step_size * float(_strength(total[1], settings.l1)) / (max(float(total[2]), 0.0) + settings.l2)
    rows.add(cuts, [node[4] for node in nodes])
    return nodes


def _boost(rows: _OneTask | _ManyTasks, seed: int, settings: BoostingSettings) -> tuple[float, list[list[list]]]:
    """Start value and trees up to the best loss on the validation tail."""
    total, fitted, held_out = rows.totals()
    start = max(float(np.log(total / fitted)), LOWEST_SCORE) if total > 0 else LOWEST_SCORE
    rows.add([], [start])
    trees, best, best_loss = [], 0, np.inf
    while True:
        loss, sums = rows.plant(len(trees), seed)
        if trees and (not held_out or loss < best_loss):
            best, best_loss = len(trees), loss
        if len(trees) == settings.max_trees or held_out and trees and len(trees) - best >= settings.patience:
            return start, trees[:best]
        trees.append(_grow_tree(rows, sums, len(trees), seed, settings))


def _node_table(start: float, trees: list[list[list]], edges: list[np.ndarray]) -> list[tuple]:
    nodes = [(0, 0, LEAF, 0.0, 0, 0, start, 0.0)]
    for tree, grown in enumerate(trees, start=1):
        for node, (feature, cut, left, right, value, gain) in enumerate(grown):
            nodes.append((tree, node, feature, float(edges[feature][cut]) if feature != LEAF else 0.0, left, right, value, gain))
    return nodes


@dataclass
class BoostedTrees:
    """A trained model: the table of its nodes. Tree 0 is the start value."""

    nodes: list[tuple]

    @property
    def tree_count(self) -> int:
        return max(node[0] for node in self.nodes)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(self.nodes, NODE_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        return cls(sorted(tuple(row) for row in spark.read.parquet(path).collect()))

    def importances(self, width: int) -> np.ndarray:
        """Total gain of each feature's splits."""
        gains = np.zeros(width)
        for _, _, feature, *_, gain in self.nodes:
            if feature != LEAF:
                gains[feature] += gain
        return gains


class Scorer:
    """Scores many rows with all trees at once.

    Leaves are numbered from left to right. For each feature and bin, one bit mask a
    tree holds the leaves that stay reachable; a row's leaf is the first one left
    when the masks of its features are combined.
    """

    def __init__(self, nodes: list[tuple], width: int):
        trees: dict[int, dict[int, tuple]] = {}
        for tree, node, *rest in nodes:
            trees.setdefault(tree, {})[node] = rest
        self.edges = [np.unique([n[3] for n in nodes if n[2] == f]) for f in range(width)]
        self.masks = [np.full((len(edge) + 1, len(trees)), np.uint64(2**64 - 1)) for edge in self.edges]
        values = np.zeros((len(trees), max(sum(n[0] == LEAF for n in tree.values()) for tree in trees.values())))
        for place, tree in enumerate(trees[number] for number in sorted(trees)):
            found = 0
            waiting = [(0, None)]
            while waiting:
                node, split = waiting.pop()
                if split is not None:  # All leaves left of this split are numbered: rows above its threshold skip them.
                    feature, threshold, begun = split
                    above = np.searchsorted(self.edges[feature], threshold) + 1
                    self.masks[feature][above:, place] &= np.uint64(~((1 << found) - (1 << begun)) % 2**64)
                    continue
                feature, threshold, left, right, value, _ = tree[node]
                if feature == LEAF:
                    values[place, found] = value
                    found += 1
                else:
                    waiting += [(right, None), (node, (feature, threshold, found)), (left, None)]
        self.values, self.row = values.ravel(), np.arange(len(trees)) * values.shape[1]

    def score(self, columns: list[np.ndarray]) -> np.ndarray:
        """Forecasts of up to a few thousand rows, given feature by feature."""
        left = np.full((len(columns[0]), len(self.row)), np.uint64(2**64 - 1))
        for edge, mask, column in zip(self.edges, self.masks, columns):
            if len(edge):
                left &= mask[np.searchsorted(edge, column)]
        leaf = np.bitwise_count((left & (~left + np.uint64(1))) - np.uint64(1))
        return np.exp(self.values[self.row + leaf].sum(axis=1))


def bin_edges(train: DataFrame, feature_names: list[str], bins: int) -> list[np.ndarray]:
    """Upper edges of about equally filled bins of each feature."""
    shares = [i / bins for i in range(1, bins)]
    found = train.agg(*[F.percentile_approx(name, shares, 10_000).alias(f"f{i}") for i, name in enumerate(feature_names)]).first()
    return [np.unique(np.array(edges or [], dtype=np.float64)) for edges in found]


def fit_boosted_trees(train: DataFrame, feature_names: list[str], row_keys: list[str], settings: BoostingSettings, seed: int) -> BoostedTrees:
    """Fit on ``train`` (features, ``demand``, ``is_validation``); rows marked for validation only decide when to stop."""
    edges = bin_edges(train.filter(~F.col("is_validation")), feature_names, settings.max_bins)
    count = train.count()
    # Spread rows keep all cores busy in every round of tasks.
    cores = train.sparkSession.sparkContext.defaultParallelism
    tasks = 1 if count < settings.task_rows else cores * (1 + count // (settings.task_rows * cores))
    columns = [F.col(name).cast("double").alias(f"f{i}") for i, name in enumerate(feature_names)]
    rows = train.select(*columns, F.col("demand").cast("double"), "is_validation", F.xxhash64(*row_keys).alias("row_key"))
    laid_out = rows.repartition(tasks, "row_key").sortWithinPartitions("row_key", "demand")

    if tasks > 1:
        spread = _ManyTasks(laid_out, edges, settings)
        try:
            return BoostedTrees(_node_table(*_boost(spread, seed, settings), edges))
        finally:
            spread.close()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = _node_table(*_boost(_OneTask(_Rows(batches, edges, settings)), seed, settings), edges)
        names = [part.split()[0] for part in NODE_SCHEMA.split(", ")]
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*nodes), kinds)], names)

    return BoostedTrees(sorted(tuple(row) for row in laid_out.mapInArrow(fit, NODE_SCHEMA).collect()))


def score_rows(model: BoostedTrees, rows: DataFrame, feature_names: list[str], column: str) -> DataFrame:
    """Rows plus the model's forecast, above 0."""
    nodes, width = model.nodes, len(feature_names)
    prepared: list[Scorer] = []

    @F.pandas_udf("double")
    def forecast(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        prepared[:] = prepared or [Scorer(nodes, width)]
        for batch in batches:
            parts = [prepared[0].score([feature.to_numpy()[start:start + 2048] for feature in batch]) for start in range(0, len(batch[0]), 2048)]
            yield pd.Series(np.concatenate(parts) if parts else np.zeros(0))

    return rows.withColumn(column, forecast(*[F.col(name).cast("double") for name in feature_names]))
