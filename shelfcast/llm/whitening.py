"""Whitening of embeddings: principal components by QDWH divide and conquer.

Components x of a vector are taken on a fixed grid, ``floor(64 * c) + 1000000``,
so that sums over any number of rows are exact. The covariance of the distinct
vectors is split by spectral projectors: the polar factor U of the covariance
minus a shift has eigenvalue 1 above the shift and -1 below it, so (U + I) / 2
projects onto the subspace of the larger eigenvalues. Both subspaces are split
again until each holds one component. Polar factors come from the dynamically
weighted Halley iteration (QDWH), which needs only QR factorisations. The
matrices have as many rows as a vector has entries, whatever the number of
vectors; every pass over the vectors runs in tasks.

Vectors that are null or hold null or non-finite entries are left out, and so
are those of another length than most distinct vectors have. Copies count once in
the fit and each get their rows in the result. A direction without variance (at
most ``LEAST_VARIANCE`` of the largest) can't be whitened and is no component, so
equal vectors, and an empty table, have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

STEPS, OFFSET = 64.0, 1_000_000
COMPONENTS = 16
LEAST_VARIANCE = 1e-10
SEED = 13
EPSILON = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What projects a vector of grid steps: counts and sums of the fit, and unit components by falling variance."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def deviations(self, steps: np.ndarray) -> np.ndarray:
        """n * x - sums, exact: in 64-bit integers, or in Python's where these could overflow."""
        largest = max(int(steps.max(initial=0)), -int(steps.min(initial=0)))
        exact = np.int64 if self.n * largest < 1 << 61 else object
        return steps.astype(exact) * self.n - self.sums.astype(exact)

    def centred(self, steps: np.ndarray) -> np.ndarray:
        return self.deviations(steps).astype(np.float64) / self.n

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) @ self.components / np.sqrt(self.variances)


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix that isn't singular."""
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    least = max(1.0 / np.linalg.norm(np.linalg.inv(x)), EPSILON)
    for _ in range(30):
        square = least * least
        d = np.cbrt(4.0 * (1.0 - square) / (square * square))
        a = np.sqrt(1.0 + d) + 0.5 * np.sqrt(8.0 - 4.0 * d + 8.0 * (2.0 - square) / (square * np.sqrt(1.0 + d)))
        b = (a - 1.0) ** 2 / 4.0
        c = a + b - 1.0
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)]))[0]
        new = b / c * x + (a - b / c) / np.sqrt(c) * (q[:size] @ q[size:].T)
        new = (new + new.T) / 2.0
        least = min(least * (a + b * square) / (1.0 + c * square), 1.0)
        moved, x = np.linalg.norm(new - x), new
        if moved < 10 * size * EPSILON or (1.0 - least < 10 * EPSILON and moved < np.cbrt(5 * EPSILON)):
            break
    return x


def _upper_subspace(block: np.ndarray) -> tuple[np.ndarray, int] | None:
    """Orthogonal basis whose first columns span the larger eigenvalues of ``block``, and how many they are."""
    size, mean = len(block), np.trace(block) / len(block)
    spread = np.linalg.norm(block - mean * np.eye(size)) / np.sqrt(size)
    start = np.random.default_rng([SEED, size]).standard_normal((size, size))
    # The median splits evenly; the mean always has eigenvalues on both sides; the others avoid a shift on an eigenvalue.
    for shift in (np.median(np.diag(block)), mean, *(mean + spread * f for f in (0.01, -0.01, 0.003, -0.003, 0.03, -0.03))):
        try:
            projector = (polar_factor(block - shift * np.eye(size)) + np.eye(size)) / 2.0
        except np.linalg.LinAlgError:
            continue
        above = round(float(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-10 * size:
            basis = np.linalg.qr(projector @ start[:, :above], mode="complete")[0]
            return np.linalg.qr(projector @ basis[:, :above], mode="complete")[0], above
    return None


def principal_components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix."""
    size, scale = len(covariance), np.linalg.norm(covariance)
    open_blocks, found = [(np.eye(size), covariance)], []
    while open_blocks:
        basis, block = open_blocks.pop()
        rest = block - np.diag(np.diag(block))
        split = None if np.linalg.norm(rest) <= EPSILON * scale else _upper_subspace(block)
        if split is None:
            found += [(value, basis[:, i]) for i, value in enumerate(np.diag(block))]
            continue
        rotation, above = split
        for part in (rotation[:, :above], rotation[:, above:]):
            inner = part.T @ block @ part
            open_blocks.append((basis @ part, (inner + inner.T) / 2.0))
    found.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in found]), np.array([vector for _, vector in found]).reshape(-1, size).T


def grid_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and the grid ``steps`` of each vector that can be used."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS) + F.lit(OFFSET))
    return vectors.filter(F.coalesce(finite, F.lit(False))).select("vec_id", steps.cast("array<long>").alias("steps"))


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def second_moments(steps: DataFrame, width: int, size: int, values: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of v v' over all rows, where ``values`` makes the ``size`` entries of v from a row's steps."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = values(_rows(batch.column("steps"), width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"line": np.arange(size), "entries": pa.array(list(total), pa.list_(pa.float64()))})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, entries in zip(batch.column("line").to_pylist(), _rows(batch.column("entries"), size)):
                lines[line] = lines[line] + entries if line in lines else entries
        yield pa.RecordBatch.from_pydict({"line": pa.array(lines, pa.int64()),
                                          "entries": pa.array(list(lines.values()), pa.list_(pa.float64()))})

    schema = "line long, entries array<double>"
    found = steps.select("steps").mapInArrow(partial, schema).repartition("line").mapInArrow(added, schema).collect()
    return np.array([row["entries"] for row in sorted(found, key=lambda row: row["line"])]).reshape(size, size)


def fit_whitening(distinct: DataFrame, limit: int = COMPONENTS) -> Whitening | None:
    """Fit on a table of distinct ``steps``; ``None`` where it has no direction with variance."""
    most = distinct.groupBy(F.size("steps").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if most is None or most["width"] == 0:
        return None
    width, n = most["width"], most["count"]
    fit = distinct.filter(F.size("steps") == width)
    sums = fit.select(F.posexplode("steps").alias("place", "step")).groupBy("place").agg(
        F.sum(F.col("step").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
    nothing = np.zeros((width, 0))
    centre = Whitening(n, np.array([int(row["total"]) for row in sums], dtype=object), nothing, np.zeros(0), 0.0)
    covariance = second_moments(fit, width, width, centre.centred) / n
    variances, components = principal_components(covariance)
    kept = np.flatnonzero((variances > LEAST_VARIANCE * variances[0]) & (variances > 0))[:limit]
    if not len(kept):
        return None
    return Whitening(n, centre.sums, components[:, kept], variances[kept], float(np.trace(covariance)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """Largest distance of the covariance of the whitened fit list, measured over all of it, from the identity."""
    width, size = model.components.shape
    fit = distinct.filter(F.size("steps") == width)
    return float(np.abs(second_moments(fit, width, size, model.whitened) / model.n - np.eye(size)).max())


def whiten(steps: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` of each row: its squared distance from the mean times n * n, and its whitened entries.

    A deviation that doesn't fit into 64 bits is null.
    """
    width = len(model.components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column("steps"), width)
            away = model.deviations(rows)
            if (away.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0) < 2.0**62:
                deviation = pa.array((away * away).sum(axis=1).astype(np.int64))
            else:
                exact = (away.astype(object) ** 2).sum(axis=1)
                deviation = pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())
            yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "deviation": deviation,
                                              "whitened": pa.array(list(model.whitened(rows)), pa.list_(pa.float64()))})

    return steps.filter(F.size("steps") == width).select(F.col("vec_id").cast("long"), "steps").mapInArrow(
        run, "vec_id long, deviation long, whitened array<double>")


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding of ``data_dir`` along the leading components, with what shows that the whitening holds."""
    steps = grid_vectors(read_table(spark, data_dir, "embeddings"))
    distinct = materialize(steps.select("steps").distinct(), "distinct_steps")
    model = fit_whitening(distinct)
    if model is None:
        schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], schema)
    shares = F.lit([float(v) for v in model.variances / model.total_variance])
    return whiten(steps, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("place")).alias("explained"), F.lit(identity_error(distinct, model)).alias("identity_error"))
