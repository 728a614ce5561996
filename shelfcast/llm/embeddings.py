"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosine checks.

Vectors are scaled to length one. In each of ``TABLES`` tables, ``PROJECTIONS``
random Gaussian projections are shifted, divided by ``WIDTH`` and rounded down;
vectors with equal cells share a bucket. Inside a bucket, cosines are taken in
double precision, tile by tile. A pair that meets in several tables is
counted in the first of them only. At a cosine of 0.95 a pair shares a bucket
with a chance of about 0.99, at 0.98 nearly always.

Equal vectors are one entry that carries its number of rows, so copies are
never compared with each other. A bucket of more than ``BLOCK_VALUES`` components
is dealt into blocks, and each pair of blocks is a group of its own, so that
every pair is compared while no task holds a whole large bucket. Groups report a
count of links for each vector and stars for the components, never lists of pairs.

Vectors that are null or zero or hold null or non-finite components link with
nothing and form components of their own. Vectors of different lengths never link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, merge_links
from shelfcast.llm.simhash import whole_groups
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

LEAST_COSINE = 0.95
TABLES = 20
PROJECTIONS = 12
WIDTH = 2.0
SEED = 20
#: Columns that name a group of vectors to compare.
GROUP = ["width", "table", "code", "left", "right"]
#: Vector components (rows times length) that a block of a bucket holds, about.
BLOCK_VALUES = 1 << 21
#: Rows and columns of the tiles in which cosines are taken.
TILE_ROWS = 1024


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, safe from overflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def bucket_codes(units: np.ndarray) -> np.ndarray:
    """One 31-bit bucket code per row and table."""
    draw = np.random.default_rng([SEED, units.shape[1]])
    directions = draw.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    shifts = draw.uniform(0, WIDTH, TABLES * PROJECTIONS)
    mix = draw.integers(1, 1 << 62, PROJECTIONS, dtype=np.uint64) | np.uint64(1)
    cells = np.floor((units @ directions + shifts) / WIDTH).astype(np.int64).view(np.uint64)
    codes = (cells.reshape(len(units), TABLES, PROJECTIONS) * mix).sum(axis=2, dtype=np.uint64)
    return (codes >> np.uint64(33)).astype(np.int32)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        lengths = pc.list_value_length(table.column("embedding")).to_numpy()
        for width in np.unique(lengths):
            part = table.filter(pa.array(lengths == width))
            codes = bucket_codes(unit_rows(_matrix(part.column("embedding"), int(width)).astype(np.float64)))
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c).combine_chunks() for c in ("vec_id", "copies", "embedding")),
                 pa.array(list(codes), pa.list_(pa.int32()))], ["vec_id", "copies", "embedding", "codes"])


def _linked_in_group(units: np.ndarray, copies: np.ndarray, codes: np.ndarray, table: int, first: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Rows that each row links to, and the first row of its component, in one group of a table.

    With ``first``, the first so many rows are one block and the others another,
    and only pairs across them count.
    """
    size = len(units)
    counts, parents = np.zeros(size, dtype=np.int64), np.arange(size)
    for i in range(0, first or size, TILE_ROWS):
        for j in range(first or i, size, TILE_ROWS):
            rows, columns = slice(i, min(i + TILE_ROWS, first or size)), slice(j, j + TILE_ROWS)
            known = codes[i, :table]
            if ((codes[rows, :table] == known).all(axis=0) & (codes[columns, :table] == known).all(axis=0)).any():
                continue  # All these pairs met in an earlier table.
            near = units[rows] @ units[columns].T >= LEAST_COSINE
            if i == j:
                near = np.triu(near, 1)
            if not near.any():
                continue
            for k in range(table):
                near &= codes[rows, k][:, None] != codes[columns, k]
            counts[rows] += near @ copies[columns]
            counts[columns] += copies[rows] @ near
            left, right = np.nonzero(near & (parents[rows][:, None] != parents[columns]))
            if len(left):
                parents = merge_links(parents, left + i, right + j)
    return counts, parents


def _group_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, GROUP):
        keys = np.column_stack([table.column(c).to_numpy() for c in GROUP])
        starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(axis=1)]))
        stops = np.append(starts[1:], len(keys))
        ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        found = [(np.zeros(0, dtype=np.int64),) * 3]
        for start, stop in zip(starts, stops):
            width, number, _, left, right = map(int, keys[start])
            first = np.count_nonzero(block[start:stop] == left) if left != right else 0
            if stop - start > 1 and (left == right or 0 < first < stop - start):
                part = table.slice(start, stop - start)
                units = unit_rows(_matrix(part.column("embedding"), width).astype(np.float64))
                counts, parents = _linked_in_group(units, copies[start:stop], _matrix(part.column("codes"), TABLES), number, first)
                linked = np.flatnonzero(counts)
                found.append((ids[start + linked], counts[linked], ids[start + parents[linked]]))
        vec_id, links, root = map(np.concatenate, zip(*found))
        yield pa.RecordBatch.from_pydict({"vec_id": vec_id, "links": links, "root": root})


def comparison_groups(coded: DataFrame) -> DataFrame:
    """A row for each vector and group in which it is compared: a whole bucket, or two blocks (``left``, ``right``) of a large one."""
    spread = coded.select("vec_id", "copies", "embedding", "codes", F.size("embedding").alias("width"),
                          F.xxhash64("embedding").alias("draw"), F.posexplode("codes").alias("table", "code"))
    blocks = F.ceil(F.count("*") * F.col("width") / BLOCK_VALUES).cast("int")
    large = spread.groupBy("width", "table", "code").agg(blocks.alias("blocks")).filter("blocks > 1")
    # Few rows: each stands for more than BLOCK_VALUES components.
    dealt = spread.join(F.broadcast(large), ["width", "table", "code"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    paired = dealt.withColumn("block", F.pmod("draw", "blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return paired.select("vec_id", "copies", "embedding", "codes", "width", "table", "code", "block",
                         F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """``embedding, vec_id`` (the smallest) and ``copies`` of each distinct vector that can link."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable &= F.exists("embedding", lambda x: x != 0)
    return vectors.filter(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull()).groupBy("embedding").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))


def embedding_components(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every row of ``vectors`` (``vec_id, embedding``)."""
    distinct = distinct_vectors(vectors)
    kind = dict(distinct.dtypes)["embedding"]
    distinct = materialize(distinct.select("vec_id", "copies", "embedding").mapInArrow(
        _codes, f"vec_id long, copies long, embedding {kind}, codes array<int>"), "distinct_vectors")
    # Ordered by codes, vectors that met in earlier tables lie together and whole tiles of them are passed over.
    groups = comparison_groups(distinct).repartition(*GROUP).sortWithinPartitions(*GROUP, "block", "codes")
    met = materialize(groups.mapInArrow(_group_links, "vec_id long, links long, root long"), "vector_links")
    components = connected_components(met.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("vec_id").agg(F.sum("links").alias("links"))
    classes = distinct.join(links, "vec_id", "left").join(components, F.col("vec_id") == F.col("node"), "left").select(
        F.col("embedding").alias("class"), F.xxhash64("embedding").alias("class_hash"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "vec_id").alias("component"))
    same = (F.xxhash64("embedding") == F.col("class_hash")) & (F.col("embedding") == F.col("class")) & F.col("vec_id").isNotNull()
    return vectors.select("vec_id", "embedding").join(classes, same, "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every embedding of ``data_dir``."""
    return embedding_components(read_table(spark, data_dir, "embeddings"))
