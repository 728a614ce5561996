"""Ranked lexical search with a K2-treap over the grid of terms and documents.

Documents are dealt into shards of about ``SHARD_POSTINGS`` postings. A shard's
postings are points of a square grid, terms by row and documents by column, and
each point holds the term's impact in the document. The grid is a quadtree in
level order: four bits a node say which quarters hold points, and each node
keeps the largest impact below it as its fall from the node above, so most nodes
cost one bit for it.

A query descends the row paths of all its terms together over ranges of
documents. The weighted sum of their largest impacts bounds every score in the
range; the ranges with the highest bounds are opened first, and a range that can't
beat the documents found so far is never opened. Scores at single documents
are exact, so the result is that of scoring every document.

Documents without an id are left out. A null or empty text has no terms: such a
document counts for nothing and such an item has no results. Rows with the
same item id are one item. Repeated document rows are documents of their own.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

RESULTS = 10
#: Postings (distinct terms of a document, over documents) of a shard, about.
SHARD_POSTINGS = 1 << 19
#: Items that are searched for together.
BLOCK_ITEMS = 250
#: Ranges of documents that a search opens at once for each item.
OPENED = 128

#: What each byte of UTF-8 text becomes: terms are runs of digits, letters (lower-cased if ASCII) and all above ASCII.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

INDEX_SCHEMA = ("documents array<long>, terms array<string>, frequencies array<long>, levels array<long>, highest long, "
                "quarters binary, falling binary, falls binary")


def terms_of(text: bytes | None) -> list[bytes]:
    return text.translate(TERM_BYTES).split() if text else []


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Put a zero above each of the lower 32 bits."""
    spread = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333),
                        (1, 0x5555555555555555)):
        spread = (spread | spread << np.uint64(shift)) & np.uint64(mask)
    return spread


class ImpactTreap:
    """Quadtree over (row, column) points with the largest value below each node. Node 0 is the whole grid."""

    def __init__(self, levels: np.ndarray, highest: int, quarters: np.ndarray, falling: np.ndarray, falls: np.ndarray):
        self.levels, self.highest, self.quarters, self.falling, self.falls = levels, highest, quarters, falling, falls
        self.height = len(levels) - 1
        self.before = np.concatenate([[1], 1 + np.cumsum(np.bitwise_count(quarters), dtype=np.int64)])
        ends = np.cumsum(levels)
        fall = np.zeros(ends[-1] - 1, dtype=np.int64)
        fall[np.unpackbits(falling, count=len(fall), bitorder="little").astype(bool)] = falls
        parents = np.flatnonzero(np.unpackbits(quarters, bitorder="little")) >> 2
        self.largest = np.empty(ends[-1], dtype=np.int64)
        self.largest[0] = highest
        for start, end in zip(ends[:-1], ends[1:]):
            self.largest[start:end] = self.largest[parents[start - 1:end - 1]] - fall[start - 1:end - 1]

    @classmethod
    def build(cls, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> ImpactTreap:
        height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = _spread_bits(rows) << np.uint64(1) | _spread_bits(columns)
        order = np.argsort(codes)
        codes, largest = codes[order], values[order].astype(np.int64)
        levels, quarters, falls = [len(codes)], [], []
        for _ in range(height):
            above = codes >> np.uint64(2)
            first = np.concatenate([[True], above[1:] != above[:-1]])
            parent, top = np.cumsum(first) - 1, np.maximum.reduceat(largest, np.flatnonzero(first))
            taken = np.zeros(4 * len(top), dtype=bool)
            taken[4 * parent + (codes & np.uint64(3)).astype(np.int64)] = True
            quarters.append(taken)
            falls.append(top[parent] - largest)
            codes, largest = above[first], top
            levels.append(len(codes))
        fall = np.concatenate(falls[::-1])
        return cls(np.array(levels[::-1]), int(largest[0]), np.packbits(np.concatenate(quarters[::-1]), bitorder="little"),
                   np.packbits(fall > 0, bitorder="little"), fall[fall > 0].astype(np.uint32))

    def child(self, nodes: np.ndarray, quarter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which nodes have points in the given quarters, and the nodes of those quarters."""
        bit = 4 * nodes + quarter
        place, shift = bit >> 3, (bit & 7).astype(np.uint8)
        cell = self.quarters[place]
        held = np.flatnonzero(cell >> shift & np.uint8(1))
        below = cell[held] & ((np.uint8(1) << shift[held]) - np.uint8(1))
        return held, self.before[place[held]] + np.bitwise_count(below)


@dataclass
class Results:
    """The best documents of several items, by item and then from best to worst."""

    item: np.ndarray
    score: np.ndarray
    doc_id: np.ndarray

    @classmethod
    def none(cls) -> Results:
        return cls(*(np.zeros(0, dtype=np.int64) for _ in range(3)))

    def with_more(self, item: np.ndarray, score: np.ndarray, doc_id: np.ndarray, limit: int) -> Results:
        item, score, doc_id = (np.concatenate(pair) for pair in ((self.item, item), (self.score, score), (self.doc_id, doc_id)))
        order = np.lexsort((doc_id, -score, item))
        order = order[place_in_run(item[order]) < limit]
        return Results(item[order], score[order], doc_id[order])

    def to_beat(self, items: int, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Score and id of each item's last document, 0 where it has fewer than ``limit``."""
        score, doc_id = np.zeros(items, dtype=np.int64), np.full(items, np.iinfo(np.int64).min)
        last = place_in_run(self.item) == limit - 1
        score[self.item[last]], doc_id[self.item[last]] = self.score[last], self.doc_id[last]
        return score, doc_id


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours start."""
    return np.flatnonzero(np.concatenate([[len(values) > 0], values[1:] != values[:-1]])[:len(values)])


def place_in_run(values: np.ndarray) -> np.ndarray:
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(starts, np.diff(np.append(starts, len(values))))


def search_shard(treap: ImpactTreap, ids: np.ndarray, item: np.ndarray, rows: np.ndarray, weights: np.ndarray,
                 best: Results, items: int, limit: int) -> Results:
    """``best`` with the documents of a shard that belong there.

    ``item``, ``rows`` and ``weights`` hold a query term each, by item; ``ids`` are the
    documents' ids, ascending. A range is open to a search with the treap nodes of
    the terms that occur in it; ``owner`` names the range of each such node.
    """
    starts = run_starts(item)
    ranges = np.stack([item[starts], np.zeros_like(starts), np.zeros_like(starts), np.full(len(starts), np.iinfo(np.int64).max)])
    owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(item))))
    nodes, terms = np.zeros(len(item), dtype=np.int64), np.arange(len(item))
    while True:
        least, last = best.to_beat(items, limit)
        asker, depth, column, bound = ranges
        first = ids[column << (treap.height - depth)]
        useful = (bound > least[asker]) | ((bound == least[asker]) & (first < last[asker]))
        if not useful.any():
            return best
        order = np.lexsort((first, -bound, asker, ~useful))[:np.count_nonzero(useful)]
        opened = np.zeros(len(useful), dtype=bool)
        opened[order[place_in_run(asker[order]) < OPENED]] = True
        waiting = useful & ~opened
        taken, kept = opened[owner], waiting[owner]
        number = np.cumsum(opened) - 1
        from_range, from_node, from_term = number[owner[taken]], nodes[taken], terms[taken]
        asker, depth, column = asker[opened], depth[opened] + 1, column[opened] << 1
        row_half = (rows[from_term] >> (treap.height - depth[from_range]) & 1) << 1
        new_ranges, new_owner, new_nodes, new_terms = [ranges[:, waiting]], [(np.cumsum(waiting) - 1)[owner[kept]]], [nodes[kept]], [terms[kept]]
        count_ranges = np.count_nonzero(waiting)
        for half in (0, 1):
            held, below = treap.child(from_node, row_half | half)
            if not len(held):
                continue
            term, source = from_term[held], from_range[held]
            starts = run_starts(source)
            bounds = np.add.reduceat(treap.largest[below] * weights[term], starts)
            source = source[starts]
            sizes = np.diff(np.append(starts, len(held)))
            single = depth[source] == treap.height
            if single.any():
                alone = source[single]
                best = best.with_more(asker[alone], bounds[single], ids[column[alone] | half], limit)
            wide = ~single
            new_ranges.append(np.stack([asker[source], depth[source], column[source] | half, bounds])[:, wide])
            pairs = np.repeat(wide, sizes)
            new_owner.append(np.repeat(np.cumsum(wide) - 1 + count_ranges, sizes)[pairs])
            new_nodes.append(below[pairs])
            new_terms.append(term[pairs])
            count_ranges += np.count_nonzero(wide)
        ranges = np.concatenate(new_ranges, axis=1)
        owner, nodes, terms = (np.concatenate(parts) for parts in (new_owner, new_nodes, new_terms))


def collection_size(documents: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and the terms of all documents, repeats included."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = [len(terms_of(text.as_py())) for text in batch.column("text")]
            yield pa.RecordBatch.from_pydict({"n": [sum(n > 0 for n in lengths)], "terms": [sum(lengths)]})

    row = documents.select(F.col("text").cast("binary")).mapInArrow(sizes, "n long, terms long").agg(
        F.sum("n").alias("n"), F.sum("terms").alias("terms")).first()
    return row["n"] or 0, row["terms"] or 0


def impacts(frequency: np.ndarray, length: np.ndarray, n: int, terms: int) -> np.ndarray:
    """What a term's frequency in a document of a given length counts for, at least 0 and below a million."""
    norm = 100 - 90 + 90 * length * n // terms
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * norm)


def _shard(documents: list[tuple[int, dict[int, int], int]], numbers: dict[bytes, int], n: int, terms: int) -> pa.RecordBatch:
    documents.sort(key=lambda document: document[0])
    sizes = np.array([len(counts) for _, counts, _ in documents])
    total = int(sizes.sum())
    term = np.fromiter((t for _, counts, _ in documents for t in counts), dtype=np.int64, count=total)
    frequency = np.fromiter((f for _, counts, _ in documents for f in counts.values()), dtype=np.int64, count=total)
    length = np.repeat(np.array([length for *_, length in documents], dtype=np.int64), sizes)
    held = np.bincount(term, minlength=len(numbers))
    common = np.argsort(-held, kind="stable")  # Rows of common terms lie together, which keeps the quadtree small.
    row = np.empty_like(common)
    row[common] = np.arange(len(common))
    treap = ImpactTreap.build(row[term], np.repeat(np.arange(len(documents)), sizes), impacts(frequency, length, n, terms))
    words = pa.array(list(numbers), pa.binary()).take(pa.array(common)).cast(pa.string())
    return pa.RecordBatch.from_pydict({
        "documents": pa.array([[doc_id for doc_id, *_ in documents]], pa.list_(pa.int64())),
        "terms": pa.ListArray.from_arrays([0, len(words)], words), "frequencies": pa.array([held[common]], pa.list_(pa.int64())),
        "levels": pa.array([treap.levels], pa.list_(pa.int64())), "highest": [treap.highest],
        "quarters": [treap.quarters.tobytes()], "falling": [treap.falling.tobytes()], "falls": [treap.falls.tobytes()]})


def build_index(documents: DataFrame) -> tuple[DataFrame, int]:
    """Index all ``documents`` (``doc_id, text``): one row a shard, written as a table, and the number of documents with terms."""
    documents = documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    n, terms = collection_size(documents)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, postings, numbers = [], 0, defaultdict(count().__next__)
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = terms_of(text.as_py())
                if not found:
                    continue
                counts = Counter(map(numbers.__getitem__, found))
                held.append((doc_id, counts, len(found)))
                postings += len(counts)
                if postings >= SHARD_POSTINGS:
                    yield _shard(held, numbers, n, terms)
                    held, postings, numbers = [], 0, defaultdict(count().__next__)
        if held:
            yield _shard(held, numbers, n, terms)

    return materialize(documents.mapInArrow(shards, INDEX_SCHEMA), "ranking_index"), n


def weighted_items(items: DataFrame, index: DataFrame, n: int) -> DataFrame:
    """Blocks of about ``BLOCK_ITEMS`` items with their terms and the terms' weights; terms of no document are left out."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(terms_of(text.as_py()))) for text in batch.column("text")]
            terms = pa.array([term for terms in found for term in terms], pa.binary()).cast(pa.string())
            owners = np.repeat(np.arange(len(found)), [len(terms) for terms in found])
            yield pa.RecordBatch.from_pydict({"item_id": batch.column("item_id").take(pa.array(owners)), "term": terms})

    kind = dict(items.dtypes)["item_id"]
    wanted = materialize(items.select("item_id", F.col("text").cast("binary")).mapInArrow(
        split, f"item_id {kind}, term string").distinct(), "ranking_terms")
    held = index.select(F.explode(F.arrays_zip("terms", "frequencies")).alias("held")).select(
        F.col("held.terms").alias("term"), F.col("held.frequencies").alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n + 2.0) / (2.0 * F.sum("held") + 1.0)))
    weights = held.join(wanted.select("term").distinct(), "term", "left_semi").groupBy("term").agg(weight.alias("weight"))
    blocks = 1 + wanted.select("item_id").distinct().count() // BLOCK_ITEMS
    queries = wanted.join(weights.filter("weight > 0"), "term").groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"))
    return materialize(queries.groupBy(F.pmod(F.xxhash64("item_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("item_id", "terms")).alias("items")), "ranking_items")


def search_index(index: DataFrame, items: DataFrame, limit: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score`` of each item's ``limit`` best documents; ``items`` come from ``weighted_items``.

    Every shard meets every block of items. Spark sends the blocks along with a
    broadcast only where their measured size allows it.
    """
    kind = dict(items.selectExpr("inline(items)").dtypes)["item_id"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, Results] = {}
        names = {}
        for batch in batches:
            for shard in range(batch.num_rows):
                one = batch.slice(shard, 1)
                levels, ids = (one.column(c).flatten().to_numpy() for c in ("levels", "documents"))
                quarters, falling = (np.frombuffer(one.column(c)[0].as_buffer(), np.uint8) for c in ("quarters", "falling"))
                treap = ImpactTreap(levels, one.column("highest")[0].as_py(), quarters, falling,
                                    np.frombuffer(one.column("falls")[0].as_buffer(), np.uint32))
                block, asked = one.column("block")[0].as_py(), one.column("items").flatten()
                names[block], terms = asked.field("item_id"), asked.field("terms")
                flat = terms.flatten()
                rows = pc.index_in(flat.field("term"), value_set=one.column("terms").flatten()).fill_null(-1).to_numpy().astype(np.int64)
                item = np.repeat(np.arange(len(asked)), pc.list_value_length(terms).to_numpy())
                here = rows >= 0
                best[block] = search_shard(treap, ids, item[here], rows[here], flat.field("weight").to_numpy()[here],
                                           best.get(block, Results.none()), len(asked), limit)
        for block, found in best.items():
            yield pa.RecordBatch.from_pydict({"item_id": names[block].take(pa.array(found.item)), "doc_id": found.doc_id, "score": found.score})

    found = index.crossJoin(items).select("documents", "terms", "levels", "highest", "quarters", "falling", "falls", "block", "items").mapInArrow(
        search, f"item_id {kind}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= limit).select("item_id", "rank", "doc_id", "score")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents of ``data_dir`` for each benchmark item."""
    index, n = build_index(read_table(spark, data_dir, "documents"))
    return search_index(index, weighted_items(read_table(spark, data_dir, "benchmark"), index, n))
