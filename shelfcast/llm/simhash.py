"""Near-duplicate documents by SimHash and a binary trie self-join.

A text's fingerprint has 64 bits; each is 1 if it is set in more than half of
the hashes of the text's word shingles. Documents link when their fingerprints
differ in at most ``MAX_BITS`` bits.

Equal fingerprints are one entry of the join. Two fingerprints that differ in
at most four bits agree on at least one of five blocks of bits, so each
fingerprint goes to five buckets, one for each block, turned so that the block
comes first. The fingerprints of a bucket, sorted, are a binary trie. The join
walks pairs of its nodes downwards together, adds up the bits in which they
differ, and leaves a pair when that is more than allowed or when all below it
is linked already. Each bucket reports links as stars, so a group of near
copies doesn't turn into all of its pairs.

A text without words (null, empty or only white space) has the fingerprint zero
and links like any other. Repeated rows have equal fingerprints. A row without
an id takes the component of its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, merge_links
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 16
#: Bits of each block; one more block than bits may differ.
BLOCKS = [13, 13, 13, 13, 12]
#: Node pairs with at most so many fingerprint pairs are compared outright.
LEAF_PAIRS = 256
#: Fingerprint pairs compared at once.
PAIRS_AT_ONCE = 1 << 21


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    # bytes.lower() and bytes.split() touch ASCII only: A-Z, and space, tab, line feed to carriage return.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if count > 1 else iter([b" ".join(words)])
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, count, HASHES_AT_ONCE):
        some = np.fromiter(hashes, dtype=">u8", count=min(HASHES_AT_ONCE, count - start))
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a signed 64-bit number."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        values = np.array([text_fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return of(text)


def trie_links(turned: np.ndarray, bucket: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """First row of each row's group, from distinct fingerprints sorted within their buckets.

    ``bucket`` numbers the buckets from 0 upwards; rows of different buckets never link.
    """
    size = len(turned)
    near = (np.bitwise_count(turned[1:] ^ turned[:-1]) <= max_bits) & (bucket[1:] == bucket[:-1])
    # A run is a stretch of rows in which each links to the next.
    run = np.concatenate([[0], np.cumsum(~near)])
    parents = np.flatnonzero(np.concatenate([[True], ~near]))[run]
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    stops = np.append(starts[1:], size)
    pairs = np.stack([starts, stops, starts, stops, np.zeros(len(starts), dtype=np.int64)])
    leaves = []
    for bit in range(63, -1, -1):
        a, a_end, b, b_end, differ = pairs
        pairs = pairs[:, (a_end > a) & (b_end > b) & (differ <= max_bits)]
        pairs = pairs[:, run[pairs[0]] != run[pairs[3] - 1]]
        a, a_end, b, b_end, differ = pairs
        small = (a_end - a) * (b_end - b) <= LEAF_PAIRS
        leaves.append(pairs[:4, small])
        a, a_end, b, b_end, differ = pairs = pairs[:, ~small]
        if not pairs.shape[1]:
            break
        ones = np.concatenate([[0], np.cumsum((turned >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        two = a != b
        pairs = np.concatenate([
            [a, a_mid, b, b_mid, differ], [a_mid, a_end, b_mid, b_end, differ], [a, a_mid, b_mid, b_end, differ + 1],
            np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, two]], axis=1)
    a, a_end, b, b_end = np.concatenate(leaves, axis=1)
    counts = (a_end - a) * (b_end - b)
    cuts = np.searchsorted(np.cumsum(counts), np.arange(0, counts.sum() + PAIRS_AT_ONCE, PAIRS_AT_ONCE), side="right")
    for low, high in zip(cuts[:-1], np.append(cuts[1:-1], len(counts))):
        leaf = np.repeat(np.arange(low, high), counts[low:high])
        nth = np.arange(len(leaf)) - np.repeat(np.cumsum(counts[low:high]) - counts[low:high], counts[low:high])
        width = (b_end - b)[leaf]
        left, right = a[leaf] + nth // width, b[leaf] + nth % width
        linked = (left < right) & (np.bitwise_count(turned[left] ^ turned[right]) <= max_bits)
        parents = merge_links(parents, left[linked], right[linked])
    return parents


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables that hold whole groups of sorted rows: what a batch leaves unfinished waits for the next one."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if not table.num_rows:
            continue
        last = [table.column(k)[-1] for k in keys]
        same = np.logical_and.reduce([pc.equal(table.column(k), v).to_numpy() for k, v in zip(keys, last)])
        start = int(np.argmax(same))
        rest = [*(rest or []), table.slice(0, start)] if start else rest
        if start:
            yield pa.concat_tables(rest)
            rest = None
        if rest and any(rest[-1].column(k)[-1] != v for k, v in zip(keys, last)):
            yield pa.concat_tables(rest)
            rest = None
        rest = [*(rest or []), table.slice(start)]
    if rest:
        yield pa.concat_tables(rest)


def _bucket_links(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["block", "prefix"]):
            block, prefix, ids = (table.column(c).to_numpy() for c in ("block", "prefix", "doc_id"))
            turned = table.column("turned").to_numpy().view(np.uint64)
            new = (block[1:] != block[:-1]) | (prefix[1:] != prefix[:-1])
            parents = trie_links(turned, np.concatenate([[0], np.cumsum(new)]), max_bits)
            linked = np.flatnonzero(parents != np.arange(len(parents)))
            yield pa.RecordBatch.from_pydict({"a": ids[linked], "b": ids[parents[linked]]})

    return run


def near_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``a, b`` links that join all fingerprints (``doc_id, fingerprint``, both distinct) within ``max_bits``."""
    if max_bits >= len(BLOCKS):
        raise ValueError(f"at most {len(BLOCKS) - 1} bits may differ")
    copies, start = [], 0
    for i, bits in enumerate(BLOCKS):
        turned = F.shiftleft("fingerprint", start).bitwiseOR(F.shiftrightunsigned("fingerprint", 64 - start)) if start else F.col("fingerprint")
        copies.append(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(turned, 64 - bits).alias("prefix"), turned.alias("turned")))
        start += bits
    spread = fingerprints.select("doc_id", F.explode(F.array(*copies)).alias("copy")).select("doc_id", "copy.*")
    buckets = spread.repartition("block", "prefix").sortWithinPartitions("block", "prefix", "turned")
    return buckets.mapInArrow(_bucket_links(max_bits), "a long, b long")


def simhash_components(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; a component is named by its smallest ``doc_id``."""
    prints = materialize(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct_fingerprints")
    links = near_links(first.dropna().select(F.col("first_id").alias("doc_id"), "fingerprint"), max_bits)
    components = connected_components(links)
    named = first.join(components, F.col("first_id") == F.col("node"), "left").select(
        "fingerprint", F.xxhash64("fingerprint").alias("spread"), F.coalesce("component", "first_id").alias("component_id"))
    # The extra key makes both sides shuffle anew, so that Spark can split a fingerprint with very many copies.
    return prints.withColumn("spread", F.xxhash64("fingerprint")).join(named, ["fingerprint", "spread"]).select(
        "doc_id", "fingerprint", "component_id")


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document of ``data_dir``."""
    found = simhash_components(read_table(spark, data_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
