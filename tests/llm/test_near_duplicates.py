import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import components, embeddings, simhash


def groups(size, pairs):
    """Smallest member of each row's group, one link at a time."""
    parent = list(range(size))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return [root(x) for x in range(size)]


@pytest.mark.parametrize("size, flips", [(1, 0), (2, 1), (3000, 3), (3000, 6), (6000, 40)])
def test_trie_join_links_what_all_pairs_link(size, flips):
    """Fingerprints around one centre: few flips make one dense group, many make nearly random rows."""
    draw = np.random.default_rng(flips)
    masks = np.zeros(size, dtype=np.uint64)
    for _ in range(flips):
        masks ^= np.uint64(1) << draw.integers(0, 64, size, dtype=np.uint64)
    rows = np.unique(masks ^ np.uint64(0x0123456789ABCDEF))
    found = simhash.trie_links(rows, np.zeros(len(rows), dtype=np.int64))
    left, right = np.nonzero(np.triu(np.bitwise_count(rows[:, None] ^ rows[None, :]) <= 4, 1))
    expected = components.merge_links(np.arange(len(rows)), left, right)
    assert (found == expected).all()


def test_buckets_do_not_link():
    rows = np.array([1, 3, 1, 3], dtype=np.uint64)
    assert simhash.trie_links(rows, np.array([0, 0, 1, 1])).tolist() == [0, 0, 2, 2]


def test_simhash_components_of_odd_rows(spark):
    same = "one two three four five six seven"
    rows = [(5, same), (3, same.upper()), (3, same.upper()), (9, None), (8, ""), (7, " \n\t"), (None, same), (1, "alone " * 3), (2, "x" * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("fingerprint", F.lit("clash"))
    found = {(r["doc_id"], r["component_id"]) for r in simhash.simhash_components(docs).collect()}
    assert found == {(5, 3), (3, 3), (None, 3), (9, 7), (8, 7), (7, 7), (1, 1), (2, 2)}
    assert simhash.simhash_components(docs.limit(0)).count() == 0


def test_components_of_chain_star_and_repeats(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(7, i) for i in range(8, 60)] + [(7, 8), (8, 7), (3, 3), (None, 1)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == {i: 100 for i in range(100, 131)} | {i: 7 for i in range(7, 60)}
    assert len(found) == 31 + 53


def test_embedding_links_match_all_pairs(spark):
    draw = np.random.default_rng(3)
    centres = draw.standard_normal((60, 32))
    vectors = [c + draw.standard_normal(32) * spread for c in centres for spread in (0.0, 0.03, 0.06, 0.1)]
    vectors += [vectors[0]] * 5 + [vectors[0] * 2]
    rows = [(i, [float(x) for x in v], i % 3) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 32, 0), (902, [float("nan")] + [1.0] * 31, 0), (903, [None] + [1.0] * 31, 0), (904, [1.0], 0)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, copies int")
    found = {r["vec_id"]: r for r in embeddings.embedding_components(frame).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = np.triu(units @ units.T >= 0.95, 1)
    left, right = np.nonzero(near)
    expected = np.bincount(left, minlength=len(rows)) + np.bincount(right, minlength=len(rows))
    got = np.array([found[i]["n_links"] for i in range(len(rows))])
    assert (got <= expected).all() and got.sum() >= 0.98 * expected.sum()
    assert np.mean([found[i]["component_id"] == c for i, c in enumerate(groups(len(rows), zip(left, right)))]) > 0.98
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(900, 905))
    assert embeddings.embedding_components(frame.limit(0)).count() == 0


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal(16) + 0.05 * draw.standard_normal((1500, 16))
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    frame = spark.createDataFrame(rows + rows[:7], "vec_id long, embedding array<double>").cache()
    whole = sorted(map(tuple, embeddings.embedding_components(frame).collect()))
    monkeypatch.setattr(embeddings, "BLOCK_VALUES", 100 * 16)
    assert sorted(map(tuple, embeddings.embedding_components(frame).collect())) == whole
    units = embeddings.unit_rows(np.concatenate([vectors, vectors[:7]]))
    expected = (units @ units.T >= embeddings.LEAST_COSINE).sum(axis=1) - 1
    assert sum(r[1] for r in whole) >= 0.98 * expected.sum() and {r[2] for r in whole} == {0}
    codes = [(i, 1, v, [int(c) for c in row]) for (i, v), row in zip(rows, embeddings.bucket_codes(embeddings.unit_rows(vectors)))]
    coded = spark.createDataFrame(codes, "vec_id long, copies long, embedding array<double>, codes array<int>")
    sizes = [r["count"] for r in embeddings.comparison_groups(coded).groupBy(embeddings.GROUP).count().collect()]
    assert max(np.bincount(np.unique([c[3][0] for c in codes], return_inverse=True)[1])) > 300 > max(sizes)
