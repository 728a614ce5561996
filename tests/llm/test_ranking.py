import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from shelfcast.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def scored_one_by_one(documents, items, limit=10):
    """Every document against every item, by the formula."""
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents if doc_id is not None]
    counts = [(doc_id, c, sum(c.values())) for doc_id, c in counts if c]
    n, total = len(counts), sum(length for *_, length in counts)
    held = Counter(term for _, c, _ in counts for term in c)
    result = {}
    for item_id in {item_id for item_id, _ in items}:
        wanted = {term for other, text in items if other == item_id for term in terms(text) if term in held}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) for t in wanted}
        scores = []
        for doc_id, c, length in counts:
            norm = 10 + 90 * length * n // total
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 8 * norm)) for t, w in weight.items() if t in c), doc_id))
        result[item_id] = [(rank + 1, doc_id, -low) for rank, (low, doc_id) in enumerate(sorted(scores)[:limit]) if low < 0]
    return {(item_id, *row) for item_id, rows in result.items() for row in rows}


def searched(documents, items):
    index, n = ranking.build_index(documents)
    return [tuple(r) for r in ranking.search_index(index, ranking.weighted_items(items, index, n)).collect()]


def test_search_equals_scoring_every_document(spark, odd_dir):
    documents, items = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    found = searched(documents.repartition(5, "doc_id"), items)
    expected = scored_one_by_one(documents.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert len(found) == len(expected) and set(found) == expected


def test_search_of_odd_rows(spark):
    rows = [(i, "same words in all copies") for i in range(30, 0, -1)] + [(40, "Same!"), (41, None), (42, ""), (43, "..."), (None, "same same")]
    rows += [(44, "ÉTÉ été 9 " * 20_000), (45, "été"), (46, "copies copies copies")]
    items = [(1, "SAME words, copies"), (1, "été"), (2, None), (3, "unknown"), (None, "9"), (4, "copies"), (4, "copies")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("terms", F.lit(1)).repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string").withColumn("weight", F.lit(1))
    found = searched(docs, queries)
    assert len(found) == len(set(found)) and set(found) == scored_one_by_one(rows, items)
    assert searched(docs.limit(0), queries) == [] and searched(docs, queries.limit(0)) == []


def test_repeated_documents_are_ranked_each(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a b")] + [(i, "c") for i in range(3, 9)], "doc_id long, text string")
    found = searched(docs.coalesce(1), spark.createDataFrame([(7, "b")], "item_id long, text string"))
    assert [(r[1], r[2]) for r in sorted(found)] == [(1, 1), (2, 1), (3, 2)]


def test_treap_keeps_every_point():
    rng = np.random.default_rng(1)
    cells = rng.choice(300 * 70, 2000, replace=False)
    rows, columns, values = cells // 70, cells % 70, rng.integers(0, 1_000_000, 2000)
    treap = ranking.ImpactTreap.build(rows, columns, values)
    nodes, path = np.zeros(2000, dtype=np.int64), []
    for below in range(treap.height - 1, -1, -1):
        held, nodes = treap.child(nodes, (rows >> below & 1) << 1 | columns >> below & 1)
        assert len(held) == 2000
        path.append(treap.largest[nodes])
    assert (path[-1] == values).all() and (np.diff(path, axis=0) <= 0).all() and treap.largest[0] == values.max()
