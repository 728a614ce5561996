"""Benchmark passages in training documents, found through a positional inverted index.

Test items are cut into windows of ``WINDOW_WORDS`` consecutive words (a shorter
item is one window). The corpus frequency of every test word is counted, and
each window is looked up by its rarest words only: the index stores the
positions of those words in all documents, their lists are shifted by the
word's offset in the window and intersected, and where they agree the whole
window is compared with the text. Windows found word for word are phrase
matches; with ``slack``, windows whose words all lie close by in another order
or with other words between are proximity matches.

Words are runs of letters and digits (all characters beyond ASCII count as
letters), with A-Z in lower case. Null and empty texts have no words. Items
without an id still mark words, but aren't listed. Repeated documents are
searched alike; repeated items count once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.columns import pack_others, unpack
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

WINDOW_WORDS = 13
#: Rarest words by which a window is looked up.
ANCHORS = 2
#: Words by which the parts of a proximity match may be off their places.
SLACK = 2
#: A document is contaminated when at least one in so many of its words is in a phrase match.
CONTAMINATED_SHARE = 20

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _split_words(text: Column) -> Column:
    """Words of a lower-case text; empty strings where the text starts or ends with other characters."""
    return F.split(text, NOT_WORDS, -1)


def exact_words(text: Column) -> Column:
    return F.array_remove(_split_words(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)), "")


def _lowered(text: Column) -> Column:
    """Lower case in which a word looks the same alone and in any text: a sigma's form depends on what stands around it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def word_positions(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, position, term`` of every word of every document.

    Terms are hashes of fully lower-cased words, which is much faster than
    lowering A-Z alone and can only add candidates.
    """
    words = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _split_words(_lowered(F.col("text"))).alias("words"))
    leading = (F.get("words", F.lit(0)) == "").cast("int")
    placed = words.select("doc_id", "text_hash", leading.alias("leading"), F.posexplode("words").alias("position", "word"))
    return placed.select("doc_id", "text_hash", (F.col("position") - F.col("leading")).alias("position"),
                         F.xxhash64("word").alias("term"))


def item_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``item_id, window, phrase`` (array of words) of every window of every item."""
    words = items.select("item_id", exact_words(F.col("text")).alias("words")).filter(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("start"))
    phrases = starts.select("item_id", F.slice("words", F.col("start") + 1, F.lit(window_words)).alias("phrase"))
    return phrases.distinct().withColumn("window", F.xxhash64("item_id", "phrase"))


def window_anchors(windows: DataFrame, positions: DataFrame) -> DataFrame:
    """``window, anchor, offset, term, anchors``: the rarest words of each window, rarest first.

    A window with a word that no document holds can't occur and has no anchors.
    """
    terms = windows.select("window", F.posexplode("phrase").alias("offset", "word")).select(
        "window", "offset", F.xxhash64(_lowered(F.col("word"))).alias("term"))
    vocabulary = materialize(terms.select("term").distinct(), "test_words")
    counts = positions.join(vocabulary, "term").groupBy("term").count()
    counted = terms.join(counts, "term", "left")
    rarest = Window.partitionBy("window").orderBy(F.col("count").asc_nulls_first(), "offset")
    ranked = counted.withColumn("anchor", F.row_number().over(rarest) - 1).filter(F.col("anchor") < ANCHORS)
    whole = Window.partitionBy("window")
    return ranked.withColumn("anchors", F.count("*").over(whole)).withColumn("least", F.min(F.coalesce("count", F.lit(0))).over(whole)).filter(
        F.col("least") > 0).select("window", "anchor", "offset", "term", "anchors")


def build_index(positions: DataFrame, anchors: DataFrame) -> DataFrame:
    """The positional index, written out: where each anchor word stands in every document."""
    return materialize(positions.join(anchors.select("term").distinct(), "term"), "word_index")


def find_candidates(index: DataFrame, anchors: DataFrame, slack: int = SLACK) -> DataFrame:
    """``doc_id, text_hash, window, begin`` where the shifted lists of a window's anchors agree within ``slack``."""
    begin = F.col("position") - F.col("offset")
    # The rarest word names its stretch of slack + 1 places, the others also the stretches next to theirs.
    stretch = F.floor(begin / (slack + 1)).cast("int")
    others = F.sequence(F.floor((begin - slack) / (slack + 1)).cast("int"), F.floor((begin + slack) / (slack + 1)).cast("int"))
    shifted = index.join(anchors, "term").select(
        "doc_id", "text_hash", "window", "anchor", "anchors", begin.alias("begin"),
        F.explode(F.when(F.col("anchor") == 0, F.array(stretch)).otherwise(others)).alias("stretch"))
    agreed = shifted.groupBy("doc_id", "text_hash", "window", "anchors", "stretch").agg(
        F.collect_set(F.when(F.col("anchor") == 0, F.col("begin"))).alias("begins"),
        F.collect_set("anchor").alias("seen"))
    return agreed.filter(F.size("seen") == F.col("anchors")).select(
        "doc_id", "text_hash", "window", F.explode("begins").alias("begin"))


def match_items(documents: DataFrame, items: DataFrame, slack: int = SLACK) -> DataFrame:
    """The documents with ``n_words, phrases, near`` added.

    ``phrases`` and ``near`` are arrays of ``item_id, begin, length``: phrase and
    proximity matches by the position of their first word.
    """
    windows = materialize(item_windows(items), "test_windows")
    positions = word_positions(documents)
    anchors = materialize(window_anchors(windows, positions), "window_anchors")
    candidates = find_candidates(build_index(positions, anchors), anchors, slack).join(windows, "window")
    by_document = candidates.groupBy(F.col("doc_id").alias("found_doc"), F.col("text_hash").alias("found_hash")).agg(
        F.collect_list(F.struct("item_id", "begin", F.size("phrase").alias("length"), "phrase")).alias("candidates"))
    joined = documents.join(
        by_document, F.col("doc_id").eqNullSafe(F.col("found_doc")) & (F.xxhash64("text") == F.col("found_hash")), "left")
    words = F.when(F.col("candidates").isNotNull(), exact_words(F.col("text")))

    def matches(words: Column) -> Column:
        near = F.filter("candidates", lambda c: ~_is_phrase(c, words) & _is_near(c, words, slack))
        return F.struct(_places(F.filter("candidates", lambda c: _is_phrase(c, words))).alias("phrases"), _places(near).alias("near"))

    # The words are one value for the inner functions, which would split the text again for each candidate otherwise.
    found = F.get(F.transform(F.array(words), matches), F.lit(0))
    # A column of its own, so that it is worked out once for both results.
    matched = joined.select(*documents.columns, _count_words(F.col("text")).alias("n_words"), found.alias("matches"))
    return matched.select(*documents.columns, "n_words", "matches.phrases", "matches.near")


def _count_words(text: Column) -> Column:
    bounded = F.concat(F.lit(" "), F.coalesce(F.lower(text), F.lit("")), F.lit(" "))
    return F.greatest(F.size(_split_words(bounded)) - 2, F.lit(0)).cast("long")


def _is_phrase(candidate: Column, words: Column) -> Column:
    inside = candidate["begin"] >= 0
    return inside & (F.slice(words, F.greatest(candidate["begin"], F.lit(0)) + 1, candidate["length"]) == candidate["phrase"])


def _is_near(candidate: Column, words: Column, slack: int) -> Column:
    first = F.greatest(candidate["begin"] - slack, F.lit(0))
    around = F.slice(words, first + 1, candidate["begin"] + candidate["length"] + slack - first)
    return F.size(F.array_except(candidate["phrase"], around)) == 0


def _places(candidates: Column) -> Column:
    return F.transform(F.coalesce(candidates, F.array()), lambda c: F.struct(
        c["item_id"].alias("item_id"), c["begin"].alias("begin"), c["length"].alias("length")))


def _covered_words() -> Column:
    """Words that lie in any phrase match."""
    each = F.transform("phrases", lambda p: F.sequence(p["begin"], p["begin"] + p["length"] - 1))
    return F.size(F.array_distinct(F.flatten(each))).cast("long")


def summarise_matches(matched: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items`` of matched documents."""
    items = _item_names(F.col("phrases"))
    return matched.select("doc_id", "n_words", _covered_words().alias("n_hit"), items.alias("items"),
                          _item_names(F.col("near")).alias("near_items")).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"),
        F.size(F.array_except("near_items", "items")).cast("long").alias("n_near_items"))


def _item_names(places: Column) -> Column:
    names = F.transform(places, lambda p: p["item_id"].cast("string"))
    return F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull())))


def is_contaminated() -> Column:
    return (F.col("n_hit") > 0) & (CONTAMINATED_SHARE * F.col("n_hit") >= F.col("n_words"))


def drop_contaminated(documents: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that aren't contaminated, all columns as they were."""
    matched = match_items(pack_others(documents), items, slack=0).withColumn("n_hit", _covered_words())
    return matched.filter(~is_contaminated()).select(*unpack(documents.columns))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document of ``data_dir``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return summarise_matches(match_items(documents, read_table(spark, data_dir, "benchmark")))
