"""Credentials in texts, told apart by how many owners hold them.

Patterns find candidates in every whole text. The hash of each candidate's
value is then counted over the corpus: by distinct repositories (documents) and
distinct owners (sources). A value that ``WIDELY_COPIED`` or more owners hold is
a copied example, as in tutorials and licence headers; a value that few owners
hold looks live.

Three patterns always report (``assign``, ``access``, ``hex``). ``opaque``
tokens, long and of mixed characters without a telling keyword, are reported
only if they look live and don't lie within a span of the other three; their
owners are counted wherever they stand. Spans are in code points, end exclusive.

Everything runs on DataFrame functions. Match positions come from the lengths
of the text between matches, summed along each text. A null text is empty.
Rows that repeat an id and a text are one document and give one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

#: Kind, pattern, group that holds the value, least length of the value. In order of report.
PATTERNS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
    ("opaque", r"""(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"""
               r"[A-Za-z0-9+/_-]{32,}", 0, 32),
]
BASE_KINDS = ["assign", "access", "hex"]
#: Owners from which on a value counts as a copied example.
WIDELY_COPIED = 3


def _matches(text: Column, order: int, pattern: str, group: int) -> Column:
    """One entry for each match: gap before it, its length and its value."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    found = F.arrays_zip(whole.alias("whole"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
                         F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"))
    entries = F.transform(found, lambda m, i: F.struct(
        F.lit(order).alias("kind"), i.alias("nth"), F.char_length(m["gap"]).alias("gap"),
        F.char_length(m["whole"]).alias("length"), m["value"].alias("value")))
    return F.when(text.rlike(pattern), entries)


def find_candidates(documents: DataFrame) -> DataFrame:
    """A row for each match, and one with a null ``kind`` for a document without any."""
    text = F.coalesce(F.col("text"), F.lit(""))
    found = [F.coalesce(_matches(F.col("text"), i, pattern, group), F.array())
             for i, (_, pattern, group, _) in enumerate(PATTERNS)]
    rows = documents.select("doc_id", F.col("source").alias("owner"), text.alias("text"))
    matched = rows.select("doc_id", "owner", F.xxhash64("text").alias("text_hash"),
                          F.explode_outer(F.concat(*found)).alias("match"))
    return matched.select(
        "doc_id", "owner", "text_hash", "match.kind", "match.nth", "match.gap", "match.length",
        F.char_length("match.value").alias("value_length"), F.unhex(F.md5("match.value")).alias("value_hash"))


def _kinds(texts: list[str]) -> Column:
    return F.array(*[F.lit(t) for t in texts])


def place_spans(candidates: DataFrame) -> DataFrame:
    """``start`` and ``end`` of each match; matches whose value is too short are dropped, documents stay.

    ``covered`` marks opaque tokens that lie within a span of a base kind.
    """
    one = candidates.repartition("doc_id", "text_hash").dropDuplicates(["doc_id", "text_hash", "kind", "nth"])
    so_far = Window.partitionBy("doc_id", "text_hash", "kind").orderBy("nth")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    least = F.get(F.array(*[F.lit(p[3]) for p in PATTERNS]), F.col("kind"))
    valid = F.col("value_length") >= least
    placed = one.withColumn("end", end).select(
        "doc_id", "owner", "text_hash", F.when(valid, F.col("kind")).alias("kind"),
        (F.col("end") - F.col("length")).alias("start"), "end", "value_hash")
    is_base = F.col("kind") < len(BASE_KINDS)
    # Of the base spans that start no later, the one that reaches farthest.
    reach = F.max(F.when(is_base, F.col("end"))).over(Window.partitionBy("doc_id", "text_hash").orderBy("start"))
    return placed.withColumn("covered", F.coalesce(~is_base & (reach >= F.col("end")), F.lit(False)))


def count_owners(spans: DataFrame) -> DataFrame:
    """``value_hash, n_repositories, n_owners`` over the corpus."""
    held = spans.filter(F.col("kind").isNotNull()).select("value_hash", "owner", "doc_id").distinct()
    by_owner = held.groupBy("value_hash", "owner").agg(F.count("*").alias("n"))
    return by_owner.groupBy("value_hash").agg(F.sum("n").alias("n_repositories"), F.count("*").alias("n_owners"))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, found`` with the spans of each document in order.

    Each span is ``start, kind, end, n_repositories, n_owners, live``; ``kind``
    is the place of its name in ``PATTERNS``.
    """
    spans = materialize(place_spans(find_candidates(documents)), "secret_spans")
    judged = spans.join(count_owners(spans), "value_hash", "left").withColumn("live", F.col("n_owners") < WIDELY_COPIED)
    reported = F.col("kind").isNotNull() & ((F.col("kind") < len(BASE_KINDS)) | (F.col("live") & ~F.col("covered")))
    span = F.when(reported, F.struct("start", "kind", "end", "n_repositories", "n_owners", "live"))
    return judged.groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_list(span)).alias("found")).drop("text_hash")


def _listed(spans: Column) -> Column:
    names = _kinds([p[0] for p in PATTERNS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of credentials in every document of ``data_dir``, with counts by kind and by live look."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.filter("found", lambda s: s["kind"] < len(BASE_KINDS))

    def count(test) -> Column:
        return F.size(F.filter("found", test)).cast("long")

    def of_kind(kind: int):
        # One parameter only: a second one would take the span's place in the array.
        return lambda s: s["kind"] == kind

    return found.select(
        "doc_id",
        *[count(of_kind(i)).alias(f"n_{kind}") for i, kind in enumerate(BASE_KINDS)],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"),
        count(lambda s: ~s["live"]).alias("n_copied"),
    )
