"""Removal of lines that many documents share.

Every long enough line is normalised and hashed; lines found in at least
``LEAST_DOCUMENTS`` distinct documents are dropped everywhere but in the
document with the largest id, and each text is put together again from the
positions of its other lines.

A null or empty text is one empty line. Repeated rows are one document when
lines are counted, and each of them is cleaned. Rows without an id count as no
document and lose every shared line.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.columns import PACKED, pack_others, unpack
from shelfcast.session import materialize
from shelfcast.sources.tables import read_table

#: Shorter lines (in code points, once normalised) are never dropped.
LEAST_LENGTH = 40
#: A line is shared when so many documents hold it.
LEAST_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """A line without white space at its ends and with A-Z in lower case."""
    bare = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() is the same as lowering A-Z on plain ASCII, and much faster than translate().
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(
        F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def long_lines(documents: DataFrame) -> DataFrame:
    """``doc_id, text_hash, position, line_hash`` of each line that is long enough to be dropped."""
    # The text is hashed before its lines are dealt out, once and not for each line.
    split = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    lines = split.select("doc_id", "text_hash", F.posexplode("lines").alias("position", "line"))
    keys = lines.filter(F.char_length("line") >= LEAST_LENGTH).withColumn("key", line_key(F.col("line")))
    return keys.filter(F.char_length("key") >= LEAST_LENGTH).select(
        "doc_id", "text_hash", "position", F.unhex(F.md5("key")).alias("line_hash"))


def shared_lines(lines: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """``line_hash, last_doc`` of the lines that enough distinct documents hold."""
    held = lines.select("line_hash", "doc_id").distinct()
    counts = held.groupBy("line_hash").agg(F.count("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counts.filter(F.col("n_docs") >= least_documents).select("line_hash", "last_doc")


def drop_shared_lines(documents: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """The documents with ``text`` cleaned, and ``n_lines`` (before) and ``n_dropped``, which replace columns of these names."""
    lines = materialize(long_lines(documents), "long_lines")
    # Written first, so that Spark can split the tasks of very common lines when it joins.
    shared = materialize(shared_lines(lines, least_documents), "shared_lines")
    dropped = lines.join(shared, "line_hash").filter(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).groupBy(
        F.col("doc_id").alias("dropped_doc"), F.col("text_hash").alias("dropped_hash")).agg(
        F.collect_set("position").alias("dropped"))
    cleaned = pack_others(documents).join(
        dropped, F.col("doc_id").eqNullSafe(F.col("dropped_doc")) & (F.xxhash64("text") == F.col("dropped_hash")), "left")
    all_lines = _lines(F.col("text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped")
    # The lines are one value for the inner function, which would split the text again for each line otherwise.
    joined = F.transform(F.array(all_lines), lambda lines: F.array_join(F.transform(kept, lambda position: F.get(lines, position)), "\n"))
    text = F.when(F.col("dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.get(joined, F.lit(0)))
    counted = cleaned.select("doc_id", PACKED, text.alias("text"), F.size(all_lines).cast("long").alias("n_lines"),
                             F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
    return counted.select(*unpack([c for c in documents.columns if c not in ("n_lines", "n_dropped")]), "n_lines", "n_dropped")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before and dropped, and the digest of the kept text, for every document of ``data_dir``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
