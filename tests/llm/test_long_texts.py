"""Very long documents take time in proportion to their length, and other columns may have any name."""

import time

from pyspark.sql import functions as F

from shelfcast.llm import contamination, lines

LINE = "this line is long enough and stands in many documents of the table"


def seconds(job):
    started = time.monotonic()
    job().write.format("noop").mode("overwrite").save()
    return time.monotonic() - started


def test_line_dedup_of_a_text_of_many_lines(spark):
    def cleaned(count):
        text = "\n".join(f"line number {i}" if i % 2 else f"{LINE} {i % 50}" for i in range(count))
        docs = spark.createDataFrame([(i, text) for i in range(5)], "doc_id long, text string")
        return lines.drop_shared_lines(docs)

    seconds(lambda: cleaned(100))
    assert seconds(lambda: cleaned(60_000)) < 30


def test_decontamination_of_a_text_of_many_passages(spark):
    passage = " ".join(f"word{i}" for i in range(20))
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")

    def kept(count):
        return contamination.drop_contaminated(spark.createDataFrame([(1, f"{passage}. " * count)], "doc_id long, text string"), items)

    seconds(lambda: kept(10))
    assert seconds(lambda: kept(8000)) < 30
    assert kept(8000).isEmpty()


def test_columns_may_have_the_operators_names(spark):
    docs = spark.createDataFrame([(i, f"{LINE}\nown {i}") for i in range(6)], "doc_id long, text string")
    names = ["n_words", "words", "n_hit", "candidates", "dropped", "phrases", "begin", "other_columns", "line_hash"]
    named = docs.select("doc_id", *[F.lit(i).alias(name) for i, name in enumerate(names)], "text")
    clean = lines.drop_shared_lines(named.withColumn("n_lines", F.lit("x")))
    assert clean.columns == [*named.columns, "n_lines", "n_dropped"]
    assert {r["text"] for r in clean.collect()} == {*(f"own {i}" for i in range(5)), f"{LINE}\nown 5"}
    items = spark.createDataFrame([(1, "unrelated words")], "item_id long, text string")
    kept = contamination.drop_contaminated(named, items)
    assert kept.columns == named.columns and kept.exceptAll(named).isEmpty() and kept.count() == 6
