"""One category per product, settled from the spellings in the purchase log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spelling_key(category: Column) -> Column:
    """What spellings of one category share: outer white space, case and ``&`` for ``and`` don't count. NULL if blank."""
    bare = F.regexp_replace(category, r"(?U)^\s+|\s+\z", "")
    return F.nullif(F.replace(F.lower(bare), F.lit("&"), F.lit("and")), F.lit(""))


def product_catalog(raw: DataFrame) -> DataFrame:
    """Per product: its category, its rows, those without a category, and those spelled otherwise.

    A category goes by its most frequent spelling in the whole log, and a product belongs to the
    category that most of its rows name; ties go to the first name in code-point order. The log is
    counted per product and spelling first, so a product with very many rows is a few counts.
    """
    spelled = raw.groupBy("product_id", "product_category").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "key", spelling_key(F.col("product_category")))
    spellings = spelled.filter("key IS NOT NULL").groupBy("key", "product_category").agg(F.sum("n").alias("n"))
    names = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "product_category")).getField("product_category").alias("name"))
    named = spelled.filter("product_id IS NOT NULL").join(names, "key", "left")
    votes = F.sum("n").over(Window.partitionBy("product_id", "name"))
    choice = F.when(F.col("name").isNotNull(), F.struct((-F.col("votes")).alias("votes"), "name"))
    chosen = named.withColumn("votes", votes).withColumn("category", F.min(choice).over(Window.partitionBy("product_id")).getField("name"))
    respelled = F.col("name").isNotNull() & (F.col("product_category") != F.col("category"))
    return chosen.groupBy("product_id").agg(
        F.first("category").alias("category"),
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("name").isNull(), F.col("n")).otherwise(0)).alias("missing"),
        F.sum(F.when(respelled, F.col("n")).otherwise(0)).alias("corrected"),
    )


def repair_categories(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """The purchases, each with its product's category; those without a product stay as they are."""
    settled = catalog.select("product_id", F.col("category").alias("settled"))
    category = F.when(F.col("product_id").isNull(), F.col("product_category")).otherwise(F.col("settled"))
    return raw.join(settled, "product_id", "left").withColumn("product_category", category).select(*raw.columns)
