"""Daily marts maintained from the purchase log read as a stream.

Each micro-batch is cleaned, its rejected rows are quarantined, and its clean
rows are pre-aggregated to additive partial sums per mart key (demand, price
sum, row and id counts, discount and revenue sums). Partial sums are written
once per batch id and committed by an atomic rename, so a restarted stream
that replays a batch finds it committed and skips it: no row is lost (the
checkpoint remembers which files were read) and none is counted twice.

The mart is the sum of all partials by key, from which means are derived, so a
row that arrives any number of days late still updates its day, and no state
store or watermark can drop it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.columns import is_holiday_season, is_weekend, weekday
from shelfcast.operators.cleaning import PURCHASE_COLUMNS, clean_tagged, tag_purchases
from shelfcast.operators.marts import CATEGORY_DAILY_COLUMNS, PRODUCT_DAILY_COLUMNS
from shelfcast.sources.storage import path_exists
from shelfcast.sources.tables import PURCHASES_SCHEMA

GRAINS = {
    "category": ["date", "category"],
    "product": ["date", "product_id", "category"],
}


def partial_sums(clean: DataFrame, grain: str, *split_by: Column) -> DataFrame:
    """Additive sums per mart key; summing them again over any split of the rows gives the same totals."""
    return clean.groupBy(*GRAINS[grain], *split_by).agg(
        F.sum("purchase_probability").alias("demand_sum"),
        F.sum("effective_price").alias("price_sum"),
        F.count(F.lit(1)).alias("rows"),
        F.count("transaction_id").alias("ids"),
        F.sum("discount").alias("discount_sum"),
        F.sum("revenue_proxy").alias("revenue_sum"),
    )


def mart_from_partials(partials: DataFrame, grain: str) -> DataFrame:
    """Fold partial sums into the daily mart of the given grain."""
    keys = GRAINS[grain]
    totals = partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in
                                           ["demand_sum", "price_sum", "rows", "ids", "discount_sum", "revenue_sum"]])
    avg_price = F.col("price_sum") / F.col("rows")
    avg_discount = F.col("discount_sum") / F.col("rows")
    rate = F.when(F.col("avg_price") == 0, F.lit(0.0)).otherwise(
        F.least(F.greatest(F.try_divide(F.col("avg_discount"), F.col("avg_price")), F.lit(0.0)), F.lit(1.0))
    )
    out = totals.withColumns({
        "demand": F.col("demand_sum"),
        "avg_price": avg_price,
        "avg_discount": avg_discount,
        "transaction_count": F.col("ids").cast("long"),
        "revenue_proxy": F.col("revenue_sum"),
        "day_of_week": weekday("date"),
        "month": F.month("date").cast("int"),
    }).withColumns({
        "avg_discount_rate": rate,
        "log_avg_price": F.log1p("avg_price"),
        "is_weekend": is_weekend("day_of_week"),
        "is_holiday_season": is_holiday_season("month"),
    })
    return out.select(*(CATEGORY_DAILY_COLUMNS if grain == "category" else PRODUCT_DAILY_COLUMNS))


def _commit(spark: SparkSession, df: DataFrame, target: str, staging_root: str) -> None:
    """Write ``df`` to a fresh staging folder and rename it to ``target`` unless ``target`` exists."""
    if path_exists(spark, target):
        return
    staging = f"{staging_root}/{uuid.uuid4().hex}"
    df.write.parquet(staging)
    jvm = spark.sparkContext._jvm
    src = jvm.org.apache.hadoop.fs.Path(staging)
    dst = jvm.org.apache.hadoop.fs.Path(target)
    fs = dst.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst) and not fs.exists(dst):
        raise RuntimeError(f"could not commit {target}")


def start_daily_mart_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    grain: str = "category",
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream from Parquet files of raw purchases in ``source_dir``.

    ``state_dir`` holds the checkpoint, the committed partial sums and the
    quarantined rows; it must be on a file system every executor sees.
    """
    raw = spark.readStream.schema(PURCHASES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(
        source_dir
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        tagged = tag_purchases(batch).persist()
        try:
            rejected = tagged.filter(F.col("reason").isNotNull()).select(*PURCHASE_COLUMNS, "reason")
            _commit(session, rejected, f"{state_dir}/quarantine/batch_id={batch_id}", f"{state_dir}/_staging")
            clean = clean_tagged(tagged.filter(F.col("reason").isNull()))
            _commit(session, partial_sums(clean, grain), f"{state_dir}/partials/batch_id={batch_id}",
                    f"{state_dir}/_staging")
        finally:
            tagged.unpersist()

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_stream_mart(spark: SparkSession, state_dir: str, grain: str = "category") -> DataFrame:
    """The mart as of the last committed micro-batch."""
    return mart_from_partials(spark.read.parquet(f"{state_dir}/partials"), grain)


def read_stream_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/quarantine").drop("batch_id")
