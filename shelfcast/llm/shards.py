"""Stable assignment of documents to shards by jump consistent hashing.

The shard follows from the key and the number of shards alone; no ring table is
kept. With one more shard, only the rows that move into the new shard change
place, about one in (shards + 1). Within a shard, rows get gapless slots: they
are numbered inside small blocks, and each block starts where the blocks before
it end, so no task has to sort a whole shard.

Rows without an id all hash alike and share a shard. Repeated rows share a
shard and get slots of their own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.sources.tables import read_table

SHARDS = 40
#: Bytes that the storage format adds to each text.
ROW_OVERHEAD = 16
#: Rows that one task numbers, about.
BLOCK_ROWS = 100_000

# Multiplier of the 64-bit linear congruential generator that the published algorithm uses.
MULTIPLIER = np.uint64(2862933555777941757)


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key: follow its jumps to ever higher shards until one leaves the range."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), dtype=np.int64)
    moving = np.arange(len(state))
    with np.errstate(over="ignore"):
        while len(moving):
            state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
            draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
            landed = np.floor((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
            inside = landed < shards
            moving = moving[inside]
            shard[moving] = landed[inside]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards`` - 1) of a 64-bit key column."""

    @F.pandas_udf("int")
    def assign(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(dtype=np.int64).view(np.uint64), shards))

    return assign(key)


def number_slots(rows: DataFrame, n_rows: int, order: list[str]) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each ``shard``; needs the hashed ``key`` that the shard came from."""
    blocks = max(1, n_rows // BLOCK_ROWS)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("key", *order), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(*order)) - 1
    return rows.withColumn("within", within).join(starts, ["shard", "block"]).withColumn(
        "slot", F.col("start") + F.col("within")).drop("block", "start", "within")


def assign_shards(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The documents with their hashed ``key``, ``shard`` and ``grown_shard`` (with one shard more)."""
    keyed = documents.withColumn("key", F.xxhash64("doc_id"))
    return keyed.withColumns({"shard": shard_of(F.col("key"), shards), "grown_shard": shard_of(F.col("key"), shards + 1)})


def write_shards(documents: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the documents as one folder of Parquet files per shard below a new ``path``."""
    assign_shards(documents, shards).drop("key", "grown_shard").write.partitionBy("shard").parquet(path)


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard, slot and size of every document of ``data_dir``."""
    documents = read_table(spark, data_dir, "documents")
    rows = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = number_slots(assign_shards(rows), documents.count(), ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("long"), "grown_shard")
