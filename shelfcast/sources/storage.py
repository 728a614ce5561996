"""Writing and reading result tables on the shared file system.

Paths go through Hadoop's FileSystem API, so the same code works on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; an absent folder has none."""
    fs, hpath = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Give a file another name in one step."""
    fs, hpath = _fs_path(spark, path)
    if not fs.rename(hpath, _fs_path(spark, target)[1]):
        raise OSError(f"{path} could not be renamed to {target}")


def fingerprint(spark: SparkSession, path: str) -> str:
    """Changes when files of a table are added, removed or rewritten; reads no data."""
    fs, hpath = _fs_path(spark, path)
    summary = fs.getContentSummary(hpath)
    return f"{summary.getFileCount()}-{summary.getLength()}-{fs.getFileStatus(hpath).getModificationTime()}"


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (run metadata, pointers) in one piece."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, payload: dict) -> None:
    write_text(spark, path, json.dumps(payload, indent=2, sort_keys=True, default=str))


def read_json(spark: SparkSession, path: str) -> dict:
    return json.loads(read_text(spark, path))


def write_table(df: DataFrame, path: str, order_by: list | None = None, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a Parquet table, optionally sorted and partitioned.

    The default mode refuses to replace an existing table; jobs write to a
    folder of their own run and pass ``overwrite`` only for such folders.
    """
    out = df.orderBy(*order_by) if order_by else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
