"""Tables published under fixed names, replaced whole.

A place holds the folders of written tables and a catalog of small files, each of which
maps every name to the folder that it stands for. New tables are written first and then
one new catalog file makes all of them current in a single step, so readers see
either all tables of a run or none, and a failed run changes nothing. The catalog file
with the highest number counts.

Older folders stay, so that a reader who has opened a table can finish; what no
catalog file from the last days names can be removed by the store's own life-cycle
rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.storage import list_names, path_exists, read_text, rename, write_text


def catalog(spark: SparkSession, place: str) -> dict[str, str]:
    """Folder of each published table."""
    names = [name for name in list_names(spark, f"{place}/catalog") if name.endswith(".json")]
    return json.loads(read_text(spark, f"{place}/catalog/{max(names)}")) if names else {}


def publish(spark: SparkSession, place: str, tables: dict[str, Callable[[str], None]]) -> dict[str, str]:
    """Write tables, each by a function that takes its new folder, and make all of them current at once."""
    run = uuid.uuid4().hex[:12]
    written = {}
    for name, write in tables.items():
        written[name] = f"{place}/tables/{name}/{run}"
        write(written[name])
    number = max([int(name.split("-")[0]) for name in list_names(spark, f"{place}/catalog") if name.endswith(".json")], default=0) + 1
    target = f"{place}/catalog/{number:010d}-{run}.json"
    # A file is only complete under its final name.
    write_text(spark, f"{target}.part", json.dumps(catalog(spark, place) | written, indent=2, sort_keys=True))
    rename(spark, f"{target}.part", target)
    return written


def read_published(spark: SparkSession, place: str, name: str, schema: str | None = None) -> DataFrame:
    """A published table. One that was never published is empty with the given ``schema``, or an error without one."""
    folder = catalog(spark, place).get(name)
    if folder is not None and path_exists(spark, folder):
        return spark.read.parquet(folder)
    if schema is None:
        raise LookupError(f"{name} was never published at {place}")
    return spark.createDataFrame([], schema)
