"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "shelfcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    AQE stays on so that joins against small statistics tables become broadcast
    joins only after their runtime size is known, and skewed shuffle partitions
    are split.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh temporary folder is taken
    and registered; on a cluster the setting must be given, because a
    machine-local folder is not visible to other executors.
    """
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        _register(spark, conf_value)
        return conf_value.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shelfcast-")
    spark.sparkContext.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def _register(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared work folder for one run's outputs."""
    return f"{checkpoint_root(spark)}/shelfcast/{purpose}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "materialized") -> DataFrame:
    """Write ``df`` as Parquet below the shared work folder and continue from the written copy.

    Used where one derived table feeds many branches of a plan: it is computed
    once, its lineage is cut (a lost executor re-reads files instead of
    recomputing windows), and every branch scans the compact columnar copy
    with column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, purpose)}/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
