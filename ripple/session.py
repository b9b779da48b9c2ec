"""Session settings and the shared folder used for checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings every job in this package is written for: UTC session, adaptive
# execution (runtime coalescing and skew-join splitting) and ANSI semantics.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ripple", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a session that runs on one
    machine may do without: it uses ``<warehouse>/_ripple``. On a cluster that could
    be a folder which other machines don't see, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the whole cluster shares")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_ripple"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True):
    """Read one raw table stored as ``<data_dir>/<name>.parquet``.

    A table stored as a few large row groups scans in fewer tasks than the
    cluster has cores; with ``spread`` such a scan is redistributed round-robin
    to the default parallelism so the parsing that follows runs on every core.
    Large tables already scan in many splits and are left untouched.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return spread_scan(df) if spread else df


def read_in_file_order(spark: SparkSession, data_dir: str, name: str):
    """One raw table with each row's place: ``_file``, whose names sort in the order written, and ``_row``."""
    return spark.read.parquet(table_path(data_dir, name)).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def spread_scan(df):
    """Round-robin ``df`` over the default parallelism if it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
