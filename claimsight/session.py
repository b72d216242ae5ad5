"""Session settings and shared folders.

Jobs read two folders from the session:

* ``spark.checkpoint.dir`` (the SparkContext checkpoint directory), shared
  storage for intermediate tables that cut long lineages.
* ``spark.claimsight.output.dir``, where published tables go. When unset,
  a ``claimsight`` folder under ``spark.sql.warehouse.dir`` is used.

Library code never sets either folder on a session that already has one.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT_DIR_CONF = "spark.claimsight.output.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "claimsight",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session tuned for the feature jobs (for tests, benchmarks and local runs)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is set."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        # Unset on this session: use a folder beside the published tables,
        # which lives on the same shared storage.
        spark.sparkContext.setCheckpointDir(output_root(spark).rstrip("/") + "/_checkpoints")
        d = spark.sparkContext.getCheckpointDir()
    return d


def _local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path; any other location unchanged."""
    if uri.startswith("file:"):
        return urlparse(uri).path or uri[len("file:"):]
    return uri


def output_root(spark: SparkSession) -> str:
    """Folder for published tables."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return _local_path(d)
    warehouse = _local_path(spark.conf.get("spark.sql.warehouse.dir"))
    return warehouse.rstrip("/") + "/claimsight"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one intermediate table."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Used to cut lineage in iterative jobs; a lost executor then recomputes
    from the written table rather than from the start.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class LoopTable:
    """The latest table of an iterative job; each write removes the one that this object wrote before."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark, self._name, self._path = spark, name, None

    def write(self, df: DataFrame) -> DataFrame:
        before, self._path = self._path, scratch_path(self._spark, self._name)
        df.write.parquet(self._path)
        if before:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(before)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        return self._spark.read.parquet(self._path)


# --------------------------------------------------------------------------
# Versions: a published table is never overwritten, so readers can hold it
# --------------------------------------------------------------------------

def new_version(folder: str, prefix: str = "") -> str:
    """Where to write the next version of what ``folder`` publishes; its name may start with a ``prefix``."""
    return f"{folder.rstrip('/')}/versions/{prefix}{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make a finished version the one that readers get from now on; older ones stay for whoever reads them."""
    row = spark.range(1).select(F.lit(version).alias("version"), F.lit(time.time_ns()).alias("published_at"))
    row.write.mode("append").parquet(f"{folder.rstrip('/')}/published")


def published_version(spark: SparkSession, folder: str) -> str:
    """The folder of the latest published version."""
    log = spark.read.parquet(f"{folder.rstrip('/')}/published")
    return log.agg(F.max_by("version", "published_at")).first()[0]


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as the next version of a single table, publish it and read it back."""
    version = new_version(folder)
    df.write.parquet(version)
    publish_version(df.sparkSession, folder, version)
    return df.sparkSession.read.parquet(version)
