"""Session helpers: a local session for development and the shared work folder.

Jobs that materialise tables (bronze batches, current-state snapshots, marts)
write below the folder the cluster names in ``spark.checkpoint.dir``.  On a
cluster that setting must point at shared storage; only a local session gets a
private folder when the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "citemirror") -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints written by this library.

    Read from ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a private folder is created and registered as the checkpoint folder;
    on a cluster an unset value is an error, because a machine-local folder
    would not survive the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="citemirror-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(CHECKPOINT_CONF, root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the work root for one run of a named job."""
    return f"{work_root(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "materialized") -> DataFrame:
    """Compute ``df`` once, write it as Parquet in the shared folder, and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan a
    single time (a checkpoint of an unpersisted plan computes it twice) and
    needs no cache.  The files survive the loss of any executor.
    """
    path = new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
