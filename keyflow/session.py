"""Session helpers: a configured local session and a shared checkpoint root."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "keyflow") -> SparkSession:
    """A session with the settings the jobs assume: UTC clock, AQE on, UI off.

    Stream state lives in RocksDB, which keeps large keyed state (per-sensor
    folds, de-duplication keys) on local disk instead of the executor heap.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach. Only a local session that names none (a test or
    a laptop run) gets a fresh local folder; a cluster session without the
    setting is an error, because a machine-local folder would not survive the
    loss of that machine.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder for checkpoints and job state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the checkpoint root and read back.

    Like ``materialize``, for wide results of which later steps read few columns.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's checkpoint folder and continue from the written copy.

    For an intermediate result that several branches of a plan read: it is
    computed once instead of once per branch, and the lineage is cut, so a
    lost executor costs a re-read of the checkpoint, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
