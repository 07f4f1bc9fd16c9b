"""Session settings and the shared output folder.

Every job that cuts lineage or writes intermediate tables uses the folder the
cluster names in ``spark.checkpoint.dir``.  Jobs never pick a machine-local
folder themselves; only callers that own the session (tests, command-line
runs) may set one when the setting is absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming state (event ids, per-key totals) can outgrow memory; keep it in RocksDB.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app: str = "inkwell",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job assumes.

    ``master`` is set only when given, so a cluster's own master (for
    example from ``spark-submit``) is kept.  ``shuffle_partitions`` suits
    local runs; on a cluster size it with ``scale_settings``.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    When neither is set, a local session uses its warehouse; on a cluster
    that is an error, as its machines may share no other folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or "cluster" in sc.master:
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors can reach")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_inkwell_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the configured checkpoint folder, or ``fallback`` when none is set.

    Meant for callers that own the session, such as tests and local runs.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_root(spark)
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def scratch_path(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/inkwell/{job}/{uuid.uuid4().hex}"


def materialize(df, job: str = "stage"):
    """Write ``df`` once to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage like a checkpoint, but computes the plan a single time
    (an eager RDD checkpoint computes it twice) and stores it as columnar
    Parquet, so later stages prune columns and push filters into the read.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def scale_settings(input_bytes: int, total_cores: int,
                   partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Partitioning settings sized to the input, for large clusters.

    Scans split files into ``partition_bytes`` pieces; shuffles start with
    enough partitions that each holds about that much (at least two per
    core) and AQE merges small ones and splits skewed ones at run time.
    Apply with ``spark.conf.set`` before running jobs.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(partition_bytes),
    }
