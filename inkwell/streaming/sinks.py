"""Idempotent micro-batch sinks.

Every micro-batch writes to a new folder below one named by its batch id, and
readers take one complete folder of each batch, so a batch replayed after a
failure counts once and nothing is ever overwritten.  Readers fold the batches: the latest row per key wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def write_batch(batch: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch to a new folder under ``root/batch_id=<id>`` and return that folder."""
    path = new_folder(f"{root.rstrip('/')}/batch_id={batch_id}")
    batch.write.parquet(path, partitionBy=list(partition_by) or None)
    return path


def new_folder(parent: str) -> str:
    """A folder below ``parent`` that no other write uses."""
    return f"{parent}/written={uuid.uuid4().hex}"


def changelog_sink(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch below ``root``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, batch_id)
    return write


def read_changelog(spark: SparkSession, root: str, schema: str | StructType) -> DataFrame:
    """All batches of a changelog, with their ``batch_id``; empty when none were written."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = StructType([*fields.fields, StructField("batch_id", IntegerType())])
    folders = completed_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], fields)
    stored = StructType([*fields.fields, StructField("written", StringType())])
    return spark.read.schema(stored).option("basePath", root).parquet(*folders).drop("written")


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold a changelog: per key, the row written by the latest batch."""
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    folded = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return folded.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to drain its source, then surface any error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def completed_batches(spark: SparkSession, root: str) -> list[str]:
    """One completely written folder for each batch under ``root``: the latest, if a batch was replayed."""
    return [path for name, path in completed_writes(spark, root).items() if name.startswith("batch_id=")]


def completed_writes(spark: SparkSession, root: str) -> dict[str, str]:
    """For each folder name under ``root``, its latest complete write."""
    jvm = spark.sparkContext._jvm
    fs, found = _file_system(spark, root), {}
    for part in list_folders(spark, root):
        marks = [jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS") for run in list_folders(spark, part)]
        done = [(fs.getFileStatus(m).getModificationTime(), m.getParent().toString()) for m in marks if fs.exists(m)]
        if done:
            found[part.rpartition("/")[2]] = max(done)[1]
    return found


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders directly below ``path``; none if it does not exist."""
    fs, at = _file_system(spark, path), spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().toString() for f in fs.listStatus(at) if f.isDirectory()] if fs.exists(at) else []


def _file_system(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def latest_batch_of(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fold a changelog whose batches replace all rows of a key: keep the rows of each key's latest batch."""
    last = log.groupBy(*keys).agg(F.max("batch_id").alias("_last"))
    return log.join(last, list(keys)).where(F.col("batch_id") == F.col("_last")).drop("batch_id", "_last")
