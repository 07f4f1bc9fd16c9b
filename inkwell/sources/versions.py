"""Versions of a set of tables in one folder, switched in one step.

A reload writes complete tables into a new folder and then publishes it:
``_versions`` gets one more numbered entry that names the folder.  Readers use
the highest entry, so they see either the old tables or the new ones, never a
mixture, and a load that breaks off changes nothing.  No file is overwritten;
queries that already run keep reading the version they started with.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ENTRIES = "_versions"


def new_version(base_dir: str) -> str:
    """A new folder below ``base_dir`` for the tables of the next version."""
    return f"{base_dir.rstrip('/')}/version-{uuid.uuid4().hex}"


def publish(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Make ``folder``, made by ``new_version`` and filled since, what readers of ``base_dir`` see.

    An entry is a folder whose name holds its number and the version's name; the
    file system creates it in one step.  Of loads that end at once, the one
    whose name sorts last stays visible.
    """
    name = folder.rpartition("/")[2]
    if folder != f"{base_dir.rstrip('/')}/{name}" or not name.startswith("version-"):
        raise ValueError(f"not a version of {base_dir}: {folder}")
    entries = _entries(spark, base_dir)
    number = int(entries[-1].partition("=")[0]) + 1 if entries else 1
    fs, path = _file_system(spark, f"{base_dir.rstrip('/')}/{ENTRIES}/{number:09d}={name}")
    fs.mkdirs(path)


def current_version(spark: SparkSession, base_dir: str) -> str:
    """The folder that holds the published tables: ``base_dir`` itself until a version is published."""
    entries = _entries(spark, base_dir)
    return f"{base_dir.rstrip('/')}/{entries[-1].partition('=')[2]}" if entries else base_dir


def _entries(spark: SparkSession, base_dir: str) -> list[str]:
    fs, path = _file_system(spark, f"{base_dir.rstrip('/')}/{ENTRIES}")
    return sorted(entry.getPath().getName() for entry in fs.listStatus(path)) if fs.exists(path) else []


def _file_system(spark: SparkSession, path: str):
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at
