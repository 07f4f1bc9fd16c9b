"""Creating, filling, resetting and viewing the four relational tables.

Tables are Parquet folders with the declared schemas.  Inserts name only
some columns; the rest take the schema's defaults: the load time for
``created_at`` and ``updated_at``, true for ``is_active`` and
``is_published``, false for ``is_deleted``, NULL otherwise.  An explicit
NULL in a supplied column stays NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkwell.sources.tables import SCHEMAS, table_path
from inkwell.sources.versions import current_version, new_version, publish

RELATIONAL = ["users", "posts", "likes", "comments"]
DEFAULTS = {"is_active": True, "is_published": True, "is_deleted": False}
LOAD_TIME_COLUMNS = {"created_at", "updated_at"}


def create_tables(spark: SparkSession, base_dir: str, names=RELATIONAL) -> None:
    """Create empty typed tables; fails if one exists."""
    for name in names:
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            table_path(base_dir, name))


def reset_tables(spark: SparkSession, base_dir: str) -> None:
    """Empty all four tables in one step; the rows that they held stay on disk, but no reader sees them."""
    empty = new_version(base_dir)
    create_tables(spark, empty)
    publish(spark, base_dir, empty)


def with_defaults(rows: DataFrame, table: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Complete partial rows with the table's defaults, in declared column order."""
    at = F.lit(load_time).cast("timestamp") if load_time else F.current_timestamp()
    cols = []
    for field in SCHEMAS[table].fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        elif field.name in LOAD_TIME_COLUMNS:
            cols.append(at.alias(field.name))
        elif field.name in DEFAULTS:
            cols.append(F.lit(DEFAULTS[field.name]).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def bulk_insert(rows: DataFrame, base_dir: str, table: str,
                load_time: dt.datetime | None = None) -> None:
    """Append partial rows to a table, filling defaults for absent columns."""
    current = current_version(rows.sparkSession, base_dir)
    with_defaults(rows, table, load_time).write.mode("append").parquet(table_path(current, table))


def register_views(spark: SparkSession, base_dir: str) -> None:
    """Register the four tables and the two views (post and comment details) as temp views."""
    from inkwell.operators import relational as rel
    from inkwell.sources.tables import read_table

    t = {name: read_table(spark, base_dir, name) for name in RELATIONAL}
    for name, df in t.items():
        df.createOrReplaceTempView(name)
    rel.post_details(t["posts"], t["users"], t["likes"], t["comments"]).createOrReplaceTempView(
        "post_details")
    rel.comment_details(t["comments"], t["users"], t["posts"]).createOrReplaceTempView(
        "comment_details")


def view_scan(spark: SparkSession, base_dir: str, view: str = "post_details") -> DataFrame:
    """Scan a named view with SQL, as a client of the relational store would."""
    register_views(spark, base_dir)
    return spark.sql(f"SELECT * FROM {view}")
