"""Writing and reading whole nested documents as Parquet or JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from inkwell.sources.tables import POST_DOCS, USER_DOCS

# Times in JSON documents: ISO-8601 with milliseconds and the UTC offset.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
COLLECTIONS = {"posts": POST_DOCS, "users": USER_DOCS}


def write_documents(docs: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = docs.write
    if fmt == "json":
        writer.option("timestampFormat", JSON_TIME_FORMAT).option("timeZone", "UTC").json(path)
    else:
        writer.parquet(path)


def read_documents(spark: SparkSession, path: str, collection: str = "posts",
                   fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a document collection back with its declared nested schema."""
    schema = schema or COLLECTIONS[collection]
    reader = spark.read.schema(schema)
    if fmt == "json":
        return (reader.option("timestampFormat", JSON_TIME_FORMAT).option("timeZone", "UTC")
                .json(path))
    return reader.parquet(path)
