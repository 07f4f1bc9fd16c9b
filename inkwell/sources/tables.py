"""Table schemas and readers.

Every table is read with an explicit schema and never inferred.  Tables keep
snake_case column names; documents keep the camelCase names of the document
store.  All times are UTC timestamps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, LongType, StringType, StructField,
    StructType, TimestampType,
)

from inkwell.sources.versions import current_version


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, S, T, B, D = LongType(), StringType(), TimestampType(), BooleanType(), DoubleType()

USERS = _schema(
    ("user_id", L), ("username", S), ("email", S), ("password_hash", S),
    ("first_name", S), ("last_name", S), ("bio", S), ("avatar_url", S),
    ("created_at", T), ("updated_at", T), ("is_active", B))

POSTS = _schema(
    ("post_id", L), ("user_id", L), ("title", S), ("description", S),
    ("image_url", S), ("slug", S), ("created_at", T), ("updated_at", T),
    ("is_published", B))

COMMENTS = _schema(
    ("comment_id", L), ("user_id", L), ("post_id", L), ("content", S),
    ("parent_comment_id", L), ("created_at", T), ("updated_at", T),
    ("is_deleted", B))

LIKES = _schema(("like_id", L), ("user_id", L), ("post_id", L), ("created_at", T))

ACTIVITY = _schema(
    ("event_id", L), ("ts", T), ("user_id", L), ("post_id", L), ("type", S),
    ("session_id", S), ("payload", S), ("received_at", T))

POST_CHANGES = _schema(
    ("change_id", L), ("post_id", L), ("changed_at", T), ("set_fields", ArrayType(S)),
    ("title", S), ("description", S), ("image_url", S), ("slug", S),
    ("is_published", B))

USER_CHANGES = _schema(
    ("change_id", L), ("user_id", L), ("changed_at", T), ("set_fields", ArrayType(S)),
    ("username", S), ("first_name", S), ("last_name", S), ("bio", S),
    ("avatar_url", S), ("is_active", B))

REMOVALS = _schema(
    ("removal_id", L), ("requested_at", T), ("entity", S), ("entity_id", L), ("mode", S))

CACHE_OPS = _schema(
    ("seq", L), ("ts", T), ("op", S), ("key", S), ("value", S), ("ttl_s", L),
    ("member", S), ("score", D), ("field", S), ("delta", L), ("hit", B))

SEARCHES = _schema(("search_id", L), ("user_id", L), ("searched_at", T), ("phrase", S))

# Document structs, as stored by the document store.
PROFILE = _schema(("firstName", S), ("lastName", S), ("bio", S), ("avatarUrl", S))
AUTHOR = _schema(("userId", L), ("username", S), ("displayName", S))
LIKE_DOC = _schema(("userId", L), ("username", S), ("likedAt", T))
REPLY_DOC = _schema(
    ("commentId", L), ("userId", L), ("username", S), ("content", S),
    ("createdAt", T), ("isDeleted", B))
COMMENT_DOC = _schema(
    ("commentId", L), ("userId", L), ("username", S), ("content", S),
    ("createdAt", T), ("updatedAt", T), ("isDeleted", B),
    ("replies", ArrayType(REPLY_DOC)))
STATS = _schema(("likeCount", L), ("commentCount", L), ("viewCount", L))

POST_DOCS = _schema(
    ("_id", L), ("title", S), ("description", S), ("imageUrl", S), ("slug", S),
    ("author", AUTHOR), ("likes", ArrayType(LIKE_DOC)), ("comments", ArrayType(COMMENT_DOC)),
    ("stats", STATS), ("createdAt", T), ("updatedAt", T), ("isPublished", B))

USER_DOCS = _schema(
    ("_id", L), ("username", S), ("email", S), ("passwordHash", S), ("profile", PROFILE),
    ("createdAt", T), ("updatedAt", T), ("isActive", B))

SCHEMAS: dict[str, StructType] = {
    "users": USERS,
    "posts": POSTS,
    "comments": COMMENTS,
    "likes": LIKES,
    "activity": ACTIVITY,
    "post_changes": POST_CHANGES,
    "user_changes": USER_CHANGES,
    "removals": REMOVALS,
    "cache_ops": CACHE_OPS,
    "searches": SEARCHES,
    "post_docs": POST_DOCS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of ``base_dir``, in its published version if it has any, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(current_version(spark, base_dir), name))


def read_stream(spark: SparkSession, base_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a Structured Streaming source with its declared schema.

    A table may be a single Parquet file or a folder of them, so the stream
    watches the folder and keeps only files with the table's name.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(base_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the cluster's file system whether ``path`` is a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class Tables:
    """Lazy accessor: ``Tables(spark, dir).posts`` reads ``posts`` on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
