"""JSON payloads of the key-value cache and the event stream.

Payloads are compact JSON objects whose times are whole-second ISO-8601 UTC
strings, such as ``2024-01-01T05:30:22Z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType, TimestampType

PAYLOAD_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"

SESSION = StructType([StructField("userId", LongType()), StructField("username", StringType()),
                      StructField("loginTime", TimestampType())])
POST_SUMMARY = StructType([StructField("id", LongType()), StructField("title", StringType()),
                           StructField("likes", LongType()), StructField("views", LongType())])
ACTIVITY = StructType([StructField("type", StringType()), StructField("postId", LongType()),
                       StructField("timestamp", TimestampType()), StructField("q", StringType())])
SEARCH_RESULT = ArrayType(StructType([StructField("id", LongType()),
                                      StructField("title", StringType())]))

_OPTIONS = {"timestampFormat": PAYLOAD_TIME_FORMAT, "timeZone": "UTC", "mode": "PERMISSIVE"}


def encode(c: Column) -> Column:
    """A struct or array column as compact JSON with whole-second UTC times."""
    return F.to_json(c, {"timestampFormat": PAYLOAD_TIME_FORMAT, "timeZone": "UTC"})


def decode(c: Column, schema) -> Column:
    """Parse JSON text into ``schema``; unparseable text gives NULL."""
    return F.from_json(c, schema, _OPTIONS)


def first_element(arr: Column) -> Column:
    """0-based first element of an array; NULL for an empty array instead of an error."""
    return F.get(arr, 0)


def is_json_object(c: str | Column) -> Column:
    """True when the whole text is one JSON object; false for NULL."""
    text = F.col(c) if isinstance(c, str) else c
    # Readers of a single value stop at its end; inside an array, trailing text is an error or a further element.
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.coalesce(F.json_object_keys(text).isNotNull() & alone, F.lit(False))


def string_field(c: str | Column, name: str) -> Column:
    """A top-level field of a JSON object where it is a string, else NULL."""
    value = F.try_variant_get(F.try_parse_json(c), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
