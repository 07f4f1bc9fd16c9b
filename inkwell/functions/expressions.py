"""Column expressions that several jobs share.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five event types a client may send, after trimming and lower-casing.
EVENT_TYPES = ["view", "like", "comment", "login", "search"]


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def display_name(first: str | Column, last: str | Column) -> Column:
    """First name, one space, last name; NULL when either part is NULL."""
    return F.concat(col_(first), F.lit(" "), col_(last))


def is_true(c: str | Column) -> Column:
    """True only for a stored true; NULL counts as false."""
    return F.coalesce(col_(c), F.lit(False))


def is_live(is_deleted: str | Column = "is_deleted") -> Column:
    """A comment is live when its deleted flag is false; NULL is not live."""
    return F.coalesce(~col_(is_deleted), F.lit(False))


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col_(c), r"^\s+|\s+$", "")


def event_type(c: str | Column = "type") -> Column:
    """Client event type, trimmed of white space and lower-cased."""
    return F.lower(strip_ws(c))


def entity_key(prefix: str, id_col: str | Column, facet: str | None = None) -> Column:
    """Keys such as ``user:<id>:liked`` or ``post:<id>``, ids in decimal."""
    parts = [F.lit(prefix + ":"), col_(id_col).cast("string")]
    if facet:
        parts.append(F.lit(":" + facet))
    return F.concat(*parts)


def weighted_tenths(likes: str | Column, comments: str | Column,
                    views: str | Column | None = None,
                    like_weight: int = 20, comment_weight: int = 30,
                    view_weight: int = 1) -> Column:
    """Weighted engagement score as an integer.

    With the default weights it is in tenths: 2 per like, 3 per comment and
    0.1 per view, so float rounding cannot reorder ties when ranking.
    """
    score = F.lit(like_weight) * col_(likes) + F.lit(comment_weight) * col_(comments)
    if views is not None:
        score = score + F.lit(view_weight) * col_(views)
    return score.cast("bigint")


def round_half_up(c: str | Column) -> Column:
    """Nearest integer, halves rounded up (as for display scores)."""
    return F.floor(col_(c) + F.lit(0.5)).cast("bigint")


def seconds_after(ts: str | Column, seconds: str | Column | int) -> Column:
    """``ts`` plus a number of seconds; NULL seconds give NULL."""
    secs = F.lit(seconds) if isinstance(seconds, int) else col_(seconds)
    return F.timestamp_add("SECOND", secs, col_(ts))


def parse_payload_field(json_col: str | Column, field: str, dtype: str) -> Column:
    """One field of a JSON object text; NULL when absent or not parseable."""
    return F.get_json_object(col_(json_col), f"$.{field}").try_cast(dtype)


_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(col_(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC (whole seconds), whatever the session time zone."""
    secs = F.floor(F.unix_micros(col_(ts)) / F.lit(1_000_000)).cast("long")
    of_day = F.pmod(secs, F.lit(86_400))
    return F.when(col_(ts).isNotNull(), F.format_string(
        "%s %02d:%02d:%02d", utc_date(ts).cast("string"),
        (of_day / 3600).cast("int"), ((of_day % 3600) / 60).cast("int"), (of_day % 60).cast("int")))
