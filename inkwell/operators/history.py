"""Versions of posts over time, rebuilt from partial updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.ranking import carry_each, positions
from inkwell.operators.mutations import POST_UPDATE_COLUMNS


def post_history(posts: DataFrame, post_changes: DataFrame) -> DataFrame:
    """Every version of every post and the time span in which it was valid.

    Version 1 is the stored row, valid from NULL.  Changes apply in
    (changed_at, change_id) order; only those that alter a value start a new
    version.  Changes to unknown posts are ignored.
    """
    columns = POST_UPDATE_COLUMNS
    stored = posts.select(
        "post_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("bigint").alias("change_id"),
        F.array(*map(F.lit, columns)).alias("set_fields"), *columns)
    changes = post_changes.join(posts.select("post_id"), "post_id", "left_semi").select(
        "post_id", F.col("changed_at").alias("valid_from"), "change_id", "set_fields", *columns)
    order = [F.col("valid_from").asc_nulls_first(), F.col("change_id").asc_nulls_first()]
    # A struct tells a value set to NULL from a column that a change leaves alone.
    settings = {f"_old_{c}": F.when(F.array_contains("set_fields", c), F.struct(F.col(c).alias("value"))) for c in columns}
    steps = carry_each(stored.unionByName(changes), ["post_id"], order, settings)
    alters = F.lit(False)
    for c in columns:
        alters |= F.array_contains("set_fields", c) & ~F.col(c).eqNullSafe(F.col(f"_old_{c}.value"))
    versions = steps.where(F.col("change_id").isNull() | alters).select("post_id", "valid_from", "change_id", *[
        F.when(F.array_contains("set_fields", c), F.col(c)).otherwise(F.col(f"_old_{c}.value")).alias(c) for c in columns])
    versions = positions(versions, order, ["post_id"], "version")
    following = versions.select("post_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["post_id", "version"], "left").select(
        "post_id", F.col("version").cast("int"), "valid_from", "valid_to", *columns)


POST_HISTORY_SQL = """
WITH e AS (
  SELECT post_id, NULL AS since, NULL AS change_id, ['title', 'description', 'image_url', 'slug', 'is_published'] AS f,
         title, description, image_url, slug, is_published FROM posts
  UNION ALL
  SELECT post_id, changed_at, change_id, set_fields, title, description, image_url, slug, is_published
  FROM post_changes WHERE post_id IN (SELECT post_id FROM posts)),
s AS (
  SELECT post_id, since, change_id, {
    't': last_value(CASE WHEN list_contains(f, 'title') THEN {'v': title} END IGNORE NULLS) OVER w,
    'd': last_value(CASE WHEN list_contains(f, 'description') THEN {'v': description} END IGNORE NULLS) OVER w,
    'i': last_value(CASE WHEN list_contains(f, 'image_url') THEN {'v': image_url} END IGNORE NULLS) OVER w,
    's': last_value(CASE WHEN list_contains(f, 'slug') THEN {'v': slug} END IGNORE NULLS) OVER w,
    'p': last_value(CASE WHEN list_contains(f, 'is_published') THEN {'v': is_published} END IGNORE NULLS) OVER w} AS state
  FROM e WINDOW w AS (PARTITION BY post_id ORDER BY since NULLS FIRST, change_id NULLS FIRST)),
d AS (SELECT *, lag(state) OVER (PARTITION BY post_id ORDER BY since NULLS FIRST, change_id NULLS FIRST) AS old FROM s)
SELECT post_id, CAST(row_number() OVER v AS INTEGER) AS version, since AS valid_from, lead(since) OVER v AS valid_to,
       state.t.v AS title, state.d.v AS description, state.i.v AS image_url, state.s.v AS slug, state.p.v AS is_published
FROM d WHERE change_id IS NULL OR state IS DISTINCT FROM old
WINDOW v AS (PARTITION BY post_id ORDER BY since NULLS FIRST, change_id NULLS FIRST)
"""
