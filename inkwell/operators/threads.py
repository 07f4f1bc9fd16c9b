"""Comment threads: roots, depths, ancestors and descendants via parent links.

Threads may be arbitrarily deep and the raw data holds broken links (parents
that do not exist, parents on another post, short cycles).  Every comment
climbs towards its root by pointer doubling: in each round it jumps to where
the comment it stands on has already climbed, so a thread of depth d needs
about log2(d) joins.  Each round is written to the cluster's checkpoint
folder, so the plan never grows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import is_live
from inkwell.functions.ranking import left_join, running_sum
from inkwell.session import materialize


def _climb(walks: DataFrame, merge: dict[str, Callable[[Column, Column], Column]]) -> tuple[DataFrame, DataFrame]:
    """Follow ``_up`` from every comment until its walk ends.

    ``walks`` has comment_id, ``_up`` (the comment the walk stands on, NULL
    once it has ended) and the columns of ``merge``, which hold what the walk
    gathered before ``_up``; ``merge`` combines them with what the walk of
    ``_up`` gathered.  Returns the ended walks and those that never end.

    After k rounds every walk of fewer than 2**k steps has ended, so a round
    that ends none leaves only comments on or below a cycle.
    """
    walks = materialize(walks.select("comment_id", "_up", *merge))
    ended, climbing = walks.where(F.col("_up").isNull()), walks.where(F.col("_up").isNotNull())
    while True:
        ahead = ended.unionByName(climbing).select(
            F.col("comment_id").alias("_at"), F.col("_up").alias("_next"), *[F.col(c).alias(f"_ahead_{c}") for c in merge])
        moved = materialize(climbing.join(ahead, F.col("_up") == F.col("_at")).select(
            "comment_id", F.col("_next").alias("_up"),
            *[f(F.col(c), F.col(f"_ahead_{c}")).alias(c) for c, f in merge.items()]))
        arrived = moved.where(F.col("_up").isNull())
        if arrived.isEmpty():
            return ended, moved
        # Every piece is already written, so the union recomputes nothing.
        ended, climbing = ended.unionByName(arrived), moved.where(F.col("_up").isNotNull())


def _with_parent(comments: DataFrame) -> DataFrame:
    """Add ``_up``: the parent's id where that comment exists."""
    existing = comments.select(F.col("comment_id").alias("_up"))
    return left_join(comments, "parent_comment_id", existing, "_up")


def resolve_threads(comments: DataFrame) -> DataFrame:
    """Climb from every comment up to its thread root.

    Returns ``comment_id, post_id, root_comment_id, depth, status, is_deleted,
    created_at, _root_post`` (the root's post).  ``status`` is ``ok``, ``cross_post`` (the walk passes a
    comment on another post), ``orphan`` (the walk meets a parent that does
    not exist) or ``cycle`` (the walk comes back to a comment it has seen).
    Orphans and cycles have NULL root and depth.
    """
    nodes = comments.select("comment_id", "post_id", "parent_comment_id", "is_deleted", "created_at")
    top = F.col("_up").isNull()
    walks = _with_parent(nodes).select(
        "comment_id", "_up", F.when(top, F.col("comment_id")).alias("_root"), F.when(top, F.col("post_id")).alias("_root_post"),
        F.when(top, 0).otherwise(1).alias("depth"), (top & F.col("parent_comment_id").isNotNull()).alias("_orphan"),
        F.col("post_id").alias("_pmin"), F.col("post_id").alias("_pmax"))

    def later(own: Column, ahead: Column) -> Column:
        return ahead

    ended, _ = _climb(walks, {
        "_root": later, "_root_post": later, "_orphan": later, "depth": lambda own, ahead: own + ahead,
        "_pmin": F.least, "_pmax": F.greatest})
    found = nodes.join(ended.drop("_up"), "comment_id", "left")
    rooted = ~F.col("_orphan")
    status = (F.when(F.col("_orphan").isNull(), F.lit("cycle")).when(F.col("_orphan"), F.lit("orphan"))
              .when((F.col("_pmin") == F.col("post_id")) & (F.col("_pmax") == F.col("post_id")), F.lit("ok"))
              .otherwise(F.lit("cross_post")))
    return found.select(
        "comment_id", "post_id", F.when(rooted, F.col("_root")).alias("root_comment_id"),
        F.when(rooted, F.col("depth")).cast("int").alias("depth"), status.alias("status"), "is_deleted", "created_at",
        F.when(rooted, F.col("_root_post")).alias("_root_post"))


def comment_tree(comments: DataFrame) -> DataFrame:
    """Every comment's thread root, depth and status (ok, cross_post, orphan, cycle)."""
    return resolve_threads(comments).select(
        "comment_id", "post_id", "root_comment_id", "depth", "status")


def comment_thread_stats(comments: DataFrame, threads: DataFrame | None = None) -> DataFrame:
    """Per top-level comment: thread size, deepest level, live replies, last reply time.

    A thread is every comment whose parent chain reaches the top-level
    comment without a missing link or a repeat, on any post.
    """
    threads = threads if threads is not None else resolve_threads(comments)
    replies = threads.where(F.col("status").isin("ok", "cross_post") & (F.col("depth") > 0))
    stats = replies.groupBy("root_comment_id").agg(
        F.count(F.lit(1)).alias("thread_size"), F.max("depth").alias("max_depth"),
        F.count_if(is_live()).alias("live_replies"), F.max("created_at").alias("last_reply_at"))
    tops = comments.where(F.col("parent_comment_id").isNull()).select("comment_id", "post_id")
    out = tops.join(stats, tops["comment_id"] == stats["root_comment_id"], "left")
    return out.select(
        "comment_id", "post_id",
        F.coalesce("thread_size", F.lit(0)).cast("bigint").alias("thread_size"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        F.coalesce("live_replies", F.lit(0)).cast("bigint").alias("live_replies"),
        "last_reply_at")


def comment_ancestors(comments: DataFrame) -> DataFrame:
    """Every (comment, ancestor, distance) reachable through parent links.

    The walk from a comment stops at a NULL parent, at a parent that does not
    exist, or before revisiting a comment already on its path, so every member
    of a cycle lists the others exactly once.

    Each round doubles the distance covered: a comment adds the ancestors of
    the farthest ancestor it knows.
    """
    found = materialize(_with_parent(comments.select("comment_id", "parent_comment_id"))
                        .where(F.col("_up").isNotNull() & (F.col("_up") != F.col("comment_id")))
                        .select("comment_id", F.col("_up").alias("ancestor_id"), F.lit(1).alias("distance")))
    reach = 1
    while True:
        farthest = found.where(F.col("distance") == reach).select(
            "comment_id", F.col("ancestor_id").alias("_at"), F.col("distance").alias("_so_far"))
        above = found.select(F.col("comment_id").alias("_at"), "ancestor_id", "distance")
        further = farthest.join(above, "_at").where(F.col("comment_id") != F.col("ancestor_id")).select(
            "comment_id", "ancestor_id", (F.col("_so_far") + F.col("distance")).alias("distance"))
        # Only a walk that has gone round a cycle meets an ancestor twice.
        further = materialize(further.join(found, ["comment_id", "ancestor_id"], "left_anti"))
        if further.isEmpty():
            return found
        found, reach = found.unionByName(further), 2 * reach


def descendants(comments: DataFrame, seeds: DataFrame) -> DataFrame:
    """All comment ids in ``seeds`` (column ``comment_id``) plus every reply below them, to any depth."""
    chosen = seeds.select("comment_id").distinct().withColumn("_seed", F.lit(True))
    nodes = _with_parent(comments.select("comment_id", "parent_comment_id")).join(chosen, "comment_id", "left")
    # A walk ends at the first seed it meets, or at its root.
    below = F.coalesce("_seed", F.lit(False))
    walks = nodes.select("comment_id", F.when(~below, F.col("_up")).alias("_up"), below.alias("_below"))
    ended, _ = _climb(walks, {"_below": lambda own, ahead: ahead})
    return ended.where("_below").select("comment_id").unionByName(chosen.select("comment_id")).distinct()


def subtree_sums(nodes: DataFrame, weight: str) -> DataFrame:
    """``(comment_id, total)``: the sum of ``weight`` over each comment and all replies below it, to any depth.

    ``nodes`` has comment_id, ``_up`` (its parent, NULL at the top) and no
    cycles.  After k rounds a total covers fewer than 2**k levels, so adding the
    totals of the comments exactly 2**k levels below doubles what it covers.
    """
    reached = materialize(nodes.select("comment_id", "_up", F.col(weight).cast("bigint").alias("total")))
    while True:
        below = reached.where(F.col("_up").isNotNull()).groupBy(F.col("_up").alias("_at")).agg(F.sum("total").alias("_below"))
        jumps = reached.where(F.col("_up").isNotNull()).select(F.col("comment_id").alias("_over"), F.col("_up").alias("_next"))
        summed = reached.join(below, F.col("comment_id") == F.col("_at"), "left").join(jumps, F.col("_up") == F.col("_over"), "left")
        reached = materialize(summed.select(
            "comment_id", F.col("_next").alias("_up"), (F.col("total") + F.coalesce("_below", F.lit(0))).alias("total")))
        if reached.where(F.col("_up").isNotNull()).isEmpty():
            return reached.select("comment_id", "total")


def discussion_pages(comments: DataFrame, users: DataFrame) -> DataFrame:
    """Each post's discussion in reading order: every comment followed by its replies and all below them.

    Comments whose chain of parents breaks, repeats or leaves the post are left
    out.  Deleted comments, and those of unknown users, stay as placeholders
    without name and text while a live comment stands below them.  Comments with
    one parent are ordered by ``created_at`` (NULL last), then id.

    A comment's position is 1 for itself and each ancestor, plus the sizes of
    the threads that stand before them, so no post is laid out by a single task.
    """
    rooted = resolve_threads(comments).where(F.col("status") == "ok").select("comment_id", "depth")
    names = users.select("user_id", "username", F.lit(True).alias("_known"))
    texts = comments.join(rooted, "comment_id").join(names, "user_id", "left").select(
        "comment_id", "post_id", F.col("parent_comment_id").alias("_up"), "depth", "created_at", "username", "content",
        (is_live() & F.col("_known").isNotNull()).alias("_live")).transform(materialize)
    seen = subtree_sums(texts.withColumn("_one", F.col("_live").cast("int")), "_one").where("total > 0").select("comment_id")
    shown = texts.join(seen, "comment_id").select("comment_id", "post_id", "_up", "created_at").transform(materialize)
    sized = shown.join(subtree_sums(shown.withColumn("_one", F.lit(1)), "_one"), "comment_id")
    order = [F.col("created_at").asc_nulls_last(), F.col("comment_id").asc()]
    placed = running_sum(sized, ["post_id", "_up"], order, F.col("total"), "_through")
    walks = placed.select("comment_id", "_up", (F.col("_through") - F.col("total") + 1).alias("position"))
    found, _ = _climb(walks, {"position": lambda own, ahead: own + ahead})
    shown_text = [F.when(F.col("_live"), F.col(c)).alias(c) for c in ("username", "content")]
    return texts.join(found.select("comment_id", "position"), "comment_id").select("post_id", "position", "comment_id", "depth", *shown_text)


DISCUSSION_PAGES_SQL = """
WITH RECURSIVE
c AS (SELECT c.*, COALESCE(NOT c.is_deleted, false) AND u.user_id IS NOT NULL AS live, u.username,
             struct_pack(late := c.created_at IS NULL, t := COALESCE(epoch_us(c.created_at), 0), id := comment_id) AS place
      FROM comments c LEFT JOIN users u USING (user_id)),
walk(comment_id, post_id, depth, path, ids) AS (
  SELECT comment_id, post_id, 0, [place], [comment_id] FROM c WHERE parent_comment_id IS NULL
  UNION ALL
  SELECT c.comment_id, c.post_id, w.depth + 1, list_append(w.path, c.place), list_append(w.ids, c.comment_id)
  FROM walk w JOIN c ON c.parent_comment_id = w.comment_id AND c.post_id = w.post_id),
shown AS (SELECT DISTINCT unnest(ids) AS comment_id FROM walk JOIN c USING (comment_id) WHERE live)
SELECT w.post_id, row_number() OVER (PARTITION BY w.post_id ORDER BY w.path) AS position, comment_id,
       CAST(w.depth AS INTEGER) AS depth, CASE WHEN live THEN username END AS username, CASE WHEN live THEN content END AS content
FROM walk w JOIN shown USING (comment_id) JOIN c USING (comment_id)
"""


COMMENT_ANCESTORS_SQL = """
WITH RECURSIVE walk(comment_id, cur, distance, path) AS (
  SELECT c.comment_id, p.comment_id, 1, [c.comment_id, p.comment_id]
  FROM comments c JOIN comments p ON p.comment_id = c.parent_comment_id
  WHERE p.comment_id <> c.comment_id
  UNION ALL
  SELECT w.comment_id, p.comment_id, w.distance + 1, list_append(w.path, p.comment_id)
  FROM walk w JOIN comments c ON c.comment_id = w.cur
  JOIN comments p ON p.comment_id = c.parent_comment_id
  WHERE NOT list_contains(w.path, p.comment_id))
SELECT comment_id, cur AS ancestor_id, CAST(distance AS INTEGER) AS distance FROM walk
"""

COMMENT_TREE_SQL = """
WITH RECURSIVE walk(comment_id, cur, depth, path, cross_post, status) AS (
  SELECT comment_id, comment_id, 0, [comment_id], false, NULL::VARCHAR FROM comments
  UNION ALL
  SELECT w.comment_id, c.parent_comment_id, w.depth + 1,
         list_append(w.path, c.parent_comment_id),
         w.cross_post OR p.post_id <> s.post_id,
         CASE WHEN p.comment_id IS NULL THEN 'orphan'
              WHEN list_contains(w.path, c.parent_comment_id) THEN 'cycle' END
  FROM walk w JOIN comments c ON c.comment_id = w.cur
  JOIN comments s ON s.comment_id = w.comment_id
  LEFT JOIN comments p ON p.comment_id = c.parent_comment_id
  WHERE c.parent_comment_id IS NOT NULL AND w.status IS NULL),
last AS (SELECT comment_id, arg_max(struct_pack(cur := cur, depth := depth, cross := cross_post,
                                                 status := status), depth) AS w
         FROM walk GROUP BY comment_id)
SELECT l.comment_id, c.post_id,
       CASE WHEN w.status IS NULL THEN w.cur END AS root_comment_id,
       CASE WHEN w.status IS NULL THEN CAST(w.depth AS INTEGER) END AS depth,
       COALESCE(w.status, CASE WHEN w.cross THEN 'cross_post' ELSE 'ok' END) AS status
FROM last l JOIN comments c USING (comment_id)
"""


COMMENT_THREAD_STATS_SQL = """
WITH tree AS (""" + COMMENT_TREE_SQL + """),
r AS (SELECT t.root_comment_id, COUNT(*) AS n, MAX(t.depth) AS d,
             COUNT(*) FILTER (WHERE c.is_deleted = false) AS live, MAX(c.created_at) AS last_at
      FROM tree t JOIN comments c USING (comment_id)
      WHERE t.status IN ('ok', 'cross_post') AND t.depth > 0 GROUP BY t.root_comment_id)
SELECT c.comment_id, c.post_id, CAST(COALESCE(r.n, 0) AS BIGINT) AS thread_size,
       CAST(COALESCE(r.d, 0) AS INTEGER) AS max_depth,
       CAST(COALESCE(r.live, 0) AS BIGINT) AS live_replies, r.last_at AS last_reply_at
FROM comments c LEFT JOIN r ON r.root_comment_id = c.comment_id
WHERE c.parent_comment_id IS NULL
"""
