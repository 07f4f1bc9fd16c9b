"""Nested post and user documents: building, reading, flattening and checking.

A post document embeds its author, likes, comments and replies, plus cached
counters.  Documents are an output format: the flat tables stay the source
of truth, and every count here is computed with flat aggregations first.
Only the final assembly gathers a post's elements into its arrays, which is
what the document format requires.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from inkwell.functions.expressions import (
    display_name, is_live, is_true, round_half_up, weighted_tenths,
)
from inkwell.functions.ranking import first_per_key, positions
from inkwell.operators import search
from inkwell.operators.threads import COMMENT_TREE_SQL, resolve_threads
from inkwell.sources.tables import COMMENT_DOC, LIKE_DOC, REPLY_DOC
from inkwell.session import materialize


def empty_if_null(c: str | Column) -> Column:
    return F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))


def sorted_structs(order: list[Column], value: Column) -> Column:
    """``collect_list`` of ``value`` sorted by ``order`` (time, then id)."""
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], value.alias("_v"))
    return F.transform(F.sort_array(F.collect_list(keyed)), lambda x: x["_v"])


# --- building documents from the flat tables -----------------------------------

def user_documents(users: DataFrame) -> DataFrame:
    """One document per user row, with an embedded profile; new documents are active."""
    profile = F.struct(
        F.col("first_name").alias("firstName"), F.col("last_name").alias("lastName"),
        empty_if_null("bio").alias("bio"), empty_if_null("avatar_url").alias("avatarUrl"))
    return users.select(
        F.col("user_id").alias("_id"), "username", "email",
        F.col("password_hash").alias("passwordHash"), profile.alias("profile"),
        F.col("created_at").alias("createdAt"), F.col("updated_at").alias("updatedAt"),
        F.lit(True).alias("isActive"))


USER_DOCUMENTS_SQL = """
SELECT user_id AS _id, username, email, password_hash AS passwordHash,
       struct_pack(firstName := first_name, lastName := last_name, bio := COALESCE(bio, ''),
                   avatarUrl := COALESCE(avatar_url, '')) AS profile,
       created_at AS createdAt, updated_at AS updatedAt, true AS isActive
FROM users
"""


def new_post_documents(post_docs: DataFrame, posts: DataFrame, users: DataFrame) -> DataFrame:
    """Documents for posts that have none yet and whose author is known.

    A new document starts with a snapshot of its author, empty arrays and zero
    counters, and is published whatever the post's flag says.  Columns and
    types are those of ``post_docs``, so the result can be appended to it.
    """
    authors = users.select("user_id", F.struct(
        F.col("user_id").alias("userId"), "username",
        display_name("first_name", "last_name").alias("displayName")).alias("author"))
    missing = posts.join(post_docs.select(F.col("_id").alias("post_id")), "post_id", "left_anti")
    types = {f.name: f.dataType for f in post_docs.schema}
    zeros = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in ("likeCount", "commentCount", "viewCount")])
    made = missing.join(authors, "user_id").select(
        F.col("post_id").alias("_id"), "title", empty_if_null("description").alias("description"),
        empty_if_null("image_url").alias("imageUrl"), empty_if_null("slug").alias("slug"), "author",
        F.array().alias("likes"), F.array().alias("comments"), zeros.alias("stats"),
        F.col("created_at").alias("createdAt"), F.col("created_at").alias("updatedAt"),
        F.lit(True).alias("isPublished"))
    return made.select(*[F.col(c).cast(types[c]).alias(c) for c in post_docs.columns])


NEW_POST_DOCUMENTS_SQL = """
SELECT p.post_id AS _id, p.title, COALESCE(p.description, '') AS description,
       COALESCE(p.image_url, '') AS imageUrl, COALESCE(p.slug, '') AS slug,
       struct_pack(userId := u.user_id, username := u.username,
                   displayName := u.first_name || ' ' || u.last_name) AS author,
       struct_pack(likeCount := CAST(0 AS BIGINT), commentCount := CAST(0 AS BIGINT),
                   viewCount := CAST(0 AS BIGINT)) AS stats,
       p.created_at AS createdAt, p.created_at AS updatedAt, true AS isPublished
FROM posts p JOIN users u USING (user_id)
WHERE p.post_id NOT IN (SELECT _id FROM post_docs)
"""


def build_post_documents(users: DataFrame, posts: DataFrame, likes: DataFrame,
                         comments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nest likes, comments and replies into one document per post with a known author.

    Each liker appears once, with their earliest like.  Replies are nested
    under their thread's top-level comment when the chain of parents reaches
    one on the same post without a missing link or a repeat; other replies
    are left out.  Returns ``(documents, summary)``; the summary holds the
    per-document counts without the arrays.
    """
    names = users.select("user_id", "username")
    first_likes = first_per_key(likes, ["post_id", "user_id"],
                                [F.col("created_at").isNull(), F.col("created_at"), F.col("like_id")],
                                ["like_id", "created_at"])
    like_rows = first_likes.join(names, "user_id", "left")
    like_docs = like_rows.groupBy("post_id").agg(
        sorted_structs([F.col("created_at"), F.col("user_id")],
                       F.struct(F.col("user_id").alias("userId"), "username",
                                F.col("created_at").alias("likedAt"))).alias("likes"),
        F.count(F.lit(1)).alias("like_count"))

    threads = resolve_threads(comments).select("comment_id", "root_comment_id", "depth", "status",
                                               F.col("post_id").alias("_tp"), "_root_post")
    full = comments.join(threads.drop("_tp"), "comment_id", "inner").join(names, "user_id", "left")
    tops = full.where(F.col("parent_comment_id").isNull())
    nested = full.where(F.col("status").isin("ok", "cross_post") & (F.col("depth") > 0)
                        & (F.col("_root_post") == F.col("post_id")))
    reply_docs = nested.groupBy(F.col("root_comment_id").alias("_root")).agg(
        sorted_structs([F.col("created_at"), F.col("comment_id")], F.struct(
            F.col("comment_id").alias("commentId"), F.col("user_id").alias("userId"), "username",
            empty_if_null("content").alias("content"), F.col("created_at").alias("createdAt"),
            F.col("is_deleted").alias("isDeleted"))).alias("replies"))
    empty_replies = F.array().cast(ArrayType(REPLY_DOC))
    top_rows = tops.join(reply_docs, F.col("comment_id") == F.col("_root"), "left")
    comment_docs = top_rows.groupBy("post_id").agg(
        sorted_structs([F.col("created_at"), F.col("comment_id")], F.struct(
            F.col("comment_id").alias("commentId"), F.col("user_id").alias("userId"), "username",
            empty_if_null("content").alias("content"), F.col("created_at").alias("createdAt"),
            F.col("updated_at").alias("updatedAt"), F.col("is_deleted").alias("isDeleted"),
            F.coalesce("replies", empty_replies).alias("replies"))).alias("comments"))

    top_counts = tops.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("top_comment_count"), F.count_if(is_live()).alias("_live_top"))
    reply_counts = nested.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("reply_count"), F.count_if(is_live()).alias("_live_reply"))

    authors = users.select(
        "user_id", F.col("username").alias("author_username"),
        display_name("first_name", "last_name").alias("_display"))
    base = (posts.join(authors, "user_id", "inner")
            .join(like_docs, "post_id", "left").join(comment_docs, "post_id", "left")
            .join(top_counts, "post_id", "left").join(reply_counts, "post_id", "left"))
    zero = F.lit(0).cast("bigint")
    base = base.select(
        "*",
        F.coalesce("like_count", zero).alias("_likes"),
        F.coalesce("top_comment_count", zero).alias("_tops"),
        F.coalesce("reply_count", zero).alias("_replies"),
        (F.coalesce("_live_top", zero) + F.coalesce("_live_reply", zero)).alias("_live"))
    base = base.transform(materialize)
    docs = base.select(
        F.col("post_id").alias("_id"), empty_if_null("title").alias("title"),
        empty_if_null("description").alias("description"),
        empty_if_null("image_url").alias("imageUrl"), empty_if_null("slug").alias("slug"),
        F.struct(F.col("user_id").alias("userId"), F.col("author_username").alias("username"),
                 F.col("_display").alias("displayName")).alias("author"),
        F.coalesce("likes", F.array().cast(ArrayType(LIKE_DOC))).alias("likes"),
        F.coalesce("comments", F.array().cast(ArrayType(COMMENT_DOC))).alias("comments"),
        F.struct(F.col("_likes").alias("likeCount"), F.col("_live").alias("commentCount"),
                 zero.alias("viewCount")).alias("stats"),
        F.col("created_at").alias("createdAt"), F.col("updated_at").alias("updatedAt"),
        F.col("is_published").alias("isPublished"))
    summary = base.select(
        F.col("post_id").alias("_id"), F.col("user_id").alias("author_user_id"), "author_username",
        F.col("_likes").alias("like_count"), F.col("_tops").alias("top_comment_count"),
        F.col("_replies").alias("reply_count"), F.col("_live").alias("live_comment_count"),
        zero.alias("view_count"), "is_published")
    return docs, summary


# --- reading the document dump --------------------------------------------------

def doc_published_feed(docs: DataFrame) -> DataFrame:
    """Published documents, newest first, with their cached counters as stored."""
    pub = docs.where(is_true("isPublished")).select(
        "_id", "title", F.col("author.userId").alias("author_user_id"),
        F.col("createdAt").alias("created_at"), F.col("stats.likeCount").alias("like_count"),
        F.col("stats.commentCount").alias("comment_count"),
        F.col("stats.viewCount").alias("view_count"))
    ranked = positions(pub, [F.col("created_at").desc_nulls_last(), F.col("_id").asc()])
    return ranked.select(F.col("position").cast("bigint"), "_id", "title", "author_user_id",
                         "created_at", "like_count", "comment_count", "view_count")


DOC_PUBLISHED_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY createdAt DESC NULLS LAST, _id) AS BIGINT) AS position,
       _id, title, author.userId AS author_user_id, createdAt AS created_at,
       stats.likeCount AS like_count, stats.commentCount AS comment_count,
       stats.viewCount AS view_count
FROM post_docs WHERE isPublished = true
"""


def doc_posts_by_author(docs: DataFrame) -> DataFrame:
    """Every document, numbered newest first within its embedded author."""
    d = docs.select(F.col("author.userId").alias("author_user_id"), "_id", "title",
                    F.col("createdAt").alias("created_at"), F.col("isPublished").alias("is_published"))
    ranked = positions(d, [F.col("created_at").desc_nulls_last(), F.col("_id").asc()],
                       partition_by=["author_user_id"])
    return ranked.select("author_user_id", F.col("position").cast("bigint"), "_id", "title",
                         "created_at", "is_published")


DOC_POSTS_BY_AUTHOR_SQL = """
SELECT author.userId AS author_user_id,
       CAST(row_number() OVER (PARTITION BY author.userId ORDER BY createdAt DESC NULLS LAST, _id)
            AS BIGINT) AS position,
       _id, title, createdAt AS created_at, isPublished AS is_published
FROM post_docs
"""


def search_posts(searches: DataFrame, docs: DataFrame, literal: bool = False) -> tuple[DataFrame, DataFrame]:
    """Published documents whose title matches each distinct search phrase.

    With ``literal`` phrases are plain text, so ``c++`` finds "C++ tips" and
    none is invalid.  Returns ``(matches, invalid_phrases)``.
    """
    valid, invalid = search.distinct_phrases(searches)
    if literal:
        valid, invalid = valid.unionByName(invalid), invalid.limit(0)
    pub = docs.where(is_true("isPublished")).select(F.col("_id").alias("id"), "title")
    hits = search.match_titles(valid, pub, literal)
    return hits.select("phrase", F.col("id").alias("_id"), "title"), invalid


def post_lookup(activity: DataFrame, docs: DataFrame) -> DataFrame:
    """Documents of every post id that appears in the activity events."""
    ids = activity.where(F.col("post_id").isNotNull()).select(F.col("post_id").alias("_id")).distinct()
    found = docs.join(ids, "_id", "left_semi")
    return found.select("_id", "title", F.col("author.userId").alias("author_user_id"),
                        F.col("isPublished").alias("is_published"))


POST_LOOKUP_SQL = """
SELECT _id, title, author.userId AS author_user_id, isPublished AS is_published
FROM post_docs WHERE _id IN (SELECT post_id FROM activity WHERE post_id IS NOT NULL)
"""


def embedded_likers(docs: DataFrame) -> DataFrame:
    """Distinct (post_id, user_id) pairs of likes embedded in the documents."""
    return docs.select(F.col("_id").alias("post_id"),
                       F.explode("likes.userId").alias("user_id")).distinct()


def doc_liked_by(likes: DataFrame, docs: DataFrame) -> DataFrame:
    """For each (user, post) of the likes table with a document: is the like embedded?"""
    pairs = likes.select("user_id", "post_id").distinct().join(
        docs.select(F.col("_id").alias("post_id")), "post_id", "left_semi")
    embedded = embedded_likers(docs).withColumn("_in", F.lit(True))
    out = pairs.join(embedded, ["post_id", "user_id"], "left")
    return out.select("user_id", "post_id", F.coalesce("_in", F.lit(False)).alias("in_doc"))


DOC_LIKED_BY_SQL = """
WITH pairs AS (SELECT DISTINCT user_id, post_id FROM likes
               WHERE post_id IN (SELECT _id FROM post_docs)),
emb AS (SELECT DISTINCT _id AS post_id, unnest(likes).userId AS user_id FROM post_docs)
SELECT p.user_id, p.post_id, EXISTS (SELECT 1 FROM emb e WHERE e.post_id = p.post_id
                                    AND e.user_id = p.user_id) AS in_doc
FROM pairs p
"""


def author_stats(users: DataFrame, docs: DataFrame) -> DataFrame:
    """Per user: documents written and the cached likes, comments and views they hold."""
    per_author = docs.groupBy(F.col("author.userId").alias("user_id")).agg(
        F.count(F.lit(1)).alias("total_posts"), F.sum("stats.likeCount").alias("total_likes"),
        F.sum("stats.commentCount").alias("total_comments"),
        F.sum("stats.viewCount").alias("total_views"))
    out = users.select("user_id").join(per_author, "user_id", "left")
    return out.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
                                   ("total_posts", "total_likes", "total_comments", "total_views")])


AUTHOR_STATS_SQL = """
SELECT u.user_id, CAST(COUNT(d._id) AS BIGINT) AS total_posts,
       CAST(COALESCE(SUM(d.stats.likeCount), 0) AS BIGINT) AS total_likes,
       CAST(COALESCE(SUM(d.stats.commentCount), 0) AS BIGINT) AS total_comments,
       CAST(COALESCE(SUM(d.stats.viewCount), 0) AS BIGINT) AS total_views
FROM users u LEFT JOIN post_docs d ON d.author.userId = u.user_id
GROUP BY u.user_id
"""


def trending_posts(docs: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` published documents by 2 per like + 3 per comment + 0.1 per view (cached)."""
    scored = docs.where(is_true("isPublished")).select(
        "_id", "title",
        weighted_tenths("stats.likeCount", "stats.commentCount", "stats.viewCount")
        .alias("score_tenths"))
    order = [F.col("score_tenths").desc_nulls_last(), F.col("_id").asc()]
    top = scored.orderBy(*order).limit(k)
    out = top.select(F.row_number().over(Window.orderBy(*order)).alias("position"), "_id", "title",
                     "score_tenths")
    return out.select("position", "_id", "title", "score_tenths",
                      (F.col("score_tenths") / 10.0).alias("score"),
                      round_half_up(F.col("score_tenths") / 10.0).alias("rounded_score"))


TRENDING_POSTS_SQL = """
WITH s AS (SELECT _id, title, CAST(20 * stats.likeCount + 30 * stats.commentCount
                                   + stats.viewCount AS BIGINT) AS score_tenths
           FROM post_docs WHERE isPublished = true)
SELECT CAST(row_number() OVER (ORDER BY score_tenths DESC NULLS LAST, _id) AS INTEGER) AS position,
       _id, title, score_tenths, score_tenths / 10.0 AS score,
       CAST(floor(score_tenths / 10.0 + 0.5) AS BIGINT) AS rounded_score
FROM s ORDER BY score_tenths DESC NULLS LAST, _id LIMIT 5
"""


def unnest_documents(docs: DataFrame) -> DataFrame:
    """Flatten embedded likes, comments and replies into one row per element."""
    null_l, null_s = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    null_t, null_b = F.lit(None).cast("timestamp"), F.lit(None).cast("boolean")
    likes = docs.select("_id", F.posexplode("likes").alias("position", "e")).select(
        F.col("_id").alias("post_id"), F.lit("like").alias("kind"),
        null_l.alias("parent_comment_id"), F.col("position").cast("int"), null_l.alias("comment_id"),
        F.col("e.userId").alias("user_id"), F.col("e.username").alias("username"),
        null_s.alias("content"), F.col("e.likedAt").alias("created_at"),
        null_t.alias("updated_at"), null_b.alias("is_deleted"))
    comments = docs.select("_id", F.posexplode("comments").alias("position", "e"))
    tops = comments.select(
        F.col("_id").alias("post_id"), F.lit("comment").alias("kind"),
        null_l.alias("parent_comment_id"), F.col("position").cast("int"),
        F.col("e.commentId").alias("comment_id"), F.col("e.userId").alias("user_id"),
        F.col("e.username").alias("username"), F.col("e.content").alias("content"),
        F.col("e.createdAt").alias("created_at"), F.col("e.updatedAt").alias("updated_at"),
        F.col("e.isDeleted").alias("is_deleted"))
    replies = comments.select(
        "_id", F.col("e.commentId").alias("_parent"),
        F.posexplode("e.replies").alias("position", "r")).select(
        F.col("_id").alias("post_id"), F.lit("reply").alias("kind"),
        F.col("_parent").alias("parent_comment_id"), F.col("position").cast("int"),
        F.col("r.commentId").alias("comment_id"), F.col("r.userId").alias("user_id"),
        F.col("r.username").alias("username"), F.col("r.content").alias("content"),
        F.col("r.createdAt").alias("created_at"), null_t.alias("updated_at"),
        F.col("r.isDeleted").alias("is_deleted"))
    return likes.unionByName(tops).unionByName(replies)


UNNEST_DOCUMENTS_SQL = """
WITH l AS (SELECT _id, unnest(likes) AS e, generate_subscripts(likes, 1) - 1 AS pos FROM post_docs),
c AS (SELECT _id, unnest(comments) AS e, generate_subscripts(comments, 1) - 1 AS pos FROM post_docs),
r AS (SELECT _id, e.commentId AS parent, unnest(e.replies) AS r,
             generate_subscripts(e.replies, 1) - 1 AS pos FROM c)
SELECT _id AS post_id, 'like' AS kind, CAST(NULL AS BIGINT) AS parent_comment_id,
       CAST(pos AS INTEGER) AS position, CAST(NULL AS BIGINT) AS comment_id, e.userId AS user_id,
       e.username AS username, CAST(NULL AS VARCHAR) AS content, e.likedAt AS created_at,
       CAST(NULL AS TIMESTAMPTZ) AS updated_at, CAST(NULL AS BOOLEAN) AS is_deleted FROM l
UNION ALL
SELECT _id, 'comment', NULL, CAST(pos AS INTEGER), e.commentId, e.userId, e.username, e.content,
       e.createdAt, e.updatedAt, e.isDeleted FROM c
UNION ALL
SELECT _id, 'reply', parent, CAST(pos AS INTEGER), r.commentId, r.userId, r.username, r.content,
       r.createdAt, NULL, r.isDeleted FROM r
"""


def actual_counts(docs: DataFrame) -> DataFrame:
    """Recount each document: distinct likers and live comments plus live replies."""
    likers = F.size(F.array_distinct(F.col("likes.userId")))
    live_tops = F.size(F.filter("comments", lambda c: F.coalesce(~c["isDeleted"], F.lit(False))))
    live_replies = F.aggregate(
        "comments", F.lit(0),
        lambda acc, c: acc + F.size(F.filter(c["replies"],
                                             lambda r: F.coalesce(~r["isDeleted"], F.lit(False)))))
    return docs.withColumn("_actual_likes", likers.cast("bigint")).withColumn(
        "_actual_comments", (live_tops + live_replies).cast("bigint"))


def stats_reconcile(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compare cached counters with recounts; return ``(report, repaired_documents)``."""
    counted = actual_counts(docs)
    report = counted.select(
        "_id", F.col("stats.likeCount").alias("cached_like_count"),
        F.col("_actual_likes").alias("actual_like_count"),
        F.col("stats.commentCount").alias("cached_comment_count"),
        F.col("_actual_comments").alias("actual_comment_count"))
    report = report.withColumn(
        "drifted",
        ~F.col("cached_like_count").eqNullSafe(F.col("actual_like_count"))
        | ~F.col("cached_comment_count").eqNullSafe(F.col("actual_comment_count")))
    repaired = counted.withColumn(
        "stats", F.col("stats").withField("likeCount", F.col("_actual_likes"))
                               .withField("commentCount", F.col("_actual_comments")))
    return report, repaired.drop("_actual_likes", "_actual_comments")


STATS_RECONCILE_SQL = """
WITH a AS (
  SELECT _id, stats.likeCount AS cached_like_count,
         CAST(len(list_distinct([x.userId FOR x IN likes])) AS BIGINT) AS actual_like_count,
         stats.commentCount AS cached_comment_count,
         CAST(len([c FOR c IN comments IF c.isDeleted = false])
              + COALESCE(list_sum([len([r FOR r IN c.replies IF r.isDeleted = false])
                                   FOR c IN comments]), 0) AS BIGINT) AS actual_comment_count
  FROM post_docs)
SELECT *, cached_like_count IS DISTINCT FROM actual_like_count
          OR cached_comment_count IS DISTINCT FROM actual_comment_count AS drifted
FROM a
"""


def docs_tables_diff(docs: DataFrame, posts: DataFrame, likes: DataFrame) -> DataFrame:
    """Per document: matching post, equal title and flag, and likers missing on either side."""
    d = docs.select("_id", F.col("title").alias("_dtitle"), F.col("isPublished").alias("_dpub"))
    p = posts.select(F.col("post_id").alias("_id"), F.col("title").alias("_ptitle"),
                     F.col("is_published").alias("_ppub"), F.lit(True).alias("_in"))
    emb = embedded_likers(docs).withColumn("_e", F.lit(True))
    flat = (likes.select("post_id", "user_id").distinct()
            .join(docs.select(F.col("_id").alias("post_id")), "post_id", "left_semi")
            .withColumn("_f", F.lit(True)))
    both = emb.join(flat, ["post_id", "user_id"], "full")
    per_doc = both.groupBy(F.col("post_id").alias("_id")).agg(
        F.count_if(F.col("_e").isNotNull()).alias("doc_likers"),
        F.count_if(F.col("_f").isNotNull()).alias("table_likers"),
        F.count_if(F.col("_e").isNotNull() & F.col("_f").isNull()).alias("only_in_doc"),
        F.count_if(F.col("_f").isNotNull() & F.col("_e").isNull()).alias("only_in_table"))
    out = d.join(p, "_id", "left").join(per_doc, "_id", "left")
    in_posts = F.coalesce("_in", F.lit(False))
    return out.select(
        "_id", in_posts.alias("in_posts"),
        F.when(in_posts, F.col("_dtitle") == F.col("_ptitle")).alias("title_equal"),
        F.when(in_posts, F.col("_dpub").eqNullSafe(F.col("_ppub"))).alias("published_equal"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
          for c in ("doc_likers", "table_likers", "only_in_doc", "only_in_table")])


DOCS_TABLES_DIFF_SQL = """
WITH emb AS (SELECT DISTINCT _id AS post_id, unnest(likes).userId AS user_id FROM post_docs),
flat AS (SELECT DISTINCT post_id, user_id FROM likes WHERE post_id IN (SELECT _id FROM post_docs))
SELECT d._id, p.post_id IS NOT NULL AS in_posts,
       CASE WHEN p.post_id IS NOT NULL THEN d.title = p.title END AS title_equal,
       CASE WHEN p.post_id IS NOT NULL THEN d.isPublished IS NOT DISTINCT FROM p.is_published END
           AS published_equal,
       CAST((SELECT COUNT(*) FROM emb e WHERE e.post_id = d._id) AS BIGINT) AS doc_likers,
       CAST((SELECT COUNT(*) FROM flat f WHERE f.post_id = d._id) AS BIGINT) AS table_likers,
       CAST((SELECT COUNT(*) FROM emb e WHERE e.post_id = d._id AND NOT EXISTS (
             SELECT 1 FROM flat f WHERE f.post_id = e.post_id AND f.user_id = e.user_id)) AS BIGINT)
           AS only_in_doc,
       CAST((SELECT COUNT(*) FROM flat f WHERE f.post_id = d._id AND NOT EXISTS (
             SELECT 1 FROM emb e WHERE f.post_id = e.post_id AND f.user_id = e.user_id)) AS BIGINT)
           AS only_in_table
FROM post_docs d LEFT JOIN posts p ON p.post_id = d._id
"""


DOCUMENT_STORE_BUILD_SQL = """
WITH tree AS (""" + COMMENT_TREE_SQL + """),
nested AS (SELECT t.comment_id, c.post_id, c.is_deleted FROM tree t
           JOIN comments c USING (comment_id) JOIN comments r ON r.comment_id = t.root_comment_id
           WHERE t.status IN ('ok', 'cross_post') AND t.depth > 0 AND r.post_id = c.post_id),
lk AS (SELECT post_id, COUNT(DISTINCT user_id) AS n FROM likes GROUP BY post_id),
tp AS (SELECT post_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_deleted = false) AS live
       FROM comments WHERE parent_comment_id IS NULL GROUP BY post_id),
rp AS (SELECT post_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE is_deleted = false) AS live
       FROM nested GROUP BY post_id)
SELECT p.post_id AS _id, p.user_id AS author_user_id, u.username AS author_username,
       CAST(COALESCE(lk.n, 0) AS BIGINT) AS like_count,
       CAST(COALESCE(tp.n, 0) AS BIGINT) AS top_comment_count,
       CAST(COALESCE(rp.n, 0) AS BIGINT) AS reply_count,
       CAST(COALESCE(tp.live, 0) + COALESCE(rp.live, 0) AS BIGINT) AS live_comment_count,
       CAST(0 AS BIGINT) AS view_count, p.is_published
FROM posts p JOIN users u ON u.user_id = p.user_id
LEFT JOIN lk ON lk.post_id = p.post_id LEFT JOIN tp ON tp.post_id = p.post_id
LEFT JOIN rp ON rp.post_id = p.post_id
"""
