"""Relational integrity rules as bulk jobs.

Parquet tables enforce neither keys nor NOT NULL, so every rule of the
relational schema is a DataFrame job that labels each row accepted or
rejected with its reasons.  Winners among duplicates are chosen with
``min`` over a struct (combined map-side), never by gathering a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.ranking import first_per_key, left_join, positions
from inkwell.operators.threads import descendants
from inkwell.session import materialize

# Declared text limits, in characters (Unicode code points).
TEXT_LIMITS = {
    "users": {"username": 50, "email": 100, "password_hash": 255, "first_name": 50,
              "last_name": 50, "avatar_url": 255},
    "posts": {"title": 200, "image_url": 255, "slug": 250},
    "comments": {},
}

# Columns that must not be NULL, as checked by the stand-alone column check.
REQUIRED = {
    "users": ["username", "email", "password_hash", "first_name", "last_name"],
    "posts": ["user_id", "title", "description"],
    "comments": ["user_id", "post_id", "content"],
}

# Columns that must not be NULL when loading the relational tables.
LOAD_REQUIRED = {
    "users": ["username", "email", "password_hash", "first_name", "last_name"],
    "posts": ["title", "description"],
    "comments": ["content"],
}

ID_COLUMN = {"users": "user_id", "posts": "post_id", "comments": "comment_id", "likes": "like_id"}


def _codes(checks: Sequence[Column]) -> Column:
    """Sorted, distinct, non-NULL reason codes."""
    if not checks:
        return F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def column_reasons(table: str, required: Sequence[str]) -> Column:
    checks = [F.when(F.col(c).isNull(), F.lit(f"null:{c}")) for c in required]
    checks += [F.when(F.char_length(c) > n, F.lit(f"too_long:{c}"))
               for c, n in TEXT_LIMITS[table].items()]
    return _codes(checks)


def column_check(users: DataFrame, posts: DataFrame, comments: DataFrame) -> DataFrame:
    """NULL in required columns and over-long text, for every users, posts and comments row."""
    parts = []
    for name, df in (("users", users), ("posts", posts), ("comments", comments)):
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(ID_COLUMN[name]).alias("row_id"),
            column_reasons(name, REQUIRED[name]).alias("reasons")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("table_name", "row_id", (F.size("reasons") == 0).alias("accepted"), "reasons")


COLUMN_CHECK_SQL = """
WITH u AS (
  SELECT 'users' AS table_name, user_id AS row_id, list_sort(list_filter([
    CASE WHEN username IS NULL THEN 'null:username' END,
    CASE WHEN email IS NULL THEN 'null:email' END,
    CASE WHEN password_hash IS NULL THEN 'null:password_hash' END,
    CASE WHEN first_name IS NULL THEN 'null:first_name' END,
    CASE WHEN last_name IS NULL THEN 'null:last_name' END,
    CASE WHEN length(username) > 50 THEN 'too_long:username' END,
    CASE WHEN length(email) > 100 THEN 'too_long:email' END,
    CASE WHEN length(password_hash) > 255 THEN 'too_long:password_hash' END,
    CASE WHEN length(first_name) > 50 THEN 'too_long:first_name' END,
    CASE WHEN length(last_name) > 50 THEN 'too_long:last_name' END,
    CASE WHEN length(avatar_url) > 255 THEN 'too_long:avatar_url' END], lambda x: x IS NOT NULL))
    AS reasons FROM users),
p AS (
  SELECT 'posts', post_id, list_sort(list_filter([
    CASE WHEN user_id IS NULL THEN 'null:user_id' END,
    CASE WHEN title IS NULL THEN 'null:title' END,
    CASE WHEN description IS NULL THEN 'null:description' END,
    CASE WHEN length(title) > 200 THEN 'too_long:title' END,
    CASE WHEN length(image_url) > 255 THEN 'too_long:image_url' END,
    CASE WHEN length(slug) > 250 THEN 'too_long:slug' END], lambda x: x IS NOT NULL)) FROM posts),
c AS (
  SELECT 'comments', comment_id, list_sort(list_filter([
    CASE WHEN user_id IS NULL THEN 'null:user_id' END,
    CASE WHEN post_id IS NULL THEN 'null:post_id' END,
    CASE WHEN content IS NULL THEN 'null:content' END], lambda x: x IS NOT NULL)) FROM comments)
SELECT table_name, row_id, len(reasons) = 0 AS accepted, reasons
FROM (SELECT * FROM u UNION ALL SELECT * FROM p UNION ALL SELECT * FROM c)
"""


def _earliest_order() -> list[Column]:
    return [F.col("created_at").isNull(), F.col("created_at")]


def duplicate_losers(df: DataFrame, id_col: str, value_col: str, collation: str = "UTF8_BINARY") -> DataFrame:
    """Ids of rows whose non-NULL ``value_col`` another row already holds.

    The holder is the earliest ``created_at`` (NULL last), then the lowest id.
    ``collation`` says which values are equal.
    """
    keyed = df.where(F.col(value_col).isNotNull()).withColumn(value_col, F.collate(value_col, collation))
    winners = first_per_key(keyed, [value_col], _earliest_order() + [F.col(id_col)], [id_col])
    winners = winners.select(F.col(value_col).alias("_v"), F.col(id_col).alias("_winner"))
    joined = keyed.join(winners, keyed[value_col] == winners["_v"], "inner")
    return joined.where(F.col(id_col) != F.col("_winner")).select(id_col)


def unique_labels(df: DataFrame, id_col: str, keys: Sequence[str], collation: str = "UTF8_BINARY") -> DataFrame:
    """``(id, reason)``: the first key (in order) a row loses on; NULL reason if none.

    A row rejected on one key does not compete on the next ones.
    """
    alive = df
    rejected = []
    for key in keys:
        lost = duplicate_losers(alive, id_col, key, collation).withColumn("reason", F.lit(f"duplicate:{key}"))
        rejected.append(lost)
        alive = alive.join(lost.select(id_col), id_col, "left_anti")
    out = df.select(id_col)
    if rejected:
        allrej = rejected[0]
        for r in rejected[1:]:
            allrej = allrej.unionByName(r)
        out = out.join(allrej, id_col, "left")
    else:
        out = out.withColumn("reason", F.lit(None).cast("string"))
    return out


def unique_check(users: DataFrame, posts: DataFrame, collation: str = "UTF8_BINARY") -> DataFrame:
    """Reject users repeating a username or email, and posts repeating a slug.

    Values are compared exactly, or by a collation such as ``UNICODE_CI_AI``,
    under which neither case nor accents matter.
    """
    u = unique_labels(users, "user_id", ["username", "email"], collation).select(
        F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"), "reason")
    p = unique_labels(posts, "post_id", ["slug"], collation).select(
        F.lit("posts").alias("table_name"), F.col("post_id").alias("row_id"), "reason")
    out = u.unionByName(p)
    return out.select("table_name", "row_id", F.col("reason").isNull().alias("accepted"), "reason")


def dedupe_likes(likes: DataFrame) -> DataFrame:
    """The first like per (user, post): earliest ``created_at`` (NULL last), then lowest id."""
    return first_per_key(likes, ["user_id", "post_id"],
                         _earliest_order() + [F.col("like_id")], ["like_id", "created_at"])


DEDUPE_LIKES_SQL = """
SELECT user_id, post_id, arg_min(like_id, (created_at IS NULL, created_at, like_id)) AS like_id,
       arg_min(created_at, (created_at IS NULL, created_at, like_id)) AS created_at
FROM likes GROUP BY user_id, post_id
"""


def _flag_missing(df: DataFrame, fk: str, parent_ids: DataFrame) -> DataFrame:
    """Add ``_miss_<fk>``: the FK is non-NULL and names no row of ``parent_ids`` (column ``_id``)."""
    flag = f"_miss_{fk}"
    found = parent_ids.select(F.col("_id").alias(f"_fk_{fk}")).distinct().withColumn(
        f"_hit_{fk}", F.lit(True))
    out = left_join(df, fk, found, f"_fk_{fk}").drop(f"_fk_{fk}")
    return out.withColumn(flag, F.col(fk).isNotNull() & F.col(f"_hit_{fk}").isNull()).drop(
        f"_hit_{fk}")


def _missing_codes(fks: Sequence[str]) -> Column:
    return _codes([F.when(F.col(f"_miss_{fk}"), F.lit(fk)) for fk in fks])


def foreign_key_check(users: DataFrame, posts: DataFrame, likes: DataFrame,
                      comments: DataFrame) -> DataFrame:
    """Posts, likes and comments whose user, post or parent comment does not exist."""
    uid = users.select(F.col("user_id").alias("_id"))
    pid = posts.select(F.col("post_id").alias("_id"))
    cid = comments.select(F.col("comment_id").alias("_id"))
    p = _flag_missing(posts.select("post_id", "user_id"), "user_id", uid)
    p = p.select(F.lit("posts").alias("table_name"), F.col("post_id").alias("row_id"),
                 _missing_codes(["user_id"]).alias("missing"))
    lk = likes.select("like_id", "user_id", "post_id").distinct()
    lk = _flag_missing(_flag_missing(lk, "user_id", uid), "post_id", pid)
    lk = lk.select(F.lit("likes").alias("table_name"), F.col("like_id").alias("row_id"),
                   _missing_codes(["user_id", "post_id"]).alias("missing"))
    c = comments.select("comment_id", "user_id", "post_id", "parent_comment_id")
    c = _flag_missing(_flag_missing(_flag_missing(c, "user_id", uid), "post_id", pid),
                      "parent_comment_id", cid)
    c = c.select(F.lit("comments").alias("table_name"), F.col("comment_id").alias("row_id"),
                 _missing_codes(["user_id", "post_id", "parent_comment_id"]).alias("missing"))
    out = p.unionByName(lk).unionByName(c)
    return out.select("table_name", "row_id", (F.size("missing") == 0).alias("accepted"), "missing")


FOREIGN_KEY_CHECK_SQL = """
WITH p AS (
  SELECT 'posts' AS table_name, post_id AS row_id, list_filter([
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)
         THEN 'user_id' END], lambda x: x IS NOT NULL) AS missing FROM posts),
l AS (
  SELECT DISTINCT 'likes', like_id, list_sort(list_filter([
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'user_id' END,
    CASE WHEN post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts) THEN 'post_id' END],
    lambda x: x IS NOT NULL)) FROM likes),
c AS (
  SELECT 'comments', comment_id, list_sort(list_filter([
    CASE WHEN user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users) THEN 'user_id' END,
    CASE WHEN post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM posts) THEN 'post_id' END,
    CASE WHEN parent_comment_id IS NOT NULL
          AND parent_comment_id NOT IN (SELECT comment_id FROM comments)
         THEN 'parent_comment_id' END], lambda x: x IS NOT NULL)) FROM comments)
SELECT table_name, row_id, len(missing) = 0 AS accepted, missing
FROM (SELECT * FROM p UNION ALL SELECT * FROM l UNION ALL SELECT * FROM c)
"""


def assign_ids(batch: DataFrame, order_col: str, high_water: Column | int,
               name: str = "new_id") -> DataFrame:
    """Give each row of ``batch`` a unique id above ``high_water``.

    Ids are consecutive in ``order_col`` order (which must be unique), so
    the assignment does not depend on how the batch is partitioned, and no
    task ever numbers the whole batch.
    """
    ranked = positions(batch, [F.col(order_col).asc()], name="_pos")
    hw = F.lit(high_water) if isinstance(high_water, int) else high_water
    return ranked.withColumn(name, (hw + F.col("_pos")).cast("bigint")).drop("_pos")


def high_water(df: DataFrame, id_col: str) -> int:
    """The highest id issued so far (0 for an empty table): one scalar aggregate."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_search_ids(searches: DataFrame) -> DataFrame:
    """Treat every search as a new row and number it above the highest search id."""
    return assign_ids(searches.select("search_id"), "search_id",
                      high_water(searches, "search_id"))


def relational_load(users: DataFrame, posts: DataFrame, likes: DataFrame,
                    comments: DataFrame) -> dict[str, DataFrame]:
    """Validate raw rows against the relational rules, in order.

    1. NULL in required columns and over-long text.
    2. Repeated username, then email, then slug: the earliest row keeps it.
    3. References to users, posts and parent comments that were not
       accepted, repeated until nothing changes.
    4. One like per (user, post): the earliest survives.

    Returns ``report`` (table_name, row_id, accepted, reasons) and the
    accepted ``users``, ``posts``, ``likes`` and ``comments`` frames.
    """
    rejected = {}

    # Rule 1.
    def rule1(name: str, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        tagged = df.withColumn("_r", column_reasons(name, LOAD_REQUIRED[name]))
        bad = tagged.where(F.size("_r") > 0).select(
            F.col(ID_COLUMN[name]).alias("row_id"), F.col("_r").alias("reasons"))
        return tagged.where(F.size("_r") == 0).drop("_r"), bad

    u1, rejected["users"] = rule1("users", users)
    p1, rp1 = rule1("posts", posts)
    c1, rc1 = rule1("comments", comments)

    # Rule 2.
    def rule2(df: DataFrame, id_col: str, keys: list[str]) -> tuple[DataFrame, DataFrame]:
        # Written once: both the rejects and the survivors read these labels.
        labels = unique_labels(df, id_col, keys).where(F.col("reason").isNotNull()).transform(
            materialize)
        bad = labels.select(F.col(id_col).alias("row_id"), F.array("reason").alias("reasons"))
        return df.join(labels.select(id_col), id_col, "left_anti"), bad

    u2, ru2 = rule2(u1, "user_id", ["username", "email"])
    p2, rp2 = rule2(p1, "post_id", ["slug"])
    accepted_users = u2.transform(materialize)
    uid = accepted_users.select(F.col("user_id").alias("_id"))

    # Rule 3: posts need an accepted author.
    p3 = _flag_missing(p2, "user_id", uid)
    rp3 = p3.where("_miss_user_id").select(
        F.col("post_id").alias("row_id"), F.array(F.lit("missing:user_id")).alias("reasons"))
    accepted_posts = p3.where(~F.col("_miss_user_id")).drop("_miss_user_id").transform(materialize)
    pid = accepted_posts.select(F.col("post_id").alias("_id"))

    # Likes: rule 3, then rule 4.
    lk = likes.distinct()
    lk = _flag_missing(_flag_missing(lk, "user_id", uid), "post_id", pid)
    miss = _codes([F.when(F.col("_miss_user_id"), F.lit("missing:user_id")),
                   F.when(F.col("_miss_post_id"), F.lit("missing:post_id"))])
    lk = lk.withColumn("_r", miss).transform(materialize)
    rl3 = lk.where(F.size("_r") > 0).select(F.col("like_id").alias("row_id"), F.col("_r").alias("reasons"))
    l3 = lk.where(F.size("_r") == 0).drop("_r", "_miss_user_id", "_miss_post_id")
    firsts = dedupe_likes(l3).select("like_id")
    accepted_likes = l3.join(firsts, "like_id", "left_semi")
    rl4 = l3.join(firsts, "like_id", "left_anti").select(
        F.col("like_id").alias("row_id"), F.array(F.lit("duplicate:pair")).alias("reasons"))

    # Comments: a comment that names no accepted user, post or parent takes
    # every reply below it along.  Codes are then judged once, against the
    # comments that remain.
    c3 = _flag_missing(_flag_missing(c1, "user_id", uid), "post_id", pid)
    c3 = _flag_missing(c3, "parent_comment_id", c1.select(F.col("comment_id").alias("_id"))).transform(materialize)
    seeds = c3.where(F.col("_miss_user_id") | F.col("_miss_post_id") | F.col("_miss_parent_comment_id")).select("comment_id")
    lost = descendants(c3, seeds).transform(materialize)
    accepted_comments = c3.join(lost, "comment_id", "left_anti").select(*c1.columns)
    lost_rows = _flag_missing(c3.drop("_miss_parent_comment_id").join(lost, "comment_id", "left_semi"), "parent_comment_id",
                              accepted_comments.select(F.col("comment_id").alias("_id")))
    rc3 = lost_rows.select(F.col("comment_id").alias("row_id"), _codes([
        F.when(F.col(f"_miss_{c}"), F.lit(f"missing:{c}")) for c in ("user_id", "post_id", "parent_comment_id")]).alias("reasons"))

    def tagged(name: str, parts: list[DataFrame]) -> DataFrame:
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.withColumn("table_name", F.lit(name))

    rejects = (tagged("users", [rejected["users"], ru2])
               .unionByName(tagged("posts", [rp1, rp2, rp3]))
               .unionByName(tagged("likes", [rl3, rl4]))
               .unionByName(tagged("comments", [rc1, rc3])))
    accepted_ids = (accepted_users.select(F.lit("users").alias("table_name"), F.col("user_id").alias("row_id"))
                    .unionByName(accepted_posts.select(F.lit("posts").alias("table_name"),
                                                       F.col("post_id").alias("row_id")))
                    .unionByName(accepted_likes.select(F.lit("likes").alias("table_name"),
                                                       F.col("like_id").alias("row_id")))
                    .unionByName(accepted_comments.select(F.lit("comments").alias("table_name"),
                                                          F.col("comment_id").alias("row_id"))))
    report = (accepted_ids.select("table_name", "row_id", F.lit(True).alias("accepted"),
                                  F.array().cast("array<string>").alias("reasons"))
              .unionByName(rejects.select("table_name", "row_id", F.lit(False).alias("accepted"),
                                          "reasons")))
    return {"report": report, "users": accepted_users, "posts": accepted_posts,
            "likes": accepted_likes, "comments": accepted_comments}


UNIQUE_CHECK_SQL = """
WITH un AS (
  SELECT user_id, username IS NOT NULL AND user_id <> first_value(user_id) OVER (
           PARTITION BY username ORDER BY created_at IS NULL, created_at, user_id) AS lost
  FROM users),
em AS (
  SELECT u.user_id, u.email IS NOT NULL AND u.user_id <> first_value(u.user_id) OVER (
           PARTITION BY u.email ORDER BY u.created_at IS NULL, u.created_at, u.user_id) AS lost
  FROM users u JOIN un USING (user_id) WHERE NOT un.lost),
sl AS (
  SELECT post_id, slug IS NOT NULL AND post_id <> first_value(post_id) OVER (
           PARTITION BY slug ORDER BY created_at IS NULL, created_at, post_id) AS lost
  FROM posts),
ur AS (
  SELECT u.user_id, CASE WHEN un.lost THEN 'duplicate:username'
                         WHEN em.lost THEN 'duplicate:email' END AS reason
  FROM users u JOIN un USING (user_id) LEFT JOIN em USING (user_id))
SELECT 'users' AS table_name, user_id AS row_id, reason IS NULL AS accepted, reason FROM ur
UNION ALL
SELECT 'posts', post_id, NOT lost, CASE WHEN lost THEN 'duplicate:slug' END FROM sl
"""


RELATIONAL_LOAD_SQL = """
WITH RECURSIVE
u0 AS (SELECT *, list_sort(list_filter([
         CASE WHEN username IS NULL THEN 'null:username' END,
         CASE WHEN email IS NULL THEN 'null:email' END,
         CASE WHEN password_hash IS NULL THEN 'null:password_hash' END,
         CASE WHEN first_name IS NULL THEN 'null:first_name' END,
         CASE WHEN last_name IS NULL THEN 'null:last_name' END,
         CASE WHEN length(username) > 50 THEN 'too_long:username' END,
         CASE WHEN length(email) > 100 THEN 'too_long:email' END,
         CASE WHEN length(password_hash) > 255 THEN 'too_long:password_hash' END,
         CASE WHEN length(first_name) > 50 THEN 'too_long:first_name' END,
         CASE WHEN length(last_name) > 50 THEN 'too_long:last_name' END,
         CASE WHEN length(avatar_url) > 255 THEN 'too_long:avatar_url' END],
         lambda x: x IS NOT NULL)) AS r FROM users),
u1 AS (SELECT * FROM u0 WHERE len(r) = 0),
un AS (SELECT user_id, username IS NOT NULL AND user_id <> first_value(user_id) OVER (
         PARTITION BY username ORDER BY created_at IS NULL, created_at, user_id) AS lost FROM u1),
em AS (SELECT u.user_id, u.email IS NOT NULL AND u.user_id <> first_value(u.user_id) OVER (
         PARTITION BY u.email ORDER BY u.created_at IS NULL, u.created_at, u.user_id) AS lost
       FROM u1 u JOIN un USING (user_id) WHERE NOT un.lost),
ua AS (SELECT user_id FROM em WHERE NOT lost),
p0 AS (SELECT *, list_sort(list_filter([
         CASE WHEN title IS NULL THEN 'null:title' END,
         CASE WHEN description IS NULL THEN 'null:description' END,
         CASE WHEN length(title) > 200 THEN 'too_long:title' END,
         CASE WHEN length(image_url) > 255 THEN 'too_long:image_url' END,
         CASE WHEN length(slug) > 250 THEN 'too_long:slug' END],
         lambda x: x IS NOT NULL)) AS r FROM posts),
p1 AS (SELECT * FROM p0 WHERE len(r) = 0),
sl AS (SELECT post_id, user_id, slug IS NOT NULL AND post_id <> first_value(post_id) OVER (
         PARTITION BY slug ORDER BY created_at IS NULL, created_at, post_id) AS lost FROM p1),
pa AS (SELECT post_id FROM sl WHERE NOT lost AND user_id IN (SELECT user_id FROM ua)),
l0 AS (SELECT DISTINCT like_id, user_id, post_id, created_at FROM likes),
l1 AS (SELECT *, list_sort(list_filter([
         CASE WHEN user_id NOT IN (SELECT user_id FROM ua) THEN 'missing:user_id' END,
         CASE WHEN post_id NOT IN (SELECT post_id FROM pa) THEN 'missing:post_id' END],
         lambda x: x IS NOT NULL)) AS r FROM l0),
lf AS (SELECT like_id, like_id = first_value(like_id) OVER (
         PARTITION BY user_id, post_id ORDER BY created_at IS NULL, created_at, like_id) AS first
       FROM l1 WHERE len(r) = 0),
c0 AS (SELECT *, CASE WHEN content IS NULL THEN ['null:content'] ELSE [] END AS r FROM comments),
c1 AS (SELECT * FROM c0 WHERE len(r) = 0),
cr AS (SELECT *, list_sort(list_filter([
         CASE WHEN user_id NOT IN (SELECT user_id FROM ua) THEN 'missing:user_id' END,
         CASE WHEN post_id NOT IN (SELECT post_id FROM pa) THEN 'missing:post_id' END,
         CASE WHEN parent_comment_id IS NOT NULL
               AND parent_comment_id NOT IN (SELECT comment_id FROM c1)
              THEN 'missing:parent_comment_id' END],
         lambda x: x IS NOT NULL)) AS r1 FROM c1),
below(comment_id) AS (
  SELECT comment_id FROM cr WHERE len(r1) > 0
  UNION
  SELECT c.comment_id FROM cr c JOIN below b ON c.parent_comment_id = b.comment_id
  WHERE len(c.r1) = 0),
rows AS (
  SELECT 'users' AS table_name, u.user_id AS row_id,
         CASE WHEN len(u.r) > 0 THEN u.r WHEN un.lost THEN ['duplicate:username']
              WHEN em.lost THEN ['duplicate:email'] ELSE [] END AS reasons
  FROM u0 u LEFT JOIN un USING (user_id) LEFT JOIN em USING (user_id)
  UNION ALL
  SELECT 'posts', p.post_id,
         CASE WHEN len(p.r) > 0 THEN p.r WHEN sl.lost THEN ['duplicate:slug']
              WHEN p.user_id NOT IN (SELECT user_id FROM ua) THEN ['missing:user_id'] ELSE [] END
  FROM p0 p LEFT JOIN sl USING (post_id)
  UNION ALL
  SELECT 'likes', l.like_id,
         CASE WHEN len(l.r) > 0 THEN l.r WHEN NOT lf.first THEN ['duplicate:pair'] ELSE [] END
  FROM l1 l LEFT JOIN lf USING (like_id)
  UNION ALL
  SELECT 'comments', c.comment_id,
         CASE WHEN len(c.r) > 0 THEN c.r
              WHEN c.parent_comment_id IN (SELECT comment_id FROM below)
              THEN list_sort(list_distinct(list_append(cr.r1, 'missing:parent_comment_id')))
              ELSE cr.r1 END
  FROM c0 c LEFT JOIN cr USING (comment_id))
SELECT table_name, row_id, len(reasons) = 0 AS accepted, CAST(reasons AS VARCHAR[]) AS reasons
FROM rows
"""
