"""Related posts: readers who liked this also liked.

Two posts are as similar as the share of their likers who like both.  Counting
shared likers user by user writes a pair for each two posts that a user
likes, which a few extremely active accounts would turn into nearly all pairs
of posts.  Those accounts are taken apart:

* Every post carries the set of the most active accounts that like it, as
  bits, so what two posts share among them is a bit count, not a pair.
* Posts that share nobody else are as similar as these bits and their numbers
  of likers say.  So of all posts with the same bits, only the few with the
  fewest likers, then the lowest ids, can be among anyone's most related ones.

Results are exact: every like counts, whoever gave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.expressions import is_true
from inkwell.session import materialize

#: Accounts counted through bits; the pairs written for others are bounded by the activity of the next one.
MOST_ACTIVE = 16


def related_posts(posts: DataFrame, likes: DataFrame, count: int = 10) -> DataFrame:
    """For every published post, the ``count`` published posts with the most similar likers.

    Returns post_id, rank, related_post_id, shared_likers and similarity
    (shared likers by all likers of either post); ties go to the lower id.
    Repeated likes count once, likes by unknown users count, and posts without a
    shared liker are not related.
    """
    published = posts.where(is_true("is_published")).select("post_id").distinct()
    pairs = materialize(likes.where("user_id is not null").select("post_id", "user_id").distinct().join(published, "post_id"), "related")
    active = pairs.groupBy("user_id").count().orderBy(F.desc("count"), "user_id").limit(MOST_ACTIVE)
    active = active.select("user_id", F.expr("shiftleft(1L, int(row_number() over (order by count desc, user_id)) - 1)").alias("bit"))
    marked = pairs.join(F.broadcast(active), "user_id", "left")  # at most MOST_ACTIVE rows
    profiles = materialize(marked.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("likers"), F.coalesce(F.sum("bit"), F.lit(0)).alias("bits")), "related")
    others = marked.where("bit is null").select("user_id", "post_id")

    found = _through_others(others, profiles).unionByName(_through_most_active(profiles, count))
    # Posts that also share other users come from both sides; the larger number is the whole one.
    found = found.groupBy("post_id", "related_post_id").agg(F.max("shared_likers").alias("shared_likers"), F.max("similarity").alias("similarity"))
    return _leading(found, ["post_id"], "related_post_id", count).select(
        "post_id", "rank", "related_post_id", "shared_likers", "similarity")


def _similarity(shared: Column, likers: Column, related_likers: Column) -> Column:
    return shared / (likers + related_likers - shared)


def _leading(found: DataFrame, keys: list[str], related: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("similarity"), related)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _through_others(likes: DataFrame, profiles: DataFrame) -> DataFrame:
    """Posts that share a user besides the most active ones, with all their shared likers."""
    shared = likes.join(likes.withColumnRenamed("post_id", "related_post_id"), "user_id").where(
        "post_id < related_post_id").groupBy("post_id", "related_post_id").agg(F.count(F.lit(1)).alias("others"))
    related = profiles.select(F.col("post_id").alias("related_post_id"), F.col("likers").alias("related_likers"), F.col("bits").alias("related_bits"))
    counted = shared.join(profiles, "post_id").join(related, "related_post_id").withColumn(
        "shared_likers", F.col("others") + F.bit_count(F.col("bits").bitwiseAND(F.col("related_bits"))))
    counted = counted.withColumn("similarity", _similarity(F.col("shared_likers"), F.col("likers"), F.col("related_likers")))
    both = F.explode(F.array(F.struct("post_id", "related_post_id"), F.struct(
        F.col("related_post_id").alias("post_id"), F.col("post_id").alias("related_post_id")))).alias("pair")
    return counted.select(both, "shared_likers", "similarity").select("pair.*", "shared_likers", "similarity")


def _through_most_active(profiles: DataFrame, count: int) -> DataFrame:
    """Of the posts that share one of the most active users, those that can be among the leading ones."""
    liked = profiles.where("bits <> 0")
    kinds = liked.groupBy("bits", "likers").agg(F.count(F.lit(1)).alias("posts"))
    # Of posts that the same active users like, those with the fewest likers are the most similar to any other post.
    lowest = liked.withColumn("_place", F.row_number().over(Window.partitionBy("bits").orderBy("likers", "post_id"))).where(
        F.col("_place") <= count + 1).select(F.col("post_id").alias("related_post_id"), F.col("bits").alias("related_bits"), F.col("likers").alias("related_likers"))
    # Kinds of posts, not posts, meet here: one row for each account that both like.
    one = F.expr(f"explode(filter(sequence(0, {MOST_ACTIVE - 1}), k -> (bits & shiftleft(1L, k)) <> 0))").alias("account")
    left = kinds.select("bits", "likers", one)
    right = lowest.withColumn("bits", F.col("related_bits")).select("related_post_id", "related_bits", "related_likers", one)
    met = left.join(right, "account").drop("account").distinct()
    met = met.withColumn("shared_likers", F.bit_count(F.col("bits").bitwiseAND(F.col("related_bits"))).cast("bigint"))
    met = met.withColumn("similarity", _similarity(F.col("shared_likers"), F.col("likers"), F.col("related_likers")))
    # One more than asked for, as a post is never related to itself.
    best = _leading(met, ["bits", "likers"], "related_post_id", count + 1).select("bits", "likers", "related_post_id", "shared_likers", "similarity")
    return liked.join(best, ["bits", "likers"]).where("post_id <> related_post_id").select("post_id", "related_post_id", "shared_likers", "similarity")


RELATED_POSTS_SQL = """
WITH l AS (SELECT DISTINCT post_id, user_id FROM likes SEMI JOIN (SELECT post_id FROM posts WHERE is_published) p USING (post_id)
           WHERE user_id IS NOT NULL),
n AS (SELECT post_id, COUNT(*) AS likers FROM l GROUP BY post_id),
s AS (SELECT a.post_id, b.post_id AS related_post_id, COUNT(*) AS shared_likers
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.post_id <> b.post_id GROUP BY ALL),
r AS (SELECT s.*, shared_likers / (x.likers + y.likers - shared_likers) AS similarity
      FROM s JOIN n x ON x.post_id = s.post_id JOIN n y ON y.post_id = s.related_post_id)
SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY similarity DESC, related_post_id) AS INTEGER) AS rank,
       related_post_id, shared_likers, similarity
FROM r QUALIFY rank <= 10
"""
