"""Unique, URL-friendly names (slugs) for posts that lack one of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkwell.functions.ranking import first_per_key
from inkwell.session import materialize

LONGEST = 250
#: Every 64-bit id fits in so many digits to base 36.
_ID_DIGITS = 13


def slug_stem(title: str) -> Column:
    """A title in lower case, its letters, marks and digits joined by single hyphens; ``post`` if there are none."""
    joined = F.regexp_replace(F.lower(F.col(title)), r"[^\p{L}\p{M}\p{Nd}]+", "-")
    stem = F.regexp_replace(joined, "^-|-$", "")
    return F.when(stem != "", stem).otherwise(F.lit("post"))


def backfill_slugs(posts: DataFrame) -> DataFrame:
    """``(post_id, slug, is_new)``: a slug for each post, no two equal up to case.

    Of posts with equal slugs the earliest keeps it as stored.  The earliest
    post with a new stem gets the stem itself where no post keeps it; all others
    get the stem and their id to base 36.  Applied to its own result, this
    changes nothing.
    """
    order = [F.col("created_at").isNull(), F.col("created_at"), F.col("post_id")]
    usable = F.regexp_like("slug", F.lit(r"[^\s\p{Z}]")) & (F.length("slug") <= LONGEST)
    kept = first_per_key(posts.where(usable).withColumn("_same", F.lower("slug")), ["_same"], order, ["post_id", "slug"]).transform(materialize)
    rest = posts.join(kept, "post_id", "left_anti").select(
        "post_id", "created_at", F.left(slug_stem("title"), F.lit(LONGEST)).alias("_stem")).withColumn("_same", F.lower("_stem"))
    plain = first_per_key(rest.join(kept, "_same", "left_anti"), ["_same"], order, ["post_id", "_stem"]).select(
        "_same", "post_id", F.col("_stem").alias("slug")).transform(materialize)
    found, taken = [kept.withColumn("is_new", F.lit(False)), plain.withColumn("is_new", F.lit(True))], kept.unionByName(plain).select("_same")
    rest = rest.join(plain, "post_id", "left_anti").select("post_id", "_stem").transform(materialize)
    digits, again = F.lower(F.conv(F.col("post_id").cast("string"), 10, 36)), 0
    while not rest.isEmpty():
        # An ending holds no hyphen and names one post, so only slugs given before can be in the way; then a longer one is tried.
        ending = digits if not again else F.concat(F.lpad(digits, _ID_DIGITS, "0"), F.lit(str(again)))
        slug = F.concat(F.left("_stem", LONGEST - 1 - F.length(ending)), F.lit("-"), ending)
        tried = rest.withColumn("slug", slug).withColumn("_same", F.lower("slug"))
        free = tried.join(taken, "_same", "left_anti").transform(materialize)
        found.append(free.select("_same", "post_id", "slug", F.lit(True).alias("is_new")))
        rest, again = rest.join(free, "post_id", "left_anti").transform(materialize), again + 1
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out.select("post_id", "slug", "is_new")
