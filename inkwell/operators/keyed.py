"""Keyed state from the cache-command log and the activity stream.

The service keeps counters, hashes, sorted sets, timelines and expiring JSON
values in a key-value cache.  Here each structure is rebuilt from the logged
commands as an aggregation, a top-k or an as-of lookup, so the same jobs run
over a day of logs or a year of them.  Expiry is fixed when a value is
written: a value is live on ``[written_at, written_at + ttl)`` and reads do
not extend it; no ttl means it never expires.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkwell.functions.expressions import entity_key, event_type, is_true, seconds_after, utc_date
from inkwell.functions.ranking import carry_last
from inkwell.operators import search

DEFAULT_SNAPSHOT_AS_OF = dt.datetime(2024, 7, 1, 12, 0, 0, tzinfo=dt.timezone.utc)
SEARCH_TTL_S = 900
POST_KEY = r"^post:[0-9]+\z"  # \z: end of text; $ would also allow a final newline


def ops(cache_ops: DataFrame, op: str) -> DataFrame:
    return cache_ops.where(F.col("op") == op)


def is_live_at(written_at: Column, ttl_s: Column, at: Column) -> Column:
    """A write is live at ``at`` when it has no ttl or ``at`` is before its expiry."""
    return ttl_s.isNull() | (at < seconds_after(written_at, ttl_s))


# --- sorted sets, timelines, sets, hashes -------------------------------------

def latest_scores(cache_ops: DataFrame) -> DataFrame:
    """Per (board, member), the score of the latest ``zadd`` by sequence number."""
    z = ops(cache_ops, "zadd")
    return z.groupBy(F.col("key").alias("board"), "member").agg(
        F.max_by("score", "seq").alias("score"))


def top_of_boards(scores: DataFrame, start: int = 0, stop: int = 4) -> DataFrame:
    """Members ranked ``start``..``stop`` (0-based, inclusive) per board, highest first.

    Ties go to the member that sorts later as a string.  The rank filter lets
    Spark keep only the leading rows of each board before the shuffle.
    """
    w = Window.partitionBy("board").orderBy(F.col("score").desc(), F.col("member").desc())
    ranked = scores.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank").between(start + 1, stop + 1)).select(
        "board", F.col("rank").cast("int"), "member", "score")


def leaderboard(cache_ops: DataFrame, start: int = 0, stop: int = 4) -> DataFrame:
    """Top members of every board from the logged score updates."""
    return top_of_boards(latest_scores(cache_ops), start, stop)


LEADERBOARD_SQL = """
WITH z AS (SELECT key AS board, member, arg_max(score, seq) AS score
           FROM cache_ops WHERE op = 'zadd' GROUP BY ALL),
r AS (SELECT board, CAST(row_number() OVER (PARTITION BY board ORDER BY score DESC, member DESC)
                         AS INTEGER) AS rank, member, score FROM z)
SELECT * FROM r WHERE rank <= 5
"""


def unique_events(activity: DataFrame) -> DataFrame:
    """One row per event id; re-deliveries are identical copies."""
    return activity.dropDuplicates(["event_id"])


def recent_activity(activity: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` most recently received events, newest first.

    Re-deliveries are identical copies, so ``dense_rank`` gives a copy the
    rank of its original.  Spark keeps each user's leading ranks map-side
    before the shuffle, and copies are dropped only among those few rows,
    so the full event log is never shuffled for deduplication.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("received_at").desc(), F.col("event_id").desc())
    ranked = activity.withColumn("position", F.dense_rank().over(w)).where(F.col("position") <= n)
    return ranked.dropDuplicates(["event_id"]).select(
        "user_id", F.col("position").cast("int"), "event_id", event_type().alias("type"),
        "post_id", "ts")


RECENT_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT * FROM activity),
r AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id
              ORDER BY received_at DESC, event_id DESC) AS INTEGER) AS position,
             event_id, lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS type, post_id, ts
      FROM e)
SELECT * FROM r WHERE position <= 10
"""


def liked_sets(likes: DataFrame) -> DataFrame:
    """Sorted member sets: posts each user liked, and users who liked each post."""
    pairs = likes.select("user_id", "post_id").distinct()
    by_user = pairs.groupBy("user_id").agg(F.sort_array(F.collect_list("post_id")).alias("members"))
    by_post = pairs.groupBy("post_id").agg(F.sort_array(F.collect_list("user_id")).alias("members"))
    return (by_user.select(entity_key("user", "user_id", "liked").alias("set_key"), "members")
            .unionByName(by_post.select(entity_key("post", "post_id", "likers").alias("set_key"),
                                        "members")))


LIKED_SETS_SQL = """
SELECT 'user:' || user_id || ':liked' AS set_key, list_sort(list(DISTINCT post_id)) AS members
FROM likes GROUP BY user_id
UNION ALL
SELECT 'post:' || post_id || ':likers', list_sort(list(DISTINCT user_id)) FROM likes GROUP BY post_id
"""


def field_sums(cache_ops: DataFrame) -> DataFrame:
    """Sum of signed increments per (hash key, field), NULL fields included."""
    return ops(cache_ops, "hincrby").groupBy("key", "field").agg(F.sum("delta").alias("value"))


def post_stats_map(cache_ops: DataFrame) -> DataFrame:
    """Every hash key with all its fields read as one map."""
    return fields_as_map(field_sums(cache_ops))


def fields_as_map(sums: DataFrame) -> DataFrame:
    """One row per key; a NULL field has no place in the map, but its key stays."""
    named = F.when(F.col("field").isNotNull(), F.struct("field", "value"))
    return sums.groupBy("key").agg(F.map_from_entries(F.collect_list(named)).alias("stats"))


POST_STATS_MAP_SQL = """
WITH s AS (SELECT key, field, SUM(delta) AS v FROM cache_ops WHERE op = 'hincrby' GROUP BY ALL)
SELECT key, map_from_entries(coalesce(
    list(struct_pack(k := field, v := CAST(v AS BIGINT))) FILTER (WHERE field IS NOT NULL), [])) AS stats
FROM s GROUP BY key
"""


def hit_miss_counts(cache_ops: DataFrame) -> DataFrame:
    """Total hits and misses of the logged lookups (NULL outcomes count as neither)."""
    g = ops(cache_ops, "get")
    return g.agg(F.count_if(F.col("hit") == F.lit(True)).cast("bigint").alias("hits"),
                 F.count_if(F.col("hit") == F.lit(False)).cast("bigint").alias("misses"))


HIT_MISS_COUNTS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS hits,
       CAST(COUNT(*) FILTER (WHERE NOT hit) AS BIGINT) AS misses
FROM cache_ops WHERE op = 'get'
"""


def cache_hit_ratio(cache_ops: DataFrame) -> DataFrame:
    """Daily hits, misses and hit ratio per key family (text before the first ':')."""
    g = ops(cache_ops, "get").select(
        F.substring_index("key", ":", 1).alias("family"), utc_date("ts").alias("day"), "hit")
    out = g.groupBy("family", "day").agg(
        F.count_if(F.col("hit") == F.lit(True)).cast("bigint").alias("hits"),
        F.count_if(F.col("hit") == F.lit(False)).cast("bigint").alias("misses"))
    total = F.col("hits") + F.col("misses")
    return out.withColumn("hit_ratio", F.when(total > 0, F.col("hits") / total))


CACHE_HIT_RATIO_SQL = """
SELECT split_part(key, ':', 1) AS family, CAST(ts AS DATE) AS day,
       CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS hits,
       CAST(COUNT(*) FILTER (WHERE NOT hit) AS BIGINT) AS misses,
       CASE WHEN COUNT(*) FILTER (WHERE hit IS NOT NULL) > 0
            THEN COUNT(*) FILTER (WHERE hit) / COUNT(*) FILTER (WHERE hit IS NOT NULL) END
           AS hit_ratio
FROM cache_ops WHERE op = 'get' GROUP BY ALL
"""


# --- expiring values ------------------------------------------------------------

def governed_lookups(cache_ops: DataFrame, key_filter: Column, also: Sequence[str] = ()) -> DataFrame:
    """Each ``get`` of a matching key with its governing ``set`` (latest earlier by seq).

    Adds ``_w``: struct(ts, ttl_s, value) of the governing write, NULL if none.
    Columns named in ``also`` are kept for both the lookup and its write.
    The as-of lookup is balanced even when one key dominates the log.
    """
    rel = cache_ops.where(F.col("op").isin("set", "get") & key_filter).select(
        "seq", "ts", "op", "key", "ttl_s", "value", *also)
    write = F.when(F.col("op") == "set", F.struct("ts", "ttl_s", "value", *also))
    carried = carry_last(rel, ["key"], [F.col("seq").asc()], write, "_w")
    return carried.where(F.col("op") == "get")


def session_validity(cache_ops: DataFrame) -> DataFrame:
    """Whether each session lookup found a live session, and whose it was."""
    looked = governed_lookups(cache_ops, F.col("key").startswith("session:"))
    return decide_sessions(looked)


def decide_sessions(looked: DataFrame) -> DataFrame:
    live = F.col("_w").isNotNull() & is_live_at(F.col("_w.ts"), F.col("_w.ttl_s"), F.col("ts"))
    user = F.get_json_object(F.col("_w.value"), "$.userId").try_cast("bigint")
    return looked.select("seq", "key", live.alias("live"),
                         F.when(live, user).alias("user_id"))


def drop_expired(commands: DataFrame, lateness: str) -> DataFrame:
    """Session commands that may still matter to one that comes at most ``lateness`` behind the latest.

    Before that moment, only the last write of a key can still govern a lookup,
    and only while it lives; no write that is yet to come can govern an older
    lookup.  Writes without a time to live stay.
    """
    now = commands.agg((F.max("ts") - F.expr(f"interval {lateness}")).alias("_now"))
    commands = commands.crossJoin(F.broadcast(now))  # one row
    settled = F.col("ts") < F.col("_now")
    last = commands.where(settled & (F.col("op") == "set")).groupBy("key").agg(F.max("seq").alias("_last"))
    kept = ~settled | ((F.col("seq") == F.col("_last")) & (F.col("op") == "set") & is_live_at(F.col("ts"), F.col("ttl_s"), F.col("_now")))
    return commands.join(last, "key", "left").where(kept).select(*[c for c in commands.columns if c != "_now"])


SESSION_VALIDITY_SQL = """
WITH g AS (SELECT seq, ts, key FROM cache_ops WHERE op = 'get' AND starts_with(key, 'session:')),
w AS (SELECT g.seq, g.key, g.ts AS get_ts, arg_max(struct_pack(ts := s.ts, ttl := s.ttl_s, v := s.value),
                                               s.seq) AS gov
      FROM g LEFT JOIN cache_ops s ON s.op = 'set' AND s.key = g.key AND s.seq < g.seq
      GROUP BY ALL)
SELECT seq, key,
       gov.ts IS NOT NULL AND (gov.ttl IS NULL OR get_ts < gov.ts + to_seconds(gov.ttl)) AS live,
       CASE WHEN gov.ts IS NOT NULL AND (gov.ttl IS NULL OR get_ts < gov.ts + to_seconds(gov.ttl))
            THEN TRY_CAST(json_extract_string(gov.v, '$.userId') AS BIGINT) END AS user_id
FROM w
"""


def post_snapshot(cache_ops: DataFrame, as_of: dt.datetime = DEFAULT_SNAPSHOT_AS_OF) -> DataFrame:
    """The latest cached summary of each post that is still live at ``as_of``."""
    at = F.lit(as_of).cast("timestamp")
    sets = ops(cache_ops, "set").where(F.col("key").rlike(POST_KEY) & (F.col("ts") <= at))
    latest = sets.groupBy("key").agg(F.max_by(F.struct("ts", "ttl_s", "value"), "seq").alias("w"))
    live = latest.where(is_live_at(F.col("w.ts"), F.col("w.ttl_s"), at))
    return live.select(
        "key", F.expr("substring(key, 6)").try_cast("bigint").alias("post_id"),
        F.get_json_object("w.value", "$.title").alias("title"),
        F.get_json_object("w.value", "$.likes").try_cast("bigint").alias("likes"),
        F.get_json_object("w.value", "$.views").try_cast("bigint").alias("views"),
        F.col("w.ts").alias("written_at"),
        seconds_after(F.col("w.ts"), F.col("w.ttl_s")).alias("expires_at"))


POST_SNAPSHOT_SQL = """
WITH l AS (SELECT key, arg_max(struct_pack(ts := ts, ttl := ttl_s, v := value), seq) AS w
           FROM cache_ops WHERE op = 'set' AND regexp_full_match(key, 'post:[0-9]+')
             AND ts <= TIMESTAMPTZ '2024-07-01 12:00:00+00' GROUP BY key)
SELECT key, TRY_CAST(substr(key, 6) AS BIGINT) AS post_id,
       json_extract_string(w.v, '$.title') AS title,
       TRY_CAST(json_extract_string(w.v, '$.likes') AS BIGINT) AS likes,
       TRY_CAST(json_extract_string(w.v, '$.views') AS BIGINT) AS views,
       w.ts AS written_at, w.ts + to_seconds(w.ttl) AS expires_at
FROM l WHERE w.ttl IS NULL OR TIMESTAMPTZ '2024-07-01 12:00:00+00' < w.ts + to_seconds(w.ttl)
"""


def search_snapshot(searches: DataFrame, posts: DataFrame,
                    ttl_s: int = SEARCH_TTL_S) -> tuple[DataFrame, DataFrame]:
    """Per searched phrase, the JSON list of matching published posts and its expiry.

    Returns ``(snapshot, invalid_phrases)``.
    """
    valid, invalid = search.distinct_phrases(searches)
    pub = posts.where(is_true("is_published")).select(F.col("post_id").alias("id"), "title")
    hits = search.match_titles(valid, pub)
    last = (searches.where(F.col("phrase").isNotNull())
            .groupBy("phrase").agg(F.max("searched_at").alias("written_at")))
    # Matches and search times are gathered together: joining the finished lists would sort them once more.
    rows = hits.select("phrase", F.struct("id", "title").alias("_m")).unionByName(
        valid.join(last, "phrase"), allowMissingColumns=True)
    out = rows.groupBy("phrase").agg(F.sort_array(F.collect_list("_m")).alias("_m"), F.max("written_at").alias("written_at"))
    matches = F.col("_m")
    return out.select(
        "phrase", F.to_json(matches).alias("result"), F.size(matches).cast("bigint").alias("match_count"),
        "written_at", seconds_after(F.col("written_at"), ttl_s).alias("expires_at")), invalid
