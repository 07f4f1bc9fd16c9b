"""Streaming versions of the keyed-state jobs.

Each job reads a table as a stream with its declared schema, keeps its state
in the checkpoint folder, and writes through an idempotent changelog sink.
Run with ``trigger(availableNow=True)`` the job processes everything new
since its last run and stops; pointing it at the same ``out_dir`` again
resumes from the checkpoint without counting anything twice.  Each function
returns the folded result table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructField, StructType, TimestampType

from inkwell.functions.expressions import EVENT_TYPES, event_type, seconds_after, utc_date
from inkwell.functions.payloads import is_json_object, string_field
from inkwell.operators import keyed
from inkwell.operators.mutations import POST_UPDATE_COLUMNS, UPDATE_ROWS_SQL, apply_partial_updates
from inkwell.session import scratch_path
from inkwell.sources.tables import read_stream, read_table
from inkwell.streaming.sinks import (
    changelog_sink, latest_batch_of, latest_per_key, read_changelog, run_to_end, write_batch,
)
from inkwell.streaming.store import KeyedStore, latest_batches, latest_rows


def _paths(spark: SparkSession, job: str, out_dir: str | None) -> tuple[str, str]:
    root = out_dir or scratch_path(spark, job)
    return f"{root}/table", f"{root}/checkpoint"


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "update"):
    return (df.writeStream.outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def live_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Running view and like totals per post; totals never expire and late events count."""
    table, ckpt = _paths(spark, "live_counters_stream", out_dir)
    metric = F.when(event_type() == "view", F.lit("views")).when(event_type() == "like", F.lit("likes"))
    # Only counted events are remembered; re-deliveries are exact copies.
    counts = (read_stream(spark, data_dir, "activity", max_files)
              .select("event_id", "post_id", metric.alias("metric"))
              .where(F.col("post_id").isNotNull() & F.col("metric").isNotNull())
              .dropDuplicates(["event_id"])
              .groupBy("post_id", "metric").agg(F.count(F.lit(1)).alias("count")))
    run_to_end(_start(counts, changelog_sink(table), ckpt))
    log = read_changelog(spark, table, "post_id bigint, metric string, count bigint")
    return latest_per_key(log, ["post_id", "metric"])


def post_stats(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """Per stats key, the map of field to summed signed increments."""
    table, ckpt = _paths(spark, "post_stats_stream", out_dir)
    ops = read_stream(spark, data_dir, "cache_ops", max_files)
    sums = (ops.where(F.col("op") == "hincrby")
            .groupBy("key", "field").agg(F.sum("delta").alias("value")))
    run_to_end(_start(sums, changelog_sink(table), ckpt))
    log = read_changelog(spark, table, "key string, field string, value bigint")
    return keyed.fields_as_map(latest_per_key(log, ["key", "field"]))


def hit_miss(spark: SparkSession, data_dir: str, out_dir: str | None = None,
             max_files: int | None = None) -> DataFrame:
    """Running hit and miss totals; one row, zeros before any lookup."""
    table, ckpt = _paths(spark, "hit_miss_stream", out_dir)
    ops = read_stream(spark, data_dir, "cache_ops", max_files)
    totals = ops.where(F.col("op") == "get").groupBy().agg(
        F.count_if(F.col("hit") == F.lit(True)).alias("hits"),
        F.count_if(F.col("hit") == F.lit(False)).alias("misses"))
    run_to_end(_start(totals, changelog_sink(table), ckpt))
    log = read_changelog(spark, table, "hits bigint, misses bigint")
    folded = log.agg(F.max_by("hits", "batch_id").alias("hits"),
                     F.max_by("misses", "batch_id").alias("misses"))
    return folded.select(F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
                         F.coalesce("misses", F.lit(0)).cast("bigint").alias("misses"))


def dedupe_likes(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 max_files: int | None = None) -> DataFrame:
    """First like per (user, post) by time then id, whatever order likes arrive in."""
    table, ckpt = _paths(spark, "dedupe_likes_stream", out_dir)
    likes = read_stream(spark, data_dir, "likes", max_files)
    best = likes.groupBy("user_id", "post_id").agg(F.min(F.struct(
        F.col("created_at").isNull().alias("_late"), F.col("created_at"), F.col("like_id"))).alias("_b"))
    best = best.select("user_id", "post_id", F.col("_b.like_id").alias("like_id"),
                       F.col("_b.created_at").alias("created_at"))
    store = KeyedStore(spark, table, best.schema, ["user_id", "post_id"], latest_rows("user_id", "post_id"))
    run_to_end(_start(best, store.add, ckpt))
    return store.rows().drop("batch_id")


def liked_sets(spark: SparkSession, data_dir: str, out_dir: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """Liked-posts and post-likers sets; re-adding a member changes nothing."""
    table, ckpt = _paths(spark, "liked_sets_stream", out_dir)
    likes = read_stream(spark, data_dir, "likes", max_files).select("user_id", "post_id")
    store = KeyedStore(spark, table, likes.schema, ["user_id", "post_id"], latest_rows("user_id", "post_id"))
    run_to_end(_start(likes, lambda batch, batch_id: store.add(batch.distinct(), batch_id), ckpt, mode="append"))
    return keyed.liked_sets(store.rows())


def leaderboard(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                max_files: int | None = None, start: int = 0, stop: int = 4) -> DataFrame:
    """Top members per board; the latest score per member wins, even when lower.

    State holds the latest (seq, score) per member.  Each batch stores the
    scores that it changed and ranks again only the boards they belong to,
    reading no others.
    """
    root = out_dir or scratch_path(spark, "leaderboard_stream")
    ckpt = f"{root}/checkpoint"
    ops = read_stream(spark, data_dir, "cache_ops", max_files)
    latest = (ops.where(F.col("op") == "zadd")
              .groupBy(F.col("key").alias("board"), "member")
              .agg(F.max_by(F.struct("seq", "score"), "seq").alias("_s"))
              .select("board", "member", "_s.score"))

    scores = KeyedStore(spark, f"{root}/scores", latest.schema, ["board"], latest_rows("board", "member"))
    tops = KeyedStore(spark, f"{root}/top", "board string, rank int, member string, score double", ["board"], latest_batches("board"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = scores.rows_of(scores.add(batch, batch_id))
        tops.add(keyed.top_of_boards(scores.fold(touched).drop("batch_id"), start, stop), batch_id)

    run_to_end(_start(latest, merge, ckpt))
    return tops.rows().drop("batch_id")


_RECENT_SCHEMA = "user_id long, position int, event_id long, type string, post_id long, ts timestamp"


def _recent_state_fn(n: int):
    """Merge a user's new events into the kept ones; keep the ``n`` latest by arrival."""
    def update(key, pdfs, state):
        rows = {}
        if state.exists:
            for r in json.loads(state.get[0]):
                rows[r[1]] = tuple(r)
        for pdf in pdfs:
            cols = [pdf[c].tolist() for c in ("received_at_us", "event_id", "type", "post_id", "ts_us")]
            for r in zip(*cols):
                rows[r[1]] = r
        kept = sorted(rows.values(), key=lambda r: (r[0], r[1]), reverse=True)[:n]
        state.update((json.dumps(kept),))
        yield pd.DataFrame({
            "user_id": [key[0]] * len(kept), "position": range(1, len(kept) + 1),
            "event_id": [r[1] for r in kept], "type": [r[2] for r in kept],
            "post_id": pd.array([None if pd.isna(r[3]) else int(r[3]) for r in kept], dtype="Int64"),
            "ts": pd.to_datetime([r[4] for r in kept], unit="us", utc=True)})
    return update


def recent_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files: int | None = None, n: int = 10) -> DataFrame:
    """Each user's ``n`` most recently received events; state keeps at most ``n`` per user."""
    table, ckpt = _paths(spark, "recent_activity_stream", out_dir)
    src = read_stream(spark, data_dir, "activity", max_files).select(
        # A NULL beside an integer would turn pandas columns into floats, which round large ids.
        "user_id", "event_id", event_type().alias("type"), F.col("post_id").cast("string").alias("post_id"),
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("received_at_us"))
    top = src.groupBy("user_id").applyInPandasWithState(
        _recent_state_fn(n), _RECENT_SCHEMA, "events string", "update",
        GroupStateTimeout.NoTimeout)
    run_to_end(_start(top, changelog_sink(table), ckpt))
    log = read_changelog(spark, table, _RECENT_SCHEMA)
    return latest_batch_of(log, ["user_id"]).select("user_id", "position", "event_id", "type", "post_id", "ts")


def session_validity(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files: int | None = None,
                     lateness: str = "1 day", merge_every: int = 8) -> DataFrame:
    """Decide each session lookup as commands arrive, in whatever order they do.

    Each batch decides its own lookups and decides again those that one of its
    writes now governs; a later decision replaces the earlier one.  Session
    commands are kept by key under ``commands``.  Every ``merge_every`` batches,
    those that nothing on time can need any more are dropped: a command is on
    time if it comes at most ``lateness`` behind the latest one.  A later lookup
    is judged by what is left.
    """
    root = out_dir or scratch_path(spark, "session_validity_stream")
    ops = read_stream(spark, data_dir, "cache_ops", max_files)
    commands = ops.where(F.col("op").isin("set", "get") & F.col("key").startswith("session:")).select(
        "seq", "ts", "op", "key", "ttl_s", "value")
    store = KeyedStore(spark, f"{root}/commands", commands.schema, ["key"],
                       lambda log: keyed.drop_expired(log, lateness), merge_every=merge_every)

    def decide(batch: DataFrame, batch_id: int) -> None:
        touched = store.rows_of(store.add(batch, batch_id))
        looked = keyed.governed_lookups(touched, F.lit(True), ["batch_id"])
        new = looked.where((F.col("batch_id") == batch_id) | (F.col("_w.batch_id") == batch_id))
        write_batch(keyed.decide_sessions(new), f"{root}/table", batch_id)

    run_to_end(_start(commands, decide, f"{root}/checkpoint", mode="append"))
    return latest_batch_of(read_changelog(
        spark, f"{root}/table", "seq bigint, key string, live boolean, user_id bigint"), ["seq"])


def hourly_engagement(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files: int | None = None, lateness: str = "2 hours") -> DataFrame:
    """Hourly view, like and comment counts per post by event time.

    An hour is emitted once the event-time watermark (latest ``ts`` minus
    ``lateness``) passes its end; events arriving after that are dropped.
    """
    table, ckpt = _paths(spark, "hourly_engagement_stream", out_dir)
    # One event-time watermark serves both the re-delivery check and the hours.
    ev = (read_stream(spark, data_dir, "activity", max_files)
          .select("event_id", "ts", "post_id", event_type().alias("type"))
          .withWatermark("ts", lateness)
          .where(F.col("type").isin("view", "like", "comment") & F.col("post_id").isNotNull())
          .dropDuplicates(["event_id", "ts"]))
    hourly = (ev
              .groupBy(F.window("ts", "1 hour").alias("w"), "post_id")
              .agg(F.count_if(F.col("type") == "view").alias("views"),
                   F.count_if(F.col("type") == "like").alias("likes"),
                   F.count_if(F.col("type") == "comment").alias("comments"))
              .select(F.col("w.start").alias("hour"), "post_id", "views", "likes", "comments"))
    run_to_end(_start(hourly, changelog_sink(table), ckpt, mode="append"))
    return read_changelog(
        spark, table, "hour timestamp, post_id bigint, views bigint, likes bigint, comments bigint"
    ).drop("batch_id")


def activity_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files: int | None = None) -> DataFrame:
    """Validate, normalize and deduplicate raw events; write clean events by day.

    Valid events (payload is a JSON object, type one of the five known ones)
    go to ``events`` partitioned by ``event_date``; the rest go to
    ``quarantine`` with a reason and the raw row.
    """
    root = out_dir or scratch_path(spark, "activity_ingest")
    ckpt = f"{root}/checkpoint"
    ev = read_stream(spark, data_dir, "activity", max_files).dropDuplicates(["event_id"])
    raw = ev.columns
    norm = event_type()
    checked = ev.withColumn("_reason", F.when(~is_json_object("payload"), F.lit("payload_not_json_object"))
        .when(~norm.isin(EVENT_TYPES), F.lit("unknown_type")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("_reason").isNull()).select(
            "event_id", "ts", "user_id", "post_id", event_type().alias("type"), "session_id",
            "received_at", utc_date("ts").alias("event_date"),
            string_field("payload", "q").alias("q"))
        # Contiguous runs of days per task: few files per day, balanced on a hot day.
        n = int(spark.conf.get("spark.sql.shuffle.partitions"))
        write_batch(good.repartitionByRange(n, "event_date", "event_id"), f"{root}/events", batch_id, ["event_date"])
        bad = batch.where(F.col("_reason").isNotNull()).select(
            "event_id", F.col("_reason").alias("reason"),
            F.to_json(F.struct(*raw)).alias("raw_row"))
        write_batch(bad, f"{root}/quarantine", batch_id)
        batch.unpersist()

    q = (checked.writeStream.foreachBatch(write).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    run_to_end(q)
    events = read_changelog(
        spark, f"{root}/events",
        "event_id bigint, ts timestamp, user_id bigint, post_id bigint, type string, "
        "session_id string, received_at timestamp, q string, event_date date")
    return events.select("event_id", "ts", "user_id", "post_id", "type", "session_id",
                         "received_at", "event_date", "q")


def post_update_write_through(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Apply streamed partial post updates to the posts table, then refresh cached summaries.

    Changes may arrive in any order.  Each batch stores its changes, applies
    all stored changes of the posts it touches in time order to the input
    rows, writes those posts, and only then their cache rows (key
    ``post:<id>``, JSON summary, 30-minute expiry from the post's latest
    change).  The updated table is the input with the latest row written for
    each post.  A replayed batch counts once.
    """
    root = out_dir or scratch_path(spark, "post_update_write_through")
    base = read_table(spark, data_dir, "posts")
    changes = read_stream(spark, data_dir, "post_changes", max_files)
    written = StructType([*base.schema.fields, StructField("_last_change", TimestampType())])

    # All changes of a post count, so merging keeps them and only joins their files.
    log = KeyedStore(spark, f"{root}/changes", changes.schema, ["post_id"], lambda rows: rows)
    posts = KeyedStore(spark, f"{root}/posts", written, ["post_id"], latest_rows("post_id"))
    cache = KeyedStore(
        spark, f"{root}/cache", "key string, post_id bigint, value string, written_at timestamp, expires_at timestamp",
        ["post_id"], latest_rows("post_id"))

    def write(batch: DataFrame, batch_id: int) -> None:
        ids = log.add(batch, batch_id).select("post_id").distinct()
        _, touched = apply_partial_updates(base.join(ids, "post_id", "left_semi"), log.rows_of(ids), "post_id", POST_UPDATE_COLUMNS)
        stored = posts.add(touched, batch_id)
        cache.add(stored.select(
            F.concat(F.lit("post:"), F.col("post_id").cast("string")).alias("key"), "post_id",
            F.to_json(F.struct(F.col("post_id").alias("id"), "title")).alias("value"),
            F.col("_last_change").alias("written_at"),
            seconds_after(F.col("_last_change"), 1800).alias("expires_at")), batch_id)

    run_to_end(_start(changes, write, f"{root}/checkpoint", mode="append"))
    out = posts.rows().join(cache.rows().drop("batch_id"), "post_id", "inner")
    return out.select("post_id", "title", "description", "image_url", "slug", "is_published",
                      "updated_at", F.col("written_at").alias("cache_written_at"),
                      F.col("expires_at").alias("cache_expires_at"))


def notifications(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Notify authors of likes and comments on their posts, and commenters of replies.

    Of the likes of one user on one post only the earliest counts; its
    notification replaces one that a later like gave before.  A reply may arrive
    before the comment it answers: replies are kept by their parent, and notify
    once both are there.  Nobody is notified of their own actions, and unknown
    posts and parents notify nobody.
    """
    root = out_dir or scratch_path(spark, "notifications_stream")
    authors = read_table(spark, data_dir, "posts").select("post_id", F.col("user_id").alias("recipient_id"))
    told = "kind string, source_id bigint, recipient_id bigint, actor_id bigint, post_id bigint, created_at timestamp"

    def notices(rows: DataFrame, kind: str, source: str) -> DataFrame:
        return rows.where(F.col("user_id") != F.col("recipient_id")).select(
            F.lit(kind).alias("kind"), F.col(source).alias("source_id"), "recipient_id", F.col("user_id").alias("actor_id"), "post_id", "created_at")

    first = read_stream(spark, data_dir, "likes", max_files).groupBy("user_id", "post_id").agg(F.min(F.struct(
        F.col("created_at").isNull().alias("_late"), "created_at", "like_id")).alias("_b")).select("user_id", "post_id", "_b.like_id", "_b.created_at")
    liked = KeyedStore(spark, f"{root}/likes", told, ["actor_id", "post_id"], latest_rows("actor_id", "post_id"))
    run_to_end(_start(first, lambda batch, batch_id: liked.add(notices(batch.join(authors, "post_id"), "like", "like_id"), batch_id),
                      f"{root}/checkpoint-likes"))

    comments = read_stream(spark, data_dir, "comments", max_files).select("comment_id", "user_id", "post_id", "parent_comment_id", "created_at")
    writers = KeyedStore(spark, f"{root}/writers", "comment_id bigint, recipient_id bigint", ["comment_id"], latest_rows("comment_id"))
    replies = KeyedStore(spark, f"{root}/replies", comments.schema, ["parent_comment_id"], latest_rows("parent_comment_id", "comment_id"))
    written = KeyedStore(spark, f"{root}/comments", told, ["source_id"], latest_rows("source_id"))

    def notify(batch: DataFrame, batch_id: int) -> None:
        top = F.col("parent_comment_id").isNull()
        new_writers = writers.add(batch.select("comment_id", F.col("user_id").alias("recipient_id")), batch_id)
        new_replies = replies.add(batch.where(~top), batch_id)
        parents = new_writers.select(F.col("comment_id").alias("parent_comment_id"), "recipient_id")
        known = writers.rows_of(new_replies.select(F.col("parent_comment_id").alias("comment_id")), batch_id + 1).select(
            F.col("comment_id").alias("parent_comment_id"), "recipient_id")
        answered = new_replies.join(known, "parent_comment_id").unionByName(
            replies.rows_of(parents, batch_id).join(parents, "parent_comment_id"))
        written.add(notices(batch.where(top).join(authors, "post_id"), "comment", "comment_id").unionByName(
            notices(answered, "reply", "comment_id")), batch_id)

    run_to_end(_start(comments, notify, f"{root}/checkpoint-comments", mode="append"))
    return liked.rows().unionByName(written.rows()).select("kind", "source_id", "recipient_id", "actor_id", "post_id", "created_at")


NOTIFICATIONS_SQL = """
WITH l AS (SELECT DISTINCT ON (user_id, post_id) * FROM likes ORDER BY user_id, post_id, created_at NULLS LAST, like_id),
n AS (
  SELECT 'like' AS kind, like_id AS source_id, p.user_id AS recipient_id, l.user_id AS actor_id, post_id, l.created_at
  FROM l JOIN posts p USING (post_id)
  UNION ALL SELECT 'comment', comment_id, p.user_id, c.user_id, post_id, c.created_at
  FROM comments c JOIN posts p USING (post_id) WHERE parent_comment_id IS NULL
  UNION ALL SELECT 'reply', c.comment_id, p.user_id, c.user_id, c.post_id, c.created_at
  FROM comments c JOIN comments p ON p.comment_id = c.parent_comment_id)
SELECT * FROM n WHERE recipient_id <> actor_id
"""

LIVE_COUNTERS_SQL = """
SELECT post_id,
       CASE WHEN lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) = 'view' THEN 'views'
            ELSE 'likes' END AS metric,
       CAST(COUNT(DISTINCT event_id) AS BIGINT) AS count
FROM activity
WHERE post_id IS NOT NULL
  AND lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) IN ('view', 'like')
GROUP BY ALL
"""

ACTIVITY_INGEST_SQL = """
SELECT DISTINCT event_id, ts, user_id, post_id,
       lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS type, session_id, received_at,
       CAST(ts AS DATE) AS event_date,
       CASE WHEN json_type(payload, '$.q') = 'VARCHAR' THEN json_extract_string(payload, '$.q') END
           AS q
FROM activity
WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
  AND lower(trim(type, ' ' || chr(9) || chr(10) || chr(13)))
      IN ('view', 'like', 'comment', 'login', 'search')
"""

POST_UPDATE_WRITE_THROUGH_SQL = """
WITH u AS (""" + UPDATE_ROWS_SQL + """),
t AS (SELECT post_id, MAX(changed_at) AS cw FROM post_changes GROUP BY post_id)
SELECT u.post_id, u.title, u.description, u.image_url, u.slug, u.is_published, u.updated_at,
       t.cw AS cache_written_at, t.cw + INTERVAL 1800 SECOND AS cache_expires_at
FROM u JOIN t USING (post_id)
"""

# Hours emitted by one run over a fixed table: those that end at or before
# the watermark, the latest event time minus the two-hour allowance.
HOURLY_ENGAGEMENT_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, post_id,
                  lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS t FROM activity),
wm AS (SELECT MAX(ts) - INTERVAL 2 HOUR AS w FROM activity)
SELECT date_trunc('hour', ts) AS hour, post_id,
       CAST(COUNT(*) FILTER (WHERE t = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE t = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE t = 'comment') AS BIGINT) AS comments
FROM e
WHERE post_id IS NOT NULL AND t IN ('view', 'like', 'comment')
  AND date_trunc('hour', ts) + INTERVAL 1 HOUR <= (SELECT w FROM wm)
GROUP BY ALL
"""
