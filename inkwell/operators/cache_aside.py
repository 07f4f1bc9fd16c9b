"""Cache-aside replay over the lookup log.

Each ``get`` of ``post:<id>`` is served from the key's governing write when
that write is live; otherwise the summary is rebuilt from the tables and
cached for 30 minutes, and that rebuilt write governs later lookups.

Replaying this one lookup at a time is sequential per key.  Instead:

1. A logged ``set`` resets a key, so each lookup is tagged with its
   governing ``set`` (a balanced as-of lookup); lookups while that write is
   live are cache hits.
2. The first lookup that finds it expired (or finds no ``set`` at all)
   rebuilds, and from then on only rebuilds govern.  They form a chain: each
   is followed by the next lookup in the log whose time is at least 30
   minutes later.  Clocks may run backwards, but a rebuild is always later
   than every lookup since the chain began, so only such record times can be
   successors, and among them log order is time order.  Every lookup gets a
   pointer to its successor (another balanced as-of lookup), and the chains
   are marked by pointer doubling: ``log2(chain length)`` joins on unique ids.
3. Lookups between rebuilds are hits on the latest rebuild.

No key is ever gathered in one task, however hot.  Like counts of rebuilt
summaries are as-of counts, taken with a balanced running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import seconds_after
from inkwell.functions.payloads import encode
from inkwell.functions.ranking import carry_last, first_per_key, running_max, running_sum
from inkwell.operators.keyed import POST_KEY
from inkwell.session import materialize

REBUILD_TTL_S = 1800


def _governed_gets(cache_ops: DataFrame, posts: DataFrame) -> DataFrame:
    rel = cache_ops.where(F.col("op").isin("set", "get") & F.col("key").rlike(POST_KEY)).select(
        "seq", "ts", "op", "key", "ttl_s", "value")
    write = F.when(F.col("op") == "set", F.struct("seq", "ts", "ttl_s", "value"))
    gets = carry_last(rel, ["key"], [F.col("seq").asc()], write, "_w").where(F.col("op") == "get")
    gets = gets.withColumn("post_id", F.expr("substring(key, 6)").try_cast("bigint"))
    known = posts.select("post_id", F.lit(True).alias("has_post"))
    gets = gets.join(known, "post_id", "left").select(
        "seq", "key", "ts", "post_id", F.coalesce("has_post", F.lit(False)).alias("has_post"),
        F.coalesce(F.col("_w.seq"), F.lit(-1)).alias("segment"),
        F.col("_w.ts").alias("w_ts"), F.col("_w.ttl_s").alias("w_ttl"),
        F.col("_w.value").alias("w_value"))
    set_live = F.col("w_ts").isNotNull() & (
        F.col("w_ttl").isNull() | (F.col("ts") < seconds_after(F.col("w_ts"), F.col("w_ttl"))))
    return gets.withColumn("_set_live", set_live).transform(materialize)


def _successors(chain: DataFrame, ttl: int | str = REBUILD_TTL_S) -> DataFrame:
    """``(seq, _next)``: the first record of the same segment at least ``ttl`` seconds later (a number or a column)."""
    keys = ["key", "segment"]
    latest = running_max(chain, keys, [F.col("seq").asc()], F.col("ts"), "_latest")
    gets = latest.where(F.col("ts") == F.col("_latest")).select(*keys, F.col("ts").alias("_t"), F.lit(1).alias("_kind"), "seq")
    probes = chain.select(*keys, seconds_after(F.col("ts"), ttl).alias("_t"),
                          F.lit(0).alias("_kind"), "seq")
    # Walking backwards in time, the last lookup seen before a probe is the
    # earliest one at or after the probe's time.
    order = [F.col("_t").desc(), F.col("_kind").desc(), F.col("seq").desc()]
    found = carry_last(gets.unionByName(probes), keys, order,
                       F.when(F.col("_kind") == 1, F.col("seq")), "_next")
    return found.where(F.col("_kind") == 0).select("seq", "_next")


def _chain_members(starts: DataFrame, jumps: DataFrame) -> DataFrame:
    """All lookups reachable from ``starts`` (column ``seq``) along ``jumps`` (seq -> _next).

    Pointer doubling: after round k the marked set holds the first 2**k
    members of every chain and ``jumps`` points 2**k steps ahead.
    """
    marked = starts.select("seq").transform(materialize)
    jump = jumps.select("seq", F.col("_next").alias("_j")).transform(materialize)
    while True:
        reached = (marked.join(jump, "seq", "inner").where(F.col("_j").isNotNull())
                   .select(F.col("_j").alias("seq")).join(marked, "seq", "left_anti"))
        reached = reached.transform(materialize)
        if reached.isEmpty():
            return marked
        # Each piece is already materialized, so the union adds no recomputation.
        marked = marked.unionByName(reached)
        twice = jump.alias("a").join(jump.alias("b"), F.col("a._j") == F.col("b.seq"), "left")
        jump = twice.select(F.col("a.seq").alias("seq"), F.col("b._j").alias("_j")).transform(
            materialize)


def snapshot_refresh(cache_ops: DataFrame, posts: DataFrame, likes: DataFrame) -> dict[str, DataFrame]:
    """Serve every post lookup from the cache or a rebuild.

    Returns ``served`` (seq, key, post_id, source, title, likes, expires_at)
    and ``rebuilt`` (the summaries written back: key, post_id, title, likes,
    written_at, expires_at).
    """
    gets = _governed_gets(cache_ops, posts)
    starts = gets.where(~F.col("_set_live") & F.col("has_post")).groupBy("key", "segment").agg(
        F.min("seq").alias("seq")).transform(materialize)
    gets = gets.join(starts.withColumnRenamed("seq", "_start"), ["key", "segment"], "left").withColumn(
        "_rebuilt", F.coalesce(F.col("seq") >= F.col("_start"), F.lit(False))).transform(materialize)
    chain = gets.where("_rebuilt")
    rebuild_seqs = _chain_members(starts, _successors(chain))
    flagged = chain.join(rebuild_seqs.withColumn("_rebuild", F.lit(True)), "seq", "left").withColumn(
        "_rebuild", F.coalesce("_rebuild", F.lit(False)))
    served_by = carry_last(flagged, ["key", "segment"], [F.col("seq").asc()],
                           F.when(F.col("_rebuild"), F.col("ts")), "_r_ts", include_current=True)
    chain_out = served_by.select(
        "seq", "key", "post_id",
        F.when(F.col("_rebuild"), F.lit("rebuilt")).otherwise(F.lit("cache")).alias("source"),
        F.col("_r_ts").alias("written_at"))

    # Like counts as of each rebuild: distinct likers whose first like is not later.
    points = chain_out.where(F.col("source") == "rebuilt").select("key", "post_id", "written_at").distinct()
    firsts = first_per_key(likes, ["post_id", "user_id"],
                           [F.col("created_at").isNull(), F.col("created_at")], ["created_at"])
    marks = (firsts.where(F.col("created_at").isNotNull()).select(
        "post_id", F.col("created_at").alias("t"), F.lit(0).alias("_kind"))
             .join(points.select("post_id").distinct(), "post_id", "left_semi")
             .unionByName(points.select("post_id", F.col("written_at").alias("t"),
                                        F.lit(1).alias("_kind"))))
    counted = running_sum(marks, ["post_id"], [F.col("t").asc(), F.col("_kind").asc()],
                          (F.col("_kind") == 0).cast("long"), "_likes")
    at_rebuild = counted.where(F.col("_kind") == 1).select(
        "post_id", F.col("t").alias("written_at"), F.col("_likes").alias("_rlikes")).distinct()
    titles = posts.select("post_id", F.col("title").alias("_ptitle"))
    rebuilt = (points.join(titles, "post_id", "left").join(at_rebuild, ["post_id", "written_at"], "left")
               .select("key", "post_id", F.col("_ptitle").alias("title"),
                       F.col("_rlikes").cast("bigint").alias("likes"), "written_at",
                       seconds_after(F.col("written_at"), REBUILD_TTL_S).alias("expires_at")))
    rebuilt = rebuilt.transform(materialize)

    from_chain = chain_out.join(
        rebuilt.select("key", "written_at", "title", "likes", "expires_at"), ["key", "written_at"],
        "left").select("seq", "key", "post_id", "source", "title", "likes", "expires_at")
    from_set = gets.where(F.col("_set_live") & ~F.col("_rebuilt")).select(
        "seq", "key", "post_id", F.lit("cache").alias("source"),
        F.get_json_object("w_value", "$.title").alias("title"),
        F.get_json_object("w_value", "$.likes").try_cast("bigint").alias("likes"),
        seconds_after(F.col("w_ts"), F.col("w_ttl")).alias("expires_at"))
    missing = gets.where(~F.col("_set_live") & ~F.col("has_post")).select(
        "seq", "key", "post_id", F.lit("missing").alias("source"),
        F.lit(None).cast("string").alias("title"), F.lit(None).cast("bigint").alias("likes"),
        F.lit(None).cast("timestamp").alias("expires_at"))
    served = from_set.unionByName(from_chain).unionByName(missing)
    return {"served": served, "rebuilt": rebuilt}


def governing_writes(cache_ops: DataFrame, served: DataFrame) -> DataFrame:
    """The write that governs each post key after the log's last lookup, as a ``set`` row of the log.

    Replaying later commands behind these rows serves them as a replay of the
    whole log does, so the earlier commands need not be read again.
    """
    columns = ["seq", "ts", "op", "key", "value", "ttl_s"]
    logged = cache_ops.where((F.col("op") == "set") & F.col("key").rlike(POST_KEY)).select(*columns)
    rebuilt = served.where(F.col("source") == "rebuilt").select(
        "seq", seconds_after("expires_at", -REBUILD_TTL_S).alias("ts"), F.lit("set").alias("op"), "key",
        encode(F.struct(F.col("post_id").alias("id"), "title", "likes")).alias("value"),
        F.lit(REBUILD_TTL_S).cast("bigint").alias("ttl_s"))
    last = logged.unionByName(rebuilt).groupBy("key").agg(F.max_by(F.struct(*[c for c in columns if c != "key"]), "seq").alias("_w"))
    return last.select("key", "_w.*")


def cache_lifetimes(cache_ops: DataFrame, post_changes: DataFrame, likes: DataFrame,
                    lifetimes: Sequence[int] = (900, 1800, 3600)) -> DataFrame:
    """What each lifetime of cached post summaries, in seconds, would have given: lookups, hits and outdated hits.

    The log is replayed once for each lifetime, starting with an empty cache: a
    ``set`` writes the entry, a lookup hits an entry younger than the lifetime
    and otherwise writes it anew.  A hit is outdated if the post was changed or
    liked after the entry was written and not after the lookup.
    """
    ops = cache_ops.where(F.col("op").isin("set", "get") & F.col("key").rlike(POST_KEY)).select("seq", "ts", "op", "key")
    choices = F.array(*[F.lit(s).cast("bigint") for s in lifetimes])
    # Each lifetime gets its own copy of the log, numbered apart.
    runs = ops.select("*", F.posexplode(choices).alias("_run", "lifetime_s")).withColumn("seq", F.col("seq") * len(lifetimes) + F.col("_run"))
    runs = carry_last(runs, ["key", "lifetime_s"], [F.col("seq").asc()], F.when(F.col("op") == "set", F.col("seq")), "segment", include_current=True)
    runs = runs.withColumn("segment", F.coalesce("segment", -1 - F.col("_run"))).drop("_run").transform(materialize)
    # The first command after each set, or that set itself, writes; so does whatever comes a lifetime after a write.
    starts = runs.groupBy("key", "segment").agg(F.min("seq").alias("seq"))
    writes = _chain_members(starts, _successors(runs, "lifetime_s")).withColumn("_writes", F.lit(True))
    replayed = carry_last(runs.join(writes, "seq", "left"), ["key", "segment"], [F.col("seq").asc()], F.when(F.col("_writes"), F.col("ts")), "_written")
    gets = replayed.where(F.col("op") == "get").select(
        "lifetime_s", F.expr("substring(key, 6)").try_cast("bigint").alias("post_id"), "ts", F.col("_writes").isNull().alias("_hit"), "_written")

    changed = post_changes.select("post_id", F.col("changed_at").alias("ts")).unionByName(likes.select("post_id", F.col("created_at").alias("ts")))
    events = changed.where("ts is not null and post_id is not null").distinct().withColumn("_change", F.col("ts"))
    seen = carry_last(gets.unionByName(events, allowMissingColumns=True), ["post_id"],
                      [F.col("ts").asc(), F.col("_change").isNull().asc()], F.col("_change"), "_changed")
    totals = seen.where("lifetime_s is not null").groupBy("lifetime_s").agg(
        F.count(F.lit(1)).alias("lookups"), F.count_if("_hit").alias("hits"),
        F.count_if(F.col("_hit") & (F.col("_changed") > F.col("_written"))).alias("outdated_hits"))
    every = cache_ops.sparkSession.range(1).select(F.explode(choices).alias("lifetime_s"))
    return every.join(totals, "lifetime_s", "left").na.fill(0)


CACHE_LIFETIMES_SQL = """
WITH RECURSIVE
e AS (SELECT key, seq, ts, op, row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
      FROM cache_ops WHERE op IN ('set', 'get') AND regexp_full_match(key, 'post:[0-9]+')),
lifetimes AS (SELECT unnest([900, 1800, 3600]) AS s),
walk(s, key, rn, ts, op, hit, written, used) AS (
  SELECT s, key, rn, ts, op, false, ts, NULL::TIMESTAMPTZ FROM e, lifetimes WHERE rn = 1
  UNION ALL
  SELECT w.s, n.key, n.rn, n.ts, n.op, n.op = 'get' AND n.ts < w.written + to_seconds(w.s),
         CASE WHEN n.op = 'get' AND n.ts < w.written + to_seconds(w.s) THEN w.written ELSE n.ts END, w.written
  FROM walk w JOIN e n ON n.key = w.key AND n.rn = w.rn + 1),
changes AS (SELECT post_id, changed_at AS t FROM post_changes UNION ALL SELECT post_id, created_at FROM likes),
g AS (SELECT s, hit, hit AND EXISTS (SELECT 1 FROM changes c WHERE c.post_id = TRY_CAST(substr(w.key, 6) AS BIGINT)
                                     AND c.t > w.used AND c.t <= w.ts) AS outdated
      FROM walk w WHERE op = 'get')
SELECT CAST(l.s AS BIGINT) AS lifetime_s, COUNT(g.s) AS lookups, COUNT(*) FILTER (WHERE hit) AS hits,
       COUNT(*) FILTER (WHERE outdated) AS outdated_hits
FROM lifetimes l LEFT JOIN g USING (s) GROUP BY l.s
"""


SNAPSHOT_REFRESH_SQL = """
WITH RECURSIVE
ev AS (
  SELECT key, seq, ts, op, ttl_s, value, TRY_CAST(substr(key, 6) AS BIGINT) AS post_id,
         row_number() OVER (PARTITION BY key ORDER BY seq) AS rn
  FROM cache_ops WHERE op IN ('set', 'get') AND regexp_full_match(key, 'post:[0-9]+')),
e AS (SELECT ev.*, ev.post_id IN (SELECT post_id FROM posts) AS has_post FROM ev),
walk(key, rn, seq, op, post_id, ts, source, w_ts, w_ttl, w_src, w_value) AS (
  SELECT key, rn, seq, op, post_id, ts,
         CASE WHEN op = 'set' THEN NULL WHEN has_post THEN 'rebuilt' ELSE 'missing' END,
         CASE WHEN op = 'set' THEN ts WHEN has_post THEN ts END,
         CASE WHEN op = 'set' THEN ttl_s WHEN has_post THEN 1800 END,
         CASE WHEN op = 'set' THEN 'set' WHEN has_post THEN 'rebuilt' END,
         CASE WHEN op = 'set' THEN value END
  FROM e WHERE rn = 1
  UNION ALL
  SELECT n.key, n.rn, n.seq, n.op, n.post_id, n.ts, x.source,
         CASE WHEN n.op = 'set' THEN n.ts WHEN x.source = 'rebuilt' THEN n.ts ELSE w.w_ts END,
         CASE WHEN n.op = 'set' THEN n.ttl_s WHEN x.source = 'rebuilt' THEN 1800 ELSE w.w_ttl END,
         CASE WHEN n.op = 'set' THEN 'set' WHEN x.source = 'rebuilt' THEN 'rebuilt' ELSE w.w_src END,
         CASE WHEN n.op = 'set' THEN n.value WHEN x.source = 'rebuilt' THEN NULL ELSE w.w_value END
  FROM walk w JOIN e n ON n.key = w.key AND n.rn = w.rn + 1,
  LATERAL (SELECT CASE
      WHEN n.op = 'set' THEN NULL
      WHEN w.w_ts IS NOT NULL AND (w.w_ttl IS NULL OR n.ts < w.w_ts + to_seconds(w.w_ttl))
        THEN 'cache'
      WHEN n.has_post THEN 'rebuilt'
      ELSE 'missing' END AS source) x),
firsts AS (SELECT post_id, user_id, MIN(created_at) AS t FROM likes GROUP BY ALL)
SELECT g.seq, g.key, g.post_id, g.source,
       CASE WHEN g.source = 'missing' THEN NULL WHEN g.w_src = 'set'
            THEN json_extract_string(g.w_value, '$.title') ELSE p.title END AS title,
       CASE WHEN g.source = 'missing' THEN NULL WHEN g.w_src = 'set'
            THEN TRY_CAST(json_extract_string(g.w_value, '$.likes') AS BIGINT)
            ELSE (SELECT COUNT(*) FROM firsts f WHERE f.post_id = g.post_id AND f.t <= g.w_ts)
       END AS likes,
       CASE WHEN g.source <> 'missing' THEN g.w_ts + to_seconds(g.w_ttl) END AS expires_at
FROM walk g LEFT JOIN posts p ON p.post_id = g.post_id
WHERE g.op = 'get'
"""
