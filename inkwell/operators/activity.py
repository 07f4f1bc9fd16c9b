"""Reports over the client activity stream and the search log.

Raw events carry re-deliveries (identical copies), types with stray case and
spaces, truncated payloads and late arrivals.  Every report deduplicates on
``event_id`` and normalizes the type first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.functions.expressions import EVENT_TYPES, event_type, seconds_after, strip_ws, utc_date
from inkwell.functions.ranking import carry_last, first_per_key, running_sum
from inkwell.operators.keyed import unique_events
from inkwell.session import materialize

# Size of the HLL sketches (log2 of the register count).  Small groups stay
# in the sketch's exact list mode; large ones get a relative standard error
# of about 1.04 / sqrt(2 ** lg_k): 0.8% at 14.
SKETCH_LG_K = 14
# Accuracy parameter of the quantile sketch (rank error about 1 / accuracy).
QUANTILE_ACCURACY = 200_000


def typed_events(activity: DataFrame) -> DataFrame:
    """Unique events with the normalized type, keeping only the five known types.

    Copies are identical, so filtering before deduplication is equivalent and
    shrinks the shuffle.
    """
    ev = activity.withColumn("type", event_type()).where(F.col("type").isin(EVENT_TYPES))
    return unique_events(ev)


def views(activity: DataFrame) -> DataFrame:
    """Distinct view events with a post: ``(event_id, post_id)``."""
    v = activity.where((event_type() == "view") & F.col("post_id").isNotNull())
    return v.select("event_id", "post_id").distinct()


def daily_engagement(activity: DataFrame) -> DataFrame:
    """Per UTC day and event type: events, distinct users and distinct posts."""
    ev = typed_events(activity).select(utc_date("ts").alias("day"), "type", "user_id", "post_id")
    keys = ["day", "type"]
    events = ev.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"))
    users = (ev.select(*keys, "user_id").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("users")))
    posts = (ev.where(F.col("post_id").isNotNull()).select(*keys, "post_id").distinct()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("posts")))
    out = events.join(users, keys, "left").join(posts, keys, "left")
    return out.select("day", "type", F.col("events").cast("bigint"),
                      F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
                      F.coalesce("posts", F.lit(0)).cast("bigint").alias("posts"))


DAILY_ENGAGEMENT_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, post_id,
                  lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS type FROM activity)
SELECT CAST(ts AS DATE) AS day, type, CAST(COUNT(DISTINCT event_id) AS BIGINT) AS events,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts
FROM e WHERE type IN ('view', 'like', 'comment', 'login', 'search') GROUP BY ALL
"""


def search_activity_summary(searches: DataFrame) -> DataFrame:
    """Per normalized phrase (trimmed, lower-cased): searches, users, first and last time."""
    s = searches.where(F.col("phrase").isNotNull()).select(
        F.lower(strip_ws("phrase")).alias("phrase"), "user_id", "searched_at")
    counts = s.groupBy("phrase").agg(
        F.count(F.lit(1)).cast("bigint").alias("searches"),
        F.min("searched_at").alias("first_searched_at"),
        F.max("searched_at").alias("last_searched_at"))
    users = (s.select("phrase", "user_id").distinct()
             .groupBy("phrase").agg(F.count(F.lit(1)).cast("bigint").alias("users")))
    return counts.join(users, "phrase", "inner").select(
        "phrase", "searches", "users", "first_searched_at", "last_searched_at")


def post_login_activity(activity: DataFrame, window_s: int = 3600) -> DataFrame:
    """For each login, the user's other events in ``[login ts, login ts + window)``.

    Counted as a difference of two ranks in the user's event timeline, so a
    very active user never pairs each login with each event.
    """
    ev = unique_events(activity).select("event_id", "user_id", "ts", event_type().alias("type"))
    logins = ev.where(F.col("type") == "login")
    # Query points sort before events at the same instant, so each sees the
    # number of events strictly earlier than the point.
    marks = ev.select("user_id", "ts", F.lit(1).alias("_kind"), F.lit(None).cast("bigint").alias("_q"),
                      F.lit(None).cast("int").alias("_side"))
    starts = logins.select("user_id", "ts", F.lit(0).alias("_kind"), F.col("event_id").alias("_q"),
                           F.lit(0).alias("_side"))
    ends = logins.select("user_id", F.timestamp_add("SECOND", F.lit(window_s), F.col("ts")).alias("ts"),
                         F.lit(0).alias("_kind"), F.col("event_id").alias("_q"),
                         F.lit(1).alias("_side"))
    points = marks.unionByName(starts).unionByName(ends)
    counted = running_sum(points, ["user_id"], [F.col("ts").asc(), F.col("_kind").asc()],
                          F.col("_kind"), "_before")
    q = counted.where(F.col("_kind") == 0).groupBy("_q").agg(
        F.sum(F.when(F.col("_side") == 1, F.col("_before"))).alias("_hi"),
        F.sum(F.when(F.col("_side") == 0, F.col("_before"))).alias("_lo"))
    out = logins.join(q, logins["event_id"] == q["_q"], "inner")
    return out.select("event_id", "user_id", "ts",
                      (F.col("_hi") - F.col("_lo") - 1).cast("bigint").alias("events_within_hour"))


POST_LOGIN_ACTIVITY_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts,
                  lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) AS type FROM activity)
SELECT l.event_id, l.user_id, l.ts,
       CAST((SELECT COUNT(*) FROM e o WHERE o.user_id = l.user_id AND o.event_id <> l.event_id
             AND o.ts >= l.ts AND o.ts < l.ts + INTERVAL 3600 SECOND) AS BIGINT)
           AS events_within_hour
FROM e l WHERE l.type = 'login'
"""


def _distinct_estimate(c: str, lg_k: int):
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_viewers(activity: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct viewers per post, from mergeable HLL sketches.

    Sketches are combined map-side, so re-delivered events and a viral post
    cost nothing extra and no distinct-id shuffle is needed.
    """
    v = activity.where((event_type() == "view") & F.col("post_id").isNotNull())
    return v.groupBy("post_id").agg(_distinct_estimate("user_id", lg_k).alias("approx_viewers"))


def approx_daily_active_users(activity: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day, any event type."""
    return activity.groupBy(utc_date("ts").alias("day")).agg(
        _distinct_estimate("user_id", lg_k).alias("approx_users"))


def approx_heavy_posts(activity: DataFrame, share: float = 0.01) -> DataFrame:
    """Posts drawing at least ``share`` of all view events, with their view counts.

    Per-post counts are combined map-side, so the viral post costs no more
    than any other; the counts reported are exact, well within the error
    the report allows.
    """
    per_post = views(activity).groupBy("post_id").agg(F.count(F.lit(1)).alias("_n")).transform(materialize)
    total = per_post.agg(F.sum("_n")).first()[0] or 0
    return per_post.where(F.col("_n") >= F.lit(share * total)).select(
        "post_id", F.col("_n").cast("double").alias("approx_views"))


def like_delays(likes: DataFrame, posts: DataFrame) -> DataFrame:
    """Seconds from a post's creation to each user's first like of it."""
    first = first_per_key(likes, ["user_id", "post_id"],
                          [F.col("created_at").isNull(), F.col("created_at"), F.col("like_id")],
                          ["created_at"])
    p = posts.select("post_id", F.col("created_at").alias("_posted"))
    both = first.join(p, "post_id", "inner").where(
        F.col("created_at").isNotNull() & F.col("_posted").isNotNull())
    return both.select(((F.unix_micros("created_at") - F.unix_micros("_posted")) / 1e6).alias("delay"))


def approx_like_delay_quantiles(likes: DataFrame, posts: DataFrame,
                                accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of like delays, and the exact number of delays."""
    d = like_delays(likes, posts)
    q = F.percentile_approx("delay", [0.5, 0.9, 0.99], accuracy)
    out = d.agg(q.alias("_q"), F.count(F.lit(1)).cast("bigint").alias("delays"))
    return out.select(F.col("_q")[0].cast("double").alias("p50"),
                      F.col("_q")[1].cast("double").alias("p90"),
                      F.col("_q")[2].cast("double").alias("p99"), "delays")


SEARCH_ACTIVITY_SUMMARY_SQL = """
SELECT lower(trim(phrase, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS phrase,
       CAST(COUNT(*) AS BIGINT) AS searches, CAST(COUNT(DISTINCT user_id) AS BIGINT) AS users,
       MIN(searched_at) AS first_searched_at, MAX(searched_at) AS last_searched_at
FROM searches WHERE phrase IS NOT NULL GROUP BY 1
"""


def user_visits(activity: DataFrame, gap_s: int = 3600) -> DataFrame:
    """Visits: a user's events with less than ``gap_s`` seconds between neighbours, by event time.

    Each visit has its first and last time, its number of events and the
    distinct posts viewed.  Gaps and visit numbers come from balanced sorts,
    so a very active account is spread over many tasks.
    """
    events = unique_events(activity).select(
        "user_id", "ts", "event_id", F.when(event_type() == "view", F.col("post_id")).alias("viewed"))
    order = [F.col("ts").asc(), F.col("event_id").asc()]
    timed = carry_last(events, ["user_id"], order, F.col("ts"), "_before")
    starts = F.col("_before").isNull() | (F.col("ts") >= seconds_after(F.col("_before"), gap_s))
    numbered = running_sum(timed, ["user_id"], order, starts.cast("bigint"), "_visit")
    # One row per visit and post first, so a long visit is combined before it is shuffled.
    by_post = numbered.groupBy("user_id", "_visit", "viewed").agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_n"))
    return by_post.groupBy("user_id", "_visit").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_n").alias("events"),
        F.count("viewed").alias("viewed_posts")).drop("_visit")


USER_VISITS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, ts,
                  CASE WHEN lower(trim(type, ' ' || chr(9) || chr(10) || chr(13))) = 'view' THEN post_id END AS viewed
           FROM activity),
g AS (SELECT *, COALESCE(ts - lag(ts) OVER w >= INTERVAL 3600 SECOND, true) AS starts
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)),
v AS (SELECT *, SUM(starts::INT) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS visit FROM g)
SELECT user_id, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS events, COUNT(DISTINCT viewed) AS viewed_posts
FROM v GROUP BY user_id, visit
"""


def user_retention(activity: DataFrame) -> DataFrame:
    """Of the users first active in each UTC month, how many were active again in each later month."""
    day = utc_date("ts")
    active = activity.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    joined = active.groupBy("user_id").agg(F.min("month").alias("cohort"))
    counts = active.join(joined, "user_id").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("users"))
    sizes = joined.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"), "users", "cohort_users")


USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', CAST(ts AS DATE)) AS m FROM activity),
f AS (SELECT user_id, MIN(m) AS c FROM a GROUP BY user_id)
SELECT CAST(c AS DATE) AS cohort_month, CAST(datediff('month', c, m) AS INTEGER) AS months_later, COUNT(*) AS users,
       (SELECT COUNT(*) FROM f g WHERE g.c = f.c) AS cohort_users
FROM a JOIN f USING (user_id) GROUP BY c, m
"""
