import os

import duckdb
import pytest

import oracle
from inkwell.operators import activity as act
from inkwell.plans import activity as plans

CASES = [("daily_engagement", act.DAILY_ENGAGEMENT_SQL),
         ("post_login_activity", act.POST_LOGIN_ACTIVITY_SQL),
         ("user_visits", act.USER_VISITS_SQL),
         ("user_retention", act.USER_RETENTION_SQL)]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    oracle.assert_same(getattr(plans, name)(spark, d), oracle.duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_estimates_within_bounds(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    norm = "lower(trim(type, ' ' || chr(9) || chr(10) || chr(13)))"
    exact = dict(con.execute(
        f"select post_id, count(distinct user_id) from '{d}/activity.parquet' "
        f"where {norm} = 'view' and post_id is not null group by 1").fetchall())
    got = {r.post_id: r.approx_viewers for r in plans.approx_distinct_viewers(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.1 * exact[p] for p in exact)
    exact = dict(con.execute(f"select cast(ts as date), count(distinct user_id) "
                             f"from '{d}/activity.parquet' group by 1").fetchall())
    got = {r.day: r.approx_users for r in plans.approx_daily_active_users(spark, d).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    views = dict(con.execute(
        f"select post_id, count(distinct event_id) from '{d}/activity.parquet' "
        f"where {norm} = 'view' and post_id is not null group by 1").fetchall())
    n = sum(views.values())
    got = {r.post_id: r.approx_views for r in plans.approx_heavy_posts(spark, d).collect()}
    assert {p for p, v in views.items() if v >= 0.01 * n} <= set(got)
    assert all(views[p] >= 0.005 * n and abs(got[p] - views[p]) <= 0.001 * n for p in got)


def test_like_delay_quantiles_close_to_exact(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    delays = sorted(r[0] for r in con.execute(f"""
        with l as (select user_id, post_id, arg_min(created_at, (created_at is null, created_at,
                   like_id)) c from '{d}/likes.parquet' group by all)
        select (epoch_us(l.c) - epoch_us(p.created_at)) / 1e6 from l
        join '{d}/posts.parquet' p using (post_id)
        where l.c is not null and p.created_at is not null""").fetchall())
    row = plans.approx_like_delay_quantiles(spark, d).first()
    assert row.delays == len(delays)
    import math
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        exact = delays[math.ceil(q * len(delays)) - 1]
        assert abs(got - exact) <= 0.05 * abs(exact)


def test_search_summary_normalizes_case_and_padding(spark):
    import datetime as dt
    from inkwell.sources.tables import SEARCHES
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up searches differing only by case and padding.
    s = spark.createDataFrame([(1, 1, t, " Foo.*"), (2, 2, t, "foo.*\t"), (3, 1, t, "FOO.*"),
                               (4, 1, t, None), (5, 3, t, "")], SEARCHES)
    got = {r.phrase: (r.searches, r.users) for r in act.search_activity_summary(s).collect()}
    assert got == {"foo.*": (3, 2), "": (1, 1)}


@pytest.mark.parametrize("name,sql", [("daily_engagement", act.DAILY_ENGAGEMENT_SQL)])
def test_days_are_utc_whatever_the_session_zone(spark, data_root, name, sql):
    d = os.path.join(data_root, "odd")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        rows = getattr(plans, name)(spark, d).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    want = oracle.rows_of_sql(oracle.duck(d), sql)
    assert sorted((oracle.norm_row(r) for r in rows), key=repr) == want


def test_utc_text_whatever_the_session_zone(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from inkwell.functions.expressions import utc_date, utc_text
    t = dt.datetime(2024, 3, 1, 2, 3, 4, tzinfo=dt.timezone.utc)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        r = spark.createDataFrame([(t,), (None,)], "ts timestamp").select(
            utc_text("ts").alias("s"), utc_date("ts").alias("d")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert r[0].s == "2024-03-01 02:03:04" and str(r[0].d) == "2024-03-01"
    assert r[1].s is None and r[1].d is None
