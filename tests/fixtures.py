"""Small hand-built tables for behaviour tests.

The relational seed below is a small blog: four users, one post each, ten
likes, eight comments and four replies.  Names and texts are made up for
the tests.
"""

from __future__ import annotations

import datetime as dt

from inkwell.sources.tables import COMMENTS, LIKES, POSTS, USERS

T0 = dt.datetime(2025, 6, 27, 21, 54, 8, tzinfo=dt.timezone.utc)

LIKE_PAIRS = [(2, 1), (3, 1), (4, 1), (1, 2), (3, 2), (4, 2), (1, 3), (2, 3), (1, 4), (2, 4)]
COMMENT_PAIRS = [(2, 1), (3, 1), (4, 1), (1, 2), (3, 2), (1, 3), (2, 3), (2, 4)]
REPLIES = [(1, 1, 2), (3, 1, 2), (2, 2, 5), (3, 3, 6)]


def seed(spark):
    """Users 1-4; post n by user n; likes 1-10; comments 1-8; replies 9-12."""
    users = spark.createDataFrame(
        [(i, f"reader{i}", f"reader{i}@example.test", "x" * 20, f"First{i}", f"Last{i}", None,
          None, T0, T0, True) for i in range(1, 5)], USERS)
    posts = spark.createDataFrame(
        [(i, i, f"Post number {i}", f"Body {i}", None, f"post-{i}", T0, T0, True)
         for i in range(1, 5)], POSTS)
    likes = spark.createDataFrame(
        [(i + 1, u, p, T0) for i, (u, p) in enumerate(LIKE_PAIRS)], LIKES)
    rows = [(i + 1, u, p, f"comment {i + 1}", None, T0, T0, False)
            for i, (u, p) in enumerate(COMMENT_PAIRS)]
    rows += [(9 + i, u, p, f"reply {9 + i}", parent, T0, T0, False)
             for i, (u, p, parent) in enumerate(REPLIES)]
    comments = spark.createDataFrame(rows, COMMENTS)
    return users, posts, likes, comments


def rows_by_task(spark, job):
    """The rows of ``job()`` and how many each task returned, with joins by shuffle and partitions as they were dealt."""
    plain = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain}
    try:
        for k, v in plain.items():
            spark.conf.set(k, v)
        parts = job().rdd.glom().collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return [r for part in parts for r in part], [len(part) for part in parts]
