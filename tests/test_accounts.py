import os
import unicodedata
from collections import defaultdict

import pytest

from inkwell.operators import accounts
from inkwell.plans import mutations as plans
from inkwell.sources import Tables


def letters(email):
    """The email without case and accents, for the Latin letters that the tables hold."""
    plain = unicodedata.normalize("NFD", email.casefold().replace("ø", "o"))
    return "".join(c for c in plain if not unicodedata.combining(c))


def test_emails_match_by_letters(spark):
    """Made-up addresses that differ by case, accents, composition or spaces."""
    emails = ["Éva@x.org", "éva@X.org", "eva@x.org", "eva @x.org", "bjørn@x", "BJORN@x", "", " ", None, None, "e.va@x.org"]
    users = spark.createDataFrame([(k, e) for k, e in enumerate(emails)], "user_id long, email string").selectExpr(
        "*", "if(user_id = 0, null, timestamp_seconds(100 - user_id)) as created_at")
    assert sorted(map(tuple, accounts.accounts_to_merge(users).collect())) == [(0, 2), (1, 2), (4, 5)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_matches_brute_force(spark, data_root, tmp_path, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    users, posts, comments, likes = (x.toPandas() for x in (
        t.users.selectExpr("user_id", "email", "unix_micros(created_at) at"), t.posts.select("user_id"), t.comments.select("user_id"),
        t.likes.select("user_id", "post_id", "like_id")))
    groups = defaultdict(list)
    for u in users.itertuples():
        if u.email and u.email.strip():
            groups[letters(u.email)].append((u.at != u.at, 0 if u.at != u.at else u.at, u.user_id))
    kept = {k: min(g)[2] for g in groups.values() for _, _, k in g}
    want = set()
    for group in groups.values():
        if len(group) > 1:
            ids = {k for _, _, k in group}
            want.add((min(group)[2], len(ids) - 1, int(posts.user_id.isin(ids).sum()), int(comments.user_id.isin(ids).sum()),
                      likes[likes.user_id.isin(ids)].post_id.nunique()))
    out = str(tmp_path / "merged")
    assert set(map(tuple, plans.account_merge(spark, t.base_dir, out).collect())) == want and want
    pairs = {(r.user_id, r.kept_id) for r in spark.read.parquet(f"{out}/merged").collect()}
    assert pairs == {(k, v) for k, v in kept.items() if k != v}
    left = spark.read.parquet(f"{out}/likes").toPandas()
    assert set(zip(left.user_id, left.post_id)) == {(kept.get(u, u), p) for u, p in zip(likes.user_id, likes.post_id)}
    assert not left.duplicated(["user_id", "post_id"]).any()
    assert spark.read.parquet(f"{out}/users").count() == len(users) - len(pairs)
