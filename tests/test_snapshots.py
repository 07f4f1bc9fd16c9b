"""The document snapshots that change jobs write, read back and compared with what they report."""

import os
from collections import Counter

from inkwell.plans import documents, mutations
from inkwell.sources import Tables


def _replies(docs):
    return Counter((d._id, c.commentId, r.userId, r.content, r.createdAt) for d in docs.collect() for c in d.comments
                   for r in c.replies or [])


def test_added_replies_are_in_the_snapshot(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    out = str(tmp_path / "docs")
    applied = {r.comment_id for r in mutations.add_replies(spark, t.base_dir, out).where("applied").collect()}
    added = _replies(spark.read.parquet(out))
    added.subtract(_replies(t.post_docs))
    want = Counter((c.post_id, c.parent_comment_id, c.user_id, c.content or "", c.created_at) for c in t.comments.collect()
                   if c.comment_id in applied)
    assert +added == want and not -added


def test_repaired_counters_equal_the_arrays(spark, data_root, tmp_path):
    t = Tables(spark, os.path.join(data_root, "odd"))
    out = str(tmp_path / "docs")
    assert documents.stats_reconcile(spark, t.base_dir, out).count() > 0
    repaired = {d._id: d for d in spark.read.parquet(out).collect()}
    stored = {d._id: d for d in t.post_docs.collect()}
    assert set(repaired) == set(stored)
    for key, d in repaired.items():
        live = sum(c.isDeleted is False for c in d.comments) + sum(
            r.isDeleted is False for c in d.comments for r in c.replies or [])
        assert (d.stats.likeCount, d.stats.commentCount) == (len({e.userId for e in d.likes}), live)
        assert d.likes == stored[key].likes and d.stats.viewCount == stored[key].stats.viewCount
