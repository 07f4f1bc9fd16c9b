import os
from collections import Counter

import pytest

from inkwell.plans import documents as plans
from inkwell.sources import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_embedded_rows_are_loaded_once_under_new_ids(spark, data_root, tmp_path, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    users = {r.user_id for r in t.users.select("user_id").collect()}
    posts = {r.post_id for r in t.posts.select("post_id").collect()}
    stored = {(r.user_id, r.post_id) for r in t.likes.collect()}
    likes, said = {}, Counter()
    for d in t.post_docs.collect():
        if d._id not in posts:
            continue
        for e in d.likes:
            if e.userId in users and (e.userId, d._id) not in stored:
                likes.setdefault((e.userId, d._id), []).append(e.likedAt)
        for c in d.comments:
            if c.userId in users:
                said[d._id, None, c.userId, c.commentId, c.content, c.createdAt, c.isDeleted] += 1
                for r in c.replies or []:
                    if r.userId in users:
                        said[d._id, c.commentId, r.userId, r.commentId, r.content, r.createdAt, r.isDeleted] += 1
    out = str(tmp_path / "loaded")
    rows = plans.documents_to_tables(spark, t.base_dir, out).collect()
    new_likes = [r for r in rows if r.table_name == "likes"]
    comments = {r.row_id: r for r in rows if r.table_name == "comments"}
    assert {(r.user_id, r.post_id): r.created_at for r in new_likes} == {
        k: min((x for x in v if x), default=None) for k, v in likes.items()} and len(new_likes) == len(likes)
    assert Counter((r.post_id, comments[r.parent_id].source_id if r.parent_id else None, r.user_id, r.source_id, r.content,
                    r.created_at, r.is_deleted) for r in comments.values()) == said
    assert all(r.updated_at for r in comments.values() if r.parent_id)
    for name, table, new in (("likes", t.likes, new_likes), ("comments", t.comments, comments)):
        ids = [r[0] for r in table.select(table.columns[0]).collect()]
        written = spark.read.parquet(f"{out}/{name}")
        assert written.columns == table.columns and written.count() == len(ids) + len(new)
        assert min(r.row_id for r in rows if r.table_name == name) > max(ids)
        assert len({r.row_id for r in rows if r.table_name == name}) == len(new)
