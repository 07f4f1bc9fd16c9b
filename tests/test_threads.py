import os

import duckdb
import pytest

import brute
from fixtures import rows_by_task
from inkwell.operators import threads
from inkwell.sources import Tables
from inkwell.sources.tables import COMMENTS


def _edges(data_dir):
    rows = duckdb.connect().execute(
        f"select comment_id, post_id, parent_comment_id from '{data_dir}/comments.parquet'").fetchall()
    return {c: (p, par) for c, p, par in rows}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tree_and_ancestors_match_walk(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    comments = Tables(spark, d).comments
    edges = _edges(d)
    got = {r[0]: tuple(r) for r in threads.comment_tree(comments).collect()}
    assert got == brute.thread_tree(edges)
    assert set(tuple(r) for r in threads.comment_ancestors(comments).collect()) == brute.ancestors(edges)


def _handmade(spark):
    # Made-up thread shapes: a three-level chain, a parent on another post,
    # a missing parent with a child below it, a two-comment cycle and a tail into it.
    rows = [(1, 1, None), (2, 1, 1), (3, 1, 2), (4, 1, 3),
            (5, 2, 1),
            (6, 1, 999), (7, 1, 6),
            (8, 3, 9), (9, 3, 8), (10, 3, 9)]
    return spark.createDataFrame(
        [(c, 1, p, "x", par, None, None, c % 3 == 0) for c, p, par in rows], COMMENTS), \
        {c: (p, par) for c, p, par in rows}


def test_handmade_shapes(spark):
    df, edges = _handmade(spark)
    got = {r[0]: tuple(r) for r in threads.comment_tree(df).collect()}
    assert got == brute.thread_tree(edges)
    assert got[4][3] == 3 and got[5][4] == "cross_post"
    assert got[7][4] == "orphan" and got[10][4] == "cycle"
    anc = set(tuple(r) for r in threads.comment_ancestors(df).collect())
    assert anc == brute.ancestors(edges)
    assert (8, 9, 1) in anc and (9, 8, 1) in anc and not any(a[0] == a[1] for a in anc)


def test_thread_stats(spark):
    df, edges = _handmade(spark)
    got = {r.comment_id: r for r in threads.comment_thread_stats(df).collect()}
    assert set(got) == {1}
    assert (got[1].thread_size, got[1].max_depth) == (4, 3)
    # comment 3 is flagged deleted (id divisible by 3); 2, 4 and 5 are live
    assert got[1].live_replies == 3


def test_descendants_stop_on_cycles(spark):
    df, _ = _handmade(spark)
    seeds = spark.createDataFrame([(2,), (8,)], "comment_id bigint")
    got = {r[0] for r in threads.descendants(df, seeds).collect()}
    assert got == {2, 3, 4, 8, 9, 10}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_thread_stats_match_walk(spark, data_root, folder):
    import datetime as dt
    from collections import defaultdict
    d = os.path.join(data_root, folder)
    rows = duckdb.connect().execute(
        f"select comment_id, post_id, parent_comment_id, is_deleted, created_at "
        f"from '{d}/comments.parquet'").fetchall()
    edges = {c: (p, par) for c, p, par, _, _ in rows}
    info = {c: (dl, ca) for c, _, _, dl, ca in rows}
    tree = brute.thread_tree(edges)
    members = defaultdict(list)
    for c, v in tree.items():
        if v[4] in ("ok", "cross_post") and v[3] > 0:
            members[v[2]].append(c)

    def utc(t):
        return None if t is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)

    want = set()
    for c, p, par, _, _ in rows:
        if par is None:
            m = members[c]
            times = [info[x][1] for x in m if info[x][1] is not None]
            want.add((c, p, len(m), max((tree[x][3] for x in m), default=0),
                      sum(1 for x in m if info[x][0] is False), utc(max(times, default=None))))
    got = {tuple(r) for r in threads.comment_thread_stats(Tables(spark, d).comments).collect()}
    assert got == want


def test_deep_chain_takes_few_rounds(spark, monkeypatch):
    """A made-up thread of 5,000 levels resolves in about log2(5,000) rounds."""
    rounds = []
    write = threads.materialize
    monkeypatch.setattr(threads, "materialize", lambda df: rounds.append(1) or write(df))
    chain = spark.range(5000).selectExpr(
        "id as comment_id", "1L as post_id", "nullif(id - 1, -1) as parent_comment_id", "false as is_deleted",
        "timestamp '2024-01-01' as created_at")
    deepest = threads.resolve_threads(chain).orderBy("depth", ascending=False).first()
    assert (deepest.comment_id, deepest.root_comment_id, deepest.depth, deepest.status) == (4999, 0, 4999, "ok")
    assert len(rounds) <= 16
    below = threads.descendants(chain, chain.where("comment_id = 1000").select("comment_id"))
    assert below.count() == 4000


def test_ancestors_on_long_cycle(spark):
    """Made-up links: a cycle of seven comments and a tail of three below it."""
    edges = {k: (1, (k + 1) % 7) for k in range(7)} | {7: (1, 0), 8: (1, 7), 9: (1, 8), 10: (1, 10)}
    df = spark.createDataFrame([(c, 1, p, "x", par, None, None, False) for c, (p, par) in edges.items()], COMMENTS)
    assert {tuple(r) for r in threads.comment_ancestors(df).collect()} == brute.ancestors(edges)
    assert {r[0]: tuple(r) for r in threads.comment_tree(df).collect()} == brute.thread_tree(edges)


def test_top_level_comments_do_not_meet_in_one_task(spark):
    """Made-up comments, nine in ten without a parent: they are dealt out by their own id."""
    c = spark.range(4000).selectExpr("id as comment_id", "if(id % 10 = 0, id - 1, null) as parent_comment_id")
    found, sizes = rows_by_task(spark, lambda: threads._with_parent(c))
    assert len(found) == 4000 and sum(r._up is not None for r in found) == 399
    assert max(sizes) < 2000
