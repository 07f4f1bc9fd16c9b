import os
import random
import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

import brute
import oracle
from fixtures import seed
from inkwell.operators import documents as docs
from inkwell.operators import search
from inkwell.plans import documents as plans
from inkwell.sources import Tables
from inkwell.sources.tables import POST_DOCS, SEARCHES

CASES = [(n, getattr(docs, n.upper() + "_SQL")) for n in (
    "user_documents", "doc_published_feed", "doc_posts_by_author", "post_lookup", "doc_liked_by", "author_stats",
    "trending_posts", "unnest_documents", "stats_reconcile", "docs_tables_diff")]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    d = os.path.join(data_root, folder)
    oracle.assert_same(getattr(plans, name)(spark, d), oracle.duck(d), sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_document_summary_matches_brute_force(spark, data_root, folder, tmp_path):
    d = os.path.join(data_root, folder)
    con = duckdb.connect()
    rows = con.execute(f"select comment_id, post_id, parent_comment_id, is_deleted "
                       f"from '{d}/comments.parquet'").fetchall()
    edges = {c: (p, par) for c, p, par, _ in rows}
    tree = brute.thread_tree(edges)
    tops, reps, live = defaultdict(int), defaultdict(int), defaultdict(int)
    for c, p, par, deleted in rows:
        if par is None:
            tops[p] += 1
            live[p] += deleted is False
        elif tree[c][4] in ("ok", "cross_post") and edges[tree[c][2]][0] == p:
            reps[p] += 1
            live[p] += deleted is False
    likers = brute.group_sets(con.execute(
        f"select post_id, user_id from '{d}/likes.parquet'").fetchall())
    users = dict(con.execute(f"select user_id, username from '{d}/users.parquet'").fetchall())
    want = {(p, u, users[u], len(likers[p]), tops[p], reps[p], live[p], 0, pub)
            for p, u, pub in con.execute(
                f"select post_id, user_id, is_published from '{d}/posts.parquet'").fetchall()
            if u in users}
    out = str(tmp_path / "docs")
    got = {tuple(r) for r in plans.document_store_build(spark, d, out).collect()}
    assert got == want
    written = spark.read.parquet(f"{out}/posts")
    assert written.count() == len(want)
    assert spark.read.schema(POST_DOCS).json(f"{out}/posts_json").count() == len(want)
    # Recounting the written documents gives their stored counters.
    report, _ = docs.stats_reconcile(written)
    assert report.where("drifted").count() == 0


def test_seed_documents_round_trip(spark):
    users, posts, likes, comments = seed(spark)
    built, summary = docs.build_post_documents(users, posts, likes, comments)
    flat = docs.unnest_documents(built)
    assert flat.where("kind = 'like'").count() == 10
    assert flat.where("kind = 'comment'").count() == 8
    assert flat.where("kind = 'reply'").count() == 4
    replies = {(r.comment_id, r.parent_comment_id) for r in flat.where("kind = 'reply'").collect()}
    assert replies == {(9, 2), (10, 2), (11, 5), (12, 6)}
    user_docs = docs.user_documents(users).collect()
    assert all(u.isActive and u.profile.bio == "" and u.profile.avatarUrl == "" for u in user_docs)


def _docs_with_titles(spark, titles):
    rows = [(i + 1, t, "", "", "", (1, "u", "U"), [], [], (0, 0, 0), None, None, pub)
            for i, (t, pub) in enumerate(titles)]
    return spark.createDataFrame(rows, POST_DOCS)


def test_search_edge_cases(spark):
    # Made-up titles and phrases covering regex dots, accents, empty and invalid patterns.
    d = _docs_with_titles(spark, [("abc", True), ("ÉCOLE", True), ("xyz", True),
                                  ("abc draft", False), ("ABXC", None), ("KİLN", True)])
    phrases = ["a.c", "é", "", "(", "[", "kil", "ab.*c"]
    s = spark.createDataFrame([(i, 1, None, p) for i, p in enumerate(phrases + [None])], SEARCHES)
    hits, invalid = docs.search_posts(s, d)
    got = defaultdict(set)
    for r in hits.collect():
        got[r.phrase].add(r._id)
    assert got["a.c"] == {1}
    assert got["é"] == {2}
    assert got[""] == {1, 2, 3, 6}
    assert got["kil"] == {6}
    assert got["ab.*c"] == {1}
    assert {r.phrase for r in invalid.collect()} == {"(", "["}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_matches_scan_of_all_pairs(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    t = Tables(spark, d)
    got = {tuple(r) for r in plans.search_posts(spark, d).collect()}
    pub = t.post_docs.where(F.coalesce("isPublished", F.lit(False))).select("_id", "title")
    ph = t.searches.where("phrase is not null").select("phrase").distinct().where(
        search.is_valid_pattern(F.col("phrase")))
    want = pub.crossJoin(ph).where(F.regexp_like(F.col("title"), search.regex_of(F.col("phrase"))))
    assert got == {tuple(r) for r in want.select("phrase", "_id", "title").collect()}


def test_short_and_literal_free_phrases(spark):
    """Made-up titles and phrases: one or two letters, quantified letters, and patterns without a literal."""
    titles = ["ab", "b", "", "Ba\u017fe", "a b c", "x-ray 9", "\u212Aiwi", "\u00e9t\u00e9"]
    phrases = ["a", "b", "", "A", "ab?", "a.c", "^b$", "a|x", "[xk]", ".", "s", "k", "ki", "9", "a b", "x-", "a+b", "\u00c9", "zz"]
    d = spark.createDataFrame(list(enumerate(titles)), "id bigint, title string")
    p = spark.createDataFrame([(x,) for x in phrases], "phrase string")
    got = {tuple(r) for r in search.match_titles(p, d).select("phrase", "id").collect()}
    want = p.crossJoin(d).where(F.regexp_like(F.col("title"), search.regex_of(F.col("phrase"))))
    assert got == {tuple(r) for r in want.select("phrase", "id").collect()}


def test_alternatives_are_looked_up_by_their_literals(spark):
    """Made-up phrases with groups: what is looked up, and equal results to testing all pairs."""
    rng = random.Random(1)
    parts = ["(?x)", "(?i)", "(?=", "#", "\\Q", "\\x41", "foo", "bar", "x", "(", "(?:", ")", ")?", "|", "[ab]", "\\.", "*", "?", "baz", "é", "{0}"]
    looked_up = {"(foo|bar)baz": [["baz"]], "foo|bar": [["foo"], ["bar"]], "(?:foo|x)": [["foo"], ["x"]], "(foo|bar)?baz|x": [["baz"], ["x"]],
                 "foo|": [], "(?i)": [], "(?=x)foo": [], "\\x41": []}
    phrases = sorted({"".join(rng.choices(parts, k=rng.randrange(1, 8))) for _ in range(1200)} | set(looked_up))
    p = spark.createDataFrame([(x,) for x in phrases], "phrase string").where(search.is_valid_pattern(F.col("phrase"))).persist()
    grams = {r.phrase: r.grams for r in p.select("phrase", search.phrase_grams(F.col("phrase")).alias("grams")).collect()}
    assert {x: grams[x] for x in looked_up} == looked_up
    titles = ["".join(rng.choices(["foo", "bar", "x", "baz", ".", " ", "A", "É"], k=rng.randrange(1, 6))) for _ in range(60)]
    d = spark.createDataFrame(list(enumerate(titles)), "id bigint, title string")
    want = p.crossJoin(d).where(F.regexp_like(F.col("title"), search.regex_of(F.col("phrase"))))
    assert {(r.phrase, r.id) for r in search.match_titles(p, d).collect()} == {(r.phrase, r.id) for r in want.collect()}


def test_long_phrases_are_looked_up_by_long_literals(spark):
    """Made-up phrases: a title has to share more than three letters with a long phrase to be tested against it."""
    want = {"Green": [["green"]], "green tea": [["green te", "reen tea"]], "how to make a kite.*now": [["how to make ", " make a kite", "now"]],
            "marble|tens?": [["marble"], ["ten"]]}
    p = spark.createDataFrame([(x,) for x in want], "phrase string")
    got = {r.phrase: r.grams for r in p.select("phrase", search.phrase_grams(F.col("phrase")).alias("grams")).collect()}
    assert got == want
    d = spark.createDataFrame(list(enumerate(["Green tea", "evergreen  tea", "How to make a kite now", "ten marbles"])), "id bigint, title string")
    found = sorted(tuple(r) for r in search.match_titles(p, d).select("phrase", "id").collect())
    assert found == [("Green", 0), ("Green", 1), ("green tea", 0), ("how to make a kite.*now", 2), ("marble|tens?", 3)]


def test_dots_and_other_alphabets_narrow_what_is_tested(spark):
    """Made-up phrases: one letter and a dot, or letters outside ASCII, are looked up together with what follows."""
    want = {"t.a": "t.a", "g.een": "g.een", "tea\u017e": "tea\u017e", "\u0416\u0410": "\u0436\u0430", "\u03a3\u03b1\u03c2": "\u03c3\u03b1\u03c3"}
    p = spark.createDataFrame([(x,) for x in want], "phrase string")
    got = {r.phrase: r.grams for r in p.select("phrase", search.phrase_grams(F.col("phrase")).alias("grams")).collect()}
    assert all(gram in got[x][0] for x, gram in want.items())
    d = spark.createDataFrame(list(enumerate(["Tea", "GREEN", "TEA\u017d", "\u0436\u0410!", "\u03c3\u0391\u03a3", "tina"])), "id bigint, title string")
    found = {(r.phrase, r.id) for r in search.match_titles(p, d).collect()}
    assert found == {("t.a", 0), ("t.a", 2), ("g.een", 1), ("tea\u017e", 2), ("\u0416\u0410", 3), ("\u03a3\u03b1\u03c2", 4)}


def _shuffles_pairs(found):
    """Whether phrases that met titles are dealt out again by the title's id."""
    plan = found._jdf.queryExecution().executedPlan().toString()
    return bool(re.search(r"hashpartitioning\((phrase#\d+, )?id#", plan))


def test_search_success_counts_matches_where_they_meet(spark):
    """Made-up phrases and titles."""
    p = spark.createDataFrame([("tea",), ("green",)], "phrase string")
    d = spark.createDataFrame([(1, "green tea"), (2, "tea")], "id bigint, title string")
    found = search.match_titles(p, d, literal=True).groupBy("phrase").count()
    assert not _shuffles_pairs(found)
    assert {tuple(r) for r in found.collect()} == {("tea", 2), ("green", 1)}


@pytest.mark.parametrize("literal", [True, False])
def test_many_phrases_are_sent_in_parts_instead_of_shuffling_titles(spark, monkeypatch, literal):
    """Made-up phrases and titles, with far less room for phrases than they take."""
    monkeypatch.setattr(search, "SENT_CHARS", 100)
    phrases, titles = ["tea", "green", "een t", "a", "kite", "none", ""], ["green tea", "tea", "Kites", "x"]
    p = spark.createDataFrame([(x,) for x in phrases], "phrase string")
    found = search.match_titles(p, spark.createDataFrame(list(enumerate(titles)), "id bigint, title string"), literal)
    assert "hashpartitioning(gram" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.phrase, r.id) for r in found.collect()) == sorted((x, k) for x in phrases for k, t in enumerate(titles) if x in t.lower())


def test_literal_phrases_stand_for_themselves(spark):
    """Made-up titles and phrases full of pattern characters."""
    titles = ["C++ tips", "c tips", "(Draft) one", "draft", r"a\Eb", "a.b", "axb", "", "50% [new]"]
    phrases = ["c++", "(draft)", "(", r"\E", r"a\e", ".", "a.b", "[NEW]", "", "+", "x"]
    d = spark.createDataFrame(list(enumerate(titles)), "id bigint, title string")
    p = spark.createDataFrame([(x,) for x in phrases], "phrase string")
    got = {(r.phrase, r.id) for r in search.match_titles(p, d, literal=True).collect()}
    assert got == {(x, k) for x in phrases for k, t in enumerate(titles) if x.lower() in t.lower()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_adding_posts_keeps_documents_and_is_repeatable(spark, data_root, folder, tmp_path):
    d, out = os.path.join(data_root, folder), str(tmp_path / "posts")
    added = plans.add_posts(spark, d, out)
    oracle.assert_same(added, oracle.duck(d), docs.NEW_POST_DOCUMENTS_SQL)
    before, after = spark.read.parquet(os.path.join(d, "post_docs.parquet")), spark.read.parquet(out)
    assert after.count() == before.count() + added.count()
    assert before.select(F.xxhash64(*before.columns)).subtract(after.select(F.xxhash64(*before.columns))).isEmpty()
    tables = [spark.read.parquet(os.path.join(d, f"{t}.parquet")) for t in ("posts", "users")]
    assert docs.new_post_documents(after, *tables).isEmpty()
