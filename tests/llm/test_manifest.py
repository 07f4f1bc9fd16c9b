"""Merkle manifests against trees built in plain Python."""

import hashlib

from pyspark.sql import functions as F

from inkwell.llm.manifest import folded_root, proof_digest, prove, row_digest

ROWS = "doc_id bigint, lang string, text string, row string, proof string, position int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_of(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest(*last[k:k + fanout]) for k in range(0, len(last), fanout)])
    return levels


def siblings(levels, at, fanout):
    found = []
    for level in levels[:-1]:
        first = at - at % fanout
        found.append(("".join(level[first:at]), "".join(level[at + 1:first + fanout])))
        at //= fanout
    return found


def check(spark, rows, fanout):
    docs = spark.createDataFrame([(*r, "x", "y", 7) for r in rows], ROWS).repartition(3)
    leaves = docs.withColumn("leaf", row_digest(F.col("doc_id"), F.col("text")))
    found = prove(leaves, "lang", "doc_id", fanout=fanout).withColumn("folded", folded_root(F.col("leaf"), F.col("proof"))).withColumn(
        "digest", proof_digest(F.col("proof"))).collect()
    groups = {}
    for key, lang, text in rows:
        values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, text)]
        groups.setdefault(lang, []).append((key is not None, key or 0, digest(*values)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: levels_of([leaf for _, _, leaf in sorted(groups[name])], fanout) for name in names}
    top = levels_of([trees[name][-1][0] for name in names], fanout)
    expected = []
    for place, name in enumerate(names):
        for at, leaf in enumerate(trees[name][0]):
            path = siblings(trees[name], at, fanout) + siblings(top, place, fanout)
            expected.append((leaf, trees[name][-1][0], path, digest(*(left + right for left, right in path))))
    assert sorted((r.leaf, r.subroot, [tuple(p) for p in r.proof], r.digest) for r in found) == sorted(expected)
    assert {(r.root, r.folded, r.row, r.position) for r in found} == {(top[-1][0], top[-1][0], "x", 7)}


def test_proofs_match_plain_trees(spark):
    many = [(k, "en", f"text {k}") for k in range(700)]
    odd = [(None, "en", "no id"), (None, None, None), (5, None, ""), (5, None, ""), (5, None, "other"), (1, "", "é"), (1, "é", "one leaf")]
    check(spark, many + odd, 2)
    check(spark, many[:40] + odd, 3)
    check(spark, [(1, None, None)], 2)


def test_a_changed_row_leads_to_another_root(spark):
    docs = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("a").alias("lang"), row_digest(F.col("id")).alias("leaf"))
    received = F.when(F.col("doc_id") == 7, row_digest(F.lit("changed"))).otherwise(F.col("leaf"))
    proven = prove(docs, "lang", "doc_id").where(folded_root(received, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in proven.collect()] == [7]


def test_values_that_run_into_each_other_differ(spark):
    rows = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("abc", None), ("abc", ""), (None, "abc"), ("-", "-"), (None, None)], "a string, b string")
    assert rows.select(row_digest(F.col("a"), F.col("b"))).distinct().count() == 7


def test_empty_table(spark):
    empty = spark.createDataFrame([], ROWS).withColumn("leaf", F.lit("x"))
    assert prove(empty, "lang", "doc_id").count() == 0
