"""The corpus pipeline's stages on made-up documents with odd rows and columns named like the operators' own."""

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = ("doc_id bigint, text string, source string, lang string, n_chars int, language string, key string, copies int, "
           "found string, row_key string, Language_Score string")
MARKS = ("l", "k", 7, "f", "r", "s")
SYLLABLES = {"aa": "the and ing tion er".split(), "bb": "él qué ción los ñar".split()}


def prose(seed, lang, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, prose(k, lang), f"s{k % 3}", lang) for k, lang in ((k, ("aa", "bb")[k % 2]) for k in range(120))]
    rows += [(200, rows[0][1], "s0", "aa"), (5, prose(900, "aa"), None, None), (201, None, "s0", None), (202, "", None, "aa"),
             (203, "12 34 ...", "s1", "aa"), (None, prose(901, "bb"), "s1", "bb"), (204, "password = abcdefgh12345678 " + prose(902, "aa"), "s2", "aa"),
             (205, "new " + prose(990, "bb"), "s2", "bb")]
    spark.createDataFrame([(*r, 1, *MARKS) for r in rows], COLUMNS).repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, prose(990, "bb", 40)), (2, None)], "item_id int, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_stages_decide_and_keep_all_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {"language identification": {201, 202, 203}, "near-duplicates": {200}, "benchmark decontamination": {205}, "secrets": set()}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, folder)
        assert docs.columns == before.columns
        rows = docs.collect()
        assert {tuple(r)[5:] for r in rows} == {MARKS}
        if name in gone:
            assert Counter(r.doc_id for r in before.collect()) - Counter(r.doc_id for r in rows) == Counter(gone[name])
        if name == "secrets":
            assert next(r.text for r in rows if r.doc_id == 204).startswith("[secret] ")


def test_different_texts_with_one_id_stay(spark, folder):
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert {r.text for r in kept.where("doc_id = 5").collect()} == {prose(5, "bb"), prose(900, "aa")}


def test_stages_take_empty_tables(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], COLUMNS), folder).count() == 0
