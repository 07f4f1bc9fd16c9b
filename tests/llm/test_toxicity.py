"""Toxicity scores of made-up texts; the insults are invented words."""

import random

from inkwell.llm.toxicity import MARKS, ToxicityModel, _Grammar, score, train

DOCS = "doc_id bigint, text string, toxic string, score string"


def made_up(seed, toxic):
    rng = random.Random(seed)
    words = ["".join(rng.choices(["ba", "lo", "mi", "té", "ru"], k=rng.randint(1, 4))) for _ in range(60)]
    for _ in range(rng.randint(2, 4) if toxic else 0):
        words.insert(rng.randrange(60), "grumfl" + rng.choice(["", "er", "ing"]))
    return " ".join(words) + "."


def test_held_out_texts(spark):
    rows = [(k, made_up(k, k % 6 == 0), "a", "b") for k in range(600)]
    odd = [(None, "x", None, None), (900, None, None, None), (901, "", None, None), (901, "", None, None), (902, "GRUMFLER " * 9, None, None)]
    docs = spark.createDataFrame(rows + odd, DOCS).repartition(3)
    labels = [(k, int(k % 6 == 0)) for k in range(400)] + [(900, 1), (901, None), (None, 1), (5000, 1)]
    model = train(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
    found = score(docs, model).collect()
    assert len(found) == len(rows) + len(odd) and all(0 <= r.score <= 1 and r.toxic in ("a", None) for r in found)
    by_id = {r.doc_id: r.score for r in found}
    assert all((by_id[k] >= 0.7) == (k % 6 == 0) for k in range(400, 600))
    assert by_id[902] >= 0.7 and by_id[900] == by_id[901] == by_id[None] < 0.3


def test_clauses_are_read_by_all_transducers():
    grammar = _Grammar({"grumfl": 2.0})

    def marks(text):
        return {mark for mark, value in zip(MARKS, grammar.features(text)[1:]) if value}

    assert marks("What a grumfler.") == {"insult"}
    assert marks("You there. What a grumfler") == {"insult"}
    assert marks("You are a grumfler") == marks("grumfling as they are") == {"aimed"}
    assert marks("I am not a grumfler") == {"denied"}
    assert marks("He said that you are a grumfler") == {"reported"}
    assert marks("I will hurt you") == {"threat"}
    assert marks("It will hurt; you know") == marks("megrumfler") == marks("") == set()


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", "", "")], DOCS)
    model = train(docs, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert model.lexicon == {} and score(docs, model).first().score < 0.3
    assert score(docs.limit(0), ToxicityModel()).count() == 0
