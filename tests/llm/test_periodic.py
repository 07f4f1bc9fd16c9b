"""Periodic runs against a search over all periods and places."""

import random
import time

from inkwell.llm.periodic import find_runs, runs_of, summarize_runs


def all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at - start + period >= max(least, 2 * period):
                found.setdefault((start, at - start + period), period)
            at += at == start
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng):
    words = [b"%d" % rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(140))]
    for _ in range(rng.randrange(4) if len(words) > 5 else 0):
        start, period = rng.randrange(len(words)), rng.randrange(1, 1 + len(words) // 3)
        for k in range(start + period, rng.randrange(start, len(words)) + 1):
            words[k] = words[k - period]
    return words


def test_runs_match_a_search_over_all_periods():
    rng = random.Random(3)
    for _ in range(1500):
        words, least = looping(rng), rng.choice([12, 12, 2, 7, 20])
        assert [tuple(r) for r in runs_of(words, least).tolist()] == all_runs(words, least)


def test_documents_keep_the_first_period_of_each_run(spark):
    loop = "one two three " * 5
    rows = [(1, f"start\n{loop} end", "x"), (2, "nothing repeats here", "x"), (3, None, "x"), (4, "", "x"), (None, "é " * 12, "x"),
            (1, "é " * 11, "x"), (1, "é " * 11, "x")]
    found = find_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string").repartition(2))
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(run) for run in r.runs]) for r in found.collect())
    short = " ".join("é" * 11)
    assert got == sorted([(0, "é", [(0, 12, 1)]), (1, "start one two three end", [(1, 15, 3)]), (1, short, []), (1, short, []),
                          (2, "nothing repeats here", []), (3, "", []), (4, "", [])])
    lines = {r.doc_id: r for r in summarize_runs(found).where("n_runs > 0 or doc_id = 3").collect()}
    assert tuple(lines[1])[1:6] == (1, 1, 15, 3, 5000) and tuple(lines[3])[1:6] == (0, None, None, None, None)


def test_time_grows_with_the_text_not_with_its_square():
    def seconds(count):
        started = time.process_time()
        assert runs_of([b"same"] * count).tolist() == [[0, count, 1]]
        return time.process_time() - started

    seconds(1000)
    assert seconds(160_000) < 10 * max(seconds(40_000), 0.02)


def test_empty_table(spark):
    assert summarize_runs(find_runs(spark.createDataFrame([], "doc_id int, text string"))).count() == 0
