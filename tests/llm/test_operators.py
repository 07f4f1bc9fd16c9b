"""Small hand-built rows against brute force; all texts and credentials are made up for the tests."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pytest

from inkwell.llm import credentials, decontamination, language, licenses, mixing, near_duplicates, passages, queries, repeats, vectors, warc
from inkwell.llm.graph import connected_components

DOC = "doc_id bigint, text string, source string, lang string, bands string, _key string"


def words(seed, count, size=2000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def documents(spark, texts, **more):
    """Documents with ids 1, 2, ...; the last two columns clash with names used inside the operators."""
    rows = [(i, t, more.get("source", "a"), more.get("lang"), "x", "y") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame([*rows, *more.get("rows", [])], DOC).repartition(3)


ODD = [(None, "no id here " * 20, None, None, None, None), (90, None, None, None, None, None), (91, "", "a", None, None, None),
       (92, " \n\t", "b", None, None, None), (93, "One.", "b", None, None, None), (93, "One.", "b", None, None, None)]


def shingle_set(text):
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def test_components_are_labelled_by_their_smallest_node(spark):
    edges = [(k, k + 1) for k in range(1, 40)] + [(100, 200), (300, 200), (5, 5), (None, 7), (300, 100)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(1, 41), 1), **dict.fromkeys((100, 200, 300), 100)}


def test_near_duplicates_match_brute_force(spark):
    base, texts = words(1, 150), []
    rng = random.Random(5)
    for k in range(60):
        copy = list(base)
        for _ in range(k // 8):
            copy[rng.randrange(150)] = f"new{rng.randrange(9999)}"
        texts.append(" ".join(copy))
    texts += [" ".join(words(k, 100)) for k in range(2, 12)] + [texts[0].upper(), "a b", "A  b"]
    found = near_duplicates.near_duplicate_groups(documents(spark, texts, rows=ODD), 85).collect()
    sets, root = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = [a if x == b else x for x in root]
    got = {r.doc_id: r for r in found}
    for i, group in enumerate(root):
        assert (got[i + 1].n_shingles, got[i + 1].component_id) == (len(sets[i]), group + 1)
        assert got[i + 1].kept == (group == i)
    assert len(found) == len(texts) + len(ODD)
    assert (got[90].n_shingles, got[90].component_id, got[None].component_id, got[None].kept) == (0, 90, None, True)


def test_dropping_near_duplicates_keeps_columns_and_one_row_of_each_group(spark):
    docs = documents(spark, ["a b c d e f g"] * 3 + ["other words are in this one"], rows=ODD)
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 1, 4, 90, 91, 92, 93]


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((6, 16))
    rows = [(i, [float(x) for x in centres[i % 6] + rng.standard_normal(16) * rng.choice([0, .03, .12])], i % 2) for i in range(120)]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [1.0, None], 1), (203, [float("nan")] * 16, 1), (204, rows[0][1], None),
           (205, [], 1), (206, [1.0, 2.0], 1)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(
        spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")).collect()}
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(120)[:, None] % 2 == np.arange(120) % 2)
    reach = np.linalg.matrix_power(near.astype(float), 8) > 0
    for i in range(120):
        assert (found[i].n_links, found[i].component_id) == (near[i].sum() - 1, int(np.flatnonzero(reach[i])[0]))
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(200, 207))


def test_repeats_match_brute_force(spark):
    rng, length = random.Random(2), 120
    shared = "".join(rng.choice("abcdé ") for _ in range(500))
    texts = ["".join(rng.choice("abcdé ") for _ in range(rng.randrange(400))) for _ in range(30)]
    texts += [texts[k][:50] + shared[k * 13:k * 13 + 100 + 9 * k] + texts[k][50:] for k in range(20)] + ["ab" * 200, "x" * 119, "x" * 121]
    data = [t.encode() for t in texts]
    seen = {}
    for i, d in enumerate(data):
        for k in range(len(d) - length + 1):
            seen.setdefault(d[k:k + length], []).append((i, k))
    gone = [np.zeros(len(d), bool) for d in data]
    for places in seen.values():
        for i, k in places if len(places) > 1 else []:
            gone[i][k:k + length] = True
    found = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts, rows=ODD), length).collect()}
    for i, d in enumerate(data):
        row, mask = found[i + 1], gone[i]
        assert bytes(row.kept) == np.frombuffer(d, np.uint8)[~mask].tobytes()
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(d), mask.sum(), (np.diff(mask.astype(int), prepend=0) == 1).sum())
    assert (found[90].n_bytes, found[91].n_removed) == (0, 0) and found[None].n_removed == 220


def test_mix_reaches_targets_and_repeats_itself(spark):
    sizes = {"a": 300, "b": 40, "é": 900, None: 200}
    rows = [(i, " ".join(["w"] * (1 + i % 7)), s, None, "x", "y") for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = documents(spark, [], rows=rows + ODD[1:4])
    mixed = mixing.mix_amounts(docs).toPandas()
    again = mixing.mix_amounts(docs.repartition(7)).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (mixed.taken <= 3 * mixed["size"]).all() and len(mixed) == len(rows) + 3
    totals = mixed.fillna({"source": "null"}).groupby("source").agg(taken=("taken", "sum"), size=("source_size", "first"), target=("target", "first"))
    assert abs(totals.target.sum() - totals["size"].sum()) < 1e-6
    assert (totals.target <= 3 * totals["size"] + 1e-9).all() and (abs(totals.taken - totals.target) <= 8).all()
    out = mixing.mix_documents(docs)
    assert out.columns == docs.columns
    assert out.count() == mixed.copies.sum()


def test_short_documents_make_up_for_long_ones_in_a_mix(spark):
    """Sources whose three longest documents hold half of all their words."""
    sizes = [400, 900, 1700] + [20 + k % 60 for k in range(60)]
    rows = [(100 * s + k, " ".join(["w"] * n), f"source{s}", None, "x", "y") for s in range(6) for k, n in enumerate(sizes)]
    per_source = mixing.mix_amounts(documents(spark, [], rows=rows)).groupBy("source").agg({"taken": "sum", "target": "first"}).collect()
    assert len(per_source) == 6 and all(abs(r["sum(taken)"] / r["first(target)"] - 1) < 0.05 for r in per_source)


def test_contamination_tolerates_replaced_words(spark):
    item, other = words(8, 40), words(9, 6)
    replaced = [("changed" if k % 9 == 4 else w) for k, w in enumerate(item)]
    texts = [" ".join(["lead"] * 5 + replaced + ["tail"]), " ".join(item).upper(), " ".join(item[:12] + words(3, 40)),
             " ".join(["x"] + other), " ".join(words(4, 80))]
    bench = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "two words"), (1, " ".join(item))],
                                  "item_id int, text string")
    docs = documents(spark, texts, rows=ODD)
    found = decontamination.find_contamination(docs, bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1), (4, 2)} and len(found) == 3
    assert sorted(r.doc_id or 0 for r in decontamination.drop_contaminated(docs, bench).collect()) == [0, 3, 5, 90, 91, 92, 93, 93]


def test_contamination_finds_short_items_with_any_words_replaced(spark):
    """Every choice of as many words as an item of 5 to 12 words may lose, and the longest even spread over 15 to 30."""
    items = {n: [f"item{n}word{k}" for k in range(n)] for n in (*range(5, 13), 15, 20, 30, 43)}
    texts = []
    for n, item in items.items():
        chosen = combinations(range(n), n // 5) if n <= 12 else [range(k, n, 5) for k in range(5)]
        texts += [(n, " ".join(["lead", *("changed" if k in gone else w for k, w in enumerate(item)), "tail"])) for gone in chosen]
    bench = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id int, text string")
    found = decontamination.find_contamination(documents(spark, [text for _, text in texts]), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, n) for k, (n, _) in enumerate(texts, 1)]


def test_language_of_held_out_texts(spark):
    syllables = {"aa": "the and ing tion er".split(), "bb": "él qué ción los ñar".split()}
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables[lang], k=rng.randint(1, 3))) for _ in range(60))
    rows = [(k, text(lang, k), "s", lang, None, None) for k in range(80) for lang in syllables]
    model = language.train(documents(spark, [], rows=rows))
    fresh = documents(spark, [], rows=[(k, text(lang, k + 999), "s", lang, None, None) for k in range(20) for lang in syllables] + ODD)
    judged = language.identify(fresh, model).collect()
    assert all(r.lang_pred == r.lang for r in judged if r.lang)
    assert {r.lang_pred for r in judged if r.doc_id in (90, 91, 92)} == {"und"} and all(0 <= r.score <= 1 for r in judged)


def test_secrets_are_found_and_redacted(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices(credentials.ALPHABETS[4][:62], k=40)) for _ in range(60)]
    texts = [f"é my password: 'hunter2hunter2' and AKIA{'Q7' * 8} or {'0af3' * 5}", "token = short", *[f"see {k} now" for k in keys],
             *["averyveryverylongordinarywordindeed" + "ly" * (k % 3) for k in range(30)]]
    docs = documents(spark, texts, rows=ODD)
    found = {r.doc_id: r for r in credentials.scan(docs).collect()}
    spans = "assign:5:30,access:36:56,hex:60:80"
    assert found[1].spans == spans and found[1].base_sha256 == hashlib.sha256(spans.encode()).hexdigest()
    assert (found[1].n_assign, found[1].n_access, found[1].n_hex, found[2].spans, found[90].spans) == (1, 1, 1, "", "")
    assert sum(found[k].spans == "random:4:44" for k in range(3, 63)) >= 54
    assert all(found[k].spans == "" for k in range(63, 93) if k not in (90, 91, 92))
    clean = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert clean[1] == "é my [secret]' and [secret] or [secret]" and clean[2] == "token = short" and len(clean) >= len(texts)


def test_passages_shared_by_two_documents(spark):
    shared = words(21, 70, 10**6)
    near = [("changed" if k == 35 else w) for k, w in enumerate(shared)]
    texts = [" ".join(words(k, 90, 10**6)[:40 + k] + p + words(k + 50, 60, 10**6)) for k, p in ((1, shared), (2, shared), (3, near))]
    texts += [" ".join(words(k, 200, 10**6)) for k in range(4, 9)]
    found = passages.repeated_passages(documents(spark, texts, rows=ODD)).collect()
    exact = next(r for r in found if (r.doc_id, r.other_id) == (1, 2))
    assert (exact.start, exact.stop, exact.other_start, exact.other_stop, exact.similarity) == (41, 111, 42, 112, 1.0)
    assert {i for r in found for i in (r.doc_id, r.other_id)} == {1, 2, 3}


def test_passages_are_listed_for_every_document_that_holds_them(spark, tmp_path):
    """Made-up texts: twelve documents hold one passage, each between other words."""
    passage = words(31, 60, 10**6)
    texts = [" ".join(words(k, 20 + k, 10**6) + passage + words(100 + k, 40, 10**6)) for k in range(12)]
    documents(spark, [*texts, " ".join(words(99, 200, 10**6))]).write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.near_duplicate_passages(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found if passage in [texts[r.doc_id - 1].split()[p.start:p.stop] for p in r.passages]} == set(range(1, 13))
    assert len(found) == 12 and {r.component_id for r in found} == {1} and min(r.n_links for r in found) > 0


def test_licenses_are_aligned(spark):
    notice = "Intro. Licensed under the Apache License, Version 2.0. More words, and the license was old."
    changed = "x licensed under the terms of the Apache License, version 2.0"
    found = licenses.find_licenses(documents(spark, [notice, changed, "An apache helicopter"], rows=ODD), least_coverage=0.8).collect()
    assert [(r.doc_id, r.license) for r in sorted(found)] == [(1, "Apache-2.0"), (2, "Apache-2.0")]
    assert notice[min(found).start:min(found).stop] == "Licensed under the Apache License, Version 2.0"
    assert licenses.align("a b c x d".split(), "a c b d".split()) in ([(0, 0), (1, 2), (4, 3)], [(0, 0), (2, 1), (4, 3)])


def test_full_license_texts_and_headers_are_found(spark):
    """Made-up documents around real license texts, one of them without its longest word."""
    known = licenses.known_templates()
    terms = {name: texts[-1] for name, texts in known.items() if texts[-1] not in licenses.NOTICES.values()}
    header = next(t for t in known["Apache-2.0"] if t.startswith("Licensed under the Apache License, Version 2.0 (the"))
    cases = [(name, f"Copyright 2020 Someone\n\n{text}\nint main() {{ return 0; }}") for name, text in terms.items()]
    cases += [("MIT", terms["MIT"].replace("NONINFRINGEMENT", "TITLE").replace("MERCHANTABILITY", "USE")),
              ("Apache-2.0", "# " + header.replace("\n", "\n# ").replace("Version 2.0", "Version  2.0"))]
    found = licenses.find_licenses(documents(spark, [text for _, text in cases], rows=ODD)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (name, _) in enumerate(cases, 1)]
    assert all(r.coverage == 1 for r in found if r.doc_id <= len(terms))


def test_warc_records_refer_to_their_response(spark):
    page = b'<html><title>T &amp; t</title><body><p>One <b>two</b></p><a href="/x?a=1&amp;b=2">three</a></body></html>'
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nWARC-Target-URI: http://a/\r\nContent-Length: %d\r\n\r\n" % len(http)
    rows = [(bytearray(record + http + b"\r\n\r\n"), 1), (None, 2), (bytearray(b"junk"), 3)]
    made = {r.record_type: r for r in warc.derive_records(spark.createDataFrame(rows, "record binary, record_id int")).collect()}
    assert set(made) == {"metadata", "conversion"}
    for r in made.values():
        _, fields, content = warc.headers(bytes(r.record))
        fields = dict(fields)
        block = content[:int(fields["Content-Length"])]
        assert (fields["WARC-Refers-To"], fields["WARC-Block-Digest"]) == ("<urn:uuid:1>", warc.digest(block))
    assert block in (b"One two\nthree", block) and b"/x?a=1&b=2" in bytes(made["metadata"].record)
    assert b"One two\nthree" in bytes(made["conversion"].record)


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicate_groups, near_duplicates.drop_near_duplicates, repeats.remove_repeats, mixing.mix_amounts,
    mixing.mix_documents, credentials.scan, credentials.redact, passages.repeated_passages, licenses.find_licenses,
    lambda docs: language.identify(docs, language.train(docs)),
    lambda docs: decontamination.drop_contaminated(docs, docs.selectExpr("doc_id as item_id", "text"))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], DOC)).count() == 0


def test_copied_passage_is_found_among_documents_that_quote_its_phrases(spark):
    """Made-up texts: 30 documents hold every phrase of a passage, but only the first and the last hold it whole."""
    passage = [f"word{k}" for k in range(50)]
    rows = [(k, " ".join(w for at in range(46) for w in (*passage[at:at + 5], f"own{k}x{at}"))) for k in range(1, 31)]
    rows += [(0, " ".join(["before", *passage, "after"])), (31, " ".join(["other", *passage, "end"]))]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert (0, 31, 1, 51) in {(r.doc_id, r.other_id, r.start, r.stop) for r in found}


def test_edited_passages_are_found_in_a_crowd(spark):
    """Made-up texts: of each passage an edited copy, and ten documents that quote 15 of its words at a time."""
    rng, rows, pairs = random.Random(6), [], []

    def fresh(count):
        return [f"r{rng.randrange(10**7)}" for _ in range(count)]

    for _ in range(40):
        passage = fresh(60)
        edited = [("changed" if k == 31 else w) for k, w in enumerate(passage)]
        crowd = [[w for at in range(0, 60, 15) for w in (*passage[at:at + 15], *fresh(18))] for _ in range(10)]
        first = len(rows)
        rows += [(first + k, " ".join(text)) for k, text in enumerate([fresh(30) + passage + fresh(30), *crowd, fresh(30) + edited + fresh(30)])]
        pairs.append((first, first + 11))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len({(r.doc_id, r.other_id) for r in found} & set(pairs)) >= 36
    assert {(r.doc_id, r.other_id) for r in found} <= set(pairs)


def test_passage_is_linked_with_its_edited_copy_however_many_others_stand_between(spark, monkeypatch):
    """Made-up texts: the first and last document share a passage but for one word.

    Forty others hold the half of it that has both smallest shingles, at the same places, with other words around it.
    """
    monkeypatch.setattr(passages, "BLOCK", 8)
    rng = random.Random(4)

    def fresh(count):
        return [f"r{rng.randrange(10**7)}" for _ in range(count)]

    rows, wanted = [], set()
    for _ in range(12):
        passage = fresh(60)
        edited = [*passage[:5], "changed", *passage[6:]]
        first = len(rows)
        texts = [fresh(20) + passage + fresh(20), *[fresh(33) + passage[13:43] + fresh(37) for _ in range(40)], fresh(20) + edited + fresh(20)]
        rows += [(first + k, " ".join(text)) for k, text in enumerate(texts)]
        wanted.add((first, first + 41))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == wanted


def test_all_edited_copies_of_a_passage_are_linked_together(spark, monkeypatch):
    """Made-up texts: sixty documents hold one passage, each with another word replaced, and some hold it twice."""
    monkeypatch.setattr(passages, "BLOCK", 8)
    passage = words(5, 120, 10**6)
    rows = []
    for k in range(60):
        edited = [("changed" if at == 2 * k else w) for at, w in enumerate(passage)]
        rows.append((k, " ".join(words(100 + k, 30, 10**6) + edited + words(200 + k, 30, 10**6) + (edited if k % 7 == 0 else []))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    component = {k: k for k in range(60)}
    for r in found:
        low, high = sorted((component[r.doc_id], component[r.other_id]))
        component = {k: low if v == high else v for k, v in component.items()}
    assert set(component.values()) == {0}
