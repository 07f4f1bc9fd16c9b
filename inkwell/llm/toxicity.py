"""Toxicity scores from a weighted finite-state grammar of clauses.

Single words do not decide: an automaton finds words that begin like those of
toxic texts, and only the clauses around them are read.  There, transducers
for insults, threats, targets, negation and reported speech are composed: each
reads what the one before it wrote and turns a mark into a more specific one
("not stupid" is denied, "they said he is stupid" is reported, "you are stupid"
is aimed at someone).  The weights of word beginnings and of the final
marks are learned from labelled texts.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.session import materialize

#: Bounds of the model: labelled documents read for each label, and word beginnings kept.
TRAINING_DOCS = 10_000
LEXICON = 5_000
SHORTEST, LONGEST = 3, 10
#: Standard errors taken off a word beginning's log odds, so that rare ones weigh little, and what must be left.
CAUTION = 2.0
LEAST_WEIGHT = 2.0
#: How many word beginnings may enter the lexicon by chance.
CHANCE_ENTRIES = 0.05
LEAST_DOCS = 3
#: Of beginnings whose weights differ by no more than this, the longest is kept.
NEAR_TIE = 0.1

NEGATIONS = frozenset("no not never none isn aren wasn kein keine nicht nie ne pas jamais ni nunca".split())
REPORTS = frozenset("said says called wrote quoted claimed sagte schrieb nannte dit écrit dijo escribió llamó".split())
TARGETS = frozenset("you your yours he him she her they them du dich ihr euch tu te toi vous tú ti usted ustedes".split())
THREATS = frozenset("kill hurt beat destroy shoot stab töten schlagen tuer frapper matar golpear".split())
QUOTES = frozenset('"“”„«»')
#: A negation counts for this many words after it.
NEGATION_REACH = 3

#: Final marks, with the weight each has before anything is learned.
MARKS = {"insult": 1.0, "aimed": 1.5, "threat": 1.5, "denied": 0.3, "reported": 0.5}
BIAS = -3.0

_TOKEN = re.compile(r'[^\W\d_]+|["“”„«»]')
_WORD = re.compile(r"[^\W\d_]+")
_CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass
class ToxicityModel:
    """Weights of word beginnings, and of a constant and the final marks."""

    lexicon: dict[str, float] = field(default_factory=dict)
    weights: np.ndarray = field(default_factory=lambda: np.array([BIAS, *MARKS.values()]))

    def probability(self, features: np.ndarray) -> np.ndarray:
        return _logistic(features @ self.weights)


def train(docs: DataFrame, labels: DataFrame, docs_per_label: int = TRAINING_DOCS) -> ToxicityModel:
    """Learn from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs`` (doc_id, text).

    About ``docs_per_label`` documents of each label are read, chosen by a hash
    of their id; of equal texts with one label, one counts.  Rows with a NULL
    label or text are left out.  Without any labelled text the model knows
    threats only.
    """
    labels = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", "toxic")
    sizes = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, docs_per_label / size).otherwise(share)
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # Bounded by docs_per_label, so it may be broadcast.
    sample = materialize(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").withColumn(
        "half", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int")).dropDuplicates(["text", "toxic"]).select("text", "toxic", "half"), "toxicity")
    counts = materialize(sample.mapInArrow(_count_beginnings, "beginning string, half int, toxic int, docs bigint").groupBy("beginning").agg(*[
        F.coalesce(F.sum(F.when((F.col("half") == h) & (F.col("toxic") == t), F.col("docs"))), F.lit(0)).alias(f"docs{h}{t}")
        for h in (0, 1) for t in (0, 1)]), "toxicity")
    totals = {(r[0], r[1]): r[2] for r in sample.groupBy("half", "toxic").count().collect()}
    # Each half is scored with what the other half taught, so the marks are not weighed by texts already known.
    halves = [ToxicityModel(_lexicon(counts, totals, [1 - half])) for half in (0, 1)]
    seen = _scored(sample.select("text", "toxic", "half"), halves).toPandas()
    model = ToxicityModel(_lexicon(counts, totals, [0, 1]))
    if len(seen):
        label = seen["toxic"].to_numpy(float)
        drawn = {t: max(1, int((label == t).sum())) for t in (0, 1)}
        model.weights = _fit(np.stack(seen["features"].to_numpy()), label,
                             np.array([sizes[int(t)] / drawn[int(t)] for t in label]) * len(label) / sum(sizes.values()))
    return model


def score(docs: DataFrame, model: ToxicityModel, name: str = "score") -> DataFrame:
    """Add the probability (0 to 1) that a text is toxic; whole texts are read.

    A text without toxic clauses, NULL and '' included, gets the probability
    of such texts.  An input column called ``name`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _Grammar(model.lexicon)
        for batch in batches:
            features = np.array([grammar.features(text.as_py() or "") for text in batch.column("text")])
            columns = dict(zip(batch.schema.names, batch.columns))
            columns[name] = pa.array(model.probability(features.reshape(-1, len(MARKS) + 1)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return docs.mapInArrow(run, docs.withColumn(name, F.lit(0.0)).schema)


class _Grammar:
    """The composed transducers, for one lexicon."""

    def __init__(self, lexicon: dict[str, float]) -> None:
        self.lexicon = lexicon
        self.finder = ahocorasick.Automaton()
        for beginning in (*lexicon, *THREATS):
            self.finder.add_word(beginning, len(beginning))
        self.finder.make_automaton()

    def features(self, text: str) -> np.ndarray:
        """A constant and, for each final mark, its joint weight in the text: that of one clause, more for several."""
        total = dict.fromkeys(MARKS, 0.0)
        for clause in self._clauses(text.lower()):
            marks = self._insults_and_threats(clause)
            for transducer in (_aim, _report, _deny):
                marks = transducer(clause, marks)
            for _, mark, weight in marks:
                total[mark] += np.expm1(weight)
        return np.array([1.0, *np.log1p(list(total.values()))])

    def _clauses(self, text: str) -> Iterator[list[str]]:
        """The words and quotation marks of each clause that has a word of the lexicon."""
        places = [end - size + 1 for end, size in self.finder.iter(text) if end < size or not text[end - size].isalpha()]
        if not places:
            return
        ends = [m.start() for m in _CLAUSE_END.finditer(text)]
        for clause in sorted({bisect_left(ends, place) for place in places}):
            low = ends[clause - 1] + 1 if clause else 0
            yield _TOKEN.findall(text, low, ends[clause] if clause < len(ends) else len(text))

    def _insults_and_threats(self, clause: list[str]) -> list[tuple[int, str, float]]:
        marks = []
        for place, word in enumerate(clause):
            weight = max((self.lexicon.get(word[:k], 0.0) for k in range(SHORTEST, min(len(word), LONGEST) + 1)), default=0.0)
            if weight:
                marks.append((place, "insult", weight))
            elif word in THREATS:
                marks.append((place, "threat", 1.0))
        return marks


def _aim(clause: list[str], marks: list[tuple[int, str, float]]) -> list[tuple[int, str, float]]:
    """Insults are aimed if the clause names a target; threats without one are none."""
    if TARGETS.isdisjoint(clause):
        return [m for m in marks if m[1] != "threat"]
    return [(place, "aimed" if mark == "insult" else mark, weight) for place, mark, weight in marks]


def _report(clause: list[str], marks: list[tuple[int, str, float]]) -> list[tuple[int, str, float]]:
    """What follows a verb of saying or a quotation mark is someone else's speech."""
    start = next((k for k, word in enumerate(clause) if word in REPORTS or word in QUOTES), len(clause))
    return [(place, "reported" if place > start else mark, weight) for place, mark, weight in marks]


def _deny(clause: list[str], marks: list[tuple[int, str, float]]) -> list[tuple[int, str, float]]:
    """A negation takes back what stands shortly after it."""
    return [(place, mark if NEGATIONS.isdisjoint(clause[max(0, place - NEGATION_REACH):place]) else "denied", weight)
            for place, mark, weight in marks]


def _count_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each half and label a word beginning occurs."""
    for batch in batches:
        counts: dict[tuple[int, int], Counter] = {}
        for row, (text, toxic, half) in enumerate(zip(*(c.to_pylist() for c in batch.columns)), 1):
            words = set(_WORD.findall(text.lower()))
            counts.setdefault((half, toxic), Counter()).update(
                {word[:k] for word in words for k in range(SHORTEST, min(len(word), LONGEST) + 1)})
            if row == batch.num_rows or sum(map(len, counts.values())) > 1 << 19:
                for (half, toxic), found in counts.items():
                    yield pa.RecordBatch.from_pydict({
                        "beginning": pa.array(found.keys(), pa.string()), "half": pa.array([half] * len(found), pa.int32()),
                        "toxic": pa.array([toxic] * len(found), pa.int32()), "docs": pa.array(found.values(), pa.int64())})
                counts = {}


def _lexicon(counts: DataFrame, totals: dict[tuple[int, int], int], halves: list[int]) -> dict[str, float]:
    """The word beginnings that tell toxic texts best, with their cautious log odds."""
    toxic, clean = (sum((F.col(f"docs{h}{t}") for h in halves), F.lit(0)) + 0.5 for t in (1, 0))
    all_toxic, all_clean = (sum(totals.get((h, t), 0) for h in halves) + 1.0 for t in (1, 0))
    share = all_toxic / (all_toxic + all_clean)
    evidence = toxic * F.log(toxic / (toxic + clean) / share) + clean * F.log(clean / (toxic + clean) / (1 - share))
    weight = F.log(toxic / all_toxic) - F.log(clean / all_clean) - CAUTION * F.sqrt(1 / toxic + 1 / clean)
    tried = counts.where(toxic > LEAST_DOCS)
    least = float(np.log(max(1, tried.count()) / CHANCE_ENTRIES))
    best = tried.select("beginning", weight.alias("weight"), evidence.alias("evidence")).where(
        (F.col("evidence") > least) & (F.col("weight") > LEAST_WEIGHT))
    rows = best.orderBy(F.desc("evidence"), "beginning").limit(LEXICON).collect()
    known = {r.beginning: r.weight for r in rows}
    # Of beginnings that continue each other, one that weighs less only echoes the other.
    echoes = set()
    for beginning, own in known.items():
        for shorter in (beginning[:k] for k in range(SHORTEST, len(beginning))):
            if shorter in known:
                echoes.add(beginning if known[shorter] > own + NEAR_TIE else shorter)
    return {beginning: own for beginning, own in known.items() if beginning not in echoes}


def _scored(sample: DataFrame, models: list[ToxicityModel]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammars = [_Grammar(model.lexicon) for model in models]
        for batch in batches:
            rows = zip(batch.column("text").to_pylist(), batch.column("half").to_pylist())
            features = [grammars[half].features(text) for text, half in rows]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(features, pa.list_(pa.float64()))],
                                             names=["toxic", "features"])

    return sample.mapInArrow(run, "toxic int, features array<double>")


def _logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))


def _fit(features: np.ndarray, label: np.ndarray, importance: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps, held near the weights that marks have before learning."""
    prior = np.array([BIAS, *MARKS.values()])
    weights = prior.copy()
    for _ in range(25):
        expected = _logistic(features @ weights)
        slope = features.T @ (importance * (label - expected)) - (weights - prior)
        curve = (features.T * (importance * expected * (1 - expected))) @ features + np.eye(len(prior))
        weights = weights + np.linalg.solve(curve, slope)
    return weights
