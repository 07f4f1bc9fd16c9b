"""Language identification with n-gram language bitmasks.

Training collects each language's typical byte n-grams and stores them in
Bloom filters that are sliced by language: one probe returns a bitmask of all
languages that contain an n-gram.  A document's language is the one whose bit
is set most often, after the hits expected from false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx

#: Bounds of the model: documents it learns from and n-grams it keeps, per language.
TRAINING_DOCS = 2000
NGRAMS = 30_000
NGRAM_BYTES = 4
PROBES = 2
SLOTS = 1 << 19
#: An n-gram is typical of a language unless another language uses it this many times as often.
CONTRAST = 8
UNDETERMINED = "und"

_LETTERS = np.full(256, 32, np.uint8)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Language names, most frequent first, and their Bloom filters: one word of 64 language bits per slot."""

    languages: list[str]
    planes: list[np.ndarray]

    def false_positives(self, language: int) -> float:
        bits = (self.planes[language // 64] >> np.uint64(language % 64)) & np.uint64(1)
        return float(bits.mean()) ** PROBES


def train(labelled: DataFrame, docs_per_language: int = TRAINING_DOCS) -> LanguageModel:
    """Learn from the columns text and lang; rows with a NULL in either are left out.

    At most about ``docs_per_language`` documents of each language are read,
    chosen by a hash of their text; the model's size does not depend on the data.
    """
    labelled = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("docs"))
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.lit(float(1 << 30)) * docs_per_language / F.col("docs")
    sample = labelled.join(F.broadcast(sizes), "lang").where(share).select("text", "lang")
    counted = sample.mapInArrow(_count_ngrams, "lang string, ngram bigint, uses bigint").groupBy("lang", "ngram").agg(
        F.sum("uses").alias("uses"))
    languages = [r[0] for r in sizes.orderBy(F.desc("docs"), "lang").collect()]
    grams = counted.where("uses > 2").groupBy("lang").agg(F.sum("uses").alias("total")).join(counted, "lang").selectExpr(
        "ngram", "lang", "uses / total as rate")
    best = grams.groupBy("ngram").agg(F.max("rate").alias("best"))
    typical = grams.join(best, "ngram").where(F.col("rate") * CONTRAST >= F.col("best"))
    ranked = typical.selectExpr("lang", "ngram", "row_number() over (partition by lang order by rate desc, ngram) as place")
    rows = ranked.where(F.col("place") <= NGRAMS).toPandas()
    planes = [np.zeros(SLOTS, np.uint64) for _ in range(-(-max(1, len(languages)) // 64))]
    for number, language in enumerate(languages):
        for slots in _slots(rows["ngram"][rows["lang"] == language].to_numpy(np.int64).view(np.uint64)):
            planes[number // 64][slots] |= np.uint64(1 << (number % 64))
    return LanguageModel(languages, planes)


def identify(docs: DataFrame, model: LanguageModel, language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add the predicted language and the share of the text's n-grams that it explains (0 to 1).

    The language is ``und`` with a score of 0 if the text is NULL or holds no
    letter, or if the model knows no language.  Ties go to the language with
    more training documents.  Whole texts are read; only ``text`` is looked at.
    """
    rates = np.array([model.false_positives(k) for k in range(len(model.languages))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for texts in tx.slices(batch.column("text")):
                best, share = _judge(texts, model, rates)
                names += [model.languages[k] if k >= 0 else UNDETERMINED for k in best]
                scores.append(share)
            columns = dict(zip(batch.schema.names, batch.columns))
            columns |= {language: pa.array(names, pa.string()),
                        score: pa.array(np.concatenate(scores) if scores else np.zeros(0))}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    added = docs.withColumns({language: F.lit(""), score: F.lit(0.0)})
    return docs.mapInArrow(run, added.schema)


def _ngrams(texts: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All n-grams of a slice, with each row's first and last place among them.

    Letters are lower-cased, everything else becomes one space, and each text
    is read as if it stood between spaces.
    """
    data = _LETTERS[texts.data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)
    data[1:][capital] += 0x20
    data = np.append(np.insert(data, texts.offsets[:-1], 32), [32]).astype(np.uint8)
    bounds = texts.offsets + np.arange(texts.rows + 1)
    keep = np.ones(len(data), bool)
    keep[1:] = (data[1:] != 32) | (data[:-1] != 32)
    keep[bounds] = True
    place = np.cumsum(keep) - 1
    data, bounds = data[keep].astype(np.uint64), place[bounds]
    count = max(0, len(data) - NGRAM_BYTES + 1)
    grams = np.zeros(count, np.uint64)
    for k in range(NGRAM_BYTES):
        grams = (grams << np.uint64(8)) | data[k:k + count]
    first = np.minimum(bounds[:-1], count)
    return grams, first, np.maximum(first, np.minimum(bounds[1:] - NGRAM_BYTES + 2, count))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    mixed = tx.mix(grams + np.uint64(NGRAM_BYTES))
    return [((mixed >> np.uint64(20 * k)) % np.uint64(SLOTS)).astype(np.int64) for k in range(PROBES)]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in tx.slices(batch.column("text")):
            grams, first, last = _ngrams(texts)
            languages = batch.column("lang").slice(texts.first_row, texts.rows).dictionary_encode()
            code = np.full(len(grams), -1)
            for row, language in enumerate(languages.indices.to_numpy()):
                code[first[row]:last[row]] = language
            for number, language in enumerate(languages.dictionary.to_pylist()):
                found, uses = np.unique(grams[code == number], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(found), pa.string()), pa.array(found.view(np.int64)),
                     pa.array(uses.astype(np.int64))], names=["lang", "ngram", "uses"])


def _judge(texts: tx.Texts, model: LanguageModel, rates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    grams, first, last = _ngrams(texts)
    total = np.maximum(last - first, 1)
    best, most = np.full(texts.rows, -1), np.full(texts.rows, -np.inf)
    slots = _slots(grams)
    for number in range(len(model.languages)):
        if number % 64 == 0:
            plane = model.planes[number // 64]
            masks = plane[slots[0]]
            for more in slots[1:]:
                masks &= plane[more]
        hits = np.zeros(len(grams) + 1, np.int64)
        np.cumsum((masks >> np.uint64(number % 64)) & np.uint64(1), out=hits[1:], dtype=np.int64)
        share = ((hits[last] - hits[first]) / total - rates[number]) / max(1 - rates[number], 1e-9)
        better = share > most
        best[better], most[better] = number, share[better]
    ascii_letter = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((_LETTERS[texts.data] > 32) & (texts.data < 128), out=ascii_letter[1:])
    plain = ascii_letter[texts.offsets[1:]] == ascii_letter[texts.offsets[:-1]]
    for row in np.flatnonzero(plain):
        if not any(map(str.isalpha, texts.text(row))):
            best[row] = -1
    most[best < 0] = 0
    return best, np.clip(most, 0, 1)
