"""License notices located by patience alignment.

Words that occur once in the text and once in a template are anchors.  The
longest run of anchors in the same order in both is kept, and the gaps
between them are aligned the same way.  The share of the template's words
that find a place is the coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx

#: Short notices by which works name their license, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "GPL-3.0": "licensed under the GNU General Public License, version 3",
    "MIT": "Released under the MIT License",
}
_WORD = re.compile(r"\w+(?:[.-]\w+)*")


def known_templates() -> dict[str, list[str]]:
    """The short notices, the full terms and the standard file headers of each license."""
    made = {name: [text] for name, text in NOTICES.items()}
    for file in sorted(resources.files("inkwell.llm").joinpath("terms").iterdir(), key=lambda file: file.name):
        made.setdefault(file.name.removesuffix(".txt").removesuffix(".header"), []).append(file.read_text(encoding="utf-8"))
    return made


class Template:
    """A license text, with the words of which every good enough match holds at least one."""

    def __init__(self, name: str, text: str, least: float) -> None:
        self.name, self.least = name, least
        self.words = [m[0].lower() for m in _WORD.finditer(text)]
        self.counts = Counter(self.words)
        self.needed = next((k for k in range(len(self.words) + 1) if k >= least * len(self.words)), len(self.words) + 1)
        # Long words are rare in other texts.  A match cannot miss all of these, as they fill more places than it may miss.
        self.keys, places = {}, 0
        for word in sorted(self.counts, key=len, reverse=True):
            if places > len(self.words) - self.needed:
                break
            self.keys[word] = (self.words.index(word), len(self.words) - 1 - self.words[::-1].index(word))
            places += self.counts[word]

    def enough(self, counts: Counter) -> bool:
        """Whether a text with these words can hold a match."""
        return sum(min(n, counts[word]) for word, n in self.counts.items() if word in counts) >= self.needed


def find_licenses(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] | None = None,
                  least_coverage: float = 0.9) -> DataFrame:
    """Licenses named or quoted in documents.

    ``docs`` needs doc_id and text; ``templates`` has one or more texts for
    each license, by default ``known_templates()``.  Around the rare words of
    a template the text is aligned with it; ``least_coverage`` of its words
    must find a place.  Returns one row per match: doc_id, license, coverage,
    start and stop (code points).  A match whose words belong to a longer one
    is left out, such as a notice inside a license's header.  Words are
    compared in lower case.  NULL and empty texts give nothing; NULL ids are
    kept; repeated rows give repeated matches.
    """
    templates = known_templates() if templates is None else templates
    split = [Template(name, text, least_coverage) for name, texts in templates.items()
             for text in ([texts] if isinstance(texts, str) else texts)]
    split = [template for template in split if template.words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for texts in tx.slices(batch.column("text")):
                for row in range(texts.rows):
                    matches = _licenses(texts.text(row), split)
                    rows += [texts.first_row + row] * len(matches)
                    found += matches
            columns = list(zip(*found)) or [[]] * 4
            kinds = (pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *[pa.array(x, t) for x, t in zip(columns, kinds)]],
                names=["doc_id", "license", "coverage", "start", "stop"])

    schema = docs.select("doc_id").withColumns({
        "license": F.lit(""), "coverage": F.lit(0.0), "start": F.lit(0).cast("bigint"), "stop": F.lit(0).cast("bigint")}).schema
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _licenses(text: str, templates: Sequence[Template]) -> list[tuple[str, float, int, int]]:
    words = [word.lower() for word in _WORD.findall(text)]
    distinct = set(words)
    sought = [t for t in templates if len(words) >= t.needed and not distinct.isdisjoint(t.keys)]
    counts = Counter(words) if sought else Counter()
    matches = [(t, places) for t in sought if t.enough(counts) for places in _matches(words, t)]
    if not matches:
        return []
    matches.sort(key=lambda match: (-len(match[1]), len(match[0].words)))
    kept: list[tuple[Template, set[int]]] = []
    for template, places in matches:
        if all(len(places & other) < template.least * len(places) for _, other in kept):
            kept.append((template, places))
    spans = [m.span() for m in _WORD.finditer(text)]
    return [(t.name, len(places) / len(t.words), spans[min(places)][0], spans[max(places)][1]) for t, places in kept]


def _matches(words: list[str], template: Template) -> list[set[int]]:
    """The places of the words that each match aligns with the template."""
    made, size = [], len(template.words)
    done = judged = 0
    likely, failed = False, None
    for at, word in enumerate(words):
        if word not in template.keys or at < done:
            continue
        if at >= judged:
            judged = at + size
            likely = template.enough(Counter(words[max(0, at - 2 * size):judged + 2 * size]))
        if not likely:
            continue
        # Twice the template's length leaves room for words put in between.
        first, last = template.keys[word]
        low, high = max(done, at - 2 * last), at + 2 * (size - first)
        # Each word that a window has more than a failed one adds one pair at most.
        if failed and failed[2] + max(0, failed[0] - low) + max(0, high - failed[1]) < template.needed:
            continue
        pairs = align(words[low:high], template.words)
        if len(pairs) < template.needed:
            failed = low, high, len(pairs)
            continue
        places = {low + k for k, _ in pairs}
        if len(pairs) < size:
            # The window may have cut the match off; look again with room on both sides.
            wide = max(done, min(places) - 2 * pairs[0][1])
            again = align(words[wide:max(places) + 1 + 2 * (size - 1 - pairs[-1][1])], template.words)
            if len(again) > len(pairs):
                places = {wide + k for k, _ in again}
        made.append(places)
        done, failed = max(places) + 1, None
    return made


def align(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of equal words at increasing places in both lists, by patience alignment."""
    once, sought = Counter(text), Counter(template)
    place = {word: k for k, word in enumerate(text) if once[word] == 1}
    anchors = [(place[word], k) for k, word in enumerate(template) if sought[word] == 1 and word in place]
    anchors = _longest_increasing(anchors)
    if not anchors:
        same = 0
        while same < min(len(text), len(template)) and text[same] == template[same]:
            same += 1
        return [(k, k) for k in range(same)]
    pairs, a, b = [], 0, 0
    for i, k in [*anchors, (len(text), len(template))]:
        if i > a and k > b:
            pairs += [(a + x, b + y) for x, y in align(text[a:i], template[b:k])]
        if i < len(text):
            pairs.append((i, k))
        a, b = i + 1, k + 1
    return pairs


def _longest_increasing(anchors: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of anchors whose places in the text increase, by patience sorting."""
    tops, piles, back = [], [], {}
    for anchor in anchors:
        pile = bisect_left(tops, anchor[0])
        tops[pile:pile + 1], piles[pile:pile + 1] = [anchor[0]], [anchor]
        back[anchor] = piles[pile - 1] if pile else None
    chain, last = [], piles[-1] if piles else None
    while last:
        chain.append(last)
        last = back[last]
    return chain[::-1]
