"""Secret scan: known patterns, and a battery of randomness tests on other tokens.

Patterns find assignments to words like ``password``, cloud access keys and
long hexadecimal strings.  Any other long token is read in the encoding that
it appears to use, and tested for what a random key would show: symbols
spread evenly (chi-squared), no excess or lack of runs, and no correlation
between neighbours.  Random tokens have evenly spread p-values, ordinary long
words pile up near zero.  Per encoding and length the scan estimates from all
documents how many tokens are random, and reports those above the lowest
p-value at which few enough ordinary words would be reported with them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkwell.llm import text as tx
from inkwell.session import materialize

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_KEYWORDS = (b"passw", b"secret", b"token", b"api", b"akia")

TOKEN_LENGTH = 20
_TOKEN = re.compile(r"[A-Za-z0-9+/_-]{%d,}" % TOKEN_LENGTH)
#: Encodings from the narrowest alphabet to the widest; a token is read in the first that holds all its symbols.
ALPHABETS = (
    "0123456789", "0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
)
LENGTH_CLASSES = 8
FALSE_DISCOVERIES = 0.05
STEPS = 100

_in_token, _in_hex = np.zeros(256, bool), np.zeros(256, bool)
_in_token[[ord(x) for x in ALPHABETS[-1]]] = True
_in_hex[[ord(x) for x in ALPHABETS[1]]] = True

Span = tuple[int, int, int]
SPAN_LIST = "array<struct<start:bigint,stop:bigint,kind:int>>"


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every document.

    ``docs`` needs doc_id and text; NULL reads as an empty text.  Returns one
    row per input row: doc_id, n_assign, n_access, n_hex (matches of the three
    patterns), base_sha256 (of their spans as ``kind:start:end``, by start,
    then kind, joined by commas) and spans (the same list with the tokens that
    look random added).  Positions are code points, ends exclusive.
    """
    found = materialize(docs.select("doc_id", "text").mapInArrow(_scan_batches, docs.select("doc_id").withColumns({
        "n_assign": F.lit(0).cast("bigint"), "n_access": F.lit(0).cast("bigint"), "n_hex": F.lit(0).cast("bigint"),
        "base_sha256": F.lit(""), "base": F.lit(None).cast(SPAN_LIST),
        "tokens": F.lit(None).cast("array<struct<start:bigint,stop:bigint,class:int,p:double>>")}).schema), "credentials")
    least = thresholds(found.select(F.explode("tokens").alias("token")).select("token.class", "token.p"))
    limits = F.array(*[F.lit(least.get(k, 2.0)) for k in range(len(ALPHABETS) * LENGTH_CLASSES)])
    random = F.transform(F.filter("tokens", lambda x: x["p"] >= F.get(limits, x["class"])), lambda x: F.struct(
        x["start"].alias("start"), x["stop"].alias("stop"), F.lit(KINDS.index("random")).alias("kind")))
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform(F.array_sort(F.concat("base", random)), lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"].cast("string"), x["stop"].cast("string")))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"))


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mark``; all rows and columns stay."""
    least = thresholds(docs.select("text").mapInArrow(_test_batches, "class int, p double"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.names.index("text")
            texts = batch.column(place).to_pylist()
            for row, text in _suspects(batch.column(place)):
                base, tokens = find(text)
                spans = base + [(a, b, 3) for a, b, kind, p in tokens if p >= least.get(kind, 2.0)]
                texts[row] = _replaced(text, spans, mark)
            columns = batch.columns
            columns[place] = pa.array(texts, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def thresholds(tests: DataFrame) -> dict[int, float]:
    """Per class of encoding and length (columns class, p) the least p-value of a random token.

    P-values of random tokens are even, so twice their number above one half
    estimates how many there are; the other tokens are ordinary.  The result
    is the lowest limit at which ordinary ones stay under ``FALSE_DISCOVERIES``
    of what is reported.  Only counts in a fixed number of steps leave Spark.
    """
    steps = F.least(F.floor(F.col("p") * STEPS), F.lit(STEPS - 1)).cast("int")
    counts = np.zeros((len(ALPHABETS) * LENGTH_CLASSES, STEPS))
    for kind, step, number in tests.groupBy("class", steps.alias("step")).count().collect():
        counts[kind, step] = number
    least = {}
    for kind in np.flatnonzero(counts.sum(axis=1)):
        random = 2 * counts[kind, STEPS // 2:].sum()
        for step in range(1, STEPS):
            reported = counts[kind, step:].sum()
            if reported and 1 - random * (1 - step / STEPS) / reported <= FALSE_DISCOVERIES:
                least[int(kind)] = step / STEPS
                break
    return least


def find(text: str) -> tuple[list[Span], list[tuple[int, int, int, float]]]:
    """Pattern matches (start, stop, kind), and other long tokens (start, stop, class, p-value)."""
    base = [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    base += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    base += [(m.start(), m.end(), 2) for m in _HEX.finditer(text) if len(m[0]) >= 16]
    base.sort(key=lambda x: (x[0], x[2]))
    tokens, passed, covered = [], 0, 0
    for m in _TOKEN.finditer(text):
        while passed < len(base) and base[passed][0] < m.end():
            covered = max(covered, base[passed][1])
            passed += 1
        if covered <= m.start():
            tokens.append((m.start(), m.end(), *randomness(m[0])))
    return base, tokens


def randomness(token: str) -> tuple[int, float]:
    """The token's class (encoding and length), and the p-value of its being random in that encoding."""
    symbols = set(token)
    encoding = next(k for k, alphabet in enumerate(ALPHABETS) if symbols <= set(alphabet))
    alphabet, count = ALPHABETS[encoding], len(token)
    values = np.array([alphabet.index(x) for x in token], float)
    bins = min(8, len(alphabet))
    expected = np.bincount(np.arange(len(alphabet)) * bins // len(alphabet)) * count / len(alphabet)
    seen = np.bincount((values * bins // len(alphabet)).astype(int), minlength=bins)
    chi = float(((seen - expected) ** 2 / expected).sum()) / (bins - 1)
    spread = 2 / (9 * (bins - 1))
    even = 0.5 * math.erfc((chi ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread))
    upper = values >= len(alphabet) / 2
    high = int(upper.sum())
    low = count - high
    runs = 1 + int((upper[1:] != upper[:-1]).sum())
    mean = 1 + 2 * high * low / count
    variance = (mean - 1) * (mean - 2) / (count - 1)
    ordered = math.erfc(abs(runs - mean) / math.sqrt(2 * variance)) if variance > 0 else 0.0
    off = values - values.mean()
    power = float((off * off).sum())
    serial = float((off[1:] * off[:-1]).sum()) / power + 1 / count if power else 1.0
    linked = math.erfc(abs(serial) * math.sqrt(count / 2))
    # The smallest of three p-values, put back on an even scale.
    together = 1 - (1 - min(even, ordered, linked)) ** 3
    return encoding * LENGTH_CLASSES + min(LENGTH_CLASSES - 1, (count - TOKEN_LENGTH) // 12), together


def _replaced(text: str, spans: list[Span], mark: str) -> str:
    pieces, done = [], 0
    for start, stop, _ in sorted(spans):
        if start >= done:
            pieces += [text[done:start], mark]
        done = max(done, stop)
    return "".join(pieces) + text[done:]


def _suspects(column: pa.Array) -> Iterator[tuple[int, str]]:
    """Rows that may hold a secret: those with a keyword, or a long run of token or hexadecimal symbols."""
    for texts in tx.slices(column):
        rows = set()
        lower = texts.data | np.where((texts.data >= 65) & (texts.data <= 90), 32, 0).astype(np.uint8)
        content = lower.tobytes()
        for word in _KEYWORDS:
            at = content.find(word)
            while at >= 0:
                row = int(np.searchsorted(texts.offsets, at, "right")) - 1
                rows.add(row)
                at = content.find(word, int(texts.offsets[row + 1]))
        for symbols, least in ((_in_token, TOKEN_LENGTH), (_in_hex, 16)):
            inside = np.insert(symbols[texts.data], texts.offsets, False)
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            long = edges[::2][edges[1::2] - edges[::2] >= least]
            rows.update((np.searchsorted(texts.offsets + np.arange(texts.rows + 1), long, "right") - 1).tolist())
        for row in sorted(rows):
            yield texts.first_row + row, texts.text(row)


def _test_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tests = [x[2:] for _, text in _suspects(batch.column("text")) for x in find(text)[1]]
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in tests], pa.int32()),
                                          pa.array([x[1] for x in tests], pa.float64())], names=["class", "p"])


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    nothing = sha256(b"").hexdigest()
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("kind", pa.int32())])
    token = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("class", pa.int32()), ("p", pa.float64())])
    for batch in batches:
        size = batch.num_rows
        counts = np.zeros((3, size), np.int64)
        digests, bases, tokens = [nothing] * size, [[] for _ in range(size)], [[] for _ in range(size)]
        for row, text in _suspects(batch.column("text")):
            base, others = find(text)
            for *_, kind in base:
                counts[kind, row] += 1
            digests[row] = sha256(",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in base).encode()).hexdigest()
            bases[row] = [{"start": a, "stop": b, "kind": k} for a, b, k in base]
            tokens[row] = [{"start": a, "stop": b, "class": k, "p": p} for a, b, k, p in others]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *map(pa.array, counts), pa.array(digests), pa.array(bases, pa.list_(span)),
             pa.array(tokens, pa.list_(token))],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "base", "tokens"])
