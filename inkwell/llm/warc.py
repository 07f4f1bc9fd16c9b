"""Metadata and plain-text records derived from WARC response records.

For each response the builder makes a ``metadata`` record, with the response's
WARC and HTTP headers and its links as JSON, and a ``conversion`` record with
the page's visible text.  Both name the response in WARC-Refers-To, keep its
target and date, and carry digests of their own blocks; the metadata record
also repeats the payload digest.  Record ids follow from the response's id, so
a rerun writes the same records.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_HIDDEN = re.compile(r"<(!--|(?:script|style|noscript|template|head)\b)", re.I)
_BLOCK = re.compile(r"</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|article|section|nav|header|footer|main|aside|pre|blockquote)\b[^>]*>", re.I)
_TAG = re.compile(r"<[!/?a-zA-Z][^>]*>")
_TITLE = re.compile(r"<title\b[^>]*>", re.I)
_LINK = re.compile(r"<a\b", re.I)
_TARGET = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CHARSET = re.compile(r"charset=\"?([\w-]+)", re.I)
COLUMNS = "record_id string, record_type string, refers_to string, target_uri string, block_digest string, record binary"


def derive_records(responses: DataFrame) -> DataFrame:
    """Two derived records for each response.

    ``responses`` needs ``record``, one uncompressed WARC record per row.
    Returns record_id, record_type, refers_to, target_uri, block_digest and
    record, the derived record's bytes, ready to be written one after another.
    Rows that are NULL, malformed or no responses give nothing; an empty page
    gives records with an empty text; repeated rows give repeated records.
    """
    return responses.select("record").mapInArrow(_derive, COLUMNS)


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields and content of a WARC record or an HTTP message."""
    head, _, content = block.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(k.strip(), v.strip()) for k, _, v in (line.partition(":") for line in lines)], content


def visible_text(page: str) -> str:
    """The page's text without markup: one line per block, whitespace collapsed."""
    page = _without_hidden(page)
    end = page.rfind(">") + 1  # no tag can close behind it, so none is looked for there
    text = unescape(_TAG.sub("", _BLOCK.sub("\n", page[:end])) + page[end:])
    return "\n".join(line for line in (" ".join(x.split()) for x in text.split("\n")) if line)


def links(page: str) -> list[str]:
    """Targets of the page's links, in order."""
    found, at, end, target = [], 0, -1, None
    while opening := _LINK.search(page, at):
        at = opening.end()
        if end < at:
            end = page.find(">", at) % (len(page) + 1)  # an unclosed tag lasts to the end of the page
        if target is None or target.start() < at:
            target = _TARGET.search(page, at)
        if target is None:
            break
        if target.start() < end:  # a quoted target may hold a '>' itself
            found.append(unescape(next(x for x in target.groups() if x is not None)))
            at = target.end()
    return found


def title(page: str) -> str | None:
    """What stands in the first title that is closed."""
    closings = list(re.finditer(r"</title\s*>", page, re.I))
    opening = _TITLE.search(page, 0, closings[-1].start()) if closings else None
    if opening is None:
        return None
    closing = next(c for c in closings if c.start() >= opening.end())
    return " ".join(unescape(page[opening.end():closing.start()]).split())


def _without_hidden(page: str) -> str:
    """The page with a space for each comment, script and other part that is not shown; unclosed ones stay."""
    pieces, done, at, unclosed = [], 0, 0, set()
    while opening := _HIDDEN.search(page, at):
        name, at = opening[1].lower(), opening.end()
        if name in unclosed:
            continue
        closing = re.compile("-->" if name == "!--" else rf"</{name}\s*>", re.I).search(page, at)
        if closing is None:
            unclosed.add(name)
            continue
        pieces += [page[done:opening.start()], " "]
        done = at = closing.end()
    return "".join(pieces) + page[done:]


def body(payload: bytes, fields: list[tuple[str, str]]) -> bytes:
    """An HTTP payload without its transfer and content encodings; what is broken ends it."""
    named = {k.lower(): v.lower() for k, v in fields}
    if "chunked" in named.get("transfer-encoding", ""):
        pieces, at = [], 0
        while (end := payload.find(b"\r\n", at)) >= 0:
            size = payload[at:end].partition(b";")[0].strip()
            if not re.fullmatch(rb"[0-9a-fA-F]{1,15}", size) or int(size, 16) == 0:
                break
            pieces.append(payload[end + 2:end + 2 + int(size, 16)])
            at = end + 4 + int(size, 16)
        payload = b"".join(pieces) if pieces or payload[:1] == b"0" else payload
    if named.get("content-encoding") in ("gzip", "x-gzip", "deflate"):
        unpacked = zlib.decompressobj(wbits=47)  # either gzip's header or zlib's
        try:
            return unpacked.decompress(payload)
        except zlib.error:
            return payload
    return payload


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low in range(0, batch.num_rows, 256):
            made = [row for record in batch.column("record").slice(low, 256) if record.is_valid for row in _records(record.as_py())]
            columns = list(zip(*made)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([*[pa.array(x, pa.string()) for x in columns[:5]], pa.array(columns[5], pa.binary())],
                                             names=[x.split()[0] for x in COLUMNS.split(", ")])


def _records(record: bytes) -> Iterator[tuple]:
    version, fields, block = headers(record)
    source = {k.lower(): v for k, v in fields}
    if not version.startswith("WARC/") or source.get("warc-type") != "response" or "warc-record-id" not in source:
        return
    length = source.get("content-length", "")
    block = block[:int(length)] if length.isdigit() else block
    status, http, payload = headers(block)
    kind = next((v for k, v in http if k.lower() == "content-type"), "")
    named = _CHARSET.search(kind)
    content = body(payload, http)
    try:
        page = content.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = content.decode("utf-8", "replace")
    about = {"warc-headers": fields, "http-status": status, "http-headers": http,
             "payload-digest": source.get("warc-payload-digest", digest(payload)),
             "title": title(page), "links": links(page)}
    contents = (("metadata", "application/json", json.dumps(about, ensure_ascii=False)),
                ("conversion", "text/plain; charset=utf-8", visible_text(page)))
    for name, content_type, text in contents:
        content = text.encode("utf-8", "replace")
        own = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + name)}>"
        head = [("WARC-Type", name), ("WARC-Record-ID", own), ("WARC-Refers-To", source["warc-record-id"]),
                ("WARC-Target-URI", source.get("warc-target-uri")), ("WARC-Date", source.get("warc-date")),
                ("WARC-Block-Digest", digest(content)),
                ("WARC-Payload-Digest", about["payload-digest"] if name == "metadata" else None),
                ("Content-Type", content_type), ("Content-Length", str(len(content)))]
        lines = "\r\n".join(["WARC/1.0", *[f"{k}: {v}" for k, v in head if v is not None]])
        yield (own, name, source["warc-record-id"], source.get("warc-target-uri"), digest(content),
               lines.encode() + b"\r\n\r\n" + content + b"\r\n\r\n")
