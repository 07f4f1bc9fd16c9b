"""Very long and odd single texts: time in proportion to the text, and content encodings."""

import gzip
import random
import time

import pytest

from inkwell.llm import warc
from inkwell.llm.credentials import find


def seconds(run, text):
    started = time.process_time()
    run(text)
    return time.process_time() - started


def read_page(page):
    return warc.visible_text(page), warc.links(page), warc.title(page)


@pytest.mark.parametrize("unit", ["<!--", "<p ", "<a ", "<a href=", "<title>", "</title>", "<script>"])
def test_unclosed_markup_takes_linear_time(unit):
    assert seconds(read_page, unit * 80_000) < 10 * max(seconds(read_page, unit * 20_000), 0.02)


def test_many_tokens_take_linear_time():
    """Made-up hashes, not real credentials."""
    rng = random.Random(1)
    hashes = " ".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(20_000))
    assert seconds(find, hashes) < 10 * max(seconds(find, hashes[:len(hashes) // 4]), 0.02)
    base, tokens = find("x" * 30 + " " + hashes[:81] + " " + "y" * 30)
    assert [b[:2] for b in base] == [(31, 71), (72, 112)] and [t[:2] for t in tokens] == [(0, 30), (113, 143)]


def test_hidden_parts_links_and_titles():
    page = "<title a>A &amp;\n b</title><p>x<!-- <p>no --><script>if (a<b) no</Script >y<a href='z'>l</a><a href=u><style>z"
    assert read_page(page) == ("A &\nb\nx ylz", ["z", "u"], "A & b")
    assert warc.links("<a href='z>1'>l</a><a name=x><a class=y\nHREF = \"&amp;\">") == ["z>1", "&"]


@pytest.mark.parametrize("chunked", [False, True])
@pytest.mark.parametrize("packed", [False, True])
def test_encoded_payloads_are_decoded(spark, chunked, packed):
    page = b"<p>Some text</p><a href='/next'>next</a>" * 20
    payload, fields = (gzip.compress(page), b"Content-Encoding: gzip\r\n") if packed else (page, b"")
    if chunked:
        payload = b"".join(b"%x;note=1\r\n%s\r\n" % (len(payload[k:k + 50]), payload[k:k + 50]) for k in range(0, len(payload), 50)) + b"0\r\n\r\n"
        fields += b"Transfer-Encoding: chunked\r\n"
    http = b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n" + payload
    record = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: %d\r\n\r\n%s" % (len(http), http)
    made = {r.record_type: bytes(r.record).decode() for r in warc.derive_records(
        spark.createDataFrame([(bytearray(record),)], "record binary")).collect()}
    assert "Some text\nnext" in made["conversion"] and made["metadata"].count('"/next"') == 20
    assert warc.digest(payload) in made["metadata"]
