"""WARC derivatives: metadata and plain-text conversion records for captured pages.

``derive`` turns each response record into a ``metadata`` record (title,
links, language, character counts) and a ``conversion`` record (the page's
text).  Both name the response in ``WARC-Refers-To`` and keep its target
address, date and source headers; every record carries the SHA-1 digest of
its own block, and the derivatives the response's payload digest as well.
Record identifiers follow from the response's identifier, so a rerun writes
the same records.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE_SCHEMA = "record_id string, target_uri string, date string, http_headers string, payload string"
RECORD_SCHEMA = ("record_id string, record_type string, refers_to string, target_uri string, date string, "
                 "content_type string, headers map<string,string>, block_digest string, payload_digest string, "
                 "content_length long, content string")
_HIDDEN = {"script", "style", "noscript", "template", "svg", "head"}
_BREAKS = {"p", "div", "br", "li", "ul", "ol", "tr", "table", "h1", "h2", "h3", "h4", "h5", "h6", "article",
           "section", "nav", "header", "footer", "blockquote", "pre", "title", "hr", "dd", "dt", "figure", "form"}


def digest(block: bytes) -> str:
    """SHA-1 in the form WARC headers use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def record_urn(*parts: str) -> str:
    """A record identifier that depends on ``parts`` alone."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(parts))}>"


class _Page(HTMLParser):
    """Visible text, title, language and link targets of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.text, self.title, self.links, self.lang = [], [], [], ""
        self.hidden, self.in_title = 0, False

    def handle_starttag(self, tag, attrs):
        if tag in _HIDDEN:
            self.hidden += 1
        elif tag in _BREAKS:
            self.text.append("\n")
        if tag == "body":
            self.hidden = 0  # an unclosed head ends here
        self.in_title = tag == "title"
        values = dict(attrs)
        if tag == "a" and values.get("href"):
            self.links.append(values["href"])
        elif tag == "html":
            self.lang = values.get("lang") or ""

    def handle_endtag(self, tag):
        if tag in _HIDDEN:
            self.hidden = max(self.hidden - 1, 0)
        elif tag in _BREAKS:
            self.text.append("\n")
        self.in_title = False

    def handle_data(self, data):
        if self.in_title:
            self.title.append(data)
        elif not self.hidden:
            self.text.append(data)


def read_page(source: str) -> tuple[str, str, str, list[str]]:
    """Text (one line per block, blanks folded), title, language and links of a page; never fails on broken mark-up."""
    page = _Page()
    try:
        page.feed(source)
        page.close()
    except (AssertionError, ValueError):  # malformed declarations; what came before them stays
        page.text.append(html.unescape(re.sub(r"<[^>]*>", " ", source[page.rawdata and -len(page.rawdata):])))
    fold = lambda text: " ".join(text.split())
    lines = filter(None, map(fold, "".join(page.text).split("\n")))
    return "\n".join(lines), fold("".join(page.title)), page.lang, page.links


def page_responses(pages: DataFrame) -> DataFrame:
    """Captured pages (``page_id``, ``url``, ``html``) as response records, for captures kept without their envelope.

    A page without a capture date gets none; its identifier follows from its id and address.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [record_urn("response", str(i), u or "") for i, u in zip(batch["page_id"].to_pylist(), batch["url"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(ids, pa.string()), batch["url"], batch["html"]],
                                             ["page_id", "record_id", "target_uri", "payload"])

    named = pages.select("page_id", "url", "html").mapInArrow(
        run, "page_id long, record_id string, target_uri string, payload string")
    return named.select("page_id", "record_id", "target_uri", F.lit(None).cast("string").alias("date"),
                        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8").alias("http_headers"), "payload")


def _headers(text: str | None) -> dict[str, str]:
    """Source headers by lower-case name; a repeated header has its values on lines of their own, in order."""
    out: dict[str, str] = {}
    for line in (text or "").splitlines()[1:]:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            out[name] = f"{out[name]}\n{value.strip()}" if name in out else value.strip()
    return out


def derive(responses: DataFrame) -> DataFrame:
    """Two records for each response: ``metadata`` and ``conversion``, in the columns of ``RECORD_SCHEMA``.

    A response needs ``record_id``, ``target_uri``, ``date``, ``http_headers``
    and ``payload``; other columns are ignored.  A null or empty payload gives
    an empty conversion record, a null ``record_id`` derivatives that refer to
    nothing but are still identified by address and payload.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, t) for n, t in [
            *((n, pa.string()) for n in ("record_id", "record_type", "refers_to", "target_uri", "date", "content_type")),
            ("headers", pa.map_(pa.string(), pa.string())), ("block_digest", pa.string()), ("payload_digest", pa.string()),
            ("content_length", pa.int64()), ("content", pa.string())]])
        for batch in batches:
            for at in range(0, len(batch), 256):
                out = []
                for r in batch.slice(at, 256).to_pylist():
                    payload = r["payload"] or ""
                    text, title, lang, links = read_page(payload)
                    source, paid = _headers(r["http_headers"]), digest(payload.encode())
                    about = [("title", title), ("language", lang), ("payload-length", str(len(payload.encode()))),
                             ("text-length", str(len(text))), *(("outlink", " ".join(link.split())) for link in links)]
                    fields = "".join(f"{k}: {v}\r\n" for k, v in about)
                    for kind, content_type, content in (("metadata", "application/warc-fields", fields),
                                                        ("conversion", "text/plain; charset=utf-8", text)):
                        block = content.encode("utf-8", "replace")
                        out.append({
                            "record_id": record_urn(kind, r["record_id"] or f"{r['target_uri']} {paid}"), "record_type": kind,
                            "refers_to": r["record_id"], "target_uri": r["target_uri"], "date": r["date"],
                            "content_type": content_type, "headers": list(source.items()), "block_digest": digest(block),
                            "payload_digest": paid, "content_length": len(block), "content": content})
                yield pa.RecordBatch.from_pylist(out, schema)

    return responses.select("record_id", "target_uri", "date", "http_headers", "payload").mapInArrow(run, RECORD_SCHEMA)


def record_bytes(record: dict) -> bytes:
    """One derived record as it stands in a WARC file.

    Each source header is a field ``X-Source-Header: name: value``, so that none
    is taken for a header of the record itself.
    """
    head = [("WARC-Type", record["record_type"]), ("WARC-Record-ID", record["record_id"]),
            ("WARC-Refers-To", record["refers_to"]), ("WARC-Target-URI", record["target_uri"]),
            ("WARC-Date", record["date"]), ("WARC-Block-Digest", record["block_digest"]),
            ("WARC-Payload-Digest", record["payload_digest"]),
            *(("X-Source-Header", f"{name}: {value}") for name, values in (record["headers"] or {}).items()
              for value in values.split("\n")),
            ("Content-Type", record["content_type"]), ("Content-Length", str(record["content_length"]))]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head if v is not None)
    return f"WARC/1.0\r\n{lines}\r\n".encode() + record["content"].encode("utf-8", "replace") + b"\r\n\r\n"
