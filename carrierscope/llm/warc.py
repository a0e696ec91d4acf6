"""Builds derived WARC records from web responses.

Each response record gives two new ones: a metadata record with the page's
title, language and links, and a conversion record with its plain text. Both
name the response they refer to and keep its address, date and digests, so a
derived file can be traced to the capture it came from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is not text of the page, and elements that end a line.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "title")}
BREAKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table td th tr ul".split()
)
MARK = re.compile(r"<(?:!--|([/!?]?)([a-z][^\s/>]*))", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
LINK = re.compile(r"""\bhref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HEAD_END = re.compile(rb"\r?\n\r?\n")
CHUNK = re.compile(rb"([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r\n", re.I)
CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.I)


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


class Page:
    """What a page says: text (one line per block, without blank lines), title, language and links.

    The page is read once from start to end. An element or comment that never closes
    is looked for only once, so broken pages take no longer than others.
    """

    def __init__(self, page: str):
        self.title: str | None = None
        self.language: str | None = None
        self.links: list[str] = []
        pieces, at, never_closed = [], 0, set()
        while mark := MARK.search(page, at):
            pieces.append(page[at : mark.start()])
            name = (mark[2] or "").lower()
            end = page.find(">" if name else "-->", mark.end())
            if end < 0:
                # The rest is an open comment, or text with a stray bracket.
                at = mark.start() if name else len(page)
                break
            at = end + (1 if name else 3)
            if name in BREAKS or not name:
                pieces.append("\n" if name else " ")
            elif not mark[1]:
                self.open_tag(name, page[mark.end() : end])
                if name in HIDDEN and name not in never_closed:
                    close = HIDDEN[name].search(page, at)
                    if close is None:
                        never_closed.add(name)
                        continue
                    if name == "title" and self.title is None:
                        self.title = one_line(page[at : close.start()])
                    pieces.append(" ")
                    at = close.end()
        pieces.append(page[at:])
        lines = (" ".join(line.split()) for line in html.unescape("".join(pieces)).split("\n"))
        self.text = "\n".join(line for line in lines if line)

    def open_tag(self, name: str, attributes: str) -> None:
        if name == "a" and (link := LINK.search(attributes)):
            self.links.append(one_line("".join(filter(None, link.groups()))))
        elif name == "html" and self.language is None and (found := LANGUAGE.search(attributes)):
            self.language = found[1]


def one_line(text: str) -> str:
    return " ".join(html.unescape(text).split())


def unchunked(body: bytes) -> bytes:
    """The body without its chunk sizes; a body that does not start with one stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        n = int(size[1], 16)
        if not n:
            return b"".join(parts)
        parts.append(body[size.end() : size.end() + n])
        at = size.end() + n + 2
    return b"".join(parts) + body[at:] if parts else body


def inflated(body: bytes, window: int) -> bytes:
    """All members of compressed data, as far as they reach if the data is cut off."""
    parts = []
    while body:
        member = zlib.decompressobj(window)
        try:
            parts.append(member.decompress(body))
        except zlib.error:
            if not parts:
                raise
            break
        body = member.unused_data
    return b"".join(parts)


def uncompressed(body: bytes, coding: str) -> bytes:
    """The body without this content coding; one that was stored already decoded stays as it is."""
    windows = {"gzip": [31], "x-gzip": [31], "deflate": [15, -15]}
    for window in windows.get(coding, []):
        try:
            return inflated(body, window)
        except zlib.error:
            continue
    if coding in ("br", "zstd"):
        try:
            return pa.CompressedInputStream(pa.BufferReader(body), {"br": "brotli"}.get(coding, coding)).read()
        except OSError:
            pass
    return body


def http_parts(block: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields, with names in lower case, and body of an HTTP response, without transfer and content codings."""
    head, body = (HEAD_END.split(block, maxsplit=1) + [b""])[:2]
    fields = (line.rstrip("\r").partition(":") for line in head.decode("latin-1").split("\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in fields}
    codings = [x.strip().lower() for n in ("content-encoding", "transfer-encoding") for x in fields.get(n, "").split(",")]
    for coding in reversed(codings):
        body = unchunked(body) if coding == "chunked" else uncompressed(body, coding)
    return fields, body


def decoded(fields: dict[str, str], body: bytes) -> str:
    """The body as text, by the character set of the header, else of the page, else UTF-8."""
    found = CHARSET.search(fields.get("content-type", "").encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(found[1].decode() if found else "utf-8", errors="replace")
    except LookupError:
        return body.decode("utf-8", errors="replace")


def derived(headers: dict[str, str], block: bytes) -> list[tuple[dict[str, str], bytes]]:
    """The metadata and the conversion record of one response, each as headers and block."""
    fields, body = http_parts(block)
    page = Page(decoded(fields, body))
    source = headers.get("WARC-Record-ID", "")
    facts = [(name, value) for name, value in (("title", page.title), ("language", page.language)) if value is not None]
    facts += [(f"http-{name}", fields[name]) for name in ("content-type", "last-modified", "server") if name in fields]
    digests = {n: headers[n] for n in ("WARC-Block-Digest", "WARC-Payload-Digest") if n in headers}
    kept = [(f"source-{name.lower()}", value) for name, value in digests.items()]
    links = [("outlink", link) for link in page.links]
    about = "".join(f"{name}: {value}\r\n" for name, value in [*facts, *kept, *links]).encode()
    text = page.text.encode()
    out = []
    for kind, content, data in (("metadata", "application/warc-fields", about), ("conversion", "text/plain; charset=utf-8", text)):
        same = {n: headers[n] for n in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if n in headers}
        own = {
            "WARC-Type": kind,
            "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source} {kind}')}>",
            "WARC-Refers-To": source,
            **same,
            **{name.replace("WARC-", "WARC-Refers-To-"): value for name, value in digests.items()},
            "WARC-Block-Digest": digest(data),
            "Content-Type": content,
            "Content-Length": str(len(data)),
        }
        out.append((own, data))
    return out


def derive_records(responses: DataFrame, headers_col: str = "headers", block_col: str = "block") -> DataFrame:
    """Two rows per response record, metadata and conversion: headers (a map) and block (bytes).

    Responses have WARC headers as a map and the HTTP response as bytes. Record
    ids follow from the response's id, so reruns agree and repeated responses
    give repeated records. A null map counts as no headers, a null block as an
    empty response; its records are then empty but for the headers. Rows of
    other record types give nothing. Other columns are ignored.
    """
    source = responses.select(F.col(headers_col).alias("headers"), F.col(block_col).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for headers, block in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    headers = dict(headers or {})
                    if headers.get("WARC-Type", "response") == "response":
                        rows += derived(headers, block or b"")
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([list(h.items()) for h, _ in rows], pa.map_(pa.string(), pa.string())),
                        pa.array([b for _, b in rows], pa.binary()),
                    ],
                    ["headers", "block"],
                )

    return source.mapInArrow(run, "headers map<string,string>, block binary")


def record_bytes(headers: Column, block: Column) -> Column:
    """A record as it stands in a WARC file."""
    lines = F.transform(F.map_entries(headers), lambda x: F.concat(x["key"], F.lit(": "), x["value"], F.lit("\r\n")))
    head = F.concat(F.lit("WARC/1.1\r\n"), F.array_join(lines, ""), F.lit("\r\n"))
    return F.concat(F.encode(head, "utf-8"), block, F.encode(F.lit("\r\n\r\n"), "utf-8"))
