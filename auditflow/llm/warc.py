"""Metadata and plain-text records derived from WARC responses.

Each response record gives a ``metadata`` record with all header fields of the
source record and of its HTTP message and, if it holds text, a ``conversion``
record with what a reader sees of it.  Responses of other types, such as images,
have no text to convert.  Both keep the target URI and date of the source, refer
to it by its record id and carry its payload digest; both have block digests of
their own.  Their record ids follow from the source's id, so a repeated run
writes the same records.

The character set is the one that the HTTP header names, else the one that the
page names itself, else UTF-8.

Chunked transfer and gzip or deflate compression are undone before the text is
extracted.  Crawlers often store a body decoded under its old headers, so one
that does not have the form its headers name is taken as it is.  Of a body cut
short, the part that can be decoded counts.

A response without a record id is skipped, since nothing could refer to it.
A null or empty block, or one without an HTTP head, is taken as payload
without headers.  Repeated responses give repeated records; an empty table
gives an empty result; further columns pass only if named.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditflow.llm.workers import map_batches

_HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)",
                     re.S | re.I)
_BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|figure|footer|form|"
                    r"h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|title|tr|ul)\b[^>]*>",
                    re.I)
_TAG = re.compile(r"<[a-z/!?][^>]*>", re.I)
_CHUNK = re.compile(rb"([0-9a-fA-F]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
_PAGE_CHARSET = re.compile(rb"<meta\b[^>]*?charset\s*=\s*[\"']?([\w.:-]+)"
                           rb"|<\?xml\b[^>]*?encoding\s*=\s*[\"']([\w.:-]+)", re.I)
_PAGE_HEAD = 4096  # bytes in which a page names its character set
_TEXT_TYPE = re.compile(r"\s*(?:text/|application/(?:[\w.+-]+\+)?(?:xml|xhtml|json)\b)|\s*$|\s*;", re.I)


def plain_text(page: str) -> str:
    """All text of a page that a reader sees, one block a line."""
    text = html.unescape(_TAG.sub("", _BREAK.sub("\n", _HIDDEN.sub("", page))))
    return "\n".join(filter(None, (" ".join(line.split()) for line in text.split("\n"))))


def http_message(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """Status line, headers with lower-case names, and payload of an HTTP response."""
    head, gap, payload = block.partition(b"\r\n\r\n")
    if not gap or not head.startswith(b"HTTP/"):
        return "", [], block
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and headers:  # goes on from the line before
            headers[-1] = (headers[-1][0], f"{headers[-1][1]} {line.strip()}")
            continue
        name, _, value = line.partition(":")
        headers.append((name.strip().lower(), value.strip()))
    return status, headers, payload


def unchunked(body: bytes) -> bytes:
    """The content of a chunked body; any other body as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        end = size.end() + length
        if end < len(body) and not body.startswith(b"\r\n", end):
            return body
        parts.append(body[size.end():end])
        at = end + 2
    return b"".join(parts) if parts and at >= len(body) else body


def decompressed(body: bytes, coding: str) -> bytes:
    """The content of a gzip or deflate body; any other body as it is."""
    parts, rest = [], body
    try:
        while rest:  # gzip bodies can have several members
            part, rest = _member(rest, zlib.MAX_WBITS | (32 if coding == "deflate" else 16))
            parts.append(part)
    except zlib.error:
        pass
    if any(parts) or coding != "deflate":
        return b"".join(parts) or body
    try:  # some servers leave out the head that deflate bodies should have
        return zlib.decompressobj(-zlib.MAX_WBITS).decompress(body) or body
    except zlib.error:
        return body


def _member(data: bytes, kind: int) -> tuple[bytes, bytes]:
    """Content of one compressed stream, up to its first fault if any, and what follows it."""
    member, parts = zlib.decompressobj(kind), []
    for start in range(0, len(data), 1 << 16):
        try:
            parts.append(member.decompress(data[start:start + (1 << 16)]))
        except zlib.error:
            if not any(parts):
                raise
            break
        if member.eof:
            return b"".join(parts), member.unused_data + data[start + (1 << 16):]
    return b"".join(parts), b""


def sha1(data: bytes) -> str:
    """A digest as WARC headers write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _decoded(payload: bytes, content_type: str) -> str:
    found = _CHARSET.search(content_type)
    name = found[1] if found else ""
    if not found and (found := _PAGE_CHARSET.search(payload, 0, _PAGE_HEAD)):
        name = (found[1] or found[2]).decode()
    try:
        return payload.decode(name or "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def derived_records(source: dict[str, str], block: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of the metadata record of one response, and of its conversion if any."""
    status, fields, payload = http_message(block)
    headers = dict(fields)
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = unchunked(payload)
    digest = source.get("WARC-Payload-Digest") or sha1(payload)
    facts = [("http-status", status.partition(" ")[2]),
             *((f"http-{name}", value) for name, value in fields),
             ("payload-length", str(len(payload))),
             *((f"source-{name.lower()}", value or "") for name, value in source.items())]
    body = payload
    for coding in reversed(headers.get("content-encoding", "").lower().split(",")):
        if coding.strip() in ("gzip", "x-gzip", "deflate"):
            body = decompressed(body, coding.strip())
    content_type = headers.get("content-type", "")
    records = [("metadata", "application/warc-fields",
                "".join(f"{name}: {value}\r\n" for name, value in facts),
                ("WARC-Target-URI", "WARC-Date", "WARC-IP-Address"))]
    if _TEXT_TYPE.match(content_type):
        records.append(("conversion", "text/plain; charset=utf-8",
                        plain_text(_decoded(body, content_type)), ("WARC-Target-URI", "WARC-Date")))
    for kind, content_type, own, names in records:
        data = own.encode()
        kept = {name: source[name] for name in names if source.get(name)}
        record_id = uuid.uuid5(uuid.NAMESPACE_URL, source["WARC-Record-ID"] + kind)
        yield {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{record_id}>",
               "WARC-Refers-To": source["WARC-Record-ID"], **kept, "WARC-Source-Payload-Digest": digest, "WARC-Block-Digest": sha1(data),
               "Content-Type": content_type, "Content-Length": str(len(data))}, data


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    """A record as it stands in a WARC file."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def build_derivatives(responses: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Rows (carried columns, record_type, record_id, refers_to, headers, record).

    ``responses`` has ``headers``, a map of the WARC header fields, and
    ``block``, the HTTP message as bytes.
    """
    rows = responses.select("headers", "block", *carried)

    def run(batches):
        for batch in batches:
            taken, derived = [], []
            for row, (fields, block) in enumerate(zip(batch.column(0).to_pylist(),
                                                      batch.column(1).to_pylist())):
                source = dict(fields or ())
                if source.get("WARC-Record-ID"):
                    for own in derived_records(source, block or b""):
                        taken.append(row)
                        derived.append(own)
            heads = [head for head, _ in derived]
            yield pa.record_batch(
                [*(column.take(pa.array(taken, pa.int64())) for column in batch.columns[2:]),
                 *(pa.array([head[name] for head in heads], pa.string())
                   for name in ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To")),
                 pa.array([list(head.items()) for head in heads], pa.map_(pa.string(), pa.string())),
                 pa.array([record_bytes(*own) for own in derived], pa.binary())],
                [*batch.schema.names[2:], "record_type", "record_id", "refers_to", "headers",
                 "record"])

    kept = "".join(f"`{name}` {kind}, " for name, kind in rows.dtypes[2:])
    return map_batches(rows, run, f"{kept}record_type string, record_id string, "
                                  "refers_to string, headers map<string,string>, record binary")
