"""Derived records of a web archive: metadata and plain text for each response.

Each response gives two records that refer back to it: ``metadata`` (type
``application/warc-fields``: status, source headers and digests) and ``conversion``
(``text/plain``: the page's visible text, a line for each block). Chunked bodies are joined before
digests are taken, and compressed ones unpacked before their text is read.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.html_blocks import read_blocks

RECORD = (
    "record_id string, record_type string, refers_to string, target_uri string, record_date timestamp, content_type string, "
    "content_length long, block_digest string, source_digest string, source_headers map<string, string>, block string"
)
_CHUNK = re.compile(rb"\s*([0-9a-fA-F]{1,8})[^\r\n]*\r\n")
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(block: bytes) -> str:
    """A labelled digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_response(response: bytes) -> tuple[str, dict[str, str], bytes]:
    """Status line, headers (names in lower case, repeated ones joined) and body.

    A block that doesn't begin with an HTTP status line is all body."""
    if not response.startswith(b"HTTP/"):
        return "", {}, response
    head, _, body = response.partition(b"\r\n\r\n")
    status, *lines = head.decode("latin-1").split("\r\n")
    headers: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if colon:
            name = name.strip().lower()
            headers[name] = f"{headers[name]}, {value.strip()}" if name in headers else value.strip()
    return status, headers, body


def joined_chunks(body: bytes) -> bytes:
    """A body sent in chunks, without their sizes; what doesn't read as chunks stays as it is."""
    parts, at = [], 0
    while size := _CHUNK.match(body, at):
        length = int(size[1], 16)
        parts.append(body[size.end() : size.end() + length])
        if length == 0:
            return b"".join(parts)
        at = size.end() + length
        at += 2 if body[at : at + 2] == b"\r\n" else 0
    return b"".join(parts) if parts and at >= len(body) else body


def unpacked(body: bytes, encodings: str) -> bytes:
    """A body without its compressions, the last one first; one that can't be undone ends the search.

    Of a damaged or cut body, what could be unpacked before the damage."""
    for name in reversed([e.strip().lower() for e in encodings.split(",")]):
        if name in ("", "identity"):
            continue
        if name in ("gzip", "x-gzip"):
            tries = [zlib.MAX_WBITS | 16]
        elif name == "deflate":
            tries = [zlib.MAX_WBITS, -zlib.MAX_WBITS]
        else:
            return b""
        for window in tries:
            if (found := _inflated(body, window)) or not body:
                break
        body = found
    return body


def _inflated(packed: bytes, window: int) -> bytes:
    parts = []
    while packed:  # a gzip body may have several members
        stream = zlib.decompressobj(window)
        try:
            for at in range(0, len(packed), 1 << 16):
                parts.append(stream.decompress(packed[at : at + (1 << 16)]))
                if stream.eof:
                    packed = stream.unused_data + packed[at + (1 << 16) :]
                    break
            else:
                break
        except zlib.error:
            break
    return b"".join(parts)


def plain_text(body: bytes, content_type: str) -> str:
    """Visible text of an HTML body, a text body as it is, '' for other types."""
    kind = content_type.partition(";")[0].strip().lower()
    if kind and "html" not in kind and not kind.startswith("text/"):
        return ""
    charset = _CHARSET.search(content_type)
    try:
        text = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:  # an unknown name of a charset
        text = body.decode("utf-8", "replace")
    return "\n".join(b.text for b in read_blocks(text)) if "html" in kind or not kind else text


def derive(record_id: str | None, uri: str | None, date, response: bytes | None) -> list[dict]:
    """The metadata record and the conversion record of one response."""
    status, headers, body = split_response(bytes(response or b""))
    if "chunked" in headers.get("transfer-encoding", "").lower():
        body = joined_chunks(body)
    source = {"refers_to": record_id, "target_uri": uri, "record_date": date, "source_digest": digest(body), "source_headers": headers}
    fields = {"http-status": status, "payload-length": str(len(body)), "payload-digest": source["source_digest"]} | {f"http-{k}": v for k, v in headers.items()}
    blocks = {
        ("metadata", "application/warc-fields"): "".join(f"{k}: {v}\r\n" for k, v in fields.items()),
        ("conversion", "text/plain"): plain_text(unpacked(body, headers.get("content-encoding", "")), headers.get("content-type", "")),
    }
    out = []
    for (kind, content_type), block in blocks.items():
        raw = block.encode("utf-8", "replace")
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{kind} {record_id} {uri} {source['source_digest']}")
        out.append(source | {"record_id": f"<urn:uuid:{name}>", "record_type": kind, "content_type": content_type,
                             "content_length": len(raw), "block_digest": digest(raw), "block": block})
    return out


def derive_records(responses: DataFrame) -> DataFrame:
    """Two linked records for each response, with the columns of ``RECORD``.

    Reads ``record_id``, ``target_uri``, ``record_date`` and ``response`` (the HTTP response as
    binary); other columns are ignored. Record ids follow from the response, so a repeated run
    or task gives the same ones, and repeated responses give repeated records. A null response counts as
    empty: its conversion record has an empty block. Null ids, addresses and dates stay null.
    """

    def records(batches):
        for batch in batches:
            rows = [r for values in batch.itertuples(index=False) for r in derive(*(None if v is None or v is pd.NaT else v for v in values))]
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in re.split(r", (?!string>)", RECORD)])

    wanted = responses.select("record_id", "target_uri", F.col("record_date").cast("timestamp"), "response")
    return wanted.mapInPandas(records, RECORD)
