"""Metadata and plain-text records made from archived web responses.

Each response record of a web archive gives two new records: a ``conversion`` with the plain text of
its body, and a ``metadata`` record with what the HTTP header and the page say. Both refer to the
response by ``refers_to`` and keep its address, date, HTTP header fields and payload digest. Record ids follow from the id
of the response, so a repeated run gives the same records.

A response is a row ``(record_id, target_uri, date, block)``; ``block`` holds the HTTP header, an empty
line and the body; header lines may end in a bare line feed. Two more columns are used if they are there:
``payload_digest``, the digest that the archive recorded for the bytes as they were received, which goes before the
one computed from the text, and ``warc_headers``, a map of the record's other fields, kept with the HTTP fields under
names that start with ``warc/``. Rows without a block or without a header are taken as an empty header and a body of
what there is. Repeated responses give repeated records. A response without an id can't be referred to:
its records have a null ``refers_to`` and ids made from the address and the digest.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import ship_package
from .html_extraction import page_text

RECORDS = (
    "record_id string, record_type string, refers_to string, target_uri string, date string, content_type string, "
    "content_length long, block_digest string, source_digest string, source_headers map<string,string>, block string"
)
TITLE = re.compile(r"<title\b[^>]*>(.*?)</title", re.I | re.S)
HEADER_END = re.compile(r"\r?\n\r?\n")
LINK = re.compile(r"""<a\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)""", re.I)


def digest(data: bytes) -> str:
    """A digest as web archives write it: SHA-1 in base 32."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def split_response(block: str | None) -> tuple[str, list[tuple[str, str]], str]:
    """Status line, header fields with lower-case names, and body."""
    block = block or ""
    if not block.startswith("HTTP/"):
        return "", [], block
    head, *body = HEADER_END.split(block, maxsplit=1)
    status, *lines = re.split(r"\r?\n", head.rstrip("\r\n"))
    fields: dict[str, str] = {}
    for line in lines:
        name, _, value = line.partition(":")
        name = name.strip().lower()
        fields[name] = f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
    return status, list(fields.items()), "".join(body)


def derive(
    record_id: str | None, target_uri: str | None, date: str | None, block: str | None,
    payload_digest: str | None = None, warc_headers: list[tuple[str, str]] | None = None,
) -> list[dict]:
    """The metadata and the conversion record of one response."""
    status, headers, body = split_response(block)
    payload = payload_digest or digest(body.encode())
    headers += [(f"warc/{name.lower()}", value) for name, value in warc_headers or ()]
    title = " ".join(unescape("".join(TITLE.findall(body)[:1])).split())
    fields = [("http-status", " ".join(status.split()[1:])), ("title", title), *(("outlink", unescape(x)) for x in LINK.findall(body))]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{k}: {v}\r\n" for k, v in fields if v)),
        "conversion": ("text/plain", page_text(body)),
    }
    return [
        {
            "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id or [target_uri, payload]} {kind}')}>",
            "record_type": kind, "refers_to": record_id, "target_uri": target_uri, "date": date, "content_type": content_type,
            "content_length": len(text.encode()), "block_digest": digest(text.encode()), "source_digest": payload,
            "source_headers": headers, "block": text,
        }
        for kind, (content_type, text) in blocks.items()
    ]


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response, linked to it; other columns of ``responses`` are not used."""
    ship_package(responses.sparkSession)
    names = ["record_id", "target_uri", "date", "block", *(c for c in ("payload_digest", "warc_headers") if c in responses.columns)]
    schema = pa.schema([
        (n, pa.map_(pa.string(), pa.string()) if k.startswith("map") else pa.int64() if k == "long" else pa.string())
        for n, k in (x.split(" ") for x in RECORDS.split(", "))
    ])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = [r for x in part.to_pylist() for r in derive(**x)]
                yield pa.RecordBatch.from_pylist(rows, schema)

    return responses.select(*names).mapInArrow(build, RECORDS)
