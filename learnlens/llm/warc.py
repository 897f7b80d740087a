"""Web archives: WARC records in ZIP packages, with an index for reading by range.

A package holds ``archive/data.warc`` and ``indexes/index.jsonl``, both stored
uncompressed. Index lines give the offset and length of each record. Pages with
one payload are written once: the others become revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import zipfile

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlens.llm.binary_files import read_binary_files, write_binary_files
from learnlens.llm.zip_archive import StoredMember, read_directory
from learnlens.operators.joins import broadcast_if_small

RECORDS, INDEX = "archive/data.warc", "indexes/index.jsonl"
MIN_SHARED_BYTES = 1000
ARCHIVE_BYTES = 16_000_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRAWL_DATE = "1970-01-01T00:00:00Z"


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(uri: str | None) -> int | None:
    digits = uri[len("<urn:page:"):-1] if uri else ""
    return int(digits) if digits else None


def build_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit record without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    body = http if refers_to is not None else http + payload
    label = base64.b32encode(bytes.fromhex(digest)).decode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", page_uri(page_id)), ("WARC-Date", date),
            ("WARC-Target-URI", "".join((url or "").split())),
            ("WARC-Payload-Digest", f"sha1:{label}"),
            ("Content-Type", "application/http; msgtype=response")]
    if refers_to is not None:
        head += [("WARC-Refers-To", page_uri(refers_to)), ("WARC-Profile", REVISIT_PROFILE)]
    head.append(("Content-Length", str(len(body))))
    lines = "".join(f"{k}: {v}\r\n" for k, v in head)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers (names in lower case) and payload of a record."""
    def headers(block: bytes) -> dict[str, str]:
        pairs = (line.split(":", 1) for line in block.decode().split("\r\n")[1:] if ":" in line)
        return {k.lower(): v.strip() for k, v in pairs}

    head, _, rest = record.partition(b"\r\n\r\n")
    warc = headers(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    return warc, headers(http), payload


def build_archive(records: list[tuple[int | None, bytes]]) -> bytes:
    """A package of the records, without its last byte, the newline that ends its comment."""
    index, at = [], 0
    for page_id, record in records:
        index.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        for name, data in ((RECORDS, b"".join(r for _, r in records)),
                           (INDEX, "\n".join(index).encode())):
            package.writestr(zipfile.ZipInfo(name), data)
        package.comment = b"\n"
    return out.getvalue()[:-1]


def archive_records(file):
    """(page_id, record bytes) of a package in index order, each read by its own range."""
    members = read_directory(file)
    records = StoredMember(file, members[RECORDS])
    for line in StoredMember(file, members[INDEX]).read().splitlines():
        entry = json.loads(line)
        yield entry["page_id"], records.read(entry["offset"], entry["length"])


def write_archives(pages: DataFrame, path: str, date: str = CRAWL_DATE,
                   archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) under ``path``.

    The payload is the html in UTF-8; null is an empty one. Of equal payloads of at
    least ``MIN_SHARED_BYTES`` the largest page_id keeps the payload and the others
    refer to it. Rows repeated with that page_id each keep it. Other columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= MIN_SHARED_BYTES)
              .groupBy(F.col("digest").alias("shared_digest"))
              .agg(F.count("*").alias("copies"), F.max("page_id").alias("first_page"))
              .where("copies > 1").drop("copies"))
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first_page")), None).otherwise(F.col("first_page"))
    linked = (rows.join(broadcast_if_small(shared), F.col("digest") == F.col("shared_digest"), "left")
              .select("page_id", "url", "payload", "digest", refers.alias("refers_to")))

    def pack(batches):
        records, size = [], 0
        for batch in batches:
            for row in zip(*(c for c in batch.columns)):
                page_id, url, body, digest, refers_to = (v.as_py() for v in row)
                record = build_record(page_id, url, body, digest, refers_to, date)
                records.append((page_id, record))
                size += len(record)
                if size >= archive_bytes:
                    yield pa.RecordBatch.from_pydict({"content": [build_archive(records)]})
                    records, size = [], 0
        if records:
            yield pa.RecordBatch.from_pydict({"content": [build_archive(records)]})

    write_binary_files(linked.mapInArrow(pack, "content binary"), path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record: page_id, url, payload_bytes, payload_digest (hex SHA-1),
    record_type, refers_to and, with ``payloads``, the payload (null for revisits).

    Size and digest are those of the full payload, also for revisits. A response
    whose payload does not match its digest raises an error.
    """
    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for page_id, record in archive_records(pa.BufferReader(content.as_buffer())):
                    warc, http, payload = parse_record(record)
                    digest = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                    whole = warc["warc-type"] == "response"
                    if whole and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"damaged record of page {page_id}")
                    rows.append((page_id, warc.get("warc-target-uri") or None,
                                 int(http["content-length"]), digest, warc["warc-type"],
                                 page_of(warc.get("warc-refers-to")),
                                 payload if whole and payloads else None))
                    if len(rows) == 1000:
                        yield to_batch(rows)
                        rows = []
                if rows:
                    yield to_batch(rows)

    kinds = [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("record_type", pa.string()),
             ("refers_to", pa.int64()), ("payload", pa.binary())]

    def to_batch(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, (_, k) in zip(zip(*rows), kinds)],
                                          names=[n for n, _ in kinds])

    found = read_binary_files(spark, path).select("content").mapInArrow(
        read, "page_id long, url string, payload_bytes long, payload_digest string, "
              "record_type string, refers_to long, payload binary")
    return found if payloads else found.drop("payload")
