"""Web pages written to WARC archives in segments, and archives read as chunk tables.

A payload is cut into segments of bounded size, each a record of its own (WARC calls the
later ones continuations), so that neither writing nor reading holds an oversized record
at once.  Every segment carries the digest of the payload up to its end; the reader
repeats that digest chunk by chunk and notices a lost or misplaced one where it happens.
"""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from croplens.llm.staging import staged

#: Largest payload part of one record.
SEGMENT_BYTES = 1 << 20
#: What begins every record; no segment contains it.
_VERSION = b"WARC/1.0"
_MARK = _VERSION + b"\r\n"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
CHUNKS = ("page_id long, chunk long, record_type string, refers_to long, payload_bytes long, "
          "running_digest string, last boolean, payload binary")


def _digest(hashed) -> str:
    return b32encode(hashed.digest()).decode()


def _cut(payload: bytes, start: int, most: int) -> int:
    """Where the segment from ``start`` ends: within what looks like a record's begin, if any."""
    end = min(len(payload), start + most)
    mark = payload.find(_VERSION, start, end + len(_VERSION) - 1)
    return end if mark < 0 else mark + 4


def _records(page_id: int, url: str | None, payload: bytes, refers_to: int | None, most: int) -> Iterator[bytes]:
    """The records of one page, without their mark's line end before and after."""
    target = re.sub(r"[\x00-\x20<>\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    hashed, start, segment = sha1(), 0, 1
    if refers_to is not None:
        hashed.update(payload)
        start = len(payload)
    while True:
        end = _cut(payload, start, most)
        hashed.update(payload[start:end])
        block = (_HTTP if segment == 1 else b"") + payload[start:end]
        last = end == len(payload)
        kind = "continuation" if segment > 1 else "response" if refers_to is None else "revisit"
        head = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}:{segment}>", "WARC-Date": "1970-01-01T00:00:00Z",
                "WARC-Target-URI": f"<{target}>", "Content-Type": "application/http; msgtype=response",
                "X-Running-Digest": f"sha1:{_digest(hashed)}"}
        if refers_to is not None:
            head |= {"WARC-Refers-To": f"<urn:page:{refers_to}:1>", "WARC-Profile": "<http://netpreserve.org/warc/1.0/revisit/identical-payload-digest>"}
        if segment > 1 or not last:
            head |= {"WARC-Segment-Number": str(segment), "WARC-Segment-Origin-ID": f"<urn:page:{page_id}:1>"}
        if last:
            head |= {"WARC-Payload-Digest": f"sha1:{_digest(hashed)}", "X-Payload-Length": str(len(payload))}
        lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
        yield _MARK + f"{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block
        if last:
            return
        start, segment = end, segment + 1


def write_archive(pages: DataFrame, path: str, least_revisit_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Writes ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    Of pages with equal payloads of ``least_revisit_bytes`` or more, the one with the
    smallest page_id becomes a response and the others revisits of it, without payload.
    NULL html is an empty payload, a NULL url an empty one.  page_id should be unique."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    key = F.sha2("payload", 256)
    repeated = (pages.where(F.octet_length("payload") >= least_revisit_bytes).groupBy(key.alias("key"))
                .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("key", "first"))

    def as_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for page_id, url, payload, first in zip(*[batch[c] for c in ("page_id", "url", "payload", "first")], strict=True):
                first = first.as_py()
                for record in _records(page_id.as_py(), url.as_py(), payload.as_py(), first if first != page_id.as_py() else None, segment_bytes):
                    records.append(record)
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
                        records, size = [], 0
            if records:
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    (pages.withColumn("key", key).join(staged(repeated, "repeated-payloads"), "key", "left").select("page_id", "url", "payload", "first")
     .mapInArrow(as_records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def _chunk(record: bytes) -> tuple:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    length = int(fields["Content-Length"])
    if len(block) < length:
        raise ValueError(f"record {fields['WARC-Record-ID']} has {len(block)} of {length} bytes")
    page_id, segment = map(int, fields["WARC-Record-ID"][10:-1].split(":"))
    refers_to = fields.get("WARC-Refers-To")
    size = fields.get("X-Payload-Length")
    payload = block[:length]
    if segment == 1:
        payload = payload.partition(b"\r\n\r\n")[2]
    return (page_id, segment, fields["WARC-Type"], int(refers_to[10:-1].split(":")[0]) if refers_to else None,
            int(size) if size else None, fields["X-Running-Digest"][5:], size is not None, payload)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives that ``write_archive`` made as rows of record and chunk number."""
    names = [part.split()[0] for part in CHUNKS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.binary()]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = [_chunk(x.as_py()) for x in batch["value"][at:at + 500] if x.as_py()]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    records = spark.read.option("lineSep", _MARK.decode()).text(path)
    return records.select(F.col("value").cast("binary").alias("value")).mapInArrow(parse, CHUNKS)


def archived_pages(chunks: DataFrame) -> DataFrame:
    """One row for each page of a chunk table, its digest built up chunk by chunk.

    Returns page_id, payload_bytes, payload_digest (base32 SHA-1), record_type and
    refers_to.  For a revisit, length and digest are those of the payload it stands for.
    Fails if a chunk is missing or altered; a repeated page has
    a row each time."""
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        page, hashed, size, kind, refers_to, before, whole = None, None, 0, None, None, None, None
        for batch in batches:
            rows = []
            for page_id, chunk, record_type, target, total, digest, last, payload in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (page_id, chunk, digest) == before:  # of a repeated page
                    rows += [whole] if last else []
                    continue
                before = page_id, chunk, digest
                if chunk == 1:
                    page, hashed, size, kind, refers_to = page_id, sha1(), 0, record_type, target
                if page != page_id:
                    raise ValueError(f"page {page_id} lacks its first chunk")
                hashed.update(payload)
                size += len(payload)
                if kind == "response" and (digest != _digest(hashed) or last and size != total):
                    raise ValueError(f"page {page_id} isn't whole at chunk {chunk}")
                if last:
                    whole = page_id, total, digest, kind, refers_to
                    rows.append(whole)
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()], strict=True)],
                    [part.split()[0] for part in schema.split(", ")])

    return chunks.repartition("page_id").sortWithinPartitions("page_id", "chunk").mapInArrow(follow, schema)
