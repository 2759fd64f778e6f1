"""WARC archives with an index: write records, note where each lies, read back by coalesced ranges.

Each record is a gzip member of its own, so any record can be read alone. The
index is written with the archives and has a row per record: archive, offset,
length, URL and digest. Reading sorts the chosen records by place and joins
neighbours into one range read.
"""

from __future__ import annotations

import gzip
import re
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import attach_groups, written
from ringtally.session import new_run_dir, ship_package

#: An archive that has reached this size is closed and the next one begun.
ARCHIVE_BYTES = 256 << 20
#: Bytes of one range read; gaps up to GAP between chosen records are read along.
SPAN, GAP = 8 << 20, 64 << 10

INDEX_SCHEMA = "archive string, offset long, length long, page_id long, url string, payload_digest string"
RECORD_SCHEMA = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
                 "payload_digest string")


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, dated: str) -> bytes:
    """One WARC record. A revisit has the response's HTTP header, which states the payload's size, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {dated}",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))).replace('%', ''))}")
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, the payload's full size and the payload held in the record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b": ")[2]), payload


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a folder that Spark names, and the path there.

    Arrow knows S3 by one name only, and takes its credentials from the environment.
    """
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def _write(folder: str, dated: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        out = name = None
        at = 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    # A task that runs again writes archives of its own; the index names only those of the one that counted.
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                payload = (html or "").encode("utf-8", "surrogatepass")
                data = gzip.compress(record(page_id, url, payload, refers_to, dated), 1, mtime=0)
                out.write(data)
                rows.append((name, at, len(data), page_id, url, payload_digest(payload)))
                at += len(data)
            yield _batch(rows, ["archive", "offset", "length", "page_id", "url", "payload_digest"],
                         [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()])
        if out is not None:
            out.close()
    return run


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def write_archives(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_revisit: int = 0, dated: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, str]:
    """Write every page as a WARC record; return the index and the folder of the archives.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one with
    the smallest id holds the payload and the others refer to it. A null page is an
    empty payload; a null URL is left out of the record. Pages without an id
    are revisits if any page with an id has their payload. Repeated rows each get a record.
    """
    ship_package(spark)
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    own = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"), html.alias("html"))
    marks = written(spark, own.select("page_id", F.sha1("html").alias("mark"), F.octet_length("html").alias("size")), "warc-marks")
    # Payloads that occur once need no entry: the rest go to their pages by id, so that no payload is a hot key.
    first = written(spark, marks.filter(F.col("size") >= least_revisit).groupBy("mark", "size").agg(
        F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1"), "warc-repeated")
    again = attach_groups(marks, first, ["mark", "size"], "n").filter("n is not null and not page_id <=> refers_to").select(
        F.coalesce("page_id", F.lit(-1)).alias("id"), "mark", "refers_to").distinct()
    rows = own.withColumns({"id": F.coalesce("page_id", F.lit(-1)), "mark": F.sha1("html")}).join(again, ["id", "mark"], "left")
    folder = new_run_dir(spark, "warc")
    index = written(spark, rows.select("page_id", "url", "html", "refers_to").mapInArrow(_write(folder, dated), INDEX_SCHEMA), "warc-index")
    return index, folder


def _read(folder: str, with_payload: bool):
    names = [x.split()[0] for x in RECORD_SCHEMA.split(", ")] + ["payload"] * with_payload
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string()] + [pa.binary()] * with_payload

    def number(text: str) -> int | None:
        digits = text[len("<urn:page:"):-1]
        return int(digits) if digits else None

    def load(store, base, archive, chosen):
        start, end = chosen[0][0], max(o + n for o, n, _ in chosen)
        with store.open_input_file(f"{base}/{archive}") as f:
            data = f.read_at(end - start, start)
        rows = []
        for offset, length, url in chosen:
            fields, size, payload = parse(gzip.decompress(data[offset - start:offset - start + length]))
            digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
            if fields["WARC-Type"] == "response" and (digest, size) != (payload_digest(payload), len(payload)):
                raise ValueError(f"{archive} is damaged at {offset}")
            refers_to = fields.get("WARC-Refers-To")
            rows.append((number(fields["WARC-Record-ID"]), url, fields["WARC-Type"], refers_to and number(refers_to),
                         size, digest, *([payload] if with_payload else [])))
        return _batch(rows, names, types)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        now, chosen = None, []
        for batch in batches:
            for archive, offset, length, url in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if chosen and (archive != now or offset > sum(chosen[-1][:2]) + GAP or offset + length > chosen[0][0] + SPAN):
                    yield load(store, base, now, chosen)
                    chosen = []
                now = archive
                chosen.append((offset, length, url))
        if chosen:
            yield load(store, base, now, chosen)
    return run


def read_records(spark: SparkSession, index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that rows of ``index`` name, from the archives in ``folder``.

    Returns page_id, url, record_type, refers_to, payload_bytes and payload_digest (both of
    the full payload, also for revisits), and the payload that the record itself holds.
    Payloads are checked against their digest; a damaged record fails the job.
    """
    ship_package(spark)
    span = F.floor(F.col("offset") / SPAN)
    # Tasks by the bytes to read: the index rows alone are small and would all go to a few.
    tasks = (index.agg(F.sum("length")).first()[0] or 0) // SPAN + 1
    return (index.select("archive", "offset", "length", "url").repartition(tasks, "archive", span)
            .sortWithinPartitions("archive", "offset")
            .mapInArrow(_read(folder, with_payload), RECORD_SCHEMA + ", payload binary" * with_payload))
