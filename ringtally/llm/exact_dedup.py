"""Exact duplicates by an extendible-hash index kept in shared files.

Texts are hashed to 64-bit keys. A directory maps leading key bits to buckets and
doubles until no bucket holds more than a set number of text bytes, so the bytes
that an owner task reads do not grow with the corpus. Each owner goes through its
key range in order, chains texts whose keys collide and compares their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import attach_groups, written
from ringtally.session import ship_package

#: Runs of white space other than a single space.
WIDE_SPACE = r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+"

#: Distinct text bytes that one bucket may hold before it splits.
BUCKET_BYTES = 24 << 20

#: Above so many buckets, a task owns several.
MOST_TASKS = 100_000
#: The directory stops doubling here: keys alike in so many bits share a bucket.
MOST_DEPTH = 24

INDEX_SCHEMA = ("bucket int, key long, chain int, keep_id long, group_size long, "
                "text_sha256 string")


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WIDE_SPACE, " ")


def build_directory(entries: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> np.ndarray:
    """Bucket number for each value of the keys' leading bits (a power of two of them).

    Copies count once. Only byte sums per slot reach the driver, a few for each bucket.
    """
    texts = entries.groupBy("key").agg(F.max("n_bytes").alias("n_bytes"))
    total = entries.agg(F.sum("n_bytes")).first()[0] or 0
    depth = min(MOST_DEPTH, max(1, int(2 * total // bucket_bytes).bit_length()))
    while True:
        slot = F.shiftrightunsigned("key", 64 - depth)
        loads = texts.groupBy(slot.alias("slot")).agg(
            F.sum("n_bytes").alias("load"), F.count("*").alias("texts")).collect()
        if depth == MOST_DEPTH or all(r.load <= bucket_bytes or r.texts == 1 for r in loads):
            break
        depth += 1
    load = np.zeros(1 << depth, np.int64)
    for r in loads:
        load[r.slot] = r.load
    sums = np.concatenate([[0], np.cumsum(load)])
    directory = np.zeros(1 << depth, np.int32)
    pending, bucket = [(0, 1 << depth)], 0
    while pending:
        low, high = pending.pop()
        if high - low > 1 and sums[high] - sums[low] > bucket_bytes:
            middle = (low + high) // 2
            pending += [(middle, high), (low, middle)]
        else:
            directory[low:high] = bucket
            bucket += 1
    return directory


def _collapse(directory: np.ndarray):
    """Map side: one row for copies within a batch, with the bucket that owns their key."""
    shift = np.uint64(64 - (len(directory).bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one = pa.Table.from_batches([batch]).group_by(["key", "body", "text_sha256"]).aggregate(
                [("doc_id", "min"), ("doc_id", "count", pc.CountOptions(mode="all"))])
            slots = one["key"].to_numpy().view(np.uint64) >> shift
            yield from pa.table({
                "bucket": pa.array(directory[slots.astype(np.int64)]), "key": one["key"],
                "body": one["body"], "text_sha256": one["text_sha256"],
                "doc_id": one["doc_id_min"], "copies": one["doc_id_count"]}).to_batches()
    return run


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Owner side: rows come in key order; texts of one key form a chain, told apart by bytes."""
    names = ["bucket", "key", "chain", "keep_id", "group_size", "text_sha256"]
    types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.string()]
    now, chain = None, {}

    def done(key, links):
        return [(key[0], key[1], i, *link) for i, link in enumerate(links.values())]

    for batch in batches:
        out = []
        for bucket, key, body, digest, doc_id, copies in zip(
                *(batch.column(i).to_pylist() for i in range(6)), strict=True):
            if (bucket, key) != now:
                out += done(now, chain)
                now, chain = (bucket, key), {}
            link = chain.get(body)
            if link is None:
                chain[body] = [doc_id, copies, digest]
            else:
                link[0] = min((x for x in (link[0], doc_id) if x is not None), default=None)
                link[1] += copies
        yield _rows(out, names, types)
    yield _rows(done(now, chain), names, types)


def _rows(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def duplicate_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text", bucket_bytes: int = BUCKET_BYTES,
                     key: Column | None = None) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after white-space normalisation; a null text
    equals an empty one. Of equal texts the row with the smallest id is kept. A
    null id is never kept if its group has another; rows repeated with one id
    share its verdict. Other columns are ignored. An empty table gives no rows.
    ``key`` replaces the 64-bit hash of column ``body``, for example in tests.
    """
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        normalised(F.col(text_col)).alias("body"))
    keyed = texts.select("doc_id", "body", (F.xxhash64("body") if key is None else key).alias("key"),
                         F.sha2("body", 256).alias("text_sha256"))
    entries = written(spark, keyed.select("doc_id", "key", "text_sha256",
                                          F.octet_length("body").alias("n_bytes")), "dedup-entries")
    directory = build_directory(entries, bucket_bytes)
    owned = keyed.select("key", "body", "text_sha256", "doc_id").mapInArrow(
        _collapse(directory), "bucket int, key long, body string, text_sha256 string, "
                              "doc_id long, copies long")
    # Each task owns a run of neighbouring buckets, all of about equal size.
    buckets = int(directory[-1]) + 1
    tasks = min(buckets, MOST_TASKS)
    index = written(spark, owned.repartitionById(tasks, F.floor(F.col("bucket").cast("long") * tasks / buckets).cast("int"))
                    .sortWithinPartitions("bucket", "key").mapInArrow(_chain, INDEX_SCHEMA),
                    "dedup-index")
    found = attach_groups(entries.select("doc_id", "key", "text_sha256"),
                          index.select("key", "text_sha256", "keep_id", "group_size"),
                          ["key", "text_sha256"], "group_size")
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
