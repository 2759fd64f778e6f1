"""Line assembly from feed chunks: split points, carries, and a whole-stream brute force."""

import itertools
import re

from pyspark.sql import functions as F

from ringtally.plans import feed_reports as FR
from ringtally.plans import stream_jobs as J
from ringtally.sources import feeds
from tests import brute

TEXT = "a\nb\r\n\né\rlast".encode("utf-8")
CHUNK_SCHEMA = "chunk_id bigint, feed string, connection int, seq int, received_at timestamp, payload binary"


def chunks_df(spark, parts, feed="f:1", connection=0, first_id=0):
    rows = [(first_id + i, feed, connection, i, None, bytearray(p)) for i, p in enumerate(parts)]
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def lines_of(df):
    return [r.line for r in feeds.feed_lines(df).orderBy("line_no").collect()]


def expected(data: bytes):
    parts = re.split("\r\n|\r|\n", data.decode("utf-8", "replace"))
    if parts[-1] == "":
        parts.pop()
    return parts


def split_variants(spark, variants):
    """One connection per way of cutting the text, all in one table."""
    rows, next_id = [], 0
    for conn, parts in enumerate(variants):
        for seq, p in enumerate(parts):
            rows.append((next_id, "f:1", conn, seq, None, bytearray(p)))
            next_id += 1
    return spark.createDataFrame(rows, CHUNK_SCHEMA)


def lines_by_connection(df, block_size=feeds.BLOCK_SIZE):
    out = {}
    for r in feeds.feed_lines(df, block_size).orderBy("connection", "line_no").collect():
        out.setdefault(r.connection, []).append(r.line)
    return out


def test_every_two_way_split(spark):
    variants = [[TEXT[:cut], TEXT[cut:]] for cut in range(1, len(TEXT))]
    got = lines_by_connection(split_variants(spark, variants))
    assert got == {c: ["a", "b", "", "é", "last"] for c in range(len(variants))}


def test_three_way_splits_and_duplicates(spark):
    variants = [[TEXT[:i], TEXT[i:j], TEXT[j:]] for i, j in itertools.combinations(range(1, len(TEXT)), 2)]
    df = split_variants(spark, variants)
    df = df.unionByName(df.where(F.col("seq") == 1))
    for block_size in (1, 2, feeds.BLOCK_SIZE):
        got = lines_by_connection(df, block_size)
        assert got == {c: ["a", "b", "", "é", "last"] for c in range(len(variants))}, block_size


def test_byte_by_byte_chunks_across_blocks(spark):
    data = "k\tv\r\n\r\ré\nend".encode() + b"\xff\r"
    variants = [[data[i:i + 1] for i in range(len(data))]]
    for block_size in (1, 2, 3, 5):
        assert lines_by_connection(split_variants(spark, variants), block_size) == {0: expected(data)}


def test_invalid_bytes_and_lone_cr(spark):
    data = b"ok\xff\r\rend\r\n"
    assert lines_of(chunks_df(spark, [data[:3], data[3:]])) == expected(data)


def test_carry_between_batches_matches_one_pass(spark):
    data = b"k1\tv\r" + b"\nk2\tv\n" + "é".encode()[:1] + "é".encode()[1:] + b"tail"
    parts = [data[:5], data[5:12], data[12:13], data[13:]]
    carry = None
    done = []
    for i, p in enumerate(parts):
        lines, carry = feeds.assemble_lines(chunks_df(spark, [p]).withColumn("seq", F.lit(i)).withColumn(
            "chunk_id", F.lit(i).cast("long")), carry)
        done += feeds.decode_lines(lines).collect()
        carry = spark.createDataFrame(carry.collect(), feeds.CARRY_SCHEMA)
    done += feeds.decode_lines(feeds.close_carry(carry)).collect()
    assert [r.line for r in sorted(done, key=lambda r: r.line_no)] == expected(data)


def test_against_whole_connection_decode(spark, small):
    got = sorted((r.feed, r.connection, r.line_no, r.line) for r in J.feed_line_ingest(spark, small).collect())
    chunks = {r["chunk_id"]: r for r in brute.load(small, "feed_chunks")}
    conns = {}
    for r in chunks.values():
        conns.setdefault((r["feed"], r["connection"]), []).append(r)
    want = []
    for (feed, conn), rows in conns.items():
        data = b"".join(r["payload"] for r in sorted(rows, key=lambda r: r["seq"]))
        want += [(feed, conn, i, line) for i, line in enumerate(expected(data))]
    assert got == sorted(want)
    stats = {r.feed: r for r in FR.feed_line_stats(spark, small).collect()}
    assert sum(r.lines for r in stats.values()) == len(want)
    keyed = [w for w in want if "\t" in w[3]]
    counts = {r.key: r.lines for r in FR.feed_key_counts(spark, small).collect()}
    assert sum(counts.values()) == len(keyed)
