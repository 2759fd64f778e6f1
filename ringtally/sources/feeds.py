"""Socket line feeds: received chunks to text lines, in batch or incrementally.

A feed connection delivers a byte stream in chunks numbered by ``seq``. Lines
end at '\\n', '\\r\\n' or a lone '\\r'; a '\\r\\n' may be split across two chunks,
and a chunk may end inside a line or inside a multi-byte character. Lines are
decoded as UTF-8 with invalid bytes replaced by U+FFFD; empty lines are kept;
a final segment without a line end is a line if it is not empty.

The work stays per chunk: each chunk is split into pieces at its own line ends
(one small vectorized Python step), a two-level running sum over chunk
metadata only (no payload) numbers the lines, pieces that are whole lines pass
straight through, and only the fragments of lines that straddle chunks are
regrouped by line. So neither a connection's bytes nor all of its chunk
metadata ever pass through a single task.

``assemble_lines`` also takes and returns a *carry*: per connection, the open
(unterminated) tail, its line number, and the last seq and byte processed.
The streaming job feeds each micro-batch with the previous batch's carry.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ringtally.functions.text import utf8_text_replacing
from ringtally.session import ship_package

CONNECTION = ["feed", "connection"]
CR = 13
LF = 10
_LINE_END = re.compile(rb"\r\n|\r|\n")

CARRY_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("connection", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("last_byte", T.IntegerType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("open_bytes", T.BinaryType()),
])


def split_pieces(payload: bytes, skip_lf: bool) -> list[bytes]:
    """Pieces of one chunk between its line ends; the empty tail after a final line end is dropped."""
    if skip_lf and payload[:1] == bytes([LF]):
        payload = payload[1:]
    pieces = _LINE_END.split(payload)
    if pieces and pieces[-1] == b"":
        pieces.pop()
    return pieces


@pandas_udf(T.ArrayType(T.BinaryType()))
def _split_udf(payload: pd.Series, skip_lf: pd.Series) -> pd.Series:
    return pd.Series([split_pieces(bytes(p), bool(s)) for p, s in zip(payload, skip_lf)])


def distinct_chunks(chunks: DataFrame) -> DataFrame:
    """Chunks once per chunk_id (a chunk received twice is identical in every column)."""
    return chunks.distinct()


def empty_carry(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], CARRY_SCHEMA)


def _byte_value(one_byte: Column) -> Column:
    """A one-byte binary as an INT 0..255 (fixed width, so aggregates stay hash-based)."""
    return F.conv(F.hex(one_byte), 16, 10).cast("int")


def _chunk_metadata(chunks: DataFrame, carry: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Per chunk: skip_lf, fresh, start_line, n_ends; per connection: what the carry needs.

    Line numbers are a running sum of line ends over each connection's chunks.
    It is computed in two levels so that no window sees a whole connection:
    chunks are grouped in blocks of ``block_size`` seq numbers (a window inside
    each block), and one summary row per block is summed across the blocks of
    the connection. The carry from the previous batch is a block of its own
    that comes first.
    """
    payload_str = F.col("payload").cast("string")
    chunk = chunks.select(
        *CONNECTION, "seq",
        F.floor(F.col("seq") / block_size).cast("long").alias("block"),
        _byte_value(F.substring("payload", 1, 1)).alias("first_byte"),
        _byte_value(F.substring("payload", -1, 1)).alias("last_byte"),
        F.regexp_count(payload_str, F.lit(r"\r\n|\r|\n")).cast("long").alias("raw_ends"))
    wb = Window.partitionBy(*CONNECTION, "block").orderBy("seq")
    prev_in_block = F.lag("last_byte").over(wb)
    chunk = chunk.select(
        "*", prev_in_block.alias("prev_in_block"),
        (F.row_number().over(wb) == 1).alias("first_in_block"))
    local_skip = (F.col("prev_in_block").isNotNull() & (F.col("prev_in_block") == F.lit(CR))
                  & (F.col("first_byte") == F.lit(LF)))
    chunk = chunk.withColumn("local_skip", local_skip)
    blocks = chunk.groupBy(*CONNECTION, "block").agg(
        F.min_by("first_byte", "seq").alias("first_byte"),
        F.max_by("last_byte", "seq").alias("last_byte"),
        F.max("seq").alias("max_seq"),
        (F.sum("raw_ends") - F.sum(F.col("local_skip").cast("long"))).alias("ends_unless_skip"),
    ).withColumn("carry_line", F.lit(None).cast("long"))
    carried = carry.select(
        *CONNECTION, F.lit(-1).cast("long").alias("block"), F.lit(None).cast("int").alias("first_byte"),
        "last_byte", F.col("seq").alias("max_seq"), F.lit(0).cast("long").alias("ends_unless_skip"),
        F.col("line_no").alias("carry_line"))
    wt = Window.partitionBy(*CONNECTION).orderBy("block")
    prev_block_last = F.lag("last_byte").over(wt)
    summary = blocks.unionByName(carried).select(
        "*", prev_block_last.alias("prev_block_last"), F.lead("block").over(wt).isNull().alias("last_block"))
    first_skip = (F.col("prev_block_last").isNotNull() & (F.col("prev_block_last") == F.lit(CR))
                  & (F.col("first_byte") == F.lit(LF)))
    summary = summary.withColumn("first_skip", F.coalesce(first_skip, F.lit(False)))
    summary = summary.withColumn("block_ends", F.col("ends_unless_skip") - F.col("first_skip").cast("long"))
    summary = summary.withColumn(
        "block_start",
        F.coalesce(F.max("carry_line").over(Window.partitionBy(*CONNECTION)), F.lit(0))
        + F.coalesce(F.sum("block_ends").over(wt.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    new_carry_meta = summary.where("last_block").select(
        *CONNECTION, F.col("max_seq").alias("seq"), "last_byte",
        (F.col("block_start") + F.col("block_ends")).alias("line_no"))
    per_block = summary.where(F.col("block") >= 0).select(
        *CONNECTION, "block", "prev_block_last", "first_skip", "block_start")
    meta = chunk.join(per_block, [*CONNECTION, "block"])
    prev_last = F.when(F.col("first_in_block"), F.col("prev_block_last")).otherwise(F.col("prev_in_block"))
    meta = meta.select(
        *CONNECTION, "seq", "block", "raw_ends", "block_start",
        F.when(F.col("first_in_block"), F.col("first_skip")).otherwise(F.col("local_skip")).alias("skip_lf"),
        (prev_last.isNull() | prev_last.isin(F.lit(CR), F.lit(LF))).alias("fresh"),
    ).withColumn("n_ends", F.col("raw_ends") - F.col("skip_lf").cast("long"))
    meta = meta.withColumn(
        "start_line",
        F.col("block_start") + F.coalesce(F.sum("n_ends").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return meta.select(*CONNECTION, "seq", "skip_lf", "fresh", "start_line", "n_ends"), new_carry_meta


BLOCK_SIZE = 4096


def assemble_lines(chunks: DataFrame, carry: DataFrame | None = None,
                   block_size: int = BLOCK_SIZE) -> tuple[DataFrame, DataFrame]:
    """Lines completed by ``chunks`` (after ``carry``) and the carry left open.

    ``chunks`` must be distinct and, per connection, follow the carry's seq.
    Returns (lines: feed, connection, line_no, line_bytes, terminated) and the
    new carry (``CARRY_SCHEMA``), one row per connection seen so far.
    """
    ship_package()
    spark = chunks.sparkSession
    carry = carry if carry is not None else empty_carry(spark)
    chunk_meta, last = _chunk_metadata(chunks, carry, block_size)
    split = chunks.select(*CONNECTION, "seq", "payload").join(chunk_meta, [*CONNECTION, "seq"])
    pieces = split.select(
        *CONNECTION, "seq", "fresh", "start_line", "n_ends",
        F.posexplode(_split_udf(F.col("payload"), F.col("skip_lf"))).alias("pos", "piece"),
    ).select(
        *CONNECTION, "seq", "pos", "piece",
        (F.col("start_line") + F.col("pos")).alias("line_no"),
        (F.col("pos") < F.col("n_ends")).alias("terminated"),
        ((F.col("pos") > 0) | F.col("fresh")).alias("starts_line"),
    )
    whole = pieces.where(F.col("starts_line") & F.col("terminated")).select(
        *CONNECTION, "line_no", F.col("piece").alias("line_bytes"), F.lit(True).alias("terminated"))
    carried = carry.where(F.col("open_bytes").isNotNull()).select(
        *CONNECTION, "seq", F.lit(-1).alias("pos"), F.col("open_bytes").alias("piece"), "line_no",
        F.lit(False).alias("terminated"))
    fragments = pieces.where(~(F.col("starts_line") & F.col("terminated"))).drop("starts_line").unionByName(carried)
    ordered = F.array_sort(F.collect_list(F.struct("seq", "pos", "piece")))
    joined = fragments.groupBy(*CONNECTION, "line_no").agg(
        # Joined as hexadecimal text in one step, so that a line of many pieces costs no more than its length.
        F.unhex(F.array_join(F.transform(ordered, lambda x: F.hex(x["piece"])), "")).alias("line_bytes"),
        F.max("terminated").alias("terminated"))
    lines = whole.unionByName(joined.where("terminated"))
    open_tails = joined.where(~F.col("terminated")).select(*CONNECTION, F.col("line_bytes").alias("open_bytes"))
    new_carry = last.join(open_tails, CONNECTION, "left").select(*CARRY_SCHEMA.names)
    return lines, new_carry


def close_carry(carry: DataFrame) -> DataFrame:
    """Open tails as final unterminated lines (the feed has ended)."""
    return carry.where(F.col("open_bytes").isNotNull() & (F.octet_length("open_bytes") > 0)).select(
        *CONNECTION, "line_no", F.col("open_bytes").alias("line_bytes"), F.lit(False).alias("terminated"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """(feed, connection, line_no, line, terminated) with text decoded, bad bytes as U+FFFD."""
    return lines.select(*CONNECTION, "line_no", utf8_text_replacing("line_bytes").alias("line"), "terminated")


def feed_lines(chunks: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Every line of every connection, from the whole chunk table."""
    lines, carry = assemble_lines(distinct_chunks(chunks), block_size=block_size)
    return decode_lines(lines.unionByName(close_carry(carry)))


def line_stream_scan(spark: SparkSession, folder: str, fmt: str = "text", **options) -> DataFrame:
    """A stream of text lines (``value``) from a folder, or from a socket with ``fmt="socket"``.

    The socket source takes ``host`` and ``port`` options; it is meant for
    tests against a live feed and keeps no progress across restarts.
    """
    reader = spark.readStream.format(fmt)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(folder) if fmt != "socket" else reader.load()
