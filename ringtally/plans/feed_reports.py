"""Reports over the socket feeds' lines (assembled as in :mod:`ringtally.sources.feeds`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.sources.feeds import feed_lines
from ringtally.sources.tables import read_table
from ringtally.streaming.feed_streams import keyed_line_counts

REPLACEMENT = "�"


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_lines(read_table(spark, tables_dir, "feed_chunks"))


def feed_line_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: connections, lines, empty, heartbeat, damaged and unterminated lines, longest line."""
    lines = lines_of(spark, tables_dir)
    per_conn = lines.groupBy("feed", "connection").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.length("line") == 0, 1)).alias("empty_lines"),
        F.count(F.when(F.col("line").startswith("# hb "), 1)).alias("heartbeats"),
        F.count(F.when(F.col("line").contains(REPLACEMENT), 1)).alias("damaged"),
        F.max(F.when(~F.col("terminated"), 1).otherwise(0)).alias("unterminated"),
        F.max(F.char_length("line")).alias("max_line_chars"))
    chunks = read_table(spark, tables_dir, "feed_chunks").select("feed", "connection").distinct()
    conns = chunks.join(per_conn, ["feed", "connection"], "left")
    return conns.groupBy("feed").agg(
        F.count(F.lit(1)).alias("connections"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("empty_lines"), F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce(F.sum("heartbeats"), F.lit(0)).cast("bigint").alias("heartbeats"),
        F.coalesce(F.sum("damaged"), F.lit(0)).cast("bigint").alias("damaged"),
        F.coalesce(F.sum("unterminated"), F.lit(0)).cast("bigint").alias("unterminated"),
        F.coalesce(F.max("max_line_chars"), F.lit(0)).cast("bigint").alias("max_line_chars"))


def feed_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key of 'KEY<TAB>VALUE' lines: lines and distinct feeds sending it."""
    lines = lines_of(spark, tables_dir).where(F.instr("line", "\t") > 0)
    per_feed = lines.groupBy(F.substring_index("line", "\t", 1).alias("key"), "feed").agg(
        F.count(F.lit(1)).alias("lines"))
    return per_feed.groupBy("key").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("feeds"))


def feed_key_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(key, delta) over all feed lines, as merged by the feed running-count job."""
    return keyed_line_counts(lines_of(spark, tables_dir))
