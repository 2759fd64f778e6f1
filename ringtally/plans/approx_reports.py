"""Approximate reports with stated error bounds: distinct keys, heavy hitters, quantiles.

* Distinct keys and heavy hitters: counted exactly. Spark first reduces the
  messages to one row per key in every task, so a hot key costs no more than
  another, and no sketch is needed to stay within the bounds.
* Quantiles: Spark's ``percentile_approx`` (Greenwald-Khanna style), whose
  answers are actual values with rank error at most ``1 / accuracy``.
* Spans of days: from sketches that a stream saved, see ``streaming/span_summaries.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.operators.counts import count_by_key
from ringtally.operators.messages import PLAIN_TOPIC, distinct_messages, keyed_messages
from ringtally.operators.ring import host_topic_list
from ringtally.plans.common import batch_start, delay_ms, records, ring
from ringtally.session import new_run_dir
from ringtally.sources.tables import stream_table
from ringtally.streaming.span_summaries import SUMMARY_SCHEMA, save_summaries, span_report

QUANTILE_ACCURACY = 10_000


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys per topic, and per 30-second batch of the plain topic."""
    plain = F.col("topic") == PLAIN_TOPIC
    # Copies of a message share its key and landing time, so they fall together here.
    pairs = records(spark, tables_dir).select(
        "topic", F.when(plain, batch_start()).alias("batch_start"), F.col("key").cast("string").alias("key")).distinct()
    # Every topic gets a row (0 when all its keys are NULL); batches only with keyed messages.
    per_topic = pairs.select("topic", "key").distinct().groupBy("topic").agg(F.count("key").alias("approx_keys"))
    per_batch = pairs.where(plain & F.col("key").isNotNull()).groupBy("topic", "batch_start").agg(F.count("key").alias("approx_keys"))
    return per_topic.select("topic", F.lit(None).cast("timestamp").alias("batch_start"), "approx_keys").unionByName(per_batch)


def approx_heavy_hitters(spark: SparkSession, tables_dir: str, threshold: float = 0.005) -> DataFrame:
    """Keys with at least ``threshold`` of the keyed messages of the plain and host topics, with their counts."""
    topics = [PLAIN_TOPIC, *host_topic_list(ring(spark, tables_dir))]
    counts = count_by_key(keyed_messages(records(spark, tables_dir), topics))
    everything = counts.agg(F.sum("delta").cast("double")).scalar()
    return counts.where(F.col("delta") >= F.lit(threshold) * everything).select("key", F.col("delta").alias("approx_messages"))


KEY_COUNT_QUANTILES = [0.5, 0.9, 0.99, 0.999]


def approx_key_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of messages per plain-topic key."""
    counts = count_by_key(keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC]))
    qs = F.array(*[F.lit(q) for q in KEY_COUNT_QUANTILES])
    est = counts.agg(F.percentile_approx("delta", qs, QUANTILE_ACCURACY).alias("v"))
    return est.select(F.posexplode("v").alias("i", "approx_count")).select(
        qs[F.col("i")].alias("q"), F.col("approx_count").cast("bigint").alias("approx_count"))


LATENCY_QUANTILES = [0.5, 0.95, 0.99]


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate create-to-landing delay quantiles per topic."""
    msgs = distinct_messages(records(spark, tables_dir).where(F.col("timestamp").isNotNull()),
                             "timestamp", "landed_at")
    qs = F.array(*[F.lit(q) for q in LATENCY_QUANTILES])
    est = msgs.groupBy("topic").agg(F.percentile_approx(delay_ms(), qs, QUANTILE_ACCURACY).alias("v"))
    return est.select("topic", F.posexplode("v").alias("i", "approx_ms")).select(
        "topic", qs[F.col("i")].alias("q"), F.col("approx_ms").cast("bigint").alias("approx_ms"))


def span_report_from_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct keys and 95th percentile delay per topic, for each day and for all days up to it.

    All topics are read once, as a stream that saves summaries; the report is made from these alone.
    """
    saved = save_summaries(stream_table(spark, tables_dir, "topic_records"), new_run_dir(spark, "span-summaries"))
    return span_report(spark.read.schema(SUMMARY_SCHEMA).parquet(saved)).withColumnsRenamed(
        {"delay_day_ms": "p95_day_ms", "delay_to_date_ms": "p95_to_date_ms"})
