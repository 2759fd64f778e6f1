"""Broker sources: keyed topic records from Kafka in the landing table's shape.

The tests run on the Parquet landing tables (``sources.tables``); these
readers are the same records from a live broker through Spark's Kafka source
(the Kafka connector must be on the classpath; not exercised by the tests).
Offsets are tracked by the stream checkpoint, so each (topic, partition,
offset) is read once per query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_APPEND_TIME = 1


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                  starting_offsets: str = "earliest", **options) -> DataFrame:
    """A stream of (topic, partition, offset, timestamp, landed_at, key, value, headers).

    ``timestamp`` is the producer create time when the topic keeps create
    times; ``landed_at`` is the broker's log-append time when it keeps those,
    else the time the record was read.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("includeHeaders", "true"))
    for key, value in options.items():
        reader = reader.option(key, value)
    raw = reader.load()
    appended = F.col("timestampType") == LOG_APPEND_TIME
    return raw.select(
        "topic", "partition", "offset",
        F.when(~appended, F.col("timestamp")).alias("timestamp"),
        F.when(appended, F.col("timestamp")).otherwise(F.current_timestamp()).alias("landed_at"),
        "key", "value", "headers",
    )
