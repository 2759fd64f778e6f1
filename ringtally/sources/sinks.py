"""Topic sinks: plain and routed publishing to a broker or to a Parquet topic folder.

The Parquet backend lays topics out as ``topic=<name>`` folders, the
broker backend writes a ``topic`` column to Kafka (Spark's Kafka sink; needs
the Kafka connector on the classpath and is not exercised by the tests).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PUBLISHED_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("token", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("topic", T.StringType()),
])


def topic_publish(messages: DataFrame, folder: str, topic: str, fmt: str = "parquet", **options) -> None:
    """Append (key, value) messages to one topic."""
    rows = messages.select(F.col("key").cast("string"), F.col("value").cast("string"))
    if fmt == "kafka":
        writer = rows.write.format("kafka").option("topic", topic)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save()
        return
    rows.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").parquet(folder)


def publish_to_kafka(messages: DataFrame, bootstrap_servers: str, **options) -> None:
    """Send (key, value, topic) rows to Kafka; each row goes to the topic it names."""
    writer = (messages.select(F.col("key").cast("string"), F.col("value").cast("string"), "topic")
              .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers))
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.save()


def publish_routed(spark: SparkSession, placed: DataFrame, folder: str,
                   bootstrap_servers: str | None = None) -> DataFrame:
    """Append owned messages to their host topics; keep ownerless rows apart.

    With ``bootstrap_servers`` the owned messages also go to Kafka. Returns the
    published rows read back with an explicit schema (digit-only topic folder
    names are kept as text).
    """
    # One write for both, so that the messages are made and placed once.
    placed.withColumn("accepted", F.col("host").isNotNull()).write.mode("append").partitionBy("accepted", "topic").parquet(folder)
    columns = [f for f in PUBLISHED_SCHEMA.fields if f.name != "topic"] + [PUBLISHED_SCHEMA["topic"]]
    written = spark.read.schema(T.StructType([*columns, T.StructField("accepted", T.BooleanType())])).parquet(folder)
    published = written.where("accepted")
    if bootstrap_servers:
        publish_to_kafka(published, bootstrap_servers)
    return published.select(*PUBLISHED_SCHEMA.names)
