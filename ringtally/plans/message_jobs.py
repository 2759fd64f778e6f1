"""Message-level jobs: decode, keyed filter, sink shaping, placement and routed publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringtally.functions.murmur import key_token
from ringtally.operators import messages as M
from ringtally.operators import ring as R
from ringtally.operators.counts import direct_partition as place_directly
from ringtally.plans.common import records, ring
from ringtally.session import new_run_dir
from ringtally.sources.sinks import publish_routed


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with key and value as UTF-8 text (copies kept)."""
    return M.message_decode(records(spark, tables_dir))


MESSAGE_DECODE_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value FROM topic_records
"""


def drop_null_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages of all topics whose key is not null."""
    msgs = M.distinct_messages(records(spark, tables_dir), M.utf8_text("key").alias("key"))
    return M.drop_null_keys(msgs)


DROP_NULL_KEYS_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM topic_records WHERE key IS NOT NULL
"""

SINK_SCHEMA = T.StructType([
    T.StructField("slot_int", T.IntegerType()),
    T.StructField("slot_text", T.StringType()),
    T.StructField("slot_time", T.TimestampType()),
])


def conform_to_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition, key text and create time mapped by position onto (INT, STRING, TIMESTAMP)."""
    source = records(spark, tables_dir).select("partition", M.utf8_text("key").alias("key"), "timestamp")
    return M.conform_to_schema(source, SINK_SCHEMA)


CONFORM_TO_SCHEMA_SQL = """
SELECT "partition" AS slot_int, decode(key) AS slot_text, make_timestamp(epoch_us("timestamp")) AS slot_time
FROM topic_records
"""


def direct_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages of all topics, each in the partition of the result that its placing key names.

    The placing key is the broker partition plus one, as text: 1..n for n broker
    partitions. Any other key fails the job.
    """
    landed = records(spark, tables_dir)
    last = landed.agg(F.max("partition")).first()[0]
    n = 1 if last is None else int(last) + 1
    keyed = M.distinct_messages(landed).withColumn("placing_key", (F.col("partition") + 1).cast("string"))
    return place_directly(keyed, "placing_key", n).select(
        "topic", "partition", "offset", "placing_key", F.spark_partition_id().alias("placed_in"))


WORKLOAD_MESSAGES = 1_000_000
WORKLOAD_MAX_KEY = 1_000_000
WORKLOAD_SEED = 42


def routed_publish(spark: SparkSession, tables_dir: str, n: int = WORKLOAD_MESSAGES,
                   max_key: int = WORKLOAD_MAX_KEY, seed: int = WORKLOAD_SEED) -> DataFrame:
    """A seeded keyed load, each message appended to its owning host's topic.

    Returns the published messages read back from the topic sink, with token
    and host; rows without an owner (an empty ring) are written apart from the topics.
    """
    rg = ring(spark, tables_dir)
    shape = R.ring_shape(rg)
    load = M.message_encode(M.keyed_workload(spark, n, max_key, seed), "key_id").drop("key_id")
    tokens = load.withColumn("token", key_token("key"))
    R.host_topic_list(rg)  # fails on a topic name collision before anything is written
    placed = R.token_owner_join(tokens, rg, shape=shape).withColumn("topic", R.host_topic_name(F.col("host")))
    out = new_run_dir(spark, "routed-publish")
    return publish_routed(spark, placed.select("id", "key", "value", "token", "host", "topic"), out)


PUBLISHED_LOG = "id bigint, partition int, offset bigint, key string, value string, topic string"


def topic_publish(spark: SparkSession, tables_dir: str, n: int = WORKLOAD_MESSAGES,
                  max_key: int = WORKLOAD_MAX_KEY, seed: int = WORKLOAD_SEED) -> DataFrame:
    """A seeded keyed load appended to the plain topic, after the messages it holds already.

    Ids go round the topic's partitions, so every message's offset follows from its id
    and the partition's last offset. The topic is a folder of written messages; returns the new ones.
    """
    held = M.distinct_messages(records(spark, tables_dir).where(F.col("topic") == M.PLAIN_TOPIC),
                               M.utf8_text("key").alias("key"), M.utf8_text("value").alias("value"))
    folder = f"{new_run_dir(spark, 'topic-publish')}/topics"
    shape = lambda df, key: df.select(key.cast("bigint").alias("id"), "partition", "offset", "key", "value", "topic")
    shape(held, F.lit(None)).write.mode("append").partitionBy("topic").parquet(folder)
    ends = {r.partition: r.last for r in held.groupBy("partition").agg(F.max("offset").alias("last")).collect()} or {0: -1}
    order = sorted(ends)
    slot = F.pmod(F.col("id"), F.lit(len(order))).cast("int")
    load = M.message_encode(M.keyed_workload(spark, n, max_key, seed), "key_id").select(
        "id", "key", "value", F.lit(M.PLAIN_TOPIC).alias("topic"),
        F.get(F.array(*[F.lit(p).cast("int") for p in order]), slot).alias("partition"),
        (F.get(F.array(*[F.lit(ends[p]).cast("bigint") for p in order]), slot) + 1
         + F.floor(F.col("id") / len(order))).alias("offset"))
    shape(load, F.col("id")).write.mode("append").partitionBy("topic").parquet(folder)
    return spark.read.schema(PUBLISHED_LOG).parquet(folder).where("id is not null").select(
        "id", "topic", "partition", "offset", "key", "value")
