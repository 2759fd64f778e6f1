"""Jobs that place keys and load on the token ring.

Tokens are computed once per distinct key (after counting), never per raw
message, and keys meet the ring through the binned range join of
:mod:`ringtally.operators.ring`. The ring tables themselves are derived from
``ring_tokens`` (one row per virtual node).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.functions.murmur import key_token as token_of
from ringtally.operators import ring as R
from ringtally.operators.counts import colocated_count as count_colocated
from ringtally.operators.counts import count_by_key, write_bucketed
from ringtally.operators.messages import PLAIN_TOPIC, UNOWNED_TOPIC, keyed_messages
from ringtally.plans.common import counter_store, records, ring
from ringtally.session import new_run_dir

RF = 3


def _distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null message keys over all topics, as text."""
    return (records(spark, tables_dir).where(F.col("key").isNotNull())
            .select(F.col("key").cast("string").alias("key")).distinct())


def _plain_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_by_key(keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC]))


def _ring_hosts(rg: DataFrame) -> DataFrame:
    return rg.select("host").distinct()


def key_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ring token of every distinct non-null message key."""
    return _distinct_keys(spark, tables_dir).select("key", token_of("key").alias("token"))


def ring_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbered token ranges (previous token, token] with their owners; range 0 wraps."""
    rg = ring(spark, tables_dir)
    R.ring_shape(rg)
    return R.ring_ranges(rg)


RING_RANGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ring_token) - 1 AS INTEGER) AS range_id,
       coalesce(lag(ring_token) OVER (ORDER BY ring_token), max(ring_token) OVER ()) AS range_start,
       ring_token AS range_end, row_number() OVER (ORDER BY ring_token) = 1 AS wraps, host
FROM ring_tokens
"""


def range_replicas(spark: SparkSession, tables_dir: str, rf: int = RF) -> DataFrame:
    """Replica hosts of every range: owner first, then next distinct hosts clockwise."""
    return R.range_replicas(ring(spark, tables_dir), rf)


def range_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One topic '<start>_<end>' per range, placed on the range's owner."""
    rg = ring(spark, tables_dir)
    R.ring_shape(rg)
    return R.range_topics(rg)


RANGE_TOPICS_SQL = f"""
SELECT CAST(range_start AS VARCHAR) || '_' || CAST(range_end AS VARCHAR) AS topic,
       range_id AS "partition", host
FROM ({RING_RANGES_SQL})
"""


def host_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One topic per host (address without dots), partition 0; fails on a name collision."""
    return R.host_topics(ring(spark, tables_dir))


HOST_TOPICS_SQL = """
SELECT DISTINCT replace(host, '.', '') AS topic, 0 AS "partition", host FROM ring_tokens
"""


def token_owner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owning range and host of every distinct non-null message key."""
    keys = key_token(spark, tables_dir)
    return R.token_owner_join(keys, ring(spark, tables_dir)).select("key", "token", "range_id", "host")


def token_replica_join(spark: SparkSession, tables_dir: str, rf: int = RF) -> DataFrame:
    """The replica hosts of the range holding each distinct key's token."""
    keys = key_token(spark, tables_dir)
    return R.token_replica_join(keys, ring(spark, tables_dir), rf=rf).select("key", "replica_rank", "replica")


def _owned_counts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    rg = ring(spark, tables_dir)
    counts = _plain_counts(spark, tables_dir)
    owned = R.token_owner_join(counts.withColumn("token", token_of("key")), rg)
    return owned, counts


def host_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages and distinct keys per owning host; every ring host listed."""
    owned, _ = _owned_counts(spark, tables_dir)
    per_host = owned.groupBy("host").agg(F.sum("delta").alias("messages"), F.count(F.lit(1)).alias("distinct_keys"))
    hosts = _ring_hosts(ring(spark, tables_dir))
    joined = hosts.join(per_host, "host", "left")
    # Every key has one owner, so the hosts' messages sum to all input messages;
    # the total is a window over the per-host rows (one per host).
    messages = F.coalesce("messages", F.lit(0)).cast("bigint")
    return joined.select(
        "host", messages.alias("messages"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.try_divide(messages, F.sum(messages).over(Window.partitionBy())), F.lit(0.0)).alias("share"))


def replica_load(spark: SparkSession, tables_dir: str, rf: int = RF) -> DataFrame:
    """Plain-topic messages and distinct keys each host stores as any replica."""
    rg = ring(spark, tables_dir)
    counts = _plain_counts(spark, tables_dir).withColumn("token", token_of("key"))
    placed = R.token_replica_join(counts, rg, rf=rf)
    per_host = placed.groupBy(F.col("replica").alias("host")).agg(
        F.sum("delta").alias("messages"), F.count(F.lit(1)).alias("distinct_keys"))
    return _ring_hosts(rg).join(per_host, "host", "left").select(
        "host",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("distinct_keys", F.lit(0)).cast("bigint").alias("distinct_keys"))


def ring_ownership_share(spark: SparkSession, tables_dir: str, rf: int = RF) -> DataFrame:
    """Each host's tokens and its owned and replicated share of the token space."""
    rg = ring(spark, tables_dir)
    shape = R.ring_shape(rg)
    widths = R.range_widths(rg)
    owned = widths.groupBy("host").agg(F.count(F.lit(1)).alias("tokens"), F.sum("width").alias("owned"))
    replicas = R.range_replicas(rg, rf, shape)
    replicated = (replicas.join(widths.select("range_id", "width"), "range_id")
                  .groupBy(F.col("replica").alias("host")).agg(F.sum("width").alias("replicated")))
    space = float(R.TOKEN_SPACE)
    return owned.join(replicated, "host", "left").select(
        "host", "tokens",
        (F.col("owned").cast("double") / space).alias("owned_share"),
        (F.coalesce(F.col("replicated"), F.lit(0)).cast("double") / space).alias("replica_share"))


def routing_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per routed topic: messages, those not in their key owner's topic, and those in 'None'."""
    rg = ring(spark, tables_dir)
    topics = R.host_topic_list(rg)
    msgs = keyed_messages(records(spark, tables_dir), [UNOWNED_TOPIC, *topics])
    per_topic_key = msgs.groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    owned = R.token_owner_join(per_topic_key.withColumn("token", token_of("key")), rg)
    misplaced = F.col("topic") != R.host_topic_name(F.col("host"))
    return owned.groupBy("topic").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(misplaced, F.col("messages"))), F.lit(0)).cast("bigint").alias("misplaced"),
        F.coalesce(F.sum(F.when(misplaced & (F.col("topic") == UNOWNED_TOPIC), F.col("messages"))),
                   F.lit(0)).cast("bigint").alias("unowned_here"))


def range_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages per token range, share, and ratio to an even spread."""
    rg = ring(spark, tables_dir)
    shape = R.ring_shape(rg)
    counts = _plain_counts(spark, tables_dir)
    owned = R.token_owner_join(counts.withColumn("token", token_of("key")), rg, shape=shape)
    per_range = owned.groupBy("range_id").agg(F.sum("delta").alias("messages"))
    ranges = R.ring_ranges(rg).select("range_id", "host")
    messages = F.coalesce("messages", F.lit(0)).cast("bigint")
    # One row per range: the total is a window over those rows.
    total = F.sum(messages).over(Window.partitionBy()).cast("double")
    return ranges.join(per_range, "range_id", "left").select(
        "range_id", "host", messages.alias("messages"),
        F.coalesce(F.try_divide(messages, total), F.lit(0.0)).alias("share"),
        F.coalesce(F.try_divide(messages, total / F.lit(shape.tokens)), F.lit(0.0)).alias("ratio"))


def split_routable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages tagged routable under the original producer's owner search."""
    # One output row per message: the token is hashed per row and the ring is
    # met by broadcast, so no key is shuffled (a hot key stays spread out).
    rg = ring(spark, tables_dir)
    msgs = keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC])
    owners = R.token_owner_join(msgs.withColumn("token", token_of("key")), rg, coverage="interior")
    return owners.select(
        "topic", "partition", "offset", "key", "token", "host", F.col("host").isNotNull().alias("accepted"))


def routed_loss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed topics ('None' and host topics) with messages, keyed messages, and read flag."""
    topics = R.host_topic_list(ring(spark, tables_dir))
    recs = records(spark, tables_dir).where(F.col("topic").isin([UNOWNED_TOPIC, *topics]))
    msgs = recs.select("topic", "partition", "offset", "key").distinct()
    return msgs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count("key").alias("keyed_messages")
    ).withColumn("read", F.col("topic").isin(topics))


ROUTED_LOSS_REPORT_SQL = """
WITH hosts AS (SELECT DISTINCT replace(host, '.', '') AS topic FROM ring_tokens),
msgs AS (SELECT DISTINCT topic, "partition", "offset", key IS NOT NULL AS keyed FROM topic_records
         WHERE topic = 'None' OR topic IN (SELECT topic FROM hosts))
SELECT topic, count(*) AS messages, count(*) FILTER (WHERE keyed) AS keyed_messages,
       topic IN (SELECT topic FROM hosts) AS read
FROM msgs GROUP BY topic
"""


def routed_placement_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host-topic partition present in the data, with the host it belongs to."""
    placement = R.host_topics(ring(spark, tables_dir)).select("topic", "host")
    present = records(spark, tables_dir).select("topic", "partition").distinct()
    return present.join(F.broadcast(placement), "topic").select("topic", "partition", "host")


ROUTED_PLACEMENT_MAP_SQL = """
SELECT DISTINCT r.topic, r."partition", h.host
FROM topic_records r JOIN (SELECT DISTINCT replace(host, '.', '') AS topic, host FROM ring_tokens) h
  ON r.topic = h.topic
"""


def host_key_footprint(spark: SparkSession, tables_dir: str, rf: int = RF) -> DataFrame:
    """Distinct keys each host owns and holds as any replica once totals are written."""
    rg = ring(spark, tables_dir)
    shape = R.ring_shape(rg)
    stored = counter_store(spark, tables_dir).select(F.col("counter_key").alias("key"))
    sent = keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC]).select("key")
    keys = stored.unionByName(sent).distinct().withColumn("token", token_of("key"))
    placed = R.token_replica_join(keys, rg, rf=rf, shape=shape)
    per_host = placed.groupBy(F.col("replica").alias("host")).agg(
        F.count(F.when(F.col("replica_rank") == 1, 1)).alias("owned_keys"),
        F.count(F.lit(1)).alias("replica_keys"))
    return _ring_hosts(rg).join(per_host, "host", "left").select(
        "host",
        F.coalesce("owned_keys", F.lit(0)).cast("bigint").alias("owned_keys"),
        F.coalesce("replica_keys", F.lit(0)).cast("bigint").alias("replica_keys"))


def routed_plain_equivalence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: direct count vs the sum of per-host-topic counts after routing by owner."""
    rg = ring(spark, tables_dir)
    msgs = keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC])
    direct = count_by_key(msgs).withColumnRenamed("delta", "direct")
    # Each message is routed on its own (token per row, broadcast ring), then
    # counted per (topic, key) with partial aggregation: no key is shuffled raw.
    routed_msgs = R.token_owner_join(msgs.withColumn("token", token_of("key")), rg).select(
        "key", R.host_topic_name(F.col("host")).alias("routed_topic"))
    per_topic = routed_msgs.groupBy("routed_topic", "key").agg(F.count(F.lit(1)).alias("n"))
    routed = per_topic.groupBy("key").agg(
        F.sum("n").cast("bigint").alias("routed"), F.count(F.lit(1)).cast("int").alias("topics"))
    return direct.join(routed, "key", "full").select(
        "key", F.coalesce("direct", F.lit(0)).alias("direct"), F.coalesce("routed", F.lit(0)).alias("routed"),
        F.coalesce("topics", F.lit(0)).cast("int").alias("topics"))


def colocated_count(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """Host-topic messages per key, counted from a table bucketed by key (no exchange).

    The bucket count defaults to the session's shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    topics = R.host_topic_list(ring(spark, tables_dir))
    msgs = keyed_messages(records(spark, tables_dir), topics).select("key")
    path = new_run_dir(spark, "bucketed-messages")
    table = "routed_messages_" + path.rsplit("-", 1)[-1]
    bucketed = write_bucketed(spark, msgs, table, path, buckets)
    return count_colocated(bucketed)


COLOCATED_COUNT_SQL = """
SELECT key, count(*) AS delta FROM (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key FROM topic_records
  WHERE key IS NOT NULL AND topic IN (SELECT replace(host, '.', '') FROM ring_tokens)
) GROUP BY key
"""
