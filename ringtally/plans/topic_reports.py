"""Reports over the landed broker records: keys, partitions, lateness, windows.

Every report counts a message once however many times it landed: records are
collapsed on (topic, partition, offset) before anything is counted. Keys are
the raw key bytes read as UTF-8 text and compared byte for byte.

Each job takes a folder of Parquet tables and returns a DataFrame. Where the
result can be stated in plain SQL, the SQL is given beside the job (DuckDB
dialect, over the tables registered as views) and the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.functions.text import loose_key
from ringtally.operators.counts import count_by_key
from ringtally.operators.messages import MESSAGE_ID, PLAIN_TOPIC, distinct_messages, keyed_messages
from ringtally.operators.ring import host_topic_list
from ringtally.plans.common import (MICROS_PER_SECOND, batch_start, counter_store, dealt, delay_ms,
                                    floor_time, nearest_rank, records, ring, share)

TOP_N = 100


def top_keys(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` keys with the most messages in the plain and host topics.

    The top-n is taken per task before one small final sort; the share's
    denominator is a scalar subquery over the same counts.
    """
    topics = [PLAIN_TOPIC, *host_topic_list(ring(spark, tables_dir))]
    counts = count_by_key(keyed_messages(records(spark, tables_dir), topics))
    top = counts.orderBy(F.desc("delta"), F.asc("key")).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("delta"), F.asc("key"))).cast("int").alias("rank"),
        "key",
        F.col("delta").alias("messages"),
        share("delta", counts, "delta").alias("share"),
    )


TOP_KEYS_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key
  FROM topic_records
  WHERE key IS NOT NULL
    AND (topic = 'keyed_in' OR topic IN (SELECT replace(host, '.', '') FROM ring_tokens))
), counts AS (SELECT key, count(*) AS messages FROM msgs GROUP BY key)
SELECT CAST(row_number() OVER (ORDER BY messages DESC, key) AS INTEGER) AS rank, key,
       messages, messages / (SELECT sum(messages) FROM counts)::DOUBLE AS share
FROM counts ORDER BY messages DESC, key LIMIT 100
"""


def key_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: messages, distinct topics, first/last create time and landing time."""
    msgs = keyed_messages(records(spark, tables_dir), None, "timestamp", "landed_at")
    per_topic = msgs.groupBy("key", "topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("timestamp").alias("first_created"), F.max("timestamp").alias("last_created"),
        F.min("landed_at").alias("first_landed"), F.max("landed_at").alias("last_landed"))
    return per_topic.groupBy("key").agg(
        F.sum("messages").alias("messages"),
        F.count(F.lit(1)).cast("int").alias("topics"),
        F.min("first_created").alias("first_created"), F.max("last_created").alias("last_created"),
        F.min("first_landed").alias("first_landed"), F.max("last_landed").alias("last_landed"))


KEY_ACTIVITY_SUMMARY_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key,
         epoch_us("timestamp") AS ts_us, epoch_us(landed_at) AS landed_us
  FROM topic_records WHERE key IS NOT NULL
)
SELECT key, count(*) AS messages, CAST(count(DISTINCT topic) AS INTEGER) AS topics,
       make_timestamp(min(ts_us)) AS first_created, make_timestamp(max(ts_us)) AS last_created,
       make_timestamp(min(landed_us)) AS first_landed, make_timestamp(max(landed_us)) AS last_landed
FROM msgs GROUP BY key
"""


def topic_partition_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic-partition: rows, messages, copies, offset range and gaps, bytes."""
    per_message = records(spark, tables_dir).groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first(F.col("key").isNull()).alias("null_key"),
        F.first(F.coalesce(F.octet_length("key"), F.lit(0))).alias("key_bytes"),
        F.first(F.coalesce(F.octet_length("value"), F.lit(0))).alias("value_bytes"))
    stats = per_message.groupBy("topic", "partition").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count(F.when(F.col("null_key"), 1)).alias("null_keys"),
        F.sum("key_bytes").cast("bigint").alias("key_bytes"),
        F.sum("value_bytes").cast("bigint").alias("value_bytes"))
    return stats.select(
        "topic", "partition", "rows", "messages",
        (F.col("rows") - F.col("messages")).alias("duplicate_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "null_keys", "key_bytes", "value_bytes")


TOPIC_PARTITION_STATS_SQL = """
WITH msgs AS (
  SELECT topic, "partition", "offset", count(*) AS copies,
         bool_or(key IS NULL) AS null_key,
         max(coalesce(octet_length(key), 0)) AS key_bytes,
         max(coalesce(octet_length(value), 0)) AS value_bytes
  FROM topic_records GROUP BY ALL
)
SELECT topic, "partition", sum(copies)::BIGINT AS rows, count(*) AS messages,
       (sum(copies) - count(*))::BIGINT AS duplicate_rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       (max("offset") - min("offset") + 1 - count(*))::BIGINT AS gaps,
       count(*) FILTER (WHERE null_key) AS null_keys,
       sum(key_bytes)::BIGINT AS key_bytes, sum(value_bytes)::BIGINT AS value_bytes
FROM msgs GROUP BY topic, "partition"
"""


def duplicate_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message id present in more than one landed row, with its copies."""
    return (records(spark, tables_dir).groupBy("topic", "partition", "offset")
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


DUPLICATE_LANDINGS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM topic_records GROUP BY ALL HAVING count(*) > 1
"""


def late_records_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: untimed, late (> 5 min), ahead-of-landing messages, worst lateness."""
    msgs = distinct_messages(records(spark, tables_dir), "timestamp", "landed_at")
    late_us = F.unix_micros("landed_at") - F.unix_micros("timestamp")
    agg = msgs.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("timestamp").isNull(), 1)).alias("untimed"),
        F.count(F.when(late_us > 300 * MICROS_PER_SECOND, 1)).alias("late"),
        F.count(F.when(F.col("timestamp") > F.col("landed_at"), 1)).alias("ahead"),
        F.max(late_us).alias("max_late_us"))
    worst = F.col("max_late_us")
    return agg.select(
        "topic", "messages", "untimed", "late", "ahead",
        ((worst - F.pmod(worst, F.lit(MICROS_PER_SECOND))) / MICROS_PER_SECOND).cast("bigint")
        .alias("max_late_seconds"))


LATE_RECORDS_REPORT_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset",
         epoch_us(landed_at) - epoch_us("timestamp") AS late_us,
         "timestamp" IS NULL AS untimed, "timestamp" > landed_at AS ahead
  FROM topic_records
)
SELECT topic, count(*) AS messages,
       count(*) FILTER (WHERE untimed) AS untimed,
       count(*) FILTER (WHERE late_us > 300000000) AS late,
       count(*) FILTER (WHERE ahead) AS ahead,
       floor(max(late_us) / 1000000)::BIGINT AS max_late_seconds
FROM msgs GROUP BY topic
"""


def end_to_end_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: exact nearest-rank p50/p95/p99 and max of create-to-landing delay."""
    msgs = distinct_messages(
        records(spark, tables_dir).where(F.col("timestamp").isNotNull()), "timestamp", "landed_at")
    delays = msgs.select("topic", delay_ms().alias("delay_ms"))
    pct = nearest_rank(delays, ["topic"], "delay_ms", {"p50_ms": 0.50, "p95_ms": 0.95, "p99_ms": 0.99})
    return pct.select("topic", F.col("n").alias("timed"), "p50_ms", "p95_ms", "p99_ms",
                      F.col("max_value").alias("max_ms"))


END_TO_END_LATENCY_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset",
         floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000)::BIGINT AS d
  FROM topic_records WHERE "timestamp" IS NOT NULL
), ranked AS (
  SELECT topic, d, row_number() OVER (PARTITION BY topic ORDER BY d) AS rn,
         count(*) OVER (PARTITION BY topic) AS n
  FROM msgs
)
SELECT topic, max(n) AS timed,
       min(d) FILTER (WHERE rn >= greatest(1, ceil(0.50 * n))) AS p50_ms,
       min(d) FILTER (WHERE rn >= greatest(1, ceil(0.95 * n))) AS p95_ms,
       min(d) FILTER (WHERE rn >= greatest(1, ceil(0.99 * n))) AS p99_ms,
       max(d) AS max_ms
FROM ranked GROUP BY topic
"""


def throughput_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and 30-second processing-time batch, with the rate."""
    msgs = distinct_messages(records(spark, tables_dir), "landed_at", "key")
    return msgs.groupBy("topic", batch_start().alias("batch_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count("key").alias("keyed"),
    ).withColumn("per_second", F.col("messages") / F.lit(30.0))


THROUGHPUT_PER_BATCH_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", epoch_us(landed_at) AS us, key IS NOT NULL AS keyed
  FROM topic_records
)
SELECT topic, make_timestamp(us - (us % 30000000)) AS batch_start, count(*) AS messages,
       count(*) FILTER (WHERE keyed) AS keyed, count(*) / 30.0 AS per_second
FROM msgs GROUP BY ALL
"""


def event_time_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages per key and one-minute window of create time, late ones included."""
    msgs = keyed_messages(
        records(spark, tables_dir).where(F.col("timestamp").isNotNull()), [PLAIN_TOPIC], "timestamp")
    return msgs.groupBy(floor_time("timestamp", 60).alias("window_start"), "key").agg(
        F.count(F.lit(1)).alias("messages"))


EVENT_TIME_WINDOW_COUNTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, epoch_us("timestamp") AS us
  FROM topic_records WHERE topic = 'keyed_in' AND key IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT make_timestamp(us - (us % 60000000)) AS window_start, key, count(*) AS messages
FROM msgs GROUP BY ALL
"""


def sliding_window_topic_counts(spark: SparkSession, tables_dir: str,
                                size_minutes: int = 5, slide_minutes: int = 1) -> DataFrame:
    """Messages and distinct keys per topic in 5-minute windows sliding by 1 minute.

    Messages are first counted per (topic, slide step, key). A window counts a key at the key's first
    step in it, so only counts per step fan out to the windows, not the keys.
    """
    landed = records(spark, tables_dir)
    rows = landed.count()
    msgs = distinct_messages(dealt(landed, *MESSAGE_ID, rows=rows).where(F.col("timestamp").isNotNull()),
                             "timestamp", F.col("key").cast("string").alias("key"))
    step_us = slide_minutes * 60 * MICROS_PER_SECOND
    fan = size_minutes // slide_minutes
    steps = msgs.select("topic", F.unix_micros(floor_time("timestamp", slide_minutes * 60)).alias("step_us"), "key")
    per_step = dealt(steps, "topic", "step_us", "key", rows=rows).groupBy("topic", "step_us", "key").agg(
        F.count(F.lit(1)).alias("messages"))
    # Windows that hold this step of a key and none before it.
    before = F.lag("step_us").over(Window.partitionBy("topic", "key").orderBy("step_us"))
    first_in = F.coalesce(F.least(F.lit(fan), (F.col("step_us") - before) / step_us), F.lit(fan)).cast("int")
    per_gap = dealt(per_step, "topic", "key", rows=rows).withColumn("first_in", first_in).groupBy(
        "topic", "step_us", "first_in").agg(F.sum("messages").alias("messages"), F.count("key").alias("keys"))
    starts = per_gap.withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(fan - 1))))
    return starts.groupBy("topic", F.timestamp_micros(F.col("step_us") - F.col("back") * step_us).alias("window_start")).agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.coalesce(F.sum(F.when(F.col("back") < F.col("first_in"), F.col("keys"))), F.lit(0)).alias("distinct_keys"))


SLIDING_WINDOW_TOPIC_COUNTS_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key,
         epoch_us("timestamp") - (epoch_us("timestamp") % 60000000) AS m
  FROM topic_records WHERE "timestamp" IS NOT NULL
), fanned AS (
  SELECT topic, key, m - b * 60000000 AS w FROM msgs, range(5) t(b)
)
SELECT topic, make_timestamp(w) AS window_start, count(*) AS messages,
       count(DISTINCT key) AS distinct_keys
FROM fanned GROUP BY topic, w
"""


def key_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each plain-topic key: runs of messages with gaps of at most 30 minutes.

    Messages of one key inside one gap-wide time bucket are always in the same
    session, so they are first reduced per (key, bucket) by a plain aggregate.
    The gap test then runs over those bucket rows, at most one per bucket of
    the time span per key, so a hot key costs no more than a cold one.
    """
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    msgs = keyed_messages(
        records(spark, tables_dir).where(F.col("timestamp").isNotNull()), [PLAIN_TOPIC], "timestamp")
    us = F.unix_micros("timestamp")
    buckets = msgs.groupBy("key", ((us - F.pmod(us, F.lit(gap_us))) / gap_us).cast("bigint").alias("bucket")).agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("key").orderBy("bucket")
    gap = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(w))
    flagged = buckets.withColumn("starts", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    numbered = flagged.withColumn(
        "session", F.sum("starts").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("key", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"),
        F.sum("messages").cast("bigint").alias("messages")).drop("session")


KEY_SESSIONS_SQL = """
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, epoch_us("timestamp") AS us
  FROM topic_records WHERE topic = 'keyed_in' AND key IS NOT NULL AND "timestamp" IS NOT NULL
), flagged AS (
  SELECT key, us,
         CASE WHEN us - lag(us) OVER (PARTITION BY key ORDER BY us) <= 1800000000 THEN 0 ELSE 1 END AS s
  FROM msgs
), numbered AS (
  SELECT key, us, sum(s) OVER (PARTITION BY key ORDER BY us ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
)
SELECT key, make_timestamp(min(us)) AS session_start, make_timestamp(max(us)) AS session_end,
       count(*) AS messages
FROM numbered GROUP BY key, session
"""


def key_form_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw keys (sent or stored) whose loose form is shared with another raw key.

    The loose form is computed once per distinct raw key; grouping by it finds
    the shared forms without pairing keys with each other.
    """
    sent = count_by_key(keyed_messages(records(spark, tables_dir))).withColumnRenamed("delta", "messages")
    stored = counter_store(spark, tables_dir).select(F.col("counter_key").alias("key"), F.lit(True).alias("stored"))
    raw = sent.join(stored, "key", "full").select(
        F.col("key").alias("raw_key"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("stored", F.lit(False)).alias("stored"))
    loose = raw.withColumn("loose_key", loose_key("raw_key"))
    shared = loose.groupBy("loose_key").agg(F.count(F.lit(1)).alias("forms")).where(F.col("forms") > 1)
    return loose.join(shared.select("loose_key"), "loose_key", "left_semi").select(
        "loose_key", "raw_key", "messages", "stored")


def key_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and distinct keys per key byte length (NULL length for NULL keys)."""
    msgs = distinct_messages(records(spark, tables_dir), "key")
    per_key = msgs.groupBy("key").agg(F.count(F.lit(1)).alias("messages"))
    return per_key.groupBy(F.octet_length("key").cast("int").alias("key_length")).agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count("key").alias("distinct_keys"))


KEY_LENGTH_HISTOGRAM_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records)
SELECT CAST(octet_length(key) AS INTEGER) AS key_length, count(*) AS messages,
       count(DISTINCT key) AS distinct_keys
FROM msgs GROUP BY 1
"""


def hourly_count_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and hour of creation, as first published and after every hour in which more of them landed."""
    hour = lambda c: floor_time(c, 3600)
    added = distinct_messages(records(spark, tables_dir).where(F.col("timestamp").isNotNull()), "timestamp", "landed_at").groupBy(
        "topic", hour("timestamp").alias("event_hour"), hour("landed_at").alias("landed_hour")).agg(F.count("*").alias("added"))
    # At most one row per hour of landing.
    so_far = Window.partitionBy("topic", "event_hour").orderBy("landed_hour")
    return added.select("topic", "event_hour", "landed_hour", (F.row_number().over(so_far) - 1).cast("int").alias("revision"),
                        "added", F.sum("added").over(so_far).alias("total"))


HOURLY_COUNT_REVISIONS_SQL = """
SELECT topic, make_timestamp(event_hour * 3600000000) AS event_hour, make_timestamp(landed_hour * 3600000000) AS landed_hour,
       CAST(row_number() OVER w - 1 AS INTEGER) AS revision, added, CAST(sum(added) OVER w AS BIGINT) AS total
FROM (SELECT topic, epoch_us("timestamp") // 3600000000 AS event_hour, epoch_us(landed_at) // 3600000000 AS landed_hour, count(*) AS added
      FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp", landed_at FROM topic_records WHERE "timestamp" IS NOT NULL)
      GROUP BY ALL)
WINDOW w AS (PARTITION BY topic, event_hour ORDER BY landed_hour)
"""
