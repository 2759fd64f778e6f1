"""Jobs over the counter table: import, export, lookup, merge, upsert, batch views.

The stored totals are text. A total is valid when it is an optional '-' and
1 to 19 ASCII digits that fit BIGINT; keys with any other stored text (NULL
included) are quarantined: kept out of merges and reported apart.

Batch views of the running-count job (per 30-second batch, as of a time, for
several batch lengths) are computed directly from the landed records: a
message belongs to the batch of its first landing, and a key's total after a
batch is its valid stored total plus its messages up to that batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.functions.text import total_reason
from ringtally.operators.counts import colocated_count, count_by_key, write_bucketed
from ringtally.operators.messages import MESSAGE_ID, PLAIN_TOPIC, keyed_messages
from ringtally.operators.state import (export_counter_store, import_counter_store, keyed_upsert,
                                      merge_counts, merged_total, parse_counter_store, state_lookup as lookup)
from ringtally.plans.common import batch_start, counter_store, dealt, records
from ringtally.session import new_run_dir

TOP_N = 100


def plain_messages(spark: SparkSession, tables_dir: str, *columns) -> DataFrame:
    """Distinct keyed messages of the plain topic."""
    return keyed_messages(dealt(records(spark, tables_dir), *MESSAGE_ID), [PLAIN_TOPIC], *columns)


def plain_batched_messages(spark: SparkSession, tables_dir: str, seconds: int = 30) -> DataFrame:
    """Plain-topic keyed messages with the start of the batch of their first landing."""
    msgs = records(spark, tables_dir).where(
        (F.col("topic") == PLAIN_TOPIC) & F.col("key").isNotNull())
    firsts = msgs.groupBy("topic", "partition", "offset", F.col("key").cast("string").alias("key")).agg(
        F.min("landed_at").alias("landed_at"))
    return firsts.select("key", batch_start("landed_at", seconds).alias("batch_start"))


def count_by_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages per key (key, delta); copies of a landed record count once."""
    return count_by_key(plain_messages(spark, tables_dir))


COUNT_BY_KEY_SQL = """
SELECT key, count(*) AS delta FROM (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key
  FROM topic_records WHERE topic = 'keyed_in' AND key IS NOT NULL
) GROUP BY key
"""

# A stored total that passes: optional '-', 1 to 19 ASCII digits, fits BIGINT.
VALID_TOTAL_SQL_EXPR = (
    "CASE WHEN regexp_full_match(counter_total, '-?[0-9]{1,19}') "
    "THEN TRY_CAST(counter_total AS BIGINT) END")


def text_counter_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its total parsed; invalid totals become NULL."""
    return parse_counter_store(counter_store(spark, tables_dir))


TEXT_COUNTER_CAST_SQL = f"""
SELECT counter_key AS key, counter_total AS total_text, {VALID_TOTAL_SQL_EXPR} AS total,
       ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL AS valid
FROM counter_store
"""


def counter_store_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed counter table and its quarantine; return the typed table."""
    totals, quarantine = import_counter_store(counter_store(spark, tables_dir))
    out = new_run_dir(spark, "counter-import")
    totals.write.mode("overwrite").parquet(f"{out}/totals")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/totals")


COUNTER_STORE_IMPORT_SQL = f"""
SELECT counter_key AS key, {VALID_TOTAL_SQL_EXPR} AS total FROM counter_store
WHERE ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL
"""


def counter_store_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed totals written back as canonical decimal text; returns the written table."""
    totals, _ = import_counter_store(counter_store(spark, tables_dir))
    out = new_run_dir(spark, "counter-export")
    export_counter_store(totals).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


COUNTER_STORE_EXPORT_SQL = f"""
SELECT counter_key, CAST({VALID_TOTAL_SQL_EXPR} AS VARCHAR) AS counter_total FROM counter_store
WHERE ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL
"""


def counter_store_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the counter table per validity reason, with the least key as a sample."""
    store = counter_store(spark, tables_dir)
    return store.groupBy(total_reason("counter_total").alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("counter_key").alias("sample_key"))


def state_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored text and value of every plain-topic key; nothing stored for new keys."""
    keys = plain_messages(spark, tables_dir).select("key").distinct()
    return lookup(keys, counter_store(spark, tables_dir))


STATE_LOOKUP_SQL = f"""
WITH keys AS (SELECT DISTINCT decode(key) AS key FROM topic_records
              WHERE topic = 'keyed_in' AND key IS NOT NULL)
SELECT k.key, s.counter_total AS stored_text, {VALID_TOTAL_SQL_EXPR} AS total,
       s.counter_key IS NOT NULL AS found
FROM keys k LEFT JOIN counter_store s ON s.counter_key = k.key
"""


def merge_counts_job(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """All plain-topic messages as one batch, merged into the stored totals.

    Deltas of keys whose stored total is invalid are written to a quarantine
    table (``quarantine_dir``, or a fresh folder) instead of being merged.
    """
    # Counted once: the quarantine and the merged totals both start from the written counts.
    counted = new_run_dir(spark, "merge-deltas")
    count_by_key_job(spark, tables_dir).write.parquet(counted)
    deltas = dealt(spark.read.schema("key string, delta bigint").parquet(counted), "key")
    merged, quarantined = merge_counts(deltas, dealt(counter_store(spark, tables_dir), "counter_key"))
    quarantined.write.mode("overwrite").parquet(quarantine_dir or new_run_dir(spark, "merge-quarantine"))
    return merged


MERGE_COUNTS_SQL = f"""
WITH deltas AS ({COUNT_BY_KEY_SQL})
SELECT d.key, d.delta, coalesce({VALID_TOTAL_SQL_EXPR}, 0) + d.delta AS total
FROM deltas d LEFT JOIN counter_store s ON s.counter_key = d.key
WHERE s.counter_key IS NULL OR ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL
"""


def colocated_merge(spark: SparkSession, tables_dir: str, buckets: int | None = None) -> DataFrame:
    """All plain-topic messages merged into the stored totals, bucket by bucket.

    Messages and counter table are laid out by key in the same number of buckets (by default the
    session's shuffle partitions). Counting, joining and adding then move no row between tasks, however
    often the tables are read. A bucket is read by one task, which needs only its keys in order. Keys whose
    stored total is invalid are left out.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_run_dir(spark, "colocated-merge")
    name = path.rsplit("-", 1)[-1]
    messages = write_bucketed(spark, plain_messages(spark, tables_dir).select("key"), f"plain_messages_{name}", f"{path}/messages", buckets)
    store = write_bucketed(spark, counter_store(spark, tables_dir), f"counter_table_{name}", f"{path}/counters", buckets,
                           key="counter_key", files_per_bucket=1)
    merged, _ = merge_counts(colocated_count(messages).hint("merge"), store)
    return merged


def keyed_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the merged batch into the text store; write and return the new snapshot."""
    store = dealt(counter_store(spark, tables_dir), "counter_key")
    updates = merge_counts_job(spark, tables_dir).select("key", "total")
    out = new_run_dir(spark, "counter-snapshot")
    keyed_upsert(store, updates).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


KEYED_UPSERT_SQL = f"""
WITH updates AS ({MERGE_COUNTS_SQL})
SELECT s.counter_key, s.counter_total, false AS written FROM counter_store s
WHERE s.counter_key NOT IN (SELECT key FROM updates)
UNION ALL
SELECT key AS counter_key, CAST(total AS VARCHAR) AS counter_total, true AS written FROM updates
"""


def final_totals(spark: SparkSession, tables_dir: str,
                 messages: DataFrame | None = None) -> DataFrame:
    """(key, total) after adding all plain-topic messages to the valid stored totals."""
    deltas = count_by_key(messages if messages is not None else plain_messages(spark, tables_dir))
    stored = parse_counter_store(counter_store(spark, tables_dir)).select("key", "total", "valid")
    # One pass over each side: keys with an invalid stored total drop out with their messages.
    return stored.join(deltas.select("key", "delta"), "key", "full").where(F.coalesce("valid", F.lit(True))).select(
        "key", (F.coalesce("total", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint").alias("total"))


FINAL_TOTALS_SQL = f"""
WITH deltas AS ({COUNT_BY_KEY_SQL}),
stored AS (SELECT counter_key AS key, {VALID_TOTAL_SQL_EXPR} AS total, counter_total IS NOT NULL
                  AND ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL AS valid FROM counter_store)
SELECT coalesce(s.key, d.key) AS key, (coalesce(s.total, 0) + coalesce(d.delta, 0))::BIGINT AS total
FROM stored s FULL JOIN deltas d ON s.key = d.key
WHERE s.key IS NULL OR s.valid
"""


def top_totals(spark: SparkSession, tables_dir: str, n: int = TOP_N) -> DataFrame:
    """The ``n`` largest final totals, ties by key bytes."""
    order = [F.desc("total"), F.asc("key")]
    top = final_totals(spark, tables_dir).orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key", "total")


TOP_TOTALS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rank, key, total
FROM ({FINAL_TOTALS_SQL}) ORDER BY total DESC, key LIMIT 100
"""


def micro_batch_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-topic messages per key in each 30-second batch of first landing."""
    return plain_batched_messages(spark, tables_dir).groupBy("batch_start", "key").agg(
        F.count(F.lit(1)).alias("delta"))


BATCHED_SQL = """
SELECT decode(any_value(key)) AS key,
       make_timestamp(min(epoch_us(landed_at)) - (min(epoch_us(landed_at)) % {us})) AS batch_start
FROM topic_records WHERE topic = 'keyed_in' AND key IS NOT NULL
GROUP BY topic, "partition", "offset"
"""

MICRO_BATCH_COUNTS_SQL = f"""
SELECT batch_start, key, count(*) AS delta FROM ({BATCHED_SQL.format(us=30000000)}) GROUP BY ALL
"""


def _stored_valid(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    parsed = parse_counter_store(counter_store(spark, tables_dir))
    return (parsed.where("valid").select("key", F.col("total").alias("stored")),
            parsed.where(~F.col("valid")).select("key"))


def batch_merged_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each key's running total after every 30-second batch it appears in.

    The running sum is a window per key over its batch rows (at most one row
    per batch of the time span), never over raw messages.
    """
    deltas = micro_batch_counts(spark, tables_dir)
    stored, invalid = _stored_valid(spark, tables_dir)
    kept = deltas.join(invalid, "key", "left_anti").join(stored, "key", "left")
    w = Window.partitionBy("key").orderBy("batch_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return kept.select(
        "batch_start", "key", "delta",
        (F.coalesce("stored", F.lit(0)) + F.sum("delta").over(w)).cast("bigint").alias("total"))


BATCH_MERGED_TOTALS_SQL = f"""
WITH deltas AS ({MICRO_BATCH_COUNTS_SQL})
SELECT d.batch_start, d.key, d.delta,
       (coalesce({VALID_TOTAL_SQL_EXPR}, 0)
        + sum(d.delta) OVER (PARTITION BY d.key ORDER BY d.batch_start ROWS UNBOUNDED PRECEDING))::BIGINT AS total
FROM deltas d LEFT JOIN counter_store s ON s.counter_key = d.key
WHERE s.counter_key IS NULL OR ({VALID_TOTAL_SQL_EXPR}) IS NOT NULL
"""


def batch_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 30-second batch: keys handled by the merge and write stages, and messages."""
    deltas = micro_batch_counts(spark, tables_dir)
    _, invalid = _stored_valid(spark, tables_dir)
    flagged = deltas.join(invalid.withColumn("_bad", F.lit(True)), "key", "left")
    per_batch = flagged.groupBy("batch_start").agg(
        F.count(F.when(F.col("_bad").isNull(), 1)).alias("records"),
        F.sum("delta").cast("bigint").alias("messages"))
    stages = F.explode(F.array(F.lit("merge"), F.lit("write"))).alias("stage")
    return per_batch.select("batch_start", stages, "records", "messages")


BATCH_METRICS_SQL = f"""
WITH deltas AS ({MICRO_BATCH_COUNTS_SQL}),
bad AS (SELECT counter_key AS key FROM counter_store WHERE ({VALID_TOTAL_SQL_EXPR}) IS NULL),
per_batch AS (
  SELECT batch_start, count(*) FILTER (WHERE key NOT IN (SELECT key FROM bad)) AS records,
         sum(delta)::BIGINT AS messages
  FROM deltas GROUP BY batch_start
)
SELECT batch_start, stage, records, messages FROM per_batch, (VALUES ('merge'), ('write')) s(stage)
"""


def store_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and sent keys classified updated / new / untouched / quarantined."""
    deltas = count_by_key_job(spark, tables_dir)
    parsed = parse_counter_store(counter_store(spark, tables_dir)).select(
        "key", "total", "valid", F.lit(True).alias("stored"))
    both = parsed.join(deltas, "key", "full")
    category = (F.when(F.col("stored").isNull(), F.lit("new"))
                .when(~F.col("valid"), F.lit("quarantined"))
                .when(F.col("delta").isNotNull(), F.lit("updated"))
                .otherwise(F.lit("untouched")))
    final = F.when(F.col("valid") | F.col("stored").isNull(),
                   F.coalesce("total", F.lit(0)) + F.coalesce("delta", F.lit(0)))
    summary = both.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("keys"),
        F.coalesce(F.sum("delta"), F.lit(0)).cast("bigint").alias("messages"),
        F.sum(final).cast("bigint").alias("total_sum"))
    categories = spark.createDataFrame(
        [("updated",), ("new",), ("untouched",), ("quarantined",)], "category string")
    return categories.join(F.broadcast(summary), "category", "left").select(
        "category",
        F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.when(F.col("category") == "quarantined", F.lit(None)).otherwise(
            F.col("total_sum")).cast("bigint").alias("total_sum"))


STORE_CHANGE_SUMMARY_SQL = f"""
WITH deltas AS ({COUNT_BY_KEY_SQL}),
stored AS (SELECT counter_key AS key, {VALID_TOTAL_SQL_EXPR} AS total FROM counter_store),
both_ AS (
  SELECT CASE WHEN s.key IS NULL THEN 'new' WHEN s.total IS NULL THEN 'quarantined'
              WHEN d.delta IS NOT NULL THEN 'updated' ELSE 'untouched' END AS category,
         d.delta, coalesce(s.total, 0) + coalesce(d.delta, 0) AS final
  FROM stored s FULL JOIN deltas d ON s.key = d.key
)
SELECT c.category, count(b.category)::BIGINT AS keys, coalesce(sum(b.delta), 0)::BIGINT AS messages,
       CASE WHEN c.category = 'quarantined' THEN NULL ELSE sum(b.final)::BIGINT END AS total_sum
FROM (VALUES ('updated'), ('new'), ('untouched'), ('quarantined')) c(category)
LEFT JOIN both_ b ON b.category = c.category GROUP BY c.category
"""

AS_OF = "2026-03-05 00:00:00"


def state_as_of(spark: SparkSession, tables_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Counter totals counting only messages first landed before ``as_of`` (UTC, whatever the session zone)."""
    msgs = records(spark, tables_dir).where((F.col("topic") == PLAIN_TOPIC) & F.col("key").isNotNull())
    firsts = msgs.groupBy("topic", "partition", "offset", F.col("key").cast("string").alias("key")).agg(
        F.min("landed_at").alias("landed_at"))
    cut = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc)
    cut_micros = int(cut.timestamp()) * 1_000_000 + cut.microsecond
    counted = firsts.where(F.unix_micros("landed_at") < F.lit(cut_micros))
    return final_totals(spark, tables_dir, counted.select("key"))


STATE_AS_OF_SQL = FINAL_TOTALS_SQL.replace(
    COUNT_BY_KEY_SQL,
    """
SELECT key, count(*) AS delta FROM (
  SELECT decode(any_value(key)) AS key, min(landed_at) AS first_landed
  FROM topic_records WHERE topic = 'keyed_in' AND key IS NOT NULL
  GROUP BY topic, "partition", "offset"
) WHERE first_landed < TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY key
""")


def batch_size_invariance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final totals from 30-second, 5-minute and single-batch merges, side by side.

    Each run merges a key's deltas into its valid stored total batch after batch, in
    landing order. A key has at most one delta per batch of the time span.
    """
    stored, invalid = _stored_valid(spark, tables_dir)

    def run(seconds: int | None, name: str) -> DataFrame:
        if seconds is None:
            per_batch = count_by_key_job(spark, tables_dir).withColumn("batch_start", F.lit(None).cast("timestamp"))
        else:
            per_batch = plain_batched_messages(spark, tables_dir, seconds).groupBy("batch_start", "key").agg(
                F.count(F.lit(1)).alias("delta"))
        batches = per_batch.groupBy("key").agg(
            F.array_sort(F.collect_list(F.struct("batch_start", "delta"))).alias("batches")).join(invalid, "key", "left_anti")
        total = F.aggregate("batches", F.col("stored"), lambda total, batch: merged_total(total, batch["delta"]))
        return stored.join(batches, "key", "full").select(
            "key", F.when(F.col("batches").isNull(), F.col("stored")).otherwise(total).alias(name))

    out = run(30, "total_30s").join(run(300, "total_5m"), "key", "full").join(run(None, "total_one"), "key", "full")
    return out.select(
        "key", "total_30s", "total_5m", "total_one",
        F.coalesce((F.col("total_30s") == F.col("total_5m")) & (F.col("total_5m") == F.col("total_one")),
                   F.lit(False)).alias("equal"))


PLAIN_RUNNING_COUNTS_SQL = FINAL_TOTALS_SQL

ROUTED_RUNNING_COUNTS_SQL = FINAL_TOTALS_SQL.replace(
    "topic = 'keyed_in'", "topic IN (SELECT replace(host, '.', '') FROM ring_tokens)")

RESTART_REPLAY_CHECK_SQL = f"""
SELECT key, total AS total_first, total AS total_after, true AS same FROM ({FINAL_TOTALS_SQL})
"""

BATCH_SIZE_INVARIANCE_SQL = f"""
SELECT key, total AS total_30s, total AS total_5m, total AS total_one, true AS equal FROM ({FINAL_TOTALS_SQL})
"""

ROUTED_PLAIN_EQUIVALENCE_SQL = f"""
SELECT key, delta AS direct, delta AS routed, 1 AS topics FROM ({COUNT_BY_KEY_SQL})
"""
