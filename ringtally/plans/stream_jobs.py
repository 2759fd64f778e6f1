"""Streaming jobs run over everything available, returning their output tables.

Each job runs a real Structured Streaming query with ``availableNow`` over the
landed tables, with its checkpoint and output in a fresh folder under the
session's work root, and returns the written output read back as a batch
DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ringtally.operators.messages import PLAIN_TOPIC
from ringtally.operators.ring import host_topic_list
from ringtally.plans.common import batch_start
from ringtally.session import new_run_dir
from ringtally.sources.tables import FILES_PER_TRIGGER, TOPIC_RECORDS, read_table, stream_folder, stream_table
from ringtally.streaming import event_windows as EW
from ringtally.streaming import feed_streams as FS
from ringtally.streaming import running_counts as RC
from ringtally.streaming import topic_streams as TS
from ringtally.streaming.latest_values import LatestValues, run_latest_values
from ringtally.streaming.store import SEED_BATCH


def plain_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final counter table of the plain-topic running-count job."""
    job = RC.plain_running_counts_job(spark, tables_dir, new_run_dir(spark, "plain-running-counts"))
    return job.totals()


def routed_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final counter table of the routed running-count job (host topics only)."""
    job = RC.routed_running_counts_job(spark, tables_dir, new_run_dir(spark, "routed-running-counts"))
    return job.totals()


def running_job_stage_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time that each batch of the plain running-count job took to merge and to write, with its keys and messages."""
    job = RC.plain_running_counts_job(spark, tables_dir, new_run_dir(spark, "stage-times"))
    return job.store.metrics().where("records > 0").select("batch_id", "stage", "records", "messages", "elapsed_ms")


def micro_batch_delta_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per key and 30-second landing batch, logged while the plain topic streams in.

    A landing batch whose messages arrive in several micro-batches has a row in each;
    reading the log adds them up.
    """
    plain = stream_table(spark, tables_dir, "topic_records").where((F.col("topic") == PLAIN_TOPIC) & F.col("key").isNotNull())
    deltas = lambda fresh: fresh.groupBy(batch_start().alias("batch_start"), F.col("key").cast("string").alias("key")).agg(
        F.count(F.lit(1)).alias("delta"))
    log = TS.write_messages(plain, deltas, new_run_dir(spark, "delta-log"))
    return spark.read.schema("batch_start timestamp, key string, delta bigint").parquet(log).groupBy("batch_start", "key").agg(
        F.sum("delta").alias("delta"))


def _data_files(spark: SparkSession, folder: str) -> int:
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return 0
    return sum(1 for st in fs.listStatus(path) if st.getPath().getName().endswith(".parquet"))


def stage_landing_slices(spark: SparkSession, tables_dir: str, folder: str, slices: int) -> int:
    """Copy the plain topic's records into ``folder`` as ``slices`` landing-time slices.

    Slices are written one after another (each with the write's normal
    parallelism), so every file of a slice is older than every file of the
    next. Returns the largest number of files any slice wrote: reading that
    many files per trigger keeps the stream in landing order.
    """
    plain = read_table(spark, tables_dir, "topic_records").where(F.col("topic") == PLAIN_TOPIC)
    bounds = plain.agg(F.min(F.unix_micros("landed_at")).alias("lo"),
                       F.max(F.unix_micros("landed_at")).alias("hi")).first()
    if bounds["lo"] is None:
        spark.createDataFrame([], TOPIC_RECORDS).write.mode("append").parquet(folder)
        return 1
    lo, hi = int(bounds["lo"]), int(bounds["hi"]) + 1
    step = max(1, -(-(hi - lo) // slices))
    widest, before = 1, _data_files(spark, folder)
    for i in range(slices):
        micros = F.unix_micros("landed_at")
        part = plain.where((micros >= lo + i * step) & (micros < lo + (i + 1) * step))
        part.write.mode("append").parquet(folder)
        after = _data_files(spark, folder)
        widest, before = max(widest, after - before), after
    return widest


def rewind(spark: SparkSession, checkpoint: str, batch_id: int) -> None:
    """Set a stopped job's checkpoint back so that its next run repeats ``batch_id`` with the same input.

    The plan of that batch stays; its commit mark and all marks of later batches go.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(checkpoint).getFileSystem(spark._jsc.hadoopConfiguration())
    for log, first in (("commits", batch_id), ("offsets", batch_id + 1)):
        for status in fs.listStatus(path(f"{checkpoint}/{log}")):
            name = status.getPath().getName()
            if name.isdigit() and int(name) >= first:
                fs.delete(status.getPath(), False)


def restart_replay_check(spark: SparkSession, tables_dir: str, slices: int = 4) -> DataFrame:
    """Run the plain job, stop, restart, replay its last batch and add an empty batch.

    The plain topic's records are laid out as several landing-time slices so
    the job runs several micro-batches (about one slice per trigger). To replay the
    last batch that added anything, the job's own checkpoint is set back to before it.
    """
    root = new_run_dir(spark, "restart-replay")
    source = f"{root}/input"
    per_trigger = stage_landing_slices(spark, tables_dir, source, slices)
    job = _run_plain_from(spark, tables_dir, root, source, per_trigger)
    first_batch = job.store.latest()
    total_first = job.totals().withColumnRenamed("total", "total_first")
    total_first.write.mode("overwrite").parquet(f"{root}/total_first")
    _run_plain_from(spark, tables_dir, root, source, per_trigger)
    rewind(spark, job.checkpoint, first_batch)
    _run_plain_from(spark, tables_dir, root, source, per_trigger)
    spark.createDataFrame([], TOPIC_RECORDS).coalesce(1).write.mode("append").parquet(source)
    job = _run_plain_from(spark, tables_dir, root, source, per_trigger)
    after = job.totals().withColumnRenamed("total", "total_after")
    first_read = spark.read.parquet(f"{root}/total_first")
    return first_read.join(after, "key", "full").select(
        "key", "total_first", "total_after",
        F.coalesce(F.col("total_first") == F.col("total_after"), F.lit(False)).alias("same"))


def _run_plain_from(spark: SparkSession, tables_dir: str, root: str, source: str,
                    files_per_trigger: int) -> RC.RunningCounts:
    store = RC.SnapshotStore(spark, f"{root}/store")
    if not store.seeded():
        store.seed(read_table(spark, tables_dir, "counter_store"))
    stream = stream_folder(spark, source, TOPIC_RECORDS, max_files_per_trigger=files_per_trigger)
    query = RC.start_running_counts(RC.keyed_message_stream(stream, [PLAIN_TOPIC]), store,
                                    f"{root}/checkpoint", {"availableNow": True})
    RC.run_to_end(query)
    return RC.RunningCounts(spark, store, f"{root}/checkpoint")


def _scan(spark: SparkSession, tables_dir: str, topics: list[str], label: str) -> DataFrame:
    chosen = stream_table(spark, tables_dir, "topic_records").where(F.col("topic").isin(topics))
    out = TS.write_messages(chosen, TS.topic_messages, new_run_dir(spark, label))
    return spark.read.schema(TS.SCAN_SCHEMA).parquet(out).select(*TS.SCAN_SCHEMA.names)


def topic_scan(spark: SparkSession, tables_dir: str, topic: str = PLAIN_TOPIC) -> DataFrame:
    """One topic read as a stream from its earliest offset, each message once."""
    return _scan(spark, tables_dir, [topic], "topic-scan")


def multi_topic_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All host topics of the ring read as one stream; no other topic is read."""
    topics = host_topic_list(read_table(spark, tables_dir, "ring_tokens"))
    return _scan(spark, tables_dir, topics, "multi-topic-scan")


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every topic, decoded and deduplicated, in a table partitioned by topic."""
    out = TS.write_messages(stream_table(spark, tables_dir, "topic_records"), TS.archived_messages,
                            new_run_dir(spark, "topic-archive"), partition_by=("topic",))
    archived = spark.read.schema(TS.ARCHIVE_SCHEMA).parquet(out)
    return archived.select("topic", "partition", "offset", "timestamp", "landed_at", "key", "value", "headers")


def stream_dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: distinct messages, keyed messages and distinct keys, from a stream."""
    root = new_run_dir(spark, "stream-dedup-counts")
    return TS.run_dedup_counts(spark, lambda: stream_table(spark, tables_dir, "topic_records"), root)


def feed_line_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The socket feeds' chunks as a table of lines, assembled incrementally from a stream."""
    root = new_run_dir(spark, "feed-lines")
    ingest = FS.run_line_ingest(spark, stream_table(spark, tables_dir, "feed_chunks"), root)
    return ingest.lines().select("feed", "connection", "line_no", "line")


def feed_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed feed lines merged into the stored counter totals by a streaming job."""
    root = new_run_dir(spark, "feed-running-counts")
    ingest, store = FS.run_feed_counts(
        spark, stream_table(spark, tables_dir, "feed_chunks"),
        read_table(spark, tables_dir, "counter_store"), root)
    return FS.feed_totals(ingest, store)


def latest_value_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plain-topic key's latest value; keys whose latest value is null are gone."""
    root = new_run_dir(spark, "latest-values")
    table = LatestValues(spark, f"{root}/table")
    plain = stream_table(spark, tables_dir, "topic_records").where(F.col("topic") == PLAIN_TOPIC)
    run_latest_values(plain, table, f"{root}/checkpoint")
    return table.table()


def streaming_state_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key, the count that a stream keeps as its state beside what the running-count job added to the stored total.

    Half of the landing time is read first; then both jobs are started again from their checkpoints for the rest.
    """
    root = new_run_dir(spark, "state-audit")
    stage_landing_slices(spark, tables_dir, f"{root}/staged", 1)
    landed = spark.read.schema(TOPIC_RECORDS).parquet(f"{root}/staged")
    middle = landed.agg(F.timestamp_micros(F.floor((F.min(F.unix_micros("landed_at")) + F.max(F.unix_micros("landed_at"))) / 2))).first()[0]
    later = F.coalesce(F.col("landed_at") >= F.lit(middle).cast("timestamp"), F.lit(False))
    for part in (landed.where(~later), landed.where(later)):
        part.write.mode("append").parquet(f"{root}/input")
        job = _run_plain_from(spark, tables_dir, root, f"{root}/input", FILES_PER_TRIGGER)
        keyed = stream_folder(spark, f"{root}/input", TOPIC_RECORDS, FILES_PER_TRIGGER).where(F.col("key").isNotNull())
        counts = keyed.select("partition", "offset", F.col("key").cast("string").alias("key")).dropDuplicates(["partition", "offset"]).groupBy("key").count()
        RC.run_to_end(counts.writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{root}/counts")
                      .trigger(availableNow=True).start())
    operators = spark.read.format("state-metadata").load(f"{root}/counts").where("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(f"{root}/counts").select(
        F.col("key.key").alias("key"), F.col("value.count").alias("state_count"))
    stored = job.store.snapshot(SEED_BATCH).withColumnRenamed("total", "stored")
    gain = F.col("total") - F.coalesce("stored", F.lit(0))
    return (state.join(job.store.quarantined_keys(), "key", "left_anti").join(job.totals(), "key", "left").join(stored, "key", "left")
            .select("key", "state_count", gain.alias("table_gain"), F.coalesce(gain == F.col("state_count"), F.lit(False)).alias("same")))


#: Landing time in one file of the watermark jobs' input.
SLICE_SECONDS = 3600
#: Messages that a micro-batch of these jobs takes in, unless a single slice has more.
BATCH_MESSAGES = 2_000_000


def stage_in_landing_order(spark: SparkSession, messages: DataFrame, folder: str, seconds: int) -> str:
    """Write ``messages`` in one pass, a folder per slice of landing time; returns where a file stream finds them in order.

    A file stream reads older files first, so each file gets its slice's landing time. Where the
    file system keeps no such times, the slices are written anew, one after the other.
    """
    start = (F.unix_micros(batch_start(seconds=seconds)) / 1000).cast("long")
    messages.withColumn("slice", start).repartition("slice").write.partitionBy("slice").parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    slices = sorted(int(s.getPath().getName().removeprefix("slice=")) for s in fs.listStatus(path(folder)) if s.isDirectory())
    kept = True
    for at in slices:
        for status in fs.listStatus(path(f"{folder}/slice={at}")):
            fs.setTimes(status.getPath(), at, -1)
            kept = kept and fs.getFileStatus(status.getPath()).getModificationTime() == at
    if kept and slices:
        return folder
    messages.limit(0).coalesce(1).write.parquet(f"{folder}-ordered")
    for at in slices:
        spark.read.schema(messages.schema).parquet(f"{folder}/slice={at}").coalesce(1).write.mode("append").parquet(f"{folder}-ordered")
    return f"{folder}-ordered"


def _on_time(spark: SparkSession, tables_dir: str, label: str, seconds: int) -> DataFrame:
    """Plain-topic messages that a stream in landing order keeps under its watermark."""
    root = new_run_dir(spark, label)
    messages = EW.timed_messages(read_table(spark, tables_dir, "topic_records"), PLAIN_TOPIC)
    source = stage_in_landing_order(spark, messages, f"{root}/input", seconds)
    sizes = messages.groupBy(batch_start(seconds=seconds)).count().agg(F.max("count").alias("largest"), F.sum("count").alias("all")).first()
    largest = sizes["largest"] or 1
    slices = max(1, BATCH_MESSAGES // largest)
    stream = stream_folder(spark, source, StructType.fromDDL(EW.ON_TIME_SCHEMA), max_files_per_trigger=slices)
    RC.run_to_end(EW.start_on_time(stream, PLAIN_TOPIC, f"{root}/on-time", f"{root}/checkpoint",
                                   batch_messages=min(sizes["all"] or 0, largest * slices)))
    return spark.read.schema(EW.ON_TIME_SCHEMA).parquet(f"{root}/on-time")


def watermarked_window_counts(spark: SparkSession, tables_dir: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per key and one-minute create-time window, the messages that a 10-minute watermark keeps."""
    return EW.window_counts(_on_time(spark, tables_dir, "window-counts", slice_seconds))


def late_record_side_output(spark: SparkSession, tables_dir: str, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Messages that arrive behind the watermark, in a side table instead of dropped silently."""
    on_time = _on_time(spark, tables_dir, "late-records", slice_seconds)
    out = new_run_dir(spark, "late-records-table")
    late = EW.late_messages(read_table(spark, tables_dir, "topic_records"), PLAIN_TOPIC, on_time)
    late.write.parquet(out)
    return spark.read.schema(late.schema).parquet(out)


# What the streaming jobs must end with, stated over the landed tables (DuckDB).
TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_records WHERE topic = 'keyed_in'
"""

MULTI_TOPIC_SCAN_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM topic_records WHERE topic IN (SELECT replace(host, '.', '') FROM ring_tokens)
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, "partition", "offset", make_timestamp(epoch_us(any_value("timestamp"))) AS "timestamp",
       make_timestamp(epoch_us(any_value(landed_at))) AS landed_at,
       decode(any_value(key)) AS key, decode(any_value(value)) AS value, any_value(headers) AS headers
FROM topic_records GROUP BY topic, "partition", "offset"
"""

STREAM_DEDUP_COUNTS_SQL = """
SELECT topic, count(*) AS messages, count(key) AS keyed, count(DISTINCT key) AS distinct_keys
FROM (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records) GROUP BY topic
"""
