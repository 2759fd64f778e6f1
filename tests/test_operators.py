"""Operator-level checks: plans without exchanges, sinks, text cast, line streams, per-batch counts."""

import os

import pytest
from pyspark.sql import functions as F

from ringtally.operators import state as ST
from ringtally.operators.counts import colocated_count, write_bucketed
from ringtally.operators.messages import PLAIN_TOPIC
from ringtally.plans import ring_reports as G
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.session import new_run_dir
from ringtally.sources.feeds import line_stream_scan
from ringtally.sources.sinks import topic_publish
from ringtally.sources.tables import TOPIC_RECORDS, read_table, stream_folder
from ringtally.streaming import running_counts as RC
from ringtally.streaming.store import list_batches


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_colocated_count_has_no_exchange(spark):
    keys = spark.createDataFrame([(str(i % 37),) for i in range(500)], "key string")
    path = new_run_dir(spark, "bucketed")
    table = "bucketed_" + path.rsplit("-", 1)[-1]
    counted = colocated_count(write_bucketed(spark, keys, table, path, 8))
    plan = plan_of(counted)
    assert "Exchange" not in plan
    assert {r.key: r.delta for r in counted.collect()} == {str(k): len(range(k, 500, 37)) for k in range(37)}


def test_colocated_count_job_equals_plain_count(spark, small):
    from ringtally.operators.counts import count_by_key
    from ringtally.operators.messages import keyed_messages
    from ringtally.operators.ring import host_topic_list
    from ringtally.plans.common import records, ring
    topics = host_topic_list(ring(spark, small))
    direct = count_by_key(keyed_messages(records(spark, small), topics))
    assert sorted(G.colocated_count(spark, small).collect()) == sorted(direct.collect())


def test_bucketed_tables_merge_without_exchange(spark, small):
    merged = S.colocated_merge(spark, small)
    assert sorted(merged.collect()) == sorted(S.merge_counts_job(spark, small).collect())
    assert "Exchange" not in plan_of(merged)


def test_text_counter_cast_modes(spark):
    store = spark.createDataFrame([("a", "12"), ("b", "x")], "counter_key string, counter_total string")
    got = {r.counter_key: r.total for r in ST.text_counter_cast(store, on_invalid="null").collect()}
    assert got == {"a": 12, "b": None}
    with pytest.raises(Exception, match="invalid stored total"):
        ST.text_counter_cast(store).collect()
    typed = spark.createDataFrame([("a", -5), ("b", 0)], "key string, total bigint")
    assert {r.key: r.counter_total for r in ST.text_counter_cast(typed, to="string").collect()} == {"a": "-5", "b": "0"}


def test_topic_publish_appends(spark):
    folder = new_run_dir(spark, "publish")
    msgs = spark.createDataFrame([("1", "test1"), ("2", "test2")], "key string, value string")
    topic_publish(msgs, folder, "ups")
    topic_publish(msgs, folder, "ups")
    back = spark.read.schema("key string, value string, topic string").parquet(folder)
    assert back.count() == 4 and {r.topic for r in back.collect()} == {"ups"}


def test_line_stream_scan_keeps_empty_lines(spark):
    folder = new_run_dir(spark, "text-lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "wb") as fh:
        fh.write("a\n\nb\né\n".encode())
    out = new_run_dir(spark, "text-lines-out")
    q = (line_stream_scan(spark, folder).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", out + "-ck").trigger(availableNow=True).start())
    RC.run_to_end(q)
    assert sorted(r.value for r in spark.read.parquet(out).collect()) == sorted(["a", "", "b", "é"])


def test_micro_batch_counts_stream(spark, small):
    root = new_run_dir(spark, "micro-batches")
    per_trigger = J.stage_landing_slices(spark, small, f"{root}/input", 3)
    stream = stream_folder(spark, f"{root}/input", TOPIC_RECORDS, max_files_per_trigger=per_trigger)
    RC.run_to_end(RC.start_micro_batch_counts(RC.keyed_message_stream(stream, [PLAIN_TOPIC]), f"{root}/out",
                                              f"{root}/checkpoint", {"availableNow": True}))
    per_batch = spark.read.schema("key string, delta bigint, batch int").parquet(f"{root}/out")
    assert per_batch.select("batch").distinct().count() >= 3
    summed = {r.key: r.delta for r in per_batch.groupBy("key").agg(F.sum("delta").alias("delta")).collect()}
    from ringtally.plans.state_reports import count_by_key_job
    assert summed == {r.key: r.delta for r in count_by_key_job(spark, small).collect()}


def test_feed_ingest_restart_adds_no_line(spark, small):
    from ringtally.streaming import feed_streams as FS
    from ringtally.sources.tables import stream_table
    root = new_run_dir(spark, "feed-restart")
    first = FS.run_line_ingest(spark, stream_table(spark, small, "feed_chunks"), root).lines()
    rows = sorted(first.collect())
    again = FS.run_line_ingest(spark, stream_table(spark, small, "feed_chunks"), root).lines()
    assert sorted(again.collect()) == rows


def test_streamed_feed_totals_equal_batch_totals(spark, small):
    from ringtally.plans import feed_reports as FR
    from ringtally.plans.state_reports import _stored_valid
    stored, invalid = _stored_valid(spark, small)
    deltas = FR.feed_key_deltas(spark, small).join(invalid, "key", "left_anti")
    want = {r.key: r.total for r in stored.join(deltas, "key", "full").select(
        "key", (F.coalesce("stored", F.lit(0)) + F.coalesce("delta", F.lit(0))).alias("total")).collect()}
    got = {r.key: r.total for r in J.feed_running_counts(spark, small).collect()}
    assert got == want


def test_read_schema_keeps_digit_topics_as_text(spark, small):
    df = read_table(spark, small, "topic_records")
    assert dict(df.dtypes)["topic"] == "string"


def test_feed_stream_over_several_batches_equals_one_pass(spark, small):
    from ringtally.plans.feed_reports import lines_of
    from ringtally.sources.tables import FEED_CHUNKS
    from ringtally.streaming import feed_streams as FS
    root = new_run_dir(spark, "feed-batches")
    chunks = read_table(spark, small, "feed_chunks")
    bounds = chunks.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                        F.max(F.unix_micros("received_at")).alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"] + 1
    step = -(-(hi - lo) // 3)
    for i in range(3):
        micros = F.unix_micros("received_at")
        chunks.where((micros >= lo + i * step) & (micros < lo + (i + 1) * step)).coalesce(1).write.mode(
            "append").parquet(f"{root}/input")
    stream = stream_folder(spark, f"{root}/input", FEED_CHUNKS, max_files_per_trigger=1)
    ingest = FS.run_line_ingest(spark, stream, f"{root}/run")
    assert len(list_batches(spark, f"{ingest.root}/out")) >= 3
    got = sorted(ingest.lines().select("feed", "connection", "line_no", "line").collect())
    want = sorted(lines_of(spark, small).select("feed", "connection", "line_no", "line").collect())
    assert got == want


def test_results_do_not_depend_on_the_session_time_zone(spark, small):
    from ringtally.plans import state_reports as S
    from ringtally.plans import topic_reports as T

    def digest(df):
        cols = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
        return sorted(tuple(r) for r in df.select(*cols).collect())

    jobs = (T.throughput_per_batch, T.key_sessions, S.state_as_of, J.watermarked_window_counts)
    in_utc = [digest(job(spark, small)) for job in jobs]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        elsewhere = [digest(job(spark, small)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert in_utc == elsewhere


def test_feed_stream_parks_chunks_that_arrive_early(spark):
    from ringtally.sources import feeds
    from ringtally.sources.tables import FEED_CHUNKS
    from ringtally.streaming import feed_streams as FS
    data = "k1\tv\r\nk2\tv\n\nlast".encode()
    parts = [data[:4], data[4:9], data[9:14], data[14:]]
    rows = [(i, "f:1", 0, i, None, bytearray(p)) for i, p in enumerate(parts)]
    root = new_run_dir(spark, "feed-early")
    # Files arrive as seq 2, then 0, then 3, then 1 (and 0 again).
    for order in ([2], [0], [3], [1, 0]):
        spark.createDataFrame([rows[i] for i in order], FEED_CHUNKS).coalesce(1).write.mode("append").parquet(
            f"{root}/input")
    stream = stream_folder(spark, f"{root}/input", FEED_CHUNKS, max_files_per_trigger=1)
    ingest = FS.run_line_ingest(spark, stream, f"{root}/run")
    got = [r.line for r in ingest.lines().orderBy("line_no").collect()]
    want = [r.line for r in feeds.feed_lines(spark.createDataFrame(rows, FEED_CHUNKS)).orderBy("line_no").collect()]
    assert got == want == ["k1\tv", "k2\tv", "", "last"]
