"""Streaming jobs: multi-batch runs, restarts, replays and event-time watermarks."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from ringtally.operators.messages import PLAIN_TOPIC
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.session import new_run_dir
from ringtally.sources.tables import TOPIC_RECORDS, read_table, stream_folder, stream_table
from ringtally.streaming import running_counts as RC
from ringtally.streaming.seen import SeenMessages
from ringtally.streaming.store import SnapshotStore, list_batches


def stage(spark, small, folder, slices):
    return J.stage_landing_slices(spark, small, folder, slices)


def run_plain(spark, small, root, source, per_trigger=1):
    store = SnapshotStore(spark, f"{root}/store")
    if not store.seeded():
        store.seed(read_table(spark, small, "counter_store"))
    stream = stream_folder(spark, source, TOPIC_RECORDS, max_files_per_trigger=per_trigger)
    RC.run_to_end(RC.start_running_counts(RC.keyed_message_stream(stream, [PLAIN_TOPIC]), store,
                                          f"{root}/checkpoint", {"availableNow": True}))
    return store


def totals(df):
    return {r.key: r.total for r in df.collect()}


def test_batch_division_does_not_change_totals(spark, small):
    want = totals(S.final_totals(spark, small))
    for slices in (1, 3, 6):
        root = new_run_dir(spark, f"division-{slices}")
        per_trigger = stage(spark, small, f"{root}/input", slices)
        store = run_plain(spark, small, root, f"{root}/input", per_trigger)
        assert totals(store.snapshot()) == want
        merges = store.metrics().where("stage = 'merge'")
        assert merges.where("messages > 0").count() <= slices <= merges.count()
        held = store.quarantine().agg(F.sum("delta")).first()[0] or 0
        assert merges.agg(F.sum("messages")).first()[0] + held == S.count_by_key_job(spark, small).agg(
            F.sum("delta")).first()[0]


def test_file_order_and_batches_change_no_result(spark, small, tmp_path, monkeypatch):
    """Files that each span the whole week, one per micro-batch, with copies in different files."""
    read_table(spark, small, "topic_records").repartition(4).write.parquet(f"{tmp_path}/topic_records.parquet")
    for name in ("counter_store", "ring_tokens"):
        read_table(spark, small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    one_file = lambda spark, folder, name, files=1: stream_table(spark, folder, name, 1)
    for module in (J, RC):
        monkeypatch.setattr(module, "stream_table", one_file)
    for job in (J.plain_running_counts, J.routed_running_counts, J.topic_scan, J.multi_topic_scan, J.stream_dedup_counts):
        got = Counter(map(tuple, job(spark, str(tmp_path)).collect()))
        monkeypatch.undo()
        assert got == Counter(map(tuple, job(spark, small).collect())), job.__name__
        for module in (J, RC):
            monkeypatch.setattr(module, "stream_table", one_file)
    ids = read_table(spark, small, "topic_records").select("topic", "partition", "offset").distinct().count()
    archive = J.topic_archive(spark, str(tmp_path)).select("topic", "partition", "offset")
    assert archive.count() == archive.distinct().count() == ids


def test_rewound_batch_runs_again(spark, small):
    root = new_run_dir(spark, "rewound")
    per_trigger = stage(spark, small, f"{root}/input", 3)
    store = run_plain(spark, small, root, f"{root}/input", per_trigger)
    files = lambda: set(spark.read.parquet(f"{root}/store/deltas/*/batch={store.latest()}").inputFiles())
    before, want, last = files(), totals(store.snapshot()), store.latest()
    run_plain(spark, small, root, f"{root}/input", per_trigger)
    assert files() == before
    J.rewind(spark, f"{root}/checkpoint", last)
    run_plain(spark, small, root, f"{root}/input", per_trigger)
    assert store.latest() == last and not files() & before
    assert totals(store.snapshot()) == want


def test_restart_and_replay_change_no_total(spark, small):
    rows = J.restart_replay_check(spark, small).collect()
    assert rows and all(r.same for r in rows)


def test_copies_in_later_batches_count_once(spark, small):
    root = new_run_dir(spark, "late-copies")
    source = f"{root}/input"
    stage(spark, small, source, 2)
    # The same records landing again in a later file must not be counted again.
    read_table(spark, small, "topic_records").where(F.col("topic") == PLAIN_TOPIC).coalesce(1).write.mode(
        "append").parquet(source)
    store = run_plain(spark, small, root, source)
    assert totals(store.snapshot()) == totals(S.final_totals(spark, small))


def test_quarantined_keys_are_held_back(spark):
    root = new_run_dir(spark, "quarantine")
    store = SnapshotStore(spark, root)
    store.seed(spark.createDataFrame([("a", "1", None), ("b", "x", None)],
                                     "counter_key string, counter_total string, written_at timestamp"))
    store.apply_batch(spark.createDataFrame([("a", 2), ("b", 5), ("c", 1)], "key string, delta bigint"), 0)
    store.apply_batch(spark.createDataFrame([("a", 1)], "key string, delta bigint"), 1)
    store.apply_batch(spark.createDataFrame([("a", 1)], "key string, delta bigint"), 1)
    assert totals(store.snapshot()) == {"a": 4, "c": 1}
    assert {(r.key, r.delta) for r in store.quarantine().collect()} == {("b", 5)}


def test_compaction_changes_no_total(spark):
    """Totals agree whether a snapshot follows every batch, some or none, also when batches are replayed."""
    seed = spark.createDataFrame([("a", "1", None), ("b", "x", None), ("", "7", None)],
                                 "counter_key string, counter_total string, written_at timestamp")
    batches = [[("a", 2), ("b", 5), ("c", 1), ("", 1)], [("a", 1), ("d", 3)], [], [("c", 4), ("b", 1)]]
    for every in (1, 2, 100):
        store = SnapshotStore(spark, new_run_dir(spark, f"compaction-{every}"), compact_every=every)
        store.seed(seed)
        for batch_id in (0, 1, 1, 2, 3, 2, 3):
            store.apply_batch(spark.createDataFrame(batches[batch_id], "key string, delta bigint"), batch_id)
        assert totals(store.snapshot()) == {"a": 4, "c": 5, "": 8, "d": 3}
        assert sorted((r.key, r.delta, r.batch) for r in store.quarantine().collect()) == [("b", 1, 3), ("b", 5, 0)]
        assert list_batches(spark, f"{store.root}/snapshots") == {1: [-1, 0, 1, 3], 2: [-1, 1], 100: [-1]}[every]
        # A batch writes its own keys and nothing else.
        assert totals(spark.read.parquet(f"{store.root}/deltas/*/batch=1").withColumnRenamed("delta", "total")) == {"a": 1, "d": 3}


def test_interrupted_compaction_is_ignored(spark):
    store = SnapshotStore(spark, new_run_dir(spark, "interrupted"), compact_every=2)
    store.seed_empty()
    for batch_id in range(2):
        store.apply_batch(spark.createDataFrame([("a", 1)], "key string, delta bigint"), batch_id)
    # As if the job had been lost before the marker of a finished write.
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{store.root}/snapshots/batch=1/_SUCCESS")
    assert path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, False)
    assert totals(store.snapshot()) == {"a": 2}
    store.apply_batch(spark.createDataFrame([("a", 1)], "key string, delta bigint"), 1)
    assert totals(store.snapshot()) == {"a": 2}


def test_counted_and_late_messages_are_all_timed_messages(spark, small):
    counted = J.watermarked_window_counts(spark, small, 12 * 3600).agg(F.sum("messages")).first()[0]
    late = J.late_record_side_output(spark, small, 12 * 3600).count()
    timed = read_table(spark, small, "topic_records").where(
        (F.col("topic") == PLAIN_TOPIC) & F.col("key").isNotNull() & F.col("timestamp").isNotNull()
    ).dropDuplicates(["topic", "partition", "offset"]).count()
    assert late and counted + late == timed


def test_watermark_moves_with_every_landing_hour(spark, tmp_path):
    """A message 25 minutes behind is late, though the topic goes on for a week."""
    at = lambda minutes: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minutes)
    # Minutes of creation and landing; the message at index 2 is behind the watermark, the one at 3 is not.
    times = [(0, 0), (30, 30), (5, 61), (25, 61), (10_000, 10_000)]
    rows = [(PLAIN_TOPIC, 0, i, at(made), at(landed), bytearray(b"k"), None, None) for i, (made, landed) in enumerate(times)]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert [r.offset for r in J.late_record_side_output(spark, str(tmp_path)).collect()] == [2]
    assert J.watermarked_window_counts(spark, str(tmp_path)).agg(F.sum("messages")).first()[0] == 4


def test_messages_late_within_their_landing_hour(spark, tmp_path):
    """However much landing time a micro-batch takes in, each 30-second landing batch moves the watermark."""
    at = lambda minutes: dt.datetime(2026, 3, 2) + dt.timedelta(minutes=minutes)
    # Minutes of creation and landing; the messages at 2 and 5 are more than 10 minutes behind those that landed before.
    times = [(0, 0), (30, 30), (19, 31), (20, 31), (50, 50), (39, 51)]
    rows = [(PLAIN_TOPIC, 0, i, at(made), at(landed), bytearray(b"k"), None, None) for i, (made, landed) in enumerate(times)]
    spark.createDataFrame(rows, TOPIC_RECORDS).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert sorted(r.offset for r in J.late_record_side_output(spark, str(tmp_path)).collect()) == [2, 5]


def test_watermark_over_an_empty_topic(spark, tmp_path):
    spark.createDataFrame([], TOPIC_RECORDS).write.parquet(f"{tmp_path}/topic_records.parquet")
    assert J.late_record_side_output(spark, str(tmp_path)).count() == 0
    assert J.watermarked_window_counts(spark, str(tmp_path)).count() == 0


def test_broken_merge_shows_in_batch_lengths(spark, small, monkeypatch):
    assert all(r.equal for r in S.batch_size_invariance(spark, small).collect())
    monkeypatch.setattr(S, "merged_total", lambda stored, delta: delta)
    assert not all(r.equal for r in S.batch_size_invariance(spark, small).collect())


def test_a_batch_reads_only_its_hours_and_the_newest_deltas(spark):
    """After 200 batches, a new one leaves alone everything but its own landing hour and the deltas since the last snapshot."""
    root = new_run_dir(spark, "long-running")
    # Made-up leftovers of 200 batches in other hours, which no reader could open.
    spark.range(200).select(F.lit("not a Parquet file").alias("value"), F.col("id").alias("batch"), F.col("id").alias("landing_hour")).write.partitionBy(
        "landing_hour", "batch").text(f"{root}/seen")
    spark.range(200).select(F.lit("not a Parquet file").alias("value"), (F.col("id") - F.col("id") % 20).alias("after"), F.col("id").alias("batch")).where(
        "batch < 180").write.partitionBy("after", "batch").text(f"{root}/deltas")
    store = SnapshotStore(spark, root)
    store.seed_empty()
    spark.createDataFrame([("a", 5)], "key string, total bigint").write.parquet(f"{root}/snapshots/batch=199")
    seen = SeenMessages(spark, f"{root}/seen")
    landed = dt.datetime(2026, 3, 2, 5)
    batch = lambda offsets: spark.createDataFrame([(PLAIN_TOPIC, 0, o, landed, "a") for o in offsets],
                                                  "topic string, partition int, offset long, landed_at timestamp, key string")
    for batch_id, offsets in ((200, [1, 2]), (201, [2, 3]), (202, [1, 4, 4]), (202, [1, 4, 4])):
        seen.handle_new(batch(offsets), batch_id, lambda fresh: store.apply_batch(RC.key_deltas(fresh), batch_id))
    assert totals(store.snapshot()) == {"a": 9}
    hour = int(landed.replace(tzinfo=dt.timezone.utc).timestamp() // 3600)
    assert all(f"/landing_hour={hour}/" in f for f in seen.before(203, [hour]).inputFiles())
    assert all("/after=199/" in f or "/batch=199/" in f for f in store.snapshot().inputFiles())
