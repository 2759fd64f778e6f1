"""Every job with a SQL statement of its result is compared with it (DuckDB)."""

import os

import pytest

from ringtally.plans import consumer_reports as C
from ringtally.plans import message_jobs as M
from ringtally.plans import ring_reports as G
from ringtally.plans import routing_jobs as RJ
from ringtally.plans import state_reports as S
from ringtally.plans import stream_jobs as J
from ringtally.plans import topic_reports as T
from tests.sql_compare import assert_same, duckdb_result

CASES = {
    "top_keys": (T.top_keys, T.TOP_KEYS_SQL),
    "key_activity_summary": (T.key_activity_summary, T.KEY_ACTIVITY_SUMMARY_SQL),
    "topic_partition_stats": (T.topic_partition_stats, T.TOPIC_PARTITION_STATS_SQL),
    "duplicate_landings": (T.duplicate_landings, T.DUPLICATE_LANDINGS_SQL),
    "late_records_report": (T.late_records_report, T.LATE_RECORDS_REPORT_SQL),
    "end_to_end_latency": (T.end_to_end_latency, T.END_TO_END_LATENCY_SQL),
    "throughput_per_batch": (T.throughput_per_batch, T.THROUGHPUT_PER_BATCH_SQL),
    "event_time_window_counts": (T.event_time_window_counts, T.EVENT_TIME_WINDOW_COUNTS_SQL),
    "sliding_window_topic_counts": (T.sliding_window_topic_counts, T.SLIDING_WINDOW_TOPIC_COUNTS_SQL),
    "key_sessions": (T.key_sessions, T.KEY_SESSIONS_SQL),
    "key_length_histogram": (T.key_length_histogram, T.KEY_LENGTH_HISTOGRAM_SQL),
    "count_by_key": (S.count_by_key_job, S.COUNT_BY_KEY_SQL),
    "text_counter_cast": (S.text_counter_cast, S.TEXT_COUNTER_CAST_SQL),
    "counter_store_import": (S.counter_store_import, S.COUNTER_STORE_IMPORT_SQL),
    "counter_store_export": (S.counter_store_export, S.COUNTER_STORE_EXPORT_SQL),
    "state_lookup": (S.state_lookup, S.STATE_LOOKUP_SQL),
    "merge_counts": (S.merge_counts_job, S.MERGE_COUNTS_SQL),
    "colocated_merge": (S.colocated_merge, S.MERGE_COUNTS_SQL),
    "keyed_upsert": (S.keyed_upsert_job, S.KEYED_UPSERT_SQL),
    "final_totals": (S.final_totals, S.FINAL_TOTALS_SQL),
    "top_totals": (S.top_totals, S.TOP_TOTALS_SQL),
    "micro_batch_counts": (S.micro_batch_counts, S.MICRO_BATCH_COUNTS_SQL),
    "batch_merged_totals": (S.batch_merged_totals, S.BATCH_MERGED_TOTALS_SQL),
    "batch_metrics": (S.batch_metrics, S.BATCH_METRICS_SQL),
    "store_change_summary": (S.store_change_summary, S.STORE_CHANGE_SUMMARY_SQL),
    "state_as_of": (S.state_as_of, S.STATE_AS_OF_SQL),
    "batch_size_invariance": (S.batch_size_invariance, S.BATCH_SIZE_INVARIANCE_SQL),
    "ring_ranges": (G.ring_ranges, G.RING_RANGES_SQL),
    "range_topics": (G.range_topics, G.RANGE_TOPICS_SQL),
    "host_topics": (G.host_topics, G.HOST_TOPICS_SQL),
    "routed_loss_report": (G.routed_loss_report, G.ROUTED_LOSS_REPORT_SQL),
    "routed_placement_map": (G.routed_placement_map, G.ROUTED_PLACEMENT_MAP_SQL),
    "colocated_count": (G.colocated_count, G.COLOCATED_COUNT_SQL),
    "routed_plain_equivalence": (G.routed_plain_equivalence, S.ROUTED_PLAIN_EQUIVALENCE_SQL),
    "consumer_stage_timings": (C.consumer_stage_timings, C.CONSUMER_STAGE_TIMINGS_SQL),
    "consumer_timing_comparison": (C.consumer_timing_comparison, C.CONSUMER_TIMING_COMPARISON_SQL),
    "consumer_batch_times": (C.consumer_batch_times, C.CONSUMER_BATCH_TIMES_SQL),
    "consumer_task_skew": (C.consumer_task_skew, C.CONSUMER_TASK_SKEW_SQL),
    "consumer_log_rejects": (C.consumer_log_rejects, C.CONSUMER_LOG_REJECTS_SQL),
    "message_decode": (M.message_decode, M.MESSAGE_DECODE_SQL),
    "drop_null_keys": (M.drop_null_keys, M.DROP_NULL_KEYS_SQL),
    "conform_to_schema": (M.conform_to_schema, M.CONFORM_TO_SCHEMA_SQL),
    "plain_running_counts": (J.plain_running_counts, S.PLAIN_RUNNING_COUNTS_SQL),
    "routed_running_counts": (J.routed_running_counts, S.ROUTED_RUNNING_COUNTS_SQL),
    "restart_replay_check": (J.restart_replay_check, S.RESTART_REPLAY_CHECK_SQL),
    "routed_loss_recovery": (RJ.routed_loss_recovery, RJ.ROUTED_LOSS_RECOVERY_SQL),
    "hourly_count_revisions": (T.hourly_count_revisions, T.HOURLY_COUNT_REVISIONS_SQL),
    "topic_scan": (J.topic_scan, J.TOPIC_SCAN_SQL),
    "multi_topic_scan": (J.multi_topic_scan, J.MULTI_TOPIC_SCAN_SQL),
    "stream_dedup_counts": (J.stream_dedup_counts, J.STREAM_DEDUP_COUNTS_SQL),
}

ARCHIVE_COLUMNS = ["topic", "partition", "offset", "timestamp", "landed_at", "key", "value"]


@pytest.mark.parametrize("name", sorted(CASES))
def test_small_tables(spark, small, name):
    job, sql = CASES[name]
    assert_same(job(spark, small), duckdb_result(small, sql))


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, odd, name):
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    job, sql = CASES[name]
    assert_same(job(spark, odd), duckdb_result(odd, sql))


def test_topic_archive(spark, small):
    got = J.topic_archive(spark, small).select(*ARCHIVE_COLUMNS)
    assert_same(got, duckdb_result(small, J.TOPIC_ARCHIVE_SQL)[ARCHIVE_COLUMNS])
