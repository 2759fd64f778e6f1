"""Counter-table parsing, merging and upserts on small hand-made tables."""

import pytest
from pyspark.sql import functions as F

from ringtally.operators import state as ST
from ringtally.operators.counts import count_by_key, direct_partition
from ringtally.plans import common
from ringtally.plans import state_reports as S


def store_df(spark, rows):
    return spark.createDataFrame([(k, t, None) for k, t in rows],
                                 "counter_key string, counter_total string, written_at timestamp")


def test_total_validity(spark):
    texts = ["12", "-0", "007", "2147483647", "9223372036854775807", "-9223372036854775808",
             " 12", "+7", "1.5", "0x1f", "１２", "", "x", "NaN", "-", "99999999999999999999",
             "9223372036854775808", "12\n", None]
    got = {r.key: (r.total, r.valid) for r in ST.parse_counter_store(
        store_df(spark, [(str(i), t) for i, t in enumerate(texts)])).collect()}
    valid = {"0": 12, "1": 0, "2": 7, "3": 2147483647, "4": 9223372036854775807, "5": -9223372036854775808}
    for i, _ in enumerate(texts):
        want = valid.get(str(i))
        assert got[str(i)] == (want, want is not None)


def test_quality_reasons(spark):
    rows = [("a", None), ("b", ""), ("c", " 12"), ("d", "x"), ("e", "1.5"), ("f", "99999999999999999999"),
            ("g", "12"), ("h", "+7"), ("i", "１２")]
    from ringtally.functions.text import total_reason
    got = {r.counter_key: r.reason for r in store_df(spark, rows).select(
        "counter_key", total_reason("counter_total").alias("reason")).collect()}
    assert got == {"a": "null", "b": "empty", "c": "spaces", "d": "not_integer", "e": "not_integer",
                   "f": "overflow", "g": "valid", "h": "not_integer", "i": "not_integer"}


def test_merge_beyond_32_bits_and_quarantine(spark):
    store = store_df(spark, [("big", "2147483647"), ("bad", "x"), ("nul", None), ("old", "3")])
    deltas = spark.createDataFrame([("big", 1), ("bad", 2), ("nul", 1), ("new", 4)], "key string, delta bigint")
    merged, held = ST.merge_counts(deltas, store)
    assert {r.key: r.total for r in merged.collect()} == {"big": 2147483648, "new": 4}
    assert {r.key for r in held.collect()} == {"bad", "nul"}


def test_upsert_keeps_other_rows_and_rejects_duplicates(spark):
    store = store_df(spark, [("1", "10"), ("9", "7"), ("bad", "x")])
    updates = spark.createDataFrame([("1", 13), ("2", 1)], "key string, total bigint")
    got = {r.counter_key: (r.counter_total, r.written) for r in ST.keyed_upsert(store, updates).collect()}
    assert got == {"1": ("13", True), "2": ("1", True), "9": ("7", False), "bad": ("x", False)}
    dup = spark.createDataFrame([("1", 13), ("1", 14)], "key string, total bigint")
    with pytest.raises(Exception, match="duplicate update"):
        ST.keyed_upsert(store, dup).collect()


def test_batches_fixture(spark):
    # Seed 1 -> 10, 9 -> 7; three batches of keys merged one after the other.
    state = spark.createDataFrame([("1", 10), ("9", 7)], "key string, total bigint")
    batches = [["1", "2", "1", "3", "1"], ["2", "2", "4"], ["1", "4", "5"]]
    emitted = []
    for keys in batches:
        deltas = count_by_key(spark.createDataFrame([(k,) for k in keys], "key string"))
        text = ST.export_counter_store(state).withColumn("written_at", F.lit(None).cast("timestamp"))
        merged, _ = ST.merge_counts(deltas, text)
        emitted.append({r.key: r.total for r in merged.collect()})
        state = ST.upsert_totals(state, merged.select("key", "total"))
        state = spark.createDataFrame(state.collect(), "key string, total bigint")
    assert emitted == [{"1": 13, "2": 1, "3": 1}, {"2": 3, "4": 1}, {"1": 14, "4": 2, "5": 1}]
    assert {r.key: r.total for r in state.collect()} == {"1": 14, "2": 3, "3": 1, "4": 2, "5": 1, "9": 7}


def test_odd_keys_stay_distinct(spark):
    df = spark.createDataFrame([(None,), ("",), ("1",), ("01",), ("None",)], "key string")
    got = {r.key: r.delta for r in count_by_key(df.where(F.col("key").isNotNull())).collect()}
    assert got == {"": 1, "1": 1, "01": 1, "None": 1}


def test_direct_partition_places_and_rejects(spark):
    df = spark.createDataFrame([("1",), ("2",), ("6",)], "key string")
    placed = direct_partition(df, "key", 6).select("key", F.spark_partition_id().alias("p")).collect()
    assert {r.key: r.p for r in placed} == {"1": 0, "2": 1, "6": 5}
    for bad in ["0", "7", "x", None]:
        with pytest.raises(Exception):
            direct_partition(spark.createDataFrame([(bad,)], "key string"), "key", 6).collect()


def test_counter_round_trip(spark, small):
    exported = S.counter_store_export(spark, small)
    back = ST.parse_counter_store(exported.withColumn("written_at", F.lit(None).cast("timestamp")))
    imported = S.counter_store_import(spark, small)
    assert sorted(back.select("key", "total").collect()) == sorted(imported.collect())


def test_store_change_summary_law(spark, small):
    rows = {r.category: r for r in S.store_change_summary(spark, small).collect()}
    assert set(rows) == {"updated", "new", "untouched", "quarantined"}
    assert rows["quarantined"].total_sum is None


def test_large_tables_are_merged_by_more_tasks(spark, small, monkeypatch):
    """Tasks grow in number, not in size, and the totals stay the same."""
    want = {tuple(r) for r in S.keyed_upsert_job(spark, small).collect()}
    monkeypatch.setattr(common, "ROWS_PER_TASK", 20)
    merged = S.merge_counts_job(spark, small)
    assert merged.rdd.getNumPartitions() >= merged.count() / 20 > 8
    assert {tuple(r) for r in S.keyed_upsert_job(spark, small).collect()} == want
