"""Decoding, sink shaping, the seeded workload and routed publishing."""

import unicodedata
from collections import Counter

import pytest
from pyspark.sql import types as T

from ringtally.operators import messages as M
from ringtally.plans import message_jobs as MJ
from tests import brute


def test_conform_to_schema_rejects_bad_shapes(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.StringType())])
    ok = spark.createDataFrame([(1, "x"), (None, None)], "p long, q string")
    assert M.conform_to_schema(ok, schema).collect() == [(1, "x"), (None, None)]
    with pytest.raises(ValueError):
        M.conform_to_schema(spark.createDataFrame([(1,)], "p int"), schema)
    arr = spark.createDataFrame([([1], "x")], "p array<int>, q string")
    with pytest.raises(TypeError):
        M.conform_to_schema(arr, schema)
    too_big = spark.createDataFrame([(2 ** 40, "x")], "p long, q string")
    with pytest.raises(Exception):
        M.conform_to_schema(too_big, schema).collect()


def test_workload_is_seeded_and_partition_free(spark):
    one = M.keyed_workload(spark, 5000, 1000, seed=3, partitions=1).collect()
    eight = M.keyed_workload(spark, 5000, 1000, seed=3, partitions=8).collect()
    assert sorted(one) == sorted(eight)
    assert all(0 <= r.key_id <= 1000 for r in one)
    assert M.keyed_workload(spark, 5000, 1000, seed=4).collect() != one


def test_routed_publish_small_load(spark, small):
    got = MJ.routed_publish(spark, small, n=2000, max_key=100, seed=1).collect()
    ring = brute.ring_of(small)
    assert len(got) == 2000 and len({r.id for r in got}) == 2000
    for r in got:
        assert r.value == "test" + r.key
        assert r.token == brute.token(r.key)
        assert r.host == ring[brute.owner_index(ring, r.token)][1]
        assert r.topic == brute.host_topic(r.host)


def test_direct_partition_job_matches_broker_partitions(spark, small):
    rows = MJ.direct_partition(spark, small).collect()
    assert all(r.placing_key == str(r.partition + 1) and r.placed_in == r.partition for r in rows)
    assert Counter(tuple(r)[:3] for r in rows) == Counter(
        (m["topic"], m["partition"], m["offset"]) for m in brute.messages(small, keyed=False))


def test_topic_publish_appends_after_what_is_there(spark, small):
    rows = MJ.topic_publish(spark, small, n=5000, max_key=99).collect()
    last = {}
    for m in brute.messages(small, {"keyed_in"}, keyed=False):
        last[m["partition"]] = max(last.get(m["partition"], -1), m["offset"])
    assert sorted(r.id for r in rows) == list(range(5000))
    assert len({(r.partition, r.offset) for r in rows}) == 5000 and all(r.offset > last[r.partition] for r in rows)
    assert all(r.value == f"test{r.key}" and 0 <= int(r.key) <= 99 for r in rows)


def test_message_decode_keeps_every_row(spark, small):
    assert MJ.message_decode(spark, small).count() == len(brute.load(small, "topic_records"))


def loose_form(raw):
    loose = unicodedata.normalize("NFKC", raw).lower().strip(" \t\r\n\u200b")
    return str(int(loose)) if loose.isascii() and loose.isdigit() else loose


def test_key_form_collisions_against_brute_force(spark, small):
    from collections import Counter

    from ringtally.plans.topic_reports import key_form_collisions

    sent = Counter(m["key"].decode() for m in brute.messages(small, None))
    stored = {r["counter_key"] for r in brute.load(small, "counter_store")}
    raw = set(sent) | stored
    forms = Counter(loose_form(k) for k in raw)
    want = {(loose_form(k), k, sent.get(k, 0), k in stored) for k in raw if forms[loose_form(k)] > 1}
    got = {(r.loose_key, r.raw_key, r.messages, r.stored) for r in key_form_collisions(spark, small).collect()}
    assert got == want


def test_loose_key_rules(spark):
    from ringtally.functions.text import loose_key
    forms = {" 007\t": "7", "\uff10": "0", "000": "0", "ABC": "abc", "\u200b12": "12", "": "", "e\u0301": "\u00e9",
             "0a": "0a", "\u3000\u0416 ": "\u0436", "100": "100", None: None}
    keys = spark.createDataFrame([(k,) for k in forms], "key string")
    assert {r.key: r.loose for r in keys.withColumn("loose", loose_key("key")).collect()} == forms

