"""Exact and near duplicates against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ringtally.llm.components import smallest_reachable
from ringtally.llm.exact_dedup import build_directory, duplicate_groups
from ringtally.llm.simhash import fingerprint, link_fingerprints, near_duplicates, trie_components

from .rows import SCHEMA, documents


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_groups_against_brute_force(spark):
    rows = documents()
    groups = defaultdict(list)
    for r in rows:
        groups[plain(r[1])].append(r[0])
    expected = Counter()
    for r in rows:
        ids = groups[plain(r[1])]
        keep = min((i for i in ids if i is not None), default=None)
        expected[(r[0], keep, len(ids), r[0] == keep, hashlib.sha256(plain(r[1]).encode()).hexdigest())] += 1
    got = duplicate_groups(spark, spark.createDataFrame(rows, SCHEMA), bucket_bytes=2000)
    assert Counter(map(tuple, got.collect())) == expected


def test_colliding_keys_are_told_apart_by_their_bytes(spark):
    rows = [(i, f"text {i % 7}") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = duplicate_groups(spark, docs, key=F.ascii(F.substring("body", -1, 1)).cast("long") % 2)
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got.collect()} == {
        i: (i % 7, len(range(i % 7, 40, 7))) for i in range(40)}


def test_directory_doubles_until_buckets_fit(spark):
    rows = [(int(h), 10) for h in np.random.default_rng(1).integers(-2**63, 2**63 - 1, 2000)] + [(5, 10)] * 500
    entries = spark.createDataFrame(rows, "key long, n_bytes int")
    directory = build_directory(entries, 300)
    slots = [(k % 2**64) >> (64 - (len(directory).bit_length() - 1)) for k in {k for k, _ in rows}]
    loads = Counter(int(directory[s]) for s in slots)
    assert max(loads.values()) * 10 <= 300
    assert list(directory) == sorted(directory)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert duplicate_groups(spark, none).count() == 0
    assert near_duplicates(spark, none).count() == 0


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(values, max_bits):
    label = list(range(len(values)))
    for i, a in enumerate(values):
        for j, b in enumerate(values[:i]):
            if bin(a ^ b).count("1") <= max_bits:
                x, y = sorted((label[i], label[j]))
                label = [x if v == y else v for v in label]
    return label


def test_fingerprints():
    for r in documents():
        text = r[1] if len(r[1] or "") < 10_000 else r[1][:5000]
        assert fingerprint(text) == brute_fingerprint(text)


def close_values(rng, n, clusters=6, flips=12):
    centres = rng.integers(0, 2**63, clusters, dtype=np.uint64)
    values = set()
    while len(values) < n:
        v = int(rng.choice(centres))
        for b in rng.integers(0, 64, rng.integers(0, flips)):
            v ^= 1 << int(b)
        values.add(v)
    return sorted(values)


@pytest.mark.parametrize("max_bits", [1, 3, 4])
def test_trie_walk_finds_every_link(max_bits):
    rng = np.random.default_rng(max_bits)
    values = close_values(rng, 250)
    got = trie_components(np.array(values, np.uint64), np.zeros(len(values), np.int64), max_bits)
    expected = brute_components(values, max_bits)
    assert len(set(zip(got.tolist(), expected, strict=True))) == len(set(expected)) == len(set(got.tolist()))


@pytest.mark.parametrize("task_rows", [100_000, 40])
def test_links_between_tasks(spark, task_rows):
    """Also with crowded blocks that are split in parts."""
    values = close_values(np.random.default_rng(9), 300)
    heads = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v, i) for i, v in enumerate(values)], "mark long, head long")
    low = {r.node: r.low for r in smallest_reachable(spark, link_fingerprints(heads, 4, task_rows)).collect()}
    assert [low.get(i, i) for i in range(len(values))] == brute_components(values, 4)


def test_near_duplicates_against_brute_force(spark):
    rows = [r for r in documents() if len(r[1] or "") < 10_000]
    base = "one two three four five six seven eight nine ten " * 30
    rows += [(1000 + i, base + f"tail{i}", *r[2:]) for i, r in enumerate(rows[:20])]
    marks = [brute_fingerprint(r[1]) for r in rows]
    label = brute_components(marks, 4)
    least = defaultdict(lambda: 10**9)
    for r, x in zip(rows, label, strict=True):
        least[x] = min(least[x], 10**9 if r[0] is None else r[0])
    got = near_duplicates(spark, spark.createDataFrame(rows, SCHEMA))
    assert Counter(map(tuple, got.collect())) == Counter(
        (r[0], f"{m:016x}", least[x]) for r, m, x in zip(rows, marks, label, strict=True))


def test_long_chains_reach_their_smallest_member(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 7), (100, 60), (61, 60)], "node long, low long")
    assert {r.node: r.low for r in smallest_reachable(spark, links).collect()} == {
        i: 0 for i in [*range(1, 41), 60, 61, 100]}
