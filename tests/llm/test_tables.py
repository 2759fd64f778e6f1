"""URL rules, vector search, archives and source mixing against brute force."""

import gzip
import random
import re
from base64 import b32encode
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha1

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F

from ringtally.llm import mixing, url_rules, vector_search, warc

from .rows import SCHEMA, documents


def judge(url, rules, default):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[1:] if fits else (None, default)))


@pytest.mark.parametrize("samples", [50, 1])
def test_url_rules_against_brute_force(spark, monkeypatch, samples):
    monkeypatch.setattr(url_rules, "SAMPLES", samples)
    rng = random.Random(2)
    label, part = lambda: rng.choice(["org", "com", "a", "b", "a-b", "é", "", "ORG"]), lambda: rng.choice(["", "/", "/a", "/a/", "/ab", "/a/b/"])
    host = lambda: ".".join(label() for _ in range(rng.randint(1, 4)))
    rules = list({(h, p): (h, p, rng.choice(["allow", "block"])) for h, p in ((host().lower(), part()) for _ in range(60))}.values())
    urls = [rng.choice(["http://", "https://", "", "x://y://"]) + host() + part() + rng.choice(["", "?q=/a", "#/a", "\n"]) for _ in range(400)]
    urls += [None, "", "://", "http://a.org/a"] + ["http://a.org/a/b/c"] * 200
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_rules.judge_urls(spark, pages, spark.createDataFrame(rules, "host string, path string, verdict string"), default="block")
    assert {r.page_id: tuple(r)[1:] for r in got.collect()} == {i: judge(u, rules, "block") for i, u in enumerate(urls)}


def test_no_pages_and_no_rules(spark):
    pages = "page_id long, url string, html string"
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert url_rules.judge_urls(spark, spark.createDataFrame([], pages), rules).count() == 0
    one = url_rules.judge_urls(spark, spark.createDataFrame([(1, "http://a.b/c", None)], pages), rules).first()
    assert tuple(one) == (1, "a.b", "/c", None, "allow")
    index, folder = warc.write_archives(spark, spark.createDataFrame([], pages))
    assert warc.read_records(spark, index, folder).count() == 0


@pytest.mark.parametrize("scale", [1.0, 1e5])
def test_top_matches_against_brute_force(spark, scale):
    rng = np.random.default_rng(3)
    vectors = [[float(x) for x in rng.normal(size=40).round(1) * scale] for _ in range(300)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i, vectors[i - 300]) for i in range(300, 330)]
    odd = [(400, None), (401, [1.0, None]), (402, [float("nan")]), (450, [float("inf")]), (403, []), (404, [2.0 * scale]), (None, [1.0]), rows[7]]
    whole = {i: np.array([int(np.floor(256 * x)) for x in v + [0.0] * (40 - len(v))], object) for i, v in [*rows, odd[4], odd[5]]}
    expected = set()
    for q in whole:
        if q % 50 == 0:
            best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("x"))
    got = vector_search.top_matches(spark, df, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert vector_search.top_matches(spark, df.filter("false"), F.lit(True)).count() == 0
    assert vector_search.top_matches(spark, df.filter("vec_id in (0, 1)"), F.col("vec_id") == 0).count() == 1


def test_archives_round_trip(spark):
    pages = [(5, "http://a.b/ü?x=1%20", "<p>one</p>"), (3, None, "<p>one</p>"), (9, "u\r\nWARC-Type: x", None), (8, "v", ""), (2, "w", "a\r\n\r\nb ñ"),
             (7, "http://a.b/ü?x=1%20", "<p>one</p>"), (None, "n", "<p>one</p>"), (None, "m", "lone"), (1, "long", "xyz\0" * 200_000), (2, "w", "a\r\n\r\nb ñ")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, mark string")
    index, folder = warc.write_archives(spark, df.repartition(3))
    first = {}
    for i, _, html in pages:
        first[html or ""] = min((x for x in (first.get(html or ""), i) if x is not None), default=None)
    expected = Counter()
    for i, url, html in pages:
        body, keep = (html or "").encode(), first[html or ""]
        same = i == keep
        expected[(i, url, "response" if same else "revisit", None if same else keep, len(body),
                  b32encode(sha1(body).digest()).decode(), body if same else b"")] += 1
    got = warc.read_records(spark, index, folder)
    assert Counter((*tuple(r)[:6], bytes(r.payload)) for r in got.collect()) == expected
    chosen = warc.read_records(spark, index.filter("page_id in (1, 9)"), folder)
    assert {r.page_id: len(r.payload) for r in chosen.collect()} == {1: 800_000, 9: 0}


def test_archives_are_whole_gzip_members(spark):
    df = spark.createDataFrame([(1, "http://a.b/", "x"), (2, "http://a.b/c", "y")], "page_id long, url string, html string")
    index, folder = warc.write_archives(spark, df.coalesce(1), least_revisit=10)
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{index.first().archive}") as f:
        text = gzip.decompress(f.read()).decode()
    assert text.count("WARC/1.1\r\nWARC-Type: response\r\n") == 2 and text.endswith("y\r\n\r\n")


def shares(sizes, weights=(1, 2, 3)):
    """Share by weight, cap, share again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, free, left = {}, set(names), Fraction(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        target |= {s: Fraction(3 * sizes[s]) for s in over}
        left -= sum(3 * sizes[s] for s in over)
        free -= over
    return target


@pytest.mark.parametrize("shard_rows", [100_000, 10])
def test_mix_meets_its_targets(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(mixing, "SHARD_ROWS", shard_rows)
    rows = documents(n=120)
    rows += [(500 + i, "w " * (i % 9), None, "hot", None, None, None, None) for i in range(200)]
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixing.mix_sources(spark, docs).collect()
    assert len(got) == len(rows)
    source = {r[0]: r[3] for r in rows}
    taken, expected = defaultdict(int), shares(sizes)
    for r in got:
        assert r.target == pytest.approx(float(expected[source[r.doc_id]])) and r.source_size == sizes[source[r.doc_id]]
        assert 0 <= r.taken <= 3 * r.size
        taken[source[r.doc_id]] += r.taken
    for s, t in expected.items():
        assert abs(taken[s] - t) <= max(0.01 * t, 40)
    again = mixing.mix_sources(spark, docs.repartition(5)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.mix_sources(spark, docs.filter("false")).count() == 0
    assert {r.taken for r in mixing.mix_sources(spark, docs.filter("text is null")).collect()} == {0}


def test_highest_quotients_win(spark):
    share = [53.0, 24.0, 23.0, 0.0, 900.0, 0.4, 7.7]
    won = [0] * len(share)
    for _ in range(97):
        won[max(range(len(share)), key=lambda i: (Fraction(share[i]) / (2 * won[i] + 1), -i))] += 1
    parties = spark.createDataFrame(list(enumerate(share)), "party int, share double")
    assert [r.won for r in mixing.apportion(parties, ["party"], 97).orderBy("party").collect()] == won
