"""Language, token counts, packing and secrets against the tokenizer libraries, brute force and held-out rows."""

import hashlib
import math
import os
import random
import re
import time
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ringtally.llm import jobs, language, packing, secret_scan, token_counts

from .rows import SCHEMA, documents

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
MIXED = st.text(st.sampled_from("abt'he ing.,$_é \n\tÉß日▁0123'́<|>\x00A"), max_size=60)


@pytest.fixture(scope="module")
def merger():
    with open(PIECE_FILE, "rb") as f:
        return token_counts.PieceMerger(token_counts.load_ranks(f.read()))


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(MIXED | st.text(max_size=30), min_size=1, max_size=20))
def test_pieces_are_as_many_as_the_library_makes(merger, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    texts = [t for t in texts if not re.search("[\ud800-\udfff]", t)]
    words = [token_counts.WORD.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
    counts = merger.count([w for own in words for w in own])
    ends = np.cumsum([0] + [len(own) for own in words])
    assert [int(counts[a:b].sum()) for a, b in zip(ends[:-1], ends[1:], strict=True)] == [len(model.encode(t)) for t in texts]


def test_long_words_count_like_the_library_in_proportionate_time(merger, monkeypatch):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    rng = random.Random(9)
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(50, 400))) for letters in ["ab", "aab", "then", "-=", "日本a", "ing"] * 30]
    texts += ["a" * 1001, "=-" * 500, "the" * 333, "tion" * 200 + "s"]
    for long_part in (token_counts.LONG_PART, 2):
        monkeypatch.setattr(token_counts, "LONG_PART", long_part)
        assert merger.count(["▁" + t for t in texts]).tolist() == [len(model.encode(t)) for t in texts]

    def seconds(n):
        started = time.perf_counter()
        merger.count(["▁" + "a" * n])
        return time.perf_counter() - started
    assert seconds(400_000) < 6 * seconds(200_000) + 0.5


def test_token_counts(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=PIECE_FILE)
    rows = documents()
    got = token_counts.count_tokens(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    expected = [(r[0], len((r[1] or "").encode()), n, n > 4096) for r in rows for n in [len(model.encode(r[1] or ""))]]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert token_counts.count_tokens(spark, spark.createDataFrame([], SCHEMA)).count() == 0


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(MIXED | st.text(max_size=30), min_size=1, max_size=20))
def test_looked_up_ids_are_those_of_the_library(texts):
    texts = [t for t in texts if not re.search("[\ud800-\udfff]", t)] + ["don't A<|endoftext|>b"]
    with open(WORD_FILE, encoding="utf-8") as f:
        known = packing.word_ids(f.read())
    plain = Tokenizer.from_file(WORD_FILE)
    assert [np.frombuffer(x, "<u4").tolist() for x in known.ids(texts)] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_packed_pieces_fill_sequences(spark):
    rows = documents(n=150)
    plain = Tokenizer.from_file(WORD_FILE)
    expected = []
    for r in rows:
        ids = [*plain.encode(r[1] or "", add_special_tokens=False).ids, 1]
        expected += [(r[0], i // 4096, i, len(own), crc32(np.array(own, "<u4").tobytes()))
                     for i in range(0, len(ids), 4096) for own in [ids[i:i + 4096]]]
    got = [tuple(r) for r in packing.pack(spark, spark.createDataFrame(rows, SCHEMA)).collect()]
    key = lambda r: (r[0] is None, r[0] or 0, *r[1:])
    assert sorted((r[:5] for r in got), key=key) == sorted(expected, key=key)
    bins = {}
    for r in got:
        bins.setdefault(r[5], []).append((r[6], r[3]))
    for own in bins.values():
        own.sort()
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 4096
    assert len(bins) == -(-sum(r[3] for r in got) // 4096)
    assert packing.pack(spark, spark.createDataFrame([], SCHEMA)).count() == 0


def test_fullest_against_all_subsets():
    rng = random.Random(4)
    for _ in range(200):
        items = [rng.randint(1, 30) for _ in range(rng.randint(0, 9))]
        room = rng.randint(0, 80)
        sums = {sum(x for i, x in enumerate(items) if s >> i & 1) for s in range(1 << len(items))}
        used = packing.fullest({x: items.count(x) for x in items}, room)
        assert sum(k * n for k, n in used.items()) == max(s for s in sums if s <= room)
        assert all(n <= items.count(k) for k, n in used.items())


def test_plan_is_short_for_any_number_of_pieces():
    rng = random.Random(5)
    counts = {k: rng.randint(1, 10**9) for k in rng.sample(range(1, 4097), 800)}
    plan = packing.plan_bins(counts, 4096)
    total = {k: sum(used.get(k, 0) * times for used, times in plan) for k in counts}
    assert total == counts and len(plan) <= 2 * len(counts)


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = jobs.table(spark, folder, "documents").filter("text is not null and lang is not null")
    got = jobs.document_languages(spark, folder).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 100 and np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_odd_rows(spark):
    docs = spark.createDataFrame(documents(), SCHEMA)
    model = language.train(spark, docs)
    assert model.languages == ["en", "fr"]
    for r in language.predict(spark, docs, model).join(docs.select("doc_id", "text"), "doc_id").collect():
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    nothing = language.train(spark, docs.filter("false"))
    assert {r.lang_pred for r in language.predict(spark, docs, nothing).collect()} == {"und"}
    one = language.train(spark, docs.filter("lang = 'fr'"))
    assert {r.lang_pred for r in language.predict(spark, docs, one).collect()} == {"und", "fr"}
    assert language.predict(spark, docs.filter("false"), model).count() == 0


def brute_languages(rows, code):
    """Training and decoding letter for letter: text -> (loss per language in order of names)."""
    def grams(text):
        data = f" {text} ".encode()
        return [((a << 10) ^ (b << 5) ^ c) % 2**15 for a, b, c in zip(data, data[1:], data[2:], strict=False)]

    rows = [(lang, grams(text)) for lang, text in rows if lang is not None and text is not None]
    names = sorted({lang for lang, _ in rows})
    counts = {lang: Counter(g for x, found in rows if x == lang for g in found) for lang in names}
    total = {lang: sum(counts[lang].values()) + 2**14 for lang in names}
    bits = range(code.shape[1])

    def weight(gram, bit):
        side = {s: [(counts[x][gram] + 0.5) / total[x] for i, x in enumerate(names) if code[i][bit] == s] for s in (1, -1)}
        return max(-2, min(2, math.log(sum(side[1]) / len(side[1])) - math.log(sum(side[-1]) / len(side[-1]))))

    weights = {(g, b): weight(g, b) for g in {g for c in counts.values() for g in c} for b in bits}
    unseen = [weight(-1, b) for b in bits]

    def margins(found):
        return [sum(n * weights.get((g, b), unseen[b]) for g, n in Counter(found).items()) for b in bits]

    trust = []
    for i, x in enumerate(names):
        own = [margins(found) for lang, found in rows if lang == x]
        right = [(sum(m[b] * code[i][b] > 0 for m in own) + 1) / (len(own) + 2) for b in bits]
        trust.append([r / sum(right) for r in right])

    def losses(text):
        found = margins(grams(text))
        shrink = max(1, max(map(abs, found)) / 50)
        return {x: sum(trust[i][b] * math.log1p(math.exp(-code[i][b] * found[b] / shrink)) for b in bits) for i, x in enumerate(names)}
    return losses


def test_languages_against_brute_force(spark):
    """Four made-up languages that share some of their words."""
    rng = random.Random(8)
    words = {x: ["".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(25)]
             for x, letters in {"aa": "abcdeio", "bb": "cdefgiou", "cc": "ñoprstu", "dd": "дежзийк"}.items()}
    shared = words["aa"][:10] + words["dd"][:5]
    rows = [(i, " ".join(rng.choice(words[x] + shared) for _ in range(rng.choice([1, 3, 20, 200]))), x)
            for i, x in enumerate(rng.choice(sorted(words)) for _ in range(150))]
    rows += [(150, None, "aa"), (151, "abc", None), (152, "", "bb"), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    losses = brute_languages([(lang, text) for _, text, lang in rows], language.codewords(4))
    texts = {i: text for i, text, _ in rows}
    got = language.predict(spark, docs, language.train(spark, docs)).collect()
    assert len(got) == len(rows)
    for r in got:
        if not texts[r.doc_id]:
            assert (r.lang_pred, r.score) == ("und", 0)
            continue
        loss = losses(texts[r.doc_id])
        least, second = sorted(loss.values())[:2]
        assert loss[r.lang_pred] == pytest.approx(least, abs=1e-4)
        assert r.score == pytest.approx(1 / sum(math.exp(least - x) for x in loss.values()), abs=1e-4)
        assert r.ambiguous == (second - least < 0.1) or abs(second - least - 0.1) < 1e-4


@pytest.mark.parametrize("n", [2, 4, 5, 9, 40])
def test_codewords_are_apart(n):
    code = language.codewords(n)
    apart = (code[:, None, :] != code[None, :, :]).sum(axis=2) + 1000 * np.eye(n)
    assert set(np.unique(code)) == {-1, 1} and apart.min() >= (1 if n == 2 else code.shape[1] // 4)
    assert (np.abs(code.sum(axis=0)) < n).all()


PATTERNS = (("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
            ("access", re.compile("AKIA[A-Z0-9]+"), 0, 16), ("hex", re.compile("[0-9a-f]+"), 0, 32))


def brute_spans(text):
    found = [(m.start(), i, m.end(), kind) for i, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found)]


def test_pattern_spans_against_brute_force(spark):
    """Credentials here are made up for the test."""
    rng = random.Random(6)
    bits = ["password", "Secret", "API_KEY", "token", "=", ": ", '"', "'", " ", "\n", "é", "😀", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "short", "longer.value/1", "x"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 40))) for _ in range(500)]
    texts += [None, "", "secret=token: abcdefghijk", "deadbeef" * 5000, "token=abcdefgh1 " * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [f"{s.kind}:{s.start}:{s.end}" for s in r.spans if s.kind != "random"]
           for r in secret_scan.find_secrets(spark, docs, [0.0] * (1 << 14)).collect()}
    assert got == {i: brute_spans(t or "") for i, t in enumerate(texts)}


def test_random_strings_do_not_overlap_patterns(spark):
    """Credentials here are made up for the test."""
    rng = random.Random(11)
    bits = ["password=", "abcdefghijklmnopqrstuvw", "0123456789abcdef" * 2, "AKIA" + "B" * 14, "/", " ", "\n", "=x"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(1, 60))) for _ in range(200)] + ["AKIA" + "B" * 14 + "/abcdefghijklmnopqrstuvw "] * 2
    texts += [("password=12345678 " + "x" * 25 + " ") * 700]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], None, "y")], "doc_id long, text string, spans string, fixed string")
    for r in secret_scan.find_secrets(spark, docs, [1.0] * (1 << 14)).collect():
        fixed = [tuple(map(int, s.split(":")[1:])) for s in brute_spans(texts[r.doc_id])]
        want = [m.span() for m in re.finditer(secret_scan.TOKEN, texts[r.doc_id]) if not any(a < m.end() and m.start() < b for a, b in fixed)]
        assert [(s.start, s.end) for s in r.spans if s.kind == "random"] == want and len(r.spans) == len(fixed) + len(want)
    assert secret_scan.find_secrets(spark, docs.limit(0), [1.0] * (1 << 14)).count() == 0


def test_secret_time_grows_with_the_matches(spark):
    def seconds(n):
        docs = spark.createDataFrame([(1, ("token=abcdefgh1 " + "y" * 24 + " ") * n)], "doc_id long, text string").persist()
        docs.count()
        started = time.perf_counter()
        assert len(secret_scan.find_secrets(spark, docs, [1.0] * (1 << 14)).first().spans) == 2 * n
        return time.perf_counter() - started
    seconds(100)
    assert seconds(20_000) < 6 * seconds(10_000) + 2


def test_random_strings_are_told_from_identifiers(spark):
    """Keys and identifiers here are made up for the test."""
    rng = random.Random(7)
    key = lambda: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(32))
    name = lambda: "_".join(rng.choice(["customer", "order", "total", "get", "value", "index", "Report", "line"]) for _ in range(5))
    ratios = secret_scan.train_ratios(spark.createDataFrame(
        [(key(), True) for _ in range(200)] + [(name(), False) for _ in range(200)] + [(None, True), ("", False)], "token string, secret boolean"))
    texts = [f"see {key()} here" for _ in range(50)] + [f"see {name()} here" for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in secret_scan.find_secrets(spark, docs, ratios).collect()}
    assert all(got[i] == [("random", 4, 36)] for i in range(50)) and not any(got[i] for i in range(50, 100))


def test_secret_report(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    texts = {r.doc_id: r.text or "" for r in jobs.table(spark, folder, "documents").collect()}
    got = jobs.document_secrets(spark, folder).collect()
    assert len(got) == len(texts)
    for r in got:
        spans = brute_spans(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in spans) for k in ("assign", "access", "hex")]
        assert set(spans) <= set(r.spans.split(","))
