"""Language identification with error-correcting output codes.

Every language gets a codeword of +1 and -1. One binary classifier per bit, over
hashed byte trigrams, tells the languages with +1 there from those with -1. A
text's language is the codeword with the least loss, each bit weighted by how
often its classifier was right for that language in training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.session import ship_package

BUCKETS = 1 << 15
#: Text bytes that are turned into trigrams at once.
SLICE = 1 << 20
#: Languages up to this number get every possible split in two as code bits.
EXHAUSTIVE = 5

#: Log-odds that one trigram can add to a bit, so that a quoted passage does not outweigh a longer text.
MOST_WEIGHT = 2.0
#: Log-odds of a text's clearest bit at most.
MOST_MARGIN = 50.0


@dataclass(frozen=True)
class LanguageModel:
    """languages: sorted names; code: languages x bits; weights: BUCKETS x bits; trust: as code."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Hashed byte trigrams of the whole text with a space at either end, slice by slice."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "surrogatepass"), np.uint8)
    for i in range(0, len(data) - 2, SLICE):
        a = data[i:i + SLICE + 2].astype(np.int32)
        yield ((a[:-2] << 10) ^ (a[1:-1] << 5) ^ a[2:]) & (BUCKETS - 1)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """n distinct codewords: all splits in two for few languages, else the best of seeded draws."""
    if n <= EXHAUSTIVE:
        splits = np.arange(1, max(2, 1 << max(0, n - 1)))
        return np.array([[1 if i == 0 or not s >> (i - 1) & 1 else -1 for s in splits] for i in range(n)])
    rng, bits, best = np.random.default_rng(seed), int(np.ceil(10 * np.log2(n))), (-1, None)
    for _ in range(50):
        code = rng.choice([-1, 1], (n, bits))
        code[:, np.abs(code.sum(axis=0)) == n] *= np.where(np.arange(n) % 2, 1, -1)[:, None]
        apart = int(((bits - code @ code.T) // 2 + bits * np.eye(n, dtype=int)).min())
        best = max(best, (apart, code), key=lambda x: x[0])
    return best[1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: dict[str, np.ndarray] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            own = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for grams in trigrams(text.as_py()):
                own += np.bincount(grams, minlength=BUCKETS)
        for lang, own in counts.items():
            seen = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen), pa.array(own[seen])],
                ["lang", "gram", "n"])


def _margins(text: str, weights: np.ndarray) -> np.ndarray:
    return sum(np.bincount(g, minlength=BUCKETS) @ weights if len(g) > BUCKETS else weights[g].sum(axis=0)
               for g in trigrams(text))


def _right(languages: list[str], code: np.ndarray, weights: np.ndarray):
    """Per batch and language: documents, and how many fall on the right side of each bit."""
    place = {x: i for i, x in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, n = np.zeros(code.shape, np.int64), np.zeros(len(languages), np.int64)
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                i = place[lang]
                right[i] += _margins(text.as_py(), weights) * code[i] > 0
                n[i] += 1
            rows, bits = np.indices(code.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.ravel()) for x in (rows, bits, right, np.repeat(n, code.shape[1]))],
                ["row", "bit", "ok", "n"])
    return run


def train(spark: SparkSession, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", per_language: int = 4000) -> LanguageModel:
    """Fit from ``labelled``; rows with a null text or language teach nothing.

    Languages with more than about ``per_language`` documents are sampled down to that
    by a hash of the id, so training costs the same at any size. Whole texts are read.
    Only counts per language and trigram bucket reach the driver.
    """
    ship_package(spark)
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).cast("string").alias("text"),
                           F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)).alias("draw")
                           ).filter("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((BUCKETS, 0)), np.zeros((0, 0)))
    names = sorted(sizes)
    share = F.create_map(*[F.lit(x) for k in names for x in (k, int(1e6 * min(1, per_language / sizes[k])) or 1)])
    sample = rows.filter(F.col("draw") < F.element_at(share, F.col("lang"))).select("lang", "text")
    counted = (sample.mapInArrow(_count, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(set(counted["lang"]))
    p = np.full((len(names), BUCKETS), 0.5)
    p[np.searchsorted(names, counted["lang"]), counted["gram"]] += counted["n"]
    p /= p.sum(axis=1, keepdims=True)
    code = codewords(len(names))
    sides = [((code == s).T @ p) / np.maximum(1, (code == s).sum(axis=0))[:, None] for s in (1, -1)]
    weights = (np.log(np.maximum(sides[0], 1e-9)) - np.log(np.maximum(sides[1], 1e-9))).T
    weights = np.clip(weights, -MOST_WEIGHT, MOST_WEIGHT).astype(np.float32)
    known = sample.filter(F.col("lang").isin(names))
    ok = (known.mapInArrow(_right(names, code, weights), "row long, bit long, ok long, n long")
          .groupBy("row", "bit").agg(F.sum("ok").alias("ok"), F.sum("n").alias("n")).toPandas())
    trust = np.zeros(code.shape)
    trust[ok["row"], ok["bit"]] = (ok["ok"] + 1) / (ok["n"] + 2)
    return LanguageModel(names, code, weights, trust / trust.sum(axis=1, keepdims=True))


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[int, float, float]:
    """Best language's place, its score from 0 to 1, and its lead in loss over the next."""
    # Long texts are scaled down as a whole, so that their bits keep their proportions.
    z = model.code * margins / max(1.0, np.abs(margins).max(initial=0) / MOST_MARGIN)
    loss = (model.trust * np.logaddexp(0, -z)).sum(axis=1)
    best = int(loss.argmin())
    rest = np.delete(loss, best) - loss[best]
    return best, float(1 / (1 + np.exp(-rest).sum())), float(rest.min()) if len(rest) else np.inf


def _predict(model: LanguageModel, least_lead: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores, unsure = [], [], []
            for text, letters in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                if not letters or not model.languages:
                    names.append("und"), scores.append(0.0), unsure.append(False)
                    continue
                best, score, lead = decode(_margins(text.as_py(), model.weights), model)
                names.append(model.languages[best]), scores.append(score), unsure.append(lead < least_lead)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(unsure, pa.bool_())], ["doc_id", "lang_pred", "score", "ambiguous"])
    return run


def predict(spark: SparkSession, docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
            text_col: str = "text", least_lead: float = 0.1) -> DataFrame:
    """One row per document: doc_id, lang_pred, score, ambiguous.

    Only the text decides. Null texts, texts without a letter, and all texts if
    the model learned no language, are ``und`` with score 0. ``ambiguous`` marks
    texts whose two best codewords are closer than ``least_lead``. Repeated rows
    each get a row; other columns are ignored.
    """
    ship_package(spark)
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long"), text, F.coalesce(text.rlike(r"\p{L}"), F.lit(False))).mapInArrow(
        _predict(model, least_lead), "doc_id long, lang_pred string, score double, ambiguous boolean")
