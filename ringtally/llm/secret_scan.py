"""Find secrets in texts: fixed patterns, and random strings told apart by character Markov models.

One model holds how characters follow each other in random strings, the other in
ordinary identifiers. A token is taken for a secret if the first explains it better
by a set log-likelihood ratio. Everything runs as DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import computed_once

#: Kind, pattern, quick test, group that is measured, characters it needs. Order breaks ties between spans.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
     r"(?i)(?:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", r"AKIA[A-Z0-9]{12}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}", 0, 32),
)
RANDOM = "random"
#: What the models judge: long runs of the characters that keys and identifiers are made of.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
ORDINARY = r"[A-Za-z0-9+/_=-]{6,}"
SPANS = "array<struct<start:int,order:int,end:int,kind:string,value:string>>"
#: Matches that are looked at in one block.
BLOCK_SPANS = 64
#: Pairs' worth of weight that a character's overall share has in what may follow another.
PRIOR = 16


def _found(text: Column, pattern: str, group: int, least: int, kind: str, order: int) -> Column:
    """Spans of a pattern's matches, leftmost and non-overlapping, whose ``group`` has ``least`` characters."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), hits.alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + F.char_length(x["gap"])
        end = start + F.coalesce(F.char_length(x["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), x["value"].alias("value"))
        return end, F.when(F.char_length(x["value"]) >= least, span)

    return _spans(parts, F.lit(0), step)


def _spans(items: Column, state: Column, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """The spans that ``step(state, item)`` gives beside its next state, item after item; null spans are left out.

    Items are taken in blocks, first for the state at each block's start, then for the spans: an array that
    grows with every item would be copied as often.
    """
    def gather(block: Column, at: Column) -> Column:
        def add(acc: Column, x: Column) -> Column:
            after, span = step(acc["state"], x)
            return F.struct(after.alias("state"), F.when(span.isNotNull(), F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))
        return F.aggregate(block, F.struct(at.alias("state"), _none().alias("spans")), add, lambda acc: acc["spans"])

    def scan(blocks: Column) -> Column:
        states = F.aggregate(blocks, F.array(state), lambda states, block: F.array_append(
            states, F.aggregate(block, F.element_at(states, -1), lambda at, x: step(at, x)[0])))
        return computed_once(states, lambda states: F.flatten(F.transform(blocks, lambda block, i: gather(block, F.get(states, i)))))

    cut = lambda items: F.transform(F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK_SPANS).cast("int")),
                                    lambda b: F.slice(items, b * BLOCK_SPANS + 1, BLOCK_SPANS))
    return computed_once(items, lambda items: computed_once(cut(items), scan))


def _apart(fixed: Column, tokens: Column) -> Column:
    """All fixed spans, and the tokens that overlap none of them.

    A token is compared with how far the fixed spans before it reach, then with where those after it begin.
    """
    is_token = lambda x: x["order"] == len(KINDS)
    onward = lambda reach, x: (F.when(is_token(x), reach).otherwise(F.greatest(reach, x["end"])), F.when(~is_token(x) | (x["start"] >= reach), x))
    back = lambda next_one, x: (F.when(is_token(x), next_one).otherwise(x["start"]), F.when(~is_token(x) | (x["end"] <= next_one), x))
    clear = _spans(F.array_sort(F.concat(fixed, tokens)), F.lit(0), onward)
    return F.when((F.size(fixed) == 0) | (F.size(tokens) == 0), F.concat(fixed, tokens)).otherwise(
        _spans(F.reverse(clear), F.lit(2 ** 31 - 1), back))


def _none() -> Column:
    return F.array().cast(SPANS)


def pattern_spans(text: Column) -> Column:
    """Spans of all fixed patterns, in no order."""
    return F.concat(*[F.when(text.rlike(quick), _found(text, pattern, group, least, kind, i)).otherwise(_none())
                      for i, (kind, pattern, quick, group, least) in enumerate(KINDS)])


def labelled_samples(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_rows: int = 20_000) -> DataFrame:
    """(token, secret): what fixed patterns find in about ``sample_rows`` texts, and the other tokens there.

    The texts are drawn by a hash of the id and read whole.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    drawn = docs.filter(F.pmod(F.xxhash64(F.col(id_col).cast("string")), F.lit(1_000_000)) < math.ceil(1e6 * share)).select(
        text.alias("text"), F.transform(pattern_spans(text), lambda s: s["value"]).alias("secrets"))
    tokens = F.explode(F.regexp_extract_all("text", F.lit(ORDINARY), F.lit(0)))
    return (drawn.select(F.explode("secrets").alias("token")).withColumn("secret", F.lit(True))
            .unionByName(drawn.filter(F.size("secrets") == 0).select(tokens.alias("token")).withColumn("secret", F.lit(False))))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random over ordinary, at 128 * first + second.

    ``samples`` has columns token and secret; nulls teach nothing. Pairs are counted per
    model on the executors, and at most 2 x 128 x 128 counts reach the driver.
    """
    codes = F.transform(F.split("token", ""), F.ascii)
    pairs = samples.filter("token is not null and secret is not null").select("secret", codes.alias("c")).filter(F.size("c") > 1).select(
        "secret", F.explode(F.transform(F.sequence(F.lit(1), F.size("c") - 1), lambda i: F.get("c", i - 1) * 128 + F.get("c", i))).alias("pair"))
    counts = {True: {}, False: {}}
    for r in pairs.filter("pair < 16384").groupBy("secret", "pair").count().collect():
        counts[r.secret][r.pair] = r["count"]
    logs = {}
    for secret, own in counts.items():
        first, second = [0] * 128, [0] * 128
        for pair, n in own.items():
            first[pair // 128] += n
            second[pair % 128] += n
        # Of 64 characters each is seen once beforehand; a pair leans on its second character's share.
        share = [(n + 1) / (sum(second) + 64) for n in second]
        logs[secret] = [math.log((own.get(i, 0) + PRIOR * share[i % 128]) / (first[i // 128] + PRIOR)) for i in range(1 << 14)]
    return [a - b for a, b in zip(logs[True], logs[False], strict=True)]


def find_secrets(spark: SparkSession, docs: DataFrame, ratios: list[float], least_ratio: float = 12.0,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id and spans, an array of (start, order, end, kind, value).

    Spans of the fixed patterns come first in rank; tokens that the models call random
    are added where they overlap none of them. Positions are code points, the end exclusive. Spans are
    sorted by start, then kind. A null text counts as empty and has none. Repeated rows each get a row.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")

    def ratio(token: Column) -> Column:
        steps = F.aggregate(F.transform(F.split(token, ""), F.ascii), F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")),
                            lambda acc, c: F.struct(c.alias("last"), (acc["sum"] + F.when(acc["last"] < 0, F.lit(0.0)).otherwise(
                                F.coalesce(F.get(table, acc["last"] * 128 + c), F.lit(0.0)))).alias("sum")))
        return steps["sum"]

    found = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), pattern_spans(text).alias("fixed"))
    tokens = F.when(F.col("text").rlike(TOKEN), _found(F.col("text"), TOKEN, 0, 1, RANDOM, len(KINDS))).otherwise(_none())
    found = found.select("doc_id", _apart(F.col("fixed"), tokens).alias("spans"))
    return found.select("doc_id", F.array_sort(F.filter("spans", lambda s: (s["order"] < len(KINDS)) | (ratio(s["value"]) >= least_ratio))).alias("spans"))
