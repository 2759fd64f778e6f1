"""Near duplicates by 64-bit SimHash fingerprints and a binary trie self-join.

Two fingerprints that differ in at most k bits agree on two of k + 2 disjoint
blocks. For each pair of blocks the fingerprints are dealt out by the bits of both: 21 of the 64
for k = 4, so that a group stays small among billions of fingerprints. Each task builds the binary
trie of what it got and walks pairs of nodes together, adding up differing bits and leaving a pair
once they exceed k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm.common import attach_groups, written
from ringtally.llm.components import smallest_reachable
from ringtally.session import ship_package

#: Fingerprints that one task joins at once; larger blocks are split in parts and joined part by part.
TASK_ROWS = 100_000

#: Node pairs that are expanded at once.
FRONT = 1 << 19


def fingerprint(text: str | None, words: int = 4, seed: int = 42) -> int:
    """SimHash of the word shingles' XXH64, repeats included; 0 without words."""
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    body = b" ".join(parts)
    gaps = np.flatnonzero(np.frombuffer(body, np.uint8) == 32)
    last = max(1, len(parts) - words + 1)
    starts = [0, *(gaps[:last - 1] + 1).tolist()]
    ends = [*gaps[words - 1:].tolist(), len(body)]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, last, 1 << 16):
        hashes = np.array([digest(body[a:b], seed) for a, b in
                           zip(starts[i:i + (1 << 16)], ends[i:i + (1 << 16)], strict=True)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * counts > last, bitorder="little").view("<u8")[0])


def _fingerprints(words: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), words, seed) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(marks.view(np.int64))], ["doc_id", "mark"])
    return run


def _merge(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the components of each a and b; label holds each element's root."""
    while len(a):
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        apart = low != high
        a, b = a[apart], b[apart]
        np.minimum.at(label, high[apart], low[apart])
        while not np.array_equal(up := label[label], label):
            label[:] = up


def trie_components(values: np.ndarray, groups: np.ndarray, max_bits: int) -> np.ndarray:
    """Component (a member's position) of each distinct 64-bit value within its group.

    Values link if at most ``max_bits`` bits differ. The trie is the sorted
    array: a node is a range, split by the next bit. Budgets rise from one bit
    up, and node pairs that already lie in one component are left, so that a
    dense cluster is not compared pair by pair.
    """
    order = np.lexsort((values, groups))
    v, g = values[order], groups[order]
    n = len(v)
    label = np.arange(n)
    edges = np.flatnonzero(np.concatenate([[True], g[1:] != g[:-1], [True]])) if n else np.array([0])
    ones: dict[int, np.ndarray] = {}

    def ones_before(bit: int) -> np.ndarray:
        if bit not in ones:
            ones[bit] = np.concatenate([[0], np.cumsum((v >> np.uint64(63 - bit)) & np.uint64(1),
                                                       dtype=np.int32)]).astype(np.int32)
        return ones[bit]

    for budget in range(1, max_bits + 1):
        low, high = edges[:-1], edges[1:]
        stack = [(0, low, high, low, high, np.zeros(len(low), np.int8))] if n else []
        changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])]) if n else label
        while stack:
            bit, al, ah, bl, bh, err = stack.pop()
            if len(al) > FRONT:
                half = len(al) // 2
                stack += [(bit, *(x[:half] for x in (al, ah, bl, bh, err))),
                          (bit, *(x[half:] for x in (al, ah, bl, bh, err)))]
                continue
            leaf = (ah - al == 1) & (bh - bl == 1)
            a, b = al[leaf], bl[leaf]
            near = np.bitwise_count(v[a] ^ v[b]) <= budget
            if (label[a[near]] != label[b[near]]).any():
                _merge(label, a[near], b[near])
                changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
            one = (changes[ah - 1] == changes[al]) & (changes[bh - 1] == changes[bl]) & (label[al] == label[bl])
            go = ~leaf & ~one
            al, ah, bl, bh, err = al[go], ah[go], bl[go], bh[go], err[go]
            if not len(al):
                continue
            before = ones_before(bit)
            am, bm = ah - (before[ah] - before[al]), bh - (before[bh] - before[bl])
            cross = al != bl
            parts = [(al, am, bl, bm, err), (am, ah, bm, bh, err), (al, am, bm, bh, err + 1),
                     tuple(x[cross] for x in (am, ah, bl, bm, err + 1))]
            nxt = [np.concatenate(x) for x in zip(*parts, strict=True)]
            full = (nxt[1] > nxt[0]) & (nxt[3] > nxt[2]) & (nxt[4] <= budget)
            stack.append((bit + 1, *(x[full] for x in nxt)))
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _links(max_bits: int):
    def run(table: pa.Table) -> pa.Table:
        head = table["head"].to_numpy()
        label = trie_components(table["mark"].to_numpy().view(np.uint64),
                                table["block"].to_numpy(), max_bits)
        least = head.copy()
        np.minimum.at(least, label, head)
        low = least[label]
        return pa.table({"node": head[low < head], "low": low[low < head]})
    return run


def link_fingerprints(heads: DataFrame, max_bits: int, task_rows: int = TASK_ROWS) -> DataFrame:
    """Links (node, low) that join all fingerprints within ``max_bits`` of each other.

    ``heads`` has one row (mark, head) per distinct fingerprint. Each task
    returns a link to the smallest head of each component it finds, never all pairs.
    """
    ends = [64 * i // (max_bits + 2) for i in range(max_bits + 3)]
    bits = [F.shiftrightunsigned("mark", 64 - b).bitwiseAND((1 << (b - a)) - 1) for a, b in pairwise(ends)]
    # Should two keys share a hash, their rows are merely compared as well.
    pairs = list(combinations(range(max_bits + 2), 2))
    keyed = heads.select("mark", "head", F.explode(F.array(*[
        F.xxhash64(F.lit(i), bits[a], bits[b]) for i, (a, b) in enumerate(pairs)])).alias("block"))
    bins = max(32, heads.count() * len(pairs) * 2 // task_rows)
    # Sizes of blocks only decide how rows are dealt to tasks, so one fingerprint in ``step`` is enough to tell them.
    step = max(1, task_rows // 1000)
    crowded = (keyed.filter(F.pmod(F.xxhash64("mark"), F.lit(step)) == 0).groupBy("block").count()
               .filter(F.col("count") * step > task_rows)
               .select("block", F.ceil(2 * step * F.col("count") / task_rows).cast("int").alias("parts")))
    dealt = keyed.join(F.broadcast(crowded), "block", "left")
    part = F.pmod(F.xxhash64("mark"), F.col("parts")).cast("int")
    dealt = dealt.select(
        "head", "mark", "block",
        F.when(F.col("parts").isNull(), F.pmod("block", F.lit(bins))).otherwise(F.col("block")).alias("bin"),
        F.coalesce(part, F.lit(0)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts"), F.lit(1)) - 1)).alias("other"))
    return (dealt.withColumns({"one": F.least("part", "other"), "two": F.greatest("part", "other")})
            .repartition(bins, "bin", "one", "two").groupBy("bin", "one", "two").applyInArrow(_links(max_bits), "node long, low long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    component_id is the smallest id reachable over links of at most ``max_bits``
    differing bits. A null text counts as empty; texts without words have
    fingerprint zero and link like any other. Repeated rows and equal texts share
    a fingerprint. Rows with a null id get their component but never name one.
    """
    ship_package(spark)
    marks = written(spark, docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string"))
                    .mapInArrow(_fingerprints(words, seed), "doc_id long, mark long"), "simhash-marks")
    heads = written(spark, marks.groupBy("mark").agg(F.min("doc_id").alias("head"), F.count("*").alias("size")),
                    "simhash-heads")
    links = link_fingerprints(heads.filter("head is not null").select("mark", "head"), max_bits)
    low = smallest_reachable(spark, links)
    groups = written(spark, heads.join(low.withColumnRenamed("node", "head"), "head", "left").select(
        "mark", "size", F.coalesce("low", "head").alias("component_id")), "simhash-groups")
    return attach_groups(marks, groups, ["mark"], "size").select(
        "doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")
