"""Exact top-k inner product search by columnar branch and bound.

Queries and candidates meet block by block. Within a pair of blocks, components
are stored by dimension. For each query the scores grow by a few dimensions at a
time; candidates whose score cannot reach the k-th best any more, by the lengths
of what is left of both vectors, drop out before the next dimensions are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.session import ship_package

QUERY_BLOCK, ROW_BLOCK = 1024, 8192
#: Dimensions added at a time.
STEP = 16
#: Sums of products below this are exact in double precision.
EXACT = 2.0 ** 53


def _matrix(vectors: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Dimensions x rows; shorter vectors end in zeros."""
    rows = vectors.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((dims, len(rows)), np.int64)
    flat = rows.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(rows)), lengths)
    out[np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths), row] = flat
    return out


def best_matches(query_ids, queries, row_ids, rows, k: int) -> list[tuple[int, int, int]]:
    """(query, row, score) of each query's k best rows but its own; ties to the smaller id.

    queries and rows are integer matrices, dimensions x vectors.
    """
    dims = len(rows)
    most = np.abs(queries).max(initial=0).astype(float) * np.abs(rows).max(initial=0) * dims
    if most < EXACT:
        queries, rows = queries.astype(np.float64), rows.astype(np.float64)
    cuts = [*range(0, dims, STEP), dims]
    # Lengths of what is left from each cut on, rounded up.
    rest = [np.sqrt((m[c:].astype(float) ** 2).sum(axis=0)) * (1 + 1e-9) for m in (queries, rows) for c in cuts[1:]]
    rest_q, rest_r = rest[:len(cuts) - 1], rest[len(cuts) - 1:]
    out = []
    for i, query in enumerate(query_ids):
        alive = np.flatnonzero(row_ids != query)
        score = np.zeros(len(alive), rows.dtype)
        for j, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            score = score + queries[a:b, i] @ (rows[a:b] if len(alive) == rows.shape[1] else rows[a:b, alive])
            if len(alive) > k and b < dims:
                slack = rest_q[j][i] * rest_r[j][alive]
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                keep = score + slack >= least - 1e-6 * abs(least)
                alive, score = alive[keep], score[keep]
        top = np.lexsort((row_ids[alive], -score))[:k]
        out += [(int(query), int(row_ids[alive[t]]), int(score[t])) for t in top]
    return out


def _search(k: int):
    def run(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and rows.num_rows:
            sides = []
            dims = max(pc.max(pc.list_value_length(t["vector"])).as_py() for t in (queries, rows))
            for t in (queries, rows):
                ids, first = np.unique(t["vec_id"].to_numpy(), return_index=True)
                sides += [ids, _matrix(t["vector"], dims)[:, first]]
            found = best_matches(*sides, k)
        columns = list(zip(*found, strict=True)) if found else [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])
    return run


def top_matches(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The k best rows for each query: query_id, rank (from 1), vec_id, score.

    Components are scaled and rounded down to integers; the score is their inner
    product. ``is_query`` picks the queries; every other row is a candidate, and
    ties go to the smaller id. Vectors that are null or hold a null or non-finite
    component, and rows without an id, take no part. Missing trailing components
    count as zero. Rows repeated with one id count once. Fewer than k candidates
    are all returned.
    """
    ship_package(spark)
    part = F.col(vector_col).cast("array<double>")
    whole = vectors.filter(F.col(id_col).isNotNull() & F.coalesce(F.forall(
        part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)))
    rows = whole.select(F.col(id_col).cast("long").alias("vec_id"), is_query.alias("asks"),
                        F.transform(part, lambda x: F.floor(x * scale)).alias("vector"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks, query_blocks = max(12, -(-n // ROW_BLOCK)), max(1, -(-asking // QUERY_BLOCK))
    own = F.xxhash64("vec_id")
    spread = lambda many: F.explode(F.sequence(F.lit(0), F.lit(many - 1)))
    asked = rows.filter("asks").select("vec_id", "vector", F.pmod(own, F.lit(query_blocks)).cast("int").alias("q"),
                                       spread(blocks).alias("r"))
    offered = rows.select("vec_id", "vector", F.pmod(own, F.lit(blocks)).cast("int").alias("r"),
                          spread(query_blocks).alias("q"))
    # As many tasks as pairs of blocks: the work lies in the pairs, not in the bytes that are shuffled.
    asked, offered = (x.repartition(blocks * query_blocks, "q", "r") for x in (asked, offered))
    found = asked.groupBy("q", "r").cogroup(offered.groupBy("q", "r")).applyInArrow(
        _search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
