"""URL allow and block rules by a sort-merge range join.

A host is written with its labels reversed, each ended by a dot, so a domain and
all its subdomains are one interval of keys. URLs and rules are dealt out by key
range and sorted; one pass over each range keeps a stack of the domains that are
open at that key, each nested in the one below.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Sampled keys per range; they only decide where ranges end.
SAMPLES = 50


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """``blog.example.org`` as ``org.example.blog.``; a domain's key starts those of its subdomains."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _deal(bounds: list[str]):
    """The range that each URL belongs to, or the ranges that each rule's interval touches.

    A key that holds much of the table ends several ranges; its URLs are spread over all of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, rows = [], []
            for i, (key, is_rule, page_id) in enumerate(zip(*(c.to_pylist() for c in batch.columns[:3]), strict=True)):
                low = bisect_left(bounds, key)
                if is_rule:  # "/" follows "." in code point order
                    own = range(low, bisect_right(bounds, key[:-1] + "/") + 1)
                else:
                    own = [low + (page_id or 0) % (bisect_right(bounds, key) - low + 1)]
                places += own
                rows += [i] * len(own)
            dealt = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int32()), *dealt.columns], ["part", *dealt.schema.names])
    return run


def _sweep(default: str):
    """Rows come by range and key, rules first: open domains as they start, close them as they end."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, stack = None, []  # of (domain key, {path: (rule, verdict)}, lengths of those paths, longest first)
        for batch in batches:
            ids, hosts, paths, rules, verdicts = [], [], [], [], []
            for now, key, is_rule, page_id, host, path, verdict in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != part:
                    part, stack = now, []
                while stack and not key.startswith(stack[-1][0]):
                    stack.pop()
                if is_rule:
                    if not stack or stack[-1][0] != key:
                        stack.append((key, {}, []))
                    own = stack[-1][1]
                    # "block" comes after "allow": of rules that are alike but for the verdict, block holds.
                    own[path] = max(own.get(path, ("", "")), (host + path, verdict))
                    stack[-1][2][:] = sorted({len(p) for p in own}, reverse=True)
                    continue
                fits = [own[path[:n]] for _, own, sizes in stack
                        for n in [next((n for n in sizes if n <= len(path) and path[:n] in own), None)] if n is not None]
                rule, found = max(fits, key=lambda x: (len(x[0]), x[0]), default=(None, default))
                ids.append(page_id), hosts.append(host), paths.append(path), rules.append(rule), verdicts.append(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *(pa.array(x, pa.string()) for x in (hosts, paths, rules, verdicts))],
                ["page_id", "host", "path", "rule", "verdict"])
    return run


def judge_urls(spark: SparkSession, pages: DataFrame, rules: DataFrame, default: str = "allow",
               id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: page_id, host, path, rule, verdict.

    ``rules`` has columns host, path and verdict (``allow`` or ``block``). A rule
    fits its host and all subdomains if the URL's path starts with the rule's; the
    longest (host and path together) wins. URLs that no rule fits, null URLs and
    those without ``://`` get a null rule and the ``default`` verdict. Rules with a null
    host are left out; a null path fits every path. Repeated pages each get a row, and no pages give none.
    Of equally long rules the one whose text comes last holds, and ``block`` before ``allow`` for equal ones.
    """
    ship_package(spark)
    url = F.col(url_col).cast("string")
    columns = ["key", "is_rule", "page_id", "host", "path", "verdict"]
    urls = pages.select(F.col(id_col).cast("long").alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"),
                        F.lit(False).alias("is_rule"), F.lit(None).cast("string").alias("verdict")
                        ).withColumn("key", host_key(F.col("host"))).select(*columns)
    domains = rules.filter("host is not null").select(
        F.lit(None).cast("long").alias("page_id"), F.translate("host", UPPER, LOWER).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"), F.lit(True).alias("is_rule"), "verdict"
    ).withColumn("key", host_key(F.col("host"))).select(*columns)
    count = urls.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), count // 1_000_000)
    # About SAMPLES keys per range reach the driver, drawn by a hash.
    drawn = F.pmod(F.xxhash64("page_id", "path"), F.lit(10 ** 12)) < 10 ** 12 * SAMPLES * parts // max(count, 1)
    sample = sorted(r.key for r in urls.filter(drawn).select("key").collect())
    bounds = sample[SAMPLES::SAMPLES][:parts - 1]
    dealt = urls.union(domains).mapInArrow(
        _deal(bounds), "part int, key string, is_rule boolean, page_id long, host string, path string, verdict string")
    return (dealt.repartition(parts, "part").sortWithinPartitions("part", "key", F.desc("is_rule"))
            .mapInArrow(_sweep(default), "page_id long, host string, path string, rule string, verdict string"))
