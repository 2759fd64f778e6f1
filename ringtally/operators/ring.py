"""Token ring operators: ranges, owners, replicas and topic placement.

The ring is a dimension table of (ring_token, host). Sorting it gives ranges
``(previous token, token]`` owned by the token's host; range 0 wraps around
from above the greatest token to the smallest. Keys are placed on the ring by
their token (see :mod:`ringtally.functions.murmur`).

Placing many keys on the ring is a range join. Rather than a nested-loop join
(rows x ranges), each range is cut at fixed token bins and the join becomes an
equi-join on the bin followed by a bounds test, so every token meets only the
one or two ranges that share its bin. The ring side is broadcast only after
its size has been counted.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LONG_MIN = -(2 ** 63)
LONG_MAX = 2 ** 63 - 1
TOKEN_SPACE = 2 ** 64

# Largest ring (in tokens) whose derived tables are broadcast to every task:
# the binned ranges are about tokens + 2 x tokens bins rows of ~40 bytes, so
# this bound keeps a broadcast near 25 MB. Larger rings fall back to a shuffled
# equi-join on the token bin (and on range_id for replicas).
BROADCAST_RING_LIMIT = 200_000


def _ordered_ring() -> Window:
    # The ring is a bounded dimension table (one row per virtual node), so a
    # single ordered window over it is cheap; message tables never pass here.
    return Window.orderBy("ring_token")


def ring_ranges(ring: DataFrame) -> DataFrame:
    """One range per ring token: range_id, range_start, range_end, wraps, host."""
    w = _ordered_ring()
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return ring.select(
        (F.row_number().over(w) - 1).cast("int").alias("range_id"),
        F.coalesce(F.lag("ring_token").over(w), F.max("ring_token").over(whole)).alias("range_start"),
        F.col("ring_token").alias("range_end"),
        (F.row_number().over(w) == 1).alias("wraps"),
        F.col("host"),
    )


@dataclass(frozen=True)
class RingShape:
    """Counts that size the ring-side plans (read once, with one small job)."""

    tokens: int
    hosts: int

    @property
    def bin_shift(self) -> int:
        # About two bins per token keeps one or two candidate ranges per bin.
        bits = min(max(math.ceil(math.log2(max(self.tokens, 1))) + 1, 4), 24)
        return 64 - bits


def ring_shape(ring: DataFrame) -> RingShape:
    """Validate the ring and measure it: non-empty, no repeated token."""
    row = ring.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("ring_token").alias("tokens"),
        F.count(F.when(F.col("ring_token").isNull() | F.col("host").isNull(), 1)).alias("bad"),
        F.count_distinct("host").alias("hosts"),
    ).first()
    if row["rows"] == 0:
        raise ValueError("the token ring is empty")
    if row["bad"]:
        raise ValueError("the token ring has rows without a token or host")
    if row["tokens"] != row["rows"]:
        raise ValueError("the token ring repeats a token")
    return RingShape(tokens=int(row["tokens"]), hosts=int(row["hosts"]))


def _maybe_broadcast(df: DataFrame, shape: RingShape) -> DataFrame:
    """Broadcast a ring-derived table only when the counted ring is within the bound."""
    return F.broadcast(df) if shape.tokens <= BROADCAST_RING_LIMIT else df


def _interval_bins(ranges: DataFrame, shape: RingShape, coverage: str) -> DataFrame:
    """Ranges as inclusive token intervals [lo, hi], exploded over token bins."""
    if coverage == "full":
        parts = ranges.select(
            "range_id", "host",
            F.explode(F.when(
                ~F.col("wraps"),
                F.array(F.struct((F.col("range_start") + 1).alias("lo"), F.col("range_end").alias("hi"))),
            ).otherwise(F.array(
                # above the greatest token ...
                F.struct(
                    F.when(F.col("range_start") < F.lit(LONG_MAX), F.col("range_start") + 1).alias("lo"),
                    F.lit(LONG_MAX).alias("hi")),
                # ... and up to the smallest
                F.struct(F.lit(LONG_MIN).alias("lo"), F.col("range_end").alias("hi")),
            ))).alias("part"),
        )
    elif coverage == "interior":
        # The original producer's search: only ranges 1..n-2, open at both ends.
        parts = ranges.where(
            (F.col("range_id") >= 1) & (F.col("range_id") <= shape.tokens - 2)
            & (F.try_subtract("range_end", F.lit(1)) > F.col("range_start"))
        ).select(
            "range_id", "host",
            F.struct((F.col("range_start") + 1).alias("lo"), (F.col("range_end") - 1).alias("hi")).alias("part"),
        )
    else:
        raise ValueError(f"unknown coverage {coverage!r}; use 'full' or 'interior'")
    shift = shape.bin_shift
    parts = parts.select("range_id", "host", "part.lo", "part.hi").where(F.col("lo").isNotNull())
    return parts.select(
        "range_id", "host", "lo", "hi",
        F.explode(F.sequence(F.shiftright("lo", shift), F.shiftright("hi", shift))).alias("token_bin"),
    )


def token_owner_join(df: DataFrame, ring: DataFrame, token_col: str = "token",
                     coverage: str = "full", shape: RingShape | None = None) -> DataFrame:
    """Add ``range_id`` and ``host`` of the range holding each token.

    ``coverage="full"`` covers every BIGINT exactly once. ``"interior"``
    reproduces the original producer's owner search, which leaves the last
    ordinary range, the wrapping range and tokens equal to a ring token without
    an owner (NULL host). Rows are never dropped: the join is a left join.
    """
    shape = shape or ring_shape(ring)
    bins = _interval_bins(ring_ranges(ring), shape, coverage)
    side = _maybe_broadcast(bins, shape)
    probe = df.withColumn("_token_bin", F.shiftright(F.col(token_col), shape.bin_shift))
    joined = probe.join(
        side,
        (probe["_token_bin"] == side["token_bin"])
        & (F.col(token_col) >= side["lo"]) & (F.col(token_col) <= side["hi"]),
        "left",
    )
    return joined.drop("_token_bin", "token_bin", "lo", "hi")


def range_replicas(ring: DataFrame, rf: int = 3, shape: RingShape | None = None) -> DataFrame:
    """Replicas of every range: range_id, replica_rank (1..rf), replica.

    The owner comes first, then each host not yet listed, taken from the
    following ranges clockwise, until ``rf`` distinct hosts or all hosts. The
    walk looks ahead a window of ranges; ranges that do not find enough hosts
    in it are walked again with a window twice as long, so the result is exact
    without pairing every range with every other range.
    """
    if rf < 1:
        raise ValueError("replication factor must be at least 1")
    shape = shape or ring_shape(ring)
    n, want = shape.tokens, min(rf, shape.hosts)
    positions = _maybe_broadcast(
        ring_ranges(ring).select(F.col("range_id").alias("pos"), F.col("host").alias("replica")), shape)
    pending = ring_ranges(ring).select("range_id")
    found: DataFrame | None = None
    window = min(n, max(2 * rf, 8))
    while True:
        steps = pending.select(
            "range_id", F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("step"))
        walk = (steps.withColumn("pos", F.pmod(F.col("range_id") + F.col("step"), F.lit(n)))
                .join(positions, "pos")
                .groupBy("range_id", "replica").agg(F.min("step").alias("step")))
        ranked = walk.withColumn(
            "replica_rank",
            F.row_number().over(Window.partitionBy("range_id").orderBy("step")).cast("int"))
        seen = ranked.groupBy("range_id").agg(F.max("replica_rank").alias("seen"))
        done = seen.where((F.col("seen") >= want) | F.lit(window >= n)).select("range_id")
        batch = ranked.join(done, "range_id", "left_semi").where(F.col("replica_rank") <= want)
        batch = batch.select("range_id", "replica_rank", "replica")
        found = batch if found is None else found.unionByName(batch)
        if window >= n:
            break
        pending = pending.join(done, "range_id", "left_anti")
        if pending.isEmpty():
            break
        window = min(n, window * 2)
    return found


def token_replica_join(df: DataFrame, ring: DataFrame, token_col: str = "token",
                       rf: int = 3, shape: RingShape | None = None) -> DataFrame:
    """Each row once per replica of the range holding its token."""
    shape = shape or ring_shape(ring)
    owned = token_owner_join(df, ring, token_col, "full", shape).drop("host")
    replicas = _maybe_broadcast(range_replicas(ring, rf, shape), shape)
    return owned.join(replicas, "range_id")


def host_topic_name(host):
    """Topic of a host: its address with the dots removed."""
    return F.translate(host, ".", "")


def host_topics(ring: DataFrame) -> DataFrame:
    """Placement map for routed consumers: (topic, partition 0, host).

    Two hosts whose addresses give the same topic name make the job fail when
    it runs, instead of one host silently winning.
    """
    hosts = ring.select("host").distinct().select(host_topic_name(F.col("host")).alias("topic"), "host")
    per_topic = hosts.groupBy("topic").agg(
        F.count_distinct("host").alias("hosts"), F.min("host").alias("host"),
        F.max("host").alias("other"))
    return per_topic.select(
        "topic",
        F.lit(0).cast("int").alias("partition"),
        F.when(F.col("hosts") == 1, F.col("host")).otherwise(F.raise_error(F.concat(
            F.lit("topic name collision: "), F.col("host"), F.lit(" and "), F.col("other"),
            F.lit(" both give "), F.col("topic")))).cast("string").alias("host"),
    )


def host_topic_list(ring: DataFrame) -> list[str]:
    """The host topics of the ring as a list, for source subscriptions.

    Bounded by the number of hosts; raises on a topic name collision.
    """
    return sorted(r["topic"] for r in host_topics(ring).select("topic", "host").collect())


def range_topics(ring: DataFrame) -> DataFrame:
    """One topic per range, '<start>_<end>', placed on the range's owner."""
    return ring_ranges(ring).select(
        F.concat_ws("_", F.col("range_start").cast("string"), F.col("range_end").cast("string")).alias("topic"),
        F.col("range_id").alias("partition"),
        F.col("host"),
    )


def range_widths(ring: DataFrame) -> DataFrame:
    """Ranges with ``width`` = number of tokens covered, as an exact DECIMAL."""
    dec = "decimal(21,0)"
    ranges = ring_ranges(ring)
    width = F.when(
        ~F.col("wraps"), F.col("range_end").cast(dec) - F.col("range_start").cast(dec)
    ).otherwise(
        F.lit(str(TOKEN_SPACE)).cast(dec) - (F.col("range_start").cast(dec) - F.col("range_end").cast(dec)))
    return ranges.withColumn("width", width)


def rack_replicas(ring: DataFrame, per_dc: int = 3) -> DataFrame:
    """Replicas of every range in each data centre: range_id, dc, replica_rank, host, rack.

    Going clockwise from the range's owner, the first host met of each rack comes first, then all other hosts as
    they are met, up to ``per_dc``. The walk is lengthened until every range has met as many
    racks and hosts of each data centre as it needs. ``ring`` has ring_token, host, dc and rack.
    """
    shape = ring_shape(ring)
    positions = _maybe_broadcast(ring.select((F.row_number().over(_ordered_ring()) - 1).alias("pos"), "host", "dc", "rack"), shape)
    needed = ring.groupBy("dc").agg(*[F.least(F.count_distinct(c), F.lit(per_dc)).alias(f"{c}s_needed") for c in ("host", "rack")])
    window = min(shape.tokens, 4 * per_dc)
    while True:
        steps = ring_ranges(ring).select("range_id", F.explode(F.sequence(F.lit(0), F.lit(window - 1))).alias("step"))
        met = (steps.withColumn("pos", F.pmod(F.col("range_id") + F.col("step"), F.lit(shape.tokens))).join(positions, "pos")
               .groupBy("range_id", "dc", "rack", "host").agg(F.min("step").alias("step")))
        enough = met.groupBy("range_id", "dc").agg(F.count("*").alias("hosts"), F.count_distinct("rack").alias("racks")).join(needed, "dc").where(
            (F.col("hosts") >= F.col("hosts_needed")) & (F.col("racks") >= F.col("racks_needed")))
        if window == shape.tokens or enough.count() == shape.tokens * needed.count():
            break
        window = min(shape.tokens, 2 * window)
    in_rack = F.row_number().over(Window.partitionBy("range_id", "dc", "rack").orderBy("step")) > 1
    rank = F.row_number().over(Window.partitionBy("range_id", "dc").orderBy("again", "step"))
    return met.withColumn("again", in_rack).withColumn("replica_rank", rank.cast("int")).where(
        F.col("replica_rank") <= per_dc).select("range_id", "dc", "replica_rank", "host", "rack")
