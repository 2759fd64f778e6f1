"""Reports for running the counting jobs: what a token move touches, what is held back, how consumers keep up."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.functions.murmur import key_token
from ringtally.operators import ring as R
from ringtally.operators.counts import count_by_key
from ringtally.operators.messages import PLAIN_TOPIC, distinct_messages, keyed_messages
from ringtally.operators.state import export_counter_store, import_counter_store
from ringtally.plans.common import BATCH_SECONDS, batch_start, counter_store, records, ring
from ringtally.plans.consumer_reports import log_lines, stage_timings
from ringtally.plans.state_reports import final_totals
from ringtally.session import new_run_dir
from ringtally.sources.feeds import feed_lines
from ringtally.sources.tables import read_table
from ringtally.streaming.feed_streams import keyed_line_counts

REPLICAS = 3


def _placed(keys: DataFrame, rg: DataFrame, prefix: str) -> DataFrame:
    """Keys with the owner and the sorted replica hosts that a ring gives them."""
    shape = R.ring_shape(rg)
    hosts = R.range_replicas(rg, REPLICAS, shape).groupBy("range_id").agg(
        F.array_sort(F.collect_list("replica")).alias(f"{prefix}_hosts"))
    return R.token_owner_join(keys, rg, shape=shape).withColumnRenamed("host", f"{prefix}_owner").join(
        hosts, "range_id").drop("range_id")


def _known_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key stored or sent in the plain topic, with its messages there."""
    sent = count_by_key(keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC]))
    stored = counter_store(spark, tables_dir).select(F.col("counter_key").alias("key"), F.lit(0).cast("bigint").alias("delta"))
    return sent.select("key", "delta").union(stored).groupBy("key").agg(F.sum("delta").alias("messages"))


def ring_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, stored or sent, whose owner or set of replicas differs under the planned ring.

    Keys are counted first, so each is placed once per ring however often it was sent.
    """
    keys = _known_keys(spark, tables_dir)
    planned = read_table(spark, tables_dir, "ring_tokens_after").select("ring_token", "host")
    both = _placed(_placed(keys.withColumn("token", key_token("key")), ring(spark, tables_dir), "old"), planned, "new")
    return both.where((F.col("old_owner") != F.col("new_owner")) | (F.col("old_hosts") != F.col("new_hosts"))).select(
        "key", "messages", "old_owner", "new_owner",
        F.array_except("new_hosts", "old_hosts").alias("gained"), F.array_except("old_hosts", "new_hosts").alias("lost"))


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys with an invalid total, and the messages and feed lines that wait for its repair."""
    _, held = import_counter_store(counter_store(spark, tables_dir))
    host_topics = R.host_topic_list(ring(spark, tables_dir))
    sent = distinct_messages(records(spark, tables_dir).where(
        F.col("key").isNotNull() & F.col("topic").isin([PLAIN_TOPIC, *host_topics])), F.col("key").cast("string").alias("key"))
    plain = F.col("topic") == PLAIN_TOPIC
    per_key = sent.groupBy("key").agg(F.count_if(plain).alias("plain_messages"), F.count_if(~plain).alias("routed_messages"))
    lines = keyed_line_counts(feed_lines(read_table(spark, tables_dir, "feed_chunks"))).withColumnRenamed("delta", "feed_lines")
    counts = ("plain_messages", "routed_messages", "feed_lines")
    return held.join(per_key, "key", "left").join(lines, "key", "left").select(
        "key", F.col("total_text").alias("stored_text"), *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])


def consumer_throughput_vs_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that each consumer batch processed beside the messages that landed in its 30 seconds."""
    lines = log_lines(spark, tables_dir).where(F.col("batch_time").isNotNull())
    batch = ["run_id", "consumer", "batch_time"]
    merged = stage_timings(lines).where("stage = 'merge'").groupBy(*batch).agg(F.sum("records").alias("processed"))
    batches = lines.select(*batch).distinct().join(merged, batch, "left")
    host_topics = R.host_topic_list(ring(spark, tables_dir))
    landed = records(spark, tables_dir).where(F.col("key").isNotNull() & F.col("topic").isin([PLAIN_TOPIC, *host_topics])).groupBy(
        "topic", "partition", "offset", "key").agg(F.min("landed_at").alias("landed_at")).select(
        F.when(F.col("topic") == PLAIN_TOPIC, "plain").otherwise("routed").alias("consumer"), "key", "landed_at", batch_start().alias("slot"))
    # A batch reaches into at most two slots of 30 seconds: an equi-join on the slot, then the exact bounds.
    end = F.col("batch_time") + F.expr(f"INTERVAL {BATCH_SECONDS} SECONDS")
    slots = batches.select("consumer", "batch_time").distinct().select("*", F.explode(F.array_distinct(F.array(
        batch_start("batch_time"), batch_start(end - F.expr("INTERVAL 1 MICROSECOND"))))).alias("slot"))
    counted = landed.join(slots, ["consumer", "slot"]).where((F.col("landed_at") >= F.col("batch_time")) & (F.col("landed_at") < end)).groupBy(
        "consumer", "batch_time", "key").agg(F.count("*").alias("n")).groupBy("consumer", "batch_time").agg(
        F.sum("n").alias("landed_messages"), F.count("*").alias("landed_keys"))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return batches.join(counted, ["consumer", "batch_time"], "left").select(
        *batch, F.col("processed").cast("bigint").alias("processed"), zero("landed_messages").alias("landed_messages"),
        zero("landed_keys").alias("landed_keys"), F.try_divide("processed", "landed_keys").cast("double").alias("ratio"))


def rack_aware_replicas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three replicas of every token range in each data centre, on as many racks as it has."""
    return R.rack_replicas(read_table(spark, tables_dir, "ring_tokens"), REPLICAS)


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and messages by the replicas they keep if one host, one rack or one data centre fails.

    Keys are counted per token range first; failures are then worked out on ranges alone.
    """
    whole = read_table(spark, tables_dir, "ring_tokens")
    rg = whole.select("ring_token", "host")
    shape = R.ring_shape(rg)
    keys = _known_keys(spark, tables_dir).withColumn("token", key_token("key"))
    loads = R.token_owner_join(keys, rg, shape=shape).groupBy("range_id").agg(F.count("*").alias("keys"), F.sum("messages").alias("messages"))
    places = whole.select(F.col("host").alias("replica"), "dc", "rack").distinct()
    none = F.lit(None).cast("string")
    failure = lambda kind, rack, host: F.struct(F.lit(kind).alias("outage"), "dc", rack.alias("rack"), host.alias("host"))
    replicas = R.range_replicas(rg, REPLICAS, shape).join(places, "replica")
    lost = replicas.select("range_id", F.explode(F.array(
        failure("host", F.col("rack"), F.col("replica")), failure("rack", F.col("rack"), none), failure("dc", none, none))).alias("f")).groupBy(
        "range_id", "f").agg(F.count("*").alias("lost"))
    left = (F.lit(min(REPLICAS, shape.hosts)) - F.col("lost")).cast("int")
    return lost.join(loads, "range_id").groupBy("f", left.alias("replicas_left")).agg(
        F.sum("keys").alias("keys"), F.sum("messages").alias("messages")).select("f.*", "replicas_left", "keys", "messages")


#: Equal parts of a token range whose messages are counted to find where a new token cuts it.
RANGE_PARTS = 512


def _cuts(loads: dict[int, np.ndarray], owner: dict[int, str], host_load: Counter, tokens: int, share: float, least: float) -> dict[int, int]:
    """{range_id: first parts that go to the new host}, for ``tokens`` ranges that bring about ``share`` messages together.

    Each step looks at the busiest host first and takes the range whose first parts come nearest to what each token
    left has to bring. The first token comes from the busiest host in any case; later ones from the next host that
    can give nearly enough, or else from where most is to be had. No host goes below ``least``.
    """
    cuts, taken = {}, 0
    for left in range(tokens, 0, -1):
        wanted = (share - taken) / left
        best = None  # messages, host, range, parts
        for host, load in host_load.most_common():
            for range_id in (r for r in loads if owner[r] == host and r not in cuts):
                # The last part stays: a token at the range's end would be the old one.
                upto = np.cumsum(loads[range_id][:-1])
                upto = upto[upto <= min(1.5 * wanted, load - least, 1.05 * share - taken)]
                if len(upto) and upto[-1]:
                    near = int(np.abs(upto - wanted).argmin())
                    best = max(best or (0,), (int(upto[near]), host, range_id, near + 1))
            if best and (left == tokens or best[0] >= 0.9 * wanted):
                break
        if best:
            messages, host, _, cuts[best[2]] = best
            host_load[host] -= messages
            taken += messages
    return cuts


def new_host_token_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens for a new host that take its share of the plain topic's messages from the busiest hosts.

    Messages are counted per part of a token range; the plan itself works on these counts, whose number depends
    on the ring alone. The range around the end of the token space, and ranges too narrow to cut, stay as they are.
    """
    rg = ring(spark, tables_dir)
    shape = R.ring_shape(rg)
    keys = count_by_key(keyed_messages(records(spark, tables_dir), [PLAIN_TOPIC])).withColumn("token", key_token("key"))
    # Decimals, as a range can be wider than a BIGINT holds.
    wide = lambda c: F.col(c).cast("decimal(20,0)")
    part = F.floor((wide("token") - wide("range_start") - 1) * RANGE_PARTS / (wide("range_end") - wide("range_start"))).cast("int")
    ranges = R.ring_ranges(rg)
    counted = R.token_owner_join(keys, rg, shape=shape).drop("host").join(ranges, "range_id").groupBy(
        "range_id", F.when(~F.col("wraps"), part).alias("part")).agg(F.sum("delta").alias("messages")).collect()
    known = {r.range_id: r for r in ranges.collect()}
    owner = {i: r.host for i, r in known.items()}
    loads = {i: np.zeros(RANGE_PARTS, np.int64) for i, r in known.items() if not r.wraps and r.range_end - r.range_start > RANGE_PARTS}
    host_load = Counter()
    for r in counted:
        host_load[owner[r.range_id]] += r.messages
        if r.range_id in loads:
            loads[r.range_id][min(r.part, RANGE_PARTS - 1)] += r.messages
    mean = sum(host_load.values()) / (shape.hosts + 1)
    cuts = _cuts(loads, owner, host_load, shape.tokens // shape.hosts, mean, 0.95 * mean)
    planned = [(known[i].range_start - (known[i].range_start - known[i].range_end) * n // RANGE_PARTS, owner[i]) for i, n in cuts.items()]
    new = spark.createDataFrame(planned, "new_token bigint, from_host string")
    after = rg.unionByName(new.select(F.col("new_token").alias("ring_token"), F.lit("").alias("host")))
    moved = R.token_owner_join(keys, after).where("host = ''").groupBy("range_id").agg(
        F.sum("delta").alias("moved_messages"), F.count("*").alias("moved_keys")).join(R.ring_ranges(after).drop("host"), "range_id")
    return new.join(moved, F.col("new_token") == F.col("range_end"), "left").select(
        "new_token", "from_host", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("moved_messages", "moved_keys")])


def store_bulk_load(spark: SparkSession, tables_dir: str, bin_keys: int = 100_000) -> DataFrame:
    """The final totals as one load per replica host, in token order.

    Keys are numbered within bins of about ``bin_keys`` neighbouring tokens, and bins by their sizes, so that no task orders a whole host.
    """
    root = new_run_dir(spark, "bulk-load")
    totals = export_counter_store(final_totals(spark, tables_dir)).withColumn("token", key_token("counter_key"))
    R.token_replica_join(totals, ring(spark, tables_dir), rf=REPLICAS).select(
        F.col("replica").alias("host"), "token", "counter_key", "counter_total").write.parquet(f"{root}/placed")
    placed = spark.read.schema("host string, token bigint, counter_key string, counter_total string").parquet(f"{root}/placed")
    bits = min(30, (placed.count() // bin_keys).bit_length())
    placed = placed.withColumn("bin", F.shiftright("token", 63 - bits))
    before = F.sum("count").over(Window.partitionBy("host").orderBy("bin")) - F.col("count")
    bins = placed.groupBy("host", "bin").count().select("host", "bin", before.alias("before"))
    place = F.row_number().over(Window.partitionBy("host", "bin").orderBy("token", "counter_key"))
    numbered = placed.withColumn("place", place).join(bins, ["host", "bin"]).select(
        (F.col("before") + F.col("place")).alias("position"), "token", "counter_key", "counter_total", "host")
    numbered.repartitionByRange("host", "position").sortWithinPartitions("host", "position").write.partitionBy("host").parquet(f"{root}/loads")
    return spark.read.schema(numbered.schema).parquet(f"{root}/loads").select("host", "position", "token", "counter_key", "counter_total")
