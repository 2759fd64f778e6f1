"""Mix sources to target weights by Sainte-Laguë apportionment of equal blocks of words.

The mix is cut into equal blocks. Shards of the sources win them by highest
quotients of their target, as parties win seats. Each shard then fills its blocks
from its documents in a seeded order, from the start again when it has given all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.llm.common import written

#: Documents that are put in order at once.
SHARD_ROWS = 20_000
#: Words per block at most, and blocks per shard at least (as far as there are words).
BLOCK_WORDS, SHARD_BLOCKS = 64, 1000

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one per source.

    Sources in code point order, null last, take the weights in turn and share all
    words by them. None gets over ``most_repeats`` times its size; what is over goes to the
    others by weight until none is above, which is where one level times
    the weight, capped, adds up to all words.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int")).cast("double"))
    ranked = ranked.withColumn("most", (most_repeats * F.col("source_size")).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # If all sources before this one in order are full, the others share the rest at this level.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    ranked = ranked.withColumns({"level": level, "place": F.row_number().over(order)})
    fits = F.when(F.col("level") * F.col("weight") <= F.col("most") * (1 + 1e-12), F.struct("place", "level"))
    ranked = ranked.withColumn("common", F.min(fits).over(everything)["level"])
    return ranked.select("source", "source_size", F.least("most", F.coalesce("common", F.lit(0.0)) * F.col("weight")).alias("target"))


def apportion(parties: DataFrame, keys: list[str], seats: int) -> DataFrame:
    """Add ``won`` to ``parties``: seats by the highest quotients share / (2 n + 1), ties by key.

    The final divisor lies close to total / seats, so only the few quotients of each party
    around its quota are ranked; it is sure of the seats before them.
    """
    total, n = parties.agg(F.sum("share"), F.count("*")).first()
    if not total or not seats:
        return parties.withColumn("won", F.lit(0).cast("long"))
    quota = F.col("share") * seats / total
    doubt = F.ceil(quota * n / (2 * seats)) + 1
    sure = F.greatest(F.lit(0), F.floor(quota) - doubt).cast("long")
    last = (F.ceil(quota) + doubt).cast("long")
    ranked = parties.withColumn("sure", sure)
    left = seats - ranked.agg(F.sum("sure")).first()[0]
    tried = ranked.filter("share > 0").select(*keys, "share", F.explode(F.sequence("sure", last)).alias("seat"))
    place = F.row_number().over(Window.orderBy(F.desc(F.col("share") / (2 * F.col("seat") + 1)), *keys, "seat"))
    more = tried.withColumn("place", place).filter(F.col("place") <= left).groupBy(*keys).agg(F.count("*").alias("more"))
    return ranked.join(more, keys, "left").withColumn("won", F.col("sure") + F.coalesce("more", F.lit(0))).drop("sure", "more")


def mix_sources(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, seed: int = 42,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken.

    Sizes are in words; a null text has none. ``taken`` counts the words that the mix
    takes of a document, repeats included, never over ``most_repeats`` times its size. Of each
    shard at most one document is taken in part. Equal input and seed give equal results, except that
    rows repeated with one id may swap theirs. Null sources form one source of their own.
    """
    sized = written(spark, docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mix-sizes")
    counted = written(spark, sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "mix-sources")
    # Fewer sources than rows / SHARD_ROWS have more than one shard.
    large = F.broadcast(counted.filter(F.col("n") > SHARD_ROWS).select(
        F.col("source").alias("large"), F.ceil(F.col("n") / SHARD_ROWS).alias("shards")))
    sharded = sized.join(large, F.col("source").eqNullSafe(F.col("large")), "left").select(
        "doc_id", "size", F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("nameless"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.coalesce("shards", F.lit(1))).alias("shard"))
    keys = ["nameless", "name", "shard"]
    targets = source_targets(counted.select("source", "source_size")).select(
        F.coalesce("source", F.lit("")).alias("name"), F.col("source").isNull().alias("nameless"), "source_size", "target")
    shards = written(spark, sharded.groupBy(*keys).agg(F.sum("size").alias("shard_size")).join(targets, ["nameless", "name"]).withColumn(
        "share", F.coalesce(F.try_divide(F.col("target") * F.col("shard_size"), F.col("source_size")), F.lit(0.0))), "mix-shards")
    words, n = shards.agg(F.sum("shard_size"), F.count("*")).first()
    block = max(1, min(BLOCK_WORDS, (words or 0) // (SHARD_BLOCKS * max(1, n))))
    quotas = apportion(shards, keys, round((words or 0) / block)).withColumn(
        "quota", F.least(F.col("won") * block, most_repeats * F.col("shard_size")))
    order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = sharded.withColumn("before", F.sum("size").over(order) - F.col("size"))
    passes = F.coalesce(F.expr("try_divide(quota - quota % nullif(shard_size, 0), shard_size)"), F.lit(0)).cast("long")
    rest = F.coalesce(F.expr("quota % nullif(shard_size, 0)"), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return placed.join(quotas, keys).select("doc_id", "size", "source_size", "target", (passes * F.col("size") + part).cast("long").alias("taken"))
