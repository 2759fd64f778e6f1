"""Shared pieces of the jobs: table access, time buckets, exact percentiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringtally.sources.tables import read_table

MICROS_PER_SECOND = 1_000_000
BATCH_SECONDS = 30
#: Rows that one task sorts or groups at a time, whatever the size of the table.
ROWS_PER_TASK = 250_000


def records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "topic_records")


def ring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ring_tokens").select("ring_token", "host")


def counter_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "counter_store")


def dealt(table: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``table`` dealt by ``keys`` into as many tasks as its ``rows`` (counted if not given) ask for.

    Later joins and groups on these keys keep the division, so a task's memory does not grow with the table.
    """
    rows = table.count() if rows is None else rows
    least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return table.repartition(max(least, -(-rows // ROWS_PER_TASK)), *keys)


def floor_time(ts: Column | str, seconds: int) -> Column:
    """A timestamp truncated to a multiple of ``seconds`` of Unix time (UTC)."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def batch_start(ts: Column | str = "landed_at", seconds: int = BATCH_SECONDS) -> Column:
    """Start of the processing-time batch a landing time falls in."""
    return floor_time(ts, seconds)


def delay_ms(later: str = "landed_at", earlier: str = "timestamp") -> Column:
    """Whole milliseconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))
    return ((diff - F.pmod(diff, F.lit(1000))) / F.lit(1000)).cast("bigint")


def share(part: Column | str, whole: DataFrame, whole_col: str) -> Column:
    """``part`` divided by the single value of a one-row aggregate, as a scalar subquery."""
    p = F.col(part) if isinstance(part, str) else part
    return p.cast("double") / whole.agg(F.sum(whole_col).cast("double")).scalar()


def nearest_rank(values: DataFrame, groups: list[str], value: str,
                 probs: dict[str, float], coarse_shift: int = 12) -> DataFrame:
    """Exact nearest-rank percentiles per group, without sorting a group in one task.

    The nearest-rank p-percentile is the smallest value with at least p of the
    group's values at or below it. Values are counted per distinct value, then
    per coarse bucket (value >> ``coarse_shift``); a window over the coarse
    buckets finds the bucket holding each target rank, and a second window runs
    over the distinct values of only those buckets. Both windows see bounded
    rows (buckets of a group, then values of one bucket), whatever the number
    of rows in a group.

    Returns one row per group with one BIGINT column per name in ``probs``
    plus ``n`` (values counted) and ``max_value``.
    """
    hist = values.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    hist = hist.withColumn("_bucket", F.shiftright(F.col(value), coarse_shift))
    coarse = hist.groupBy(*groups, "_bucket").agg(F.sum("_c").alias("_bc"), F.max(value).alias("_bmax"))
    wg = Window.partitionBy(*groups).orderBy("_bucket")
    upto = F.sum("_bc").over(wg.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    whole = Window.partitionBy(*groups)
    coarse = coarse.select(
        *groups, "_bucket", (upto - F.col("_bc")).alias("_before"), upto.alias("_upto"),
        F.sum("_bc").over(whole).alias("n"), F.max("_bmax").over(whole).alias("max_value"))
    targets = F.array(*[
        F.struct(F.lit(name).alias("name"),
                 F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("n"))).cast("bigint").alias("rank"))
        for name, p in probs.items()
    ])
    wanted = (coarse.select(*groups, "_bucket", "_before", "_upto", "n", "max_value", F.explode(targets).alias("_t"))
              .where((F.col("_t.rank") > F.col("_before")) & (F.col("_t.rank") <= F.col("_upto")))
              .select(*groups, "_bucket", "_before", "n", "max_value",
                      F.col("_t.name").alias("_name"), F.col("_t.rank").alias("_rank")))
    cells = hist.join(wanted, [*groups, "_bucket"])
    wv = Window.partitionBy(*groups, "_bucket", "_name").orderBy(value)
    cum = F.sum("_c").over(wv.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = cells.withColumn("_hit", F.col("_before") + cum >= F.col("_rank"))
    picks = [F.min(F.when(F.col("_hit") & (F.col("_name") == name), F.col(value))).alias(name) for name in probs]
    return cells.groupBy(*groups).agg(F.max("n").alias("n"), F.max("max_value").alias("max_value"), *picks)
