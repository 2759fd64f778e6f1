"""Socket-feed chunks as a stream: incremental line assembly and keyed line counts.

Each micro-batch joins its chunks to the previous batch's carry (open line
tails per connection) and writes the lines it completes together with the new
carry, under the batch id: a replayed batch rewrites the same files. Seqs of a
connection run from 0 without gaps; a chunk that arrives before the chunks in
front of it is parked until they arrive, and a chunk at or below the carry's
seq was already processed and is skipped, so a chunk received twice is never
split twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.sources import feeds
from ringtally.sources.tables import FEED_CHUNKS
from ringtally.streaming.running_counts import run_to_end
from ringtally.streaming.store import BatchLog, SnapshotStore, path_exists

LINES_SCHEMA = "feed string, connection int, line_no bigint, line_bytes binary, terminated boolean"

# Lines and carry of one batch are written together, as one output split by kind,
# so the assembly runs once per batch (shared steps are reused inside one plan).
PACKED_SCHEMA = ("feed string, connection int, line_no bigint, bytes binary, terminated boolean, "
                 "seq int, last_byte int")


class LineIngest:
    """Folders of one line-ingest run: ``out/batch=<b>/kind=line|carry``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._log = BatchLog(spark, f"{self.root}/out")

    def _part(self, batch_id: int, kind: str) -> DataFrame | None:
        path = f"{self.root}/out/batch={batch_id}/kind={kind}"
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(PACKED_SCHEMA).parquet(path)

    def carry(self, before: float = float("inf")) -> DataFrame:
        done = self._log.newest(before)
        part = None if done is None else self._part(done, "carry")
        if part is None:
            return feeds.empty_carry(self.spark)
        return part.select(*feeds.CONNECTION, "seq", "last_byte", "line_no", F.col("bytes").alias("open_bytes"))

    def completed(self, batch_id: int) -> DataFrame:
        part = self._part(batch_id, "line")
        if part is None:
            return self.spark.createDataFrame([], LINES_SCHEMA)
        return part.select(*feeds.CONNECTION, "line_no", F.col("bytes").alias("line_bytes"), "terminated")

    def parked(self, before: float = float("inf")) -> DataFrame:
        """Chunks held back by the last complete batch before ``before``."""
        done = self._log.newest(before)
        path = f"{self.root}/parked/batch={done}"
        if done is None or not path_exists(self.spark, path):
            return self.spark.createDataFrame([], FEED_CHUNKS)
        return self.spark.read.schema(FEED_CHUNKS).parquet(path)

    def ingest(self, chunks: DataFrame, batch_id: int) -> DataFrame:
        """Process one batch of chunks; returns the lines it completed (as written).

        Only each connection's chunks that continue its carry without a gap
        are assembled; chunks past a gap (arrived early) are parked and offered
        again with the next batch.
        """
        previous = self.carry(before=batch_id)
        offered = chunks.select(*FEED_CHUNKS.names).unionByName(self.parked(before=batch_id))
        candidates = feeds.distinct_chunks(offered).join(
            previous.select(*feeds.CONNECTION, F.col("seq").alias("_done")), feeds.CONNECTION, "left",
        ).where(F.col("_done").isNull() | (F.col("seq") > F.col("_done")))
        candidates = candidates.withColumn("_start", F.coalesce(F.col("_done") + 1, F.lit(0))).drop("_done")
        candidates = candidates.join(_first_gaps(candidates), feeds.CONNECTION).persist()
        ready = candidates.where(F.col("seq") < F.col("_gap")).drop("_start", "_gap")
        held = candidates.where(F.col("seq") >= F.col("_gap")).select(*FEED_CHUNKS.names)
        held.write.mode("overwrite").parquet(f"{self.root}/parked/batch={batch_id}")
        lines, carry = feeds.assemble_lines(ready, previous)
        packed = lines.select(
            *feeds.CONNECTION, "line_no", F.col("line_bytes").alias("bytes"), "terminated",
            F.lit(None).cast("int").alias("seq"), F.lit(None).cast("int").alias("last_byte"),
            F.lit("line").alias("kind"),
        ).unionByName(carry.select(
            *feeds.CONNECTION, "line_no", F.col("open_bytes").alias("bytes"),
            F.lit(None).cast("boolean").alias("terminated"), "seq", "last_byte", F.lit("carry").alias("kind")))
        packed.write.mode("overwrite").partitionBy("kind").parquet(f"{self.root}/out/batch={batch_id}")
        self._log.wrote(batch_id)
        candidates.unpersist()
        return self.completed(batch_id)

    def lines(self) -> DataFrame:
        """Every line so far: completed lines plus open tails as unterminated lines."""
        done = self._log.newest()
        if done is None:
            return feeds.decode_lines(self.spark.createDataFrame([], LINES_SCHEMA))
        # Batches complete in order, so every batch up to the last complete one
        # is whole; the folder layout lets the read prune to kind=line.
        packed = self.spark.read.schema(PACKED_SCHEMA + ", batch int, kind string").parquet(f"{self.root}/out")
        completed = packed.where((F.col("kind") == "line") & (F.col("batch") <= done)).select(
            *feeds.CONNECTION, "line_no", F.col("bytes").alias("line_bytes"), "terminated")
        return feeds.decode_lines(completed).unionByName(self.open_lines())

    def open_lines(self) -> DataFrame:
        """Lines that no batch has completed: open tails, and chunks still parked behind a missing one.

        Parked chunks are joined in ``seq`` order to what their connection has open,
        as if the missing chunk had been empty.
        """
        carry, parked = self.carry(), self.parked()
        if parked.isEmpty():
            return feeds.decode_lines(feeds.close_carry(carry))
        lines, rest = feeds.assemble_lines(parked, carry)
        return feeds.decode_lines(lines.unionByName(feeds.close_carry(rest)))


def _first_gaps(candidates: DataFrame) -> DataFrame:
    """Per connection, the first seq at or after its expected start that has not arrived.

    A run of present seqs ends where seq + 1 is absent (an anti-join, no
    window); the first gap is the start itself if it is missing, else the end
    of the first run plus one.
    """
    present = candidates.select(*feeds.CONNECTION, "seq", "_start").distinct()
    following = present.select(*feeds.CONNECTION, (F.col("seq") - 1).alias("seq"))
    run_ends = present.join(following, [*feeds.CONNECTION, "seq"], "left_anti")
    first_end = run_ends.groupBy(*feeds.CONNECTION).agg((F.min("seq") + 1).alias("_end"))
    lowest = present.groupBy(*feeds.CONNECTION).agg(F.min("seq").alias("_min"), F.max("_start").alias("_s"))
    return lowest.join(first_end, feeds.CONNECTION).select(
        *feeds.CONNECTION, F.when(F.col("_min") == F.col("_s"), F.col("_end")).otherwise(F.col("_s")).alias("_gap"))


def keyed_line_counts(lines: DataFrame) -> DataFrame:
    """(key, delta): lines holding a tab, keyed by the text before the first tab."""
    keyed = lines.where(F.instr("line", "\t") > 0)
    return keyed.groupBy(F.substring_index("line", "\t", 1).alias("key")).agg(F.count(F.lit(1)).alias("delta"))


def run_line_ingest(spark: SparkSession, chunk_stream: DataFrame, root: str,
                    trigger: dict | None = None) -> LineIngest:
    ingest = LineIngest(spark, root)
    query = (chunk_stream.writeStream.foreachBatch(lambda df, b: ingest.ingest(df, b))
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    run_to_end(query)
    return ingest


def run_feed_counts(spark: SparkSession, chunk_stream: DataFrame, counter_store: DataFrame, root: str,
                    trigger: dict | None = None) -> tuple[LineIngest, SnapshotStore]:
    """Line ingest plus keyed-line counts merged into the counter table each batch."""
    ingest = LineIngest(spark, f"{root}/ingest")
    store = SnapshotStore(spark, f"{root}/store")
    if not store.seeded():
        store.seed(counter_store)

    def step(batch: DataFrame, batch_id: int) -> None:
        completed = feeds.decode_lines(ingest.ingest(batch, batch_id))
        store.apply_batch(keyed_line_counts(completed), batch_id)

    query = (chunk_stream.writeStream.foreachBatch(step)
             .option("checkpointLocation", f"{root}/checkpoint")
             .trigger(**(trigger or {"availableNow": True})).start())
    run_to_end(query)
    return ingest, store


def feed_totals(ingest: LineIngest, store: SnapshotStore) -> DataFrame:
    """Counter totals including the keyed open tails (lines not yet ended)."""
    pending = keyed_line_counts(ingest.open_lines()).join(store.quarantined_keys(), "key", "left_anti")
    return store.snapshot().join(pending, "key", "full").select(
        "key", (F.coalesce("total", F.lit(0)) + F.coalesce("delta", F.lit(0))).cast("bigint").alias("total"))
