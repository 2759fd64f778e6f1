"""A counter table kept as snapshots and the deltas after them, for exactly-once totals.

Layout under the store folder::

    snapshots/batch=<s>/            (key, total)   the whole table after batch s
    deltas/after=<s>/batch=<b>/     (key, delta)   what batch b adds, s being the newest snapshot before it
    quarantine/batch=<b>/           (key, delta)   deltas held back in batch b
    metrics/batch=<b>/              per-stage records and elapsed time of batch b
    seed_quarantine/                keys whose stored total is invalid

A batch writes only its own keys. Totals are the newest snapshot (the seed is
``-1``) plus the deltas of later batches; every ``compact_every`` such batches a
new snapshot is written. A batch looks only at the newest snapshot's name and at the deltas
after it, however many batches there were before. Replaying a batch after a failure, or after a restart
from the stream checkpoint, rewrites its own folders from the same input, so no
delta is ever added twice. A folder counts as complete once Spark's ``_SUCCESS``
marker is written, so an interrupted compaction leaves the totals as they were.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.operators.state import import_counter_store

#: Batches of deltas that are gathered before the next snapshot.
COMPACT_EVERY = 20
SEED_BATCH = -1


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _named_batches(spark: SparkSession, folder: str) -> list[int]:
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith("batch="))


def list_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids of the complete ``batch=<b>`` sub-folders of ``folder``."""
    return [b for b in _named_batches(spark, folder) if path_exists(spark, f"{folder}/batch={b}/_SUCCESS")]


class BatchLog:
    """Which batches a folder holds, for the one job that writes it: listed once, then kept in step by the job."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._named: list[int] | None = None

    def newest(self, before: float = float("inf")) -> int | None:
        """The newest complete batch before ``before``."""
        if self._named is None:
            self._named = _named_batches(self.spark, self.folder)
        return next((b for b in reversed(self._named)
                     if b < before and path_exists(self.spark, f"{self.folder}/batch={b}/_SUCCESS")), None)

    def wrote(self, batch_id: int) -> None:
        if self._named is not None and batch_id not in self._named[-2:]:
            self._named = sorted({*self._named, batch_id})


class SnapshotStore:
    """Running totals (key, total) as of any batch since the last snapshot."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = COMPACT_EVERY):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_every = compact_every

        self._own_snapshots = BatchLog(spark, f"{self.root}/snapshots")

    def _dir(self, kind: str, batch_id: int) -> str:
        return f"{self.root}/{kind}/batch={batch_id}"

    def _deltas(self, base: int) -> str:
        return f"{self.root}/deltas/after={base}"

    def seeded(self) -> bool:
        return path_exists(self.spark, f"{self._dir('snapshots', SEED_BATCH)}/_SUCCESS")

    def seed(self, counter_store: DataFrame) -> None:
        """Write snapshot -1 from the text counter table (valid totals only)."""
        totals, quarantine = import_counter_store(counter_store)
        quarantine.write.mode("overwrite").parquet(f"{self.root}/seed_quarantine")
        totals.write.mode("overwrite").parquet(self._dir("snapshots", SEED_BATCH))

    def seed_empty(self) -> None:
        self._seed_nothing(self.spark.createDataFrame([], "key string, total_text string, reason string"))

    def seed_beside(self, store: SnapshotStore) -> None:
        """Start without totals, to hold what is added to ``store``'s; the same keys are held back."""
        self._seed_nothing(self.spark.read.schema("key string, total_text string, reason string").parquet(f"{store.root}/seed_quarantine"))

    def _seed_nothing(self, quarantine: DataFrame) -> None:
        quarantine.write.mode("overwrite").parquet(f"{self.root}/seed_quarantine")
        self.spark.createDataFrame([], "key string, total bigint").write.mode("overwrite").parquet(
            self._dir("snapshots", SEED_BATCH))

    def _base(self, before: float, log: BatchLog | None = None) -> int:
        """The newest snapshot below ``before``."""
        base = (log or BatchLog(self.spark, f"{self.root}/snapshots")).newest(before)
        if base is None:
            raise RuntimeError(f"store {self.root} has no snapshot before batch {before}; seed it first")
        return base

    def _totals(self, base: int, later: list[int]) -> DataFrame:
        totals = self.spark.read.schema("key string, total bigint").parquet(self._dir("snapshots", base))
        if not later:
            return totals
        added = self.spark.read.schema("key string, delta bigint").parquet(*[f"{self._deltas(base)}/batch={b}" for b in later])
        return totals.union(added).groupBy("key").agg(F.sum("total").alias("total"))

    def latest(self) -> int:
        """The newest batch that added anything, or that of the seed."""
        base = self._base(float("inf"))
        return max([base, *list_batches(self.spark, self._deltas(base))])

    def snapshot(self, batch_id: int | None = None) -> DataFrame:
        """Totals after ``batch_id``, by default after the newest batch."""
        last = float("inf") if batch_id is None else batch_id
        base = self._base(last + 1)
        return self._totals(base, [b for b in list_batches(self.spark, self._deltas(base)) if b <= last])

    def quarantined_keys(self) -> DataFrame:
        return self.spark.read.schema("key string, total_text string, reason string").parquet(
            f"{self.root}/seed_quarantine").select("key")

    def quarantine(self) -> DataFrame:
        """Every delta held back, with the batch it arrived in."""
        path = f"{self.root}/quarantine"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], "key string, delta bigint, batch int")
        return self.spark.read.schema("key string, delta bigint, batch int").parquet(path)

    def metrics(self) -> DataFrame:
        path = f"{self.root}/metrics"
        schema = "batch_id bigint, stage string, records bigint, messages bigint, elapsed_ms bigint, batch int"
        if not path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def apply_batch(self, deltas: DataFrame, batch_id: int) -> None:
        """Add one batch's (key, delta) rows; idempotent for a given batch id."""
        spark = self.spark
        started = time.monotonic()
        # The batch's deltas are computed once: every action below reads the cache
        # instead of running the micro-batch plan (and its stateful steps) again.
        invalid = self.quarantined_keys().distinct().withColumn("held", F.lit(True))
        marked = deltas.join(invalid, "key", "left").select(
            "key", "delta", F.coalesce("held", F.lit(False)).alias("held")).persist()
        mergeable = marked.where(~F.col("held")).select("key", "delta")
        stats = mergeable.agg(F.count(F.lit(1)).alias("keys"), F.sum("delta").alias("messages")).first()
        keys, messages = int(stats["keys"]), int(stats["messages"] or 0)
        merge_ms = int((time.monotonic() - started) * 1000)
        started = time.monotonic()
        marked.where("held").select("key", "delta").write.mode("overwrite").parquet(self._dir("quarantine", batch_id))
        # A batch without keys, for instance one that only advances a watermark, adds nothing.
        if keys:
            base = self._base(batch_id, self._own_snapshots)
            mergeable.write.mode("overwrite").parquet(f"{self._deltas(base)}/batch={batch_id}")
            later = [b for b in list_batches(spark, self._deltas(base)) if b <= batch_id]
            if len(later) >= self.compact_every:
                self._totals(base, later).write.mode("overwrite").parquet(self._dir("snapshots", batch_id))
                self._own_snapshots.wrote(batch_id)
        write_ms = int((time.monotonic() - started) * 1000)
        marked.unpersist()
        spark.createDataFrame(
            [(batch_id, "merge", keys, messages, merge_ms), (batch_id, "write", keys, messages, write_ms)],
            "batch_id bigint, stage string, records bigint, messages bigint, elapsed_ms bigint",
        ).coalesce(1).write.mode("overwrite").parquet(self._dir("metrics", batch_id))
