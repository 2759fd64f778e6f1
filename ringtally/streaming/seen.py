"""Message ids that a streaming job has handled, so that copies landing in any later batch are dropped.

Copies of a record carry its landing time. The ids are therefore kept by landing
hour, and a batch lists and reads only the folders of the hours that it holds itself, however
long the job has run. Nothing expires: files may arrive in any order and be divided into batches in any way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.operators.messages import MESSAGE_ID
from ringtally.streaming.store import path_exists

IDS_SCHEMA = "topic string, partition int, offset long, landing_hour long, batch int"


class SeenMessages:
    """Ids below ``root``, in one folder per landing hour and batch id; a replayed batch rewrites its own."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def before(self, batch_id: int, hours: list[int]) -> DataFrame | None:
        """Ids of earlier batches that landed in ``hours``; None if there are none."""
        folders = [f for f in (f"{self.root}/landing_hour={h}" for h in hours) if path_exists(self.spark, f)]
        if batch_id == 0 or not folders:
            return None
        return self.spark.read.schema(IDS_SCHEMA).option("basePath", self.root).parquet(*folders).where(F.col("batch") < batch_id)

    def handle_new(self, batch: DataFrame, batch_id: int, handle: Callable[[DataFrame], None]) -> None:
        """Call ``handle`` with the batch's messages that no earlier batch had, each once.

        The ids are written first: a batch that fails is run again under its own id, which
        looks only at the batches before it.
        """
        once = batch.withColumn("landing_hour", F.floor(F.unix_micros("landed_at") / 3_600_000_000)
                                ).dropDuplicates(MESSAGE_ID).persist()
        hours = [r.landing_hour for r in once.select("landing_hour").distinct().collect()]
        seen, fresh = self.before(batch_id, hours), once
        if seen is not None:
            fresh = once.join(seen.select(*MESSAGE_ID), MESSAGE_ID, "left_anti").persist()
        # Files of about equal size, however many of the messages landed in one hour.
        (fresh.select(*MESSAGE_ID, "landing_hour", F.lit(batch_id).alias("batch")).hint("rebalance", F.col("landing_hour"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("landing_hour", "batch").parquet(self.root))
        handle(fresh.drop("landing_hour"))
        fresh.unpersist()
        once.unpersist()
