"""Small running aggregates kept as one snapshot per micro-batch (idempotent replays)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringtally.streaming.store import BatchLog


class AccumulatingTable:
    """A table of summed measures per key, rewritten as snapshot ``b`` for batch ``b``."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str]):
        self.spark, self.root, self.schema, self.keys = spark, root.rstrip("/"), schema, keys
        self._log = BatchLog(spark, self.root)
        self.measures = [f.name for f in schema.fields if f.name not in keys]

    def _dir(self, batch_id: int) -> str:
        return f"{self.root}/batch={batch_id}"

    def current(self, before: float = float("inf")) -> DataFrame:
        done = self._log.newest(before)
        if done is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._dir(done))

    def add(self, increment: DataFrame, batch_id: int) -> None:
        previous = self.current(before=batch_id)
        both = previous.unionByName(increment.select(*self.schema.names))
        summed = both.groupBy(*self.keys).agg(*[F.sum(m).cast("bigint").alias(m) for m in self.measures])
        summed.write.mode("overwrite").parquet(self._dir(batch_id))
        self._log.wrote(batch_id)
