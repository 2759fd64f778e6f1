"""Per-key counting, with and without a data exchange, and explicit placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def count_by_key(messages: DataFrame, key: str = "key") -> DataFrame:
    """(key, delta): messages per key.

    Planned as a partial aggregate in every task, one exchange of the partial
    counts on the key, and a final aggregate, so a hot key sends one row per
    task rather than all of its messages.
    """
    return messages.groupBy(key).agg(F.count(F.lit(1)).alias("delta"))


def write_bucketed(spark: SparkSession, messages: DataFrame, table: str, path: str,
                   buckets: int, key: str = "key", files_per_bucket: int = 4) -> DataFrame:
    """Write messages, or any rows with a key, as a table bucketed and sorted by key; return a reader of it.

    The messages of one key are dealt to several tasks by the partition they come from, so
    a hot key is not written by a single task and its bucket has several files.
    """
    share = F.pmod(F.spark_partition_id(), F.lit(files_per_bucket))
    (messages.withColumn("_share", share)
     .repartition(buckets * files_per_bucket, F.pmod(F.hash(key), F.lit(buckets)), "_share").drop("_share")
     .write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(table))
    return spark.table(table)


def colocated_count(bucketed: DataFrame, key: str = "key") -> DataFrame:
    """(key, delta) from a table bucketed by key: every key lives in one bucket,
    so the aggregate needs no exchange of rows."""
    return bucketed.groupBy(key).agg(F.count(F.lit(1)).alias("delta"))


def direct_partition(df: DataFrame, key: str, n: int) -> DataFrame:
    """Send the row with numeric-text key k to partition k - 1, for k in 1..n.

    Any other key (0, above n, not a decimal integer, NULL) fails the job:
    ``repartitionById`` itself would wrap such ids or send NULL to partition 0.
    """
    k = F.col(key).cast("string")
    part = F.when(
        k.rlike(r"^[0-9]{1,10}\z") & (k.try_cast("bigint") >= 1) & (k.try_cast("bigint") <= n),
        (k.try_cast("bigint") - 1).cast("int"),
    ).otherwise(F.raise_error(F.concat(
        F.lit(f"key outside 1..{n} for direct partitioning: "), F.coalesce(k, F.lit("NULL")))))
    return df.withColumn("_partition_id", part.cast("int")).repartitionById(n, "_partition_id").drop("_partition_id")
