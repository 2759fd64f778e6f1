"""Message-level operators over landed broker records.

A message is one (topic, partition, offset). The landing table may hold a
record more than once, identical in every column; these operators collapse
such copies, decode keys and values and shape rows for sinks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringtally.functions.text import utf8_text

MESSAGE_ID = ["topic", "partition", "offset"]
PLAIN_TOPIC = "keyed_in"
UNOWNED_TOPIC = "None"


def distinct_messages(records: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per message id, with the chosen extra columns.

    Copies of a landed record are identical in every column, so a plain
    ``distinct`` over the message id and the chosen columns collapses them; it
    plans as a hash aggregate (``dropDuplicates`` would need a sort aggregate
    to carry text columns). Columns are selected first so that the shuffle
    carries only what later steps read.
    """
    return records.select(*MESSAGE_ID, *columns).distinct()


def keyed_messages(records: DataFrame, topics: list[str] | None = None,
                   *columns: str | Column) -> DataFrame:
    """Distinct messages with a non-null key as text, optionally of some topics.

    The topic and null-key filters run before the de-duplication and reach the
    Parquet scan as pushed filters.
    """
    rows = records.where(F.col("key").isNotNull())
    if topics is not None:
        rows = rows.where(F.col("topic").isin(list(topics)))
    return distinct_messages(rows, utf8_text("key").alias("key"), *columns)


def message_decode(records: DataFrame) -> DataFrame:
    """Key and value bytes as UTF-8 text, keeping the message id; copies kept."""
    return records.select(
        *MESSAGE_ID,
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def drop_null_keys(messages: DataFrame) -> DataFrame:
    """Keep keyed messages only; the empty key and white-space keys stay."""
    return messages.where(F.col("key").isNotNull())


def message_encode(df: DataFrame, key_col: str, prefix: str = "test") -> DataFrame:
    """Key as decimal text and value as ``prefix`` + key."""
    key = F.col(key_col).cast("string")
    return df.withColumn("key", key).withColumn("value", F.concat(F.lit(prefix), key))


def keyed_workload(spark: SparkSession, n: int, max_key: int, seed: int,
                   partitions: int | None = None) -> DataFrame:
    """``n`` rows (id, key) with keys drawn uniformly from ``0..max_key``.

    The key of row ``id`` depends only on (seed, id): the first 15 hex digits
    of md5("seed:id") modulo ``max_key + 1``. Any partitioning gives the same
    rows, unlike ``rand(seed)``.
    """
    ids = spark.range(0, n, numPartitions=partitions) if partitions else spark.range(0, n)
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")))
    draw = F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")
    return ids.select(F.col("id"), F.pmod(draw, F.lit(max_key + 1)).alias("key_id"))


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Map columns by position onto a typed sink schema.

    Wrong arity fails at once. Each value is cast with ANSI rules, so a value
    that does not fit its slot fails the job instead of turning into NULL or
    being dropped; NULL stays NULL.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"sink expects {len(schema.fields)} columns, got {len(df.columns)}: {df.columns}")
    out = []
    for name, field in zip(df.columns, schema.fields):
        src_type = df.schema[name].dataType
        if not _castable(src_type, field.dataType):
            raise TypeError(
                f"column {name} ({src_type.simpleString()}) cannot fill {field.name} "
                f"({field.dataType.simpleString()})")
        value = F.col(name)
        if src_type != field.dataType:
            value = F.when(value.isNull(), F.lit(None).cast(field.dataType)).otherwise(
                F.coalesce(value.try_cast(field.dataType),
                           F.raise_error(F.concat(
                               F.lit(f"value does not fit {field.name}: "),
                               value.cast("string")))).cast(field.dataType))
        out.append(value.alias(field.name))
    return df.select(*out)


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
            T.FloatType, T.DoubleType)


def _castable(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    if isinstance(src, (T.ArrayType, T.MapType, T.StructType)):
        return False
    if isinstance(dst, T.StringType):
        return True
    if isinstance(dst, _NUMERIC):
        return isinstance(src, (_NUMERIC, T.StringType, T.BooleanType))
    if isinstance(dst, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        return isinstance(src, (T.TimestampType, T.TimestampNTZType, T.DateType, T.StringType))
    if isinstance(dst, T.BinaryType):
        return isinstance(src, (T.StringType, T.BinaryType))
    return False
