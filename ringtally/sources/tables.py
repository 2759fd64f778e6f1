"""Declared schemas and readers for the input tables.

Every reader passes an explicit schema: nothing is inferred, so folder names
made of digits (topic names) are never read as integers, and streams and
batch reads of the same table agree column for column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

HEADER = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.BinaryType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("headers", T.ArrayType(HEADER)),
])

RING_TOKENS = T.StructType([
    T.StructField("ring_token", T.LongType()),
    T.StructField("host", T.StringType()),
    T.StructField("dc", T.StringType()),
    T.StructField("rack", T.StringType()),
])

COUNTER_STORE = T.StructType([
    T.StructField("counter_key", T.StringType()),
    T.StructField("counter_total", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
])

FEED_CHUNKS = T.StructType([
    T.StructField("chunk_id", T.LongType()),
    T.StructField("feed", T.StringType()),
    T.StructField("connection", T.IntegerType()),
    T.StructField("seq", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

CONSUMER_LOG = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("consumer", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("batch_time", T.TimestampType()),
    T.StructField("task", T.IntegerType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "topic_records": TOPIC_RECORDS,
    "ring_tokens": RING_TOKENS,
    "ring_tokens_after": RING_TOKENS,
    "counter_store": COUNTER_STORE,
    "feed_chunks": FEED_CHUNKS,
    "consumer_log": CONSUMER_LOG,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(hpath).isDirectory())


# Files per micro-batch by default: a large landing folder is worked through in
# bounded batches (and streaming state is trimmed between them) instead of one.
FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Streaming read of one table with its declared schema.

    A table stored as a folder of part files is streamed file by file, at most
    ``max_files_per_trigger`` per micro-batch; a table stored as one file is
    streamed from its parent folder through a file-name filter, because a file
    stream needs a folder to watch.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    parent, _, base = path.rpartition("/")
    return reader.option("pathGlobFilter", base).parquet(parent or "/")


def stream_folder(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of every Parquet file landing in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
