"""Jobs over the consumers' printed log lines: stage timings, batch times, skew, rejects.

A measurement is a line that, trimmed of surrounding white space, reads exactly
``merge took N ms``, ``write took N ms``, ``merge records N`` or
``write records N`` and carries a batch time and task. Lines repeated with the
same ``log_id`` count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.plans.common import nearest_rank
from ringtally.sources.tables import read_table

MEASUREMENT = r"^(merge|write) (took ([0-9]+) ms|records ([0-9]+))\z"


def log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumer log lines, one row per log_id (repeated rows are identical copies)."""
    return read_table(spark, tables_dir, "consumer_log").distinct()


def _trimmed(line: str = "line"):
    return F.regexp_replace(F.col(line), r"^\s+|\s+\z", "")


def measurements(lines: DataFrame) -> DataFrame:
    """Measurement lines with stage, kind ('took' or 'records') and value."""
    t = _trimmed()
    is_measure = t.rlike(MEASUREMENT) & F.col("batch_time").isNotNull() & F.col("task").isNotNull()
    took = F.regexp_extract(t, MEASUREMENT, 3)
    recs = F.regexp_extract(t, MEASUREMENT, 4)
    return lines.where(is_measure).select(
        "log_id", "run_id", "consumer", "host", "batch_time", "task", "logged_at",
        F.regexp_extract(t, MEASUREMENT, 1).alias("stage"),
        F.when(took != "", took.try_cast("bigint")).alias("elapsed_ms"),
        F.when(recs != "", recs.try_cast("bigint")).alias("records"),
    )


def stage_timings(lines: DataFrame) -> DataFrame:
    """One row per (run, consumer, batch, task, stage): elapsed_ms and records (larger kept)."""
    return measurements(lines).groupBy("run_id", "consumer", "batch_time", "task", "stage").agg(
        F.max("elapsed_ms").alias("elapsed_ms"), F.max("records").alias("records"))


def consumer_stage_timings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printed timings parsed into rows of run, batch, task and stage."""
    return stage_timings(log_lines(spark, tables_dir))


LINES_SQL = """
SELECT * FROM consumer_log QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY log_id) = 1
"""

MEASUREMENTS_SQL = f"""
SELECT *, regexp_extract(t, '^(merge|write) ', 1) AS stage,
       CASE WHEN t LIKE '% took %' THEN TRY_CAST(regexp_extract(t, 'took ([0-9]+) ms$', 1) AS BIGINT) END AS elapsed_ms,
       CASE WHEN t LIKE '% records %' THEN TRY_CAST(regexp_extract(t, 'records ([0-9]+)$', 1) AS BIGINT) END AS records
FROM (SELECT *, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM ({LINES_SQL}))
WHERE regexp_full_match(t, '(merge|write) (took [0-9]+ ms|records [0-9]+)')
  AND batch_time IS NOT NULL AND task IS NOT NULL
"""

CONSUMER_STAGE_TIMINGS_SQL = f"""
SELECT run_id, consumer, make_timestamp(epoch_us(batch_time)) AS batch_time, task, stage,
       max(elapsed_ms) AS elapsed_ms, max(records) AS records
FROM ({MEASUREMENTS_SQL}) GROUP BY run_id, consumer, batch_time, task, stage
"""


def consumer_timing_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer and stage: elapsed-time statistics and records per second."""
    timed = stage_timings(log_lines(spark, tables_dir)).where(F.col("elapsed_ms").isNotNull())
    stats = timed.groupBy("consumer", "stage").agg(
        F.count(F.lit(1)).alias("task_batches"),
        F.avg("elapsed_ms").alias("mean_ms"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum(F.when(F.col("records").isNotNull(), F.col("elapsed_ms"))).alias("_ms_with_records"))
    pct = nearest_rank(timed.select("consumer", "stage", "elapsed_ms"), ["consumer", "stage"],
                       "elapsed_ms", {"p50_ms": 0.50, "p95_ms": 0.95})
    return stats.join(pct, ["consumer", "stage"]).select(
        "consumer", "stage", "task_batches", "mean_ms", "p50_ms", "p95_ms",
        F.col("max_value").alias("max_ms"), "records",
        F.when(F.col("records").isNotNull() & (F.col("_ms_with_records") > 0),
               F.col("records") / (F.col("_ms_with_records") / 1000.0)).alias("records_per_s"))


CONSUMER_TIMING_COMPARISON_SQL = f"""
WITH t AS (SELECT * FROM ({CONSUMER_STAGE_TIMINGS_SQL}) WHERE elapsed_ms IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY consumer, stage ORDER BY elapsed_ms) AS rn,
             count(*) OVER (PARTITION BY consumer, stage) AS n FROM t)
SELECT consumer, stage, count(*) AS task_batches, avg(elapsed_ms) AS mean_ms,
       min(elapsed_ms) FILTER (WHERE rn >= greatest(1, ceil(0.50 * n))) AS p50_ms,
       min(elapsed_ms) FILTER (WHERE rn >= greatest(1, ceil(0.95 * n))) AS p95_ms,
       max(elapsed_ms) AS max_ms, sum(records)::BIGINT AS records,
       sum(records) / (sum(elapsed_ms) FILTER (WHERE records IS NOT NULL) / 1000.0) AS records_per_s
FROM r GROUP BY consumer, stage
"""


def consumer_batch_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and batch: tasks measured, slowest merge and write, tasks missing a write."""
    timings = stage_timings(log_lines(spark, tables_dir))
    per_task = timings.groupBy("run_id", "consumer", "batch_time", "task").agg(
        F.max(F.when(F.col("stage") == "merge", F.col("elapsed_ms"))).alias("merge_ms"),
        F.max(F.when(F.col("stage") == "write", F.col("elapsed_ms"))).alias("write_ms"))
    return per_task.groupBy("run_id", "batch_time", "consumer").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("merge_ms").alias("merge_max_ms"),
        F.max("write_ms").alias("write_max_ms"),
        F.count(F.when(F.col("merge_ms").isNotNull() & F.col("write_ms").isNull(), 1)).alias("missing_writes"))


CONSUMER_BATCH_TIMES_SQL = f"""
WITH per_task AS (
  SELECT run_id, batch_time, task, any_value(consumer) AS consumer,
         max(elapsed_ms) FILTER (WHERE stage = 'merge') AS merge_ms,
         max(elapsed_ms) FILTER (WHERE stage = 'write') AS write_ms
  FROM ({CONSUMER_STAGE_TIMINGS_SQL}) GROUP BY run_id, batch_time, task
)
SELECT run_id, batch_time, any_value(consumer) AS consumer, count(*) AS tasks,
       max(merge_ms) AS merge_max_ms, max(write_ms) AS write_max_ms,
       count(*) FILTER (WHERE merge_ms IS NOT NULL AND write_ms IS NULL) AS missing_writes
FROM per_task GROUP BY run_id, batch_time
"""


def consumer_task_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run and task: merged records, batches, host and share of the run's records."""
    merged = measurements(log_lines(spark, tables_dir)).where(
        (F.col("stage") == "merge") & F.col("records").isNotNull())
    per_batch = merged.groupBy("run_id", "task", "batch_time").agg(
        F.max("records").alias("records"),
        F.min(F.struct("logged_at", "log_id", "host")).alias("first_line"))
    per_task = per_batch.groupBy("run_id", "task").agg(
        F.min("first_line").alias("first_line"),
        F.count(F.lit(1)).alias("batches"),
        F.sum("records").cast("bigint").alias("records"))
    per_run = per_task.groupBy("run_id").agg(F.sum("records").alias("run_records"))
    return per_task.join(per_run, "run_id").select(
        "run_id", "task", F.col("first_line.host").alias("host"), "batches", "records",
        F.try_divide("records", "run_records").alias("share"))


CONSUMER_TASK_SKEW_SQL = f"""
WITH m AS (SELECT * FROM ({MEASUREMENTS_SQL}) WHERE stage = 'merge' AND records IS NOT NULL),
per_batch AS (SELECT run_id, task, batch_time, max(records) AS records FROM m GROUP BY ALL),
per_task AS (SELECT run_id, task, count(*) AS batches, sum(records)::BIGINT AS records FROM per_batch GROUP BY ALL),
hosts AS (SELECT run_id, task, arg_min(host, (logged_at, log_id)) AS host FROM m GROUP BY ALL)
SELECT p.run_id, p.task, h.host, p.batches, p.records,
       p.records / sum(p.records) OVER (PARTITION BY p.run_id) AS share
FROM per_task p JOIN hosts h USING (run_id, task)
"""

REJECT_KINDS = ("measurement", "blank", "info", "trace", "garbled")


def line_kind():
    """Kind of a log line: measurement, blank, info, trace or garbled (first match wins)."""
    t = _trimmed()
    measurement = t.rlike(MEASUREMENT) & F.col("batch_time").isNotNull() & F.col("task").isNotNull()
    line = F.col("line")
    return (F.when(measurement, F.lit("measurement"))
            .when(line.rlike(r"^\s*\z"), F.lit("blank"))
            .when(line.startswith("INFO ") | line.startswith("WARN "), F.lit("info"))
            .when(line.startswith("\t") | line.contains("Exception"), F.lit("trace"))
            .otherwise(F.lit("garbled")))


def consumer_log_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per run and kind; kinds other than measurement and info are the rejects."""
    return log_lines(spark, tables_dir).groupBy("run_id", line_kind().alias("kind")).agg(
        F.count(F.lit(1)).alias("lines"))


CONSUMER_LOG_REJECTS_SQL = f"""
SELECT run_id, CASE
    WHEN regexp_full_match(regexp_replace(line, '^\\s+|\\s+$', '', 'g'),
                           '(merge|write) (took [0-9]+ ms|records [0-9]+)')
         AND batch_time IS NOT NULL AND task IS NOT NULL THEN 'measurement'
    WHEN regexp_full_match(line, '\\s*') THEN 'blank'
    WHEN starts_with(line, 'INFO ') OR starts_with(line, 'WARN ') THEN 'info'
    WHEN starts_with(line, chr(9)) OR contains(line, 'Exception') THEN 'trace'
    ELSE 'garbled' END AS kind, count(*) AS lines
FROM ({LINES_SQL}) GROUP BY ALL
"""
