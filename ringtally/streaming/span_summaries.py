"""Small summaries of keys and delays, saved while records land and merged for spans of any length.

Every micro-batch saves one row per topic and UTC landing day: a theta sketch of its keys and
a KLL sketch of its delays from creation to landing. Both kinds merge without losing accuracy, so
a report over a day, or over all days so far, reads only the saved rows and never the records again.

Bounds: numbers of keys are exact up to several thousand and have a standard error of 0.8% beyond. A
quantile is a delay that occurred, with a rank within 0.3% of the span's messages of the one asked
for (99% of the time). A summary takes at most about 200 KB, however many messages it covers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringtally.plans.common import delay_ms
from ringtally.streaming.topic_streams import write_messages

#: Base-2 logarithm of the keys that a theta sketch holds.
KEYS_HELD = 14
#: Size parameter of the KLL sketches.
DELAYS_HELD = 2000

SUMMARY_SCHEMA = "topic string, day date, messages bigint, keys binary, delays binary"


def summarize(records: DataFrame) -> DataFrame:
    """One summary per topic and UTC day of landing. Null keys and delays of messages without a create time are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))
    # Theta sketches skip empty text, which is a key like any other here.
    key = F.concat(F.lit("="), F.col("key").cast("string"))
    return records.groupBy("topic", day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.theta_sketch_agg(key, KEYS_HELD).alias("keys"),
        F.kll_sketch_agg_bigint(delay_ms(), DELAYS_HELD).alias("delays"))


def save_summaries(records: DataFrame, root: str, trigger: dict | None = None) -> str:
    """Save the summaries of a record stream, each message counted once, and wait; returns their folder."""
    return write_messages(records, summarize, root, trigger=trigger)


def span_report(summaries: DataFrame, quantile: float = 0.95) -> DataFrame:
    """Distinct keys and a delay quantile per topic and day, for the day and for all days up to it.

    Quantiles are null where no message of the span has a create time.
    """
    merge_keys, merge_delays = F.theta_union_agg("keys", KEYS_HELD), F.kll_merge_agg_bigint("delays", DELAYS_HELD)
    days = summaries.groupBy("topic", "day").agg(merge_keys.alias("keys"), merge_delays.alias("delays"))
    so_far = Window.partitionBy("topic").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = days.select("topic", "day", "keys", "delays", merge_keys.over(so_far).alias("all_keys"),
                        merge_delays.over(so_far).alias("all_delays"))

    def at(sketch: str):
        return F.when(F.kll_sketch_get_n_bigint(sketch) > 0, F.kll_sketch_get_quantile_bigint(sketch, F.lit(quantile)))

    return spans.select(
        "topic", "day", F.theta_sketch_estimate("keys").alias("keys_day"), F.theta_sketch_estimate("all_keys").alias("keys_to_date"),
        at("delays").alias("delay_day_ms"), at("all_delays").alias("delay_to_date_ms"))
