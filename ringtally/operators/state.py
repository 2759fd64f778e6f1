"""Counter-table operators: parse stored totals, look up, merge and upsert.

The store keeps one row per key with the running total as decimal text. A
stored total is valid when it is an optional '-' and 1 to 19 ASCII digits that
fit BIGINT; anything else (NULL included) is invalid, and such keys are held in
a quarantine instead of being merged, so a bad row never corrupts a total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.functions.text import total_is_valid, total_reason, total_text, total_value


def parse_counter_store(store: DataFrame) -> DataFrame:
    """(key, total_text, total, valid): every stored row, totals parsed."""
    return store.select(
        F.col("counter_key").alias("key"),
        F.col("counter_total").alias("total_text"),
        total_value("counter_total").alias("total"),
        total_is_valid("counter_total").alias("valid"),
    )


def import_counter_store(store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the text store into typed totals and a quarantine.

    Returns (totals: key, total) and (quarantine: key, total_text, reason).
    """
    parsed = parse_counter_store(store)
    totals = parsed.where("valid").select("key", "total")
    quarantine = parsed.where(~F.col("valid")).select(
        "key", "total_text", total_reason("total_text").alias("reason"))
    return totals, quarantine


def export_counter_store(totals: DataFrame) -> DataFrame:
    """Typed totals back in the store's text form: (counter_key, counter_total)."""
    return totals.select(F.col("key").alias("counter_key"), total_text("total").alias("counter_total"))


def text_counter_cast(store: DataFrame, to: str = "long", on_invalid: str = "error") -> DataFrame:
    """Convert stored totals between decimal text and integers.

    ``to="long"`` parses ``counter_total`` (text) into BIGINT ``total``; an
    invalid text fails the job (``on_invalid="error"``) or becomes NULL
    (``on_invalid="null"``). ``to="string"`` renders a BIGINT ``total`` as
    canonical text in ``counter_total``.
    """
    if to == "string":
        return store.withColumn("counter_total", total_text("total"))
    if to != "long":
        raise ValueError("to must be 'long' or 'string'")
    value = total_value("counter_total")
    if on_invalid == "error":
        value = F.when(value.isNotNull(), value).otherwise(F.raise_error(F.concat(
            F.lit("invalid stored total for key "), F.coalesce(F.col("counter_key"), F.lit("NULL")),
            F.lit(": "), F.coalesce(F.col("counter_total"), F.lit("NULL"))))).cast("bigint")
    elif on_invalid != "null":
        raise ValueError("on_invalid must be 'error' or 'null'")
    return store.withColumn("total", value)


def state_lookup(keys: DataFrame, store: DataFrame) -> DataFrame:
    """(key, stored_text, total, found) for each key; nothing stored for a new key."""
    parsed = parse_counter_store(store).select("key", "total_text", "total", F.lit(True).alias("found"))
    return keys.select("key").join(parsed, "key", "left").select(
        "key",
        F.col("total_text").alias("stored_text"),
        "total",
        F.coalesce("found", F.lit(False)).alias("found"),
    )


def split_by_store(deltas: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Join batch deltas to the stored totals.

    Returns (mergeable: key, delta, stored) where ``stored`` is NULL for a new
    key, and (quarantined: key, delta, total_text) for keys whose stored total
    is invalid.
    """
    parsed = parse_counter_store(store)
    joined = deltas.join(parsed, "key", "left")
    ok = F.col("valid").isNull() | F.col("valid")
    mergeable = joined.where(ok).select("key", "delta", F.col("total").alias("stored"))
    quarantined = joined.where(~ok).select("key", "delta", "total_text")
    return mergeable, quarantined


def merged_total(stored: Column, delta: Column) -> Column:
    """A key's total after one batch; a key that is not stored yet starts from zero."""
    return F.coalesce(stored, F.lit(0).cast("bigint")) + delta


def merge_counts(deltas: DataFrame, store: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add each batch delta to its stored total; emit only the batch's keys.

    Returns (merged: key, delta, total) and the quarantine of keys with an
    invalid stored total. Totals are BIGINT, exact beyond 32 bits.
    """
    mergeable, quarantined = split_by_store(deltas, store)
    merged = mergeable.select("key", "delta", merged_total(F.col("stored"), F.col("delta")).alias("total"))
    return merged, quarantined


def keyed_upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert (key, total) updates into the text store by key.

    Every update key gets its new total as canonical text and ``written`` =
    true (a new row if it was not stored); every other stored row keeps its key
    and text, invalid totals included, with ``written`` = false. Two updates
    for one key fail the job.
    """
    checked = updates.groupBy("key").agg(
        F.count(F.lit(1)).alias("_n"), F.max("total").alias("total"))
    checked = checked.select(
        "key",
        F.when(F.col("_n") == 1, F.col("total")).otherwise(F.raise_error(F.concat(
            F.lit("duplicate update for key "), F.col("key")))).cast("bigint").alias("total"))
    new_rows = checked.select(
        F.col("key").alias("counter_key"), total_text("total").alias("counter_total"),
        F.lit(True).alias("written"))
    kept = store.join(checked, store["counter_key"] == checked["key"], "left_anti").select(
        "counter_key", "counter_total", F.lit(False).alias("written"))
    return kept.unionByName(new_rows)


def upsert_totals(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Typed upsert of (key, total) rows: stored keys not in ``updates`` are kept."""
    return state.join(updates.select("key"), "key", "left_anti").unionByName(
        updates.select("key", "total"))
