"""From raw documents to packed training sequences, in five written stages.

    python -c "import corpus_pipeline as p, ringtally.session as s; p.run(s.build_session(), '<tables>').show()"

``run`` reads ``<tables>/documents.parquet``. Each stage works on all that the one
before it kept, and its result is written below ``spark.checkpoint.dir``
and read back, so a stage never recomputes another.

All stages but the last keep the columns of ``documents``, whatever their names, and its repeated rows but for copies.
Decisions are made by ``doc_id``: rows without an id go through every stage as they are, once
each. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm import language, mixing, packing, simhash
from ringtally.llm.common import written
from ringtally.llm.exact_dedup import duplicate_groups


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows whose id is not in ``dropped``; rows without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts too, and those that lie between two languages.

    Where no document has a ``lang`` to learn from, every text with a letter stays.
    """
    model = language.train(spark, docs)
    if not model.languages:
        return docs.filter(F.col("doc_id").isNull() | F.col("text").rlike(r"\p{L}"))
    found = language.predict(spark, docs, model)
    return _without(docs, found.filter("lang_pred = 'und' or ambiguous"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with equal text keep the one with the smallest id, and that once if its row is repeated.

    A null text equals an empty one.
    """
    groups = written(spark, duplicate_groups(spark, docs), "copies")
    repeated = groups.filter("kept and group_size > 1").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    once = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(docs, groups.filter("not kept").select("doc_id").union(repeated)).union(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id. Texts without words are near copies of each other."""
    return _without(docs, simhash.near_duplicates(spark, docs).filter("doc_id <> component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents whole, up to three times each, so that sources come near their shares.

    A document that the mix takes in part is taken whole if that is nearer than leaving it out.
    Documents without words are left out. A null source is a source like any other.
    """
    times = F.round(F.try_divide("taken", "size")).cast("int")
    named = docs.filter("doc_id is not null")
    taken = (mixing.mix_sources(spark, named).select("doc_id", times.alias("mix_times")).filter("mix_times > 0")
             .groupBy("doc_id").agg(F.explode(F.sequence(F.lit(1), F.max("mix_times"))).alias("mix_time")))
    return named.join(taken, "doc_id").select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096; a null text counts as empty."""
    return packing.pack(spark, docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packed pieces of all documents that the stages keep."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(spark, stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
