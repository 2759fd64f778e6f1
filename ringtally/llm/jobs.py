"""The corpus operators over a folder of tables, one function (spark, tables_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringtally.llm import (
    language, license_scan, mixing, packing, secret_scan, simhash, token_counts, url_rules, vector_search, warc, whitening)
from ringtally.llm.exact_dedup import duplicate_groups

#: Host, path and verdict; a rule holds for its host and all subdomains.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def held_out(doc_id: str = "doc_id"):
    """A quarter of the documents, by a checksum of the id, that language models never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, from a model fitted on the documents that are not held out."""
    docs = table(spark, tables_dir, "documents")
    model = language.train(spark, docs.filter(~held_out()))
    found = language.predict(spark, docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the URL rules."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(spark, table(spark, tables_dir, "pages"), rules)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches, among all vectors, of each vector whose id is divisible by 50."""
    return vector_search.top_matches(spark, table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page as a WARC record and read all records back."""
    index, folder = warc.write_archives(spark, table(spark, tables_dir, "pages"))
    return warc.read_records(spark, index, folder, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return packing.pack(spark, table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.mix_sources(spark, table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(spark, table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per fixed pattern, a digest of their spans, and all spans."""
    docs = table(spark, tables_dir, "documents")
    ratios = secret_scan.train_ratios(secret_scan.labelled_samples(docs))
    found = secret_scan.find_secrets(spark, docs, ratios)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    fixed = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which one stays."""
    return duplicate_groups(spark, table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the component of near copies it belongs to."""
    return simhash.near_duplicates(spark, table(spark, tables_dir, "documents"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on its eight principal axes, in steps of 1/1024 and moved far from zero, which centring undoes."""
    found = whitening.whiten(spark, table(spark, tables_dir, "embeddings"), components=8, scale=1024, offset=100_000)
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names: the places of fixed phrases, and the labels of phrases and whole notices."""
    found = license_scan.find_licenses(table(spark, tables_dir, "documents").select("doc_id", "text"))
    phrases = F.filter("licenses", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["start"])
    labels = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda x: x["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("licenses")).alias("labels"),
        F.coalesce(F.array_max(F.transform("licenses", lambda x: x["share"])), F.lit(0.0)).alias("score"))
