"""Runnable jobs over a corpus folder: each takes (spark, folder) and returns a DataFrame.

The folder holds Parquet tables: ``documents`` (doc_id, text and more), ``labels``
(doc_id, quality, toxic), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html).  Jobs read whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conformer.llm import (
    bpe, exact_copies, fingerprints, lexical_search, licenses, line_dedup, ngram_join, packing, quality, sharding, toxicity, warc,
)
from conformer.llm.storage import read_table
from conformer.session import new_work_dir

VOCABULARY = "word_bpe_49k.json"
SHARDS = 40
#: Capture time stated in archives when a job is not given one, so that reruns are equal.
CAPTURED = "2024-01-01T00:00:00Z"


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a model that never saw a quarter of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = toxicity.train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT_AT).cast("int"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, folder, "documents"), bpe.vocabulary_path(VOCABULARY))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents into 40 shuffled shards with row counts at most one apart."""
    text = F.col("text").cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32"))
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def quality_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade the quality of every document and select those that are likelier good than not."""
    docs = read_table(spark, folder, "documents")
    model = quality.train_quality(docs, read_table(spark, folder, "labels"))
    graded = quality.grade_quality(docs.select("doc_id", "text"), model).drop("text")
    return graded.withColumn("selected", F.col("tail_probability") >= 0.5)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents and compare each with an edited version and with its successor."""
    return fingerprints.fingerprint_edits(read_table(spark, folder, "documents"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find for every document the copy of its text that stays."""
    return exact_copies.exact_copies(read_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode all documents and return digests of both results."""
    return bpe.encoding_digests(read_table(spark, folder, "documents"), bpe.vocabulary_path(VOCABULARY))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least 85% of their four-word sequences."""
    return ngram_join.near_duplicates(read_table(spark, folder, "documents"), words=4, percent=85)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove near-identical lines from all documents, keeping the first of each group."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten documents that best match each benchmark item."""
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str, path: str | None = None, captured: str = CAPTURED) -> DataFrame:
    """Archive all pages, then list the records that the archive returns."""
    pages, path = read_table(spark, folder, "pages"), path or new_work_dir(spark, "web-archive")
    warc.write_archive(pages, path, captured)
    key = pages.schema["page_id"].dataType
    return warc.read_archive(spark, path).select(F.col("page_id").cast(key).alias("page_id"), "payload_bytes", "payload_digest",
                                                 "record_type", F.col("refers_to").cast(key).alias("refers_to"))
