"""Entry points ``(spark, tables_dir)``: each operator over its whole table, as a compact table of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    decontaminate,
    divergence,
    language,
    line_runs,
    near_dedup,
    packing,
    pii,
    token_store,
    toxicity,
    vector_search,
    warc,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each token piece of each document lies in the packed training sequences."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, length and checksum of each document's ids, from the binary files they were written to."""
    return token_store.store_and_read(_table(spark, tables_dir, "documents"), with_ids=False)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives say of each page: size, digest, and whether it repeats an earlier page's payload."""
    records = warc.archive_and_read(_table(spark, tables_dir, "pages"), with_payload=False)
    return records.select(
        F.expr("try_cast(substring_index(record_id, ':', -1) AS long)").alias("page_id"), "payload_bytes", "payload_digest",
        "record_type", F.expr("try_cast(substring_index(refers_to, ':', -1) AS long)").alias("refers_to"), "target_uri")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main language of each document and its share, learned from four fifths of the documents."""
    docs = _table(spark, tables_dir, "documents")
    model = language.learn_languages(docs.where(~language.held_out()))
    return language.identify(docs, model).withColumn("held_out", language.held_out()).select(
        "doc_id", "held_out", "lang_pred", "score", "shares")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place where a document holds a benchmark passage."""
    return decontaminate.find_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data found in each document."""
    return pii.find_personal_data(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-duplicates that each document belongs to, and whether it is the one to keep."""
    return near_dedup.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return vector_search.nearest(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of toxic language in each document."""
    docs = _table(spark, tables_dir, "documents")
    return toxicity.severity(docs, toxicity.learn_severity(docs, _table(spark, tables_dir, "labels")))


#: A stored table is taken in at most so many batches of whole files.
LINE_BATCHES = 8


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents share."""
    files = sorted(_table(spark, tables_dir, "documents").select("doc_id", "text").inputFiles())
    batches = [spark.read.parquet(*files[k::LINE_BATCHES]).select("doc_id", "text") for k in range(min(LINE_BATCHES, len(files)))]
    return line_runs.without_common_lines(batches).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language, and the terms that set it apart."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))
