"""Runnable corpus jobs: each takes a Spark session and the folder holding the
``documents`` table (``labels`` for the classifier) and returns a DataFrame
with one row for each document, as digests where outputs are large."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    bpe, exact_dedup, filter_audit, jaccard_join, licenses, personal_data, quality, simhash,
    source_mixing, syncmers, token_counts, token_files, vector_codes)
from farebox.llm.corpus import documents
from farebox.session import new_work_dir

WORD_VOCABULARY, BYTE_VOCABULARY = "word_bpe_49k.json", "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every text with the word vocabulary and decode it again."""
    path = _tokenizer(WORD_VOCABULARY)
    return bpe.decode(bpe.encode(documents(spark, folder), path), path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens and mark documents that do not fit the model's context."""
    counts = token_counts.count_tokens(documents(spark, folder), _tokenizer(BYTE_VOCABULARY))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all texts as token files and describe what is read back."""
    target = new_work_dir(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), target, _tokenizer(WORD_VOCABULARY),
                                  end_id=2)
    return token_files.read_token_files(spark, target).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """De-duplicate all documents against a new, empty digest index."""
    docs = documents(spark, folder)
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"),
                                    exact_dedup.buckets_for(docs.count()))
    return exact_dedup.deduplicate(docs, index)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all sources to one and a half times their size, 5 to 2 to 1."""
    return source_mixing.mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "source")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents by SimHash over four words, up to four bits apart."""
    return simhash.near_duplicates(documents(spark, folder)).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each document's fingerprint with an edit's and its neighbour's."""
    found = syncmers.compare_with_edits(documents(spark, folder))
    return found.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("fingerprint")).alias("fingerprint"),
        syncmers.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited", "near_next")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Find personal data and credentials in all documents."""
    found = personal_data.find_personal_data(documents(spark, folder))
    base = ["email", "ip", "card", "phone"]
    every = [kind.name for kind in personal_data.KINDS]
    return found.select(
        "doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(personal_data.joined(*map(F.col, base)), 256).alias("base_sha256"),
        personal_data.joined(*map(F.col, every)).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model fitted on the labels not held out."""
    docs = documents(spark, folder)
    model = quality.train(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", quality.is_held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in all documents."""
    return licenses.find_licenses(documents(spark, folder))


def vector_codes_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Compress all embeddings to 16 bytes each, with codebooks of 64 entries."""
    coded, books = vector_codes.compress(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                        F.lit(books.sha256()).alias("codebooks_sha256"))


def shared_run_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share nine tenths of their three-word runs."""
    return jaccard_join.jaccard_groups(documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Report what five document filters remove, in every order."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    return filter_audit.audit_filters(documents(spark, folder), labels)
