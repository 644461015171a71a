"""The corpus pipeline: from raw documents to token ids.

Each stage takes the session, the documents that the stage before it kept and
the folder of the source tables. All stages but the last return documents with
the columns that they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import bpe, corpus, exact_dedup, quality, simhash, source_mixing
from farebox.session import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects.

    A null text is judged as an empty one. Rows that repeat each other are all
    kept or all dropped.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality.train(corpus.documents(spark, folder), labels)
    # Whole rows in a column of their own never clash with the score.
    rows = docs.select(F.struct(*docs.columns).alias("document"), "text")
    return quality.score(rows, model).filter(F.col("score") >= 0.5).select("document.*")


def _numbered(docs: DataFrame) -> DataFrame:
    """Whole rows as ``document`` under a ``row`` number, so that repeated ids
    stay apart; numbers ascend with the position in the table. They are written
    once: numbering again could give other numbers, since files are split by
    the number of cores at that time."""
    return corpus.written(docs.select(F.monotonically_increasing_id().alias("row"),
                                      F.struct(*docs.columns).alias("document")), "numbered")


def _parts(rows: DataFrame, *names: str) -> DataFrame:
    """Row numbers as ``doc_id``, with some of the documents' columns."""
    return rows.select(F.col("row").alias("doc_id"), *[F.col(f"document.{name}") for name in names])


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, the first in the table. Null and empty
    texts are equal."""
    rows = _numbered(docs)
    index = exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), exact_dedup.buckets_for(rows.count()))
    kept = exact_dedup.deduplicate(_parts(rows, "text"), index).filter("kept")
    return rows.join(kept.select(F.col("doc_id").alias("row")), "row", "left_semi").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the first in the
    table. Null and empty texts are alike."""
    rows = _numbered(docs)
    first = simhash.near_duplicates(_parts(rows, "text")).filter(F.col("doc_id") == F.col("component_id"))
    return rows.join(first.select(F.col("doc_id").alias("row")), "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target share.
    Rows without a source are a source of their own; null texts have no words."""
    rows = _numbered(docs)
    mixed = source_mixing.mix(_parts(rows, "text", "source")).filter(F.col("copies") > 0)
    return (rows.join(mixed.select(F.col("doc_id").alias("row"), "copies"), "row")
            .select("document", F.explode(F.expr("sequence(1L, copies)"))).select("document.*"))


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document; a null or empty text has none."""
    return bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_exact_duplicates),
    ("near dedup", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("BPE encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each one's result."""
    docs = corpus.documents(spark, folder)
    for name, stage in STAGES:
        docs = corpus.written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
