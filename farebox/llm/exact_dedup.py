"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, one row for each
distinct text ever kept. New data is reduced to one row for each digest, a
sort-merge anti-join on the shared buckets leaves the texts not seen before,
and those are appended.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.corpus import SPACES, text_of, written

SCHEMA = "digest BINARY, keep_id BIGINT, batch STRING"
BUCKETS = 64


def buckets_for(texts: int) -> int:
    """Buckets for an index that will hold about ``texts`` texts: some two
    million in each, and not fewer than 64 buckets."""
    return max(BUCKETS, 1 << (texts // 2_000_000).bit_length())


class DigestIndex:
    """An index folder on shared storage.

    It may hold an index of an earlier run, which must have the same number of
    ``buckets``, or be new. ``rows`` are ``digest``, ``keep_id`` and the
    ``batch`` that brought the text.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder, buckets

    @contextmanager
    def table(self) -> Iterator[str]:
        """The index as a bucketed table, which the catalog knows only
        meanwhile; its files stay."""
        name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(f"CREATE TABLE {name} ({SCHEMA}) USING parquet CLUSTERED BY (digest) SORTED BY (digest) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{self.folder}'")
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def rows(self) -> DataFrame:
        return self.spark.read.schema(SCHEMA).parquet(self.folder)

    def add(self, digests: DataFrame, batch: str) -> None:
        """Append the digests (``digest``, ``keep_id``; each once) that the
        index does not hold, as brought by ``batch``."""
        with self.table() as name:
            held = self.spark.table(name).select("digest").hint("merge")
            (digests.join(held, "digest", "left_anti").select("digest", "keep_id", F.lit(batch).alias("batch"))
             .repartition(self.buckets, "digest").write.mode("append").format("parquet")
             .bucketBy(self.buckets, "digest").sortBy("digest").saveAsTable(name))


def normalised(text: str = "text"):
    """A text with every run of white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), SPACES, " ")


def deduplicate(docs: DataFrame, index: DigestIndex, batch: str | None = None) -> DataFrame:
    """Decide for every row of ``docs`` whether it stays, and add to the index.

    Returns ``doc_id``, ``keep_id`` (of the row that stays), ``group_size``
    (equal texts in ``docs``), ``kept`` and ``text_sha256``. Of equal texts
    the smallest ``doc_id`` stays, unless an earlier batch brought the text:
    then none does and ``keep_id`` is the indexed one. Null and empty texts are
    equal. Rows without ``doc_id`` stay only where no other row has the text,
    and of rows that repeat the same ``doc_id`` and text one stays.

    ``batch`` names the documents, so that a job that stopped after the index
    was written can run again under the same name and keep the same rows.
    Without a name, every call is a new batch.
    """
    batch = batch or uuid.uuid4().hex
    rows = text_of(docs).select(
        "doc_id", F.unhex(F.sha2(normalised(), 256)).alias("digest"),
        F.monotonically_increasing_id().alias("row"))
    rows = written(rows, "digests")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = written(rows.groupBy("digest").agg(first.alias("first"), F.count("*").alias("group_size"))
                     .select("digest", F.col("first.doc_id").alias("own_id"),
                             F.col("first.row").alias("own_row"), "group_size"), "digest-groups")
    # Looked up before the new digests are added, by the same buckets.
    with index.table() as name:
        known = index.spark.table(name).filter(F.col("batch") != batch).select(
            "digest", "keep_id", F.lit(True).alias("known"))
        found = written(groups.join(known.hint("merge"), "digest", "left")
                        .withColumn("known", F.coalesce("known", F.lit(False)))
                        .withColumn("keep_id", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("own_id"))),
                        "digest-verdicts")
    index.add(groups.select("digest", F.col("own_id").alias("keep_id")), batch)
    return rows.join(found, "digest").select(
        "doc_id", "keep_id", "group_size",
        (~F.col("known") & (F.col("row") == F.col("own_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
