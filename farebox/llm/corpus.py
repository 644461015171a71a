"""Shared access to document tables and small helpers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.session import written

# The characters that count as white space between words in every job here.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def text_of(docs: DataFrame, *extra: str) -> DataFrame:
    """Only ``doc_id``, ``text`` (null becomes empty) and the ``extra``
    columns, so that further columns of a table can never clash."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *extra)


def word_count(text: Column) -> Column:
    """Number of runs of non-space characters; 0 for null."""
    words = F.size(F.split(F.trim(F.regexp_replace(text, SPACES, " ")), " "))
    return F.when(F.coalesce(text, F.lit("")).rlike(r"[^\x20\x09-\x0D]"), words) \
        .otherwise(0).cast("long")


def portions(batch: pa.RecordBatch, column: str, size: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``size`` bytes of text or entries of
    lists, so memory does not depend on how many long rows share a batch."""
    values = batch.column(column)
    measure = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    ends = np.cumsum(measure(values).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, end - start)
        start = end
