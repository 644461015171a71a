"""Token ids as flat binary files for training readers.

A folder holds, for each shard, ``ids-N.bin`` (unsigned little-endian token
ids, end id after each document) and ``docs-N.bin`` (for each document two
64-bit integers: its id and where its ids end in the shard), plus the Parquet
table ``shards`` with each shard's first global position, a prefix sum over
the shards' sizes. A reader maps the files and finds any document by offset.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.corpus import portions, text_of
from farebox.llm.words import TextEncoder

# Stands for a null document id in docs-N.bin.
NO_ID = np.iinfo(np.int64).min


def _library_words(spec: dict) -> Callable[[list[str]], list[np.ndarray]]:
    """Encoder of distinct words by the tokenizers library. Words go in by the
    line, which is faster than one by one, and are told apart by the word-end
    mark of their last token."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(json.dumps(spec))
    library.no_truncation()
    library.no_padding()
    names = spec["model"]["vocab"]
    last = np.zeros(library.get_vocab_size(), dtype=bool)
    last[[i for name, i in names.items() if name.endswith("</w>")]] = True

    def encode(words: list[str]) -> list[np.ndarray]:
        lines = [" ".join(words[i:i + 500]) for i in range(0, len(words), 500)]
        ids = np.concatenate([np.array(e.ids, dtype=np.int64) for e in
                              library.encode_batch_fast(lines, add_special_tokens=False)])
        ends = np.flatnonzero(last[ids]) + 1
        if len(ends) != len(words):
            raise ValueError("the vocabulary splits words in another way")
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    return encode


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path, _library_words)


def _with_end(ids: pa.ListArray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """All ids in one array with ``end_id`` after each document, and the sizes."""
    offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    return np.insert(ids.flatten().to_numpy(), offsets[1:], end_id), np.diff(offsets) + 1


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      id_type: str = "<u2") -> None:
    """Encode every whole text and write the files in ascending ``doc_id``
    order (null first, equal ids by text) to the new ``folder``.

    ``folder`` is shared storage that executors and Spark both reach.
    ``id_type`` is the files' integer type and must hold every id. A null or
    empty text has only its end id. A shard is written under a name of its
    attempt and renamed when whole, so a repeated task leaves one good copy.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, store = _encoder(tokenizer_path), fs.FileSystem.from_uri(folder)
        shard, (files, root) = TaskContext.get().partitionId(), store
        parts = {name: f"{root}/{name}-{shard}.bin" for name in ("ids", "docs")}
        temporary = {name: f"{root}/_{name}-{shard}-{uuid.uuid4().hex}" for name in parts}
        documents = tokens = 0
        streams: dict[str, pa.NativeFile] = {}
        for batch in batches:
            for part in portions(batch, "text"):
                if not streams:
                    files.create_dir(root, recursive=True)
                    streams = {n: files.open_output_stream(p) for n, p in temporary.items()}
                ids, sizes = _with_end(encoder.encode(part.column(1)), end_id)
                if len(ids) and ids.max() > np.iinfo(id_type).max:
                    raise ValueError(f"{id_type} cannot hold every token id")
                index = np.empty((len(sizes), 2), dtype="<i8")
                index[:, 0] = part.column(0).cast(pa.int64()).fill_null(NO_ID)
                index[:, 1] = tokens + np.cumsum(sizes)
                streams["ids"].write(ids.astype(id_type).tobytes())
                streams["docs"].write(index.tobytes())
                documents, tokens = documents + len(sizes), tokens + len(ids)
        for name, stream in streams.items():
            stream.close()
            files.move(temporary[name], parts[name])
        if documents:
            yield pa.RecordBatch.from_pydict(
                {"shard": pa.array([shard], pa.int32()), "documents": [documents],
                 "tokens": [tokens]})

    rows = text_of(docs).withColumn("tie", F.xxhash64("text"))
    shards = (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
              .select("doc_id", "text")
              .mapInArrow(run, "shard int, documents long, tokens long"))
    shards.write.parquet(f"{folder}/sizes")
    # One row for each file: the running sum over them is small.
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
     .withColumn("id_type", F.lit(id_type)).write.parquet(f"{folder}/shards"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every document back: ``doc_id``, ``start`` (ids of all documents
    before it) and ``ids`` (binary, unsigned little-endian 32-bit integers)."""
    def mapped(name: str, kind: str) -> np.ndarray:
        files, path = fs.FileSystem.from_uri(f"{folder}/{name}")
        if isinstance(files, fs.LocalFileSystem):
            return np.memmap(path, dtype=kind, mode="r")
        return np.frombuffer(files.open_input_file(path).read_buffer(), dtype=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            ids = mapped(f"ids-{row['shard']}.bin", row["id_type"])
            index = mapped(f"docs-{row['shard']}.bin", "<i8").reshape(-1, 2)
            begin = 0
            while begin < len(index):
                start = index[begin - 1, 1] if begin else 0
                end = max(begin + 1, int(np.searchsorted(index[:, 1], start + 4_000_000)))
                ends = np.concatenate([[start], index[begin:end, 1]])
                data = np.array(ids[start:ends[-1]], dtype="<u4").tobytes()
                offsets = ((ends - start) * 4).astype(np.int32)
                doc_ids = np.array(index[begin:end, 0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(row["base"] + ends[:-1]),
                     pa.Array.from_buffers(pa.binary(), end - begin,
                                           [None, pa.py_buffer(offsets), pa.py_buffer(data)])],
                    ["doc_id", "start", "ids"])
                begin = end

    shards = spark.read.schema("shard int, documents long, tokens long, base long, id_type string") \
        .parquet(f"{folder}/shards")
    return shards.repartition(max(1, shards.count())).mapInArrow(run, T.StructType(
        [T.StructField("doc_id", T.LongType()), T.StructField("start", T.LongType()),
         T.StructField("ids", T.BinaryType())]))
