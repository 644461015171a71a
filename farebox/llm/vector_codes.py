"""Vectors as short codes by product quantisation, in exact integers.

Vectors are cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. Distances come from matrix products
that are exact: integers are split into limbs so small that every sum of limb
products stays below 2^53, where float64 products lose nothing, and the limbs'
products are put together again as 64-bit integers. So the same codes come out
on any machine and under any split of the table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import written

SCALE = 256


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Signed limbs of ``bits`` bits, lowest first, as float64; small values
    have one."""
    found, half = [], 1 << bits - 1
    while not found or values.any():
        low = ((values + half) & (2 * half - 1)) - half
        found.append(low.astype(np.float64))
        values = (values - low) >> bits
    return found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers through float64 products."""
    # A limb is at most 2^(bits-1), so a sum of products stays within 2^53.
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2 + 1
    total = np.zeros((len(a), len(b)), dtype=np.int64)
    for i, left in enumerate(limbs(a, bits)):
        for j, right in enumerate(limbs(b, bits)):
            total += (left @ right.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point, the first of equally near ones, and
    the squared distance to it."""
    squares = (entries * entries).sum(axis=1) - 2 * exact_products(points, entries)
    index = squares.argmin(axis=1)
    return index, squares[np.arange(len(points)), index] + (points * points).sum(axis=1)


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, entry, position]`` for vectors of ``length`` components."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def parts(self, vectors: pa.ListArray) -> np.ndarray:
        """Integer components as ``[part, vector, position]``. Short vectors
        are filled up with zeros. Components are held to a bound that lets
        every squared distance fit 64 bits."""
        sizes = np.diff(vectors.offsets.to_numpy())
        flat = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
        bound = isqrt(((1 << 61) - 1) // max(self.length, 1))
        filled = np.zeros((len(sizes), self.length), dtype=np.int64)
        filled[np.arange(self.length) < sizes[:, None]] = np.clip(flat, -bound, bound)
        count, _, width = self.entries.shape
        return filled.reshape(len(sizes), count, width).transpose(1, 0, 2)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` is there and has only finite components."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)))


def first_codebooks(vectors: DataFrame, parts: int, entries: int) -> Codebooks:
    """Codebooks of the vectors with the smallest ``vec_id`` (null last, equal
    ids by their components)."""
    longest = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    rows = vectors.select("vec_id", "embedding").orderBy(F.col("vec_id").asc_nulls_last(), "embedding") \
        .limit(entries).collect()
    empty = Codebooks(np.zeros((parts, len(rows), -(-longest // parts)), dtype=np.int64))
    return Codebooks(empty.parts(pa.array([r["embedding"] for r in rows], pa.list_(pa.float64()))))


def refined(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Move every entry to the mean, rounded down, of the parts nearest to it.

    Each task sends one sum for each entry, so what the driver reads has the
    size of the codebooks.
    """
    parts, entries, width = books.entries.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            for part, points in enumerate(books.parts(batch.column("embedding"))):
                index, _ = nearest(points, books.entries[part])
                np.add.at(total, part * entries + index, np.insert(points, width, 1, axis=1))
        used = np.flatnonzero(total[:, width])
        yield pa.record_batch({"entry": pa.array(np.repeat(used, width + 1)),
                               "position": pa.array(np.tile(np.arange(width + 1), len(used))),
                               "total": pa.array(total[used].ravel())})

    found = vectors.select("embedding").mapInArrow(sums, "entry long, position long, total long") \
        .groupBy("entry", "position").agg(F.sum("total").alias("total")).toPandas()
    total = np.zeros((parts * entries, width + 1), dtype=np.int64)
    total[found["entry"], found["position"]] = found["total"]
    total = total.reshape(parts, entries, width + 1)
    count = total[:, :, width:]
    return Codebooks(np.where(count > 0, total[:, :, :width] // np.maximum(count, 1), books.entries))


def encode(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (one byte for each part) and ``error``,
    the squared distance between a vector and what its code stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(points, entries) for points, entries in
                     zip(books.parts(batch.column("embedding")), books.entries)]
            codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([row.tobytes() for row in codes], pa.binary()),
                 pa.array(sum(error for _, error in found))], names=["vec_id", "label", "code", "error"])

    rows = vectors.select("vec_id", "label", "embedding")
    types = {name: rows.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    return rows.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")


def compress(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks]:
    """Learn codebooks from all vectors and encode them.

    Returns the rows of ``encode`` with ``label_error``, the error summed over
    equal labels (nulls are equal), and the codebooks. Rows whose vector is
    null or has a null or non-finite component are left out. Vectors shorter
    than the longest are filled up with zeros, and so is a last part. Repeated
    rows count each. Components beyond 2^30 / sqrt(length) after scaling are
    taken as that bound. ``entries`` is at most 256; an empty table gives no
    rows and empty codebooks.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so entries must be 1 to 256")
    kept = usable(vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")))
    books = first_codebooks(kept, parts, entries)
    for _ in range(rounds):
        books = refined(kept, books)
    coded = written(encode(kept, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).drop("of_label"), books
