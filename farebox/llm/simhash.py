"""Near-duplicate documents by SimHash.

Fingerprints are matched in three steps. Counting the set bits of each 2-bit
segment maps a fingerprint to 32 coordinates, and flipping one bit moves one
coordinate by one, so the Manhattan distance of two such points is never above
the number of differing bits. The coordinates are cut into eight groups; points
at a distance of at most 4 agree in at least four whole groups, so an
equi-join on every choice of four groups, a grid of cells, finds all of them.
Pairs from a cell are held to the Manhattan bound and then to the exact count
of differing bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.components import components
from farebox.llm.corpus import text_of, written

SEED = 42
GROUPS = 8  # of eight bits, that is of four 2-bit segments


def shingle_hashes(text: str, words: int) -> list[int]:
    """XXH64 of every run of ``words`` words, or of all words of a shorter text."""
    found = text.encode().lower().split()
    if not found:
        return []
    runs = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    return list(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)))


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Fingerprints of texts whose hashes stand one after the other: a bit is
    set where more than half of a text's hashes have it. No hashes give 0."""
    out = np.zeros(len(sizes), dtype=np.uint64)
    rows = np.flatnonzero(sizes)
    if not len(rows):
        return out
    # Eight counters of one byte fit a word, so at most 255 hashes are added
    # up at once.
    size = sizes[rows]
    blocks = -(-size // 255)
    first_block = np.cumsum(blocks) - blocks
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    starts = np.repeat(np.cumsum(size) - size, blocks) + 255 * within
    votes = np.empty((len(rows), 8, 8), dtype=np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, starts).astype("<u8").view(np.uint8).reshape(-1, 8)
        votes[:, :, bit] = np.add.reduceat(sums.astype(np.int64), first_block, axis=0)
    bits = (2 * votes > size[:, None, None]).reshape(len(rows), 64)
    out[rows] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """Return ``doc_id`` and ``fingerprint`` (a 64-bit integer) of every text;
    null and empty texts have 0."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                found = [shingle_hashes(text, words) for text in part["text"]]
                sizes = np.array([len(f) for f in found])
                hashes = np.fromiter((h for f in found for h in f), np.uint64, sizes.sum())
                yield pd.DataFrame({"doc_id": part["doc_id"],
                                    "fingerprint": majority_bits(hashes, sizes).view(np.int64)})

    rows = text_of(docs)
    return rows.mapInPandas(run, T.StructType(
        [rows.schema["doc_id"], T.StructField("fingerprint", T.LongType())]))


def segment_counts(fingerprint: Column) -> Column:
    """Set bits of each 2-bit segment, in the segment's own place: 00 for
    none, 01 for one, 11 for two. Written so, the Manhattan distance of two
    rows of counts is the number of bits in which they differ."""
    low = fingerprint.bitwiseAND(F.lit(0x5555555555555555))
    high = F.shiftrightunsigned(fingerprint, 1).bitwiseAND(F.lit(0x5555555555555555))
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseOR(high))


def signed(bits: int) -> int:
    """The 64-bit integer that has these bits."""
    return bits - (1 << 64) if bits >> 63 else bits


def linked(points: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints with at most ``max_bits``
    differing bits. ``points`` has each ``fingerprint`` once."""
    if not 0 < max_bits < GROUPS:
        raise ValueError(f"max_bits must be between 1 and {GROUPS - 1}")
    masks = {sum(1 << g for g in groups): sum(0xFF << 8 * g for g in groups)
             for groups in combinations(range(GROUPS), GROUPS - max_bits)}
    cells = F.explode(F.array(*[F.struct(F.lit(choice).alias("choice"), F.lit(signed(mask)).alias("mask"))
                                for choice, mask in masks.items()]))
    placed = points.select("fingerprint", cells.alias("cell")).select(
        "fingerprint", F.col("cell.choice").alias("choice"),
        segment_counts(F.col("fingerprint")).bitwiseAND(F.col("cell.mask")).alias("place"))
    a, b = F.col("a.fingerprint"), F.col("b.fingerprint")
    moved = segment_counts(a).bitwiseXOR(segment_counts(b))
    alike = sum((F.when(moved.bitwiseAND(F.lit(signed(0xFF << 8 * g))) == 0, 1 << g).otherwise(0)
                 for g in range(GROUPS)), F.lit(0))
    # A pair can share several cells. It is taken in the cell whose groups are
    # the first that agree: no other group up to the last of them does.
    up_to = F.col("a.choice")
    for step in (1, 2, 4):
        up_to = up_to.bitwiseOR(F.shiftright(up_to, step))
    # A table is estimated by its files, which hold each fingerprint once and not
    # in every cell. The hint keeps Spark from sending all cells to each task.
    return placed.alias("a").join(
        placed.alias("b").hint("merge"), (F.col("a.choice") == F.col("b.choice")) & (F.col("a.place") == F.col("b.place"))
        & (a < b) & (F.bit_count(moved) <= max_bits) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits)
        & (alike.bitwiseAND(up_to) == F.col("a.choice"))).select(a.alias("a"), b.alias("b"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through
    others, by at most ``max_bits`` differing bits.

    Returns ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group, for every row. Null and empty texts share the
    fingerprint 0, which is linked like any other. A group whose rows all lack
    an id has a null ``component_id``.
    """
    rows = written(fingerprints(docs, words), "fingerprints")
    points = written(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    groups = components(linked(points, max_bits))
    # Every table here grows with the documents. The hints keep Spark from
    # collecting one on the driver to broadcast it.
    named = points.join(groups.hint("merge"), points["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = written(named.join(firsts.hint("merge"), "component").select("fingerprint", "component_id"), "groups")
    return rows.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
