"""BPE encoding and decoding of whole texts.

Byte-pair encoding replaces, again and again, the leftmost adjacent pair of
lowest merge rank. Each word keeps a segment tree over the ranks of its
adjacent pairs: the root names the next merge, and a merge changes three
leaves, so it costs the logarithm of the word's length. The trees of all new
words of about the same length are worked on together as numpy arrays.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from farebox.llm.corpus import portions, text_of
from farebox.llm.words import TextEncoder

NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies:
    printable Latin-1 characters stand for themselves, the other bytes for
    the characters from U+0100 on, in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class MergeRules:
    """Merge ranks of a vocabulary and the encoder of single words."""

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self.size = max(vocab.values()) + 1
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        # Of a repeated pair the first, lowest rank counts.
        self.keys, self.ranks = np.unique(keys, return_index=True)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + "</w>"] for c in letters])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        found = (self.keys[at] == key) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], -1)

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word (no word is empty)."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw])
        width = 1 << np.ceil(np.log2(np.maximum(lengths, 2))).astype(int)
        out: list[np.ndarray] = [None] * len(words)  # type: ignore[list-item]
        for w in np.unique(width):
            rows = np.flatnonzero(width == w)
            step = max(1, 4_000_000 // int(w))
            for start in range(0, len(rows), step):
                part = rows[start:start + step]
                ids = self._merge([raw[i] for i in part], lengths[part], int(w))
                for i, word_ids in zip(part, ids):
                    out[i] = word_ids
        return out

    def _merge(self, raw: list[bytes], lengths: np.ndarray, w: int) -> list[np.ndarray]:
        n = len(raw)
        # Column w is a place beside the word: reads give "no symbol" there.
        symbols = np.full((n, w + 1), -1, dtype=np.int64)
        filled = np.arange(w + 1) < lengths[:, None]
        symbols[filled] = self.inner[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        ends = np.array([r[-1] for r in raw])
        symbols[np.arange(n), lengths - 1] = self.last[ends]
        after = np.tile(np.minimum(np.arange(1, w + 2), w), (n, 1))
        before = np.tile(np.concatenate([[w], np.arange(w)]), (n, 1))
        tree = np.full((n, 2 * w), NONE, dtype=np.int64)
        ranks = self._rank(symbols[:, :-1], symbols[:, 1:])
        tree[:, w:] = np.where(ranks >= 0, ranks * w + np.arange(w), NONE)
        level = w // 2
        while level:
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2],
                                                  tree[:, 2 * level + 1:4 * level:2])
            level //= 2
        rows = np.flatnonzero(tree[:, 1] != NONE)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], w)
            gone = after[rows, at]
            follows, leads = after[rows, gone], before[rows, at]
            symbols[rows, at] = self.merged[rank]
            symbols[rows, gone] = -1
            after[rows, at] = follows
            before[rows, follows] = at
            self._put(tree, rows, gone, np.full(len(rows), -1), w)
            self._put(tree, rows, at, self._rank(symbols[rows, at], symbols[rows, follows]), w)
            inside = leads < w
            r, p = rows[inside], leads[inside]
            self._put(tree, r, p, self._rank(symbols[r, p], symbols[r, at[inside]]), w)
            rows = rows[tree[rows, 1] != NONE]
        kept = symbols[:, :-1] >= 0
        ids, ends = symbols[:, :-1][kept], np.cumsum(kept.sum(axis=1)).tolist()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _put(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, rank: np.ndarray, w: int) -> None:
        """Set one leaf in each row's tree and renew the nodes above it."""
        node = at + w
        tree[rows, node] = np.where(rank >= 0, rank * w + at, NONE)
        while w > 1:
            node >>= 1
            tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            w >>= 1


@lru_cache(maxsize=2)
def _encoder(path: str) -> TextEncoder:
    return TextEncoder(path, lambda spec: MergeRules(spec).encode_words)


@lru_cache(maxsize=2)
def _names(path: str) -> pa.Array:
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    names = {**{i: name for name, i in spec["model"]["vocab"].items()},
             **{t["id"]: t["content"] for t in spec["added_tokens"]}}
    return pa.array([names.get(i) for i in range(max(names) + 1)], pa.large_string())


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``ids`` (array of int) of every whole text.

    ``tokenizer_path`` names a word-end BPE file in the tokenizers format that
    every executor can read. A null or empty text has no ids; repeated rows
    each give a row; other columns are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        for batch in batches:
            for part in portions(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), encoder.encode(part.column(1))], ["doc_id", "ids"])

    rows = text_of(docs)
    return rows.mapInArrow(run, T.StructType(
        [rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded`` to a table with ``doc_id`` and ``ids``.

    The vocabulary names no decoder, so a decoded text is its tokens' names,
    word ends included, with a space between. No or null ids give an empty
    text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, space = _names(tokenizer_path), pa.scalar(" ", pa.large_string())
        for batch in batches:
            for part in portions(batch, "ids", 1_000_000):
                ids = part.column(1)
                if ids.null_count:
                    ids = pc.fill_null(ids, pa.scalar([], ids.type))
                tokens = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]),
                                                  names.take(ids.flatten()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pc.binary_join(tokens, space).cast(pa.string())],
                    ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, T.StructType(
        [*rows.schema.fields, T.StructField("decoded", T.StringType())]))
