"""Token counts of whole texts under a byte-level BPE vocabulary.

Long documents are encoded as overlapping chunks. A chunk's encoding keeps
where its pieces start; two neighbours are spliced at a start that both
found, and the overlap is widened while they share none. That is exact,
because the vocabulary's split pattern always starts a new piece at a space
before a non-space, whatever stands around it, and never merges across it.

Inside a chunk every distinct piece is encoded once by the tokenizers
library and then looked up.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.corpus import portions, text_of

CHUNK = 16_384
OVERLAP = 256
# Marks piece starts while texts are cut. It is no character, so texts hardly
# hold it; one that does is counted by the library directly.
MARK = "￿"
# A space and what follows it up to the next white space.
SPACED = (r"( [^\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}"
          r"\x{3000}]+)")


class TokenCounter:
    """Counts tokens; ``limit`` bounds its table of known pieces."""

    def __init__(self, path: str, chunk: int = CHUNK, overlap: int = OVERLAP,
                 limit: int = 800_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        split = spec.get("pre_tokenizer") or {}
        if spec.get("normalizer") or split.get("type") != "ByteLevel" or \
                split.get("add_prefix_space") or not split.get("use_regex", True):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.cut = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.chunk, self.overlap, self.limit = chunk, overlap, limit
        self.known: dict[str, int] = {}

    def _library_counts(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each chunk's pieces begin in the flat columns that follow:
        the pieces' characters and their tokens."""
        split = pc.split_pattern(pc.replace_substring_regex(chunks, SPACED, MARK + r"\1"), MARK)
        coded = split.flatten().dictionary_encode()
        pieces = coded.dictionary.to_pylist()
        if len(self.known) > self.limit:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        self.known.update(zip(new, self._library_counts(new)))
        at = coded.indices.to_numpy()
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))[at]
        tokens = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[at]
        return split.offsets.to_numpy() - split.offsets[0].as_py(), chars, tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; no text may be null."""
        odd = pc.match_substring(texts, MARK)
        for name in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, name))
        long = pc.greater(pc.utf8_length(texts), self.chunk)
        apart = pc.or_(odd, long).to_numpy(zero_copy_only=False)
        out = np.zeros(len(texts), dtype=np.int64)
        offsets, _, tokens = self._pieces(texts.filter(pa.array(~apart)))
        total = np.concatenate([[0], np.cumsum(tokens)])
        out[~apart] = np.diff(total[offsets])
        for row in np.flatnonzero(apart):
            text = texts[row].as_py()
            if MARK in text:
                out[row] = self._library_counts([text])[0]
                continue
            # The library takes special strings out first and splits what is
            # left between them.
            out[row] = len(self.cut.findall(text)) + sum(
                self.spliced(part) for part in self.cut.split(text) if part)
        return out

    def spliced(self, text: str) -> int:
        """Tokens of one text, counted over overlapping chunks."""
        total = begin = 0  # tokens before ``begin``, a certain start of a piece
        chunk, overlap = self.chunk, self.overlap
        at, before = self._encoded(text, 0, chunk)
        while at[-1] < len(text):
            start = max(begin, at[-1] - overlap)
            next_at, next_before = self._encoded(text, start, at[-1] + chunk)
            common = np.intersect1d(at[1:-1], next_at[:-1])
            common = common[common > begin]
            if len(common):
                total += before[np.searchsorted(at, common[0])] \
                    - before[np.searchsorted(at, begin)]
                begin, at, before = common[0], next_at, next_before
                chunk, overlap = self.chunk, self.overlap
            elif start > begin:
                overlap *= 2
            else:  # one piece fills the chunk: go on from its start, further
                at, before, chunk = next_at, next_before, 2 * chunk
        return int(total + before[-1] - before[np.searchsorted(at, begin)])

    def _encoded(self, text: str, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Offsets in ``text`` of the piece starts between ``start`` and
        ``end`` and of the end, and the tokens from ``start`` to each."""
        _, chars, tokens = self._pieces(pa.array([text[start:end]]))
        return start + np.concatenate([[0], np.cumsum(chars)]), \
            np.concatenate([[0], np.cumsum(tokens)])


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every text.

    ``tokenizer_path`` names a byte-level BPE file in the tokenizers format
    that every executor can read. Special strings inside a text count as one
    token. Null and empty texts have 0 tokens; repeated rows each give a row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            for part in portions(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pc.binary_length(part.column(1)).cast(pa.int64()),
                     pa.array(counter.count(part.column(1)))], ["doc_id", "n_bytes", "n_tokens"])

    rows = text_of(docs).select("doc_id", F.col("text"))
    return rows.mapInArrow(run, T.StructType(
        [rows.schema["doc_id"], T.StructField("n_bytes", T.LongType()),
         T.StructField("n_tokens", T.LongType())]))
