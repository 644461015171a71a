"""A quality classifier for documents: a factorisation machine.

Its inputs are hashed words, statistics of a text's structure and its length.
Besides a weight, every input has a short vector, and two inputs that occur
together add the product of their vectors. The sum over all pairs is half of
(the square of the summed vectors minus the summed squares), so a text is
scored in time linear in its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.llm.corpus import portions, text_of

WORD_INPUTS = 4096
FACTORS = 6
SAMPLE = 6000  # labelled documents that a model is fitted on, at most

# Byte classes: shares of capitals, small letters, digits, line ends, other
# spaces, other ASCII signs; all remaining bytes belong to other letters.
CLASSES = np.full(256, 6, dtype=np.uint8)
CLASSES[:128] = 5
CLASSES[65:91], CLASSES[97:123], CLASSES[48:58] = 0, 1, 2
CLASSES[[10, 13]], CLASSES[[9, 11, 12, 32]] = 3, 4
STRUCTURE = 7 + 6


@dataclass
class Inputs:
    """Inputs of some texts: entries (``row``, ``word``, ``value``) of hashed
    words, and ``structure`` with one line for each text."""

    row: np.ndarray
    word: np.ndarray
    value: np.ndarray
    structure: np.ndarray


def _distinct(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """For lists of strings: the row and code of each distinct entry, how
    often it occurs there, and the strings that the codes stand for."""
    sizes = np.diff(lists.offsets.to_numpy())
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    keys = np.repeat(np.arange(len(lists)), sizes) * max(1, len(names)) + coded.indices.to_numpy()
    keys, counts = np.unique(keys, return_counts=True)
    row, code = np.divmod(keys, max(1, len(names)))
    return row, code, counts, names


def inputs_of(texts: pa.Array) -> Inputs:
    """Inputs of whole texts, none null."""
    n = len(texts)
    size = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(texts.to_pylist()).encode(), dtype=np.uint8)
    classes = CLASSES[data]
    ends = np.cumsum(size)
    shares = np.empty((n, 7))
    for c in range(7):
        seen = np.concatenate([[0], np.cumsum(classes == c)])
        shares[:, c] = (seen[ends] - seen[ends - size]) / np.maximum(size, 1)
    row, code, counts, names = _distinct(pc.ascii_split_whitespace(pc.utf8_lower(texts)))
    real = np.array([bool(name) for name in names], dtype=bool)[code]
    row, code, counts = row[real], code[real], counts[real]
    words = np.bincount(row, counts, n)
    distinct = np.bincount(row, minlength=n)
    line_row, _, line_counts, _ = _distinct(pc.split_pattern(texts, "\n"))
    lines = np.bincount(line_row, line_counts, n)
    structure = np.column_stack([
        shares, np.log1p(words), np.log1p(size), size / np.maximum(words, 1),
        distinct / np.maximum(words, 1), np.bincount(line_row, minlength=n) / np.maximum(lines, 1),
        words / np.maximum(lines, 1)])
    buckets = np.array([zlib.crc32(name.encode()) % WORD_INPUTS for name in names], dtype=np.int64)
    keys, back = np.unique(row * WORD_INPUTS + buckets[code], return_inverse=True)
    value = np.sqrt(np.bincount(back, counts))
    row, word = np.divmod(keys, WORD_INPUTS)
    norm = np.sqrt(np.bincount(row, value ** 2, n))
    return Inputs(row, word, value / norm[row], structure)


@dataclass
class FactorisationMachine:
    """``weights`` and ``factors`` of the word inputs and, after them, of the
    structure inputs, which ``centre`` and ``scale`` bring to a common size."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray

    def _entries(self, x: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(x.structure)
        level = np.clip((x.structure - self.centre) / self.scale, -4, 4) / np.sqrt(STRUCTURE)
        row = np.concatenate([x.row, np.repeat(np.arange(n), STRUCTURE)])
        column = np.concatenate([x.word, np.tile(WORD_INPUTS + np.arange(STRUCTURE), n)])
        return row, column, np.concatenate([x.value, level.ravel()])

    def _sums(self, n: int, row, column, value) -> tuple[np.ndarray, np.ndarray]:
        """Raw scores and the summed vectors of each text."""
        vectors = self.factors[column] * value[:, None]
        summed = np.column_stack([np.bincount(row, v, n) for v in vectors.T])
        squares = np.bincount(row, (vectors ** 2).sum(axis=1), n)
        pairs = 0.5 * ((summed ** 2).sum(axis=1) - squares)
        return self.bias + np.bincount(row, self.weights[column] * value, n) + pairs, summed

    def score(self, x: Inputs) -> np.ndarray:
        """Probability of label 1 for each text."""
        raw, _ = self._sums(len(x.structure), *self._entries(x))
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))

    @classmethod
    def fit(cls, x: Inputs, labels: np.ndarray, epochs: int = 40, rate: float = 0.02,
            decay: float = 1e-3, seed: int = 5) -> FactorisationMachine:
        """Fit by Adam on the logistic loss, both labels weighing the same."""
        n, random = len(labels), np.random.default_rng(seed)
        positive = labels.mean() if n else 0.5
        model = cls(0.0, np.zeros(WORD_INPUTS + STRUCTURE),
                    random.normal(0, 0.01, (WORD_INPUTS + STRUCTURE, FACTORS)),
                    x.structure.mean(axis=0) if n else np.zeros(STRUCTURE),
                    x.structure.std(axis=0) + 1e-6 if n else np.ones(STRUCTURE))
        if positive in (0.0, 1.0) or not n:
            model.bias, model.factors[:] = 8 * positive - 4, 0
            return model
        row, column, value = model._entries(x)
        order = np.argsort(row, kind="stable")
        row, column, value = row[order], column[order], value[order]
        starts = np.searchsorted(row, np.arange(n + 1))
        cost = np.where(labels == 1, 0.5 / positive, 0.5 / (1 - positive))
        # All parameters in one table: weight, then factors; the bias apart.
        table = np.column_stack([model.weights, model.factors])
        mean, spread, bias_mean, bias_spread, step = 0 * table, 0 * table, 0.0, 0.0, 0
        for _ in range(epochs):
            for batch in np.array_split(random.permutation(n), max(1, n // 200)):
                step += 1
                sizes = starts[batch + 1] - starts[batch]
                at = np.repeat(starts[batch] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                r, c, v = np.repeat(np.arange(len(batch)), sizes), column[at], value[at]
                model.weights, model.factors = table[:, 0], table[:, 1:]
                raw, summed = model._sums(len(batch), r, c, v)
                error = cost[batch] * (1 / (1 + np.exp(-raw)) - labels[batch]) / len(batch)
                slope = np.column_stack(
                    [v, v[:, None] * (summed[r] - model.factors[c] * v[:, None])]) * error[r][:, None]
                gradient = np.column_stack(
                    [np.bincount(c, s, len(table)) for s in slope.T]) + decay * table / n ** 0.5
                mean = 0.9 * mean + 0.1 * gradient
                spread = 0.999 * spread + 0.001 * gradient ** 2
                bias_mean = 0.9 * bias_mean + 0.1 * error.sum()
                bias_spread = 0.999 * bias_spread + 0.001 * error.sum() ** 2
                first, second = 1 - 0.9 ** step, 1 - 0.999 ** step
                table = table - rate * mean / first / (np.sqrt(spread / second) + 1e-8)
                model.bias -= rate * bias_mean / first / (np.sqrt(bias_spread / second) + 1e-8)
        model.weights, model.factors = table[:, 0], table[:, 1:]
        return model


def is_held_out(doc_id):
    """A third of all documents, by their id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Fit a model on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``sample`` labelled documents are used, chosen by a hash of their
    id, and none that is held out. Only texts and labels are read. Without
    labels, or with one kind, every score is the same.
    """
    chosen = (labels.filter(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()
                            & ~is_held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    # The limit bounds what is broadcast and what comes to the driver.
    rows = text_of(docs).join(F.broadcast(chosen), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch.select(["doc_id", "text", "quality"]), "text"):
                x = inputs_of(part.column(1))
                bounds = np.searchsorted(x.row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0).cast(pa.int64()),
                    "quality": part.column(2).cast(pa.int32()),
                    "word": pa.ListArray.from_arrays(bounds, x.word.astype(np.int32)),
                    "value": pa.ListArray.from_arrays(bounds, x.value),
                    "structure": pa.ListArray.from_arrays(
                        np.arange(part.num_rows + 1, dtype=np.int32) * STRUCTURE, x.structure.ravel())})

    found = (rows.mapInArrow(run, "doc_id long, quality int, word array<int>, value array<double>, "
                                  "structure array<double>").dropDuplicates(["doc_id"])
             .toPandas().sort_values("doc_id"))
    sizes = [len(w) for w in found["word"]]

    def join(column: str) -> np.ndarray:
        return np.concatenate([*found[column], np.zeros(0)])

    return FactorisationMachine.fit(
        Inputs(np.repeat(np.arange(len(found)), sizes), join("word").astype(np.int64), join("value"),
               join("structure").reshape(-1, STRUCTURE)), found["quality"].to_numpy())


def score(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return all columns of ``docs`` and ``score``, the probability that a
    text is good. Null and empty texts are scored like any other."""
    columns = docs.columns

    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            rows = pa.RecordBatch.from_arrays([pa.array(batch, pa.string())], ["text"])
            yield pd.Series(np.concatenate(
                [np.zeros(0), *(model.score(inputs_of(part.column(0)))
                                for part in portions(rows, "text"))]))

    scored = F.pandas_udf(run, T.DoubleType())(F.coalesce("text", F.lit("")))
    return docs.select(*[c for c in columns if c != "score"], scored.alias("score"))
