"""What each document filter removes, on its own and in any order.

With n filters there are 2^n subsets of them. A document becomes one word with
a bit for each subset, set if the document survives all filters of that
subset. Adding such words up bit by bit gives the survivors of every subset,
and these answer every question about order, overlap and fair shares without
filtering again. Words are added by carry-save steps: three words of equal
weight become one of that weight and one of twice the weight.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import SPACES, word_count, written

# Parts held in a worker at once; more are passed on and summed by Spark.
HELD_PARTS = 5_000


def _too_few_words(text: Column) -> Column:
    return word_count(text) < 200


def _repetitive(text: Column) -> Column:
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    return 100 * F.size(F.array_distinct(words)) < 50 * F.size(words)


def _capitals(text: Column) -> Column:
    return 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text)


def _symbols(text: Column) -> Column:
    return text.rlike(r"[#$%&*|]")


# Filters on a text alone: true where the text fails.
TEXT_FILTERS: dict[str, Callable[[Column], Column]] = {
    "A": _too_few_words, "B": _repetitive, "C": _capitals, "D": _symbols}
# The filter that drops a text which a smaller doc_id has too.
REPEATED = "E"


def survivors_word(failures: list[Column]) -> Column:
    """A word whose bit s is set if no filter of subset s fails; filter i is
    in the subsets whose number has bit i."""
    subsets = range(1 << len(failures))
    everything = (1 << len(subsets)) - 1
    word = F.lit(everything)
    for i, fails in enumerate(failures):
        without = sum(1 << s for s in subsets if not s >> i & 1)
        word = word.bitwiseAND(F.when(fails, F.lit(without)).otherwise(F.lit(everything)))
    return word.cast("long")


def positional_counts(words: np.ndarray, bits: int) -> np.ndarray:
    """How many of ``words`` have each bit set."""
    counts, weight, places = np.zeros(bits, dtype=np.int64), 1, np.arange(bits)
    while len(words):
        carries = [words[:0]]
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            carries.append((a & b) | (c & (a ^ b)))
            words = np.concatenate([a ^ b ^ c, words[3 * third:]])
        counts += weight * ((words[:, None] >> places) & 1).sum(axis=0)
        words, weight = np.concatenate(carries), 2 * weight
    return counts


def subset_survivors(rows: DataFrame, filters: int) -> DataFrame:
    """Survivors of each subset of filters by ``part``: all of them, the
    ``good`` and the ``toxic`` ones. ``rows`` has these columns and ``word``."""
    subsets = 1 << filters

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def passed_on() -> pa.RecordBatch:
            counts = np.concatenate([*held.values(), np.zeros((0, 3), dtype=np.int64)])
            return pa.record_batch({
                "part": pa.array(np.repeat(np.array(list(held), dtype=object), subsets), pa.string()),
                "subset": pa.array(np.tile(np.arange(subsets, dtype=np.int32), len(held))),
                **{name: pa.array(counts[:, i]) for i, name in enumerate(("kept", "good", "toxic"))}})

        for batch in batches:
            coded = batch.column("part").dictionary_encode()
            codes = coded.indices.to_numpy()
            order = np.argsort(codes, kind="stable")
            word, good, toxic = (batch.column(name).to_numpy(zero_copy_only=False)[order]
                                 for name in ("word", "good", "toxic"))
            ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
            for part, start, end in zip(coded.dictionary.to_pylist(), [0, *ends.tolist()], ends.tolist()):
                own = slice(start, end)
                counts = np.stack([positional_counts(chosen, subsets) for chosen in (
                    word[own], word[own][good[own]], word[own][toxic[own]])], axis=1)
                held[part] = held.get(part, 0) + counts
            if len(held) > HELD_PARTS:
                yield passed_on()
                held.clear()
        yield passed_on()

    return rows.mapInArrow(tally, "part string, subset int, kept long, good long, toxic long") \
        .groupBy("part", "subset").agg(*[F.sum(name).alias(name) for name in ("kept", "good", "toxic")])


def order_steps(letters: str) -> Column:
    """Every order of the filters, step by step, as an array: the letter
    applied, its own subset, and the subsets applied before and after."""
    bit = {letter: 1 << i for i, letter in enumerate(letters)}
    return F.array(*[
        F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(i + 1).alias("step"),
                 F.lit(letter).alias("letter"), F.lit(bit[letter]).alias("own"),
                 F.lit(sum(bit[x] for x in order[:i])).alias("before"),
                 F.lit(sum(bit[x] for x in order[:i + 1])).alias("after"))
        for order in permutations(letters) for i, letter in enumerate(order)])


def audit_filters(docs: DataFrame, labels: DataFrame,
                  filters: Mapping[str, Callable[[Column], Column]] = TEXT_FILTERS) -> DataFrame:
    """Report what each filter removes in every order, by ``source``.

    ``filters`` has up to four rules, one letter each; the rule E for repeated
    texts always comes with them. Returns for each ``part`` (a source; null
    is the empty string), ``filter_order`` and ``step`` how many documents are
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing, but
    removed earlier), ``unique_fails`` (failing no other filter), and removed
    though labelled good (``good_lost``) or while toxic (``toxic_lost``).
    ``shapley`` is the filter's removals summed over all orders.

    A null text is empty. A row without ``doc_id`` is never a repeat, and one
    that repeats another row's id and text counts like that row. A document is
    good or toxic if any label of its id says so. An empty table has no parts.
    """
    text = F.coalesce("text", F.lit(""))
    letters = "".join(filters) + REPEATED
    rows = written(docs.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"),
        survivors_word([*(fails(text) for fails in filters.values()), F.lit(False)]).alias("word")), "filter-words")
    # Only the first document of a text passes the last filter. Looking it up
    # by its id keeps a text with very many copies out of any single task.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("doc_id").isNotNull() & F.col("first").isNull()
    none_but_repeats = survivors_word([F.lit(False)] * len(filters) + [repeated])
    marked = rows.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left").select(
        "part", F.col("word").bitwiseAND(none_but_repeats).alias("word"),
        F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))

    # One row for each part with its survivors by subset, then all its steps.
    counts = subset_survivors(marked, len(letters)).groupBy("part").agg(
        F.sort_array(F.collect_list(F.struct("subset", "kept", "good", "toxic"))).alias("s"))
    steps = counts.select("part", "s", F.explode(order_steps(letters)).alias("o")).select("part", "s", "o.*")

    def survivors(subset: Column | int, label: str = "kept") -> Column:
        return F.get("s", subset if isinstance(subset, Column) else F.lit(subset))[label]

    everything = (1 << len(letters)) - 1
    removed = survivors(F.col("before")) - survivors(F.col("after"))
    return steps.select(
        "part", "filter_order", "step", "letter", survivors(F.col("after")).alias("kept"), removed.alias("removed"),
        (survivors(0) - survivors(F.col("own")) - removed).alias("redundant"),
        (survivors(F.lit(everything) - F.col("own")) - survivors(everything)).alias("unique_fails"),
        (survivors(F.col("before"), "good") - survivors(F.col("after"), "good")).alias("good_lost"),
        (survivors(F.col("before"), "toxic") - survivors(F.col("after"), "toxic")).alias("toxic_lost"),
        F.sum(removed).over(Window.partitionBy("part", "letter")).alias("shapley")).drop("letter")
