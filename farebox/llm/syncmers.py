"""Document fingerprints from closed syncmers.

A run of ``K`` words is an anchor when its smallest word hash stands at one
of its ends. Whether it is depends on the run alone, so an unchanged passage
keeps its anchors wherever it stands, unlike with sampling by position or by
window. A fingerprint holds all anchors of a text with their word positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import SPACES, text_of, written

K = 3
BLOCK = 2048  # documents sorted together when neighbours are looked up
RANGES = 4096  # most ranges of ids; beyond RANGES * BLOCK documents, ranges grow


def fingerprint(text: Column) -> Column:
    """A text's anchors in order: array of ``word``, the position of the run's
    first word from 0, and ``anchor``, the run's hash. A text of fewer than
    ``K`` words has one anchor, all its words; one without words has none."""
    words = F.filter(F.split(F.lower(text), SPACES), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def mark(word: Column, anchor: Column) -> Column:
        return F.struct(word.cast("int").alias("word"), anchor.alias("anchor"))

    def anchors(all_hashes: Column) -> Column:
        def at(first: Column, i: Column) -> Column:
            inner = [F.get(all_hashes, i + step) for step in range(1, K - 1)]
            last = F.get(all_hashes, i + (K - 1))
            smallest = F.least(first, last)
            return F.when(last.isNotNull() & (smallest <= F.least(smallest, *inner)),
                          mark(i, F.xxhash64(first, *inner, last)))
        return F.when(F.size(all_hashes) >= K, F.filter(
            F.transform(all_hashes, at), lambda a: a.isNotNull())) \
            .when(F.size(all_hashes) > 0, F.array(mark(F.lit(0), F.xxhash64(all_hashes)))) \
            .otherwise(F.array().cast("array<struct<word:int,anchor:bigint>>"))
    return F.transform(F.array(hashes), anchors)[0]


def likeness(a: Column, b: Column) -> Column:
    """Share of the different anchors of two fingerprints that are in both, 0
    to 1. Two texts without words are alike."""
    def share(x: Column) -> Column:
        common = F.size(F.array_intersect(x["a"], x["b"]))
        every = F.size(F.array_union(x["a"], x["b"]))
        return F.when(every == 0, 1.0).otherwise(common / every)
    return F.transform(F.array(F.struct(a["anchor"].alias("a"), b["anchor"].alias("b"))), share)[0]


def as_text(marks: Column) -> Column:
    """Anchors as ``hash:word`` with spaces between, hashes in hexadecimal."""
    return F.lower(F.array_join(F.transform(
        marks, lambda m: F.concat(F.hex(m["anchor"]), F.lit(":"), m["word"].cast("string"))), " "))


def id_ranges(docs: DataFrame) -> Column:
    """Number of the range that a row of ``doc_id`` and ``text`` is sorted in,
    higher for higher ids and negative for null ids.

    Borders are quantiles of the ids, so ranges hold about equally many rows
    however ids are spread. An id that fills several ranges, and null, is dealt
    over them by its texts.
    """
    total, nulls = docs.agg(F.count("*"), F.count_if(F.col("doc_id").isNull())).first()
    parts = min(RANGES, (total - nulls) // BLOCK + 1)
    borders = []
    if parts > 1:
        shares = ",".join(f"{i / parts!r}D" for i in range(1, parts))
        borders = docs.agg(F.expr(f"percentile_approx(doc_id, array({shares}), {10 * RANGES})")).first()[0]
    known = F.expr(f"cast(array({','.join(f'{border}L' for border in borders)}) as array<bigint>)")
    spread = F.xxhash64("text")
    below = F.size(F.filter(known, lambda border: border < F.col("doc_id")))
    equal = F.size(F.filter(known, lambda border: border == F.col("doc_id")))
    return F.when(F.col("doc_id").isNull(), -1 - F.pmod(spread, F.lit(min(RANGES, nulls // BLOCK + 1)))) \
        .otherwise(below + F.pmod(spread, equal + 1)).cast("long")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the next document in
    descending ``doc_id`` order (null ids last, equal ids by text within a
    range); after the last comes the first.

    Documents are sorted in ranges of ids, about ``BLOCK`` each. Only the
    first document of each range is carried over to the range before it.
    """
    rows = text_of(docs)
    rows = rows.withColumn("block", id_ranges(rows))
    # One small row for each range; the range that follows holds lower ids.
    ring = Window.orderBy(F.col("first_block").desc())
    every = ring.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    firsts = written(
        rows.groupBy(F.col("block").alias("first_block")).agg(F.max("doc_id").alias("first_id"))
        .select("first_block", "first_id", F.coalesce(
            F.lag("first_block").over(ring), F.last("first_block").over(every)).alias("before")), "id-ranges")
    carried = (rows.join(firsts, (F.col("block") == F.col("first_block"))
                         & F.col("doc_id").eqNullSafe(F.col("first_id")))
               .groupBy("before").agg(F.min("text").alias("text"))
               .select(F.lit(None).cast(rows.schema["doc_id"].dataType).alias("doc_id"), "text",
                       F.col("before").alias("block"), F.lit(True).alias("carried")))
    order = Window.partitionBy("block").orderBy("carried", F.col("doc_id").desc_nulls_last(), "text")
    return (rows.withColumn("carried", F.lit(False)).unionByName(carried)
            .withColumn("next_text", F.lead("text").over(order))
            .filter(~F.col("carried")).select("doc_id", "text", "next_text"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, the text with its second half replaced by the
    beginning of the next document, and compare it with both.

    Returns ``doc_id``, ``n_chars``, ``edited`` (the edited text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.
    Null texts count as empty; a single document is its own next one.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars") - half), F.left("next_text", half))
    marked = (with_next(docs).withColumn("n_chars", F.length("text"))
              .select("doc_id", F.col("n_chars").cast("long"), edited.alias("edited"),
                      fingerprint(F.col("text")).alias("fingerprint"),
                      fingerprint(F.col("next_text")).alias("next_fingerprint"))
              .withColumn("edited_fingerprint", fingerprint(F.col("edited"))))
    return marked.select(
        "doc_id", "n_chars", "edited", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
