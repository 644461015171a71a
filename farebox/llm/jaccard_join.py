"""Texts linked by the Jaccard similarity of their word runs.

The similarity is that of the sets of distinct runs of a few words. One minus
it is a distance with a triangle inequality, and the join works on that:

1. Two linked texts share one of the rarest runs of each, so every such run
   makes a first region of the few texts that have it among their rarest.
2. A large region is cut by pivots, some of its own texts. Each text belongs to
   the pivot nearest to it. A text whose distance to another pivot is larger by
   no more than twice the link distance lies at the boundary and joins that
   pivot's region too, so no linked pair is parted. Texts already connected need
   no further comparison, which ends most regions; large ones are cut again.
3. In a small region, texts that can still be linked are compared exactly. Their
   sizes must fit, and so must their numbers of runs rarer than the one that
   brought them together: none of those are shared. A short sketch of each set
   rules out most others before whole sets are read.

Texts without anything in common are equally far from each other, so pivots
could not part them; the first step does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import components
from farebox.llm.corpus import portions, text_of, written

SLOT_BITS = 18     # rarity is judged by 2^18 counters, whatever the input
PIVOTS = 8         # in the first cut of a region; twice as many in each later one
SKETCH_BITS = 2048
# Texts compared with each other without pivots. A pair costs two sketches and a
# pivot a whole set for each text, so below some 400 texts pairs are cheaper.
SMALL_REGION = 256
CUT_REGION = 2048  # texts compared with each other where pivots have connected most


def runs_of(text: str, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter
    text is one run, and a text without words has none."""
    found = text.encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    if not found:
        return hashes
    count = max(1, len(found) - words + 1)
    runs = np.zeros(count, dtype=np.uint64)
    for i in range(min(words, len(found))):
        runs = (runs ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def run_counters(docs: DataFrame, words: int) -> np.ndarray:
    """How often runs fall into each slot, over all texts. Slots of frequent
    runs stand out; the table has the same size for any input."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column("text"):
                np.add.at(slots, slot_of(runs_of(text.as_py(), words)), 1)
        used = np.flatnonzero(slots)
        yield pa.record_batch({"slot": pa.array(used.astype(np.int32)), "runs": pa.array(slots[used])})

    found = docs.select("text").mapInArrow(count, "slot int, runs long") \
        .groupBy("slot").agg(F.sum("runs").alias("runs")).toPandas()
    slots = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    slots[found["slot"]] = found["runs"]
    return slots


def parities(runs: np.ndarray) -> np.ndarray:
    """For each slot of a small table whether an odd number of runs fall into
    it. Each run that only one of two sets has changes one bit, so their
    sketches never differ in more bits than the sets do in runs."""
    odd = np.bincount((runs % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def slot_of(runs: np.ndarray) -> np.ndarray:
    return (runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def summaries(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``digest`` of the whole set, its ``size`` and ``sketch``, and
    the ``rarest`` runs: so many that texts without a common one are not
    linked."""
    slots = docs.sparkSession.sparkContext.broadcast(run_counters(docs, words))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            sets = [runs_of(text.as_py(), words) for text in batch.column("text")]
            rarest = []
            for runs in sets:
                order = np.lexsort((runs, slots.value[slot_of(runs)]))
                # A linked text has at least percent of these runs.
                rarest.append(runs[order[:len(runs) + 1 - -(-percent * len(runs) // 100)]].view(np.int64)
                              if len(runs) else np.zeros(0, dtype=np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([xxhash.xxh3_128_digest(runs.tobytes()) for runs in sets]),
                 pa.array([len(runs) for runs in sets], pa.int64()), pa.array(rarest, pa.list_(pa.int64())),
                 pa.array([parities(runs) for runs in sets], pa.list_(pa.int64()))],
                names=["doc_id", "digest", "size", "rarest", "sketch"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, digest binary, size long, rarest array<long>, sketch array<long>")


def sets_of(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """``node`` and ``runs`` for the texts in ``wanted`` (``node``, ``digest``,
    ``first_id``), built again from the few texts that need them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in portions(whole, "text")):
            found = [runs_of(text.as_py(), words) for text in batch.column("text")]
            yield pa.record_batch({"own": pa.array([xxhash.xxh3_128_digest(runs.tobytes()) for runs in found]),
                                   "runs": pa.array([runs.view(np.int64) for runs in found], pa.list_(pa.int64()))})

    texts = docs.join(wanted.select("first_id"), F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    found = texts.select("text").mapInArrow(run, "own binary, runs array<long>")
    return wanted.join(found, F.col("digest") == F.col("own")).groupBy("node").agg(F.any_value("runs").alias("runs"))


def compared(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Add the ``distance`` of ``a`` and ``b``, and whether they are ``linked``."""
    a, b = (sets.toDF(side, f"runs_{side}") for side in "ab")
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    union = F.size("runs_a") + F.size("runs_b") - F.col("shared")
    return pairs.join(a, "a").join(b, "b").withColumn("shared", shared).select(
        *pairs.columns, (1 - F.col("shared") / union).alias("distance"),
        (100 * F.col("shared") >= percent * union).alias("linked"))


def may_link(size: Column, before: Column, other: Column, percent: int) -> Column:
    """Whether a text of ``size`` runs can be linked to one of ``other`` runs
    if they share none of its ``before`` rarest."""
    return (100 + percent) * (size - before) >= percent * (size + other)


def pairs_within(regions: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of nodes that share a region, are not known to be
    connected and can be linked."""
    a, b = regions.alias("a"), regions.alias("b")
    return a.join(b, (F.col("a.region") == F.col("b.region")) & (F.col("a.node") < F.col("b.node"))
                  & (F.col("a.group") != F.col("b.group"))
                  & may_link(F.col("a.size"), F.col("a.before"), F.col("b.size"), percent)
                  & may_link(F.col("b.size"), F.col("b.before"), F.col("a.size"), percent)) \
        .select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()


def by_sketch(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs whose sketches differ in more bits than the sets of
    linked texts can differ in runs."""
    a, b = (nodes.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"),
                         F.col("sketch").alias(f"sketch_{side}")) for side in "ab")
    differing = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                            F.lit(0), lambda total, n: total + n)
    return pairs.join(a, "a").join(b, "b").filter(
        (100 + percent) * differing <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select("a", "b")


def cut(regions: DataFrame, sets: DataFrame, percent: int, turn: int) -> tuple[DataFrame, DataFrame]:
    """Cut large ``regions`` by pivots. Returns the links found with pivots and
    the new regions, without the pivots: they have been compared with every
    node of theirs."""
    lane = F.pmod(F.xxhash64(F.lit(turn), "node"), F.lit(PIVOTS << turn))
    # Texts with few runs of their own lie in the middle of a region.
    rank = F.struct((F.col("before") / F.col("size")).alias("own"), F.xxhash64("node", F.lit(turn)).alias("rank"), "node")
    pivots = regions.groupBy("region", lane.alias("lane")).agg(F.min(rank)["node"].alias("pivot")) \
        .groupBy("region").agg(F.collect_list("pivot").alias("pivots"))
    own = ["region", "node", "size", "before"]
    met = written(regions.join(pivots, "region").select(*own, F.explode("pivots").alias("pivot"))
                  .withColumn("is_pivot", F.col("node") == F.col("pivot")), "pivot-pairs")
    pairs = met.filter("NOT is_pivot").select(F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b"))
    known = written(compared(pairs.distinct(), sets, percent), "pivot-distances")

    measured = met.join(known, (F.least("node", "pivot") == F.col("a")) & (F.greatest("node", "pivot") == F.col("b")), "left")
    near = F.struct("distance", "pivot")
    placed = measured.groupBy(*own).agg(
        F.max("is_pivot").alias("is_pivot"), F.min(near)["distance"].alias("home"), F.collect_list(near).alias("near")) \
        .filter("NOT is_pivot")
    # A little more than twice the link distance, for rounding.
    window = F.lit(2 * (1 - percent / 100) + 1e-9)
    cells = written(placed.select(*own, F.explode(F.filter(
        "near", lambda p: p["distance"] <= F.col("home") + window)).alias("cell"))
        .select(*own, F.col("cell.pivot").alias("pivot")), "cells")
    # Where cells overlap so much that comparing them is hardly less work than
    # comparing the whole region, it stays whole; it has lost its pivots.
    work = cells.groupBy("region", "pivot").agg(F.count("*").alias("n")) \
        .groupBy("region").agg(F.sum(F.col("n") * F.col("n")).alias("after"))
    whole = cells.groupBy("region").agg(F.count_distinct("node").alias("n")).join(work, "region") \
        .select("region", (2 * F.col("after") > F.col("n") * F.col("n")).alias("whole"))
    parted = cells.join(whole, "region").select(
        F.when(F.col("whole"), F.col("region")).otherwise(F.xxhash64("region", "pivot")).alias("region"), *own[1:])
    return known.filter("linked").select("a", "b"), parted.distinct()


def undecided(regions: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """What is left to compare: nodes that some node of their region can be
    linked to, in regions not yet connected. ``groups`` has the ``component``
    of each connected ``node``; it becomes the ``group``."""
    named = regions.join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left") \
        .select("region", "node", "size", "before", F.coalesce("component", "node").alias("group"))
    least = named.groupBy("region").agg(F.min("size").alias("least"))
    possible = named.join(least, "region").filter(may_link(
        F.col("size"), F.col("before"), F.greatest("least", F.col("size") * percent / 100), percent)).drop("least")
    mixed = possible.groupBy("region").agg(F.min("group").alias("low"), F.max("group").alias("high"),
                                           F.count("*").alias("members")).filter("low < high")
    return possible.join(mixed.select("region", "members"), "region")


def linked_groups(docs: DataFrame, nodes: DataFrame, words: int, percent: int, small: int, cut_small: int) -> DataFrame:
    """``node`` and ``component`` for every node with a link to another."""
    # Counting in place moves the runs, most of which only one text has, once.
    members = F.count("*").over(Window.partitionBy("region"))
    regions = written(nodes.select("node", "size", F.posexplode("rarest").alias("before", "region"))
                      .withColumn("members", members).filter("members > 1")
                      .withColumn("group", F.col("node")), "regions")
    pairs = written(by_sketch(pairs_within(regions.filter(F.col("members") <= small), percent), nodes, percent), "run-pairs")
    large = regions.filter(F.col("members") > small)
    # Whole sets are built only for the texts that will be compared.
    wanted = pairs.select(F.col("a").alias("of")).union(pairs.select("b")).union(large.select("node")).distinct()
    wanted = written(nodes.join(wanted, F.col("node") == F.col("of"), "left_semi").select("node", "digest", "first_id"), "wanted-sets")
    sets = written(sets_of(docs, wanted, words), "run-sets")
    links, turn = compared(pairs, sets, percent).filter("linked").select("a", "b"), 0
    while large.limit(1).count():
        found, parted = cut(large, sets, percent, turn)
        links = written(links.union(found), "run-links")
        left = written(undecided(parted, components(links), percent), "regions")
        pairs = by_sketch(pairs_within(left.filter(F.col("members") <= cut_small), percent), nodes, percent)
        links = links.union(compared(pairs, sets, percent).filter("linked").select("a", "b"))
        large, turn = left.filter(F.col("members") > cut_small), turn + 1
    return components(links)


def jaccard_groups(docs: DataFrame, words: int = 3, percent: int = 90,
                   small: int = SMALL_REGION, cut_small: int = CUT_REGION) -> DataFrame:
    """Group texts linked, directly or through others, by a similarity of at
    least ``percent`` between their sets of runs of ``words`` words.

    Returns for every row ``doc_id``, ``n_shingles`` (size of the set) and
    ``component_id``, the smallest ``doc_id`` of its group. ASCII capitals
    count as small letters. A text with fewer words is one run; a null text or
    one without words has none and is linked with nothing, so it is its own
    group. Rows with equal sets are always linked. A group whose rows all lack
    an id has a null ``component_id``. ``small`` and ``cut_small`` are the sizes
    of regions that are not cut (again); they do not change the result.
    """
    texts = text_of(docs)
    rows = written(summaries(texts, words, percent), "run-summaries")
    nodes = written(rows.filter("size > 0").groupBy("digest").agg(
        F.any_value("size").alias("size"), F.any_value("rarest").alias("rarest"), F.any_value("sketch").alias("sketch"),
        F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id()), "run-nodes")
    groups = linked_groups(texts, nodes, words, percent, small, cut_small)
    named = nodes.select("node", "digest", "first_id").join(groups.withColumnRenamed("node", "of"), F.col("node") == F.col("of"), "left") \
        .select("digest", "first_id", F.coalesce("component", "node").alias("component"))
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "component").select("digest", "component_id")
    return rows.join(named, "digest", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
