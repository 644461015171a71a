"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order, gone through as
often as documents may repeat. A document's virtual finish time is the words
of its source up to and with it, divided by the source's target. All queues
are then merged by finish time and cut where the total budget is spent, so
each source has had its share at any point of the merged order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.corpus import word_count, written
from farebox.plans.prefix import running_totals

# Ordered slices that running sums are cut into, so that no source, however
# large, and no merged order is summed by one task.
SLICES = 1024


def source_targets(sizes: DataFrame, share: float, repeats: int) -> DataFrame:
    """Add ``target`` to a table of ``source``, ``source_size`` and ``weight``.

    The budget, ``share`` times all sizes, is dealt out by weight. No target
    is above ``repeats`` times its source's size; what is left over goes to
    the others by weight. The table has a row for each source, since someone
    has set its weight, so its running sums are small.
    """
    cap = F.col("source_size") * F.lit(float(repeats))
    by_need = Window.orderBy(cap / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    earlier = by_need.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    budget = F.sum("source_size").over(Window.partitionBy(F.lit(0))) * F.lit(float(share))
    # In this order the full sources come first. The level is what each unit
    # of weight gets once all sources before are full.
    level = (budget - F.coalesce(F.sum(cap).over(earlier), F.lit(0.0))) / F.sum("weight").over(rest)
    full = cap <= level * F.col("weight")
    leveled = sizes.withColumn("full", full).withColumn("level", level)
    # The first source that is not full gives the level of all that follow.
    water = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "level"))) \
        .over(Window.partitionBy(F.lit(0)))["level"]
    return leveled.select("source", "source_size", "weight", F.when(F.col("full"), cap)
                          .otherwise(water * F.col("weight")).alias("target"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give sources, in code point order and null last, ``weights`` in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    table = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("weight", F.get(table, place % len(weights)))


def mix(docs: DataFrame, weights=cyclic_weights, share: float = 1.5, repeats: int = 2,
        seed: int = 17) -> DataFrame:
    """Choose how often each row of ``docs`` enters the mix.

    ``weights`` adds a positive ``weight`` to a table of ``source`` and
    ``source_size``. Returns ``doc_id``, ``source``, ``size`` (words),
    ``source_size``, ``target`` and ``copies`` (0 to ``repeats``). Null is a
    source of its own. Empty texts have size 0 and cost nothing: they enter
    when their turn comes. The shuffle depends only on ``seed``, the id and the
    text, so reruns agree; equal rows are told apart by their number.
    """
    rows = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"))
    # Equal rows share all that orders them, so they are counted, not sorted.
    rows = written(rows.groupBy("doc_id", "source", "size", "shuffled")
                   .agg(F.count("*").alias("alike")), "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum(F.col("size") * F.col("alike")).alias("source_size"))
    targets = written(source_targets(weights(sizes), share, repeats), "mix-targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    known = targets.select(F.col("source").alias("of"), "source_size", "target")
    queued = (rows.join(known, F.col("source").eqNullSafe(F.col("of"))).drop("of")
              .withColumn("alike_no", F.explode(F.expr("sequence(1L, alike)")))
              .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))))
    part = F.shiftrightunsigned(F.col("shuffled"), 64 - SLICES.bit_length() + 1)
    queued = running_totals(queued, ["source"], ["pass", part, "shuffled", "doc_id", "alike_no"],
                            F.col("pass") * SLICES + part, {"spent": F.col("size")})
    finish = F.when(F.col("target") > 0, F.col("spent") / F.col("target")).otherwise(F.lit(0.0))
    queued = written(queued.withColumn("finish", finish), "mix-queues")
    merged = running_totals(queued, [], ["finish", "shuffled", "doc_id", "alike_no", "pass"],
                            F.floor(F.col("finish") * SLICES), {"total": F.col("size")})
    taken = F.when(F.col("total") <= F.lit(budget + 0.5), 1).otherwise(0)
    return (merged.groupBy("doc_id", "source", "size", "shuffled", "alike_no", "source_size", "target")
            .agg(F.sum(taken).alias("copies")).drop("shuffled", "alike_no"))
