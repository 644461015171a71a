"""Connected components of a large graph by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.corpus import written


def components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in ``links`` (``a``,
    ``b``; direction does not matter). Nodes are linked, directly or through
    others, exactly when they have the same ``component``, one of them.

    Each round lets every node join the neighbour that comes first in an order
    drawn anew, itself included, and keeps the links between the nodes joined.
    A dense group shrinks to few nodes at once and a chain by about half. It
    ends when no link is left.

    Nodes and links grow with the graph, so their joins ask for a merge: Spark
    would collect on the driver, to broadcast, any table whose files are small,
    and there it takes several times their size.
    """
    left = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .filter(F.col("a") != F.col("b")).distinct(), "links")
    labels = left.select(F.col("a").alias("node")).union(left.select("b")).distinct() \
        .withColumn("component", F.col("node"))
    turn = 0
    while left.limit(1).count():
        turn += 1
        rank = F.struct(F.xxhash64(F.lit(turn), "to").alias("rank"), "to")
        ways = left.select("a", F.col("b").alias("to")).union(left.select("b", F.col("a").alias("to")))
        first = ways.groupBy(F.col("a").alias("old")).agg(F.min(rank).alias("first"))
        own = F.struct(F.xxhash64(F.lit(turn), "old").alias("rank"), F.col("old").alias("to"))
        joined = written(first.select("old", F.least("first", own)["to"].alias("new")), "joined")
        labels = written(labels.join(joined.hint("merge"), F.col("component") == F.col("old"), "left")
                         .select("node", F.coalesce("new", "component").alias("component")), "labels")
        a, b = (joined.toDF(f"old_{side}", f"new_{side}").hint("merge") for side in "ab")
        moved = left.join(a, F.col("a") == F.col("old_a")).join(b, F.col("b") == F.col("old_b"))
        left = written(moved.filter(F.col("new_a") != F.col("new_b"))
                       .select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
                       .distinct(), "links")
    return labels
