"""Tables that batches add to, kept in few layers.

Each batch writes its own rows as a new layer. Once as many layers of a level
have come together as ``FAN``, the batch that completes them writes all their
rows as one layer of the next level instead. So a reader meets at most
``FAN - 1`` layers of each level, few after any number of batches, and a row is
written again only once for each level.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN = 4


def level_of(path: str) -> int:
    found = re.search(r"_level([0-9]+)(\.parquet)?/?$", path)
    return int(found[1]) if found else 0


def layer_name(name: str, level: int) -> str:
    return f"{name}_level{level}.parquet" if level else f"{name}.parquet"


def plan_merge(layers: Sequence[str]) -> tuple[tuple[str, ...], tuple[str, ...], int]:
    """What a new batch does with the ``layers`` so far, oldest first: which
    stay, which it takes into its own layer, and that layer's level."""
    kept, taken, level = list(layers), [], 0
    while len(kept) >= FAN - 1 and all(level_of(path) == level for path in kept[1 - FAN:]):
        taken = kept[1 - FAN:] + taken
        kept = kept[:1 - FAN]
        level += 1
    return tuple(kept), tuple(taken), level


def newest_rows(layers: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """The rows of the last of ``layers`` that has their key. A key that
    repeats within a layer keeps all its rows."""
    if len(layers) == 1:
        return layers[0]
    rows = layers[0].withColumn("_layer", F.lit(0))
    for i, layer in enumerate(layers[1:], 1):
        rows = rows.unionByName(layer.withColumn("_layer", F.lit(i)))
    last = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(F.max("_layer").alias("_last"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return rows.join(last, [*same, F.col("_layer") == F.col("_last")], "left_semi").drop("_layer")
