"""Ranking helpers that stay safe when one group holds a large share of rows.

``top_k_per_group`` ranks in two phases: each group is first split into
``salt_buckets`` sub-groups by a hash of a unique column, every sub-group
keeps only its own best ``k`` rows, and the final ranking runs over at most
``salt_buckets * k`` rows per group. A hot group therefore never lands whole
in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group_cols: Sequence[str],
                    order_cols: Sequence[Column], k: int, unique_col: str,
                    rank_col: str = "rank", salt_buckets: int = 64) -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order_cols`` order.

    ``order_cols`` must end in a unique tie-breaker so the ranking is total.
    """
    salt = F.pmod(F.xxhash64(F.col(unique_col)), F.lit(salt_buckets))
    salted = df.withColumn("_salt", salt)
    w_local = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    local = (salted.withColumn("_local_rank", F.row_number().over(w_local))
             .filter(F.col("_local_rank") <= k)
             .drop("_local_rank", "_salt"))
    w_final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (local.withColumn(rank_col, F.row_number().over(w_final))
            .filter(F.col(rank_col) <= k))
