"""Running totals that stay parallel when one key holds most of the rows.

A plain ``sum().over(Window.partitionBy(key).orderBy(...))`` sends every row
of a key to one task. Here the rows of each key are cut into ordered
*buckets* (any column that never decreases along the order, such as the hour
of a timestamp or a range of sequence numbers): each bucket is summed on its
own, the bucket totals of a key - one row per bucket, so few - are turned
into offsets, and each row adds its bucket's offset to its local running sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, key_cols: Sequence[str],
                   order_cols: Sequence[Column | str], bucket: Column,
                   values: Mapping[str, Column], inclusive: bool = True,
                   agg: str = "sum") -> DataFrame:
    """Add one running-aggregate column per entry of ``values``.

    Each output is the sum (or, with ``agg="max"`` or ``"min"``, the extreme) of its value
    over the rows of the same key that come earlier in ``order_cols`` order
    (and the row itself when ``inclusive``). ``bucket`` must be
    non-decreasing along that order within a key. Sums of no rows are 0 (of
    the value's type); extremes of no rows are null. An empty ``key_cols``
    runs one ordered scan over the whole frame, still split by bucket.
    """
    fn = {"sum": F.sum, "max": F.max, "min": F.min}[agg]
    keys = list(key_cols)
    staged = df.withColumn("_bucket", bucket)
    for name, value in values.items():
        staged = staged.withColumn(f"_v_{name}", value)
    end = 0 if inclusive else -1
    # One column that is never null, so that the join below finds the rows
    # where the window left them.
    staged = staged.withColumn("_part", F.struct(*keys, "_bucket"))
    w_local = (Window.partitionBy("_part").orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, end))
    local = staged
    for name in values:
        local = local.withColumn(f"_loc_{name}", fn(f"_v_{name}").over(w_local))

    totals = staged.groupBy(*keys, "_bucket").agg(
        *[fn(f"_v_{name}").alias(f"_tot_{name}") for name in values])
    w_prev = (Window.partitionBy(*keys).orderBy(F.col("_bucket").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        F.struct(*keys, "_bucket").alias("_of_part"),
        *[fn(f"_tot_{name}").over(w_prev).alias(f"_off_{name}") for name in values])

    joined = local.join(offsets, F.col("_part") == F.col("_of_part"), "left")
    out_cols = [F.col(c) for c in df.columns]
    for name in values:
        off, loc = F.col(f"_off_{name}"), F.col(f"_loc_{name}")
        if agg == "sum":
            zero = F.lit(0).cast(local.schema[f"_v_{name}"].dataType)
            total = F.coalesce(off, zero) + F.coalesce(loc, zero)
        else:
            total = (F.greatest if agg == "max" else F.least)(off, loc)
        out_cols.append(total.alias(name))
    return joined.select(*out_cols)
