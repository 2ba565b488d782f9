"""As-of join: each left row takes the latest right row at or before its time.

Spark has no as-of join operator. This one is a forward fill over the union
of both sides, cut into time blocks so that it stays parallel:

1. Inside each block, a running ``last(right, ignorenulls)`` over the union
   (right rows first at equal times) finds the latest right row of the same
   block at or before each left row.
2. Left rows with no right row earlier in their block take the last right row
   of the nearest earlier block. That carry is computed from one summary row
   per block, a table bounded by the time span rather than the row count.

Neither side is broadcast, and no task sees more than one block of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowmill.operators.ordered import time_block


def asof_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str,
              right_columns: Sequence[str], block_ms: int = 3_600_000, name: str = "__match",
              keys: Sequence[str] = ()) -> DataFrame:
    """``left`` with ``right_columns`` of the latest ``right`` row whose time is at most the left time.

    With ``keys``, only right rows with equal, non-null key columns match.
    Left rows without such a row get nulls. Every left row is kept, once.
    """
    keys = list(keys)
    for k in keys:
        right = right.where(F.col(k).isNotNull())
    payload = F.struct(*[F.col(c).alias(c) for c in right_columns])
    r = right.select(*keys, time_block(right_time, block_ms).alias("__blk"),
                     F.col(right_time).cast("bigint").alias("__t"), F.lit(0).alias("__side"), payload.alias(name))
    left_cols = left.columns
    l_ = left.select(*keys, time_block(left_time, block_ms).alias("__blk"),
                     F.col(left_time).cast("bigint").alias("__t"), F.lit(1).alias("__side"),
                     F.lit(None).cast(r.schema[name].dataType).alias(name),
                     F.struct(*[F.col(c) for c in left_cols]).alias("__left"))
    r = r.withColumn("__left", F.lit(None).cast(l_.schema["__left"].dataType))
    both = l_.unionByName(r)

    in_block = Window.partitionBy(*keys, "__blk").orderBy("__t", "__side").rowsBetween(Window.unboundedPreceding, 0)
    filled = both.withColumn("__in", F.last(name, ignorenulls=True).over(in_block)).where(F.col("__side") == 1)

    last_per_block = right.groupBy(*keys, time_block(right_time, block_ms).alias("__blk")).agg(
        F.max_by(payload, F.col(right_time)).alias("__last"))
    blocks = left.select(*keys, time_block(left_time, block_ms).alias("__blk")).distinct() \
        .join(last_per_block, [*keys, "__blk"], "full")
    earlier = Window.partitionBy(*keys).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(*keys, "__blk", F.last("__last", ignorenulls=True).over(earlier).alias("__carry"))

    out = filled.join(carry, [*keys, "__blk"], "left").withColumn(name, F.coalesce(F.col("__in"), F.col("__carry")))
    return out.select(*[F.col("__left").getField(c).alias(c) for c in left_cols],
                      *[F.col(name).getField(c).alias(c) for c in right_columns])
