"""Order-dependent operators that stay parallel on skewed keys.

A plain ``Window.partitionBy(key).orderBy(t)`` puts every row of a key in one
task, and a window without ``partitionBy`` puts the whole table in one task.
These operators split each key's ordered rows into *blocks* (a column that
never decreases along the order, typically a time bucket), compute per-block
summaries with a partial aggregation, combine the summaries of earlier blocks
(one small row per block), and finish inside each block. The result equals
the one-window answer exactly, while no task sees more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLOCK = "__block"


def _block_offsets(df: DataFrame, keys: Sequence[str], summary: Column, name: str) -> DataFrame:
    """Per key and block, the sum of ``summary`` over all earlier blocks of the key."""
    per_block = df.groupBy(*keys, _BLOCK).agg(summary.alias("__part"))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    return per_block.select(*keys, _BLOCK, F.coalesce(F.sum("__part").over(earlier), F.lit(0)).alias(name))


def add_positions(df: DataFrame, order: Sequence[Column | str], block: Column,
                  keys: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` numbering rows within ``keys`` in ``order``.

    ``block`` must not decrease along ``order`` within a key (for example the
    hour of the first order column). Rows equal in ``order`` get consecutive
    numbers in an unspecified order among themselves.
    """
    b = df.withColumn(_BLOCK, block)
    offsets = _block_offsets(b, keys, F.count(F.lit(1)), "__offset")
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    return (b.join(offsets, [*keys, _BLOCK])
            .withColumn(name, (F.row_number().over(inside) + F.col("__offset")).cast("bigint"))
            .drop(_BLOCK, "__offset"))


def add_running_sum(df: DataFrame, value: str, order: Sequence[Column | str], block: Column,
                    keys: Sequence[str] = (), name: str = "running_total") -> DataFrame:
    """Add ``name``: the sum of ``value`` over the key's rows up to and including this one."""
    b = df.withColumn(_BLOCK, block)
    offsets = _block_offsets(b, keys, F.sum(value), "__offset")
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (b.join(offsets, [*keys, _BLOCK])
            .withColumn(name, (F.sum(value).over(inside) + F.col("__offset")).cast("bigint"))
            .drop(_BLOCK, "__offset"))


def add_previous(df: DataFrame, columns: Sequence[str], order: Sequence[str], block: Column,
                 keys: Sequence[str] = (), prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each of ``columns``: the value on the key's previous row in ``order``.

    The first row of a key gets nulls. Within a block this is ``lag``; the
    first row of a block takes the last row of the key's previous non-empty
    block, found from one summary row per block.
    """
    b = df.withColumn(_BLOCK, block)
    row = F.struct(*[F.col(c).alias(c) for c in columns])
    sort_key = F.struct(*[F.col(c) for c in order])
    last_in_block = b.groupBy(*keys, _BLOCK).agg(F.max_by(row, sort_key).alias("__last"))
    by_block = Window.partitionBy(*keys).orderBy(_BLOCK)
    carried = last_in_block.select(*keys, _BLOCK, F.lag("__last").over(by_block).alias("__carry"))
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    out = b.join(carried, [*keys, _BLOCK]).withColumn("__first", F.row_number().over(inside) == 1)
    for c in columns:
        out = out.withColumn(prefix + c, F.when(F.col("__first"), F.col("__carry").getField(c))
                             .otherwise(F.lag(c).over(inside)))
    return out.drop(_BLOCK, "__carry", "__first")


def time_block(ms: Column | str, size_ms: int = 3_600_000) -> Column:
    """A block column for rows ordered by a millisecond time: the ``size_ms`` bucket."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.floor(c / F.lit(size_ms)).cast("bigint")


def quantile_block(df: DataFrame, column: str, blocks: int = 64, rel_error: float = 0.001) -> Column:
    """A block column for rows ordered by numeric ``column``, from approximate quantiles.

    The boundaries are a list of at most ``blocks`` numbers, so what reaches
    the driver is bounded whatever the table size. Nulls form block -1, which
    sorts first, as nulls do in ascending order.
    """
    probs = [i / blocks for i in range(1, blocks)]
    bounds = sorted(set(b for b in df.approxQuantile(column, probs, rel_error) if b is not None))
    c = F.col(column)
    expr = F.lit(len(bounds))
    for i in range(len(bounds) - 1, -1, -1):
        expr = F.when(c < F.lit(bounds[i]), F.lit(i)).otherwise(expr)
    return F.when(c.isNull(), F.lit(-1)).otherwise(expr)


def add_running_max_before(df: DataFrame, value: str, order: Sequence[Column | str], block: Column,
                           keys: Sequence[str] = (), name: str = "max_before") -> DataFrame:
    """Add ``name``: the largest ``value`` among the key's rows strictly before this one in ``order``.

    Null for the first row. Earlier blocks contribute one maximum each;
    inside a block a running window supplies the rest.
    """
    b = df.withColumn(_BLOCK, block)
    per_block = b.groupBy(*keys, _BLOCK).agg(F.max(value).alias("__part"))
    earlier = Window.partitionBy(*keys).orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, _BLOCK, F.max("__part").over(earlier).alias("__carry"))
    inside = Window.partitionBy(*keys, _BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (b.join(carry, [*keys, _BLOCK])
            .withColumn(name, F.greatest(F.max(value).over(inside), F.col("__carry")))
            .drop(_BLOCK, "__carry"))


RANGE_BLOCK = "range_block"


def with_range_blocks(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned on ``order`` with the partition number as ``range_block``.

    Range bounds come from a sample, so blocks hold similar row counts
    whatever the value distribution; rows equal in ``order`` share a block.
    The result is checkpointed so that every later use sees the same
    blocks. Pass ``F.col(RANGE_BLOCK)`` as the block of :func:`add_positions`
    to number a whole table in order without a single-task window.
    """
    from flowmill.session import cut_lineage

    n = partitions or max(1, df.sparkSession.sparkContext.defaultParallelism * 4)
    return cut_lineage(df.repartitionByRange(n, *order).withColumn(RANGE_BLOCK, F.spark_partition_id()))
