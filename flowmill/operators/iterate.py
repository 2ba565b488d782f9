"""Bounded iteration per row, as a fold inside the JVM.

A stream loop that feeds rows back until they meet a condition becomes, on
Spark, a fold over ``sequence(1, max_steps)`` with Spark's ``aggregate``
higher-order function: each row iterates independently, in parallel, and a
row that has finished stops changing. ``max_steps`` bounds rows that would
never leave the loop, and ``converged`` says which ones finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def iterate_pairs(df: DataFrame, a: str, b: str, bound: float = 100, max_steps: int = 1000) -> DataFrame:
    """Apply ``(x, y) -> (y, x + y)`` from ``(a, b)`` until ``x`` or ``y`` is at least ``bound``.

    The step always runs at least once. Adds ``steps`` (int) and
    ``converged`` (false when ``max_steps`` ran out first). Values are
    doubles inside the fold, so diverging rows cannot overflow.
    """
    init = F.struct(F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"),
                    F.lit(0).alias("steps"), F.lit(False).alias("done"))

    def step(acc, _):
        x, y, n, done = acc.getField("x"), acc.getField("y"), acc.getField("steps"), acc.getField("done")
        nx, ny = y, x + y
        return F.when(done, acc).otherwise(F.struct(
            nx.alias("x"), ny.alias("y"), (n + 1).alias("steps"),
            ((nx >= F.lit(bound)) | (ny >= F.lit(bound))).alias("done")))

    walked = F.aggregate(F.sequence(F.lit(1), F.lit(max_steps)), init, step)
    return df.withColumn("__w", walked).select(
        "*", F.col("__w.steps").cast("int").alias("steps"), F.col("__w.done").alias("converged")).drop("__w")
