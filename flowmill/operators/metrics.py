"""Model evaluation metrics as distributed aggregations.

Metrics are computed from sums over the scored table, so the scored rows
never leave the executors; only a handful of numbers reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowmill.operators.ordered import RANGE_BLOCK, add_running_sum, with_range_blocks


def exact_auc(df: DataFrame, score: str, positive: F.Column) -> DataFrame:
    """Area under the ROC curve of ``score`` for the rows where ``positive`` holds.

    The probability that a random positive row scores higher than a random
    negative one, ties counting one half, over all rows with no binning.
    Rows are counted per distinct score, and a running sum over ranges of
    scores gives the negatives below each, so the work stays distributed however many distinct scores
    there are. One row: ``auc, positives, negatives`` (``auc`` null when a
    class is empty).
    """
    per_score = (df.select(F.col(score).alias("__s"), positive.cast("boolean").alias("__p"))
                 .groupBy("__s").agg(F.count(F.when(F.col("__p"), F.lit(1))).alias("__pos"),
                                     F.count(F.when(~F.col("__p"), F.lit(1))).alias("__neg")))
    running = add_running_sum(with_range_blocks(per_score, ["__s"]), "__neg", ["__s"], F.col(RANGE_BLOCK), name="__neg_upto")
    below = F.col("__neg_upto") - F.col("__neg")
    totals = running.agg(
        F.sum(F.col("__pos") * (below + F.col("__neg") * 0.5)).alias("__num"),
        F.sum("__pos").cast("bigint").alias("positives"), F.sum("__neg").cast("bigint").alias("negatives"))
    return totals.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("__num") / (F.col("positives") * F.col("negatives"))).alias("auc"),
        F.coalesce("positives", F.lit(0)).alias("positives"), F.coalesce("negatives", F.lit(0)).alias("negatives"))


def regression_metrics(df: DataFrame, prediction: str, label: str) -> DataFrame:
    """MSE, MAE, RMSE, R² (``1 - SSE/SST``) and explained variance of ``prediction`` against ``label``.

    Explained variance is ``mean((prediction - mean(label))²)``. The label
    mean comes from a first aggregation; the second pass uses it as a
    constant, so both passes are plain partial aggregations.
    """
    p, y = F.col(prediction).cast("double"), F.col(label).cast("double")
    scored = df.where(p.isNotNull() & y.isNotNull())
    first = scored.agg(F.avg(y).alias("m"), F.count(F.lit(1)).alias("n")).collect()[0]
    mean = first["m"] if first["m"] is not None else 0.0
    sums = scored.agg(F.sum((p - y) ** 2).alias("sse"), F.sum(F.abs(p - y)).alias("sae"),
                      F.sum((y - F.lit(mean)) ** 2).alias("sst"), F.sum((p - F.lit(mean)) ** 2).alias("ssr"),
                      F.count(F.lit(1)).alias("rows"))
    n = F.col("rows")
    return sums.select((F.col("sse") / n).alias("mse"), (F.col("sae") / n).alias("mae"),
                       F.sqrt(F.col("sse") / n).alias("rmse"), (1 - F.col("sse") / F.col("sst")).alias("r2"),
                       (F.col("ssr") / n).alias("explained_variance"), n.alias("rows"))


def error_rate(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Share of rows whose prediction differs from the label, and the row count."""
    wrong = (F.col(label) != F.col(prediction)).cast("double")
    return df.agg(F.avg(wrong).alias("error_rate"), F.count(F.lit(1)).alias("rows"))
