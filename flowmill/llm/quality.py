"""Quality rules: fixed limits on text statistics, then robust multivariate outliers.

Every text gets word, symbol, repeated-line and repeated-phrase counts. Texts
that break a fixed limit fail at once. The others are judged against texts of
the same language and source: a minimum-covariance-determinant estimate gives
the centre and spread of the well-behaved majority, and texts whose vector of
transformed statistics lies too far away by Mahalanobis distance are rejected.

The estimate is refined over all rows. Each refinement keeps the share
``support`` of each group that lies closest to the current centre and takes
mean and covariance from sums over it, so a group of any size is aggregated
before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from flowmill.llm.tables import free_name, map_arrow
from flowmill.llm.textblocks import TextBlock, covered, find_words, in_text_repeats, per_text, text_blocks
from flowmill.session import cut_lineage, read_table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]

#: Smallest standard deviation each feature is credited with, in the order of ``_features``. Most texts
#: have no symbols and no repeated lines at all, so their measured spread can be zero.
FLOORS = [0.5, 0.5, 0.04, 0.5, 0.1, 0.15, 0.15]


def _flags(characters: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters)] = True
    return table


_SYMBOLS = _flags(b"#*$%&|<>")
_CAPITALS = _flags(bytes(range(ord("A"), ord("Z") + 1)))
_MARKS = _flags(b"!?;:=\"'()[]{}/\\@^_~`+")
_SPACES = _flags(b" \t\n\x0b\x0c\r")
_LATER_BYTES = _flags(bytes(range(0x80, 0xC0)))


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(lines) == 1:
        return 0
    lines = [line for line in lines if line and not line.isspace()]
    return len(lines) - len(set(lines))


def count_text(block: TextBlock) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` for every text of a block."""
    words = find_words(block)
    data, offsets, size = block.data, block.offsets, len(block)

    def sums(flags: np.ndarray) -> np.ndarray:
        before = np.concatenate([[0], np.cumsum(flags)])
        return before[offsets[1:]] - before[offsets[:-1]]

    first, hashes = words.windows(3)
    repeated, _ = in_text_repeats(words.docs[first], hashes)
    starts = first[repeated]
    in_repeat = covered(len(words.starts), starts, starts + 3)
    raw = data.tobytes()
    return {
        "n_words": words.counts,
        "word_chars": sums(~(_SPACES | _LATER_BYTES)[data]),
        "n_symbols": sums(_SYMBOLS[data]),
        "n_dup_lines": np.array([_repeated_lines(raw[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], dtype=np.int64),
        "n_repeat_words": per_text(in_repeat, words.docs, size),
        "n_capitals": sums(_CAPITALS[data]),
        "n_marks": sums(_MARKS[data]),
    }


def with_counts(docs: DataFrame, column: str, text: str = "text") -> DataFrame:
    """``docs`` with a struct column of the counts in ``COUNTS``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, text):
            counts = count_text(block)
            struct = pa.StructArray.from_arrays([pa.array(counts[c], pa.int64()) for c in COUNTS], names=COUNTS)
            yield pa.RecordBatch.from_arrays([*rows.columns, struct], names=[*rows.schema.names, column])

    kind = f"struct<{', '.join(f'{c}: bigint' for c in COUNTS)}>"
    return map_arrow(docs, count, docs.withColumn(column, F.lit(None).cast(kind)).schema)


def _features(c: Column) -> Column:
    words = F.greatest(c["n_words"], F.lit(1)).cast("double")
    return F.array(
        F.log1p(c["n_words"].cast("double")), c["word_chars"] / words, F.sqrt(c["n_symbols"] / words),
            F.log1p(c["n_dup_lines"].cast("double")), c["n_repeat_words"] / words,
            F.sqrt(c["n_capitals"] / words), F.sqrt(c["n_marks"] / words))


def base_failed(c: Column, min_words: int = 50, max_repeat_percent: int = 50) -> Column:
    """Too few words, or too many of them in repeated phrases."""
    return (c["n_words"] < min_words) | (100 * c["n_repeat_words"] > max_repeat_percent * c["n_words"])


@F.pandas_udf(DoubleType())
def _distance(x: pd.Series, centre: pd.Series, inverse: pd.Series) -> pd.Series:
    """Squared Mahalanobis distance of feature vectors from their groups' centres; null without a group."""
    known = centre.notna()
    out = pd.Series(np.nan, index=x.index)
    if known.any():
        away = np.stack(x[known]) - np.stack(centre[known])
        size = away.shape[1]
        out[known] = np.einsum("ni,nij,nj->n", away, np.stack(inverse[known]).reshape(-1, size, size), away)
    return out


def _moments(rows: DataFrame) -> DataFrame:
    """Mean and inverse covariance of ``x`` by ``group``, from sums taken before the shuffle."""
    size = len(FLOORS)

    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, part in frame.groupby("group"):
                x = np.column_stack([np.ones(len(part)), np.stack(part["x"])])
                yield pd.DataFrame({"group": group, "place": range((size + 1) ** 2), "value": (x.T @ x).ravel()})

    @F.pandas_udf("struct<centre: array<double>, inverse: array<double>>")
    def solve(sums: pd.Series) -> pd.DataFrame:
        found = []
        for values in sums:
            full = np.array([v["value"] for v in values]).reshape(size + 1, size + 1)
            mean = full[0, 1:] / full[0, 0]
            spread = full[1:, 1:] / full[0, 0] - np.outer(mean, mean) + np.diag(np.square(FLOORS))
            found.append((mean, np.linalg.inv(spread).ravel()))
        return pd.DataFrame(found, columns=["centre", "inverse"])

    sums = (rows.select("group", "x").mapInPandas(add_up, "group string, place int, value double")
            .groupBy("group", "place").agg(F.sum("value").alias("value"))
            .groupBy("group").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("sums")))
    return sums.select("group", solve("sums").alias("fit")).select("group", "fit.*")


def fit_groups(rows: DataFrame, steps: int = 3, support: float = 0.6) -> DataFrame:
    """Minimum-covariance-determinant estimates (``centre``, ``inverse``) of the vectors ``x`` by ``group``.

    The start is the coordinate-wise median with the floors as spread. Each
    step keeps the closest ``support`` of every group.
    """
    start = np.linalg.inv(np.diag(np.square(FLOORS))).ravel().tolist()
    medians = [F.percentile_approx(F.col("x")[i], 0.5, 1000) for i in range(len(FLOORS))]
    found = rows.groupBy("group").agg(F.array(*medians).alias("centre")).withColumn("inverse", F.lit(start))
    for step in range(steps):
        found = cut_lineage(found.coalesce(1), f"robust-fit-{step}")
        near = rows.join(found, "group").select("group", "x", _distance("x", "centre", "inverse").alias("distance"))
        limits = near.groupBy("group").agg(F.percentile_approx("distance", support, 1000).alias("limit"))
        limits = cut_lineage(limits.coalesce(1), f"robust-limits-{step}")
        found = _moments(near.join(limits, "group").where("distance <= limit"))
    return found


def judge(docs: DataFrame, counts: str, max_distance: float = 12.0, min_rows: int = 150,
          verdict: str = "kept") -> DataFrame:
    """``docs`` with a boolean column ``verdict``: false for texts that the rules reject.

    ``counts`` names the column made by ``with_counts``; ``docs`` also has
    ``lang`` and ``source``, either of which may be null, a value of its own.
    Texts that break the fixed limits take no part in the estimates. A language
    and source with fewer than ``min_rows`` texts is judged with its whole
    language, and a language with fewer with all texts.
    """
    own, language = F.to_json(F.array("lang", "source")), F.to_json(F.array("lang"))
    rows = cut_lineage(docs.where(~base_failed(F.col(counts))).select(
        own.alias("own"), language.alias("language"), _features(F.col(counts)).alias("x")), "text-statistics")
    groups = (rows.groupBy("own", "language").count()
              .withColumn("in_language", F.sum("count").over(Window.partitionBy("language")))
              .select("own", F.when(F.col("count") >= min_rows, F.col("own"))
                      .when(F.col("in_language") >= min_rows, F.col("language")).otherwise("all").alias("group")))
    groups = cut_lineage(groups.coalesce(1), "text-groups")
    fits = fit_groups(rows.join(groups, "own").select("group", "x"))
    limits = cut_lineage(groups.join(fits, "group").select("own", F.struct("centre", "inverse").alias("fit"))
                         .coalesce(1), "text-limits")
    key, fit = free_name(docs, "own"), free_name(docs, "fit")
    judged = docs.withColumn(key, own).join(limits.select(F.col("own").alias(key), F.col("fit").alias(fit)), key, "left")
    far = _distance(_features(F.col(counts)), F.col(fit)["centre"], F.col(fit)["inverse"]) > max_distance ** 2
    return judged.withColumn(verdict, ~base_failed(F.col(counts)) & ~F.coalesce(far, F.lit(False))).drop(key, fit)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``; a null text counts as an empty one and fails."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    counted = cut_lineage(with_counts(docs, "counts").drop("text"), "text-counts")
    return judge(counted, "counts").select(
        "doc_id", *[F.col("counts")[c].alias(c) for c in COUNTS],
        base_failed(F.col("counts")).alias("base_failed"), "kept")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules, columns unchanged."""
    counts = free_name(docs, "counts")
    counted = with_counts(docs, counts)
    verdict = free_name(counted, "kept")
    return judge(counted, counts, verdict=verdict).where(F.col(verdict)).select(*docs.columns)
