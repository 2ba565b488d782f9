"""File and in-memory sources: rows, text lines, headerless CSV, and their stream forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str, partitions: int | None = None) -> DataFrame:
    """Distribute in-memory rows (small, driver-side data) as a table of ``schema``."""
    df = spark.createDataFrame(list(rows), schema)
    return df.repartition(partitions) if partitions else df


def read_text_lines(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """One ``value`` row per line of the text files under ``path``."""
    return spark.read.option("wholetext", str(whole_files).lower()).text(path)


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def read_headerless_csv(spark: SparkSession, path: str, names: Sequence[str], sep: str = ",",
                        mode: str = "PERMISSIVE") -> DataFrame:
    """Headerless delimited files as string columns named by position (no schema inference)."""
    return spark.read.schema(text_schema(names)).option("header", "false").option("sep", sep) \
        .option("mode", mode).csv(path)


def text_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files under ``path`` as a stream of ``value`` lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def keyed_sequence(spark: SparkSession, count: int, keys: int) -> DataFrame:
    """``count`` rows ``(id, key, value)``: ids from 0, keys cycling ``1..keys``, value 1 (a load source)."""
    return spark.range(count).select("id", (F.col("id") % keys + 1).alias("key"),
                                     F.lit(1).cast("bigint").alias("value"))


def keyed_sequence_stream(spark: SparkSession, rows_per_batch: int, keys: int) -> DataFrame:
    """The same sequence as a resumable stream; the ``rate-micro-batch`` source keeps its position in the checkpoint."""
    stream = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch)).load()
    return stream.select(F.col("value").alias("id"), (F.col("value") % keys + 1).alias("key"),
                         F.lit(1).cast("bigint").alias("value"))
