"""Structured Streaming building blocks: sources, keyed running state, and sinks.

* :func:`table_stream` reads a folder's Parquet table as a file stream.
* :func:`running_counts_stream` keeps a running count per key in Spark's
  state store (``applyInPandasWithState``) and emits one row per input row.
* :func:`write_updates` / :func:`read_latest` run an update-mode query
  through ``foreachBatch`` with one output folder per batch id and attempt.
  A batch replayed after a restart writes the same rows again under a new
  attempt, and the reader keeps one newest row per key, so nothing is lost
  or counted twice and no earlier output is ever deleted.
* :func:`run_available` runs a query over everything available, then stops.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from flowmill.operators.relational import expand_range


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (and files added to it later) as a file stream.

    A table stored as a directory of part files is streamed from that
    directory; a table stored as a single file is picked out of ``folder``
    by its file name.
    """
    path = f"{folder}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def folder_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file of a folder (and files added later) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish, raising its error if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _count_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        yield pdf.groupby("key", dropna=False, sort=False).size().rename("added").reset_index()


def _next_numbers(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    seen = int(state.get[0]) if state.exists else 0
    last = seen + sum(int(pdf["added"].sum()) for pdf in batches)
    state.update((last,))
    yield pd.DataFrame({"key": [key[0]], "first": [seen + 1], "last": [last]})


def running_counts_stream(stream: DataFrame, key: str) -> DataFrame:
    """For every input row, ``(key, n)`` with ``n`` the key's running count including it.

    The count per key lives in the state store, so it survives restarts
    from the checkpoint. Rows are counted by Arrow batch before they reach the
    state, which gives each key one range of numbers per micro-batch; the
    ranges are written out by many tasks, so a frequent key burdens none.
    """
    key_type = dict(stream.dtypes)[key]
    counted = stream.select(F.col(key).alias("key")).mapInPandas(_count_batch, f"key {key_type}, added bigint")
    ranges = counted.groupBy("key").applyInPandasWithState(
        _next_numbers, f"key {key_type}, first bigint, last bigint", "seen bigint", "append", GroupStateTimeout.NoTimeout)
    return expand_range(ranges, F.col("first"), F.col("last"), "n").select(F.col("key").alias(key), "n")


def write_updates(df: DataFrame, out: str, checkpoint: str, fmt: str = "parquet",
                  output_mode: str = "update") -> StreamingQuery:
    """Run a query into ``out/batch=<id>/attempt=<uuid>``, one new folder per batch attempt.

    ``output_mode`` is ``update`` (changed rows per batch; read with
    :func:`read_latest`) or ``complete`` (the whole result per batch, as
    session windows require; read with :func:`read_last_batch`).
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("error").format(fmt).save(f"{out}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    return (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write_batch).trigger(availableNow=True).start())


def read_latest(spark: SparkSession, out: str, keys: Sequence[str], fmt: str = "parquet",
                schema: str | None = None) -> DataFrame:
    """The newest row of every key over the batch folders written by :func:`write_updates`."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch bigint, attempt string")
    rows = reader.load(out)
    w = Window.partitionBy(*keys).orderBy(F.col("batch").desc())
    return rows.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "batch", "attempt")


def finished_batches(spark: SparkSession, out: str) -> dict[int, str]:
    """The folder of one finished attempt for every batch number under ``out/batch=<id>/attempt=<uuid>``.

    An attempt that a crash cut short has no success mark and is passed over.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{out}/batch=*/attempt=*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((str(f.getPath().getParent()) for f in fs.globStatus(pattern) or []), reverse=True)
    return {int(path.split("/batch=")[1].split("/")[0]): path for path in found}


def read_batches(spark: SparkSession, out: str, schema: str, below: int | None = None) -> DataFrame:
    """The Parquet rows of every finished batch under ``out`` once, or of the batches before number ``below``."""
    paths = [path for number, path in finished_batches(spark, out).items() if below is None or number < below]
    reader = spark.read.schema(schema)
    return reader.parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_attempt(df: DataFrame, out: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one attempt at a batch, for :func:`read_batches`."""
    df.write.mode("error").format(fmt).save(f"{out}/batch={batch_id}/attempt={uuid.uuid4().hex}")


def read_last_batch(spark: SparkSession, out: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame:
    """The rows of the newest batch (one attempt) written by :func:`write_updates` in complete mode."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch bigint, attempt string")
    rows = reader.load(out)
    last = rows.groupBy("batch", "attempt").count().orderBy(F.col("batch").desc(), "attempt").limit(1)
    return rows.join(last.select("batch", "attempt"), ["batch", "attempt"]).drop("batch", "attempt")
