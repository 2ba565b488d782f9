"""Replay of a stored table as a live feed: the rows arrive in order of time, slice by slice.

A job that follows a live feed can be run over stored data this way, to fill a
gap or to compare it with the batch job. The table is cut into slices of
rising time in one pass. :meth:`Replay.run` then hands the slices over one
after another and runs the job after each, from the checkpoint that the run
before it left. So a slice is one micro-batch, whatever the number and age of
its files, and rows of equal time are never parted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmill.session import run_dir
from flowmill.streaming.core import folder_stream, run_available

#: The time of the row that ends a replay: later than any reading, so that every window before it closes.
END_OF_FEED_MS = 253_402_214_400_000


def _move(df: DataFrame, source: str, target: str) -> None:
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(source).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(path(source), path(target)):
        raise OSError(f"cannot move {source} to {target}")


class Replay:
    """The rows of ``table`` in ``slices`` parts of about equal size and rising ``time`` (a whole number, no nulls).

    A table with few different times gives fewer slices, an empty one none.
    """

    def __init__(self, table: DataFrame, time: str, slices: int = 4):
        self.table, self.time, self.folder = table, time, run_dir(table.sparkSession, "replay")
        bounds = table.approxQuantile(time, [i / slices for i in range(1, slices)], 0.001) if slices > 1 else []
        self.bounds = sorted({int(b) for b in bounds})
        number = sum((F.when(F.col(time) > b, 1).otherwise(0) for b in self.bounds), F.lit(0))
        table.withColumn("__slice", number).write.mode("error").partitionBy("__slice").parquet(f"{self.folder}/waiting")
        table.limit(0).write.mode("error").parquet(f"{self.folder}/feed/start")
        waiting = table.sparkSession.read.schema("__slice int").parquet(f"{self.folder}/waiting")
        self.slices = sorted(r[0] for r in waiting.distinct().collect())

    def stream(self) -> DataFrame:
        """The slices handed over so far, and those to come, as a stream."""
        return folder_stream(self.table.sparkSession, f"{self.folder}/feed/*", self.table.schema)

    def hand_over(self) -> bool:
        """Add the next slice to the feed; false when none is left."""
        if not self.slices:
            return False
        number = self.slices.pop(0)
        _move(self.table, f"{self.folder}/waiting/__slice={number}", f"{self.folder}/feed/slice-{number}")
        return True

    def end(self) -> None:
        """Add the row that ends the feed: it has a time, ``END_OF_FEED_MS``, and nulls."""
        row = self.table.sparkSession.range(1).select(
            *[F.lit(END_OF_FEED_MS if f.name == self.time else None).cast(f.dataType).alias(f.name)
              for f in self.table.schema])
        row.write.mode("error").parquet(f"{self.folder}/feed/end")

    def run(self, start: Callable[[DataFrame], StreamingQuery], end: bool = False) -> None:
        """Start the job on the stream once for each slice, and with ``end`` once more after the last row."""
        while self.hand_over():
            run_available(start(self.stream()))
        if end:
            self.end()
            run_available(start(self.stream()))
