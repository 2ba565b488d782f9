"""Small helpers for operators that pass whole rows through Arrow functions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


_BATCH_ROWS = 1000
_BATCH_BYTES = 4_000_000


class LatestResult:
    """A function that remembers its latest result only, and travels to executors without it.

    Tasks get functions of this package by value, so a result lives as long as its task at most.
    """

    def __init__(self, function: Callable):
        self.function, self.arguments, self.result = function, None, None

    def __call__(self, *arguments):
        if arguments != self.arguments:
            self.arguments = self.result = None
            self.result = self.function(*arguments)
            self.arguments = arguments
        return self.result

    def __reduce__(self):
        return LatestResult, (self.function,)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def map_arrow(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str | StructType) -> DataFrame:
    """``mapInArrow`` in batches of bounded rows and bytes, so that long texts don't fill the workers' memory.

    The limits are settings of the session and stay lowered.
    """
    limit = "spark.sql.execution.arrow.maxRecordsPerBatch"
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(limit)) <= _BATCH_ROWS:
        conf.set(limit, str(_BATCH_ROWS))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES))
    return df.mapInArrow(function, schema)


def record_batch(**columns) -> pa.RecordBatch:
    """A record batch from named arrays."""
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()],
                                      names=list(columns))


def whole_runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``keys`` stay together."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        if not len(table):
            continue
        last = np.ones(len(table), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            last &= values == values[-1]
        cut = int(np.argmax(last))
        if cut:
            yield table.slice(0, cut)
        waiting = table.slice(cut)
    if waiting is not None and len(waiting):
        yield waiting
