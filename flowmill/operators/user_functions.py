"""User-function surface: SQL functions, row generators, partition functions,
external commands and bounded concurrent lookups.

User code runs on the executors over Arrow batches (``mapInPandas``) or,
for external commands, over each partition's lines. Nothing is gathered on
the driver.
"""

from __future__ import annotations

import concurrent.futures
import itertools
import subprocess
import threading
import time
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def register_sql_function(spark: SparkSession, name: str, fn: Callable[[pd.Series], pd.Series],
                          return_type: str) -> None:
    """Register a vectorised (pandas) function under ``name`` for use from SQL."""
    spark.udf.register(name, F.pandas_udf(fn, return_type))


def map_partitions(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Run ``fn`` over each partition's Arrow batches; it yields pandas frames of ``schema``."""
    return df.mapInPandas(fn, schema)


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a row generator: ``fn`` maps each batch to any number of output rows."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def pipe_lines(df: DataFrame, column: str, command: list[str]) -> DataFrame:
    """Stream each partition's lines through an external command on the executors.

    Lines are written to the command's standard input, one per line, and
    each line of its output becomes a row ``line``. Input is fed and output read
    at the same time, in bounded parts. A non-zero exit status fails the task,
    and so the job.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with subprocess.Popen(command, stdin=subprocess.PIPE, stdout=subprocess.PIPE) as process:
            failed: list[BaseException] = []

            def feed() -> None:
                try:
                    with process.stdin as lines:
                        for pdf in batches:
                            for value in pdf[column]:
                                lines.write(("" if value is None else value).encode("utf-8") + b"\n")
                except BrokenPipeError:
                    pass
                except BaseException as error:
                    failed.append(error)
                    process.kill()

            writer = threading.Thread(target=feed, daemon=True)
            writer.start()
            while part := list(itertools.islice(process.stdout, 10_000)):
                yield pd.DataFrame({"line": [s.removesuffix(b"\n").decode("utf-8", "surrogateescape") for s in part]})
            writer.join()
        if failed:
            raise failed[0]
        if process.returncode != 0:
            raise RuntimeError(f"command {command!r} exited with status {process.returncode}")
    return df.select(column).mapInPandas(run, "line string")


def async_enrich(df: DataFrame, lookup: Callable[[object], object], input_col: str, output_col: str,
                 output_type: str = "string", capacity: int = 20, timeout_s: float = 10.0,
                 ordered: bool = True) -> DataFrame:
    """Call ``lookup`` for every row with at most ``capacity`` calls in flight per task.

    A call that raises or takes longer than ``timeout_s`` fails the task
    (and so the job). ``ordered`` keeps each batch's input order; otherwise
    results are emitted as calls complete. A retried task repeats its
    calls, so ``lookup`` must be idempotent.
    """
    out_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields) + \
        f", `{output_col}` {output_type}"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Not a with block: leaving one waits for calls that may never return.
        pool = concurrent.futures.ThreadPoolExecutor(max_workers=capacity)
        try:
            for pdf in batches:
                values = pdf[input_col].tolist()
                results: list[object] = [None] * len(values)
                pending: dict[concurrent.futures.Future, tuple[int, float]] = {}
                order: list[int] = []
                for i, value in enumerate(values):
                    pending[pool.submit(lookup, value)] = (i, time.monotonic() + timeout_s)
                    if len(pending) >= capacity:
                        order.extend(_drain(pending, results, one=True))
                order.extend(_drain(pending, results, one=False))
                pdf = pdf.assign(**{output_col: results})
                yield pdf if ordered else pdf.iloc[order]
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
    return df.mapInPandas(run, out_schema)


def _drain(pending: dict, results: list, one: bool) -> list[int]:
    """Collect finished calls; fail when the oldest pending call passes its deadline."""
    finished: list[int] = []
    while pending:
        deadline = min(d for _, d in pending.values())
        done, _ = concurrent.futures.wait(list(pending), timeout=max(0.0, deadline - time.monotonic()),
                                          return_when=concurrent.futures.FIRST_COMPLETED)
        if not done and time.monotonic() >= deadline:
            raise TimeoutError("a lookup passed its timeout")
        for fut in done:
            i, _ = pending.pop(fut)
            results[i] = fut.result()
            finished.append(i)
        if one and finished:
            break
    return finished


def dotted_ipv4_series(addresses: pd.Series) -> pd.Series:
    """Vectorised dotted-quad text of 32-bit addresses (null stays null)."""
    known = addresses.notna().to_numpy()
    bits = addresses[known].to_numpy(dtype="int64")
    numbers = np.array([str(n) for n in range(256)], dtype=object)
    out = np.full(len(addresses), None, dtype=object)
    out[known] = (numbers[bits >> 24 & 255] + "." + numbers[bits >> 16 & 255] + "."
                  + numbers[bits >> 8 & 255] + "." + numbers[bits & 255])
    return pd.Series(out, dtype="object")


def string_udf(fn: Callable[[pd.Series], pd.Series]) -> Callable[[Column], Column]:
    """Wrap a vectorised string function as a column function."""
    return F.pandas_udf(fn, StringType())
