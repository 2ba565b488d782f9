"""Guarantees of the user-function operators: bounded concurrency, timeouts, failing commands."""

import sys
import threading
import time

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from flowmill.operators.user_functions import async_enrich, flat_map, map_partitions, pipe_lines

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _Gauge:
    """Counts calls in flight inside one Python worker and remembers the highest count."""

    def __init__(self):
        self.lock = threading.Lock()
        self.now = 0
        self.peak = 0

    def __getstate__(self):
        return {"now": 0, "peak": 0}

    def __setstate__(self, state):
        self.__init__()

    def __call__(self, x):
        with self.lock:
            self.now += 1
            self.peak = max(self.peak, self.now)
            peak = self.peak
        time.sleep(0.005)
        with self.lock:
            self.now -= 1
        return f"{x % 10}:{peak}"


def test_lookups_stay_within_the_capacity(spark):
    df = spark.range(400).repartition(2)
    out = async_enrich(df, _Gauge(), "id", "tag", capacity=5).collect()
    assert len(out) == 400
    assert max(int(r.tag.split(":")[1]) for r in out) <= 5
    assert all(r.tag.split(":")[0] == str(r.id % 10) for r in out)


def test_a_lookup_past_its_timeout_fails_the_job(spark):
    def _slow(x):
        time.sleep(2)
        return "late"

    df = spark.range(3).coalesce(1)
    with pytest.raises(Exception, match="timeout"):
        async_enrich(df, _slow, "id", "tag", capacity=2, timeout_s=0.2).collect()


def test_a_failing_command_fails_the_job(spark):
    df = spark.createDataFrame([("a",), ("b",)], "line string")
    with pytest.raises(Exception, match="exited with status"):
        pipe_lines(df, "line", ["false"]).collect()


def test_pipe_splits_embedded_newlines_and_keeps_other_bytes(spark):
    # Made-up lines for the test, with an embedded newline and non-ASCII letters.
    df = spark.createDataFrame([("abc\ndé",), ("x y",)], "line string").coalesce(1)
    assert sorted(r.line for r in pipe_lines(df, "line", ["tr", "a-z", "A-Z"]).collect()) == ["ABC", "Dé", "X Y"]


def test_row_generators_and_partition_functions(spark):
    df = spark.range(10).withColumn("g", F.col("id") % 3)

    def twice(pdf):
        return pdf.loc[pdf.index.repeat(2)]

    assert flat_map(df, twice, "id bigint, g bigint").count() == 20

    def sums(batches):
        import pandas as pd
        total = sum(int(b["id"].sum()) for b in batches)
        yield pd.DataFrame({"s": [total]})

    assert map_partitions(df, sums, "s bigint").agg(F.sum("s")).collect()[0][0] == 45
