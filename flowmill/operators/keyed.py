"""One call for tables and streams: each function checks ``df.isStreaming``.

A batch table gets the block-wise parallel form; a stream gets the
keyed-state form, whose state lives in the checkpoint of the query that runs
it. Both give the same rows for the same input, as the tests check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.operators.fold import delta_trigger_blocks
from flowmill.operators.ordered import add_positions, add_running_sum, time_block
from flowmill.operators.state_machine import check_transitions
from flowmill.operators.windows import session_aggregate_blocks, window_aggregate
from flowmill.streaming import stateful
from flowmill.streaming.windows import session_stream, window_stream


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str, name: str = "running_total") -> DataFrame:
    """Every row with its key's running sum of ``value`` in ``order`` (the first order column is a time)."""
    if df.isStreaming:
        return stateful.running_sum_stream(df, key, order, value, name)
    return add_running_sum(df, value, list(order), time_block(order[0]), keys=[key], name=name)


def count_windows(df: DataFrame, key: str, order: Sequence[str], value: str, time: str, size: int = 5) -> DataFrame:
    """Sums of every ``size`` consecutive rows of a key; an incomplete last group is not emitted."""
    if df.isStreaming:
        return stateful.count_window_stream(df, key, order, value, time, size)
    numbered = add_positions(df, list(order), time_block(order[0]), keys=[key])
    grouped = numbered.withColumn("group_no", (F.floor((F.col("position") - 1) / size) + 1).cast("bigint"))
    return (grouped.groupBy(key, "group_no")
            .agg(F.sum(value).cast("bigint").alias(f"{value}_sum"), F.min(time).alias(f"first_{time}"),
                 F.max(time).alias(f"last_{time}"), F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") == size).drop("__n"))


def transition_alerts(df: DataFrame, key: str, order: str, event: str) -> DataFrame:
    """Alerts for events the key's current protocol state does not allow."""
    if df.isStreaming:
        return stateful.transition_alerts_stream(df, key, order, event)
    return check_transitions(df, key, order, event)


def delta_trigger(df: DataFrame, key: str, time: str, value: str, measure: str, tiebreak: Sequence[str] = (),
                  threshold: float = 50.0, evict_ms: int = 10_000, block_rows: int = 65_536) -> DataFrame:
    """Fire after ``measure`` grows by more than ``threshold``; report the top ``value`` of the last ``evict_ms``.

    On a table, the rows of a key are folded in blocks of ``block_rows``, so a large key is spread over many tasks.
    """
    if df.isStreaming:
        return stateful.delta_trigger_stream(df, key, time, value, measure, tiebreak, threshold, evict_ms)
    return delta_trigger_blocks(df, key, time, value, measure, tiebreak, threshold, evict_ms, block_rows)


def time_windows(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int, aggs: Sequence[Column],
                 slide_ms: int | None = None, delay: str = "1 hour") -> DataFrame:
    """Aggregates per key and tumbling or sliding window of a millisecond time."""
    if df.isStreaming:
        return window_stream(df, keys, ms, size_ms, aggs, slide_ms, delay)
    return window_aggregate(df, keys, ms, size_ms, aggs, slide_ms=slide_ms)


def sessions(df: DataFrame, keys: Sequence[str], ms: str, gap_ms: int, aggs: Sequence[Column],
             delay: str = "1 hour") -> DataFrame:
    """Aggregates per key and session; rows at most ``gap_ms`` apart share a session.

    On a table, sessions are built from blocks of time, so a busy key is spread over many tasks.
    """
    if df.isStreaming:
        return session_stream(df, keys, ms, gap_ms, aggs, delay)
    return session_aggregate_blocks(df, keys, ms, gap_ms, aggs)
