"""Stream forms of the time-window aggregations.

Event time is a millisecond column turned into a timestamp for the
watermark. Windows are Spark's ``window`` (tumbling or sliding) and
``session_window``; aggregates are the built-in ones, kept incrementally in
the state store. Run them in update mode with
:func:`flowmill.streaming.core.write_updates` to see every window in a
bounded replay, or in append mode to emit each window once it has closed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def window_stream(stream: DataFrame, keys: Sequence[str], ms: str, size_ms: int, aggs: Sequence[Column],
                  slide_ms: int | None = None, delay: str = "1 hour") -> DataFrame:
    """Aggregate a stream per key and tumbling (or sliding) event-time window.

    Output: ``keys, window_start_ms, window_end_ms`` and the aggregates.
    """
    ts = F.timestamp_millis(F.col(ms))
    win = (F.window("__ts", f"{size_ms} milliseconds") if not slide_ms or slide_ms == size_ms
           else F.window("__ts", f"{size_ms} milliseconds", f"{slide_ms} milliseconds"))
    out = stream.withColumn("__ts", ts).withWatermark("__ts", delay).groupBy(*keys, win.alias("__w")).agg(*aggs)
    return out.select(*keys, F.unix_millis("__w.start").alias("window_start_ms"),
                      F.unix_millis("__w.end").alias("window_end_ms"), *[a for a in out.columns
                                                                           if a not in (*keys, "__w")])


def session_stream(stream: DataFrame, keys: Sequence[str], ms: str, gap_ms: int, aggs: Sequence[Column],
                   delay: str = "1 hour") -> DataFrame:
    """Aggregate a stream per key over sessions; rows at most ``gap_ms`` apart share a session.

    Output: ``keys, session_start_ms, session_end_ms`` and the aggregates.
    """
    out = (stream.withColumn("__ts", F.timestamp_millis(F.col(ms))).withWatermark("__ts", delay)
           .groupBy(*keys, F.session_window("__ts", f"{gap_ms} milliseconds").alias("__s")).agg(*aggs))
    return out.select(*keys, F.unix_millis("__s.start").alias("session_start_ms"),
                      F.unix_millis("__s.end").alias("session_end_ms"),
                      *[a for a in out.columns if a not in (*keys, "__s")])
