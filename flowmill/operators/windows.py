"""Time and count windows over millisecond event times, for batch tables.

Window bounds are computed with integer arithmetic on epoch milliseconds, so
they do not depend on the session time zone, and every aggregate is a
built-in one that Spark combines partially before the shuffle. The streaming
forms are in :mod:`flowmill.streaming.windows`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tumbling_start(ms: Column | str, size_ms: int) -> Column:
    """Start of the ``[start, start + size)`` window holding ``ms``; starts are multiples of ``size_ms``."""
    t = _col(ms).cast("bigint")
    return t - F.pmod(t, F.lit(size_ms).cast("bigint"))


def sliding_starts(ms: Column | str, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every ``[s, s + size)`` window holding ``ms``, ``s`` a multiple of ``slide_ms``."""
    t = _col(ms).cast("bigint")
    last = tumbling_start(t, slide_ms)
    first = tumbling_start(t - F.lit(size_ms - 1), slide_ms)
    first = F.when(first < t - F.lit(size_ms - 1), first + F.lit(slide_ms)).otherwise(first)
    return F.sequence(first, last, F.lit(slide_ms).cast("bigint"))


def window_aggregate(df: DataFrame, keys: Sequence[str], ms: str, size_ms: int,
                     aggs: Sequence[Column], slide_ms: int | None = None,
                     start_name: str = "window_start_ms") -> DataFrame:
    """Aggregate per key and tumbling (or, with ``slide_ms``, sliding) window."""
    if slide_ms is None or slide_ms == size_ms:
        start = tumbling_start(ms, size_ms)
    else:
        start = F.explode(sliding_starts(ms, size_ms, slide_ms))
    return (df.select(*keys, start.alias(start_name), *[c for c in df.columns if c not in keys])
            .groupBy(*keys, start_name).agg(*aggs))


def session_aggregate(df: DataFrame, keys: Sequence[str], ms: str, gap_ms: int,
                      aggs: Sequence[Column]) -> DataFrame:
    """Aggregate per key over sessions: rows at most ``gap_ms`` apart share a session.

    Spark's ``session_window`` keeps a row exactly one gap after the last
    in the same session, which is the rule wanted here. Adds
    ``session_start_ms`` and ``session_end_ms`` (the last row's time plus
    the gap).
    """
    ts = F.timestamp_millis(F.col(ms))
    sw = F.session_window(ts, f"{gap_ms} milliseconds")
    out = df.groupBy(*keys, sw.alias("__session")).agg(*aggs)
    return (out.withColumn("session_start_ms", F.unix_millis(F.col("__session.start")))
            .withColumn("session_end_ms", F.unix_millis(F.col("__session.end")))
            .drop("__session"))


def session_aggregate_blocks(df: DataFrame, keys: Sequence[str], ms: str, gap_ms: int, aggs: Sequence[Column],
                             block_ms: int = 3_600_000) -> DataFrame:
    """The result of :func:`session_aggregate`, computed block-wise so a busy key spans many tasks.

    Sessions are found on the distinct times of each key: a time starts a
    session when the key's previous distinct time is more than ``gap_ms``
    before it, and every time takes the latest start at or before it (a
    block-wise running maximum). Rows then join their time's session start
    and are aggregated per key and session.
    """
    from flowmill.operators.ordered import add_previous, add_running_max_before, time_block

    times = df.select(*keys, ms).distinct()
    prev = add_previous(times, [ms], [ms], time_block(ms, block_ms), keys=list(keys), prefix="__p_")
    flagged = prev.withColumn("__s", F.when(F.col(f"__p_{ms}").isNull() | (F.col(ms) - F.col(f"__p_{ms}") > gap_ms),
                                            F.col(ms)))
    filled = add_running_max_before(flagged, "__s", [ms], time_block(ms, block_ms), keys=list(keys), name="__b")
    starts = filled.select(*keys, ms, F.greatest("__b", "__s").alias("session_start_ms"))
    out = df.join(starts, [*keys, ms]).groupBy(*keys, "session_start_ms").agg(
        *aggs, (F.max(ms) + F.lit(gap_ms)).alias("session_end_ms"))
    return out
