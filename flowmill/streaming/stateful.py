"""Keyed-state stream forms of the ordered operators.

Each operator keeps a small state per key in Spark's state store
(``applyInPandasWithState``): a running total, an incomplete count group, a
state-machine state, or a delta-trigger baseline with the last seconds of
readings. Within a micro-batch a key's rows are sorted by the order column
before they are folded; across micro-batches the order must rise per key
(rows arrive in order per key), which is how a stream of a key's events is
produced. The results equal the batch operators on the same rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from flowmill.operators.state_machine import (PROTOCOL_EVENTS, PROTOCOL_STATES, PROTOCOL_TRANSITIONS,
                                              transition_tables)


def _sorted_batch(batches: Iterator[pd.DataFrame], order: Sequence[str]) -> pd.DataFrame:
    frames = list(batches)
    pdf = pd.concat(frames, ignore_index=True) if len(frames) > 1 else frames[0]
    return pdf.sort_values(list(order), kind="mergesort").reset_index(drop=True)


def running_sum_stream(stream: DataFrame, key: str, order: Sequence[str], value: str,
                       name: str = "running_total") -> DataFrame:
    """Every row with its key's running sum of ``value`` (state: the key's total)."""
    fields = dict(stream.dtypes)
    cols = [key, *[c for c in order if c != key], value] if value not in order else [key, *order]
    cols = list(dict.fromkeys(cols))
    schema = ", ".join(f"`{c}` {fields[c]}" for c in cols) + f", `{name}` bigint"

    def fold(k, batches, state):
        total = int(state.get[0]) if state.exists else 0
        pdf = _sorted_batch(batches, order)
        sums = total + np.cumsum(pdf[value].fillna(0).to_numpy(dtype=np.int64))
        state.update((int(sums[-1]) if len(sums) else total,))
        out = pdf[cols].copy()
        out[name] = sums
        yield out

    return stream.select(*cols).groupBy(key).applyInPandasWithState(
        fold, schema, "total bigint", "append", GroupStateTimeout.NoTimeout)


def count_window_stream(stream: DataFrame, key: str, order: Sequence[str], value: str, time: str,
                        size: int = 5) -> DataFrame:
    """Sums of every ``size`` consecutive rows of a key; an incomplete group waits in the state.

    Output: ``key, group_no, sum, first_<time>, last_<time>``.
    """
    fields = dict(stream.dtypes)
    schema = (f"`{key}` {fields[key]}, group_no bigint, `{value}_sum` bigint, `first_{time}` bigint, "
              f"`last_{time}` bigint")

    def fold(k, batches, state):
        if state.exists:
            done, count, acc, first, last = state.get
        else:
            done, count, acc, first, last = 0, 0, 0, 0, 0
        pdf = _sorted_batch(batches, order)
        rows = []
        for v, t in zip(pdf[value].to_numpy(), pdf[time].to_numpy()):
            if count == 0:
                first = int(t)
            count += 1
            acc += int(v)
            last = int(t)
            if count == size:
                done += 1
                rows.append((k[0], done, acc, first, last))
                count, acc = 0, 0
        state.update((done, count, acc, first, last))
        if rows:
            yield pd.DataFrame(rows, columns=[key, "group_no", f"{value}_sum", f"first_{time}", f"last_{time}"])

    return stream.select(*dict.fromkeys([key, *order, value, time])).groupBy(key).applyInPandasWithState(
        fold, schema, "done bigint, count bigint, acc bigint, first bigint, last bigint", "append",
        GroupStateTimeout.NoTimeout)


def last_values_stream(stream: DataFrame, key: str, order: Sequence[str], value: str, size: int = 10,
                       every: int = 5) -> DataFrame:
    """On every ``every``-th row of a key, the sum of ``value`` over its last ``size`` rows.

    The state of a key is its number of rows and its last ``size - 1`` values. Output: ``key``, the row's number
    ``row_no``, its first ``order`` column, ``rows`` (the rows summed) and ``<value>_sum``.
    """
    fields = dict(stream.dtypes)
    time = order[0]
    schema = f"`{key}` {fields[key]}, row_no bigint, `{time}` {fields[time]}, rows bigint, `{value}_sum` bigint"

    def fold(k, batches, state):
        seen, kept = state.get if state.exists else (0, [])
        pdf = _sorted_batch(batches, order)
        values = np.concatenate([np.asarray(kept, dtype=np.int64), pdf[value].to_numpy(dtype=np.int64)])
        total = np.concatenate([[0], np.cumsum(values)])
        number = seen + 1 + np.arange(len(pdf))
        due = np.flatnonzero(number % every == 0)
        last = due + len(kept) + 1
        rows = np.minimum(number[due], size)
        state.update((int(seen + len(pdf)), values[max(0, len(values) - size + 1):].tolist()))
        yield pd.DataFrame({key: np.repeat(k[0], len(due)), "row_no": number[due], time: pdf[time].to_numpy()[due],
                            "rows": rows, f"{value}_sum": total[last] - total[last - rows]})

    return stream.select(*dict.fromkeys([key, *order, value])).groupBy(key).applyInPandasWithState(
        fold, schema, "seen bigint, kept array<bigint>", "append", GroupStateTimeout.NoTimeout)


def transition_alerts_stream(stream: DataFrame, key: str, order: str, event: str,
                             transitions: Mapping[tuple[str, str], str] = PROTOCOL_TRANSITIONS,
                             states: Sequence[str] = PROTOCOL_STATES, event_names: Sequence[str] = PROTOCOL_EVENTS,
                             initial: str = "Initial", terminal: str = "Terminal") -> DataFrame:
    """Alerts for illegal events, with the key's state kept between micro-batches.

    Output: ``key, order, state, event`` as in
    :func:`flowmill.operators.state_machine.check_transitions`.
    """
    nxt, legal = transition_tables(transitions, states, event_names, initial, terminal)
    n_events = len(event_names)
    index = {e: i for i, e in enumerate(event_names)}
    start = list(states).index(initial)
    fields = dict(stream.dtypes)
    schema = f"`{key}` {fields[key]}, `{order}` bigint, state string, `{event}` string"

    def fold(k, batches, state):
        s = int(state.get[0]) if state.exists else start
        pdf = _sorted_batch(batches, [order])
        rows = []
        for o, e in zip(pdf[order].to_numpy(), pdf[event].to_numpy()):
            ei = index.get(e)
            if ei is None:
                continue
            cell = s * n_events + ei
            if not legal[cell]:
                rows.append((k[0], int(o), states[s], e))
            s = nxt[cell]
        state.update((s,))
        if rows:
            yield pd.DataFrame(rows, columns=[key, order, "state", event])

    return stream.select(key, order, event).groupBy(key).applyInPandasWithState(
        fold, schema, "s int", "append", GroupStateTimeout.NoTimeout)


def delta_trigger_stream(stream: DataFrame, key: str, time: str, value: str, measure: str,
                         tiebreak: Sequence[str] = (), threshold: float = 50.0, evict_ms: int = 10_000) -> DataFrame:
    """Stream form of :func:`flowmill.operators.fold.delta_trigger_max`.

    State per key: the baseline and the readings of the last ``evict_ms``
    (the candidates for the maximum), so it stays bounded.
    """
    fields = dict(stream.dtypes)
    schema = (f"`{key}` {fields[key]}, `fire_{time}` bigint, `{value}` {fields[value]}, "
              f"`{measure}` {fields[measure]}, `{time}` bigint")
    state_schema = "started boolean, baseline double, vs array<double>, ms array<double>, ts array<bigint>"

    def fold(k, batches, state):
        if state.exists:
            started, baseline, vs, ms, ts = state.get
            window = list(zip(vs, ms, ts))
        else:
            started, baseline, window = False, 0.0, []
        pdf = _sorted_batch(batches, [time, *tiebreak])
        rows = []
        for v, m, t in zip(pdf[value].to_numpy(), pdf[measure].to_numpy(), pdf[time].to_numpy()):
            t = int(t)
            if not started:
                started, baseline = True, float(m)
                window = [(float(v), float(m), t)]
                continue
            while window and window[-1][0] < v:
                window.pop()
            window.append((float(v), float(m), t))
            while window[0][2] <= t - evict_ms:
                window.pop(0)
            if m - baseline > threshold:
                baseline = float(m)
                best = window[0]
                rows.append((k[0], t, best[0], best[1], best[2]))
        state.update((started, baseline, [w[0] for w in window], [w[1] for w in window], [w[2] for w in window]))
        if rows:
            out = pd.DataFrame(rows, columns=[key, f"fire_{time}", value, measure, time])
            yield out.astype({value: "int64" if fields[value] in ("int", "bigint") else "float64"})

    return stream.select(*dict.fromkeys([key, time, value, measure, *tiebreak])).groupBy(key) \
        .applyInPandasWithState(fold, schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def window_join_stream(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str, size_ms: int,
                       delay: str = "1 hour") -> DataFrame:
    """Stream-stream inner join of rows with equal ``key`` in the same tumbling window.

    Both sides are watermarked on their event time with ``delay``; state for
    a window is dropped once both watermarks have passed it. Adds
    ``window_start_ms``.
    """
    def side(df: DataFrame, ms: str, ts: str) -> DataFrame:
        return (df.withColumn(ts, F.timestamp_millis(F.col(ms))).withWatermark(ts, delay)
                .withColumn("w", F.window(ts, f"{size_ms} milliseconds")))

    lw = side(left, left_ms, "__lts")
    rw = side(right, right_ms, "__rts")
    joined = lw.join(rw, [key, "w"])
    return joined.withColumn("window_start_ms", F.unix_millis("w.start")).drop("w", "__lts", "__rts")
