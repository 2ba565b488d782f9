"""Sequential per-key folds that stream through sorted partitions.

Some results depend on every earlier row of the key, with a state that is not
a sum: a delta trigger whose baseline moves to the row that fired, for
example. These run as ``repartition(key)`` plus ``sortWithinPartitions`` and a
``mapInPandas`` pass that carries the fold state across Arrow batches. Memory
stays bounded by the state (never by the key's row count), the sort spills to
disk, and keys are spread over all tasks; a single key is folded by one task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def delta_trigger_max(df: DataFrame, key: str, time: str, value: str, measure: str,
                      tiebreak: Sequence[str] = (), threshold: float = 50.0, evict_ms: int = 10_000,
                      partitions: int | None = None) -> DataFrame:
    """Fire when ``measure`` has grown more than ``threshold`` since the last firing.

    Per ``key`` in order of ``time`` (then ``tiebreak``), the first row sets
    the baseline and fires nothing. A later row fires when its ``measure``
    minus the baseline is more than ``threshold``; the baseline then becomes
    its ``measure``. Each firing at time ``t`` emits the row with the largest
    ``value`` among the rows with time in ``(t - evict_ms, t]`` up to the
    firing row; ties go to the earliest. Output: ``key``, ``fire_<time>``,
    and ``value``, ``measure``, ``time`` of the chosen row.
    """
    order = [key, time, *tiebreak]
    spread = df.repartition(partitions, key) if partitions else df.repartition(key)
    rows = spread.sortWithinPartitions(*order).select(key, time, value, measure)
    fire_name = f"fire_{time}"
    fields = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = (f"`{key}` {fields[key]}, `{fire_name}` bigint, `{value}` {fields[value]}, "
              f"`{measure}` {fields[measure]}, `{time}` bigint")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cur = None
        baseline = 0.0
        window: deque = deque()
        for pdf in batches:
            keys = pdf[key].to_numpy()
            times = pdf[time].to_numpy(dtype=np.int64)
            values = pdf[value].to_numpy()
            measures = pdf[measure].to_numpy(dtype=np.float64)
            out_k, out_t, out_v, out_m, out_ts = [], [], [], [], []
            for i in range(len(pdf)):
                k, t, v, m = keys[i], times[i], values[i], measures[i]
                if cur is None or k != cur:
                    cur, baseline = k, m
                    window.clear()
                    window.append((v, m, t))
                    continue
                while window and window[-1][0] < v:
                    window.pop()
                window.append((v, m, t))
                while window[0][2] <= t - evict_ms:
                    window.popleft()
                if m - baseline > threshold:
                    baseline = m
                    best = window[0]
                    out_k.append(k)
                    out_t.append(t)
                    out_v.append(best[0])
                    out_m.append(best[1])
                    out_ts.append(best[2])
            if out_k:
                yield pd.DataFrame({key: out_k, fire_name: np.asarray(out_t, dtype=np.int64), value: out_v,
                                    measure: out_m, time: np.asarray(out_ts, dtype=np.int64)})

    return rows.mapInPandas(run, schema).withColumn(value, F.col(value).cast(fields[value]))


# ---------------------------------------------------------------- parallel delta trigger

def _next_firing(d: np.ndarray, threshold: float) -> np.ndarray:
    """For each ``p``, the first ``q > p`` with ``d[q] - d[p] > threshold`` (``len(d)`` when none).

    Binary lifting over a sparse table of range maxima: exact for any order
    of values, ``O(n log n)`` and vectorised.
    """
    n = len(d)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    tables = [d]
    while (1 << len(tables)) <= n:
        prev, half = tables[-1], 1 << (len(tables) - 1)
        tables.append(np.maximum(prev[:-half], prev[half:]))
    pos = np.arange(1, n + 1, dtype=np.int64)
    for k in range(len(tables) - 1, -1, -1):
        width = 1 << k
        table = tables[k]
        can = pos + width <= n
        idx = np.minimum(pos, len(table) - 1)
        stay_below = np.zeros(n, dtype=bool)
        stay_below[can] = (table[idx[can]] - d[can]) <= threshold
        pos = np.where(can & stay_below, pos + width, pos)
    hit = pos < n
    hit[hit] = (d[pos[hit]] - d[hit]) > threshold
    return np.where(hit, pos, n)


def _chain_ends(nxt: np.ndarray) -> np.ndarray:
    """For each start, the last position of its chain of ``nxt`` links inside the block."""
    n = len(nxt)
    jump = np.where(nxt < n, nxt, np.arange(n))
    for _ in range(max(1, int(n).bit_length())):
        jump = jump[jump]
    return jump


def delta_trigger_blocks(df: DataFrame, key: str, time: str, value: str, measure: str,
                         tiebreak: Sequence[str] = (), threshold: float = 50.0, evict_ms: int = 10_000,
                         block_rows: int = 65_536) -> DataFrame:
    """The result of :func:`delta_trigger_max`, computed in parallel within each key.

    1. A key's rows are numbered in order (block-wise, no single task per key),
       checkpointed once for the passes below, and cut into blocks of
       ``block_rows`` positions.
    2. Per block: for every row that could be the first to fire (a new
       running maximum of ``measure``), the end of the firing chain inside the
       block. Chains merge quickly, so the summary (entry threshold -> exit
       baseline) has few rows.
    3. Per key: the entering baseline of every block, by applying the block
       summaries in order; this touches only the summaries.
    4. Per block, from its entering baseline: the firings.
    5. Per firing, the fastest reading of the last ``evict_ms`` (ties to the
       earliest) from a join on ``(key, time bucket)`` with a bucket of
       ``evict_ms``, so candidates are bounded by time.
    """
    from flowmill.operators.ordered import add_positions, time_block
    from flowmill.session import cut_lineage

    order = [time, *tiebreak]
    numbered = cut_lineage(add_positions(df.select(*dict.fromkeys([key, time, value, measure, *tiebreak])),
                                         [F.col(c) for c in order], time_block(time), keys=[key]))
    key_type = dict(df.dtypes)[key]
    base = numbered.where(F.col("position") == 1).select(key, F.col(measure).cast("double").alias("__base"))
    rest = (numbered.where(F.col("position") >= 2)
            .withColumn("__blk", F.floor((F.col("position") - 2) / block_rows).cast("bigint")))
    rows = rest.select(key, "__blk", "position", F.col(measure).cast("double").alias("__d"))

    def summarize(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position", kind="mergesort")
        d = pdf["__d"].to_numpy(dtype=np.float64)
        ends = _chain_ends(_next_firing(d, threshold))
        running = np.maximum.accumulate(d)
        record = np.r_[True, d[1:] > running[:-1]]
        rec = np.flatnonzero(record)
        rec_end = ends[rec]
        last_of_group = np.r_[rec_end[1:] != rec_end[:-1], True]
        return pd.DataFrame({key: pdf[key].iloc[0], "__blk": pdf["__blk"].iloc[0],
                             "__max": d[rec[last_of_group]], "__exit": d[rec_end[last_of_group]]})

    summaries = rows.groupBy(key, "__blk").applyInPandas(
        summarize, f"`{key}` {key_type}, __blk bigint, __max double, __exit double")

    def entering(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["__blk", "__max"], kind="mergesort")
        beta = float(pdf["__base"].iloc[0])
        blocks, betas = [], []
        for blk, part in pdf.groupby("__blk", sort=True):
            blocks.append(blk)
            betas.append(beta)
            fires = (part["__max"].to_numpy() - beta) > threshold
            if fires.any():
                beta = float(part["__exit"].to_numpy()[np.argmax(fires)])
        return pd.DataFrame({key: pdf[key].iloc[0], "__blk": blocks, "__beta": betas})

    starts = summaries.join(base, key).groupBy(key).applyInPandas(
        entering, f"`{key}` {key_type}, __blk bigint, __beta double")

    def walk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position", kind="mergesort")
        d = pdf["__d"].to_numpy(dtype=np.float64)
        beta = float(pdf["__beta"].iloc[0])
        nxt = _next_firing(d, threshold)
        above = (np.maximum.accumulate(d) - beta) > threshold
        fired = []
        q = int(np.argmax(above)) if above.any() else len(d)
        while q < len(d):
            fired.append(q)
            q = int(nxt[q])
        return pd.DataFrame({key: pdf[key].iloc[:len(fired)].to_numpy() if fired else [],
                             "position": pdf["position"].to_numpy()[fired]})

    firings = rows.join(starts, [key, "__blk"]).groupBy(key, "__blk").applyInPandas(
        walk, f"`{key}` {key_type}, position bigint")
    fire_rows = firings.join(numbered.select(key, "position", F.col(time).alias("__t")), [key, "position"])

    bucket = F.floor(F.col("__t") / evict_ms).cast("bigint")
    wanted = fire_rows.select(key, "position", "__t",
                              F.explode(F.array(bucket, bucket - 1)).alias("__bucket"))
    candidates = numbered.select(key, F.col("position").alias("__p"), F.col(time).alias("__ts"), value, measure,
                                 F.floor(F.col(time) / evict_ms).cast("bigint").alias("__bucket"))
    pairs = (wanted.join(candidates, [key, "__bucket"])
             .where((F.col("__ts") > F.col("__t") - evict_ms) & (F.col("__ts") <= F.col("__t"))
                    & (F.col("__p") <= F.col("position"))))
    best = pairs.groupBy(key, "position", "__t").agg(F.max_by(
        F.struct(F.col(value).alias("v"), F.col(measure).alias("m"), F.col("__ts").alias("ts")),
        F.struct(F.col(value), -F.col("__p"))).alias("__best"))
    return best.select(key, F.col("__t").cast("bigint").alias(f"fire_{time}"), F.col("__best.v").alias(value),
                       F.col("__best.m").alias(measure), F.col("__best.ts").cast("bigint").alias(time))
