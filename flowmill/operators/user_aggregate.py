"""Aggregates that users write in Python, combined before the shuffle.

A user aggregate keeps a small state for each key. Every task folds its own
rows into states, only states are shuffled, and states of a key are merged at
the end, so a key with very many rows costs no more than one state per task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame


@dataclass(frozen=True)
class UserAggregate:
    """``start`` makes a state (a tuple) of some rows, ``merge`` one of two, ``finish`` the result (a tuple).

    ``state`` and ``result`` are the schemas of these tuples. ``merge`` must not depend on order or grouping.
    """

    state: str
    result: str
    start: Callable[[pd.DataFrame], tuple]
    merge: Callable[[tuple, tuple], tuple]
    finish: Callable[[tuple], tuple]


def aggregate_by_key(df: DataFrame, keys: Sequence[str], aggregate: UserAggregate,
                     states_in_memory: int = 50_000) -> DataFrame:
    """One row per key (nulls are a key too) with the result of ``aggregate`` over its rows.

    A task hands its states on whenever it holds ``states_in_memory`` of them.
    """
    types = dict(df.dtypes)
    key_schema = ", ".join(f"`{k}` {types[k]}" for k in keys)
    state_names = df.sparkSession.createDataFrame([], aggregate.state).columns
    result_names = df.sparkSession.createDataFrame([], aggregate.result).columns
    start, merge, finish = aggregate.start, aggregate.merge, aggregate.finish

    def table(rows: dict, names: Sequence[str]) -> pd.DataFrame:
        return pd.DataFrame([(*k, *s) for k, s in rows.items()], columns=[*keys, *names], dtype=object)

    def clean(key: tuple) -> tuple:
        return tuple(None if pd.isna(k) else k for k in key)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, tuple] = {}
        for pdf in batches:
            for key, rows in pdf.groupby(list(keys), dropna=False, sort=False):
                key, own = clean(key), start(rows)
                states[key] = merge(states[key], own) if key in states else own
            if len(states) >= states_in_memory:
                yield table(states, state_names)
                states = {}
        yield table(states, state_names)

    def combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last: tuple | None = None
        state: tuple = ()
        for pdf in batches:
            done: dict[tuple, tuple] = {}
            for row in pdf.itertuples(index=False, name=None):
                key, own = clean(row[:len(keys)]), row[len(keys):]
                if key == last:
                    state = merge(state, own)
                    continue
                if last is not None:
                    done[last] = finish(state)
                last, state = key, own
            yield table(done, result_names)
        if last is not None:
            yield table({last: finish(state)}, result_names)

    states = df.mapInPandas(fold, f"{key_schema}, {aggregate.state}")
    return (states.repartition(*keys).sortWithinPartitions(*keys)
            .mapInPandas(combine, f"{key_schema}, {aggregate.result}"))
