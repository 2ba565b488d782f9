"""Transition-table checking of keyed event sequences, as a parallel scan.

Each key walks a small finite state machine. An event that the current state
does not allow raises an alert and leaves the state unchanged; reaching the
terminal state resets the key to the initial state.

Because every event is a function from states to states, and such functions
compose associatively, the walk needs no single task per key:

1. Events are cut into blocks of ``block_size`` consecutive order values per
   key. For each block, the composed function (one end state per possible
   start state) is folded inside the JVM with ``aggregate``.
2. The start state of every block is found by applying the earlier blocks'
   functions in order, one small array per block.
3. Each block is walked again from its known start state, emitting alerts.

All three steps are column expressions and higher-order functions; no
Python runs on the executors. :func:`walk_transitions` replaces the last step
by an array scan that returns every event with its state.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The protocol's legal moves: (state, event type) -> next state.
PROTOCOL_TRANSITIONS = {
    ("Initial", "a"): "W",
    ("Initial", "c"): "X",
    ("W", "b"): "Y",
    ("X", "b"): "Y",
    ("X", "d"): "Z",
    ("Y", "e"): "Z",
    ("Z", "g"): "Terminal",
}
PROTOCOL_STATES = ["Initial", "W", "X", "Y", "Z"]
PROTOCOL_EVENTS = ["a", "b", "c", "d", "e", "f", "g"]


def transition_tables(transitions: Mapping[tuple[str, str], str], states: Sequence[str],
                      events: Sequence[str], initial: str, terminal: str) -> tuple[list[int], list[bool]]:
    """Flat next-state and legality tables indexed by ``state * len(events) + event``."""
    index = {s: i for i, s in enumerate(states)}
    nxt, legal = [], []
    for s in states:
        for e in events:
            target = transitions.get((s, e))
            if target is None:
                nxt.append(index[s])
                legal.append(False)
            else:
                nxt.append(index[initial] if target == terminal else index[target])
                legal.append(True)
    return nxt, legal


def _numbered_events(events: DataFrame, key: str, order: str, event: str, event_names: Sequence[str],
                     block_size: int, carry: Sequence[str] = ()) -> DataFrame:
    """Known events as ``key, __o, __e`` (event number), ``__blk`` and the columns ``carry``."""
    number = F.array_position(F.array(*[F.lit(e) for e in event_names]), F.col(event)) - 1
    return events.select(F.col(key), F.col(order).cast("bigint").alias("__o"), number.cast("int").alias("__e"),
                         F.floor(F.col(order) / block_size).cast("bigint").alias("__blk"), *carry).where(F.col("__e") >= 0)


def _event_lists(numbered: DataFrame, key: str) -> DataFrame:
    return numbered.groupBy(key, "__blk").agg(F.array_sort(F.collect_list(F.struct("__o", "__e"))).alias("__evs"))


def _step(nxt: Sequence[int], n_events: int, s: Column, e: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in nxt]), s * n_events + e + 1)


def _entry_states(blocks: DataFrame, key: str, nxt: Sequence[int], states: Sequence[str], n_events: int, start: int,
                  entering: DataFrame | None) -> DataFrame:
    """Per key: the last state ``__end``, and ``__starts``, the state before each block."""
    identity = F.array(*[F.lit(i) for i in range(len(states))])
    composed = blocks.select(key, "__blk", F.aggregate(
        "__evs", identity,
        lambda acc, x: F.transform(acc, lambda s: _step(nxt, n_events, s, x.getField("__e")))).alias("__fn"))
    per_key = composed.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("__blk", "__fn"))).alias("__fns"))
    first = F.lit(start)
    if entering is not None:
        known = F.array_position(F.array(*[F.lit(s) for s in states]), F.col("state")) - 1
        per_key = per_key.join(entering.select(key, known.cast("int").alias("__first")), key, "left")
        first = F.coalesce("__first", first)
    walked = per_key.select(key, F.aggregate(
        "__fns",
        F.struct(first.alias("s"), F.array().cast("array<struct<blk:bigint,s:int>>").alias("out")),
        lambda acc, b: F.struct(
            F.element_at(b.getField("__fn"), acc.getField("s") + 1).alias("s"),
            F.concat(acc.getField("out"),
                     F.array(F.struct(b.getField("__blk").alias("blk"), acc.getField("s").alias("s")))).alias("out")))
        .alias("__w"))
    return walked.select(key, F.col("__w.s").alias("__end"), F.col("__w.out").alias("__starts"))


def _block_starts(entries: DataFrame, key: str) -> DataFrame:
    return entries.select(key, F.explode("__starts").alias("__b")).select(
        key, F.col("__b.blk").alias("__blk"), F.col("__b.s").alias("__start"))


def check_transitions(events: DataFrame, key: str, order: str, event: str,
                      transitions: Mapping[tuple[str, str], str] = PROTOCOL_TRANSITIONS,
                      states: Sequence[str] = PROTOCOL_STATES, event_names: Sequence[str] = PROTOCOL_EVENTS,
                      initial: str = "Initial", terminal: str = "Terminal",
                      block_size: int = 1 << 18, entering: DataFrame | None = None) -> DataFrame:
    """Alerts for illegal events: ``key, order, state, event``.

    ``order`` must be a unique integer per row within a key (an offset);
    ``event`` holds names from ``event_names``. ``state`` is the state
    before the illegal event. ``entering`` gives the ``state`` that keys are in
    before the first event; keys without a row start at ``initial``.
    """
    nxt, legal = transition_tables(transitions, states, event_names, initial, terminal)
    n_events = len(event_names)
    legal_table = F.array(*[F.lit(v) for v in legal])
    blocks = _event_lists(_numbered_events(events, key, order, event, event_names, block_size), key)
    starts = _block_starts(_entry_states(blocks, key, nxt, states, n_events, states.index(initial), entering), key)

    walked = blocks.join(starts, [key, "__blk"]).select(key, F.aggregate(
        "__evs",
        F.struct(F.col("__start").alias("s"), F.array().cast("array<struct<o:bigint,s:int,e:int>>").alias("a")),
        lambda acc, x: F.struct(
            _step(nxt, n_events, acc.getField("s"), x.getField("__e")).alias("s"),
            F.when(F.element_at(legal_table, acc.getField("s") * n_events + x.getField("__e") + 1),
                   acc.getField("a"))
            .otherwise(F.concat(acc.getField("a"), F.array(F.struct(
                x.getField("__o").alias("o"), acc.getField("s").alias("s"), x.getField("__e").alias("e")))))
            .alias("a")),
        lambda acc: acc.getField("a")).alias("__alerts"))
    alerts = walked.select(key, F.explode("__alerts").alias("__a"))
    names, state_names = F.array(*[F.lit(e) for e in event_names]), F.array(*[F.lit(s) for s in states])
    return alerts.select(key, F.col("__a.o").alias(order),
                         F.element_at(state_names, F.col("__a.s") + 1).alias("state"),
                         F.element_at(names, F.col("__a.e") + 1).alias(event))


def end_states(events: DataFrame, key: str, order: str, event: str, entering: DataFrame | None = None,
               transitions: Mapping[tuple[str, str], str] = PROTOCOL_TRANSITIONS,
               states: Sequence[str] = PROTOCOL_STATES, event_names: Sequence[str] = PROTOCOL_EVENTS,
               initial: str = "Initial", terminal: str = "Terminal", block_size: int = 1 << 18) -> DataFrame:
    """``key, state``: the state of every key of ``events`` after its last one, from ``entering`` on."""
    nxt, _ = transition_tables(transitions, states, event_names, initial, terminal)
    blocks = _event_lists(_numbered_events(events, key, order, event, event_names, block_size), key)
    entries = _entry_states(blocks, key, nxt, states, len(event_names), states.index(initial), entering)
    return entries.select(key, F.element_at(F.array(*[F.lit(s) for s in states]), F.col("__end") + 1).alias("state"))


def scan_states(nxt: np.ndarray, events: np.ndarray, first: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The state before each event; at each ``first`` event it is ``start``.

    ``nxt`` has a row for each state and a column for each event. The functions of all events are composed by
    doubling, so the scan takes a logarithmic number of array steps.
    """
    after = nxt.T[events]
    after[first] = nxt[start[first], events[first]][:, None]
    reach = 1
    while reach < len(events):
        after[reach:] = np.take_along_axis(after[reach:], after[:-reach], axis=1)
        reach *= 2
    before = np.concatenate([start[:1], after[:-1, 0]])
    return np.where(first, start, before)


def walk_transitions(events: DataFrame, key: str, order: str, event: str,
                     transitions: Mapping[tuple[str, str], str] = PROTOCOL_TRANSITIONS,
                     states: Sequence[str] = PROTOCOL_STATES, event_names: Sequence[str] = PROTOCOL_EVENTS,
                     initial: str = "Initial", terminal: str = "Terminal", block_size: int = 1 << 18,
                     carry: Sequence[str] = ()) -> DataFrame:
    """Every known event with the ``state`` before it and whether it is ``legal``: ``key, order, event, state, legal``.

    The columns ``carry`` of ``events`` follow.
    """
    nxt, legal = transition_tables(transitions, states, event_names, initial, terminal)
    n_events = len(event_names)
    numbered = _numbered_events(events, key, order, event, event_names, block_size, carry)
    entries = _entry_states(_event_lists(numbered, key), key, nxt, states, n_events, states.index(initial), None)
    rows = (numbered.join(_block_starts(entries, key), [key, "__blk"]).repartition(key, "__blk")
            .sortWithinPartitions(key, "__blk", "__o"))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, last, state = np.array(nxt).reshape(-1, n_events), None, 0
        for pdf in batches:
            groups = pdf[[key, "__blk"]]
            first = (groups != groups.shift()).any(axis=1).to_numpy()
            start = pdf["__start"].to_numpy().astype(np.int64)
            number = pdf["__e"].to_numpy().astype(np.int64)
            if last == tuple(groups.iloc[0]):
                start[0] = state
            before = scan_states(table, number, first, start)
            last, state = tuple(groups.iloc[-1]), table[before[-1], number[-1]]
            yield pd.DataFrame({key: pdf[key], order: pdf["__o"], event: np.array(event_names)[number],
                                "state": np.array(states)[before],
                                "legal": np.array(legal)[before * n_events + number], **{c: pdf[c] for c in carry}})

    types = dict(events.dtypes)
    return rows.mapInPandas(walk, f"`{key}` {types[key]}, `{order}` bigint, `{event}` string, state string, legal boolean"
                            + "".join(f", `{c}` {types[c]}" for c in carry))
