"""Removal of long strings that occur more than once anywhere, byte by byte.

Every string of ``length`` bytes has in it one 100-byte piece with the smallest
hash, the same wherever the string occurs. Neighbouring strings mostly share that piece,
so a text falls into stretches with one piece each, about one for 50 bytes. Only stretches are
indexed, by the hashes of their piece and content.

The index is a family of levels. Documents come in batches; each batch gives a
sorted level, and levels of equal rank are merged, so that an entry is rewritten
a logarithmic number of times. Stretches that occur twice are repeated as a
whole. Where different stretches share a piece, a repeat begins or ends, and
the strings inside them are counted one by one.

Strings are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.countmin import choose_bits, mark_keys, mark_repeated, may_contain, maybe_repeated
from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, covered, substring_hashes, text_blocks
from flowmill.session import cut_lineage, read_table


def _slide(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """``best`` of every ``size`` neighbouring values."""
    done = 1
    while 2 * done <= size:
        values = best(values[:-done], values[done:])
        done *= 2
    return best(values[:len(values) - size + done], values[size - done:]) if size > done else values


@dataclass
class Stretches:
    """Runs of string starts ``first..last`` that share their least piece ``key``; ``content`` hashes all their bytes."""

    docs: np.ndarray
    first: np.ndarray
    last: np.ndarray
    key: np.ndarray
    content: np.ndarray
    folded: np.ndarray


def find_stretches(block: TextBlock, length: int) -> Stretches:
    """The stretches of all texts; ``folded`` ones hold their piece twice, so strings may repeat inside."""
    piece = length // 2
    window = length - piece + 1
    size = len(block.data)
    if size < length:
        none = np.empty(0, dtype=np.int64)
        return Stretches(none, none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool))
    sums = block.prefix_hashes()
    at = np.arange(size - piece + 1)
    pieces = substring_hashes(sums, at, at + piece)
    least = _slide(pieces, window, np.minimum)
    docs = np.repeat(np.arange(len(block)), np.diff(block.offsets))[:len(least)]
    inside = np.arange(len(least)) + length <= block.offsets[1:][docs]
    begins = inside.copy()
    begins[1:] &= (least[1:] != least[:-1]) | (docs[1:] != docs[:-1])
    first = np.flatnonzero(begins)
    ends = inside.copy()
    ends[:-1] &= (least[1:] != least[:-1]) | ~inside[1:] | (docs[1:] != docs[:-1])
    last = np.flatnonzero(ends)
    most = _slide(np.concatenate([np.zeros(window - 1, dtype=np.uint64), least, np.zeros(window - 1, dtype=np.uint64)]),
                  window, np.maximum)
    chosen = np.flatnonzero(most == pieces)
    twice = (pieces[chosen[1:]] == pieces[chosen[:-1]]) & (np.diff(chosen) <= window)
    folded = np.isin(least[first], pieces[chosen[1:][twice]])
    content = substring_hashes(sums, first, last + length)
    return Stretches(docs[first], first - block.offsets[docs[first]], last - block.offsets[docs[first]],
                     least[first], content, folded)


def _index(rows: DataFrame, batches: int) -> DataFrame:
    """``(key, content, n, folded)`` of all stretches, by merging sorted levels of equal rank."""
    def merge(level: DataFrame, name: str) -> DataFrame:
        found = level.groupBy("key", "content").agg(F.sum("n").alias("n"), F.max("folded").alias("folded"))
        return cut_lineage(found.sortWithinPartitions("key", "content"), name)

    levels: list[tuple[int, DataFrame]] = []
    for batch in range(batches):
        own = rows.where(F.pmod("text_key", F.lit(batches)) == batch).select("key", "content", F.lit(1).alias("n"), "folded")
        rank, level = 0, merge(own, "suffix-level-0")
        while levels and levels[-1][0] == rank:
            rank, level = rank + 1, merge(levels.pop()[1].unionByName(level), f"suffix-level-{rank + 1}")
        levels.append((rank, level))
    return levels[0][1] if len(levels) == 1 else merge(reduce(DataFrame.unionByName, [x for _, x in levels]), "suffix-levels")


def _strings(block: TextBlock, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, start and hash of every string of ``length`` bytes; no text is shorter."""
    sizes = np.diff(block.offsets) - length + 1
    text = np.repeat(np.arange(len(block)), sizes)
    starts = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at = block.offsets[text] + starts
    return text, starts, substring_hashes(block.prefix_hashes(), at, at + length)


def _shared_strings(stretches: DataFrame, length: int) -> DataFrame:
    """``(content, begin, end)``: first and last start of repeated strings in each ``length`` starts of a stretch.

    Strings are counted by hash, so that no task needs all stretches with one
    piece. Only the lone strings that the sketch lets through return to their
    stretches; each has one row, however many stretches share the others.
    """
    bits = choose_bits(stretches, "bytes")
    marks = mark_repeated(stretches, lambda block: _strings(block, length)[2], bits, "bytes")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, "bytes"):
            text, starts, hashes = _strings(block, length)
            own = np.flatnonzero(maybe_repeated(marks, bits, hashes))
            string, place, n = np.unique(hashes[own], return_index=True, return_counts=True)
            yield record_batch(string=string.view(np.int64), n=n, content=rows["content"].take(pa.array(text[own[place]])),
                               begin=starts[own[place]])

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches, "bytes"):
            text, starts, hashes = _strings(block, length)
            own = maybe_repeated(marks, bits, hashes)
            text, starts = text[own], starts[own]
            part = starts // length
            cuts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
            begins = pa.ListArray.from_arrays(pa.array(np.append(cuts, len(text)), pa.int32()), pa.array(starts, pa.int64()))
            yield record_batch(content=rows["content"].take(pa.array(text[cuts])), part=part[cuts], begins=begins)

    lone = (map_arrow(stretches, count, "string bigint, n bigint, content bigint, begin bigint").groupBy("string")
            .agg(F.sum("n").alias("n"), F.max("content").alias("content"), F.max("begin").alias("begin")).where("n = 1")
            .groupBy("content", F.floor(F.col("begin") / length).alias("part")).agg(F.collect_list("begin").alias("lone")))
    found = map_arrow(stretches, candidates, "content bigint, part bigint, begins array<bigint>").join(lone, ["content", "part"], "left")
    left = F.when(F.col("lone").isNull(), F.col("begins")).otherwise(F.array_except("begins", "lone"))
    return found.select("content", F.array_min(left).alias("begin"), F.array_max(left).alias("end")).where("begin is not null").distinct()


def repeated_strings(docs: DataFrame, length: int = 200, batches: int = 2) -> DataFrame:
    """``(doc_id, text_key, starts, ends)``: byte ranges of each text made of strings that also start elsewhere.

    ``docs`` has doc_id, text and text_key, a hash of the text.
    """
    def keys(block: TextBlock) -> np.ndarray:
        found = find_stretches(block, length)
        return np.concatenate([found.key, found.key[found.folded]])

    bits = choose_bits(docs, cells_a_byte=0.2)
    marks = mark_repeated(docs, keys, bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            found = find_stretches(block, length)
            own = maybe_repeated(marks, bits, found.key)
            doc = pa.array(found.docs[own])
            yield record_batch(doc_id=rows["doc_id"].take(doc), text_key=rows["text_key"].take(doc),
                               key=found.key[own].view(np.int64), content=found.content[own].view(np.int64),
                               first=found.first[own], last=found.last[own], folded=found.folded[own])

    stretches = cut_lineage(map_arrow(docs, describe, "doc_id bigint, text_key bigint, key bigint, content bigint, "
                                                      "first bigint, last bigint, folded boolean"), "stretches")
    index = _index(stretches, batches)
    open_keys = cut_lineage(index.groupBy("key").agg(F.count("*").alias("contents"), F.max("folded").alias("folded"))
                            .where("contents > 1 or folded").select("key"), "open-pieces")
    open_marks = mark_keys(open_keys, bits)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches):
            found = find_stretches(block, length)
            own = np.flatnonzero(maybe_repeated(open_marks, bits, found.key))
            own = own[np.unique(found.content[own], return_index=True)[1]]
            begins = found.first[own] + block.offsets[found.docs[own]]
            ends = found.last[own] + block.offsets[found.docs[own]] + length
            raw = block.data.tobytes()
            yield record_batch(key=found.key[own].view(np.int64), content=found.content[own].view(np.int64),
                               bytes=pa.array([raw[a:b] for a, b in zip(begins, ends)], pa.binary()))

    # Neighbours by piece give fewer rows to count; a piece with very many stretches is still split over tasks.
    opened = cut_lineage(map_arrow(docs.select("text"), contents, "key bigint, content bigint, bytes binary")
                         .hint("rebalance", F.col("key")).sortWithinPartitions("key", "content").drop("key"), "open-stretches")
    shared = _shared_strings(opened, length)
    whole = index.where("n > 1").groupBy("content").agg(F.lit(0).cast("bigint").alias("begin"), F.lit(None).cast("bigint").alias("end"))
    ranges = stretches.select("doc_id", "text_key", "content", "first", "last").join(shared.unionByName(whole), "content").select(
        "doc_id", "text_key", (F.col("first") + F.col("begin")).alias("start"),
        (F.coalesce(F.col("first") + F.col("end"), "last") + length).alias("stop"))
    return ranges.groupBy("doc_id", "text_key").agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("ends"))


def remove_repeated_strings(docs: DataFrame, length: int = 200, batches: int = 2) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes left), ``n_bytes``, ``n_removed`` and ``n_spans`` for every row of ``docs``.

    A null text is an empty one. Repeated rows count as occurrences of their own, so
    their long strings go from all of them.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            removed = np.zeros(len(block.data), dtype=bool)
            for i in np.flatnonzero(rows["starts"].is_valid().to_numpy(zero_copy_only=False)):
                a, b = block.offsets[i], block.offsets[i + 1]
                removed[a:b] = covered(b - a, *(rows[c][int(i)].values.to_numpy() for c in ("starts", "ends")))
            kept, spans, gone = [], [], []
            for a, b in zip(block.offsets[:-1], block.offsets[1:]):
                own = removed[a:b]
                kept.append(block.data[a:b][~own].tobytes())
                gone.append(int(own.sum()))
                spans.append(int((np.diff(own.astype(np.int8), prepend=0) == 1).sum()))
            yield record_batch(doc_id=rows["doc_id"], kept=pa.array(kept, pa.binary()), n_bytes=np.diff(block.offsets),
                               n_removed=pa.array(gone, pa.int64()), n_spans=pa.array(spans, pa.int64()))

    found = cut_lineage(repeated_strings(keyed, length, batches).withColumnsRenamed(
        {"doc_id": "found_id", "text_key": "found_key"}), "repeated-ranges")
    # Only texts that may have a range are moved to meet it.
    touched = may_contain(found.select("found_key"), "text_key")
    joined = keyed.where(touched).join(
        found, (F.col("text_key") == F.col("found_key")) & F.col("doc_id").eqNullSafe(F.col("found_id")), "left")
    others = keyed.where(~touched).select("doc_id", "text", *[F.lit(None).cast("array<bigint>").alias(c) for c in ("starts", "ends")])
    joined = joined.select("doc_id", "text", "starts", "ends").unionByName(others)
    return map_arrow(joined.select("doc_id", "text", "starts", "ends"), cut,
                     "doc_id bigint, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint")


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: bytes, removed bytes and runs, and the SHA-256 of what is left."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
