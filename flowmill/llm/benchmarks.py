"""Benchmark decontamination: find benchmark items in documents in spite of small edits.

Texts are compared as letters and digits alone, in lower case. One edit
changes at most q of an item's character q-grams. So of an item with n
different q-grams, a region within k edits still has n - qk, all on diagonals at
most k apart (the q-gram lemma). Shared q-grams are counted in overlapping
bands of diagonals; only regions that reach the bound are aligned, in a band k
wide. Each q-gram counts at one place of an item only, so the work on a
repetitive text grows with its length alone.

Items too short for a q-gram are looked for as sequences of whole words.

The index of q-grams is built for slices of the items of bounded size, one
pass over the documents for each slice.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import text_blocks
from flowmill.session import read_table

Q = 12
_DROPPED = bytes(b for b in range(128) if not chr(b).isalnum())


def plain(text: str | None) -> bytes:
    """Lower-case letters and digits of a text, as UTF-8."""
    kept = (text or "").lower().encode("utf-8", "replace").translate(None, _DROPPED)
    return kept if kept.isascii() else re.sub(r"\W+", "", kept.decode()).encode()


def spaced_words(text: str | None) -> str:
    """Lower-case words of a text with a space before and after each."""
    return " ".join(["", *re.findall(r"[^\W_]+", (text or "").lower()), ""])


def grams(data: np.ndarray) -> np.ndarray:
    """A number for the ``Q`` bytes from each place on, equal only by a rare accident for different bytes."""
    if len(data) < Q:
        return np.empty(0, dtype=np.uint64)
    two = data[:-1].astype(np.uint64) | data[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    return (eight[:-4] * np.uint64(0x9E3779B97F4A7C15)) ^ (four[8:] * np.uint64(0xC2B2AE3D27D4EB4F))


class ItemIndex:
    """The different q-grams of some items, with a bitmap that answers most look-ups, and the short items as words.

    An item may have as many edits as ``edit_percent`` of its length, but no more than leave one of its q-grams whole.
    """

    def __init__(self, items: list[tuple[int, str | None]], edit_percent: int):
        self.items = [(number, plain(text)) for number, text in items]
        parts, places = [], []
        for _, text in self.items:
            keys, first = np.unique(grams(np.frombuffer(text, dtype=np.uint8)), return_index=True)
            parts.append(keys)
            places.append(first)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        self.edits = np.minimum([len(text) * edit_percent // 100 for _, text in self.items], np.maximum(sizes - 1, 0) // Q)
        self.needed = sizes - Q * self.edits
        keys = np.concatenate([np.empty(0, dtype=np.uint64), *parts])
        item = np.repeat(np.arange(len(items)), sizes)
        place = np.concatenate([np.empty(0, dtype=np.int64), *places])
        order = np.argsort(keys, kind="stable")
        self.keys, self.item, self.place = keys[order], item[order], place[order]
        self.known = np.zeros(1 << 22, dtype=bool)
        self.known[self.keys >> np.uint64(42)] = True
        short = {}
        for i, (_, text) in enumerate(items):
            if 0 < len(self.items[i][1]) < Q:
                short.setdefault(spaced_words(text), []).append(i)
        self.short = ahocorasick.Automaton() if short else None
        for words, numbers in short.items():
            self.short.add_word(words, numbers)
        if short:
            self.short.make_automaton()

    def short_items(self, text: str) -> set[int]:
        """Numbers of the short items whose words follow each other in ``text``."""
        return {i for _, numbers in self.short.iter(spaced_words(text)) for i in numbers} if self.short else set()

    def hits(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Place in ``data``, item and place in the item of every shared q-gram."""
        found = grams(data)
        at = np.flatnonzero(self.known[found >> np.uint64(42)])
        low, high = (np.searchsorted(self.keys, found[at], side=s) for s in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        return np.repeat(at, times), self.item[entry], self.place[entry]


def edit_distance(item: bytes, region: bytes, limit: int) -> int:
    """Fewest edits that turn ``item`` into some part of ``region``; above ``limit``, any larger number.

    ``region`` begins up to ``2 * limit`` bytes before the item may, so only a band of diagonals is filled.
    """
    if item in region:
        return 0
    if not limit or len(region) < len(item) - limit:
        return limit + 1
    text, width = np.frombuffer(region, dtype=np.uint8), len(region) - len(item) + 2 * limit + 1
    steps = np.arange(width)
    offsets = steps - limit
    row = np.where((offsets >= 0) & (offsets <= len(region)), 0, limit + 1)
    for i, letter in enumerate(item):
        column = offsets + i
        inside = (column >= 0) & (column < len(text))
        differs = np.ones(width, dtype=np.int64)
        differs[inside] = text[column[inside]] != letter
        differs[~inside] = limit + 1
        best = np.minimum(row + differs, np.append(row[1:], limit + 1) + 1)
        row = np.minimum(np.minimum.accumulate(best - steps) + steps, limit + 1)
        if row.min() > limit:
            return limit + 1
    return int(row.min())


def find_items(data: np.ndarray, offsets: np.ndarray, index: ItemIndex) -> Iterator[tuple[int, int, int]]:
    """``(text number, item number, edits)`` of every item found in the texts ``data[offsets[i]:offsets[i + 1]]``."""
    at, item, place = index.hits(data)
    if not len(at):
        return
    doc = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[doc + 1]
    at, item, place, doc = at[inside], item[inside], place[inside], doc[inside]
    band = (at - place + len(data)) // (index.edits[item] + 1)
    bands, items = 2 * len(data) + 1, len(index.items)
    first = (doc * items + item) * bands + band
    found, counts = np.unique(np.concatenate([first, first - (band > 0)]), return_counts=True)
    pair, band = np.divmod(found, bands)
    enough = counts >= index.needed[pair % items]
    latest, settled, failed = -1, False, set()
    for p, b in zip(pair[enough].tolist(), band[enough].tolist()):
        if p != latest:
            latest, settled, failed = p, False, set()
        if settled:
            continue
        d, i = divmod(p, items)
        k, text = int(index.edits[i]), index.items[i][1]
        start = b * (k + 1) - len(data)
        low = max(int(offsets[d]), start - k)
        region = data[low:min(int(offsets[d + 1]), start + 2 * (k + 1) + len(text) + k)].tobytes()
        if region in failed:
            continue
        distance = edit_distance(text, region, k)
        settled = distance <= k
        if settled:
            yield d, i, distance
        else:
            failed.add(region)


def _slices(items: DataFrame, max_bytes: int) -> Iterator[list[tuple[int, str | None]]]:
    """The items, a bounded amount at a time."""
    waiting, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        waiting.append((row["item_id"], row["text"]))
        size += len(row["text"] or "")
        if size >= max_bytes:
            yield waiting
            waiting, size = [], 0
    if waiting:
        yield waiting


def _finder(index: ItemIndex):
    """A function from Arrow rows to their block-wise matches."""
    def find(block) -> list[tuple[int, int, int]]:
        raw = block.data.tobytes()
        texts = [raw[a:b].decode("utf-8", "replace") for a, b in zip(block.offsets[:-1], block.offsets[1:])]
        short = [(d, i, 0) for d, text in enumerate(texts) for i in index.short_items(text)]
        texts = [plain(text) for text in texts]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        return short + list(find_items(np.frombuffer(b"".join(texts), dtype=np.uint8), offsets, index))
    return find


def benchmark_matches(docs: DataFrame, items: DataFrame, edit_percent: int = 6,
                      slice_bytes: int = 8_000_000) -> DataFrame:
    """``doc_id``, ``item_id`` and ``edits`` for every item found whole in a text of ``docs``.

    Every item is searched. Short and repetitive ones may have fewer edits than ``edit_percent``, and items with fewer
    than 12 letters and digits none; those must appear as whole words. Items without a letter or digit match nothing, and
    null and empty texts contain nothing. An empty table on either side gives no rows. ``items`` may be any size: each
    slice of ``slice_bytes`` characters has a pass of its own.
    """
    schema = "doc_id bigint, item_id bigint, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for items_now in _slices(items, slice_bytes):
        index = ItemIndex(items_now, edit_percent)

        def match(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            find = _finder(index)
            for rows, block in text_blocks(batches):
                hits = find(block)
                if hits:
                    doc, item, edits = map(list, zip(*hits))
                    yield record_batch(doc_id=rows["doc_id"].take(pa.array(doc)),
                                       item_id=pa.array([index.items[i][0] for i in item], pa.int64()),
                                       edits=pa.array(edits, pa.int32()))

        found = found.unionByName(map_arrow(docs.select("doc_id", "text"), match, schema))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame, edit_percent: int = 6,
                      slice_bytes: int = 8_000_000) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found, columns unchanged.

    Items are found as in ``benchmark_matches``. Rows with a null or empty text stay, and repeated rows stay or go together.
    """
    schema = docs.schema
    for items_now in _slices(items, slice_bytes):
        index = ItemIndex(items_now, edit_percent)

        def keep(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            find = _finder(index)
            for rows, block in text_blocks(batches):
                clean = np.ones(len(block), dtype=bool)
                clean[[d for d, _, _ in find(block)]] = False
                yield rows.filter(pa.array(clean))

        docs = map_arrow(docs, keep, schema)
    return docs


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a row of ``documents``, with the number of edits."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
