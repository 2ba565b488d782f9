"""Vectorised words over Arrow text columns.

Operators that read every word of every text share this module. A text column
is taken as raw UTF-8 bytes, in blocks of a quarter of a megabyte, and words, their
hashes and windows of words are found with array operations on the whole
block, never with a Python loop over words.

A word is a run of characters other than space and the control characters
tab to carriage return. A null text is an empty text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flowmill.llm.tables import LatestResult

#: Operators hold some ten 64-bit values for each byte of a block, and an executor has several workers at once.
BLOCK_BYTES = 250_000

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that every bit depends on every other."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (2**64 - 1))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@LatestResult
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, dtype=np.uint64)
    down = np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def _powers_for(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 18, 1 << size.bit_length()))


@dataclass
class TextBlock:
    """Some texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def prefix_hashes(self, lower: bool = False) -> np.ndarray:
        """Running sums from which ``substring_hashes`` takes the hash of any substring."""
        data = _LOWER[self.data] if lower else self.data
        sums = np.empty(len(data) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(_BYTE_VALUES[data] * _powers_for(len(data))[0][:len(data)], out=sums[1:])
        return sums


def substring_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the substrings ``starts[i]:ends[i]``, equal for equal bytes in any block."""
    return mix((sums[ends] - sums[starts]) * _powers_for(len(sums))[1][starts])


@dataclass
class Words:
    """The words of a block in order: byte ranges, the text each lies in, and hashes."""

    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def windows(self, size: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words inside one text."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        first = np.flatnonzero(self.docs[:n] == self.docs[size - 1:])
        total = np.zeros(n, dtype=np.uint64)
        for i in range(size):
            total = total * np.uint64(0x9FB21C651E98DF25) + self.hashes[i:i + n]
        return first, mix(total[first], seed + 1)


def find_words(block: TextBlock, lower: bool = False, sums: np.ndarray | None = None) -> Words:
    """All words of the block; ``lower`` takes A-Z as a-z in the hashes."""
    inside = ~_SPACE[block.data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(inside))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    counts = np.diff(np.searchsorted(starts, block.offsets))
    docs = np.repeat(np.arange(len(block)), counts)
    hashes = substring_hashes(block.prefix_hashes(lower) if sums is None else sums, starts, ends)
    return Words(starts, ends, docs, hashes, counts)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, TextBlock]]:
    """Cut Arrow batches into slices of about ``block_bytes`` of text, a longer text alone, with their bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(before + sizes, before[start] + block_bytes, side="right")))
            part = batch.slice(start, stop - start)
            yield part, as_block(part[column])
            start = stop


def as_block(texts: pa.Array) -> TextBlock:
    """The bytes and offsets of an Arrow string array."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    ends = ends.astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]] if data is not None else np.empty(0, dtype=np.uint8)
    return TextBlock(raw, ends - ends[0])


def per_text(values: np.ndarray, docs: np.ndarray, texts: int) -> np.ndarray:
    """Sum ``values`` by text."""
    return np.bincount(docs, weights=values, minlength=texts).astype(np.int64)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in any of the half-open ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def in_text_repeats(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (text, hash) pairs: which occur more than once, and which are the first of their kind."""
    keys = mix(hashes + docs.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F), 5)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, first = np.zeros(len(keys), dtype=bool), np.ones(len(keys), dtype=bool)
    repeated[order[1:]] |= same
    repeated[order[:-1]] |= same
    first[order[1:]] = ~same
    return repeated, first
