"""A distributed one-row count-min sketch that tells which hashes may occur in more than one text.

Every partition counts its hashes in cells; the partition sketches are merged
cell by cell, and cells that reach two are marked. A cell can only
overestimate, so a hash whose cell is not marked is certain to be alone. The
marks are one bit a cell and are written to the shared folder, where each
task reads them once.

The number of cells follows the size of the input up to ``max_bits``. Beyond
that more lonely hashes pass the filter and the exact step that follows has
more rows, but no repeated hash is ever lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.llm.tables import LatestResult, map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, text_blocks
from flowmill.session import run_dir

_SLICE_BITS = 16
_FLUSH = 2_000_000
#: A task sends cells on when it has about this many for each slice, so the rows sent grow with the input alone.
_HASHES_A_ROW = 256


def choose_bits(docs: DataFrame, text: str = "text", cells_a_byte: float = 1.3, max_bits: int = 30) -> int:
    """Bits of a cell number so that there are about eight cells for each word of the input."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return min(max_bits, max(20, int(size * cells_a_byte).bit_length()))


def mark_repeated(docs: DataFrame, hashes: Callable[[TextBlock], np.ndarray], bits: int, text: str = "text") -> str:
    """Write the marks for ``hashes``, which gives each hash of a text once, and return their path."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cells((hashes(block) for _, block in text_blocks(batches, text)), bits)

    return _write_marks(map_arrow(docs.select(text), count, "slice int, cells binary"))


def mark_repeated_values(rows: DataFrame, hashes: Callable[[pa.RecordBatch], np.ndarray], bits: int) -> str:
    """Write the marks for ``hashes``, which gives the hashes of some rows, and return their path."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _cells(map(hashes, batches), bits)

    return _write_marks(map_arrow(rows, count, "slice int, cells binary"))


def mark_keys(keys: DataFrame, bits: int) -> str:
    """Write marks for every value of the only column of ``keys``, 64-bit hashes, and return their path."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cells = (batch[0].to_numpy().view(np.uint64) >> np.uint64(64 - bits)).astype(np.uint32)
                yield _by_slice(np.repeat(cells, 2))

    return _write_marks(map_arrow(keys, count, "slice int, cells binary"))


def may_contain(keys: DataFrame, column: str) -> Column:
    """Whether a 64-bit hash ``column`` may be among the only column of ``keys``; never false for one that is."""
    bits = min(30, max(20, (16 * keys.count()).bit_length()))
    marks = mark_keys(keys, bits)

    def known(hashes: pd.Series) -> pd.Series:
        return pd.Series(maybe_repeated(marks, bits, hashes.to_numpy().view(np.uint64)))

    return F.pandas_udf(known, "boolean")(F.col(column))


def _write_marks(counts: DataFrame) -> str:
    path = run_dir(counts.sparkSession, "repeated-cells")
    merged = map_arrow(counts.repartition("slice").sortWithinPartitions("slice"), _merge, "slice int, marks binary")
    merged.write.parquet(path)
    return path


def _cells(hashes: Iterator[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """The cells of many hashes by slice, in rows of a good size."""
    together = max(_HASHES_A_ROW << (bits - _SLICE_BITS), 1 << 18)
    waiting, size = [], 0
    for some in hashes:
        waiting.append((some >> np.uint64(64 - bits)).astype(np.uint32))
        size += len(waiting[-1])
        if size >= together:
            yield _by_slice(np.concatenate(waiting))
            waiting, size = [], 0
    if size:
        yield _by_slice(np.concatenate(waiting))


def _by_slice(cells: np.ndarray) -> pa.RecordBatch:
    cells.sort()
    slices = cells >> np.uint32(_SLICE_BITS)
    starts = np.flatnonzero(np.concatenate([[True], slices[1:] != slices[:-1]]))
    low = cells.astype(np.uint16)
    offsets = np.append(starts, len(low)).astype(np.int32) * 2
    payload = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
    return record_batch(slice=slices[starts].astype(np.int32), cells=payload)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the cells of each slice, of which all rows come one after another."""
    current, counts, waiting, size = None, None, [], 0

    def add() -> None:
        nonlocal waiting, size
        if waiting:
            found = np.bincount(np.frombuffer(b"".join(waiting), dtype=np.uint16), minlength=1 << _SLICE_BITS)
            np.minimum(counts + np.minimum(found, 2), 2, out=counts)
        waiting, size = [], 0

    def marks() -> Iterator[pa.RecordBatch]:
        add()
        if current is not None and (counts > 1).any():
            yield record_batch(slice=pa.array([current], pa.int32()), marks=[np.packbits(counts > 1).tobytes()])

    for batch in batches:
        for number, cells in zip(batch["slice"].to_pylist(), batch["cells"].to_pylist()):
            if number != current:
                yield from marks()
                current, counts = number, np.zeros(1 << _SLICE_BITS, dtype=np.int64)
            waiting.append(cells)
            size += len(cells)
            if size >= _FLUSH:
                add()
    yield from marks()


@LatestResult
def _load(path: str, bits: int) -> np.ndarray:
    files, inner = pa.fs.FileSystem.from_uri(path)
    marks = np.zeros((1 << (bits - _SLICE_BITS), 1 << (_SLICE_BITS - 3)), dtype=np.uint8)
    for info in files.get_file_info(pa.fs.FileSelector(inner)):
        if info.base_name.endswith(".parquet"):
            for batch in pq.ParquetFile(files.open_input_file(info.path)).iter_batches(batch_size=512):
                if batch.num_rows:
                    rows = np.frombuffer(b"".join(batch["marks"].to_pylist()), dtype=np.uint8)
                    marks[batch["slice"].to_numpy()] = rows.reshape(batch.num_rows, -1)
    return marks.ravel()


def maybe_repeated(path: str, bits: int, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may occur in more than one text; never false for one that does."""
    cells = hashes >> np.uint64(64 - bits)
    return (_load(path, bits)[cells >> np.uint64(3)] >> (np.uint8(7) - (cells & np.uint64(7)).astype(np.uint8))) & 1 > 0
