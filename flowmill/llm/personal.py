"""Personal data: e-mail addresses, IP addresses, card numbers and phone numbers.

Patterns with checks find the well-formed ones. A character-level tagger,
trained on windows labelled with such spans, adds others that look alike, such
as card numbers with a mistyped digit. Long texts are tagged in overlapping
windows, and each character takes its tag from the window that holds it nearest
its middle.

Every kind has a digit or an at sign, so windows without either are not tagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.tagger import KINDS, WINDOW, Tagger, character_codes
from flowmill.llm.textblocks import text_blocks
from flowmill.session import read_table

Span = tuple[int, int, int]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_SIGNS = np.zeros(256, dtype=bool)
_SIGNS[[ord("@"), *range(ord("0"), ord("9") + 1)]] = True


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(int(d) for d in digits[::-2]) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[Span]:
    """``(kind number, start, end)`` of well-formed data, by kind and place.

    Matches of a kind don't overlap and are taken from the left. One that fails its check
    (Luhn sum, number of digits, size of address parts) is dropped whole.
    """
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append((0, start, free))
        at = text.find("@", free)
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m.groups()):
            spans.append((1, m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((3, m.start(), m.end()))
    return spans


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _near_signs(points: np.ndarray) -> np.ndarray:
    """Numbers of the half-overlapping windows that hold a digit or an at sign."""
    at = np.flatnonzero(_SIGNS[np.minimum(points, 255)])
    half = WINDOW // 2
    return np.unique(np.concatenate([at // half, at // half - 1]))


def _windows(points: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Character codes of the windows; window ``n`` begins at ``n`` half windows, with spaces outside the text."""
    half = WINDOW // 2
    padded = np.full(len(points) + 4 * half, ord(" "), dtype=np.uint32)
    padded[half:half + len(points)] = points
    return character_codes(padded[(numbers[:, None] + 1) * half + np.arange(WINDOW)])


def labelled_windows(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    """Training windows of a text and their tags."""
    points = _code_points(text)
    half, tags = WINDOW // 2, np.zeros(len(points) + 2 * WINDOW, dtype=np.int64)
    for kind, start, end in reversed(spans):
        tags[half + start:half + end] = 2 * kind + 2
        tags[half + start] = 2 * kind + 1
    numbers = _near_signs(points)
    return _windows(points, numbers), tags[(numbers[:, None] + 1) * half + np.arange(WINDOW)]


def _plausible(kind: int, text: str) -> bool:
    digits = len(_digits(text))
    return ["@" in text and "." in text, text.count(".") == 3 and digits >= 4, 12 <= digits <= 19, 7 <= digits <= 15][kind]


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger finds in each text, trimmed, without those that can't be of their kind."""
    points = [_code_points(t) for t in texts]
    numbers = [_near_signs(p) for p in points]
    half, found, tags = WINDOW // 2, [], []
    windows = np.concatenate([np.empty((0, WINDOW), dtype=np.int64), *[_windows(p, n) for p, n in zip(points, numbers)]])
    for start in range(0, len(windows), 4096):
        tags.append(tagger.decode(windows[start:start + 4096]))
    tags = np.concatenate(tags) if tags else windows
    done = 0
    for text, own in zip(texts, numbers):
        merged = np.zeros(len(text) + 4 * half, dtype=np.int64)
        middle = (own[:, None] + 1) * half + np.arange(half // 2, half // 2 + half)
        merged[middle] = tags[done:done + len(own), half // 2:half // 2 + half]
        done += len(own)
        merged = merged[half:half + len(text)]
        kinds = (merged + 1) // 2
        edges = np.flatnonzero((np.diff(kinds, prepend=0) != 0) | ((merged % 2 == 1) & (merged > 0)))
        spans = []
        for start, end in zip(edges.tolist(), [*edges[1:].tolist(), len(text)]):
            if kinds[start]:
                kind, piece = int(kinds[start]) - 1, text[start:end]
                start += len(piece) - len(piece.lstrip())
                end -= len(piece) - len(piece.rstrip())
                if _plausible(kind, text[start:end]):
                    spans.append((kind, start, end))
        found.append(spans)
    return found


def train_tagger(docs: DataFrame, windows: int = 1500, text: str = "text") -> Tagger:
    """A tagger fitted to at most ``windows`` windows of ``docs``, labelled by the patterns.

    The windows with the smallest hashes are taken, so the choice is the same in every run.
    Without any window the tagger is untrained and ``None`` is returned.
    """
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, value in _texts_with_signs(batches, text):
            codes, tags = labelled_windows(value, pattern_spans(value))
            yield record_batch(codes=pa.array([c.astype(np.uint8).tobytes() for c in codes], pa.binary()),
                               tags=pa.array([t.astype(np.uint8).tobytes() for t in tags], pa.binary()))

    rows = map_arrow(docs.select(text), label, "codes binary, tags binary").orderBy(
        F.xxhash64("codes", "tags"), "codes").limit(windows).collect()
    if not rows:
        return None
    tagger = Tagger()
    tagger.train(*[np.frombuffer(b"".join(r[i] for r in rows), dtype=np.uint8).astype(np.int64).reshape(-1, WINDOW)
                   for i in range(2)])
    return tagger


def _texts_with_signs(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[tuple[int, str]]:
    for rows, block in text_blocks(batches, text):
        for i in _signed(block):
            yield i, block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace")


def _signed(block) -> list[int]:
    """Texts of a block that have a digit or an at sign."""
    return np.unique(np.searchsorted(block.offsets, np.flatnonzero(_SIGNS[block.data]), side="right") - 1).tolist()


def _all_spans(block, tagger: Tagger | None) -> dict[int, tuple[list[Span], list[Span]]]:
    """For texts with any: pattern spans, and these with the tagger's spans that touch none of them."""
    chosen = _signed(block)
    texts = [block.data[block.offsets[i]:block.offsets[i + 1]].tobytes().decode("utf-8", "replace") for i in chosen]
    tagged = tagged_spans(texts, tagger) if tagger else [[]] * len(texts)
    found = {}
    for i, text, more in zip(chosen, texts, tagged):
        base = pattern_spans(text)
        taken = np.zeros(len(text) + 1, dtype=bool)
        for _, start, end in base:
            taken[start:end] = True
        found[i] = base, sorted(base + [s for s in more if not taken[s[1]:s[2]].any()])
    return found


def _write(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """For every row: ``doc_id``, pattern spans by kind and place, and all spans, as ``kind:start:end`` joined by commas.

    Places count code points. A null or empty text has no spans.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            found = _all_spans(block, tagger)
            both = [found.get(i, ([], [])) for i in range(len(block))]
            counts = {f"n_{name}": pa.array([sum(s[0] == k for s in base) for base, _ in both], pa.int64())
                      for k, name in enumerate(KINDS)}
            yield record_batch(doc_id=rows["doc_id"], **counts, pattern_spans=[_write(base) for base, _ in both],
                               spans=[_write(every) for _, every in both])

    counts = ", ".join(f"n_{name} bigint" for name in KINDS)
    return map_arrow(docs.select("doc_id", "text"), find, f"doc_id bigint, {counts}, pattern_spans string, spans string")


def mask_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; overlapping spans become one."""
    place = docs.columns.index("text")

    def mask(text: str, spans: list[Span]) -> str:
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in spans):
            if start >= done:
                parts += [text[done:start], f"[{KINDS[kind]}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            found = {i: spans for i, (_, spans) in _all_spans(block, tagger).items() if spans}
            if found:
                texts = rows["text"].to_pylist()
                for i, spans in found.items():
                    texts[i] = mask(texts[i], spans)
                rows = rows.set_column(place, rows.schema.field("text"), pa.array(texts, rows.schema.field("text").type))
            yield rows

    return map_arrow(docs, replace, docs.schema)


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every row of ``documents``, with a digest of the pattern spans."""
    docs = read_table(spark, folder, "documents")
    found = find_personal_data(docs, train_tagger(docs))
    return found.withColumn("base_sha256", F.sha2("pattern_spans", 256)).select(
        "doc_id", *[f"n_{name}" for name in KINDS], "base_sha256", "spans")
