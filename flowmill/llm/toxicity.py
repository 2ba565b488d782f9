"""Toxic passages in texts: word log-odds, maximum-scoring segments, extreme-value calibration.

* Every word has the log-odds of standing in a toxic text rather than a clean
  one. Counts are smoothed by Dirichlet priors that follow the word's
  beginnings: the prior of a word is the estimate of its longest known
  beginning, whose prior is that of the next shorter one. So new forms of a
  known stem count too.
* One linear scan finds all maximal segments of words whose log-odds add up to
  more than their cost. Each is a possible toxic passage.
* The best segment of a clean text grows with the text's length by an
  extreme-value law. That law, fitted to clean texts, tells how much evidence
  the segments of a text are, and a logistic curve turns it into a probability.

The model is fitted to a bounded sample: at most ``texts_a_label`` texts of
each label. Scores cover every word of every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, find_words, mix, substring_hashes, text_blocks
from flowmill.session import cut_lineage, read_table

BEGINNINGS = range(3, 11)
WHOLE_WORD = 0
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.float64())]))
_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


@dataclass
class WordForms:
    """The words of a block, each different one listed once with the hashes of its beginnings.

    ``words`` numbers the different words in text order, ``docs`` tells each word's text, and ``levels`` maps a
    beginning's size in bytes (or ``WHOLE_WORD``) to the different words that have one and its hashes.
    """

    words: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    levels: dict[int, tuple[np.ndarray, np.ndarray]]


def word_forms(block: TextBlock) -> WordForms:
    """Runs of letters in a block of lower-case texts."""
    letters = TextBlock(_LETTERS[block.data], block.offsets)
    sums = letters.prefix_hashes()
    found = find_words(letters, sums=sums)
    hashes, first, words = np.unique(found.hashes, return_index=True, return_inverse=True)
    starts, ends = found.starts[first], found.ends[first]
    levels = {}
    for size in BEGINNINGS:
        own = np.flatnonzero(ends - starts >= size)
        levels[size] = own, mix(substring_hashes(sums, starts[own], starts[own] + size), size)
    levels[WHOLE_WORD] = np.arange(len(hashes)), hashes
    return WordForms(words, found.docs, found.starts, found.ends, levels)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(start, end, score)`` of a sequence, in one pass.

    A segment is maximal when no part of it and nothing around it scores more. Runs of positive scores are taken
    whole, so the loop has one step for each run and the list of open segments moves as in a stack.
    """
    positive = scores > 0
    if not positive.any():
        return []
    total = np.concatenate([[0.0], np.cumsum(scores)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], positive, [False]]).astype(np.int8)))
    found: list[tuple[int, int, float, float, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        left, right = float(total[start]), float(total[end])
        before = len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= left:
                before = found[before][4]
            if before < 0 or found[before][3] >= right:
                break
            start, left = found[before][0], found[before][2]
            del found[before:]
            before -= 1
        found.append((start, end, left, right, before))
    return [(start, end, right - left) for start, end, left, right, _ in found]


@dataclass
class Passage:
    """A segment of a text: its bytes in the block, the sum of its words' scores, and its evidence.

    Evidence is the logarithm of how much rarer such a score is than one segment in a clean text of that length;
    a segment with positive evidence is significant.
    """

    start: int
    end: int
    score: float
    evidence: float


def total_evidence(passages: list[list[Passage]]) -> np.ndarray:
    """The significant evidence of every text, on a logarithmic scale."""
    return np.log1p([sum(max(0.0, p.evidence) for p in own) for own in passages])


@dataclass
class ToxicityModel:
    """Counts of toxic and clean texts by word form, and the calibration of segments.

    ``tables`` maps a level to sorted hashes and two columns of counts. ``base`` is the share of toxic texts in the
    sample, ``strength`` the number of texts that a prior is worth, ``cost`` what a segment pays for each word.
    ``rate`` and ``scale`` are the extreme-value law's parameters, ``curve`` those of the logistic curve.
    """

    tables: dict[int, tuple[np.ndarray, np.ndarray]]
    base: float
    strength: float = 8.0
    cost: float = 1.5
    rate: float = 1.0
    scale: float = 1.0
    curve: tuple[float, float] = (0.0, 1.0)

    def word_scores(self, forms: WordForms, toxic: bool | None = None) -> np.ndarray:
        """Log-odds of every different word; ``toxic`` is the label of the text to leave out of the counts."""
        number = int(forms.words.max()) + 1 if len(forms.words) else 0
        share = np.full(number, self.base)
        for size in [*BEGINNINGS, WHOLE_WORD]:
            own, hashes = forms.levels[size]
            keys, counts = self.tables.get(size, (np.empty(0, dtype=np.uint64), np.empty((0, 2))))
            if not len(keys) or not len(own):
                continue
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            known = keys[at] == hashes
            own, seen = own[known], counts[at[known]].copy()
            if toxic is not None:
                seen[:, 0 if toxic else 1] -= 1
            share[own] = (seen[:, 0] + self.strength * share[own]) / (seen.sum(axis=1) + self.strength)
        share = np.clip(share, 1e-6, 1 - 1e-6)
        return np.log(share / (1 - share)) - np.log(self.base / (1 - self.base))

    def passages(self, block: TextBlock, labels: np.ndarray | None = None) -> tuple[list[list[Passage]], np.ndarray]:
        """All maximal segments of every text with their extreme-value evidence, and the number of words.

        With ``labels``, every text is scored as if the sample had not held it.
        """
        found: list[list[Passage]] = [[] for _ in range(len(block))]
        if not self.tables:
            return found, np.zeros(len(block), dtype=np.int64)
        forms = word_forms(block)
        counts = np.bincount(forms.docs, minlength=len(block))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        if labels is None:
            scores = self.word_scores(forms)[forms.words]
        else:
            toxic = labels[forms.docs].astype(bool)
            scores = np.where(toxic, self.word_scores(forms, True)[forms.words],
                              self.word_scores(forms, False)[forms.words])
        scores = scores - self.cost
        for text in np.unique(forms.docs[scores > 0]).tolist():
            first, last = bounds[text], bounds[text + 1]
            chance = np.log(self.scale * (last - first))
            found[text] = [Passage(int(forms.starts[first + start]), int(forms.ends[first + end - 1]), score,
                                   self.rate * score - chance)
                           for start, end, score in maximal_segments(scores[first:last])]
        return found, counts

    def probability(self, passages: list[list[Passage]]) -> np.ndarray:
        """How likely each text is toxic, given its passages."""
        if not self.tables:
            return np.full(len(passages), self.base)
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * total_evidence(passages), -30, 30)))


def fit_extremes(best: np.ndarray, words: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood ``rate`` and ``scale`` of P(best < x) = exp(-scale * words * exp(-rate * x))."""
    if not len(best) or best.max() <= best.min():
        return 1.0, 1.0
    low, high = 1e-3, 50.0

    def slope(rate: float) -> float:
        weights = words * np.exp(-rate * (best - best.min()))
        return 1 / rate - best.mean() + (weights * best).sum() / weights.sum()

    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, len(best) / float((words * np.exp(-low * best)).sum())


def fit_curve(evidence: np.ndarray, toxic: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one feature by Newton steps, with a weak prior on the slope."""
    features = np.stack([np.ones(len(evidence)), evidence], axis=1)
    curve, prior = np.array([0.0, 0.1]), np.diag([1e-3, 1e-1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(features @ curve, -30, 30)))
        gradient = features.T @ (weights * (toxic - p)) - prior @ curve
        bend = (features * (weights * p * (1 - p))[:, None]).T @ features + prior
        step = np.linalg.solve(bend, gradient)
        curve = curve + step * min(1.0, 2.0 / np.abs(step).max()) if np.abs(step).max() > 1e-10 else curve
    return float(curve[0]), float(curve[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_a_label: int = 4000) -> ToxicityModel:
    """A model from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Of each label, the ``texts_a_label`` ids with the smallest hashes are taken; equal texts count once, as toxic if
    any is. Null ids, labels and texts are left out. Without texts of both labels every score is the share of toxic
    labels, or 0 if there are none.
    """
    marks = (labels.where("doc_id is not null and toxic in (0, 1)")
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, 1.0 if 1 in sizes else 0.0)
    by_hash = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [marks.where(F.col("toxic") == v).orderBy(*by_hash).limit(texts_a_label) for v in (0, 1)]
    sample = cut_lineage(
        docs.where("text is not null").select("doc_id", F.lower("text").alias("text"))
        .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
        .groupBy("text").agg(F.max("toxic").alias("toxic")), "toxicity-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            forms = word_forms(block)
            toxic = rows["toxic"].to_numpy().astype(bool)
            pairs = np.unique(forms.docs * np.int64(len(forms.levels[WHOLE_WORD][0]) + 1) + forms.words)
            docs_of, words_of = np.divmod(pairs, len(forms.levels[WHOLE_WORD][0]) + 1)
            for level, (own, hashes) in forms.levels.items():
                keys, key_of = np.unique(hashes, return_inverse=True)
                form = np.full(len(forms.levels[WHOLE_WORD][0]), -1)
                form[own] = key_of
                has = form[words_of] >= 0
                seen = np.unique(docs_of[has] * np.int64(len(keys) + 1) + form[words_of[has]])
                docs_with, forms_with = np.divmod(seen, len(keys) + 1)
                marked = np.bincount(forms_with, weights=toxic[docs_with], minlength=len(keys)).astype(np.int32)
                every = np.bincount(forms_with, minlength=len(keys)).astype(np.int32)
                yield record_batch(level=pa.array(np.full(len(keys), level), pa.int32()), key=keys.view(np.int64),
                                   toxic=marked, clean=every - marked)

    counts = (map_arrow(sample, count, "level int, key bigint, toxic int, clean int").groupBy("level", "key")
              .agg(F.sum("toxic").cast("int").alias("toxic"), F.sum("clean").cast("int").alias("clean"))
              .where(F.col("toxic") + F.col("clean") > 1).toArrow())
    level, key = counts["level"].to_numpy(), counts["key"].to_numpy().view(np.uint64)
    seen = np.stack([counts["toxic"].to_numpy(), counts["clean"].to_numpy()], axis=1)
    tables = {}
    for n in [*BEGINNINGS, WHOLE_WORD]:
        own = np.flatnonzero(level == n)
        own = own[np.argsort(key[own])]
        tables[n] = key[own], seen[own]
    taken = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    model = ToxicityModel(tables, (taken.get(1, 0) + 0.5) / (sum(taken.values()) + 1))
    return calibrate(model, sample, {v: sizes[v] / taken[v] for v in taken})


def calibrate(model: ToxicityModel, sample: DataFrame, weights: dict[int, float]) -> ToxicityModel:
    """Fit the extreme-value law and the logistic curve to the texts of the sample, each left out of its own counts."""
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            found, words = model.passages(block, rows["toxic"].to_numpy())
            yield record_batch(toxic=rows["toxic"], words=words,
                               scores=pa.array([[p.score for p in own] for own in found], pa.list_(pa.float64())))

    rows = map_arrow(sample, best, "toxic int, words bigint, scores array<double>").toArrow()
    toxic, words, scores = rows["toxic"].to_numpy(), rows["words"].to_numpy(), rows["scores"].to_pylist()
    order = np.lexsort([[sum(own) for own in scores], words, toxic])
    toxic, words, scores = toxic[order], words[order], [scores[i] for i in order]
    clean = (toxic == 0) & (words > 0)
    highest = np.array([max(own, default=0.0) for own in scores])
    rate, scale = fit_extremes(highest[clean], words[clean])
    evidence = total_evidence([[Passage(0, 0, s, rate * s - np.log(scale * n)) for s in own]
                               for own, n in zip(scores, words)])
    curve = fit_curve(evidence, toxic, np.array([weights[v] for v in toxic.tolist()]))
    return replace(model, rate=rate, scale=scale, curve=curve)


def find_toxic_passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the significant ``passages`` of every row of ``docs``.

    A passage has its first and last character (``start``, exclusive ``end``, in code points of the text in lower
    case) and its ``evidence``. Null and empty texts have none. Repeated rows give repeated rows; other columns of
    ``docs`` are not used.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            found, _ = model.passages(block)
            spans = [[{"start": characters(block, i, p.start), "end": characters(block, i, p.end),
                       "evidence": p.evidence} for p in own if p.evidence > 0] for i, own in enumerate(found)]
            yield record_batch(doc_id=rows["doc_id"], score=model.probability(found), passages=pa.array(spans, SPANS))

    texts = docs.select(F.col("doc_id").cast("bigint"), F.lower("text").alias("text"))
    return map_arrow(texts, find, "doc_id bigint, score double, "
                                  "passages array<struct<start:bigint,end:bigint,evidence:double>>")


def characters(block: TextBlock, text: int, place: int) -> int:
    """The number of characters of a text before a byte of the block."""
    return int(np.count_nonzero((block.data[block.offsets[text]:place] & 0xC0) != 0x80))


def toxicity_report(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every row of ``documents``; the labels of a quarter of the ids are held out from fitting."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = find_toxic_passages(docs, fit_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score",
                        (F.col("score") >= threshold).cast("int").alias("predicted"))
