"""Language identification, words first.

A known word counts with its log frequency in each language. An unseen word is
scored from each of its characters by the longest known character n-gram that
begins there. Texts are compared in lower case and by runs of letters.

The model is fitted to a bounded sample of labelled texts: about
``texts_a_language`` of each language, chosen by a hash of the row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, find_words, mix, substring_hashes, text_blocks
from flowmill.session import read_table

LONGEST = 4
UNKNOWN = "und"
_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


class _Features:
    """The words of a block and, for chosen words, the n-grams from each character."""

    def __init__(self, block: TextBlock):
        self.block = TextBlock(_LETTERS[block.data], block.offsets)
        self.sums = self.block.prefix_hashes()
        self.words = find_words(self.block, sums=self.sums)

    def characters(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte and word number of every character of the chosen words."""
        starts, ends = self.words.starts[chosen], self.words.ends[chosen]
        sizes = ends - starts
        places = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        word = np.repeat(np.flatnonzero(chosen), sizes)
        first = (self.block.data[places] & 0xC0) != 0x80
        return places[first], word[first]

    def grams(self, places: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Characters from which a word has ``size`` more, and the hashes of these."""
        n = len(places) - size + 1
        if n <= 0:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
        at = np.flatnonzero(word[:n] == word[size - 1:])
        last = at + size
        inside = last < len(places)
        same = np.zeros(len(at), dtype=bool)
        same[inside] = word[last[inside]] == word[at[inside]]
        ends = self.words.ends[word[at]]
        ends[same] = places[last[same]]
        return at, mix(substring_hashes(self.sums, places[at], ends), size)


class LanguageModel:
    """Log frequencies by language of words (level 0) and character n-grams (their length), as sorted tables."""

    def __init__(self, languages: list[str], level: np.ndarray, key: np.ndarray, lang: np.ndarray, count: np.ndarray):
        """Each place of the four arrays holds a level, a hash, a language number and how often that language has it."""
        self.languages, self.tables = languages, {}
        for n in range(LONGEST + 1):
            own = level == n
            keys, place = np.unique(key[own].view(np.uint64), return_inverse=True)
            counts = np.zeros((len(keys), len(languages)))
            np.add.at(counts, (place, lang[own]), count[own])
            smooth = counts + 0.1
            self.tables[n] = keys, np.log(smooth / smooth.sum(axis=0)).astype(np.float32)

    def look_up(self, level: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known, and the rows of these in the table of log frequencies."""
        keys, logs = self.tables[level]
        if not len(keys):
            return np.zeros(len(hashes), dtype=bool), logs[:0]
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        known = keys[at] == hashes
        return known, logs[at[known]]

    def predict(self, block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """The best language number and its probability for every text."""
        found = _Features(block)
        scores = np.zeros((len(block), len(self.languages)))

        def add(docs: np.ndarray, logs: np.ndarray) -> None:
            for i in range(len(self.languages)):
                scores[:, i] += np.bincount(docs, weights=logs[:, i], minlength=len(block))

        known, logs = self.look_up(0, found.words.hashes)
        add(found.words.docs[known], logs)
        places, word = found.characters(~known)
        open_ = np.ones(len(places), dtype=bool)
        for n in range(LONGEST, 0, -1):
            at, hashes = found.grams(places, word, n)
            left = open_[at]
            at, hashes = at[left], hashes[left]
            known, logs = self.look_up(n, hashes)
            open_[at[known]] = False
            add(found.words.docs[word[at[known]]], logs / n)
        scores -= scores.max(axis=1, keepdims=True)
        weights = np.exp(scores)
        return scores.argmax(axis=1), weights.max(axis=1) / weights.sum(axis=1)


def fit_languages(docs: DataFrame, texts_a_language: int = 1500, entries: int = 100_000) -> LanguageModel:
    """A model from ``text`` and ``lang`` of ``docs``; rows without either are left out.

    Of words and of each length of n-grams, the most frequent ``entries`` of every language are kept, so that
    languages don't crowd each other out.
    """
    labelled = docs.where("text is not null and lang is not null").select(F.lower("text").alias("text"), "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], *np.empty((4, 0), dtype=np.int64))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, texts_a_language / sizes[lang]))])
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {lang: i for i, lang in enumerate(languages)}
        for rows, block in text_blocks(batches):
            lang = np.array([numbers[x] for x in rows["lang"].to_pylist()])
            found = _Features(block)
            of_word = lang[found.words.docs]
            places, word = found.characters(np.ones(len(of_word), dtype=bool))
            levels = [(0, of_word, found.words.hashes)]
            for n in range(1, LONGEST + 1):
                at, hashes = found.grams(places, word, n)
                levels.append((n, of_word[word[at]], hashes))
            for level, own, hashes in levels:
                for i in np.unique(own):
                    keys, counts = np.unique(hashes[own == i], return_counts=True)
                    yield record_batch(level=pa.array(np.full(len(keys), level), pa.int32()), key=keys.view(np.int64),
                                       lang=pa.array(np.full(len(keys), i), pa.int32()), n=counts)

    counts = map_arrow(chosen, count, "level int, key bigint, lang int, n bigint").groupBy("level", "key", "lang").agg(
        F.sum("n").alias("n"))
    by_frequency = Window.partitionBy("level", "lang").orderBy(F.desc("n"), "key")
    most = counts.withColumn("place", F.row_number().over(by_frequency)).where(F.col("place") <= entries).toPandas()
    return LanguageModel(languages, *(most[c].to_numpy(np.int64) for c in ("level", "key", "lang", "n")))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row; ``und`` with score 0 for texts without letters."""
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            best, score = model.predict(block)
            sure = rows["has_letters"].to_numpy(zero_copy_only=False).astype(bool)
            yield record_batch(doc_id=rows["doc_id"], score=np.where(sure, score, 0.0),
                               lang_pred=[model.languages[b] if s else UNKNOWN for b, s in zip(best, sure)])

    has_letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    texts = docs.select("doc_id", F.lower("text").alias("text"), has_letters.alias("has_letters"))
    if not model.languages:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(UNKNOWN).alias("lang_pred"))
    return map_arrow(texts, predict, "doc_id bigint, score double, lang_pred string")


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every row of ``documents``; a quarter of the ids is held out from fitting."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
