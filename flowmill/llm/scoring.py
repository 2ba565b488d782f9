"""Language-model scores of texts by a hashed maximum-entropy model with class-factored softmax.

The probability of a token is that of its class, given the tokens before it,
times that of the token within its class. The class distribution is a
log-linear model over hashed features: the last token, the last two, and the
last but one alone. Its weights are trained by gradient steps on every
partition, averaged after each round. Within a class, tokens have their relative training
frequencies.

Frequent tokens form the vocabulary that every task holds. All other tokens
share one class; their training counts, however many, stay in a table and are joined.
A token is a word in lower case (A-Z only), and each text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, find_words, mix, text_blocks
from flowmill.session import cut_lineage, read_table

_END = np.uint64(0x656E64)
_START = np.uint64(0x7374617274)
_BUCKET_BITS = 15
_STEP_TOKENS = 65_536
_PARTS = 16


def tokens_of(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a block and the text of each."""
    words = find_words(block, lower=True)
    docs = np.repeat(np.arange(len(block)), words.counts + 1)
    tokens = np.full(len(docs), _END)
    is_word = np.ones(len(docs), dtype=bool)
    is_word[np.cumsum(words.counts + 1) - 1] = False
    tokens[is_word] = words.hashes
    return tokens, docs


def _before(tokens: np.ndarray, docs: np.ndarray, back: int) -> np.ndarray:
    """The token ``back`` places earlier in the same text, or the start mark."""
    earlier = np.full(len(tokens), _START)
    same = docs[back:] == docs[:-back]
    earlier[back:][same] = tokens[:-back][same]
    return earlier


def context_buckets(tokens: np.ndarray, docs: np.ndarray) -> list[np.ndarray]:
    """Weight rows of the features: last token, last two tokens, last but one."""
    one, two = _before(tokens, docs, 1), _before(tokens, docs, 2)
    shift = np.uint64(64 - _BUCKET_BITS)
    return [(mix(f, seed) >> shift).astype(np.int64) for seed, f in ((1, one), (2, one * np.uint64(3) + mix(two)), (3, two))]


@dataclass
class Vocabulary:
    """Frequent tokens in hash order with their counts and classes, and totals of all training tokens."""

    keys: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    n_classes: int
    total: int
    distinct: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Places in the vocabulary, -1 for other tokens."""
        if not len(self.keys):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        return np.where(self.keys[at] == tokens, at, -1)

    def class_of(self, places: np.ndarray) -> np.ndarray:
        """Classes of tokens by place; tokens outside the vocabulary have the last class."""
        return np.append(self.classes, self.n_classes - 1)[places]


def _log_classes(weights: np.ndarray, buckets: list[np.ndarray]) -> np.ndarray:
    """Log probabilities of the classes for each token (rows)."""
    scores = weights[-1] + weights[buckets[0]]
    for rows in buckets[1:]:
        scores += weights[rows]
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def count_tokens(docs: DataFrame) -> DataFrame:
    """``(token, n)`` over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, block_bytes=8_000_000):
            keys, counts = np.unique(tokens_of(block)[0], return_counts=True)
            yield record_batch(token=keys.view(np.int64), n=counts)

    return map_arrow(docs.select("text"), count, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def _classes(docs: DataFrame, keys: np.ndarray, counts: np.ndarray, n_classes: int) -> np.ndarray:
    """Group the vocabulary by the frequent tokens shortly before each token, over all texts."""
    common = keys[np.sort(np.argsort(-counts, kind="stable")[:64])]

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(keys) * len(common), dtype=np.int64)
        for _, block in text_blocks(batches):
            tokens, docs_of = tokens_of(block)
            place = np.minimum(np.searchsorted(keys, tokens), len(keys) - 1)
            known = keys[place] == tokens
            pairs = []
            for back in (1, 2, 3):
                earlier = _before(tokens, docs_of, back)
                at = np.minimum(np.searchsorted(common, earlier), len(common) - 1)
                both = known & (common[at] == earlier)
                pairs.append(place[both] * len(common) + at[both])
            pair, n = np.unique(np.concatenate(pairs), return_counts=True)
            totals[pair] += n
        pairs = np.flatnonzero(totals)
        for start in range(0, len(pairs), 100_000):
            part = pairs[start:start + 100_000]
            yield record_batch(pair=part, n=totals[part])

    found = map_arrow(docs.select("text"), follow, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    profile = np.bincount(found["pair"].to_numpy(), weights=found["n"].to_numpy(), minlength=len(keys) * len(common)).reshape(len(keys), -1)
    profile = np.sqrt(profile + 0.02)
    profile /= np.linalg.norm(profile, axis=1, keepdims=True)
    centres = profile[np.argsort(-counts, kind="stable")[:n_classes]]
    for _ in range(8):
        nearest = (profile @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            own = nearest == k
            if own.any():
                mean = (profile[own] * np.sqrt(counts[own])[:, None]).sum(axis=0)
                centres[k] = mean / np.linalg.norm(mean)
    return (profile @ centres.T).argmax(axis=1)


def _train_round(docs: DataFrame, vocabulary: Vocabulary, weights: np.ndarray, rate: float) -> np.ndarray:
    """Gradient steps on each partition from ``weights`` on, averaged by the tokens seen."""
    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, square, seen = weights.copy(), np.ones_like(weights), 0
        for _, block in text_blocks(batches):
            tokens, docs_of = tokens_of(block)
            classes, buckets = vocabulary.class_of(vocabulary.find(tokens)), context_buckets(tokens, docs_of)
            seen += len(tokens)
            for start in range(0, len(tokens), _STEP_TOKENS):
                part = slice(start, start + _STEP_TOKENS)
                rows = [b[part] for b in buckets]
                errors = np.exp(_log_classes(own, rows))
                errors[np.arange(len(errors)), classes[part]] -= 1
                gradient = np.zeros_like(own)
                for k in range(errors.shape[1]):
                    for b in rows:
                        gradient[:-1, k] += np.bincount(b, weights=errors[:, k], minlength=len(own) - 1)
                gradient[-1] = errors.sum(axis=0)
                square += gradient ** 2
                own -= rate * gradient / np.sqrt(square)
        if seen:
            yield record_batch(part=pa.array(range(_PARTS), pa.int32()), n=pa.array([seen] * _PARTS, pa.int64()),
                               weights=[p.tobytes() for p in np.array_split(own, _PARTS)])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for batch in batches:
            for part, n, values in zip(*(batch[c] for c in ("part", "n", "weights"))):
                total = sums.setdefault(part.as_py(), [0, 0.0])
                total[0] += n.as_py()
                total[1] = total[1] + n.as_py() * np.frombuffer(values.as_buffer(), dtype=np.float32).astype(np.float64)
        if sums:
            yield record_batch(part=pa.array(sums, pa.int32()), n=pa.array([s[0] for s in sums.values()], pa.int64()),
                               weights=[(s[1] / s[0]).astype(np.float32).tobytes() for s in sums.values()])

    schema = "part int, n bigint, weights binary"
    found = map_arrow(map_arrow(docs.select("text"), steps, schema).repartition(_PARTS, "part"), average, schema).collect()
    if not found:
        return weights
    return np.frombuffer(b"".join(r["weights"] for r in sorted(found)), dtype=np.float32).reshape(weights.shape)


def score_texts(docs: DataFrame, training: DataFrame, vocabulary_size: int = 60_000, n_classes: int = 16,
                rounds: int = 2, rate: float = 0.3) -> DataFrame:
    """Scores for every row of ``docs`` by a model of the texts of ``training``.

    ``n_tokens``; ``n_known``, the tokens that training has; ``train_tokens``;
    ``base_score``, the sum of log10 smoothed frequencies; and ``score``, the
    log10 probability by the model. Each round trains on its own part of the
    training texts, and all rounds together on all of them. A null text is an empty one and
    has only its end token. Without training texts all tokens are unknown.
    """
    counts = cut_lineage(count_tokens(training), "token-counts")
    total, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    top = counts.orderBy(F.desc("n"), "token").limit(vocabulary_size).toArrow()
    keys, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    classes = _classes(training, keys, n, n_classes) if len(keys) else np.empty(0, dtype=np.int64)
    vocabulary = Vocabulary(keys, n, classes, n_classes + 1, total, distinct)
    weights = np.zeros(((1 << _BUCKET_BITS) + 1, n_classes + 1), dtype=np.float32)
    for turn in range(rounds):
        own = F.pmod(F.xxhash64("text", F.lit("round")), F.lit(rounds)) == turn
        weights = _train_round(training.where(own), vocabulary, weights, rate)

    base_total = np.log10(total + 0.5 * (distinct + 1))
    rare_total = np.log10(total - int(n.sum()) + 0.5 * (distinct - len(n) + 1))
    in_class = np.bincount(classes, weights=n, minlength=n_classes)
    log_word, log_base = np.log10(n) - np.log10(in_class[classes]), np.log10(n + 0.5) - base_total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            tokens, docs_of = tokens_of(block)
            places = vocabulary.find(tokens)
            chosen = vocabulary.class_of(places)
            logs = np.empty(len(tokens))
            buckets = context_buckets(tokens, docs_of)
            for start in range(0, len(tokens), _STEP_TOKENS):
                part = slice(start, start + _STEP_TOKENS)
                found = _log_classes(weights, [b[part] for b in buckets])
                logs[part] = found[np.arange(len(found)), chosen[part]] / np.log(10)
            known = places >= 0
            logs[known] += log_word[places[known]]
            logs[~known] -= rare_total
            base = np.full(len(tokens), -base_total)
            base[known] = log_base[places[known]]
            size = len(block)
            rare = np.concatenate([[0], np.cumsum(np.bincount(docs_of[~known], minlength=size))]).astype(np.int32) * 8
            others = pa.Array.from_buffers(pa.binary(), size, [None, pa.py_buffer(rare), pa.py_buffer(tokens[~known])])
            yield record_batch(doc_id=rows["doc_id"], n_tokens=np.bincount(docs_of, minlength=size),
                               in_vocabulary=np.bincount(docs_of[known], minlength=size),
                               base=np.bincount(docs_of, weights=base, minlength=size),
                               model=np.bincount(docs_of, weights=logs, minlength=size), others=others)

    scored = cut_lineage(map_arrow(docs.select("doc_id", "text"), score,
                                   "doc_id bigint, n_tokens bigint, in_vocabulary bigint, base double, model double, "
                                   "others binary").withColumn("row", F.monotonically_increasing_id()), "partial-scores")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                lists = part["others"].to_pylist()
                tokens = np.frombuffer(b"".join(lists), dtype=np.int64)
                yield record_batch(row=np.repeat(part["row"].to_numpy(), [len(x) // 8 for x in lists]), token=tokens)

    rare = map_arrow(scored.select("row", "others"), unpack, "row bigint, token bigint").join(counts, "token", "left")
    rare = rare.groupBy("row").agg(F.count("n").alias("rare_known"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    more = F.coalesce("rare_logs", F.lit(0.0))
    return scored.drop("others").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("in_vocabulary") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"), (F.col("base") + more).alias("base_score"),
        (F.col("model") + more).alias("score"))


def score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every row of ``documents``; a fifth of the ids is held out from training."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score_texts(docs, docs.where(~held_out)).withColumn("held_out", held_out)
