"""Removal of repeated passages: words inside any run of 13 words that an earlier document also has.

A sketch of all window counts comes first. Only windows that it takes for
repeated are grouped exactly, to find the smallest document id of each. The
removed places go back to their documents by id, and the kept words are put
together there.

Windows are told apart by 64-bit hashes: among a billion different repeated
windows, the chance that any two are confused is about three in a hundred.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.countmin import choose_bits, mark_repeated, maybe_repeated
from flowmill.llm.tables import map_arrow, record_batch
from flowmill.llm.textblocks import TextBlock, covered, find_words, in_text_repeats, per_text, text_blocks
from flowmill.session import read_table

#: Documents without an id come after all others.
_LAST = 2**63 - 1


def repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """``(doc_id, windows)``: for each id, the hashes of its windows that a document with a smaller id also has."""
    def distinct(block: TextBlock) -> np.ndarray:
        words = find_words(block)
        first, hashes = words.windows(size)
        return hashes[in_text_repeats(words.docs[first], hashes)[1]]

    bits = choose_bits(docs)
    marks = mark_repeated(docs, distinct, bits)

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            words = find_words(block)
            first, hashes = words.windows(size)
            chosen = maybe_repeated(marks, bits, hashes)
            docs_of, hashes = words.docs[first[chosen]], hashes[chosen]
            once = in_text_repeats(docs_of, hashes)[1]
            ids = rows["doc_id"].to_numpy(zero_copy_only=False)
            yield record_batch(window=hashes[once].view(np.int64), doc_id=ids[docs_of[once]])

    found = map_arrow(docs.select(F.coalesce("doc_id", F.lit(_LAST)).alias("doc_id"), "text"), candidates,
                      "window bigint, doc_id bigint")
    owners = found.groupBy("window").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where(
        "owner < last").select("window", "owner")
    return (found.join(owners, "window").where("doc_id > owner")
            .groupBy("doc_id").agg(F.collect_set("window").alias("windows")))


def remove_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id``, ``kept_text`` (kept words joined by one space), ``n_words`` and ``n_removed`` for every row.

    A null text has no words. Rows that share an id are judged each by its own
    text against rows with smaller ids; a null id counts as the largest.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            words = find_words(block)
            first, hashes = words.windows(size)
            gone = np.zeros(len(first), dtype=bool)
            lists, bounds = rows["windows"], np.searchsorted(words.docs[first], np.arange(len(block) + 1))
            for i in np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)):
                a, b = bounds[i], bounds[i + 1]
                known = lists[int(i)].values.to_numpy().view(np.uint64)
                gone[a:b] = np.isin(hashes[a:b], known)
            removed = covered(len(words.starts), first[gone], first[gone] + size)
            n_removed = per_text(removed, words.docs, len(block))
            raw, texts = block.data.tobytes(), []
            ends = np.cumsum(words.counts)
            for i in range(len(block)):
                own = raw[block.offsets[i]:block.offsets[i + 1]].split()
                if n_removed[i]:
                    keep = ~removed[ends[i] - words.counts[i]:ends[i]]
                    own = [own[k] for k in np.flatnonzero(keep)]
                texts.append(b" ".join(own))
            yield record_batch(doc_id=rows["doc_id"], kept_text=pa.array(texts, pa.binary()).cast(pa.string()),
                               n_words=pa.array(words.counts, pa.int64()), n_removed=n_removed)

    windows = repeated_windows(docs, size).withColumnRenamed("doc_id", "key")
    return map_arrow(docs.select("doc_id", "text").join(windows, F.coalesce("doc_id", F.lit(_LAST)) == F.col("key"), "left")
                     .select("doc_id", "text", "windows"), cut,
                     "doc_id bigint, kept_text string, n_words bigint, n_removed bigint")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """For every row of ``documents``: words, removed words, and the SHA-256 of the text that is left."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
