"""Near-duplicate documents: an exact Jaccard join on sets of word 5-grams, and the groups that its links form.

Two documents are linked when their sets share at least ``threshold`` percent
of their union. The join works in four steps.

1. A count-min sketch finds n-grams that only one document has. Documents
   whose other n-grams are too few for any link drop out, and equal sets
   are taken together.
2. Linked sets have similar sizes and share one of their first n-grams in hash
   order. Sets are dealt into tiles by such an n-gram and a band of sizes.
3. The most typical set of each tile is its pivot: the one with the smallest share of n-grams that no other document
   has. Every set is compared with one pivot that its signature allows. This settles large groups of near copies with
   one comparison each, as most copies are closer to the common text than to each other.
4. Sets of a tile that are not yet in one group are compared by bitmap
   signatures. The bits in which two signatures differ bound the overlap from
   above; pairs that may still reach the threshold are decided by exact
   intersection of the sorted sets, first one pair for each group, twice, then
   all pairs whose groups are still apart.

Tiles are cut into squares of bounded side, so no task holds a whole large tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmill.llm.components import between_groups, connected_components, merge_groups
from flowmill.llm.countmin import choose_bits, mark_repeated, mark_repeated_values, maybe_repeated
from flowmill.llm.tables import free_name, map_arrow, record_batch, whole_runs
from flowmill.llm.textblocks import TextBlock, find_words, in_text_repeats, mix, text_blocks
from flowmill.session import cut_lineage, read_table

SIGNATURE_BITS = 1024
#: How often each group is tried with one other group before all pairs that are left are decided.
_TURNS = 2


def shingle_sets(block: TextBlock, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and hashes of the distinct n-grams, by text and hash.

    A text with fewer than ``size`` words has its whole word sequence as its only n-gram.
    """
    words = find_words(block, lower=True)
    first, hashes = words.windows(size)
    docs = words.docs[first]
    for length in range(1, size):
        short = np.flatnonzero(words.counts == length)
        if len(short):
            begins, whole = words.windows(length, seed=length)
            own = np.isin(words.docs[begins], short)
            docs, hashes = np.append(docs, words.docs[begins[own]]), np.append(hashes, whole[own])
    once = in_text_repeats(docs, hashes)[1]
    docs, hashes = docs[once], hashes[once]
    order = np.lexsort((hashes, docs))
    return docs[order], hashes[order]


def _pack(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash: enough to tell apart the n-grams of two texts, and a quarter less to move."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _unpack(members: bytes) -> np.ndarray:
    wide = np.zeros((len(members) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(members, dtype=np.uint8).reshape(-1, 6)
    return wide.view(">u8").ravel().astype(np.uint64)


def _signature(hashes: np.ndarray, bits: int = SIGNATURE_BITS) -> bytes:
    """Bit ``i`` tells whether an odd number of hashes fall on it, so each bit that differs needs a differing hash."""
    counts = np.bincount((mix(hashes, 9) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def _fine_signature(hashes: np.ndarray) -> bytes:
    """A signature with two to four bits for each hash, so that those of long texts tell as much as those of short ones."""
    return _signature(hashes, max(8, 1 << (2 * len(hashes) - 1).bit_length()))


def _bits_apart(x: bytes, y: bytes) -> int:
    """The bits in which two fine signatures differ, after the wider one is folded to the width of the other."""
    narrow, wide = sorted((np.frombuffer(x, dtype=np.uint8), np.frombuffer(y, dtype=np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(wide.reshape(-1, len(narrow)), axis=0) ^ narrow).sum(dtype=np.int64))


def _sets(docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """For every row: set size, and for sets that may have links a name of the set and its shared n-grams in order."""
    def distinct(block: TextBlock) -> np.ndarray:
        return shingle_sets(block, size)[1]

    bits = choose_bits(docs, cells_a_byte=0.6)
    marks = mark_repeated(docs, distinct, bits)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in text_blocks(batches):
            docs_of, hashes = shingle_sets(block, size)
            shared = maybe_repeated(marks, bits, hashes)
            bounds = np.searchsorted(docs_of, np.arange(len(block) + 1))
            sizes = np.diff(bounds)
            names, sets = [], []
            for i in range(len(block)):
                own = hashes[bounds[i]:bounds[i + 1]]
                common = own[shared[bounds[i]:bounds[i + 1]]]
                if len(own) and 100 * len(common) >= threshold * len(own):
                    folded = np.array([own.sum(dtype=np.uint64), len(own)], dtype=np.uint64)
                    names.append(int(mix(mix(folded[:1]) + folded[1:]).view(np.int64)[0]))
                    sets.append(_pack(common))
                else:
                    names.append(None)
                    sets.append(None)
            yield record_batch(doc_id=rows["doc_id"], text_key=rows["text_key"], n_shingles=pa.array(sizes, pa.int64()),
                               node=pa.array(names, pa.int64()), members=pa.array(sets, pa.binary()))

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return cut_lineage(map_arrow(keyed, describe, "doc_id bigint, text_key bigint, n_shingles bigint, node bigint, members binary"), "shingle-sets")


def _first_ngrams(sets: DataFrame, threshold: int, label: Column) -> DataFrame:
    """``(node, n_shingles, first, label)``: the first shared n-grams of each set, of which any two linked sets share one."""
    length = F.expr(f"int(6 * (n_shared + 1 - ({threshold} * n_shingles + 99) div 100))")
    return sets.select("node", "n_shingles", F.substring("members", F.lit(1), length).alias("first"), label.alias("label"))


def _tiles(sets: DataFrame, threshold: int) -> Callable[[DataFrame], DataFrame]:
    """A function from rows of :func:`_first_ngrams` to ``(key, band, node, before, label)``.

    It deals each set into the tiles of its first shared n-grams, for its own band and the next. ``before`` holds half of
    each of the two n-grams before ``key``, by which :func:`_close_pairs` knows that two sets have met already. Tiles that
    only one of ``sets`` is in are left out, but for a few that the sketch takes for larger.
    """
    def names(first: np.ndarray, band: int) -> np.ndarray:
        return np.concatenate([mix(first + np.uint64(band), 5), mix(first + np.uint64(band + 1), 5)])

    def all_names(batch: pa.RecordBatch) -> np.ndarray:
        rows = zip(batch["n_shingles"].to_pylist(), batch["first"].to_pylist())
        return np.concatenate([np.empty(0, dtype=np.uint64), *[names(_unpack(x), int(_bands(size, threshold))) for size, x in rows]])

    bits = min(30, max(20, (4 * (sets.agg(F.sum("n_shared")).first()[0] or 0)).bit_length()))
    marks = mark_repeated_values(_first_ngrams(sets, threshold, F.lit(0)).select("n_shingles", "first"), all_names, bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands, before, counts = [], [], [], []
            for size, members in zip(batch["n_shingles"].to_pylist(), batch["first"].to_pylist()):
                first, band = _unpack(members), int(_bands(size, threshold))
                shared = maybe_repeated(marks, bits, names(first, band))
                earlier = np.concatenate([np.zeros(2, dtype=np.uint64), first])[:-1] >> np.uint64(32)
                keys.append(np.tile(first.view(np.int64), 2)[shared])
                before.append(np.tile((earlier[1:] << np.uint64(32) | earlier[:-1]).view(np.int64), 2)[shared])
                bands.append(np.repeat([band, band + 1], len(first))[shared])
                counts.append(len(keys[-1]))
            if keys:
                node, label = (np.repeat(batch[c].to_numpy(), counts) for c in ("node", "label"))
                yield record_batch(key=np.concatenate(keys), band=np.concatenate(bands).astype(np.int32), node=node,
                                   before=np.concatenate(before), label=label)

    return lambda rows: map_arrow(rows, deal, "key bigint, band int, node bigint, before bigint, label bigint")


def _typical_first() -> Column:
    """Grows with the share of n-grams that only this set has; the name of the set decides between equal shares."""
    return F.expr("shiftleft(63 * (n_shingles - n_shared) div n_shingles, 57) + shiftrightunsigned(node, 7)")


def _pivots(tiles: DataFrame) -> DataFrame:
    """``(key, band, pivot)`` for tiles of several sets: the set with the least ``label``."""
    return tiles.groupBy("key", "band").agg(F.min_by("node", "label").alias("pivot"), F.count("*").alias("sets")).where(
        "sets > 1").drop("sets")


def _bands(sizes: np.ndarray, threshold: int) -> np.ndarray:
    """The band of sizes that a set is in; linked sets are in the same or in neighbouring ones."""
    return np.floor(np.log(sizes) / np.log(100 / threshold))


def _have_met(before: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether two sets share one of the n-grams just before that of their tile, so that an earlier tile has both."""
    low, high = before & np.uint64(0xFFFFFFFF), before >> np.uint64(32)
    other_low, other_high = other & np.uint64(0xFFFFFFFF), other >> np.uint64(32)
    return (((low == other_low) | (low == other_high)) & (low > 0)) | (((high == other_low) | (high == other_high)) & (high > 0))


def _may_link(total: np.ndarray, shared: np.ndarray, bits: np.ndarray, other_bits: np.ndarray, threshold: int) -> np.ndarray:
    """Whether two sets may reach the threshold.

    ``total`` is the sum of their sizes, and ``shared`` counts only the n-grams that other documents have too. The
    signatures cover these alone, and no others can be in both sets.
    """
    apart = np.bitwise_count(bits ^ other_bits).sum(axis=1, dtype=np.int64)
    return (100 + threshold) * (shared - apart) >= 2 * threshold * total


def _signature_bits(signatures: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(signatures.to_pylist()), dtype=np.uint64).reshape(len(signatures), -1)


def _possible(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` whose signatures allow a link."""
    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                size_a, size_b, shared_a, shared_b = (batch[c].to_numpy() for c in ("size_a", "size_b", "shared_a", "shared_b"))
                fit = _may_link(size_a + size_b, shared_a + shared_b, _signature_bits(batch["bits_a"]),
                                _signature_bits(batch["bits_b"]), threshold)
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(fit))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"),
                           F.col("n_shared").alias(f"shared_{name}"), F.col("signature").alias(f"bits_{name}"))

    return map_arrow(pairs.join(side("a"), "a").join(side("b"), "b"), bound, "a bigint, b bigint")


def _pairs_that(fit: Callable[[int, int, bytes, bytes], bool], pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """The pairs ``(a, b)`` for which ``fit`` holds, given both set sizes and both values of ``column`` in ``sets``.

    The pairs are written first: they are small beside the values, and only values that have a pair are moved.
    """
    pairs = cut_lineage(pairs, "pairs-to-decide")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [fit(*row) for row in zip(*(batch[c].to_pylist() for c in ("total", "shared", "value_a", "value_b")))]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    def side(name: str) -> DataFrame:
        return sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("n_shared").alias(
            f"shared_{name}"), F.col(column).alias(f"value_{name}")).join(pairs.select(name), name, "left_semi")

    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.expr("size_a + size_b").alias("total"), F.expr("shared_a + shared_b").alias("shared"), "value_a", "value_b")
    return map_arrow(both, decide, "a bigint, b bigint")


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``(a, b)`` whose sets reach the threshold, by exact intersection where fine signatures allow a link."""
    def may_reach(total: int, shared: int, x: bytes, y: bytes) -> bool:
        return (100 + threshold) * (shared - _bits_apart(x, y)) >= 2 * threshold * total

    def reach(total: int, shared: int, x: bytes, y: bytes) -> bool:
        merged = np.concatenate([_unpack(x), _unpack(y)])
        merged.sort()
        both = int((merged[1:] == merged[:-1]).sum())
        return 100 * both >= threshold * (total - both)

    return _pairs_that(reach, _pairs_that(may_reach, pairs, sets, "fine_signature"), sets, "members")


def _close_pairs(rows: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Pairs ``(a, b)`` of a tile that are in different groups and whose signatures allow a link, with their groups.

    ``rows`` has key, band, node, before, component and the number of chunks into which its tile is cut. Every two
    chunks of a tile meet in a square. Signatures join last, so they are moved once. Two sets often share many
    tiles; all but the first of a run of tiles, and the second band of sizes, pass them over.
    """
    tile = ["key", "band"]
    dealt = rows.withColumn("chunk", F.pmod(F.xxhash64("node"), "chunks").cast("int"))
    squares = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        *tile, F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        "chunk", "node", "before", "component").join(sets.select("node", "n_shingles", "n_shared", "signature"), "node")
    square = [*tile, "low", "high"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_runs(batches, square):
            columns = [part[c].to_numpy() for c in square]
            group = np.cumsum(np.concatenate([[False], np.any([c[1:] != c[:-1] for c in columns], axis=0)]))
            chunk, low, high = (part[c].to_numpy() for c in ("chunk", "low", "high"))
            node, component, size, shared = (part[c].to_numpy() for c in ("node", "component", "n_shingles", "n_shared"))
            bits, before, band = _signature_bits(part["signature"]), part["before"].to_numpy().view(np.uint64), part["band"].to_numpy()
            own_band = _bands(size, threshold)
            last = np.searchsorted(group, group, side="right")
            for step in range(1, int((last - np.arange(len(node))).max())):
                i = np.flatnonzero(np.arange(len(node)) + step < last)
                j = i + step
                fit = (component[i] != component[j]) & ((low[i] == high[i]) | (chunk[i] != chunk[j]))
                fit &= 100 * np.minimum(size[i], size[j]) >= threshold * np.maximum(size[i], size[j])
                fit &= (np.maximum(own_band[i], own_band[j]) == band[i]) & ~_have_met(before[i], before[j])
                i, j = i[fit], j[fit]
                fit = _may_link(size[i] + size[j], shared[i] + shared[j], bits[i], bits[j], threshold)
                if fit.any():
                    i, j = i[fit], j[fit]
                    i, j = np.where(component[i] < component[j], i, j), np.where(component[i] < component[j], j, i)
                    yield record_batch(a=node[i], b=node[j], group_a=component[i], group_b=component[j])

    sorted_squares = squares.repartition(*square).sortWithinPartitions(*square)
    return map_arrow(sorted_squares, compare, "a bigint, b bigint, group_a bigint, group_b bigint").distinct()


def _grouped(docs: DataFrame, size: int, threshold: int, side: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component`` for every row; no component where no link is possible.

    Sets are named by 64-bit hashes; two different ones among a billion are
    confused with a chance of about three in a hundred.
    """
    rows = _sets(docs, size, threshold)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_unpack(m) for m in batch["members"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(x) for x in sets], pa.int64()),
                                              pa.array([_signature(x) for x in sets], pa.binary()),
                                              pa.array([_fine_signature(x) for x in sets], pa.binary())],
                                             names=[*batch.schema.names, "n_shared", "signature", "fine_signature"])

    unique = rows.where("node is not null").select("node", "n_shingles", "members").dropDuplicates(["node"])
    sets = cut_lineage(map_arrow(unique, sign, "node bigint, n_shingles bigint, members binary, n_shared bigint, "
                                             "signature binary, fine_signature binary"),
                       "unique-sets")
    tile = ["key", "band"]
    deal = _tiles(sets, threshold)
    tiles = deal(_first_ngrams(sets, threshold, _typical_first()))
    to_pivots = tiles.select(*tile, "node").join(_pivots(tiles), tile).where("node != pivot").select(
        F.col("pivot").alias("a"), F.col("node").alias("b")).distinct()
    nearest = _possible(to_pivots, sets, threshold).groupBy("b").agg(F.min("a").alias("a"))
    groups = connected_components(_linked(nearest, sets, threshold))
    # Sets are dealt again with their groups: they are far fewer rows to join than their tiles.
    placed = deal(_first_ngrams(sets.join(groups, "node", "left"), threshold, F.coalesce("component", "node"))).withColumnRenamed(
        "label", "component")
    open_tiles = placed.groupBy(*tile).agg(
        F.min("component").alias("least"), F.max("component").alias("most"),
        F.ceil(F.count("*") / side).cast("int").alias("chunks")).where("least < most").select(*tile, "chunks")
    open_pairs = close = cut_lineage(_close_pairs(placed.join(open_tiles, tile), sets, threshold), "close-pairs")
    for turn in range(_TURNS):
        one = open_pairs.groupBy("group_b").agg(
            F.min(F.struct(F.xxhash64("a", "b", F.lit(turn)), "a", "b")).alias("pair")).select("pair.a", "pair.b")
        groups = merge_groups(groups, _linked(one, sets, threshold))
        open_pairs = between_groups(close, groups)
    groups = merge_groups(groups, _linked(open_pairs.select("a", "b"), sets, threshold))
    return rows.select("doc_id", "text_key", "n_shingles", "node").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")).drop("node")


def near_duplicate_groups(docs: DataFrame, size: int = 5, threshold: int = 75, side: int = 2048) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    A component is named by its smallest ``doc_id``. Texts without words have
    an empty set and no links. A row without an id is named by the
    others of its group, or null when it is alone.
    """
    named = _grouped(docs, size, threshold, side)
    least = named.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return named.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame, size: int = 5, threshold: int = 75, side: int = 2048) -> DataFrame:
    """``docs`` without all but one row of each group of near copies, the one with the smallest id; columns unchanged."""
    named = cut_lineage(_grouped(docs, size, threshold, side), "near-copy-groups")
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = named.where("component is not null").groupBy("component").agg(F.min(row).alias("first"))
    doc, key, keep, place = (free_name(docs, c) for c in ("group_doc", "text_key", "keep", "place"))
    decided = (named.where("component is not null").join(first, "component")
               .select(F.col("doc_id").alias(doc), F.col("text_key").alias(key), (row == F.col("first")).alias(keep)).distinct())
    keyed = docs.withColumn(key, F.xxhash64("text"))
    joined = keyed.join(decided, (keyed[key] == decided[key]) & keyed["doc_id"].eqNullSafe(decided[doc]), "left").select(
        *[keyed[c] for c in docs.columns], keyed[key], decided[keep])
    repeats = Window.partitionBy(key, "doc_id").orderBy(key)
    return joined.where(F.coalesce(F.col(keep), F.lit(True))).withColumn(place, F.row_number().over(repeats)).where(
        F.col(keep).isNull() | (F.col(place) == 1)).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each row of ``documents`` belongs to."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
