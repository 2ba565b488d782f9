"""Deduplication against brute force. All texts are made up for the tests."""

import hashlib
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flowmill.llm.components import connected_components, merge_groups
from flowmill.llm.neighbours import (_bits_apart, _fine_signature, _pivots, _typical_first, keep_one_of_each_group,
                                     near_duplicate_groups)
from flowmill.llm.passages import remove_repeated_passages
from flowmill.llm.strings import find_stretches, remove_repeated_strings
from flowmill.llm.textblocks import text_blocks
from flowmill.session import read_table
from tests.llm.small import ODD_TEXTS, lower_ascii


def _id(value):
    return -1 if value is None else value


def _documents(spark, data_root, name):
    return read_table(spark, os.path.join(data_root, name), "documents").select("doc_id", "text")


def _plain_groups(rows, threshold=75):
    sets = []
    for _, text in rows:
        words = lower_ascii(text).encode().split()
        sets.append({tuple(words[a:a + 5]) for a in range(max(len(words) - 4, min(len(words), 1)))})
    parent, holders = list(range(len(rows))), defaultdict(list)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for j, own in enumerate(sets):
        shared = Counter(k for gram in own for k in holders[gram])
        for k, both in shared.items():
            if 100 * both >= threshold * (len(own) + len(sets[k]) - both):
                parent[max(root(j), root(k))] = min(root(j), root(k))
        for gram in own:
            holders[gram].append(j)
    least = {}
    for j, (i, _) in enumerate(rows):
        if i is not None:
            least[root(j)] = min(i, least.get(root(j), i))
    return sorted((_id(i), len(sets[j]), _id(least.get(root(j)))) for j, (i, _) in enumerate(rows))


def _near_copies():
    """Copies of one text with one to six words changed, in a chain and around a centre, and rows without partners."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    rows, drifting = [(0, " ".join(base))], list(base)
    for i in range(1, 60):
        own = list(base)
        for _ in range(rng.randint(1, 6)):
            own[rng.randrange(120)] = f"x{rng.randrange(5000)}"
        drifting[(7 * i) % 120] = f"y{i}"
        rows += [(i, " ".join(own)), (100 + i, " ".join(drifting)), (200 + i, " ".join(f"z{rng.randrange(9000)}" for _ in range(50)))]
    return rows


@pytest.mark.parametrize("side", [5, 2048])
def test_groups_of_near_copies(spark, side):
    rows = _near_copies() + ODD_TEXTS
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string"), side=side)
    assert sorted((_id(r["doc_id"]), r["n_shingles"], _id(r["component_id"])) for r in found.collect()) == _plain_groups(rows)


def test_pivots_are_typical_sets(spark):
    """Of each tile, the set with the smallest share of n-grams of its own, whatever the names of the sets."""
    sets = [(1, "x", 100, 80), (-7, "x", 100, 90), (3, "x", 200, 199), (4, "y", 50, 50), (-5, "y", 50, 40), (6, "z", 9, 9)]
    tiles = spark.createDataFrame(sets, "node bigint, key string, n_shingles bigint, n_shared bigint").selectExpr(
        "*", "1 as band").withColumn("label", _typical_first())
    assert {r["key"]: r["pivot"] for r in _pivots(tiles).collect()} == {"x": 3, "y": 4}


def test_groups_of_documents(spark, data_root):
    docs = _documents(spark, data_root, "sf0.01")
    found = near_duplicate_groups(docs).collect()
    assert sorted(map(tuple, found)) == _plain_groups([tuple(r) for r in docs.collect()])


def test_one_row_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in ODD_TEXTS], "doc_id bigint, text string, text_key string, keep int")
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    texts = Counter(r["text"] for r in kept.collect())
    assert texts["one two three four five six"] == 1 and texts["word"] + texts["Word"] == 1
    assert texts[None] == texts[""] == 1 and texts["other text under the same id"] == 1
    assert keep_one_of_each_group(docs.where("false")).count() == 0


def test_fine_signatures_never_exceed_the_difference():
    rng = np.random.default_rng(4)
    for _ in range(300):
        pool = rng.integers(0, 2**63, 400).astype(np.uint64)
        x, y = (rng.choice(pool, rng.integers(1, 400), replace=False) for _ in range(2))
        assert _bits_apart(_fine_signature(x), _fine_signature(y)) <= len(np.setxor1d(x, y))


def test_components(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_merged_groups(spark):
    groups = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5), (8, 8), (9, 8)], "node bigint, component bigint")
    links = [(6, 2), (2, 1), (4, 6), (10, 11), (12, 12)]
    found = merge_groups(groups, spark.createDataFrame(links, "a bigint, b bigint"))
    assert sorted(map(tuple, found.collect())) == [(1, 1), (2, 1), (4, 1), (5, 1), (6, 1), (8, 8), (9, 8), (10, 10), (11, 10)]
    assert merge_groups(groups, found.where("false").toDF("a", "b")).count() == 6


def _plain_passages(rows, size=13):
    words = [(text or "").encode().split() for _, text in rows]
    order = [2**63 if i is None else i for i, _ in rows]
    first = {}
    for i, own in zip(order, words):
        for a in range(len(own) - size + 1):
            window = tuple(own[a:a + size])
            first[window] = min(first.get(window, i), i)
    result = []
    for i, own in zip(order, words):
        gone = set()
        for a in range(len(own) - size + 1):
            if first[tuple(own[a:a + size])] < i:
                gone.update(range(a, a + size))
        result.append((-1 if i == 2**63 else i, b" ".join(w for k, w in enumerate(own) if k not in gone).decode(), len(own), len(gone)))
    return sorted(result)


def test_passages(spark, data_root):
    docs = _documents(spark, data_root, "sf0.001")
    extra = spark.createDataFrame(ODD_TEXTS + [(10, "b c " * 20)], "doc_id bigint, text string")
    for rows in (docs, extra, docs.where("false")):
        found = sorted((_id(r[0]), *r[1:]) for r in remove_repeated_passages(rows).collect())
        assert found == _plain_passages([tuple(r) for r in rows.collect()])


def _plain_strings(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(t[p:p + length] for t in texts for p in range(len(t) - length + 1))
    result = []
    for (i, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for p in range(len(text) - length + 1):
            if counts[text[p:p + length]] > 1:
                gone[p:p + length] = b"\x01" * length
        spans = sum(g and not b for g, b in zip(gone, b"\x00" + gone))
        kept = bytes(c for c, g in zip(text, gone) if not g)
        result.append((_id(i), hashlib.sha256(kept).hexdigest(), len(text), sum(gone), spans))
    return sorted(result)


def test_strings(spark):
    rng = random.Random(5)
    base = "".join(rng.choices("abcdefgh é", k=900))
    rows = [(1, "a" * 39), (2, "a" * 40), (3, "a" * 41), (4, "xyz" * 25), (5, base), (6, base[100:139]), (7, base[300:340]),
            (8, "q" + base[400:600] + "r"), (9, None), (10, ""), (11, base[500:560] + base[90:150]), (11, base[500:560] + base[90:150]),
            (None, base[700:800]), (12, "".join(rng.choices("ab", k=9)) * 8)]
    for part in (rows, rows[:1]):
        docs = spark.createDataFrame(part, "doc_id bigint, text string")
        found = [(_id(r["doc_id"]), hashlib.sha256(r["kept"]).hexdigest(), *r[2:]) for r in remove_repeated_strings(docs, 40, 3).collect()]
        assert sorted(found) == _plain_strings(part, 40)


@pytest.mark.parametrize("period", [20, 21, 22])
def test_lines_repeated_in_one_text(spark, period):
    line = "".join(random.Random(period).choices("abcdefgh", k=period - 1)) + "\n"
    rows = [(1, "first " + line * 4 + "last")]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string"), 40).collect()
    assert [(r["doc_id"], hashlib.sha256(r["kept"]).hexdigest(), *r[2:]) for r in found] == _plain_strings(rows, 40)


def test_surroundings_of_a_shared_string_are_not_gathered(spark):
    rng = random.Random(8)
    shared = "".join(rng.choices("abcdefgh", k=90))
    rows = [(i, "".join(rng.choices("abcdefgh", k=60)) + shared + "".join(rng.choices("abcdefgh", k=60))) for i in range(400)]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id bigint, text string"), 40)
    assert sorted((r["doc_id"], hashlib.sha256(r["kept"]).hexdigest(), *r[2:]) for r in found.collect()) == _plain_strings(rows, 40)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "RepartitionByExpression [key#" in line]


def test_memory_does_not_follow_the_batch():
    """The search for repeated strings holds far less than the 64-bit values of a whole batch."""
    letters = random.Random(4)
    texts = ["".join(letters.choices("abcdefgh ", k=2_000)) for _ in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    tracemalloc.start()
    try:
        for _, block in text_blocks([batch]):
            find_stretches(block, 200)
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert most < 40_000_000
