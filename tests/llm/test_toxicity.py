"""Toxic passages. All texts and labels are made up for the tests; the marked words are harmless ones."""

import os
import zlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from flowmill.llm.toxicity import find_toxic_passages, fit_extremes, fit_toxicity, maximal_segments, toxicity_report
from tests.llm.small import ODD_TEXTS

PLAIN = "the river runs past old stone houses and green fields where people rest after work".split()
MARKED = ["grumble", "grumbled", "snarl"]


def made_up_texts(count, seed=5):
    """Every fourth text has a passage of marked words, mostly amid many plain ones."""
    draw = np.random.default_rng(seed)
    texts, labels = [], []
    for i in range(count):
        words = draw.choice(PLAIN, draw.integers(20, 80)).tolist()
        if i % 4 == 0:
            at = int(draw.integers(0, len(words)))
            words[at:at] = draw.choice(MARKED, 4).tolist()
        texts.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    return texts, labels


def plain_maximal_segments(scores):
    """By definition: best segment first, then the same on either side of it."""
    if not len(scores) or max(scores) <= 0:
        return []
    total = np.concatenate([[0], np.cumsum(scores)])
    _, _, start, end = max((total[j] - total[i], i - j, -i, j) for i in range(len(scores)) for j in range(i + 1, len(total)))
    start = -start
    return (plain_maximal_segments(scores[:start]) + [(start, end, total[end] - total[start])]
            + [(s + end, e + end, v) for s, e, v in plain_maximal_segments(scores[end:])])


@given(st.lists(st.integers(-6, 6).filter(bool), max_size=25))
def test_one_pass_finds_the_segments_of_the_definition(scores):
    """Scores are distinct powers apart, so that no two segments tie."""
    exact = np.array([s + (i + 1) * 2.0**-20 * (1 + i * 2.0**-10) for i, s in enumerate(scores)])
    assert ([(s, e, round(v, 9)) for s, e, v in maximal_segments(exact)]
            == [(s, e, round(float(v), 9)) for s, e, v in plain_maximal_segments(exact)])


def test_extreme_values_give_back_the_law_they_are_drawn_from():
    words = np.random.default_rng(1).integers(50, 5000, 20_000)
    chance = np.random.default_rng(2).uniform(size=20_000)
    best = np.log(0.02 * words / -np.log(chance)) / 1.7
    rate, scale = fit_extremes(best, words)
    assert abs(rate - 1.7) < 0.05 and abs(scale - 0.02) < 0.003


def test_held_out_texts_are_told_apart_and_passages_found(spark):
    texts, labels = made_up_texts(400)
    docs = spark.createDataFrame([(i, t, "x", 1.0) for i, t in texts], "doc_id int, text string, toxic string, score double")
    model = fit_toxicity(docs, spark.createDataFrame(labels[:300], "doc_id int, toxic int"))
    found = {r.doc_id: r for r in find_toxic_passages(docs, model).collect()}
    assert [int(found[i].score >= 0.3) for i in range(300, 400)] == [y for _, y in labels[300:]]
    for i in range(300, 400, 4):
        words = texts[i][1]
        spans = " ".join(words[p.start:p.end] for p in found[i].passages)
        assert sum(spans.count(w) for w in MARKED) == sum(words.count(w) for w in MARKED)
    unseen = spark.createDataFrame([(1, "the old GRUMBLER, grumbling and grumblesome, runs past")], "doc_id int, text string")
    assert find_toxic_passages(unseen, model).first().score > 0.3


def test_odd_texts_and_labels(spark):
    texts, labels = made_up_texts(100)
    docs = spark.createDataFrame(ODD_TEXTS + texts[10:], "doc_id int, text string")
    odd_labels = [(None, 1), (10, None), (11, 7), (12, 1), (12, 1), (5000, 1), *labels[10:]]
    model = fit_toxicity(docs, spark.createDataFrame(odd_labels, "doc_id int, toxic int"))
    rows = find_toxic_passages(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if r.doc_id in (1, 2, 3)}) == 1
    for one_label, score in ((labels[1:2], 0.0), (labels[:1], 1.0), ([], 0.0)):
        single = fit_toxicity(docs, spark.createDataFrame(one_label, "doc_id int, toxic int"))
        assert {r.score for r in find_toxic_passages(docs, single).collect()} == {score}
    assert find_toxic_passages(docs.limit(0), model).collect() == []


def test_labels_held_out_of_the_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = {r.doc_id: r for r in toxicity_report(spark, folder).collect()}
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    held = [(r.toxic, rows[r.doc_id].predicted) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()
            if r.doc_id in rows and rows[r.doc_id].held_out and r.toxic is not None]
    right = sum(p for y, p in held if y)
    assert right > 0.9 * sum(y for y, _ in held) and right > 0.9 * sum(p for _, p in held)
