"""Language-model scores against plain counts, and languages on held-out rows. All texts are made up for the tests."""

import math
import os
import zlib
from collections import Counter

import numpy as np

from flowmill.llm.languages import fit_languages, identify_languages, language_report
from flowmill.llm.scoring import _classes, count_tokens, score_report, score_texts
from flowmill.session import read_table
from tests.llm.small import ODD_TEXTS, lower_ascii


def _plain_scores(rows, training):
    tokens = {i: [*lower_ascii(t).encode().split(), None] for i, t in rows}
    counts = Counter(w for i in training for w in tokens[i])
    total = sum(counts.values())
    bottom = total + 0.5 * (len(counts) + 1)
    return {i: (len(ws), sum(w in counts for w in ws), total, sum(math.log10((counts[w] + 0.5) / bottom) for w in ws))
            for i, ws in tokens.items()}


def test_base_scores_equal_plain_counts(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = [tuple(r) for r in read_table(spark, folder, "documents").select("doc_id", "text").collect()]
    found = score_report(spark, folder).collect()
    expected = _plain_scores(rows, [i for i, _ in rows if zlib.crc32(str(i).encode()) % 5 != 1])
    assert len(found) == len(rows)
    for r in found:
        n_tokens, n_known, total, base = expected[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (n_tokens, n_known, total)
        assert abs(r["base_score"] - base) < 1e-6 * abs(base) + 1e-6
    held_out = [r for r in found if r["held_out"]]
    assert held_out and sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_rare_tokens_are_joined(spark):
    rows = [(i, f"common common w{i} w{i % 3}") for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = score_texts(docs, docs.where("doc_id < 15"), vocabulary_size=2, n_classes=2).collect()
    expected = _plain_scores(rows, range(15))
    for r in found:
        assert r["n_known"] == expected[r["doc_id"]][1]
        assert abs(r["base_score"] - expected[r["doc_id"]][3]) < 1e-6


def test_words_of_single_texts_get_the_class_of_their_context(spark):
    docs = spark.range(20_000).selectExpr("concat(repeat(if(id % 2 = 0, 'a ', 'b '), 3), 'w', id) AS text")
    counts = count_tokens(docs).toPandas()
    keys = counts["token"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    classes = _classes(docs, keys[order], counts["n"].to_numpy()[order], 2)
    once = classes[counts["n"].to_numpy()[order] == 1]
    assert np.bincount(once).tolist() == [10_000, 10_000]


def test_scores_of_odd_and_no_training_texts(spark):
    docs = spark.createDataFrame(ODD_TEXTS, "doc_id bigint, text string")
    found = score_texts(docs, docs).collect()
    assert len(found) == len(ODD_TEXTS) and all(r["n_known"] == r["n_tokens"] for r in found)
    assert all(r["n_known"] == 0 for r in score_texts(docs, docs.where("false")).collect())
    assert score_texts(docs.where("false"), docs).count() == 0


def test_languages_of_held_out_rows(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    langs = read_table(spark, folder, "documents").select("doc_id", "lang")
    held_out = language_report(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held_out) >= 0.97 * len(held_out)


def test_languages_of_odd_texts(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)],
                                     "text string, lang string")
    model = fit_languages(labelled)
    texts = [(1, "THE DOG"), (2, "die Katzen"), (3, None), (4, ""), (5, "12 34 !?"), (None, "und")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(texts, "doc_id bigint, text string"), model).collect()}
    assert [found[i]["lang_pred"] for i in (1, 2, 3, 4, 5, None)] == ["en", "de", "und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untrained = identify_languages(spark.createDataFrame(texts, "doc_id bigint, text string"), fit_languages(labelled.where("false")))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_frequent_languages_leave_room_for_others(spark):
    texts = [(" ".join(["wortreich"] * 30 + ["vielfalt"] * 20), "de")] * 20 + [("quiet river", "en")]
    model = fit_languages(spark.createDataFrame(texts, "text string, lang string"), entries=2)
    assert len(model.tables[0][0]) == 4
    found = identify_languages(spark.createDataFrame([(1, "river quiet"), (2, "vielfalt")], "doc_id bigint, text string"), model)
    assert {r["doc_id"]: r["lang_pred"] for r in found.collect()} == {1: "en", 2: "de"}
