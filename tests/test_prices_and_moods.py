"""Hand-written cases for price, mood, resampling and strict-load jobs. All lines, posts and words are made up."""

import json
import math
import os

import pandas as pd
import pytest

from flowmill.functions.text import tokens
from flowmill.operators.ingest import parse_ticks
from flowmill.plans import cars, learning, model_choice, moods
from flowmill.testing import compare, duckdb_views


def tick(code, time, sequence, price, volume):
    return f"00000{code}.XQ,{code},20260302,{time},{sequence},1,{price},{volume},1,66,0,1,2,93000000"


def write_ticks(spark, folder, lines):
    spark.createDataFrame([(i, i, s) for i, s in enumerate(lines)], "line_id bigint, recv_ms bigint, line string") \
        .write.parquet(f"{folder}/trade_lines.parquet")
    return str(folder)


GOOD = ["(1,60,0.5,1000)", "(-1,0,1.0E10,-5)", "(1,60,0.5,1000)"]
BAD = ["", "(1,60,0.5)", "(1,60,0.5,1000,7)", "(1,x,0.5,1000)", "(1, 60,0.5,1000)", "(3000000000,60,0.5,1000)",
       "(1,60,1e999,1000)", "(1,60,0.5,1000", "1,60,0.5,1000", "(1,60,0.5,1000)\n", "(", None]


@pytest.mark.parametrize("bad", BAD)
def test_one_bad_line_fails_the_strict_load(spark, bad):
    with pytest.raises(Exception, match="bad line"):
        cars.load_car_lines(spark.createDataFrame([(s,) for s in [*GOOD, bad]], "line string"))


def test_good_lines_load_with_their_repeats(spark):
    rows = cars.load_car_lines(spark.createDataFrame([(s,) for s in GOOD], "line string")).collect()
    assert sorted(map(tuple, rows)) == [(-1, 0, 1e10, -5), (1, 60, 0.5, 1000), (1, 60, 0.5, 1000)]
    assert cars.load_car_lines(spark.createDataFrame([], "line string")).collect() == []


def test_moods_by_hand(spark, tmp_path):
    texts = ["Good good BAD #Sun, ##x a#b", "nothing known #sun #sun #Rain!", "", "Good good BAD #Sun, ##x a#b", "good #é_1#x #"]
    posts = [(i if i != 3 else 0, 5, json.dumps({"text": t, "user": {"lang": "en"}})) for i, t in enumerate(texts)]
    spark.createDataFrame(posts, "post_id bigint, recv_ms bigint, raw string").write.parquet(f"{tmp_path}/posts.parquet")
    words = ["good;8.0;1;1;1", "GOOD;6.0;1;1;1", "bad;1.0;1;1;1", "word;x;1;1;1"]
    spark.createDataFrame([(w,) for w in words], "line string").write.parquet(f"{tmp_path}/lexicon_lines.parquet")
    scores = sorted((r.post_id, r.scored_words, r.valence or 0) for r in moods.post_valence_scores(spark, str(tmp_path)).collect())
    assert scores == [(0, 3, 5.0), (0, 3, 5.0), (1, 0, 0), (2, 0, 0), (4, 1, 7.0)]
    tags = sorted(map(tuple, moods.hashtag_mood(spark, str(tmp_path)).collect()))
    assert tags == [("#rain", 1, 0, None), ("#sun", 3, 2, 5.0), ("#é_1", 1, 1, 7.0)]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_moods_match_sql(spark, data_root, name):
    folder = os.path.join(data_root, name)
    views = duckdb_views(folder)
    assert compare(moods.post_valence_scores(spark, folder), views, moods.POST_VALENCE_SCORES_SQL, digits=9) is None
    assert compare(moods.hashtag_mood(spark, folder), views, moods.HASHTAG_MOOD_SQL, digits=9) is None


def test_tokens_before_a_final_line_break_are_kept(spark):
    df = spark.createDataFrame([("a \n",), ("a b  ",), (" \r",)], "s string")
    rows = [tuple(r) for r in df.select(tokens("s", "space"), tokens("s", "whitespace")).collect()]
    assert rows == [(["a", "\n"], ["a"]), (["a", "b"], ["a", "b"]), (["", "\r"], [])]


def test_models_rank_unseen_applications(spark, sf001, tmp_path):
    rows = model_choice.credit_model_choice(spark, sf001, out=f"{tmp_path}/model").collect()
    total = learning.credit(spark, sf001).count()
    assert sorted(r.model for r in rows) == ["forest", "logistic", "svm", "tree"]
    assert all(r.test_auc >= 0.65 and 0.25 * total <= r.test_rows <= 0.35 * total for r in rows)
    assert [r.model for r in rows if r.chosen] == [max(rows, key=lambda r: r.cv_auc).model]
    assert os.path.exists(f"{tmp_path}/model/metadata")


def test_parsed_ticks_have_their_sequence_number(spark):
    row = parse_ticks(spark.createDataFrame([(tick(1, "93000000", 77, 5, 2),)], "line string")).first()
    assert (row.sequence, row.price, row.volume) == (77, 5, 2)
