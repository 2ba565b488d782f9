"""Model jobs: invariants on held-out rows, since fitted values are not fixed."""

import pandas as pd
from pyspark.sql import functions as F

from flowmill.operators.user_functions import dotted_ipv4_series
from flowmill.plans import learning, ticks


def test_credit_forest_ranks_held_out_rows(spark, sf001):
    row = learning.credit_risk_forest(spark, sf001).collect()[0]
    n = learning.credit(spark, sf001).count()
    assert 0.25 * n <= row.test_rows <= 0.35 * n
    if row.test_rows >= 200:
        assert row.auc >= 0.70


def test_credit_split_is_disjoint_and_repeatable(spark, sf001):
    a = learning.credit_split(spark, sf001)
    b = learning.credit_split(spark, sf001)
    n = learning.credit(spark, sf001).count()
    test_rows = a.where("part = 'test'").count()
    assert a.count() == n
    assert abs(test_rows - 0.3 * n) <= 5 * (0.21 * n) ** 0.5 + 1
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_tick_sample_is_a_repeatable_subset_of_the_right_size(spark, sf001):
    s1 = ticks.tick_sample(spark, sf001)
    s2 = ticks.tick_sample(spark, sf001)
    n = ticks.valid_ticks(spark, sf001).count()
    k = s1.count()
    assert abs(k - 0.01 * n) <= 5 * (n * 0.01 * 0.99) ** 0.5 + 1
    assert sorted(map(tuple, s1.collect())) == sorted(map(tuple, s2.collect()))
    full = ticks.valid_ticks(spark, sf001).select("line_id", "code", "event_ms", "volume")
    assert s1.subtract(full).count() == 0


def test_logistic_scores_agree_with_classes(spark, sf001):
    out = learning.affairs_logistic(spark, sf001)
    assert out.where(((F.col("probability") > 0.5) & (F.col("prediction") != 1))
                     | ((F.col("probability") <= 0.5) & (F.col("prediction") != 0))).count() == 0


def test_tree_model_reloads_and_scores_test_rows(spark, sf001):
    out = learning.tree_error_rate(spark, sf001)
    rows = out.collect()
    assert len(rows) == learning.vectors(spark, sf001).where("set = 'test'").count()
    errors = sum(r.label != r.prediction for r in rows)
    if len(rows) >= 200:
        assert errors <= 0.3 * len(rows)


def test_demand_regression_beats_the_mean(spark, sf001):
    row = learning.demand_regression_tuned(spark, sf001).collect()[0]
    if row.test_rows >= 200:
        assert row.rmse < row.baseline_rmse


def test_surrogate_keys_are_distinct_uuids(spark, sf001):
    from flowmill.plans import text_files
    rows = text_files.people_surrogate_keys(spark, sf001).collect()
    assert len({r.uid for r in rows}) == len(rows)
    assert all(len(r.uid) == 36 and r.uid[14] == "4" for r in rows)


def test_credit_forest_saves_its_label_mapping(spark, data_root, tmp_path):
    learning.credit_risk_forest(spark, f"{data_root}/sf0.001", out=f"{tmp_path}/forest").collect()
    rows = spark.read.parquet(f"{tmp_path}/forest/labels").collect()
    assert sorted(r["creditability"] for r in rows) == [0, 1] and sorted(r["label"] for r in rows) == [0, 1]


def test_addresses_as_text():
    found = dotted_ipv4_series(pd.Series([0x0A000102, -1, None, -2**31], dtype="Int64"))
    assert found.tolist() == ["10.0.1.2", "255.255.255.255", None, "128.0.0.0"]
    assert dotted_ipv4_series(pd.Series([], dtype="int32")).tolist() == []
