"""Block-wise operators against brute force on small random tables, with tiny blocks so that
every key spans many blocks, plus plan checks for scale."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from flowmill.operators.asof import asof_join
from flowmill.operators.metrics import exact_auc
from flowmill.operators.ordered import add_positions, add_previous, add_running_max_before, add_running_sum


def _random_rows(seed, n=300):
    rng = random.Random(seed)
    return [(rng.choice([1, 1, 1, 2, 3]), rng.randrange(0, 60), rng.randrange(0, 5)) for _ in range(n)]


def test_block_wise_positions_sums_and_previous_match_one_window(spark):
    df = spark.createDataFrame(_random_rows(1), "k int, t long, v int")
    block = F.floor(F.col("t") / 7)
    plain = Window.partitionBy("k").orderBy("t", "v")
    expected = df.select("k", "t", "v", F.row_number().over(plain).alias("p"),
                         F.sum("v").over(plain.rowsBetween(Window.unboundedPreceding, 0)).alias("s"),
                         F.lag("t").over(plain).alias("pt"), F.lag("v").over(plain).alias("pv"))
    sums = add_running_sum(df, "v", ["t", "v"], block, keys=["k"])
    prev = add_previous(df, ["t", "v"], ["t", "v"], block, keys=["k"])
    assert (sorted((r.k, r.t, r.v, r.running_total) for r in sums.collect())
            == sorted((r.k, r.t, r.v, r.s) for r in expected.collect()))
    assert (sorted((r.k, r.t, r.v, r.prev_t, r.prev_v) for r in prev.collect())
            == sorted((r.k, r.t, r.v, r.pt, r.pv) for r in expected.collect()))
    got = add_positions(df, ["t", "v"], block, keys=["k"])
    assert (sorted((r.k, r.position, r.t, r.v) for r in got.collect())
            == sorted((r.k, r.p, r.t, r.v) for r in expected.collect()))


def test_running_max_before_matches_brute_force(spark):
    rows = [(i, random.Random(i).randrange(0, 1000)) for i in range(200)]
    df = spark.createDataFrame(rows, "i long, x long")
    got = {r.i: r.max_before for r in add_running_max_before(df, "x", ["i"], F.floor(F.col("i") / 9)).collect()}
    assert got == {i: (max(x for j, x in rows if j < i) if i else None) for i, _ in rows}


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(3)
    left = [(i, rng.randrange(0, 5000)) for i in range(150)]
    right = [(rng.randrange(0, 5000) // 10 * 10, float(j)) for j in range(40)]
    right = list({t: (t, v) for t, v in right}.values())
    ldf = spark.createDataFrame(left, "id long, t long")
    rdf = spark.createDataFrame(right, "rt long, val double")
    got = {r.id: (r.rt, r.val) for r in asof_join(ldf, rdf, "t", "rt", ["rt", "val"], block_ms=97).collect()}
    for i, t in left:
        cands = [(rt, v) for rt, v in right if rt <= t]
        assert got[i] == (max(cands) if cands else (None, None))


def test_exact_auc_matches_pair_counting(spark):
    rng = random.Random(5)
    rows = [(float(rng.randrange(0, 20)), rng.random() < 0.4) for _ in range(300)]
    df = spark.createDataFrame(rows, "score double, pos boolean")
    got = exact_auc(df, "score", F.col("pos")).collect()[0]
    pos = [s for s, p in rows if p]
    neg = [s for s, p in rows if not p]
    want = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg) / (len(pos) * len(neg))
    assert abs(got.auc - want) < 1e-12 and got.positives == len(pos) and got.negatives == len(neg)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_parse_stays_in_the_jvm_and_prunes_columns(spark, sf001):
    from flowmill.plans import ticks
    plan = _plan(ticks.tick_notional(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "recv_ms" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_hot_key_jobs_aggregate_before_the_shuffle(spark, sf001):
    from flowmill.plans import ticks
    plan = _plan(ticks.code_price_lists(spark, sf001))
    assert plan.count("HashAggregate") + plan.count("ObjectHashAggregate") + plan.count("SortAggregate") >= 2


def test_parallel_delta_trigger_equals_sequential_fold_with_tiny_blocks(spark, sf001):
    from flowmill.operators.fold import delta_trigger_blocks, delta_trigger_max
    df = spark.read.parquet(f"{sf001}/car_readings.parquet")
    args = dict(tiebreak=["speed", "distance"])
    seq = sorted(tuple(r) for r in delta_trigger_max(df, "car_id", "ts_ms", "speed", "distance", **args).collect())
    par = sorted(tuple(r) for r in delta_trigger_blocks(df, "car_id", "ts_ms", "speed", "distance", block_rows=5,
                                                        **args).collect())
    assert par == seq and len(seq) > 0


def test_parallel_delta_trigger_handles_falling_and_repeated_values(spark):
    rng = random.Random(11)
    rows, dist = [], 0.0
    for i in range(400):
        dist += rng.choice([0.0, 12.5, 30.0, 55.0, -20.0])
        rows.append((rng.choice([1, 1, 2]), rng.randrange(0, 200), dist, i * 700))
    rows += rows[:20]
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, ts_ms long")
    from flowmill.operators.fold import delta_trigger_blocks, delta_trigger_max
    args = dict(tiebreak=["speed", "distance"])
    seq = sorted(tuple(r) for r in delta_trigger_max(df, "car_id", "ts_ms", "speed", "distance", **args).collect())
    par = sorted(tuple(r) for r in delta_trigger_blocks(df, "car_id", "ts_ms", "speed", "distance", block_rows=9,
                                                        **args).collect())
    assert par == seq and len(seq) > 0


def test_delta_trigger_choice_gives_the_same_rows_either_way(spark, sf001):
    from flowmill.operators.keyed import delta_trigger
    df = spark.read.parquet(f"{sf001}/car_readings.parquet")
    args = dict(tiebreak=["speed", "distance"])
    small = sorted(tuple(r) for r in delta_trigger(df, "car_id", "ts_ms", "speed", "distance", block_rows=10,
                                                   **args).collect())
    large = sorted(tuple(r) for r in delta_trigger(df, "car_id", "ts_ms", "speed", "distance", **args).collect())
    assert small == large and len(small) > 0


def test_block_wise_sessions_equal_session_windows(spark, sf001):
    from flowmill.operators.windows import session_aggregate, session_aggregate_blocks
    from flowmill.plans import sensors
    readings = sensors.valid_readings(spark, sf001)
    rng = random.Random(2)
    ties = spark.createDataFrame([(rng.choice([1, 2]), rng.choice([0, 1, 2, 3, 4, 8, 9, 20, 24, 27, 31]) + 100 * k, 1)
                                  for k in range(30) for _ in range(4)], "sensor_id int, recv_ms long, car_count int")
    for df in (readings, ties):
        aggs = [F.min("recv_ms").alias("first_ms"), F.max("recv_ms").alias("last_ms"),
                F.sum("car_count").alias("cars"), F.count("*").alias("n")]
        cols = ["sensor_id", "first_ms", "last_ms", "cars", "n", "session_start_ms", "session_end_ms"]
        native = sorted(tuple(r) for r in session_aggregate(df, ["sensor_id"], "recv_ms", 3, aggs).select(*cols).collect())
        blocks = sorted(tuple(r) for r in session_aggregate_blocks(df, ["sensor_id"], "recv_ms", 3, aggs,
                                                                    block_ms=50).select(*cols).collect())
        assert blocks == native and len(native) > 0


def test_keyed_asof_join_matches_brute_force(spark):
    rng = random.Random(8)
    left = [(i, rng.choice([1, 2, 3]), rng.randrange(0, 3000)) for i in range(150)]
    right = list({(k, t): (k, t, float(j)) for j, (k, t) in
                  enumerate((rng.choice([1, 2]), rng.randrange(0, 3000)) for _ in range(60))}.values())
    ldf = spark.createDataFrame(left, "id long, k int, t long")
    rdf = spark.createDataFrame(right, "k int, rt long, val double")
    got = {r.id: (r.rt, r.val) for r in asof_join(ldf, rdf, "t", "rt", ["rt", "val"], block_ms=97,
                                                  keys=["k"]).collect()}
    for i, k, t in left:
        cands = [(rt, v) for rk, rt, v in right if rk == k and rt <= t]
        assert got[i] == (max(cands) if cands else (None, None))


def test_exact_auc_equals_pairwise_count(spark):
    rng = random.Random(9)
    rows = [(float(rng.randrange(0, 50)), rng.random() < 0.3) for _ in range(400)]
    found = exact_auc(spark.createDataFrame(rows, "score double, pos boolean"), "score", F.col("pos")).collect()[0]
    good, bad = [s for s, p in rows if p], [s for s, p in rows if not p]
    wins = sum((g > b) + 0.5 * (g == b) for g in good for b in bad)
    assert abs(found.auc - wins / (len(good) * len(bad))) < 1e-12 and found.positives == len(good)


def test_text_file_prefix_filter_reaches_the_parquet_scan(spark, sf001):
    from flowmill.plans import text_files
    plan = _plan(text_files.word_count_space(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "StringStartsWith(path,prose/)" in scan and "recv_ms" not in scan.split("ReadSchema")[1]
