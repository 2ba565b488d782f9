"""Jobs on live feeds give the rows of their batch forms, wherever the feed is cut and whatever stops them."""

import os

import pytest
from pyspark.sql import functions as F

from flowmill.plans import cars, feeds, frames, live, sensors
from flowmill.plans.streams import follow_transitions
from flowmill.session import read_table
from flowmill.sources.replay import Replay
from flowmill.streaming.core import folder_stream, read_batches, run_available, write_attempt
from flowmill.testing import compare, duckdb_views

JOBS = [
    (live.car_top_speed_stream, cars.CAR_TOP_SPEED_SQL),
    (live.sensor_running_total_stream, sensors.SENSOR_RUNNING_TOTAL_SQL),
    (live.sensor_count_windows_stream, live.SENSOR_COUNT_WINDOWS_SQL),
    (live.sensor_last_ten_stream, live.SENSOR_LAST_TEN_SQL),
    (live.sensor_sessions_stream, sensors.SENSOR_SESSIONS_SQL),
    (live.grades_salaries_join_stream, feeds.GRADES_SALARIES_JOIN_SQL),
    (live.state_machine_alerts_stream, frames.STATE_MACHINE_ALERTS_SQL),
    (live.trending_pt_terms_stream, live.TRENDING_PT_TERMS_STREAM_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,sql", JOBS, ids=[f.__name__ for f, _ in JOBS])
def test_live_job_matches_sql(spark, odd, job, sql):
    assert compare(job(spark, odd), duckdb_views(odd), sql) is None


def test_replay_hands_rows_over_in_order_of_time(spark):
    rows = [(i, 1000 * (i % 7)) for i in range(50)]
    replay = Replay(spark.createDataFrame(rows, "id int, ms bigint"), "ms", 3)
    seen, earlier = 0, -1
    while replay.hand_over():
        found = spark.read.parquet(f"{replay.folder}/feed/*").where(F.col("ms") > earlier)
        seen += found.count()
        earlier = found.agg(F.max("ms")).first()[0]
    assert seen == 50
    empty = Replay(spark.createDataFrame([], "id int, ms bigint"), "ms")
    assert not empty.hand_over()


def test_cuts_change_nothing(spark, odd):
    views = duckdb_views(odd)
    sessions = live.replay_job(spark, odd, "sensor_lines", "recv_ms", live.closed_sessions, slices=7, end=True)
    assert compare(sessions, views, sensors.SENSOR_SESSIONS_SQL) is None
    assert compare(live.state_machine_alerts_stream(spark, odd, slices=7), views, frames.STATE_MACHINE_ALERTS_SQL) is None
    assert compare(live.trending_pt_terms_stream(spark, odd, slices=1), views, live.TRENDING_PT_TERMS_STREAM_SQL) is None


def test_a_session_across_batches_comes_once_and_open_ones_at_the_end(spark, tmp_path):
    lines = [(0, "1, 2"), (3, "1, 5"), (5, "2, 1"), (6, "1, 1"), (10, "1, 4"), (12, "bad"), (13, "1, 4")]
    spark.createDataFrame(lines, "recv_ms bigint, line string").write.parquet(f"{tmp_path}/sensor_lines.parquet")
    found = live.replay_job(spark, str(tmp_path), "sensor_lines", "recv_ms", live.closed_sessions, slices=5, end=True)
    assert sorted(map(tuple, found.collect())) == [(1, 0, 6, 8, 3), (1, 10, 13, 8, 2), (2, 5, 5, 1, 1)]


@pytest.mark.parametrize("ahead", ["grades", "salaries"])
def test_one_feed_may_run_ahead_to_its_end(spark, odd, tmp_path, ahead):
    """The feed ahead is handed over whole before the other one begins."""
    replays = {name: Replay(read_table(spark, odd, name), "ts_ms", 2) for name in ("grades", "salaries")}

    def step():
        pairs = live.window_pairs(replays["grades"].stream(), replays["salaries"].stream(), 2_000)
        run_available(live.append_to(f"{tmp_path}/out")(pairs))

    for name in sorted(replays, key=lambda n: n != ahead):
        while replays[name].hand_over():
            step()
    assert compare(spark.read.parquet(f"{tmp_path}/out"), duckdb_views(odd), feeds.GRADES_SALARIES_JOIN_SQL) is None


def test_frames_that_come_too_late_fail(spark, odd, tmp_path):
    log = read_table(spark, odd, "event_frames")
    middle = log.approxQuantile("frame_offset", [0.5], 0.0)[0]
    log.where(F.col("frame_offset") > middle).write.parquet(f"{tmp_path}/log/1")
    run_available(follow_transitions(folder_stream(spark, f"{tmp_path}/log/*", log.schema), f"{tmp_path}/out"))
    log.where(F.col("frame_offset") <= middle).write.parquet(f"{tmp_path}/log/2")
    with pytest.raises(Exception, match="of the same address"):
        run_available(follow_transitions(folder_stream(spark, f"{tmp_path}/log/*", log.schema), f"{tmp_path}/out"))


def test_an_attempt_that_was_cut_short_does_not_count(spark, tmp_path):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    write_attempt(rows, f"{tmp_path}/t", 0)
    write_attempt(rows, f"{tmp_path}/t", 0)
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/t/batch=1/attempt=0")
    write_attempt(rows, f"{tmp_path}/t", 2)
    assert sorted(r.n for r in read_batches(spark, f"{tmp_path}/t", "n int").collect()) == [1, 1, 2, 2]
    assert read_batches(spark, f"{tmp_path}/t", "n int", below=0).collect() == []


def test_closed_windows_by_hand(spark):
    """Minute 0 has a twice and b, minute 1 has b twice, minute 2 has no post, minute 3 has c."""
    panes = spark.createDataFrame([(0, "a", 2), (0, "b", 1), (60_000, "b", 2), (180_000, "c", 1)], live.PANE_SCHEMA)
    rows = live.closed_windows(panes, 0, 180_000).collect()
    assert sorted(tuple(r)[:5] for r in rows) == [
        (60_000, 60_000, 1, "b", 2), (60_000, 180_000, 1, "c", 1), (120_000, 0, 1, "b", 3), (120_000, 0, 2, "a", 2),
        (120_000, 60_000, 1, "b", 2), (120_000, 120_000, 1, "c", 1)]
