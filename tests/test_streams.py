"""Stream forms equal batch forms when the input arrives as several micro-batches, across a restart."""

import glob

from pyspark.sql import functions as F

from flowmill.operators.fold import delta_trigger_max
from flowmill.operators.ordered import add_running_sum, time_block
from flowmill.operators.state_machine import check_transitions
from flowmill.plans import cars, feeds, frames, sensors
from flowmill.streaming.core import folder_stream, run_available
from flowmill.streaming.stateful import (count_window_stream, delta_trigger_stream, running_sum_stream,
                                         transition_alerts_stream, window_join_stream)


def _split_into_files(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in rising ``column`` ranges, named so they sort in that order."""
    lo, hi = df.agg(F.min(column), F.max(column)).collect()[0]
    step = (hi - lo) / parts + 1
    paths = []
    for i in range(parts):
        part = df.where((F.col(column) >= lo + i * step) & (F.col(column) < lo + (i + 1) * step))
        path = f"{folder}/part-{i:03d}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _run_in_two_runs(spark, make_stream, source, files, out, checkpoint):
    """Feed the first half of ``files`` into ``source``, run, add the rest, run again from the checkpoint."""
    half = len(files) // 2
    for batch in (files[:half], files[half:]):
        for path in batch:
            for name in sorted(glob.glob(f"{path}/*.parquet")):
                spark.read.parquet(name).write.mode("append").parquet(source)
        query = (make_stream().writeStream.format("parquet").option("checkpointLocation", checkpoint)
                 .option("maxFilesPerTrigger", "1").trigger(availableNow=True).start(out))
        run_available(query)
    return spark.read.parquet(out)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_running_sum_stream_equals_batch(spark, sf001, tmp_path):
    readings = sensors.valid_readings(spark, sf001)
    files = _split_into_files(readings, "recv_ms", 4, f"{tmp_path}/parts")
    source = f"{tmp_path}/source"
    out = _run_in_two_runs(
        spark, lambda: running_sum_stream(folder_stream(spark, source, readings.schema, 1), "sensor_id",
                                          ["recv_ms", "car_count"], "car_count"),
        source, files, f"{tmp_path}/out", f"{tmp_path}/cp")
    batch = add_running_sum(readings, "car_count", ["recv_ms", "car_count"], time_block("recv_ms"),
                            keys=["sensor_id"])
    cols = ["sensor_id", "recv_ms", "car_count", "running_total"]
    assert _rows(out, cols) == _rows(batch, cols)


def test_transition_alerts_stream_equals_parallel_scan(spark, sf001, tmp_path):
    events = frames.valid_events(spark, sf001)
    files = _split_into_files(events, "frame_offset", 4, f"{tmp_path}/parts")
    source = f"{tmp_path}/source"
    out = _run_in_two_runs(
        spark, lambda: transition_alerts_stream(folder_stream(spark, source, events.schema, 1), "address",
                                                "frame_offset", "event_type"),
        source, files, f"{tmp_path}/out", f"{tmp_path}/cp")
    batch = check_transitions(events, "address", "frame_offset", "event_type")
    cols = ["address", "frame_offset", "state", "event_type"]
    assert _rows(out, cols) == _rows(batch, cols) and out.count() > 0


def test_car_streams_equal_batch(spark, sf001, tmp_path):
    readings = cars.readings(spark, sf001)
    files = _split_into_files(readings, "ts_ms", 4, f"{tmp_path}/parts")
    source = f"{tmp_path}/source"
    top = _run_in_two_runs(
        spark, lambda: delta_trigger_stream(folder_stream(spark, source, readings.schema, 1), "car_id", "ts_ms",
                                            "speed", "distance", tiebreak=["speed", "distance"]),
        source, files, f"{tmp_path}/out", f"{tmp_path}/cp")
    batch = delta_trigger_max(readings, "car_id", "ts_ms", "speed", "distance", tiebreak=["speed", "distance"])
    cols = ["car_id", "fire_ts_ms", "speed", "distance", "ts_ms"]
    assert _rows(top, cols) == _rows(batch, cols)

    groups = _run_in_two_runs(
        spark, lambda: count_window_stream(folder_stream(spark, source, readings.schema, 1), "car_id",
                                           cars.READING_ORDER, "speed", "ts_ms"),
        f"{tmp_path}/source2", files, f"{tmp_path}/out2", f"{tmp_path}/cp2")
    batch = cars.car_speed_count_windows(spark, sf001)
    assert (_rows(groups, ["car_id", "group_no", "speed_sum", "first_ts_ms", "last_ts_ms"])
            == _rows(batch, ["car_id", "group_no", "speed_sum", "first_ts_ms", "last_ts_ms"]))


def test_window_join_stream_keeps_every_pair(spark, sf001, tmp_path):
    g = spark.read.parquet(f"{sf001}/grades.parquet").select("name", "grade", F.col("ts_ms").alias("grade_ts_ms"))
    s = spark.read.parquet(f"{sf001}/salaries.parquet").select("name", "salary",
                                                                 F.col("ts_ms").alias("salary_ts_ms"))
    gf = _split_into_files(g, "grade_ts_ms", 3, f"{tmp_path}/g")
    sf = _split_into_files(s, "salary_ts_ms", 3, f"{tmp_path}/s")
    for paths, dest in ((gf, f"{tmp_path}/gs"), (sf, f"{tmp_path}/ss")):
        for path in paths:
            spark.read.parquet(path).write.mode("append").parquet(dest)
    joined = window_join_stream(folder_stream(spark, f"{tmp_path}/gs", g.schema, 1),
                                folder_stream(spark, f"{tmp_path}/ss", s.schema, 1),
                                "name", "grade_ts_ms", "salary_ts_ms", 2000)
    query = (joined.writeStream.format("parquet").option("checkpointLocation", f"{tmp_path}/cp")
             .trigger(availableNow=True).start(f"{tmp_path}/out"))
    run_available(query)
    cols = ["name", "window_start_ms", "grade", "salary", "grade_ts_ms", "salary_ts_ms"]
    assert _rows(spark.read.parquet(f"{tmp_path}/out"), cols) == _rows(feeds.grades_salaries_join(spark, sf001), cols)


def _updates_in_two_runs(spark, make_stream, source, files, out, checkpoint, keys, mode="update"):
    from flowmill.streaming.core import read_last_batch, read_latest, write_updates
    half = len(files) // 2
    for batch in (files[:half], files[half:]):
        for path in batch:
            for name in sorted(glob.glob(f"{path}/*.parquet")):
                spark.read.parquet(name).write.mode("append").parquet(source)
        run_available(write_updates(make_stream(), out, checkpoint, output_mode=mode))
    return read_latest(spark, out, keys) if mode == "update" else read_last_batch(spark, out)


def test_window_streams_equal_batch(spark, sf001, tmp_path):
    from flowmill.streaming.windows import session_stream, window_stream
    readings = sensors.valid_readings(spark, sf001)
    files = _split_into_files(readings, "recv_ms", 4, f"{tmp_path}/parts")
    source = f"{tmp_path}/source"
    aggs = [F.sum("car_count").cast("bigint").alias("cars"), F.count(F.lit(1)).alias("readings")]
    tumbling = _updates_in_two_runs(
        spark, lambda: window_stream(folder_stream(spark, source, readings.schema, 1), ["sensor_id"], "recv_ms",
                                     5000, aggs),
        source, files, f"{tmp_path}/out", f"{tmp_path}/cp", ["sensor_id", "window_start_ms"])
    cols = ["sensor_id", "window_start_ms", "cars", "readings"]
    assert _rows(tumbling, cols) == _rows(sensors.sensor_car_counts(spark, sf001), cols)

    sessions = _updates_in_two_runs(
        spark, lambda: session_stream(folder_stream(spark, source, readings.schema, 1), ["sensor_id"], "recv_ms", 3,
                                      [F.min("recv_ms").alias("first_ms"), F.max("recv_ms").alias("last_ms"),
                                       *aggs]),
        f"{tmp_path}/source2", files, f"{tmp_path}/out2", f"{tmp_path}/cp2", ["sensor_id", "session_start_ms"],
        mode="complete")
    cols = ["sensor_id", "first_ms", "last_ms", "cars", "readings"]
    assert _rows(sessions, cols) == _rows(sensors.sensor_sessions(spark, sf001), cols)


def test_one_call_serves_tables_and_streams(spark, sf001, tmp_path):
    from flowmill.operators import keyed
    readings = sensors.valid_readings(spark, sf001)
    files = _split_into_files(readings, "recv_ms", 3, f"{tmp_path}/parts")
    source = f"{tmp_path}/source"
    streamed = _run_in_two_runs(
        spark, lambda: keyed.running_sum(folder_stream(spark, source, readings.schema, 1), "sensor_id",
                                         ["recv_ms", "car_count"], "car_count"),
        source, files, f"{tmp_path}/out", f"{tmp_path}/cp")
    batch = keyed.running_sum(readings, "sensor_id", ["recv_ms", "car_count"], "car_count")
    cols = ["sensor_id", "recv_ms", "car_count", "running_total"]
    assert _rows(streamed, cols) == _rows(batch, cols)


def test_table_stream_reads_single_files_and_directories(spark, sf001, tmp_path):
    from flowmill.streaming.core import table_stream
    spark.read.parquet(f"{sf001}/grades.parquet").repartition(3).write.parquet(f"{tmp_path}/grades.parquet")
    for folder in (sf001, str(tmp_path)):
        q = (table_stream(spark, folder, "grades", 1).writeStream.format("parquet")
             .option("checkpointLocation", f"{tmp_path}/cp-{len(folder)}").trigger(availableNow=True)
             .start(f"{tmp_path}/out-{len(folder)}"))
        run_available(q)
        assert spark.read.parquet(f"{tmp_path}/out-{len(folder)}").count() == \
            spark.read.parquet(f"{sf001}/grades.parquet").count()
