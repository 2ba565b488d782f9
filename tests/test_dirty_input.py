"""Input without valid rows, numbers with trailing characters, and logs in any file layout. All rows are made up."""

import os
import struct
import time

import pytest

from flowmill.operators.ingest import (parse_demand, parse_posts, parse_sensor_lines, parse_vector_lines,
                                       write_with_quarantine)
from flowmill.operators.user_functions import async_enrich
from flowmill.plans.streams import state_machine_alerts
from pyspark.sql import functions as F


def test_numbers_end_where_the_text_ends(spark):
    lines = ["1,10", "1,10\r", "1,10\n", "1,12d"]
    parsed = parse_sensor_lines(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert [r["is_valid"] for r in parsed] == [True, False, False, False]
    vectors = spark.createDataFrame([("1 2.5",), ("1 2.5\n",)], "line string")
    assert [r["is_valid"] for r in parse_vector_lines(vectors, F.lit(False)).collect()] == [True, False]
    demand = spark.createDataFrame([("x," * 16 + n,) for n in ("12", " 12", "12d", "NaN")], "line string")
    assert [r["cnt"] for r in parse_demand(demand).collect()] == [12.0, 12.0, None, None]


def test_posts_are_one_whole_object(spark):
    post = '{"text": "hi", "user": {"lang": "en"}}'
    rows = spark.createDataFrame([(x,) for x in (post, post + " junk", f"{post},{post}", f"{post}]", "", "[]")], "raw string")
    assert [r["is_valid"] for r in parse_posts(rows).collect()] == [True] + [False] * 5


@pytest.mark.parametrize("lines", [[], ["bad"], ["bad", "1,2"], ["1,2"]])
def test_quarantine_without_valid_or_bad_rows(spark, tmp_path, lines):
    parsed = parse_sensor_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    good, bad = write_with_quarantine(parsed, str(tmp_path / "out"), ["sensor_id", "car_count"], ["line"])
    assert [tuple(r) for r in good.collect()] == [(1, 2)] * ("1,2" in lines)
    assert [r["line"] for r in bad.collect()] == ["bad"] * ("bad" in lines)


def test_stuck_lookup_fails_at_its_timeout(spark):
    def never(value):
        time.sleep(60)

    began = time.monotonic()
    with pytest.raises(Exception, match="timeout"):
        async_enrich(spark.range(1), never, "id", "found", timeout_s=1.0).collect()
    assert time.monotonic() - began < 20


def _frames(events):
    return [(offset, bytearray(struct.pack("<ii", address, "abcdefg".index(event)))) for offset, address, event in events]


def test_alerts_do_not_depend_on_files_and_go_on_after_a_restart(spark, tmp_path):
    types = "abegcdgbfa"
    events = [(i, 167772160 + i % 3, types[(i * 7 + i // 3) % 10]) for i in range(120)]
    schema = "frame_offset bigint, payload binary"

    def alerts(folder, out):
        found = state_machine_alerts(spark, str(folder), out=str(out))
        return sorted((r["frame_offset"], r["state"], r["event_type"]) for r in found.collect())

    whole, many = tmp_path / "whole", tmp_path / "many"
    spark.createDataFrame(_frames(events), schema).coalesce(1).write.parquet(str(whole / "event_frames.parquet"))
    expected = alerts(whole, tmp_path / "out-whole")
    assert expected
    first = sorted(events[:60], key=lambda e: (e[0] * 37) % 61)
    spark.createDataFrame(_frames(first), schema).repartition(30).write.parquet(str(many / "event_frames.parquet"))
    alerts(many, tmp_path / "out-many")
    spark.createDataFrame(_frames(events[60:]), schema).repartition(20).write.mode("append").parquet(
        os.path.join(many, "event_frames.parquet"))
    assert alerts(many, tmp_path / "out-many") == expected
