"""Small hand-checked cases for the operators, including odd rows."""

import pytest
from pyspark.sql import functions as F

from flowmill.functions.binary import dotted_ipv4
from flowmill.functions.text import tokens
from flowmill.operators.fold import delta_trigger_max
from flowmill.operators.ingest import decode_frames, encode_frames, parse_credit, parse_sensor_lines, parse_ticks
from flowmill.operators.iterate import iterate_pairs
from flowmill.operators.state_machine import check_transitions
from flowmill.operators.windows import session_aggregate, sliding_starts
from flowmill.plans.posts import running_counts


def test_session_windows_close_on_gaps_larger_than_the_gap(spark):
    rows = [("a", 1, 1), ("a", 10, 1), ("b", 1, 1), ("b", 3, 1), ("b", 5, 1), ("c", 6, 1), ("c", 11, 1)]
    df = spark.createDataFrame(rows, "key string, ts_ms long, n int")
    out = session_aggregate(df, ["key"], "ts_ms", 3, [F.min("ts_ms").alias("first"), F.sum("n").alias("s")])
    got = sorted((r.key, r.first, r.s) for r in out.collect())
    assert got == [("a", 1, 1), ("a", 10, 1), ("b", 1, 3), ("c", 6, 1), ("c", 11, 1)]


def test_delta_trigger_threshold_tie_and_eviction(spark):
    rows = [(1, 60, 0.0, 0), (1, 60, 50.0, 1000), (1, 40, 51.0, 2000), (1, 30, 102.0, 11000)]
    df = spark.createDataFrame(rows, "car_id int, speed int, distance double, ts_ms long")
    out = delta_trigger_max(df, "car_id", "ts_ms", "speed", "distance", tiebreak=["speed", "distance"])
    got = sorted((r.fire_ts_ms, r.speed, r.distance, r.ts_ms) for r in out.collect())
    assert got == [(2000, 60, 0.0, 0), (11000, 40, 51.0, 2000)]


def test_iteration_steps_and_non_converging_seed(spark):
    df = spark.createDataFrame([(1, 40), (29, 38), (1, 1), (200, 1), (0, 0)], "a int, b int")
    got = {(r.a, r.b): (r.steps, r.converged) for r in iterate_pairs(df, "a", "b").collect()}
    assert got == {(1, 40): (3, True), (29, 38): (2, True), (1, 1): (10, True), (200, 1): (1, True),
                   (0, 0): (1000, False)}


def test_transition_alerts_leave_state_unchanged_and_terminal_resets(spark):
    seq = ["a", "b", "e", "g", "c", "d", "g", "a", "f", "b", "e", "g", "g"]
    df = spark.createDataFrame([(7, i, e) for i, e in enumerate(seq)], "address int, frame_offset long, event_type string")
    got = sorted((r.frame_offset, r.state, r.event_type)
                 for r in check_transitions(df, "address", "frame_offset", "event_type").collect())
    assert got == [(8, "W", "f"), (12, "Initial", "g")]


def test_transition_scan_matches_across_many_blocks(spark):
    seq = ["a", "f", "b", "e", "g", "c", "b", "e", "g", "g", "d", "a", "b", "e", "g"] * 5
    df = spark.createDataFrame([(1, i, e) for i, e in enumerate(seq)], "address int, frame_offset long, event_type string")
    one = sorted(tuple(r) for r in check_transitions(df, "address", "frame_offset", "event_type").collect())
    many = sorted(tuple(r) for r in check_transitions(df, "address", "frame_offset", "event_type",
                                                      block_size=4).collect())
    assert one == many and len(one) > 0


def test_running_counts_give_one_row_per_occurrence(spark):
    df = spark.createDataFrame([("x",)] * 3 + [("y",)] * 3, "word string")
    got = sorted(tuple(r) for r in running_counts(df).collect())
    assert got == [("x", 1), ("x", 2), ("x", 3), ("y", 1), ("y", 2), ("y", 3)]


@pytest.mark.parametrize("line,mode,expected", [
    ("", "space", [""]),
    ("   ", "space", []),
    ("a  b ", "space", ["a", "", "b"]),
    ("a\tb\n", "whitespace", ["a", "b"]),
    ("straße x", "upper_space", ["STRASSE", "X"]),
    ("Hello, wörld_1!", "word", ["hello", "w", "rld_1"]),
    ("  Hi\t#Tag,  ", "post", ["hi", "#tag,"]),
])
def test_tokenizer_modes(spark, line, mode, expected):
    df = spark.createDataFrame([(line,)], "line string")
    assert df.select(tokens("line", mode).alias("t")).collect()[0].t == expected


def test_frame_codec_round_trip_and_dotted_address(spark):
    df = spark.createDataFrame([(167772161, "c"), (-1, "g"), (-2147483648, "a")], "address int, event_type string")
    enc = encode_frames(df)
    assert enc.where("address = 167772161").collect()[0].payload_hex == "0100000A02000000"
    dec = decode_frames(enc.select("payload"))
    assert sorted((r.address, r.event_type) for r in dec.collect()) == sorted((r.address, r.event_type)
                                                                              for r in df.collect())
    dots = {r.address: r.d for r in df.select("address", dotted_ipv4("address").alias("d")).collect()}
    assert dots == {167772161: "10.0.0.1", -1: "255.255.255.255", -2147483648: "128.0.0.0"}


def test_bad_frames_are_invalid(spark):
    # Made-up payloads for the test: null, empty, short, and an out-of-range ordinal.
    df = spark.createDataFrame([(None,), (bytearray(),), (bytearray(7),), (bytearray(b"\x01\0\0\0\x07\0\0\0"),)],
                               "payload binary")
    assert [r.is_valid for r in decode_frames(df).collect()] == [False, False, False, False]


def test_tick_time_padding_and_validation(spark):
    # Made-up tick lines for the test: one valid with an 8-digit time, then broken variants.
    good = " 1.XQ,1,20181229,93000120,1,2,3,4,5,66,0,7,8,9 \r"
    rows = [(0, good), (1, "1.XQ,1,20181229,93000120,1,2,3,N/A,5,66,0,7,8,9"), (2, ""),
            (3, "1.XQ,1,20181229,13330,1,2,3,4,5,66,0,7,8,9"), (4, "1.XQ,1,20181232,93000120,1,2,3,4,5,66,0,7,8,9"),
            (5, "1.XQ,1,20181229,93000120,1,2,3,4,5,66,0,7,8")]
    out = parse_ticks(spark.createDataFrame(rows, "line_id long, line string"))
    got = {r.line_id: (r.is_valid, r.event_ms, r.time_text) for r in out.collect()}
    assert got[0] == (True, 1546075800120, "20181229093000120")
    assert [got[i][0] for i in range(1, 6)] == [False] * 5


def test_sensor_lines_accept_spaces_and_reject_other_shapes(spark):
    # Made-up sensor lines for the test.
    rows = [("2 , 10",), ("2,1",), ("1;0",), ("",), ("sensor,cars",), ("0,",), ("1, x",), ("3,99999999999",)]
    out = parse_sensor_lines(spark.createDataFrame(rows, "line string"))
    assert [(r.is_valid, r.sensor_id, r.car_count) for r in out.collect()] == [
        (True, 2, 10), (True, 2, 1)] + [(False, None, None)] * 6


def test_sliding_window_starts_cover_each_time_five_times(spark):
    df = spark.createDataFrame([(0,), (499,), (500,), (2499,), (-1,)], "t long")
    for r in df.select("t", sliding_starts("t", 2500, 500).alias("s")).collect():
        assert len(r.s) == 5 and all(s <= r.t < s + 2500 and s % 500 == 0 for s in r.s)


def test_post_parse_keeps_only_string_text_and_language(spark):
    from flowmill.operators.ingest import parse_posts
    # Made-up posts for the test: escaped and raw non-ASCII, nulls, wrong types, truncation.
    raw = [
        '{"text": "A\\u00e7\\u00e3o  boa", "user": {"lang": "pt"}}',
        '{"text": "ação\\tß", "user": {"lang": "pt", "id": 3}, "extra": [1, 2]}',
        '{"text": null, "user": {"lang": "en"}}',
        '{"user": {"lang": "en"}}',
        '{"text": "hi"}',
        '{"text": "hi", "user": {"lang": null}}',
        '{"text": 12, "user": {"lang": "en"}}',
        '{"text": "hi", "user": "en"}',
        '{"text": "cut off", "user": {"la',
        '',
    ]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raw)], "post_id long, raw string")
    got = [(r.post_id, r.lang, r.text) for r in parse_posts(df).where("is_valid").orderBy("post_id").collect()]
    assert got == [(0, "pt", "Ação  boa"), (1, "pt", "ação\tß")]


def test_word_tokens_split_accents_and_keep_underscores(spark):
    df = spark.createDataFrame([("Ação_1 über-cool ẞtraße 42",)], "line string")
    assert df.select(tokens("line", "word").alias("t")).collect()[0].t == ["a", "o_1", "ber", "cool", "tra", "e",
                                                                           "42"]


def test_credit_fields_are_checked_once(spark):
    """One number test serves all fields of a line; invalid lines have no fields. The lines are made up."""
    fields = [str(i) for i in range(1, 22)]
    lines = [",".join(fields), ",".join(fields[:-1]), ",".join([*fields, "22"]), ",".join([*fields[:-1], "x"]), None]
    parsed = parse_credit(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    rows = {r.line: r for r in parsed.collect()}
    assert [rows[line].is_valid for line in lines] == [True, False, False, False, False]
    good = rows[lines[0]]
    assert (good.creditability, good.balance, good.duration, good.foreign) == (1, 1, 3, 20)
    assert all(rows[line].creditability is None and rows[line].foreign is None for line in lines[1:])
