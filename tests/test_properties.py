"""Tokenizers and line parsers against plain-Python versions on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flowmill.functions.text import tokens
from flowmill.operators.ingest import parse_int_pairs, parse_sensor_lines

ALPHABET = st.sampled_from(list("aZ9_ ,;()\t\n\r\x0b\f-+éß.#"))
LINES = st.lists(st.text(ALPHABET, max_size=24), min_size=1, max_size=40)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def java_split(text: str, pattern: str) -> list[str]:
    """Java's String.split: trailing empty strings removed, the empty string gives one empty token."""
    if text == "":
        return [""]
    parts = re.split(pattern, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def expected_tokens(line: str, mode: str) -> list[str]:
    if mode == "word":
        return [t for t in re.split(r"[^a-z0-9_]+", line.lower()) if t]
    if mode == "post":
        return [t for t in re.split(r"[ \t\n\r\f]+", line.lower()) if t]
    if mode == "space":
        return java_split(line, " ")
    return java_split(line, "[ \t\n\x0b\f\r]")


@SETTINGS
@given(lines=LINES)
def test_tokenizers_match_plain_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    modes = ["word", "post", "space", "whitespace"]
    rows = df.select("i", *[tokens("line", m).alias(m) for m in modes]).collect()
    for r in rows:
        for m in modes:
            assert r[m] == expected_tokens(lines[r.i], m), (m, lines[r.i])


def expected_pair(line: str):
    m = re.fullmatch(r"\(([+-]?[0-9]+),([+-]?[0-9]+)\)", line.strip(" \t\n\x0b\f\r"))
    if not m:
        return None
    a, b = int(m.group(1)), int(m.group(2))
    return (a, b) if all(-2**31 <= v < 2**31 for v in (a, b)) else None


def expected_reading(line: str):
    parts = line.split(",")
    if len(parts) != 2:
        return None
    vals = []
    for p in parts:
        p = p.strip(" ")
        if not re.fullmatch(r"[+-]?[0-9]+", p) or not -2**31 <= int(p) < 2**31:
            return None
        vals.append(int(p))
    return tuple(vals)


NUMBERISH = st.lists(st.text(st.sampled_from(list("(), 0123456789-+x\t")), max_size=14), min_size=1, max_size=40)


@SETTINGS
@given(lines=NUMBERISH)
def test_pair_and_reading_parsers_match_plain_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    for r in parse_int_pairs(df).collect():
        want = expected_pair(lines[r.i])
        assert ((r.a, r.b) if r.is_valid else None) == want, lines[r.i]
    for r in parse_sensor_lines(df).collect():
        want = expected_reading(lines[r.i])
        assert ((r.sensor_id, r.car_count) if r.is_valid else None) == want, lines[r.i]
