"""Ingest jobs: raw lines, JSON and binary frames into typed tables.

Each parser works on a whole table or stream with column expressions only.
It returns one DataFrame holding the typed columns and a boolean
``is_valid``; :func:`split_valid` turns that into the valid rows and the
quarantine. Nothing here calls Python per row, so the parse fuses into the
scan's generated code and scales with the number of input files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowmill.functions.binary import le_int32, le_int32_hex
from flowmill.functions.numbers import NUMBER_TEXT, strict_decimal, strict_int, strict_number, strip_space
from flowmill.session import cut_lineage

VALID = "is_valid"

# Event type letters of the protocol, in ordinal order 0..6.
EVENT_TYPES = ["a", "b", "c", "d", "e", "f", "g"]


def split_valid(parsed: DataFrame, columns: list[str], quarantine_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The valid rows with ``columns`` and the invalid rows with ``quarantine_columns``."""
    good = parsed.where(F.col(VALID)).select(*columns)
    bad = parsed.where(~F.col(VALID)).select(*quarantine_columns)
    return good, bad


def write_with_quarantine(parsed: DataFrame, path: str, columns: list[str],
                          quarantine_columns: list[str],
                          fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Write valid rows and quarantine in one pass over the input.

    Rows go to ``path/status=valid`` and ``path/status=quarantine`` and are
    returned as two tables, either of which may be empty. One job reads the
    raw input once, whatever its size.
    """
    extra = [c for c in quarantine_columns if c not in columns]
    written = parsed.select(
        *columns, *[F.when(~F.col(VALID), F.col(c)).alias(c) for c in extra],
        F.when(F.col(VALID), F.lit("valid")).otherwise(F.lit("quarantine")).alias("status"))
    written.write.mode("error").partitionBy("status").format(fmt).save(path)
    back = parsed.sparkSession.read.schema(written.schema).format(fmt).load(path)
    return (back.where("status = 'valid'").select(*columns),
            back.where("status = 'quarantine'").select(*quarantine_columns))


def load_all_or_nothing(parsed: DataFrame, columns: list[str], line: str = "line") -> DataFrame:
    """``columns`` of every row, or an error that names a bad line and nothing at all if any row is invalid.

    The rows are written before they are returned, so no later step sees a part of them.
    """
    good = F.when(F.col(VALID), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("bad line: "), F.coalesce(F.col(line), F.lit("null")))).cast("boolean"))
    return cut_lineage(parsed.where(good).select(*columns), "strict-load")


# ---------------------------------------------------------------- tick lines

_INT = "[+-]?[0-9]+"
TICK_LINE_PATTERN = ("^[^,]*," + _INT + ",[0-9]{8},[0-9]{8,9}," + ",".join([_INT] * 6)
                     + ",[^,]*," + ",".join([_INT] * 3) + "$")
TICK_COLUMNS = ["line_id", "wind_code", "code", "event_ms", "time_text", "price", "volume"]


def parse_ticks(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse 14-field exchange tick lines.

    The line is stripped of surrounding white space and split on commas.
    Fields 2, 5-9 and 12-14 must be 64-bit integers, field 10 a 32-bit
    integer, field 3 an 8-digit day and field 4 an 8- or 9-digit time
    (``HmmssSSS`` gets a leading zero). The day and time must name a real
    instant, read as UTC; ``event_ms`` is computed from the digits rather than
    parsed through a zone-dependent formatter.
    Adds ``wind_code, code, time_text, event_ms, sequence, price, volume, side,
    function_code`` and ``is_valid`` to the input columns; the typed
    fields are meaningful only where ``is_valid`` holds.

    All fields are derived inside one lambda over the split line and
    expanded with ``inline``, so each line is split once, and a later filter
    on ``is_valid`` cannot be pushed back into (and repeated inside) the
    parse.
    """
    text = strip_space(F.col(line))
    pieces = F.array(F.struct(text.alias("t"), F.split(text, ",", -1).alias("f")))

    def typed(p: Column) -> Column:
        t, f = p.getField("t"), p.getField("f")

        def field(i: int) -> Column:
            return F.get(f, i)

        time9 = F.lpad(field(3), 9, "0")
        hh, mi, ss, ms = (F.substring(time9, 1, 2).cast("int"), F.substring(time9, 3, 2).cast("int"),
                          F.substring(time9, 5, 2).cast("int"), F.substring(time9, 7, 3).cast("int"))
        day = F.try_to_date(field(2), "yyyyMMdd")
        fits = F.lit(True)
        for i in (1, 4, 5, 6, 7, 8, 11, 12, 13):
            fits = fits & field(i).try_cast("bigint").isNotNull()
        fits = fits & field(9).try_cast("int").isNotNull()
        ok = F.coalesce(t.rlike(TICK_LINE_PATTERN) & fits & (hh < 24) & (mi < 60) & (ss < 60) & day.isNotNull(),
                        F.lit(False))
        event_ms = (F.unix_date(day).cast("bigint") * 86_400_000 + hh * 3_600_000 + mi * 60_000
                    + ss * 1_000 + ms)
        return F.struct(
            field(0).alias("wind_code"), field(1).try_cast("bigint").alias("code"),
            event_ms.cast("bigint").alias("event_ms"), field(4).try_cast("bigint").alias("sequence"), F.concat(field(2), time9).alias("time_text"),
            field(6).try_cast("bigint").alias("price"), field(7).try_cast("bigint").alias("volume"),
            field(9).try_cast("int").alias("side"), field(10).alias("function_code"), ok.alias(VALID))

    return lines.select("*", F.inline(F.transform(pieces, typed)))


# ---------------------------------------------------------------- sensor lines

def parse_sensor_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``sensor_id, car_count`` lines; spaces around either number are allowed."""
    f = F.split(F.col(line), ",", -1)
    sid = strict_int(F.trim(F.get(f, 0)), "int")
    cnt = strict_int(F.trim(F.get(f, 1)), "int")
    ok = F.coalesce((F.size(f) == 2) & sid.isNotNull() & cnt.isNotNull(), F.lit(False))
    return lines.select("*", F.when(ok, sid).alias("sensor_id"), F.when(ok, cnt).alias("car_count"),
                        ok.alias(VALID))


# ---------------------------------------------------------------- lexicon

LEXICON_COLUMNS = ["word", "valence", "valence_sd", "arousal", "arousal_sd"]


def _parsed_once(pieces: Column, typed: Callable[[Column], tuple[dict[str, Column], Column]]) -> Column:
    """Columns derived from the ``pieces`` of a line, null where it is invalid, and ``is_valid``.

    They are made inside one lambda, as in :func:`parse_ticks`, so that the line is taken apart once. A second lambda
    clears invalid rows, so that each column is made and checked once, not again for every other column.
    """
    names = []

    def row(p: Column) -> Column:
        values, valid = typed(p)
        names.extend(values)
        return F.struct(*[v.alias(n) for n, v in values.items()], F.coalesce(valid, F.lit(False)).alias(VALID))

    def cleared(r: Column) -> Column:
        ok = r.getField(VALID)
        return F.struct(*[F.when(ok, r.getField(n)).alias(n) for n in names], ok.alias(VALID))

    return F.inline(F.transform(F.transform(F.array(pieces), row), cleared))


def parse_lexicon(lines: DataFrame, line: str = "line", sep: str = ";") -> DataFrame:
    """Parse ``word;valence;valence_sd;arousal;arousal_sd`` lines.

    The word is trimmed and must not be empty; the four numbers must be
    plain decimals with a dot, so a header line or a comma decimal fails.
    """
    def typed(f: Column) -> tuple[dict[str, Column], Column]:
        word = strip_space(F.get(f, 0))
        numbers = [strict_decimal(F.get(f, i)) for i in range(1, 5)]
        valid = (F.size(f) == 5) & (word != F.lit(""))
        for n in numbers:
            valid = valid & n.isNotNull()
        return dict(zip(LEXICON_COLUMNS, [word, *numbers])), valid

    return lines.select("*", _parsed_once(F.split(F.col(line), sep, -1), typed))


# ---------------------------------------------------------------- JSON posts

def _json_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_posts(posts: DataFrame, raw: str = "raw") -> DataFrame:
    """Extract ``text`` and ``user.lang`` from JSON posts.

    A post is valid when its raw text is a complete JSON object whose
    ``text`` is a string and whose ``user`` is an object with a string
    ``lang``. Truncated or empty JSON does not parse and is invalid, as is
    an object with anything after it (it is read as an array's first element, with its own check sum as the second), and so
    is a post whose ``text`` or ``user.lang`` is null or missing. The JSON is
    parsed once per post into Spark's variant type, inside the JVM.
    """
    check = F.crc32(F.col(raw))
    whole = F.try_parse_json(F.concat(F.lit("["), F.col(raw), F.lit(","), check, F.lit("]")))

    def typed(p: Column) -> tuple[dict[str, Column], Column]:
        v = p.getField("v")
        valid = ((F.try_variant_get(v, "$[1]", "bigint") == p.getField("check"))
                 & (_json_type(v, "$[0].text") == F.lit("STRING"))
                 & (_json_type(v, "$[0].user.lang") == F.lit("STRING"))
                 & _json_type(v, "$[0].user").startswith("OBJECT"))
        return {"lang": F.try_variant_get(v, "$[0].user.lang", "string"),
                "text": F.try_variant_get(v, "$[0].text", "string")}, valid

    return posts.select("*", _parsed_once(F.struct(whole.alias("v"), check.alias("check")), typed))


# ---------------------------------------------------------------- credit CSV

CREDIT_COLUMNS = ["creditability", "balance", "duration", "history", "purpose", "amount", "savings",
                  "employment", "instPercent", "sexMarried", "guarantors", "residenceDuration", "assets",
                  "age", "concCredit", "apartment", "credits", "occupation", "dependents", "hasPhone",
                  "foreign"]
# Field positions (from 0) of the coded credit fields, whose codes start at 1 in the raw data.
CREDIT_ONE_BASED = [1, 6, 7, 9, 10, 11, 12, 14, 15, 16, 17, 18, 19, 20]


def parse_credit(lines: DataFrame, line: str = "line",
                 one_based: list[int] | None = None) -> DataFrame:
    """Parse 21-number credit lines into doubles, shifting coded fields to start at 0."""
    shift = set(CREDIT_ONE_BASED if one_based is None else one_based)

    def typed(numbers: Column) -> tuple[dict[str, Column], Column]:
        valid = (F.size(numbers) == len(CREDIT_COLUMNS)) & F.forall(numbers, lambda n: n.isNotNull())
        fields = [F.get(numbers, i) for i in range(len(CREDIT_COLUMNS))]
        return {c: n - 1 if i in shift else n for i, (n, c) in enumerate(zip(fields, CREDIT_COLUMNS))}, valid

    return lines.select("*", _parsed_once(F.transform(F.split(F.col(line), ",", -1), strict_decimal), typed))


# ---------------------------------------------------------------- demand CSV

DEMAND_COLUMNS = ["instant", "dteday", "season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
                  "weathersit", "temp", "atemp", "hum", "windspeed", "casual", "registered", "cnt"]


def parse_headerless_csv(lines: DataFrame, names: list[str], line: str = "line", sep: str = ",") -> DataFrame:
    """Name the fields of headerless delimited lines by position, as text.

    A line is valid when it has exactly ``len(names)`` fields; field text is
    kept exactly as written.
    """
    f = F.split(F.col(line), sep, -1)
    ok = F.coalesce(F.size(f) == len(names), F.lit(False))
    return lines.select("*", *[F.when(ok, F.get(f, i)).alias(n) for i, n in enumerate(names)], ok.alias(VALID))


def parse_demand(lines: DataFrame, line: str = "line") -> DataFrame:
    """Hourly demand lines as 17 named text fields; ``cnt`` is read as a double (null if not a number)."""
    parsed = parse_headerless_csv(lines, DEMAND_COLUMNS, line)
    return parsed.withColumn("cnt", strict_number("cnt"))


# ---------------------------------------------------------------- tuple lines

TUPLE_PAIR_PATTERN = "^\\(([+-]?[0-9]+),([+-]?[0-9]+)\\)$"


def parse_int_pairs(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``(a,b)`` lines (surrounding white space allowed) into 32-bit ``a`` and ``b``."""
    t = strip_space(F.col(line))
    a = F.when(t.rlike(TUPLE_PAIR_PATTERN), F.regexp_extract(t, TUPLE_PAIR_PATTERN, 1).try_cast("int"))
    b = F.when(t.rlike(TUPLE_PAIR_PATTERN), F.regexp_extract(t, TUPLE_PAIR_PATTERN, 2).try_cast("int"))
    ok = F.coalesce(a.isNotNull() & b.isNotNull(), F.lit(False))
    return lines.select("*", F.when(ok, a).alias("a"), F.when(ok, b).alias("b"), ok.alias(VALID))


def tuple_text(*cols: Column | str) -> Column:
    """Render columns as one ``(a,b,...)`` line."""
    return F.concat(F.lit("("), F.concat_ws(",", *[F.col(c) if isinstance(c, str) else c for c in cols]),
                    F.lit(")"))


def parse_tuple_text(lines: DataFrame, names: list[str], types: list[str], line: str = "line") -> DataFrame:
    """Parse ``(a,b,...)`` lines back into typed columns (the inverse of :func:`tuple_text`)."""
    inner = F.regexp_extract(strip_space(F.col(line)), "^\\((.*)\\)$", 1)
    f = F.split(inner, ",", -1)
    typed = [F.get(f, i).try_cast(t).alias(n) for i, (n, t) in enumerate(zip(names, types))]
    ok = F.coalesce(F.size(f) == len(names), F.lit(False))
    for i, t in enumerate(types):
        ok = ok & F.get(f, i).try_cast(t).isNotNull()
    return lines.select("*", *typed, ok.alias(VALID))


CAR_COLUMNS = ["car_id", "speed", "distance", "ts_ms"]


def parse_car_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Parse ``(car_id,speed,distance,ts_ms)`` lines without any white space; the numbers must fit their types."""
    text = F.col(line)
    inner = F.when(text.startswith("(") & text.endswith(")") & (F.length(text) > 1), text.substr(F.lit(2), F.length(text) - 2))

    def typed(f: Column) -> Column:
        distance = F.when(F.get(f, 2).rlike(NUMBER_TEXT), F.get(f, 2).try_cast("double"))
        values = [strict_int(F.get(f, 0)), strict_int(F.get(f, 1)),
                  F.when(F.abs(distance) < float("inf"), distance), strict_int(F.get(f, 3), "bigint")]
        known = F.size(f) == 4
        for v in values:
            known = known & v.isNotNull()
        return F.struct(*[v.alias(c) for v, c in zip(values, CAR_COLUMNS)], F.coalesce(known, F.lit(False)).alias(VALID))

    return lines.select("*", F.inline(F.transform(F.array(F.split(F.coalesce(inner, F.lit("")), ",", -1)), typed)))


# ---------------------------------------------------------------- vector lines

def _numbers(text: Column, sep: str = " ") -> tuple[Column, Column]:
    """The doubles of ``sep``-separated text, and whether every part is a number."""
    parts = F.split(text, sep, -1)
    all_numbers = F.forall(parts, lambda p: p.rlike(NUMBER_TEXT))
    return F.transform(parts, lambda p: p.cast("double")), F.coalesce(all_numbers, F.lit(False))


def parse_vector_lines(lines: DataFrame, labelled: Column, line: str = "line") -> DataFrame:
    """Parse ``f1 f2 ...`` lines, or ``label,f1 f2 ...`` lines where ``labelled`` is true."""
    text = F.col(line)
    comma = F.instr(text, ",")
    label_text = F.when(labelled, F.substring(text, 1, comma - 1))
    feature_text = F.when(labelled & (comma > 0), F.expr(f"substring({line}, instr({line}, ',') + 1)")) \
        .when(~labelled, text)
    features, numbers_ok = _numbers(feature_text)
    label_ok = F.when(labelled, F.coalesce(label_text.rlike(NUMBER_TEXT), F.lit(False))).otherwise(F.lit(True))
    ok = F.coalesce(numbers_ok & label_ok & feature_text.isNotNull(), F.lit(False))
    return lines.select("*", F.when(ok & labelled, label_text.cast("double")).alias("label"),
                        F.when(ok, features).alias("features"), ok.alias(VALID))


def parse_dirty_tsv(lines: DataFrame, line: str = "line", skip: int = 4) -> DataFrame:
    """Quoted tab-separated rows into ``label`` and ``features``.

    Double quotes are removed and the line split on tabs. The first ``skip``
    fields are ignored, the fields before the last are features (``?`` reads
    as 0.0) and the last is an integer label, returned as a double.
    """
    f = F.split(F.regexp_replace(F.col(line), '"', ""), "\t", -1)
    n = F.size(f)
    feats = F.slice(f, skip + 1, F.greatest(n - skip - 1, F.lit(0)))
    parsed_ok = F.forall(feats, lambda p: (p == F.lit("?")) | p.rlike(NUMBER_TEXT))
    features = F.transform(feats, lambda p: F.when(p == F.lit("?"), F.lit(0.0)).otherwise(p.cast("double")))
    label = strict_int(F.get(f, n - 1), "bigint")
    ok = F.coalesce((n >= skip + 2) & parsed_ok & label.isNotNull(), F.lit(False))
    return lines.select("*", F.when(ok, label.cast("double")).alias("label"),
                        F.when(ok, features).alias("features"), ok.alias(VALID))


# ---------------------------------------------------------------- binary frames

def decode_frames(frames: DataFrame, payload: str = "payload") -> DataFrame:
    """Decode 8-byte frames: little-endian int32 address, then int32 type ordinal 0-6."""
    p = F.col(payload)
    address = le_int32(p, 0)
    ordinal = le_int32(p, 4)
    types = F.array(*[F.lit(t) for t in EVENT_TYPES])
    ok = F.coalesce((F.octet_length(p) == 8) & ordinal.between(0, len(EVENT_TYPES) - 1), F.lit(False))
    return frames.select("*", F.when(ok, address).alias("address"),
                         F.when(ok, F.get(types, ordinal)).alias("event_type"), ok.alias(VALID))


def encode_frames(events: DataFrame, address: str = "address", event_type: str = "event_type") -> DataFrame:
    """Add ``payload_hex`` (16 upper-case hex digits) and ``payload`` (8 bytes) to decoded events."""
    ordinal = F.array_position(F.array(*[F.lit(t) for t in EVENT_TYPES]), F.col(event_type)) - 1
    hex16 = F.concat(le_int32_hex(F.col(address)), le_int32_hex(ordinal.cast("int")))
    return events.withColumn("payload_hex", hex16).withColumn("payload", F.unhex(hex16))


# ---------------------------------------------------------------- people CSV

def parse_people(lines: DataFrame, line: str = "line") -> DataFrame:
    """``name,age`` lines: name as written, age an int after trimming (null if absent or bad)."""
    f = F.split(F.col(line), ",", -1)
    return lines.select("*", F.get(f, 0).alias("name"),
                        strict_int(F.trim(F.get(f, 1)), "int").alias("age"))
