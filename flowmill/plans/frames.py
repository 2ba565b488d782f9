"""Protocol-event jobs over the partitioned message log ``event_frames``.

A frame's payload is 8 bytes: a little-endian signed 32-bit IPv4 address and
a little-endian 32-bit event type ordinal (0-6, ``a``..``g``). Decoding,
encoding and address rendering are column expressions; the transition check
is a parallel scan (see :mod:`flowmill.operators.state_machine`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.binary import dotted_ipv4
from flowmill.operators.ingest import VALID, decode_frames, encode_frames, write_with_quarantine
from flowmill.operators.ordered import add_running_sum
from flowmill.operators.relational import expand_range
from flowmill.operators.state_machine import PROTOCOL_TRANSITIONS, check_transitions, walk_transitions
from flowmill.operators.user_functions import async_enrich, dotted_ipv4_series, register_sql_function
from flowmill.session import read_table, run_dir

# Decoded valid frames in DuckDB: the SQL statement of the frame decoder.
DECODED_FRAMES_SQL = """
SELECT frame_offset, kafka_partition, payload,
       CAST(CASE WHEN ua >= 2147483648 THEN CAST(ua AS BIGINT) - 4294967296 ELSE ua END AS INTEGER) AS address,
       ['a', 'b', 'c', 'd', 'e', 'f', 'g'][CAST(uo AS INTEGER) + 1] AS event_type
FROM (SELECT frame_offset, kafka_partition, payload,
             CAST('0x' || substr(h, 7, 2) || substr(h, 5, 2) || substr(h, 3, 2) || substr(h, 1, 2) AS UBIGINT) AS ua,
             CAST('0x' || substr(h, 15, 2) || substr(h, 13, 2) || substr(h, 11, 2) || substr(h, 9, 2) AS UBIGINT) AS uo
      FROM (SELECT *, hex(payload) AS h FROM event_frames WHERE octet_length(payload) = 8))
WHERE uo <= 6
"""

_DOTTED_SQL = ("(((CAST(address AS BIGINT) + 4294967296) % 4294967296) >> 24) || '.' || "
               "((((CAST(address AS BIGINT) + 4294967296) % 4294967296) >> 16) & 255) || '.' || "
               "((((CAST(address AS BIGINT) + 4294967296) % 4294967296) >> 8) & 255) || '.' || "
               "(((CAST(address AS BIGINT) + 4294967296) % 4294967296) & 255)")


def _with_frames(select: str) -> str:
    return f"WITH frames AS ({DECODED_FRAMES_SQL})\n{select}"


def parsed_frames(spark: SparkSession, folder: str) -> DataFrame:
    return decode_frames(read_table(spark, folder, "event_frames"))


def valid_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded valid frames: ``frame_offset, kafka_partition, address, event_type``."""
    return parsed_frames(spark, folder).where(F.col(VALID)).select(
        "frame_offset", "kafka_partition", "address", "event_type")


BINARY_EVENTS_DECODE_SQL = _with_frames("SELECT frame_offset, address, event_type FROM frames")


def binary_events_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode frames once, writing events and the quarantine (``frame_offset``), and read events back."""
    out = run_dir(spark, "decoded_frames")
    good, _ = write_with_quarantine(parsed_frames(spark, folder), out,
                                    ["frame_offset", "address", "event_type"], ["frame_offset"])
    return good.select("frame_offset", "address", "event_type")


def frame_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Offsets of frames with a null, short, long or out-of-range payload."""
    return parsed_frames(spark, folder).where(~F.col(VALID)).select("frame_offset")


BINARY_EVENTS_ENCODE_SQL = _with_frames("SELECT frame_offset, hex(payload) AS payload_hex FROM frames")


def binary_events_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Re-encode decoded events as 8-byte frames, publish them to a folder, and return their hex.

    The folder holds ``key`` (the address as text) and ``value`` (the
    frame), the layout a message-log sink takes.
    """
    encoded = encode_frames(valid_events(spark, folder))
    out = run_dir(spark, "encoded_frames")
    encoded.select(F.col("address").cast("string").alias("key"), F.col("payload").alias("value"),
                   "frame_offset").write.mode("error").parquet(out)
    return encoded.select("frame_offset", "payload_hex")


EVENT_REPORT_LINES_SQL = _with_frames(
    f"SELECT frame_offset, 'Event ' || {_DOTTED_SQL} || ' : ' || event_type AS line FROM frames")


def event_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``Event <dotted address> : <type>`` for every valid frame."""
    return valid_events(spark, folder).select(
        "frame_offset", F.concat(F.lit("Event "), dotted_ipv4("address"), F.lit(" : "), "event_type").alias("line"))


ADDRESS_TEXT_SQL_SQL = _with_frames(f"SELECT frame_offset, {_DOTTED_SQL} AS address_text FROM frames")


def address_text_sql(spark: SparkSession, folder: str, function_name: str = "ipv4_text") -> DataFrame:
    """Register a vectorised address-rendering function and call it from SQL over a view."""
    register_sql_function(spark, function_name, dotted_ipv4_series, "string")
    view = "decoded_frames_" + run_dir(spark, "v").rsplit("-", 1)[-1]
    valid_events(spark, folder).createOrReplaceTempView(view)
    return spark.sql(f"SELECT frame_offset, {function_name}(address) AS address_text FROM {view}")


FRAMES_PER_LOG_PARTITION_SQL = """
SELECT kafka_partition, count(*) AS frames,
       count(*) FILTER (WHERE payload IS NULL OR octet_length(payload) <> 8) AS bad,
       min(frame_offset) AS first_offset, max(frame_offset) AS last_offset
FROM event_frames GROUP BY kafka_partition
"""


def frames_per_log_partition(spark: SparkSession, folder: str) -> DataFrame:
    """Frames, bad payloads and offset range per message-log partition."""
    frames = read_table(spark, folder, "event_frames")
    bad = F.col("payload").isNull() | (F.octet_length("payload") != 8)
    return frames.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("frames"), F.count(F.when(bad, F.lit(1))).alias("bad"),
        F.min("frame_offset").alias("first_offset"), F.max("frame_offset").alias("last_offset"))


# Every event with the state before it, as DuckDB SQL; a SELECT follows.
_WALK_SQL = _with_frames("""
, ev AS (SELECT address, frame_offset, event_type,
                row_number() OVER (PARTITION BY address ORDER BY frame_offset) AS rn FROM frames)
, moves(state, event_type, next_state) AS (VALUES ('Initial', 'a', 'W'), ('Initial', 'c', 'X'), ('W', 'b', 'Y'),
    ('X', 'b', 'Y'), ('X', 'd', 'Z'), ('Y', 'e', 'Z'), ('Z', 'g', 'Initial'))
, walk AS (
  SELECT address, CAST(0 AS BIGINT) AS rn, 'Initial' AS state, CAST(NULL AS BIGINT) AS frame_offset,
         CAST(NULL AS VARCHAR) AS event_type, false AS illegal, 'Initial' AS before
  FROM (SELECT DISTINCT address FROM ev)
  UNION ALL
  SELECT ev.address, ev.rn, coalesce(m.next_state, walk.state), ev.frame_offset, ev.event_type,
         m.next_state IS NULL, walk.state
  FROM walk JOIN ev ON ev.address = walk.address AND ev.rn = walk.rn + 1
  LEFT JOIN moves m ON m.state = walk.state AND m.event_type = ev.event_type
)
""").replace("WITH frames AS", "WITH RECURSIVE frames AS", 1)

STATE_MACHINE_ALERTS_SQL = _WALK_SQL + f"""
SELECT frame_offset, address, before AS state, event_type,
       'ALERT ' || {_DOTTED_SQL} || ' : ' || before || ' -> ' || event_type AS report
FROM walk WHERE illegal
"""


def report_columns(alerts: DataFrame) -> DataFrame:
    """Alerts with their ``ALERT <dotted address> : <state> -> <event>`` report lines."""
    return alerts.select(
        "frame_offset", "address", "state", "event_type",
        F.concat(F.lit("ALERT "), dotted_ipv4("address"), F.lit(" : "), "state", F.lit(" -> "),
                 "event_type").alias("report"))


def alerts_with_reports(events: DataFrame) -> DataFrame:
    """Alerts for illegal protocol events, with their ``ALERT`` report lines."""
    return report_columns(check_transitions(events, "address", "frame_offset", "event_type"))


def state_machine_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Check each address's events (in offset order) against the transition table."""
    return alerts_with_reports(valid_events(spark, folder))


PROTOCOL_RUNS_SQL = _WALK_SQL + """
, marked AS (
  SELECT *, count(*) FILTER (NOT illegal AND before = 'Initial') OVER (PARTITION BY address ORDER BY rn) AS run_no
  FROM walk WHERE rn > 0
)
SELECT address, run_no, min(frame_offset) AS first_offset, max(frame_offset) AS last_offset, CAST(min(recv_ts) AS TIMESTAMP) AS started,
       CAST(max(recv_ts) AS TIMESTAMP) AS ended, string_agg(event_type, '' ORDER BY rn) FILTER (NOT illegal) AS path,
       count(*) FILTER (illegal) AS illegal_events
FROM marked JOIN event_frames USING (frame_offset)
WHERE NOT (illegal AND before = 'Initial') GROUP BY address, run_no
HAVING count(*) FILTER (NOT illegal AND before = 'Z') = 1
"""


def protocol_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished run of an address, from the event that leaves the initial state to the one that ends it.

    Runs are numbered by a running count of their first events, which is taken block-wise, as the states are, so an
    address with very many events is spread over many tasks. A run has at most a few legal events, whose letters
    make up ``path``; of the others only the number is kept.
    """
    events = parsed_frames(spark, folder).where(F.col(VALID)).select(
        "address", "frame_offset", "event_type", F.unix_micros(F.col("recv_ts").cast("timestamp")).alias("recv_us"))
    walked = walk_transitions(events, "address", "frame_offset", "event_type", carry=["recv_us"])
    begins = F.col("legal") & (F.col("state") == "Initial")
    last = [e for (_, e), target in PROTOCOL_TRANSITIONS.items() if target == "Terminal"]
    numbered = add_running_sum(walked.withColumn("begins", begins.cast("int")), "begins", ["frame_offset"],
                               F.floor(F.col("frame_offset") / (1 << 18)), keys=["address"], name="run_no")
    letters = F.array_sort(F.collect_list(F.when(F.col("legal"), F.struct("frame_offset", "event_type"))))
    edge = F.struct("frame_offset", "recv_us")
    runs = (numbered.where(F.col("legal") | (F.col("state") != "Initial")).groupBy("address", "run_no")
            .agg(F.min(edge).alias("first"), F.max(edge).alias("last"), letters.alias("letters"),
                 F.count(F.when(~F.col("legal"), 1)).alias("illegal_events"),
                 F.max(F.col("legal") & F.col("event_type").isin(last)).alias("finished")))
    return runs.where("finished").select(
        "address", "run_no", F.col("first.frame_offset").alias("first_offset"),
        F.col("last.frame_offset").alias("last_offset"), F.timestamp_micros("first.recv_us").alias("started"),
        F.timestamp_micros("last.recv_us").alias("ended"), F.concat_ws("", "letters.event_type").alias("path"),
        "illegal_events")


ASYNC_ENRICH_COUNT_SQL = """
SELECT key, unnest(range(1, n + 1)) AS n
FROM (SELECT 'key-' || (frame_offset % 10) AS key, count(*) AS n FROM event_frames GROUP BY 1)
"""


def offset_key(offset: int) -> str:
    """The lookup: the key of a frame offset, ``key-<offset mod 10>``. Pure, so retries are safe."""
    return f"key-{offset % 10}"


def async_enrich_count(spark: SparkSession, folder: str, capacity: int = 20, timeout_s: float = 10.0) -> DataFrame:
    """Enrich every frame with its looked-up key (bounded concurrent calls), then emit running counts.

    For a key met ``c`` times the running counts are ``1..c``; they are
    produced from the per-key counts (a partial aggregation) and expanded in
    chunks, so a hot key does not land in one task.
    """
    frames = read_table(spark, folder, "event_frames").select("frame_offset")
    enriched = async_enrich(frames, offset_key, "frame_offset", "key", capacity=capacity, timeout_s=timeout_s)
    counts = enriched.groupBy("key").agg(F.count(F.lit(1)).alias("__c"))
    return expand_range(counts, F.lit(1), F.col("__c"), "n").select("key", "n")
