"""Jobs that follow live feeds, run over stored tables as a replay.

Every job here has a batch form elsewhere in the library and gives the same
rows, wherever the feed is cut into micro-batches. A replay hands a stored
table over in order of time (see :mod:`flowmill.sources.replay`); the streaming
part of each job takes any stream of the same columns, and all its state lives
in the checkpoint or in tables beside it, so it goes on after a stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmill.functions.text import tokens
from flowmill.operators.ingest import VALID, parse_posts, parse_sensor_lines
from flowmill.plans.posts import rank_terms, with_posts
from flowmill.plans.sensors import with_readings
from flowmill.plans.streams import ALERT_SCHEMA, follow_transitions
from flowmill.session import read_table, run_dir
from flowmill.sources.replay import END_OF_FEED_MS, Replay
from flowmill.streaming.core import read_batches, run_available, write_attempt
from flowmill.streaming.stateful import (count_window_stream, delta_trigger_stream, last_values_stream,
                                         running_sum_stream, window_join_stream)

SLICES = 4
MINUTE_MS = 60_000


def append_to(out: str) -> Callable[[DataFrame], StreamingQuery]:
    """Start queries that add their rows to the table ``out`` and keep their state beside it."""
    def start(result: DataFrame) -> StreamingQuery:
        return (result.writeStream.format("parquet").option("checkpointLocation", f"{out}-checkpoint")
                .trigger(availableNow=True).start(out))
    return start


def replay_job(spark: SparkSession, folder: str, table: str, time: str, job: Callable[[DataFrame], DataFrame],
               slices: int = SLICES, end: bool = False) -> DataFrame:
    """Everything that the streaming ``job`` appends while ``table`` is replayed in order of ``time``."""
    out = run_dir(spark, f"{table}-live")
    write = append_to(out)
    Replay(read_table(spark, folder, table), time, slices).run(lambda feed: write(job(feed)), end)
    return spark.read.parquet(out)


def _readings(feed: DataFrame) -> DataFrame:
    return parse_sensor_lines(feed).where(F.col(VALID)).select("recv_ms", "sensor_id", "car_count")


# ---------------------------------------------------------------- cars and sensors

def car_top_speed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Whenever a car has driven more than 50 m since the last firing, its fastest reading of the last 10 seconds."""
    return replay_job(spark, folder, "car_readings", "ts_ms", lambda feed: delta_trigger_stream(
        feed, "car_id", "ts_ms", "speed", "distance", tiebreak=["speed", "distance"]))


def sensor_running_total_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its sensor's running total of cars."""
    found = replay_job(spark, folder, "sensor_lines", "recv_ms", lambda feed: running_sum_stream(
        _readings(feed), "sensor_id", ["recv_ms", "car_count"], "car_count"))
    return found.select("recv_ms", "sensor_id", "car_count", "running_total")


SENSOR_COUNT_WINDOWS_SQL = with_readings("""
SELECT sensor_id, group_no, CAST(sum(car_count) AS BIGINT) AS cars, min(recv_ms) AS first_ms, max(recv_ms) AS last_ms
FROM (SELECT *, (row_number() OVER (PARTITION BY sensor_id ORDER BY recv_ms, car_count) - 1) // 5 + 1 AS group_no
      FROM readings)
GROUP BY ALL HAVING count(*) = 5
""")


def sensor_count_windows_stream(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Cars of every ``size`` readings of a sensor in a row; a group that isn't full yet waits in the state."""
    found = replay_job(spark, folder, "sensor_lines", "recv_ms", lambda feed: count_window_stream(
        _readings(feed), "sensor_id", ["recv_ms", "car_count"], "car_count", "recv_ms", size))
    return found.select("sensor_id", "group_no", F.col("car_count_sum").alias("cars"),
                        F.col("first_recv_ms").alias("first_ms"), F.col("last_recv_ms").alias("last_ms"))


SENSOR_LAST_TEN_SQL = with_readings("""
SELECT sensor_id, reading_no, recv_ms, least(reading_no, 10) AS readings, cars
FROM (SELECT sensor_id, recv_ms, row_number() OVER w AS reading_no,
             CAST(sum(car_count) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS BIGINT) AS cars
      FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY recv_ms, car_count))
WHERE reading_no % 5 = 0
""")


def sensor_last_ten_stream(spark: SparkSession, folder: str, size: int = 10, every: int = 5) -> DataFrame:
    """On every ``every``-th reading of a sensor, the cars of its last ``size`` readings."""
    found = replay_job(spark, folder, "sensor_lines", "recv_ms", lambda feed: last_values_stream(
        _readings(feed), "sensor_id", ["recv_ms", "car_count"], "car_count", size, every))
    return found.select("sensor_id", F.col("row_no").alias("reading_no"), "recv_ms", F.col("rows").alias("readings"),
                        F.col("car_count_sum").alias("cars"))


def closed_sessions(feed: DataFrame, gap_ms: int = 3, delay: str = "0 seconds") -> DataFrame:
    """Sessions of a stream of raw sensor lines, each given once, when no reading can join it any more.

    ``delay`` is how far readings may come out of order. The row that ends a replay moves the watermark on; its own
    session stays open.
    """
    timed = feed.withColumn("time", F.timestamp_millis("recv_ms")).withWatermark("time", delay)
    rows = parse_sensor_lines(timed).where(F.col(VALID) | (F.col("recv_ms") == END_OF_FEED_MS))
    return (rows.groupBy("sensor_id", F.session_window("time", f"{gap_ms} milliseconds"))
            .agg(F.min("recv_ms").alias("first_ms"), F.max("recv_ms").alias("last_ms"),
                 F.sum("car_count").cast("bigint").alias("cars"), F.count(F.lit(1)).alias("readings"))
            .drop("session_window"))


def sensor_sessions_stream(spark: SparkSession, folder: str, gap_ms: int = 3) -> DataFrame:
    """Cars and readings of every session of a sensor, closed by a gap of more than ``gap_ms``."""
    return replay_job(spark, folder, "sensor_lines", "recv_ms", lambda feed: closed_sessions(feed, gap_ms), end=True)


# ---------------------------------------------------------------- two feeds

def grades_salaries_join_stream(spark: SparkSession, folder: str, size_ms: int = 2_000) -> DataFrame:
    """Every grade and salary of the same name in the same 2-second window, from two feeds of which either may be ahead.

    Each feed's own times rise from slice to slice. The join forgets a window only when both feeds have passed it,
    because Spark takes the slower feed's watermark, so no row comes too late however far one feed runs ahead.
    """
    feeds = [Replay(read_table(spark, folder, name), "ts_ms", slices) for name, slices in (("grades", 4), ("salaries", 3))]
    out = run_dir(spark, "grades-salaries-live")
    while any([feed.hand_over() for feed in feeds]):
        run_available(append_to(out)(window_pairs(*[feed.stream() for feed in feeds], size_ms)))
    return spark.read.parquet(out)


def window_pairs(grades: DataFrame, salaries: DataFrame, size_ms: int) -> DataFrame:
    pairs = window_join_stream(
        grades.select("name", "grade", F.col("ts_ms").alias("grade_ts_ms")),
        salaries.select("name", "salary", F.col("ts_ms").alias("salary_ts_ms")),
        "name", "grade_ts_ms", "salary_ts_ms", size_ms, delay="0 seconds")
    return pairs.select("name", "window_start_ms", "grade", "salary", "grade_ts_ms", "salary_ts_ms")


# ---------------------------------------------------------------- protocol events

def state_machine_alerts_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """An alert with a report line for every event that its address's protocol state does not allow."""
    out = run_dir(spark, "transition-alerts-live")
    Replay(read_table(spark, folder, "event_frames"), "frame_offset", slices).run(
        lambda frames: follow_transitions(frames, out))
    return read_batches(spark, f"{out}/alerts", ALERT_SCHEMA)


# ---------------------------------------------------------------- posts

TRENDING_LENGTHS_MS = (120_000, 60_000)
PANE_SCHEMA = "pane_ms bigint, token string, n bigint"
TERM_SCHEMA = "window_ms bigint, window_start_ms bigint, rank int, token string, n bigint, distinct_tokens bigint"
TRENDING_PT_TERMS_STREAM_SQL = with_posts("""
, toks AS (
  SELECT recv_ms, unnest(CASE WHEN t = '' THEN [''] WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(t, ' '), ' ') END) AS token
  FROM (SELECT recv_ms, upper(replace(text, 'ß', 'SS')) AS t FROM usable WHERE lang = 'pt')
), counted AS (
  SELECT window_ms, recv_ms - recv_ms % 60000 - back AS window_start_ms, token, count(*) AS n
  FROM toks CROSS JOIN (VALUES (60000, 0), (120000, 0), (120000, 60000)) AS w(window_ms, back) GROUP BY ALL
)
SELECT CAST(window_ms AS BIGINT) AS window_ms, window_start_ms, CAST(rank AS INTEGER) AS rank, token, n, distinct_tokens
FROM (SELECT *, count(*) OVER (PARTITION BY window_ms, window_start_ms) AS distinct_tokens,
             row_number() OVER (PARTITION BY window_ms, window_start_ms ORDER BY n DESC, token) AS rank
      FROM counted)
WHERE rank <= 10
""")


def minute_counts(feed: DataFrame, lang: str = "pt", delay: str = "0 seconds") -> DataFrame:
    """Tokens of the posts of ``lang`` counted by minute of arrival, each minute given once, when it is over."""
    timed = feed.withColumn("time", F.timestamp_millis("recv_ms")).withWatermark("time", delay)
    posts = parse_posts(timed).where((F.col(VALID) & (F.col("lang") == lang)) | (F.col("recv_ms") == END_OF_FEED_MS))
    words = posts.select("time", F.explode(F.coalesce(tokens("text", "upper_space"), F.array(F.lit("")))).alias("token"))
    return (words.groupBy(F.window("time", f"{MINUTE_MS} milliseconds"), "token").agg(F.count(F.lit(1)).alias("n"))
            .select(F.unix_millis("window.start").alias("pane_ms"), "token", "n"))


def closed_windows(panes: DataFrame, after: int, until: int, lengths: Sequence[int] = TRENDING_LENGTHS_MS,
                   k: int = 10) -> DataFrame:
    """The top terms of every window whose last minute begins after ``after`` and no later than ``until``."""
    starts = F.array(*[F.struct(F.lit(length).cast("bigint").alias("window_ms"),
                                (F.col("pane_ms") - back).alias("window_start_ms"))
                       for length in lengths for back in range(0, length, MINUTE_MS)])
    rows = panes.where(F.col("pane_ms") > after - max(lengths)).select("token", "n", F.inline(starts))
    last = F.col("window_start_ms") + F.col("window_ms") - MINUTE_MS
    counts = (rows.where((last > after) & (last <= until)).groupBy("window_ms", "window_start_ms", "token")
              .agg(F.sum("n").cast("bigint").alias("n")))
    return rank_terms(counts, ["window_ms", "window_start_ms"], k)


def follow_trends(feed: DataFrame, out: str) -> StreamingQuery:
    """Start a query that publishes the top terms of a stream of raw posts whenever a window is over.

    Counts by minute are kept in ``out/panes`` and shared by windows of all lengths; terms go to ``out/terms``.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        write_attempt(batch, f"{out}/panes", number)
        panes = read_batches(spark, f"{out}/panes", PANE_SCHEMA, below=number + 1)
        publish_terms(panes, newest_minute(read_batches(spark, f"{out}/panes", PANE_SCHEMA, below=number)),
                      newest_minute(panes), out, number)

    return (minute_counts(feed).writeStream.outputMode("append").option("checkpointLocation", f"{out}/checkpoint")
            .foreachBatch(write_batch).trigger(availableNow=True).start())


def newest_minute(panes: DataFrame) -> int:
    return panes.agg(F.max("pane_ms")).first()[0] or 0


def publish_terms(panes: DataFrame, after: int, until: int, out: str, number: int) -> None:
    if until > after:
        write_attempt(closed_windows(panes, after, until), f"{out}/terms", number)


def trending_pt_terms_stream(spark: SparkSession, folder: str, slices: int = SLICES) -> DataFrame:
    """Every minute, the top 10 terms of Portuguese posts over the last 120 and the last 60 seconds."""
    out = run_dir(spark, "trending-terms-live")
    Replay(read_table(spark, folder, "posts"), "recv_ms", slices).run(lambda feed: follow_trends(feed, out), end=True)
    panes = read_batches(spark, f"{out}/panes", PANE_SCHEMA)
    publish_terms(panes, newest_minute(panes), END_OF_FEED_MS, out, 1 << 62)
    return read_batches(spark, f"{out}/terms", TERM_SCHEMA)
