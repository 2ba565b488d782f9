"""Streaming jobs: the same results as the batch jobs, computed incrementally.

Each job reads a table as a file stream, keeps its state in Spark's state
store under a checkpoint in the shared folder, writes its output as files,
and returns the written output read back as a table. A restart from the
same checkpoint resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flowmill.functions.text import tokens
from flowmill.operators.ingest import VALID, decode_frames, parse_ticks, tuple_text
from flowmill.operators.state_machine import check_transitions, end_states
from flowmill.plans.frames import report_columns
from flowmill.session import run_dir
from flowmill.streaming.core import (read_batches, read_latest, run_available, running_counts_stream, table_stream,
                                     write_attempt, write_updates)
from flowmill.streaming.stateful import window_join_stream

ALERT_SCHEMA = "frame_offset bigint, address int, state string, event_type string, report string"
WINDOW_SCHEMA = "code bigint, window_start_ms bigint, window_end_ms bigint, volume bigint, ticks bigint"


def tick_window_stream(lines: DataFrame, size_ms: int = 3_000, allowance: str = "1 hour") -> DataFrame:
    """Volume and ticks per code and event-time tumbling window of a stream of raw tick lines.

    Late ticks count as long as their window's state is still kept, that is
    while the watermark (latest event time minus ``allowance``) has not
    passed the window's end.
    """
    ticks = parse_ticks(lines).where(F.col(VALID)).select(
        "code", "volume", F.timestamp_millis("event_ms").alias("event_ts"))
    win = F.window("event_ts", f"{size_ms} milliseconds")
    return (ticks.withWatermark("event_ts", allowance).groupBy("code", win.alias("w"))
            .agg(F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks"))
            .select("code", F.unix_millis("w.start").alias("window_start_ms"),
                    F.unix_millis("w.end").alias("window_end_ms"), "volume", "ticks"))


def trade_volume_windows(spark: SparkSession, folder: str, size_ms: int = 3_000,
                         allowance: str = "1 hour", out: str | None = None) -> DataFrame:
    """Trade volume per code in 3-second event-time windows, from the raw tick stream to written results.

    Two queries read the stream: one keeps the window totals and writes
    each micro-batch's updated windows as JSON text (one folder per batch
    id, overwritten if the batch is replayed); the other appends invalid
    lines to a quarantine folder. The latest version of each window is
    returned. With the same ``out`` folder, a later run goes on with the files that came in between.
    """
    base = out or run_dir(spark, "trade_volume_windows")
    lines = table_stream(spark, folder, "trade_lines")
    windows = tick_window_stream(lines, size_ms, allowance)
    q1 = write_updates(windows, f"{base}/windows", f"{base}/checkpoint-windows", fmt="json")
    bad = parse_ticks(lines).where(~F.col(VALID)).select("line_id", "line")
    q2 = (bad.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint-quarantine")
          .trigger(availableNow=True).start(f"{base}/quarantine"))
    run_available(q1)
    run_available(q2)
    return read_latest(spark, f"{base}/windows", ["code", "window_start_ms"], fmt="json", schema=WINDOW_SCHEMA) \
        .select("code", "window_start_ms", "window_end_ms", "volume", "ticks")


def prose_word_stream(stream: DataFrame) -> DataFrame:
    """One ``word`` row per ``word``-mode token of the prose lines of a text-file stream."""
    return (stream.where(F.col("path").startswith("prose/"))
            .select(F.explode(tokens("line", "word")).alias("word")))


def run_word_counts(lines: DataFrame, out: str, checkpoint: str) -> None:
    """Run the running word count over a stream of text-file lines into ``(word,n)`` text lines."""
    counts = running_counts_stream(prose_word_stream(lines), "word")
    query = (counts.select(tuple_text("word", "n").alias("value")).writeStream.format("text")
             .option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start(out))
    run_available(query)


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Parse ``(word,n)`` lines written by :func:`run_word_counts`."""
    m = F.regexp_extract("value", "^\\((.*),([0-9]+)\\)$", 1), F.regexp_extract("value", "^\\((.*),([0-9]+)\\)$", 2)
    return spark.read.text(out).select(m[0].alias("word"), m[1].cast("bigint").alias("n"))


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word over the prose lines read as a file stream, one row per token."""
    base = run_dir(spark, "streaming_word_count")
    run_word_counts(table_stream(spark, folder, "text_files"), f"{base}/out", f"{base}/checkpoint")
    return read_word_counts(spark, f"{base}/out")


# ---------------------------------------------------------------- protocol events

STATE_SCHEMA = "address int, state string, last_offset bigint"


def follow_transitions(frames: DataFrame, out: str) -> StreamingQuery:
    """Start a query that writes an alert for every illegal event of a stream of raw frames.

    Each micro-batch is scanned in parallel, also within one busy address, from the states that the batch before it
    left in the table ``out/states``. Reports go to ``out/reports`` as text and alerts to ``out/alerts``. A batch that
    is run again after a crash starts from the same states, and only one finished attempt of it counts. Frames must
    come in the order of their offsets from batch to batch; one that comes too late fails the job.
    """
    def write_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        events = batch.persist()
        before = read_batches(spark, f"{out}/states/{number - 1}", STATE_SCHEMA)
        spans = events.groupBy("address").agg(F.min("frame_offset").alias("first"), F.max("frame_offset").alias("last"))
        late = spans.join(before, "address").where("first <= last_offset").first()
        if late:
            raise ValueError(f"frame {late['first']} came after frame {late['last_offset']} of the same address")
        alerts = report_columns(check_transitions(events, "address", "frame_offset", "event_type", entering=before))
        alerts = alerts.select("frame_offset", "address", "state", "event_type", "report").persist()
        write_attempt(alerts.select("report"), f"{out}/reports", number, "text")
        write_attempt(alerts, f"{out}/alerts", number)
        after = (end_states(events, "address", "frame_offset", "event_type", before).join(spans, "address")
                 .select("address", "state", F.col("last").alias("last_offset")))
        write_attempt(after.unionByName(before.join(after, "address", "left_anti")), f"{out}/states/{number}", number)
        alerts.unpersist()
        events.unpersist()

    events = decode_frames(frames).where(F.col(VALID)).select("address", "frame_offset", "event_type")
    return (events.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write_batch)
            .trigger(availableNow=True).start())


def state_machine_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Check each address's protocol events against the transition table, reading the frame log as a stream.

    A run takes all files that have arrived as one micro-batch, in which the
    events of an address are ordered by offset, so the layout of the files does not matter.
    With the same ``out`` folder, a later run goes on from the saved address states
    with the files that came in between, whose offsets must follow those before.
    """
    base = out or run_dir(spark, "state_machine_alerts")
    run_available(follow_transitions(table_stream(spark, folder, "event_frames"), base))
    return read_batches(spark, f"{base}/alerts", ALERT_SCHEMA)


def grades_salaries_join(spark: SparkSession, folder: str, size_ms: int = 2_000, delay: str = "1 hour") -> DataFrame:
    """Every grade and salary of the same name in the same 2-second window, joining the two feeds as streams.

    Both streams are watermarked with ``delay``; rows arriving later than
    that behind the newest event would be dropped, so ``delay`` must cover
    the feeds' lateness. Pairs are appended to a Parquet folder and read back.
    """
    base = run_dir(spark, "grades_salaries_join")
    g = table_stream(spark, folder, "grades").select("name", "grade", F.col("ts_ms").alias("grade_ts_ms"))
    s = table_stream(spark, folder, "salaries").select("name", "salary", F.col("ts_ms").alias("salary_ts_ms"))
    pairs = window_join_stream(g, s, "name", "grade_ts_ms", "salary_ts_ms", size_ms, delay).select(
        "name", "window_start_ms", "grade", "salary", "grade_ts_ms", "salary_ts_ms")
    query = (pairs.writeStream.format("parquet").option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start(f"{base}/out"))
    run_available(query)
    return spark.read.parquet(f"{base}/out")
