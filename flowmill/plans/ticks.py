"""Market-data jobs over the raw exchange tick feed (``trade_lines``).

Every job starts from :func:`valid_ticks`, the column-expression parse of the
raw lines, so the parse fuses into the Parquet scan and only the columns a job
needs are read. Each ``*_SQL`` constant states the same result in DuckDB SQL
over the raw tables and is what tests compare the job with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.aggregate import count_distinct, reduce_by_key, sorted_value_lists, top_k
from flowmill.operators.ingest import TICK_COLUMNS, VALID, parse_ticks, write_with_quarantine
from flowmill.operators.relational import grid_counts, route_outputs, sample_rows, split_route
from flowmill.operators.ordered import add_running_max_before
from flowmill.operators.windows import tumbling_start, window_aggregate
from flowmill.operators.ingest import parse_tuple_text, tuple_text
from flowmill.session import read_table, run_dir

# Valid ticks in DuckDB: the SQL statement of the tick parse.
VALID_TICKS_SQL = r"""
WITH stripped AS (
  SELECT line_id, regexp_replace(line, '^\s+|\s+$', '', 'g') AS s FROM trade_lines
), fields AS (
  SELECT line_id, s, string_split(s, ',') AS f, lpad(string_split(s, ',')[4], 9, '0') AS t9 FROM stripped
), typed AS (
  SELECT line_id, f, t9,
         try_strptime(f[3], '%Y%m%d') AS day_ts,
         CAST(substr(t9, 1, 2) AS INTEGER) AS hh, CAST(substr(t9, 3, 2) AS INTEGER) AS mi,
         CAST(substr(t9, 5, 2) AS INTEGER) AS ss, CAST(substr(t9, 7, 3) AS INTEGER) AS ms
  FROM fields
  WHERE regexp_matches(s, '^[^,]*,[+-]?[0-9]+,[0-9]{8},[0-9]{8,9},[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+,[^,]*,[+-]?[0-9]+,[+-]?[0-9]+,[+-]?[0-9]+$')
)
SELECT line_id, f[1] AS wind_code, CAST(f[2] AS BIGINT) AS code,
       CAST(epoch_ms(day_ts) + hh * 3600000 + mi * 60000 + ss * 1000 + ms AS BIGINT) AS event_ms,
       f[3] || t9 AS time_text, CAST(f[7] AS BIGINT) AS price, CAST(f[8] AS BIGINT) AS volume,
       CAST(f[10] AS INTEGER) AS side, f[11] AS function_code
FROM typed
WHERE day_ts IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
  AND try_cast(f[2] AS BIGINT) IS NOT NULL AND try_cast(f[5] AS BIGINT) IS NOT NULL
  AND try_cast(f[6] AS BIGINT) IS NOT NULL AND try_cast(f[7] AS BIGINT) IS NOT NULL
  AND try_cast(f[8] AS BIGINT) IS NOT NULL AND try_cast(f[9] AS BIGINT) IS NOT NULL
  AND try_cast(f[10] AS INTEGER) IS NOT NULL AND try_cast(f[12] AS BIGINT) IS NOT NULL
  AND try_cast(f[13] AS BIGINT) IS NOT NULL AND try_cast(f[14] AS BIGINT) IS NOT NULL
"""


def with_ticks(select: str) -> str:
    return f"WITH ticks AS ({VALID_TICKS_SQL})\n{select}"


def parsed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw tick line with its typed fields and ``is_valid``."""
    return parse_ticks(read_table(spark, folder, "trade_lines"))


def valid_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks: ``line_id, wind_code, code, event_ms, time_text, price, volume, side, function_code``."""
    return (parsed_ticks(spark, folder).where(F.col(VALID))
            .select(*TICK_COLUMNS, "side", "function_code"))


# ---------------------------------------------------------------- ingest

TRADE_TICKS_INGEST_SQL = with_ticks(
    "SELECT line_id, wind_code, code, event_ms, time_text, price, volume FROM ticks")


def trade_ticks_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw tick lines once, write typed ticks and the quarantine, and read the ticks back.

    The quarantine holds ``line_id`` and the raw line of every invalid line.
    """
    out = run_dir(spark, "trade_ticks")
    good, _ = write_with_quarantine(parsed_ticks(spark, folder), out, TICK_COLUMNS, ["line_id", "line"])
    return good.select(*TICK_COLUMNS)


def tick_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid tick lines with ``line_id`` and raw text."""
    return parsed_ticks(spark, folder).where(~F.col(VALID)).select("line_id", "line")


# ---------------------------------------------------------------- aggregates

TICK_TOTALS_SQL = with_ticks("""
SELECT CAST((SELECT sum(volume) FROM ticks) AS BIGINT) AS volume,
       (SELECT count(*) FROM ticks) AS ticks,
       (SELECT count(*) FROM trade_lines) - (SELECT count(*) FROM ticks) AS bad_lines
""")


def tick_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total volume and count of valid ticks, and the count of invalid lines, in one scan."""
    p = parsed_ticks(spark, folder)
    return p.agg(F.sum(F.when(F.col(VALID), F.col("volume"))).cast("bigint").alias("volume"),
                 F.count(F.when(F.col(VALID), F.lit(1))).alias("ticks"),
                 F.count(F.when(~F.col(VALID), F.lit(1))).alias("bad_lines"))


TICK_VOLUME_BY_CODE_SQL = with_ticks(
    "SELECT code, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks FROM ticks GROUP BY code")


def tick_volume_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Total volume and tick count per instrument code (partial aggregation absorbs the hot code)."""
    return (valid_ticks(spark, folder).groupBy("code")
            .agg(F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks")))


DISTINCT_CODES_SQL = with_ticks("SELECT count(DISTINCT code) AS codes FROM ticks")


def distinct_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct instrument codes that traded."""
    return count_distinct(valid_ticks(spark, folder), ["code"], "codes")


TOP_CODES_BY_VOLUME_SQL = with_ticks("""
SELECT CAST(rank AS INTEGER) AS rank, code, wind_code, volume FROM (
  SELECT row_number() OVER (ORDER BY volume DESC, code) AS rank, code, wind_code, volume FROM (
    SELECT code, min(wind_code) AS wind_code, CAST(sum(volume) AS BIGINT) AS volume FROM ticks GROUP BY code))
WHERE rank <= 10
""")


def top_codes_by_volume(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` codes with the largest total volume (ties by code), with their smallest wind code."""
    per_code = (valid_ticks(spark, folder).groupBy("code")
                .agg(F.min("wind_code").alias("wind_code"), F.sum("volume").cast("bigint").alias("volume")))
    ranked = top_k(per_code, [F.col("volume").desc(), F.col("code").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "code", "wind_code", "volume")


CODE_PRICE_LISTS_SQL = with_ticks(
    "SELECT code, list(price ORDER BY price) AS prices FROM ticks GROUP BY code")


def code_price_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Every traded price of each code, ascending, repeats kept."""
    return sorted_value_lists(valid_ticks(spark, folder), ["code"], "price", "prices")


LOOKUP_CODE_TICKS_SQL = with_ticks("""
SELECT line_id, event_ms, volume FROM ticks
WHERE code = (SELECT code FROM ticks GROUP BY code ORDER BY count(*) DESC, code LIMIT 1)
""")


def lookup_code_ticks(spark: SparkSession, folder: str, code: int | None = None) -> DataFrame:
    """Every tick of one code (by default the code with the most valid ticks)."""
    ticks = valid_ticks(spark, folder)
    if code is None:
        busiest = (ticks.groupBy("code").count()
                   .orderBy(F.col("count").desc(), F.col("code")).limit(1).collect())
        code = busiest[0]["code"] if busiest else None
    return ticks.where(F.col("code") == F.lit(code)).select("line_id", "event_ms", "volume")


TICK_NOTIONAL_SQL = with_ticks("""
SELECT line_id, code AS instrument, volume, CAST(price * volume AS BIGINT) AS notional
FROM ticks WHERE volume >= 10000
""")


def tick_notional(spark: SparkSession, folder: str, min_volume: int = 10_000) -> DataFrame:
    """Notional value (price x volume, in ten-thousandths) of ticks with volume at least ``min_volume``."""
    return (valid_ticks(spark, folder).where(F.col("volume") >= min_volume)
            .select("line_id", F.col("code").alias("instrument"), "volume",
                    (F.col("price") * F.col("volume")).cast("bigint").alias("notional")))


# ---------------------------------------------------------------- routing, sampling, layout

ROUTE_TICKS_SQL = with_ticks("""
SELECT line_id, 'buy' AS route FROM ticks WHERE side = 66
UNION ALL SELECT line_id, 'sell' FROM ticks WHERE side = 83
UNION ALL SELECT line_id, 'cancel' FROM ticks WHERE function_code = 'C'
UNION ALL SELECT line_id, 'other' FROM ticks
  WHERE side NOT IN (66, 83) AND function_code IS DISTINCT FROM 'C'
""")

TICK_ROUTES = ("buy", "sell", "cancel", "other")


def routed_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ticks with one row per route: buy, sell, cancel, or other when none applies."""
    return split_route(valid_ticks(spark, folder), {
        "buy": F.col("side") == 66,
        "sell": F.col("side") == 83,
        "cancel": F.col("function_code") == "C",
    })


def route_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """``(line_id, route)`` for every valid tick and route it takes.

    The routed ticks are written once, one output folder per route, and the
    outputs are read back.
    """
    outputs = write_tick_routes(spark, folder, run_dir(spark, "tick_routes"))
    parts = [df.select("line_id", F.lit(name).alias("route")) for name, df in outputs.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def write_tick_routes(spark: SparkSession, folder: str, out: str) -> dict[str, DataFrame]:
    """Write one output folder per route in a single pass and return the outputs as tables."""
    routed = routed_ticks(spark, folder).select(*TICK_COLUMNS, "route")
    routed.write.mode("error").partitionBy("route").parquet(out)
    back = spark.read.schema(routed.schema).parquet(out)
    return route_outputs(back, TICK_ROUTES)


def tick_sample(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """About ``fraction`` of valid ticks, each kept independently by a seeded hash of its line id."""
    return sample_rows(valid_ticks(spark, folder), fraction, seed, key=["line_id"]).select(
        "line_id", "code", "event_ms", "volume")


COMPACT_TICKS_SQL = with_ticks("SELECT line_id, code, event_ms, volume FROM ticks")


def compact_ticks(spark: SparkSession, folder: str, files: int = 8) -> DataFrame:
    """Rewrite the valid ticks into at most ``files`` files and read them back.

    ``repartition`` (not ``coalesce``) keeps the parse fully parallel and
    only narrows the final write.
    """
    out = run_dir(spark, "compact_ticks")
    (valid_ticks(spark, folder).select("line_id", "code", "event_ms", "volume")
     .repartition(files).write.mode("error").parquet(out))
    return spark.read.parquet(out)


CODE_DAY_GRID_SQL = with_ticks("""
SELECT c.code, d.day, CAST(count(t.code) AS BIGINT) AS ticks
FROM (SELECT DISTINCT code FROM ticks) c
CROSS JOIN (SELECT DISTINCT substr(time_text, 1, 8) AS day FROM ticks) d
LEFT JOIN ticks t ON t.code = c.code AND substr(t.time_text, 1, 8) = d.day
GROUP BY c.code, d.day
""")


def code_day_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Tick counts for every traded code on every trading day, 0 where the code did not trade."""
    ticks = valid_ticks(spark, folder).select("code", F.substring("time_text", 1, 8).alias("day"))
    return grid_counts(ticks, "code", "day", "ticks").select("code", "day", "ticks")


TICK_CATALOG_TABLE_SQL = with_ticks("""
SELECT line_id, wind_code, code, event_ms, time_text, price, volume, substr(time_text, 1, 8) AS day FROM ticks
""")


def save_ticks_table(ticks: DataFrame, table: str, location: str) -> None:
    """Create (if absent) or append to a catalog table of ticks, partitioned by trading day."""
    (ticks.withColumn("day", F.substring("time_text", 1, 8))
     .write.mode("append").format("parquet").partitionBy("day")
     .option("path", location).saveAsTable(table))


def tick_catalog_table(spark: SparkSession, folder: str) -> DataFrame:
    """Save valid ticks as a day-partitioned catalog table and read the table back."""
    name = "ticks_" + run_dir(spark, "t").rsplit("-", 1)[-1]
    save_ticks_table(valid_ticks(spark, folder).select(*TICK_COLUMNS), name, run_dir(spark, "tick_table"))
    return spark.table(name).select(*TICK_COLUMNS, "day")


TUPLE_TEXT_EXPORT_SQL = with_ticks("""
SELECT line_id, '(' || code || ',' || event_ms || ',' || time_text || ',' || volume || ')' AS line FROM ticks
""")


def tuple_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write valid ticks as ``(code,event_ms,time_text,volume)`` text lines and read them back.

    The files hold the bare tuples. Each tick takes the line that was read back with its text.
    """
    out = run_dir(spark, "tick_tuples")
    lines = valid_ticks(spark, folder).select(
        "line_id", tuple_text("code", "event_ms", "time_text", "volume").alias("value"))
    lines.select("value").write.mode("error").text(out)
    return lines.join(spark.read.text(out).distinct(), "value").select("line_id", F.col("value").alias("line"))


def parse_tick_tuples(lines: DataFrame) -> DataFrame:
    """Parse ``(code,event_ms,time_text,volume)`` lines back into typed columns."""
    return parse_tuple_text(lines, ["code", "event_ms", "time_text", "volume"],
                            ["bigint", "bigint", "string", "bigint"])


# ---------------------------------------------------------------- windows

TICK_WINDOW_USER_REDUCE_SQL = with_ticks("""
SELECT code, event_ms - (event_ms % 3000) AS window_start_ms, max(price) AS max_price, count(*) AS ticks
FROM ticks GROUP BY 1, 2
""")


def tick_window_user_reduce(spark: SparkSession, folder: str, reducer=lambda acc, x: F.greatest(acc, x),
                            size_ms: int = 3_000) -> DataFrame:
    """Fold prices per code and window with a user reducer (by default the larger of two)."""
    ticks = valid_ticks(spark, folder).select("code", "price", tumbling_start("event_ms", size_ms)
                                              .alias("window_start_ms"))
    return reduce_by_key(ticks, ["code", "window_start_ms"], "price", reducer, "max_price",
                         extra=[F.count(F.lit(1)).alias("ticks")])


TRADE_SLIDING_VOLUME_SQL = with_ticks("""
SELECT code, s AS window_start_ms, CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM (SELECT code, volume, unnest(range(event_ms - (event_ms % 500) - 2000, event_ms - (event_ms % 500) + 1, 500)) AS s
      FROM ticks)
GROUP BY 1, 2
""")


def trade_sliding_volume(spark: SparkSession, folder: str, size_ms: int = 2_500,
                         slide_ms: int = 500) -> DataFrame:
    """Volume and ticks per code in ``size_ms`` windows advancing every ``slide_ms``."""
    return window_aggregate(valid_ticks(spark, folder).select("code", "event_ms", "volume"), ["code"],
                            "event_ms", size_ms,
                            [F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks")],
                            slide_ms=slide_ms)


TRADE_VOLUME_WINDOWS_SQL = with_ticks("""
SELECT code, event_ms - (event_ms % 3000) AS window_start_ms, event_ms - (event_ms % 3000) + 3000 AS window_end_ms,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM ticks GROUP BY 1, 2, 3
""")


def trade_volume_windows_batch(spark: SparkSession, folder: str, size_ms: int = 3_000) -> DataFrame:
    """Volume and ticks per code and tumbling event-time window, over the whole table at once."""
    out = window_aggregate(valid_ticks(spark, folder).select("code", "event_ms", "volume"), ["code"],
                           "event_ms", size_ms,
                           [F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks")])
    return out.select("code", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                      "volume", "ticks")


# ---------------------------------------------------------------- partitions

def partition_user_function(spark: SparkSession, folder: str) -> DataFrame:
    """Run a user iterator function over each partition of the valid ticks.

    The function sums volume and counts ticks per code within its partition
    (a map-side combine written by the user); the partial results are then
    summed per code by Spark.
    """
    from flowmill.operators.user_functions import map_partitions

    def per_partition(batches):
        import pandas as pd
        totals: dict[int, list[int]] = {}
        for pdf in batches:
            g = pdf.groupby("code")["volume"].agg(["sum", "count"])
            for code, row in g.iterrows():
                acc = totals.setdefault(int(code), [0, 0])
                acc[0] += int(row["sum"])
                acc[1] += int(row["count"])
        yield pd.DataFrame({"code": list(totals), "volume": [v[0] for v in totals.values()],
                            "ticks": [v[1] for v in totals.values()]}, dtype="int64")

    partial = map_partitions(valid_ticks(spark, folder).select("code", "volume"), per_partition,
                             "code bigint, volume bigint, ticks bigint")
    return partial.groupBy("code").agg(F.sum("volume").cast("bigint").alias("volume"),
                                       F.sum("ticks").cast("bigint").alias("ticks"))


PARTITION_USER_FUNCTION_SQL = TICK_VOLUME_BY_CODE_SQL


LATE_TICK_WINDOWS_SQL = with_ticks("""
SELECT code, event_ms - (event_ms % 3000) AS window_start_ms, event_ms - (event_ms % 3000) + 3000 AS window_end_ms,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS ticks
FROM (SELECT *, max(event_ms) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000
                  AS watermark FROM ticks)
WHERE watermark IS NULL OR event_ms - (event_ms % 3000) + 3000 > watermark
GROUP BY 1, 2, 3
""")


def late_tick_windows(spark: SparkSession, folder: str, size_ms: int = 3_000, delay_ms: int = 10_000) -> DataFrame:
    """Tick windows under a bounded-delay watermark, replaying the feed in arrival (``line_id``) order.

    The watermark on arrival of a tick is the largest event time seen before
    it minus ``delay_ms``; a tick whose window has already ended by then is
    dropped, as an event-time stream that advances its watermark on every
    record would drop it. The running maximum is computed block-wise over
    ``line_id`` ranges, so the replay is parallel.
    """
    ticks = valid_ticks(spark, folder).select("line_id", "code", "event_ms", "volume")
    marked = add_running_max_before(ticks, "event_ms", ["line_id"], F.floor(F.col("line_id") / 65536))
    start = tumbling_start("event_ms", size_ms)
    kept = marked.where(F.col("max_before").isNull() | (start + size_ms > F.col("max_before") - delay_ms))
    return (kept.groupBy("code", start.alias("window_start_ms"))
            .agg(F.sum("volume").cast("bigint").alias("volume"), F.count(F.lit(1)).alias("ticks"))
            .select("code", "window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "volume", "ticks"))
