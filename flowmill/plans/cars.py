"""Car telemetry jobs over ``car_readings`` (speed, running distance, event time).

Rows are stored in arrival order, a little out of event-time order, with
exact repeats. Every job orders a car's readings by ``ts_ms``, then speed,
then distance, and treats repeats as separate readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.aggregate import ordered_value_list
from flowmill.operators.ingest import CAR_COLUMNS, load_all_or_nothing, parse_car_lines
from flowmill.operators.keyed import count_windows, delta_trigger
from flowmill.operators.ordered import add_positions
from flowmill.operators.windows import tumbling_start
from flowmill.session import read_table

READING_ORDER = ["ts_ms", "speed", "distance"]


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_readings")


CAR_SPEED_TRACES_SQL = """
SELECT car_id, list(speed ORDER BY ts_ms, speed, distance) AS speeds FROM car_readings GROUP BY car_id
"""


def car_speed_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Each car's speeds in reading order, repeats kept."""
    return ordered_value_list(readings(spark, folder), ["car_id"], "speed", READING_ORDER, "speeds")


CAR_SUMMARY_BY_ID_SQL = """
SELECT row_number() OVER (ORDER BY car_id) AS position, car_id, readings, max_speed, max_distance,
       first_ts_ms, last_ts_ms
FROM (SELECT car_id, count(*) AS readings, max(speed) AS max_speed, max(distance) AS max_distance,
             min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms FROM car_readings GROUP BY car_id)
"""


def car_summary_by_id(spark: SparkSession, folder: str, block_size: int = 4096) -> DataFrame:
    """Per-car counts and extremes, numbered by ascending car id.

    The numbering is block-wise over ranges of ``block_size`` car ids, so
    it needs no single-partition window.
    """
    per_car = readings(spark, folder).groupBy("car_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("speed").alias("max_speed"),
        F.max("distance").alias("max_distance"), F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"))
    numbered = add_positions(per_car, ["car_id"], F.floor(F.col("car_id") / block_size))
    return numbered.select("position", "car_id", "readings", "max_speed", "max_distance",
                           "first_ts_ms", "last_ts_ms")


CAR_SPEED_COUNT_WINDOWS_SQL = """
SELECT car_id, group_no, CAST(sum(speed) AS BIGINT) AS speed_sum, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM (SELECT car_id, speed, ts_ms,
             (row_number() OVER (PARTITION BY car_id ORDER BY ts_ms, speed, distance) - 1) // 5 + 1 AS group_no
      FROM car_readings)
GROUP BY car_id, group_no HAVING count(*) = 5
"""


def car_speed_count_windows(spark: SparkSession, folder: str, size: int = 5) -> DataFrame:
    """Sum of speed over every ``size`` consecutive readings of a car; incomplete groups are not emitted."""
    return count_windows(readings(spark, folder), "car_id", READING_ORDER, "speed", "ts_ms", size)


CAR_TOP_SPEED_SQL = """
WITH RECURSIVE r AS (
  SELECT car_id, speed, distance, ts_ms,
         row_number() OVER (PARTITION BY car_id ORDER BY ts_ms, speed, distance) AS rn
  FROM car_readings
), fold AS (
  SELECT car_id, rn, distance AS base, false AS fired FROM r WHERE rn = 1
  UNION ALL
  SELECT r.car_id, r.rn,
         CASE WHEN r.distance - fold.base > 50 THEN r.distance ELSE fold.base END,
         r.distance - fold.base > 50
  FROM fold JOIN r ON r.car_id = fold.car_id AND r.rn = fold.rn + 1
), fires AS (
  SELECT fold.car_id, fold.rn, r.ts_ms AS t FROM fold JOIN r USING (car_id, rn) WHERE fired
)
SELECT car_id, fire_ts_ms, speed, distance, ts_ms FROM (
  SELECT f.car_id, f.t AS fire_ts_ms, w.speed, w.distance, w.ts_ms,
         row_number() OVER (PARTITION BY f.car_id, f.rn ORDER BY w.speed DESC, w.rn) AS k
  FROM fires f JOIN r w ON w.car_id = f.car_id AND w.rn <= f.rn AND w.ts_ms > f.t - 10000 AND w.ts_ms <= f.t)
WHERE k = 1
"""


def car_top_speed(spark: SparkSession, folder: str, threshold: float = 50.0, evict_ms: int = 10_000) -> DataFrame:
    """Whenever a car has gone more than ``threshold`` metres since the last firing,
    its fastest reading of the last ``evict_ms`` milliseconds.

    A car with more readings than one block is computed block-wise (see
    :func:`flowmill.operators.keyed.delta_trigger`), so one car with most of
    the readings is still spread over many tasks.
    """
    out = delta_trigger(readings(spark, folder), "car_id", "ts_ms", "speed", "distance",
                        tiebreak=["speed", "distance"], threshold=threshold, evict_ms=evict_ms)
    return out.select("car_id", "fire_ts_ms", "speed", "distance", "ts_ms")


def load_car_lines(lines: DataFrame) -> DataFrame:
    """Readings from text lines ``(car_id,speed,distance,ts_ms)``; one bad line fails the load and nothing is returned."""
    return load_all_or_nothing(parse_car_lines(lines), CAR_COLUMNS)


CAR_SPEED_LINES_SQL = """
SELECT ts_ms - ts_ms % 5000 AS window_start_ms, ts_ms - ts_ms % 5000 + 5000 AS window_end_ms, count(*) AS readings,
       CASE WHEN min(ts_ms) < max(ts_ms) THEN regr_slope(speed, ts_ms % 5000 / 1000.0) END AS slope,
       CASE WHEN min(ts_ms) < max(ts_ms) THEN regr_intercept(speed, ts_ms % 5000 / 1000.0) END AS intercept
FROM car_readings GROUP BY ALL
"""


def car_speed_lines(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """The least-squares line of speed over the seconds since the window's start, for each window of all cars.

    Each task sums up its own readings of a window, so the cars need not meet in one task.
    """
    rows = readings(spark, folder).withColumn("window_start_ms", tumbling_start("ts_ms", size_ms))
    seconds = (F.col("ts_ms") - F.col("window_start_ms")) / 1000
    spread = F.min("ts_ms") < F.max("ts_ms")
    return (rows.groupBy("window_start_ms")
            .agg(F.count(F.lit(1)).alias("readings"), F.when(spread, F.regr_slope("speed", seconds)).alias("slope"),
                 F.when(spread, F.regr_intercept("speed", seconds)).alias("intercept"))
            .select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"), "readings", "slope",
                    "intercept"))
