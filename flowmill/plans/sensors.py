"""Traffic-sensor jobs over the socket feed ``sensor_lines`` (``sensor_id, car_count``).

Time is the arrival time ``recv_ms``. Ordered per-sensor results (running
totals, previous readings) use the block-wise operators of
:mod:`flowmill.operators.ordered`, so one busy sensor does not serialise the
job; window results use partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.aggregate import sorted_value_lists
from flowmill.operators.asof import asof_join
from flowmill.operators.ingest import VALID, parse_sensor_lines, write_with_quarantine
from flowmill.operators.ordered import add_previous, add_running_sum, time_block
from flowmill.operators.relational import expand_range
from flowmill.operators.keyed import sessions
from flowmill.operators.windows import tumbling_start, window_aggregate
from flowmill.session import read_table, run_dir

# Valid sensor readings in DuckDB: the SQL statement of the sensor line parse.
VALID_READINGS_SQL = r"""
SELECT recv_ms, CAST(trim(f[1]) AS INTEGER) AS sensor_id, CAST(trim(f[2]) AS INTEGER) AS car_count
FROM (SELECT recv_ms, string_split(line, ',') AS f FROM sensor_lines)
WHERE len(f) = 2
  AND regexp_matches(trim(f[1]), '^[+-]?[0-9]+$') AND try_cast(trim(f[1]) AS INTEGER) IS NOT NULL
  AND regexp_matches(trim(f[2]), '^[+-]?[0-9]+$') AND try_cast(trim(f[2]) AS INTEGER) IS NOT NULL
"""


def with_readings(select: str) -> str:
    return f"WITH readings AS ({VALID_READINGS_SQL})\n{select}"


def parsed_readings(spark: SparkSession, folder: str) -> DataFrame:
    return parse_sensor_lines(read_table(spark, folder, "sensor_lines"))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Valid readings: ``recv_ms, sensor_id, car_count``."""
    return parsed_readings(spark, folder).where(F.col(VALID)).select("recv_ms", "sensor_id", "car_count")


SENSOR_COUNTS_INGEST_SQL = with_readings("SELECT recv_ms, sensor_id, car_count FROM readings")


def sensor_counts_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse sensor lines once, writing readings and the quarantine (``recv_ms``, raw line)."""
    out = run_dir(spark, "sensor_readings")
    good, _ = write_with_quarantine(parsed_readings(spark, folder), out,
                                    ["recv_ms", "sensor_id", "car_count"], ["recv_ms", "line"])
    return good.select("recv_ms", "sensor_id", "car_count")


def sensor_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invalid sensor lines with ``recv_ms`` and the raw line."""
    return parsed_readings(spark, folder).where(~F.col(VALID)).select("recv_ms", "line")


SENSOR_CAR_COUNTS_SQL = with_readings("""
SELECT sensor_id, recv_ms - (recv_ms % 5000) AS window_start_ms, CAST(sum(car_count) AS BIGINT) AS cars,
       count(*) AS readings
FROM readings GROUP BY 1, 2
""")


def sensor_car_counts(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Cars and readings per sensor in tumbling windows of arrival time.

    Invalid lines are written to a quarantine folder (``recv_ms`` and the
    raw line) first; the scan for it reads only the two raw columns.
    """
    sensor_quarantine(spark, folder).write.mode("error").parquet(run_dir(spark, "sensor_quarantine"))
    return window_aggregate(valid_readings(spark, folder), ["sensor_id"], "recv_ms", size_ms,
                            [F.sum("car_count").cast("bigint").alias("cars"),
                             F.count(F.lit(1)).alias("readings")])


SENSOR_CARS_EXPANDED_SQL = with_readings("""
SELECT recv_ms, sensor_id, CAST(unnest(range(1, car_count + 1)) AS INTEGER) AS car_no
FROM readings WHERE car_count >= 1
""")


def sensor_cars_expanded(spark: SparkSession, folder: str) -> DataFrame:
    """One row per counted car of each reading (``car_no`` 1..count; none for 0 or less)."""
    out = expand_range(valid_readings(spark, folder), F.lit(1), F.col("car_count"), "car_no")
    return out.select("recv_ms", "sensor_id", F.col("car_no").cast("int"))


SENSOR_READING_GAPS_SQL = with_readings("""
SELECT sensor_id, prev_ms, prev_count, recv_ms, car_count FROM (
  SELECT sensor_id, recv_ms, car_count,
         lag(recv_ms) OVER w AS prev_ms, lag(car_count) OVER w AS prev_count,
         row_number() OVER w AS rn
  FROM readings WINDOW w AS (PARTITION BY sensor_id ORDER BY recv_ms, car_count))
WHERE rn > 1
""")


def sensor_reading_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading with the same sensor's previous reading (order: time, then count)."""
    out = add_previous(valid_readings(spark, folder), ["recv_ms", "car_count"], ["recv_ms", "car_count"],
                       time_block("recv_ms"), keys=["sensor_id"])
    return (out.where(F.col("prev_recv_ms").isNotNull())
            .select("sensor_id", F.col("prev_recv_ms").alias("prev_ms"),
                    F.col("prev_car_count").alias("prev_count"), "recv_ms", "car_count"))


SENSOR_RUNNING_TOTAL_SQL = with_readings("""
SELECT recv_ms, sensor_id, car_count,
       CAST(sum(car_count) OVER (PARTITION BY sensor_id ORDER BY recv_ms, car_count
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM readings
""")


def sensor_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading with its sensor's running total of cars up to and including it."""
    out = add_running_sum(valid_readings(spark, folder), "car_count", ["recv_ms", "car_count"],
                          time_block("recv_ms"), keys=["sensor_id"])
    return out.select("recv_ms", "sensor_id", "car_count", "running_total")


SENSOR_SESSIONS_SQL = with_readings("""
SELECT sensor_id, min(recv_ms) AS first_ms, max(recv_ms) AS last_ms, CAST(sum(car_count) AS BIGINT) AS cars,
       count(*) AS readings
FROM (SELECT *, sum(new_session) OVER (PARTITION BY sensor_id ORDER BY recv_ms
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no
      FROM (SELECT *, CASE WHEN recv_ms - lag(recv_ms) OVER (PARTITION BY sensor_id ORDER BY recv_ms) <= 3
                           THEN 0 ELSE 1 END AS new_session FROM readings))
GROUP BY sensor_id, session_no
""")


def sensor_sessions(spark: SparkSession, folder: str, gap_ms: int = 3) -> DataFrame:
    """Cars and readings per sensor session; readings at most ``gap_ms`` apart share a session.

    A sensor with very many readings is sessionised block-wise (see
    :func:`flowmill.operators.keyed.sessions`).
    """
    out = sessions(valid_readings(spark, folder), ["sensor_id"], "recv_ms", gap_ms,
                            [F.min("recv_ms").alias("first_ms"), F.max("recv_ms").alias("last_ms"),
                             F.sum("car_count").cast("bigint").alias("cars"), F.count(F.lit(1)).alias("readings")])
    return out.select("sensor_id", "first_ms", "last_ms", "cars", "readings")


SENSORS_BY_PARITY_SQL = with_readings("""
SELECT CAST(sensor_id % 2 AS INTEGER) AS parity, list(DISTINCT sensor_id ORDER BY sensor_id) AS sensor_ids
FROM readings GROUP BY 1
""")


def sensors_by_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sensor ids grouped under a computed key, ``sensor_id % 2``."""
    keyed = valid_readings(spark, folder).select((F.col("sensor_id") % 2).cast("int").alias("parity"), "sensor_id")
    return sorted_value_lists(keyed, ["parity"], "sensor_id", "sensor_ids", distinct=True)


WINDOW_MEAN_MODEL_SQL = with_readings("""
SELECT recv_ms - (recv_ms % 5000) AS window_start_ms, recv_ms - (recv_ms % 5000) + 5000 AS window_end_ms,
       count(*) AS readings, avg(car_count) AS mean_count
FROM readings GROUP BY 1, 2
""")


def window_models(readings: DataFrame, size_ms: int = 5_000) -> DataFrame:
    """One model per unkeyed window of all readings: the mean car count."""
    start = tumbling_start("recv_ms", size_ms)
    return (readings.groupBy(start.alias("window_start_ms"))
            .agg(F.count(F.lit(1)).alias("readings"), F.avg("car_count").alias("mean_count"))
            .select("window_start_ms", (F.col("window_start_ms") + size_ms).alias("window_end_ms"),
                    "readings", "mean_count"))


def window_mean_model(spark: SparkSession, folder: str) -> DataFrame:
    """Mean car count per 5-second window of arrival time, over all sensors."""
    return window_models(valid_readings(spark, folder))


SCORE_LATEST_MODEL_SQL = with_readings("""
SELECT r.recv_ms, r.sensor_id, r.car_count, m.window_end_ms AS model_end_ms, m.mean_count AS prediction
FROM readings r ASOF LEFT JOIN (
  SELECT recv_ms - (recv_ms % 5000) + 5000 AS window_end_ms, avg(car_count) AS mean_count FROM readings GROUP BY 1
) m ON r.recv_ms >= m.window_end_ms
""")


def score_latest_model(spark: SparkSession, folder: str) -> DataFrame:
    """Score each reading with the latest window model that had ended by its arrival.

    The as-of join has no key, so its blocks are one minute of readings:
    small enough for one task, while the carry table (one row per minute)
    stays small too.
    """
    readings = valid_readings(spark, folder)
    models = window_models(readings).select(F.col("window_end_ms").alias("model_end_ms"),
                                            F.col("mean_count").alias("prediction"))
    return asof_join(readings, models, "recv_ms", "model_end_ms", ["model_end_ms", "prediction"], block_ms=60_000)
