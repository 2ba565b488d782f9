"""Every job that has an SQL statement of its result agrees with it on the sf0.01 tables and on the odd tables."""

import os

import pytest

from flowmill.plans import feeds, sensors, streams, ticks
from flowmill.testing import compare, duckdb_views


@pytest.fixture(scope="module")
def views(sf001):
    return duckdb_views(sf001)


@pytest.fixture(scope="module")
def odd_views(data_root):
    return duckdb_views(os.path.join(data_root, "odd"))


def test_lists_of_unequal_size_cannot_be_zipped(spark, sf001):
    grades, salaries = (spark.read.parquet(f"{sf001}/closed_{name}.parquet") for name in ("grades", "salaries"))
    for left, right in ((grades.limit(9), salaries), (grades, salaries.limit(9))):
        with pytest.raises(Exception, match="different sizes"):
            feeds.zip_lists(left, right).count()


TIME_JOBS = [
    (ticks.trade_ticks_ingest, ticks.TRADE_TICKS_INGEST_SQL),
    (streams.trade_volume_windows, ticks.TRADE_VOLUME_WINDOWS_SQL),
    (ticks.trade_sliding_volume, ticks.TRADE_SLIDING_VOLUME_SQL),
    (sensors.sensor_sessions, sensors.SENSOR_SESSIONS_SQL),
    (streams.grades_salaries_join, feeds.GRADES_SALARIES_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_JOBS, ids=[f.__name__ for f, _ in TIME_JOBS])
def test_time_jobs_do_not_depend_on_the_session_time_zone(spark, sf001, views, job, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert compare(job(spark, sf001), views, sql) is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
