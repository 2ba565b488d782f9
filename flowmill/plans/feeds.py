"""Join jobs over the two timed feeds keyed by name, ``grades`` and ``salaries``.

Names compare exactly (case and spaces matter) and repeated rows stay
separate rows. The key is the name plus a time bucket (the second, or a
2-second window), which also keeps the frequent names from piling into one
join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.ordered import RANGE_BLOCK, add_positions, with_range_blocks
from flowmill.operators.relational import cogroup, expand_range
from flowmill.operators.windows import tumbling_start
from flowmill.session import read_table


def grades(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "grades").select(
        "name", "grade", F.col("ts_ms").alias("grade_ts_ms"),
        F.floor(F.col("ts_ms") / 1000).cast("bigint").alias("second"))


def salaries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "salaries").select(
        "name", "salary", F.col("ts_ms").alias("salary_ts_ms"),
        F.floor(F.col("ts_ms") / 1000).cast("bigint").alias("second"))


_PAIR_COLUMNS = ["name", "second", "grade", "grade_ts_ms", "salary", "salary_ts_ms"]

_GS = """
WITH g AS (SELECT name, grade, ts_ms AS grade_ts_ms, CAST(floor(ts_ms / 1000) AS BIGINT) AS second FROM grades),
     s AS (SELECT name, salary, ts_ms AS salary_ts_ms, CAST(floor(ts_ms / 1000) AS BIGINT) AS second FROM salaries)
SELECT coalesce(g.name, s.name) AS name, coalesce(g.second, s.second) AS second, grade, grade_ts_ms, salary, salary_ts_ms
FROM g {how} JOIN s ON g.name = s.name AND g.second = s.second
"""

GRADES_SALARIES_INNER_SQL = _GS.format(how="INNER")
GRADES_SALARIES_LEFT_SQL = _GS.format(how="LEFT")
GRADES_SALARIES_RIGHT_SQL = _GS.format(how="RIGHT")


def _join(spark: SparkSession, folder: str, how: str) -> DataFrame:
    return grades(spark, folder).join(salaries(spark, folder), ["name", "second"], how).select(*_PAIR_COLUMNS)


def grades_salaries_inner(spark: SparkSession, folder: str) -> DataFrame:
    """Every grade paired with every salary of the same name and second."""
    return _join(spark, folder, "inner")


def grades_salaries_left(spark: SparkSession, folder: str) -> DataFrame:
    """The inner pairs plus every grade without a salary of the same name and second."""
    return _join(spark, folder, "left")


def grades_salaries_right(spark: SparkSession, folder: str) -> DataFrame:
    """The inner pairs plus every salary without a grade of the same name and second."""
    return _join(spark, folder, "right")


GRADES_SALARIES_COGROUP_SQL = """
WITH g AS (SELECT name, CAST(floor(ts_ms / 1000) AS BIGINT) AS second,
                  list(grade ORDER BY grade NULLS FIRST) AS grades FROM grades GROUP BY 1, 2),
     s AS (SELECT name, CAST(floor(ts_ms / 1000) AS BIGINT) AS second,
                  list(salary ORDER BY salary NULLS FIRST) AS salaries FROM salaries GROUP BY 1, 2)
SELECT coalesce(g.name, s.name) AS name, coalesce(g.second, s.second) AS second,
       coalesce(g.grades, []::INTEGER[]) AS grades, coalesce(s.salaries, []::INTEGER[]) AS salaries
FROM g FULL JOIN s ON g.name = s.name AND g.second = s.second
"""


def grades_salaries_cogroup(spark: SparkSession, folder: str) -> DataFrame:
    """Per name and second, the sorted grade and salary lists (empty where a side has no rows)."""
    return cogroup(grades(spark, folder), salaries(spark, folder), ["name", "second"], "grade", "salary",
                   "grades", "salaries").select("name", "second", "grades", "salaries")


GRADES_SALARIES_ZIP_SQL = """
WITH g AS (SELECT row_number() OVER (ORDER BY ts_ms, grade_no) AS position,
                  name AS grade_name, grade, ts_ms AS grade_ts_ms FROM closed_grades),
     s AS (SELECT row_number() OVER (ORDER BY ts_ms, salary_no) AS position,
                  name AS salary_name, salary, ts_ms AS salary_ts_ms FROM closed_salaries)
SELECT position, grade_name, grade, grade_ts_ms, salary_name, salary, salary_ts_ms FROM g JOIN s USING (position)
"""


def zip_lists(grades: DataFrame, salaries: DataFrame) -> DataFrame:
    """Pair the i-th grade with the i-th salary in time order; lists of unequal size fail the job.

    Both sides are numbered block-wise over sampled ranges of their sort
    order (the lists span only an hour, so time buckets would not spread
    them) and joined on the number with a full outer join; a number present
    on one side only means the sizes differ, and evaluating that row raises
    the error, inside the same job that produces the pairs.
    """
    g_order, s_order = ["ts_ms", "grade_no"], ["ts_ms", "salary_no"]
    gp = add_positions(with_range_blocks(grades, g_order), g_order, F.col(RANGE_BLOCK)).select(
        "position", F.col("name").alias("grade_name"), "grade", F.col("ts_ms").alias("grade_ts_ms"), "grade_no")
    sp = add_positions(with_range_blocks(salaries, s_order), s_order, F.col(RANGE_BLOCK)).select(
        "position", F.col("name").alias("salary_name"), "salary", F.col("ts_ms").alias("salary_ts_ms"), "salary_no")
    both = gp.join(sp, "position", "full")
    unequal = F.col("grade_no").isNull() | F.col("salary_no").isNull()
    checked = both.where(F.when(unequal, F.raise_error(F.lit("cannot zip grades and salaries of different sizes")))
                         .otherwise(F.lit(True)).cast("boolean"))
    return checked.select("position", "grade_name", "grade", "grade_ts_ms", "salary_name", "salary", "salary_ts_ms")


def grades_salaries_zip(spark: SparkSession, folder: str) -> DataFrame:
    """The two closed lists, paired by their place in time order."""
    return zip_lists(read_table(spark, folder, "closed_grades"), read_table(spark, folder, "closed_salaries"))


GRADES_SALARIES_JOIN_SQL = """
SELECT g.name, g.ts_ms - (g.ts_ms % 2000) AS window_start_ms, grade, salary,
       g.ts_ms AS grade_ts_ms, s.ts_ms AS salary_ts_ms
FROM grades g JOIN salaries s ON g.name = s.name AND g.ts_ms - (g.ts_ms % 2000) = s.ts_ms - (s.ts_ms % 2000)
"""


def window_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                size_ms: int) -> DataFrame:
    """Inner join of rows with equal ``key`` in the same tumbling window of ``size_ms``."""
    lw = left.withColumn("window_start_ms", tumbling_start(left_ms, size_ms))
    rw = right.withColumn("window_start_ms", tumbling_start(right_ms, size_ms))
    return lw.join(rw, [key, "window_start_ms"])


def grades_salaries_join(spark: SparkSession, folder: str, size_ms: int = 2_000) -> DataFrame:
    """Every grade and salary of the same name in the same 2-second window, as a batch join."""
    g = read_table(spark, folder, "grades").select("name", "grade", F.col("ts_ms").alias("grade_ts_ms"))
    s = read_table(spark, folder, "salaries").select("name", "salary", F.col("ts_ms").alias("salary_ts_ms"))
    return window_join(g, s, "name", "grade_ts_ms", "salary_ts_ms", size_ms).select(
        "name", "window_start_ms", "grade", "salary", "grade_ts_ms", "salary_ts_ms")


GRADE_LADDER_SQL = """
SELECT name, ts_ms, CAST(unnest(range(grade, 6)) AS INTEGER) AS v FROM grades WHERE grade <= 5
"""


def grade_ladder(spark: SparkSession, folder: str, top: int = 5) -> DataFrame:
    """Each grade ``g`` expanded to the values ``g .. top``, keeping the name; above ``top`` or null gives none."""
    rows = read_table(spark, folder, "grades")
    return expand_range(rows, F.col("grade"), F.lit(top), "v").select("name", "ts_ms", F.col("v").cast("int"))
