"""Valence lexicon jobs over ``lexicon_lines`` (``word;valence;valence_sd;arousal;arousal_sd``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.operators.ingest import LEXICON_COLUMNS, VALID, parse_lexicon, write_with_quarantine
from flowmill.operators.ordered import RANGE_BLOCK, add_positions, with_range_blocks
from flowmill.session import read_table, run_dir

# Valid lexicon rows in DuckDB: the SQL statement of the lexicon parse.
VALID_LEXICON_SQL = r"""
SELECT trim(f[1]) AS word, CAST(f[2] AS DOUBLE) AS valence, CAST(f[3] AS DOUBLE) AS valence_sd,
       CAST(f[4] AS DOUBLE) AS arousal, CAST(f[5] AS DOUBLE) AS arousal_sd
FROM (SELECT string_split(line, ';') AS f FROM lexicon_lines)
WHERE len(f) = 5 AND trim(f[1]) <> ''
  AND regexp_matches(f[2], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
  AND regexp_matches(f[3], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
  AND regexp_matches(f[4], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
  AND regexp_matches(f[5], '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$')
"""


def with_lexicon(select: str) -> str:
    return f"WITH lexicon AS ({VALID_LEXICON_SQL})\n{select}"


def parsed_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return parse_lexicon(read_table(spark, folder, "lexicon_lines"))


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Valid lexicon rows: ``word, valence, valence_sd, arousal, arousal_sd``."""
    return parsed_lexicon(spark, folder).where(F.col(VALID)).select(*LEXICON_COLUMNS)


def lexicon_valence(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased word with its mean valence."""
    return (lexicon(spark, folder).groupBy(F.lower("word").alias("word"))
            .agg(F.avg("valence").alias("valence")))


LEXICON_INGEST_SQL = with_lexicon("SELECT * FROM lexicon")


def lexicon_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the lexicon once, writing valid rows and the quarantine (raw lines)."""
    out = run_dir(spark, "lexicon")
    good, _ = write_with_quarantine(parsed_lexicon(spark, folder), out, LEXICON_COLUMNS, ["line"])
    return good.select(*LEXICON_COLUMNS)


LEXICON_BY_VALENCE_SQL = with_lexicon("""
SELECT row_number() OVER (ORDER BY valence DESC, word, arousal DESC, valence_sd, arousal_sd) AS position,
       word, valence, arousal
FROM lexicon
""")


def lexicon_by_valence(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon rows from the highest valence down, numbered from 1 (block-wise over sorted ranges)."""
    order = [F.col("valence").desc(), F.col("word").asc(), F.col("arousal").desc(),
             F.col("valence_sd").asc(), F.col("arousal_sd").asc()]
    numbered = add_positions(with_range_blocks(lexicon(spark, folder), order), order, F.col(RANGE_BLOCK))
    return numbered.select("position", "word", "valence", "arousal")


LEXICON_WORDS_BY_LENGTH_SQL = with_lexicon("""
SELECT CAST(length(w) AS INTEGER) AS length, count(*) AS words, min(w) AS example
FROM (SELECT DISTINCT lower(word) AS w FROM lexicon) GROUP BY 1
""")


def lexicon_words_by_length(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct lower-cased words keyed by their length in characters: count and smallest word."""
    words = lexicon(spark, folder).select(F.lower("word").alias("w")).distinct()
    return (words.groupBy(F.length("w").cast("int").alias("length"))
            .agg(F.count(F.lit(1)).alias("words"), F.min("w").alias("example")))
