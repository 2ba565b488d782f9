"""Jobs over the lines of a folder of small text files (``text_files``).

Each row is one line: ``path``, ``line_no``, arrival time ``recv_ms`` and
``line``. The first folder of the path says what the lines hold: ``prose/``
free text, ``paths/`` ``;``-separated items, ``seeds/`` ``(a,b)`` pairs,
``people/`` ``name,age`` records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.text import java_split, tokens
from flowmill.operators.ingest import VALID, parse_int_pairs, parse_people, write_with_quarantine
from flowmill.operators.iterate import iterate_pairs
from flowmill.operators.ordered import with_range_blocks
from flowmill.operators.relational import expand_range, split_route
from flowmill.operators.user_functions import pipe_lines
from flowmill.operators.windows import tumbling_start
from flowmill.plans.lexicon import VALID_LEXICON_SQL, lexicon
from flowmill.plans.posts import VALID_POSTS_SQL, running_counts, usable_posts
from flowmill.session import read_table, run_dir

# DuckDB forms of the tokenizers used by the SQL statements below.
WORD_TOKENS_SQL = "list_filter(regexp_split_to_array(lower({x}), '[^a-z0-9_]+'), lambda t: t <> '')"


def java_split_sql(x: str, sep: str, trailing: str) -> str:
    """DuckDB form of a one-character split that drops trailing empty strings."""
    return (f"CASE WHEN {x} = '' THEN [''] WHEN regexp_replace({x}, '{trailing}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE regexp_split_to_array(regexp_replace({x}, '{trailing}+$', ''), '{sep}') END")


def lines(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Lines of the files under the ``prefix`` folder."""
    return read_table(spark, folder, "text_files").where(F.col("path").startswith(prefix))


def prose(spark: SparkSession, folder: str) -> DataFrame:
    return lines(spark, folder, "prose/")


def word_tokens(df: DataFrame) -> DataFrame:
    """One ``word`` row per ``word``-mode token of ``line``."""
    return df.select(F.explode(tokens("line", "word")).alias("word"))


# ---------------------------------------------------------------- counts

WORD_COUNT_SPACE_SQL = f"""
SELECT word, count(*) AS n FROM (
  SELECT unnest({java_split_sql('line', ' ', ' ')}) AS word FROM text_files WHERE starts_with(path, 'prose/'))
GROUP BY word
"""


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive counts of tokens split on single spaces, empty tokens included."""
    toks = prose(spark, folder).select(F.explode(tokens("line", "space")).alias("word"))
    return toks.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


ADJACENT_PAIR_COUNT_SQL = f"""
SELECT pair, count(*) AS n FROM (
  SELECT unnest(list_transform(range(1, len(items)), lambda i: items[i] || ',' || items[i + 1])) AS pair
  FROM (SELECT {java_split_sql('line', ';', ';')} AS items FROM text_files WHERE starts_with(path, 'paths/')))
GROUP BY pair
"""


def adjacent_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of ordered neighbour pairs ``x,y`` within each ``;``-separated line."""
    items = lines(spark, folder, "paths/").select(java_split(F.col("line"), ";").alias("items"))
    n = F.size("items")
    pairs = F.zip_with(F.slice("items", 1, F.greatest(n - 1, F.lit(0))),
                       F.slice("items", 2, F.greatest(n - 1, F.lit(0))),
                       lambda x, y: F.concat(x, F.lit(","), y))
    return (items.select(F.explode(F.when(n >= 2, pairs)).alias("pair"))
            .groupBy("pair").agg(F.count(F.lit(1)).alias("n")))


PROSE_TOKENS_SQL = f"""
SELECT path, line_no, CAST(pos - 1 AS INTEGER) AS pos, toks[pos] AS token FROM (
  SELECT path, line_no, toks, unnest(range(1, len(toks) + 1)) AS pos
  FROM (SELECT path, line_no, {WORD_TOKENS_SQL.format(x='line')} AS toks
        FROM text_files WHERE starts_with(path, 'prose/')))
"""


def prose_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per ``word`` token of each prose line, with its 0-based position among the line's tokens."""
    return prose(spark, folder).select("path", "line_no", F.posexplode(tokens("line", "word")).alias("pos", "token"))


ALL_WORD_TOKENS_SQL = f"""
WITH usable AS ({VALID_POSTS_SQL})
SELECT 'prose' AS source, unnest({WORD_TOKENS_SQL.format(x='line')}) AS word
FROM text_files WHERE starts_with(path, 'prose/')
UNION ALL
SELECT 'posts' AS source, unnest({WORD_TOKENS_SQL.format(x='text')}) AS word FROM usable
"""


def all_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``word`` token of prose lines and of posts, tagged with its source; repeats kept."""
    a = word_tokens(prose(spark, folder)).select(F.lit("prose").alias("source"), "word")
    b = (usable_posts(spark, folder).select(F.explode(tokens("text", "word")).alias("word"))
         .select(F.lit("posts").alias("source"), "word"))
    return a.unionByName(b)


SHARED_WORDS_SQL = f"""
WITH usable AS ({VALID_POSTS_SQL})
SELECT unnest({WORD_TOKENS_SQL.format(x='line')}) AS word FROM text_files WHERE starts_with(path, 'prose/')
INTERSECT
SELECT unnest({WORD_TOKENS_SQL.format(x='text')}) AS word FROM usable
"""


def shared_words(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct ``word`` tokens found both in prose lines and in posts."""
    a = word_tokens(prose(spark, folder))
    b = usable_posts(spark, folder).select(F.explode(tokens("text", "word")).alias("word"))
    return a.intersect(b)


UNSCORED_PROSE_TOKENS_SQL = f"""
WITH lexicon AS ({VALID_LEXICON_SQL})
SELECT word FROM (SELECT unnest({WORD_TOKENS_SQL.format(x='line')}) AS word
                  FROM text_files WHERE starts_with(path, 'prose/'))
WHERE word NOT IN (SELECT lower(word) FROM lexicon)
"""


def unscored_prose_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Prose ``word`` token occurrences without a lexicon entry (lexicon words lower-cased)."""
    known = lexicon(spark, folder).select(F.lower("word").alias("word")).distinct()
    return word_tokens(prose(spark, folder)).join(known, "word", "left_anti")


# ---------------------------------------------------------------- windows

SOCKET_WINDOW_WORD_COUNT_SQL = f"""
SELECT word, window_start_ms, count(*) AS n FROM (
  SELECT recv_ms - (recv_ms % 5000) AS window_start_ms,
         unnest({java_split_sql('line', '[ \\t\\n\\x0B\\f\\r]', '[ \\t\\n\\x0B\\f\\r]')}) AS word
  FROM text_files WHERE starts_with(path, 'prose/'))
GROUP BY 1, 2
"""


def socket_window_word_count(spark: SparkSession, folder: str, size_ms: int = 5_000) -> DataFrame:
    """Counts of white-space-split words per tumbling window of arrival time."""
    toks = prose(spark, folder).select(tumbling_start("recv_ms", size_ms).alias("window_start_ms"),
                                       F.explode(tokens("line", "whitespace")).alias("word"))
    return toks.groupBy("word", "window_start_ms").agg(F.count(F.lit(1)).alias("n"))


SIDE_OUTPUT_WORD_LENGTHS_SQL = f"""
SELECT word, window_start_ms, count(*) AS n FROM (
  SELECT recv_ms - (recv_ms % 5000) AS window_start_ms, unnest({WORD_TOKENS_SQL.format(x='line')}) AS word
  FROM text_files WHERE starts_with(path, 'prose/'))
WHERE length(word) <= 5 GROUP BY 1, 2
"""


def side_output_word_lengths(spark: SparkSession, folder: str, max_len: int = 5,
                             size_ms: int = 5_000) -> DataFrame:
    """Count tokens of 1 to ``max_len`` characters per window; route longer ones to a rejected output.

    Both outputs are written as text under one run folder (``counted/``
    as ``word<TAB>window_start_ms<TAB>n`` and ``rejected/`` as
    ``rejected: <token>``); the counts are read back and returned.
    """
    toks = prose(spark, folder).select(tumbling_start("recv_ms", size_ms).alias("window_start_ms"),
                                       F.explode(tokens("line", "word")).alias("word"))
    routed = split_route(toks, {"counted": F.length("word") <= max_len}, other="rejected")
    out = run_dir(spark, "word_lengths")
    counted = (routed.where(F.col("route") == "counted").groupBy("word", "window_start_ms")
               .agg(F.count(F.lit(1)).alias("n")))
    counted.select(F.concat_ws("\t", "word", "window_start_ms", "n").alias("value")) \
        .write.mode("error").text(f"{out}/counted")
    routed.where(F.col("route") == "rejected").select(F.concat(F.lit("rejected: "), "word").alias("value")) \
        .write.mode("error").text(f"{out}/rejected")
    parts = F.split(F.col("value"), "\t", -1)
    return spark.read.text(f"{out}/counted").select(
        F.get(parts, 0).alias("word"), F.get(parts, 1).cast("bigint").alias("window_start_ms"),
        F.get(parts, 2).cast("bigint").alias("n"))


WINDOW_WORD_COUNT_SQL = f"""
SELECT word, k AS occurrence, least(k, 10) AS n FROM (
  SELECT word, unnest(range(5, c + 1, 5)) AS k FROM (
    SELECT word, count(*) AS c FROM (
      SELECT unnest({WORD_TOKENS_SQL.format(x='line')}) AS word FROM text_files WHERE starts_with(path, 'prose/'))
    GROUP BY word))
"""


def window_word_count(spark: SparkSession, folder: str, size: int = 10, slide: int = 5) -> DataFrame:
    """At every ``slide``-th occurrence ``k`` of a word, the size of its window of the last ``size`` occurrences.

    Only each word's total count matters, so the rows come from a partial
    count per word, expanded in chunks.
    """
    counts = word_tokens(prose(spark, folder)).groupBy("word").agg(F.count(F.lit(1)).alias("__c"))
    steps = expand_range(counts, F.lit(1), F.floor(F.col("__c") / slide), "__i")
    k = (F.col("__i") * slide).cast("bigint")
    return steps.select("word", k.alias("occurrence"), F.least(k, F.lit(size)).cast("bigint").alias("n"))


STREAMING_WORD_COUNT_BATCH_SQL = f"""
SELECT word, unnest(range(1, c + 1)) AS n FROM (
  SELECT word, count(*) AS c FROM (
    SELECT unnest({WORD_TOKENS_SQL.format(x='line')}) AS word FROM text_files WHERE starts_with(path, 'prose/'))
  GROUP BY word)
"""


def prose_running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per ``word`` token over all prose lines, as a batch job."""
    return running_counts(word_tokens(prose(spark, folder)))


# ---------------------------------------------------------------- external command

PIPE_UPPER_LINES_SQL = """
SELECT unnest(string_split(translate(line, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), chr(10)))
       AS line
FROM text_files WHERE starts_with(path, 'prose/')
"""


def pipe_upper_lines(spark: SparkSession, folder: str, command: tuple[str, ...] = ("tr", "a-z", "A-Z")) -> DataFrame:
    """Prose lines passed through an external command on the executors (by default ASCII upper-casing)."""
    return pipe_lines(prose(spark, folder), "line", list(command))


# ---------------------------------------------------------------- people

PEOPLE_BY_AGE_SQL = """
SELECT path, line_no, name, age,
       row_number() OVER (ORDER BY age ASC NULLS FIRST, name, path, line_no) AS position
FROM (SELECT path, line_no, string_split(line, ',')[1] AS name,
             CASE WHEN regexp_matches(trim(string_split(line, ',')[2]), '^[+-]?[0-9]+$')
                  THEN try_cast(trim(string_split(line, ',')[2]) AS INTEGER) END AS age
      FROM text_files WHERE starts_with(path, 'people/'))
"""

PEOPLE_BY_AGE_QUERY = """
WITH blocked AS (
  SELECT *, range_block AS blk FROM {view}
), offsets AS (
  SELECT blk, coalesce(sum(n) OVER (ORDER BY blk ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM (SELECT blk, count(*) AS n FROM blocked GROUP BY blk)
)
SELECT path, line_no, name, age,
       off + row_number() OVER (PARTITION BY b.blk ORDER BY age ASC NULLS FIRST, name, path, line_no) AS position
FROM blocked b JOIN offsets o ON b.blk = o.blk
"""


def people(spark: SparkSession, folder: str) -> DataFrame:
    """People records: ``path, line_no, name, age`` (age null when absent or not an integer)."""
    return parse_people(lines(spark, folder, "people/")).select("path", "line_no", "name", "age")


def people_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """People ordered by numeric age (nulls first), numbered, answered in SQL over a view.

    The view is range-partitioned on the sort order (``range_block``), so the
    SQL numbers each range in its own window partition and adds the count of
    the earlier ranges: no single-partition window, and no hot age in one
    task.
    """
    view = "people_" + run_dir(spark, "v").rsplit("-", 1)[-1]
    order = [F.col("age").asc_nulls_first(), F.col("name"), F.col("path"), F.col("line_no")]
    with_range_blocks(people(spark, folder), order).createOrReplaceTempView(view)
    return spark.sql(PEOPLE_BY_AGE_QUERY.format(view=view)).select(
        "path", "line_no", "name", "age", F.col("position").cast("bigint"))


def people_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every person row with a random version-4 UUID."""
    return people(spark, folder).select("path", "line_no", "name", F.expr("uuid()").alias("uid"))


# ---------------------------------------------------------------- seeds

TUPLE_LINES_INGEST_SQL = r"""
SELECT path, line_no, CAST(x AS INTEGER) AS a, CAST(y AS INTEGER) AS b FROM (
  SELECT path, line_no, regexp_extract(t, '^\(([+-]?[0-9]+),([+-]?[0-9]+)\)$', 1) AS x,
         regexp_extract(t, '^\(([+-]?[0-9]+),([+-]?[0-9]+)\)$', 2) AS y
  FROM (SELECT path, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
        FROM text_files WHERE starts_with(path, 'seeds/')))
WHERE x <> '' AND try_cast(x AS INTEGER) IS NOT NULL AND try_cast(y AS INTEGER) IS NOT NULL
"""


def parsed_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return parse_int_pairs(lines(spark, folder, "seeds/"))


def seeds(spark: SparkSession, folder: str) -> DataFrame:
    """Valid seed pairs: ``path, line_no, a, b``."""
    return parsed_seeds(spark, folder).where(F.col(VALID)).select("path", "line_no", "a", "b")


def tuple_lines_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Parse ``(a,b)`` seed lines once, writing pairs and the quarantine (``path, line_no``)."""
    out = run_dir(spark, "seed_pairs")
    good, _ = write_with_quarantine(parsed_seeds(spark, folder), out, ["path", "line_no", "a", "b"],
                                    ["path", "line_no"])
    return good.select("path", "line_no", "a", "b")


ITERATE_PAIR_STEPS_SQL = f"""
WITH RECURSIVE seeds AS ({TUPLE_LINES_INGEST_SQL}),
walk AS (
  SELECT path, line_no, a, b, CAST(a AS DOUBLE) AS x, CAST(b AS DOUBLE) AS y, 0 AS steps, false AS done FROM seeds
  UNION ALL
  SELECT path, line_no, a, b, y, x + y, steps + 1, (y >= 100 OR x + y >= 100) FROM walk
  WHERE NOT done AND steps < 1000
)
SELECT path, line_no, a, b, CAST(max(steps) AS INTEGER) AS steps, bool_or(done) AS converged
FROM walk GROUP BY path, line_no, a, b
"""


def iterate_pair_steps(spark: SparkSession, folder: str, bound: int = 100, max_steps: int = 1000) -> DataFrame:
    """Step every seed ``(x, y) -> (y, x + y)`` until a value reaches ``bound``; report the steps."""
    return iterate_pairs(seeds(spark, folder), "a", "b", bound, max_steps).select(
        "path", "line_no", "a", "b", "steps", "converged")
