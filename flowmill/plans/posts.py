"""Social-feed jobs over raw JSON posts (``posts``) and the valence lexicon.

Posts are parsed once into ``lang`` and ``text`` (see
:func:`flowmill.operators.ingest.parse_posts`); re-delivered posts count again
wherever a job counts posts or tokens.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.text import tokens
from flowmill.operators.aggregate import top_k
from flowmill.operators.ingest import VALID, parse_posts
from flowmill.operators.relational import expand_range
from flowmill.operators.user_functions import flat_map
from flowmill.operators.windows import sliding_starts
from flowmill.plans.lexicon import VALID_LEXICON_SQL, lexicon_valence
from flowmill.session import read_table

# Usable posts in DuckDB: the SQL statement of the post parse.
VALID_POSTS_SQL = """
SELECT post_id, recv_ms, json_extract_string(raw, '$.user.lang') AS lang, json_extract_string(raw, '$.text') AS text
FROM posts
WHERE json_valid(raw) AND json_type(raw) = 'OBJECT'
  AND json_type(raw, '$.text') = 'VARCHAR' AND json_type(raw, '$.user') = 'OBJECT'
  AND json_type(raw, '$.user.lang') = 'VARCHAR'
"""

_POST_TOKENS_SQL = ("list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f]+'), lambda t: t <> '')")


def with_posts(select: str) -> str:
    return f"WITH usable AS ({VALID_POSTS_SQL})\n{select}"


def usable_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Posts with a string ``text`` and ``user.lang``: ``post_id, recv_ms, lang, text``."""
    parsed = parse_posts(read_table(spark, folder, "posts"))
    return parsed.where(F.col(VALID)).select("post_id", "recv_ms", "lang", "text")


POST_INGEST_SQL = with_posts("SELECT post_id, recv_ms, lang, text FROM usable")


def post_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Language and text of every usable post."""
    return usable_posts(spark, folder)


POSTS_PER_LANGUAGE_SQL = with_posts("SELECT lang, count(*) AS n FROM usable GROUP BY lang")


def posts_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Usable posts per user language."""
    return usable_posts(spark, folder).groupBy("lang").agg(F.count(F.lit(1)).alias("n"))


FILTER_POSTS_SQL = with_posts("""
SELECT post_id, recv_ms, lang, text FROM usable
WHERE lang = 'pt'
  AND len(list_intersect(list_filter(regexp_split_to_array(lower(text), '\\s+'), lambda t: t <> ''),
                         ['muito', 'ação'])) > 0
""")


def filter_posts(spark: SparkSession, folder: str, lang: str = "pt",
                 keywords: tuple[str, ...] = ("muito", "ação")) -> DataFrame:
    """Posts of ``lang`` holding any keyword as a whole lower-cased token (all of them without keywords)."""
    posts = usable_posts(spark, folder).where(F.col("lang") == lang)
    if not keywords:
        return posts
    words = F.filter(F.split(F.lower("text"), "\\s+", -1), lambda t: t != F.lit(""))
    return posts.where(F.arrays_overlap(words, F.array(*[F.lit(k) for k in keywords])))


POST_TOKENS_USER_FUNCTION_SQL = with_posts(f"""
SELECT post_id, unnest({_POST_TOKENS_SQL}) AS token FROM usable WHERE lang = 'en'
""")


def lower_tokens(batch: pd.DataFrame) -> pd.DataFrame:
    """A user row generator: one ``(post_id, token)`` row per lower-cased white-space token."""
    toks = batch["text"].str.lower().str.split(r"[ \t\n\r\f]+", regex=True)
    out = pd.DataFrame({"post_id": batch["post_id"], "token": toks}).explode("token")
    return out[out["token"].notna() & (out["token"] != "")]


def post_tokens_user_function(spark: SparkSession, folder: str, fn=lower_tokens) -> DataFrame:
    """Run a user function that emits any number of rows per English post."""
    posts = usable_posts(spark, folder).where(F.col("lang") == "en").select("post_id", "text")
    return flat_map(posts, fn, "post_id bigint, token string")


POST_WORD_COUNT_SQL = with_posts(f"""
SELECT word, unnest(range(1, c + 1)) AS n FROM (
  SELECT word, count(*) AS c FROM (SELECT unnest({_POST_TOKENS_SQL}) AS word FROM usable WHERE lang = 'en')
  GROUP BY word)
""")


def running_counts(words: DataFrame, word: str = "word") -> DataFrame:
    """For a word seen ``c`` times, the rows ``(word, n)`` for ``n = 1..c``: its running counts.

    Counts come from a partial aggregation and the ranges are expanded in
    chunks, so the most frequent word is spread over many tasks.
    """
    counts = words.groupBy(word).agg(F.count(F.lit(1)).alias("__c"))
    return expand_range(counts, F.lit(1), F.col("__c"), "n").select(word, "n")


def post_word_count(spark: SparkSession, folder: str, lang: str = "en") -> DataFrame:
    """Running count per ``post`` token of the posts of ``lang``, one row per occurrence."""
    posts = usable_posts(spark, folder).where(F.col("lang") == lang)
    return running_counts(posts.select(F.explode(tokens("text", "post")).alias("word")))


TRENDING_PT_TERMS_SQL = with_posts("""
, toks AS (
  SELECT recv_ms, unnest(CASE WHEN t = '' THEN [''] WHEN rtrim(t, ' ') = '' THEN []::VARCHAR[]
                              ELSE string_split(rtrim(t, ' '), ' ') END) AS token
  FROM (SELECT recv_ms, upper(replace(text, 'ß', 'SS')) AS t FROM usable WHERE lang = 'pt')
), win AS (
  SELECT s AS window_start_ms, token FROM (
    SELECT token, unnest(range(recv_ms - (recv_ms % 60000) - 60000, recv_ms - (recv_ms % 60000) + 1, 60000)) AS s
    FROM toks)
), counted AS (
  SELECT window_start_ms, token, count(*) AS n FROM win GROUP BY 1, 2
)
SELECT window_start_ms, CAST(rank AS INTEGER) AS rank, token, n, distinct_tokens FROM (
  SELECT window_start_ms, token, n, count(*) OVER (PARTITION BY window_start_ms) AS distinct_tokens,
         row_number() OVER (PARTITION BY window_start_ms ORDER BY n DESC, token) AS rank
  FROM counted)
WHERE rank <= 10
""")


def rank_terms(counts: DataFrame, keys: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of every window (``keys``) and its number of different ones.

    ``counts`` has one row per window and token with its count ``n``.
    """
    distinct = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("distinct_tokens"))
    ranked = top_k(counts, [F.col("n").desc(), F.col("token").asc()], k, partition_by=keys)
    return ranked.join(distinct, list(keys)).select(*keys, F.col("rank").cast("int"), "token", "n", "distinct_tokens")


def trending_terms(posts: DataFrame, size_ms: int = 120_000, slide_ms: int = 60_000, k: int = 10,
                   mode: str = "upper_space") -> DataFrame:
    """Top ``k`` tokens and the distinct-token count per sliding window of ``recv_ms``."""
    toks = posts.select("recv_ms", F.explode(tokens("text", mode)).alias("token"))
    per_window = (toks.select(F.explode(sliding_starts("recv_ms", size_ms, slide_ms)).alias("window_start_ms"),
                              "token")
                  .groupBy("window_start_ms", "token").agg(F.count(F.lit(1)).alias("n")))
    return rank_terms(per_window, ["window_start_ms"], k)


def trending_pt_terms(spark: SparkSession, folder: str, lang: str = "pt") -> DataFrame:
    """Top 10 upper-cased space tokens of ``lang`` posts per 120 s window sliding by 60 s."""
    return trending_terms(usable_posts(spark, folder).where(F.col("lang") == lang))


TERM_SENTIMENT_SCORES_SQL = with_posts(f"""
, lexicon AS ({VALID_LEXICON_SQL})
, valence AS (SELECT lower(word) AS token, avg(valence) AS valence FROM lexicon GROUP BY 1)
, toks AS (SELECT recv_ms, unnest({_POST_TOKENS_SQL}) AS token FROM usable)
, counted AS (
  SELECT s AS window_start_ms, token, count(*) AS n FROM (
    SELECT token, unnest(range(recv_ms - (recv_ms % 60000) - 60000, recv_ms - (recv_ms % 60000) + 1, 60000)) AS s
    FROM toks) GROUP BY 1, 2
)
SELECT window_start_ms, CAST(rank AS INTEGER) AS rank, token, n, valence, score FROM (
  SELECT c.window_start_ms, c.token, c.n, v.valence, c.n * v.valence AS score,
         row_number() OVER (PARTITION BY c.window_start_ms ORDER BY c.n * v.valence DESC, c.token) AS rank
  FROM counted c JOIN valence v ON v.token = c.token)
WHERE rank <= 10
""")


def term_sentiment_scores(spark: SparkSession, folder: str, size_ms: int = 120_000, slide_ms: int = 60_000,
                          k: int = 10) -> DataFrame:
    """Windowed post-token counts scored by lexicon valence (``n * valence``), top ``k`` per window.

    Tokens are counted per window first, so the join with the lexicon sees
    one row per window and token; adaptive execution broadcasts the
    lexicon only when its measured size allows.
    """
    posts = usable_posts(spark, folder)
    toks = posts.select("recv_ms", F.explode(tokens("text", "post")).alias("token"))
    counted = (toks.select(F.explode(sliding_starts("recv_ms", size_ms, slide_ms)).alias("window_start_ms"),
                           "token")
               .groupBy("window_start_ms", "token").agg(F.count(F.lit(1)).alias("n")))
    val = lexicon_valence(spark, folder).withColumnRenamed("word", "token")
    scored = counted.join(val, "token").withColumn("score", F.col("n") * F.col("valence"))
    ranked = top_k(scored, [F.col("score").desc(), F.col("token").asc()], k, partition_by=["window_start_ms"])
    return ranked.select("window_start_ms", F.col("rank").cast("int"), "token", "n", "valence", "score")
