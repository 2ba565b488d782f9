"""The mood of posts and hashtags: mean valence of the words that the lexicon knows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.functions.text import tokens
from flowmill.plans.lexicon import VALID_LEXICON_SQL, lexicon_valence
from flowmill.plans.posts import usable_posts, with_posts

_SCORED_SQL = f"""
, valences AS (SELECT lower(word) AS token, avg(valence) AS valence FROM ({VALID_LEXICON_SQL}) GROUP BY 1)
, numbered AS (SELECT row_number() OVER () AS n, post_id, recv_ms, lang,
                      list_filter(regexp_split_to_array(lower(text), '[ \\t\\n\\r\\f]+'), lambda t: t <> '') AS toks
               FROM usable)
, scored AS (SELECT n, count(valence) AS scored_words, avg(valence) AS valence
             FROM (SELECT n, unnest(toks) AS token FROM numbered) JOIN valences USING (token) GROUP BY n)
"""
POST_VALENCE_SCORES_SQL = with_posts(_SCORED_SQL + """
SELECT post_id, recv_ms, lang, coalesce(scored_words, 0) AS scored_words, valence FROM numbered LEFT JOIN scored USING (n)
""")


def score_texts(texts: DataFrame, valences: DataFrame) -> DataFrame:
    """Rows of ``texts`` with ``scored_words`` and mean ``valence`` instead of ``text``; repeated rows stay repeated.

    ``valences`` has one ``valence`` per lower-case ``word``. Words meet the lexicon in a join, and their sums are
    combined before the shuffle, which carries one row per text and not the texts. A null marks the end of each text,
    which counts repeated rows and keeps those without any known word.
    """
    keys = [c for c in texts.columns if c != "text"]
    words = texts.select(*keys, F.xxhash64("text").alias("__text"), F.explode(
        F.concat(F.coalesce(tokens("text", "post"), F.array().cast("array<string>")),
                 F.array(F.lit(None).cast("string")))).alias("word"))
    sums = (words.join(valences, "word", "left").groupBy(*keys, "__text")
            .agg(F.count(F.when(F.col("word").isNull(), 1)).alias("__copies"), F.count("valence").alias("__known"),
                 F.avg("valence").alias("valence")))
    return (sums.withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__copies"))))
            .select(*keys, F.floor(F.col("__known") / F.col("__copies")).cast("bigint").alias("scored_words"), "valence"))


def post_valence_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable post with the mean valence of its words, each as often as it stands in the text."""
    return score_texts(usable_posts(spark, folder), lexicon_valence(spark, folder)).select(
        "post_id", "recv_ms", "lang", "scored_words", "valence")


HASHTAG = r"^#[\p{L}\p{M}\p{Nd}_]+"
HASHTAG_MOOD_SQL = with_posts(_SCORED_SQL + r"""
, tags AS (SELECT DISTINCT n, regexp_extract(token, '^#[\p{L}\p{M}\p{Nd}_]+') AS hashtag
           FROM (SELECT n, unnest(toks) AS token FROM numbered))
SELECT hashtag, count(*) AS posts, count(valence) AS scored_posts, avg(valence) AS valence
FROM tags LEFT JOIN scored USING (n) WHERE hashtag <> '' GROUP BY hashtag
""")


def hashtag_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Posts that carry each hashtag, and the mean valence of those that have one."""
    found = F.transform(tokens("text", "post"), lambda t: F.regexp_extract(t, HASHTAG, 0))
    posts = usable_posts(spark, folder).withColumn("hashtags", F.array_distinct(F.filter(found, lambda t: t != F.lit(""))))
    scored = score_texts(posts.where(F.size("hashtags") > 0), lexicon_valence(spark, folder))
    return scored.select(F.explode("hashtags").alias("hashtag"), "valence").groupBy("hashtag").agg(
        F.count(F.lit(1)).alias("posts"), F.count("valence").alias("scored_posts"), F.avg("valence").alias("valence"))
