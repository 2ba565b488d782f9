"""From raw documents to a training mix, in five stages.

Each stage takes the documents that the stage before it kept. ``run`` writes
every stage's result to the shared folder and goes on from the written table,
so a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmill.llm.benchmarks import drop_contaminated
from flowmill.llm.mixing import mix_sources
from flowmill.llm.neighbours import keep_one_of_each_group
from flowmill.llm.personal import mask_personal_data, train_tagger
from flowmill.llm.quality import keep_good_documents
from flowmill.llm.tables import free_name
from flowmill.session import cut_lineage, read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts that are too short, too repetitive, or unlike others of their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind and count the characters again."""
    return mask_personal_data(docs, train_tagger(docs)).withColumn("n_chars", F.length("text").cast("bigint"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Draw documents until every source has its target; ``mix`` tells how many words of a document are taken."""
    mix = free_name(docs, "mix")
    return mix_sources(docs).where(F.col(mix)["taken"] > 0)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data),
    ("source mix", source_mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
