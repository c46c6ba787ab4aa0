"""From raw documents to a tokenized training mix, stage by stage.

Every stage reads what the one before wrote: quality rules reject documents,
lines that many sources share go, one document of each group of near
duplicates stays, sources are mixed to their target weights, and the mix is
encoded into subword ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventboard.llm import line_dedup, mixing, near_duplicates, quality, sentencepieces
from eventboard.llm.queries import find_package, table
from eventboard.session import new_work_dir


def reject_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which are fitted to the folder's labels."""
    return quality.keep(docs, quality.train(docs, table(spark, sf_dir, "labels")))


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; one that held nothing else goes."""
    find_package(spark)
    cleaned = line_dedup.clean(docs, site="source", min_sites=5).where("removed_lines = 0 or left_words > 0")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                                     .cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    find_package(spark)
    return near_duplicates.keep_first(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    find_package(spark)
    return mixing.take(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Subword ids of each document of the mix."""
    find_package(spark)
    return sentencepieces.encode(docs)


STAGES = [
    ("quality rules", reject_low_quality),
    ("line dedup", remove_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("subword ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs, folder = table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
