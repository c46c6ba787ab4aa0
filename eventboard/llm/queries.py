"""Each corpus operator applied to the whole tables of a data folder.

Functions take ``(spark, data_dir)`` and return a DataFrame; ``data_dir`` holds
``documents``, ``labels``, ``pages`` and ``embeddings`` as ``<table>.parquet``.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventboard.llm import (discriminant, licenses, line_dedup, lm_scores, mixing, near_duplicates, quality, secrets,
                            sentencepieces, vector_search, warc)


def find_package(spark: SparkSession) -> None:
    """Let the session's Python tasks import this package from where the caller did."""
    root, known = str(Path(__file__).resolve().parents[2]), spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(":"):
        spark.sparkContext.environment["PYTHONPATH"] = f"{root}:{known}".rstrip(":")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder."""
    find_package(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near duplicates, named by its smallest ``doc_id``."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's subword ids."""
    return sentencepieces.encode(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's statistics and whether the rules, fitted to ``labels``, keep it."""
    docs = table(spark, data_dir, "documents")
    return quality.assess(docs, quality.train(docs, table(spark, data_dir, "labels")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that five or more sources share."""
    return line_dedup.clean(table(spark, data_dir, "documents"), site="source", min_sites=5)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under word counts and under the language model."""
    return lm_scores.score(table(spark, data_dir, "documents"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets; ``base_sha256`` fingerprints the spans that patterns found."""
    docs = table(spark, data_dir, "documents")
    found = secrets.scan(docs, secrets.train(secrets.sample_tokens(docs)))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(F.concat_ws(",", "base_spans"), 256).alias("base_sha256"),
                        F.concat_ws(",", "spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = vector_search.quantised(table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def page_derivatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metadata and plain-text conversion records of every captured page."""
    return warc.derive(warc.page_responses(table(spark, data_dir, "pages")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes that meets the sources' target weights."""
    return mixing.mix(table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is a good one; a third of the labels, ``held_out``, is left for testing."""
    held_out = lambda: F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    learned = table(spark, data_dir, "labels").where(~held_out())
    scores = discriminant.classify(table(spark, data_dir, "documents"), learned)
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.scan(table(spark, data_dir, "documents"))
