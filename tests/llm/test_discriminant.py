"""The quality discriminant: accuracy on documents it has not learned from, and its arithmetic."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventboard.llm import discriminant, quality
from tests.llm.test_operators import prose

DOCS = "doc_id long, text string, x string, score string, part string"


def made_up(spark, n: int):
    """Prose, and junk of two kinds: repeated words and symbols."""
    junk = lambda i: "buy now cheap " * (20 + i % 50) if i % 2 else "#$% | " * 40 + prose(i, 20)
    rows = [(i, prose(i, 60 + i % 200) if i % 3 else junk(i), "a", "b", "c") for i in range(n)]
    labels = [(i, int(i % 3 > 0)) for i in range(n)]
    return spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_documents_are_classified(spark):
    docs, labels = made_up(spark, 600)
    scores = discriminant.classify(docs, labels.where("doc_id % 4 > 0")).join(labels, "doc_id").where("doc_id % 4 = 0")
    right = scores.agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("quality")).cast("double"))).first()[0]
    assert right > 0.97
    assert scores.where("score < 0 or score > 1 or isnan(score)").isEmpty()


def test_odd_rows_have_scores(spark):
    docs, labels = made_up(spark, 90)
    odd = [(1000, None), (1001, ""), (1002, " \n"), (1003, "one"), (1004, prose(1, 30_000)), (None, "no id"), (1005, "é" * 10), (1005, "é" * 10)]
    docs = docs.unionByName(spark.createDataFrame([(i, t, "", "", "") for i, t in odd], DOCS))
    marks = labels.unionByName(spark.createDataFrame([(1, 0), (2, None), (None, 1), (5000, 1)], "doc_id long, quality int"))
    scores = discriminant.classify(docs, marks)
    assert scores.columns == ["doc_id", "score"]
    assert scores.count() == 98 and scores.where("score is null or isnan(score)").isEmpty()
    assert scores.where("doc_id = 1005").select("score").distinct().count() == 1


def test_without_both_kinds_of_labels_nothing_is_learned(spark):
    docs, labels = made_up(spark, 30)
    assert {r["score"] for r in discriminant.classify(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert discriminant.classify(docs.limit(0), labels.limit(0)).count() == 0


def test_contrast_is_the_difference_of_normal_log_densities():
    r, size = np.random.default_rng(1), len(quality.FEATURES)
    covs = [(a := r.normal(size=(size, size))) @ a.T + np.eye(size) for _ in range(2)]
    centers, x = r.normal(size=(2, size)), r.normal(size=(5, size))
    model = discriminant.Discriminant(centers, np.array([np.linalg.inv(np.linalg.cholesky(c)) for c in covs]),
                                      np.array([-np.linalg.slogdet(c)[1] / 2 for c in covs]))
    density = [[-0.5 * (np.linalg.slogdet(c)[1] + (v - m) @ np.linalg.inv(c) @ (v - m)) for v in x] for m, c in zip(centers, covs)]
    assert np.allclose(np.sinh(model.contrast(x)), np.subtract(density[1], density[0]))
