"""Quality classifier: a regularised quadratic discriminant over document statistics.

Good and bad documents are each described by one normal distribution of their
transformed statistics.  A document's log odds follow from the difference of
the two log densities, that is, from its Mahalanobis distance to either class.

Fitting needs sums only: every task adds up counts, sums and products of its
labelled documents, so all labels are used however many there are.  Sums are
kept apart by fold, which is enough to choose how far the class covariances
shrink towards a common scale: the choice is the one under which the
documents left out of a fit are most probable.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm import quality
from eventboard.llm import words as W
from eventboard.llm.tables import written

SIZE = len(quality.FEATURES)
_SHARES = np.array([name.endswith("_share") for name in quality.FEATURES])
_LOGS = np.array([not name.startswith("log_") for name in quality.FEATURES]) & ~_SHARES
FOLDS = 5
SHRINKAGE = [0.001, 0.003, 0.01, 0.03, 0.1, 0.3]
#: Log densities are counted in this many steps per unit of their inverse hyperbolic sine.
_STEPS = 20


def transformed(x: np.ndarray) -> np.ndarray:
    """Statistics brought nearer to normal: shares by arcsine of the root, ratios by logarithm."""
    out = x.copy()
    out[:, _SHARES] = np.arcsin(np.sqrt(np.clip(x[:, _SHARES], 0, 1)))
    out[:, _LOGS] = np.log1p(x[:, _LOGS])
    return out


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the transformed statistics ``x`` of every text, one row per input row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                x = transformed(quality.statistics(data, offsets)[1])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * SIZE, pa.int32()), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([rows["doc_id"], lists], ["doc_id", "x"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Two normal distributions (0: bad, 1: good) and how their difference becomes a probability.

    ``whiten[k]`` is the inverse Cholesky factor of class k's covariance, kept
    so that a distance takes one product per batch.
    """

    center: np.ndarray
    whiten: np.ndarray
    constant: np.ndarray
    level: float = 0.0
    slope: float = 1.0

    def contrast(self, x: np.ndarray) -> np.ndarray:
        """Log density as a good document less that as a bad one, on a scale that tames far outliers."""
        bad, good = (c - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for m, w, c in zip(self.center, self.whiten, self.constant))
        return np.arcsinh(good - bad)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Probability that each row is a good document."""
        return 1 / (1 + np.exp(-np.clip(self.level + self.slope * self.contrast(x), -500, 500)))


def _matrix(x: pa.Array) -> np.ndarray:
    return x.flatten().to_numpy(zero_copy_only=False).reshape(-1, SIZE)


def _sums(labelled: DataFrame) -> np.ndarray:
    """Count, sums and products of the labelled rows: an array by fold and class."""
    width = 1 + SIZE + SIZE * SIZE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS * 2, width))
        for batch in batches:
            x, group = _matrix(batch["x"]), batch["part"].to_numpy()
            for g in np.unique(group):
                own = x[group == g]
                total[g] += np.concatenate([[len(own)], own.sum(0), (own.T @ own).ravel()])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["i", "value"])

    rows = labelled.select("x", "part").mapInArrow(run, "i long, value double").groupBy("i").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(FOLDS * 2 * width)
    for i, value in rows:
        out[i] = value
    return out.reshape(FOLDS, 2, width)


def _moments(sums: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    n, mean = sums[0], sums[1:1 + SIZE] / sums[0]
    return n, mean, sums[1 + SIZE:].reshape(SIZE, SIZE) / n - np.outer(mean, mean)


def _shrunk(cov: np.ndarray, scale: np.ndarray, share: float) -> np.ndarray:
    """The covariance, drawn by ``share`` towards independent statistics of the common scale."""
    return (1 - share) * cov + share * np.diag(scale)


def _log_likelihood(sums: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> float:
    """Log density of the rows that ``sums`` stands for, up to a constant."""
    if not sums[0]:
        return 0.0
    n, own, spread = _moments(sums)
    spread = spread + np.outer(own - mean, own - mean)
    return -0.5 * n * (np.linalg.slogdet(cov)[1] + np.trace(np.linalg.solve(cov, spread)))


def _calibrate(model: Discriminant, labelled: DataFrame) -> None:
    """Fit level and slope of the log odds to counts of the contrast by class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            steps = np.rint(model.contrast(_matrix(batch["x"])) * _STEPS).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), pa.array(batch["part"].to_numpy() % 2)], ["step", "good"])

    counts = labelled.select("x", "part").mapInArrow(run, "step long, good long").groupBy("step", "good").count().collect()
    z, good, n = (np.array(c, float) for c in zip(*counts))
    design = np.column_stack([np.ones(len(z)), z / _STEPS])
    w = np.array([0.0, 1.0])
    for _ in range(50):  # Newton steps; the penalty keeps the slope finite where the classes do not overlap
        p = 1 / (1 + np.exp(-np.clip(design @ w, -500, 500)))
        slope = design.T @ (n * (good - p)) - 0.01 * (w - [0, 1])
        bend = (design * (n * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w = w + step / max(1.0, np.abs(step).max())
    if w[1] > 0:
        model.level, model.slope = float(w[0]), float(w[1])


def train(measured: DataFrame, labels: DataFrame) -> Discriminant | None:
    """Fit the classifier to ``labels`` (``doc_id``, ``quality`` 1 good or 0 bad); None without both kinds.

    Null labels are skipped and several labels of a document are averaged.
    """
    marks = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.avg("quality") >= 0.5).cast("int").alias("good")))
    labelled = written(measured.join(marks, "doc_id").select(
        "x", (F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)) * 2 + F.col("good")).alias("part")))
    folds = _sums(labelled)
    total = folds.sum(0)
    if not total[:, 0].all():
        return None
    scale = np.maximum(np.diag(_moments(total.sum(0))[2]), 1e-6)

    def held_out(share: float, k: int) -> float:
        value = 0.0
        for fold in folds[:, k]:
            if (rest := total[k] - fold)[0] > 0:
                _, mean, cov = _moments(rest)
                value += _log_likelihood(fold, mean, _shrunk(cov, scale, share))
        return value

    centers, whiten, constants = [], [], []
    for k in (0, 1):
        n, mean, cov = _moments(total[k])
        factor = np.linalg.cholesky(_shrunk(cov, scale, max(SHRINKAGE, key=lambda share: held_out(share, k))))
        centers.append(mean)
        whiten.append(np.linalg.inv(factor))
        constants.append(np.log(n) - np.log(np.diag(factor)).sum())
    model = Discriminant(np.array(centers), np.array(whiten), np.array(constants))
    _calibrate(model, labelled)
    return model


def score(measured: DataFrame, model: Discriminant | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: a good document is likelier) of every measured row; 0.5 without a model."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = model.probability(_matrix(batch["x"])) if model else np.full(len(batch), 0.5)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(p)], ["doc_id", "score"])

    return measured.mapInArrow(run, "doc_id long, score double")


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and quality ``score`` of every document, learned from ``labels``.

    Texts are read once; their statistics are kept in the shared folder for
    fitting and scoring.  Null and empty texts are scored like any other, equal
    texts alike, and other columns of ``docs`` are ignored.
    """
    measured = written(measure(docs))
    return score(measured, train(measured, labels))
