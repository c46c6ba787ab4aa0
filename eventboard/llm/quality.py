"""Quality rules: boosted trees over document statistics decide which documents stay.

``train`` fits gradient-boosted trees to labelled documents; ``assess``
returns each document's statistics and verdict, ``keep`` the documents that
pass.  Trees are flattened into numpy node arrays and scored a batch at a
time.  For chosen statistics (repetition, symbols) the trees are monotonic:
more of it never raises a document's score.

Two base rules come first: a document with fewer than 50 words, or with more
than half of its words in repeated three-word windows, is rejected whatever
the trees say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm import words as W

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What the trees see, with the direction in which the score may move (0: either).
FEATURES = {
    "log_words": 0, "mean_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1,
    "words_per_line": 0, "space_share": 0, "digit_share": 0, "upper_share": 0, "punctuation_share": 0,
    "distinct_word_share": 0, "non_ascii_share": 0,
}
_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_CLASSES = {
    "space_share": W.SPACE,
    "digit_share": np.array([48 <= b < 58 for b in range(256)]),
    "upper_share": np.array([65 <= b < 91 for b in range(256)]),
    "punctuation_share": np.array([b < 128 and chr(b) in ".,;:!?" for b in range(256)]),
    "non_ascii_share": np.arange(256) >= 192,
}


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur twice or more, and which of them repeat an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    twice, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    return twice, later


def statistics(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The counts of each text of a block, and its row of features."""
    n = len(offsets) - 1
    count = lambda which, size=n: np.bincount(which, minlength=size).astype(np.int64)

    def total(flags: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=sums[1:])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    starts, ends, doc = W.word_spans(data, offsets)
    hashes = W.span_hashes(data, starts, ends)
    salt = W.mix(np.arange(1, n + 1, dtype=np.uint64))
    windows = W.sequence_hashes(hashes, 3) ^ salt[doc[:max(len(doc) - 2, 0)]]
    within = np.flatnonzero(doc[2:] == doc[:-2])
    again = within[_repeats(windows[within])[0]]
    repeated = np.zeros(len(doc), bool)
    for k in range(3):
        repeated[again + k] = True

    first, last, line_doc = W.line_spans(data, offsets)
    filled = np.searchsorted(starts, last) > np.searchsorted(starts, first)
    first, last, line_doc = first[filled], last[filled], line_doc[filled]
    copies = _repeats(W.span_hashes(data, first, last) ^ salt[line_doc])[1]

    counts = {
        "n_words": count(doc),
        "word_chars": total((data & 0xC0 != 0x80) & W.NOT_SPACE[data]),
        "n_symbols": total(_SYMBOLS[data]),
        "n_dup_lines": count(line_doc[copies]),
        "n_repeat_words": count(doc[repeated]),
    }
    n_words, n_lines = np.maximum(counts["n_words"], 1), np.maximum(count(line_doc), 1)
    size = np.maximum(np.diff(offsets), 1)
    distinct = count(doc[~_repeats(hashes ^ salt[doc])[1]])
    features = {
        "log_words": np.log1p(counts["n_words"]), "mean_word": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words, "dup_line_share": counts["n_dup_lines"] / n_lines,
        "repeat_word_share": counts["n_repeat_words"] / n_words, "words_per_line": n_words / n_lines,
        "distinct_word_share": distinct / n_words,
    } | {k: total(flags[data]) / size for k, flags in _CLASSES.items()}
    return counts, np.column_stack([features[k] for k in FEATURES]).astype(float)


@dataclass
class Trees:
    """Boosted trees as node arrays: row t, column i is node i of tree t.  Children of i are 2i+1 and 2i+2."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float
    cut: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log odds that each row is a good document."""
        depth = (self.feature.shape[1] + 1).bit_length() - 2
        rows, out = np.arange(len(x)), np.full(len(x), self.base)
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            out += value[node]
        return out


def fit_trees(x: np.ndarray, y: np.ndarray, direction: list[int], n_trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Trees:
    """Boosted trees on log loss over histogram bins, monotonic where ``direction`` is 1 or -1.

    A split that would order its two children against the direction is not
    taken, and children's values stay on their side of the split's middle,
    so the whole tree is monotonic.
    """
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)])
    rate_good = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_good / (1 - rate_good)))
    nodes = 2 ** (depth + 1) - 1
    feature, threshold = np.zeros((n_trees, nodes), np.int64), np.full((n_trees, nodes), np.inf)
    value, score = np.zeros((n_trees, nodes)), np.full(len(y), base)
    for t in range(n_trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node, bounds = np.zeros(len(y), np.int64), {0: (-np.inf, np.inf)}
        for i in range(nodes):
            rows = np.flatnonzero(node == i)
            low, high = bounds[i]
            g, h = slope[rows].sum(), bend[rows].sum()
            value[t, i] = np.clip(g / (h + penalty), low, high)
            if 2 * i + 2 >= nodes:
                continue
            best = (1e-6, None)
            for f in range(x.shape[1]):
                left_g = np.cumsum(np.bincount(binned[rows, f], slope[rows], bins + 1))[:len(edges[f])]
                left_h = np.cumsum(np.bincount(binned[rows, f], bend[rows], bins + 1))[:len(edges[f])]
                if not len(left_g):
                    continue
                a = np.clip(left_g / (left_h + penalty), low, high)
                b = np.clip((g - left_g) / (h - left_h + penalty), low, high)
                gain = left_g ** 2 / (left_h + penalty) + (g - left_g) ** 2 / (h - left_h + penalty) - g * g / (h + penalty)
                gain[(b - a) * direction[f] < 0] = 0
                if gain[k := int(gain.argmax())] > best[0]:
                    best = (gain[k], (f, k, a[k], b[k]))
            bounds[2 * i + 1] = bounds[2 * i + 2] = (low, high)
            if best[1] is None:
                node[rows] = 2 * i + 1  # an infinite threshold sends every row left
                continue
            f, k, a, b = best[1]
            feature[t, i], threshold[t, i] = f, edges[f][k]
            if direction[f]:
                sides = [(low, (a + b) / 2), ((a + b) / 2, high)]
                bounds[2 * i + 1], bounds[2 * i + 2] = sides[::direction[f]]
            node[rows] = 2 * i + 1 + (binned[rows, f] > k)
        value[t] *= rate
        score += value[t][node]
    return Trees(feature, threshold, value, base)


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, good_loss: float = 0.002) -> Trees | None:
    """Fit the trees to labelled documents; None without both good and bad ones.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad; null rows are
    skipped, several labels of a document are averaged).  At most
    ``max_labelled`` labels are used, those with the smallest hash of their
    id.  Every fifth of them is held out to set the cut: the score below
    which at most ``good_loss`` of the good documents lie.
    """
    sample = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
              .agg((F.avg("quality") >= 0.5).cast("double").alias("good"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                x = statistics(data, offsets)[1]
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], rows["good"], *map(pa.array, x.T)], ["doc_id", "good", *FEATURES])

    schema = "doc_id long, good double, " + ", ".join(f"{k} double" for k in FEATURES)
    seen = texts.mapInArrow(measured, schema).toPandas().sort_values(["doc_id", *FEATURES])
    x, y = seen[[*FEATURES]].to_numpy(), seen["good"].to_numpy()
    if not len(y) or y.min() == y.max():
        return None
    held = W.mix(seen["doc_id"].to_numpy().astype(np.uint64)) % np.uint64(5) == 0
    if len(np.unique(y[~held])) < 2:
        held[:] = False
    trees = fit_trees(x[~held], y[~held], list(FEATURES.values()))
    good = trees.score(x[(held if (held & (y == 1)).any() else ~held) & (y == 1)])
    trees.cut = min(float(np.quantile(good, good_loss, method="lower")), 0.0)
    return trees


def _verdict(counts: dict, features: np.ndarray, trees: Trees | None):
    failed = (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])
    score = trees.score(features) if trees else np.zeros(len(features))
    return failed, score, ~failed & (score >= (trees.cut if trees else 0.0))


def assess(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """Each document's counts, whether a base rule failed it, its score and whether it is kept.

    One row per input row, in ``doc_id`` and the columns named here only.  A
    null or empty text has no words and fails.  Without trees the base rules
    decide alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                counts, features = statistics(data, offsets)
                failed, score, kept = _verdict(counts, features, trees)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *(pa.array(counts[k]) for k in COUNTS), pa.array(failed), pa.array(kept), pa.array(score)],
                    ["doc_id", *COUNTS, "base_failed", "kept", "quality_score"])

    schema = ("doc_id long, " + ", ".join(f"{k} long" for k in COUNTS)
              + ", base_failed boolean, kept boolean, quality_score double")
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def keep(docs: DataFrame, trees: Trees | None) -> DataFrame:
    """The documents that pass, with all their columns.  Only texts go to Python, and only verdicts come back."""
    @F.arrow_udf("boolean")
    def passes(texts: pa.Array) -> pa.Array:
        blocks = W.text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]))
        verdicts = [_verdict(*statistics(data, offsets), trees)[2] for _, data, offsets in blocks]
        return pa.array(np.concatenate(verdicts) if verdicts else np.zeros(0, bool))

    return docs.where(passes("text"))
