"""Line dedup: remove lines that many sites share.

A line's spread is the number of distinct sites that carry it.  HyperLogLog
sketches per line, merged by aggregation, estimate it for every line of the
corpus; only lines whose estimate is too near the threshold to trust are
counted exactly.  A line that spreads over ``min_sites`` sites or more is
boilerplate: it stays in the document with the smallest id that holds it and
goes from all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.llm import words as W
from eventboard.session import checkpointed

#: Sketch size (log2 of buckets); the relative error is 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 9
_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(data: np.ndarray, offsets: np.ndarray):
    """Spans, text index, hash and word presence of every line; blanks around a line do not count."""
    starts, ends, doc = W.line_spans(data, offsets)
    first, last, _ = W.word_spans(data, offsets)
    a, b = np.searchsorted(first, starts), np.searchsorted(first, ends)
    filled = b > a
    from_, to = starts.copy(), starts.copy()
    from_[filled], to[filled] = first[a[filled]], last[b[filled] - 1]
    return starts, ends, doc, W.span_hashes(data, from_, to).view(np.int64), filled


def occurrences(docs: DataFrame, site: Column) -> DataFrame:
    """Distinct ``line`` hashes of each document with its ``doc_id`` and ``site``; blank lines are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in W.text_blocks(batch):
                _, _, doc, line, filled = _lines(data, offsets)
                pairs = np.unique(np.column_stack([doc[filled], line[filled]]), axis=0)
                doc = pa.array(pairs[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"].take(doc), rows["site"].take(doc), pa.array(pairs[:, 1])], ["doc_id", "site", "line"])

    return docs.select("doc_id", site.cast("string").alias("site"), "text").mapInArrow(
        run, "doc_id long, site string, line long")


def boilerplate(lines: DataFrame, min_sites: int) -> DataFrame:
    """Lines on ``min_sites`` sites or more: ``line``, its ``spread`` and the document ``keeper`` where it stays."""
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("estimate"),
        F.min("doc_id").alias("keeper"))
    wide = checkpointed(spread.where(F.col("estimate") >= min_sites * (1 - _ERROR)))
    sure = wide.where(F.col("estimate") > min_sites * (1 + _ERROR)).select("line", F.col("estimate").alias("spread"), "keeper")
    near = wide.where(F.col("estimate") <= min_sites * (1 + _ERROR)).select("line", "keeper")
    counted = (lines.where("site is not null").join(near, "line").groupBy("line", "keeper", "site").agg(F.lit(1).alias("one"))
               .groupBy("line", "keeper").agg(F.count("*").alias("spread")).where(F.col("spread") >= min_sites))
    return sure.unionByName(counted.select("line", "spread", "keeper"))


def clean(docs: DataFrame, site: str = "source", min_sites: int = 5) -> DataFrame:
    """``docs`` with cross-site lines removed from ``text``, and two more columns.

    ``removed_lines`` and ``left_words`` tell how many lines went and how many
    words remain; a column of ``docs`` with one of these names is replaced.
    Null texts stay null, rows without a site count for no site, and documents
    of the same id are cleaned alike.  Line breaks of kept lines stay as they are.
    """
    lines = checkpointed(occurrences(docs, F.col(f"`{site}`")))
    hits = (lines.join(boilerplate(lines, min_sites), "line")
            .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("doc_id").agg(F.collect_set("line").alias("lines")))
    names = [c for c in docs.columns if c not in ("removed_lines", "left_words")]
    paired = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).join(
        hits.select(F.col("doc_id").alias("id"), "lines").hint("shuffle_hash"),
        F.col("row.doc_id").eqNullSafe(F.col("id")), "left")
    cleaned = paired.select("row", _without("row.text", "lines").alias("cleaned"))
    kept = [F.col("cleaned.text").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in names]
    return cleaned.select(*kept, "cleaned.removed_lines", "cleaned.left_words")


@F.arrow_udf(T.StructType().add("text", "string").add("removed_lines", "long").add("left_words", "long"))
def _without(texts: pa.Array, unwanted: pa.Array) -> pa.Array:
    """Each text without the lines whose hash its list holds."""
    out, removed, left, row = [], [], [], 0
    for rows, data, offsets in W.text_blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
        left.append(np.bincount(W.word_spans(data, offsets)[2], minlength=len(rows)))
        counts = np.zeros(len(rows), np.int64)
        own = unwanted.slice(row, len(rows))
        parts = rows["text"].to_pylist()
        for d in np.flatnonzero(own.is_valid().to_numpy(zero_copy_only=False) & rows["text"].is_valid().to_numpy(zero_copy_only=False)):
            text = data[offsets[d]:offsets[d + 1]]
            starts, ends, _, line, filled = _lines(text, np.array([0, len(text)]))
            drop = filled & np.isin(line, own[int(d)].values.to_numpy())
            counts[d] = drop.sum()
            kept = b"\n".join(text[a:b].tobytes() for a, b in zip(starts[~drop], ends[~drop]))
            parts[d], left[-1][d] = kept.decode("utf-8", "replace"), len(kept.split())
        out += parts
        removed.append(counts)
        row += len(rows)
    whole = lambda arrays: pa.array(np.concatenate(arrays) if arrays else [], pa.int64())
    return pa.StructArray.from_arrays([pa.array(out, pa.string()), whole(removed), whole(left)],
                                      ["text", "removed_lines", "left_words"])
