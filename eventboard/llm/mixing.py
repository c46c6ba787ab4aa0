"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often it should be taken.  Among all rates
that give every source its target number of words, those closest to 1 in
relative entropy have the form ``exp(tilt * size)``, cut at ``max_copies``,
with one tilt per source.  Newton steps on the dual find the tilts; every
step sums over (source, size) cells on the cluster.  Rates are then rounded
into whole copies so that each source's total stays near its target.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.llm import words as W
from eventboard.llm.tables import written
from eventboard.session import checkpointed

_ROWS_PER_SORT = 100_000


@F.arrow_udf(T.LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Number of words (runs without ASCII white space) of each text; 0 for null."""
    import numpy as np
    counts = [np.bincount(W.word_spans(data, offsets)[2], minlength=len(rows))
              for rows, data, offsets in W.text_blocks(pa.RecordBatch.from_arrays([texts], ["text"]))]
    return pa.array(np.concatenate(counts) if counts else [], pa.int64())


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("~"))


def source_targets(sources: DataFrame, max_copies: int = 3, weights: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Add ``target`` words to a table of sources (``source_key``, ``source_size``).

    Sources in order of their names, null last, weigh ``weights`` in turn and
    share the sum of all sizes.  A target stops at ``max_copies`` times its
    source's size; what is over is shared again among the rest.  That is a
    water level: every target is ``min(cap, level * weight)``.
    """
    by_name = Window.orderBy(F.col("source_key") == "~", "source_key")
    by_cap = Window.orderBy("cap_level", "source_key")
    table = (sources
             .withColumn("weight", F.element_at(F.lit([float(w) for w in weights]),
                                                ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
             .withColumn("cap", F.col("source_size") * F.lit(float(max_copies)))
             .withColumn("cap_level", F.col("cap") / F.col("weight"))
             .withColumn("full", F.sum("cap").over(by_cap) - F.col("cap"))
             .withColumn("open_weight", F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing)))
             .withColumn("level", (F.sum("source_size").over(Window.partitionBy(F.lit(0))) - F.col("full"))
                         / F.col("open_weight")))
    level = F.min(F.when(F.col("level") <= F.col("cap_level"), F.struct("cap_level", "source_key", "level")))
    return (table.withColumn("level", level.over(Window.partitionBy(F.lit(0)))["level"])
            .select("source_key", "source_size",
                    F.least("cap", F.col("level") * F.col("weight")).alias("target")))


def balance(cells: DataFrame, sources: DataFrame, max_copies: int = 3, tolerance: float = 1e-4,
            max_steps: int = 50) -> DataFrame:
    """Each source's tilt, by Newton steps kept inside a shrinking bracket.

    ``cells`` holds ``source_key, size, n``; ``sources`` adds ``target``.  Sizes
    count in units of the source's mean size, so one bracket fits all.
    """
    cap = float(max_copies)
    # A target at its cap takes every document max_copies times: nothing to solve.
    state = written(sources.join(cells.groupBy("source_key").agg(F.sum("n").alias("n_docs")), "source_key")
                         .withColumn("unit", F.greatest(F.col("source_size") / F.col("n_docs"), F.lit(1.0)))
                         .withColumn("open", (F.col("target") > 0) & (F.col("target") < cap * F.col("source_size")))
                         .withColumns({"tilt": F.when(F.col("open"), 0.0).otherwise(1e4), "low": F.lit(-1e4), "high": F.lit(1e4)}))
    columns = state.columns
    for _ in range(max_steps):
        x = F.col("tilt") * F.col("size") / F.col("unit")
        words = F.col("n") * F.col("size") * F.exp(F.least(x, F.log(F.lit(cap))))
        sums = (cells.join(state.where("open"), "source_key").groupBy("source_key").agg(
            F.sum(words).alias("taken"),
            F.sum(F.when(x < F.log(F.lit(cap)), words * F.col("size") / F.col("unit")).otherwise(0.0)).alias("slope")))
        # Newton on the logarithm of the words taken, which is close to linear in the tilt.
        gap = F.log(F.col("taken") / F.col("target"))
        low = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.when(F.col("slope") > 0, gap * F.col("taken") / F.col("slope"))
        inside = (F.col("step") > F.col("low")) & (F.col("step") < F.col("high"))
        state = written(state.join(sums, "source_key", "left")
                             .withColumns({"low": low, "high": high, "step": step,
                                           "open": F.col("open") & (F.abs(gap) > tolerance) & (high - low > 1e-9)})
                             .withColumn("tilt", F.when(~F.col("open"), F.col("tilt")).when(inside, F.col("step"))
                                         .otherwise((F.col("low") + F.col("high")) / 2))
                             .select(*columns))
        if state.where("open").isEmpty():
            break
    return state


def decide(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` holds ``doc_id``, ``source_key`` and ``size``.  Returns one row
    for each distinct combination of them, with ``source_size``, ``target``,
    ``rate`` and ``copies`` (0 to ``max_copies``).  Rates are rounded along
    each source's documents in order of size: a copy is taken whenever the
    running sum of rates passes a whole number, so the words gained and lost
    by rounding cancel out.  Large sources are rounded in several parts.
    """
    keys = checkpointed(docs.groupBy("doc_id", "source_key", "size").agg(F.count("*").alias("n")))
    cells = checkpointed(keys.groupBy("source_key", "size").agg(F.sum("n").alias("n")))
    sizes = cells.groupBy("source_key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    tilts = balance(cells, source_targets(sizes, max_copies), max_copies)
    rated = keys.join(tilts, "source_key").withColumns({
        "rate": F.exp(F.least(F.col("tilt") * F.col("size") / F.col("unit"), F.log(F.lit(float(max_copies))))),
        "part": F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n_docs") / _ROWS_PER_SORT)),
    })
    upto = F.sum("rate").over(Window.partitionBy("source_key", "part").orderBy("size", "doc_id")
                              .rowsBetween(Window.unboundedPreceding, 0))
    return (rated.withColumn("upto", upto)
            .withColumn("copies", F.least(F.floor(F.col("upto") + 0.5) - F.floor(F.col("upto") - F.col("rate") + 0.5),
                                          F.lit(max_copies)).cast("int"))
            .select("doc_id", "source_key", "size", "source_size", "target", "rate", "copies"))


def mix(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """The plan of the mix: one row per document with its size, its source's size and target, and the words taken.

    Sizes are words of the whole text, 0 for a null text.  A null source is a
    source of its own.  Repeated rows are each taken alike.
    """
    sized = docs.select("doc_id", _source_key(F.col("source")).alias("source_key"), word_count("text").alias("size"))
    sized = checkpointed(sized)
    plan = decide(sized, max_copies)
    same = (sized["doc_id"].eqNullSafe(plan["doc_id"]) & (sized["source_key"] == plan["source_key"])
            & (sized["size"] == plan["size"]))
    return sized.join(plan, same).select(
        sized["doc_id"], sized["size"], "source_size", "target", (sized["size"] * F.col("copies")).alias("taken"),
        "rate", "copies")


def take(docs: DataFrame, max_copies: int = 3) -> DataFrame:
    """The mixed documents themselves, each repeated as often as the plan takes it, with the columns of ``docs``."""
    names = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row")).select(
        "row", F.col("row.doc_id").alias("doc_id"), _source_key(F.col("row.source")).alias("source_key"),
        word_count("row.text").alias("size"))
    plan = decide(checkpointed(whole.select("doc_id", "source_key", "size")), max_copies).where("copies > 0").select(
        F.col("doc_id").alias("id"), F.col("source_key").alias("key"), F.col("size").alias("words"), "copies")
    same = (F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("source_key") == F.col("key")) & (F.col("size") == F.col("words")))
    return (whole.join(plan.hint("shuffle_hash"), same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
