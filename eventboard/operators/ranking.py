"""Ranking operators that never move a whole table into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_by_count(df: DataFrame, count_col: str = "count", rank_col: str = "rank") -> DataFrame:
    """Add ``rank`` = 1 + number of rows with a larger ``count``; ties share a rank.

    Only the histogram of distinct count values is ranked in one task.  Its
    size is bounded by sqrt(2 * total): distinct positive counts k_1 < ... < k_m
    summing to at most the total need m(m+1)/2 <= total.  The ranked histogram
    is joined back on the count value.
    """
    histogram = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    ordered = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = histogram.select(
        count_col,
        (F.coalesce(F.sum("_rows").over(ordered), F.lit(0)) + 1).cast("int").alias(rank_col),
    )
    return df.join(ranks, on=count_col, how="left")


def top_k(df: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of a total order, numbered 1..k in ``rank``.

    ``orderBy(...).limit(k)`` plans as a distributed top-k: each partition
    keeps its own best k rows before the final merge of at most
    k * partitions rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
