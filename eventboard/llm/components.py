"""Connected components of a graph kept as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.llm.tables import written


def _follow(pointers: DataFrame, column: str, table: DataFrame) -> DataFrame:
    """``table`` with ``column`` replaced by what it points to, if anything; ``moved`` tells whether it was."""
    moves = pointers.select(F.col("node").alias("from_"), F.col("to").alias("to_"))
    return (table.join(moves, F.col(column) == F.col("from_"), "left")
            .withColumns({column: F.coalesce("to_", column), "moved": F.col("to_").isNotNull()}).drop("from_", "to_"))


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a``, ``b``); a component is named by its smallest node.

    Each round points every node to its smallest neighbour, follows these
    pointers to the end, doubling their reach each time, and shrinks the graph to
    the ends.  Every round at least halves what is left of a component.
    Neighbours are compared before the shuffle, so a node with very many edges
    is no burden.
    """
    edges = written(edges.select("a", "b").distinct())
    nodes = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = written(nodes.withColumn("component", F.col("node")))
    edges = edges.where("a <> b")
    while not edges.isEmpty():
        near = written(edges.union(edges.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("to"))
                       .where("to < node"))
        while True:
            near = written(_follow(near, "to", near))
            if near.where("moved").isEmpty():
                break
            near = near.drop("moved")
        labels = written(_follow(near, "component", labels).drop("moved"))
        edges = written(_follow(near, "b", _follow(near, "a", edges).drop("moved")).where("a <> b").select("a", "b").distinct())
    return labels
