"""Exact top-k search by inner product with an M-tree.

Vectors are put on one sphere by an extra coordinate, which turns the largest
inner product into the smallest distance without changing any order.  The
tree has pages around top pivots, nodes within the pages, and vectors within
the nodes.  Pages and nodes have covering radii; nodes and vectors keep the
distance to their parent's pivot.  Every query first searches the page nearest
to it, which bounds its k-th distance, and then the pages whose ball reaches
inside that bound.  Within a page nodes are opened nearest first, in growing
groups, and hits tighten the query's bound.  Stored distances rule nodes and vectors out by the
triangle inequality before any distance to them is computed.

Scores are integers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.session import checkpointed

_SLACK = 1e-6
_NODE_SIZE = 50
_QUERIES_PER_PART = 20_000
HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: each component x as floor(scale * x).  Vectors with a null or non-finite part are left out."""
    x = F.col(f"`{column}`").cast("array<double>")
    whole = x.isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return vectors.where(whole).select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _matrix(column) -> np.ndarray:
    """Rows of a list column as float64; exact for the sums of products met here (below 2 ** 53)."""
    return np.array(column.to_pylist() if hasattr(column, "to_pylist") else list(column), float)


def _lift(x: np.ndarray, radius2: float) -> np.ndarray:
    """The extra coordinate that puts every vector on the sphere of squared radius ``radius2``."""
    return np.sqrt(np.maximum(radius2 - (x * x).sum(1), 0))


def _distances(a: np.ndarray, a_up: np.ndarray, b: np.ndarray, b_up: np.ndarray, radius2: float) -> np.ndarray:
    return np.sqrt(np.maximum(2 * radius2 - 2 * (a @ b.T + np.outer(a_up, b_up)), 0))


def _reach(score: np.ndarray, length: np.ndarray, radius2: float) -> np.ndarray:
    """The distance at which a vector scores ``score`` with a query of this length; no score (not finite) reaches everywhere."""
    with np.errstate(invalid="ignore", divide="ignore"):
        squared = 2 * radius2 - 2 * score * np.sqrt(radius2) / length
    return np.where(~np.isfinite(score) | (length == 0), np.inf, np.sqrt(np.maximum(squared, 0)))


class Nodes(NamedTuple):
    """Nodes of one block of a page; those of node i are the vectors from ``starts[i]`` to ``starts[i + 1]``."""

    pivots: np.ndarray
    radii: np.ndarray
    to_parent: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray
    apart: np.ndarray  # of each vector from its node's pivot


NODE_SCHEMA = ("page long, block long, pivot array<long>, radius double, to_parent double, "
               "ids array<long>, vectors array<long>, apart array<double>")


def _load(rows: pd.DataFrame) -> Nodes:
    """The nodes stored in rows of ``NODE_SCHEMA``."""
    pivots = _matrix(rows["pivot"])
    ids = np.concatenate(list(rows["ids"]))
    return Nodes(pivots, rows["radius"].to_numpy(), rows["to_parent"].to_numpy(), np.cumsum([0, *map(len, rows["ids"])]), ids,
                 np.concatenate(list(rows["vectors"])).astype(float).reshape(len(ids), pivots.shape[1]), np.concatenate(list(rows["apart"])))


def best_first(query_id: int, query: np.ndarray, to_page: float, least: float, nodes: Nodes, k: int,
               radius2: float) -> tuple[np.ndarray, np.ndarray, int]:
    """Ids and scores of the query's ``k`` best vectors that score ``least`` or more, and how many vectors it was compared with.

    ``to_page`` is the query's distance from the page's pivot.  Nodes are opened
    nearest first, in groups that double: the first ones tighten the bound, and a
    query that must open most of them takes few steps.  One that brings a bound
    starts with a larger group.
    """
    length, most = np.sqrt(query @ query), np.sqrt(radius2)
    reach = float(_reach(np.float64(least), length, radius2)) + _SLACK * most
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    open_ = np.flatnonzero(np.abs(to_page - nodes.to_parent) - nodes.radii <= reach)
    to_node = np.sqrt(np.maximum(2 * radius2 - 2 * (nodes.pivots[open_] @ query) * (most / max(length, 1e-12)), 0))
    nearest = to_node - nodes.radii[open_]
    compared = len(open_)
    order, at, step = np.argsort(nearest, kind="stable"), 0, 8 if np.isfinite(least) else 1
    while at < len(order) and nearest[order[at]] <= reach:
        group = order[at:at + step]
        group = group[nearest[group] <= reach]
        at, step = at + step, 2 * step
        starts = nodes.starts[open_[group]]
        sizes = nodes.starts[open_[group] + 1] - starts
        rows = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        near = rows[np.abs(nodes.apart[rows] - np.repeat(to_node[group], sizes)) <= reach]
        found = nodes.vectors[near] @ query
        compared += len(near)
        good = (found >= least) & (nodes.ids[near] != query_id)
        if good.any():
            ids, scores = np.concatenate([ids, nodes.ids[near[good]]]), np.concatenate([scores, found[good]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k and scores[-1] > least:
                least = scores[-1]
                reach = float(_reach(least, length, radius2)) + _SLACK * most
    return ids, scores, compared


def build(vectors: DataFrame, radius2: float, page_size: int = 1000, max_pivots: int = 4096) -> tuple[DataFrame, tuple]:
    """The tree: a table of nodes (``NODE_SCHEMA``), and its routing entries (pivots with covering radii and numbers of blocks).

    Pivots are the vectors with the smallest hash of their id, one for about
    ``page_size`` vectors and ``max_pivots`` at most, so the routing entries have
    a fixed bound.  Every vector goes to the page of its nearest pivot; a page is
    stored in blocks, so no page has to fit into one task.  Each block is divided
    again into nodes of about fifty vectors around pivots of their own.
    """
    n = vectors.count()
    pivots = (vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(max(n // page_size, 1), max_pivots))
              .toPandas())
    centre = _matrix(pivots["vector"])
    centre_up = _lift(centre, radius2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 2048):
                rows = batch.slice(at, 2048)
                x = _matrix(rows["vector"])
                apart = _distances(x, _lift(x, radius2), centre, centre_up, radius2)
                page = apart.argmin(1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page), pa.array(apart[np.arange(len(x)), page]), rows["vec_id"], rows["vector"]],
                    ["page", "apart", "vec_id", "vector"])

    pages = checkpointed(vectors.select("vec_id", "vector").mapInArrow(
        assign, "page long, apart double, vec_id long, vector array<long>"))
    radii, blocks = np.full(len(centre), -1.0), np.ones(len(centre), np.int64)
    for r in pages.groupBy("page").agg(F.max("apart").alias("radius"), F.count("*").alias("n")).collect():  # one row per pivot
        radii[r["page"]], blocks[r["page"]] = r["radius"], -(-r["n"] // (4 * page_size))
    of_page = F.get(F.split(F.lit(",".join(map(str, blocks))), ",").cast("array<int>"), F.col("page").cast("int"))

    def divide(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["apart", "vec_id"], ignore_index=True)
        x, to_page, heads = _matrix(rows["vector"]), rows["apart"].to_numpy(), slice(None, None, _NODE_SIZE)
        up = _lift(x, radius2)
        between = _distances(x, up, x[heads], up[heads], radius2)
        node = between.argmin(1)
        out = []
        for i in np.unique(node):
            own = np.flatnonzero(node == i)
            apart = between[own, i]
            out.append((*key, x[heads][i].astype(np.int64), apart.max(), to_page[heads][i], rows["vec_id"].to_numpy()[own],
                        x[own].astype(np.int64).ravel(), apart))
        return pd.DataFrame(out, columns=["page", "block", "pivot", "radius", "to_parent", "ids", "vectors", "apart"])

    blocked = pages.withColumn("block", F.pmod(F.xxhash64("vec_id"), of_page).cast("long"))
    nodes = checkpointed(blocked.groupBy("page", "block").applyInPandas(divide, NODE_SCHEMA))
    return nodes, (centre, centre_up, radii, blocks)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector`` (integers).  A query
    never finds itself; ties go to the smaller id.  Vectors that repeat an id count once
    each; of queries that share an id the smallest vector is searched for.  Shorter
    vectors count as filled up with zeros.  Vectors so long that a score could pass
    the range of exact sums (2 ** 53) raise a ``ValueError``.
    """
    vectors = checkpointed(vectors.select("vec_id", "vector"))
    queries = checkpointed(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    (norm, width), (longest, query_width) = (t.agg(F.max(square), F.max(F.size("vector"))).first() for t in (vectors, queries))
    if norm is None or longest is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if np.sqrt(norm) * np.sqrt(longest) >= 2 ** 53:
        raise ValueError("vectors are too long for exact scores; use a smaller scale or leave out the longest")
    full = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(max(width, query_width)) - F.size("vector")))
    vectors, queries = vectors.withColumn("vector", full), queries.withColumn("vector", full)
    radius2 = float(max(norm, longest, 1))
    pages, (centre, centre_up, radii, blocks) = build(vectors, radius2)
    most = float(np.sqrt(radius2))

    # On the sphere of radius R a query lies at (q, 0) scaled to length R, so a smaller distance means a larger q.x.
    def plan(first: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    rows = batch.slice(at, 512)
                    q = _matrix(rows["vector"])
                    length = np.sqrt((q * q).sum(1))
                    q = q * (most / np.maximum(length, 1e-12))[:, None]
                    apart = _distances(q, np.zeros(len(q)), centre, centre_up, radius2)
                    bound = np.where(radii >= 0, np.maximum(apart - radii, 0), np.inf)
                    nearest = np.where(radii >= 0, apart, np.inf).argmin(1)
                    if first:
                        which, page = np.arange(len(q)), nearest
                    else:
                        # The k-th score so far as a distance; without k scores every page is open.
                        score = np.array([np.nan if s is None else s for s in rows["bound"].to_pylist()], float)
                        reach = _reach(score, length, radius2)
                        open_ = bound <= reach[:, None] + _SLACK * most
                        open_[np.arange(len(q)), nearest] = False
                        which, page = np.nonzero(open_)
                    # A page's blocks are searched apart, so the query goes to each of them.
                    copies = blocks[page]
                    block = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                    which, page = np.repeat(which, copies), np.repeat(page, copies)
                    taken = pa.array(which)
                    bounds = rows["bound"].take(taken) if not first else pa.nulls(len(which), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(page), pa.array(block), pa.array(apart[which, page]), rows["vec_id"].take(taken),
                         rows["vector"].take(taken), bounds],
                        ["page", "block", "to_pivot", "query_id", "query", "bound"])
        return run

    visit = "page long, block long, to_pivot double, query_id long, query array<long>, bound long"

    def search(key: tuple, asked: pd.DataFrame, page: pd.DataFrame) -> pd.DataFrame:
        out = [np.zeros((0, 3), np.int64)]
        if len(asked) and len(page):
            nodes = _load(page)
            for query_id, query, to_pivot, least in zip(asked["query_id"], asked["query"], asked["to_pivot"],
                                                        asked["bound"].to_numpy(float, na_value=-np.inf)):
                least = -np.inf if np.isnan(least) else least
                ids, scores, _ = best_first(query_id, np.asarray(query, float), to_pivot, least, nodes, k, radius2)
                out.append(np.column_stack([np.full(len(ids), query_id), ids, scores.astype(np.int64)]))
        return pd.DataFrame(np.concatenate(out), columns=["query_id", "vec_id", "score"])

    # Queries of a page are searched in parts of a bounded size, each with its own copy of the page.
    parts = -(-queries.count() // _QUERIES_PER_PART)
    copies = pages.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))

    def visited(asked: DataFrame) -> DataFrame:
        keys = ["page", "block", "part"]
        return (asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")).groupBy(*keys)
                .cogroup(copies.groupBy(*keys)).applyInPandas(search, HIT_SCHEMA))

    def ranked(hits: DataFrame) -> DataFrame:
        # Keep the best k of each query; merging by aggregation keeps one query's hits small.
        best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id"))), 1, k)
        return hits.groupBy("query_id").agg(best.alias("best"))

    first = checkpointed(visited(queries.mapInArrow(plan(True), visit)))
    bounds = ranked(first).select(F.col("query_id").alias("vec_id"),
                                  F.when(F.size("best") >= k, -F.element_at("best", -1)["order"]).alias("bound"))
    rest = visited(queries.join(bounds, "vec_id", "left").select("vec_id", "vector", "bound").mapInArrow(plan(False), visit))
    return (ranked(first.unionByName(rest)).select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.order")).alias("score")))
