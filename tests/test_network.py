"""Network hops equal a plain breadth-first search over the station table."""

from __future__ import annotations

from collections import deque

from pyspark.sql import functions as F

from eventboard.operators import stations as ops
from eventboard.plans import stations
from eventboard.sources.tables import read_stops


def brute_force_hops(station_rows):
    by_line = {}
    for r in station_rows:
        by_line.setdefault(r["line"], []).append(r)
    graph = {}
    for rows in by_line.values():
        rows.sort(key=lambda r: (r["order"] is not None, r["order"] or 0, r["station_id"]))
        for a, b in zip(rows, rows[1:]):
            if a["station_id"] != b["station_id"]:
                graph.setdefault(a["station_id"], set()).add(b["station_id"])
                graph.setdefault(b["station_id"], set()).add(a["station_id"])
    hops = {}
    for source in graph:
        seen = {source: 0}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for nxt in graph[node]:
                if nxt not in seen:
                    seen[nxt] = seen[node] + 1
                    queue.append(nxt)
        hops.update({(source, t): d for t, d in seen.items() if t != source})
    return hops


def test_hops_match_breadth_first_search(spark, small_dir):
    table = ops.station_table(read_stops(spark, small_dir)).collect()
    got = {(r["from_station_id"], r["to_station_id"]): r["hops"]
           for r in stations.network_hops(spark, small_dir).collect()}
    assert got == brute_force_hops(table)


def test_hops_on_a_made_up_network(spark):
    # Two lines crossing at station 3, plus a line joined only through station 7.
    rows = [("red", 1, "A", 0), ("red", 2, "B", 1), ("red", 3, "C", 2), ("red", 4, "D", 3),
            ("blue", 5, "E", 0), ("blue", 3, "C", 1), ("blue", 6, "F", 2), ("blue", 7, "G", 3),
            ("green", 7, "G", None), ("green", 8, "H", 0), ("green", 9, "I", 1)]
    df = spark.createDataFrame(rows, "line string, station_id long, station_name string, order int")
    got = {(r["from_station_id"], r["to_station_id"]): r["hops"] for r in ops.network_hops(df).collect()}
    assert got == brute_force_hops([r.asDict() for r in df.collect()])
    assert got[(1, 9)] == 6 and got[(9, 1)] == 6
    assert all(got[(b, a)] == d for (a, b), d in got.items())
    assert df.where(F.col("line") == "green").count() == 3
