"""Operators over the stop table: stations per line, topology and checks.

The stop table describes the network, so its size follows the number of
stations, not the volume of messages.  Operators that order a whole line
(``line_topology``) rely on that bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventboard import schemas
from eventboard.functions.labels import station_topic
from eventboard.operators.tables import check_constraints
from eventboard.session import checkpointed


def first_flagged_line(stops: DataFrame) -> Column:
    """The first true flag of red, blue, green; null when none is set."""
    expr = None
    for line in schemas.LINES:
        cond = F.col(line) == F.lit(True)
        expr = F.when(cond, F.lit(line)) if expr is None else expr.when(cond, F.lit(line))
    return expr


def station_table(stops: DataFrame) -> DataFrame:
    """One row per (line, station_id): name and order of the largest stop_id.

    Ties on stop_id go to the larger (station_name, order).  Stops with no
    line flag are dropped.  Exact repeats cannot change a maximum.
    """
    lined = stops.withColumn("line", first_flagged_line(stops)).where(F.col("line").isNotNull())
    best = F.max(F.struct("stop_id", "station_name", "order")).alias("_b")
    return (lined.groupBy("line", "station_id").agg(best)
            .select("line", "station_id", F.col("_b.station_name").alias("station_name"),
                    F.col("_b.order").alias("order")))


def line_stops(stops: DataFrame) -> DataFrame:
    """One row per distinct stop and each line whose flag is true there."""
    flags = F.array(*[F.struct(F.lit(line).alias("line"), F.col(line).alias("_on"))
                      for line in schemas.LINES])
    return (stops.distinct()
            .select("*", F.inline(flags))
            .where(F.col("_on") == F.lit(True))
            .select("line", "stop_id", "direction_id", "station_id", "station_name", "order"))


def distinct_line_stations(line_stop_rows: DataFrame) -> DataFrame:
    """Each line's stations once, from the stop with the smallest (order, stop_id).

    A null order sorts last.
    """
    key = F.struct(F.col("order").isNull().alias("_null_order"), "order", "stop_id", "station_name")
    first = F.min_by(F.struct("station_name", "order"), key).alias("_f")
    return (line_stop_rows.groupBy("line", "station_id").agg(first)
            .select("line", "station_id", F.col("_f.station_name").alias("station_name"),
                    F.col("_f.order").alias("order")))


def line_topology(stations: DataFrame) -> DataFrame:
    """Position on the line (0-based) and neighbours toward lower (a) and higher (b) order.

    Stations sort by (order, station_id) with null orders first.
    """
    along = Window.partitionBy("line").orderBy(F.asc_nulls_first("order"), F.asc("station_id"))
    return stations.select(
        "line", "station_id",
        (F.row_number().over(along) - 1).cast("int").alias("position"),
        F.lag("station_id").over(along).alias("station_a"),
        F.lead("station_id").over(along).alias("station_b"),
    )


def transfer_stations(stations: DataFrame) -> DataFrame:
    """Station ids on two or more lines, with their sorted lines and names."""
    grouped = stations.groupBy("station_id").agg(
        F.array_sort(F.collect_set("line")).alias("lines"),
        F.array_sort(F.collect_set("station_name")).alias("names"))
    return grouped.where(F.size("lines") >= 2)


def station_name_conflicts(line_stop_rows: DataFrame) -> DataFrame:
    """Ids spelled several ways on a line, and names held by several ids on a line."""
    rows = line_stop_rows.where(F.col("station_name").isNotNull())
    spellings = (rows.groupBy("line", "station_id")
                 .agg(F.array_sort(F.collect_set("station_name")).alias("variants"))
                 .where(F.size("variants") >= 2)
                 .select(F.lit("id_spellings").alias("kind"), "line",
                         F.col("station_id").cast("string").alias("subject"), "variants"))
    shared = (rows.groupBy("line", "station_name")
              .agg(F.array_sort(F.collect_set(F.col("station_id").cast("string"))).alias("variants"))
              .where(F.size("variants") >= 2)
              .select(F.lit("shared_name").alias("kind"), "line",
                      F.col("station_name").alias("subject"), "variants"))
    return spellings.unionByName(shared)


def station_topics(stops: DataFrame) -> DataFrame:
    """Arrival topic of every distinct (stop_id, station_name)."""
    return (stops.select("stop_id", "station_name").distinct()
            .withColumn("topic", station_topic(F.col("station_name"))))


def line_links(stations: DataFrame) -> DataFrame:
    """Directed links between neighbouring stations of each line, both ways."""
    topo = line_topology(stations).where(F.col("station_b").isNotNull())
    forward = topo.select(F.col("station_id").alias("src"), F.col("station_b").alias("dst"))
    backward = topo.select(F.col("station_b").alias("src"), F.col("station_id").alias("dst"))
    return forward.unionByName(backward).where(F.col("src") != F.col("dst")).distinct()


def network_hops(stations: DataFrame, checkpoint=None) -> DataFrame:
    """Fewest links between every ordered pair of connected station ids.

    A breadth-first search from all stations at once that doubles its reach
    each round.  Once every pair within distance L is known (the "ball"
    around each station), joining the pairs at distance exactly L to the
    ball gives every pair at distance L+1 .. 2L exactly: a shortest path to
    such a station passes a station at distance exactly L, from which the
    rest lies inside the ball.  Candidates never undercount, so the minimum
    per pair is its distance once pairs already reached are removed.  The
    number of rounds is about log2 of the network's diameter, and a round's
    work is (stations at distance L) x (ball size) per station, with no
    self-join of a whole group.  A station id on several lines is one node,
    so changing lines costs nothing.  ``checkpoint`` (default: a
    checkpoint in the shared folder) materializes each round.
    """
    cut = checkpoint or checkpointed
    pair = ["from_station_id", "to_station_id"]
    links = line_links(stations)
    reached = cut(links.select(F.col("src").alias("from_station_id"),
                               F.col("dst").alias("to_station_id"), F.lit(1).alias("hops")))
    frontier, radius = reached, 1
    while True:
        ball = reached.select(F.col("from_station_id").alias("_center"),
                              F.col("to_station_id").alias("_to"), F.col("hops").alias("_d"))
        candidates = (frontier.join(ball, frontier["to_station_id"] == ball["_center"])
                      .select("from_station_id", F.col("_to").alias("to_station_id"),
                              (F.col("hops") + F.col("_d")).alias("hops"))
                      .where(F.col("from_station_id") != F.col("to_station_id")))
        new = cut(candidates.groupBy(*pair).agg(F.min("hops").cast("int").alias("hops"))
                  .join(reached.select(*pair), pair, "left_anti"))
        if new.isEmpty():
            break
        reached = cut(reached.unionByName(new))
        radius *= 2
        frontier = new.where(F.col("hops") == radius)
    return reached.select("from_station_id", "to_station_id", F.col("hops").cast("int"))


# Declared limits of the stop table: lengths in characters, and which columns may be null.
STOP_LENGTH_LIMITS = {"direction_id": 1, "stop_name": 70, "station_name": 70,
                      "station_descriptive_name": 200}
STOP_NULLABLE = {"order"}


def stop_constraint_report(stops: DataFrame) -> DataFrame:
    """Rows that break the stop table's key, not-null or length constraints."""
    required = [f.name for f in schemas.STOPS_SCHEMA.fields if f.name not in STOP_NULLABLE]
    return check_constraints(stops, "stop_id", required, STOP_LENGTH_LIMITS)
