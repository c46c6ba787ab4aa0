"""Jobs over the stop table: station tables, topology, naming checks and loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventboard.operators import stations as ops
from eventboard.session import checkpointed, new_work_dir
from eventboard.sources import jdbc
from eventboard.sources.tables import read_stops


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (line, station_id) with its current name and order."""
    return ops.station_table(read_stops(spark, data_dir))


def line_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's stops by flag; a stop on two lines appears on both."""
    return ops.line_stops(read_stops(spark, data_dir))


def distinct_line_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's stations once, from the first stop along the line."""
    return ops.distinct_line_stations(ops.line_stops(read_stops(spark, data_dir)))


def line_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each station on its line and its neighbours both ways."""
    return ops.line_topology(ops.station_table(read_stops(spark, data_dir)))


def transfer_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations served by two or more lines."""
    return ops.transfer_stations(ops.station_table(read_stops(spark, data_dir)))


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with several spellings and names shared by several ids, per line."""
    return ops.station_name_conflicts(ops.line_stops(read_stops(spark, data_dir)))


def station_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival topic name of every stop, from its station name."""
    return ops.station_topics(read_stops(spark, data_dir))


def network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest station-to-station links between every connected pair of stations."""
    return ops.network_hops(ops.station_table(read_stops(spark, data_dir)))


def stops_db_load(spark: SparkSession, data_dir: str, url: str | None = None,
                  table: str = "stations") -> DataFrame:
    """Check the stops against the table's declared constraints; load them only if clean.

    Returns the violation report.  With a JDBC ``url`` and an empty report,
    every row is loaded into ``table``, created with its key, types and
    lengths.
    """
    stops = read_stops(spark, data_dir)
    report = checkpointed(ops.stop_constraint_report(stops))
    if url is not None and report.isEmpty():
        jdbc.load_stops(stops, url, table)
    return report


def stops_incremental_fetch(spark: SparkSession, data_dir: str, after: int = 30500,
                            out_dir: str | None = None) -> DataFrame:
    """Stops with stop_id above the last mark, written out; the mark then advances."""
    path = out_dir or new_work_dir(spark, "stops_fetch")
    stops = read_stops(spark, data_dir)
    return jdbc.fetch_increment(spark, stops, "stop_id", path, after)
