"""Train jobs: trips, boardings, waiting times and arrival forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventboard.operators import trains as ops
from eventboard.operators.journeys import earliest_arrivals
from eventboard.operators import transit as transit_ops
from eventboard.plans import transit

LEARN_UNTIL = dt.datetime(2026, 3, 22, tzinfo=dt.timezone.utc)


def sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sightings of trains with an event time; redeliveries count once."""
    seen = transit.arrivals(spark, data_dir).where("key_ms is not null")
    return seen.select("line", "train_id", F.col("station_id").cast("long"), "direction", "key_ms").distinct()


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return transit_ops.readings(transit.turnstiles(spark, data_dir)).withColumn("station_id", F.col("station_id").cast("long"))


def train_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each train's one-way trips along its line: where and when they start and end, for timetable checks.

    Sightings at unknown stations, without a train or with another direction than 'a' or 'b' are ignored.
    """
    known = transit.stations(spark, data_dir).select("line", "station_id")
    valid = sightings(spark, data_dir).where("train_id is not null and direction in ('a', 'b')")
    return ops.trips(valid.join(known, ["line", "station_id"], "left_semi").select("line", "train_id", "station_id", "direction", "key_ms"))


def train_boardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many riders board each train at each stop: all who entered since the train before, to find crowded trains."""
    seen = sightings(spark, data_dir).where("train_id is not null")
    return ops.boardings(_readings(spark, data_dir), seen)


def rider_wait_times(spark: SparkSession, data_dir: str, long_wait_s: int = 600) -> DataFrame:
    """How long riders wait for the next train, per station and hour of day, to show where service is too thin."""
    seen = sightings(spark, data_dir).where("train_id is not null")
    return ops.waits(_readings(spark, data_dir), seen, long_wait_s)


def next_arrival_eta(spark: SparkSession, data_dir: str, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """When each train is expected at its next station, learned from the runs before ``learn_until``."""
    return ops.predicted_arrivals(sightings(spark, data_dir), int(learn_until.timestamp() * 1000))


def journey_times(spark: SparkSession, data_dir: str, first_day: dt.date = dt.date(2026, 3, 1), last_day: dt.date = dt.date(2026, 3, 28),
                  leave_at: dt.time = dt.time(8)) -> DataFrame:
    """How long riders travel between every two stations at the morning peak, waits and changes included.

    They leave at one time (UTC) on every day and take the trains that really ran;
    days without a connection don't count.
    """
    known = transit.stations(spark, data_dir).select("line", "station_id")
    seen = (sightings(spark, data_dir).where("train_id is not null").join(known, ["line", "station_id"], "left_semi")
            .select("line", "train_id", "station_id", "key_ms").distinct())
    days = [first_day + dt.timedelta(n) for n in range((last_day - first_day).days + 1)]
    departures = [int(dt.datetime.combine(day, leave_at, dt.timezone.utc).timestamp() * 1000) for day in days]
    seconds = (F.col("arrival") - F.col("departure")) / 1000.0
    return earliest_arrivals(seen, departures).groupBy("from_station_id", "to_station_id").agg(
        F.count("*").alias("days"), F.min(seconds).alias("min_s"), F.avg(seconds).alias("avg_s"), F.max(seconds).alias("max_s"))
