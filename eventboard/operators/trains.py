"""What trains do over time: one-way trips, riders who board, waits and arrival forecasts.

All take sightings: distinct rows ``line, train_id, station_id, direction, key_ms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.functions import calendar as cal
from eventboard.operators.sequences import next_events, previous_values, run_numbers
from eventboard.operators.transit import HOUR_MS
from eventboard.session import checkpointed

TRAIN = ["line", "train_id"]
STATION = ["line", "station_id"]
ORDER = ["key_ms", "station_id", "direction"]


def trips(sightings: DataFrame) -> DataFrame:
    """One row per unbroken run of a train's sightings in one direction, numbered from 1."""
    runs = run_numbers(sightings, TRAIN, ORDER, "direction", F.floor(F.col("key_ms") / HOUR_MS), "trip_no")
    ends = F.struct(*ORDER)
    return (runs.groupBy(*TRAIN, "trip_no", "direction")
            .agg(F.min(ends).alias("first"), F.max(ends).alias("last"), F.count("*").alias("stops"))
            .select(*TRAIN, "trip_no", "direction", F.col("first.station_id").alias("from_station_id"),
                    F.col("last.station_id").alias("to_station_id"), cal.millis_to_timestamp(F.col("first.key_ms")).alias("started_at"),
                    cal.millis_to_timestamp(F.col("last.key_ms")).alias("ended_at"), "stops",
                    ((F.col("last.key_ms") - F.col("first.key_ms")) / 1000.0).alias("duration_s")))


def riders_with_train(readings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Riders per station and moment, with the ``next`` sighting there at or after it (null if none).

    Riders are the entries of readings above 0; readings and sightings without a
    line or station are left out.  Of several trains at one millisecond, all go
    to the smallest (train_id, direction), null first.
    """
    waiting = (readings.where("line is not null and station_id is not null and entries > 0")
               .groupBy(*STATION, "key_ms").agg(F.sum("entries").alias("riders")))
    first = F.min(F.struct("train_id", "direction")).alias("train")
    trains = sightings.where("line is not null and station_id is not null").groupBy(*STATION, "key_ms").agg(first)
    return next_events(waiting, trains, STATION, "key_ms", HOUR_MS)


def boardings(readings: DataFrame, sightings: DataFrame) -> DataFrame:
    """Riders who board at each sighting; riders whom no train follows count in a row without one."""
    boarded = riders_with_train(readings, sightings).select(
        *STATION, "next.train.train_id", "next.train.direction", F.col("next.key_ms").alias("key_ms"), "riders")
    stops = sightings.where("line is not null and station_id is not null").select(
        *STATION, "train_id", "direction", "key_ms", F.lit(0).cast("long").alias("riders"))
    return (stops.unionByName(boarded).groupBy(*STATION, "train_id", "direction", "key_ms").agg(F.sum("riders").alias("boardings"))
            .select(*STATION, "train_id", "direction", cal.millis_to_timestamp(F.col("key_ms")).alias("arrived_at"), "boardings"))


def waits(readings: DataFrame, sightings: DataFrame, long_wait_s: int = 600) -> DataFrame:
    """How long riders wait for the next train, per station and UTC hour of day; each rider weighs the same."""
    wait_ms = F.col("next.key_ms") - F.col("key_ms")
    served = F.when(F.col("next").isNotNull(), F.col("riders"))
    hour = cal.utc_hour(cal.millis_to_timestamp(F.col("key_ms")))
    return (riders_with_train(readings, sightings).groupBy(*STATION, hour.alias("hour"))
            .agg(F.sum("riders").alias("riders"),
                 F.coalesce(F.sum(F.when(F.col("next").isNull(), F.col("riders"))), F.lit(0)).alias("unserved"),
                 (F.sum(wait_ms * F.col("riders")) / F.sum(served) / 1000.0).alias("avg_wait_s"),
                 F.coalesce(F.sum(F.when(wait_ms > long_wait_s * 1000, F.col("riders"))), F.lit(0)).alias("long_waits")))


def predicted_arrivals(sightings: DataFrame, learn_until_ms: int, default_run_s: int = 600) -> DataFrame:
    """When each train sighted from ``learn_until_ms`` on will be sighted next.

    Trains keep a beat: a run that took longer than usual tends to be followed
    by a shorter one.  The forecast is the line's median run time plus a learned
    share of how far the run just ended was off that beat (whole missed beats
    aside).  Both come from runs that ended before ``learn_until_ms``; a
    forecast uses nothing later than its sighting.  A line without such runs
    takes the median of all lines, or else ``default_run_s``.
    """
    s = sightings.where("line is not null and train_id is not null").select(*TRAIN, "station_id", "direction", "key_ms")
    bucket = F.floor(F.col("key_ms") / HOUR_MS)
    runs = checkpointed(previous_values(s, TRAIN, ORDER, ["key_ms"], bucket)
                        .withColumn("run", F.col("key_ms") - F.col("prev_key_ms")).drop("prev_key_ms"))
    past = F.col("key_ms") < learn_until_ms

    median = F.percentile_approx("run", 0.5, 10_000).cast("double")
    known = runs.where(past & (F.col("run") > 0))
    any_beat = known.agg(median).first()[0] or default_run_s * 1000.0
    timed = runs.join(known.groupBy("line").agg(median.alias("beat")), "line", "left").fillna(any_beat, ["beat"])
    missed = F.greatest(F.round(F.col("run") / F.col("beat")), F.lit(1))
    timed = timed.withColumn("off", F.coalesce(F.col("run") - missed * F.col("beat"), F.lit(0.0)))

    rest = F.col("run") - F.col("beat")
    usual = previous_values(timed.where(past), TRAIN, ORDER, ["off"], bucket).where(F.abs(rest) < F.col("beat") / 2)
    products, squares = usual.agg(F.sum(F.col("prev_off") * rest), F.sum(F.col("prev_off") ** 2)).first()
    # No run is off by more than half a beat, so with a share of one at most every forecast lies ahead.
    share = min(max(products / squares, -1.0), 1.0) if squares else 0.0
    run = F.greatest(F.ceil(F.col("beat") + share * F.col("off")), F.lit(1))
    return timed.where(~past).select(
        *TRAIN, "station_id", "direction", cal.millis_to_timestamp(F.col("key_ms")).alias("arrived_at"),
        cal.millis_to_timestamp(F.col("key_ms") + run).alias("predicted_next_at"))
