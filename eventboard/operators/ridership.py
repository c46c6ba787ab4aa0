"""Ridership estimates: average daily rides per station spread over the day by an hourly curve."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.functions import calendar as cal

RIDE_COLUMNS = ["avg_weekday_rides", "avg_saturday_rides", "avg_sunday_holiday_rides"]


def seed_by_station(seed: DataFrame) -> DataFrame:
    """One row per station_id of the seed: its rides, null when its distinct rows disagree.

    Exact repeated rows count once.
    """
    distinct_rows = seed.distinct()
    grouped = distinct_rows.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.first(c).alias(f"_{c}") for c in RIDE_COLUMNS])
    return grouped.select("station_id", *[
        F.when(F.col("_rows") == 1, F.col(f"_{c}")).alias(c) for c in RIDE_COLUMNS])


def ridership_profile(stations: DataFrame, seed: DataFrame) -> DataFrame:
    """Weekday, Saturday and Sunday rides of each station, rounded half to even."""
    rides = seed_by_station(seed)
    joined = stations.select("line", "station_id").join(rides, "station_id", "left")
    return joined.select(
        "line", "station_id",
        F.bround("avg_weekday_rides").cast("int").alias("weekday_rides"),
        F.bround("avg_saturday_rides").cast("int").alias("saturday_rides"),
        F.bround("avg_sunday_holiday_rides").cast("int").alias("sunday_rides"))


def seed_conflicts(seed: DataFrame, curve: DataFrame) -> DataFrame:
    """Keys the estimate needs unique: repeated seed station_ids and bad curve hours."""
    seed_rows = seed.groupBy("station_id").agg(F.count(F.lit(1)).alias("rows"))
    seed_distinct = seed.distinct().groupBy("station_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
    repeats = (seed_rows.where(F.col("rows") >= 2).join(seed_distinct, "station_id")
               .select(F.lit("seed_repeat").alias("kind"),
                       F.col("station_id").cast("string").alias("subject"), "rows", "distinct_rows"))
    curve_rows = curve.groupBy("hour").agg(F.count(F.lit(1)).alias("rows"))
    curve_distinct = curve.distinct().groupBy("hour").agg(F.count(F.lit(1)).alias("distinct_rows"))
    hours = (curve_rows.join(curve_distinct, "hour")
             .where((F.col("rows") >= 2) | ~F.col("hour").between(0, 23) | F.col("hour").isNull())
             .select(F.lit("curve_hour").alias("kind"),
                     F.col("hour").cast("string").alias("subject"), "rows", "distinct_rows"))
    return repeats.unionByName(hours)


def curve_by_hour(curve: DataFrame) -> DataFrame:
    """The hourly share of rides for hours 0-23 that have exactly one distinct ratio."""
    return (curve.distinct().groupBy("hour")
            .agg(F.count(F.lit(1)).alias("_n"), F.first("ridership_ratio").alias("_r"))
            .where(F.col("hour").between(0, 23))
            .select("hour", F.when(F.col("_n") == 1, F.col("_r")).alias("ridership_ratio")))


def step_grid(stations: DataFrame, start: str, end: str, step_seconds: int) -> DataFrame:
    """Each station repeated at every step start in [start, end).

    The grid is generated per station row with ``sequence``; no join.
    """
    first = F.to_timestamp(F.lit(start))
    last = F.to_timestamp(F.lit(end)) - F.make_dt_interval(secs=F.lit(1))
    steps = F.sequence(first, last, F.make_dt_interval(secs=F.lit(step_seconds)))
    return stations.select("*", F.explode(steps).alias("step_start"))


def expected_entries(stations: DataFrame, seed: DataFrame, curve: DataFrame,
                     start: str, end: str, step_seconds: int = 300,
                     literal: bool = False) -> DataFrame:
    """Expected turnstile entries per station and time step.

    rides is the day type's average (weekday, Saturday, Sunday) rounded half
    to even; ratio is the curve at the step's UTC hour.  The default formula
    is floor(rides * ratio / steps_per_hour), clamped at 0.  ``literal=True``
    keeps weekday rides every day and divides by the step's length in
    seconds.  Null when the station has no (or disagreeing) seed rows or the
    hour has no curve row.
    """
    rides = seed_by_station(seed)
    grid = step_grid(stations.select("line", "station_id"), start, end, step_seconds)
    grid = (grid.withColumn("_weekday", cal.utc_weekday(F.col("step_start")))
            .withColumn("hour", cal.utc_hour(F.col("step_start"))))
    joined = (grid.join(rides, "station_id", "left")
              .join(curve_by_hour(curve), "hour", "left"))
    if literal:
        day_rides = F.col("avg_weekday_rides")
        divisor = F.lit(float(step_seconds))
    else:
        day_rides = (F.when(F.col("_weekday") == 5, F.col("avg_saturday_rides"))
                     .when(F.col("_weekday") == 6, F.col("avg_sunday_holiday_rides"))
                     .otherwise(F.col("avg_weekday_rides")))
        divisor = F.lit(3600.0 / step_seconds)
    raw = F.floor(F.bround(day_rides) * F.col("ridership_ratio") / divisor)
    # greatest() skips nulls, so keep a null estimate null explicitly.
    clamped = F.when(raw.isNotNull(), F.greatest(raw, F.lit(0)))
    return joined.select("line", "station_id", "step_start",
                         clamped.cast("int").alias("expected_entries"))
