"""Ridership jobs: per-station ride profiles, expected entries and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventboard.functions import calendar as cal
from eventboard.operators.forecast import fit_hourly_model, hourly_actuals, predict_hourly
from eventboard.operators import ridership as ops
from eventboard.operators import transit as tops
from eventboard.plans.transit import stations, turnstiles, weather
from eventboard.session import checkpointed
from eventboard.sources.tables import read_ridership_curve, read_ridership_seed

# The week the estimate is compared on, and its step length.
ESTIMATE_WEEK = ("2026-03-02T00:00:00Z", "2026-03-09T00:00:00Z")
STEP_SECONDS = 300


def ridership_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, Saturday and Sunday rides per station, rounded half to even."""
    return ops.ridership_profile(stations(spark, data_dir), read_ridership_seed(spark, data_dir))


def ridership_seed_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated or disagreeing seed rows and curve hours that break the estimate's keys."""
    return ops.seed_conflicts(read_ridership_seed(spark, data_dir), read_ridership_curve(spark, data_dir))


def expected_station_entries(spark: SparkSession, data_dir: str, start: str = ESTIMATE_WEEK[0],
                             end: str = ESTIMATE_WEEK[1], step_seconds: int = STEP_SECONDS,
                             literal: bool = False) -> DataFrame:
    """Expected entries per station and five-minute step over one week."""
    return ops.expected_entries(stations(spark, data_dir), read_ridership_seed(spark, data_dir),
                                read_ridership_curve(spark, data_dir), start, end, step_seconds,
                                literal=literal)


def _hourly_gaps(spark: SparkSession, data_dir: str, start: str, end: str) -> DataFrame:
    """Per line, station and hour: the summed five-minute estimate, the actual entries and the number of readings."""
    expected = expected_station_entries(spark, data_dir, start, end)
    hourly_expected = (expected.groupBy("line", "station_id",
                                        cal.utc_hour_start(F.col("step_start")).alias("hour_start"))
                       .agg(F.sum("expected_entries").alias("_sum"),
                            F.count("expected_entries").alias("_known"),
                            F.count(F.lit(1)).alias("_steps")))
    hourly_expected = hourly_expected.select(
        "line", "station_id", "hour_start",
        F.when(F.col("_known") == F.col("_steps"), F.col("_sum")).cast("long").alias("expected"))
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    readings = tops.readings(turnstiles(spark, data_dir)).where(
        (F.col("key_ts") >= lo) & (F.col("key_ts") < hi))
    actual = (readings.groupBy("line", "station_id",
                               cal.utc_hour_start(F.col("key_ts")).alias("hour_start"))
              .agg(F.sum("entries").alias("actual"), F.count(F.lit(1)).alias("readings")))
    return (hourly_expected.join(actual, ["line", "station_id", "hour_start"], "left")
            .select("line", "station_id", "hour_start", "expected",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("actual", "readings")]))


def entries_vs_expected(spark: SparkSession, data_dir: str, start: str = ESTIMATE_WEEK[0],
                        end: str = ESTIMATE_WEEK[1]) -> DataFrame:
    """Actual hourly entries per line and station against the summed five-minute estimate."""
    return _hourly_gaps(spark, data_dir, start, end).select(
        "line", "station_id", "hour_start", "expected", "actual",
        F.when(F.col("expected") != 0, F.col("actual") / F.col("expected")).alias("ratio"))


def station_turnstile_expected_gap(spark: SparkSession, data_dir: str, start: str = "2026-03-01T00:00:00Z",
                                   end: str = "2026-03-29T00:00:00Z") -> DataFrame:
    """How far each station's hourly entries sit from the estimate, per day type, to flag broken turnstiles.

    Hours without a reading count as hours without entries.  A station whose
    estimate is unknown in any hour has no expected entries, gap or ratio.
    """
    expected, actual = F.col("expected"), F.col("actual")
    gaps = _hourly_gaps(spark, data_dir, start, end).groupBy(
        "line", "station_id", cal.day_type(cal.utc_weekday(F.col("hour_start"))).alias("day_type")).agg(
        F.count(F.lit(1)).alias("hours"), F.count(F.when(F.col("readings") == 0, 1)).alias("silent_hours"),
        F.sum(actual).alias("actual_entries"), F.count(expected).alias("_known"),
        F.sum(expected).alias("_expected"), F.avg(F.abs(actual - expected)).alias("_gap"))
    known = F.col("_known") == F.col("hours")
    return gaps.select("line", "station_id", "day_type", "hours", "silent_hours", "actual_entries",
                       F.when(known, F.col("_expected")).alias("expected_entries"), F.when(known, F.col("_gap")).alias("mean_abs_gap"),
                       F.when(known & (F.col("_expected") != 0), F.col("actual_entries") / F.col("_expected")).alias("ratio"))


# Forecast split: train before, forecast from, to.
FORECAST_SPLIT = ("2026-03-22T00:00:00Z", "2026-03-29T00:00:00Z")
LOG_START = "2026-03-01T00:00:00Z"


def station_entries_forecast(spark: SparkSession, data_dir: str, train_start: str = LOG_START,
                             forecast_start: str = FORECAST_SPLIT[0],
                             forecast_end: str = FORECAST_SPLIT[1]) -> DataFrame:
    """Forecast hourly entries per station for the last week from station, hour, day type and weather."""
    stn = stations(spark, data_dir).select("station_id").distinct()
    # Fitting reads the hourly table several times: materialize it once.
    actuals = checkpointed(hourly_actuals(stn, turnstiles(spark, data_dir), weather(spark, data_dir),
                                          train_start, forecast_end))
    model = fit_hourly_model(actuals.where(F.col("hour_start") < F.to_timestamp(F.lit(forecast_start))))
    target = actuals.where(F.col("hour_start") >= F.to_timestamp(F.lit(forecast_start)))
    return predict_hourly(model, target).select("station_id", "hour_start", "predicted_entries")
