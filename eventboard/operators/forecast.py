"""A multiplicative model of hourly turnstile entries, fitted with aggregates.

prediction = scale(bin) * level(station) * profile(hour, day type) * factor(weather)

Each term is a ratio of sums over the training hours, so fitting is a few
grouped aggregations.  The scale is chosen among candidates by the training
mean absolute error, separately for each quantile bin of the model's mean
(one grouped aggregate over bins and candidates): for skewed counts the
error-minimising prediction sits below the mean, and the scales learn how
far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.functions import calendar as cal
from eventboard.operators import transit as tops

# A scale near 0 has the least absolute error on sparse counts but forecasts nothing.
SCALE_CANDIDATES = [round(0.05 * i, 2) for i in range(14, 25)]


def hour_grid(keys: DataFrame, start: str, end: str) -> DataFrame:
    """Every key row at every hour start in [start, end), generated per row (no join)."""
    first = F.to_timestamp(F.lit(start))
    last = F.to_timestamp(F.lit(end)) - F.make_dt_interval(secs=F.lit(1))
    return keys.select("*", F.explode(F.sequence(first, last, F.make_dt_interval(hours=F.lit(1))))
                       .alias("hour_start"))


def hourly_actuals(station_ids: DataFrame, turnstiles: DataFrame, weather: DataFrame,
                   start: str, end: str) -> DataFrame:
    """Entries per (station_id, hour) over [start, end) with features; 0 where no reading."""
    lo, hi = F.to_timestamp(F.lit(start)), F.to_timestamp(F.lit(end))
    readings = (tops.readings(turnstiles)
                .where((F.col("key_ts") >= lo) & (F.col("key_ts") < hi))
                .join(station_ids, "station_id", "left_semi"))
    hourly = (readings.groupBy("station_id", cal.utc_hour_start(F.col("key_ts")).alias("hour_start"))
              .agg(F.coalesce(F.sum("entries"), F.lit(0)).alias("_y")))
    grid = hour_grid(station_ids, start, end)
    hours = hour_grid(station_ids.limit(1).select(), start, end).select(
        "hour_start", (F.unix_micros("hour_start") / 1000).cast("long").alias("key_ms"))
    hour_weather = tops.weather_in_force(hours, weather).select("hour_start", "weather_status")
    weekday = cal.utc_weekday(F.col("hour_start"))
    return (grid.join(hourly, ["station_id", "hour_start"], "left")
            .join(hour_weather, "hour_start", "left")
            .select("station_id", "hour_start",
                    F.coalesce("_y", F.lit(0)).cast("double").alias("actual"),
                    cal.utc_hour(F.col("hour_start")).alias("hour"),
                    cal.day_type(weekday).alias("day_type"),
                    F.coalesce("weather_status", F.lit("unknown")).alias("weather")))


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def _bin(value, edges) -> "F.Column":
    expr = None
    for i, edge in enumerate(edges):
        cond = value < F.lit(edge)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    last = F.lit(len(edges))
    return last if expr is None else expr.otherwise(last)


def fit_hourly_model(train: DataFrame, bins: int = 4) -> dict:
    """Fit level, profile, weather factor and per-bin scales on rows of :func:`hourly_actuals`.

    The scale is calibrated separately for each quantile bin of the model's
    mean, since the error-minimising fraction of the mean differs between
    quiet and busy station-hours.  Bin edges and scales are a few numbers.
    """
    level = train.groupBy("station_id").agg(F.avg("actual").alias("level"))
    with_level = train.join(level, "station_id")
    profile = (with_level.groupBy("hour", "day_type")
               .agg(_ratio(F.sum("actual"), F.sum("level")).alias("profile")))
    with_profile = with_level.join(profile, ["hour", "day_type"])
    factor = (with_profile.groupBy("weather")
              .agg(_ratio(F.sum("actual"), F.sum(F.col("level") * F.col("profile"))).alias("factor")))
    base = (with_profile.join(factor, "weather")
            .select("actual", (F.col("level") * F.col("profile") * F.col("factor")).alias("_m")))
    fractions = [i / bins for i in range(1, bins)]
    quantiles = base.agg(F.percentile_approx("_m", fractions, 10_000)).first()[0] if fractions else None
    # No training rows give no edges: one bin, and a scale of 1 (nothing to predict from).
    edges = list(quantiles) if quantiles else []
    errors = (base.select("actual", "_m", _bin(F.col("_m"), edges).alias("_bin"),
                          F.explode(F.array(*[F.lit(c) for c in SCALE_CANDIDATES])).alias("scale"))
              .groupBy("_bin", "scale")
              .agg(F.avg(F.abs(F.col("actual") - F.col("scale") * F.col("_m"))).alias("mae")))
    best = errors.groupBy("_bin").agg(F.min_by("scale", F.struct("mae", "scale")).alias("scale"))
    scales = {r["_bin"]: float(r["scale"]) for r in best.collect()}
    return {"level": level, "profile": profile, "factor": factor, "edges": edges, "scales": scales}


def predict_hourly(model: dict, rows: DataFrame) -> DataFrame:
    """Add ``predicted_entries`` to rows carrying station_id, hour, day_type and weather."""
    pred = (rows.join(model["level"], "station_id", "left")
            .join(model["profile"], ["hour", "day_type"], "left")
            .join(model["factor"], "weather", "left"))
    mean = (F.coalesce("level", F.lit(0.0)) * F.coalesce("profile", F.lit(0.0))
            * F.coalesce("factor", F.lit(1.0)))
    bin_ = _bin(mean, model["edges"])
    scale = None
    for b, value in sorted(model["scales"].items()):
        scale = (F.when(bin_ == b, F.lit(value)) if scale is None
                 else scale.when(bin_ == b, F.lit(value)))
    scale = F.lit(1.0) if scale is None else scale.otherwise(F.lit(1.0))
    return pred.withColumn("predicted_entries", scale * mean)


def baseline_mae(train: DataFrame, target: DataFrame) -> DataFrame:
    """Mean absolute error of predicting each (station, hour, day type) training mean."""
    means = train.groupBy("station_id", "hour", "day_type").agg(F.avg("actual").alias("_mean"))
    joined = target.join(means, ["station_id", "hour", "day_type"], "left")
    return joined.agg(F.avg(F.abs(F.col("actual") - F.coalesce("_mean", F.lit(0.0)))).alias("mae"))
