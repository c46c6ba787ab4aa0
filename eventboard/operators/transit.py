"""Operators over decoded transit messages: arrivals, turnstiles and weather.

Order-sensitive operators never rely on delivery order: a message's place in
time is its ``seq`` = (key_ms, topic, kafka_partition, kafka_offset).  The
"last write wins" rules of the board are then plain ``max_by`` aggregates,
which aggregate partially before the shuffle and so absorb hot platforms or
stations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventboard.functions import calendar as cal
from eventboard.functions import labels
from eventboard.operators.messages import distinct_messages, seq_struct
from eventboard.operators.sequences import previous_values

HOUR_MS = 3_600_000

ARRIVAL_COLUMNS = ["station_id", "train_id", "direction", "line", "train_status",
                   "prev_station_id", "prev_direction"]


def platform_changes(arrivals: DataFrame) -> DataFrame:
    """Each arrival as a clear of the platform it left (phase 0) and a set of its new one (phase 1).

    The clear exists only when prev_station_id and prev_direction are both
    present.  Stations are not checked here.
    """
    clear = F.struct(
        F.lit(0).alias("phase"),
        F.col("prev_station_id").alias("_station_id"),
        labels.platform_of(F.col("prev_direction")).alias("platform"),
        F.lit(None).cast("string").alias("_train_id"),
        F.lit(None).cast("string").alias("_train_status"),
        (F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()).alias("_keep"))
    put = F.struct(
        F.lit(1).alias("phase"),
        F.col("station_id").alias("_station_id"),
        labels.platform_of(F.col("direction")).alias("platform"),
        F.col("train_id").alias("_train_id"),
        F.col("train_status").alias("_train_status"),
        F.lit(True).alias("_keep"))
    return (arrivals.select("key_ms", "topic", "kafka_partition", "kafka_offset", "line",
                            F.inline(F.array(clear, put)))
            .where("_keep")
            .select("key_ms", "topic", "kafka_partition", "kafka_offset", "phase", "line",
                    F.col("_station_id").alias("station_id"), "platform",
                    F.col("_train_id").alias("train_id"),
                    F.col("_train_status").alias("train_status")))


def known_station_changes(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """Platform writes whose (line, station_id) is in the station table; each phase separately."""
    return changes.join(stations.select("line", "station_id"), ["line", "station_id"], "left_semi")


def platform_occupancy(changes: DataFrame) -> DataFrame:
    """The last write per (line, station_id, platform), ordered by (seq, phase).

    A clear leaves train_id and train_status null.  Exact repeats of a
    message write the same value at the same position, so they need no
    de-duplication.
    """
    last = F.max_by(F.struct("train_id", "train_status"), seq_struct(F.col("phase")))
    return (changes.groupBy("line", "station_id", "platform").agg(last.alias("_w"))
            .select("line", "station_id", "platform",
                    F.col("_w.train_id").alias("train_id"),
                    F.col("_w.train_status").alias("train_status")))


def previous_stop(arrivals: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Station and direction of each train's sighting just before, by seq.

    The per-train sequence is split into event-time buckets (see
    :mod:`eventboard.operators.sequences`), so a busy train is spread over
    many tasks.
    """
    prev = previous_values(
        arrivals.select("key_ms", "topic", "kafka_partition", "kafka_offset", "line", "train_id",
                        "station_id", "direction"),
        ["line", "train_id"], ["key_ms", "topic", "kafka_partition", "kafka_offset"],
        ["station_id", "direction"], F.floor(F.col("key_ms") / bucket_ms))
    return prev.select("key_ms", "topic", "kafka_partition", "kafka_offset", "line", "train_id",
                       "station_id", "direction",
                       F.col("prev_station_id").alias("derived_prev_station_id"),
                       F.col("prev_direction").alias("derived_prev_direction"))


def turnstile_totals(turnstiles: DataFrame) -> DataFrame:
    """Readings and summed entries per station_id (distinct messages; 0 when no entries)."""
    messages = distinct_messages(turnstiles.select(
        "topic", "kafka_partition", "kafka_offset", "station_id", "entries"))
    return messages.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("total_entries"))


def attach_turnstile_totals(stations: DataFrame, totals: DataFrame) -> DataFrame:
    """Every station with the totals of its station_id (shared across lines); 0 when none."""
    joined = stations.join(totals, "station_id", "left")
    return joined.select(
        *stations.columns,
        F.coalesce("reading_count", F.lit(0)).cast("long").alias("reading_count"),
        F.coalesce("total_entries", F.lit(0)).cast("long").alias("total_entries"))


def status_board(stations: DataFrame, occupancy: DataFrame, totals: DataFrame) -> DataFrame:
    """One row per station: train on platform a and b ('---' if none) and turnstile totals."""
    trains = occupancy.groupBy("line", "station_id").agg(
        F.max(F.when(F.col("platform") == "a", F.col("train_id"))).alias("_a"),
        F.max(F.when(F.col("platform") == "b", F.col("train_id"))).alias("_b"))
    board = stations.join(trains, ["line", "station_id"], "left")
    board = attach_turnstile_totals(board, totals)
    return board.select(
        "line", "station_id", "station_name",
        F.coalesce("_a", F.lit("---")).alias("train_a"),
        F.coalesce("_b", F.lit("---")).alias("train_b"),
        "reading_count", "total_entries", "order")


def current_weather(weather: DataFrame) -> DataFrame:
    """Exactly one row: the reading with the largest seq, or 70.0 / 'sunny' before any.

    A missing field of the latest reading overwrites with null.
    """
    latest = F.max_by(F.struct("temperature", "status"), seq_struct())
    default = F.struct(F.lit(labels.DEFAULT_TEMPERATURE).alias("temperature"),
                       F.lit(labels.DEFAULT_WEATHER_STATUS).alias("status"))
    return (weather.agg(latest.alias("_w"))
            .select(F.coalesce("_w", default).alias("_w"))
            .select(F.col("_w.temperature").cast("double").alias("temperature"),
                    F.col("_w.status").alias("status")))


def sightings(arrivals: DataFrame) -> DataFrame:
    """Distinct (line, train_id, station_id, direction, key_ms) with a key time.

    Redeliveries of a sighting count once; train_status is kept from the
    sighting's largest status text so the result is deterministic.
    """
    timed = arrivals.where(F.col("key_ms").isNotNull())
    return (timed.groupBy("line", "train_id", "station_id", "direction", "key_ms")
            .agg(F.max("train_status").alias("train_status"),
                 F.max((F.col("train_status") == labels.BROKEN_STATUS).cast("int")).alias("_broken")))


def readings(turnstiles: DataFrame) -> DataFrame:
    """Distinct turnstile readings (station_id, station_name, line, entries, key time).

    Redelivered readings count once.
    """
    timed = turnstiles.where(F.col("key_ms").isNotNull())
    return (timed.select("station_id", "station_name", "line", "entries", "key_ms")
            .dropDuplicates(["station_id", "station_name", "line", "entries", "key_ms"])
            .withColumn("key_ts", cal.millis_to_timestamp(F.col("key_ms"))))


def weather_in_force(readings_df: DataFrame, weather: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """As-of join: each reading with the status of the latest weather message at or before it.

    Latest is by (key_ms, topic, kafka_partition, kafka_offset); 'sunny' when
    no weather precedes the reading; null if that message lacks a status.

    Time is cut into buckets.  Inside a bucket, readings and weather are
    merged in time order and each reading takes the last weather before it
    (a running ``last`` over the bucket, never pairs).  A reading whose
    bucket has no earlier weather takes the carry-in: the last weather of the
    closest earlier bucket.  The carry-in table has one row per bucket, so
    its size follows the time span, not the data volume.
    """
    w = (weather.where(F.col("key_ms").isNotNull())
         .select("key_ms", "topic", "kafka_partition", "kafka_offset", "status")
         .withColumn("_bucket", F.floor(F.col("key_ms") / bucket_ms)))
    r = readings_df.withColumn("_bucket", F.floor(F.col("key_ms") / bucket_ms))
    reading_cols = readings_df.columns
    reading_struct = "struct<" + ",".join(
        f"`{f.name}`:{f.dataType.simpleString()}" for f in readings_df.schema.fields) + ">"

    # Readings travel through the union as one struct column, so no join back is needed.
    events = (w.select("_bucket", "key_ms", F.lit(0).alias("_is_reading"), "topic",
                       "kafka_partition", "kafka_offset",
                       F.struct(F.col("status").alias("status")).alias("_w"),
                       F.lit(None).cast(reading_struct).alias("_r"))
              .unionByName(
                  r.select("_bucket", "key_ms", F.lit(1).alias("_is_reading"),
                           F.lit(None).cast("string").alias("topic"),
                           F.lit(None).cast("int").alias("kafka_partition"),
                           F.lit(None).cast("long").alias("kafka_offset"),
                           F.lit(None).cast("struct<status:string>").alias("_w"),
                           F.struct(*reading_cols).alias("_r"))))
    in_time = Window.partitionBy("_bucket").orderBy(
        "key_ms", "_is_reading", "topic", "kafka_partition", "kafka_offset"
    ).rowsBetween(Window.unboundedPreceding, 0)
    within = (events.withColumn("_in", F.last("_w", ignorenulls=True).over(in_time))
              .where(F.col("_is_reading") == 1).select("_bucket", "_r", "_in"))

    last_per_bucket = w.groupBy("_bucket").agg(
        F.max_by(F.struct(F.col("status").alias("status")),
                 F.struct("key_ms", "topic", "kafka_partition", "kafka_offset")).alias("_last"))
    buckets = (r.select("_bucket").distinct()
               .join(last_per_bucket, "_bucket", "full_outer"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    default = F.struct(F.lit(labels.DEFAULT_WEATHER_STATUS).alias("status"))
    return (within.join(carry, "_bucket", "left")
            .select(*[F.col(f"_r.{c}").alias(c) for c in reading_cols],
                    F.coalesce("_in", "_carry", default)["status"].alias("weather_status")))
