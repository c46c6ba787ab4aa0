"""Transit jobs: the status board and its parts, message checks and ridership analyses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas
from eventboard.functions import calendar as cal
from eventboard.functions import labels
from eventboard.operators import stations as st
from eventboard.operators import transit as ops
from eventboard.operators.messages import (distinct_messages, key_millis, readable_transit, seq_struct,
                                           with_transit_fields)
from eventboard.operators.ranking import top_k
from eventboard.operators.sequences import previous_values
from eventboard.session import new_work_dir
from eventboard.sources import sinks
from eventboard.sources.event_tables import land_events
from eventboard.sources.logs import read_log
from eventboard.sources.tables import read_stops, table_path
from eventboard.sources.upsert import merge_latest


def transit_log(spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
    return read_log(spark, table_path(data_dir, "transit_log"), **kwargs)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return st.station_table(read_stops(spark, data_dir))


def arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    log = transit_log(spark, data_dir, prefix=schemas.ARRIVAL_TOPIC_PREFIX)
    return readable_transit(log, ["arrival"])


def turnstiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable_transit(transit_log(spark, data_dir, topics=[schemas.TURNSTILE_TOPIC]), ["turnstile"])


def weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return readable_transit(transit_log(spark, data_dir, topics=[schemas.WEATHER_TOPIC]), ["weather"])


# ------------------------------------------------------------- the board

def platform_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each readable arrival message as a platform clear (phase 0) and set (phase 1)."""
    arr = distinct_messages(arrivals(spark, data_dir))
    return ops.platform_changes(arr).withColumn("station_id", F.col("station_id").cast("long"))


def platform_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train now on each platform of each known station."""
    changes = ops.platform_changes(arrivals(spark, data_dir))
    known = ops.known_station_changes(changes, stations(spark, data_dir))
    return ops.platform_occupancy(known)


def turnstile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and summed entries per station_id over the whole log."""
    return ops.turnstile_totals(turnstiles(spark, data_dir))


def station_turnstile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's turnstile totals on every line serving it; zero without readings."""
    board = ops.attach_turnstile_totals(stations(spark, data_dir), turnstile_summary(spark, data_dir))
    return board.select("line", "station_id", "reading_count", "total_entries")


def _board(spark: SparkSession, data_dir: str) -> DataFrame:
    stn = stations(spark, data_dir)
    changes = ops.platform_changes(arrivals(spark, data_dir))
    occupancy = ops.platform_occupancy(ops.known_station_changes(changes, stn))
    return ops.status_board(stn, occupancy, ops.turnstile_totals(turnstiles(spark, data_dir)))


def status_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line and station: train at each platform ('---' if none) and turnstile totals."""
    return _board(spark, data_dir).drop("order")


def ordered_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """The status board in display order with its position.

    The board has one row per station, so numbering it in one ordered window
    is bounded by the network size.
    """
    board = _board(spark, data_dir)
    display = Window.orderBy(F.asc("line"), F.asc_nulls_last("order"), F.asc("station_id"))
    return board.withColumn("position", F.row_number().over(display).cast("int"))


def unknown_station_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable arrivals whose (line, station_id) is not a station."""
    arr = distinct_messages(arrivals(spark, data_dir))
    unknown = arr.join(stations(spark, data_dir).select("line", "station_id"),
                       ["line", "station_id"], "left_anti")
    return unknown.select("key_ms", "topic", "kafka_partition", "kafka_offset", "line",
                          F.col("station_id").cast("long"), "train_id")


def previous_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sighting's previous station and direction, derived from the train's own history."""
    return ops.previous_stop(distinct_messages(arrivals(spark, data_dir)))


def current_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest weather reading, or the default before the first one."""
    return ops.current_weather(weather(spark, data_dir))


def weather_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board's weather label, such as '-3° | Partly Cloudy'."""
    cw = current_weather(spark, data_dir)
    return cw.select(labels.weather_label(F.col("temperature"), F.col("status")).alias("label"))


def route_transit_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable board messages classified by kind, with the line of arrivals."""
    log = transit_log(spark, data_dir)
    msgs = distinct_messages(readable_transit(log).select(
        "topic", "kafka_partition", "kafka_offset", "kind", "line"))
    routed = msgs.select("topic", "kafka_partition", "kafka_offset", "kind",
                         F.when(F.col("kind") == "arrival", F.col("line")).alias("line"))
    return routed.where((F.col("kind") != "arrival") | F.col("line").isin(schemas.LINES))


def malformed_transit_messages(spark: SparkSession, data_dir: str,
                               quarantine_dir: str | None = None) -> DataFrame:
    """Unreadable messages of the board's topics, written to a quarantine folder and read back."""
    decoded = with_transit_fields(transit_log(spark, data_dir), keep_value=True)
    bad = distinct_messages(decoded.where(~F.col("readable")).select(*[f.name for f in schemas.LOG_SCHEMA.fields]))
    path = quarantine_dir or new_work_dir(spark, "transit_quarantine")
    sinks.write_quarantine(bad, path)
    return spark.read.schema(schemas.LOG_SCHEMA).parquet(path)


def transit_event_tables(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Typed tables of arrivals, turnstile readings and weather by event date, with an account of every message."""
    return land_events(transit_log(spark, data_dir), table_dir or new_work_dir(spark, "transit_events"))


def train_status_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted status, its label and the broken-down flag of each arrival."""
    arr = distinct_messages(arrivals(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "train_id", "train_status"))
    status = labels.train_status(F.col("train_status"))
    return arr.select("topic", "kafka_partition", "kafka_offset", "train_id",
                      status.alias("status"), labels.status_label(status).alias("status_label"),
                      labels.is_broken(status).alias("broken"))


def line_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line value seen in arrivals with its display color."""
    lines = arrivals(spark, data_dir).select("line").distinct()
    return lines.select("line", labels.line_color(F.col("line")).alias("color"))


def event_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's millisecond event key, as a timestamp, and its lag behind the broker."""
    log = distinct_messages(transit_log(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "key"))
    key_ms = key_millis(F.col("key"))
    kafka_ms = cal.timestamp_to_millis(F.col("kafka_ts"))
    return log.select("topic", "kafka_partition", "kafka_offset", key_ms.alias("key_ms"),
                      cal.millis_to_timestamp(key_ms).alias("key_ts"),
                      kafka_ms.alias("kafka_ms"), (kafka_ms - key_ms).alias("lag_ms"))


def calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar columns of each turnstile reading's event time (UTC)."""
    t = distinct_messages(turnstiles(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "key_ms")).where(F.col("key_ms").isNotNull())
    ts = cal.millis_to_timestamp(F.col("key_ms"))
    weekday = cal.utc_weekday(ts)
    return t.select("topic", "kafka_partition", "kafka_offset", ts.alias("key_ts"),
                    cal.utc_hour(ts).alias("hour"), weekday.alias("weekday"),
                    cal.day_type(weekday).alias("day_type"),
                    cal.utc_day_start(ts).alias("day_start"),
                    (cal.utc_minute(ts) == 0).alias("top_of_hour"))


def late_transit_messages(spark: SparkSession, data_dir: str, delay_seconds: int = 60) -> DataFrame:
    """Messages that reached the broker more than ``delay_seconds`` after their event time."""
    log = distinct_messages(transit_log(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "key"))
    keyed = log.select("topic", "kafka_partition", "kafka_offset", "kafka_ts",
                       key_millis(F.col("key")).alias("key_ms")).where(F.col("key_ms").isNotNull())
    delay = (F.unix_micros("kafka_ts") - F.col("key_ms") * 1000) / F.lit(1_000_000.0)
    return (keyed.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > delay_seconds)
            .select("topic", "kafka_partition", "kafka_offset", "key_ms", "kafka_ts", "delay_seconds"))


def replay_arrival_topics(spark: SparkSession, data_dir: str,
                          pattern: str = r"transit\.station\.arrivals\..*") -> DataFrame:
    """Every arrival topic, matched by a whole-name pattern, as one log of distinct messages."""
    log = transit_log(spark, data_dir, pattern=pattern)
    return distinct_messages(log)


def busiest_stations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` stations with the most turnstile entries, redeliveries included."""
    t = distinct_messages(turnstiles(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "station_id", "entries"))
    per_station = (t.where(F.col("station_id").isNotNull()).groupBy("station_id")
                   .agg(F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries")))
    return top_k(per_station, k, [F.desc("entries"), F.asc("station_id")]).select(
        "rank", "station_id", "entries")


def publish_arrivals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readable arrivals at known stations, re-published to one topic per station slug."""
    arr = distinct_messages(arrivals(spark, data_dir))
    stn = stations(spark, data_dir).select("line", "station_id", "station_name")
    routed = arr.join(stn, ["line", "station_id"])
    key = F.to_json(F.struct(F.col("key_ms").alias("timestamp")), sinks.JSON_OPTIONS)
    messages = sinks.json_messages(routed, labels.station_topic(F.col("station_name")),
                                   ops.ARRIVAL_COLUMNS, key=key)
    path = out_dir or new_work_dir(spark, "arrivals_published")
    sinks.write_envelope(messages, path)
    return sinks.read_envelope(spark, path)


# ------------------------------------------------------------- sightings

def _sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.sightings(arrivals(spark, data_dir))


def platform_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between successive arrivals at each platform of each known station."""
    s = (_sightings(spark, data_dir)
         .join(stations(spark, data_dir).select("line", "station_id"), ["line", "station_id"], "left_semi")
         .withColumn("platform", labels.platform_of(F.col("direction")))
         .select("line", "station_id", "platform", "key_ms"))
    gaps = previous_values(s, ["line", "station_id", "platform"], ["key_ms"], ["key_ms"],
                           F.floor(F.col("key_ms") / ops.HOUR_MS))
    gap = (F.col("key_ms") - F.col("prev_key_ms")) / F.lit(1000.0)
    agg = gaps.groupBy("line", "station_id", "platform").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.min(gap).alias("min_headway_s"), F.avg(gap).alias("avg_headway_s"),
        F.max(gap).alias("max_headway_s"))
    return agg.where(F.col("arrivals") >= 2)


def segment_run_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time between consecutive stations from successive sightings of a train."""
    s = (_sightings(spark, data_dir).where(F.col("line").isNotNull() & F.col("train_id").isNotNull())
         .select("line", "train_id", "station_id", "direction", "key_ms"))
    runs = (previous_values(s, ["line", "train_id"], ["key_ms", "station_id", "direction"],
                            ["station_id", "key_ms"], F.floor(F.col("key_ms") / ops.HOUR_MS))
            .where(F.col("prev_station_id").isNotNull()
                   & (F.col("prev_station_id") != F.col("station_id"))))
    secs = (F.col("key_ms") - F.col("prev_key_ms")) / F.lit(1000.0)
    return (runs.groupBy("line", F.col("prev_station_id").alias("from_station_id"),
                         F.col("station_id").alias("to_station_id"))
            .agg(F.count(F.lit(1)).alias("runs"), F.avg(secs).alias("avg_run_s"),
                 F.max(secs).alias("max_run_s")))


def broken_down_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains seen broken down, with their first and last broken sighting and last sighting."""
    arr = arrivals(spark, data_dir).where(F.col("key_ms").isNotNull())
    is_broken = F.col("train_status") == labels.BROKEN_STATUS
    keys = ["line", "train_id", "station_id", "direction", "key_ms"]
    broken = (arr.where(is_broken).select(*keys).distinct()
              .groupBy("line", "train_id")
              .agg(F.count(F.lit(1)).alias("broken_sightings"),
                   F.min("key_ms").alias("_first"), F.max("key_ms").alias("_last")))
    seen = arr.groupBy("line", "train_id").agg(F.max("key_ms").alias("_seen"))
    joined = broken.join(seen, (broken["line"].eqNullSafe(seen["line"]))
                         & (broken["train_id"].eqNullSafe(seen["train_id"])), "left")
    return joined.select(broken["line"], broken["train_id"], "broken_sightings",
                         cal.millis_to_timestamp(F.col("_first")).alias("first_broken"),
                         cal.millis_to_timestamp(F.col("_last")).alias("last_broken"),
                         cal.millis_to_timestamp(F.col("_seen")).alias("last_seen"))


def approx_distinct_trains_by_station(spark: SparkSession, data_dir: str,
                                      relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct trains per (line, station_id)."""
    return (arrivals(spark, data_dir).groupBy("line", "station_id")
            .agg(F.approx_count_distinct("train_id", relative_sd).alias("approx_trains")))


# ------------------------------------------------------------- readings

def turnstile_reading_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station_id, how trustworthy its turnstile feed looks.

    Over distinct readable turnstile messages: readings, readings with no
    entries, readings with negative entries, the number of station name
    spellings and the sorted lines reported.
    """
    t = distinct_messages(turnstiles(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "station_id", "station_name", "line", "entries"))
    return t.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("entries").isNull(), 1)).alias("null_entries"),
        F.count(F.when(F.col("entries") < 0, 1)).alias("negative_entries"),
        F.countDistinct("station_name").alias("name_variants"),
        F.array_sort(F.collect_set("line")).alias("lines"))


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.readings(turnstiles(spark, data_dir))


def hourly_station_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and entries per station and UTC hour of event time."""
    r = _readings(spark, data_dir)
    return (r.groupBy("station_id", cal.utc_hour_start(F.col("key_ts")).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries")))


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather readings per UTC hour: count, mean temperature and the last status."""
    w = distinct_messages(weather(spark, data_dir).select(
        "topic", "kafka_partition", "kafka_offset", "key_ms", "temperature", "status"))
    w = w.where(F.col("key_ms").isNotNull())
    hour = cal.utc_hour_start(cal.millis_to_timestamp(F.col("key_ms")))
    return w.groupBy(hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("temperature").alias("avg_temperature"),
        F.max_by("status", seq_struct()).alias("last_status"))


def entries_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and entries by the weather status in force at each reading."""
    # Readings of one millisecond share their weather: an hour then has a fixed number of rows at most.
    summed = _readings(spark, data_dir).groupBy("key_ms").agg(F.count(F.lit(1)).alias("readings"), F.sum("entries").alias("entries"))
    tagged = ops.weather_in_force(summed, weather(spark, data_dir))
    return (tagged.groupBy(F.col("weather_status").alias("status"))
            .agg(F.sum("readings").cast("long").alias("readings"),
                 F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries")))


DAILY_STATION_TABLE_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("readings", T.LongType()),
    T.StructField("entries", T.LongType()),
    T.StructField("day", T.DateType()),
])


def daily_station_entries_table(spark: SparkSession, data_dir: str,
                                table_dir: str | None = None) -> DataFrame:
    """Daily readings and entries per line and station, written partitioned by day and read back."""
    r = _readings(spark, data_dir)
    daily = (r.groupBy(cal.utc_date(F.col("key_ts")).alias("day"), "line", "station_id")
             .agg(F.count(F.lit(1)).alias("readings"),
                  F.coalesce(F.sum("entries"), F.lit(0)).cast("long").alias("entries")))
    path = table_dir or new_work_dir(spark, "daily_station_entries")
    sinks.overwrite_partitions(daily.select("line", "station_id", "readings", "entries", "day"),
                               path, ["day"])
    back = spark.read.schema(DAILY_STATION_TABLE_SCHEMA).parquet(path)
    return back.select("day", "line", "station_id", "readings", "entries")


def train_positions(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Each train's latest position and status, upserted into a table keyed by train_id."""
    arr = arrivals(spark, data_dir).where(F.col("train_id").isNotNull())
    latest = (arr.groupBy("train_id")
              .agg(F.max_by(F.struct("line", "station_id", "direction", "train_status", "key_ms",
                                     "topic", "kafka_partition", "kafka_offset"),
                            seq_struct()).alias("_w"))
              .select("train_id", "_w.*"))
    path = table_dir or new_work_dir(spark, "train_positions")
    table = merge_latest(spark, latest, path, "train_id",
                         ["key_ms", "topic", "kafka_partition", "kafka_offset"])
    return table.select("train_id", "line", F.col("station_id").cast("long"), "direction",
                        "train_status", cal.millis_to_timestamp(F.col("key_ms")).alias("seen_at"))
