"""Incident-call jobs: counts, labels, quality checks and call tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas
from eventboard.functions import calendar as cal
from eventboard.operators import calls as ops
from eventboard.operators import episodes, followers
from eventboard.operators.messages import with_call_fields
from eventboard.operators.ranking import rank_by_count, top_k
from eventboard.session import checkpointed, new_work_dir
from eventboard.sources import sinks
from eventboard.sources.logs import read_log
from eventboard.sources.tables import read_radio_codes, table_path
from eventboard.sources.upsert import merge_call_table, read_call_table

TYPE = ops.TYPE


def call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "call_log"))


def call_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per original crime type, ranked by count (ties share a rank)."""
    messages = ops.message_calls(call_log(spark, data_dir), [TYPE])
    counts = ops.count_by_type(messages)
    return rank_by_count(counts).select(TYPE, "count", "rank")


def decoded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call message parsed into the 14 declared fields, with its log position."""
    return ops.decode_calls(call_log(spark, data_dir))


def malformed_calls(spark: SparkSession, data_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Unreadable call messages, written to a quarantine folder and read back."""
    _, malformed = ops.split_malformed_calls(call_log(spark, data_dir))
    path = quarantine_dir or new_work_dir(spark, "call_quarantine")
    sinks.write_quarantine(malformed, path)
    return spark.read.schema(malformed.schema).parquet(path).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "value")


def described_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every call message labelled with its disposition's description."""
    messages = ops.message_calls(call_log(spark, data_dir),
                                 ["call_date_time", TYPE, "disposition"])
    labelled = ops.describe_calls(messages, read_radio_codes(spark, data_dir))
    return labelled.select("call_date_time", TYPE, "description")


def normalized_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per crime type after trimming blanks and folding case."""
    messages = ops.message_calls(call_log(spark, data_dir), [TYPE])
    return ops.normalized_type_counts(messages)


def late_calls(spark: SparkSession, data_dir: str, delay_seconds: int = 600) -> DataFrame:
    """Messages that reached the log more than ``delay_seconds`` after their call time."""
    messages = ops.message_calls(call_log(spark, data_dir), ["kafka_ts", "crime_id", "call_date_time"])
    delay = cal.seconds_between(F.col("kafka_ts"), F.col("call_date_time"))
    return (messages.where(F.col("call_date_time").isNotNull())
            .withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > delay_seconds)
            .select("topic", "kafka_partition", "kafka_offset", "crime_id",
                    "call_date_time", "kafka_ts", "delay_seconds"))


def call_publish(spark: SparkSession, data_dir: str, topic: str = "incidents.calls.v2",
                 out_dir: str | None = None) -> DataFrame:
    """Readable calls re-published as one JSON message each, every field written."""
    readable = with_call_fields(call_log(spark, data_dir)).where("call_readable")
    calls = ops.distinct_messages(readable.select(*schemas.MESSAGE_KEY, *schemas.CALL_FIELDS))
    messages = sinks.json_messages(calls, topic, schemas.CALL_FIELDS)
    path = out_dir or new_work_dir(spark, "call_publish")
    sinks.write_envelope(messages, path)
    return sinks.read_envelope(spark, path).select("topic", "value")


def _calls(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    return ops.first_deliveries(call_log(spark, data_dir), fields)


def hourly_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls per UTC hour of call time and crime type."""
    calls = _calls(spark, data_dir, [TYPE, "call_date_time"])
    return (calls.where(F.col("call_date_time").isNotNull())
            .groupBy(cal.utc_hour_start(F.col("call_date_time")).alias("hour_start"), TYPE)
            .agg(F.count(F.lit(1)).alias("calls")))


def calls_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls by UTC weekday and hour, with the number of dates behind each cell."""
    calls = _calls(spark, data_dir, ["call_date_time"]).where(F.col("call_date_time").isNotNull())
    ts = F.col("call_date_time")
    per_day = (calls.groupBy(cal.utc_weekday(ts).alias("weekday"), cal.utc_hour(ts).alias("hour"),
                             cal.utc_unix_day(ts).alias("_day"))
               .agg(F.count(F.lit(1)).alias("_n")))
    days_per_weekday = (per_day.select("weekday", "_day").distinct()
                        .groupBy("weekday").agg(F.count(F.lit(1)).alias("days")))
    cells = per_day.groupBy("weekday", "hour").agg(F.sum("_n").cast("long").alias("calls"))
    return (cells.join(days_per_weekday, "weekday")
            .select("weekday", "hour", "calls", "days",
                    (F.col("calls") / F.col("days")).alias("avg_per_day")))


def daily_type_counts_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct calls per UTC day and type, with the trailing seven-day total."""
    calls = _calls(spark, data_dir, [TYPE, "call_date_time"]).where(F.col("call_date_time").isNotNull())
    daily = (calls.groupBy(cal.utc_unix_day(F.col("call_date_time")).alias("_day"), TYPE)
             .agg(F.count(F.lit(1)).alias("calls")))
    # One row per (type, day with calls): the window partition holds days, not calls.
    trailing = Window.partitionBy(TYPE).orderBy("_day").rangeBetween(-6, 0)
    return daily.select(F.date_from_unix_date("_day").alias("day"), TYPE, "calls",
                        F.sum("calls").over(trailing).cast("long").alias("calls_7d"))


def top_call_addresses(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most distinct calls."""
    calls = _calls(spark, data_dir, ["address"]).where(F.col("address").isNotNull())
    per_address = calls.groupBy("address").agg(F.count(F.lit(1)).alias("calls"))
    return top_k(per_address, k, [F.desc("calls"), F.asc("address")]).select("rank", "address", "calls")


def disposition_mix_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crime type, calls per disposition description and their share of the type."""
    calls = _calls(spark, data_dir, [TYPE, "disposition"])
    per_disposition = calls.groupBy(TYPE, "disposition").agg(F.count(F.lit(1)).alias("_n"))
    type_totals = per_disposition.groupBy(TYPE).agg(F.sum("_n").alias("_type_calls"))
    labelled = ops.describe_calls(per_disposition, read_radio_codes(spark, data_dir).distinct())
    mix = labelled.groupBy(TYPE, "description").agg(F.sum("_n").cast("long").alias("calls"))
    joined = mix.join(type_totals, mix[TYPE].eqNullSafe(type_totals[TYPE])).drop(type_totals[TYPE])
    return joined.select(TYPE, "description", "calls",
                         (F.col("calls") / F.col("_type_calls")).alias("share"))


def address_call_bursts(spark: SparkSession, data_dir: str, min_calls: int = 5) -> DataFrame:
    """(address, UTC hour) cells with at least ``min_calls`` distinct calls and their types."""
    calls = (_calls(spark, data_dir, ["address", "call_date_time", TYPE])
             .where(F.col("address").isNotNull() & F.col("call_date_time").isNotNull())
             .withColumn("hour_start", cal.utc_hour_start(F.col("call_date_time"))))
    # Count per type first: the type list of a cell is then bounded by the
    # number of distinct types, however many calls the cell holds.
    per_type = calls.groupBy("address", "hour_start", TYPE).agg(F.count(F.lit(1)).alias("_n"))
    cells = per_type.groupBy("address", "hour_start").agg(
        F.sum("_n").cast("long").alias("calls"),
        F.array_sort(F.collect_list(TYPE)).alias("types"))
    return cells.where(F.col("calls") >= min_calls)


def approx_distinct_addresses_by_type(spark: SparkSession, data_dir: str,
                                      relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct addresses per type (bounded memory per group)."""
    decoded = with_call_fields(call_log(spark, data_dir)).select(TYPE, "address")
    # Exact repeats of a message cannot change a distinct count: no de-duplication.
    return decoded.groupBy(TYPE).agg(
        F.approx_count_distinct("address", relative_sd).alias("approx_addresses"))


def call_delay_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per type, the 50th/90th/99th percentile of publish delay (kafka_ts - call time)."""
    messages = ops.message_calls(call_log(spark, data_dir), ["kafka_ts", TYPE, "call_date_time"])
    delays = (messages.where(F.col("call_date_time").isNotNull())
              .withColumn("_d", cal.seconds_between(F.col("kafka_ts"), F.col("call_date_time"))))
    p = F.percentile_approx("_d", [0.5, 0.9, 0.99], accuracy)
    agg = delays.groupBy(TYPE).agg(F.count(F.lit(1)).alias("n"), p.alias("_p"))
    return agg.select(TYPE, "n", F.col("_p")[0].alias("p50_seconds"),
                      F.col("_p")[1].alias("p90_seconds"), F.col("_p")[2].alias("p99_seconds"))


DAILY_CALL_TABLE_SCHEMA = T.StructType([
    T.StructField("original_crime_type_name", T.StringType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("calls", T.LongType()),
    T.StructField("day", T.DateType()),
])


def daily_call_counts(log: DataFrame) -> DataFrame:
    calls = ops.first_deliveries(log, [TYPE, "disposition", "call_date_time"])
    return (calls.where(F.col("call_date_time").isNotNull())
            .groupBy(cal.utc_date(F.col("call_date_time")).alias("day"), TYPE, "disposition")
            .agg(F.count(F.lit(1)).alias("calls")))


def daily_call_table(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Daily call counts per type and disposition, written partitioned by day and read back."""
    counts = daily_call_counts(call_log(spark, data_dir))
    path = table_dir or new_work_dir(spark, "daily_call_table")
    sinks.overwrite_partitions(counts.select(TYPE, "disposition", "calls", "day"), path, ["day"])
    back = spark.read.schema(DAILY_CALL_TABLE_SCHEMA).parquet(path)
    return back.select("day", TYPE, "disposition", "calls")


def call_table_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the call log into a table keyed by crime_id; the latest delivery wins."""
    path = table_dir or new_work_dir(spark, "call_table")
    merge_call_table(spark, call_log(spark, data_dir), path)
    return read_call_table(spark, path).select(
        "crime_id", TYPE, "call_date_time", "disposition", "address", "deliveries", "last_kafka_ts")


def unmatched_dispositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dispositions of distinct calls that no radio code matches exactly, with near-miss codes.

    ``near_codes`` lists codes equal to the disposition after trimming blanks
    and lower-casing, the usual cause of a missed label.  Null dispositions
    are missing, not unmatched, and are left out.
    """
    calls = _calls(spark, data_dir, ["disposition"]).where(F.col("disposition").isNotNull())
    per_code = calls.groupBy("disposition").agg(F.count(F.lit(1)).alias("calls"))
    codes = ops.radio_codes_by_disposition(read_radio_codes(spark, data_dir)).select("disposition")
    unmatched = per_code.join(codes, "disposition", "left_anti")
    folded = codes.where(F.col("disposition").isNotNull()).select(
        F.col("disposition").alias("near_code"), F.lower(F.trim("disposition")).alias("_fold"))
    near = (unmatched.withColumn("_fold", F.lower(F.trim("disposition")))
            .join(folded, "_fold", "left")
            .groupBy("disposition", "calls")
            .agg(F.array_sort(F.collect_set("near_code")).alias("near_codes")))
    return near.select("disposition", "calls", "near_codes")


def incident_episodes(spark: SparkSession, data_dir: str, minutes: int = 60) -> DataFrame:
    """Calls about one address within an hour of the first, as one episode, so that an incident with many callers counts once.

    Calls are first deliveries; those without an address or call time are left out.
    """
    calls = ops.first_deliveries(call_log(spark, data_dir), ["address", "call_date_time", TYPE]).where(
        "address is not null and call_date_time is not null")
    timed = calls.select("address", F.unix_micros("call_date_time").alias("at"), TYPE)
    grouped = episodes.with_opening(checkpointed(timed), "address", "at", minutes * 60_000_000).groupBy("address", "opened").agg(
        F.max("at").alias("last"), F.count("*").alias("calls"), F.array_sort(F.collect_set(TYPE)).alias("types"))
    return grouped.select("address", F.timestamp_micros("opened").alias("started_at"), F.timestamp_micros("last").alias("last_call_at"),
                          "calls", "types")


def repeat_call_patterns(spark: SparkSession, data_dir: str, hours: int = 24) -> DataFrame:
    """Which crime types tend to follow which at one address within a day, so patrols can return where more trouble is likely.

    Calls are first deliveries; those without an address, call time or type are left out.
    """
    calls = ops.first_deliveries(call_log(spark, data_dir), ["address", "call_date_time", TYPE]).where(
        f"address is not null and call_date_time is not null and {TYPE} is not null")
    timed = calls.select("address", F.unix_micros("call_date_time").alias("at"), F.col(TYPE).alias("type"))
    return followers.follow_rates(checkpointed(timed), "address", "at", "type", hours * 3_600_000_000)
