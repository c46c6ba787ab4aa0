"""Incident streams: ranked type counts, described calls, first deliveries, hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas
from eventboard.operators import calls as ops
from eventboard.operators.messages import distinct_messages, with_call_fields
from eventboard.operators.ranking import rank_by_count
from eventboard.session import new_work_dir
from eventboard.sources import changelog
from eventboard.sources.logs import stream_log
from eventboard.sources.tables import read_radio_codes, table_path
from eventboard.streaming import runner
from eventboard.streaming.offsets import once

TYPE = ops.TYPE


def with_event_time(calls: DataFrame, column: str = "call_date_time", delay: str = "10 minutes") -> DataFrame:
    """Declare ``column`` as event time with a watermark ``delay``.

    Only operators keyed or windowed by that time can close state or drop
    late rows; an all-time count drops nothing.
    """
    return calls.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, delay)


def _write_ranked(out_dir: str):
    """Add a batch's messages to the counts per type and write the full ranked table."""
    total = lambda rows: rows.groupBy(TYPE).agg(F.sum("count").alias("count"))

    def write(messages: DataFrame, batch_id: int) -> None:
        part = ops.count_by_type(distinct_messages(messages.select(*schemas.MESSAGE_KEY, TYPE)))
        counts = runner.merge_state(part, f"{out_dir}/totals", f"{TYPE} string, count bigint", batch_id, total)
        changelog.write_batch(rank_by_count(counts).select(TYPE, "count", "rank"), f"{out_dir}/counts", batch_id)
    return write


def _write_described(out_dir: str, codes: DataFrame):
    """Append a batch's messages with the description of their disposition."""
    def write(messages: DataFrame, batch_id: int) -> None:
        calls = distinct_messages(messages.select(*schemas.MESSAGE_KEY, "call_date_time", TYPE, "disposition"))
        changelog.write_batch(ops.describe_calls(calls, codes).select("call_date_time", TYPE, "description"), f"{out_dir}/described", batch_id)
    return write


def run_incident_streams(spark: SparkSession, log: DataFrame, codes: DataFrame, out_dir: str,
                         trigger: dict | None = None, state_partitions: int | None = None):
    """Start the ranked count and the described-call streams side by side on one log.

    Returns the two started queries.  Every batch writes the full ranked table
    of types so far (``counts/batch_id=N``) and its own described calls
    (``described/batch_id=N``).  Call time is declared as event time, but an
    all-time count has no time that could close, so late calls are counted.
    """
    calls = with_event_time(with_call_fields(log).select(*schemas.MESSAGE_KEY, "call_date_time", TYPE, "disposition"))
    start = lambda name, write: runner.start(
        calls.writeStream.foreachBatch(once(f"{out_dir}/{name}_offsets", write)), f"{out_dir}/_checkpoints/{name}", trigger,
        state_partitions=state_partitions)
    return start("counts", _write_ranked(out_dir)), start("described", _write_described(out_dir, codes))


def _run_incidents(spark: SparkSession, data_dir: str, out_dir: str | None):
    out = out_dir or new_work_dir(spark, "incident_streams")
    log = stream_log(spark, table_path(data_dir, "call_log"))
    queries = run_incident_streams(spark, log, read_radio_codes(spark, data_dir), out, runner.AVAILABLE_NOW,
                                   state_partitions=runner.one_run_partitions(spark))
    runner.await_all(queries)
    return out


RANKED_SCHEMA = T.StructType([
    T.StructField(TYPE, T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("rank", T.IntegerType()),
])


def latest_ranked_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ranked table of the last finished batch."""
    batches = changelog.read_changelog(spark, f"{out_dir}/counts", RANKED_SCHEMA)
    last = batches.agg(F.max("batch_id").alias("batch_id"))
    return batches.join(last, "batch_id").select(TYPE, "count", "rank")


def incident_type_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run both incident streams over the call log; return the final ranked counts."""
    out = _run_incidents(spark, data_dir, out_dir)
    return latest_ranked_counts(spark, out)


DESCRIBED_SCHEMA = T.StructType([
    T.StructField("call_date_time", T.TimestampType()), T.StructField(TYPE, T.StringType()),
    T.StructField("description", T.StringType()),
])


def described_calls_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run both incident streams over the call log; return every appended described call."""
    out = _run_incidents(spark, data_dir, out_dir)
    return changelog.read_changelog(spark, f"{out}/described", DESCRIBED_SCHEMA).drop("batch_id")


# ------------------------------------------------------------- first deliveries

FIRST_DELIVERY_SCHEMA = T.StructType([
    T.StructField("crime_id", T.StringType()), T.StructField(TYPE, T.StringType()),
    T.StructField("call_date_time", T.TimestampType()), T.StructField("disposition", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()), T.StructField("kafka_offset", T.LongType()),
])


def first_delivery_stream(log: DataFrame) -> DataFrame:
    """Per crime_id: its earliest delivery so far and the micro-batches it was first and last seen in.

    An update-mode aggregate: ``min_by`` keeps the smallest (kafka_ts,
    kafka_partition, kafka_offset, topic); ``current_timestamp()`` is the
    micro-batch's timestamp, which Spark records in the offset log, so a
    retried batch sees the same value.  A crime_id is new in the batch where
    first_seen equals last_seen.
    """
    calls = (with_call_fields(log).where(F.col("crime_id").isNotNull())
             .select("crime_id", TYPE, "call_date_time", "disposition", "kafka_ts",
                     "topic", "kafka_partition", "kafka_offset")
             .withColumn("_batch_ts", F.current_timestamp()))
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic")
    payload = F.struct(TYPE, "call_date_time", "disposition", "kafka_partition", "kafka_offset")
    return (calls.groupBy("crime_id")
            .agg(F.min_by(payload, order).alias("_first"),
                 F.min("_batch_ts").alias("_first_seen"),
                 F.max("_batch_ts").alias("_last_seen")))


def _append_new_ids(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        new = (batch.where(F.col("_first_seen") == F.col("_last_seen"))
               .select("crime_id", "_first.*"))
        new.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
    return write


def run_first_deliveries(log: DataFrame, out_dir: str, trigger: dict | None = None,
                         state_partitions: int | None = None):
    """Start the stream that appends each crime_id once to ``out_dir/calls/batch_id=N``."""
    return runner.start(first_delivery_stream(log).writeStream.outputMode("update")
                        .foreachBatch(_append_new_ids(f"{out_dir}/calls")),
                        f"{out_dir}/_checkpoint", trigger, state_partitions=state_partitions)


def dedup_calls_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """Stream the call log with redeliveries removed; return every emitted call."""
    out = out_dir or new_work_dir(spark, "dedup_calls")
    log = stream_log(spark, table_path(data_dir, "call_log"))
    runner.await_all([run_first_deliveries(log, out, trigger or runner.AVAILABLE_NOW,
                     state_partitions=runner.one_run_partitions(spark))])
    return changelog.read_changelog(spark, f"{out}/calls", FIRST_DELIVERY_SCHEMA).drop("batch_id")


# ------------------------------------------------------------- hourly windows

HOURLY_SCHEMA = T.StructType([
    T.StructField("hour_start", T.TimestampType()), T.StructField("hour_end", T.TimestampType()),
    T.StructField(TYPE, T.StringType()), T.StructField("calls", T.LongType()), T.StructField("latest", T.TimestampType()),
])


def hourly_counts_stream(log: DataFrame) -> DataFrame:
    """Distinct calls per call-time hour and type so far; a late call corrects its hour.

    Each crime_id counts once, with its first delivery read.  Nothing is dropped
    as late, so later files over the same days add to the same hours.
    """
    calls = (with_call_fields(log).where(F.col("crime_id").isNotNull() & F.col("call_date_time").isNotNull())
             .select("crime_id", TYPE, "call_date_time").dropDuplicates(["crime_id"]))
    return (calls.groupBy(F.window("call_date_time", "1 hour"), TYPE)
            .agg(F.count(F.lit(1)).alias("calls"), F.max("call_date_time").alias("latest"))
            .select(F.col("window.start").alias("hour_start"), F.col("window.end").alias("hour_end"),
                    TYPE, "calls", "latest"))


def hourly_call_counts_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Run the hourly count stream over the call log; return the hours that the watermark has passed."""
    out = out_dir or new_work_dir(spark, "hourly_calls")
    counts = hourly_counts_stream(stream_log(spark, table_path(data_dir, "call_log")))
    return runner.run_hourly(spark, counts, out, HOURLY_SCHEMA, ["hour_start", TYPE], trigger).drop("latest")
