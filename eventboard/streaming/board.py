"""The status board's changelog: which stations changed from day to day, and to what."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.functions import calendar as cal
from eventboard.operators import board as ops
from eventboard.operators import stations as st
from eventboard.operators.messages import distinct_messages, readable_transit
from eventboard.session import checkpointed, child_names, new_work_dir
from eventboard.sources import changelog
from eventboard.sources.logs import read_log, stream_table
from eventboard.sources.tables import read_stops, table_path
from eventboard.streaming import runner

CHANGE_SCHEMA = T.StructType([
    T.StructField("line", T.StringType()), T.StructField("station_id", T.LongType()), T.StructField("station_name", T.StringType()),
    T.StructField("train_a", T.StringType()), T.StructField("train_b", T.StringType()),
    T.StructField("reading_count", T.LongType()), T.StructField("total_entries", T.LongType()),
])
_COLUMNS = ["batch_date", *CHANGE_SCHEMA.names]
_DAILY = f"{ops.FOLDED}, day date"


def _days(spark: SparkSession, folder: str) -> list[dt.date]:
    """Dates that have been cut from the log, in order."""
    return sorted(dt.date.fromisoformat(name.partition("=")[2]) for name in child_names(spark, folder) if name.startswith("day="))


def cut_days(spark: SparkSession, log_path: str, stations: DataFrame, folder: str) -> list[dt.date]:
    """Fold the board writes of every UTC date of broker time that ``folder`` lacks into one file each; return all dates.

    The log is read once, and a file has a row per station at most.  Copies of a
    message carry one broker time, so they meet within a date.
    """
    known = _days(spark, folder)
    messages = readable_transit(read_log(spark, log_path), ["arrival", "turnstile"]).withColumn("day", cal.utc_date(F.col("kafka_ts")))
    if known:
        messages = messages.where(~F.col("day").isin(known))
    daily = ops.folded(ops.board_writes(distinct_messages(messages), stations, "day"), "day").drop("weather")
    daily.repartition("day").write.mode("append").partitionBy("day").parquet(folder)
    return _days(spark, folder)


def _daily_changes(days: list[dt.date], stations: DataFrame, out_dir: str):
    """Fold one more date into the board and write the rows that changed.

    Batch N takes the N-th date, in whatever order the files are read.  It starts
    from what batch N-1 left and replaces only its own output, so a repeated
    batch changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, day = batch.sparkSession, days[batch_id]
        before = runner.state_before(spark, f"{out_dir}/fold", ops.FOLDED, batch_id)
        fold = runner.merge_state(spark.read.schema(ops.FOLDED).parquet(f"{out_dir}/days/day={day}"), f"{out_dir}/fold", ops.FOLDED,
                                  batch_id, lambda rows: ops.folded(rows).coalesce(1))
        rows = ops.board_rows(fold, stations)
        changed = rows if before is None else rows.subtract(ops.board_rows(before, stations))
        changelog.write_batch(changed.coalesce(1), f"{out_dir}/changelog", day, "batch_date")
    return write


def board_changelog_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Stream the transit log day by day into a changelog of the board; return all of it.

    A batch covers one UTC date of broker time, in order, and holds the stations
    whose board row differs from the day before; the first holds every station.
    A late message changes the board on the day it arrives.  Run it again in the
    same folder once more dates are complete, and it goes on from there.
    """
    out, log_path = out_dir or new_work_dir(spark, "board_changelog"), table_path(data_dir, "transit_log")
    stations = checkpointed(st.station_table(read_stops(spark, data_dir)).coalesce(1))
    days = cut_days(spark, log_path, stations, f"{out}/days")
    if days:
        daily = stream_table(spark, f"{out}/days", _DAILY, max_files=1)
        runner.await_all([runner.start(daily.writeStream.foreachBatch(_daily_changes(days, stations, out)), f"{out}/_checkpoint",
                                       trigger or runner.AVAILABLE_NOW, state_partitions=runner.one_run_partitions(spark))])
    return read_board_changes(spark, out)


def read_board_changes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The changelog as it stands: the newest snapshot and later days."""
    return changelog.read_changelog(spark, f"{out_dir}/changelog", CHANGE_SCHEMA, "batch_date", T.DateType()).select(*_COLUMNS)


def board_changelog_compaction(spark: SparkSession, data_dir: str, upto: dt.date = dt.date(2026, 3, 14), out_dir: str | None = None) -> DataFrame:
    """Compact the board's changelog up to a date into one snapshot; return it as readers see it afterwards."""
    out = out_dir or new_work_dir(spark, "board_changelog")
    board_changelog_stream(spark, data_dir, out)
    changelog.compact(spark, f"{out}/changelog", CHANGE_SCHEMA, ops.STATION, upto, "batch_date", T.DateType())
    return read_board_changes(spark, out).withColumn("in_snapshot", F.col("batch_date") <= F.lit(upto))
