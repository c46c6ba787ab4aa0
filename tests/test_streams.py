"""Streams return what their batch forms return, and survive a restart."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from eventboard.plans import incidents, stations
from eventboard.streaming import incidents as incident_streams
from tests.compare import normalize


def _same(a, b, columns=None):
    columns = columns or a.columns
    assert normalize(tuple(r[c] for c in columns) for r in a.collect()) == \
        normalize(tuple(r[c] for c in columns) for r in b.collect())


def test_type_counts_stream(spark, small_dir):
    _same(incident_streams.incident_type_counts_stream(spark, small_dir),
          incidents.call_type_counts(spark, small_dir))


def test_described_calls_stream(spark, small_dir):
    _same(incident_streams.described_calls_stream(spark, small_dir),
          incidents.described_calls(spark, small_dir))


def test_dedup_stream_emits_first_deliveries(spark, small_dir):
    stream = incident_streams.dedup_calls_stream(spark, small_dir)
    assert stream.count() == stream.select("crime_id").distinct().count()
    from eventboard.operators.calls import first_deliveries
    batch = first_deliveries(incidents.call_log(spark, small_dir),
                             ["original_crime_type_name", "call_date_time", "disposition"])
    _same(stream, batch)


def _halves(spark, small_dir, table, data):
    """Writes a log's first half as one file of a folder; returns the second half and the file to write it to."""
    log = spark.read.parquet(f"{small_dir}/{table}.parquet")
    cut = log.agg(F.expr("percentile_approx(unix_micros(kafka_ts), 0.5)")).first()[0]
    folder = data / f"{table}.parquet"
    log.where(F.unix_micros("kafka_ts") > cut).coalesce(1).write.parquet(str(folder / "part=1"))
    return log.where(F.unix_micros("kafka_ts") <= cut).coalesce(1), str(folder / "part=2")


def test_hourly_calls_count_a_file_that_is_late_as_a_whole(spark, small_dir, tmp_path):
    # The folder is given as a URI, as on a cluster.
    data, out = tmp_path / "data", str(tmp_path / "out")
    older, later_file = _halves(spark, small_dir, "call_log", data)
    incident_streams.hourly_call_counts_stream(spark, f"file://{data}", out_dir=out).collect()
    older.write.parquet(later_file)
    rows = incident_streams.hourly_call_counts_stream(spark, f"file://{data}", out_dir=out).collect()
    batch = {(r["hour_start"], r["original_crime_type_name"]): r["calls"]
             for r in incidents.hourly_call_counts(spark, f"file://{data}").collect()}
    last = max(r["hour_end"] for r in rows)
    assert {(r["hour_start"], r["original_crime_type_name"]): r["calls"] for r in rows} == {
        k: n for k, n in batch.items() if k[0] < last}


def _split_log(spark, small_dir, table="transit_log"):
    """The earlier and the later half of a log by broker time."""
    log = spark.read.parquet(f"{small_dir}/{table}.parquet")
    cut = log.agg(F.expr("percentile_approx(unix_micros(kafka_ts), 0.5)")).first()[0]
    first = log.where(F.unix_micros("kafka_ts") <= cut)
    second = log.where(F.unix_micros("kafka_ts") > cut)
    return first, second
