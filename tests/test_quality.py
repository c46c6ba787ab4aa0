"""Estimates stay within their error bounds; writes round-trip and reruns are idempotent."""

from __future__ import annotations

import json
import math

import pytest
from pyspark.sql import functions as F

from eventboard.operators import forecast
from eventboard.operators.calls import TYPE
from eventboard.operators.messages import with_call_fields
from eventboard.plans import incidents, ridership, stations, transit
from tests.tables import CALL_LOG_SCHEMA, call_value, ts, write_tables


def test_approx_distinct_addresses_within_bounds(spark, small_dir):
    approx = {r[TYPE]: r["approx_addresses"]
              for r in incidents.approx_distinct_addresses_by_type(spark, small_dir).collect()}
    decoded = with_call_fields(incidents.call_log(spark, small_dir))
    exact = {r[TYPE]: r["n"] for r in decoded.groupBy(TYPE).agg(F.countDistinct("address").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        bound = 2 if n < 20 else 0.1 * n
        assert abs(approx[key] - n) <= bound, (key, approx[key], n)


def test_approx_distinct_trains_within_bounds(spark, small_dir):
    approx = {(r["line"], r["station_id"]): r["approx_trains"]
              for r in transit.approx_distinct_trains_by_station(spark, small_dir).collect()}
    arr = transit.arrivals(spark, small_dir)
    exact = {(r["line"], r["station_id"]): r["n"]
             for r in arr.groupBy("line", "station_id").agg(F.countDistinct("train_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= (2 if n < 20 else 0.1 * n)


def test_delay_percentiles_are_actual_delays_near_their_rank(spark, small_dir):
    got = {r[TYPE]: r for r in incidents.call_delay_percentiles(spark, small_dir).collect()}
    messages = incidents.ops.message_calls(incidents.call_log(spark, small_dir), ["kafka_ts", TYPE, "call_date_time"])
    delays = (messages.where(F.col("call_date_time").isNotNull())
              .select(TYPE, ((F.unix_micros("kafka_ts") - F.unix_micros("call_date_time")) / 1e6).alias("d")))
    by_type = {}
    for r in delays.collect():
        by_type.setdefault(r[TYPE], []).append(r["d"])
    assert got.keys() == by_type.keys()
    for key, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[key]["n"] == n
        for q, col in [(0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")]:
            exact_rank = max(1, math.ceil(q * n))
            value = got[key][col]
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (key, col)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n), (key, col)


def test_published_calls_read_back_as_the_same_fields(spark, small_dir):
    published = incidents.call_publish(spark, small_dir)
    readable_count = incidents.decoded_calls(spark, small_dir).count() - \
        incidents.malformed_calls(spark, small_dir).count()
    assert published.count() == readable_count
    assert published.where(F.col("topic") != "incidents.calls.v2").count() == 0
    sample = published.limit(200).collect()
    for row in sample:
        record = json.loads(row["value"])
        assert len(record) == 14
    fields = incidents.schemas.CALL_FIELDS
    back = with_call_fields(published.select("value")).where("call_readable").select(*fields)
    original = with_call_fields(incidents.ops.split_malformed_calls(incidents.call_log(spark, small_dir))[0]).select(*fields)
    assert back.count() == readable_count
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0


def test_call_table_merge_is_idempotent_and_incremental(spark, small_dir, tmp_path):
    from eventboard.sources.upsert import merge_call_table, read_call_table
    log = incidents.call_log(spark, small_dir)
    cut = log.agg(F.expr("percentile_approx(kafka_offset, 0.5)")).first()[0]
    path = str(tmp_path / "calls")
    merge_call_table(spark, log.where(F.col("kafka_offset") <= cut), path)
    merge_call_table(spark, log, path)
    merged = read_call_table(spark, path)
    once = incidents.call_table_upsert(spark, small_dir, table_dir=str(tmp_path / "once"))
    cols = ["crime_id", TYPE, "call_date_time", "disposition", "address", "deliveries", "last_kafka_ts"]
    assert merged.select(cols).exceptAll(once.select(cols)).count() == 0
    assert once.select(cols).exceptAll(merged.select(cols)).count() == 0
    # Rerunning on the same log changes nothing.
    files = lambda: {p: p.stat().st_mtime_ns for p in (tmp_path / "calls" / "merges").rglob("*.parquet")}
    before = files()
    merge_call_table(spark, log, path)
    assert files() == before
    again = read_call_table(spark, path)
    assert again.select(cols).exceptAll(merged.select(cols)).count() == 0


def test_call_table_merge_that_stopped_can_be_repeated(spark, small_dir, tmp_path):
    from eventboard.sources import upsert
    log, path = incidents.call_log(spark, small_dir), str(tmp_path / "calls")
    cut = log.agg(F.expr("percentile_approx(kafka_offset, 0.95)")).first()[0]
    upsert.merge_call_table(spark, log.where(F.col("kafka_offset") <= cut), path)
    first = {p: p.stat().st_mtime_ns for p in (tmp_path / "calls" / "merges").rglob("*.parquet")}
    # A merge that wrote its rows but not its marks: the folder exists, nothing names it.
    upsert.latest_deliveries(log, upsert.CALL_FIELDS).write.parquet(f"{path}/merges/unnamed")
    upsert.merge_call_table(spark, log, path)
    total = upsert.read_call_table(spark, path).agg(F.sum("deliveries")).first()[0]
    once = incidents.call_table_upsert(spark, small_dir).agg(F.sum("deliveries")).first()[0]
    assert total == once
    assert all(p.stat().st_mtime_ns == t for p, t in first.items())


def test_daily_table_rerun_is_stable(spark, small_dir, tmp_path):
    path = str(tmp_path / "daily")
    first = incidents.daily_call_table(spark, small_dir, table_dir=path).collect()
    second = incidents.daily_call_table(spark, small_dir, table_dir=path).collect()
    assert sorted(map(tuple, first), key=repr) == sorted(map(tuple, second), key=repr)


def test_repeated_radio_code_does_not_count_calls_twice(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {
        "call_log": ([("calls", 0, i, ts("2026-03-01T00:00:00"), call_value(f"c{i}", "Noise", "2026-03-01T10:00:00.000", d))
                      for i, d in enumerate(["HAN", "HAN", "ADV"])], CALL_LOG_SCHEMA),
        "radio_codes": ([("HAN", "Handled"), ("HAN", "Handled"), ("ADV", "Advised")], "disposition_code string, description string")})
    got = {r["description"]: (r["calls"], r["share"]) for r in incidents.disposition_mix_by_type(spark, folder).collect()}
    assert got == {"Handled": (2, 2 / 3), "Advised": (1, 1 / 3)}


def test_object_followed_by_more_text_is_malformed(spark):
    # Made-up payloads.
    values = ['{"crime_id":"x"}}', '{"crime_id":"x"} {"crime_id":"y"}', '{"crime_id":"x"},{"crime_id":"y"}', '{"crime_id":"x"}']
    read = with_call_fields(spark.createDataFrame([(v,) for v in values], "value string"), keep_value=True).collect()
    assert {r["value"] for r in read if r["call_readable"]} == {values[-1]}


def test_incremental_fetch_advances_its_mark(spark, small_dir, tmp_path):
    path = str(tmp_path / "fetch")
    first = stations.stops_incremental_fetch(spark, small_dir, out_dir=path)
    assert first.count() > 0 and first.where(F.col("stop_id") <= 30500).count() == 0
    second = stations.stops_incremental_fetch(spark, small_dir, out_dir=path)
    assert second.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_the_per_cell_mean(spark, data_root, scale):
    small_dir = str(data_root / scale)
    stn = transit.stations(spark, small_dir).select("station_id").distinct()
    actuals = forecast.hourly_actuals(stn, transit.turnstiles(spark, small_dir), transit.weather(spark, small_dir),
                                      ridership.LOG_START, ridership.FORECAST_SPLIT[1]).checkpoint()
    cut = F.to_timestamp(F.lit(ridership.FORECAST_SPLIT[0]))
    train, target = actuals.where(F.col("hour_start") < cut), actuals.where(F.col("hour_start") >= cut)
    predicted = ridership.station_entries_forecast(spark, small_dir)
    assert predicted.count() == target.count() == stn.count() * 7 * 24
    joined = target.join(predicted, ["station_id", "hour_start"])
    mae = joined.agg(F.avg(F.abs(F.col("actual") - F.col("predicted_entries")))).first()[0]
    baseline = forecast.baseline_mae(train, target).first()[0]
    assert mae <= 0.95 * baseline, (mae, baseline)
    totals = joined.agg(F.sum("predicted_entries"), F.sum("actual")).first()
    assert totals[0] >= 0.5 * totals[1]


def test_train_positions_keep_the_newest_message(spark, tmp_path):
    from eventboard.sources.upsert import merge_latest
    schema = "train_id string, line string, key_ms long, topic string, kafka_partition int, kafka_offset long"
    path = str(tmp_path / "positions")
    merge_latest(spark, spark.createDataFrame([("T1", "red", 2000, "t", 0, 5)], schema), path, "train_id",
                 ["key_ms", "topic", "kafka_partition", "kafka_offset"])
    # An older sighting of T1 arrives later; a new train appears.
    table = merge_latest(spark, spark.createDataFrame([("T1", "blue", 1000, "t", 0, 9), ("T2", "green", 1500, "t", 0, 1)],
                                                      schema),
                         path, "train_id", ["key_ms", "topic", "kafka_partition", "kafka_offset"])
    assert sorted((r["train_id"], r["line"]) for r in table.collect()) == [("T1", "red"), ("T2", "green")]


def test_daily_station_table_rerun_replaces_only_its_days(spark, small_dir, tmp_path):
    path = str(tmp_path / "daily_station")
    first = sorted(map(tuple, transit.daily_station_entries_table(spark, small_dir, table_dir=path).collect()),
                   key=repr)
    second = sorted(map(tuple, transit.daily_station_entries_table(spark, small_dir, table_dir=path).collect()),
                    key=repr)
    assert first == second


def test_published_arrivals_route_by_station_slug(spark, small_dir):
    from eventboard.functions.labels import station_slug
    published = transit.publish_arrivals(spark, small_dir)
    stations_df = transit.stations(spark, small_dir)
    slugs = {r["slug"] for r in stations_df.select(station_slug(F.col("station_name")).alias("slug")).collect()}
    rows = published.collect()
    assert rows
    for r in rows[:300]:
        assert r["topic"].startswith("transit.station.arrivals.")
        assert r["topic"][len("transit.station.arrivals."):] in slugs
        assert set(json.loads(r["key"])) == {"timestamp"}
        assert set(json.loads(r["value"])) == {"station_id", "train_id", "direction", "line", "train_status",
                                               "prev_station_id", "prev_direction"}
    known = transit.arrivals(spark, small_dir).join(stations_df.select("line", "station_id"), ["line", "station_id"])
    assert published.count() == known.select("topic", "kafka_partition", "kafka_offset").distinct().count()
