"""Typed event tables: what a rerun, a redelivery and a later log change."""

from __future__ import annotations

import json

from eventboard.sources.event_tables import land_events, read_events
from tests.tables import TRANSIT_LOG_SCHEMA, ts

DAY_MS = 86_400_000
NAMES = ["arrivals", "turnstiles", "weather", "quarantine"]


def message(offset, topic, at, value):
    key = None if at is None else json.dumps({"timestamp": at})
    return (topic, 0, offset, ts("2026-03-01T00:00:00"), key, value if isinstance(value, str) else json.dumps(value))


def account(table):
    return {(r["target"], r["event_date"] and r["event_date"].isoformat()): (r["messages"], r["table_rows"]) for r in table.collect()}


def contents(spark, folder):
    return {name: sorted(map(str, read_events(spark, folder, name).collect())) for name in NAMES}


def test_a_later_log_adds_only_its_new_events(spark, tmp_path):
    reading = {"station_id": 1, "line": "red", "entries": 5}
    first = [
        message(0, "transit.turnstiles", DAY_MS, reading),
        message(1, "transit.turnstiles", DAY_MS, {**reading, "station_name": None}),  # a redelivery: missing equals null
        message(1, "transit.turnstiles", DAY_MS, {**reading, "station_name": None}),  # a copy of the row
        message(2, "transit.weather.v1", None, {"temperature": 3, "status": "fog"}),
        message(3, "transit.station.arrivals.x", 2 * DAY_MS, "{broken"),
        message(4, "transit.other", 2 * DAY_MS, {}),
    ]
    log = spark.createDataFrame(first, TRANSIT_LOG_SCHEMA)
    folder = str(tmp_path / "events")
    expected = {("turnstiles", "1970-01-02"): (2, 1), ("weather", None): (1, 1), ("quarantine", "1970-01-03"): (1, 1),
                ("ignored", "1970-01-03"): (1, 0)}
    assert account(land_events(log, folder)) == expected
    before = contents(spark, folder)
    assert account(land_events(log, folder)) == expected
    assert contents(spark, folder) == before
    assert "{broken" in before["quarantine"][0]

    later = spark.createDataFrame([
        message(9, "transit.turnstiles", DAY_MS, reading),
        message(10, "transit.turnstiles", DAY_MS + 1, reading),
        message(11, "transit.station.arrivals.x", 3 * DAY_MS, {"station_id": 1, "train_id": "T1", "line": "red"}),
    ], TRANSIT_LOG_SCHEMA)
    assert account(land_events(later, folder)) == {("turnstiles", "1970-01-02"): (2, 2), ("arrivals", "1970-01-04"): (1, 1)}
    after = contents(spark, folder)
    assert len(after["turnstiles"]) == 2 and after["weather"] == before["weather"]


def test_an_empty_log_lands_nothing(spark, tmp_path):
    assert account(land_events(spark.createDataFrame([], TRANSIT_LOG_SCHEMA), str(tmp_path / "none"))) == {}
