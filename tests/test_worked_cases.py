"""Hand-worked cases: small inputs whose answers are worked out by hand."""

from __future__ import annotations

import json

import pytest

from eventboard import schemas
from eventboard.plans import incidents, ridership, stations, transit
from tests.tables import (CALL_LOG_SCHEMA, STOPS, TRANSIT_LOG_SCHEMA, call_value, stop_row, ts,
                          write_tables)


@pytest.fixture(scope="module")
def incident_dir(spark, tmp_path_factory):
    # Made-up calls for the test: two codes, an unknown code, a redelivery, a late call and junk.
    t = "incidents.calls.v1"
    rows = [
        (t, 0, 0, ts("2024-01-01T12:00:05"), call_value("c1", "Theft", "2024-01-01T12:00:00.000", "AA")),
        (t, 0, 1, ts("2024-01-01T12:30:05"), call_value("c2", "Noise", "2024-01-01T12:30:00.000", "BB")),
        (t, 0, 2, ts("2024-01-01T13:00:05"), call_value("c3", "Theft", "2024-01-01T13:00:00.000", "ZZ")),
        (t, 0, 3, ts("2024-01-01T13:05:00"), call_value("c3", "Theft", "2024-01-01T13:00:00.000", "ZZ")),
        (t, 0, 3, ts("2024-01-01T13:05:00"), call_value("c3", "Theft", "2024-01-01T13:00:00.000", "ZZ")),
        (t, 0, 4, ts("2024-01-01T13:10:00"), call_value("c4", "Theft", "2024-01-01T01:00:00.000", None)),
        (t, 0, 5, ts("2024-01-01T13:20:00"), "{bad"),
    ]
    codes = [("AA", "Advised"), ("BB", "Cited")]
    folder = tmp_path_factory.mktemp("incidents")
    return write_tables(spark, folder, {"call_log": (rows, CALL_LOG_SCHEMA),
                                        "radio_codes": (codes, schemas.RADIO_CODE_SCHEMA)})


def test_type_counts_count_redeliveries_once_per_position(spark, incident_dir):
    got = {r["original_crime_type_name"]: (r["count"], r["rank"])
           for r in incidents.call_type_counts(spark, incident_dir).collect()}
    assert got == {"Theft": (4, 1), "Noise": (1, 2), None: (1, 2)}


def test_described_calls_keep_unmatched_and_malformed(spark, incident_dir):
    rows = incidents.described_calls(spark, incident_dir).collect()
    assert len(rows) == 6
    assert sum(r["description"] is None for r in rows) == 4
    assert sorted(r["description"] for r in rows if r["description"]) == ["Advised", "Cited"]


def test_malformed_split(spark, incident_dir):
    bad = incidents.malformed_calls(spark, incident_dir).collect()
    assert [r["value"] for r in bad] == ["{bad"]
    assert incidents.decoded_calls(spark, incident_dir).count() == 6


def test_first_delivery_counts(spark, incident_dir):
    hourly = {(r["hour_start"].hour, r["original_crime_type_name"]): r["calls"]
              for r in incidents.hourly_call_counts(spark, incident_dir).collect()}
    assert hourly == {(12, "Theft"): 1, (12, "Noise"): 1, (13, "Theft"): 1, (1, "Theft"): 1}
    table = {r["crime_id"]: r["deliveries"] for r in incidents.call_table_upsert(spark, incident_dir).collect()}
    assert table == {"c1": 1, "c2": 1, "c3": 2, "c4": 1}


def test_late_calls(spark, incident_dir):
    late = incidents.late_calls(spark, incident_dir).collect()
    assert [(r["crime_id"], r["delay_seconds"]) for r in late] == [("c4", 12 * 3600 + 600.0)]


# ---------------------------------------------------------------- transit

def _arrival(seq, line, train, station, direction, prev_station=None, prev_direction=None, status="in_service"):
    value = json.dumps({"station_id": station, "train_id": train, "direction": direction, "line": line,
                        "train_status": status, "prev_station_id": prev_station,
                        "prev_direction": prev_direction})
    # Each arrival on its own topic, as the producers route them by station.
    return (f"transit.station.arrivals.s{station}", 0, seq, ts("2024-01-01T00:00:00"),
            json.dumps({"timestamp": 1_700_000_000_000 + seq}), value)


def _turnstile(offset, station, line, entries):
    value = json.dumps({"station_id": station, "station_name": f"S{station}", "line": line, "entries": entries})
    return ("transit.turnstiles", 0, offset, ts("2024-01-01T00:00:00"),
            json.dumps({"timestamp": 1_700_000_000_000 + offset}), value)


def _weather(offset, temperature, status):
    return ("transit.weather.v1", 0, offset, ts("2024-01-01T00:00:00"),
            json.dumps({"timestamp": 1_700_000_000_000 + offset}),
            json.dumps({"temperature": temperature, "status": status}))


BOARD_STOPS = [
    stop_row(1, 1, "Alpha", 0, red=True), stop_row(2, 1, "Alpha", 0, red=True),
    stop_row(3, 2, "Beta/Gama", 1, red=True), stop_row(4, 2, "Beta/Gamma", 1, red=True),
    stop_row(5, 3, "O'Del-Mar St", 2, red=True), stop_row(6, 2, "Beta/Gamma", 0, blue=True),
    stop_row(7, 4, "Omega", 0), stop_row(8, 5, "Both", 3, red=True, green=True),
]
ARRIVALS = [
    _arrival(1, "red", "RL001", 1, "b"),
    _arrival(2, "red", "RL001", 2, "b", 1, "b"),
    _arrival(3, "red", "RL002", 1, "b"),
    _arrival(4, "red", "RL002", 2, "b", 1, "b"),
    _arrival(5, "red", "RL001", 3, "a", 2, "b"),
    _arrival(6, "red", "RL003", 5, "a"),
    _arrival(7, "red", "RL003", 99, "a", 5, "a"),
    _arrival(8, "red", "RL004", 1, "a", 3, None),
    _arrival(9, "blue", "BL001", 2, "x"),
]
TURNSTILES = [_turnstile(0, 1, "red", 3), _turnstile(1, 1, "red", None), _turnstile(2, 2, "red", 4),
              _turnstile(3, 2, "blue", 6), _turnstile(4, 99, "red", 1)]
EXPECTED_BOARD = {
    ("blue", 2): ("Beta/Gamma", "---", "BL001", 2, 10),
    ("red", 1): ("Alpha", "RL004", "---", 2, 3),
    ("red", 2): ("Beta/Gamma", "---", "---", 2, 10),
    ("red", 3): ("O'Del-Mar St", "RL001", "---", 0, 0),
    ("red", 5): ("Both", "---", "---", 0, 0),
}


@pytest.fixture(scope="module")
def transit_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("transit")
    log = ARRIVALS + TURNSTILES + [_weather(0, 41.9, "cloudy"), _weather(1, -3.7, "partly_cloudy")]
    return write_tables(spark, folder, {"transit_log": (log, TRANSIT_LOG_SCHEMA), "stops": (BOARD_STOPS, STOPS)})


def _board_dict(df):
    return {(r["line"], r["station_id"]): (r["station_name"], r["train_a"], r["train_b"],
                                           r["reading_count"], r["total_entries"]) for r in df.collect()}


def test_status_board(spark, transit_dir):
    assert _board_dict(transit.status_board(spark, transit_dir)) == EXPECTED_BOARD


def test_ordered_board_positions(spark, transit_dir):
    rows = transit.ordered_board(spark, transit_dir).orderBy("position").collect()
    assert [(r["line"], r["station_id"], r["position"]) for r in rows] == [
        ("blue", 2, 1), ("red", 1, 2), ("red", 2, 3), ("red", 3, 4), ("red", 5, 5)]


def test_stop_lines(spark, transit_dir):
    by_line = {}
    for r in stations.line_stops(spark, transit_dir).collect():
        by_line.setdefault(r["stop_id"], set()).add(r["line"])
    assert by_line[8] == {"red", "green"}
    assert 7 not in by_line
    table = {(r["line"], r["station_id"]) for r in stations.station_table(spark, transit_dir).collect()}
    assert ("red", 5) in table and ("green", 5) not in table


def test_station_topics_slugs(spark, transit_dir):
    topics = {r["station_name"]: r["topic"] for r in stations.station_topics(spark, transit_dir).collect()}
    assert topics["Beta/Gamma"] == "transit.station.arrivals.beta_and_gamma"
    assert topics["O'Del-Mar St"] == "transit.station.arrivals.odel_mar_st"


def test_weather_label(spark, transit_dir):
    assert transit.weather_label(spark, transit_dir).collect()[0]["label"] == "-3° | Partly Cloudy"


def test_weather_default_label(spark, tmp_path):
    folder = write_tables(spark, tmp_path, {"transit_log": ([], TRANSIT_LOG_SCHEMA)})
    assert transit.weather_label(spark, folder).collect()[0]["label"] == "70° | Sunny"
    assert [tuple(r) for r in transit.current_weather(spark, folder).collect()] == [(70.0, "sunny")]


def test_unknown_station_arrivals(spark, transit_dir):
    rows = transit.unknown_station_arrivals(spark, transit_dir).collect()
    assert sorted((r["line"], r["station_id"]) for r in rows) == [("red", 99)]


# ---------------------------------------------------------------- ridership

@pytest.fixture(scope="module")
def ridership_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("ridership")
    seed = [(1, "Alpha", "01/01/2024", 22811.6, 6901.8, 6233.5, 0)]
    curve = [(h, 0.125) for h in range(24)]
    return write_tables(spark, folder, {
        "stops": ([stop_row(1, 1, "Alpha", 0, red=True)], STOPS),
        "ridership_seed": (seed, schemas.RIDERSHIP_SEED_SCHEMA),
        "ridership_curve": (curve, schemas.RIDERSHIP_CURVE_SCHEMA)})


@pytest.mark.parametrize("day, default, literal", [
    ("2026-03-02", 237, 9), ("2026-03-07", 71, 9), ("2026-03-08", 64, 9)])
def test_expected_entries_formula(spark, ridership_dir, day, default, literal):
    start, end = f"{day}T08:00:00Z", f"{day}T08:05:00Z"
    got = ridership.expected_station_entries(spark, ridership_dir, start, end).collect()
    assert [r["expected_entries"] for r in got] == [default]
    got = ridership.expected_station_entries(spark, ridership_dir, start, end, literal=True).collect()
    assert [r["expected_entries"] for r in got] == [literal]


def test_ridership_profile_rounds_half_to_even(spark, ridership_dir):
    row = ridership.ridership_profile(spark, ridership_dir).collect()[0]
    assert (row["weekday_rides"], row["saturday_rides"], row["sunday_rides"]) == (22812, 6902, 6234)
