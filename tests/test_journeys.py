"""Journeys against a rider-by-rider search over the same sightings."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventboard.functions import tasks
from eventboard.operators.journeys import HOUR_MS, earliest_arrivals
from eventboard.plans import trains, transit

sighted = st.tuples(st.sampled_from(["red", "blue"]), st.sampled_from(["T1", "T/2"]), st.integers(1, 5), st.integers(-3, 40).map(lambda n: n * HOUR_MS // 4))


def search(seen, departure, origin):
    """The first moment at each station, improved until nothing changes."""
    by, changed = {origin: departure}, True
    while changed:
        changed = False
        for line, train, station, at in seen:
            if station in by and at >= by[station]:
                for other_line, other, target, later in seen:
                    if (line, train) == (other_line, other) and later > at and later < by.get(target, float("inf")):
                        by[target], changed = later, True
    return {target: at for target, at in by.items() if target != origin}


@settings(max_examples=25, deadline=None)
@given(st.sets(sighted, min_size=1, max_size=30))
def test_arrivals_match_a_search_per_rider(spark, seen):
    departures = [0, 3 * HOUR_MS]
    table = spark.createDataFrame(sorted(seen), "line string, train_id string, station_id long, key_ms long")
    got = {tuple(r)[:3]: r["arrival"] for r in earliest_arrivals(table, departures).collect()}
    assert got == {(d, s, t): at for d in departures for s in range(1, 6) for t, at in search(seen, d, s).items()}


def test_a_departure_follows_one_summary_a_day(spark, monkeypatch):
    """However often trains are sighted, what a departure has to follow grows with the days and places only."""
    seen = spark.range(20 * 48).selectExpr("'red' line", "concat('T', id % 4) train_id", "id % 5 station_id", f"id div 20 * {HOUR_MS} key_ms")
    follow = tasks.arrivals_of_a_departure

    def counted(moves):
        assert len(moves) <= 2 and all(len(after) == 9 * 9 for after in moves["after"])
        return follow(moves)

    monkeypatch.setattr(tasks, "arrivals_of_a_departure", counted)
    assert earliest_arrivals(seen, [0, 24 * HOUR_MS]).count() == 2 * 5 * 4


def test_departures_must_fit_the_hours(spark):
    with pytest.raises(ValueError):
        earliest_arrivals(spark.createDataFrame([], "line string, train_id string, station_id long, key_ms long"), [0, 5])


def test_journeys_of_a_day_match_one_sweep_over_the_log(spark, small_dir):
    """One rider is followed sighting by sighting from 08:00 to the end of the log."""
    day = dt.date(2026, 3, 3)
    got = {(r["from_station_id"], r["to_station_id"]): r["min_s"] for r in trains.journey_times(spark, small_dir, day, day).collect()}
    known = {(r["line"], r["station_id"]) for r in transit.stations(spark, small_dir).collect()}
    leave = int(dt.datetime(2026, 3, 3, 8, tzinfo=dt.timezone.utc).timestamp() * 1000)
    seen = sorted({(r["key_ms"], r["line"], r["train_id"], r["station_id"]) for r in trains.sightings(spark, small_dir).collect()
                   if r["train_id"] and r["key_ms"] >= leave and (r["line"], r["station_id"]) in known})
    origins = sorted({s for _, s in known})[::10]
    want = {}
    for origin in origins:
        boarded, by = {}, {origin: leave}
        for at, line, train, station in seen:
            if boarded.get((line, train), at) < at:
                by.setdefault(station, at)
            if station in by:
                boarded.setdefault((line, train), at)
        want |= {(origin, s): (at - leave) / 1000 for s, at in by.items() if s != origin}
    assert want and {k: v for k, v in got.items() if k[0] in origins} == want
