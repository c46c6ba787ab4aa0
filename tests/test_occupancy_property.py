"""Platform occupancy as an aggregate equals replaying arrivals one by one."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from eventboard.operators import transit as ops

STATIONS = [1, 2, 3]
arrival = st.tuples(
    st.sampled_from(["red", "blue"]), st.sampled_from(["T1", "T2", "T3"]),
    st.sampled_from(STATIONS + [9]), st.sampled_from(["a", "b", "x", None]),
    st.sampled_from([None] + STATIONS + [9]), st.sampled_from([None, "a", "b"]),
)


def replay(arrivals, known):
    """The board's rules applied in sequence order."""
    platforms = {}
    for _, line, train, station, direction, prev_station, prev_direction in sorted(arrivals):
        if prev_station is not None and prev_direction is not None:
            key = (line, prev_station, "a" if prev_direction == "a" else "b")
            if (line, prev_station) in known:
                platforms[key] = None
        key = (line, station, "a" if direction == "a" else "b")
        if (line, station) in known:
            platforms[key] = train
    return platforms


@settings(max_examples=25, deadline=None)
@given(st.lists(arrival, min_size=1, max_size=30))
def test_occupancy_matches_sequential_replay(spark, rows):
    known = {("red", 1), ("red", 2), ("blue", 2), ("blue", 3)}
    arrivals = [(i,) + r for i, r in enumerate(rows)]
    df = spark.createDataFrame(
        [(i, f"transit.station.arrivals.s{r[2]}", 0, i, r[0], r[1], r[2], r[3], r[4], r[5], "in_service")
         for i, *_ in arrivals for r in [rows[i]]],
        "key_ms long, topic string, kafka_partition int, kafka_offset long, line string, train_id string, "
        "station_id long, direction string, prev_station_id long, prev_direction string, train_status string")
    stations = spark.createDataFrame(sorted(known), "line string, station_id long")
    occupancy = ops.platform_occupancy(ops.known_station_changes(ops.platform_changes(df), stations))
    got = {(r["line"], r["station_id"], r["platform"]): r["train_id"] for r in occupancy.collect()}
    assert got == replay(arrivals, known)
