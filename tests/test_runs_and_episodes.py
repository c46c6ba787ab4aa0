"""Runs, next events and episodes against sequential models on random rows."""

from __future__ import annotations

from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventboard.operators import episodes, sequences
from eventboard.plans import incidents, trains

rows = st.lists(st.tuples(st.sampled_from(["x", "y"]), st.integers(0, 400), st.sampled_from(["a", "b"])), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(rows)
def test_run_numbers_count_changes_across_buckets(spark, events):
    table = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "key string, at long, value string, id long")
    numbered = sequences.run_numbers(table, ["key"], ["at", "id"], "value", F.floor(F.col("at") / 50), "run")
    want, run, last = {}, defaultdict(int), {}
    for i, (key, at, value) in sorted(enumerate(events), key=lambda e: (e[1][1], e[0])):
        run[key] += last.get(key) != value
        last[key], want[i] = value, run[key]
    assert {r["id"]: r["run"] for r in numbered.collect()} == want


@settings(max_examples=15, deadline=None)
@given(rows, rows)
def test_next_event_is_the_first_at_or_after(spark, points, events):
    events = {(k, at): v for k, at, v in events}
    left = spark.createDataFrame([(*p, i) for i, p in enumerate(points)], "key string, at long, value string, id long")
    right = spark.createDataFrame([(*k, v) for k, v in events.items()], "key string, at long, name string")
    got = {r["id"]: r["next"] and tuple(r["next"]) for r in sequences.next_events(left, right, ["key"], "at", 50).collect()}
    assert got == {i: min(((t, v) for (k, t), v in events.items() if k == key and t >= at), default=None)
                   for i, (key, at, _) in enumerate(points)}


@pytest.mark.parametrize("length", [3, 60])
@settings(max_examples=12, deadline=None)
@given(rows)
def test_episodes_match_a_sequential_model(spark, length, events):
    table = spark.createDataFrame([(*e, i) for i, e in enumerate(events)], "key string, at long, value string, id long")
    opened, want = {}, {}
    for i, (key, at, _) in sorted(enumerate(events), key=lambda e: e[1][1]):
        if key not in opened or at > opened[key] + length:
            opened[key] = at
        want[i] = opened[key]
    assert {r["id"]: r["opened"] for r in episodes.with_opening(table, "key", "at", length).collect()} == want


def test_a_long_chain_of_episodes_is_followed_to_its_end(spark):
    """A busy address: a call every ten minutes for weeks, with no gap of an hour."""
    table = spark.range(3000).select(F.lit("x").alias("key"), (F.col("id") * 10).alias("at"))
    openers = episodes.episode_openers(table, "key", "at", 60)
    assert sorted(r["at"] for r in openers.collect()) == list(range(0, 30_000, 70))


def test_only_moments_close_to_another_are_searched_for_what_follows(spark, monkeypatch):
    """Far-apart moments open episodes at once; the search gets those that follow another within the length."""
    searched = []

    def next_events(points, events, *rest):
        searched.append((points.count(), events.count()))
        return sequences.next_events(points, events, *rest)

    monkeypatch.setattr(episodes, "next_events", next_events)
    times = [-500, -441, -439, *range(0, 10_000, 100), 9_960, 9_961]
    table = spark.createDataFrame([("x", at) for at in times], "key string, at long")
    openers = episodes.episode_openers(table, "key", "at", 60)
    assert sorted(r["at"] for r in openers.collect()) == [-500, -439, *range(0, 10_000, 100), 9_961]
    assert searched == [(4, 4)]


def test_events_without_key_or_time_get_no_episode(spark):
    table = spark.createDataFrame([("x", 5), ("x", 5), ("x", None), ("x", None), (None, 5), (None, 6), ("x", 70)], "key string, at long")
    found = episodes.with_opening(table, "key", "at", 60).collect()
    assert sorted((r["key"], r["at"], r["opened"]) for r in found) == [("x", 5, 5), ("x", 5, 5), ("x", 70, 70)]
    assert episodes.with_opening(table.where("at < 0"), "key", "at", 60).isEmpty()


def test_episodes_keep_every_call_and_lie_apart(spark, small_dir):
    found = incidents.incident_episodes(spark, small_dir).collect()
    calls = incidents.ops.first_deliveries(incidents.call_log(spark, small_dir), ["address", "call_date_time"])
    assert sum(r["calls"] for r in found) == calls.where("address is not null and call_date_time is not null").count()
    starts = defaultdict(list)
    for r in found:
        starts[r["address"]].append(r["started_at"])
    assert all((b - a).total_seconds() > 3600 for times in starts.values() for a, b in zip(sorted(times), sorted(times)[1:]))


def test_successive_trips_alternate_in_direction(spark, small_dir):
    by_train = defaultdict(dict)
    for r in trains.train_trips(spark, small_dir).collect():
        by_train[r["line"], r["train_id"]][r["trip_no"]] = r["direction"]
    for trips in by_train.values():
        assert sorted(trips) == list(range(1, len(trips) + 1))
        assert all(trips[n] != trips[n + 1] for n in range(1, len(trips)))


def test_boardings_sum_to_the_entries_and_agree_with_waits(spark, small_dir):
    boarded = trains.train_boardings(spark, small_dir)
    entries = trains._readings(spark, small_dir).where("line is not null and station_id is not null and entries > 0")
    assert boarded.agg(F.sum("boardings")).first()[0] == entries.agg(F.sum("entries")).first()[0]
    total = lambda df, column: {(r[0], r[1]): r[2] for r in df.groupBy("line", "station_id").agg(F.sum(column)).collect() if r[2]}
    waits = trains.rider_wait_times(spark, small_dir)
    assert total(boarded.where("train_id is not null"), "boardings") == total(waits, F.col("riders") - F.col("unserved"))


def test_forecasts_beat_the_mean_and_ignore_what_comes_later(spark, small_dir):
    until = int(trains.LEARN_UNTIL.timestamp() * 1000)
    seen = trains.sightings(spark, small_dir).where("line is not null and train_id is not null").cache()
    predict = lambda df: {tuple(r[:5]): r["predicted_next_at"] for r in trains.ops.predicted_arrivals(df, until).collect()}
    whole, cut = predict(seen), until + 3 * 86_400_000
    earlier = predict(seen.where(F.col("key_ms") <= cut))
    assert earlier and all(whole[k] == v for k, v in earlier.items())
    assert all(v > k[4] for k, v in whole.items())

    after, runs = defaultdict(list), defaultdict(list)
    for r in seen.collect():
        after[r["line"], r["train_id"]].append((r["key_ms"], r["station_id"], r["direction"]))
    actual = {}
    for (line, train), times in after.items():
        times.sort(key=str)
        for a, b in zip(times, times[1:]):
            actual[line, train, a[1], a[2], a[0]] = b[0]
            if b[0] < until:
                runs[line].append(b[0] - a[0])
    mean = {line: sum(r) / len(r) for line, r in runs.items()}
    pairs = [(abs(v.timestamp() * 1000 - actual[key]), abs(key[4] + mean[key[0]] - actual[key]))
             for k, v in whole.items() if (key := (*k[:4], round(k[4].timestamp() * 1000))) in actual]
    assert len(pairs) > 100 and sum(p[0] for p in pairs) < 0.95 * sum(p[1] for p in pairs)
