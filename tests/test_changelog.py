"""Changelogs: day-by-day board changes, snapshots, and what a stop leaves behind."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.plans import transit
from eventboard.streaming import board
from tests.tables import STOPS, TRANSIT_LOG_SCHEMA, stop_row, ts

STATION_IDS = [1, 2, 3, 4]
FIRST_DAY = dt.datetime(2026, 3, 1, 6, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def messages():
    """Made-up messages of five days: trains, turnstiles, late, repeated and unreadable ones."""
    r, out = random.Random(5), []
    for i in range(400):
        sent = FIRST_DAY + dt.timedelta(minutes=15 * i)
        key = json.dumps({"timestamp": int((sent.timestamp() - (90_000 if i % 17 == 0 else 0)) * 1000)})
        if i % 3:
            station = r.choice([*STATION_IDS, 99])
            value = {"station_id": station, "train_id": f"T{i % 4}", "direction": r.choice("ab"), "line": r.choice(["red", "blue"]),
                     "train_status": "in_service", "prev_station_id": r.choice([None, *STATION_IDS]), "prev_direction": r.choice([None, "a", "b"])}
            row = (f"transit.station.arrivals.s{station}", 0, i, sent, key, json.dumps(value))
        else:
            value = {"station_id": r.choice(STATION_IDS), "station_name": "x", "line": "red", "entries": r.choice([None, 5, 7])}
            row = ("transit.turnstiles", 0, i, sent, key, json.dumps(value) if i % 5 else "{broken")
        out += [row] * (1 + (i % 11 == 0))
    return out


def _folder(spark, path, rows, part):
    if part == 0:
        stops = [stop_row(i, i, f"Stop {i}", i, red=i < 4) for i in STATION_IDS] + [stop_row(10 + i, i, f"Stop {i}", i, blue=True) for i in (2, 4)]
        spark.createDataFrame(stops, STOPS).write.parquet(str(path / "stops.parquet"))
    spark.createDataFrame(rows, TRANSIT_LOG_SCHEMA).repartition(2).write.parquet(str(path / "transit_log.parquet" / f"part={part}"))
    return str(path)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_board_changes_day_by_day_across_a_restart(spark, messages, tmp_path):
    cut = ts("2026-03-03T00:00:00")
    data, out = _folder(spark, tmp_path / "data", [m for m in messages if m[3] < cut], 0), str(tmp_path / "out")
    first = _rows(board.board_changelog_stream(spark, data, out))
    _folder(spark, tmp_path / "data", [m for m in messages if m[3] >= cut], 1)
    changes = _rows(board.board_changelog_stream(spark, data, out))
    assert changes[:len(first)] == first
    assert _rows(board.board_changelog_stream(spark, data, out)) == changes

    # The rows of each day are those of the board over all messages so far that differ from the day before.
    log, before, want = spark.read.parquet(f"{data}/transit_log.parquet"), set(), []
    for day in sorted({m[3].date() for m in messages}):
        until = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
        so_far = tmp_path / f"until-{day}"
        log.where(F.col("kafka_ts") < F.lit(until)).drop("part").write.parquet(str(so_far / "transit_log.parquet"))
        spark.read.parquet(f"{data}/stops.parquet").write.parquet(str(so_far / "stops.parquet"))
        rows = {tuple(r) for r in transit.status_board(spark, str(so_far)).collect()}
        want += [(day, *r) for r in rows - before]
        before = rows
    assert changes == sorted(want)


def test_compaction_keeps_the_last_row_of_every_station(spark, messages, tmp_path):
    data, out = _folder(spark, tmp_path / "data", messages, 0), str(tmp_path / "out")
    changes, upto = _rows(board.board_changelog_stream(spark, data, out)), dt.date(2026, 3, 3)
    compacted = _rows(board.board_changelog_compaction(spark, data, upto, out))
    last = {r[1:3]: r for r in changes if r[0] <= upto}
    assert compacted == sorted([(*r, True) for r in last.values()] + [(*r, False) for r in changes if r[0] > upto])
    assert _rows(board.board_changelog_compaction(spark, data, upto, out)) == compacted
    # Readers no longer open the days that the snapshot stands for.
    files = board.read_board_changes(spark, out).inputFiles()
    assert not [f for f in files if any(f"batch_date={d}" in f for d in ("2026-03-01", "2026-03-02", "2026-03-03"))]
    later = dt.date(2026, 3, 4)
    twice = {r[:-1] for r in _rows(board.board_changelog_compaction(spark, data, later, out))}
    assert twice == {r[:-1] for r in _rows(board.board_changelog_compaction(spark, data, later, str(tmp_path / "once")))}


SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
