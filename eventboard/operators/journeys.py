"""Earliest arrivals of riders who may take any train that was really sighted.

Where a rider can be depends on everything that ran before, so a plain replay
would be one long task.  Instead every stretch of sightings between two
departures, a day at most, is first summed up by itself: who is at this station,
or on this train, when it begins can be at which stations and on which trains by
when.  Stretches are worked out side by side; a departure then follows these
summaries.  A summary is one matrix, whose size depends on the network and not on
the number of messages.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.functions import tasks
from eventboard.session import checkpointed

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS


def earliest_arrivals(sightings: DataFrame, departures: list[int]) -> DataFrame:
    """When riders who leave each station at each of ``departures`` can first be at every other one.

    Takes distinct ``line, train_id, station_id, key_ms`` without nulls, and
    departures in milliseconds, whole hours apart.  Riders board any train sighted at their
    station at that moment or later, leave it at a later sighting, and change
    in no time, also between lines.  Returns ``departure, from_station_id,
    to_station_id, arrival``; pairs that no trains connect have no row.
    """
    first = min(departures)
    if any((d - first) % HOUR_MS for d in departures):
        raise ValueError("departures must lie whole hours apart")
    stretch = math.gcd(DAY_MS, *(d - first for d in departures))
    begin = F.col("key_ms") - F.pmod(F.col("key_ms") - first, F.lit(stretch))
    # Only trains have a slash in their name: the line stands before it.
    placed = sightings.where(F.col("key_ms") >= first).select(
        begin.alias("begin"), (F.col("key_ms") - begin).cast("int").alias("after"),
        F.concat_ws("/", "line", "train_id").alias("train"), F.col("station_id").cast("string").alias("station"))
    # A stretch is much work on few rows, so stretches are not gathered into few tasks.
    dealt = placed.repartition(4 * sightings.sparkSession.sparkContext.defaultParallelism, "begin")
    moves = checkpointed(dealt.groupBy("begin").applyInPandas(
        tasks.moves_of_a_stretch, "begin long, places array<string>, after array<int>"))
    begun = F.filter(F.array(*[F.lit(d).cast("long") for d in departures]), lambda d: d <= F.col("begin"))
    return (moves.withColumn("departure", F.explode(begun)).groupBy("departure")
            .applyInPandas(tasks.arrivals_of_a_departure, "departure long, from_station_id long, to_station_id long, arrival long"))
