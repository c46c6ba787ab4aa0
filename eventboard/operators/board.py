"""The status board as one fold: every message becomes its board writes, and writes add up per station.

What a station's folded row holds does not depend on the order of messages, and
two folded rows of a station merge like two messages.  The board can thus be
kept by a streaming aggregate, or by merging each day's writes into a small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventboard.functions import labels

STATION = ["line", "station_id"]
_PLACE = "struct<key_ms:bigint,topic:string,kafka_partition:int,kafka_offset:bigint,phase:int,train_id:string>"
_WEATHER = "struct<key_ms:bigint,topic:string,kafka_partition:int,kafka_offset:bigint,temperature:double,status:string>"
FOLDED = f"line string, station_id bigint, last_a {_PLACE}, last_b {_PLACE}, reading_count bigint, total_entries bigint"


def board_writes(messages: DataFrame, stations: DataFrame, *keep: str) -> DataFrame:
    """Each readable message as the board rows that it writes, with its columns ``keep``.

    An arrival clears the platform that the train left, then sets the one it
    reached; writes to unknown stations are dropped one by one.  A turnstile
    reading counts on every line of its station.  Weather has a row of its own
    without a station.
    """
    place = ("key_ms", "topic", "kafka_partition", "kafka_offset")

    def write(kind, line, station, platform=None, phase=0, train=None, reading=0, entries=None, weather=None):
        at = F.struct(*place, F.lit(phase).alias("phase"), (train if train is not None else F.lit(None)).cast("string").alias("train_id"))
        on = lambda side: (F.when(labels.platform_of(platform) == side, at) if platform is not None else F.lit(None)).cast(_PLACE)
        return F.struct(F.lit(kind).alias("write"), line.cast("string").alias("_line"), station.cast("bigint").alias("station_id"),
                        on("a").alias("last_a"), on("b").alias("last_b"), F.lit(reading).cast("bigint").alias("reading_count"),
                        (entries if entries is not None else F.lit(None)).cast("bigint").alias("total_entries"),
                        (weather if weather is not None else F.lit(None)).cast(_WEATHER).alias("weather"))

    none, has = F.lit(None), lambda c: F.col(c) if c in messages.columns else F.lit(None)
    put = write("platform", F.col("line"), F.col("station_id"), F.col("direction"), 1, F.col("train_id"))
    clear = write("platform", F.col("line"), F.col("prev_station_id"), F.col("prev_direction"))
    reading = write("reading", none, F.col("station_id"), reading=1, entries=F.col("entries"))
    weather = write("weather", none, none, weather=F.struct(*place, has("temperature").alias("temperature"), has("status").alias("status")))
    left = F.col("prev_station_id").isNotNull() & F.col("prev_direction").isNotNull()
    writes = messages.select(*keep, F.inline(
        F.when((F.col("kind") == "arrival") & left, F.array(clear, put)).when(F.col("kind") == "arrival", F.array(put))
        .when(F.col("kind") == "turnstile", F.array(reading)).otherwise(F.array(weather))))
    known = stations.select("station_id", "line")
    return (writes.join(known, "station_id", "left")
            .where((F.col("write") == "weather") | (F.col("_line") == F.col("line")) | ((F.col("write") == "reading") & F.col("line").isNotNull()))
            .drop("_line", "write"))


def folded(writes: DataFrame, *more_keys: str) -> DataFrame:
    """One row per station (and ``more_keys``): its last write per platform and its totals.  Takes writes or folded rows."""
    latest = [F.max("weather").alias("weather")] if "weather" in writes.columns else []
    return writes.groupBy(*more_keys, *STATION).agg(
        F.max("last_a").alias("last_a"), F.max("last_b").alias("last_b"), F.sum("reading_count").alias("reading_count"),
        F.coalesce(F.sum("total_entries"), F.lit(0)).cast("long").alias("total_entries"), *latest)


def board_rows(fold: DataFrame, stations: DataFrame) -> DataFrame:
    """The board: every station with its trains ('---' if none) and turnstile totals."""
    train = lambda side: F.coalesce(F.col(f"last_{side}.train_id"), F.lit("---")).alias(f"train_{side}")
    total = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return stations.join(fold, STATION, "left").select(
        "line", F.col("station_id").cast("long").alias("station_id"), "station_name", train("a"), train("b"),
        total("reading_count"), total("total_entries"))
