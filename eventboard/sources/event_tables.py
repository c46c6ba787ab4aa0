"""Typed tables of transit events by date, which a rerun leaves as they are and a later log adds to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventboard import schemas
from eventboard.functions import calendar as cal
from eventboard.operators.messages import key_millis, transit_kind, with_transit_fields
from eventboard.session import checkpointed, path_exists

DATE = "event_date"
TABLES = {"arrivals": ("arrival", schemas.ARRIVAL_FIELDS), "turnstiles": ("turnstile", schemas.TURNSTILE_FIELDS),
          "weather": ("weather", schemas.WEATHER_FIELDS)}


def append_new(rows: DataFrame, path: str) -> DataFrame:
    """Add the distinct rows that the table at ``path`` lacks; return the table's rows of the dates in ``rows``.

    Nulls are equal.  Only partitions of those dates are read.  A write that was
    cut short is completed by running it again.
    """
    spark, columns = rows.sparkSession, rows.columns
    dates = [r[0] for r in rows.select(DATE).distinct().collect()]  # one value a day
    touched = F.col(DATE).isNull() | F.col(DATE).isin([d for d in dates if d is not None])
    table = lambda: spark.read.schema(rows.schema).parquet(path).where(touched).select(*columns)
    new = rows.subtract(table()) if path_exists(spark, path) else rows.distinct()
    new.hint("rebalance", DATE).write.mode("append").partitionBy(DATE).parquet(path)
    return table()


def land_events(log: DataFrame, folder: str) -> DataFrame:
    """Write the log's events to ``folder`` and account for every message.

    ``arrivals``, ``turnstiles`` and ``weather`` hold one row per event (topic,
    key time and declared fields), however often it was delivered; ``quarantine``
    holds unreadable messages as stored.  Returns, per ``target`` and
    ``event_date``, the messages of this log and the rows its table now holds.
    Messages of other topics are counted as ignored and not written.
    """
    event_date = cal.utc_date(cal.millis_to_timestamp(F.col("key_ms"))).alias(DATE)
    decoded = checkpointed(with_transit_fields(log, keep_value=True).select(
        "*", event_date).withColumn("value", F.when(~F.col("readable"), F.col("value"))))
    target = F.when(~F.col("readable"), "quarantine")
    for name, (kind, _) in TABLES.items():
        target = target.when(F.col("kind") == kind, name)
    other = log.where(transit_kind(F.col("topic")).isNull()).withColumn("key_ms", key_millis(F.col("key")))
    messages = (decoded.select(*schemas.MESSAGE_KEY, target.alias("target"), DATE)
                .unionByName(other.select(*schemas.MESSAGE_KEY, F.lit("ignored").alias("target"), event_date)).distinct())
    counts = messages.select("target", DATE, F.lit(1).alias("messages"), F.lit(0).alias("table_rows"))

    rows = {name: decoded.where(F.col("readable") & (F.col("kind") == kind)).select("topic", "key_ms", *fields, DATE)
            for name, (kind, fields) in TABLES.items()}
    rows["quarantine"] = decoded.where(~F.col("readable")).select(*log.columns, DATE)
    for name, events in rows.items():
        held = append_new(events, f"{folder}/{name}")
        counts = counts.unionByName(held.select(F.lit(name).alias("target"), DATE, F.lit(0).alias("messages"), F.lit(1).alias("table_rows")))
    return (counts.groupBy("target", DATE).agg(F.sum("messages").alias("messages"), F.sum("table_rows").alias("table_rows"))
            .where("messages > 0"))


def read_events(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the tables that :func:`land_events` wrote, empty if it has no rows yet."""
    if name == "quarantine":
        columns = [f"{f.name} {f.dataType.simpleString()}" for f in schemas.LOG_SCHEMA.fields]
    else:
        types = {"integer": "long"}
        columns = ["topic string", "key_ms long", *[f"{f} {types.get(t, t)}" for f, t in TABLES[name][1].items()]]
    return spark.read.schema(", ".join([*columns, f"{DATE} date"])).parquet(f"{folder}/{name}")
