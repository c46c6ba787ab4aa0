"""Which types of event tend to follow which at the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def followed_counts(events: DataFrame, key: str, at: str, type_: str, length: int) -> DataFrame:
    """``first_type, next_type, followed``: events of one type that another type follows within ``length``.

    An event counts once for each type that has a later event of its key at most
    ``length`` after it.  Time is cut into steps of ``length``, so what follows an
    event lies in its own step or the next.  Of a type's events only the last in
    the same step and the first in the next can decide: events meet one row per
    type of their key and step, never each other, and are counted before any shuffle.
    """
    step = F.floor(F.col(at) / length)
    events = events.select(key, F.col(at).alias("_at"), F.col(type_).alias("first_type"), step.alias("_step"))
    ends = events.groupBy(key, "_step", F.col("first_type").alias("next_type")).agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
    same = ends.select(key, "_step", "next_type", "_last", F.lit(None).cast("long").alias("_first"))
    following = ends.select(key, (F.col("_step") - 1).alias("_step"), "next_type", F.lit(None).cast("long").alias("_last"), "_first")
    reach = same.unionByName(following).groupBy(key, "_step", "next_type").agg(F.max("_last").alias("_last"), F.min("_first").alias("_first"))
    follows = (F.col("_last") > F.col("_at")) | (F.col("_first") <= F.col("_at") + length)
    return events.join(reach, [key, "_step"]).where(follows).groupBy("first_type", "next_type").agg(F.count("*").alias("followed"))


def follow_rates(events: DataFrame, key: str, at: str, type_: str, length: int) -> DataFrame:
    """How often each type is followed by each other, and how that compares with all events.

    ``share`` is the part of ``first_type`` events that ``next_type`` follows;
    ``lift`` divides it by the same part of all events.  Key, time and type must not be null.
    """
    pairs = followed_counts(events, key, at, type_, length)
    calls = events.groupBy(F.col(type_).alias("first_type")).agg(F.count("*").alias("calls"))
    usual = pairs.groupBy("next_type").agg(F.sum("followed").alias("_followed"))
    total = calls.agg(F.sum("calls")).scalar()
    share = F.col("followed") / F.col("calls")
    return (pairs.join(calls, "first_type").join(usual, "next_type")
            .select("first_type", "next_type", "calls", "followed", share.alias("share"),
                    (share / (F.col("_followed") / total)).alias("lift")))
