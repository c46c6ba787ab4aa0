"""Previous-row lookups over long per-key sequences, split so no key lands in one task.

A window partitioned only by key puts a whole key's sequence in one task; a
busy train or platform can hold a large share of all rows.  Here the
sequence is also cut into buckets of a coarse, order-preserving column (an
hour of event time): the window runs per (key, bucket), and the first row of
each bucket takes its previous values from the last row of the key's
previous non-empty bucket.  That stitch table has one row per (key, bucket),
so it grows with the time span, not with the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def previous_values(df: DataFrame, keys, order, values, bucket: Column, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + v`` for each of ``values``: its value on the previous row of the key.

    Rows are ordered by ``order`` (column names, ascending, nulls first)
    within ``keys`` (null keys form their own group); ``bucket`` must not
    decrease along that order.  The first row of a key gets nulls.
    """
    keys, order, values = list(keys), list(order), list(values)
    df = df.withColumn("_bucket", bucket)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    lagged = df.select("*", F.row_number().over(within).alias("_rn"),
                       *[F.lag(v).over(within).alias(f"_lag_{v}") for v in values])

    order_struct = F.struct(*[F.col(c) for c in order])
    last = df.groupBy(*keys, "_bucket").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), order_struct).alias("_last"))
    along = Window.partitionBy(*keys).orderBy("_bucket")
    carry = last.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                        F.col("_bucket").alias("_k_bucket"),
                        F.lag("_last").over(along).alias("_carry"))

    cond = reduce(lambda a, b: a & b,
                  [lagged[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys]
                  + [lagged["_bucket"].eqNullSafe(carry["_k_bucket"])])
    joined = lagged.join(carry, cond, "left")
    out = [F.col(c) for c in df.columns if c != "_bucket"]
    for v in values:
        out.append(F.when(F.col("_rn") == 1, F.col(f"_carry.{v}"))
                   .otherwise(F.col(f"_lag_{v}")).alias(prefix + v))
    return joined.select(*out)


def run_numbers(df: DataFrame, keys, order, value: str, bucket: Column, name: str) -> DataFrame:
    """Add ``name``: the number, from 1, of the unbroken run of equal ``value`` that each row of a key belongs to.

    Rows are ordered as in :func:`previous_values`.  Runs are counted inside
    each bucket; how many began in earlier buckets, and whether a bucket goes on
    with the run before it, comes from one summary row per (key, bucket).
    """
    keys, order = list(keys), list(order)
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = F.lag(F.struct(value)).over(within)
    marked = df.withColumn("_bucket", bucket).withColumn(
        "_breaks", (before.isNotNull() & ~before[value].eqNullSafe(F.col(value))).cast("long"))
    counted = marked.withColumn("_own", F.sum("_breaks").over(within.rowsBetween(Window.unboundedPreceding, 0)))

    at = F.struct(*order)
    summary = marked.groupBy(*keys, "_bucket").agg(
        F.min_by(F.struct(value), at).alias("_first"), F.max_by(F.struct(value), at).alias("_last"), F.sum("_breaks").alias("_inner"))
    along = Window.partitionBy(*keys).orderBy("_bucket")
    last = F.lag("_last").over(along)
    opened = summary.select("*", (last.isNull() | ~last[value].eqNullSafe(F.col(f"_first.{value}"))).cast("long").alias("_opens"))
    earlier = F.coalesce(F.sum("_inner").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    carry = opened.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.col("_bucket").alias("_k_bucket"),
                          (F.sum("_opens").over(along.rowsBetween(Window.unboundedPreceding, 0)) + earlier).alias("_base"))
    on = reduce(lambda a, b: a & b, [counted[k].eqNullSafe(carry[f"_k_{k}"]) for k in keys] + [counted["_bucket"] == carry["_k_bucket"]])
    return counted.join(carry, on).select(*df.columns, (F.col("_base") + F.col("_own")).alias(name))


def next_events(points: DataFrame, events: DataFrame, keys, time: str, bucket_size: int) -> DataFrame:
    """Add ``next`` to each point: the first event of its key at or after it, as a struct; null when none follows.

    Both sides have ``keys`` (no nulls) and ``time`` (a whole number); an event is
    the only one of its key and time.  Points and events of one key and bucket of
    time are merged in order and read backwards, so no pairs are made.  A point
    after the last event of its bucket takes the first event of a later bucket.
    """
    keys = list(keys)
    event = F.struct(time, *[F.col(c) for c in events.columns if c not in (*keys, time)])
    point = F.struct(*[F.col(c) for c in points.columns if c not in keys])
    rows = (events.select(*keys, F.col(time).alias("_at"), event.alias("_event"))
            .unionByName(points.select(*keys, F.col(time).alias("_at"), point.alias("_point")), allowMissingColumns=True)
            .withColumn("_bucket", F.floor(F.col("_at") / bucket_size)))
    backwards = Window.partitionBy(*keys, "_bucket").orderBy(F.desc("_at"), F.col("_event").isNull())
    within = (rows.withColumn("_next", F.last("_event", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
              .where(F.col("_point").isNotNull()))
    later = Window.partitionBy(*keys).orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = (rows.groupBy(*keys, "_bucket").agg(F.min_by("_event", F.when(F.col("_event").isNotNull(), F.col("_at"))).alias("_first"))
             .select(*keys, "_bucket", F.last("_first", ignorenulls=True).over(later).alias("_carry")))
    return within.join(carry, [*keys, "_bucket"]).select(
        *[F.col(c) if c in keys else F.col(f"_point.{c}").alias(c) for c in points.columns], F.coalesce("_next", "_carry").alias("next"))
