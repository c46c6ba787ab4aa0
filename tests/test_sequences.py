"""Bucketed previous-row lookups equal a plain window over each key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventboard.operators.sequences import previous_values


def test_previous_values_match_a_plain_window(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", None]), rng.choice([1, 2]), rng.randrange(0, 50), i, rng.randrange(100))
            for i in range(400)]
    df = spark.createDataFrame(rows, "k1 string, k2 int, t int, seq int, v int")
    plain = df.select("seq", F.lag("v").over(Window.partitionBy("k1", "k2").orderBy("t", "seq")).alias("want"))
    for bucket in (F.col("t"), F.floor(F.col("t") / 7), F.lit(0)):
        got = previous_values(df, ["k1", "k2"], ["t", "seq"], ["v"], bucket).select("seq", "prev_v")
        joined = got.join(plain, "seq")
        assert joined.count() == len(rows)
        assert joined.where(~F.col("prev_v").eqNullSafe(F.col("want"))).count() == 0
