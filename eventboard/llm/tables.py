"""Intermediate tables of iterative jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventboard.session import new_work_dir


def written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder, read back.

    For loops this is better than a checkpoint: the planner keeps what it knows
    of a checkpoint's columns, which doubles with every self-join of a loop.
    """
    path = new_work_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
