"""Keyed tables that grow by merges and never rewrite what is unchanged.

Each merge writes one folder ``merges/<name>`` with the rows it changes, and
then one small marks file that names the folder.  Readers open named folders
only and take each key's latest row, so a merge that stopped half-way leaves
no trace and can be repeated.  After ``COMPACT_AFTER`` merges the table is
written once as a single folder of the next generation.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.operators.calls import TYPE, latest_deliveries
from eventboard.session import checkpointed, path_exists

CALL_FIELDS = [TYPE, "call_date_time", "disposition", "address"]
COMPACT_AFTER = 30

CALL_TABLE_SCHEMA = T.StructType([
    T.StructField("crime_id", T.StringType()),
    T.StructField(TYPE, T.StringType()),
    T.StructField("call_date_time", T.TimestampType()),
    T.StructField("disposition", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("deliveries", T.LongType()),
    T.StructField("last_kafka_ts", T.TimestampType()),
    T.StructField("last_topic", T.StringType()),
    T.StructField("last_kafka_partition", T.IntegerType()),
    T.StructField("last_kafka_offset", T.LongType()),
])
CALL_ORDER = ["last_kafka_ts", "last_kafka_partition", "last_kafka_offset", "last_topic"]

# A merge without log positions has one row with null topic.
MARKS_SCHEMA = "merge string, generation int, topic string, kafka_partition int, max_offset bigint"


def _marks(spark: SparkSession, path: str) -> tuple[DataFrame | None, list[str], int]:
    """Marks of the table's newest generation, the folders they name, and the generation."""
    if not path_exists(spark, f"{path}/_marks"):
        return None, [], 0
    marks = spark.read.schema(MARKS_SCHEMA).parquet(f"{path}/_marks")
    generation = marks.agg(F.max("generation")).first()[0] or 0
    marks = marks.where(F.col("generation") == generation)
    # One name for each merge since the last compaction.
    return marks, [r["merge"] for r in marks.select("merge").distinct().collect()], generation


def _add(path: str, rows: DataFrame, positions: DataFrame, generation: int) -> None:
    """Write changed rows as a new folder, then name it together with the log positions it covers."""
    name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/merges/{name}")
    (positions.select(F.lit(name).alias("merge"), F.lit(generation).cast("int").alias("generation"),
                      "topic", "kafka_partition", "max_offset")
     .coalesce(1).write.mode("append").parquet(f"{path}/_marks"))


def _read(spark: SparkSession, path: str, folders: list[str], schema, key: str, order_cols, added=()) -> DataFrame:
    """Each key's latest row over the named folders; ``added`` columns are summed instead."""
    if not folders:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(*[f"{path}/merges/{name}" for name in folders])
    others = [c for c in rows.columns if c != key and c not in added]
    latest = (rows.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_row"),
                                    *[F.sum(c).alias(f"_{c}") for c in added]))
    return latest.select(*[F.col(key) if c == key else F.col(f"_{c}").alias(c) if c in added else F.col(f"_row.{c}")
                           for c in rows.columns])


def read_call_table(spark: SparkSession, path: str) -> DataFrame:
    """The call table: one row per crime_id, its latest delivery and how many there were."""
    return _read(spark, path, _marks(spark, path)[1], CALL_TABLE_SCHEMA, "crime_id", CALL_ORDER, ["deliveries"])


def merge_call_table(spark: SparkSession, log: DataFrame, path: str) -> None:
    """Merge what ``log`` holds past the marks into the call table at ``path`` (created when absent)."""
    marks, folders, generation = _marks(spark, path)
    new = log
    if marks is not None:
        seen = marks.groupBy("topic", "kafka_partition").agg(F.max("max_offset").alias("max_offset"))
        new = (log.join(seen, ["topic", "kafka_partition"], "left")
               .where(F.col("max_offset").isNull() | (F.col("kafka_offset") > F.col("max_offset")))
               .drop("max_offset"))
    positions = checkpointed(new.groupBy("topic", "kafka_partition").agg(F.max("kafka_offset").alias("max_offset")))
    if positions.isEmpty():
        return
    _add(path, latest_deliveries(new, CALL_FIELDS).select(*CALL_TABLE_SCHEMA.names), positions, generation)
    if len(folders) >= COMPACT_AFTER:
        marks, _, generation = _marks(spark, path)
        _add(path, read_call_table(spark, path), checkpointed(marks), generation + 1)


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, key: str, order_cols) -> DataFrame:
    """Upsert ``updates`` (one row per ``key``) into a Parquet table at ``path``; return the table.

    A row counts only when its ``order_cols`` compare greater than the stored
    ones, so an older message never replaces a newer one.
    """
    _, folders, generation = _marks(spark, path)
    schema = updates.schema
    stored = _read(spark, path, folders, schema, key, order_cols).select(
        F.col(key).alias("_key"), F.struct(*order_cols).alias("_order"))
    changed = checkpointed(updates.join(stored, updates[key] == stored["_key"], "left")
                           .where(F.col("_key").isNull() | (F.struct(*order_cols) > F.col("_order")))
                           .select(*updates.columns))
    if not changed.isEmpty():
        nowhere = spark.range(1).selectExpr("cast(null as string) topic", "cast(null as int) kafka_partition",
                                            "cast(null as bigint) max_offset")
        _add(path, changed, nowhere, generation)
        if len(folders) >= COMPACT_AFTER:
            _add(path, _read(spark, path, _marks(spark, path)[1], schema, key, order_cols), nowhere, generation + 1)
    return _read(spark, path, _marks(spark, path)[1], schema, key, order_cols)
