"""Registry-framed Avro messages to and from typed columns.

A framed message is a zero byte, the writer schema's id as a 4-byte
big-endian integer, then the Avro binary record.  Encoding and decoding use
Spark's ``to_avro`` / ``from_avro``, which need the Avro connector on the
classpath; framing uses built-in binary functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def avro_available(spark: SparkSession) -> bool:
    """Whether Spark's Avro connector is on the classpath."""
    try:
        spark.sparkContext._jvm.java.lang.Class.forName("org.apache.spark.sql.avro.CatalystDataToAvro")
        return True
    except Exception:
        return False


def _require(spark: SparkSession) -> None:
    if not avro_available(spark):
        raise RuntimeError("Avro encoding needs Spark's Avro connector (spark-avro) on the classpath")


def frame_header(schema_id: int) -> Column:
    """The 5-byte frame header: a zero byte and the schema id, big-endian."""
    return F.unhex(F.lit(f"00{schema_id:08X}"))


def frame(payload: Column, schema_id: int) -> Column:
    return F.concat(frame_header(schema_id), payload)


def unframe(message: Column) -> Column:
    """The Avro payload of a framed message (bytes after the header)."""
    return F.substring(message, 6, 2 ** 31 - 1)


def frame_schema_id(message: Column) -> Column:
    """The schema id written in a framed message's header."""
    return F.conv(F.hex(F.substring(message, 2, 4)), 16, 10).cast("int")


def encode(spark: SparkSession, df: DataFrame, fields, schema: dict, schema_id: int) -> DataFrame:
    """Typed rows to framed Avro ``value`` bytes, keeping the other columns.

    ``schema`` is the schema registered under ``schema_id``; the order of a
    union's branches is part of the encoding.
    """
    _require(spark)
    from pyspark.sql.avro.functions import to_avro
    record = to_avro(F.struct(*[F.col(f) for f in fields]), json.dumps(schema))
    rest = [c for c in df.columns if c not in fields]
    return df.select(*rest, frame(record, schema_id).alias("value"))


def decode(spark: SparkSession, df: DataFrame, schema: dict, value_col: str = "value") -> DataFrame:
    """Framed Avro messages to typed columns (plus ``schema_id``); unreadable payloads give nulls.

    ``schema`` is the one the messages were written with.
    """
    _require(spark)
    from pyspark.sql.avro.functions import from_avro
    parsed = from_avro(unframe(F.col(value_col)), json.dumps(schema), {"mode": "PERMISSIVE"})
    rest = [c for c in df.columns if c != value_col]
    return df.select(*rest, frame_schema_id(F.col(value_col)).alias("schema_id"), parsed.alias("_r")).select(
        *rest, "schema_id", "_r.*")
