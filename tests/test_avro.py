"""Registry framing of Avro messages; the codec round trip needs the Avro connector."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventboard.sources import avro

READING_SCHEMA = {
    "type": "record", "name": "reading",
    "fields": [{"name": "station_id", "type": "int"}, {"name": "station_name", "type": "string"},
               {"name": "line", "type": "string"}, {"name": "entries", "type": ["int", "null"]}],
}


def test_frame_header_and_schema_id(spark):
    df = spark.createDataFrame([(b"\x02ab",)], "payload binary")
    framed = df.select(avro.frame(F.col("payload"), 258).alias("m"))
    row = framed.select("m", avro.frame_schema_id(F.col("m")).alias("id"),
                        avro.unframe(F.col("m")).alias("p")).first()
    assert bytes(row["m"]) == b"\x00\x00\x00\x01\x02\x02ab"
    assert row["id"] == 258 and bytes(row["p"]) == b"\x02ab"


def test_round_trip(spark):
    if not avro.avro_available(spark):
        pytest.skip("Spark's Avro connector is not on the classpath")
    rows = [(40010, "Alder Ave", "red", 5), (40020, "Birch St", "blue", None)]
    df = spark.createDataFrame(rows, "station_id int, station_name string, line string, entries int")
    framed = avro.encode(spark, df, df.columns, READING_SCHEMA, 7)
    back = avro.decode(spark, framed, READING_SCHEMA)
    assert sorted(tuple(r)[1:] for r in back.collect()) == sorted(rows)
