"""Build small data folders for tests: one Parquet table per name."""

from __future__ import annotations

import datetime as dt
import json

from eventboard import schemas

UTC = dt.timezone.utc


def write_tables(spark, folder, tables: dict) -> str:
    """Write ``{name: (rows, schema)}`` as ``folder/<name>.parquet``; return the folder."""
    for name, (rows, schema) in tables.items():
        (spark.createDataFrame(rows, schema).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/{name}.parquet"))
    return str(folder)


def ts(text: str) -> dt.datetime:
    """A UTC instant from ISO text."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def call_value(crime_id, type_name, when, disposition, **extra) -> str:
    record = {"crime_id": crime_id, "original_crime_type_name": type_name,
              "report_date": when, "call_date": when, "offense_date": when,
              "call_time": when[11:16] if when else None, "call_date_time": when,
              "disposition": disposition, "address": "1 Main St", "city": "Town",
              "state": "ST", "agency_id": "1", "address_type": "Premise Address",
              "common_location": ""}
    record.update(extra)
    return json.dumps(record)


CALL_LOG_SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string"
TRANSIT_LOG_SCHEMA = ("topic string, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, "
                      "key string, value string")


def stop_row(stop_id, station_id, name, order, red=False, blue=False, green=False,
             direction="N", descriptive=None):
    return (stop_id, direction, f"{name} stop", name, descriptive or f"{name} (line)",
            station_id, order, red, blue, green)


STOPS = schemas.STOPS_SCHEMA
