"""Declared schemas of the logs, payloads and lookup tables."""

from pyspark.sql import types as T

# Envelope of a message log as stored: one row per delivered message.
LOG_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

# A message is identified by its position in the log.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]

# The 14 fields of an incident call, in declared order.
CALL_FIELDS = [
    "crime_id", "original_crime_type_name", "report_date", "call_date",
    "offense_date", "call_time", "call_date_time", "disposition", "address",
    "city", "state", "agency_id", "address_type", "common_location",
]
CALL_TIMESTAMP_FIELDS = ["report_date", "call_date", "offense_date", "call_date_time"]
CALL_SCHEMA = T.StructType([
    T.StructField(name, T.TimestampType() if name in CALL_TIMESTAMP_FIELDS else T.StringType())
    for name in CALL_FIELDS
])
# Text layout of call timestamps (UTC, no zone).
CALL_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
CALL_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

RADIO_CODE_SCHEMA = T.StructType([
    T.StructField("disposition_code", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Transit payload fields and their declared JSON types, per message kind.
ARRIVAL_FIELDS = {
    "station_id": "integer", "train_id": "string", "direction": "string",
    "line": "string", "train_status": "string", "prev_station_id": "integer",
    "prev_direction": "string",
}
TURNSTILE_FIELDS = {
    "station_id": "integer", "station_name": "string", "line": "string",
    "entries": "integer",
}
WEATHER_FIELDS = {"temperature": "double", "status": "string"}

ARRIVAL_TOPIC_PREFIX = "transit.station.arrivals."
TURNSTILE_TOPIC = "transit.turnstiles"
WEATHER_TOPIC = "transit.weather.v1"
CALL_TOPIC = "incidents.calls.v1"

STOPS_SCHEMA = T.StructType([
    T.StructField("stop_id", T.LongType()),
    T.StructField("direction_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_descriptive_name", T.StringType()),
    T.StructField("station_id", T.LongType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("red", T.BooleanType()),
    T.StructField("blue", T.BooleanType()),
    T.StructField("green", T.BooleanType()),
])

# Lines in the order their flags are tested when a stop has more than one.
LINES = ["red", "blue", "green"]

RIDERSHIP_SEED_SCHEMA = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("month_beginning", T.StringType()),
    T.StructField("avg_weekday_rides", T.DoubleType()),
    T.StructField("avg_saturday_rides", T.DoubleType()),
    T.StructField("avg_sunday_holiday_rides", T.DoubleType()),
    T.StructField("month_total", T.IntegerType()),
])

RIDERSHIP_CURVE_SCHEMA = T.StructType([
    T.StructField("hour", T.IntegerType()),
    T.StructField("ridership_ratio", T.DoubleType()),
])
