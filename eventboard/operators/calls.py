"""Operators over decoded incident calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas
from eventboard.functions import tasks
from eventboard.operators.messages import distinct_messages, with_call_fields

TYPE = "original_crime_type_name"


def decode_calls(log: DataFrame) -> DataFrame:
    """Every distinct message with its log position and the 14 call fields."""
    messages = distinct_messages(log)
    return with_call_fields(messages).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", *schemas.CALL_FIELDS)


def split_malformed_calls(log: DataFrame):
    """(readable, malformed) distinct messages; both keep the stored envelope.

    Malformed: value null, blank, not JSON, not an object, or a present
    timestamp field not in the declared layout.
    """
    decoded = with_call_fields(log, keep_value=True)
    readable = distinct_messages(decoded.where(F.col("call_readable")).select(*log.columns))
    malformed = distinct_messages(decoded.where(~F.col("call_readable")).select(*log.columns))
    return readable, malformed


def message_calls(log: DataFrame, fields) -> DataFrame:
    """Distinct messages projected to ``fields`` of the decoded call.

    The projection happens before the de-duplicating shuffle, so only the
    message key and the requested fields are exchanged.
    """
    decoded = with_call_fields(log).select(*schemas.MESSAGE_KEY, *fields)
    return distinct_messages(decoded)


def count_by_type(calls: DataFrame) -> DataFrame:
    """Messages per original type; null is a group."""
    return calls.groupBy(TYPE).agg(F.count(F.lit(1)).alias("count"))


def first_deliveries(log: DataFrame, fields) -> DataFrame:
    """One row per non-null crime_id from its earliest delivery.

    Earliest is the smallest (kafka_ts, kafka_partition, kafka_offset, topic).
    Exact repeats of a message have the same position, so they cannot change
    the winner and need no separate de-duplication.  ``min_by`` aggregates
    partially before the shuffle, which absorbs a hot crime_id.
    """
    decoded = with_call_fields(log).where(F.col("crime_id").isNotNull())
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic")
    payload = F.struct(*[F.col(f) for f in fields], "kafka_partition", "kafka_offset")
    winners = decoded.groupBy("crime_id").agg(F.min_by(payload, order).alias("_w"))
    return winners.select("crime_id", *[F.col(f"_w.{f}").alias(f) for f in fields],
                          F.col("_w.kafka_partition").alias("kafka_partition"),
                          F.col("_w.kafka_offset").alias("kafka_offset"))


def latest_deliveries(log: DataFrame, fields) -> DataFrame:
    """One row per non-null crime_id from its latest delivery, with its delivery count.

    deliveries counts distinct messages: copies of one position count once.
    """
    decoded = with_call_fields(log).where(F.col("crime_id").isNotNull())
    per_message = decoded.select("crime_id", *schemas.MESSAGE_KEY, "kafka_ts", *fields)
    # Group by crime_id first: a copy of a message has the same crime_id, so
    # message de-duplication happens inside the crime_id partitions.
    order = F.struct("kafka_ts", "kafka_partition", "kafka_offset", "topic")
    payload = F.struct(*[F.col(f) for f in fields], "kafka_ts", "kafka_partition",
                       "kafka_offset", "topic")
    per_position = per_message.groupBy("crime_id", *schemas.MESSAGE_KEY).agg(
        F.max_by(payload, order).alias("_m"))
    winners = per_position.groupBy("crime_id").agg(
        F.max_by(F.col("_m"), F.struct("_m.kafka_ts", "_m.kafka_partition",
                                       "_m.kafka_offset", "_m.topic")).alias("_w"),
        F.count(F.lit(1)).alias("deliveries"))
    return winners.select("crime_id", *[F.col(f"_w.{f}").alias(f) for f in fields],
                          "deliveries",
                          F.col("_w.kafka_ts").alias("last_kafka_ts"),
                          F.col("_w.topic").alias("last_topic"),
                          F.col("_w.kafka_partition").alias("last_kafka_partition"),
                          F.col("_w.kafka_offset").alias("last_kafka_offset"))


def radio_codes_by_disposition(codes: DataFrame) -> DataFrame:
    """The code table keyed by ``disposition``, ready to join to calls."""
    return codes.select(F.col("disposition_code").alias("disposition"), "description")


def describe_calls(calls: DataFrame, codes: DataFrame) -> DataFrame:
    """Left join calls to radio codes on exact disposition text.

    A code on k rows gives k rows; a null or unknown disposition keeps its
    row with a null description.  Spark broadcasts the code table while its size allows it.
    """
    lookup = radio_codes_by_disposition(codes)
    return calls.join(lookup, on="disposition", how="left")


fold_type_name = F.pandas_udf(tasks.fold_names, T.StringType())


def normalized_type_counts(calls: DataFrame) -> DataFrame:
    """Messages per folded type key, with the number of raw spellings.

    Raw spellings are counted first, so the folding function only sees the
    distinct spellings, not every message.
    """
    raw = calls.groupBy(TYPE).agg(F.count(F.lit(1)).alias("_n"))
    keyed = raw.withColumn("type_key", fold_type_name(F.col(TYPE)))
    return keyed.groupBy("type_key").agg(
        F.sum("_n").cast("long").alias("messages"),
        F.count(TYPE).alias("variants"))
