"""Writers: quarantine folders, published messages, partitioned tables, changelogs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON text layout of published messages: every field written (nulls too),
# timestamps in UTC in the layout that calls are read with.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "timeZone": "UTC",
}


def json_value(fields) -> Column:
    """One JSON object holding ``fields`` (column names), nulls written."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), JSON_OPTIONS)


def json_messages(df: DataFrame, topic, fields, key: Column | None = None) -> DataFrame:
    """Envelope rows (topic, key, value) for publishing ``fields`` as JSON.

    ``topic`` is a topic name or a column, so one write can route rows to
    many topics.
    """
    topic_col = topic if isinstance(topic, Column) else F.lit(topic)
    key_col = key if key is not None else F.lit(None).cast("string")
    return df.select(topic_col.alias("topic"), key_col.alias("key"), json_value(fields).alias("value"))


def write_envelope(messages: DataFrame, target: str, source: str = "files",
                   kafka_options: dict | None = None) -> None:
    """Publish (topic, key, value) rows.

    ``source="kafka"``: ``target`` is the bootstrap server list and each row
    goes to the topic in its ``topic`` column (needs the Kafka connector).
    ``source="files"``: rows are appended to an envelope folder partitioned
    by topic, one sub-folder per topic.
    """
    if source == "kafka":
        writer = messages.write.format("kafka").option("kafka.bootstrap.servers", target)
        for k, v in (kafka_options or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    messages.write.mode("append").partitionBy("topic").parquet(target)


def read_envelope(spark: SparkSession, path: str) -> DataFrame:
    """Read an envelope folder written by :func:`write_envelope`."""
    schema = T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
    ])
    return (spark.read.schema(schema).option("basePath", path).parquet(path)
            .select("topic", "key", "value"))


def write_quarantine(df: DataFrame, path: str) -> None:
    """Append set-aside messages, as stored, to a quarantine folder."""
    df.write.mode("append").parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_cols) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Dynamic partition overwrite leaves every other partition untouched, so a
    rerun over the same input writes the same files again and a later input
    replaces only the partitions it covers.
    """
    (df.repartition(*partition_cols)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols)
     .parquet(path))
