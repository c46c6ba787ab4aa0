"""Message logs as batch or streaming DataFrames with one envelope schema.

Every log reader returns the columns of ``schemas.LOG_SCHEMA``:
``topic, kafka_partition, kafka_offset, kafka_ts, key, value`` with key and
value as text.  A log is either a broker topic (``source="kafka"``) or an
envelope table written as Parquet (the export layout of a broker topic).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard import schemas
from eventboard.session import is_folder


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def _conform(df: DataFrame) -> DataFrame:
    """Give an envelope table every log column, typed; Parquet reads a column a file lacks as null."""
    cols = []
    for field in schemas.LOG_SCHEMA.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def topic_filter(topics=None, pattern=None, prefix=None) -> Column | None:
    """Predicate on ``topic``: a list of names, a prefix, or a regex matched on the whole name.

    Names and prefixes reach the Parquet scan as pushed filters, a regex does not.
    """
    cond = None if prefix is None else F.col("topic").startswith(prefix)
    if topics is not None:
        named = F.col("topic").isin(list(topics))
        cond = named if cond is None else (cond | named)
    if pattern is not None:
        # Broker subscriptions match the whole topic name, case sensitive.
        anchored = F.col("topic").rlike(f"^(?:{pattern})$")
        cond = anchored if cond is None else (cond | anchored)
    return cond


def read_log(spark: SparkSession, path: str, *, topics=None, pattern=None, prefix=None,
             start_offset: int | None = None, min_partitions: int | None = None) -> DataFrame:
    """Read an envelope table as a batch DataFrame.

    ``topics``/``prefix``/``pattern`` select topics and ``start_offset`` skips
    earlier offsets of every partition; all but the pattern are pushed to the scan.
    """
    df = _conform(spark.read.schema(schemas.LOG_SCHEMA).parquet(path))
    cond = topic_filter(topics, pattern, prefix)
    if cond is not None:
        df = df.where(cond)
    if start_offset is not None:
        df = df.where(F.col("kafka_offset") >= F.lit(start_offset))
    return spread(df, min_partitions)


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over ``min_partitions`` tasks when the scan yields fewer.

    Decoding JSON costs far more than moving a row, so a log stored in a few
    large row groups is spread over the cluster before it is parsed.  A log
    of many files already has more scan partitions and is left as it is.
    ``min_partitions`` defaults to the session's default parallelism.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def stream_table(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder whose new files are read once each, or one file.

    A single file is streamed from its folder with a file-name filter.
    """
    folder, glob = path, None
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, _, glob = path.rpartition("/")
        folder = folder or "."
    reader = spark.readStream.schema(schema)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def stream_log(spark: SparkSession, path: str, *, source: str = "files", topics=None,
               pattern=None, start_offset: int | None = None,
               max_per_trigger: int | None = None, kafka_options: dict | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Read a log as a streaming DataFrame, from its first offset.

    ``source="kafka"`` subscribes to a broker (``path`` is the bootstrap
    server list): ``topics`` subscribe by name, ``pattern`` by regex; the
    starting offset applies to every partition and ``max_per_trigger`` caps
    the offsets of one micro-batch.  It needs the Kafka connector on the
    classpath.  ``source="files"`` streams envelope Parquet files as they
    land in a folder (``path`` may name one file of it); a micro-batch is
    then capped by files, ``max_per_trigger`` files at most.

    ``min_partitions`` spreads each micro-batch over at least that many
    tasks before decoding: the broker source splits its offset ranges (no
    shuffle); a file stream, whose large files may each be one task, is
    round-robined.
    """
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", path)
        if pattern is not None:
            reader = reader.option("subscribePattern", pattern)
        else:
            reader = reader.option("subscribe", ",".join(topics))
        reader = reader.option("startingOffsets", "earliest")
        if max_per_trigger is not None:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        if min_partitions is not None:
            reader = reader.option("minPartitions", str(min_partitions))
        for k, v in (kafka_options or {}).items():
            reader = reader.option(k, v)
        df = _from_kafka(reader.load())
        if start_offset is not None:
            df = df.where(F.col("kafka_offset") >= F.lit(start_offset))
        return df

    df = _conform(stream_table(spark, path, schemas.LOG_SCHEMA, max_per_trigger))
    cond = topic_filter(topics, pattern)
    if cond is not None:
        df = df.where(cond)
    if start_offset is not None:
        df = df.where(F.col("kafka_offset") >= F.lit(start_offset))
    if min_partitions is not None:
        df = df.repartition(min_partitions)
    return df


def inspect_log(df: DataFrame, rows: int = 20, checkpoint: str | None = None):
    """Show a log or a job's result untruncated, with payloads as text.

    A batch DataFrame is printed with its schema; a streaming one is started
    on the console sink (untruncated) and the started query is returned.
    """
    shown = df.select(*[F.col(c).cast("string").alias(c) if c in ("key", "value") else F.col(c)
                        for c in df.columns])
    if df.isStreaming:
        writer = shown.writeStream.format("console").option("truncate", "false").option("numRows", rows)
        if checkpoint:
            writer = writer.option("checkpointLocation", checkpoint)
        return writer.start()
    df.printSchema()
    shown.show(rows, truncate=False)
    return None
