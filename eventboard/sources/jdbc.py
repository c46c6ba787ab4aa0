"""Database ingest: a constrained bulk load and an incrementing-id fetch.

Both work on any DataFrame source.  With ``read_jdbc`` the filter on the id
column is pushed into the database query, and the read is range-partitioned
on that column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventboard.session import path_exists

def stops_table_ddl(table: str) -> str:
    """The stop table's DDL: key, types, lengths and not-null columns."""
    return (f"CREATE TABLE {table} (stop_id INTEGER NOT NULL PRIMARY KEY, direction_id VARCHAR(1) NOT NULL, "
            "stop_name VARCHAR(70) NOT NULL, station_name VARCHAR(70) NOT NULL, "
            "station_descriptive_name VARCHAR(200) NOT NULL, station_id INTEGER NOT NULL, \"order\" INTEGER, "
            "red BOOLEAN NOT NULL, blue BOOLEAN NOT NULL, green BOOLEAN NOT NULL)")


def create_stops_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> None:
    """Create the stop table in the database with its declared constraints (one DDL statement)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.createStatement().execute(stops_table_ddl(table))
    finally:
        connection.close()


def load_stops(stops: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Create ``table`` with its key, types and lengths, then append every stop.

    Spark's JDBC writer cannot declare a primary key, so the table is created
    first and the rows are appended; the database then enforces the key.
    """
    create_stops_table(stops.sparkSession, url, table, properties)
    (stops.write.format("jdbc")
     .option("url", url).option("dbtable", table)
     .options(**(properties or {}))
     .mode("append").save())


def read_jdbc(spark: SparkSession, url: str, table: str, column: str, after: int,
              lower: int, upper: int, partitions: int = 8, fetchsize: int = 500,
              properties: dict | None = None) -> DataFrame:
    """Rows of ``table`` with ``column`` above ``after``, read in ``partitions`` ranges."""
    df = (spark.read.format("jdbc")
          .option("url", url).option("dbtable", table)
          .option("partitionColumn", column).option("lowerBound", str(lower))
          .option("upperBound", str(upper)).option("numPartitions", str(partitions))
          .option("fetchsize", str(fetchsize))
          .options(**(properties or {}))
          .load())
    return df.where(F.col(column) > F.lit(after))


_MARK_SCHEMA = T.StructType([T.StructField("mark", T.LongType())])


def read_mark(spark: SparkSession, path: str, default: int) -> int:
    """The last recorded mark under ``path``, or ``default`` before the first fetch."""
    if not path_exists(spark, f"{path}/_mark"):
        return default
    row = spark.read.schema(_MARK_SCHEMA).parquet(f"{path}/_mark").agg(F.max("mark")).first()
    return default if row[0] is None else int(row[0])


def fetch_increment(spark: SparkSession, source: DataFrame, column: str, path: str,
                    after: int | None = None) -> DataFrame:
    """Fetch rows with ``column`` above the mark, append them under ``path``, then advance the mark.

    The first fetch starts from ``after``; later ones from the recorded mark.
    Exact repeated rows are fetched once.  Rows at or below the mark are never
    fetched again, even if they changed.  The mark is written only after the
    rows, so a failed fetch is simply repeated.
    """
    mark = read_mark(spark, path, after if after is not None else -(2 ** 63))
    batch_id = uuid.uuid4().hex
    rows = source.where(F.col(column) > F.lit(mark)).distinct()
    out = f"{path}/rows/fetch={batch_id}"
    rows.write.parquet(out)
    fetched = spark.read.schema(source.schema).parquet(out)
    top = fetched.agg(F.max(column)).first()[0]
    if top is not None:
        spark.createDataFrame([(int(top),)], _MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/_mark")
    return fetched
