"""Lookup tables and the log tables as stored in a data folder.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Reading with the declared schema keeps column types fixed
whatever the writer inferred, and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventboard import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    """Read one table of a data folder, with ``schema`` when given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stops", schemas.STOPS_SCHEMA)


def read_radio_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "radio_codes", schemas.RADIO_CODE_SCHEMA)


def read_ridership_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership_seed", schemas.RIDERSHIP_SEED_SCHEMA)


def read_ridership_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ridership_curve", schemas.RIDERSHIP_CURVE_SCHEMA)


def read_json_array(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read whole-file JSON documents (an array of objects per file) as rows.

    A multi-line JSON file cannot be split, so parallelism comes from the
    number of files.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV with a header row, quoted commas and TRUE/FALSE booleans."""
    return (spark.read.schema(schema)
            .option("header", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path))
