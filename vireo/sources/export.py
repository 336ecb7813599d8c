"""Exports: split JSON-lines with a schema file, and delimited series files with one header."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vireo.sources.files import read_text, write_text

# Microsecond timestamps with an explicit UTC offset, so an export reads back exactly.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# Series exports: ISO 8601 UTC with milliseconds.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"
SCHEMA_FILE = "_schema.json"
HEADER_FILE = "header.csv"


def export_json(df: DataFrame, path: str, max_records: int = 10000) -> None:
    """JSON lines, at most ``max_records`` per file, nested arrays kept, plus a schema file."""
    (
        df.write.mode("overwrite")
        .option("maxRecordsPerFile", max_records)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("ignoreNullFields", False)
        .json(path)
    )
    write_text(df.sparkSession, os.path.join(path, SCHEMA_FILE), df.schema.json())


def read_json_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back with the schema written next to it."""
    schema = StructType.fromJson(json.loads(read_text(spark, os.path.join(path, SCHEMA_FILE))))
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def export_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Delimited export with exactly one header line.

    Data parts are written in parallel without headers; the header is its own
    file, named to sort before the parts, so concatenating the folder in name
    order gives one well-formed file.
    """
    (
        df.write.mode("overwrite")
        .option("sep", sep)
        .option("header", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .csv(path)
    )
    write_text(df.sparkSession, os.path.join(path, HEADER_FILE), sep.join(df.columns) + "\n")


def read_csv_export(spark: SparkSession, path: str, schema: StructType, sep: str = ";") -> DataFrame:
    """Read an export back with types; the header must name the schema's columns."""
    header = read_text(spark, os.path.join(path, HEADER_FILE)).rstrip("\n").split(sep)
    if header != schema.fieldNames():
        raise ValueError(f"header {header} does not match {schema.fieldNames()}")
    return (
        spark.read.schema(schema).option("sep", sep).option("header", False)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(os.path.join(path, "part-*"))
    )


def series_long(df: DataFrame) -> DataFrame:
    """Series rows in long form: dotted name, time, value."""
    return df.select(F.concat_ws(".", "job", "host", "metric").alias("series"), F.col("bucket").alias("time"), F.col("avg_value").alias("value"))
