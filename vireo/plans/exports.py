"""Export jobs: the request log as JSON lines and cpu averages as a delimited file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampType

from vireo.operators.series import bucket_average
from vireo.plans.metrics import FIVE_MIN, points
from vireo.sources.export import export_csv, export_json, read_csv_export, read_json_export, series_long
from vireo.sources.tables import read_table
from vireo.sources.workspace import new_table_dir

SERIES_CSV_SCHEMA = StructType([StructField("series", StringType()), StructField("time", TimestampType()), StructField("value", DoubleType())])


def request_log_json_export(spark: SparkSession, tables_dir: str, max_records: int = 10000, out: str | None = None) -> DataFrame:
    """Export the request log as split JSON lines with a schema file; returns the export read back."""
    path = out or os.path.join(new_table_dir(spark, "request_log"), "json")
    export_json(read_table(spark, tables_dir, "pred_requests"), path, max_records)
    return read_json_export(spark, path)


def series_csv_export(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Export five-minute cpu averages as 'series;time;value'; returns the file read back."""
    path = out or os.path.join(new_table_dir(spark, "series_csv"), "csv")
    export_csv(series_long(bucket_average(points(spark, tables_dir, ["cpu_usage"]), FIVE_MIN)), path)
    return read_csv_export(spark, path, SERIES_CSV_SCHEMA)
