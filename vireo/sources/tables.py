"""Access to the standard tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading goes through ``spark.read.parquet`` so filters and column selections
reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from vireo.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one standard table; the session is pinned to UTC first."""
    use_utc(spark)
    return spark.read.parquet(table_path(tables_dir, name))
