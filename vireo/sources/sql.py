"""Parameterised SQL: named parameters bound by Spark, DataFrames passed as relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vireo.session import use_utc


def run_sql(spark: SparkSession, sql: str, params: dict | None = None, dest: str | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``sql`` with ``:name`` parameters bound from ``params`` and ``{name}``
    relations taken from ``frames``; optionally save the result as table ``dest``."""
    use_utc(spark)
    args = {}
    for k, v in (params or {}).items():
        args[k] = v
    df = spark.sql(sql, args=args, **frames)
    if dest is not None:
        df.write.mode("overwrite").saveAsTable(dest)
    return df
