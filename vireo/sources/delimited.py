"""Rewriting folders of delimited text files, one folder per day, without changing any field by accident."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

# Quotes are doubled inside quoted fields; blanks at either end of a field belong to it.
PLAIN_TEXT = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "emptyValue": "", "nullValue": ""}


def read_delimited_days(spark: SparkSession, path: str, columns: list[str], sep: str = ",", day: str = "ds") -> DataFrame:
    """All fields as text, with the folder's ``day``; line breaks inside quotes belong to a field.  A missing path is an error."""
    schema = ", ".join(f"`{c}` string" for c in [*(c for c in columns if c != day), day])
    return spark.read.schema(schema).options(**PLAIN_TEXT, sep=sep, multiLine=True).csv(path).select(columns)


def write_delimited_days(df: DataFrame, path: str, sep: str = ",", day: str = "ds", mode: str = "errorifexists") -> None:
    """One folder per ``day``, each file with a header line.  An existing path is an error unless ``mode`` says otherwise."""
    df.write.mode(mode).options(**PLAIN_TEXT, sep=sep).partitionBy(day).csv(path)


def rewrite_days(spark: SparkSession, source: str, target: str, columns: list[str], change: Callable[[DataFrame], DataFrame], sep: str = ",", new_sep: str = "\t", mode: str = "errorifexists") -> DataFrame:
    """Pass a folder of delimited files through ``change`` into a folder at a second place; returns what was written, read back."""
    write_delimited_days(change(read_delimited_days(spark, source, columns, sep)), target, new_sep, mode=mode)
    return read_delimited_days(spark, target, columns, new_sep)
