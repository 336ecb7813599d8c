"""The player log: raw all-text rows to typed plays.

Raw rows are read with an explicit all-text schema; parsing is done with
built-in expressions so the whole load stays in one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vireo.functions.time import parse_play_time, parse_servertime, play_duration_ms
from vireo.session import use_utc
from vireo.sources.tables import table_path

PLAY_LOG_COLUMNS = [
    "servertime", "hid", "vid", "cmdid", "playevent", "errorcode",
    "realplaytime", "starttime", "endtime", "ds",
]
PLAY_LOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in PLAY_LOG_COLUMNS])

# A finished, error-free play: command 13, event 'end', no error code, a reported play time.
FINISHED_CMDID = "13"
FINISHED_EVENT = "end"
NO_ERROR = "NULL"


def read_play_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw player log with the explicit all-text schema."""
    use_utc(spark)
    return spark.read.schema(PLAY_LOG_SCHEMA).parquet(table_path(tables_dir, "play_events"))


def read_play_log_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw player log from CSV files with a header, every column as text."""
    use_utc(spark)
    return spark.read.schema(PLAY_LOG_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)


def is_finished_play() -> Column:
    """The exact-text validity rule of a play (SQL null semantics: unknown is not valid)."""
    return (
        (F.col("vid") != F.lit("0"))
        & (F.col("cmdid") == F.lit(FINISHED_CMDID))
        & (F.col("playevent") == F.lit(FINISHED_EVENT))
        & (F.col("errorcode") == F.lit(NO_ERROR))
        & (F.col("realplaytime") != F.lit("0"))
    )


def with_play_fields(raw: DataFrame) -> DataFrame:
    """Add event_ts, day, hour, start_ts, end_ts, play_ms and is_valid to raw log rows."""
    start_ts = parse_play_time("starttime")
    end_ts = parse_play_time("endtime")
    return (
        raw.withColumn("event_ts", parse_servertime("servertime"))
        .withColumn("day", F.to_date("event_ts"))
        .withColumn("hour", F.hour("event_ts"))
        .withColumn("start_ts", start_ts)
        .withColumn("end_ts", end_ts)
        .withColumn("play_ms", play_duration_ms("start_ts", "end_ts", "realplaytime"))
        .withColumn("is_valid", F.coalesce(is_finished_play(), F.lit(False)))
    )


def typed_play_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into typed plays and a quarantine of rows whose server time does not parse."""
    parsed = with_play_fields(raw)
    typed = parsed.filter(F.col("event_ts").isNotNull()).select(
        "event_ts", "day", "hour", "hid", "vid", "cmdid", "playevent", "errorcode",
        "start_ts", "end_ts", "play_ms", "is_valid",
        F.to_date("ds").alias("ds"),
        (F.to_date("ds") > F.col("day")).alias("late"),
    )
    quarantine = raw.filter(parse_servertime("servertime").isNull())
    return typed, quarantine


def write_partitioned_by_ds(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table partitioned by ``ds``; an overwrite replaces only the partitions written."""
    (
        df.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ds")
        .parquet(path)
    )
