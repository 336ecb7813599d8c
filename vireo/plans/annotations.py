"""Dashboard annotations: region pairing, de-duplication and tag search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vireo.functions.time import ts_lit
from vireo.sources.tables import read_table

RANGE_START, RANGE_END = "2018-01-20 00:00:00", "2018-01-22 00:00:00"
COLUMNS = ["ann_id", "region_id", "ts", "source", "text", "tags"]


def _annotations(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "annotations")


def annotation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One annotation per id, preferring non panel-alert copies; id-less rows all stay."""
    a = _annotations(spark, tables_dir)
    w = Window.partitionBy("ann_id").orderBy(
        F.col("source").eqNullSafe("panel-alert"), F.asc("ts"), F.asc_nulls_last("text"), F.to_json("tags").asc_nulls_last()
    )
    with_id = a.filter(F.col("ann_id").isNotNull()).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).select(*COLUMNS)
    return with_id.unionByName(a.filter(F.col("ann_id").isNull()).select(*COLUMNS))


def annotation_regions(spark: SparkSession, tables_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Region start and end events paired; lone halves are closed at the range."""
    a = _annotations(spark, tables_dir).filter(F.col("region_id") != 0)
    first = F.min_by(F.struct("source", "text", "tags"), F.struct("ts", F.col("ann_id").isNull(), "ann_id", "text"))
    g = a.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_ts"), F.max("ts").alias("_te"), first.alias("_f"),
        F.max(F.col("ann_id") == F.col("region_id")).alias("_is_start"),
    )
    lone_start = (F.col("_n") == 1) & F.coalesce(F.col("_is_start"), F.lit(False))
    lone_end = (F.col("_n") == 1) & ~F.coalesce(F.col("_is_start"), F.lit(False))
    ts = F.when(lone_end, ts_lit(start) + F.expr("INTERVAL 1 MILLISECOND")).otherwise(F.col("_ts"))
    ts_end = F.when(lone_start, ts_lit(end) - F.expr("INTERVAL 1 MILLISECOND")).otherwise(F.col("_te"))
    return g.select("region_id", ts.alias("ts"), ts_end.alias("ts_end"), "_f.source", "_f.text", "_f.tags")


def _tag_key(t):
    trimmed = F.trim(t)
    return F.trim(F.when(F.instr(trimmed, ":") > 0, F.substring_index(trimmed, ":", 1)).otherwise(trimmed))


def _tag_matcher(requested: str):
    """Predicate on one tag for one requested tag ('key' or 'key:value')."""
    if ":" in requested:
        key, value = (part.strip() for part in requested.split(":", 1))

        def match(x):
            t = F.trim(x)
            return (F.instr(t, ":") > 0) & (_tag_key(x) == key) & (F.trim(F.regexp_extract(t, "^[^:]*:(.*)$", 1)) == value)
    else:
        key = requested.strip()

        def match(x):
            return _tag_key(x) == key

    return match


def has_all_tags(tags_col: str, requested: list[str]):
    """Every requested tag is matched: a bare key matches any tag with that key."""
    cond = F.col(tags_col).isNotNull()
    for r in requested:
        cond = cond & F.exists(tags_col, _tag_matcher(r))
    return F.coalesce(cond, F.lit(False))


def find_annotations(spark: SparkSession, tables_dir: str, start: str = "2018-01-20 06:00:00", end: str = "2018-01-21 18:00:00",
                     tags: tuple[str, ...] = ("deploy", "env"), limit: int = 100) -> DataFrame:
    """Newest annotations in an inclusive range that carry all requested tags (a top-k report)."""
    a = _annotations(spark, tables_dir).dropDuplicates()
    hit = a.filter((F.col("ts") >= ts_lit(start)) & (F.col("ts") <= ts_lit(end)) & has_all_tags("tags", list(tags)))
    order = [F.desc("ts"), F.asc_nulls_last("ann_id"), F.asc_nulls_last("text"), F.to_json("tags").asc_nulls_last()]
    top = hit.orderBy(*order).limit(limit)
    # At most ``limit`` rows remain, so numbering them in one window is bounded.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "ann_id", "ts", "source", "text", "tags"
    )
