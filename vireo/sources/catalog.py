"""The item catalog: 27 text fields per line, 'NULL' for missing, multi-valued tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vireo.functions.text import MISSING_MARKER, split_tokens
from vireo.session import use_utc
from vireo.sources.tables import table_path

# Catalog fields in export order.
CATALOG_COLUMNS = [
    "vid", "vname", "videotype", "series", "updatenum", "duration", "storyplot", "issueyear",
    "studio", "language", "category", "area", "director", "star", "actor", "dubbing",
    "showhost", "showguest", "singer", "presenter", "taginfo", "score", "award",
    "goodsname", "goodsid", "goodsbrand", "goodsprice",
]
CATALOG_SCHEMA = StructType([StructField(c, StringType(), True) for c in CATALOG_COLUMNS])


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog table with the explicit all-text schema."""
    use_utc(spark)
    return spark.read.schema(CATALOG_SCHEMA).parquet(table_path(tables_dir, "video_info"))


def read_delimited(spark: SparkSession, path: str, columns=CATALOG_COLUMNS, sep: str = "\t") -> DataFrame:
    """Headerless delimited text with named text columns; the missing marker becomes null.

    Short lines are padded with nulls (PERMISSIVE mode), never shifting later lines.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("quote", "")
        .option("nullValue", MISSING_MARKER)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def _clean(c: Column) -> Column:
    """Trimmed text; the missing marker or an empty value becomes null."""
    t = _strip(c)
    return F.when((t == F.lit(MISSING_MARKER)) | (t == F.lit("")), F.lit(None).cast("string")).otherwise(t)


def typed_catalog(raw: DataFrame) -> DataFrame:
    """Distinct catalog lines as typed rows with token lists."""
    lines = raw.dropDuplicates()
    year = _clean(F.col("issueyear"))
    return lines.select(
        _clean(F.col("vid")).alias("vid"),
        _clean(F.col("videotype")).alias("videotype"),
        _clean(F.col("vname")).alias("vname"),
        F.when(year.rlike(r"^[0-9]+$"), F.expr("try_cast(regexp_replace(issueyear, '^\\\\s+|\\\\s+$', '') AS INT)")).alias("issueyear"),
        F.expr("try_cast(regexp_replace(score, '^\\\\s+|\\\\s+$', '') AS DOUBLE)").alias("score"),
        split_tokens("category").alias("category_tokens"),
        split_tokens("taginfo").alias("tag_tokens"),
    )


def write_catalog(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)
