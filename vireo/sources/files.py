"""Small files on any storage Spark reaches, through the file system of the path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def exists(spark: SparkSession, path: str) -> bool:
    files, located = _located(spark, path)
    return files.exists(located)


def is_file(spark: SparkSession, path: str) -> bool:
    return exists(spark, path) and _located(spark, path)[0].getFileStatus(_located(spark, path)[1]).isFile()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, replacing an earlier one."""
    files, located = _located(spark, path)
    out = files.create(located, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read one small text file, also one whose name Spark's readers would skip."""
    files, located = _located(spark, path)
    source = files.open(located)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()
