"""Relational databases: parallel reads, batched writes and table transfers through Spark JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table_or_query: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, num_partitions: int = 8,
              properties: dict | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) q`` subquery, split into ranges of ``partition_column``."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column).option("lowerBound", lower)
            .option("upperBound", upper).option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", truncate: bool = False,
               batch_size: int = 1000, properties: dict | None = None) -> None:
    """Write rows in batches from every partition; ``truncate`` keeps the table on overwrite."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size).option("truncate", truncate)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()


def transfer(source: DataFrame, url: str, table: str, pre_sql: str | None = None, mode: str = "append",
             properties: dict | None = None) -> None:
    """Copy a source (any Spark reader's result) into a database table.

    ``pre_sql`` is run once on the target before any row is written.
    """
    if pre_sql:
        jvm = source.sparkSession.sparkContext._jvm
        info = jvm.java.util.Properties()
        for key, value in (properties or {}).items():
            info.setProperty(key, str(value))
        connection = jvm.java.sql.DriverManager.getConnection(url, info)
        try:
            connection.createStatement().execute(pre_sql)
        finally:
            connection.close()
    write_jdbc(source, url, table, mode=mode, properties=properties)
