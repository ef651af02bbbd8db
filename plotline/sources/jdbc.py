"""Relational database source and sink through Spark's JDBC data source.

Reads push the filter and projection into the database as a query; large
tables are read in parallel ranges of a numeric column. Writes go in batches
of a fixed number of rows per statement batch. A JDBC sink can only insert, so
merge first (operators.merge) and write the merged rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_query(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Rows of a query run by the database; in parallel ranges of
    partition_column when bounds and a partition count are given."""
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    if partition_column is None:
        return reader.option("query", query).load()
    return (
        reader.option("dbtable", f"({query}) AS q")
        .option("partitionColumn", partition_column)
        .option("lowerBound", lower_bound)
        .option("upperBound", upper_bound)
        .option("numPartitions", num_partitions)
        .load()
    )


def write_batches(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 500,
    mode: str = "append",
) -> None:
    """Insert rows into a database table, batch_size rows per statement batch."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**(properties or {}))
        .mode(mode)
        .save()
    )
