"""Writing tables and reading them back.

Tables are Parquet folders addressed by a Hadoop URI. Writes replace the
whole table, or only the partitions present in the written data when the
session runs with dynamic partition overwrite (set by ``playmart.config``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def clustered_by(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str] = ()) -> DataFrame:
    """Group rows by the partition columns before a partitioned write.

    The rebalance hint shuffles once by the partition columns and lets
    adaptive execution split a large partition value across several tasks
    and merge small ones, so each task writes a few files of a reasonable
    size. Unlike range partitioning, it needs no sampling pass over the
    input, which would evaluate the whole upstream plan a second time.
    ``order_by`` then sorts rows within each task.
    """
    out = df.hint("rebalance", *partition_by)
    return out.sortWithinPartitions(*partition_by, *order_by) if order_by else out


def overwrite_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    order_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows."""
    spark = df.sparkSession
    if partition_by:
        df = clustered_by(df, partition_by, order_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as it takes it."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), where


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    files, where = file_system(spark, path)
    return sorted(status.getPath().getName() for status in files.listStatus(where)) if files.exists(where) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()
