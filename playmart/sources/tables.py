"""Reading the staged tables and lookups by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.sources.storage import is_folder


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A Parquet table ``<root>/<name>.parquet``; columns are pruned by the plan."""
    return spark.read.parquet(table_path(root, name))


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a stored table's files from ``root``: new files are picked up as they land."""
    schema = spark.read.parquet(table_path(root, name)).schema
    reader = spark.readStream.schema(schema)
    if is_folder(spark, table_path(root, name)):
        root = table_path(root, name)
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(root)
