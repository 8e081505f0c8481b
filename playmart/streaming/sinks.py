"""Idempotent sinks for streaming results.

``changelog_writer`` appends each micro-batch's updated rows under a folder
named by the batch id and overwrites that folder on a retry, so a batch that
is replayed after a failure never doubles rows. ``latest`` reads the current
value of every key from the changelog.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN).parquet(path))
    return write


def read_changelog(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def latest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The most recent row of each key (by batch id), without the batch column."""
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    picked = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return changes.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
