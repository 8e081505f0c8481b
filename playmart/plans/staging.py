"""Daily staging of lake events into partitioned Spark SQL tables.

Staging tables are Parquet tables partitioned by the event's UTC year, month
and day. A day is loaded with a static partition overwrite, so a rerun
replaces exactly that day (and clears it when the lake has no rows for it),
and every other day is left untouched. The lake is read through a filter on
its partition columns and on ``ts``, which Spark pushes into the scan.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import time_parts
from playmart.schemas import TIME_PARTS, TOPICS, event_columns, staging_schema
from playmart.sources.storage import clustered_by

STAGING_PARTITIONS = ("year", "month", "day")


def _ddl_type(dtype: T.DataType) -> str:
    return dtype.simpleString()


def create_staging_tables(spark: SparkSession, database: str, location: str,
                          topics: Iterable[str] = TOPICS) -> None:
    """Create the staging namespace and one table per topic, if absent."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION '{location}'")
    for topic in topics:
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in staging_schema(topic).fields)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {database}.{topic} ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(STAGING_PARTITIONS)}) LOCATION '{location}/{topic}'")


def _as_date(day) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def lake_day(lake: DataFrame, day, days: int = 1) -> DataFrame:
    """Lake rows whose ``ts`` falls on ``day`` (or the ``days`` days from it) in UTC.

    When the lake carries ``year``/``month``/``day`` partition columns, they
    are filtered too, so only those folders are listed and read.
    """
    first = _as_date(day)
    end = first + dt.timedelta(days=days)
    start_ts = dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc)
    end_ts = dt.datetime(end.year, end.month, end.day, tzinfo=dt.timezone.utc)
    rows = lake.where((F.col("ts") >= F.lit(start_ts)) & (F.col("ts") < F.lit(end_ts)))
    if {"year", "month", "day"} <= set(lake.columns):
        rows = rows.where(F.make_date("year", "month", "day").between(F.lit(first), F.lit(end - dt.timedelta(days=1))))
    return rows


def staged_rows(rows: DataFrame, topic: str) -> DataFrame:
    """Event columns unchanged, plus the UTC time parts of ``ts``."""
    parts = time_parts("ts")
    return rows.select(*event_columns(topic), *[parts[p].alias(p) for p in TIME_PARTS])


def stage_day(spark: SparkSession, lake: DataFrame, database: str, topic: str, day) -> DataFrame:
    """Replace day ``day`` of the topic's staging table with the lake's rows for it.

    Returns the staged rows of that day as stored.
    """
    d = _as_date(day)
    rows = staged_rows(lake_day(lake, d), topic)
    view = f"_stage_{topic}_{uuid.uuid4().hex[:8]}"
    rows.createOrReplaceTempView(view)
    data_cols = [c for c in staging_schema(topic).fieldNames() if c not in STAGING_PARTITIONS]
    spark.sql(
        f"INSERT OVERWRITE TABLE {database}.{topic} "
        f"PARTITION (year={d.year}, month={d.month}, day={d.day}) "
        f"SELECT {', '.join(f'`{c}`' for c in data_cols)} FROM {view}")
    spark.catalog.dropTempView(view)
    return staged_day(spark, database, topic, d)


def staged_day(spark: SparkSession, database: str, topic: str, day) -> DataFrame:
    d = _as_date(day)
    schema = staging_schema(topic)
    return (spark.table(f"{database}.{topic}")
            .where((F.col("year") == d.year) & (F.col("month") == d.month) & (F.col("day") == d.day))
            .select(*schema.fieldNames()))


def stage_range(spark: SparkSession, lake: DataFrame, database: str, topic: str, first, last) -> None:
    """Replace every day from ``first`` to ``last`` (inclusive) in one pass.

    Days holding rows are written with one dynamic partition overwrite; days
    without rows in the lake get an empty static overwrite, which clears any
    stale rows. Days outside the range are untouched.
    """
    a, b = _as_date(first), _as_date(last)
    n = (b - a).days + 1
    if n <= 0:
        return
    rows = staged_rows(lake_day(lake, a, days=n), topic)
    view = f"_stage_{topic}_{uuid.uuid4().hex[:8]}"
    clustered_by(rows, STAGING_PARTITIONS, ["ts"]).createOrReplaceTempView(view)
    # Partition columns come last in a partitioned table, and INSERT matches by position.
    data_cols = [c for c in staging_schema(topic).fieldNames() if c not in STAGING_PARTITIONS]
    cols = ", ".join(f"`{c}`" for c in data_cols + list(STAGING_PARTITIONS))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {database}.{topic} PARTITION (year, month, day) SELECT {cols} FROM {view}")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    present = {r[0] for r in rows.select(F.to_date("ts")).distinct().collect()}
    for i in range(n):
        d = a + dt.timedelta(days=i)
        if d not in present:
            stage_day(spark, lake.limit(0), database, topic, d)
    spark.catalog.dropTempView(view)


def day_counts(spark: SparkSession, database: str, topics: Iterable[str], first, last) -> DataFrame:
    """Staged rows per topic and date in a range, days without rows included as 0."""
    a, b = _as_date(first), _as_date(last)
    n = max((b - a).days + 1, 0)
    days = spark.range(n).select(F.date_add(F.lit(a), F.col("id").cast("int")).alias("event_date"))
    out = None
    for topic in topics:
        counts = (spark.table(f"{database}.{topic}")
                  .where(F.make_date("year", "month", "day").between(F.lit(a), F.lit(b)))
                  .groupBy(F.make_date("year", "month", "day").alias("event_date"))
                  .agg(F.count(F.lit(1)).alias("rows")))
        part = (days.join(counts, "event_date", "left")
                .select(F.lit(topic).alias("topic"), "event_date",
                        F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
        out = part if out is None else out.unionByName(part)
    return out


def export_day_to_warehouse(spark: SparkSession, database: str, topic: str, day, url: str,
                            properties: dict[str, str], target_schema: str = "staging",
                            num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Append one staged day of a topic to an external warehouse table over JDBC.

    The warehouse table is keyless, so this is a plain append: exporting a day
    twice writes it twice. ``num_partitions`` bounds concurrent connections.
    """
    rows = staged_day(spark, database, topic, day).coalesce(num_partitions)
    (rows.write.mode("append")
     .option("batchsize", batch_size)
     .option("createTableColumnTypes", warehouse_column_types(topic))
     .jdbc(url, f"{target_schema}.{topic}", properties=properties))


# Warehouse column types for text and timestamps when the export creates a table.
_WAREHOUSE_TEXT = "STRING"


def warehouse_column_types(topic: str) -> str:
    """Column types used if the warehouse table does not exist yet: text of any length, plain timestamps."""
    types = []
    for f in staging_schema(topic).fields:
        if isinstance(f.dataType, T.StringType):
            types.append(f"{f.name} {_WAREHOUSE_TEXT}")
        elif isinstance(f.dataType, T.TimestampType):
            types.append(f"{f.name} TIMESTAMP")
    return ", ".join(types)


def read_warehouse_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                         partition_column: str | None = None, lower: int | None = None,
                         upper: int | None = None, num_partitions: int = 8) -> DataFrame:
    """Read a warehouse table over JDBC, split into ranges of ``partition_column`` when given."""
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=properties)
    return spark.read.jdbc(url, table, properties=properties)
