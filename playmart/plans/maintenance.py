"""Table maintenance: idempotent merges of late rows, atomic compaction of a day, erasing users, and restoring lost records.

All but the last work on Spark SQL catalog tables, so readers always resolve a table or
partition to one complete set of files.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import work_dir
from playmart.operators.joins import broadcast_if_bounded
from playmart.sources.storage import names_in

TARGET_FILE_BYTES = 128 * 1024 * 1024


def insert_new_by_identity(spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str], ts: str = "ts") -> DataFrame:
    """Append the batch rows whose identity is absent from ``table``, one per identity.

    Rows with a NULL in the identity are never inserted, present rows are
    left unchanged, and a second merge of the same batch appends nothing.
    The anti-join and the append form one job, and only new rows are written. If ``ts`` is part of the identity, only the
    batch's time span is read from the table.
    """
    target = spark.table(table)
    cols = target.columns
    fresh = batch.select(*cols).dropna(subset=list(keys)).dropDuplicates(list(keys))
    known = target.select(*keys)
    if ts in keys:
        micros = F.unix_micros(F.col(ts).cast("timestamp"))
        first, last = batch.agg(F.min(micros), F.max(micros)).first()
        if first is None:
            return target
        known = known.where(F.col(ts).between(F.timestamp_micros(F.lit(first)), F.timestamp_micros(F.lit(last))))
    new_rows = fresh.join(known, list(keys), "left_anti")
    new_rows.select(*cols).write.insertInto(table)
    return spark.table(table)


def compact_partition(spark: SparkSession, table: str, spec: dict, new_location: str,
                      target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rewrite one partition into files of about ``target_file_bytes`` and switch to them.

    The new files are written to a fresh folder first; the partition's
    location is then changed in the catalog in one step, so readers see
    either the old files or the new ones. Other partitions are untouched.
    """
    where = " AND ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
    part = spark.table(table).where(where)
    data_cols = [c for c in part.columns if c not in spec]
    size = _partition_bytes(spark, table, spec)
    files = max(1, math.ceil(size / target_file_bytes))
    part.select(*data_cols).coalesce(files).write.mode("errorifexists").parquet(new_location)
    spec_sql = ", ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
    spark.sql(f"ALTER TABLE {table} PARTITION ({spec_sql}) SET LOCATION '{new_location}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).where(where)


def _partition_bytes(spark: SparkSession, table: str, spec: dict) -> int:
    """Bytes of the partition's files, from the statistics of the pruned scan."""
    where = " AND ".join(f"`{k}` = {_literal(v)}" for k, v in spec.items())
    plan = spark.table(table).where(where)._jdf.queryExecution().optimizedPlan()
    return int(str(plan.stats().sizeInBytes()))


def _literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else str(v)


# ---------------------------------------------------------------- erasing users

DAY_PARTITIONS = ("year", "month", "day")


def erase_users(spark: SparkSession, table: str, users: DataFrame) -> DataFrame:
    """Remove every row of ``users`` (column user_id) from a table partitioned by year, month and day; report each day.

    Only days that hold such rows are rewritten: what stays is first written aside, then replaces the day, whose old files Spark
    deletes. Rows are not shuffled for it, since they already lie by day. Rows without a user id stay, and rows keep their values and repeats. A second run erases nothing. If a run stops, run it again.
    Returns event_date, rows_before, rows_erased and rows_after.
    """
    rows = spark.table(table)
    day = F.make_date(*DAY_PARTITIONS)
    erased = broadcast_if_bounded(users.select("user_id", F.lit(True).alias("_erased")).dropDuplicates(["user_id"]))
    marked = rows.join(erased, "user_id", "left")
    days = (marked.groupBy(day.alias("event_date")).agg(F.count(F.lit(1)).alias("rows_before"), F.count("_erased").alias("rows_erased"))
            .withColumn("rows_after", F.col("rows_before") - F.col("rows_erased")))
    found = days.collect()  # one row per day
    touched = [r["event_date"] for r in found if r["rows_erased"]]
    if touched:
        aside = work_dir(spark, "kept_rows")
        marked.where(day.isin(touched) & F.col("_erased").isNull()).select(rows.columns).write.option("compression", "zstd").parquet(aside)
        kept = spark.read.schema(rows.schema).parquet(aside)
        kept.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        _empty_days(spark, table, [r["event_date"] for r in found if r["rows_erased"] and not r["rows_after"]])
    return spark.createDataFrame(found, days.schema)


def _empty_days(spark: SparkSession, table: str, days: Sequence[dt.date]) -> None:
    """Leave the days' partitions without rows; Spark deletes their files."""
    schema = spark.table(table).drop(*DAY_PARTITIONS).schema
    nothing = f"_nothing_{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([], schema).createOrReplaceTempView(nothing)
    for d in days:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (year={d.year}, month={d.month}, day={d.day}) SELECT * FROM {nothing}")
    spark.catalog.dropTempView(nothing)
    spark.catalog.refreshTable(table)


def expire_days(spark: SparkSession, table: str, before: dt.date) -> None:
    """Delete all rows of dates before ``before`` from a table partitioned by year, month and day.

    The catalog knows the days, so no row is read. Emptied days are then dropped from it, and a second run finds none.
    """
    named = [dict(part.split("=") for part in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    days = [dt.date(*[int(spec[c]) for c in DAY_PARTITIONS]) for spec in named if all(spec[c].isdigit() for c in DAY_PARTITIONS)]
    expired = [d for d in days if d < before]
    _empty_days(spark, table, expired)
    for d in expired:
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (year={d.year}, month={d.month}, day={d.day})")


# ---------------------------------------------------------------- restoring lost records

COORDINATES = ("topic", "topic_partition", "topic_offset")


def restore_missing(lake: DataFrame, restored: str, records: DataFrame, decode: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add the broker's records that a lake lacks, by their coordinates; return the whole lake.

    They go to the folder ``restored`` beside the lake, since readers of a folder that a stream writes see only what the stream has committed
    there. ``lake`` is the stream's part, with coordinates. Rows whose records the broker no longer holds stay, and a second run adds nothing. Of the lake, only coordinates
    from the broker's first remaining offset on are compared, and only missing records are decoded.
    """
    spark = lake.sparkSession
    earlier = spark.read.schema(lake.schema).parquet(restored) if names_in(spark, restored) else lake.limit(0)
    known = lake.unionByName(earlier).select(*COORDINATES)
    first = F.broadcast(records.groupBy("topic", "topic_partition").agg(F.min("topic_offset").alias("_first")))  # one row per broker partition
    known = known.join(first, ["topic", "topic_partition"]).where(F.col("topic_offset") >= F.col("_first")).drop("_first")
    missing = records.join(known, list(COORDINATES), "left_anti").dropDuplicates(list(COORDINATES))
    decode(missing).select(lake.columns).write.mode("append").parquet(restored)
    return lake.unionByName(spark.read.schema(lake.schema).parquet(restored))


# ---------------------------------------------------------------- keeping a further field

def adopt_field(spark: SparkSession, table: str, column: str, values: DataFrame) -> DataFrame:
    """Add the text column ``column`` to a lake table and fill it for the records in ``values``; return the table.

    ``values`` holds coordinates and the column. Rows without an entry there, such as those whose records the broker has dropped, keep what they
    have. Only partitions in which a value is new are rewritten: first aside, then in place. A second run rewrites nothing.
    """
    if column not in spark.table(table).columns:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS (`{column}` string)")
    rows = spark.table(table)
    partitions = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    found = values.where(F.col(column).isNotNull()).select(*COORDINATES, F.col(column).alias("_found"))
    filled = rows.join(found, list(COORDINATES), "left")
    stale = filled.where(F.col("_found").isNotNull() & ~F.col("_found").eqNullSafe(F.col(column))).select(*partitions).distinct()
    aside = work_dir(spark, "filled_rows")
    affected = filled.join(F.broadcast(stale), partitions, "left_semi")  # one row per partition of the table
    affected.withColumn(column, F.coalesce("_found", column)).select(rows.columns).write.parquet(aside)
    kept = spark.read.schema(rows.schema).parquet(aside)
    if not kept.isEmpty():
        kept.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").insertInto(table)
        spark.catalog.refreshTable(table)
    return spark.table(table)
