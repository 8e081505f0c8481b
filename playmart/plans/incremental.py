"""Incremental maintenance of the star schema: merge new plays into the user
history, and load one day of the fact table.

The user merge keeps a small state next to the dimension: per user, the first
play's time, the last tuple already merged (in the history's total order) and the
latest tuple by the shared-account tie-break. It tells which users have late
plays and need a new history; all others are extended from their current version.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions import OPEN_END
from playmart.operators.history import type2_history
from playmart.plans.star import (
    FLAT_USER_IDS,
    USER_ATTRIBUTES,
    StarInputs,
    dim_users,
    fact_streams,
    resolve_plays,
    users_from_history,
)

FLAT_TIEBREAK = ["level", "last_name", "first_name", "gender"]


def _history_order(prefix: str = "") -> Column:
    """Struct whose natural ordering is (ts, tracked columns ascending with NULLs last)."""
    parts = [F.col(f"{prefix}ts").alias("ts")]
    for c in USER_ATTRIBUTES:
        parts += [F.col(f"{prefix}{c}").isNull().alias(f"{c}_null"), F.col(f"{prefix}{c}").alias(c)]
    return F.struct(*parts)


def _flat_order() -> Column:
    """Struct ordered by (ts, level, last_name, first_name, gender, registration), NULL lowest."""
    cols = ["ts"] + FLAT_TIEBREAK + [c for c in USER_ATTRIBUTES if c not in FLAT_TIEBREAK]
    return F.struct(*[F.col(c) for c in cols])


def history_state(plays: DataFrame) -> DataFrame:
    """Per user: the first play's time, the last tuple in history order and the latest in shared-account order."""
    return (plays.where(F.col("user_id").isNotNull()).groupBy("user_id")
            .agg(F.min("ts").alias("first_ts"), F.max(_history_order()).alias("last"), F.max(_flat_order()).alias("flat_last")))


def merge_users(dim: DataFrame, state: DataFrame, batch: DataFrame, plays: DataFrame,
                flat_user_ids=FLAT_USER_IDS) -> tuple[DataFrame, DataFrame]:
    """New dimension and new state after merging ``batch``; ``plays`` are those merged before.

    The result equals a rebuild from all plays, in whatever order they arrive:

    - Users without plays in the batch keep their rows.
    - Where all of a user's new plays follow the merged ones, the current version is closed
      at the next one's start and new versions are appended.
    - A user with a late play gets a new history from ``plays`` and ``batch``. ``plays`` is read only for such users.
    - Shared accounts have one row, made from the state alone.

    Keys depend on user, start and version, so versions that stay the same keep theirs.
    """
    rows = batch.where(F.col("user_id").isNotNull()).select("user_id", "ts", *USER_ATTRIBUTES)
    new_state = (state.unionByName(history_state(rows)).groupBy("user_id")
                 .agg(F.min("first_ts").alias("first_ts"), F.max("last").alias("last"), F.max("flat_last").alias("flat_last")))
    shared = F.col("user_id").isin(list(flat_user_ids))
    tracked = rows.where(~shared)
    late = (tracked.join(state.select("user_id", "last"), "user_id").where(_history_order() <= F.col("last"))
            .select("user_id").distinct())
    parts = [dim.where(~shared).join(tracked.select("user_id").distinct(), "user_id", "left_anti"),
             _extended(dim, state, tracked.join(late, "user_id", "left_anti")),
             _shared_accounts(new_state.where(shared))]
    if not late.isEmpty():
        old = plays.select("user_id", "ts", *USER_ATTRIBUTES)
        parts.append(dim_users(old.unionByName(rows).join(late, "user_id", "left_semi"), flat_user_ids=()))
    return reduce(DataFrame.unionByName, parts), new_state


def _extended(dim: DataFrame, state: DataFrame, rows: DataFrame) -> DataFrame:
    """All versions of the users in ``rows``, whose plays all follow those merged before."""
    known = dim.join(rows.select("user_id").distinct(), "user_id", "left_semi")
    # The current version continues from the last merged tuple: it seeds each user's run.
    seeds = (known.where("current_row = 1").join(state.select("user_id", F.col("last.ts").alias("ts")), "user_id")
             .select("user_id", "ts", *USER_ATTRIBUTES))
    counts = known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_versions"))
    history = type2_history(seeds.unionByName(rows), "user_id", "ts", USER_ATTRIBUTES).join(counts, "user_id", "left")
    added = (history.where(F.col("_versions").isNull() | (F.col("version") > 1))
             .withColumn("version", F.col("version") + F.coalesce(F.col("_versions") - 1, F.lit(0))))
    successor = history.where(F.col("_versions").isNotNull() & (F.col("version") == 2)).select("user_id", F.col("valid_from").alias("_close"))
    superseded = (F.col("current_row") == 1) & F.col("_close").isNotNull()
    closed = (known.join(successor, "user_id", "left")
              .withColumns({"row_expiration_date": F.when(superseded, F.col("_close")).otherwise(F.col("row_expiration_date")),
                            "current_row": F.when(superseded, 0).otherwise(F.col("current_row"))})
              .drop("_close"))
    return closed.unionByName(users_from_history(added))


def _shared_accounts(state: DataFrame) -> DataFrame:
    """One open row per shared account: its first day, and the attributes of its latest play."""
    return users_from_history(state.select(
        "user_id", *[F.col(f"flat_last.{c}").alias(c) for c in USER_ATTRIBUTES], F.lit(1).alias("version"),
        F.to_date("first_ts").alias("valid_from"), F.lit(OPEN_END).alias("valid_to"), F.lit(True).alias("is_current")))


# ---------------------------------------------------------------- catalog tables

def _store_users(dim: DataFrame, state: DataFrame, location: str) -> str:
    """Write a dimension and its merge state side by side in a new folder; return the dimension's path."""
    folder = f"{location}/users-{uuid.uuid4().hex[:12]}"
    state.write.parquet(f"{folder}/state")
    dim.write.parquet(f"{folder}/dim_users")
    return f"{folder}/dim_users"


def create_user_tables(spark, database: str, location: str, listens: DataFrame) -> None:
    """Build the user dimension as the catalog table ``dim_users``, its merge state in a folder beside it."""
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {database} LOCATION '{location}'")
    path = _store_users(dim_users(listens), history_state(listens), location)
    spark.sql(f"CREATE TABLE {database}.dim_users USING parquet LOCATION '{path}'")


def merge_user_tables(spark, database: str, location: str, batch: DataFrame, plays: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``database.dim_users``; ``plays`` are those merged before.

    Dimension and state are written to a new folder, then the table's location is switched to it.
    That one step moves both, so a merge that stops before it changes nothing and can be repeated.
    """
    table = f"{database}.dim_users"
    current = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    state = spark.read.parquet(f"{current.rsplit('/', 1)[0]}/state")
    path = _store_users(*merge_users(spark.table(table), state, batch, plays), location)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


# ---------------------------------------------------------------- fact by day

FACT_DDL = ("user_key string, artist_key string, song_key string, date_key bigint, location_key string, "
            "ts timestamp, play_date date")


def create_fact_table(spark, table: str, location: str) -> None:
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({FACT_DDL}) USING parquet "
              f"PARTITIONED BY (play_date) LOCATION '{location}'")


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """The first instants of a UTC day and of the next one."""
    d = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    start = dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
    return start, start + dt.timedelta(days=1)


def load_fact_day(spark, table: str, listens: DataFrame, dims: StarInputs, day: dt.date | str) -> DataFrame:
    """Replace day ``day`` of the fact table; its plays are resolved against stored dimensions.

    ``dims.users`` must cover the plays up to the end of that day. Only the day's plays are read.
    """
    start, end = day_bounds(day)
    plays = listens.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    view = f"_fact_day_{uuid.uuid4().hex[:8]}"
    fact_streams(resolve_plays(plays, dims)).createOrReplaceTempView(view)
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (play_date = DATE '{start.date().isoformat()}') "
              f"SELECT user_key, artist_key, song_key, date_key, location_key, ts FROM {view}")
    spark.catalog.dropTempView(view)
    return (spark.table(table).where(F.col("play_date") == F.lit(start.date()))
            .select("user_key", "artist_key", "song_key", "date_key", "location_key", "ts"))
