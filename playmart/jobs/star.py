"""Star-schema jobs: each takes a session and the folder holding the staged tables.

Dimension jobs overwrite their table under the session's shared work folder
and return the stored rows. ``build_star_schema`` rebuilds everything, checks
the invariants and exposes the reporting view.
"""

from __future__ import annotations

import datetime as dt

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.config import prepare, work_dir
from playmart.plans import checks, star
from playmart.plans.incremental import create_fact_table, day_bounds, load_fact_day
from playmart.sources.storage import overwrite_table
from playmart.sources.tables import read_table


def _inputs(spark: SparkSession, root: str):
    prepare(spark)
    return (read_table(spark, root, "listen_events"), read_table(spark, root, "songs"),
            read_table(spark, root, "state_codes"))


def dim_songs(spark: SparkSession, root: str) -> DataFrame:
    """Song dimension, written and read back."""
    _, songs, _ = _inputs(spark, root)
    return overwrite_table(star.dim_songs(songs), work_dir(spark, "dim_songs"))


def dim_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artist dimension, written and read back."""
    _, songs, _ = _inputs(spark, root)
    return overwrite_table(star.dim_artists(songs), work_dir(spark, "dim_artists"))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 user dimension, written and read back."""
    listens, _, _ = _inputs(spark, root)
    return overwrite_table(star.dim_users(listens), work_dir(spark, "dim_users"))


def dim_location(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension, written and read back."""
    listens, _, states = _inputs(spark, root)
    return overwrite_table(star.dim_location(listens, states), work_dir(spark, "dim_location"))


def dim_datetime(spark: SparkSession, root: str) -> DataFrame:
    """Hourly calendar spanning the first to the last play."""
    listens, _, _ = _inputs(spark, root)
    lo, hi = star.calendar_bounds(listens)
    return overwrite_table(star.dim_datetime(spark, lo, hi), work_dir(spark, "dim_datetime"))


def resolved_plays(spark: SparkSession, root: str) -> DataFrame:
    """Every staged play resolved against the dimensions, in one pass."""
    listens, songs, states = _inputs(spark, root)
    return star.resolve_plays(listens, star.star_inputs(listens, songs, states))


def wide_plays(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view's rows, computed straight from staging."""
    return star.wide_streams(resolved_plays(spark, root))


def wide_plays_without_users(spark: SparkSession, root: str) -> DataFrame:
    """The reporting view's rows for metrics that need no user attribute: one scan of the plays, no user history."""
    listens, songs, states = _inputs(spark, root)
    return star.wide_without_users(listens, star.StarInputs(
        None, star.artist_groups(songs), star.song_lookup(songs), star.region_names(states)))


def fact_streams(spark: SparkSession, root: str) -> DataFrame:
    """Play fact, written partitioned by the play's UTC date and read back."""
    fact = star.fact_streams(resolved_plays(spark, root))
    stored = overwrite_table(fact.withColumn("play_date", F.to_date("ts")), work_dir(spark, "fact_streams"),
                             partition_by=["play_date"], order_by=["ts"])
    return stored.select(*star.FACT_COLUMNS)


def wide_streams(spark: SparkSession, root: str) -> DataFrame:
    """Reporting view over the written star-schema tables."""
    calendar = (star.DEFAULT_CALENDAR_START, star.DEFAULT_CALENDAR_END)
    return build_tables(spark, root, validate=False, calendar=calendar)["wide_streams"]


def build_tables(spark: SparkSession, root: str, target: str | None = None,
                 validate: bool = True, calendar: tuple[dt.datetime, dt.datetime] | None = None) -> dict[str, DataFrame]:
    """Rebuild all dimensions and the fact under ``target``; expose ``wide_streams``.

    The calendar spans the data, so no play misses its hour, unless ``calendar`` gives its bounds. With
    ``validate`` the invariants are checked and a failure raises.
    """
    listens, songs, states = _inputs(spark, root)
    return build_tables_from(spark, listens, songs, states, target, validate, calendar)


def build_tables_from(spark: SparkSession, listens: DataFrame, songs: DataFrame, states: DataFrame,
                      target: str | None = None, validate: bool = True,
                      calendar: tuple[dt.datetime, dt.datetime] | None = None) -> dict[str, DataFrame]:
    """``build_tables`` over given DataFrames (staged plays, catalogue, region codes)."""
    prepare(spark)
    target = target or work_dir(spark, "star")
    lo, hi = calendar or star.calendar_bounds(listens)
    tables: dict[str, DataFrame] = {}
    tables["dim_songs"] = overwrite_table(star.dim_songs(songs), f"{target}/dim_songs")
    tables["dim_artists"] = overwrite_table(star.dim_artists(songs), f"{target}/dim_artists")
    tables["dim_users"] = overwrite_table(star.dim_users(listens), f"{target}/dim_users")
    tables["dim_location"] = overwrite_table(star.dim_location(listens, states), f"{target}/dim_location")
    tables["dim_datetime"] = overwrite_table(star.dim_datetime(spark, lo, hi), f"{target}/dim_datetime")
    # The fact resolves against the stored dimensions, so keys always point at stored rows.
    dims = star.StarInputs(
        users=tables["dim_users"],
        artists=star.artist_groups(songs),
        songs=star.song_lookup(songs),
        regions=star.region_names(states),
        calendar_start=lo, calendar_end=hi)
    fact = star.fact_streams(star.resolve_plays(listens, dims)).withColumn("play_date", F.to_date("ts"))
    tables["fact_streams"] = overwrite_table(fact, f"{target}/fact_streams", partition_by=["play_date"],
                                             order_by=["ts"]).select(*star.FACT_COLUMNS)
    wide = star.wide_from_tables(tables["fact_streams"], tables["dim_users"], tables["dim_artists"],
                                 tables["dim_songs"], tables["dim_datetime"], tables["dim_location"])
    wide.createOrReplaceTempView("wide_streams")
    tables["wide_streams"] = spark.table("wide_streams")
    if validate:
        checks.assert_checks_pass(checks.star_schema_checks(tables, listens))
    return tables


BUILD_ORDER = ("dim_songs", "dim_artists", "dim_users", "dim_location", "dim_datetime",
               "fact_streams", "wide_streams")


def build_star_schema(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Rebuild the star schema, in the folder ``target`` if one is given, and report each object's row count."""
    tables = build_tables(spark, root, target)
    counts = None
    for name in BUILD_ORDER:
        part = tables[name].agg(F.count(F.lit(1)).cast("long").alias("rows")) \
            .select(F.lit(name).alias("object_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


CHECKS_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])


def star_schema_checks(spark: SparkSession, root: str) -> DataFrame:
    """Build the star schema and report every invariant with its violations."""
    tables = build_tables(spark, root, validate=False)
    listens, _, _ = _inputs(spark, root)
    results = checks.star_schema_checks(tables, listens)
    checks.assert_checks_pass(results)
    return spark.createDataFrame([(n, v, v == 0) for n, v in results], CHECKS_SCHEMA)


def fact_streams_incremental_day(spark: SparkSession, root: str, day: str = "2024-03-01") -> DataFrame:
    """Load one day of plays into a partitioned fact table without rebuilding it.

    The user dimension of all plays up to that day is stored first; the load itself reads only the day's plays.
    """
    listens, songs, states = _inputs(spark, root)
    known = listens.where(F.col("ts") < F.lit(day_bounds(day)[1]))
    users = overwrite_table(star.dim_users(known), work_dir(spark, "dim_users"))
    table = f"fact_streams_{uuid.uuid4().hex[:12]}"
    create_fact_table(spark, table, work_dir(spark, "fact_by_day"))
    dims = star.StarInputs(users, star.artist_groups(songs), star.song_lookup(songs), star.region_names(states))
    return load_fact_day(spark, table, listens, dims, day)
