"""Lasting staging tables and star schema, brought up to date day by day and switched together.

Staging is kept by day for each topic. A refresh replaces the days it is given, rebuilds the dimensions from all
staged plays, and resolves only the plays from the first replaced day on: later days never change how earlier
plays resolve. If the catalogue or the region codes have changed, all plays are resolved again. Everything is then
published as one edition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import row_digest
from playmart.plans import star
from playmart.plans.staging import staged_rows
from playmart.schemas import LISTEN, SONG_COLUMNS, TOPICS, staging_schema
from playmart.sources.editions import Edition, latest_edition, publish

STAR_TABLES = ("dim_songs", "dim_artists", "dim_users", "dim_location", "dim_datetime", "fact_streams")
OBJECTS = (*TOPICS, *STAR_TABLES, "wide_streams")


def fingerprint(lookup: DataFrame) -> str:
    """Changes when any row does; rows' order doesn't matter."""
    rows = lookup.select(F.conv(F.left(F.hex(row_digest(lookup)), F.lit(15)), 16, 10).cast("decimal(38,0)").alias("row"))
    return "{}-{}".format(*rows.agg(F.count("row"), F.sum("row")).first())


def _of_days(lake: DataFrame, days: list[str]) -> DataFrame:
    """Lake rows of the given UTC dates; partition columns and ``ts`` are filtered where they are read."""
    first, last = (dt.datetime.fromisoformat(d).replace(tzinfo=dt.timezone.utc) for d in (min(days), max(days)))
    wanted = [dt.date.fromisoformat(d) for d in days]
    rows = lake.where((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last + dt.timedelta(days=1))) & F.to_date("ts").isin(wanted))
    return rows.where(F.make_date("year", "month", "day").isin(wanted)) if {"year", "month", "day"} <= set(lake.columns) else rows


def refresh(spark: SparkSession, target: str, lake: Mapping[str, DataFrame], songs: DataFrame, states: DataFrame,
            days: Mapping[str, Iterable[str]], calendar: tuple[dt.datetime, dt.datetime] | None = None, notes: dict | None = None) -> Edition:
    """Replace days of the staging tables under ``target`` with the lake's rows, and update the star schema built on them.

    ``lake`` holds the rows of each topic and ``days`` the dates (YYYY-MM-DD, UTC) to load per topic. The calendar spans all staged plays
    unless its bounds are given. Running this again with the same rows leaves the same content.
    """
    edition = latest_edition(spark, target).after()
    for topic, wanted in days.items():
        if wanted := sorted(wanted):
            rows = staged_rows(_of_days(lake[topic], wanted), topic)
            edition.store_days(rows.withColumn("event_date", F.to_date("ts")), topic, "event_date", wanted)
    edition.notes.update(notes or {})

    plays = edition.table(spark, LISTEN, staging_schema(LISTEN))
    bounds = calendar or star.calendar_bounds(plays)
    edition.store(star.dim_songs(songs), "dim_songs")
    edition.store(star.dim_artists(songs), "dim_artists")
    edition.store(star.dim_users(plays), "dim_users")
    edition.store(star.dim_location(plays, states), "dim_location")
    edition.store(star.dim_datetime(spark, *bounds), "dim_datetime")

    lookups = [fingerprint(songs), fingerprint(states), *(str(b) for b in calendar or ())]
    before = edition.notes.get("lookups", [None])
    kept = before == lookups
    if before[0] != lookups[0]:
        edition.store(songs.select(*[name for name, _ in SONG_COLUMNS]), "songs")
    edition.notes["lookups"] = lookups
    since = min(days.get(LISTEN, ()), default="9999-12-31") if kept else ""
    dims = star.StarInputs(edition.table(spark, "dim_users", star_schemas(spark)["dim_users"]), star.artist_groups(songs), star.song_lookup(songs),
                           star.region_names(states), *bounds)
    fact = star.fact_streams(star.resolve_plays(edition.table(spark, LISTEN, staging_schema(LISTEN), since), dims))
    edition.store_days(fact.withColumn("play_date", F.to_date("ts")), "fact_streams", "play_date",
                       [day for day in edition.parts.get("fact_streams", ()) if day >= since])
    return publish(spark, edition)


def star_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    """Column names and types of the stored star-schema tables."""
    text = {"dim_songs": "song_key string, song_id string, artist_name string, duration double, key int, key_confidence double, loudness double, "
                         "song_hotness double, tempo double, title string, year int",
            "dim_artists": "artist_key string, artist_id string, latitude double, longitude double, location string, name string",
            "dim_users": "user_key string, user_id bigint, first_name string, last_name string, gender string, level string, registration bigint, "
                         "row_activation_date date, row_expiration_date date, current_row int",
            "dim_location": "location_key string, city string, state_code string, state_name string, latitude double, longitude double",
            "dim_datetime": "date_key bigint, date timestamp, day_of_week int, day_of_month int, week_of_year int, month int, year int, "
                            "weekend_flag boolean",
            "fact_streams": "user_key string, artist_key string, song_key string, date_key bigint, location_key string, ts timestamp"}
    return {name: T._parse_datatype_string(columns) for name, columns in text.items()}


def read_objects(spark: SparkSession, edition: Edition) -> dict[str, DataFrame]:
    """All tables of an edition by name, with the reporting view ``wide_streams`` over them."""
    tables = {topic: edition.table(spark, topic, staging_schema(topic)) for topic in TOPICS}
    tables |= {name: edition.table(spark, name, schema) for name, schema in star_schemas(spark).items()}
    tables["wide_streams"] = star.wide_from_tables(tables["fact_streams"], tables["dim_users"], tables["dim_artists"], tables["dim_songs"],
                                                   tables["dim_datetime"], tables["dim_location"])
    return tables


def object_sizes(spark: SparkSession, edition: Edition) -> DataFrame:
    """Rows of every object in an edition."""
    tables = read_objects(spark, edition)
    counts = [tables[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("object_name"), "rows") for name in OBJECTS]
    out = counts[0]
    for part in counts[1:]:
        out = out.unionByName(part)
    return out


def changed_days(spark: SparkSession, edition: Edition, lake: Mapping[str, DataFrame]) -> tuple[dict[str, list[str]], dict]:
    """Per topic, the dates whose number of rows in an append-only lake differs from when they were last staged, and all numbers now."""
    now = {topic: {str(r[0]): r[1] for r in rows.where(F.col("ts").isNotNull()).groupBy(F.to_date("ts")).count().collect()}
           for topic, rows in lake.items()}
    before = edition.notes.get("lake_rows", {})
    return {t: [d for d, n in days.items() if before.get(t, {}).get(d) != n] for t, days in now.items()}, {"lake_rows": now}


def daily_figures(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per UTC date with any staged event: plays, page views and logins, and the resolved plays with their distinct listeners."""
    counts = None
    for topic, name in zip(TOPICS, ("plays", "page_views", "logins"), strict=True):
        part = tables[topic].groupBy(F.to_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias(name))
        counts = part if counts is None else counts.join(part, "event_date", "full")
    per_user = tables["wide_streams"].groupBy(F.to_date("timestamp").alias("event_date"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    resolved = per_user.groupBy("event_date").agg(F.sum("n").alias("resolved_plays"), F.count("user_id").alias("listeners"))
    return (counts.join(resolved, "event_date", "left")
            .select("event_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("plays", "page_views", "logins", "resolved_plays", "listeners")]))
