"""Star schema over staged plays: five dimensions, the play fact and the wide view.

All builders are pure DataFrame functions. The fact and the reporting view
share one pass, ``resolve_plays``, which attaches every dimension's key and
attributes to each play with one join per dimension; the written-table view
``wide_from_tables`` joins the stored fact back to the stored dimensions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import clean_name, hour_key, round6, surrogate_key
from playmart.operators.history import join_valid_version, type2_history
from playmart.operators.joins import broadcast_if_bounded

# The calendar's default span, both ends included.
DEFAULT_CALENDAR_START = dt.datetime(2023, 10, 1, 0, 0, tzinfo=dt.timezone.utc)
DEFAULT_CALENDAR_END = dt.datetime(2024, 12, 31, 0, 0, tzinfo=dt.timezone.utc)

# Users whose history is not tracked: the shared guest account.
FLAT_USER_IDS = (0,)

# Unknown members appended to the song, artist and location dimensions.
UNKNOWN_SONG_ID = "N" * 19
UNKNOWN_ARTIST_ID = "N" * 15
UNKNOWN_TEXT = "NA"

USER_ATTRIBUTES = ["first_name", "last_name", "gender", "registration", "level"]


def _typed_row(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([tuple(values[f.name] for f in schema.fields)], schema)


# ---------------------------------------------------------------- songs

def dim_songs(songs: DataFrame) -> DataFrame:
    """Every catalogue song with a cleaned artist name, plus the unknown member."""
    rows = songs.select(
        F.col("song_id"),
        clean_name("artist_name").alias("artist_name"),
        F.col("duration").cast("double"),
        F.col("key").cast("int"),
        F.col("key_confidence").cast("double"),
        F.col("loudness").cast("double"),
        F.col("song_hotttnesss").cast("double").alias("song_hotness"),
        F.col("tempo").cast("double"),
        F.col("title"),
        F.col("year").cast("int"),
    )
    unknown = _typed_row(songs.sparkSession, {
        "song_id": UNKNOWN_SONG_ID, "artist_name": UNKNOWN_TEXT, "duration": 0.0, "key": -1,
        "key_confidence": -1.0, "loudness": -1.0, "song_hotness": -1.0, "tempo": -1.0,
        "title": UNKNOWN_TEXT, "year": 0,
    }, rows.schema)
    out = rows.unionByName(unknown)
    return out.select(surrogate_key("song_id").alias("song_key"), *out.columns)


def song_lookup(songs: DataFrame) -> DataFrame:
    """One row per (cleaned artist, exact title): the song with the lowest id.

    Several catalogue ids may share an artist and title; picking one keeps a
    play from being counted once per duplicate.
    """
    best = F.min(F.struct("song_id", "duration", "tempo", "year")).alias("_best")
    return (songs.where(F.col("artist_name").isNotNull() & F.col("title").isNotNull())
            .select(clean_name("artist_name").alias("artist_name"), "title", "song_id",
                    F.col("duration").cast("double").alias("duration"),
                    F.col("tempo").cast("double").alias("tempo"),
                    F.col("year").cast("int").alias("year"))
            .groupBy("artist_name", "title").agg(best)
            .select("artist_name", "title", "_best.*")
            .withColumn("song_key", surrogate_key("song_id")))


# ---------------------------------------------------------------- artists

def artist_groups(songs: DataFrame) -> DataFrame:
    """One row per cleaned artist name with the greatest value of each attribute."""
    return (songs.where(F.col("artist_name").isNotNull())
            .select(clean_name("artist_name").alias("name"), "artist_id",
                    F.col("artist_latitude").cast("double").alias("latitude"),
                    F.col("artist_longitude").cast("double").alias("longitude"),
                    F.col("artist_location").alias("location"))
            .groupBy("name")
            .agg(F.max("artist_id").alias("artist_id"), F.max("latitude").alias("latitude"),
                 F.max("longitude").alias("longitude"), F.max("location").alias("location"))
            .withColumn("artist_key", surrogate_key("artist_id", "name"))
            .select("artist_key", "artist_id", "latitude", "longitude", "location", "name"))


def dim_artists(songs: DataFrame) -> DataFrame:
    """Artist dimension: ``artist_groups`` plus the unknown member."""
    rows = artist_groups(songs)
    unknown = _typed_row(songs.sparkSession, {
        "artist_key": None, "artist_id": UNKNOWN_ARTIST_ID, "latitude": 0.0, "longitude": 0.0,
        "location": UNKNOWN_TEXT, "name": UNKNOWN_TEXT,
    }, rows.schema).withColumn("artist_key", surrogate_key("artist_id", "name"))
    return rows.unionByName(unknown)


# ---------------------------------------------------------------- users

def dim_users(listens: DataFrame, flat_user_ids=FLAT_USER_IDS) -> DataFrame:
    """Type-2 user dimension: one version per unbroken run of level and profile."""
    history = type2_history(
        listens, key="user_id", ts="ts", tracked=USER_ATTRIBUTES, flat_keys=flat_user_ids,
        flat_tiebreak=["level", "last_name", "first_name", "gender"],
    )
    return users_from_history(history)


def users_from_history(history: DataFrame) -> DataFrame:
    return history.select(
        surrogate_key("user_id", "valid_from", "version").alias("user_key"),
        F.col("user_id").cast("long"),
        "first_name", "last_name", "gender", "level",
        F.col("registration").cast("long"),
        F.col("valid_from").alias("row_activation_date"),
        F.col("valid_to").alias("row_expiration_date"),
        F.col("is_current").cast("int").alias("current_row"),
    )


# ---------------------------------------------------------------- locations

def trim_state_codes(state_codes: DataFrame) -> DataFrame:
    """Region codes and names with surrounding white space removed."""
    edges = r"^\s+|\s+$"
    return state_codes.select(F.regexp_replace("state_code", edges, "").alias("state_code"),
                              F.regexp_replace("state_name", edges, "").alias("state_name"))


def location_places(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Distinct listening places with region names; misses read 'NA'."""
    states = broadcast_if_bounded(region_names(state_codes))
    places = listens.select("city", "state", round6("lat").alias("latitude"),
                            round6("lon").alias("longitude"))
    return (places.join(states, places["state"] == states["_code"], "left")
            .select("city",
                    F.coalesce("_code", F.lit(UNKNOWN_TEXT)).alias("state_code"),
                    F.coalesce("state_name", F.lit(UNKNOWN_TEXT)).alias("state_name"),
                    "latitude", "longitude")
            .distinct()
            .withColumn("location_key", _location_key())
            .select("location_key", "city", "state_code", "state_name", "latitude", "longitude"))


def _location_key() -> Column:
    # Coordinates are keyed by their fixed 6-decimal text.
    # A coordinate too large for that, which no place on earth has, is keyed by its plain text.
    fixed = lambda c: F.coalesce(F.col(c).try_cast("decimal(38,6)").cast("string"), F.col(c).cast("string"))
    return surrogate_key(fixed("latitude"), fixed("longitude"), "city", "state_name")


def _unknown_location(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return _typed_row(spark, {
        "location_key": None, "city": UNKNOWN_TEXT, "state_code": UNKNOWN_TEXT,
        "state_name": UNKNOWN_TEXT, "latitude": 0.0, "longitude": 0.0,
    }, schema).withColumn("location_key", _location_key())


def dim_location(listens: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Location dimension: ``location_places`` plus the unknown member."""
    rows = location_places(listens, state_codes)
    return rows.unionByName(_unknown_location(listens.sparkSession, rows.schema))


def region_names(state_codes: DataFrame) -> DataFrame:
    """Each trimmed region code once, with its name, for looking up the region of a play.

    Codes may become equal by trimming; the first name in order then stands for all, so that no play is counted twice.
    """
    return (trim_state_codes(state_codes).groupBy(F.col("state_code").alias("_code"))
            .agg(F.coalesce(F.min("state_name"), F.lit(UNKNOWN_TEXT)).alias("state_name")))


# ---------------------------------------------------------------- calendar

def calendar_columns(hour: Column) -> dict[str, Column]:
    """Calendar attributes of an hour; day_of_week runs from 0 (Sunday) to 6."""
    dow = (F.dayofweek(hour) - 1).cast("int")
    return {
        "date_key": F.unix_seconds(hour),
        "date": hour,
        "day_of_week": dow,
        "day_of_month": F.dayofmonth(hour),
        "week_of_year": F.weekofyear(hour),
        "month": F.month(hour),
        "year": F.year(hour),
        "weekend_flag": dow.isin(0, 6),
    }


def dim_datetime(spark: SparkSession, start: dt.datetime = DEFAULT_CALENDAR_START,
                 end: dt.datetime = DEFAULT_CALENDAR_END) -> DataFrame:
    """Hourly calendar from ``start`` to ``end``, both included.

    Rows come from ``spark.range``, so the calendar is generated in parallel
    rather than exploded from one row.
    """
    first, last = _epoch(start), _epoch(end)
    hours = (last - first) // 3600 + 1
    hour = F.timestamp_seconds(F.lit(first) + F.col("id") * 3600)
    cols = calendar_columns(hour)
    return spark.range(max(hours, 0)).select(*[c.alias(n) for n, c in cols.items()])


def _epoch(value: dt.datetime) -> int:
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int(value.timestamp()) // 3600 * 3600


def calendar_bounds(listens: DataFrame) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest play, truncated to the hour (one small aggregate)."""
    # As seconds: collected timestamps would take the driver's own time zone.
    hour = F.unix_seconds(F.date_trunc("hour", "ts"))
    row = listens.agg(F.min(hour).alias("lo"), F.max(hour).alias("hi")).first()
    if row["lo"] is None:
        return DEFAULT_CALENDAR_START, DEFAULT_CALENDAR_START - dt.timedelta(hours=1)
    return tuple(dt.datetime.fromtimestamp(row[name], dt.timezone.utc) for name in ("lo", "hi"))


# ---------------------------------------------------------------- fact and view

@dataclass
class StarInputs:
    """Lookups a play is resolved against."""
    users: DataFrame | None   # dim_users; None where no user attribute is needed
    artists: DataFrame        # artist_groups (no unknown member)
    songs: DataFrame          # song_lookup
    regions: DataFrame        # region_names
    calendar_start: dt.datetime = DEFAULT_CALENDAR_START
    calendar_end: dt.datetime = DEFAULT_CALENDAR_END


def star_inputs(listens: DataFrame, songs: DataFrame, state_codes: DataFrame,
                calendar_start=DEFAULT_CALENDAR_START, calendar_end=DEFAULT_CALENDAR_END) -> StarInputs:
    return StarInputs(dim_users(listens), artist_groups(songs), song_lookup(songs), region_names(state_codes),
                      calendar_start, calendar_end)


def resolve_plays(listens: DataFrame, dims: StarInputs) -> DataFrame:
    """Each play with all five keys and the attributes the reporting view needs.

    One left join per dimension; a miss leaves NULLs. Two keys need no join to their
    dimension: the hour's is computed from ``ts`` and kept only within the
    calendar span, the location's from the play's own place and its region's name.
    """
    users = dims.users.select(
        F.col("user_id").alias("_uid"), "user_key", "first_name", "last_name", "gender", "level",
        F.col("current_row").alias("current_user_row"),
        "row_activation_date", "row_expiration_date")
    out = join_valid_version(resolve_catalogue(listens, dims), users, "user_id", F.to_date("timestamp"),
                             valid_from="row_activation_date", valid_to="row_expiration_date",
                             history_key="_uid")
    return out.select(*WIDE_COLUMNS)


def resolve_catalogue(listens: DataFrame, dims: StarInputs) -> DataFrame:
    """Each play with its user id and everything of ``resolve_plays`` that needs no user history."""
    out = listens.select(
        "ts", "user_id", F.col("city").alias("_city"), F.col("state").alias("_state"),
        clean_name("artist").alias("_artist"), F.col("song").alias("_song"),
        round6("lat").alias("_lat"), round6("lon").alias("_lon"))
    # Catalogue-derived lookups are broadcast when their estimated size allows, so the
    # hottest song or artist never concentrates in one task.
    artists = broadcast_if_bounded(dims.artists.select(
        F.col("name").alias("artist_name"), "artist_key",
        F.col("latitude").alias("artist_latitude"), F.col("longitude").alias("artist_longitude")))
    out = out.join(artists, out["_artist"] == artists["artist_name"], "left")
    songs = broadcast_if_bounded(dims.songs.select(
        F.col("artist_name").alias("_s_artist"), F.col("title").alias("song_name"), "song_key",
        F.col("duration").alias("song_duration"), "tempo"))
    out = out.join(songs, (out["_artist"] == songs["_s_artist"]) & (out["_song"] == songs["song_name"]),
                   "left")
    regions = broadcast_if_bounded(dims.regions.select("_code", F.col("state_name").alias("_region")))
    out = out.join(regions, out["_state"] == regions["_code"], "left")
    # A play whose region is unknown has no location, unless its region reads 'NA' like the dimension's.
    placed = (F.col("_city").isNotNull() & F.col("_lat").isNotNull() & F.col("_lon").isNotNull()
              & (F.col("_code").isNotNull() | (F.col("_state") == UNKNOWN_TEXT)))
    out = out.withColumns({
        "city": F.when(placed, F.col("_city")), "latitude": F.when(placed, F.col("_lat")),
        "longitude": F.when(placed, F.col("_lon")),
        "state_name": F.when(placed, F.coalesce("_region", F.lit(UNKNOWN_TEXT)))})
    hour = F.date_trunc("hour", "ts")
    lo, hi = _epoch(dims.calendar_start), _epoch(dims.calendar_end)
    key = hour_key("ts")
    in_span = (key >= lo) & (key <= hi)
    cal = calendar_columns(hour)
    return out.select(
        "user_id", "artist_key", "artist_latitude", "artist_longitude", "artist_name",
        "song_key", "song_duration", "tempo", "song_name",
        F.when(in_span, key).alias("date_key"),
        F.when(in_span, cal["date"]).alias("date_hour"),
        F.when(in_span, cal["day_of_month"]).alias("day_of_month"),
        F.when(in_span, cal["day_of_week"]).alias("day_of_week"),
        F.when(placed, _location_key()).alias("location_key"), "city", F.col("state_name").alias("state"),
        "latitude", "longitude", F.col("ts").alias("timestamp"),
    )


FACT_COLUMNS = ["user_key", "artist_key", "song_key", "date_key", "location_key", "ts"]
WIDE_COLUMNS = [
    "user_key", "first_name", "last_name", "gender", "level", "user_id", "current_user_row",
    "artist_key", "artist_latitude", "artist_longitude", "artist_name",
    "song_key", "song_duration", "tempo", "song_name",
    "date_key", "date_hour", "day_of_month", "day_of_week",
    "location_key", "city", "state", "latitude", "longitude", "timestamp",
]
KEY_COLUMNS = ["user_key", "artist_key", "song_key", "date_key", "location_key"]


def fact_streams(resolved: DataFrame) -> DataFrame:
    """One row per play with its five keys; misses stay NULL."""
    return resolved.select(*KEY_COLUMNS, F.col("timestamp").alias("ts"))


def wide_streams(resolved: DataFrame) -> DataFrame:
    """Fully resolved plays with dimension attributes; any miss drops the play."""
    return resolved.dropna(subset=KEY_COLUMNS).select(*WIDE_COLUMNS)


def wide_without_users(listens: DataFrame, dims: StarInputs) -> DataFrame:
    """The rows of the reporting view without user attributes but for the id.

    A play with a user id always lies within one of that user's versions, so the history isn't needed.
    """
    keys = ["user_id"] + [k for k in KEY_COLUMNS if k != "user_key"]
    return resolve_catalogue(listens, dims).dropna(subset=keys)


def wide_from_tables(fact: DataFrame, users: DataFrame, artists: DataFrame, songs: DataFrame,
                     calendar: DataFrame, locations: DataFrame) -> DataFrame:
    """The reporting view as inner joins of the stored fact to the stored dimensions."""
    u = users.select("user_key", "first_name", "last_name", "gender", "level", "user_id",
                     F.col("current_row").alias("current_user_row"))
    a = artists.select("artist_key", F.col("latitude").alias("artist_latitude"),
                       F.col("longitude").alias("artist_longitude"), F.col("name").alias("artist_name"))
    s = songs.select("song_key", F.col("duration").alias("song_duration"), "tempo",
                     F.col("title").alias("song_name"))
    d = calendar.select("date_key", F.col("date").alias("date_hour"), "day_of_month", "day_of_week")
    loc = locations.select("location_key", "city", F.col("state_name").alias("state"),
                           "latitude", "longitude")
    out = (fact.join(u, "user_key").join(a, "artist_key").join(s, "song_key")
           .join(d, "date_key").join(loc, "location_key"))
    return out.select(*[c if c != "timestamp" else F.col("ts").alias("timestamp") for c in WIDE_COLUMNS])
