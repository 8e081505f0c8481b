"""Star schema kept up to date without its raw plays, and corrected after a new edition of the song catalogue.

Both change lasting tables (``playmart.sources.editions``) in place: only the dates concerned are resolved and written, the others keep their
data folders, and readers see everything switch at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import clean_name
from playmart.operators.history import type2_history
from playmart.plans import refresh, star
from playmart.schemas import LISTEN, SONG_COLUMNS, staging_schema
from playmart.sources.editions import Edition, latest_edition, publish

CATALOGUE = "songs"


def _stored(spark: SparkSession, edition: Edition, name: str) -> DataFrame:
    return edition.table(spark, name, refresh.star_schemas(spark)[name])


def stored_catalogue(spark: SparkSession, edition: Edition) -> DataFrame:
    """The song catalogue that the edition's star schema was built from."""
    return edition.table(spark, CATALOGUE, T.StructType([T.StructField(name, dtype) for name, dtype in SONG_COLUMNS]))


def _calendar(hours: DataFrame) -> tuple[dt.datetime, dt.datetime] | None:
    first, last = hours.agg(F.min("date_key"), F.max("date_key")).first()
    return None if first is None else tuple(dt.datetime.fromtimestamp(key, dt.timezone.utc) for key in (first, last))


# ---------------------------------------------------------------- taking in new days

def take_in_days(spark: SparkSession, target: str, plays: DataFrame, songs: DataFrame, states: DataFrame) -> Edition:
    """Add the plays of new dates to the star schema under ``target``, without those it was built from.

    New dates are those after the last one it holds; plays of earlier dates are taken to be in it already, so a second run changes nothing.
    The catalogue and the region codes are the ones it was built with. Under an empty ``target``, this builds it from ``plays``.
    """
    before = latest_edition(spark, target)
    held = max(before.parts.get("fact_streams", {}), default=None)
    new = plays if held is None else plays.where(F.col("ts") >= F.lit(dt.datetime.fromisoformat(f"{held}T00:00:00+00:00") + dt.timedelta(days=1)))
    if new.isEmpty():
        return before
    edition = before.after()
    first, last = star.calendar_bounds(new)
    if known := _calendar(_stored(spark, before, "dim_datetime")):
        first, last = min(first, known[0]), max(last, known[1])
    else:
        edition.store(songs.select(*[name for name, _ in SONG_COLUMNS]), CATALOGUE)
        edition.store(star.dim_songs(songs), "dim_songs")
        edition.store(star.dim_artists(songs), "dim_artists")
    edition.store(_continued_users(_stored(spark, before, "dim_users"), new), "dim_users")
    edition.store(_stored(spark, before, "dim_location").unionByName(star.dim_location(new, states)).distinct(), "dim_location")
    edition.store(star.dim_datetime(spark, first, last), "dim_datetime")
    dims = star.StarInputs(_stored(spark, edition, "dim_users"), star.artist_groups(songs), star.song_lookup(songs), star.region_names(states), first, last)
    fact = star.fact_streams(star.resolve_plays(new, dims))
    edition.store_days(fact.withColumn("play_date", F.to_date("ts")), "fact_streams", "play_date", [])
    return publish(spark, edition)


def _continued_users(users: DataFrame, plays: DataFrame) -> DataFrame:
    """The user dimension after ``plays``, all of which are later than any play it was built from.

    Each user's current version stands in for all their earlier plays: as a play just before the new ones, it starts the history of these.
    What becomes of it keeps its key and first date, so earlier plays still point to it. Closed versions stay.
    """
    latest = users.where(F.col("current_row") == 1)
    day = F.lit(plays.agg(F.min(F.to_date("ts"))).first()[0])
    seeds = latest.select("user_id", (day.cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")).alias("ts"), *star.USER_ATTRIBUTES)
    history = type2_history(seeds.unionByName(plays.select("user_id", "ts", *star.USER_ATTRIBUTES)), key="user_id", ts="ts", tracked=star.USER_ATTRIBUTES,
                            flat_keys=star.FLAT_USER_IDS, flat_tiebreak=["level", "last_name", "first_name", "gender"])
    known = users.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_versions"), F.max(F.when(F.col("current_row") == 1, F.struct("user_key", "row_activation_date"))).alias("_current"))
    numbered = history.join(known, "user_id", "left").withColumn("version", F.col("version") + F.coalesce(F.col("_versions") - 1, F.lit(0)).cast("int"))
    goes_on = F.col("_current").isNotNull() & (F.col("version") == F.col("_versions"))
    rows = star.users_from_history(numbered.withColumn("valid_from", F.when(goes_on, F.col("_current.row_activation_date")).otherwise(F.col("valid_from"))))
    return users.where(F.col("current_row") == 0).unionByName(rows)


# ---------------------------------------------------------------- a new edition of the catalogue

def _differing(old: DataFrame, new: DataFrame, by: list[str], key: str) -> DataFrame:
    """The values of ``by`` that have another ``key`` in ``new`` than in ``old``, or are in only one of them."""
    both = old.select(*by, F.col(key).alias("_old")).join(new.select(*by, F.col(key).alias("_new")), by, "full")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select(*by)


def apply_catalogue(spark: SparkSession, target: str, songs: DataFrame, states: DataFrame) -> DataFrame:
    """Replace the catalogue behind the star schema under ``target`` and correct the plays whose song or artist key it changes.

    Only dates with such plays are resolved again. Returns, per UTC date, the staged plays, how many of them changed, and how many were fully
    resolved before and after. A second run with the same catalogue publishes nothing.
    """
    before = latest_edition(spark, target)
    catalogue = stored_catalogue(spark, before)
    named = lambda lookup: lookup.withColumnRenamed("artist_name", "name")
    changed_songs = _differing(named(star.song_lookup(catalogue)), named(star.song_lookup(songs)), ["name", "title"], "song_key")
    changed_artists = _differing(star.artist_groups(catalogue), star.artist_groups(songs), ["name"], "artist_key")
    # Plays are counted per day and song before they meet the changes, so a popular song is one row a day.
    played = (before.table(spark, LISTEN, staging_schema(LISTEN))
              .groupBy(F.to_date("ts").alias("event_date"), clean_name("artist").alias("name"), F.col("song").alias("title")).agg(F.count(F.lit(1)).alias("n")))
    changed = F.col("_song").isNotNull() | F.col("_artist").isNotNull()
    days = (played.join(changed_songs.withColumn("_song", F.lit(True)), ["name", "title"], "left")
            .join(changed_artists.withColumn("_artist", F.lit(True)), "name", "left")
            .groupBy("event_date").agg(F.sum("n").alias("plays"), F.coalesce(F.sum(F.when(changed, F.col("n"))), F.lit(0)).alias("changed_plays")))
    found = days.collect()  # one row per day
    after = _with_catalogue(spark, before, songs, states, [str(r["event_date"]) for r in found if r["changed_plays"]])
    out = spark.createDataFrame(found, days.schema)
    for edition, name in ((before, "resolved_before"), (after, "resolved_after")):
        out = out.join(resolved_by_day(refresh.read_objects(spark, edition)["wide_streams"], **{name: F.count(F.lit(1))}), "event_date", "left")
    return out.fillna(0, ["resolved_before", "resolved_after"])


def _with_catalogue(spark: SparkSession, before: Edition, songs: DataFrame, states: DataFrame, days: list[str]) -> Edition:
    fingerprint = refresh.fingerprint(songs)
    if before.notes["lookups"][0] == fingerprint:
        return before
    edition = before.after()
    edition.notes["lookups"][0] = fingerprint
    edition.store(songs.select(*[name for name, _ in SONG_COLUMNS]), CATALOGUE)
    edition.store(star.dim_songs(songs), "dim_songs")
    edition.store(star.dim_artists(songs), "dim_artists")
    if days:
        first, last = _calendar(_stored(spark, before, "dim_datetime"))
        dims = star.StarInputs(_stored(spark, before, "dim_users"), star.artist_groups(songs), star.song_lookup(songs), star.region_names(states), first, last)
        fact = star.fact_streams(star.resolve_plays(before.table(spark, LISTEN, staging_schema(LISTEN), days=days), dims))
        edition.store_days(fact.withColumn("play_date", F.to_date("ts")), "fact_streams", "play_date", days)
    return publish(spark, edition)


def resolved_by_day(wide: DataFrame, **counts: Column) -> DataFrame:
    """``counts`` over the reporting view, per UTC date of the plays."""
    return wide.groupBy(F.to_date("timestamp").alias("event_date")).agg(*[count.alias(name) for name, count in counts.items()])
