"""Features of listeners as of a date, for models that mustn't see what came later."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_DAYS = 7


def _counted_days(key: Sequence[str]) -> Column:
    """For how many dates from its own on a row stands for its ``key`` in the window: until the key's next row, or until it leaves the window."""
    following = F.lead("play_date").over(Window.partitionBy(*key).orderBy("play_date"))
    return F.coalesce(F.least(F.datediff(following, "play_date"), F.lit(WINDOW_DAYS)), F.lit(WINDOW_DAYS))


def listener_features_daily(listens: DataFrame) -> DataFrame:
    """Each user's plays, variety and recency over the seven dates that end with each date up to the latest in the table.

    A song played on several dates of a window must count once. Each date on which it is played therefore counts only until the song's next date,
    so that distinct songs, and artists likewise, are plain sums. Rows spread over the dates of their windows only once there is one per user and date.
    """
    latest = listens.agg(F.max(F.to_date("ts"))).first()[0]
    offsets = range(WINDOW_DAYS)
    songs = (listens.where(F.col("user_id").isNotNull())
             .groupBy("user_id", F.to_date("ts").alias("play_date"), "artist", "song")
             .agg(F.count(F.lit(1)).alias("plays"), F.sum("duration").alias("seconds"))
             .withColumn("_days", F.when(F.col("artist").isNotNull() & F.col("song").isNotNull(), _counted_days(["user_id", "artist", "song"]))))
    artists = (songs.groupBy("user_id", "play_date", "artist")
               .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"), *[F.count_if(F.col("_days") > i).alias(f"songs_{i}") for i in offsets])
               .withColumn("_days", F.when(F.col("artist").isNotNull(), _counted_days(["user_id", "artist"]))))
    dates = (artists.groupBy("user_id", "play_date")
             .agg(F.sum("plays").alias("plays"), F.sum("seconds").alias("seconds"), *[F.sum(f"songs_{i}").alias(f"songs_{i}") for i in offsets],
                  *[F.count_if(F.col("_days") > i).alias(f"artists_{i}") for i in offsets]))
    windows = F.explode(F.array(*[F.struct(F.lit(i).alias("age"), F.col(f"songs_{i}").alias("songs"), F.col(f"artists_{i}").alias("artists"))
                                  for i in offsets])).alias("w")
    return (dates.select("user_id", "play_date", "plays", "seconds", windows)
            .withColumn("as_of_date", F.date_add("play_date", F.col("w.age"))).where(F.col("as_of_date") <= F.lit(latest).cast("date"))
            .groupBy("user_id", "as_of_date")
            .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("active_days"), F.sum("w.songs").alias("distinct_songs"),
                 F.sum("w.artists").alias("distinct_artists"), F.coalesce(F.sum("seconds"), F.lit(0.0)).alias("listened_seconds"),
                 F.min("w.age").alias("days_since_play")))
