"""Dashboard metrics over the reporting view, and listener totals over staged plays.

Counts are aggregated map-side before any shuffle; distinct counts work from
pre-aggregated (group, user) pairs, so a busy group or user never ships its
raw plays to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranked(groups: DataFrame, k: int, order: list, partition: list[str] | None = None) -> DataFrame:
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return (groups.withColumn("position", F.row_number().over(w))
                .where(F.col("position") <= k))
    # Global top-k: each task keeps its own k best, then k rows are ranked.
    top = groups.orderBy(*order).limit(k)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def top_songs(wide: DataFrame, k: int = 10) -> DataFrame:
    """Most played (artist, song) pairs, ties broken by the names."""
    groups = wide.groupBy("artist_name", "song_name").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_name").asc(), F.col("song_name").asc()]
    return _ranked(groups, k, order).select(
        F.col("position").cast("int"), "artist_name", "song_name", "plays")


def top_songs_by_state(wide: DataFrame, k: int = 3) -> DataFrame:
    """The k most played songs in each region."""
    groups = wide.groupBy("state", "artist_name", "song_name").agg(F.count(F.lit(1)).alias("plays"))
    order = [F.col("plays").desc(), F.col("artist_name").asc(), F.col("song_name").asc()]
    return _ranked(groups, k, order, ["state"]).select(
        "state", F.col("position").cast("int"), "artist_name", "song_name", "plays")


def top_artists(wide: DataFrame, k: int = 10) -> DataFrame:
    """Most played artists, with their distinct listeners."""
    per_user = wide.groupBy("artist_name", "user_id").agg(F.count(F.lit(1)).alias("n"))
    groups = per_user.groupBy("artist_name").agg(F.sum("n").alias("plays"),
                                                 F.count("user_id").alias("listeners"))
    order = [F.col("plays").desc(), F.col("artist_name").asc()]
    return _ranked(groups, k, order).select(
        F.col("position").cast("int"), "artist_name", "plays", "listeners")


GRAINS = ("hour", "day", "week", "month")


def active_users(wide: DataFrame, grains=GRAINS) -> DataFrame:
    """Distinct listeners and plays per period, for each grain.

    Plays are first reduced to (hour, user) counts; every coarser period is a
    truncation of the hour, so one aggregation serves all grains.
    """
    hourly = (wide.groupBy(F.date_trunc("hour", "timestamp").alias("_hour"), "user_id")
              .agg(F.count(F.lit(1)).alias("n")))
    periods = F.array(*[F.struct(F.lit(g).alias("grain"), F.date_trunc(g, "_hour").alias("period_start"))
                        for g in grains])
    per_user = (hourly.select(F.explode(periods).alias("_p"), "user_id", "n")
                .groupBy("_p.grain", "_p.period_start", "user_id").agg(F.sum("n").alias("n")))
    return per_user.groupBy("grain", "period_start").agg(
        F.count("user_id").alias("users"), F.sum("n").cast("long").alias("plays"))


def user_demographics(wide: DataFrame) -> DataFrame:
    """Distinct listeners and plays by gender, level and region."""
    per_user = (wide.groupBy("gender", "level", "state", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("gender", "level", "state").agg(
        F.count("user_id").alias("users"), F.sum("n").cast("long").alias("plays"))


def plays_by_hour_of_week(wide: DataFrame) -> DataFrame:
    """Plays for each of the 168 weekday-hour cells, with their share of all plays."""
    counts = wide.groupBy(F.col("day_of_week").cast("int").alias("day_of_week"),
                          F.hour("date_hour").alias("hour")).agg(F.count(F.lit(1)).alias("plays"))
    grid = wide.sparkSession.range(168).select(
        (F.col("id") / 24).cast("int").alias("day_of_week"), (F.col("id") % 24).cast("int").alias("hour"))
    cells = grid.join(F.broadcast(counts), ["day_of_week", "hour"], "left").fillna(0, ["plays"])
    total = F.sum("plays").over(Window.partitionBy())
    return cells.select("day_of_week", "hour", F.col("plays").cast("long"),
                        F.when(total > 0, F.col("plays") / total).otherwise(F.lit(0.0)).alias("share"))


def paid_play_share_daily(wide: DataFrame) -> DataFrame:
    """Per UTC date: plays, plays by paying subscribers, and their share."""
    return (wide.groupBy(F.to_date("timestamp").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.count(F.when(F.col("level") == "paid", 1)).alias("paid_plays"))
            .withColumn("paid_share", F.col("paid_plays") / F.col("plays")))


def plays_by_location(wide: DataFrame) -> DataFrame:
    """Resolved plays and distinct listeners per listening location."""
    per_user = (wide.groupBy("location_key", "city", "state", "latitude", "longitude", "user_id")
                .agg(F.count(F.lit(1)).alias("n")))
    return per_user.groupBy("location_key", "city", "state", "latitude", "longitude").agg(
        F.sum("n").cast("long").alias("plays"), F.count("user_id").alias("users"))


def level_conversions_daily(history: DataFrame) -> DataFrame:
    """Daily upgrades (free to paid) and downgrades (paid to free) between versions.

    ``history`` is the user history with its ``version`` numbers; each pair of
    consecutive versions is dated by the later one's start.
    """
    w = Window.partitionBy("user_id").orderBy("version")
    pairs = history.select("user_id", F.col("valid_from").alias("change_date"),
                           F.lag("level").over(w).alias("_from"), F.col("level").alias("_to"))
    up = (F.col("_from") == "free") & (F.col("_to") == "paid")
    down = (F.col("_from") == "paid") & (F.col("_to") == "free")
    changes = pairs.where(up | down)
    return changes.groupBy("change_date").agg(
        F.count(F.when(up, 1)).alias("upgrades"),
        F.count(F.when(down, 1)).alias("downgrades"),
        F.count_distinct("user_id").alias("users_converting"))


def weekly_retention_cohorts(listens: DataFrame) -> DataFrame:
    """Share of each weekly cohort that plays again in each later week."""
    weeks = (listens.where(F.col("user_id").isNotNull())
             .select("user_id", F.to_date(F.date_trunc("week", "ts")).alias("week")).distinct())
    with_cohort = weeks.withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
    active = (with_cohort.groupBy("cohort_week",
                                  (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    sizes = active.where(F.col("week_offset") == 0).select(
        "cohort_week", F.col("active_users").alias("cohort_size"))
    # One scalar from a plain scan: the last week holding any play bounds every cohort's offsets.
    last_week = (listens.where(F.col("user_id").isNotNull())
                 .agg(F.max(F.to_date(F.date_trunc("week", "ts")))).first()[0])
    if last_week is None:
        last_week = "1970-01-05"
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(F.lit(last_week).cast("date"), "cohort_week") / 7)
                             .cast("int"))).alias("week_offset"))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", F.col("week_offset").cast("int"), "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    (F.coalesce("active_users", F.lit(0)) / F.col("cohort_size")).alias("retention")))


def listening_time_per_user(listens: DataFrame) -> DataFrame:
    """Per listener: plays, seconds listened, distinct songs, first and last play."""
    return (listens.where(F.col("user_id").isNotNull())
            .groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.coalesce(F.sum("duration"), F.lit(0.0)).alias("listened_seconds"),
                 F.count_distinct("artist", "song").alias("distinct_songs"),
                 F.min("ts").alias("first_play"), F.max("ts").alias("last_play")))


def new_listeners_daily(listens: DataFrame) -> DataFrame:
    """Per UTC date: listeners whose first play falls on it, and the plays they made that day.

    Each listener's first day comes from one per-user minimum; the day's
    plays are then counted per (listener, day) before joining, so only one
    row per active listener and day is shuffled.
    """
    rows = listens.where(F.col("user_id").isNotNull()).select("user_id", F.to_date("ts").alias("play_date"))
    per_day = rows.groupBy("user_id", "play_date").agg(F.count(F.lit(1)).alias("n"))
    first = per_day.groupBy("user_id").agg(F.min("play_date").alias("play_date"))
    return (per_day.join(first, ["user_id", "play_date"])
            .groupBy("play_date")
            .agg(F.count(F.lit(1)).alias("new_listeners"), F.sum("n").cast("long").alias("plays")))
