"""Dashboard metric jobs over the reporting view's rows.

Each job computes the fully resolved plays from staging in one pass (the same
rows the ``wide_streams`` view holds) and aggregates them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import prepare
from playmart.jobs.star import wide_plays, wide_plays_without_users
from playmart.operators.history import type2_history
from playmart.plans import metrics, star
from playmart.sources.tables import read_table


def top_songs(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played songs among resolved plays."""
    return metrics.top_songs(wide_plays_without_users(spark, root), k)


def top_songs_by_state(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The k most played songs in each region."""
    return metrics.top_songs_by_state(wide_plays_without_users(spark, root), k)


def top_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k most played artists with their distinct listeners."""
    return metrics.top_artists(wide_plays_without_users(spark, root), k)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays per hour, day, ISO week and month."""
    return metrics.active_users(wide_plays_without_users(spark, root))


def user_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays by gender, level and region."""
    return metrics.user_demographics(wide_plays(spark, root))


def plays_by_hour_of_week(spark: SparkSession, root: str) -> DataFrame:
    """Plays per weekday and hour, all 168 cells."""
    return metrics.plays_by_hour_of_week(wide_plays_without_users(spark, root))


def paid_play_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of resolved plays made by paying subscribers."""
    return metrics.paid_play_share_daily(wide_plays(spark, root))


def plays_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Resolved plays and listeners per listening location."""
    return metrics.plays_by_location(wide_plays_without_users(spark, root))


def level_conversions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily upgrades and downgrades between consecutive user versions."""
    prepare(spark)
    listens = read_table(spark, root, "listen_events")
    history = type2_history(listens, "user_id", "ts", star.USER_ATTRIBUTES, star.FLAT_USER_IDS,
                            ["level", "last_name", "first_name", "gender"])
    return metrics.level_conversions_daily(history)


def weekly_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of first-time listeners and how many return each week."""
    prepare(spark)
    return metrics.weekly_retention_cohorts(read_table(spark, root, "listen_events"))


def listening_time_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per-listener plays, seconds, distinct songs, first and last play."""
    prepare(spark)
    return metrics.listening_time_per_user(read_table(spark, root, "listen_events"))


def new_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """First-time listeners per day and their plays that day."""
    prepare(spark)
    return metrics.new_listeners_daily(read_table(spark, root, "listen_events"))
