"""Behaviour and data-quality report jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import prepare
from playmart.jobs.star import resolved_plays
from playmart.operators.history import type2_history
from playmart.plans import reports, star
from playmart.sources.tables import read_table

EVENT_TABLES = ("listen_events", "page_view_events", "auth_events")


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per listening session from page views."""
    return reports.session_summary(_t(spark, root, "page_view_events"))


def song_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one song directly following another in a session."""
    return reports.song_transitions(_t(spark, root, "listen_events"))


def page_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users reaching Home, a play, Upgrade and Submit Upgrade in order."""
    return reports.page_funnel(_t(spark, root, "page_view_events"))


def page_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Requests and users per page, method and status."""
    return reports.page_status_summary(_t(spark, root, "page_view_events"))


def auth_failure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily login attempts, failures and failing users."""
    return reports.auth_failure_summary(_t(spark, root, "auth_events"))


def churned_users(spark: SparkSession, root: str) -> DataFrame:
    """Users who cancelled, with their activity before cancelling."""
    return reports.churned_users(_t(spark, root, "page_view_events"), _t(spark, root, "listen_events"))


def platform_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Plays and listeners per client platform."""
    return reports.platform_breakdown(_t(spark, root, "listen_events"))


def unresolved_plays(spark: SparkSession, root: str) -> DataFrame:
    """Plays failing to resolve each star-schema key."""
    return reports.unresolved_plays(star.fact_streams(resolved_plays(spark, root)))


def unknown_states_report(spark: SparkSession, root: str) -> DataFrame:
    """Region codes in plays that the lookup lacks."""
    return reports.unknown_states_report(_t(spark, root, "listen_events"), _t(spark, root, "state_codes"))


def catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue entries that would multiply or merge plays."""
    return reports.catalogue_conflicts(_t(spark, root, "songs"))


def duplicate_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact repeated rows per event table and day."""
    out = None
    for name in EVENT_TABLES:
        part = reports.duplicate_rows_by_day(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts and shares of every event-table column."""
    out = None
    for name in EVENT_TABLES:
        part = reports.null_counts(_t(spark, root, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def user_level_as_of(spark: SparkSession, root: str, as_of: str = "2024-03-01") -> DataFrame:
    """Each user's level and profile valid on ``as_of``."""
    listens = _t(spark, root, "listen_events")
    return reports.user_level_as_of(star.dim_users(listens), as_of)


def lake_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """A handful of plays, to inspect the table's schema and contents."""
    return _t(spark, root, "listen_events").limit(n)


def ad_exposure_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily ad load by subscription level."""
    return reports.ad_exposure_daily(_t(spark, root, "page_view_events"))


def peak_concurrent_plays_daily(spark: SparkSession, root: str) -> DataFrame:
    """The greatest number of songs playing at one moment of each day."""
    return reports.peak_concurrent_plays(_t(spark, root, "listen_events"))


def shared_accounts_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that play music in several sessions at the same time."""
    return reports.shared_accounts(_t(spark, root, "listen_events"))


def reconcile_plays_with_page_views(spark: SparkSession, root: str) -> DataFrame:
    """Plays that either topic lacks, and plays on which the two disagree, per day."""
    return reports.reconcile_plays(_t(spark, root, "listen_events"), _t(spark, root, "page_view_events"))


def unlisted_songs_report(spark: SparkSession, root: str) -> DataFrame:
    """Played songs missing from the catalogue, with the entry probably meant."""
    return reports.unlisted_songs(_t(spark, root, "listen_events"), _t(spark, root, "songs"))
