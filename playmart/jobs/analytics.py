"""Approximate-aggregate and learned-model jobs over the staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import prepare, work_dir
from playmart.plans import approx, features, models, reports
from playmart.sources.storage import overwrite_table
from playmart.sources.tables import read_table


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, root, name)


def approx_distinct_listeners_daily(spark: SparkSession, root: str) -> DataFrame:
    """Plays and a fixed-memory estimate of distinct listeners per day."""
    return approx.distinct_listeners_daily(_t(spark, root, "listen_events"))


def approx_session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of session length in minutes."""
    return approx.session_length_quantiles(reports.session_summary(_t(spark, root, "page_view_events")))


def approx_heavy_hitter_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs with at least half a percent of all plays, from one pass."""
    return approx.heavy_hitter_songs(_t(spark, root, "listen_events"))


def artist_transition_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of artists over within-session transitions."""
    return models.artist_transition_rank(_t(spark, root, "listen_events"))


def artist_transition_rank_personalised(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each listener, the ``k`` artists that sessions most often lead to from the artists they already play."""
    return models.artists_to_try(_t(spark, root, "listen_events"), k)


def related_artists(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each artist, the ``k`` artists that its listeners also play."""
    return models.related_artists(_t(spark, root, "listen_events"), k)


def listener_features_daily(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the table of each listener's last seven days as of every date, by date, in the folder ``target`` if one is given."""
    rows = features.listener_features_daily(_t(spark, root, "listen_events"))
    return overwrite_table(rows, target or work_dir(spark, "listener_features"), partition_by=["as_of_date"]).select(*rows.columns)


def user_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segments of listeners by k-means."""
    return models.user_segments(_t(spark, root, "listen_events"), _t(spark, root, "page_view_events"))


def song_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten unplayed catalogue songs per listener by implicit-feedback ALS."""
    return models.song_recommendations(_t(spark, root, "listen_events"), _t(spark, root, "songs"))


def churn_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of held-out users from page-view behaviour; the model is saved."""
    page_views = _t(spark, root, "page_view_events")
    return models.churn_prediction(page_views, model_path=work_dir(spark, "churn_model"))
