"""Live-metric jobs: replay stored records or tables as streams until drained.

Each job starts the production streaming query with an available-now
trigger over the folder's files, waits for it to finish, and returns the
query's current result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import prepare, work_dir
from playmart.jobs.lake import replay_records
from playmart.sources.tables import read_table, table_stream
from playmart.sources.wire import RECORD_SCHEMA, value_text
from playmart.streaming import keyed, live


def _paths(spark: SparkSession, name: str) -> tuple[str, str]:
    prepare(spark)
    base = work_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_plays_per_window(spark: SparkSession, root: str) -> DataFrame:
    """Play counts per 5-minute event-time window from the listen topic."""
    out, cp = _paths(spark, "plays_per_window")
    live.start_plays_per_window(replay_records(spark, root), out, cp, available_now=True).awaitTermination()
    return live.plays_per_window_result(spark, out)


def stream_dedup_redelivered(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payload per topic once, with its first copy and number of copies."""
    out, cp = _paths(spark, "dedup")
    records = replay_records(spark, root)
    first = keyed.start_first_deliveries(records, f"{out}/first", f"{cp}/first", available_now=True)
    copies = live.start_payload_copies(records, f"{out}/copies", f"{cp}/copies", available_now=True)
    first.awaitTermination()
    copies.awaitTermination()
    return live.payload_copies_result(spark, f"{out}/copies", spark.read.schema(RECORD_SCHEMA).parquet(f"{out}/first"))


def stream_dedup_first_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct payload per topic once, as it was first delivered."""
    out, cp = _paths(spark, "first_deliveries")
    keyed.start_first_deliveries(replay_records(spark, root), out, cp, available_now=True).awaitTermination()
    return spark.read.schema(RECORD_SCHEMA).parquet(out).select("topic", "topic_partition", "topic_offset", "msg_ts", value_text("value").alias("value_text"))


def stream_login_to_first_play(spark: SparkSession, root: str) -> DataFrame:
    """Each session's wait from its first successful login to its first song."""
    out, cp = _paths(spark, "first_songs")
    keyed.start_login_to_first_play(table_stream(spark, root, "auth_events"), table_stream(spark, root, "listen_events"), out, cp,
                                    available_now=True).awaitTermination()
    return keyed.login_to_first_play_result(spark, out)


def stream_session_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per-user activity sessions split by 30 minutes of silence."""
    out, cp = _paths(spark, "sessions")
    live.start_session_windows(table_stream(spark, root, "listen_events"), out, cp,
                               available_now=True).awaitTermination()
    return live.session_windows_result(spark, out)


def stream_active_users_sliding(spark: SparkSession, root: str) -> DataFrame:
    """Distinct listeners and plays in one-hour windows sliding every 15 minutes."""
    out, cp = _paths(spark, "sliding")
    live.start_active_users_sliding(table_stream(spark, root, "listen_events"), out, cp,
                                    available_now=True).awaitTermination()
    return live.active_users_sliding_result(spark, out)


def stream_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a user's subscription level, from the play stream."""
    out, cp = _paths(spark, "level_changes")
    live.start_level_changes(table_stream(spark, root, "listen_events"), out, cp,
                             available_now=True).awaitTermination()
    return live.level_changes_result(spark, out)


def stream_auth_failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Users with three or more failed logins in a 10-minute window."""
    out, cp = _paths(spark, "auth_alerts")
    live.start_auth_failure_counts(table_stream(spark, root, "auth_events"), out, cp,
                                   available_now=True).awaitTermination()
    return live.auth_failure_alerts_result(spark, out)


def stream_enrich_listens(spark: SparkSession, root: str) -> DataFrame:
    """Live listen records with their catalogue song id, year and tempo."""
    out, cp = _paths(spark, "enrich")
    live.start_enrich_listens(replay_records(spark, root), read_table(spark, root, "songs"), out, cp,
                              available_now=True).awaitTermination()
    return spark.read.parquet(out)


def stream_running_song_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running play counts per song from the listen topic."""
    out, cp = _paths(spark, "song_counts")
    live.start_running_song_counts(replay_records(spark, root), out, cp, available_now=True).awaitTermination()
    return live.running_song_counts_result(spark, out)
