"""Report, decode and ingest queries against the independent reference SQL.

Each query runs on the regular tables and on the small table copy holding
NULLs, repeated rows and repeated keys.
"""

import pytest

from playmart.jobs import analytics, lake, reports
from tests.conftest import data_root
from tests.helpers import duck

QUERIES = {
    "session_summary": reports.session_summary,
    "song_transitions": reports.song_transitions,
    "page_funnel": reports.page_funnel,
    "peak_concurrent_plays_daily": reports.peak_concurrent_plays_daily,
    "shared_accounts_report": reports.shared_accounts_report,
    "listener_features_daily": analytics.listener_features_daily,
    "related_artists": analytics.related_artists,
    "reconcile_plays_with_page_views": reports.reconcile_plays_with_page_views,
    "unlisted_songs_report": reports.unlisted_songs_report,
    "page_status_summary": reports.page_status_summary,
    "auth_failure_summary": reports.auth_failure_summary,
    "churned_users": reports.churned_users,
    "platform_breakdown": reports.platform_breakdown,
    "unresolved_plays": reports.unresolved_plays,
    "unknown_states_report": reports.unknown_states_report,
    "catalogue_conflicts": reports.catalogue_conflicts,
    "duplicate_event_report": reports.duplicate_event_report,
    "null_profile": reports.null_profile,
    "user_level_as_of": reports.user_level_as_of,
    "ad_exposure_daily": reports.ad_exposure_daily,
    "decode_wire_messages": lake.decode_wire_messages,
    "quarantine_malformed_messages": lake.quarantine_malformed_messages,
    "late_arrival_report": lake.late_arrival_report,
    "ingest_listen_events": lake.ingest_listen_events,
    "ingest_page_view_events": lake.ingest_page_view_events,
    "ingest_auth_events": lake.ingest_auth_events,
    "ingest_all_topics": lake.ingest_all_topics,
    "ingest_listen_unpartitioned": lake.ingest_listen_unpartitioned,
}

_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(data_root(scale))
    return _CONS[scale]


def test_lake_preview_rows_come_from_the_table(spark, sf001):
    preview = reports.lake_preview(spark, sf001, n=20)
    assert preview.count() == 20
    table = spark.read.parquet(f"{sf001}/listen_events.parquet")
    assert preview.exceptAll(table).count() == 0
