"""Streaming jobs, replayed to the end, against the reference SQL of their final result."""

import pytest

from playmart.jobs import live
from playmart.plans.sql import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same, duck

QUERIES = {
    "stream_plays_per_window": live.stream_plays_per_window,
    "stream_dedup_redelivered": live.stream_dedup_redelivered,
    "stream_dedup_first_delivery": live.stream_dedup_first_delivery,
    "stream_login_to_first_play": live.stream_login_to_first_play,
    "stream_session_windows": live.stream_session_windows,
    "stream_active_users_sliding": live.stream_active_users_sliding,
    "stream_level_changes": live.stream_level_changes,
    "stream_auth_failure_alerts": live.stream_auth_failure_alerts,
    "stream_enrich_listens": live.stream_enrich_listens,
    "stream_running_song_counts": live.stream_running_song_counts,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    root = data_root(scale)
    assert_same(QUERIES[name](spark, root), duck(root), reference_sql(name))
