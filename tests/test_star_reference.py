"""Star-schema and dashboard queries against the independent reference SQL."""

import pytest

from playmart.jobs import dashboard, star
from playmart.plans.sql import reference_sql
from tests.conftest import data_root
from tests.helpers import assert_same, duck

QUERIES = {
    "dim_songs": star.dim_songs,
    "dim_artists": star.dim_artists,
    "dim_users": star.dim_users,
    "dim_location": star.dim_location,
    "fact_streams": star.fact_streams,
    "fact_streams_incremental_day": star.fact_streams_incremental_day,
    "dim_datetime": star.dim_datetime,
    "build_star_schema": star.build_star_schema,
    "top_songs": dashboard.top_songs,
    "top_songs_by_state": dashboard.top_songs_by_state,
    "top_artists": dashboard.top_artists,
    "active_users": dashboard.active_users,
    "user_demographics": dashboard.user_demographics,
    "plays_by_hour_of_week": dashboard.plays_by_hour_of_week,
    "paid_play_share_daily": dashboard.paid_play_share_daily,
    "plays_by_location": dashboard.plays_by_location,
    "level_conversions_daily": dashboard.level_conversions_daily,
    "weekly_retention_cohorts": dashboard.weekly_retention_cohorts,
    "listening_time_per_user": dashboard.listening_time_per_user,
    "new_listeners_daily": dashboard.new_listeners_daily,
}


_CONS = {}


def _con(scale):
    if scale not in _CONS:
        _CONS[scale] = duck(data_root(scale))
    return _CONS[scale]


@pytest.fixture(scope="module")
def con(sf001):
    return _con("sf0.01")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, name, scale):
    assert_same(QUERIES[name](spark, data_root(scale)), _con(scale), reference_sql(name))


def test_wide_view_matches_single_pass(spark, sf001, con):
    view = star.wide_streams(spark, sf001)
    assert_same(view, con, reference_sql("wide_streams"))
    assert_same(star.wide_plays(spark, sf001), con, reference_sql("wide_streams"))
