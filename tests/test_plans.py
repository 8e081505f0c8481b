"""Physical plans: no nested-loop or cartesian joins, no Python in the star schema,
no shuffle in the ingest decode, and scans that read only the columns they use."""

import pytest

from playmart.jobs import dashboard, lake, reports, star
from playmart.sources.tables import read_table
from playmart.streaming.ingest import decode_stream


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [star.fact_streams, star.wide_plays, dashboard.top_songs,
                                 dashboard.active_users, reports.unresolved_plays])
def test_star_plans_are_jvm_joins(spark, sf001, job):
    text = plan(job(spark, sf001))
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text, bad


def test_decode_is_a_narrow_map(spark, sf001):
    records = read_table(spark, sf001, "wire_messages")
    text = plan(decode_stream(records, "listen_events"))
    assert "Exchange" not in text and "EvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan(dashboard.top_songs(spark, sf001))
    assert "user_agent" not in text and "registration" not in text
    decoded = plan(lake.decode_wire_messages(spark, sf001))
    assert "msg_key" not in decoded


@pytest.mark.parametrize("job", [dashboard.top_songs, dashboard.top_songs_by_state, dashboard.top_artists,
                                 dashboard.active_users, dashboard.plays_by_hour_of_week, dashboard.plays_by_location])
def test_metrics_without_user_attributes_scan_plays_once(spark, sf001, job):
    text = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    scans = [line for line in text.splitlines() if "Relation [" in line and "session_id#" in line]
    assert len(scans) == 1
