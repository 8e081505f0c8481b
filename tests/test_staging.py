"""Daily staging: exact day contents, reruns, empty days and untouched neighbours."""

import pytest

from playmart.jobs import staging as staging_jobs
from playmart.plans import staging
from playmart.sources.tables import read_table

QUERIES = {
    "stage_daily_listen_events": staging_jobs.stage_daily_listen_events,
    "stage_daily_page_view_events": staging_jobs.stage_daily_page_view_events,
    "stage_daily_auth_events": staging_jobs.stage_daily_auth_events,
    "daily_load_all_topics": staging_jobs.daily_load_all_topics,
    "stage_backfill_range": staging_jobs.stage_backfill_range,
}


def _multiset(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_reruns_and_neighbours(spark, sf001):
    db = staging_jobs.new_staging(spark)
    lake = read_table(spark, sf001, "listen_events")
    feb29 = _multiset(staging.stage_day(spark, lake, db, "listen_events", "2024-02-29"))
    mar01 = _multiset(staging.stage_day(spark, lake, db, "listen_events", "2024-03-01"))
    assert feb29 and mar01
    # Loading again, before or after other days, changes nothing.
    assert _multiset(staging.stage_day(spark, lake, db, "listen_events", "2024-02-29")) == feb29
    assert _multiset(staging.staged_day(spark, db, "listen_events", "2024-03-01")) == mar01
    # A day without plays stages zero rows and leaves the others alone.
    assert staging.stage_day(spark, lake, db, "listen_events", "2023-06-01").count() == 0
    assert _multiset(staging.staged_day(spark, db, "listen_events", "2024-02-29")) == feb29


def test_empty_lake_day_clears_stale_rows(spark, sf001):
    db = staging_jobs.new_staging(spark)
    lake = read_table(spark, sf001, "listen_events")
    assert staging.stage_day(spark, lake, db, "listen_events", "2024-03-01").count() > 0
    assert staging.stage_day(spark, lake.limit(0), db, "listen_events", "2024-03-01").count() == 0


def test_backfill_twice_is_the_same(spark, sf001):
    db = staging_jobs.new_staging(spark)
    once = _multiset(staging_jobs.stage_backfill_range(spark, sf001, "2024-02-28", "2024-03-02", db))
    twice = _multiset(staging_jobs.stage_backfill_range(spark, sf001, "2024-02-28", "2024-03-02", db))
    assert once == twice and len(once) == 12


def test_day_load_prunes_lake_partitions(spark, tmp_path, sf001):
    lake_path = str(tmp_path / "lake")
    rows = staging.staged_rows(read_table(spark, sf001, "listen_events"), "listen_events")
    rows.write.partitionBy("year", "month", "day").parquet(lake_path)
    lake = spark.read.parquet(lake_path)
    plan = staging.lake_day(lake, "2024-03-01")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "day" in plan
    assert "PushedFilters" in plan and "ts" in plan
