"""Daily staging jobs: load explicit UTC days of the three topics from the lake.

The given event tables stand for the decoded lake. Each job creates its own
staging namespace under the session's shared work folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import prepare, work_dir
from playmart.plans import staging
from playmart.schemas import AUTH, LISTEN, PAGE_VIEW, TOPICS
from playmart.sources.tables import read_table


def new_staging(spark: SparkSession) -> str:
    """Create a fresh staging namespace with its three tables; return its name."""
    prepare(spark)
    database = f"staging_{uuid.uuid4().hex[:12]}"
    staging.create_staging_tables(spark, database, work_dir(spark, "staging"))
    return database


def stage_daily(spark: SparkSession, root: str, topic: str, day, database: str | None = None) -> DataFrame:
    """Load day ``day`` of one topic into staging; return that day's staged rows."""
    database = database or new_staging(spark)
    return staging.stage_day(spark, read_table(spark, root, topic), database, topic, day)


def stage_daily_listen_events(spark: SparkSession, root: str, day: str = "2024-03-01") -> DataFrame:
    """Stage one UTC day of plays, replacing that day."""
    return stage_daily(spark, root, LISTEN, day)


def stage_daily_page_view_events(spark: SparkSession, root: str, day: str = "2024-03-01") -> DataFrame:
    """Stage one UTC day of page views, replacing that day."""
    return stage_daily(spark, root, PAGE_VIEW, day)


def stage_daily_auth_events(spark: SparkSession, root: str, day: str = "2024-03-01") -> DataFrame:
    """Stage one UTC day of login attempts, replacing that day."""
    return stage_daily(spark, root, AUTH, day)


def daily_load_all_topics(spark: SparkSession, root: str, day: str = "2024-03-01",
                          database: str | None = None, target: str | None = None) -> DataFrame:
    """Create staging if absent, in the folder ``target`` if one is given, load day ``day`` of all three topics, report rows per topic.

    A topic that fails doesn't keep the others from loading; its error is raised after them.
    """
    prepare(spark)
    database = database or f"staging_{uuid.uuid4().hex[:12]}"
    staging.create_staging_tables(spark, database, target or work_dir(spark, "staging"))
    out, errors = None, []
    for topic in TOPICS:
        try:
            rows = stage_daily(spark, root, topic, day, database)
        except Exception as error:
            error.add_note(f"while loading {topic} of {day}")
            errors.append(error)
            continue
        part = rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(topic).alias("topic"), "rows")
        out = part if out is None else out.unionByName(part)
    if errors:
        raise errors[0] if len(errors) == 1 else RuntimeError(f"{len(errors)} topics failed: {errors}")
    return out


def stage_backfill_range(spark: SparkSession, root: str, first: str = "2024-02-20",
                         last: str = "2024-03-13", database: str | None = None) -> DataFrame:
    """Replace every day of a range in all three staging tables; report rows per topic and day."""
    database = database or new_staging(spark)
    for topic in TOPICS:
        staging.stage_range(spark, read_table(spark, root, topic), database, topic, first, last)
    return staging.day_counts(spark, database, TOPICS, first, last)
