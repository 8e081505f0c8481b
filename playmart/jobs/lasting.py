"""Whole jobs over tables that last: the nightly load, and records that reach the dashboard while they arrive.

The lasting tables live under one folder, ``target``. ``read_tables`` gives them by name, as of the last job that finished.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import prepare, work_dir
from playmart.jobs.lake import replay_records
from playmart.jobs.star import build_tables_from
from playmart.plans import maintenance, refresh, reports, staging, star, upkeep
from playmart.schemas import LISTEN, PAGE_VIEW, TOPICS
from playmart.sources.editions import latest_edition
from playmart.sources.storage import overwrite_table
from playmart.sources.tables import read_table
from playmart.sources.wire import decode_records
from playmart.streaming.ingest import read_lake, start_all_topics


def read_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """The three staging tables, the star schema and the reporting view under ``target``."""
    prepare(spark)
    return refresh.read_objects(spark, latest_edition(spark, target))


def nightly_refresh(spark: SparkSession, root: str, day: str, target: str) -> DataFrame:
    """Load the finished day ``day`` of all topics, then update the star schema; report every object's rows before and after.

    ``root`` holds the lake's event tables, the catalogue and the region codes. Readers see the tables under ``target`` as they were
    until all of them are ready. Running the job again for the same day leaves the same content.
    """
    prepare(spark)
    before = latest_edition(spark, target)
    lake = {topic: read_table(spark, root, topic) for topic in TOPICS}
    after = refresh.refresh(spark, target, lake, read_table(spark, root, "songs"), read_table(spark, root, "state_codes"),
                            {topic: [day] for topic in TOPICS})
    sizes = refresh.object_sizes(spark, before).withColumnRenamed("rows", "rows_before")
    return sizes.join(refresh.object_sizes(spark, after).withColumnRenamed("rows", "rows_after"), "object_name")


def records_to_tables(spark: SparkSession, source: Callable[[str], DataFrame], songs: DataFrame, states: DataFrame, target: str,
                      stop: Callable[[], bool], trigger: str = "2 minutes", pause_seconds: float = 600) -> None:
    """Ingest the topics' records and keep the tables under ``target`` up to date with them, until ``stop`` says so.

    ``source`` gives a topic's stream of records. Between pauses, the days on which records have landed are staged again, however late the
    records came, and the star schema follows. The ingests stop between two commits: what they had not committed is read again by the next run,
    which continues from the same folder. After they have stopped, their last records are staged too.
    """
    prepare(spark)
    queries = start_all_topics(source, f"{target}/lake", f"{target}/checkpoints", trigger=trigger)
    try:
        while all(q.isActive for q in queries.values()) and not stop():
            _update(spark, songs, states, target)
            time.sleep(pause_seconds)
    finally:
        for query in queries.values():
            query.stop()
    _update(spark, songs, states, target)
    for topic, query in queries.items():
        if query.exception() is not None:
            raise RuntimeError(f"ingest of {topic} failed") from query.exception()


def _update(spark: SparkSession, songs: DataFrame, states: DataFrame, target: str) -> None:
    lake = {topic: read_lake(spark, f"{target}/lake/{topic}", topic) for topic in TOPICS}
    days, rows = refresh.changed_days(spark, latest_edition(spark, target), lake)
    if any(days.values()):
        refresh.refresh(spark, target, lake, songs, states, days, (star.DEFAULT_CALENDAR_START, star.DEFAULT_CALENDAR_END), rows)


def live_records_to_dashboard(spark: SparkSession, root: str, target: str | None = None, stop: Callable[[], bool] | None = None) -> DataFrame:
    """Take stored broker records in as a stream, up to the dashboard's daily figures.

    Without ``stop`` the job ends once it has taken up all records there are. With the same ``target``, a later run adds what is new.
    """
    prepare(spark)
    target = target or work_dir(spark, "live_records")

    def drained() -> bool:
        for query in spark.streams.active:
            if query.name in {f"ingest_{topic}" for topic in TOPICS}:
                query.processAllAvailable()
        return True

    records_to_tables(spark, lambda topic: replay_records(spark, root).where(F.col("topic") == topic), read_table(spark, root, "songs"),
                      read_table(spark, root, "state_codes"), target, stop or drained, trigger="0 seconds", pause_seconds=0)
    return refresh.daily_figures(read_tables(spark, target))


def erase_cancelled_users(spark: SparkSession, databases: Sequence[str], songs: DataFrame, states: DataFrame, star_target: str) -> DataFrame:
    """Erase everyone who cancelled their account, then rebuild the star schema under ``star_target`` from the plays that remain.

    ``databases`` hold the three event tables each, the last one being staging, which the star schema is built from. The page views of all of them
    tell who cancelled; nobody is forgotten if an earlier run stopped between two tables. Page views are therefore erased last. Reports the last
    database's rows per table and day.
    """
    prepare(spark)
    cancelled = None
    for database in databases:
        found = spark.table(f"{database}.{PAGE_VIEW}").where(F.col("user_id").isNotNull() & (F.col("page") == reports.CANCEL_PAGE)).select("user_id")
        cancelled = found if cancelled is None else cancelled.union(found)
    users = overwrite_table(cancelled.distinct(), work_dir(spark, "cancelled_users"))
    report = None
    for topic in sorted(TOPICS, key=lambda t: t == PAGE_VIEW):
        for database in databases:
            days = maintenance.erase_users(spark, f"{database}.{topic}", users).select(F.lit(topic).alias("table_name"), "*")
        report = days if report is None else report.unionByName(days)
    build_tables_from(spark, spark.table(f"{databases[-1]}.{LISTEN}"), songs, states, star_target)
    return report


def repair_lake(lake: DataFrame, restored: str, records: DataFrame) -> DataFrame:
    """Restore the decoded records that the lake has lost and the broker still holds; return the lake."""
    prepare(lake.sparkSession)
    return maintenance.restore_missing(lake, restored, records, decode_records)


def expire_raw_events(spark: SparkSession, lake: str, staged: str, before: dt.date, arrived: DataFrame, songs: DataFrame, states: DataFrame,
                      star_target: str) -> DataFrame:
    """Delete the plays of dates before ``before`` from the databases ``lake`` and ``staged``, then take in those that have arrived since.

    The star schema under ``star_target`` keeps the deleted plays: it takes in what is staged before anything is deleted, and the new days are added
    to it in place. Reports, per UTC date, the plays in staging and in the star schema, those fully resolved, and those of paying users.
    A second run changes nothing.
    """
    prepare(spark)
    plays = f"{staged}.{LISTEN}"
    upkeep.take_in_days(spark, star_target, spark.table(plays), songs, states)
    for database in (lake, staged):
        maintenance.expire_days(spark, f"{database}.{LISTEN}", before)
    new = staging.staged_rows(arrived.where(F.to_date("ts") >= F.lit(before)), LISTEN)
    first, last = new.agg(F.min(F.to_date("ts")), F.max(F.to_date("ts"))).first()
    if first is not None:
        staging.stage_range(spark, new, lake, LISTEN, first, last)
        staging.stage_range(spark, spark.table(f"{lake}.{LISTEN}"), staged, LISTEN, first, last)
    tables = refresh.read_objects(spark, upkeep.take_in_days(spark, star_target, spark.table(plays), songs, states))
    by_date = lambda rows, name: rows.groupBy(F.to_date("ts").alias("event_date")).agg(F.count(F.lit(1)).alias(name))
    resolved = upkeep.resolved_by_day(tables["wide_streams"], resolved_plays=F.count(F.lit(1)), paid_plays=F.count_if(F.col("level") == "paid"))
    return (by_date(tables["fact_streams"], "fact_plays").join(by_date(spark.table(plays), "staged_plays"), "event_date", "left")
            .join(resolved, "event_date", "left").fillna(0)
            .select("event_date", "staged_plays", "fact_plays", "resolved_plays", "paid_plays"))


def apply_catalogue_update(spark: SparkSession, target: str, songs: DataFrame, states: DataFrame) -> DataFrame:
    """Take in a new edition of the song catalogue and correct the earlier plays it affects; report each date."""
    prepare(spark)
    return upkeep.apply_catalogue(spark, target, songs, states)


def adopt_wire_field(spark: SparkSession, table: str, records: DataFrame, field: str, column: str) -> DataFrame:
    """Keep the JSON text field ``field`` as ``column`` of a lake table, filled for the records that the broker still holds; return the table.

    Later records carry it too if they are decoded with ``decode_records(records, {field: column})``.
    """
    prepare(spark)
    return maintenance.adopt_field(spark, table, column, decode_records(records, {field: column}))
