"""From broker records to dashboard metrics: ingest, stage, build, report."""

from pyspark.sql import functions as F

from playmart.config import work_dir
from playmart.jobs.star import build_tables_from
from playmart.plans import metrics, staging
from playmart.schemas import LISTEN, TOPICS
from playmart.sources.tables import read_table
from playmart.sources.wire import stored_records
from playmart.streaming.ingest import await_side_by_side, read_lake, start_all_topics


def test_records_to_metrics(spark, sf001):
    base = work_dir(spark, "end_to_end")
    records = stored_records(spark, sf001, "wire_messages.parquet")
    queries = start_all_topics(lambda topic: records, f"{base}/lake", f"{base}/checkpoint", available_now=True)
    await_side_by_side(spark, queries, backlog_only=True)

    db = "e2e_staging"
    staging.create_staging_tables(spark, db, f"{base}/staging")
    for topic in TOPICS:
        lake = read_lake(spark, f"{base}/lake/{topic}", topic)
        staging.stage_range(spark, lake, db, topic, "2024-02-15", "2024-03-20")
    lake = read_lake(spark, f"{base}/lake/{LISTEN}", LISTEN)
    in_range = lake.where(F.to_date("ts").between("2024-02-15", "2024-03-20"))
    staged = spark.table(f"{db}.{LISTEN}")
    assert staged.count() == in_range.count()

    tables = build_tables_from(spark, staged, read_table(spark, sf001, "songs"),
                               read_table(spark, sf001, "state_codes"), f"{base}/star")
    assert tables["fact_streams"].count() == staged.count()
    top = metrics.top_songs(tables["wide_streams"]).collect()
    assert len(top) == 10 and [r.position for r in top] == list(range(1, 11))
    assert top[0].plays >= top[-1].plays
