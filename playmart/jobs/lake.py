"""Lake jobs: replay stored broker records through the topic ingests, and batch decodes.

The ingest jobs run the same streaming queries as production, over stored
records read as a file stream with an available-now trigger, and return what
a later batch job reads back from the lake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import prepare, work_dir
from playmart.schemas import AUTH, LISTEN, PAGE_VIEW, TOPICS
from playmart.sources.storage import is_folder, overwrite_table
from playmart.sources.tables import read_table
from playmart.sources.wire import decode_records, event_time, field_types, kafka_records, quarantine_reason, stored_records, value_text
from playmart.streaming.ingest import (
    SMOKE_TRIGGER,
    await_side_by_side,
    read_lake,
    start_all_topics,
    start_topic_ingest,
)

RECORDS_FILE = "wire_messages.parquet"


def replay_records(spark: SparkSession, root: str) -> DataFrame:
    """Stored broker records of ``root`` as a stream; where the table is a folder, files that arrive later too."""
    table = f"{root.rstrip('/')}/{RECORDS_FILE}"
    return stored_records(spark, table) if is_folder(spark, table) else stored_records(spark, root, RECORDS_FILE)


def ingest_topic(spark: SparkSession, root: str, topic: str) -> DataFrame:
    prepare(spark)
    base = work_dir(spark, f"ingest_{topic}")
    query = start_topic_ingest(replay_records(spark, root), topic, f"{base}/lake",
                               f"{base}/checkpoint", available_now=True)
    query.awaitTermination()
    return read_lake(spark, f"{base}/lake", topic)


def ingest_from_brokers(spark: SparkSession, brokers: str, lake: str, checkpoints: str) -> None:
    """Ingest all topics from Kafka into the folders ``lake``/<topic> until one of the queries ends."""
    prepare(spark)
    queries = start_all_topics(lambda topic: kafka_records(spark, brokers, topic), lake, checkpoints)
    await_side_by_side(spark, queries)


def ingest_listen_events(spark: SparkSession, root: str) -> DataFrame:
    """Decode the listen topic into the date-partitioned lake; return its content."""
    return ingest_topic(spark, root, LISTEN)


def ingest_page_view_events(spark: SparkSession, root: str) -> DataFrame:
    """Decode the page-view topic into the date-partitioned lake; return its content."""
    return ingest_topic(spark, root, PAGE_VIEW)


def ingest_auth_events(spark: SparkSession, root: str) -> DataFrame:
    """Decode the login topic into the date-partitioned lake; return its content."""
    return ingest_topic(spark, root, AUTH)


def ingest_all_topics(spark: SparkSession, root: str) -> DataFrame:
    """Run the three topic ingests side by side; report rows and corrupt rows per topic."""
    prepare(spark)
    base = work_dir(spark, "ingest_all")
    queries = start_all_topics(lambda topic: replay_records(spark, root), f"{base}/lake", f"{base}/checkpoint", available_now=True)
    await_side_by_side(spark, queries, backlog_only=True)
    present = read_table(spark, root, "wire_messages").where(F.col("topic").isin(*TOPICS)) \
        .select("topic").distinct()
    counts = None
    for topic in TOPICS:
        part = (read_lake(spark, f"{base}/lake/{topic}", topic)
                .agg(F.count(F.lit(1)).alias("rows_written"),
                     F.count("corrupt_record").alias("corrupt_rows"))
                .select(F.lit(topic).alias("topic"), "rows_written", "corrupt_rows"))
        counts = part if counts is None else counts.unionByName(part)
    return counts.join(present, "topic", "left_semi")


def ingest_listen_unpartitioned(spark: SparkSession, root: str) -> DataFrame:
    """Smoke ingest: the listen topic into one flat folder on a 30-second trigger."""
    prepare(spark)
    base = work_dir(spark, "ingest_flat")
    query = start_topic_ingest(replay_records(spark, root), LISTEN, f"{base}/lake", f"{base}/checkpoint",
                               trigger=SMOKE_TRIGGER, available_now=True, partitioned=False)
    query.awaitTermination()
    return read_lake(spark, f"{base}/lake", LISTEN)


def decode_wire_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch decode of every stored record with its coordinates."""
    prepare(spark)
    return decode_records(read_table(spark, root, "wire_messages"))


def quarantine_malformed_messages(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable records (not JSON, or no event time) to their own table."""
    prepare(spark)
    records = read_table(spark, root, "wire_messages").where(F.col("topic").isin(*TOPICS))
    bad = quarantine_reason(records).where(F.col("reason").isNotNull()).select(
        "topic", "topic_partition", "topic_offset", "msg_ts", value_text("value").alias("raw_value"), "reason")
    return overwrite_table(bad, work_dir(spark, "quarantine"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and event day: records, those arriving after the day ended, max delay."""
    prepare(spark)
    decoded = event_time(read_table(spark, root, "wire_messages").select("topic", "msg_ts", "value")) \
        .where(F.col("ts").isNotNull())
    return (decoded.groupBy("topic", F.to_date("ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.to_date("msg_ts") > F.to_date("ts"), 1)).alias("late_records"),
                 F.max(F.unix_millis("msg_ts") - F.unix_millis("ts")).alias("max_delay_ms")))


def wire_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """JSON fields and value types of each topic's records, how often and since when."""
    prepare(spark)
    return field_types(read_table(spark, root, "wire_messages"))
