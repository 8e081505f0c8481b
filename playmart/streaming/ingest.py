"""Continuous ingest of broker topics into a date-partitioned Parquet lake.

Each topic runs as its own streaming query: filter the topic, decode the
value, append Parquet files partitioned by the event's UTC year, month and
day. The decode is a narrow map, so the stream never shuffles. Every query
has its own checkpoint, so a restart resumes at the first uncommitted batch,
and the file sink's commit log keeps batch readers from seeing files of a
batch that never committed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import TOPICS, lake_schema
from playmart.sources.wire import decode_topic

INGEST_TRIGGER = "2 minutes"
SMOKE_TRIGGER = "30 seconds"
LAKE_PARTITIONS = ("year", "month", "day")


def decode_stream(records: DataFrame, topic: str) -> DataFrame:
    """One topic's records decoded into lake rows (batch or stream alike)."""
    lake_cols = [f.name for f in lake_schema(topic).fields]
    return decode_topic(records.where(F.col("topic") == topic).select("value"), topic).select(*lake_cols)


def _trigger(writer, trigger: str | None, available_now: bool):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger or INGEST_TRIGGER)


def start_topic_ingest(records: DataFrame, topic: str, lake_path: str, checkpoint: str,
                       trigger: str | None = INGEST_TRIGGER, available_now: bool = False,
                       partitioned: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start appending one topic's decoded records to the lake.

    ``available_now`` processes the backlog in micro-batches and stops, for
    backfills and replays; otherwise the query triggers every ``trigger``.
    """
    rows = decode_stream(records, topic)
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint)
              .queryName(query_name or f"ingest_{topic}"))
    if partitioned:
        writer = writer.partitionBy(*LAKE_PARTITIONS)
    return _trigger(writer, trigger, available_now).start(lake_path)


def start_all_topics(source: Callable[[str], DataFrame], lake_root: str, checkpoint_root: str,
                     topics: Iterable[str] = TOPICS, trigger: str | None = INGEST_TRIGGER,
                     available_now: bool = False) -> dict[str, StreamingQuery]:
    """One independent query per topic, each with its own lake folder and checkpoint.

    ``source`` gives a topic's stream of records, so that no query reads another's traffic.
    """
    return {t: start_topic_ingest(source(t), t, f"{lake_root}/{t}", f"{checkpoint_root}/{t}",
                                  trigger=trigger, available_now=available_now)
            for t in topics}


def await_side_by_side(spark: SparkSession, queries: dict[str, StreamingQuery],
                       backlog_only: bool = False, poll_seconds: int = 10) -> None:
    """Block until the queries end; when one ends, stop all of them.

    Under an available-now trigger (``backlog_only``) a query that has drained
    its backlog ends normally and the others keep running until they drain
    theirs; a failure of any query still stops all and is raised.
    """
    remaining = dict(queries)
    try:
        while remaining:
            finished = [t for t, q in remaining.items() if not q.isActive]
            for t in finished:
                q = remaining.pop(t)
                if q.exception() is not None or not backlog_only:
                    raise _Ended(t, q.exception())
            if remaining and not finished:
                # A bounded wait: an end that races with the reset is seen on the next pass.
                spark.streams.awaitAnyTermination(poll_seconds)
                spark.streams.resetTerminated()
    except _Ended as ended:
        for q in remaining.values():
            q.stop()
        if ended.error is not None:
            raise RuntimeError(f"ingest of {ended.topic} failed") from ended.error


class _Ended(Exception):
    def __init__(self, topic, error):
        super().__init__(topic)
        self.topic, self.error = topic, error


def read_lake(spark: SparkSession, lake_path: str, topic: str) -> DataFrame:
    """Batch read of a lake folder: only files the stream committed, in lake column order."""
    schema = lake_schema(topic)
    return spark.read.schema(schema).parquet(lake_path).select(*[f.name for f in schema.fields])
