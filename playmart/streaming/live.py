"""Live metrics over the event streams.

Each ``start_*`` function starts one streaming query with its own checkpoint
and returns it; the matching ``*_result`` function reads the query's current
result as a batch DataFrame. Event-time aggregates keep every window in
state unless a ``lateness`` bound is given, so no record is dropped for
arriving late; with a bound, Spark's watermark evicts old state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.config import checkpoint_root
from playmart.functions import clean_name
from playmart.operators.joins import broadcast_if_bounded
from playmart.plans.star import song_lookup
from playmart.schemas import LISTEN
from playmart.sources.wire import decode_topic, value_text
from playmart.streaming.sinks import (
    changelog_writer,
    latest,
    read_changelog,
)


def _schema(ddl: str) -> str:
    """Result schema plus the changelog's batch column, so empty results read back typed."""
    return ddl + ", batch_id bigint"


WINDOW_COUNTS = _schema("window_start timestamp, window_end timestamp, plays bigint")
SLIDING_COUNTS = _schema("window_start timestamp, window_end timestamp, user_id bigint, plays bigint")
FAILURE_COUNTS = _schema("user_id bigint, window_start timestamp, window_end timestamp, failures bigint")
ACTIVE_SPANS = _schema("user_id bigint, span timestamp, first_ts timestamp, last_ts timestamp, plays bigint")
PAYLOADS = _schema("topic string, payload_hash string, topic_partition int, "
                   "topic_offset bigint, msg_ts timestamp, copies bigint")
SONG_COUNTS = _schema("artist string, song string, plays bigint")
LEVEL_POINTS = _schema("user_id bigint, hour timestamp, points array<struct<ts:timestamp,level:string>>")


def _start(df: DataFrame, mode: str, writer, checkpoint: str, available_now: bool,
           trigger: str) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(writer)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start()


def decoded_listens(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Listen records decoded as in the lake ingest, minus values that are not JSON objects."""
    listen = records.where((F.col("topic") == LISTEN) & F.col("value").isNotNull())
    return decode_topic(listen.select(*keep, "value"), LISTEN).where(F.col("corrupt_record").isNull())


def _with_lateness(df: DataFrame, ts: str, lateness: str | None) -> DataFrame:
    return df.withWatermark(ts, lateness) if lateness else df


# ---------------------------------------------------------------- windowed counts

def start_plays_per_window(records: DataFrame, out: str, checkpoint: str, size: str = "5 minutes",
                           lateness: str | None = None, available_now: bool = False,
                           trigger: str = "1 minute") -> StreamingQuery:
    """Play counts per epoch-aligned event-time window, updated as late records arrive."""
    plays = _with_lateness(decoded_listens(records).where(F.col("ts").isNotNull()), "ts", lateness)
    counts = plays.groupBy(F.window("ts", size).alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    rows = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")
    return _start(rows, "update", changelog_writer(out), checkpoint, available_now, trigger)


def plays_per_window_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_changelog(spark, out, WINDOW_COUNTS), ["window_start"]).select(
        "window_start", "window_end", "plays")


def start_active_users_sliding(listens: DataFrame, out: str, checkpoint: str, size: str = "1 hour",
                               slide: str = "15 minutes", lateness: str | None = None,
                               available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Per sliding window and user, the play count; distinct users are counted when read.

    Streaming aggregations cannot count distinct values, so state holds one
    row per (window, user) and the read rolls them up exactly.
    """
    rows = _with_lateness(listens, "ts", lateness)
    per_user = (rows.groupBy(F.window("ts", size, slide).alias("w"), "user_id")
                .agg(F.count(F.lit(1)).alias("plays"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "user_id", "plays"))
    return _start(per_user, "update", changelog_writer(out), checkpoint, available_now, trigger)


def active_users_sliding_result(spark: SparkSession, out: str) -> DataFrame:
    current = latest(read_changelog(spark, out, SLIDING_COUNTS), ["window_start", "window_end", "user_id"])
    return current.groupBy("window_start", "window_end").agg(
        F.count("user_id").alias("users"), F.sum("plays").cast("long").alias("plays"))


def start_auth_failure_counts(auth: DataFrame, out: str, checkpoint: str, size: str = "10 minutes",
                              lateness: str | None = None, available_now: bool = False,
                              trigger: str = "1 minute") -> StreamingQuery:
    """Failed logins per user and epoch-aligned window."""
    failed = _with_lateness(auth.where(F.col("user_id").isNotNull() & (F.col("success") == F.lit(False))),
                            "ts", lateness)
    counts = (failed.groupBy("user_id", F.window("ts", size).alias("w"))
              .agg(F.count(F.lit(1)).alias("failures"))
              .select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "failures"))
    return _start(counts, "update", changelog_writer(out), checkpoint, available_now, trigger)


def auth_failure_alerts_result(spark: SparkSession, out: str, threshold: int = 3) -> DataFrame:
    current = latest(read_changelog(spark, out, FAILURE_COUNTS), ["user_id", "window_start"])
    return current.where(F.col("failures") >= threshold).select("user_id", "window_start", "window_end",
                                                                "failures")


# ---------------------------------------------------------------- sessions

def start_session_windows(listens: DataFrame, out: str, checkpoint: str, gap: str = "30 minutes",
                          lateness: str | None = None, available_now: bool = False,
                          trigger: str = "1 minute") -> StreamingQuery:
    """Keep the first play, last play and number of plays of every user and ``gap`` of the clock.

    Plays within one such span always belong to one session, so these three values are all that sessions are made of when
    they are read, in whatever order plays arrive. A very active account spreads over many spans, and each micro-batch publishes only those it touched.
    """
    rows = _with_lateness(listens.where(F.col("user_id").isNotNull()), "ts", lateness)
    spans = (rows.groupBy("user_id", F.window("ts", gap).alias("w"))
             .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("plays"))
             .select("user_id", F.col("w.start").alias("span"), "first_ts", "last_ts", "plays"))
    return _start(spans, "update", changelog_writer(out), checkpoint, available_now, trigger)


def session_windows_result(spark: SparkSession, out: str, gap: str = "30 minutes") -> DataFrame:
    """Each user's activity sessions so far: plays separated by less than ``gap``."""
    spans = latest(read_changelog(spark, out, ACTIVE_SPANS), ["user_id", "span"])
    in_order = Window.partitionBy("user_id").orderBy("span")
    length = F.expr(f"interval {gap}")
    opens = F.coalesce(F.col("first_ts") >= F.lag("last_ts").over(in_order) + length, F.lit(True))
    numbered = spans.withColumn("_opens", opens.cast("int")).withColumn("_session", F.sum("_opens").over(in_order))
    return (numbered.groupBy("user_id", "_session")
            .agg(F.min("first_ts").alias("session_start"), (F.max("last_ts") + length).alias("session_end"), F.sum("plays").alias("plays"))
            .drop("_session"))


# ---------------------------------------------------------------- deduplication and counts

def start_payload_copies(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                         trigger: str = "1 minute") -> StreamingQuery:
    """Per (topic, payload): its earliest copy by (partition, offset) and the number of copies.

    Payloads are known by their digests here, so neither the state nor the changelog holds them.
    """
    rows = records.where(F.col("value").isNotNull())
    agg = (rows.groupBy("topic", F.sha2("value", 256).alias("payload_hash"))
           .agg(F.min(F.struct("topic_partition", "topic_offset", "msg_ts")).alias("first"),
                F.count(F.lit(1)).alias("copies"))
           .select("topic", "payload_hash", F.col("first.topic_partition").alias("topic_partition"),
                   F.col("first.topic_offset").alias("topic_offset"),
                   F.col("first.msg_ts").alias("msg_ts"), "copies"))
    return _start(agg, "update", changelog_writer(out), checkpoint, available_now, trigger)


def payload_copies_result(spark: SparkSession, out: str, deliveries: DataFrame) -> DataFrame:
    """Copies of each payload so far, with its text from ``deliveries``, the payloads as they were passed on (``topic``, ``value``)."""
    current = latest(read_changelog(spark, out, PAYLOADS), ["topic", "payload_hash"])
    payloads = deliveries.select("topic", F.sha2("value", 256).alias("payload_hash"), "value")
    return current.join(payloads, ["topic", "payload_hash"]).select("topic", "topic_partition", "topic_offset", "msg_ts",
                          value_text("value").alias("value_text"), "copies")


def start_running_song_counts(records: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                              trigger: str = "1 minute") -> StreamingQuery:
    """Running plays per (artist, song); each micro-batch publishes the counts it changed."""
    rows = decoded_listens(records).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
    counts = rows.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("plays"))
    return _start(counts, "update", changelog_writer(out), checkpoint, available_now, trigger)


def running_song_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest(read_changelog(spark, out, SONG_COUNTS), ["artist", "song"])


def start_enrich_listens(records: DataFrame, songs: DataFrame, out: str, checkpoint: str,
                         available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Attach the catalogue's song id, year and tempo to each live listen record.

    The catalogue is a static table joined to every micro-batch. Its lookup
    (lowest song id per cleaned artist and title) is computed once and
    checkpointed into the session's checkpoint folder rather than
    re-aggregated per batch, and broadcast only when its size allows.
    """
    checkpoint_root(songs.sparkSession)
    lookup = broadcast_if_bounded(song_lookup(songs).select(
        F.col("artist_name").alias("_artist"), F.col("title").alias("_title"), "song_id",
        F.col("year").alias("_song_year"), F.col("tempo").alias("_song_tempo")).checkpoint())
    plays = decoded_listens(records, keep=("topic_partition", "topic_offset")).select(
        "topic_partition", "topic_offset", "ts", "user_id", "artist", "song")
    joined = plays.join(lookup, (clean_name(plays["artist"]) == lookup["_artist"])
                        & (plays["song"] == lookup["_title"]), "left")
    rows = joined.select("topic_partition", "topic_offset", "ts", "user_id", "artist", "song", "song_id",
                         F.col("_song_year").alias("year"), F.col("_song_tempo").alias("tempo"))
    w = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)
    return w.start(out)


# ---------------------------------------------------------------- level changes

def start_level_changes(listens: DataFrame, out: str, checkpoint: str, lateness: str | None = None,
                        available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Keep every user's levels by hour, from which level changes follow whatever order plays arrive in.

    State holds the distinct (time, level) points of one user and hour, so a very active
    account spreads over many groups. Each micro-batch publishes the hours it touched. Without ``lateness`` no
    play is ever too late; with it, state drops hours behind the bound and later plays for them are ignored.
    """
    rows = listens.where(F.col("user_id").isNotNull() & F.col("level").isNotNull()).select("user_id", "ts", "level")
    if lateness:
        rows = rows.withWatermark("ts", lateness)
    points = (rows.groupBy("user_id", F.window("ts", "1 hour").alias("w"))
              .agg(F.sort_array(F.collect_set(F.struct("ts", "level"))).alias("points"))
              .select("user_id", F.col("w.start").alias("hour"), "points"))
    return _start(points, "update", changelog_writer(out), checkpoint, available_now, trigger)


def level_changes_result(spark: SparkSession, out: str) -> DataFrame:
    """All level changes so far: those within an hour, and those between an hour's first play and the play before it."""
    hours = latest(read_changelog(spark, out, LEVEL_POINTS), ["user_id", "hour"])
    before = F.lag(F.element_at("points", -1)).over(Window.partitionBy("user_id").orderBy("hour"))
    linked = hours.withColumn("before", before)
    run = F.when(F.col("before").isNull(), F.col("points")).otherwise(F.concat(F.array("before"), "points"))
    pairs = F.zip_with(run, F.slice(run, 2, F.size(run)), lambda old, new: F.struct(old.alias("old"), new.alias("new")))
    changes = F.filter(pairs, lambda p: p["new"].isNotNull() & (p["old"]["level"] != p["new"]["level"]))
    return linked.select("user_id", F.explode(changes).alias("change")).select(
        "user_id", F.col("change.new.ts").alias("change_ts"), F.col("change.old.level").alias("from_level"),
        F.col("change.new.level").alias("to_level"))
