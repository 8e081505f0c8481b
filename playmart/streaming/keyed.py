"""Streams that keep state of their own per key: first deliveries of payloads, and sessions from login to first song.

Each key's state holds just what later rows can still change. The results depend on the rows alone, not on how they were cut
into micro-batches or on restarts. Without a ``lateness`` bound nothing ever comes too late; with one, state is dropped
once the stream's time has passed the key's last row by that much.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmart.streaming.sinks import changelog_writer, latest, read_changelog

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _trigger(writer, available_now: bool, trigger: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)


def _keep_until(state: GroupState, micros: int) -> None:
    """Let the state go once no row of the key's last moment can be late any more."""
    state.setTimeoutTimestamp(max(micros // 1000, state.getCurrentWatermarkMs()) + 1)


# ---------------------------------------------------------------- first deliveries

# Groups that a micro-batch's payloads are dealt into, by digest.
_DEALT = 1024
_ORDER = ["sent", "topic_partition", "topic_offset"]
_DELIVERED = "topic string, digest string, topic_partition int, topic_offset long, sent long, value binary"


def _first_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The first copy of each payload in a group; copies are dropped as they are read, however many there are."""
    firsts = None
    for batch in batches:
        rows = batch if firsts is None else pd.concat([firsts, batch])
        firsts = rows.sort_values(_ORDER).drop_duplicates(["topic", "digest"])
    yield firsts


def start_first_deliveries(records: DataFrame, out: str, checkpoint: str, lateness: str | None = None,
                           available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Pass each (topic, payload) on once, at its first delivery, and never again.

    Where copies share a micro-batch, the first by time, partition and offset counts. State is one flag per topic and digest of the payload.
    Only the first copies within a micro-batch meet the state, which Spark's own deduplication keeps. Records without a value are dropped.
    With ``lateness``, a copy that comes later than that after the one before it passes as new; this takes a timer and a Python call per payload.
    """
    rows = records.where(F.col("value").isNotNull())
    if lateness:
        rows = rows.withWatermark("msg_ts", lateness)
    rows = rows.select("topic", F.sha2("value", 256).alias("digest"), "msg_ts", F.unix_micros("msg_ts").alias("sent"), "topic_partition",
                       "topic_offset", "value")
    if lateness:
        passed = _first_by_timer(rows)
    else:
        dealt = rows.drop("msg_ts").groupBy(F.pmod(F.xxhash64("digest"), F.lit(_DEALT)))
        passed = dealt.applyInPandas(_first_of_each, _DELIVERED).dropDuplicates(["topic", "digest"])
    firsts = passed.select("topic", "topic_partition", "topic_offset", F.timestamp_micros("sent").alias("msg_ts"), "value")
    writer = firsts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, trigger).start(out)


def _first_by_timer(rows: DataFrame) -> DataFrame:
    def first(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        copies, last = [], 0
        for part in parts:
            copies.append(part.sort_values(_ORDER)[:1])
            last = max(last, int(part["sent"].max()))
        if not state.exists:
            state.update((True,))
            best = pd.concat(copies).sort_values(_ORDER)[:1]
            yield best[["topic", "digest", "topic_partition", "topic_offset", "sent", "value"]]
        _keep_until(state, last)

    return rows.groupBy("topic", "digest").applyInPandasWithState(first, _DELIVERED, "seen boolean", "append", GroupStateTimeout.EventTimeTimeout)


# ---------------------------------------------------------------- from login to first song

WAITS = "session_id int, login_ts timestamp, first_play_ts timestamp, batch_id bigint"


def start_login_to_first_play(logins: DataFrame, plays: DataFrame, out: str, checkpoint: str, lateness: str | None = None,
                              available_now: bool = False, trigger: str = "1 minute") -> StreamingQuery:
    """Join the login and play streams by session: the first successful login, and the first play at or after it.

    An earlier login or play that arrives late corrects the session, in whatever order rows come. State holds a session's first login and
    the times of its plays, any of which may become the first if an earlier login turns up. With ``lateness``, a session goes once
    nothing has come for so long; this takes a timer and a Python call per session.
    """
    events = (logins.where(F.col("success")).select("session_id", "ts", F.lit(True).alias("login"))
              .union(plays.select("session_id", "ts", F.lit(False).alias("login"))).where(F.col("session_id").isNotNull()))
    if lateness:
        events = events.withWatermark("ts", lateness)
    events = events.select("session_id", "ts", F.unix_micros("ts").alias("at"), "login")
    if lateness:
        pairs = _pairs_by_timer(events)
    else:
        sessions = events.groupBy("session_id").agg(F.min(F.when(F.col("login"), F.col("at"))).alias("login"),
                                                    F.collect_set(F.when(~F.col("login"), F.col("at"))).alias("played"))
        first = F.array_min(F.filter("played", lambda at: at >= F.col("login")))
        pairs = sessions.select("session_id", "login", first.alias("first")).where(F.col("first").isNotNull())
    rows = pairs.select("session_id", F.timestamp_micros("login").alias("login_ts"), F.timestamp_micros("first").alias("first_play_ts"))
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(changelog_writer(out))
    return _trigger(writer, available_now, trigger).start()


def _pairs_by_timer(events: DataFrame) -> DataFrame:
    """The pairs that change. Besides a session's pair, state holds the plays before the login, as only those can still count."""
    def pair(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        login, played = state.get if state.exists else (None, [])
        before, played, last = login, set(played), 0
        first_before = min((p for p in played if login is not None and p >= login), default=None)
        for part in parts:
            last = max(last, int(part["at"].max()))
            at = part.loc[part["login"], "at"]
            if len(at):
                login = int(at.min()) if login is None else min(login, int(at.min()))
            played.update(map(int, part.loc[~part["login"], "at"].unique()))
        first = min((p for p in played if login is not None and p >= login), default=None)
        state.update((login, sorted(p for p in played if login is None or p < login or p == first)))
        if first is not None and (login, first) != (before, first_before):
            yield pd.DataFrame({"session_id": [key[0]], "login": [login], "first": [first]})
        _keep_until(state, last)

    return events.groupBy("session_id").applyInPandasWithState(
        pair, "session_id int, login long, first long", "login long, played array<long>", "update", GroupStateTimeout.EventTimeTimeout)


def login_to_first_play_result(spark: SparkSession, out: str) -> DataFrame:
    """The current pair of every session that has both, with the wait between them in whole milliseconds."""
    wait = F.floor((F.unix_micros("first_play_ts") - F.unix_micros("login_ts")) / 1000).cast("long")
    return latest(read_changelog(spark, out, WAITS), ["session_id"]).select("session_id", "login_ts", "first_play_ts", wait.alias("wait_ms"))
