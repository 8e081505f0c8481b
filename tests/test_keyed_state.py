"""Streams with keyed state give the same result for any cut into micro-batches, and after restarts.

All rows are made up for the tests.
"""

import datetime as dt
import random

import pytest

from playmart.jobs import live
from playmart.streaming import keyed
from playmart.streaming import live as live_streams

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
RECORDS = "topic string, topic_partition int, topic_offset long, msg_ts timestamp, msg_key binary, value binary"
LOGINS, PLAYS = "session_id int, ts timestamp, success boolean", "session_id int, ts timestamp"


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def _land(spark, rows, schema, folder, n):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/b{n}")


def _stream(spark, schema, folder):
    return spark.readStream.schema(schema).parquet(f"{folder}/b*")


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_first_deliveries_pass_once(spark, tmp_path, lateness):
    rng = random.Random(3)
    records = sorted(((f"t{rng.randrange(2)}", rng.randrange(3), n, _at(rng.randrange(40)), None, b"%d" % rng.randrange(12)) for n in range(120)),
                     key=lambda r: (r[3], r[1], r[2]))
    first = {}
    for record in records:
        first.setdefault((record[0], record[5]), record[:3])
    for cuts in ([0, 120], [0, 1, 2, 50, 51, 120]):
        base = str(tmp_path / f"cuts{len(cuts)}")
        for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
            _land(spark, [*records[a:b], ("t0", 0, 1000 + n, _at(0), None, None)], RECORDS, f"{base}/in", n)
            # Each batch is a restart from the checkpoint.
            keyed.start_first_deliveries(_stream(spark, RECORDS, f"{base}/in"), f"{base}/out", f"{base}/cp", lateness, available_now=True).awaitTermination()
        got = [(r["topic"], bytes(r["value"]), r["topic_partition"], r["topic_offset"]) for r in spark.read.parquet(f"{base}/out").collect()]
        assert sorted(got) == sorted((*key, *record[1:]) for key, record in first.items())


@pytest.mark.parametrize("lateness", [None, "1 day"])
def test_sessions_are_corrected_by_late_rows(spark, tmp_path, lateness):
    rng = random.Random(5)
    logins = [(rng.randrange(8), _at(rng.randrange(100)), rng.random() < 0.6) for _ in range(30)] + [(None, _at(1), True)]
    plays = [(rng.randrange(8), _at(rng.randrange(120))) for _ in range(40)] + [(None, _at(2))]
    want = {}
    for session in range(8):
        login = min((t for s, t, ok in logins if s == session and ok), default=None)
        after = [t for s, t in plays if s == session and login is not None and t >= login]
        if after:
            want[session] = (min(after) - login) // dt.timedelta(milliseconds=1)
    for order in range(2):
        base = str(tmp_path / f"order{order}")
        rng.shuffle(logins)
        rng.shuffle(plays)
        for n in range(3):
            _land(spark, logins[n::3] + logins[:2], LOGINS, f"{base}/logins", n)
            _land(spark, plays[n::3] + plays[:2], PLAYS, f"{base}/plays", n)
            keyed.start_login_to_first_play(_stream(spark, LOGINS, f"{base}/logins"), _stream(spark, PLAYS, f"{base}/plays"), f"{base}/out", f"{base}/cp",
                                            lateness, available_now=True).awaitTermination()
        assert {r["session_id"]: r["wait_ms"] for r in keyed.login_to_first_play_result(spark, f"{base}/out").collect()} == want


def test_first_deliveries_share_python_calls(spark, tmp_path):
    """Without a bound on lateness, Spark's own deduplication keeps the state, not a Python call per payload."""
    _land(spark, [("t", 0, n, _at(n), None, b"%d" % (n % 50)) for n in range(200)], RECORDS, f"{tmp_path}/in", 0)
    query = keyed.start_first_deliveries(_stream(spark, RECORDS, f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/cp", available_now=True)
    query.awaitTermination()
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["dedupe"]


def test_redelivered_payloads_are_counted_and_passed_once(spark, tmp_path):
    """One payload has more copies than an Arrow batch holds; the earliest comes last in the file."""
    rows = [("t", 1, n, _at(30_000 - n), None, b"often") for n in range(25_000)] + [("t", 0, n, _at(n), None, b"%d" % n) for n in range(3000)]
    spark.createDataFrame(rows, RECORDS).coalesce(1).write.parquet(f"{tmp_path}/wire_messages.parquet")
    got = {r["value_text"]: (r["topic_offset"], r["copies"]) for r in live.stream_dedup_redelivered(spark, str(tmp_path)).collect()}
    assert got == {"often": (0, 25_000)} | {str(n): (n, 1) for n in range(3000)}
    first = {r["value_text"]: r["topic_offset"] for r in live.stream_dedup_first_delivery(spark, str(tmp_path)).collect()}
    assert first == {"often": 24_999} | {str(n): n for n in range(3000)}


def test_copies_are_counted_without_keeping_payloads(spark, tmp_path):
    """What is written for each payload doesn't grow with its length; the text comes from the first deliveries."""
    rows = [("t", 0, n, _at(n), None, b"%d" % (n % 40) * 5000) for n in range(200)]
    _land(spark, rows, RECORDS, f"{tmp_path}/in", 0)
    records = _stream(spark, RECORDS, f"{tmp_path}/in")
    live_streams.start_payload_copies(records, f"{tmp_path}/out", f"{tmp_path}/cp", available_now=True).awaitTermination()
    assert "value" not in spark.read.parquet(f"{tmp_path}/out").columns


def test_sessions_need_no_python_calls(spark, tmp_path):
    """Without a bound on lateness, an aggregate keeps the sessions, not a Python call for each."""
    _land(spark, [(n, _at(0), True) for n in range(50)], LOGINS, f"{tmp_path}/logins", 0)
    _land(spark, [(n, _at(n)) for n in range(50)], PLAYS, f"{tmp_path}/plays", 0)
    query = keyed.start_login_to_first_play(_stream(spark, LOGINS, f"{tmp_path}/logins"), _stream(spark, PLAYS, f"{tmp_path}/plays"), f"{tmp_path}/out",
                                            f"{tmp_path}/cp", available_now=True)
    query.awaitTermination()
    assert [s["operatorName"] for s in query.lastProgress["stateOperators"]] == ["stateStoreSave"]
