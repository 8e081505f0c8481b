"""Level changes stay exact when plays arrive late and out of order across micro-batches.

The plays are made up for the test.
"""

import datetime as dt

from playmart.streaming import keyed, live

UTC = dt.timezone.utc
SCHEMA = "user_id long, ts timestamp, level string"


def at(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def test_late_play_moves_a_provisional_change(spark, tmp_path):
    source, out, cp = str(tmp_path / "src"), str(tmp_path / "out"), str(tmp_path / "cp")
    batches = [
        [(1, at(1, 10), "free"), (1, at(1, 12), "paid"), (2, at(1, 9), "paid")],
        [(1, at(2, 10), "free"), (2, at(2, 11), "free")],
        # Late, but within the lateness bound: it lands before the 10:00 play.
        [(1, at(2, 9, 30), "free"), (2, at(2, 11), "paid")],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{source}/b{i}")
        stream = spark.readStream.schema(SCHEMA).parquet(f"{source}/b*")
        live.start_level_changes(stream, out, cp, lateness="3 hours", available_now=True).awaitTermination()
    got = sorted((r.user_id, r.change_ts, r.from_level, r.to_level)
                 for r in live.level_changes_result(spark, out).collect())
    def naive(t):
        return t.replace(tzinfo=None)

    assert got == sorted([
        (1, naive(at(1, 12)), "free", "paid"),
        (1, naive(at(2, 9, 30)), "paid", "free"),
        (2, naive(at(2, 11)), "paid", "free"),
        (2, naive(at(2, 11)), "free", "paid"),
    ])


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_bounded_modes_agree_with_exact_ones(spark, sf001, tmp_path):
    from playmart.jobs.lake import replay_records
    from playmart.sources.tables import table_stream

    listens = table_stream(spark, sf001, "listen_events")
    exact, bounded = str(tmp_path / "exact"), str(tmp_path / "bounded")
    live.start_session_windows(listens, exact, exact + "_cp", available_now=True).awaitTermination()
    live.start_session_windows(listens, bounded, bounded + "_cp", lateness="30 days",
                               available_now=True).awaitTermination()
    assert _rows(live.session_windows_result(spark, bounded)) == _rows(live.session_windows_result(spark, exact))

    records = replay_records(spark, sf001)
    first, cp = str(tmp_path / "first"), str(tmp_path / "first_cp")
    keyed.start_first_deliveries(records, first, cp, lateness="30 days", available_now=True).awaitTermination()
    firsts = spark.read.parquet(first)
    distinct = records.sparkSession.read.parquet(f"{sf001}/wire_messages.parquet") \
        .where("value IS NOT NULL").select("topic", "value").distinct().count()
    assert firsts.count() == distinct == firsts.select("topic", "value").distinct().count()
