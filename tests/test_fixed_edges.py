"""Edge cases of the history, the calendar, places and live sessions."""

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from playmart.operators.history import _turning_points, type2_history
from playmart.plans import star
from playmart.streaming import live

UTC = dt.timezone.utc


def _at(day, hour=0, minute=0):
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=UTC)


def test_repeated_only_plays_of_a_day_keep_their_version(spark):
    rows = [(u, _at(d, 9), level) for u in range(300) for d, level in ((1, "free"), (2, "paid"), (3, "free")) for _ in range(3)]
    history = type2_history(spark.createDataFrame(rows, "user_id long, ts timestamp, level string").repartition(7), "user_id", "ts", ["level"])
    assert history.count() == 900


def test_calendar_does_not_follow_the_drivers_zone(spark):
    plays = spark.createDataFrame([(_at(1, 5, 30),), (_at(2, 7),)], "ts timestamp")
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        assert star.calendar_bounds(plays) == (_at(1, 5), _at(2, 7))
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()


def test_impossible_coordinates_do_not_stop_the_build(spark):
    plays = spark.createDataFrame([("x", "NY", 12345.0, 1e300), ("x", "NY", 1.5, 2.0)], "city string, state string, lat double, lon double")
    states = spark.createDataFrame([("NY", "New York")], "state_code string, state_name string")
    assert star.dim_location(plays, states).where(F.col("location_key").isNotNull()).select("location_key").distinct().count() == 3


def _stream(spark, path, rows):
    spark.createDataFrame(rows, "user_id long, ts timestamp, level string").coalesce(1).write.mode("append").parquet(path)
    return spark.readStream.schema("user_id long, ts timestamp, level string").parquet(path)


def test_plays_exactly_the_gap_apart_are_two_sessions(spark, tmp_path):
    stream = _stream(spark, f"{tmp_path}/in", [(1, _at(1, 8), "free"), (1, _at(1, 8, 30), "free"), (1, _at(1, 8, 59), "free")])
    live.start_session_windows(stream, f"{tmp_path}/out", f"{tmp_path}/cp", available_now=True).awaitTermination()
    got = live.session_windows_result(spark, f"{tmp_path}/out").select(F.unix_seconds("session_end") - F.unix_seconds("session_start"), "plays").collect()
    assert sorted(map(tuple, got)) == [(1800, 1), (3540, 2)]


def test_a_level_row_nine_days_late_gives_its_change(spark, tmp_path):
    for rows in ([(1, _at(20), "paid"), (1, _at(21), "paid")], [(1, _at(11), "free"), (1, _at(21, 0, 5), "free")]):
        stream = _stream(spark, f"{tmp_path}/in", rows)
        live.start_level_changes(stream, f"{tmp_path}/out", f"{tmp_path}/cp", available_now=True).awaitTermination()
    got = live.level_changes_result(spark, f"{tmp_path}/out").select(F.unix_seconds("change_ts"), "from_level", "to_level").collect()
    assert sorted(map(tuple, got)) == [(int(_at(20).timestamp()), "free", "paid"), (int(_at(21, 0, 5).timestamp()), "paid", "free")]


def test_history_orders_only_what_can_change_it(spark):
    """Plays with unchanged attributes leave two rows of their day; where levels alternate, all rows stay and each change counts."""
    at = lambda day, second: _at(day) + dt.timedelta(seconds=second)
    steady = [(1, at(1, n), "free") for n in range(500)] + [(1, at(2, n), "free" if n < 250 else "paid") for n in range(500)]
    rows = spark.createDataFrame(steady + [(1, at(3, n), "paid" if n % 2 else None) for n in range(4)], "user_id long, ts timestamp, level string")
    assert _turning_points(rows, "user_id", "ts", ["level"], "_day").count() == 2 + 4 + 4
    versions = type2_history(rows, "user_id", "ts", ["level"]).orderBy("version").select("level", F.unix_seconds("first_ts")).collect()
    assert [tuple(r) for r in versions] == [(level, int(at(day, second).timestamp())) for level, day, second in
                                            [("free", 1, 0), ("paid", 2, 250), (None, 3, 0), ("paid", 3, 1), (None, 3, 2), ("paid", 3, 3)]]
