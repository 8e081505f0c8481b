"""Edge cases of the star schema, decoding and column helpers, on small hand-made rows.

All names, ids and messages below are made up for the tests.
"""

import datetime as dt
import random

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions import clean_name, platform, surrogate_key
from playmart.operators.history import type2_history
from playmart.plans import star
from playmart.schemas import LISTEN, event_schema
from playmart.sources.wire import decode_records, decode_topic

UTC = dt.timezone.utc


def ts(day, hour=12, minute=0):
    return dt.datetime(2024, 1, day, hour, minute, tzinfo=UTC)


def listens(spark, rows):
    """Listen rows from (user_id, ts, level, last_name) tuples; other columns fixed."""
    schema = event_schema(LISTEN)
    data = []
    for user_id, t, level, last in rows:
        values = {f.name: None for f in schema.fields}
        values.update(ts=t, user_id=user_id, level=level, last_name=last, first_name="Ana", gender="F",
                      registration=1, city="Town", state="AA", lat=1.0, lon=2.0, artist="Band", song="Tune")
        data.append(tuple(values[f.name] for f in schema.fields))
    return spark.createDataFrame(data, schema)


def versions(spark, rows):
    dim = star.dim_users(listens(spark, rows))
    return sorted(((r.user_id, r.level, r.last_name, r.row_activation_date, r.row_expiration_date, r.current_row)
                   for r in dim.collect()), key=str)


OPEN = dt.date(9999, 12, 31)


def test_level_history_with_gaps(spark):
    rows = [(7, ts(1), "free", "Lee"), (7, ts(2), "free", "Lee"), (7, ts(5), "paid", "Lee"), (7, ts(9), "free", "Lee")]
    assert versions(spark, rows) == [
        (7, "free", "Lee", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 0),
        (7, "free", "Lee", dt.date(2024, 1, 9), OPEN, 1),
        (7, "paid", "Lee", dt.date(2024, 1, 5), dt.date(2024, 1, 9), 0),
    ]


def test_same_day_changes_leave_empty_intervals_and_distinct_keys(spark):
    rows = [(3, ts(1, 8), "free", "Lee"), (3, ts(1, 12), "paid", "Lee"), (3, ts(1, 18), "free", "Lee")]
    dim = star.dim_users(listens(spark, rows))
    got = dim.collect()
    assert len(got) == 3 and len({r.user_key for r in got}) == 3
    empty = [r for r in got if r.row_activation_date == r.row_expiration_date]
    assert len(empty) == 2
    # Every play of that day resolves to the day's last version.
    wide = star.resolve_plays(listens(spark, rows), star.StarInputs(
        dim, star.artist_groups(spark.createDataFrame([], "artist_name string, artist_id string, "
                                                          "artist_latitude double, artist_longitude double, "
                                                          "artist_location string")),
        spark.createDataFrame([], "artist_name string, title string, song_key string, song_id string, "
                                  "duration double, tempo double, year int"),
        star.region_names(spark.createDataFrame([], "state_code string, state_name string"))))
    levels = {r.level for r in wide.collect()}
    assert levels == {"free"}


def test_profile_change_starts_an_adjoining_version(spark):
    rows = [(4, ts(1), "free", "Lee"), (4, ts(5), "free", "Park"), (4, ts(6), "free", "Park")]
    assert versions(spark, rows) == [
        (4, "free", "Lee", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 0),
        (4, "free", "Park", dt.date(2024, 1, 5), OPEN, 1),
    ]


def test_ties_and_nulls_are_ordered(spark):
    tie = [(5, ts(1), "paid", "Lee"), (5, ts(1), "free", "Lee")]
    assert versions(spark, tie) == versions(spark, list(reversed(tie)))
    assert [v[1] for v in sorted(versions(spark, tie), key=lambda v: v[5])] == ["free", "paid"]
    gaps = [(6, ts(1), "free", "Lee"), (6, ts(2), None, "Lee"), (6, ts(3), "paid", "Lee")]
    assert [v[1] for v in sorted(versions(spark, gaps), key=lambda v: v[3])] == ["free", None, "paid"]


def test_guest_account_is_flat_and_null_users_are_ignored(spark):
    rows = [(0, ts(1), "free", "Guest"), (0, ts(2), "paid", "Guest"), (0, ts(3), "free", "Guest"),
            (None, ts(1), "free", "Nobody"), (1, ts(1), "free", "Lee"), (1, ts(2), "free", "Lee")]
    got = versions(spark, rows)
    assert [v for v in got if v[0] == 0] == [(0, "free", "Guest", dt.date(2024, 1, 1), OPEN, 1)]
    assert [v for v in got if v[0] == 1] == [(1, "free", "Lee", dt.date(2024, 1, 1), OPEN, 1)]
    assert all(v[0] is not None for v in got)


def _brute_force(rows):
    """Versions straight from the definition, one user at a time, in plain Python."""
    out = []
    by_user = {}
    for r in rows:
        by_user.setdefault(r[0], set()).add(r)
    for user, tuples in by_user.items():
        def key(t):
            return (t[1],) + tuple((v is None, v if v is not None else "") for v in t[2:])
        ordered = sorted(tuples, key=key)
        starts = [t for i, t in enumerate(ordered) if i == 0 or ordered[i - 1][2:] != t[2:]]
        for i, t in enumerate(starts):
            nxt = starts[i + 1][1].date() if i + 1 < len(starts) else OPEN
            out.append((user, t[2], t[3], t[1].date(), nxt, int(i + 1 == len(starts))))
    return sorted(out, key=str)


def test_history_matches_brute_force_on_random_rows(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(400):
        user = rng.randint(1, 6)
        t = dt.datetime(2024, 1, rng.randint(1, 6), rng.choice([0, 8, 8, 12, 23]), rng.choice([0, 30]),
                        tzinfo=UTC)
        rows.append((user, t, rng.choice(["free", "paid", "paid", None]), rng.choice(["Lee", "Lee", "Kim", None])))
    df = spark.createDataFrame(rows, "user_id long, ts timestamp, level string, last_name string")
    hist = type2_history(df, "user_id", "ts", ["level", "last_name"])
    got = sorted(((r.user_id, r.level, r.last_name, r.valid_from, r.valid_to, int(r.is_current))
                  for r in hist.collect()), key=str)
    assert got == _brute_force(rows)


def test_clean_name_removes_quotes_then_backslash_pairs(spark):
    df = spark.createDataFrame([('A "B"',), ("one\\two",), ("two\\\\x",), ("three\\\\\\y",), (None,)], "n string")
    got = [r[0] for r in df.select(clean_name("n")).collect()]
    assert got == ["A B", "one\\two", "twox", "three\\y", None]


def test_surrogate_key_keeps_null_position(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), ("a-", "b"), ("a", "-b")], "x string, y string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y")).collect()]
    assert len(set(keys)) == 4


def test_platform_rules(spark):
    agents = ['"Mozilla/5.0 (iPhone; CPU iPhone OS 17_0)"', " Mozilla/5.0 (X11; CrOS x86_64) ",
              "App/1.0 (Android 13)", "Mozilla/5.0 (Windows NT 10.0)", "Mozilla/5.0 (Macintosh)",
              "Mozilla/5.0 (X11; Linux x86_64)", "curl/8", None]
    df = spark.createDataFrame([(a,) for a in agents], "ua string")
    assert [r[0] for r in df.select(platform("ua")).collect()] == [
        "iOS", "ChromeOS", "Android", "Windows", "macOS", "Linux", "Other", "Unknown"]


def test_decoding_rules(spark):
    # Made-up broker payloads, including deliberately broken ones.
    values = [
        '{"ts": 1100000000001, "sessionId": 5, "userId": 3000000000, "zip": "02134", "level": "free"}',
        '{"ts": 1700000000000, "sessionid": 6, "itemInSession": 2.5, "level": null, "extra": 1}',
        '{oops',
        '[1, 2]',
    ]
    records = spark.createDataFrame([("listen_events", bytearray(v.encode())) for v in values],
                                    "topic string, value binary")
    rows = decode_topic(records.select("value"), LISTEN).collect()
    assert rows[0].ts == dt.datetime(2004, 11, 9, 11, 33, 20, 1000)
    assert rows[0].session_id == 5 and rows[0].user_id == 3000000000 and rows[0].zip is None
    assert (rows[0].year, rows[0].month, rows[0].day, rows[0].hour) == (2004, 11, 9, 11)
    assert rows[1].session_id == 6 and rows[1].item_in_session is None and rows[1].level is None
    assert rows[0].corrupt_record is None and rows[1].corrupt_record is None
    assert rows[2].corrupt_record == "{oops" and rows[2].ts is None
    assert rows[3].corrupt_record == "[1, 2]"
    coords = records.withColumns({"topic_partition": F.lit(0), "topic_offset": F.lit(0).cast("long"),
                                  "msg_ts": F.current_timestamp()})
    flags = [r.is_corrupt for r in decode_records(coords).collect()]
    assert flags == [False, False, True, True]


def test_default_calendar(spark):
    cal = star.dim_datetime(spark)
    stats = cal.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("weekend_flag").cast("int")).alias("w"),
                    F.min("date_key").alias("lo"), F.max("date_key").alias("hi")).first()
    assert (stats.n, stats.w, stats.lo, stats.hi) == (10969, 3144, 1696118400, 1735603200)
    assert cal.orderBy("date_key").first().day_of_week == 0


def test_event_schema_types():
    schema = event_schema(LISTEN)
    assert isinstance(schema["user_id"].dataType, T.LongType)
    assert isinstance(schema["ts"].dataType, T.TimestampType)


def test_region_codes_equal_after_trimming_count_a_play_once(spark, sf001):
    listens = spark.read.parquet(f"{sf001}/listen_events.parquet")
    songs = spark.read.parquet(f"{sf001}/songs.parquet")
    codes = spark.createDataFrame([("CA", "West"), ("CA ", "Coast"), (" CA", None)], "state_code string, state_name string")
    resolved = star.resolve_plays(listens, star.star_inputs(listens, songs, codes))
    assert resolved.count() == listens.count()
    places = star.dim_location(listens, codes)
    assert {r["state_name"] for r in places.where("state_code = 'CA'").collect()} == {"Coast"}
    missing = resolved.where("location_key is not null").join(places, "location_key", "left_anti")
    assert missing.isEmpty()
