"""Lasting tables that lose their raw plays, get another catalogue, or a further field."""

import datetime as dt
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from playmart.functions import clean_name
from playmart.jobs import lasting
from playmart.plans import maintenance, refresh, staging, star, upkeep
from playmart.schemas import LISTEN
from playmart.sources.editions import latest_edition
from playmart.sources.tables import read_table
from playmart.sources.wire import decode_records
from tests.conftest import data_root
from tests.test_lasting_tables import _content, _rebuilt


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def test_expired_plays_stay_in_the_star_schema_alone(spark, small, tmp_path):
    listens, songs, states = (read_table(spark, small, name) for name in (LISTEN, "songs", "state_codes"))
    day, target = dt.date(2024, 3, 1), str(tmp_path / "star")
    for database in ("expiry_lake", "expiry_staging"):
        staging.create_staging_tables(spark, database, str(tmp_path / database), [LISTEN])
        staging.stage_range(spark, listens, database, LISTEN, "2024-02-18", "2024-02-29")

    report = lasting.expire_raw_events(spark, "expiry_lake", "expiry_staging", day, listens, songs, states, target).collect()
    got = {name: rows for name, rows in _content(refresh.read_objects(spark, latest_edition(spark, target))).items() if name in (*refresh.STAR_TABLES, "wide_streams")}
    assert got == _rebuilt(spark, small, listens)
    for database in ("expiry_lake", "expiry_staging"):
        files = [str(f) for f in Path(tmp_path / database).rglob("*.parquet")]
        assert files and spark.read.parquet(*files).agg(F.min(F.to_date("ts"))).first()[0] >= day
    assert sum(r["fact_plays"] for r in report) == listens.count()

    number = latest_edition(spark, target).number
    again = lasting.expire_raw_events(spark, "expiry_lake", "expiry_staging", day, listens, songs, states, target).collect()
    assert sorted(again) == sorted(report)
    assert latest_edition(spark, target).number == number


def test_users_go_on_where_their_history_ended(spark):
    """The rows are made up: unchanged, changed, changed back within a day, new, shared and absent users."""
    columns = "user_id long, ts timestamp, first_name string, last_name string, gender string, registration long, level string"
    row = lambda user, day, level, name="A", hour=1: (user, dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc), name, None, "F", 5, level)
    early = [row(1, 1, "free"), row(2, 1, "free"), row(2, 2, "paid"), row(3, 2, "paid"), row(0, 1, "free"), row(5, 1, "free"), row(5, 1, "paid", hour=2)]
    late = [row(1, 4, "free"), row(2, 4, "free"), row(3, 5, "free"), row(3, 5, "paid", hour=2), row(4, 5, "free"), row(0, 5, "paid", "B"), row(1, 5, None)]
    frame = lambda rows: spark.createDataFrame(rows, columns)
    got = upkeep._continued_users(star.dim_users(frame(early)), frame(late))
    assert sorted(map(str, got.collect())) == sorted(map(str, star.dim_users(frame(early + late)).collect()))


def test_new_catalogue_rewrites_only_days_it_changes(spark, small, tmp_path):
    listens, songs, states = (read_table(spark, small, name) for name in (LISTEN, "songs", "state_codes"))
    days = [str(r[0]) for r in listens.select(F.to_date("ts")).distinct().collect()]
    played = listens.where("to_date(ts) = '2024-03-02'").select(clean_name("artist").alias("_a"), F.col("song").alias("_s")).distinct()
    lost = songs.join(played, (clean_name("artist_name") == F.col("_a")) & (F.col("title") == F.col("_s")), "left_semi").orderBy("song_id").limit(3)
    old = songs.join(lost.select("song_id"), "song_id", "left_anti").select(songs.columns)
    target = str(tmp_path / "tables")
    before = refresh.refresh(spark, target, {LISTEN: listens}, old, states, {LISTEN: days})

    def keys(catalogue):
        lookups = {(r["artist_name"], r["title"]): r["song_key"] for r in star.song_lookup(catalogue).collect()}
        artists = {r["name"]: r["artist_key"] for r in star.artist_groups(catalogue).collect()}
        return lambda artist, song: (lookups.get((artist, song)), artists.get(artist))

    was, now = keys(old), keys(songs)
    plays = listens.select(F.to_date("ts"), clean_name("artist"), "song").collect()
    changed = Counter(day for day, artist, song in plays if was(artist, song) != now(artist, song))
    report = {r["event_date"]: r for r in lasting.apply_catalogue_update(spark, target, songs, states).collect()}
    assert {day: r["changed_plays"] for day, r in report.items() if r["changed_plays"]} == changed and changed
    assert {day: r["plays"] for day, r in report.items()} == Counter(day for day, _, _ in plays)

    after = latest_edition(spark, target)
    got, want = _content(refresh.read_objects(spark, after)), _rebuilt(spark, small, listens, songs)
    assert {name: got[name] for name in want} == want
    fact = [edition.parts["fact_streams"] for edition in (before, after)]
    assert {day for day in fact[0] if fact[0][day] != fact[1][day]} == {str(day) for day in changed}

    again = lasting.apply_catalogue_update(spark, target, songs, states).collect()
    assert not any(r["changed_plays"] for r in again) and latest_edition(spark, target).number == after.number


def test_a_field_is_kept_from_now_on(spark, tmp_path):
    """The records are made up: the field as a string with escapes, as a number, in another case, within another object, and missing."""
    values = ['{"ts": 1, "appBuild": "a\\u00e9\\n"}', '{"appBuild": 7}', '{"appbuild": "x"}', '{"o": {"appBuild": "x"}}', '{"ts": 1}', 'no object', '{"appBuild": "late"}']
    records = spark.createDataFrame([(LISTEN, 0, i, dt.datetime(2024, 1, 1 + i // 3, tzinfo=dt.timezone.utc), bytearray(v.encode())) for i, v in enumerate(values)],
                                    "topic string, topic_partition int, topic_offset long, msg_ts timestamp, value binary")
    decoded = decode_records(records).withColumn("msg_date", F.to_date("msg_ts"))
    decoded.where("topic_offset < 6").write.partitionBy("msg_date").option("path", str(tmp_path / "lake")).saveAsTable("field_lake")
    builds = lambda table: {r["topic_offset"]: r["app_build"] for r in table.collect()}
    filled = lasting.adopt_wire_field(spark, "field_lake", records.where("topic_offset < 6"), "appBuild", "app_build")
    assert builds(filled) == {0: "aé\n", 1: None, 2: None, 3: None, 4: None, 5: None}
    assert sorted(map(str, filled.drop("app_build").collect())) == sorted(map(str, decoded.where("topic_offset < 6").collect()))

    new = decode_records(records.where("topic_offset = 6"), {"appBuild": "app_build"}).withColumn("msg_date", F.to_date("msg_ts"))
    new.select(spark.table("field_lake").columns).write.insertInto("field_lake")
    files = sorted(Path(tmp_path / "lake").rglob("*.parquet"))
    # The broker has dropped all records but the last one by now.
    again = lasting.adopt_wire_field(spark, "field_lake", records.where("topic_offset = 6"), "appBuild", "app_build")
    assert builds(again) == {0: "aé\n", 1: None, 2: None, 3: None, 4: None, 5: None, 6: "late"}
    assert sorted(Path(tmp_path / "lake").rglob("*.parquet")) == files


def test_erasing_the_only_user_of_a_day(spark, tmp_path):
    spark.sql(f"CREATE TABLE erased_days (user_id BIGINT, year INT, month INT, day INT) USING parquet PARTITIONED BY (year, month, day) LOCATION '{tmp_path}/t'")
    spark.createDataFrame([(1, 2024, 3, 1), (1, 2024, 3, 2), (2, 2024, 3, 2)], "user_id long, year int, month int, day int").write.insertInto("erased_days")
    maintenance.erase_users(spark, "erased_days", spark.createDataFrame([(1,)], "user_id long"))
    assert [tuple(r) for r in spark.table("erased_days").collect()] == [(2, 2024, 3, 2)]
