"""Lasting tables: daily loads, records that arrive while a job runs, and jobs that stop halfway."""

import pytest
from pyspark.sql import functions as F

from playmart.jobs import lasting
from playmart.jobs.star import build_tables_from
from playmart.plans import refresh, star
from playmart.plans.staging import staged_rows
from playmart.schemas import LISTEN, TOPICS, event_columns
from playmart.sources.editions import latest_edition
from playmart.sources.tables import read_table
from playmart.streaming.ingest import decode_stream
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return data_root("sf0.001")


def _content(tables):
    """All rows of all tables, to compare."""
    return {name: sorted(map(str, df.collect())) for name, df in tables.items()}


def _load(spark, root, target, days, lake=None, songs=None):
    lake = lake or {t: read_table(spark, root, t) for t in TOPICS}
    return refresh.refresh(spark, target, lake, read_table(spark, root, "songs") if songs is None else songs,
                           read_table(spark, root, "state_codes"), {t: days for t in TOPICS})


def _rebuilt(spark, root, listens, songs=None):
    """The star schema built from ``listens`` in one go."""
    built = build_tables_from(spark, listens, read_table(spark, root, "songs") if songs is None else songs, read_table(spark, root, "state_codes"))
    return _content(built)


def test_nightly_loads_equal_a_rebuild(spark, small, tmp_path):
    target = str(tmp_path / "tables")
    listens = read_table(spark, small, LISTEN)
    _load(spark, small, target, ["2024-02-27", "2024-02-28", "2024-02-29"])
    before = _content(lasting.read_tables(spark, target))
    sizes = {r["object_name"]: (r["rows_before"], r["rows_after"]) for r in lasting.nightly_refresh(spark, small, "2024-03-01", target).collect()}
    after = _content(lasting.read_tables(spark, target))
    assert sizes == {name: (len(before[name]), len(after[name])) for name in refresh.OBJECTS}
    staged = listens.where("to_date(ts) between '2024-02-27' and '2024-03-01'")
    want = _rebuilt(spark, small, staged)
    assert {name: after[name] for name in want} == want
    assert after[LISTEN] == sorted(map(str, staged_rows(staged, LISTEN).collect()))

    lasting.nightly_refresh(spark, small, "2024-03-01", target)
    assert _content(lasting.read_tables(spark, target)) == after


def test_a_job_that_stops_halfway_changes_nothing(spark, small, tmp_path, monkeypatch):
    target = str(tmp_path / "tables")
    _load(spark, small, target, ["2024-02-28"])
    before = _content(lasting.read_tables(spark, target))
    with monkeypatch.context() as patched:
        patched.setattr(refresh.star, "resolve_plays", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            _load(spark, small, target, ["2024-02-28", "2024-02-29"])
    assert _content(lasting.read_tables(spark, target)) == before


def test_two_jobs_at_once_do_not_undo_each_other(spark, small, tmp_path):
    target = str(tmp_path / "tables")
    read_earlier = latest_edition(spark, target).after()
    _load(spark, small, target, ["2024-02-28"])
    with pytest.raises(RuntimeError, match="published by another job"):
        refresh.publish(spark, read_earlier)


def test_earlier_day_and_new_catalogue(spark, small, tmp_path):
    """An earlier day loaded again changes the history after it; a new catalogue reaches all plays."""
    target = str(tmp_path / "tables")
    listens = read_table(spark, small, LISTEN)
    days = ["2024-02-26", "2024-02-27", "2024-02-28"]
    lake = {t: read_table(spark, small, t) for t in TOPICS}
    _load(spark, small, target, days, lake | {LISTEN: listens.where("to_date(ts) <> '2024-02-27' or user_id % 2 = 0")})
    _load(spark, small, target, ["2024-02-27"])
    staged = listens.where(F.to_date("ts").isin(days))
    got = _content(lasting.read_tables(spark, target))
    want = _rebuilt(spark, small, staged)
    assert {name: got[name] for name in want} == want

    songs = read_table(spark, small, "songs").where("song_id > 'SOM'")
    _load(spark, small, target, ["2024-02-28"], songs=songs)
    got = _content(lasting.read_tables(spark, target))
    want = _rebuilt(spark, small, staged, songs)
    assert {name: got[name] for name in want} == want


def test_a_day_without_events_is_cleared(spark, small, tmp_path):
    target = str(tmp_path / "tables")
    lake = {t: read_table(spark, small, t) for t in TOPICS}
    _load(spark, small, target, ["2024-02-27", "2024-02-28"], lake)
    _load(spark, small, target, ["2024-02-28"], {t: rows.limit(0) for t, rows in lake.items()})
    days = lasting.read_tables(spark, target)["fact_streams"].select(F.to_date("ts").cast("string")).distinct().collect()
    assert [r[0] for r in days] == ["2024-02-27"]


def test_records_that_arrive_while_the_job_runs(spark, small, tmp_path):
    root, target = str(tmp_path / "source"), str(tmp_path / "tables")
    records = read_table(spark, small, "wire_messages")
    for name in ("songs", "state_codes"):
        read_table(spark, small, name).write.parquet(f"{root}/{name}.parquet")
    records.where("topic_offset % 3 = 0").write.parquet(f"{root}/wire_messages.parquet")
    waves = [records.where("topic_offset % 3 = 1")]

    def stop():
        if not waves:
            return True
        waves.pop().write.mode("append").parquet(f"{root}/wire_messages.parquet")
        return False

    # The first run is stopped at once, whatever it has taken up by then; the second one goes on from there.
    lasting.live_records_to_dashboard(spark, root, target, stop)
    records.where("topic_offset % 3 = 2").write.mode("append").parquet(f"{root}/wire_messages.parquet")
    got = sorted(lasting.live_records_to_dashboard(spark, root, target).collect())

    decoded = {t: decode_stream(records, t).where("ts is not null") for t in TOPICS}
    listens = decoded[LISTEN].select(*event_columns(LISTEN))
    inputs = star.star_inputs(listens, read_table(spark, small, "songs"), read_table(spark, small, "state_codes"))
    wide = star.wide_streams(star.resolve_plays(listens, inputs))
    assert got == sorted(refresh.daily_figures(decoded | {"wide_streams": wide}).collect())

    number = latest_edition(spark, target).number
    assert sorted(lasting.live_records_to_dashboard(spark, root, target).collect()) == got
    assert latest_edition(spark, target).number == number
