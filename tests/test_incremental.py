"""Merging new plays into the user history equals rebuilding it; rows are made up for the test."""

import datetime as dt
import uuid

from playmart.plans import incremental, star
from tests.test_edge_cases import listens, ts

COLUMNS = ["user_key", "user_id", "first_name", "last_name", "gender", "level", "registration",
           "row_activation_date", "row_expiration_date", "current_row"]


def _rows(df):
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


def test_merge_equals_rebuild_with_new_and_changed_users(spark):
    before = [(5, ts(1), "free", "Lee"), (5, ts(2), "free", "Lee"), (6, ts(1), "paid", "Kim")]
    after = [(5, ts(3), "paid", "Lee"), (5, ts(3, 18), "free", "Lee"), (6, ts(4), "paid", "Kim"),
             (0, ts(4), "free", "Guest"), (0, ts(5), "paid", "Guest"), (8, ts(5), "free", "New")]
    old = listens(spark, before)
    dim = star.dim_users(old)
    state = incremental.history_state(old)
    batch = listens(spark, after)
    merged, new_state = incremental.merge_users(dim, state, batch, old)
    full = star.dim_users(listens(spark, before + after))
    assert _rows(merged) == _rows(full)
    # A second merge of the same batch changes nothing.
    again, _ = incremental.merge_users(merged, new_state, batch, old)
    assert _rows(again) == _rows(full)
    assert {r.user_id for r in merged.where("current_row = 1").collect()} == {0, 5, 6, 8}
    assert dt.date(2024, 1, 3) in {r.row_activation_date for r in merged.collect()}


def test_late_plays_merge_like_a_rebuild(spark):
    before = [(5, ts(1), "free", "Lee"), (5, ts(9), "free", "Lee"), (6, ts(2), "paid", "Kim"), (0, ts(3), "free", "Guest")]
    late = [(5, ts(4), "paid", "Lee"), (5, ts(10), "free", "Lee"), (0, ts(1), "paid", "Guest")]
    old, batch = listens(spark, before), listens(spark, late)
    merged, _ = incremental.merge_users(star.dim_users(old), incremental.history_state(old), batch, old)
    assert _rows(merged) == _rows(star.dim_users(listens(spark, before + late)))
    assert merged.where("user_id = 5").count() == 3


def test_a_merge_stopped_before_its_switch_can_be_repeated(spark, tmp_path):
    before = listens(spark, [(5, ts(1), "free", "Lee")])
    batch = listens(spark, [(5, ts(2), "paid", "Lee"), (5, ts(3), "free", "Lee")])
    db, place = f"users_{uuid.uuid4().hex[:8]}", str(tmp_path)
    incremental.create_user_tables(spark, db, place, before)
    # Everything is written, but the table isn't switched.
    state = incremental.history_state(before)
    incremental._store_users(*incremental.merge_users(spark.table(f"{db}.dim_users"), state, batch, before), place)
    assert spark.table(f"{db}.dim_users").count() == 1
    for _ in range(2):  # the second merge repeats the batch
        assert incremental.merge_user_tables(spark, db, place, batch, before).count() == 3


def test_loading_a_day_twice_leaves_one_copy_and_other_days_alone(spark, sf001, tmp_path):
    read = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    plays, songs = read("listen_events"), read("songs")
    users = tmp_path / "users"
    star.dim_users(plays).write.parquet(str(users))
    dims = star.StarInputs(spark.read.parquet(str(users)), star.artist_groups(songs), star.song_lookup(songs),
                           star.region_names(read("state_codes")))
    table = f"fact_{uuid.uuid4().hex[:8]}"
    incremental.create_fact_table(spark, table, str(tmp_path / "fact"))
    neighbour = incremental.load_fact_day(spark, table, plays, dims, "2024-03-01").count()
    once = incremental.load_fact_day(spark, table, plays, dims, "2024-03-02").count()
    assert incremental.load_fact_day(spark, table, plays, dims, "2024-03-02").count() == once > 0
    assert spark.table(table).count() == once + neighbour
