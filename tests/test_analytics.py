"""Approximate and learned queries, checked against exact or brute-force answers."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from playmart.jobs import analytics, star
from playmart.plans import checks
from playmart.plans.sql import reference_sql
from tests.conftest import data_root
from tests.helpers import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_distinct_listener_estimates_within_five_percent(spark, sf001, con):
    got = {r.play_date: (r.plays, r.listeners_estimate)
           for r in analytics.approx_distinct_listeners_daily(spark, sf001).collect()}
    exact = con.execute("SELECT CAST(ts AS DATE) d, count(*), count(DISTINCT user_id) FROM listen_events GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for d, plays, users in exact:
        assert got[d][0] == plays
        assert abs(got[d][1] - users) <= 0.05 * users


def test_session_length_quantiles_rank_error(spark, sf001, con):
    lengths = np.sort(np.array([r[0] for r in con.execute(
        "SELECT length_ms / 60000.0 FROM (" + reference_sql("session_summary") + ")").fetchall()]))
    n = len(lengths)
    for r in analytics.approx_session_length_quantiles(spark, sf001).collect():
        positions = np.nonzero(np.isclose(lengths, r.length_minutes, rtol=1e-9, atol=1e-9))[0] + 1
        assert len(positions), r
        target = r.quantile * n
        assert min(abs(positions - target)) <= 0.01 * n + 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    root = data_root(scale)
    con = duck(root)
    n = con.execute("SELECT count(*) FROM listen_events").fetchone()[0]
    exact = {(a, s): c for a, s, c in con.execute(
        "SELECT artist, song, count(*) FROM listen_events WHERE artist IS NOT NULL AND song IS NOT NULL GROUP BY 1, 2"
    ).fetchall()}
    got = {(r.artist, r.song): r.estimated_plays for r in analytics.approx_heavy_hitter_songs(spark, root).collect()}
    for key, c in exact.items():
        if c >= 0.005 * n:
            assert key in got
    for key, est in got.items():
        assert exact[key] >= 0.004 * n
        assert abs(est - exact[key]) <= 0.001 * n


def test_artist_rank_matches_power_iteration(spark, sf001, con):
    t = con.execute(reference_sql("song_transitions")).fetchdf()
    nodes = sorted(set(t.from_artist) | set(t.to_artist))
    idx = {a: i for i, a in enumerate(nodes)}
    m = len(nodes)
    w = np.zeros((m, m))
    for r in t.itertuples():
        if r.from_artist != r.to_artist:
            w[idx[r.from_artist], idx[r.to_artist]] += r.count
    out = w.sum(axis=1)
    rank = np.full(m, 1.0 / m)
    for _ in range(2000):
        flow = np.zeros(m)
        has = out > 0
        flow += (rank[has] / out[has]) @ w[has]
        new = 0.15 / m + 0.85 * (flow + rank[~has].sum() / m)
        if np.max(np.abs(new - rank) / new) < 1e-14:
            rank = new
            break
        rank = new
    got = {r.artist: r.rank for r in analytics.artist_transition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for a, i in idx.items():
        assert abs(got[a] - rank[i]) <= 1e-6 * rank[i]


def test_segments_cover_every_listener_once(spark, sf001, con):
    seg = analytics.user_segments(spark, sf001)
    users = con.execute("SELECT count(DISTINCT user_id) FROM listen_events").fetchone()[0]
    rows = seg.collect()
    assert len(rows) == users == len({r.user_id for r in rows})
    assert {r.segment for r in rows} <= set(range(5))


def test_recommendations_are_unplayed_catalogue_songs(spark, sf001, con):
    recs = analytics.song_recommendations(spark, sf001).toPandas()
    played = con.execute("""
        SELECT DISTINCT l.user_id, s.song_id FROM listen_events l JOIN (
            SELECT replace(replace(artist_name, '"', ''), '\\\\', '') AS a, title, min(song_id) AS song_id
            FROM songs GROUP BY 1, 2) s
        ON replace(replace(l.artist, '"', ''), '\\\\', '') = s.a AND l.song = s.title""").fetchdf()
    catalogue = set(con.execute("SELECT song_id FROM songs").fetchdf().song_id)
    assert set(recs.song_id) <= catalogue
    clash = recs.merge(played, on=["user_id", "song_id"])
    assert clash.empty
    per_user = recs.groupby("user_id").agg(n=("song_id", "nunique"), p=("position", "max"))
    assert (per_user.n == 10).all() and (per_user.p == 10).all()


def _auc(labels, scores):
    df = pd.DataFrame({"y": labels, "s": scores}).sort_values("s")
    df["r"] = df.s.rank()
    pos = df.y.sum()
    neg = len(df) - pos
    return (df.r[df.y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_churn_model_beats_chance_on_held_out_users(spark):
    root = data_root("sf0.1")
    scores = analytics.churn_prediction(spark, root).toPandas()
    con = duck(root)
    labels = con.execute("""
        SELECT user_id, max(CASE WHEN page = 'Cancellation Confirmation' THEN 1 ELSE 0 END) AS y
        FROM page_view_events WHERE user_id IS NOT NULL AND user_id <> 0 AND user_id % 5 = 0 GROUP BY 1""").fetchdf()
    merged = labels.merge(scores, on="user_id")
    assert len(merged) == len(labels) == len(scores)
    assert scores.churn_probability.between(0, 1).all()
    if merged.y.sum() >= 10:
        assert _auc(merged.y, merged.churn_probability) >= 0.75


def test_star_checks_pass_and_detect_breakage(spark, sf001):
    got = {r.check_name: r.violations for r in star.star_schema_checks(spark, sf001).collect()}
    assert set(got) == set(checks.CHECK_NAMES) and not any(got.values())
    tables = star.build_tables(spark, sf001, validate=False)
    songs = tables["dim_songs"]
    tables["dim_songs"] = songs.unionByName(songs.limit(1))
    tables["wide_streams"] = tables["wide_streams"].unionByName(
        tables["wide_streams"].limit(1).withColumn("song_key", F.lit(None).cast("string")))
    broken = dict(checks.star_schema_checks(tables, spark.read.parquet(f"{sf001}/listen_events.parquet")))
    assert broken["song_key_unique"] == 2 and broken["wide_null_keys"] == 1 and broken["wide_rows"] == 1


def test_listener_features_equal_plain_distinct_counts(spark, odd_root):
    from playmart.plans.models import listener_features
    con = duck(odd_root)
    got = {r["user_id"]: r for r in listener_features(spark.read.parquet(f"{odd_root}/listen_events.parquet"),
                                                      spark.read.parquet(f"{odd_root}/page_view_events.parquet")).collect()}
    want = con.execute("""
        SELECT l.*, coalesce(sessions, 0), coalesce(active_days, 0), coalesce(views, 0) FROM (
            SELECT user_id, count(*), count(DISTINCT CASE WHEN artist IS NOT NULL AND song IS NOT NULL THEN (artist, song) END), count(DISTINCT artist),
                   count(DISTINCT hour(ts AT TIME ZONE 'UTC')), avg(CASE WHEN level = 'paid' THEN 1.0 ELSE 0 END)
            FROM listen_events WHERE user_id IS NOT NULL GROUP BY user_id) l LEFT JOIN (
            SELECT user_id, count(DISTINCT session_id) AS sessions, count(DISTINCT CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS active_days, count(*) AS views
            FROM page_view_events GROUP BY user_id) USING (user_id)""").fetchall()
    assert len(got) == len(want)
    for user, plays, songs, artists, hours, paid, sessions, days, views in want:
        r = got[user]
        assert (r["plays"], r["distinct_songs"], r["distinct_artists"], r["hours_of_day"], r["sessions"], r["active_days"], r["views"]) == (
            plays, songs, artists, hours, sessions, days, views)
        assert abs(r["paid_share"] - paid) < 1e-12
