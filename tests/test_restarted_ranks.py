"""Ranks restarted at each listener's own artists, against a direct solution of the same equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from playmart.operators.restarted_ranks import restarted_ranks
from playmart.plans import models
from playmart.sources.tables import read_table
from tests.conftest import data_root


def _solved(edges, own, k, damping=0.85):
    """Per user, the ranks of the k best nodes that aren't their own, from the linear equations, and all ranks by node."""
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges} | {n for _, n in own})
    at = {node: i for i, node in enumerate(nodes)}
    passing = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        passing[at[dst], at[src]] += weight
    out = passing.sum(axis=0)
    passing[:, out > 0] /= out[out > 0]
    found = {}
    for user in {u for u, _ in own}:
        mine = [at[n] for u, n in own if u == user]
        restart = np.zeros(len(nodes))
        restart[mine] = 1 / len(mine)
        whole = damping * (passing + np.outer(restart, out == 0))
        ranks = np.linalg.solve(np.eye(len(nodes)) - whole, (1 - damping) * restart)
        others = {n: ranks[at[n]] for n in nodes if at[n] not in mine and ranks[at[n]] > 1e-15}
        found[user] = (sorted(others.values(), reverse=True)[:k], others)
    return found


def _check(rows, want):
    got = {}
    for r in sorted(rows, key=lambda r: (r["user_id"], r["position"])):
        got.setdefault(r["user_id"], []).append(r)
    assert set(got) == {user for user, (best, _) in want.items() if best}
    for user, found in got.items():
        best, ranks = want[user]
        assert [r["position"] for r in found] == list(range(1, len(best) + 1))
        np.testing.assert_allclose([r["rank"] for r in found], best, rtol=1e-4)
        np.testing.assert_allclose([r["rank"] for r in found], [ranks[r[2]] for r in found], rtol=1e-4)
        assert len({r[2] for r in found}) == len(found)


@pytest.mark.parametrize("shared_edges, hubs", [(0, 0), (100, 0), (100, 2), (100, 100)])
def test_small_graph(spark, shared_edges, hubs):
    """Dead ends, a loop nobody enters, an own node without edges, and users who can reach nothing new."""
    edges = [("a", "b", 3.0), ("a", "c", 1.0), ("b", "a", 2.0), ("c", "d", 1.0), ("x", "y", 1.0), ("y", "x", 5.0)]
    own = [(1, "a"), (2, "c"), (2, "lonely"), (3, "d"), (4, "x"), (4, "a"), (-5, "lonely")]
    got = restarted_ranks(spark.createDataFrame(edges, "src string, dst string, weight double"),
                          spark.createDataFrame(own, "user_id long, node string"), 2, shared_edges=shared_edges, hubs=hubs)
    _check(got.collect(), _solved(edges, own, 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_given_plays(spark, scale):
    listens = read_table(spark, data_root(scale), "listen_events")
    nodes, edges = models._artist_transitions(listens)
    known = {r[0] for r in nodes.collect()}
    own = [tuple(r) for r in listens.where(F.col("user_id").isNotNull()).select("user_id", "artist").distinct().collect() if r[1] in known]
    _check(models.artists_to_try(listens).collect(), _solved([tuple(r) for r in edges.collect()], own, 10))


def test_edges_between_hubs_are_followed_once(spark):
    """Users' ranks are solved for without passing over the edges between hubs again, and are right for any number of hubs."""
    rng = np.random.default_rng(7)
    pairs = {(int(a), int(b)) for a, b in (60 * rng.random((900, 2)) ** 3).astype(int) if a != b}
    edges = [(f"n{a}", f"n{b}", float(rng.integers(1, 9))) for a, b in sorted(pairs)]
    own = sorted({(int(u), f"n{n}") for u, n in zip(rng.integers(0, 150, 600), rng.integers(0, 60, 600))})
    table, owned = spark.createDataFrame(edges, "src string, dst string, weight double"), spark.createDataFrame(own, "user_id long, node string")
    for hubs in (5, 20):
        _check(restarted_ranks(table, owned, 10, hubs=hubs).collect(), _solved(edges, own, 10))


def test_no_plays(spark, sf001):
    assert models.artists_to_try(read_table(spark, sf001, "listen_events").limit(0)).collect() == []
