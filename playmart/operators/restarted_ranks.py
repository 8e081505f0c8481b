"""PageRank restarted at each user's own nodes, for many users at once.

A user's ranks r are the fixed point of r = d M r + (1 - |d M r|) v, where M passes rank along out-edges and v spreads it over the
user's own nodes. What isn't passed on, by the damping or by nodes without out-edges, thus returns to the own nodes, and ranks sum to 1.
So r is the solution y of y = d M y + v, scaled to sum to 1.

Most edges touch a few nodes, the hubs. All that flows between hubs, straight or through other nodes, is worked out once, as the inverse of a matrix.
For each user, only the edges of the other nodes are then followed, and repeatedly only those between two of them, where little flows.
Spark deals the hubs, then the users, to tasks. A task solves for a whole batch of users together, so that reading the graph is shared.
A graph too large to be given to every task stays a table, and the steps for all users are joins with it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import checkpoint_root

# Functions of this module run inside Python workers; their code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Edges up to this number (16 bytes each) are given to every task.
SHARED_EDGES = 8_000_000
# Nodes with the most edges, up to this number, are hubs. Their matrix, given to every task, takes up to 128 MB.
HUBS = 4000
# Users that are solved for together, and ranks that a task holds for them.
_BATCH_USERS = 64
_BATCH_NUMBERS = 8_000_000
# Edges that are followed in one go.
_GATHERED = 4096
_SETTLED = 1e-7
_MOST_STEPS = 1000
_SUGGESTIONS = "user_id long, position int, node string, rank double"


def restarted_ranks(edges: DataFrame, own: DataFrame, k: int, damping: float = 0.85, shared_edges: int = SHARED_EDGES,
                    hubs: int = HUBS) -> DataFrame:
    """The ``k`` highest-ranked nodes of each user that aren't their own: ``user_id``, ``position``, ``node``, ``rank``.

    ``edges`` has ``src``, ``dst`` and ``weight``, each pair once; ``own`` has the distinct pairs ``user_id`` and ``node``. Nodes that no path
    reaches from the own ones have no rank and are left out. Ranks that are equal go by name.
    """
    checkpoint_root(edges.sparkSession)
    out = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("weight") / F.col("_out")).alias("share")).checkpoint()
    if links.count() <= shared_edges:
        return _within_tasks(links, own, k, hubs)
    return _by_joins(links, own, k)


# Edges by target: targets with equally many, the sources of their edges one after another, and the shares.
Edges = list[tuple[np.ndarray, np.ndarray, np.ndarray]]
# The nodes that aren't hubs: how many there are, and their edges from hubs, to hubs and to each other.
Tail = tuple[int, Edges, Edges, Edges]


def _within_tasks(links: DataFrame, own: DataFrame, k: int, hubs: int) -> DataFrame:
    spark = links.sparkSession
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).groupBy("node").count().collect()
    names = [r["node"] for r in sorted(ends, key=lambda r: (-r["count"], r["node"]))]
    number = spark.createDataFrame(pd.DataFrame({"node": pd.Series(names, dtype=object), "id": np.arange(len(names), dtype=np.int32)}), "node string, id int")
    src, dst = (number.select(F.col("node").alias(c), F.col("id").alias(f"{c}_id")) for c in ("src", "dst"))
    table = links.join(src, "src").join(dst, "dst").select("src_id", "dst_id", "share").toPandas()
    src, dst, share = table["src_id"].to_numpy(np.int64), table["dst_id"].to_numpy(np.int64), table["share"].to_numpy()

    hubs = min(hubs, len(names))
    part = lambda chosen, src_from, dst_from: _by_target(src[chosen] - src_from, dst[chosen] - dst_from, share[chosen])
    tail = spark.sparkContext.broadcast((len(names) - hubs, part((src < hubs) & (dst >= hubs), 0, hubs), part((src >= hubs) & (dst < hubs), hubs, 0),
                                         part((src >= hubs) & (dst >= hubs), hubs, hubs)))
    between = np.eye(hubs)
    straight = (src < hubs) & (dst < hubs)
    between[dst[straight], src[straight]] -= share[straight]
    cores = spark.sparkContext.defaultParallelism

    def returning(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """What comes back to each hub, through the tail, of a unit of rank at one hub."""
        size, entering, leaving, inner = tail.value
        for batch in batches:
            for first in range(0, len(batch), _BATCH_USERS):
                ids = batch["id"].to_numpy()[first:first + _BATCH_USERS]
                unit = np.zeros((hubs, len(ids)))
                unit[ids, np.arange(len(ids))] = 1.0
                back = _flow(leaving, _spread(inner, _flow(entering, unit, size)), hubs)
                yield pd.DataFrame({"id": ids, "back": [column.tobytes() for column in back.T]})

    if len(names) > hubs:
        for id_, back in spark.range(0, hubs, 1, 4 * cores).mapInPandas(returning, "id long, back binary").toPandas().itertuples(index=False):
            between[:, id_] -= np.frombuffer(back)
    # A task inverts the matrix, as numpy's threads can block each other in the driver's process.
    matrix = spark.sparkContext.broadcast(between)
    solved = spark.sparkContext.parallelize([0], 1).map(lambda _: np.linalg.inv(matrix.value)).collect()[0]
    graph = spark.sparkContext.broadcast((names, solved))

    # An own node without edges keeps its part of the restarts, so it counts, though nothing flows from it.
    users = own.join(number, "node", "left").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.collect_list("id").alias("ids"))

    def suggest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, solved = graph.value
        size = max(1, min(_BATCH_USERS, _BATCH_NUMBERS // max(len(names), 1)))
        for batch in batches:
            for first in range(0, len(batch), size):
                yield _top(batch.iloc[first:first + size], names, solved, tail.value, k)

    # The rows are few and small but each takes long, so they are dealt to all cores, whatever their size.
    return users.repartition(4 * cores, "user_id").mapInPandas(suggest, _SUGGESTIONS)


def _top(users: pd.DataFrame, names: list[str], solved: np.ndarray, tail: Tail, k: int) -> pd.DataFrame:
    restart = np.zeros((len(names), len(users)))
    for column, (ids, n) in enumerate(zip(users["ids"], users["n"])):
        restart[np.asarray(ids, dtype=np.int64), column] = 1.0 / n
    ranks = _settle(restart, solved, tail)
    ranks[restart > 0] = 0.0
    found = []
    for user, of_user in zip(users["user_id"], np.ascontiguousarray(ranks.T)):
        least = np.partition(of_user, -k)[-k] if len(of_user) > k else 0.0
        best = sorted(np.flatnonzero((of_user > 0) & (of_user >= least)), key=lambda node: (-of_user[node], names[node]))[:k]
        found.extend((user, i, names[node], of_user[node]) for i, node in enumerate(best, start=1))
    return pd.DataFrame(found, columns=["user_id", "position", "node", "rank"])


def _settle(restart: np.ndarray, solved: np.ndarray, tail: Tail) -> np.ndarray:
    """Ranks of a batch of users, one column each. Hubs come first."""
    hubs, (size, entering, leaving, inner) = len(solved), tail
    before = _spread(inner, restart[hubs:])
    at_hubs = solved @ (restart[:hubs] + _flow(leaving, before, hubs))
    after = _spread(inner, _flow(entering, at_hubs, size))
    ranks = np.concatenate([at_hubs, before + after])
    return ranks / (ranks.sum(axis=0) + 1.0 - restart.sum(axis=0))


def _spread(inner: Edges, start: np.ndarray) -> np.ndarray:
    """``start`` and all that flows on from it without passing a hub."""
    total, moving = start.copy(), start
    for _ in range(_MOST_STEPS):
        moving = _flow(inner, moving, len(start))
        total += moving
        if (moving <= _SETTLED * total).all():
            return total
    raise RuntimeError(f"ranks have not settled within {_MOST_STEPS} steps")


def _flow(edges: Edges, ranks: np.ndarray, size: int) -> np.ndarray:
    """What the edges pass on to each of ``size`` nodes."""
    moved = np.zeros((size, ranks.shape[1]))
    room = np.empty((max((len(src) for _, src, _ in edges), default=0), ranks.shape[1]))
    for dst, src, share in edges:
        passed = np.take(ranks, src, axis=0, out=room[:len(src)], mode="clip")
        moved[dst] = np.matmul(share, passed.reshape(len(dst), -1, ranks.shape[1]))[:, 0]
    return moved


def _by_target(src: np.ndarray, dst: np.ndarray, share: np.ndarray) -> Edges:
    order = np.lexsort((src, dst))
    src, share = src[order], share[order]
    targets, first, count = np.unique(dst[order], return_index=True, return_counts=True)
    edges = []
    for n in np.unique(count):
        alike = np.flatnonzero(count == n)
        for some in np.array_split(alike, min(len(alike), len(alike) * n // _GATHERED + 1)):
            at = first[some][:, None] + np.arange(n)
            edges.append((targets[some], src[at].ravel(), share[at][:, None, :]))
    return edges


def _by_joins(links: DataFrame, own: DataFrame, k: int) -> DataFrame:
    restart = own.withColumn("v", F.lit(1.0) / F.count(F.lit(1)).over(Window.partitionBy("user_id"))).checkpoint()
    ranks = restart.select("user_id", "node", F.col("v").alias("rank"))
    for _ in range(_MOST_STEPS):
        flow = (ranks.join(links, F.col("node") == F.col("src")).groupBy("user_id", F.col("dst").alias("node"))
                .agg(F.sum(F.col("rank") * F.col("share")).alias("flow")).checkpoint())
        passed = flow.groupBy("user_id").agg(F.sum("flow").alias("passed"))
        returned = (restart.join(passed, "user_id", "left")
                    .select("user_id", "node", (F.col("v") * (1 - F.coalesce("passed", F.lit(0.0)))).alias("flow"), F.lit(0.0).alias("was"), F.lit(True).alias("own")))
        parts = (flow.select("*", F.lit(0.0).alias("was"), F.lit(False).alias("own")).unionByName(returned)
                 .unionByName(ranks.select("user_id", "node", F.lit(0.0).alias("flow"), F.col("rank").alias("was"), F.lit(False).alias("own"))))
        moved = (parts.groupBy("user_id", "node").agg(F.sum("flow").alias("rank"), F.sum("was").alias("was"), F.max("own").alias("own")).checkpoint())
        ranks = moved.select("user_id", "node", "rank")
        if moved.where(F.abs(F.col("rank") - F.col("was")) > _SETTLED * F.col("rank")).isEmpty():
            order = Window.partitionBy("user_id").orderBy(F.desc("rank"), "node")
            return (moved.where(~F.col("own") & (F.col("rank") > 0)).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
                    .select("user_id", "position", "node", "rank"))
    raise RuntimeError(f"ranks have not settled within {_MOST_STEPS} steps")
