"""PageRank over a weighted edge list, as iterated DataFrame joins.

With uniform teleportation, and nodes without out-edges spreading their rank
uniformly, the PageRank vector is the solution y of y = d * M y + (1 - d) / n
(rank flowing only along real edges), scaled to sum to 1. Iterating that
system needs no global sum per step, only one join and one aggregation; a
single normalisation follows at the end.

Every node also gets a zero-share edge to itself, so one join of the ranks
to the edges followed by one aggregation yields every node's new rank and
carries its previous rank along; each step reads the previous ranks once,
the plan grows by one join per step, and the ranks are checkpointed into the
session's checkpoint folder every few steps, where convergence is checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.config import checkpoint_root


def pagerank(edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-8,
             check_every: int = 5, max_iterations: int = 1000) -> DataFrame:
    """Ranks of ``nodes`` (column ``node``) over ``edges`` (``src``, ``dst``, ``weight``).

    A node passes its rank along its out-edges in proportion to weight; a
    node without out-edges spreads it over all nodes. Ranks sum to 1.
    Every ``check_every`` iterations the largest relative change over those
    iterations is measured; iteration stops once it is below ``tolerance``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = (edges.join(out_w, "src")
             .select("src", "dst", (F.col("weight") / F.col("_out")).alias("share")).checkpoint())
    base = (1.0 - damping) / n
    # Zero-share self edges: every node receives a row, carrying its previous rank.
    routes = (links.select("src", "dst", "share", F.lit(False).alias("self"))
              .unionByName(nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"),
                                        F.lit(0.0).alias("share"), F.lit(True).alias("self")))
              .checkpoint())
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"), F.lit(1.0 / n).alias("_mark")).checkpoint()
    for i in range(1, max_iterations + 1):
        step = (ranks.join(routes, ranks["node"] == routes["src"])
                .groupBy("dst")
                .agg(F.sum(F.col("rank") * F.col("share")).alias("_in"),
                     F.max(F.when(F.col("self"), F.col("_mark"))).alias("_mark")))
        ranks = step.select(F.col("dst").alias("node"),
                            (F.lit(base) + F.lit(damping) * F.col("_in")).alias("rank"), "_mark")
        if i % check_every == 0:
            ranks = ranks.checkpoint()
            change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("_mark")) / F.col("rank"))).first()[0]
            if change is not None and change < tolerance:
                break
            ranks = ranks.select("node", "rank", F.col("rank").alias("_mark"))
    else:
        raise RuntimeError(f"ranks have not settled within {max_iterations} iterations")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))
