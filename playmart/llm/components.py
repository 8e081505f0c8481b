"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.config import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back: cuts lineage, survives lost executors."""
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Numbers that ids are reduced to before they are sent to every task, so that this table is never larger.
SLOTS = 2 ** 20


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(SLOTS)).cast("int")


def with_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is in the one-column table ``ids``.

    Most other rows go before the join by a bounded table of hashed ids, so wide rows
    are not shuffled for a few matches.
    """
    slots = F.broadcast(ids.select(_slot(column).alias("_slot")).distinct())  # at most SLOTS numbers
    return df.join(slots, _slot(column) == slots["_slot"], "left_semi").join(ids, column, "left_semi")


def without_ids(df: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows of ``df`` whose id is null or not in ``ids``; only rows near a match by hash are shuffled."""
    slots = F.broadcast(ids.select(_slot(column).alias("_slot")).distinct())
    clear = df.join(slots, _slot(column) == slots["_slot"], "left_anti")
    return clear.union(df.join(slots, _slot(column) == slots["_slot"], "left_semi").join(ids, column, "left_anti").select(df.columns))


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a long, b long), each linked node and the smallest node of its component.

    Every round a node takes the smallest label among its neighbours, then the
    label of its label, so a chain shortens by more than half each time. Labels
    only ever fall; when a round changes none, they are final. Rows with a
    null end are left out.
    """
    links = links.where("a is not null and b is not null and a <> b")
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        taken = stored(labels.join(near, "node").select("node", F.least("label", "near").alias("label"),
                                                        F.col("label").alias("before")), "taken")
        jump = taken.select(F.col("node").alias("label"), F.col("label").alias("further"))
        after = stored(taken.join(jump, "label").select("node", F.least("label", "further").alias("label"), "before"), "labels")
        if after.where("label <> before").isEmpty():
            return after.select("node", F.col("label").alias("component"))
        labels = after.select("node", "label")
