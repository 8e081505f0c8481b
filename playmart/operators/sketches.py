"""Frequent-item summaries that merge across partitions.

``heavy_hitters`` keeps a Misra-Gries summary of at most ``k`` counters per
partition (built batch by batch with vectorised counts inside the task), then
merges the partition summaries with one Spark aggregation. Each estimate
undercounts by at most N / (k + 1) over all N rows, and nothing is shuffled
beyond k counters per partition, however skewed the items are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark import cloudpickle

# Functions of this module run inside Python workers; ship their code with each task so
# executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reduce(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction: keep at most k counters, subtracting the (k+1)-th count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(cols: Sequence[str], k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        seen = 0
        for batch in batches:
            seen += len(batch)
            items = batch.dropna(subset=list(cols))
            if len(items):
                counts = items.groupby(list(cols), sort=False).size()
                merged = counts if summary is None else summary.add(counts, fill_value=0)
                summary = _reduce(merged.astype("int64"), k)
        frame = summary.rename("count").reset_index() if summary is not None and len(summary) else pd.DataFrame(
            {**{c: pd.Series([], dtype=object) for c in cols}, "count": pd.Series([], dtype="int64")})
        frame["rows"] = 0
        # One extra row per partition carries the number of rows it read.
        total = pd.DataFrame({**{c: [None] for c in cols}, "count": [0], "rows": [seen]})
        yield pd.concat([frame, total], ignore_index=True)
    return run


def heavy_hitters(df: DataFrame, cols: Sequence[str], k: int) -> tuple[DataFrame, DataFrame]:
    """Merged per-partition summaries: (items with estimated counts, total row count).

    Rows with a NULL in ``cols`` count towards the total but are not items.
    """
    schema = T.StructType([df.schema[c] for c in cols] + [
        T.StructField("count", T.LongType()), T.StructField("rows", T.LongType())])
    # At most k + 1 rows per partition: small enough to keep for both results.
    parts = df.select(*cols).mapInPandas(_summaries(cols, k), schema).cache()
    items = (parts.where(F.col("rows") == 0).groupBy(*cols)
             .agg(F.sum("count").alias("estimate")))
    total = parts.agg(F.sum("rows").alias("n"))
    return items, total
