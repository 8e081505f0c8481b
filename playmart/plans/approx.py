"""Approximate aggregates with bounded memory: distinct counts, quantiles, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.sketches import heavy_hitters


def distinct_listeners_daily(listens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact plays and a HyperLogLog++ estimate of distinct listeners.

    Each day's sketch has a fixed size set by ``rsd`` (relative standard
    deviation); sketches combine map-side, so no listener list is shuffled.
    """
    return (listens.groupBy(F.to_date("ts").alias("play_date"))
            .agg(F.count(F.lit(1)).alias("plays"),
                 F.approx_count_distinct("user_id", rsd).cast("double").alias("listeners_estimate")))


QUANTILES = (0.5, 0.9, 0.99)


def session_length_quantiles(sessions: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of session length in minutes (rank error at most n / accuracy)."""
    minutes = sessions.select((F.col("length_ms") / 60_000.0).alias("m"))
    q = minutes.agg(F.percentile_approx("m", list(quantiles), accuracy).alias("q"))
    return q.select(F.posexplode("q").alias("i", "length_minutes")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("length_minutes").cast("double"))


def heavy_hitter_songs(listens: DataFrame, support: float = 0.005, error: float = 0.001) -> DataFrame:
    """(artist, song) pairs with at least ``support`` of all plays, in one pass.

    Misra-Gries summaries with ceil(1/error) counters undercount by at most
    ``error`` of all plays, so keeping estimates of at least
    ``support - error`` returns every song above ``support`` and none below it
    by more than ``error``.
    """
    k = math.ceil(1.0 / error)
    items, total = heavy_hitters(listens, ["artist", "song"], k)
    n = total.first()["n"] or 0
    return (items.where(F.col("estimate") >= F.lit((support - error) * n))
            .select("artist", "song", F.col("estimate").cast("double").alias("estimated_plays")))
