"""Type-2 history of tracked attributes, and the point-in-time join against it.

The history is a gaps-and-islands computation. A version starts at an
entity's first row and at every row whose tracked attributes differ from
the row before it in a fixed total order (time, then the tracked columns with
NULLs last). Rows with the same attributes on the same day are first reduced
to their first and last moment, which are all that counts unless attributes
alternate within the day. What is left is ordered within (entity, day) so that a busy
entity is spread over many tasks; only the first and last row of each day and
the in-day change rows reach a second, per-entity window, which links each day
to the one before it and closes each version at the next one's start.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.config import work_dir
from playmart.functions import OPEN_END, null_safe_differs
from playmart.operators.joins import broadcast_if_bounded
from playmart.sources.storage import overwrite_table


def _order(ts: str, tracked: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc()] + [F.col(c).asc_nulls_last() for c in tracked]


def type2_history(
    rows: DataFrame,
    key: str,
    ts: str,
    tracked: Sequence[str],
    flat_keys: Sequence = (),
    flat_tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """Versions of each entity's tracked attributes over time.

    Returns ``key``, the tracked columns, ``version`` (1, 2, ... per entity in
    time order), ``first_ts``, ``valid_from`` (date of the version's first row),
    ``valid_to`` (next version's ``valid_from``, or 9999-12-31) and
    ``is_current``. Rows with a NULL key are ignored. Exact repeated rows
    never start a version, so no deduplication pass is needed.

    Entities in ``flat_keys`` (shared accounts) get one open-ended row from a
    plain aggregate: first seen date, and the attributes of the latest row with
    ties broken by ``flat_tiebreak`` (greatest first, NULL lowest). The
    aggregate combines map-side, so a hot shared account never lands whole
    in one task.
    """
    tracked = list(tracked)
    keyed = rows.where(F.col(key).isNotNull()).select(key, ts, *tracked)
    flat_keys = list(flat_keys)
    history = _versioned(keyed.where(~F.col(key).isin(flat_keys)) if flat_keys else keyed,
                         key, ts, tracked)
    if not flat_keys:
        return history
    return history.unionByName(_flat(keyed.where(F.col(key).isin(flat_keys)), key, ts, tracked,
                                     list(flat_tiebreak or tracked)))


def _turning_points(keyed: DataFrame, key: str, ts: str, tracked: list[str], day: str) -> DataFrame:
    """The rows of ``keyed`` that can start or end a run of equal attributes, with their ``day``.

    Where the time spans of a day's different attributes are apart, these are the ends of each span. Other days, which are few, keep all rows.
    """
    spark = keyed.sparkSession
    dated = keyed.withColumn(day, F.to_date(ts))
    before = Window.partitionBy(key, day).orderBy("_first", "_last").rowsBetween(Window.unboundedPreceding, -1)
    spans = (dated.groupBy(key, day, *tracked).agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"))
             .withColumn("_mixed", F.coalesce(F.max("_last").over(before) >= F.col("_first"), F.lit(False))))
    spans = overwrite_table(spans, work_dir(spark, "attribute_spans"))
    mixed = overwrite_table(spans.where("_mixed").select(key, day).distinct(), work_dir(spark, "mixed_days"))
    ends = F.explode(F.array_distinct(F.array("_first", "_last"))).alias(ts)
    if mixed.isEmpty():
        return spans.select(key, ends, *tracked, day)
    mixed = broadcast_if_bounded(mixed)
    apart = spans.join(mixed, (spans[key] == mixed[key]) & (spans[day] == mixed[day]), "left_anti").select(key, ends, *tracked, day)
    return apart.unionByName(dated.join(mixed, [key, day], "left_semi"))


def _versioned(keyed: DataFrame, key: str, ts: str, tracked: list[str]) -> DataFrame:
    day = "_day"
    in_day = Window.partitionBy(key, day).orderBy(*_order(ts, tracked))
    prev = [F.lag(c).over(in_day) for c in tracked]
    marked = (
        _turning_points(keyed, key, ts, tracked, day)
        .withColumns({
            "_first_of_day": F.lag(F.lit(1)).over(in_day).isNull(),
            "_last_of_day": F.lead(F.lit(1)).over(in_day).isNull(),
            "_changed": null_safe_differs(prev, [F.col(c) for c in tracked]),
        })
    )
    # Only day boundaries and in-day changes can start a version or precede one.
    boundary = marked.where(F.col("_first_of_day") | F.col("_last_of_day") | F.col("_changed"))

    # Copies of a day's only row tie; the one marked as the day's first goes first, so that it meets the day before.
    per_key = Window.partitionBy(key).orderBy(*_order(ts, tracked), F.desc("_first_of_day"))
    prev_any = F.lag(F.lit(1)).over(per_key)
    prev_attrs = [F.lag(c).over(per_key) for c in tracked]
    linked = boundary.withColumn("_starts", F.when(
        F.col("_first_of_day"),
        prev_any.isNull() | null_safe_differs(prev_attrs, [F.col(c) for c in tracked]),
    ).otherwise(F.col("_changed")))
    starts = linked.where("_starts")
    next_from = F.lead(F.to_date(ts)).over(per_key)
    return starts.select(
        key,
        *tracked,
        F.row_number().over(per_key).alias("version"),
        F.col(ts).alias("first_ts"),
        F.to_date(ts).alias("valid_from"),
        F.coalesce(next_from, F.lit(OPEN_END)).alias("valid_to"),
        next_from.isNull().alias("is_current"),
    )


def _flat(keyed: DataFrame, key: str, ts: str, tracked: list[str], tiebreak: list[str]) -> DataFrame:
    order = [ts] + tiebreak + [c for c in tracked if c not in tiebreak]
    latest = F.max(F.struct(*[F.col(c) for c in order])).alias("_latest")
    agg = keyed.groupBy(key).agg(F.min(ts).alias("first_ts"), latest)
    return agg.select(
        key,
        *[F.col(f"_latest.{c}").alias(c) for c in tracked],
        F.lit(1).alias("version"),
        "first_ts",
        F.to_date("first_ts").alias("valid_from"),
        F.lit(OPEN_END).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def join_valid_version(
    events: DataFrame,
    history: DataFrame,
    key: str,
    on_date: Column,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    history_key: str | None = None,
) -> DataFrame:
    """Left-join each event to the history version valid on ``on_date``.

    The join is an equi-join on the entity key with a residual half-open
    date range, so Spark plans it as a hash or sort-merge join, never a nested
    loop. Intervals of one entity do not overlap, so each event matches at
    most one version.
    """
    history_key = history_key or key
    cond = ((events[key] == history[history_key])
            & (history[valid_from] <= on_date) & (on_date < history[valid_to]))
    return events.join(history, cond, "left")
