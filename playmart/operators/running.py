"""Running totals over time without a task that sees all rows.

Moments are dealt into time ranges, and ranges into longer ones. Totals run within each range; what came before it is carried
over from the ranges' own totals, which are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Microseconds from the first timestamp Spark can hold to 1970, so that ranges count from 0.
_ORIGIN = 62_135_596_800_000_000
# Ranges of 2^26 microseconds (67 seconds) within ones of 2^44 (204 days), of which all of Spark's timestamps fill fewer than 2^15.
RANGE_BITS = (26, 44)


def running_totals(changes: DataFrame, at: str = "at", change: str = "change", by: Sequence[str] = ()) -> DataFrame:
    """Adds ``total``: the sum of ``change`` up to and including each row's moment, apart for each value of the columns ``by``.

    ``at`` holds microseconds since 1970, each moment once per value of ``by``, which is never NULL. No window covers more than one
    range's moments or 2^18 ranges, however many rows one value has.
    """
    inner, outer = RANGE_BITS
    by = list(by)
    moment = F.col(at) + F.lit(_ORIGIN)
    dealt = changes.withColumn("_range", F.shiftright(moment, inner))
    ranges = dealt.groupBy(*by, "_range").agg(F.sum(change).alias("_sum")).withColumn("_era", F.shiftright("_range", outer - inner))
    eras = ranges.groupBy(*by, "_era").agg(F.sum("_sum").alias("_sum"))
    earlier = lambda window: F.coalesce(F.sum("_sum").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    eras = eras.select(*by, "_era", earlier(Window.partitionBy(*by, F.shiftright("_era", 15)).orderBy("_era")).alias("_before_era"))
    ranges = (ranges.withColumn("_before_range", earlier(Window.partitionBy(*by, "_era").orderBy("_range"))).join(eras, [*by, "_era"])
              .select(*by, "_range", (F.col("_before_range") + F.col("_before_era")).alias("_carried")))
    within = F.sum(change).over(Window.partitionBy(*by, "_range").orderBy(at))
    return (dealt.withColumn("_within", within).join(ranges, [*by, "_range"])
            .select(*changes.columns, (F.col("_within") + F.col("_carried")).alias("total")))
