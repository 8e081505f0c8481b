"""Invariants of a built star schema, each reported with its violation count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.plans.star import KEY_COLUMNS

CHECK_NAMES = (
    "song_key_unique", "artist_key_unique", "user_key_unique", "location_key_unique",
    "date_key_unique", "one_current_row", "intervals_adjoin", "fact_rows", "wide_rows",
    "wide_null_keys",
)


class StarSchemaCheckError(RuntimeError):
    """Raised when a built star schema breaks an invariant."""


KEY_CHECKS = (("song_key_unique", "dim_songs", "song_key"),
              ("artist_key_unique", "dim_artists", "artist_key"),
              ("user_key_unique", "dim_users", "user_key"),
              ("location_key_unique", "dim_location", "location_key"),
              ("date_key_unique", "dim_datetime", "date_key"))


def star_schema_checks(tables: dict[str, DataFrame], listens: DataFrame) -> list[tuple[str, int]]:
    """Count violations of each invariant, in five aggregate jobs.

    All key-uniqueness checks run as one aggregation over the union of the
    dimensions' keys; both user-history checks share one window pass.
    """
    results: dict[str, int] = {name: 0 for name in CHECK_NAMES}
    keys = None
    for name, table, key in KEY_CHECKS:
        part = tables[table].select(F.lit(name).alias("check"), F.col(key).cast("string").alias("key"))
        keys = part if keys is None else keys.unionByName(part)
    repeated = (keys.groupBy("check", "key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
                .groupBy("check").agg(F.sum("n").alias("v")))
    for row in repeated.collect():
        results[row["check"]] = int(row["v"])

    users = tables["dim_users"]
    by_user = Window.partitionBy("user_id")
    ordered = by_user.orderBy("row_activation_date", "row_expiration_date")
    marked = users.select(
        "user_id",
        (F.sum("current_row").over(by_user) != 1).alias("_bad_current"),
        (F.lead("row_activation_date").over(ordered).isNotNull()
         & (F.lead("row_activation_date").over(ordered) != F.col("row_expiration_date"))).alias("_gap"))
    user_counts = marked.agg(
        F.count_distinct(F.when(F.col("_bad_current"), F.col("user_id"))).alias("current"),
        F.count(F.when(F.col("_gap"), 1)).alias("gaps")).first()
    results["one_current_row"] = int(user_counts["current"])
    results["intervals_adjoin"] = int(user_counts["gaps"])

    any_null = F.greatest(*[F.col(k).isNull() for k in KEY_COLUMNS])
    fact_counts = tables["fact_streams"].agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(~any_null, 1)).alias("resolved")).first()
    results["fact_rows"] = abs(fact_counts["rows"] - listens.count())
    wide_counts = tables["wide_streams"].agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(any_null, 1)).alias("null_keys")).first()
    results["wide_rows"] = abs(wide_counts["rows"] - fact_counts["resolved"])
    results["wide_null_keys"] = int(wide_counts["null_keys"])
    return [(name, int(results[name])) for name in CHECK_NAMES]


def assert_checks_pass(checks: list[tuple[str, int]]) -> None:
    failed = [f"{name}={v}" for name, v in checks if v != 0]
    if failed:
        raise StarSchemaCheckError("star schema checks failed: " + ", ".join(failed))
