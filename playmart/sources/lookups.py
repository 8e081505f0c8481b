"""Loading lookup files (song catalogue, region codes) into tables and the lake.

Files are read by Spark's CSV reader with every column as text, selected by
header name and cast with ``try_cast``, so a value that does not parse as
its number type becomes NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.schemas import SONG_COLUMNS

# Stands in for a quoted empty field while reading, so it stays distinct from NULL.
_EMPTY_MARK = "\u0001"
_WHITESPACE = r"^\s+|\s+$"


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file: double-quoted fields with doubled inner quotes.

    An empty unquoted field is NULL and an empty quoted field is an empty
    string; backslashes are ordinary characters.
    """
    raw = (spark.read.option("header", True).option("quote", '"').option("escape", '"')
           .option("multiLine", True).option("emptyValue", _EMPTY_MARK).option("encoding", "UTF-8")
           .csv(path))
    return raw.select(*[F.when(F.col(f"`{c}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{c}`")).alias(c)
                        for c in raw.columns])


def songs_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The catalogue's 14 columns by header name, cast to their types."""
    raw = read_headed_csv(spark, path)
    return raw.select(*[F.col(name) if dtype.simpleString() == "string"
                        else F.expr(f"try_cast(`{name}` AS {dtype.simpleString()})").alias(name)
                        for name, dtype in SONG_COLUMNS])


def state_codes_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """Region codes with surrounding white space trimmed; blank lines are skipped by the reader."""
    raw = read_headed_csv(spark, path)
    return raw.select(*[F.regexp_replace(F.col(c), _WHITESPACE, "").alias(c) for c in ("state_code", "state_name")])


def publish_lookup(df: DataFrame, table_path: str, lake_path: str) -> DataFrame:
    """Replace the lookup table and publish the same rows to the lake; return the table."""
    df.write.mode("overwrite").parquet(table_path)
    stored = df.sparkSession.read.parquet(table_path)
    stored.write.mode("overwrite").parquet(lake_path)
    return stored


def load_songs(spark: SparkSession, csv_path: str, table_path: str, lake_path: str) -> DataFrame:
    return publish_lookup(songs_from_csv(spark, csv_path), table_path, lake_path)


def load_state_codes(spark: SparkSession, csv_path: str, table_path: str, lake_path: str) -> DataFrame:
    return publish_lookup(state_codes_from_csv(spark, csv_path), table_path, lake_path)
