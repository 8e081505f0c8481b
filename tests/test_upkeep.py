"""Erasing users and restoring lost records, on small tables."""

import uuid

import pytest
from pyspark.sql import functions as F

from playmart.jobs import lasting
from playmart.plans import maintenance, staging
from playmart.schemas import PAGE_VIEW, TOPICS
from playmart.sources.tables import read_table
from playmart.sources.wire import decode_records
from tests.conftest import data_root


def _rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_no_file_holds_an_erased_user(spark, tmp_path, scale):
    root, database = data_root(scale), f"erased_{uuid.uuid4().hex[:8]}"
    songs, states = read_table(spark, root, "songs"), read_table(spark, root, "state_codes")
    staging.create_staging_tables(spark, database, str(tmp_path / "staging"))
    for topic in TOPICS:
        staging.staged_rows(read_table(spark, root, topic), topic).select(spark.table(f"{database}.{topic}").columns).write.insertInto(f"{database}.{topic}")
    before = {t: spark.table(f"{database}.{t}") for t in TOPICS}
    gone = [r[0] for r in before[PAGE_VIEW].where("page = 'Cancellation Confirmation' and user_id is not null").select("user_id").distinct().collect()]
    assert gone
    want = {t: _rows(df.where(~F.col("user_id").isin(gone) | F.col("user_id").isNull())) for t, df in before.items()}
    report = lasting.erase_cancelled_users(spark, [database], songs, states, str(tmp_path / "star"))
    assert report.agg(F.sum("rows_after")).first()[0] == sum(map(len, want.values()))
    assert {t: _rows(spark.table(f"{database}.{t}")) for t in TOPICS} == want
    for folder in [*(f"staging/{t}" for t in TOPICS), "star/dim_users"]:
        files = spark.read.option("recursiveFileLookup", "true").parquet(str(tmp_path / folder))
        assert files.where(F.col("user_id").isin(gone)).isEmpty(), folder
    again = lasting.erase_cancelled_users(spark, [database], songs, states, str(tmp_path / "star"))
    assert again.agg(F.sum("rows_erased")).first()[0] == 0


def test_lost_records_return_once(spark, tmp_path):
    records = read_table(spark, data_root("sf0.001"), "wire_messages")
    decode_records(records.where("topic_offset % 3 = 0")).write.parquet(str(tmp_path / "lake"))
    lake = spark.read.parquet(str(tmp_path / "lake"))
    held = records.where("msg_ts >= '2024-03-01' or topic_offset % 7 = 0")
    want = _rows(decode_records(records.where("topic_offset % 3 = 0 or msg_ts >= '2024-03-01' or topic_offset % 7 = 0")))
    for _ in range(2):
        assert _rows(lasting.repair_lake(lake, str(tmp_path / "restored"), held)) == want
    assert _rows(lasting.repair_lake(lake, str(tmp_path / "restored"), held.limit(0))) == want


def test_erasing_does_not_shuffle_the_rows_that_stay(spark, tmp_path):
    """Made-up rows of one day in three files, which a shuffle would merge into one."""
    table = f"days_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} (user_id bigint, year int, month int, day int) USING parquet PARTITIONED BY (year, month, day) LOCATION '{tmp_path}/days'")
    day = [F.lit(n).alias(name) for n, name in ((2024, "year"), (3, "month"), (1, "day"))]
    spark.range(0, 300, 1, 3).select(F.col("id").alias("user_id"), *day).write.insertInto(table)
    spark.createDataFrame([(5,), (150,), (5,)], "user_id long").write.parquet(f"{tmp_path}/users")
    report = maintenance.erase_users(spark, table, spark.read.parquet(f"{tmp_path}/users")).first()
    assert (report["rows_before"], report["rows_erased"], report["rows_after"]) == (300, 2, 298)
    kept = spark.table(table).select("user_id", F.input_file_name().alias("file")).collect()
    assert sorted(r["user_id"] for r in kept) == [n for n in range(300) if n not in (5, 150)]
    assert len({r["file"] for r in kept}) == 3
    spark.sql(f"DROP TABLE {table}")
