"""Session settings, the shared work folder, and the command-line runner."""

import subprocess
import sys
from pathlib import Path

from playmart.config import checkpoint_root, work_dir


def test_work_folders_live_under_the_checkpoint_folder(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a.startswith(root.rstrip("/") + "/") and a != b


def test_session_runs_in_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_command_line_runs_a_job(tmp_path, sf001):
    repo = Path(__file__).resolve().parents[1]
    out = tmp_path / "top"
    done = subprocess.run([sys.executable, "-m", "playmart", "dashboard.top_songs", sf001, str(out),
                           "--format", "csv"], cwd=repo, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = "".join(p.read_text() for p in out.glob("*.csv")).splitlines()
    assert lines[0] == "position,artist_name,song_name,plays" and len(lines) == 11


def test_kafka_source_explains_a_missing_connector(spark):
    import pytest

    from playmart.sources.wire import kafka_records
    try:
        kafka_records(spark, "localhost:9", "listen_events")
    except RuntimeError as err:
        assert "spark-sql-kafka" in str(err)
    else:
        pytest.skip("the Kafka connector is on the classpath")


def test_warehouse_column_types_cover_text_and_time():
    from playmart.plans.staging import warehouse_column_types
    types = warehouse_column_types("auth_events")
    assert "ts TIMESTAMP" in types and "level STRING" in types and "success" not in types


def test_command_line_passes_a_jobs_own_arguments(monkeypatch, spark, tmp_path, sf001):
    import pytest

    from playmart import __main__ as cli
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)
    staged, out = tmp_path / "staged", tmp_path / "out"
    cli.main(["staging.daily_load_all_topics", sf001, str(out), "--set", "day=2024-03-02", "--set", f"target={staged}"])
    assert {r["topic"] for r in spark.read.parquet(str(out)).collect()} == {"listen_events", "page_view_events", "auth_events"}
    assert list(staged.rglob("*.parquet"))
    with pytest.raises(SystemExit):
        cli.main(["staging.daily_load_all_topics", sf001, str(out), "--set", "dya=2024-03-02"])


def test_broker_ingest_reads_each_topic_alone_and_stops_all_when_one_ends(monkeypatch, spark, tmp_path, sf001):
    from playmart.jobs import lake
    from playmart.schemas import TOPICS
    from playmart.streaming import ingest
    asked = []

    def records(spark, brokers, topic):  # stored records stand for the brokers
        asked.append((brokers, topic))
        return lake.replay_records(spark, sf001)

    start = ingest.start_topic_ingest
    monkeypatch.setattr(lake, "kafka_records", records)
    # The first topic's query ends by itself; the others would run on.
    monkeypatch.setattr(ingest, "start_topic_ingest", lambda rows, topic, *a, **k: start(
        rows, topic, *a, **{**k, "available_now": topic == TOPICS[0]}))
    lake.ingest_from_brokers(spark, "one:9092", str(tmp_path / "lake"), str(tmp_path / "checkpoints"))
    assert asked == [("one:9092", topic) for topic in TOPICS]
    assert not spark.streams.active
    assert ingest.read_lake(spark, str(tmp_path / "lake" / TOPICS[0]), TOPICS[0]).count() > 0
