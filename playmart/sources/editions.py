"""Lasting tables that change together.

A folder of lasting tables holds data folders, which are never changed once written, and editions: small
numbered files that say which data folders make up each table. A job writes new data folders first and then
publishes the next edition. That is one new file, so readers see all tables before the job or all after it, and a job that
stops halfway changes nothing. Tables keep their folder and names; data folders that the latest editions
no longer name can be cleared by the storage's own retention rules.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from playmart.sources.storage import file_system, names_in

EDITIONS = "_editions"
# The part that makes up a table kept whole. Tables kept by day have a part for each date.
WHOLE = ""


@dataclass
class Edition:
    """Which data folders make up each table: ``parts`` maps table and part to a folder under ``root``.

    ``notes`` carries what jobs want to know of the edition, such as rows by day.
    """
    root: str
    number: int = 0
    parts: dict[str, dict[str, str]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def table(self, spark: SparkSession, name: str, schema: T.StructType, since: str = WHOLE, days: Collection[str] | None = None) -> DataFrame:
        """The table's rows; of a table kept by day, those from the date ``since`` on, or of ``days``. Other days' folders aren't even listed."""
        folders = [f"{self.root}/{folder}" for part, folder in sorted(self.parts.get(name, {}).items()) if part >= since and (days is None or part in days)]
        return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

    def after(self) -> Edition:
        """A copy to change and publish as the next edition."""
        return Edition(self.root, self.number + 1, {t: dict(p) for t, p in self.parts.items()}, json.loads(json.dumps(self.notes)))

    def store(self, df: DataFrame, name: str) -> None:
        """Write ``df`` as the whole table ``name``."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self.parts[name] = {WHOLE: folder}

    def store_days(self, df: DataFrame, name: str, date_column: str, replaced: Iterable[str]) -> None:
        """Write ``df`` by date in place of the dates ``replaced``, of which those without rows have no part any more."""
        folder = f"data/{name}/{uuid.uuid4().hex}"
        df.hint("rebalance", date_column).write.partitionBy(date_column).parquet(f"{self.root}/{folder}")
        parts = self.parts.setdefault(name, {})
        for day in replaced:
            parts.pop(day, None)
        for written in names_in(df.sparkSession, f"{self.root}/{folder}"):
            if written.startswith(f"{date_column}="):
                parts[written.partition("=")[2]] = f"{folder}/{written}"


def latest_edition(spark: SparkSession, root: str) -> Edition:
    """The edition that readers see now; one without tables if none was published."""
    root = root.rstrip("/")
    published = [name for name in names_in(spark, f"{root}/{EDITIONS}") if name.endswith(".json") and name[:1].isdigit()]
    if not published:
        return Edition(root)
    content = json.loads(spark.read.text(f"{root}/{EDITIONS}/{published[-1]}", wholetext=True).first()[0])
    return Edition(root, int(published[-1].partition(".")[0]), content["parts"], content["notes"])


def publish(spark: SparkSession, edition: Edition) -> Edition:
    """Make ``edition`` the latest one. It fails if another job published since the edition before it was read."""
    place = f"{edition.root}/{EDITIONS}"
    files, draft = file_system(spark, f"{place}/_draft-{uuid.uuid4().hex}")
    out = files.create(draft, False)
    out.write(bytearray(json.dumps({"parts": edition.parts, "notes": edition.notes}).encode("utf-8")))
    out.close()
    _, final = file_system(spark, f"{place}/{edition.number:09d}.json")
    if files.exists(final) or not files.rename(draft, final):
        raise RuntimeError(f"edition {edition.number} of {edition.root} was published by another job; run this one again")
    return edition
