"""Web captures as WARC archives, and a merged index over them.

Pages are written as WARC records by Spark's text writer, whose line separator is
the empty line that ends a record. Pages with equal payloads are stored once; the others are revisit records.
Every archive file is read back as a run of captures sorted by URL key and time.
The index cuts the key space into ranges and merges, per range, the runs with a
loser tree into one ordered capture history.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import work_dir
from playmart.llm.components import stored

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Shorter payloads are always stored.
LEAST_SHARED_BYTES = 100
# Records per archive file; a file is read by one task as a whole.
FILE_RECORDS = 4_000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_NO_ID = "none"
_FIELDS = ("url_key", "captured_at", "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
_SCHEMA = ("run string, url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")


def write_archives(pages: DataFrame, path: str, captured_at: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per page (page_id, url, html) below ``path``.

    Of pages with equal payloads of ``LEAST_SHARED_BYTES`` or more, the smallest page_id is the response; where none has an id, all are. Null
    payloads and URLs read as empty, and a page without an id is read back without one.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    # White space would end a header; other characters stay as they are.
    url = F.regexp_replace(F.coalesce(F.col("url").cast("string"), F.lit("")), r"\s", "%20")
    sized = pages.select(F.col("page_id").cast("long").alias("page_id"), url.alias("url"), html.alias("html"),
                         F.octet_length(html).alias("size"), F.sha2(html.cast("binary"), 256).alias("digest"))
    originals = stored(sized.where(F.col("size") >= LEAST_SHARED_BYTES).groupBy("digest")
                       .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "originals")
    row = sized.join(originals, "digest", "left")
    again = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("page_id"))
    body = F.when(again, F.lit("")).otherwise(F.concat(F.lit(_HTTP), "html"))
    header = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit(_NO_ID)), F.lit(">"))),
        header("WARC-Target-URI", F.col("url")), header("WARC-Date", F.lit(captured_at)),
        header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), header("X-Payload-Length", F.col("size").cast("string")),
        F.when(again, F.concat(header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">"))),
                               F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), header("Content-Length", F.octet_length(body).cast("string")),
        F.lit("\r\n"), body)
    (row.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(path))


def url_key(url: str) -> str:
    """Host labels from the last to the first, then the path, without scheme and "www.": pages of a site sort together."""
    rest = url.split("://", 1)[-1].split("#", 1)[0]
    host, slash, path = rest.partition("/")
    return ",".join(reversed(host.lower().removeprefix("www.").split("."))) + ")" + slash + path


def read_records(content: bytes) -> Iterator[tuple]:
    """The captures in an archive file, in file order; a damaged record raises a ValueError."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode("utf-8").split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        header = dict(line.split(": ", 1) for line in lines)
        start, size = end + 4, int(header["Content-Length"])
        body, at = content[start:start + size], start + size + 4
        digest, payload_bytes = header["WARC-Payload-Digest"].removeprefix("sha256:"), int(header["X-Payload-Length"])
        named = lambda name: header[name][len("<urn:page:"):-1]
        number = lambda name: None if named(name) == _NO_ID else int(named(name))
        if header["WARC-Type"] == "response":
            payload = body.split(b"\r\n\r\n", 1)[1]
            if len(payload) != payload_bytes or hashlib.sha256(payload).hexdigest() != digest:
                raise ValueError(f"record {header['WARC-Record-ID']} does not match its digest")
        yield (url_key(header["WARC-Target-URI"]), header["WARC-Date"], number("WARC-Record-ID"), payload_bytes, digest,
               header["WARC-Type"], number("WARC-Refers-To") if "WARC-Refers-To" in header else None)


def _place(capture: Sequence) -> tuple:
    """Where a capture belongs in the index: by URL key, time and page_id, those without an id first."""
    url, time, page_id = capture[:3]
    return url, time, page_id is not None, page_id or 0


def _columns(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(schema.types)], schema=schema)


def _arrow_schema() -> pa.Schema:
    number = {"page_id", "payload_bytes", "refers_to"}
    return pa.schema([(n, pa.int64() if n in number else pa.string()) for n in ("run", *_FIELDS)])


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """All captures below ``path``; each file is one run, in order of URL key, time and page_id. Stored before it returns."""

    def work(batches):
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows = sorted(read_records(content.as_buffer().to_pybytes()), key=_place)
                for i in range(0, len(rows), 10_000):
                    yield _columns([(name, *r) for r in rows[i:i + 10_000]], _arrow_schema())

    key, before = "spark.sql.execution.arrow.maxRecordsPerBatch", None
    before = spark.conf.get(key)
    spark.conf.set(key, "1")  # a row is a whole file
    try:
        return stored(spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(work, _SCHEMA), "capture-runs")
    finally:
        spark.conf.set(key, before)


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays one path from a leaf to the root."""
    k = len(runs)
    heads = [0] * k
    size = 1 << max(k - 1, 0).bit_length()

    def less(a: int, b: int) -> bool:
        """Whether run ``a`` comes before run ``b``; spent and missing runs come last."""
        if a >= k or heads[a] >= len(runs[a]):
            return False
        return b >= k or heads[b] >= len(runs[b]) or (runs[a][heads[a]], a) < (runs[b][heads[b]], b)

    winners = [0] * size + list(range(size))
    losers = [0] * size
    for node in range(size - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (b, a) if less(b, a) else (a, b)
    champion = winners[1] if size > 1 else 0
    while champion < k and heads[champion] < len(runs[champion]):
        yield runs[champion][heads[champion]]
        heads[champion] += 1
        node = (champion + size) // 2
        while node:
            if less(losers[node], champion):
                champion, losers[node] = losers[node], champion
            node //= 2


def capture_index(runs: DataFrame) -> DataFrame:
    """The captures of all runs in global order of URL key, time and page_id.

    Ranges are cut over all three, so one URL captured very often spreads over several tasks. A task
    holds the captures of one range.
    """
    order = ["url_key", "captured_at", "page_id"]

    def work(batches):
        by_run: dict[str, list[tuple]] = {}
        for batch in batches:
            for name, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                by_run.setdefault(name, []).append((_place(row), tuple(row)))
        block: list[tuple] = []
        for _, row in merge_runs([by_run[name] for name in sorted(by_run)]):
            block.append(row)
            if len(block) == 10_000:
                yield _columns(block, pa.schema(list(_arrow_schema())[1:]))
                block = []
        yield _columns(block, pa.schema(list(_arrow_schema())[1:]))

    ranged = runs.repartitionByRange(*order).sortWithinPartitions("run", *order)
    return ranged.mapInArrow(work, _SCHEMA.removeprefix("run string, "))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared work folder, read them back and index them: one row per page."""
    path = work_dir(pages.sparkSession, "archives")
    write_archives(pages, path)
    return capture_index(read_runs(pages.sparkSession, path))
