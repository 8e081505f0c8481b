import hashlib
import random

import numpy as np

from playmart.llm.vector_search import nearest_vectors
from playmart.llm.web_archive import archived_pages, merge_runs


def test_archives_round_trip(spark):
    long = "<p>été</p>\r\n\r\nWARC/1.1\r\n" * 9  # looks like a record's end
    pages = [(5, "http://b.example/x", long), (2, "https://www.b.example/x", long), (3, None, None), (4, "http://a.example/ y\n", "short"),
             (6, "http://a.example", "short"), (7, "http://b.example/x", long), (8, "http://b.example/x", "z" * 100)]
    found = archived_pages(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")).collect()
    assert [(r.url_key, r.page_id) for r in found] == sorted((r.url_key, r.page_id) for r in found)
    for r in found:
        body = (dict((p[0], p[2]) for p in pages)[r.page_id] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 2) if r.page_id in (5, 7) else ("response", None))
    assert len(found) == len(pages)
    assert archived_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_without_an_id(spark):
    """They are stored and read back, as revisits where a page with an id has the same payload."""
    pages = [(None, "http://a.example", "a" * 200), (9, "http://a.example", "a" * 200), (None, "http://a.example", "b" * 200),
             (None, "http://a.example", "b" * 200), (None, None, None), (-1, "http://a.example", "short")]
    found = archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = sorted((str(r.page_id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in found)
    assert got == [("-1", 5, "response", "None"), ("9", 200, "response", "None"), ("None", 0, "response", "None"),
                   ("None", 200, "response", "None"), ("None", 200, "response", "None"), ("None", 200, "revisit", "9")]


def test_loser_tree_merges_any_runs():
    rng = random.Random(3)
    for k in range(9):
        runs = [sorted((rng.randrange(20),) for _ in range(rng.randrange(6))) for _ in range(k)]
        assert list(merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_search_matches_all_products(spark):
    rng = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(900, 6)).round(1))] + [
        (1000, None), (1001, [1.0] * 5 + [None]), (1002, [float("nan")] * 6), (1003, [1.0, 2.0]), (1004, [])]
    rows += [(2000 + i, rows[7][1]) for i in range(15)]  # equal vectors tie
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got: dict = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 100 = 0 or vec_id = 1003"), 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows if v and len(v) == 6 and None not in v and np.isfinite(v).all()}
    want = {q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10] for q in whole if q % 100 == 0}
    assert got == want
    assert nearest_vectors(vectors.limit(0), vectors.limit(0)).count() == 0


def test_far_out_vectors_are_ranked_exactly(spark):
    rng = np.random.default_rng(9)
    vectors = rng.normal(size=(120, 6)).tolist()
    vectors[3][0], vectors[50][1], vectors[51][1], vectors[52][2], vectors[53][2] = 5000.0, 3e9, 3e9, -4e9, 1e38
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>").repartition(4)
    whole = [[max(min(int(np.floor(1024 * x)), 2**63 - 1024), -2**63) for x in v] for v in vectors]
    for q in (0, 3, 50, 52):
        scores = sorted(((max(min(sum(a * b for a, b in zip(whole[q], v, strict=True)), 2**63 - 1), 1 - 2**63), -i) for i, v in enumerate(whole) if i != q), reverse=True)
        got = nearest_vectors(frame, frame.where(f"vec_id = {q}")).orderBy("rank").collect()
        assert [(r["score"], -r["vec_id"]) for r in got] == scores[:10]
