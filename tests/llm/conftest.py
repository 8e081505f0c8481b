import random

import pytest

# Made-up words and texts for the tests; they carry no meaning.
WORDS = [a + b + c for a in ("ba", "ke", "lo", "mi", "nu", "ra") for b in ("den", "fir", "gom", "hus", "tal") for c in ("", "a", "es", "ik")]


@pytest.fixture
def prose():
    """A function that makes ``n`` random words, the same ones on every run."""
    rng = random.Random(5)
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="session")
def table(spark):
    """A function from (doc_id, text) rows to documents with further columns, whose names clash with the operators' own."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1.5, "k") for i, t in rows], "doc_id long, text string, node string, score double, _slot string")

    return make
