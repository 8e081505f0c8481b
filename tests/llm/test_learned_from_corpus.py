"""Detectors as learned from the given documents, on texts of their own kind and on plain English."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from playmart.llm import jobs, personal_data, toxicity
from tests.conftest import data_root


@pytest.fixture(scope="module")
def docs(spark):
    return spark.read.parquet(f"{data_root('sf0.1')}/documents.parquet")


def test_secrets_and_national_numbers_are_redacted(spark, docs, table):
    # Made-up secrets and numbers, in forms that the documents don't hold.
    texts = {"set password=abc123def today": "set [secret] today", "password: correcthorse": "[secret]", "ring (212) 555-0143 now": "ring [phone] now",
             "call 555-123-4567 now": "call [phone] now", "the token: a word": "the token: a word", "in 2019 and 2020": "in 2019 and 2020"}
    detector = personal_data.learn_detector(docs)
    own = table(list(enumerate(texts))).withColumns({"spans": F.lit("mine"), "rule_spans": F.lit(1)})
    clean = sorted(personal_data.redact(own, detector).collect())
    assert [r["text"] for r in clean] == list(texts.values())
    assert {(r["spans"], r["rule_spans"]) for r in clean} == {("mine", 1)}


def test_every_proposal_is_an_example(spark):
    """Made-up numbers, each in a text of its own."""
    numbers = spark.range(50_000).select(F.format_string("ring 555-%03d-%04d now", (F.col("id") / 10_000).cast("int") + 200, F.col("id") % 10_000).alias("text"))
    examples = personal_data._examples(numbers)
    assert examples.agg(F.sum("weight")).first()[0] == 50_000
    assert examples.count() < 100


def test_plain_english_is_not_toxic(spark, docs, table):
    lexicon = jobs.toxicity_lexicon(docs, spark.read.parquet(f"{data_root('sf0.1')}/labels.parquet"))
    plain = ["Ugly weather today", "A pigeon sat on the roof of the old house.", "The pigment faded.", "A foolproof plan", "Beef jerky for lunch",
             "The path is worth it, as the idiom says.", "Take out the trash cans", "Morocco lost", "", None]
    toxic = ["you trash candidate", "you are so ugly", "What an 1d10t", "pathetic loser"]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_documents(table(list(enumerate(plain + toxic))), lexicon).collect()}
    assert [t for i, t in enumerate(plain) if scores[i] >= toxicity.THRESHOLD] == []
    assert [t for i, t in enumerate(toxic, len(plain)) if scores[i] < toxicity.THRESHOLD] == []


def test_lexicon_matches_equal_a_plain_scan():
    lexicon = toxicity.Lexicon({"pig": 1.0, "ugly": 1.0, "clown": 1.0, "trash": 2.0, "zorv": 3.0}, stems=frozenset({"trash", "zorv"}))
    exceptions = {p + e for p in toxicity.EXCEPTIONS for e in ("", "s")}
    rng, automaton = random.Random(6), lexicon.automaton()
    words = ["pig", "pigs", "pigeon", "you", "ugly", "class", "clown", "clowns", "trash", "trashy", "can", "cans", "candid", "zorvik", "azorv", "the", "guinea"]
    for _ in range(3000):
        chosen = [rng.choice(words) for _ in range(rng.randrange(9))]
        want = Counter()
        for i, word in enumerate(chosen):
            if any(" ".join(chosen[j:j + 2]) in exceptions for j in (i - 1, i) if j >= 0):
                continue
            entry = next((e for e in lexicon.weights if word.startswith(e) and (e in lexicon.stems or word[len(e):] in toxicity.ENDINGS)), None)
            if entry and (entry != "ugly" or "you" in chosen[max(i - 3, 0):i]):
                want[entry] += 1
        assert toxicity.matches(automaton, " ".join(chosen), lexicon.stems) == want, chosen


def test_rare_kinds_count_among_many_numbers(spark):
    """Made-up passwords, four in 200,000 texts with made-up numbers, still set a threshold for secrets."""
    parts = (F.col("id") / 10_000).cast("int") + 200, F.col("id") % 10_000
    number = F.when(F.col("id") % 2 == 0, F.format_string("sum 555 %03d %04d now", *parts)).otherwise(F.format_string("call 555-%03d-%04d now", *parts))
    secret = F.format_string("password: hunter%d", F.col("id") + 2)
    detector = personal_data.learn_detector(spark.range(200_004).select(F.when(F.col("id") >= 200_000, secret).otherwise(number).alias("text")))
    assert "secret" in detector.thresholds


@pytest.mark.parametrize("half", [0, 1])
def test_proposals_of_either_half_set_thresholds(spark, half):
    """Made-up passwords that all fall into one half of the proposals."""
    secret = F.format_string("password: hunter%d", F.col("id"))
    secrets = spark.range(100).select(secret.alias("text")).where(F.abs(F.xxhash64(F.lit("secret"), "text") % 2) == half)
    numbers = spark.range(1000).select(F.when(F.col("id") % 2 == 0, F.format_string("sum 555 200 %04d now", "id")).otherwise(F.format_string("call 555-200-%04d now", "id")).alias("text"))
    assert "secret" in personal_data.learn_detector(secrets.union(numbers)).thresholds
