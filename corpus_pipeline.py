"""From raw documents to packed training sequences, in stages that are each written and read again.

Toxic documents go, one document of each group of near-duplicates stays, documents
that hold benchmark passages go, personal data is redacted, and what is left is tokenised and
packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.config import prepare
from playmart.llm import decontamination, jobs, near_duplicates, packing, personal_data, toxicity
from playmart.llm.components import stored
from playmart.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents below the toxicity threshold, by the lexicon learned from these documents' labels."""
    prepare(spark)
    return toxicity.without_toxic(docs, jobs.toxicity_lexicon(docs, read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The first document of each class of near-duplicates."""
    prepare(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    prepare(spark)
    return decontamination.without_benchmark(docs, read_table(spark, root, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    prepare(spark)
    return personal_data.redact(docs, personal_data.learn_detector(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in pieces, each with its sequence and its place there."""
    prepare(spark)
    return packing.packed_documents(docs, jobs.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table under ``root``; each result is stored before the next stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
