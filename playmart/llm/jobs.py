"""The text-preparation operators, each applied to the stored tables of one folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.config import prepare
from playmart.llm import (chat, conversation_repair, decontamination, licenses, near_duplicates, packing, personal_data, quality,
                          token_counts, toxicity, vector_search, web_archive, whitening)
from playmart.llm.components import stored
from playmart.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"


def vocabulary_path(folder: str | None = None) -> str:
    """The byte-level vocabulary file in ``folder``, by default the folder TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the smallest doc_id of its class of near-duplicates."""
    prepare(spark)
    return near_duplicates.near_duplicate_classes(read_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts by kind, the spans, and a digest of the rules' spans."""
    prepare(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.learn_detector(docs))
    listed = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])))
    count = lambda kind: F.size(F.filter("rule_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, ("email", "ip", "card", "phone")), F.sha2(listed(F.col("rule_spans")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its tokens."""
    prepare(spark)
    pieces = packing.token_pieces(read_table(spark, root, "documents"), vocabulary_path())
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "token-pieces"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """The passages that documents share with benchmark items."""
    prepare(spark)
    return decontamination.find_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """The lexicon learned from labelled documents that aren't held out."""
    return toxicity.learn_lexicon(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity score; ``held_out`` marks those whose labels were not learned from."""
    prepare(spark)
    docs = read_table(spark, root, "documents")
    scored = toxicity.score_documents(docs, toxicity_lexicon(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "hits")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences named in every document: counts and places of the fixed phrases, and all labels found."""
    prepare(spark)
    found = licenses.find_licenses(read_table(spark, root, "documents"))
    starts = F.col("phrase_starts")
    return found.select("doc_id", "n_words", F.size(starts).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), F.array_join("phrase_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as read back from its archive, in order of URL and time."""
    prepare(spark)
    found = web_archive.archived_pages(read_table(spark, root, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth vector."""
    prepare(spark)
    vectors = read_table(spark, root, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether to keep it."""
    prepare(spark)
    return quality.score_quality(read_table(spark, root, "documents"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations formatted for training and read back: turn and loss digests per conversation."""
    return chat.summaries(chat.format_conversations(conversations))


# Documents with more tokens than this do not fit the shortest training sequences.
TOKEN_LIMIT = 512


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it has more than ``TOKEN_LIMIT`` tokens."""
    prepare(spark)
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), vocabulary_path())
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's place on the eight components along which vectors vary most, in standard deviations."""
    prepare(spark)
    vectors = read_table(spark, root, "embeddings")
    white = whitening.whiten(vectors, whitening.fit_whitening(vectors))
    return white.withColumn("deviation", F.col("deviation").try_cast("long"))  # null where a long is too small


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair report of every conversation in ``conversations``, also of those without any row in ``turns``."""
    every = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    report = conversation_repair.repair_report(turns)
    found = every.join(report, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
    absent = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return found.select(F.col("_id").alias("conv_id"), *[F.coalesce(F.col(c), absent.get(c, F.lit(0).cast("long"))).alias(c)
                                                         for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")])
