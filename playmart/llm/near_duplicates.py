"""Near-duplicate documents by DartMinHash signatures, banded joining and exact checks.

A document is a set of elements (hashes of five consecutive words) with weights.
For each element, darts fall into the region below its weight as a Poisson
process over (weight, rank), seeded by the element alone; each dart names one of
the signature's coordinates, and the dart of smallest rank wins a coordinate. Two documents
agree in a coordinate with probability equal to their weighted Jaccard
similarity. Only darts below a rank limit that shrinks with total weight are
thrown, so a signature costs about ``k log k`` darts however long the text is.

Documents that agree in a whole band of coordinates meet in a bucket. Buckets may hold a large
share of all documents, so no pairs are listed within them: members are linked
to the bucket's most central document. Where some member is too far from that centre, as in a
crowd of pages from one template, members may still be like each other: these buckets' documents
are joined on their rarest elements, of which two similar sets always share one. Every link is
checked on the full element sets before it counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import connected_components, stored, with_ids, without_ids
from playmart.llm.words import hashed_words, map_batches, shuffle_bits, text_batches, word_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 80
BAND = 4  # coordinates; at similarity 0.8, two documents share none of the 20 bands in 1 of 40,000 cases
# Signatures of k coordinates put a similarity of 0.8 below this in 1 of 10,000 cases.
LEAST_AGREEMENT = 0.63
# Groups of elements that are counted together to tell rare from frequent ones.
SLOTS = 2 ** 18
# Documents with one rare element in common that a task compares with the others.
DEALT = 500

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F],
                dtype=np.uint64)


def _multiple(n: int, which: int) -> np.uint64:
    return np.uint64(n * int(_ODD[which]) % 2 ** 64)


def shingles(values: np.ndarray, n: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of each run of ``n`` words; a shorter text is one shingle, a text without words has none."""
    if len(values) == 0:
        return values.astype(np.uint64)
    n = min(n, len(values))
    total = np.zeros(len(values) - n + 1, np.uint64)
    for i in range(n):
        total += values[i:len(values) - n + 1 + i] * _ODD[i % 5] + np.uint64(i * n)
    return shuffle_bits(total)


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, k: int = COORDINATES) -> np.ndarray:
    """Signatures of weighted sets that lie one after another in ``elements``.

    ``weights`` are positive; ``sizes`` holds the number of elements per set, none of them 0.
    Returns uint64 hashes of the winning darts, one row per set.

    The region below an element's weight is cut into cells [2^j - 1, 2^(j+1) - 1), each with
    its own darts; those above the weight miss. So a heavier copy of an element keeps
    all darts of a lighter one.
    """
    owner = np.repeat(np.arange(len(sizes)), sizes)
    limit = (np.log(k) + 2.0) / np.bincount(owner, weights, len(sizes))
    out = np.zeros((len(sizes), k), np.uint64)
    todo = np.ones(len(sizes), bool)
    while todo.any():
        keys, ranks, darts = [], [], []
        cell = 0
        alive = np.flatnonzero(todo[owner])
        while len(alive):
            width = float(2 ** cell)
            at, seed = alive, shuffle_bits(elements[alive] + _multiple(cell, 1))
            rank, throw = np.zeros(len(at)), 0
            while len(at):
                throw += 1
                dart = shuffle_bits(seed + _multiple(throw, 0))
                rank = rank - np.log(_uniform(dart)) / (k * width)
                near = rank <= limit[owner[at]]
                at, seed, rank, dart = at[near], seed[near], rank[near], dart[near]
                place = shuffle_bits(dart ^ _ODD[2])
                hit = width - 1 + _uniform(place) * width <= weights[at]
                keys.append(owner[at[hit]] * k + (shuffle_bits(place[hit] ^ _ODD[3]) % np.uint64(k)).astype(np.int64))
                ranks.append(rank[hit])
                darts.append(dart[hit])
            cell += 1
            alive = alive[weights[alive] > 2.0 ** cell - 1]
        key, rank, dart = map(np.concatenate, (keys, ranks, darts))
        first = np.argsort(-rank, kind="stable")  # of repeated keys the last assignment stays: the smallest rank
        found = np.zeros(out.size, np.uint64)
        won = np.zeros(out.size, bool)
        found[key[first]] = dart[first]
        won[key] = True
        full = won.reshape(out.shape).all(axis=1) & todo
        out[full] = found.reshape(out.shape)[full]
        todo &= ~full
        limit = limit * 2  # a set with an empty coordinate throws again, farther
    return out


def band_keys(signatures: np.ndarray, groups: list[tuple[int, ...]]) -> np.ndarray:
    """One hash per signature and group of coordinates."""
    out = np.empty((len(signatures), len(groups)), np.uint64)
    for g, columns in enumerate(groups):
        total = np.full(len(signatures), _multiple(g + 1, 4))
        for c in columns:
            total = shuffle_bits(total + signatures[:, c])
        out[:, g] = total
    return out


def _bands(k: int = COORDINATES) -> list[tuple[int, ...]]:
    return [tuple(range(i, i + BAND)) for i in range(0, k, BAND)]


def element_sets(values: np.ndarray, counts: np.ndarray, repeats: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text with words, their weights, and how many each text has."""
    elements, weights, sizes = [], [], []
    for words in np.split(values, np.cumsum(counts)[:-1]):
        if len(words):
            found, times = np.unique(shingles(words), return_counts=True)
            elements.append(found)
            weights.append(times.astype(float) if repeats else np.ones(len(found)))
            sizes.append(len(found))
    if not sizes:
        return np.zeros(0, np.uint64), np.zeros(0), np.zeros(0, np.int64)
    return np.concatenate(elements), np.concatenate(weights), np.array(sizes)


def sketch(docs: DataFrame, repeats: bool = False) -> DataFrame:
    """doc_id, a hash of the word sequence, the signature as bytes, and a hash per band.

    Texts without words have no signature; their hash covers the text itself.
    """
    text_batches(docs.sparkSession)
    def start():
        table = hashed_words()

        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column(1).to_pylist()
            contents, signatures, keys = [], [], []
            for lo, hi, values, counts in word_slices(table, texts):
                parts = np.split(values, np.cumsum(counts)[:-1])
                contents += [xxhash.xxh3_128_digest(p.tobytes() if len(p) else b"text" + (t or "").encode("utf-8", "replace"))
                             for p, t in zip(parts, texts[lo:hi], strict=True)]
                elements, weights, sizes = element_sets(values, counts, repeats)
                made = iter(dart_signatures(elements, weights, sizes) if len(sizes) else ())
                rows = [next(made) if n else None for n in counts]
                signatures += [None if r is None else r.astype(np.uint32).tobytes() for r in rows]
                keys += [[] if r is None else band_keys(r[None], _bands())[0].view(np.int64) for r in rows]
            return {"doc_id": batch.column(0), "content": pa.array(contents, pa.binary()),
                    "signature": pa.array(signatures, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))}

        return work

    return map_batches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), start,
                       "doc_id long, content binary, signature binary, keys array<bigint>")


def _agreement(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Adds to pairs (a, b) the share of coordinates in which their signatures agree."""
    sides = (pairs.join(signatures.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa")), "a")
             .join(signatures.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb")), "b"))

    def work(batch: pa.RecordBatch) -> dict:
        left, right = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint32).reshape(batch.num_rows, -1) for i in (2, 3))
        return {"a": batch.column(0), "b": batch.column(1), "agreement": pa.array((left == right).mean(axis=1))}

    return map_batches(sides.select("a", "b", "sa", "sb"), lambda: work, "a long, b long, agreement double")


def _star_links(keys: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Buckets with several members, and a link from each member to its bucket's centre.

    ``keys`` holds (key, node). The centre is the member that shares its buckets with
    the most others, so of many copies of one text, the text itself. Counts and centres
    are aggregated before each shuffle; no task needs a whole bucket.
    """
    sizes = stored(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), f"{name}-sizes")
    shared = stored(keys.join(sizes, "key"), f"{name}-shared")
    reach = stored(shared.groupBy("node").agg(F.sum("members").alias("reach")), f"{name}-reach")
    centres = stored(shared.join(reach, "node").groupBy("key")
                     .agg(F.max(F.struct("reach", -F.col("node"))).alias("top"))
                     .select("key", (-F.col("top.col2")).alias("centre")), f"{name}-centres")
    return shared, shared.join(centres, "key").where("node <> centre").select("key", "members", "node", "centre")


def _distinct_pairs(links: DataFrame) -> DataFrame:
    return links.select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct()


def _element_sets(ids: DataFrame, docs: DataFrame, repeats: bool) -> DataFrame:
    """The full sets of the documents in ``ids``, as 32-bit hashes; other documents' texts are not read again."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    def start():
        table = hashed_words()

        def work(batch: pa.RecordBatch) -> dict:
            sets: list = []
            for _, _, values, counts in word_slices(table, batch.column(1).to_pylist()):
                for words in np.split(values, np.cumsum(counts)[:-1]):
                    found = np.sort(shingles(words))
                    if repeats:  # the n-th occurrence is an element of its own
                        nth = np.arange(len(found)) - np.searchsorted(found, found)
                        found = shuffle_bits(found + nth.astype(np.uint64) * _ODD[1])
                    sets.append(np.unique(found.astype(np.uint32)).view(np.int32))
            return {"doc_id": batch.column(0), "elements": pa.array(sets, pa.list_(pa.int32()))}

        return work

    return map_batches(with_ids(texts, ids), start, "doc_id long, elements array<int>")


def _alike(common: Column, total: Column, similarity: float) -> Column:
    """Whether sets of ``total`` elements together, ``common`` of them in both, reach the similarity."""
    return common >= similarity * (total - common)


def _checked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose full element sets reach the similarity."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("ea")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("eb")), "b")
            .select("a", "b", F.size(F.array_intersect("ea", "eb")).alias("common"), (F.size("ea") + F.size("eb")).alias("total")))
    return both.where(_alike(F.col("common"), F.col("total"), similarity)).select("a", "b")


def _unsettled(shared: DataFrame, links: DataFrame, alike: DataFrame) -> DataFrame:
    """Members of buckets in which some member is unlike the centre, so that it may be like another member."""
    pairs = links.where("members > 2").select("key", F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b"))
    buckets = stored(pairs.join(alike, ["a", "b"], "left_anti").select("key").distinct(), "unsettled-buckets")
    return shared.join(buckets, "key").select(F.col("node").alias("doc_id")).distinct()


def _rarest(sets: DataFrame, similarity: float) -> DataFrame:
    """So many of each set's rarest elements that two sets of the similarity have one of them in common.

    Columns: key (the element), node, size (of the set) and rest (elements from this one on, in order of rarity).
    Rarity is counted by slots of elements: any order that all sets share finds the same pairs, and this
    one keeps what a crowd has in common out of the keys.
    """
    spark = sets.sparkSession
    slots = (sets.select(F.explode("elements").alias("element")).groupBy(F.col("element").bitwiseAND(F.lit(SLOTS - 1)).alias("slot"))
             .count().toPandas())
    counts = np.zeros(SLOTS, np.int64)
    counts[slots["slot"]] = slots["count"]
    shared = spark.sparkContext.broadcast(counts)

    def start():
        counts = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            elements = batch.column(1).flatten().to_numpy()
            sizes = batch.column(1).value_lengths().to_numpy()
            owner = np.repeat(np.arange(len(sizes)), sizes)
            elements = elements[np.lexsort((elements, counts[elements & (SLOTS - 1)], owner))]
            rest = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(elements))
            kept = rest >= np.ceil(similarity * sizes - 1e-6)[owner]
            return {"key": pa.array(elements[kept]), "node": batch.column(0).take(pa.array(owner[kept])),
                    "size": pa.array(sizes[owner[kept]].astype(np.int32)), "rest": pa.array(rest[kept].astype(np.int32))}

        return work

    return map_batches(sets, start, "key int, node long, size int, rest int")


def _rare_pairs(sets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) that may reach the similarity and are not in one class yet, by the rare elements they share.

    At the first element that two sets share in order of rarity, the rest of either bounds what they
    have in common. Members of a frequent key are dealt to many tasks.
    """
    label = F.coalesce("component", "node").alias("label")
    keys = stored(_rarest(sets, similarity).join(classes, "node", "left").select("key", "node", "size", "rest", label), "rare-elements")
    several = (keys.groupBy("key").agg(F.count("*").alias("members"), F.min("label").alias("low"), F.max("label").alias("high"))
               .where("low < high").select("key", F.ceil(F.col("members") / DEALT).cast("int").alias("parts")))
    keys = stored(keys.join(several, "key"), "rare-shared")
    side = lambda name, part: keys.select("key", part.alias("part"), *[F.col(c).alias(f"{c}_{name}") for c in ("node", "size", "rest", "label")])
    both = (side("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .join(side("b", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")), ["key", "part"]))
    near = _alike(F.least("rest_a", "rest_b"), F.col("size_a") + F.col("size_b"), similarity)
    return both.where((F.col("label_a") < F.col("label_b")) & near).select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct()


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, repeats: bool = False) -> DataFrame:
    """One row per document: doc_id, class_id (its class's smallest doc_id) and n_copies (documents of equal words).

    Documents are linked if the Jaccard similarity of their sets of five-word
    shingles is ``similarity`` or more; classes are the connected groups. With
    ``repeats``, shingles weigh as often as they occur. Documents of fewer than five words
    are alike if all words are equal; texts without any word, null read as empty, if
    they are equal. Rows without a doc_id are left out; a repeated doc_id counts as one document
    if its texts are equal. Extra columns play no part.
    """
    docs = docs.where("doc_id is not null")
    sketches = stored(sketch(docs, repeats), "sketches")
    contents = stored(sketches.groupBy("content").agg(F.min("doc_id").alias("original"), F.count("*").alias("n_copies")), "contents")
    signatures = stored(sketches.join(contents.select(F.col("original").alias("doc_id")).distinct(), "doc_id")
                        .where("signature is not null").dropDuplicates(["doc_id"]), "signatures")
    shared, links = _star_links(signatures.select(F.explode("keys").alias("key"), F.col("doc_id").alias("node")), "bands")
    links = stored(links, "band-links")
    agreement = _agreement(_distinct_pairs(links), signatures)
    pairs = stored(agreement.where(F.col("agreement") >= LEAST_AGREEMENT).select("a", "b"), "candidates")
    involved = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "paired")
    alike = stored(_checked(pairs, stored(_element_sets(involved, docs, repeats), "element-sets"), similarity), "links")
    classes = connected_components(alike)
    sets = stored(_element_sets(stored(_unsettled(shared, links, alike), "unsettled"), docs, repeats), "unsettled-sets")
    more = stored(_checked(stored(_rare_pairs(sets, classes, similarity), "rare-pairs"), sets, similarity), "rare-links")
    classes = connected_components(alike.union(more))
    classes = stored(contents.join(classes, contents.original == classes.node, "left")
                     .select("content", F.coalesce("component", "original").alias("class_id"), "n_copies"), "classes")
    return sketches.select("doc_id", "content").join(classes, "content").select("doc_id", "class_id", "n_copies")


def _with_own_ids(docs: DataFrame, given: str) -> DataFrame:
    """Documents under ids that occur once, with their former id in the column ``given``.

    Rows that share an id get one made from it and their text, above all usual ones; of those equal in both, one stays.
    """
    shared = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "shared-ids")
    named = docs.withColumn(given, F.col("doc_id"))
    if shared.isEmpty():
        return named
    own = F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).bitwiseAND(F.lit(2 ** 62 - 1)) + F.lit(2 ** 62)
    several = with_ids(named, shared).select(named.columns).dropDuplicates(["doc_id", "text"]).withColumn("doc_id", own)
    return without_ids(named, shared).withColumn("doc_id", F.col("doc_id").cast("long")).union(several)


def without_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that are the first of their class, with all their columns.

    Rows that repeat an id are documents of their own, unless their texts are equal too. Rows without a doc_id belong to no class; of
    those with equal texts one stays.
    """
    given = next(name for n in range(len(docs.columns) + 1) if (name := f"_given_{n}") not in docs.columns)
    own = _with_own_ids(docs.where("doc_id is not null"), given)
    spare = near_duplicate_classes(own, similarity).where("doc_id <> class_id").select("doc_id").distinct()
    kept = without_ids(own, stored(spare, "spare-documents"))
    kept = kept.withColumn("doc_id", F.col(given).cast(docs.schema["doc_id"].dataType)).select(docs.columns)
    return kept.union(docs.where("doc_id is null").dropDuplicates(["text"]))
