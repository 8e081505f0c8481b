import numpy as np

from playmart.llm.components import connected_components
from playmart.llm.near_duplicates import dart_signatures, near_duplicate_classes, shingles, without_near_duplicates
from playmart.llm.words import word_hash, words_of


def _sets(texts):
    return [set(shingles(np.array([word_hash(w) for w in words_of(t)], np.uint64)).tolist()) for t in texts]


def _brute_classes(rows):
    """Classes by comparing all pairs."""
    label = {i: i for i, _ in rows}
    sets = _sets([t for _, t in rows])
    for a, (i, s) in enumerate(rows):
        for b, (j, t) in enumerate(rows[:a]):
            same = not sets[a] and not sets[b] and (s or "") == (t or "")
            if same or (sets[a] and sets[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = {k: new if v == old else v for k, v in label.items()}
    return label


def test_signatures_agree_as_often_as_weighted_sets_do():
    rng = np.random.default_rng(1)
    elements = rng.integers(0, 2 ** 63, 60).astype(np.uint64)
    a, b = rng.uniform(0.1, 9, 60), rng.uniform(0.1, 9, 60)
    b[:15] = a[:15]
    left, right = dart_signatures(np.concatenate([elements, elements]), np.concatenate([a, b]), np.array([60, 60]), 4000)
    expected = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((left == right).mean() - expected) < 0.035


def test_classes_match_all_pairs(table, prose):
    original = prose(120).split()
    rows = [(1, prose(60)), (2, None), (3, ""), (4, "!!"), (5, "one two"), (6, "One, two!"), (7, "one two three")]
    for i in range(60):  # copies of one text with up to nine replaced words
        words = list(original)
        for k in range(i % 10):
            words[(i * 7 + k * 13) % 120] = f"new{i}x{k}"
        rows.append((100 + i, " ".join(words)))
    rows += [(200, " ".join(original)), (201, " ".join(original)), (202, prose(200))]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(table(rows)).collect()}
    assert got == _brute_classes(rows)


def test_pairs_within_a_crowd_of_templated_pages_are_found(table, prose):
    template = prose(190)
    rows = []
    for i in range(0, 400, 2):  # pages of one template are 0.76 alike, the two of a pair 0.83
        own = prose(10)
        rows += [(i, f"{template} {own} {prose(20)}"), (i + 1, f"{template} {own} {prose(20)}")]
    expected = _brute_classes(rows)
    assert len(set(expected.values())) == 200
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(table(rows)).collect()} == expected


def test_one_document_of_each_class_stays(table, prose):
    text = prose(50)
    docs = table([(3, text), (1, text), (2, text.upper()), (9, prose(50)), (None, text)])
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 9, None]


def test_empty_table(table):
    assert near_duplicate_classes(table([])).count() == 0
    assert without_near_duplicates(table([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_repeated_and_missing_ids_lose_no_text(table, prose):
    copied, unique, other = prose(50), prose(50), prose(50)
    rows = [(1, copied), (1, copied), (1, copied), (2, copied), (2, unique), (None, unique), (None, other), (None, other), (3, None), (3, None)]
    kept = without_near_duplicates(table(rows))
    assert sorted((r.text or "" for r in kept.collect())) == sorted(["", copied, unique, unique, other])
    assert kept.columns == table(rows).columns
    assert without_near_duplicates(table([])).count() == 0
