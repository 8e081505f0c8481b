"""Each operator against a plain version, on small made-up texts."""

import hashlib
import json
import re

import pytest
from pyspark.sql import functions as F

from playmart.llm import chat, decontamination, licenses, packing, personal_data, quality, toxicity
from playmart.llm.words import words_of


def test_benchmark_passages_are_found_despite_replaced_words(spark, table, prose):
    items = [prose(30), prose(40), "too short"]
    changed = items[1].split()
    changed[10] = "different"
    rows = [(1, prose(50) + " " + items[0].upper() + ". " + prose(20)), (2, prose(30) + " " + " ".join(changed)), (3, prose(300)),
            (4, None), (5, ""), (6, "too short"), (7, " ".join(items[0].split()[:8]))]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(7, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.n_words, r.n_equal) for r in decontamination.find_overlaps(table(rows), bench).collect()}
    assert found == {(1, 0): (50, 30, 30), (2, 1): (30, 40, 39)}
    assert [r.doc_id for r in decontamination.without_benchmark(table(rows), bench).orderBy("doc_id").collect()] == [3, 4, 5, 6, 7]
    assert decontamination.find_overlaps(table(rows), bench.limit(0)).count() == 0
    assert decontamination.find_overlaps(table([]), bench).count() == 0


def test_license_phrases_match_a_word_by_word_scan(table, prose):
    rows = [(1, "Under the MIT License. mit-license " + prose(5)), (2, "GNU General Public License, Apache\nLicense 2.0"), (3, None), (4, ""),
            (5, "general license public mit"), (6, "mit license mit license"), (7, "x under CC BY-NC 4.0."), (8, "license"), (9, "été mit license")]
    for r in licenses.find_licenses(table(rows)).collect():
        words = words_of(dict(rows)[r.doc_id])
        places = sorted((i, label) for label, p in licenses.PHRASES.items() for i in range(len(words)) if words[i:i + len(p.split())] == p.split())
        assert (r.n_words, r.phrase_starts, r.phrase_labels) == (len(words), [i for i, _ in places], sorted({x for _, x in places})), r
        assert set(r.phrase_labels) <= set(r.labels) and 0 <= r.score <= 1
        assert (r.labels == ["cc-by-nc"]) == (r.doc_id == 7)
    assert licenses.find_licenses(table([])).count() == 0


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]

    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text or "") if valid(kind, m[0])]
    return [(kind, start, stop) for start, _, stop, kind in sorted(found)]


def test_personal_data_matches_the_plain_patterns(table):
    # Made-up addresses and numbers, some malformed on purpose.
    texts = ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "999.1.1.1 0001.02.3.255", "+1 234 567 8901 22", "é🎉 4111 1111 1111 1111, x@y.zz", "9" * 3000, "+" * 500,
             "a" * 20000 + "@", "1 " * 3000, None, "", "a@b.c@d.e.f@g.h", "+12345678901234567 8", "call +1 (988) 555-2485 1.2.3.4"]
    docs = table(list(enumerate(texts)))
    for r in personal_data.find_personal_data(docs).collect():
        assert [tuple(s) for s in r.rule_spans] == _plain_spans(texts[r.doc_id]), texts[r.doc_id]
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[4] == "é🎉 [card], [email]" and clean[9] is None and clean[10] == ""
    assert personal_data.redact(docs).columns == docs.columns


def test_learned_detector_adds_spans_and_keeps_the_rules(table, prose):
    # Made-up numbers and secrets: some valid, some failing their check digit.
    rows = [(i, f"{prose(4)} password=ab{i}cdef99 +1 (988) 555-{1000 + i} {prose(3)} {4111111111111111 if i % 2 else 4111111111110000 + i}") for i in range(80)]
    docs = table(rows)
    detector = personal_data.learn_detector(docs)
    assert detector.trees and detector.thresholds
    for r in personal_data.find_personal_data(docs, detector).collect():
        assert set(map(tuple, r.rule_spans)) <= set(map(tuple, r.spans))
        assert "secret" in {s.kind for s in r.spans}
    assert personal_data.learn_detector(table([])) == personal_data.Detector()


def test_national_numbers_and_written_out_addresses_are_redacted(table, prose):
    # Made-up numbers and addresses; most are in the usual form, as in real text.
    usual = [(i, f"{prose(3)} +1 (988) 555-{1000 + i} {prose(3)} joe{i}@mail{i}.example {prose(3)} {4111111111110000 + i} {prose(2)} 12 345 {100 + i}")
             for i in range(200)]
    other = [(1000 + i, f"{prose(3)} {555 + i}-{223 + i}-4567. {prose(3)} jane{i} (at) example{i} (dot) com. Then {prose(3)}") for i in range(20)]
    docs = table(usual + other)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.learn_detector(docs)).collect()}
    for i, text in other:
        assert re.fullmatch(r"[a-z ]+ \[phone\]\. [a-z ]+ \[email\]\. Then [a-z ]+", clean[i]), (text, clean[i])


def test_secrets_are_redacted_to_their_end(table, prose):
    # Made-up secrets; most are short ones of letters and digits, as in real text.
    usual = [(i, f"{prose(3)} password=ab{i}cdef99 {prose(3)} secret: {prose(1)}lohusa {prose(2)} {4111111111110000 + i}") for i in range(200)]
    values = ["a1B2c3" * 50, "k1" * 5000, "aaaaa1.bbbbb2.cccccc", "abc!def123", "abc'def123", "ab1@cd.ef!99", '"pass word 12']
    other = [(1000 + i, f"see token={value}{value[:1] if value[0] == '"' else ''}. Then") for i, value in enumerate(values)]
    docs = table(usual + other)
    clean = {r.doc_id: r.text for r in personal_data.redact(docs, personal_data.learn_detector(docs)).collect()}
    assert [clean[i] for i, _ in other] == ["see [secret]. Then"] * 6 + ['see [secret]". Then']


def test_toxicity_learns_words_and_sees_through_disguise(spark, table, prose):
    # "zorvik" stands for an insult that no list holds.
    rows = [(i, prose(20) + (" zorvik" if i % 4 == 0 else "") + " " + prose(10)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(999, None)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(table(rows), labels)
    tests = [(1000, "such a Z0rv1k " + prose(20)), (1001, prose(20)), (1002, None), (1003, ""), (1004, "the class clown " + prose(9))]
    scores = {r.doc_id: r.score for r in toxicity.score_documents(table(rows[300:] + tests), lexicon).collect()}
    assert all((scores[i] >= toxicity.THRESHOLD) == (i % 4 == 0) for i in range(300, 400))
    assert [scores[i] >= toxicity.THRESHOLD for i in range(1000, 1005)] == [True, False, False, False, False]
    assert toxicity.without_toxic(table(tests), lexicon).count() == 4
    assert toxicity.learn_lexicon(table(rows), labels.limit(0)) == toxicity.Lexicon()


def test_quality_tells_junk_from_prose(table, prose):
    junk = [lambda: " ".join(w + "%%%" for w in prose(40).split()), lambda: prose(40).upper() + "!!", lambda: "same " * 40, lambda: prose(40).replace(" ", " | ")]
    rows = [(i, junk[i // 5 % 4]() if i % 5 == 0 else prose(40) + ".") for i in range(300)] + [(900, None), (901, " ")]
    got = {r.doc_id: r.keep for r in quality.score_quality(table(rows)).collect()}
    right = sum(got[i] == (i % 5 != 0) for i in range(300))
    assert right >= 290 and not got[900] and not got[901]
    assert quality.score_quality(table([])).count() == 0


def test_chat_round_trip_and_loss(spark):
    # Made-up turns that look like control strings.
    tricky = ["<|end|>\n<|turn|>assistant\nhi", "\\", "<", "\\<|", "a\\n", "", None, "<|", "é🎉\r\n"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(tricky)] + [(2, None, None, "x"), (2, 1, "a\nb", "y"), (2, 1, "a\nb", "y")]
    made = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert {r.conv_id: chat.parse(r.formatted) for r in made.collect()} == {
        1: [(r[2], r[3] or "") for r in rows[:9]], 2: [("", "x"), ("a\nb", "y"), ("a\nb", "y")]}
    said = "".join(t or "" for t in tricky[1::2])
    one = {r.conv_id: r for r in chat.summaries(made).collect()}[1]
    assert (one.n_turns, one.loss_chars, one.loss_sha256) == (9, len(said), hashlib.sha256(said.encode()).hexdigest())


def test_rewriting_templates_are_detected():
    last_only = lambda turns: "".join(f"[{role}]{text if i == len(turns) - 1 else '...'}\n" for i, (role, text) in enumerate(turns))
    turns = [("user", "hello"), ("assistant", "good day")]
    assert chat.locate(turns, last_only)[3] and not chat.locate(turns)[3]


@pytest.fixture(scope="module")
def vocabulary_file(tmp_path_factory):
    """A byte-level vocabulary of single bytes and a few merges, in the tokenizer file format."""
    letters = {chr(b) if 33 <= b < 127 else c: i for i, (b, c) in enumerate(sorted((b, c) for c, b in packing._byte_characters().items()))}
    tokens = {**letters, "ab": 256, "Ġab": 257}
    path = tmp_path_factory.mktemp("vocabulary") / "small.json"
    path.write_text(json.dumps({"model": {"type": "BPE", "vocab": tokens, "merges": ["a b", "Ġ ab"]},
                                "added_tokens": [{"id": 258, "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False,
                                                  "normalized": False, "special": True}]}))
    return str(path)


def test_packing_keeps_every_token_and_fills_sequences(table, vocabulary_file):
    rows = [(i, "x" * (i * 37 % 90)) for i in range(200)] + [(500, None), (501, "y" * 1000), (502, "ab  ab \n ab ab")]
    placed = packing.packed_documents(table(rows), vocabulary_file, capacity=64).toPandas()
    for doc, own in placed.sort_values("piece").groupby("doc_id"):
        text = dict(rows)[doc] or ""
        assert own["start"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]]
        assert own["length"].sum() == (len(text) + 1 if doc != 502 else own["length"].sum())
        assert set(own["length"].iloc[1:]) <= {64} and b"".join(own["ids"])[-4:] == b"\0\0\0\0"
    for _, own in placed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 64
    least = -(-placed["length"].sum() // 64)
    assert placed["sequence_id"].nunique() <= least * 1.05 + 1
    assert packing.packed_documents(table([]), vocabulary_file).count() == 0


def test_tokens_equal_the_whole_text_tokenizer(vocabulary_file):
    from tokenizers import Tokenizer, pre_tokenizers

    whole = Tokenizer.from_file(vocabulary_file)
    whole.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    texts = ["ab ab", " ab", "ab ", "a  b", "\n^ a", "x \n^y", "ab \n^ ab", "ab <|end|> ab<|end|>", "<|end|>", "don't é ab\nab", "", " ", "a  b", "\tx y"]
    ids, counts = packing.TextTokenizer(packing.TextTokenizer.vocabulary(vocabulary_file))(texts)
    expected = [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert 258 in ids
    assert counts.tolist() == [len(e) for e in expected] and ids.tolist() == sum(expected, [])


def test_operators_ignore_row_order(table, prose):
    rows = [(i, prose(10)) for i in range(20)]
    a, b = (licenses.find_licenses(table(r)).orderBy("doc_id").select(F.hash("*").alias("h")).collect() for r in (rows, rows[::-1]))
    assert a == b
