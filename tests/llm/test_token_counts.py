import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm import token_counts


def _path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _library(name):
    """The length of one whole text's encoding, straight from the library."""
    if name.endswith(".model"):
        model = SentencePieceProcessor(model_file=_path(name))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(_path(name))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
# Made-up bits of text that sit where tokens might join: white space of all kinds, quotes, marks, special strings.
BITS = [*" \t\n\r\x0b\x1c  　a'sbdZé字1½٣_-.́<|>▁", "  ", "'s", "'ll", "<|endoftext|>", " <|endoftext|> ", "</s>", "word", " word"]


@pytest.mark.parametrize("name", FILES)
def test_counts_are_the_librarys(name, monkeypatch):
    monkeypatch.setattr(token_counts, "SECTION", 40)
    monkeypatch.setattr(token_counts, "BATCH", 10)
    monkeypatch.setattr(token_counts, "KNOWN", 500)
    with open(_path(name), "rb") as file:
        counter = token_counts.TokenCounter(name, file.read())
    whole, rng = _library(name), random.Random(3)
    for _ in range(6000):
        text = "".join(rng.choice(BITS) for _ in range(rng.randrange(60 if rng.random() < 0.1 else 9)))
        assert counter(text) == whole(text), text


@pytest.mark.parametrize("name", FILES[::2])
def test_null_empty_long_and_repeated_texts(spark, table, name):
    long = "word and more\n" * 120_000
    unbroken = "ab1" * 50_000
    got = token_counts.count_tokens(table([(1, None), (2, ""), (3, "字"), (4, "same"), (4, "same"), (None, "x"), (5, long), (6, unbroken)]), _path(name))
    rows = sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in got.collect())
    whole = _library(name)
    assert rows == [(0, 1, whole("x")), (1, 0, 0), (2, 0, 0), (3, 3, whole("字")), (4, 4, whole("same")), (4, 4, whole("same")),
                    (5, len(long), whole(long)), (6, len(unbroken), whole(unbroken))]
    assert token_counts.count_tokens(table([]), _path(name)).count() == 0
