"""Token counts of whole texts, as the vocabulary file's own library gives them.

Tokens never cross certain places in a text, so a text is cut there and every distinct part is
encoded once per task. Parts not seen before go to the library in batches of bounded size; only lengths are
kept. Long texts are worked through section by section, so memory depends neither on a text's length nor on its tokens.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from playmart.llm.words import map_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters per section of a long text, per call of the library, and in the table of known parts.
SECTION, BATCH, KNOWN = 1_000_000, 250_000, 50_000_000

Lengths = Callable[[list[str]], list[int]]


def _json_encoder(content: bytes) -> tuple[Lengths, str | None]:
    """The library for a JSON vocabulary, and the pattern of places where white space begins, if its tokens end there.

    They do for byte-level vocabularies with their standard word pattern: white space only ever opens a word.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
    tokenizer = Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    rules = json.loads(content)
    words = rules.get("pre_tokenizer") or {}
    apart = (words.get("type") == "ByteLevel" and words.get("use_regex", True) and not words.get("add_prefix_space")
             and not rules.get("normalizer")
             and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in rules["added_tokens"]))
    return (lambda parts: [len(e) for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False)]), r"(?<=\S)(?=\s)" if apart else None


def _model_encoder(content: bytes) -> tuple[Lengths, str | None]:
    """The library for a sentencepiece model, and the pattern of spaces to cut at, if its tokens end there.

    The library puts a space before each text, which stands for the one cut out. A token with a
    space after another character would cross the cut; models with such tokens encode whole texts.
    """
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    crossing = any(re.search("[^▁]▁", model.id_to_piece(i)) for i in range(model.get_piece_size()))
    prefixed = model.encode("a", out_type=str)[0].startswith("▁") and len(model.encode("a  b")) > len(model.encode("a b"))
    return (lambda parts: list(map(len, model.encode(parts, num_threads=1)))), None if crossing or not prefixed else "(?<=[^ ▁]) (?=(?s:.))"


def _sections(text: str, cut: re.Pattern) -> Iterator[str]:
    """The text in sections of about ``SECTION`` characters, each ending where the text may be cut."""
    start = 0
    while len(text) - start > SECTION and (place := cut.search(text, start + SECTION)):
        yield text[start:place.start()]
        start = place.end()
    yield text[start:]


class TokenCounter:
    """Counts a text's tokens; made once per task."""

    def __init__(self, name: str, content: bytes):
        self.lengths, cut = (_model_encoder if name.endswith(".model") else _json_encoder)(content)
        self.cut = re.compile(cut) if cut else None
        self.known: dict[str, int] = {}
        self.size = 0

    def _learn(self, parts: set[str]) -> None:
        batch, size = [], 0
        for part in parts:
            batch.append(part)
            size += len(part)
            if size >= BATCH:
                self.known.update(zip(batch, self.lengths(batch), strict=True))
                batch, size = [], 0
        self.known.update(zip(batch, self.lengths(batch), strict=True))

    def __call__(self, text: str) -> int:
        if not self.cut:
            return self.lengths([text])[0]
        total = 0
        for section in _sections(text, self.cut):
            parts = self.cut.split(section)
            new = set(parts).difference(self.known)
            self.size += sum(map(len, new))
            if self.size > KNOWN:
                self.known.clear()
                new, self.size = set(parts), len(section)
            if new:
                self._learn(new)
            total += sum(map(self.known.__getitem__, parts))
        return total


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_bytes (of the text in UTF-8) and n_tokens of every row; nothing else of the text is returned.

    ``vocabulary_path`` names a JSON file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``. It is read here and
    travels with the job. No tokens are added for a text's begin or end, and strings of special tokens inside a text count as the library
    counts them by default. Null and empty texts have 0 bytes and 0 tokens; repeated rows are counted each; other columns play no part.
    """
    with open(vocabulary_path, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast((os.path.basename(vocabulary_path), file.read()))

    def start():
        counter = TokenCounter(*shared.value)

        def work(batch: pa.RecordBatch) -> dict:
            counts = [counter(text.as_py()) if text.is_valid else 0 for text in batch.column(2)]
            return {"doc_id": batch.column(0), "n_bytes": batch.column(1), "n_tokens": pa.array(counts, pa.int64())}

        return work

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"), text.alias("text"))
    return map_batches(rows, start, "doc_id long, n_bytes long, n_tokens long")
