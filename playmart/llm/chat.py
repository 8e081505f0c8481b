"""Chat transcripts rendered by a template, with the place of every turn in the output.

The template is a black box: a function from turns to text. Successive prefixes of a
conversation are rendered and compared, which shows where each turn stands and
whether a later turn changed what had been written before. Rendering a turn with two
one-letter texts shows where its text begins, so the loss can cover assistant texts alone.
"""

from __future__ import annotations

import hashlib
import os
import re
import sys
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.words import map_batches, text_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Turn = tuple[str, str]
_TURN = re.compile(r"<\|turn\|>([^\n]*)\n(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without any control string of the template; ``unescape`` restores it."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], text, flags=re.S)


def render(turns: Sequence[Turn]) -> str:
    """The default template: a marked role line, the text, and an end mark per turn."""
    return "".join("<|turn|>" + escape(role).replace("\n", "\\n") + "\n" + escape(text) + "<|end|>\n" for role, text in turns)


def parse(formatted: str) -> list[Turn]:
    """The turns of a text that ``render`` made."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _common(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def locate(turns: Sequence[Turn], template: Callable[[Sequence[Turn]], str] = render,
           trained: str = "assistant") -> tuple[str, list[tuple[int, int]], list[tuple[int, int]], bool]:
    """The rendered conversation, each turn's span, the spans of the trained role's texts, and whether history was rewritten.

    A turn's span reaches from where its rendering departs from the one before to the end of what it
    added. If a template rewrites history, spans of earlier turns no longer hold, and there are none.
    """
    before, spans, texts, rewritten = template([]), [], [], False
    for i, (role, text) in enumerate(turns):
        now = template(turns[:i + 1])
        rewritten = rewritten or not now.startswith(before)
        spans.append((len(before), len(now)))
        if role == trained:
            one, other = (template([*turns[:i], (role, letter)]) for letter in "ab")
            start = _common(one, other)
            texts.append((start, start + len(now) - len(one) + 1))
        before = now
    return (before, [], [], True) if rewritten else (before, spans, texts, False)


def format_conversations(conversations: DataFrame, template: Callable[[Sequence[Turn]], str] = render) -> DataFrame:
    """One row per conversation: conv_id, formatted, turn_spans, loss_spans and rewrites_history.

    Rows are ordered by turn, then role and text, nulls first; repeated rows are turns of their own. Null roles and texts read as empty. A
    conversation's turns come together in one task, as its text has to. Rows without a conv_id form one conversation.
    """
    text_batches(conversations.sparkSession)
    turn = F.struct(F.col("turn").cast("double").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    grouped = (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
               .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
               .select("conv_id", F.transform("turns", lambda t: t["role"]).alias("roles"), F.transform("turns", lambda t: t["text"]).alias("texts")))

    def work(batch: pa.RecordBatch) -> dict:
        done = [locate(list(zip(roles, texts, strict=True)), template)
                for roles, texts in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        spans = lambda n: pa.array([[{"start": a, "stop": b} for a, b in row[n]] for row in done], span)
        return {"conv_id": batch.column(0), "formatted": pa.array([d[0] for d in done], pa.string()), "turn_spans": spans(1),
                "loss_spans": spans(2), "rewrites_history": pa.array([d[3] for d in done], pa.bool_())}

    span = "array<struct<start:bigint,stop:bigint>>"
    return map_batches(grouped, lambda: work, f"conv_id long, formatted string, turn_spans {span}, loss_spans {span}, rewrites_history boolean")


def summaries(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts, and digests of all turns and of the texts under the loss."""

    def work(batch: pa.RecordBatch) -> dict:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turns = parse(text)
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(unescape(text[s["start"]:s["stop"]]) for s in spans)
            digest = lambda t: hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest()
            rows.append((len(turns), digest(whole), len(loss), digest(loss), len(text)))
        n, turns, chars, loss, size = zip(*rows, strict=True)
        return {"conv_id": batch.column(0), "n_turns": pa.array(n, pa.int64()), "turns_sha256": pa.array(turns),
                "loss_chars": pa.array(chars, pa.int64()), "loss_sha256": pa.array(loss), "formatted_chars": pa.array(size, pa.int64())}

    return map_batches(formatted.select("conv_id", "formatted", "loss_spans"), lambda: work,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
