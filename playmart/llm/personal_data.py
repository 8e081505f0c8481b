"""Finding and redacting personal data, with DataFrame functions only.

Fixed rules find e-mail and IP addresses, card and phone numbers. Beside them,
generous patterns propose further, often overlapping spans. Boosted trees judge
these by their format and the text around them, and a span is kept if its score
passes its kind's threshold. The trees are learned from the corpus: good examples are
proposals with evidence of their own (a check digit, an address that is well-formed once "(at)" and "(dot)" are
undone, a number of digits with a country code, a national grouping or a word such as "call" before it), all others are bad ones. The fitted trees become one SQL
expression, so finding spans needs no join and no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.components import stored

KINDS = ("email", "ip", "card", "phone", "secret")
# The rules. Possessive quantifiers, and starts only where a run begins or the last match ended, find
# the same spans as the plain patterns without their backtracking on long runs.
RULES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A secret's value goes on to the closing quote or white space; punctuation at its end belongs to the sentence.
_CLOSING = r"\x22'.,;:)\]}>"
_VALUE = (r"(?:\x22[^\x22\n]{6,}+(?=\x22)|'[^'\n]{6,}+(?=')|"
          rf"[\x22']?(?=\S{{6}})(?:[^\s{_CLOSING}]++|[{_CLOSING}]++(?=[^\s{_CLOSING}]))++)")
# What else may be personal data.
PROPOSALS = {
    "email": r"(?i)[a-z0-9._%+-]{1,64}+ ?(?:@|\(at\)|\[at\]) ?[a-z0-9-]{1,63}+(?:(?:\.| \. | ?\(dot\) ?| ?\[dot\] ?)[a-z0-9-]{1,63}+)++",
    "phone": r"(?<![0-9.])(?:\+[0-9]{1,3}[ .-])?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{4}[ -]?[0-9]{1,4}(?![0-9])",
    "secret": r"(?i)(?<![a-z])(?:password|passwd|token|secret|api[_-]?key) ?[=:] ?" + _VALUE,
}
# A text without the sign or digit is not searched.
_NEEDED = {"email": "(?i)@|\\(at\\)|\\[at\\]", "ip": "[0-9]", "card": "[0-9]", "phone": "[0-9]", "secret": "[=:]"}
_HINTS = r"(?i)(mail|contact|phone|tel|call|mobile|fax|card|visa|account|login|user)[^\n]{0,12}$"
_ADDRESS = r"(?i)^[a-z0-9._%+-]+@[a-z0-9-]+(\.[a-z0-9-]+)*\.[a-z]{2,}$"
# Ten digits in the groups of a national number; between spaces alone they may as well be a list of numbers.
_NATIONAL = r"^(\([2-9][0-9]{2}\)[ .-]?[2-9][0-9]{2}[ .-][0-9]{4}|[2-9][0-9]{2}([.-])[2-9][0-9]{2}\2[0-9]{4})$"
# A password may be letters alone; "token: something" is more often prose.
_PASSWORD = r"(?i)^(?:passw(?:or)?d|api[_-]?key) ?[=:] ?"
_SPANS = "array<struct<kind:string,start:int,stop:int,found:string,near:string,next:string>>"
FEATURES = ("is_password", "is_email", "is_card", "is_phone", "is_secret", "size", "digits", "letters", "separators", "plus",
            "parentheses", "variety", "hinted", "word_before", "word_after")
# Least share of good spans among those at or above a kind's threshold.
PRECISION = 0.95


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their places in code points, from the text between them."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, found: F.struct(F.length(gap).alias("gap"), found.alias("found")))

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        stop = start + F.length(part["found"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), stop.alias("stop"), part["found"].alias("found"),
                        F.substring(text, F.greatest(start - 23, F.lit(1)), F.least(start, F.lit(24))).alias("near"),
                        F.substring(text, stop + 1, F.lit(1)).alias("next"))
        return F.when(part["found"].isNull(), done).otherwise(
            F.struct(stop.alias("at"), F.array_append(done["spans"], span).alias("spans")))

    none = F.array().cast(_SPANS)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(_NEEDED[kind]), found).otherwise(none)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the card number's check digit."""
    back = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(back, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(span: Column) -> Column:
    """The rules' own checks, beyond their patterns."""
    found, kind = span["found"], span["kind"]
    count = F.length(_digits(found))
    in_range = F.forall(F.split(found, "[.]"), lambda part: part.rlike("^0*([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "ip", in_range).when(kind == "card", count.between(12, 19) & _luhn(_digits(found)))
            .when(kind == "phone", count.between(9, 15)).otherwise(F.lit(True)))


def rule_spans(text: Column) -> Column:
    """All spans of the fixed rules, in the order of ``KINDS``."""
    return F.concat(*[F.filter(_matches(text, kind, pattern), _valid) for kind, pattern in RULES.items()])


def proposed_spans(text: Column) -> Column:
    return F.concat(*[_matches(text, kind, pattern) for kind, pattern in PROPOSALS.items()])


def _features(span: Column) -> dict[str, Column]:
    found = span["found"]
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, ""))
    number = {
        **{f"is_{kind}": (span["kind"] == kind).cast("double") for kind in ("email", "card", "phone", "secret")},
        "is_password": found.rlike(_PASSWORD), "size": F.length(found), "digits": count("[^0-9]"), "letters": count("[^A-Za-z]"), "separators": count("[^ .-]"),
        "plus": count("[^+]"), "parentheses": count("[^()]"), "variety": F.size(F.array_distinct(F.split(found, ""))),
        "hinted": span["near"].rlike(_HINTS), "word_before": span["near"].rlike(r"\w$"), "word_after": span["next"].rlike(r"\w"),
    }
    return {name: number[name].cast("double") for name in FEATURES}


@dataclass(frozen=True)
class Detector:
    """Trees as nested tuples (feature, threshold, left, right) or leaf values, their weights, and thresholds by kind.

    A kind without a threshold keeps no proposals.
    """

    trees: tuple = ()
    weights: tuple[float, ...] = ()
    thresholds: dict[str, float] = field(default_factory=dict)

    def score(self, span: Column) -> Column:
        features = _features(span)

        def value(node) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, threshold, left, right = node
            return F.when(features[name] <= threshold, value(left)).otherwise(value(right))

        total = F.lit(0.0)
        for tree, weight in zip(self.trees, self.weights, strict=True):
            total = total + value(tree) * weight
        return 1 / (1 + F.exp(-2 * total))

    def keeps(self, span: Column) -> Column:
        least = F.create_map(*[F.lit(x) for pair in self.thresholds.items() for x in pair])
        return F.coalesce(self.score(span) >= F.try_element_at(least, span["kind"]), F.lit(False))


def _tree(node) -> tuple | float:
    """A fitted tree's node as nested tuples."""
    if node.subtreeDepth() == 0:
        return float(node.prediction())
    split = node.split()
    return FEATURES[split.featureIndex()], float(split.threshold()), _tree(node.leftChild()), _tree(node.rightChild())


def _examples(docs: DataFrame) -> DataFrame:
    """All distinct proposals as features and a label: whether there is evidence for their kind. Those that look alike are one row with their number as ``weight``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    spans = docs.select(F.explode(proposed_spans(text)).alias("span")).select("span.*").dropDuplicates(["kind", "found"])
    span = F.struct(*[F.col(c) for c in ("kind", "start", "stop", "found", "near", "next")])
    mixed = F.col("found").rlike("[0-9]") & F.regexp_replace("found", "(?i)^[a-z_-]+ ?[=:] ?", "").rlike("[A-Za-z]")
    address = F.regexp_replace(F.regexp_replace(F.regexp_replace("found", r"(?i)[(\[]at[)\]]", "@"), r"(?i)[(\[]dot[)\]]", "."), " ", "")
    numbered = F.col("found").startswith("+") | F.col("found").rlike(_NATIONAL) | F.col("near").rlike(_HINTS)
    word = F.col("found").rlike(_PASSWORD + r"\S{8,}")
    good = (F.when(F.col("kind") == "secret", mixed | word)
            .when(F.col("kind") == "email", address.rlike(_ADDRESS))
            .when(F.col("kind") == "phone", numbered & _valid(span)).otherwise(_valid(span)))
    return (spans.select("kind", (F.xxhash64("kind", "found") % 2 == 0).alias("held"), good.cast("double").alias("label"),
                         *[value.alias(name) for name, value in _features(span).items()])
            .groupBy("kind", "held", "label", *FEATURES).agg(F.count(F.lit(1)).cast("double").alias("weight")))


def _fit(examples: DataFrame) -> GBTClassificationModel | None:
    """Trees from all of ``examples``, or none if these are all good or all bad."""
    rows, labels = examples.agg(F.count(F.lit(1)), F.count_distinct("label")).first()
    if labels < 2:
        return None
    # Spark looks for split points in a sample only if there are more rows than the square of the bins.
    bins = max(32, math.isqrt(rows) + 1)
    return GBTClassifier(labelCol="label", weightCol="weight", maxDepth=3, maxIter=8, stepSize=0.3, maxBins=bins, seed=7).fit(examples)


def learn_detector(docs: DataFrame, precision: float = PRECISION) -> Detector:
    """Learn trees and thresholds from all proposals in ``docs``; without both good and bad examples, none.

    For the thresholds, each half of the proposals is judged by trees that learned from the other half.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    examples = assembler.transform(stored(_examples(docs), "span-examples"))
    model = _fit(examples)
    if model is None:
        return Detector()
    halves = [examples.where("not held"), examples.where("held")]
    scored = [judge.transform(half) for half, other in zip(halves, reversed(halves)) if (judge := _fit(other))]
    if not scored:
        return Detector()
    bins = (reduce(DataFrame.union, scored).groupBy("kind", F.floor(vector_to_array("probability")[1] * 50).alias("bin"))
            .agg(F.sum(F.col("label") * F.col("weight")).alias("good"), F.sum("weight").alias("n")).collect())
    thresholds = {}
    for kind in KINDS:
        good = total = 0.0
        falling = sorted((r for r in bins if r["kind"] == kind), key=lambda r: -r["bin"])
        for n, row in enumerate(falling, 1):
            good, total = good + row["good"], total + row["n"]
            if good >= precision * total:  # as far down as no example speaks against it
                thresholds[kind] = (falling[n]["bin"] + 1) / 50 if n < len(falling) else 0.0
    trees = tuple(_tree(tree._call_java("rootNode")) for tree in model.trees)
    return Detector(trees, tuple(model.treeWeights), thresholds)


def find_personal_data(docs: DataFrame, detector: Detector | None = None, rules: str = "rule_spans", spans: str = "spans") -> DataFrame:
    """``docs`` with two more columns, arrays of (kind, start, stop); stop is exclusive, in code points.

    ``rule_spans`` holds what the rules found; ``spans`` also holds the detector's spans that
    overlap none of the rules', and whole secrets even where a rule matches a part of them. Both are ordered by start, then kind as in ``KINDS``. Null texts hold
    nothing. Columns of these names, which can be chosen otherwise, are replaced; no other column plays a part.
    """
    detector = detector or Detector()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rank = F.array(*map(F.lit, KINDS))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(rank, s["kind"]).alias("rank"),
                                                      s["stop"].alias("stop"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(F.array_distinct(keyed)), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    found = docs.withColumn(rules, rule_spans(text))
    if detector.thresholds:
        free = lambda s: (s["kind"] == "secret") | ~F.exists(rules, lambda r: (r["start"] < s["stop"]) & (s["start"] < r["stop"]))
        more = F.filter(F.filter(proposed_spans(text), free), detector.keeps)
        found = found.withColumn(spans, F.concat(rules, more))
    else:
        found = found.withColumn(spans, F.col(rules))
    return found.withColumns({rules: ordered(F.col(rules)), spans: ordered(F.col(spans))})


def redact(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in square brackets.

    Overlapping spans become one, named for the first. Texts without spans, null ones too, stay as they are.
    """
    rules, spans = (next(name for n in range(len(docs.columns) + 1) if (name := f"{kind}_{n}") not in docs.columns) for kind in ("_rules", "_spans"))
    found = find_personal_data(docs, detector, rules, spans)

    def step(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        new = F.concat(done["out"], gap, F.lit("["), span["kind"], F.lit("]"))
        return F.struct(F.greatest(span["stop"], done["at"]).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["out"]).alias("out"))

    clean = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                        lambda done: F.concat(done["out"], F.substring("text", done["at"] + 1, F.length("text"))))
    text = F.when(F.size(spans) > 0, clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(docs.columns)
