"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with checks (octets, Luhn digits, lengths) find what is
certain. Looser generators propose more spans, which may overlap: phone numbers
without a country code, addresses written with "(at)", cards with unusual
separators. Boosted trees score those by format and context. They learn from
the corpus itself, where the strict patterns say which candidates are personal
data and which look alike but fail a check, and a threshold calibrated on
candidates held back selects the spans to redact.

Each text is handled where it is read; only counts of equal candidates travel,
for training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.llm.trees import Tree, read_trees, tree_sql, tree_value
from decanter.session import stored

KINDS = ("email", "ip", "card", "phone")

# Parts in which candidates are put in order.
SORTED_PARTS = 1_024

# Every so many candidates of a label, one is held back to calibrate the threshold.
HOLD_BACK = 4

# Share of selected spans that must be personal data among those held back,
# where both labels weigh the same.
MIN_PRECISION = 0.995

CONTEXT_CHARS = 30

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOOSE = {
    "email": re.compile(r"[\w.+-]{2,64} ?[(\[] ?at ?[)\]] ?[\w-]{2,64}(?: ?(?:\.|[(\[] ?dot ?[)\]]) ?[\w-]{2,64})+"),
    "card": re.compile(r"(?<![0-9])[0-9]{4}([./_])[0-9]{4}\1[0-9]{4}\1[0-9]{2,7}(?![0-9])"),
    "phone": re.compile(r"(?<![0-9+])(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ /-])[0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9])"),
}
_NAMED = re.compile(r"phone|tel|call|fax|mobil|mail|contact|card|visa|account|address|ip\b", re.IGNORECASE)


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    base: bool


def passes_luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(d * 2 - 9 * (d > 4) for d in map(int, digits[-2::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part, @ and dotted domain, found from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        start = free + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def strict_matches(text: str) -> list[tuple[Span, bool]]:
    """Spans of the strict patterns, and whether each passes its check."""
    found = [(Span(a, 0, b, True), True) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        valid = all(len(p) <= 3 or not p[:-3].strip("0") for p in m.groups()) and all(int(p[-3:]) <= 255 for p in m.groups())
        found.append((Span(m.start(), 1, m.end(), True), valid))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 10:
            digits = m[0].replace(" ", "").replace("-", "")
            found.append((Span(m.start(), 2, m.end(), True), 14 <= len(digits) <= 19 and passes_luhn(digits)))
    if "+" in text:
        for m in _PHONE.finditer(text):
            found.append((Span(m.start(), 3, m.end(), True), 10 <= sum(map(str.isdigit, m[0])) <= 15))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format of a candidate and what stands around it."""
    value = text[span.start:span.end]
    before = text[max(0, span.start - CONTEXT_CHARS):span.start]
    digits = "".join(c for c in value if "0" <= c <= "9")
    groups = re.findall("[0-9]+", value)
    return [
        float(span.kind), float(len(value)), float(len(digits)), float(len(groups)),
        float(max(map(len, groups), default=0)), float(len(set(digits))),
        float(span.kind == 2 and passes_luhn(digits or "1")),
        float(span.kind == 1 and all(len(g) <= 3 and int(g) <= 255 for g in groups)),
        float(bool(_NAMED.search(before))), float(before[-1:].isalnum()), float(text[span.end:span.end + 1].isalnum()),
        float(value[:1] in "+("),
    ]


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values, labels = [], []
        for text in batch.column(0):
            text = text.as_py() or ""
            for span, valid in strict_matches(text):
                values.append(features(text, span))
                labels.append(float(valid))
        yield pa.RecordBatch.from_arrays([pa.array(values, pa.list_(pa.float64())), pa.array(labels, pa.float64())], ["values", "label"])


class Scorer(NamedTuple):
    trees: list[tuple[float, Tree]]
    threshold: float

    def __call__(self, values: list[float]) -> float:
        return sum(weight * tree_value(tree, values) for weight, tree in self.trees)


def _running_totals(rows: DataFrame, by: list[str], ties: list, sums: list[str], parts: int) -> DataFrame:
    """Adds to ``sums`` what stands before each row of the same group ``by``.

    Rows stand in the order of their ``place``, from 0 to 1, and then of ``ties``.
    They are cut into ``parts`` by their place, so that no task has to sort a whole group.
    """
    rows = rows.withColumn("part", F.floor(F.col("place") * parts))
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*by, "part").orderBy("place", *ties).rowsBetween(Window.unboundedPreceding, 0)
    earlier = rows.groupBy(*by, "part").agg(*[F.sum(c).alias(f"of_{c}") for c in sums]).select(
        *by, "part", *[F.coalesce(F.sum(f"of_{c}").over(before), F.lit(0)).alias(f"before_{c}") for c in sums]
    )
    totals = {c: F.col(f"before_{c}") + F.sum(c).over(within) for c in sums}
    return rows.join(F.broadcast(earlier), [*by, "part"]).select(
        *[c for c in rows.columns if c not in ("part", *sums)], *sums, *[total.alias(f"total_{c}") for c, total in totals.items()]
    )


def _held_back(distinct: DataFrame, parts: int) -> DataFrame:
    """Adds ``held``, how many of the equal candidates of a row are held back.

    Those that occur often tend to come first, the others by chance.
    """
    chance = (F.pmod(F.xxhash64("values"), F.lit(1 << 31)) + 1) / (1 << 31)
    rows = _running_totals(distinct.withColumn("place", chance / F.col("count")), ["label"], ["values"], ["count"], parts)
    # The second candidate is the first one held back.
    seen = F.col("total_count") + (HOLD_BACK - 2)
    return rows.select(
        "values", "label", "count", (F.floor(seen / HOLD_BACK) - F.floor((seen - F.col("count")) / HOLD_BACK)).alias("held")
    )


def _threshold(scored: DataFrame, sizes: dict[float, int], parts: int) -> float | None:
    """Least score above which enough is personal data, from ``score, label, held``.

    ``sizes`` counts all candidates of each label; both labels weigh the same.
    """
    own = scored.where("score > 0").groupBy("score").agg(*[
        F.sum(F.when(F.col("label") == label, F.col("held")).otherwise(0)).alias(name) for label, name in ((1.0, "right"), (0.0, "wrong"))
    ])
    rows = _running_totals(own.withColumn("place", 1 / (1 + F.col("score"))), [], [F.desc("score")], ["right", "wrong"], parts)
    right, wrong = F.col("total_right") / sizes[1.0], F.col("total_wrong") / sizes[0.0]
    return rows.where(right >= MIN_PRECISION * (right + wrong)).agg(F.min("score")).first()[0]


def fit_scorer(docs: DataFrame, parts: int = SORTED_PARTS) -> Scorer | None:
    """Boosted trees and their calibrated threshold, from all candidates of the strict patterns.

    Candidates with equal values are one row that weighs as many, and no row is
    left out. ``parts`` is how many parts they are sorted in. None where a label
    has not even one candidate to learn from and one to hold back, or no threshold
    is precise enough; only strict matches count then.
    """
    candidates = docs.select("text").mapInArrow(_training_rows, "values array<double>, label double")
    distinct = stored(candidates.groupBy("values", "label").count(), "candidates")
    rows = stored(_held_back(distinct, parts), "held-back")
    labels = rows.groupBy("label").agg(F.count("*").alias("rows"), F.sum("count").alias("size"), F.sum("held").alias("held")).collect()
    if len(labels) < 2 or not all(r["held"] for r in labels):
        return None
    sizes, n_rows = {r["label"]: r["size"] for r in labels}, sum(r["rows"] for r in labels)
    size = F.when(F.col("label") == 1, sizes[1.0]).otherwise(sizes[0.0])
    training = rows.where("count > held").select(
        array_to_vector("values").alias("features"), "label", ((F.col("count") - F.col("held")) * n_rows / size).alias("weight")
    )
    trees = read_trees(GBTClassifier(maxIter=12, maxDepth=3, seed=1, weightCol="weight").fit(training))
    score = F.expr(" + ".join(f"{weight!r}D * {tree_sql(tree, 'values')}" for weight, tree in trees))
    threshold = _threshold(rows.where("held > 0").select(score.alias("score"), "label", "held"), sizes, parts)
    return None if threshold is None else Scorer(trees, threshold)


def find_spans(text: str, scorer: Scorer | None) -> list[Span]:
    """Strict matches and selected candidates, by start and then kind."""
    spans = [span for span, valid in strict_matches(text) if valid]
    if scorer:
        proposed = [
            Span(m.start(), KINDS.index(kind), m.end(), False)
            for kind, pattern in _LOOSE.items() if kind != "email" or "at" in text
            for m in pattern.finditer(text)
        ]
        scored = sorted(((scorer(features(text, s)), s) for s in proposed), key=lambda x: (-x[0], x[1]))
        for score, span in scored:
            if score >= scorer.threshold and all(span.end <= s.start or s.end <= span.start for s in spans):
                spans.append(span)
    return sorted(spans)


def find_personal_data(docs: DataFrame, scorer: Scorer | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` for every row: an array of ``kind, start, end, base``.

    Positions count characters, ``end`` is exclusive, and ``base`` marks
    matches of the strict patterns. Spans are ordered by start and then kind,
    in the order of ``KINDS``. Null, empty and clean texts have an empty
    array. ``scorer`` comes from ``fit_scorer``; without one, only strict
    matches are returned.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())]))
        for batch in batches:
            spans = [
                [{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "base": s.base} for s in find_spans(t.as_py() or "", scorer)]
                for t in batch.column(1)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id bigint, spans array<struct<kind: string, start: int, end: int, base: boolean>>"
    )


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping ones, the first."""
    parts, end = [], 0
    for span in spans:
        if span.start >= end:
            parts += [text[end:span.start], f"[{KINDS[span.kind]}]"]
        end = max(end, span.end)
    return "".join(parts) + text[end:]
