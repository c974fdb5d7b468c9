"""Distances between sources equal those computed term by term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from decanter.llm.source_divergence import source_divergence

DOCS = "lang string, source string, text string"


def plain_divergence(rows, min_documents: int, top: int) -> list[tuple]:
    """The same comparison over every term of every pair."""
    documents, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in ((lang or "", source or "", text or "") for lang, source, text in rows):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        documents[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = []
    for lang in documents:
        kept = sorted(t for t, n in documents[lang].items() if n >= min_documents)
        sources = [s for group, s in counts if group == lang]

        def shares(count):
            size = sum(count[t] for t in kept)
            return [1 + 10**9 * (count[t] + 2) // (size + 2 * len(kept)) for t in kept]

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        own = {s: shares(counts[lang, s]) for s in sources}
        typical = shares(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum(map(apart, own[s], own[o])), o.encode(), o) for o in sources if o != s]
            terms = [(-apart(p, q), t.encode(), t) for t, p, q in zip(kept, own[s], typical) if counts[lang, s][t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(items, 1)]
    return sorted(out)


def corpus() -> list[tuple]:
    rng = random.Random(1)
    words = ["Straße", "the", "THE", "of", "é", "É", "x1y", "漢字", "rare", "o'clock", "_", "7", "word-word", "\x00", "\U0001f600"]
    rows = [(rng.choice(["en", "de"]), f"s{rng.choice([0, 0, 0, 1, 2, 3])}", " ".join(rng.choices(words, range(1, 16), k=rng.randint(0, 12))))
            for _ in range(300)]
    return rows + [(None, None, None), (None, "s", "the the"), ("few", "s0", "the"), ("few", "s1", None), ("en", "no terms", "42 !"),
                   ("en", "s9", "the " * 30_000), ("en", "s0", "the"), ("en", "s0", "the")] + [(None, "s", "à la")] * 4


def test_equals_the_comparison_term_by_term(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, DOCS).withColumn("term", F.lit(1)).withColumn("count", F.lit("x"))
    expected = plain_divergence(rows, 4, 3)
    for slices in (1, 3):
        assert sorted(map(tuple, source_divergence(docs, 4, 3, slices).collect())) == expected


def test_without_terms_or_rows(spark):
    docs = spark.createDataFrame([("en", "a", "x"), ("en", "b", "y")], DOCS)
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
    assert source_divergence(docs.limit(0)).count() == 0
