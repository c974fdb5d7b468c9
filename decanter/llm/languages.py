"""Language of a text by a string kernel.

Two texts are alike by the n-grams of one to three bytes that both contain,
however often (a blended spectrum of presence). A few texts of each language
serve as landmarks; by the Nystrom method, likeness to them stands for the full
kernel, and one ridge regression per language tells it from the rest.

Fitting takes a bounded sample. A text is then scored where it is read, by one
matrix product for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

# Texts per language to learn from, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 300
LANDMARKS_PER_LANGUAGE = 32

_RIDGE = 1e-2
_BATCH = 256


def _grams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three bytes, repeats included."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8).astype(np.int32)
    pairs = data[:-1] << 8 | data[1:]
    return np.concatenate((data, pairs + (1 << 8), (pairs[:-1] << 8 | data[2:]) + (1 << 16) + (1 << 8)))


class LanguageModel(NamedTuple):
    languages: list[str]
    grams: np.ndarray  # codes of the n-grams that landmarks contain
    landmarks: np.ndarray  # which landmark contains which, scaled to length 1
    weights: np.ndarray  # from likeness to landmarks to a score per language

    def places(self) -> np.ndarray:
        """Column of every n-gram code; unknown ones share the last."""
        places = np.full((1 << 24) + (1 << 16) + (1 << 8), len(self.grams), np.int32)
        places[self.grams] = np.arange(len(self.grams))
        return places

    def likeness(self, texts: list[str], places: np.ndarray) -> np.ndarray:
        present = np.zeros((len(texts), len(self.grams) + 1), np.float32)
        for row, text in zip(present, texts):
            row[places[_grams(text)]] = 1
        present = present[:, :-1]
        length = np.sqrt(np.maximum(present.sum(axis=1, keepdims=True), 1))
        return (present @ self.landmarks.T) / length

    def scores(self, texts: list[str], places: np.ndarray) -> np.ndarray:
        """From 0 to 1 per text and language."""
        return np.clip((self.likeness(texts, places) @ self.weights + 1) / 2, 0, 1)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def fit(texts: list[str], languages: list[str], landmarks_per_language: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Learns from texts with a letter and their languages."""
    names = sorted(set(languages))
    chosen = [t for name in names for t in [t for t, own in zip(texts, languages) if own == name][:landmarks_per_language]]
    held = [np.unique(_grams(t)) for t in chosen]
    grams = np.unique(np.concatenate(held))
    landmarks = np.zeros((len(chosen), len(grams)), np.float32)
    for row, own in zip(landmarks, held):
        row[np.searchsorted(grams, own)] = len(own) ** -0.5
    model = LanguageModel(names, grams, landmarks, np.zeros((len(chosen), len(names)), np.float32))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    root = vectors * np.maximum(values, 1e-6) ** -0.5
    mapped = model.likeness(texts, model.places()) @ root
    targets = np.where(np.array(languages)[:, None] == np.array(names), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + _RIDGE * len(texts) * np.eye(mapped.shape[1]), mapped.T @ targets)
    return model._replace(weights=(root @ solved).astype(np.float32))


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Learns from about ``per_language`` distinct texts of each ``lang``.

    Texts are chosen by their hash, at a rate from how many distinct ones there
    are. Null languages and texts without a letter are left out; None if
    nothing is left.
    """
    rows = labelled.select("text", "lang").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = rows.groupBy(F.col("lang").alias("of")).agg(F.approx_count_distinct(F.xxhash64("text")).alias("count"))
    every = F.greatest(F.lit(1), F.floor(F.col("count") / per_language))
    sample = (
        rows.join(F.broadcast(sizes), F.col("lang") == F.col("of"))  # one row per language
        .where(F.pmod(F.xxhash64("text"), every) == 0)
        .select("lang", "text").distinct().orderBy("lang", F.xxhash64("text"), "text")
    )
    learned = [(r["text"], r["lang"]) for r in sample.collect() if has_letter(r["text"])]
    return fit(*map(list, zip(*learned))) if learned else None


def detect_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from ``text`` alone.

    Null texts, those without a letter, and all of them without a model are
    ``und`` with score 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = model.places() if model else None
        for batch in batches:
            for start in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(start, _BATCH)
                texts = rows.column(1).to_pylist()
                known = [i for i, t in enumerate(texts) if model and has_letter(t)]
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if known:
                    found = model.scores([texts[i] for i in known], places)
                    scores[known] = found.max(axis=1)
                    for i, best in zip(known, found.argmax(axis=1)):
                        names[i] = model.languages[best]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"]
                )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, lang_pred string, score double")
