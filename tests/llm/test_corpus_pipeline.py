"""Stages of the corpus pipeline on rows with nulls, repeats and an extra column. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuw", k=rng.randint(3, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [(1, prose(1)), (2, prose(2)), (3, prose(1)), (4, "too short"), (5, None), (6, prose(6)), (6, prose(6)), (None, prose(7))]
    # The column "kept" has the name of a column that stages compute themselves.
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), None) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(1, prose(2)), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage, left", [
    (pipeline.drop_low_quality, [None, 1, 2, 3, 6, 6]),
    (pipeline.drop_near_duplicates, [None, 1, 2, 4, 5, 6]),
    (pipeline.drop_benchmark_copies, [None, 1, 3, 4, 5, 6, 6]),
    (pipeline.blank_secrets, [None, 1, 2, 3, 4, 5, 6, 6]),
])
def test_stage_keeps_clean_rows_and_all_columns(spark, docs, root, stage, left):
    kept = stage(spark, docs, root)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert sorted((r.doc_id for r in rows), key=lambda i: i or 0) == left
    texts = {(r.doc_id, r.text) for r in docs.collect()}
    assert all((r.doc_id, r.text) in texts for r in rows)


def test_last_stage_gives_every_text_back(spark, docs, root):
    rows = pipeline.encode_and_decode(spark, docs, root).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == sorted((r.doc_id or 0, r.text or "") for r in docs.collect())
    assert all(len(r.ids) == 4 * r.n_tokens for r in rows)


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES], ids=[name for name, _ in pipeline.STAGES])
def test_empty_table_stays_empty(spark, docs, root, stage):
    assert stage(spark, docs.limit(0), root).collect() == []
