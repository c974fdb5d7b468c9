"""From raw documents to token ids, in five stages.

Every stage takes what the one before it kept, so each verdict takes effect:
junk goes first, then near copies, then copies of benchmark items; credentials
are blanked out, and what is left is encoded. Stages are written to the shared
folder and read back, so a lost executor never costs more than a stage.

``python corpus_pipeline.py FOLDER`` runs it over ``FOLDER/documents.parquet``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.bpe import decode_documents, encode_documents
from decanter.llm.decontamination import find_benchmark_copies
from decanter.llm.near_duplicates import near_duplicate_groups
from decanter.llm.quality_outliers import judge_quality
from decanter.llm.queries import tokenizer_path
from decanter.llm.secrets import redact_secrets
from decanter.session import stored
from decanter.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that the quality rules reject.

    A repeated ``doc_id`` goes only if all its rows are rejected; rows without
    one stay, as do all columns.
    """
    verdicts = judge_quality(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(verdicts.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, the one with the least ``doc_id``.

    Of rows that repeat a ``doc_id`` one stays; rows without one all stay.
    """
    groups = stored(near_duplicate_groups(docs).where("doc_id is not null"), "document-groups")
    kept = groups.where("kept").groupBy("doc_id").count()
    once = docs.join(
        groups.where("not kept").select("doc_id").unionByName(kept.where("count > 1").select("doc_id")), "doc_id", "left_anti"
    )
    repeated = (
        docs.join(kept.where("count > 1"), "doc_id", "left_semi")
        .groupBy("doc_id").agg(F.min_by(F.struct(*docs.columns), F.xxhash64("text")).alias("row"))
        .select("row.*")
    )
    return once.select(docs.columns).unionByName(repeated)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents that copy an item of the ``benchmark`` table."""
    copies = find_benchmark_copies(docs, read_table(spark, root, "benchmark")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def blank_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials in the texts and corrects ``n_chars``; no row goes."""
    clean = redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode_and_decode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and the ``text`` that they decode to, for every row."""
    path = tokenizer_path("byte_bpe_50k.json")
    return decode_documents(encode_documents(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids", "text"
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", blank_secrets),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents under ``root`` that pass every stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count(), "documents encoded")
