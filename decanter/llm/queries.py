"""The corpus operators over a folder of tables.

Each function takes a session and the folder that holds ``documents``,
``pages`` and ``benchmark``, and covers the whole table. Where it helps to
compare runs, long results are reduced to digests; the operators themselves
return texts, spans and ids. Tokenizer definitions are read from the folder in
the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from decanter.llm.bpe import decode_documents, encode_documents
from decanter.llm.curve_shards import assign_shards
from decanter.llm.decontamination import find_benchmark_copies
from decanter.llm.languages import detect_languages, fit_languages
from decanter.llm.licenses import find_licenses
from decanter.llm.near_duplicates import near_duplicate_groups
from decanter.llm.personal_data import KINDS, find_personal_data, fit_scorer
from decanter.llm.quality_outliers import judge_quality
from decanter.llm.secrets import scan_secrets
from decanter.llm.source_divergence import source_divergence
from decanter.llm.token_files import read_token_files, with_checksum, write_token_files
from decanter.llm.url_rules import judge_urls
from decanter.session import work_path
from decanter.sources.tables import read_table

# Host, path and action.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Ends every document in the token files.
END_ID = 2


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials that the documents give away."""
    return scan_secrets(read_table(spark, root, "documents"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token files and reads them back: where each
    document starts, its length and a checksum of its ids."""
    path = work_path(spark, "token-files")
    write_token_files(read_table(spark, root, "documents"), path, tokenizer_path("word_bpe_49k.json"), END_ID)
    return with_checksum(read_token_files(spark, path))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences that the documents state."""
    return find_licenses(read_table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    path = tokenizer_path("byte_bpe_50k.json")
    tokens = decode_documents(encode_documents(read_table(spark, root, "documents"), path), path)
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    docs = read_table(spark, root, "documents")
    found = find_personal_data(docs, fit_scorer(docs))

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return found.withColumn("certain", F.expr("filter(spans, s -> s.base)")).select(
        "doc_id",
        *[F.expr(f"size(filter(certain, s -> s.kind = '{k}'))").cast("bigint").alias(f"n_{k}") for k in KINDS],
        F.sha2(F.expr(listed("certain")), 256).alias("base_sha256"),
        F.expr(listed("spans")).alias("spans"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Word statistics of every document and whether it is worth keeping."""
    return judge_quality(read_table(spark, root, "documents"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the address rules let through."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_urls(read_table(spark, root, "pages"), rules)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted languages; a quarter of the documents is held out from
    learning, so that accuracy can be measured there."""
    docs = read_table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(F.col("doc_id").isNotNull() & ~held_out))
    return detect_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_copies(spark: SparkSession, root: str) -> DataFrame:
    """Places where documents copy benchmark items."""
    return find_benchmark_copies(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document; shards are equally large in bytes."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_wording(spark: SparkSession, root: str) -> DataFrame:
    """How far the wording of each source is from the others of its language."""
    return source_divergence(read_table(spark, root, "documents"))
