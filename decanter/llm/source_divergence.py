"""How far the wording of each source is from its language and from other sources.

Spark's ``CountVectorizer`` learns every language's terms (those in enough of its
documents, however many there are) and turns documents into sparse vectors of exact
counts. Their sums per source are sparse too, and so is the comparison of sources:
terms that only one of two sources uses are weighed by how often it uses them, not
one by one, and only shared terms are looked at in pairs, by slices of the terms.

Shares of terms are smoothed, so that an absent term has a small share as well,
and are whole billionths: all sums are exact and do not depend on any order.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from decanter.session import stored, work_path

MIN_DOCUMENTS = 10
TOP_TERMS = 10

# The largest number of terms that the vectorizer can be asked for.
ALL_TERMS = 2**31 - 1

# Counts that one task compares at a time.
SLICE_COUNTS = 200_000

_SEPARATE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _spaced_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lower-cases A to Z and blanks out other ASCII characters. Neither changes
    the length in bytes, so all texts of a batch are handled as one."""
    for batch in batches:
        texts = batch.column(2).cast(pa.large_string())
        _, offsets, data = texts.buffers()
        spaced = pa.py_buffer(data.to_pybytes().translate(_SEPARATE) if data else b"")
        terms = pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), terms.cast(pa.string())], ["lang", "source", "terms"])


def _language_counts(docs: DataFrame, lang: str, min_documents: int, slices: int) -> DataFrame:
    """How often each source of a language uses each of its terms, where it does."""
    parts = []
    for number in range(slices):
        # Every document holds the empty term, so a vocabulary is never empty.
        mine = docs if slices == 1 else docs.withColumn(
            "terms", F.filter("terms", lambda t: (t == "") | (F.pmod(F.xxhash64(t), F.lit(slices)) == number))
        )
        model = CountVectorizer(inputCol="terms", outputCol="vector", minDF=min_documents, vocabSize=ALL_TERMS).fit(mine)
        names = docs.sparkSession.createDataFrame(
            pa.table({"index": pa.array(range(len(model.vocabulary)), pa.int32()), "term": pa.array(model.vocabulary, pa.string())})
        )
        vector = F.unwrap_udt("vector")
        sums = (
            model.transform(mine).select("source", vector["values"].alias("values"), F.posexplode(vector["indices"]).alias("at", "index"))
            .groupBy("source", "index").agg(F.sum(F.get("values", "at").cast("bigint")).alias("count"))
        )
        parts.append(sums.join(names, "index").where("term != ''").select(F.lit(lang).alias("lang"), "source", "term", "count"))
    return reduce(DataFrame.unionAll, parts)


def source_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, slices: int = 1) -> tuple[DataFrame, DataFrame]:
    """All ``lang, source`` groups, and the counts of their ``term``s.

    Nulls count as empty texts. A term is a run of letters A to Z, lower-cased, and
    of characters beyond ASCII; it counts for a language if at least
    ``min_documents`` of its documents use it. The driver holds the terms of one
    language at a time, or one of ``slices`` parts of them.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    groups = stored(docs.groupBy("lang", "source").count(), "source-sizes")
    counts = [spark.createDataFrame([], "lang string, source string, term string, count bigint")]
    large = [r.lang for r in groups.groupBy("lang").agg(F.sum("count").alias("n")).where(f"n >= {min_documents}").collect()]
    if large:
        spaced = docs.where(F.col("lang").isin(large)).mapInArrow(_spaced_terms, "lang string, source string, terms string")
        path = work_path(spark, "source-terms")
        spaced.withColumn("folder", F.concat(F.lit("lang-"), F.md5("lang"))).write.partitionBy("folder").parquet(path)
        terms = spark.read.parquet(path)
        for lang in large:
            own = terms.where(F.col("folder") == f"lang-{md5(lang.encode()).hexdigest()}")
            split = F.split(F.concat(F.lit(" "), "terms"), " ")
            counts.append(_language_counts(own.select("source", split.alias("terms")), lang, min_documents, slices))
    return groups.select("lang", "source"), stored(reduce(DataFrame.unionAll, counts), "source-counts")


def _difference(p: str, q: str) -> str:
    """How far two shares of a term are apart, in SQL."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _shared_terms(counts: pa.Table) -> pa.Table:
    """For each two sources of a slice: what looking at their shared terms in pairs
    adds to weighing each source's terms against the other's absent ones."""
    order = np.argsort(codes := counts["source"].combine_chunks().dictionary_encode().indices.to_numpy(), kind="stable")
    names = counts["source"].combine_chunks().dictionary_encode().dictionary
    source, terms = codes[order], counts["term"].combine_chunks().dictionary_encode().indices.to_numpy()[order]
    share, absent = counts["share"].to_numpy()[order], counts["absent"].to_numpy()[order]
    starts = np.searchsorted(source, np.arange(len(names) + 1))

    def apart(p, q):
        return (p - q) ** 2 // (p + q)

    out = {"source": [], "other": [], "value": []}
    own = np.zeros(terms.max() + 1, np.int64)
    for i in range(len(names) - 1):
        mine, rest = slice(starts[i], starts[i + 1]), slice(starts[i + 1], None)
        own[:] = 0
        own[terms[mine]] = share[mine]
        both = own[terms[rest]] > 0
        p, p0 = own[terms[rest][both]], absent[mine][0]
        q, q0 = share[rest][both], absent[rest][both]
        # Sums stay below 2 ** 53, so that floating point holds them exactly.
        sums = np.bincount(source[rest][both], apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0), len(names))
        others = np.flatnonzero(sums)
        out["source"] += [names[i].as_py()] * len(others)
        out["other"] += names.take(pa.array(others)).to_pylist()
        out["value"] += sums[others].astype(np.int64).tolist()
    lang = pa.array([counts["lang"][0].as_py()] * len(out["value"]), pa.string())
    return pa.table([lang, *map(pa.array, out.values(), (pa.string(), pa.string(), pa.int64()))], ["lang", *out])


def source_divergence(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS, slices: int = 1
) -> DataFrame:
    """Compares every source of a language with all others and with the language.

    A term's share is 1 + floor(10^9 (count + 2) / (N + 2 V)), where N counts all
    terms of the source or language and V is the size of the vocabulary. Two
    shares p and q are floor((p - q)^2 / (p + q)) apart. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: part ``pair`` holds the
    distance to each other source of the language over all terms, part ``term``
    the ``top_terms`` terms that the source uses more than its language does. Ranks
    start at 1, ties go by item. Sources without terms are compared too; a language
    without terms has distances of 0. Terms and nulls are as in ``source_terms``.
    """
    groups, counts = source_terms(docs, min_documents, slices)
    totals = stored(counts.groupBy("lang", "term").agg(F.sum("count").alias("in_lang")), "language-counts")
    languages = totals.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_size"))
    sizes = counts.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    share = "1 + 1000000000BD * ({} + 2) div ({} + 2 * terms)"
    sources = stored(
        groups.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").fillna(0, ["size", "terms", "lang_size"])
        .withColumn("absent", F.expr(f"if(terms = 0, 1, {share.format(0, 'size')})")),
        "source-shares",
    )
    shares = stored(
        counts.join(sources, ["lang", "source"]).withColumn("share", F.expr(share.format("count", "size")))
        .select("lang", "source", "term", "share", "absent", "lang_size", "terms"),
        "term-shares",
    )

    others = sources.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    base = sources.join(others, "lang").where("source != other").select(
        "lang", "source", "other", F.expr(f"terms * {_difference('absent', 'other_absent')}").alias("value")
    )
    # Terms with equal shares are weighed together.
    alone = shares.groupBy("lang", "source", "share", "absent").count().join(others, "lang").where("source != other").select(
        "lang", "source", "other",
        F.expr(f"count * ({_difference('share', 'other_absent')} - {_difference('absent', 'other_absent')})").alias("value"),
    )
    parts = shares.count() // SLICE_COUNTS + 1
    shared = (
        shares.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(parts))).groupBy("lang", "slice")
        .applyInArrow(_shared_terms, "lang string, source string, other string, value bigint")
    )
    one_way = alone.groupBy("lang", "source", "other").agg(F.sum("value").alias("value")).unionByName(shared)
    turned = one_way.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), "value")
    pairs = (
        base.unionByName(one_way).unionByName(turned)
        .groupBy("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item")).agg(F.sum("value").alias("value"))
    )
    in_rank = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    typical = (
        shares.join(totals, ["lang", "term"]).withColumn("typical", F.expr(share.format("in_lang", "lang_size")))
        .where("share > typical")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_difference("share", "typical")).alias("value"))
        .withColumn("rank", F.row_number().over(in_rank)).where(F.col("rank") <= top_terms)
    )
    return pairs.withColumn("rank", F.row_number().over(in_rank)).unionByName(typical)
