"""Quality rules: word statistics, fixed limits and robust outliers.

Every text is reduced to a few counts. Fixed limits reject what is too short
or mostly repeats itself. The rest is judged against its own kind: for each
language and source, a minimum-covariance-determinant estimate gives the
centre and spread of the transformed statistics of its most regular three
quarters, and texts far from it by Mahalanobis distance are rejected. Small
sources are judged by the estimate of their language, and small languages by
that of all texts.

All of it runs as SQL expressions. The texts are read once and never shuffled;
the estimate works on a checkpointed table of a few numbers per document, by
aggregations that combine before they shuffle, so a source of any size is fine.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.session import checkpoint

# ASCII white space between words, as regular-expression class contents.
_SPACE = r"\\x20\\x09-\\x0D"

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Transformed statistics, each with the least standard deviation it is given:
# many groups have hardly a symbol or repeated line, and a single one there is
# no ground for rejection. Twenty words of usual length are added to the word
# length, since that of a short text means little.
FEATURES = {
    "word_length": ("ln((word_chars + 110) / (n_words + 20))", 0.08),
    "symbols": ("sqrt(n_symbols / greatest(word_chars, 1))", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / greatest(n_lines, 1))", 0.12),
    "repeated_words": ("sqrt(n_repeat_words / greatest(n_words, 1))", 0.12),
}

# Part of each group that the estimate rests on, and the factor that makes the
# covariance of that part match normal data of four dimensions.
CORE = 0.75
_CONSISTENCY = 1.49

# Refinement steps; the determinant never grows and settles within a few.
STEPS = 5

# Squared distance beyond which a text is an outlier. Normal data of four
# dimensions exceed it once in about ten million.
MAX_DISTANCE = 38.0

# Groups with fewer documents say too little about themselves; a wider one judges them.
MIN_GROUP = 50


def word_statistics(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and the counts of every text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (of
    ``#*$%&|<>``), ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier line) and ``n_repeat_words`` (in runs of five words that occur
    twice or more). Null and empty texts have zeros.
    """
    texts = docs.select(
        F.struct(*keep).alias("key"), F.coalesce("text", F.lit("")).alias("text")
    )
    blank = r"' \t\n\u000b\f\r'"
    counted = texts.select(
        "key",
        F.expr(f"length(regexp_replace(text, '[{_SPACE}]+', ''))").alias("word_chars"),
        F.expr("length(regexp_replace(text, '[^#*$%&|<>]+', ''))").alias("n_symbols"),
        F.expr(f"filter(split(text, '\\n'), line -> btrim(line, {blank}) <> '')").alias("lines"),
        F.expr(f"transform(filter(split(text, '[{_SPACE}]+'), w -> w <> ''), w -> xxhash64(w))").alias("words"),
    )
    runs = counted.select(
        "key", "word_chars", "n_symbols", F.size("words").alias("n_words"), F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.expr(
            "if(size(words) < 5, array(), transform(sequence(0, size(words) - 5), i -> "
            "xxhash64(words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])))"
        ).alias("runs"),
    )
    # Equal runs are neighbours once sorted; few texts have any.
    ordered = runs.withColumn(
        "ordered",
        F.expr(
            "if(size(array_distinct(runs)) = size(runs), array(), "
            "array_sort(transform(runs, (run, at) -> struct(run, at))))"
        ),
    ).drop("runs")
    starts = ordered.withColumn(
        "starts",
        F.expr(
            "array_sort(transform(filter(ordered, (x, k) -> x.run = get(ordered, k - 1).run "
            "or x.run = get(ordered, k + 1).run), x -> x.at))"
        ),
    ).drop("ordered")
    # A run covers five words, or those up to the next one that starts sooner.
    covered = F.expr(
        "aggregate(transform(starts, (at, k) -> least(5, coalesce(get(starts, k + 1) - at, 5))), 0, (a, b) -> a + b)"
    )
    return starts.select(
        "key.*",
        *[F.col(c).cast("bigint").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines")],
        covered.cast("bigint").alias("n_repeat_words"),
    )


def _distance(features: list[str]) -> Column:
    """Squared Mahalanobis distance from ``centre`` by the triangular factor ``root``."""
    solved: list[Column] = []
    for i, name in enumerate(features):
        rest = F.col(name) - F.col("centre")[i]
        for j, z in enumerate(solved):
            rest = rest - F.col("root")[i * len(features) + j] * z
        solved.append(rest / F.col("root")[i * len(features) + i])
    return reduce(lambda a, b: a + b, [z * z for z in solved])


def _estimate(core: DataFrame, group: list[str], factor: float) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's rows."""
    names = list(FEATURES)
    n = len(names)
    moments = core.groupBy(*group).agg(
        F.array(*[F.avg(x) for x in names]).alias("centre"),
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(n) for j in range(i + 1)],
    )
    for i in range(n):
        for j in range(i + 1):
            value = F.col(f"c{i}{j}") * factor
            if i == j:
                value = value + F.lit(FEATURES[names[i]][1] ** 2)
            for k in range(j):
                value = value - F.col(f"r{i}{k}") * F.col(f"r{j}{k}")
            moments = moments.withColumn(f"r{i}{j}", F.sqrt(value) if i == j else value / F.col(f"r{j}{j}"))
    root = F.array(*[F.col(f"r{i}{j}") if j <= i else F.lit(0.0) for i in range(n) for j in range(n)])
    return moments.select(*group, "centre", root.alias("root"))


def _measured(rows: DataFrame, estimate: DataFrame, group: list[str]) -> DataFrame:
    other = estimate.select(*[F.col(g).alias(f"of_{g}") for g in group], "centre", "root")
    same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"of_{g}")) for g in group])
    return rows.join(other, same, "left").withColumn("distance", _distance(list(FEATURES))).drop(*other.columns)


def robust_distances(rows: DataFrame, group: list[str], steps: int = STEPS) -> DataFrame:
    """``rows`` with the squared ``distance`` from the core of their group.

    ``rows`` holds the columns of ``FEATURES`` and is read once per step.
    Starts from the rows nearest the medians, then fits centre and covariance
    to the nearest three quarters again and again.
    """
    names = list(FEATURES)
    medians = rows.groupBy(*group).agg(
        F.array(*[F.percentile_approx(x, 0.5) for x in names]).alias("centre")
    )
    diagonal = F.array(*[F.lit(FEATURES[a][1] if a == b else 0.0) for a in names for b in names])
    estimate = medians.withColumn("root", diagonal)
    for _ in range(steps):
        measured = _measured(rows, estimate, group)
        limits = measured.groupBy(*[F.col(g).alias(f"in_{g}") for g in group]).agg(
            F.percentile_approx("distance", CORE).alias("limit")
        )
        same = reduce(lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"in_{g}")) for g in group])
        core = measured.join(limits, same).where(F.col("distance") <= F.col("limit"))
        estimate = checkpoint(_estimate(core, group, _CONSISTENCY))
    return _measured(rows, estimate, group)


def _judged(passed: DataFrame) -> DataFrame:
    """``passed`` with the ``distance`` from the narrowest group of ``MIN_GROUP`` texts or more.

    Those groups are language and source, language, and all texts. A wider one
    rests on all its texts, also those that a narrower one judges.
    """
    sizes = passed.groupBy("lang", "source").count()
    sources = sizes.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), F.col("count").alias("in_source"))
    languages = sizes.groupBy(F.col("lang").alias("by_lang")).agg(F.sum("count").alias("in_lang"))
    level = F.when(F.col("in_source") >= MIN_GROUP, 0).when(F.col("in_lang") >= MIN_GROUP, 1).otherwise(2)
    levelled = checkpoint(
        passed.join(sources, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")))
        .join(F.broadcast(languages), F.col("lang").eqNullSafe(F.col("by_lang")))  # one row per language
        .select(*passed.columns, level.alias("level"))
    )
    counts = {r["level"]: r["count"] for r in levelled.groupBy("level").count().collect()}
    if sum(counts.values()) < MIN_GROUP:
        return passed.withColumn("distance", F.lit(None).cast("double"))
    keys = {0: ("lang", "source"), 1: ("lang",), 2: ()}
    # Every text counts in each kind of group that judges any.
    groups = F.array(*[
        F.struct(F.lit(k).alias("kind"), *[(F.col(c) if c in keys[k] else F.lit(None).cast("string")).alias(f"group_{c}") for c in keys[0]])
        for k in sorted(counts)
    ])
    members = levelled.withColumn("group", F.explode(groups)).select(*levelled.columns, "group.*").where("kind > 0 or level = 0")
    measured = robust_distances(members, ["kind", "group_lang", "group_source"])
    return measured.where("kind = level").select(*passed.columns, "distance")


def judge_quality(docs: DataFrame, max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Statistics and verdict for every document; needs ``lang`` and ``source``.

    Returns ``doc_id``, the counts of ``word_statistics``, ``base_failed``
    (fewer than ten words, or over a fifth of them in repeated runs),
    ``distance`` (null for those, and where under ``MIN_GROUP`` texts in all pass
    the limits) and ``kept``. Null languages and sources form groups of their
    own. Each input row gives one row, repeated ones too.
    """
    group = ["lang", "source"]
    counts = word_statistics(docs, ("doc_id", *group))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = checkpoint(
        counts.withColumn("base_failed", failed)
        .withColumns({name: F.expr(formula) for name, (formula, _) in FEATURES.items()})
    )
    passed = rows.where(~F.col("base_failed"))
    judged = _judged(passed).unionByName(
        rows.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    )
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True))).alias("kept"),
        "distance",
    )
