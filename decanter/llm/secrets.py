"""Credentials in texts, with a random forest that drops false alarms.

Any long run of key-like characters with a digit is a candidate, which also
catches checksums, numbers and identifiers. A random forest tells them apart
by length, changes between kinds of characters, coverage by common words, the
document's path and the words before the candidate. It learns from labelled
findings: a reviewed table, or those that state their kind themselves, such as
``api_key = "..."`` against ``commit ...``.

Everything runs as DataFrame operations and SQL expressions. The fitted forest
becomes one expression too, so that scanning needs no join and no shuffle.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from decanter.llm.trees import read_trees, tree_sql
from decanter.session import stored

_KEY = "A-Za-z0-9+/_-"
CANDIDATE = f"(?<![{_KEY}])(?=[A-Za-z+/_-]*+[0-9])[{_KEY}]{{16,}}+={{0,2}}"

# Characters before a candidate that count as its neighbourhood.
CONTEXT_CHARS = 40

CREDENTIAL_WORDS = "token|secret|passw|pwd|api.?key|access.?key|auth|credential|private"
OTHER_WORDS = "commit|sha|md5|checksum|digest|hash|uuid|revision|etag|order|invoice|card|isbn"
SAMPLE_PATHS = "test|example|sample|fixture|mock|docs?[/_.]"

# Common parts of identifiers; real keys hardly contain any.
COMMON_WORDS = (
    "about|address|and|block|build|class|client|code|config|content|count|create|data|date|default|error|event|"
    "example|field|file|for|from|group|image|index|info|input|item|list|local|message|model|module|name|number|"
    "object|option|order|output|page|param|path|process|public|query|report|request|result|server|service|size|"
    "source|start|state|string|system|table|test|text|the|time|type|update|user|value|version|view|with|word"
)

_RUNS = "length(regexp_replace(regexp_replace(regexp_replace(c.secret, '[A-Z]+', 'A'), '[a-z]+', 'a'), '[0-9]+', '0'))"
FEATURES = {
    "length": "length(c.secret)",
    "changes": f"{_RUNS} / length(c.secret)",
    "digits": "length(regexp_replace(c.secret, '[^0-9]+', '')) / length(c.secret)",
    "variety": "size(array_distinct(split(c.secret, ''))) / length(c.secret)",
    "hexadecimal": "if(c.secret rlike '^[0-9a-f]+$', 1, 0)",
    "common_words": f"1 - length(regexp_replace(lower(c.secret), '{COMMON_WORDS}', '')) / length(c.secret)",
    "sample_path": f"if(coalesce(lower(c.path), '') rlike '{SAMPLE_PATHS}', 1, 0)",
    "credential_before": f"if(lower(c.before) rlike '{CREDENTIAL_WORDS}', 1, 0)",
    "other_before": f"if(lower(c.before) rlike '{OTHER_WORDS}', 1, 0)",
    "assigned": """if(c.before rlike '[=:] *["\\']?$', 1, 0)""",
}

TREES = 20
DEPTH = 5

# Labelled findings that the forest learns from, half of each kind at most.
MAX_TRAINING_ROWS = 20_000


def _candidates(path_column: str | None) -> Column:
    """Distinct candidates of ``text`` with their first position and neighbourhood."""
    path = f"`{path_column}`" if path_column else "cast(null as string)"
    return F.expr(
        f"transform(transform(array_distinct(regexp_extract_all(text, r'{CANDIDATE}', 0)), "
        f"s -> struct(s as secret, locate(s, text) as start)), "
        f"s -> struct(s.secret, s.start - 1 as start, "
        f"substring(text, greatest(1, s.start - {CONTEXT_CHARS}), s.start - greatest(1, s.start - {CONTEXT_CHARS})) as before, "
        f"{path} as path))"
    )


def find_candidates(docs: DataFrame, path_column: str | None = "source") -> DataFrame:
    """``doc_id, secret, start, before, path`` for every distinct candidate of a text."""
    columns = ["doc_id", "text", *([path_column] if path_column else [])]
    return docs.select(*columns).select("doc_id", F.inline(_candidates(path_column)))


def label_by_context(candidates: DataFrame) -> DataFrame:
    """Those that state their kind, with ``label`` 1 for credentials.

    A credential is assigned to a name that says so. Others follow a word for
    checksums and identifiers, or are numbers.
    """
    c = F.struct("secret", "before", "path").alias("c")
    said = F.expr(f"{FEATURES['credential_before']} = 1 and {FEATURES['assigned']} = 1")
    other = F.expr(f"{FEATURES['credential_before']} = 0 and ({FEATURES['other_before']} = 1 or c.secret rlike '^[0-9-]+$')")
    return (
        candidates.select("*", c)
        .withColumn("label", F.when(said, 1.0).when(other, 0.0))
        .where("label is not null").drop("c")
    )


def fit_forest(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> str:
    """SQL expression for the share of trees that call a candidate a credential.

    ``labelled`` has ``secret, before, path, label``; at most ``max_rows`` of
    them are used, chosen by hash. The expression reads an array ``f`` of the
    features. Without both kinds of labels there is nothing to tell apart, and
    every candidate gets the only label there is, or 1.
    """
    features = F.array(*[F.expr(f).cast("double") for f in FEATURES.values()])
    rows = labelled.select("secret", "before", "path", "label").distinct()
    some = [
        rows.where(F.col("label") == kind).orderBy(F.xxhash64("secret", "before"), "secret", "before", "path").limit(max_rows // 2)
        for kind in (0.0, 1.0)
    ]
    training = stored(
        some[0].unionByName(some[1]).select(F.struct("secret", "before", "path").alias("c"), "label")
        .select(array_to_vector(features).alias("features"), "label"),
        "labelled-findings",
    )
    kinds = [r["label"] for r in training.select("label").distinct().collect()]
    if len(kinds) < 2:
        return f"{kinds[0] if kinds else 1.0}D"
    model = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="sqrt", seed=1).fit(training)
    return "(" + " + ".join(tree_sql(tree, "f") for _, tree in read_trees(model)) + f") / {TREES}"


def _scored(candidates: str, forest: str) -> str:
    features = ", ".join(f"cast({f} as double)" for f in FEATURES.values())
    return (
        f"transform(transform({candidates}, c -> struct(c, array({features}) as f)), "
        f"x -> struct(x.c.secret, x.c.start, element_at(transform(array(x.f), f -> {forest}), 1) as probability))"
    )


def scan_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, path_column: str | None = "source", threshold: float = 0.5
) -> DataFrame:
    """Credentials as ``doc_id, secret, start, probability``.

    ``start`` is the character position of the first occurrence; a string that
    a text repeats is one finding. ``labelled`` are reviewed findings for
    ``fit_forest``, by default those that ``label_by_context`` finds in the
    same texts. Null, empty and clean texts have no rows, repeated input rows
    are each reported. ``path_column`` names the column with the document's
    path or source, if any.
    """
    found = stored(find_candidates(docs, path_column), "secret-candidates")
    forest = fit_forest(label_by_context(found) if labelled is None else labelled)
    one = F.expr(_scored("array(struct(secret, start, before, path))", forest))
    return found.select("doc_id", F.inline(one)).where(F.col("probability") >= threshold)


def redact_secrets(
    docs: DataFrame, labelled: DataFrame | None = None, path_column: str | None = "source",
    threshold: float = 0.5, mark: str = "[secret]",
) -> DataFrame:
    """``docs`` with every credential in ``text`` replaced by ``mark``.

    Other columns and texts without credentials stay as they are.
    """
    if labelled is None:
        labelled = label_by_context(find_candidates(docs, path_column))
    forest = fit_forest(labelled)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    # The names below could clash with columns of the input, so it travels as a whole.
    path = F.col(f"`{path_column}`") if path_column else F.lit(None).cast("string")
    rows = docs.select(F.struct(*columns).alias("row"), F.col("text"), path.alias("path"))
    candidates = rows.select("row", "text", _candidates("path").alias("candidates"))
    secrets = candidates.select(
        "row", "text", F.expr(f"filter({_scored('candidates', forest)}, x -> x.probability >= {threshold})").alias("secrets")
    )
    # Longer ones first, as one may be part of another.
    clean = F.expr(
        "aggregate(reverse(array_sort(transform(secrets, x -> struct(length(x.secret) as size, x.secret)))), text, "
        f"(t, x) -> replace(t, x.secret, '{mark}'))"
    )
    return secrets.select(F.col("row").withField("text", clean).alias("row")).select("row.*")
