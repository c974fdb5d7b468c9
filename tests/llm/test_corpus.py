"""Corpus operators against plain Python versions, round trips and held-out
texts. All texts, addresses and credentials here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from decanter.llm import bpe, decontamination, languages, licenses, near_duplicates, personal_data
from decanter.llm import quality_outliers, secrets, token_files, url_rules
from decanter.llm.shingles import shingle_set
from decanter.llm.wavelet import WaveletMatrix

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PIECES = ["a", "B", "é", "'s", "  ", " ", "\n", "\x1c", "\x85", " ", "1", ".", ",", "!", "<|endoftext|>", "\t", "漢字", "́", "İ"]


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(["ka", "lo", "mi", "ter", "un", "sa"], k=rng.randint(1, 4))) for _ in range(words)]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, empty and long texts, repeated rows and ids, and a clashing column."""
    long = " ".join(prose(1, 30_000))
    rows = [(1, None, None, None, None), (None, "no id at all", "en", "s", 1), (2, "", "en", "s", 0), (3, " \n\t ", "en", None, 3),
            (4, long, "en", "s", len(long)), (4, long, "en", "s", len(long)), (5, "one", None, "s", 3), (5, "two", "en", "s", 3)]
    return spark.createDataFrame(rows, DOCS).withColumn("node", F.lit(1)).withColumn("kept", F.lit("x"))


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_odd_rows_have_defined_results(spark, odd):
    path = tokenizer_path("byte_bpe_50k.json")
    n = odd.count()
    for docs in (odd, odd.limit(0)):
        n = docs.count()
        assert bpe.decode_documents(bpe.encode_documents(docs, path), path).count() == n
        assert quality_outliers.judge_quality(docs).count() == n
        assert personal_data.find_personal_data(docs, personal_data.fit_scorer(docs)).count() == n
        assert languages.detect_languages(docs, languages.fit_languages(docs)).count() == n
        assert near_duplicates.near_duplicate_groups(docs).count() == n
        assert secrets.scan_secrets(docs).count() == licenses.find_licenses(docs).count() == 0
        assert secrets.redact_secrets(docs).columns == docs.columns
        bench = docs.select(F.col("doc_id").alias("item_id"), "text").where("doc_id < 4")
        assert decontamination.find_benchmark_copies(docs, bench).count() == 0


def test_token_ids_equal_the_tokenizers(spark):
    rng = random.Random(3)
    rows = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(500)]
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    for r in bpe.decode_documents(bpe.encode_documents(texts(spark, rows), path, block_words=300), path).collect():
        ids = plain.encode(rows[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.text == plain.decode(ids, skip_special_tokens=False)


def test_token_files_give_back_every_id(spark, scratch):
    rng = random.Random(4)
    rows = ["".join(rng.choices(PIECES, k=rng.randint(0, 30))) for _ in range(400)]
    path, files = tokenizer_path("word_bpe_49k.json"), os.path.join(scratch, "tokens")
    token_files.write_token_files(texts(spark, rows).repartition(5), files, path, 2, shard_tokens=500)
    plain, start = Tokenizer.from_file(path), 0
    want = [plain.encode(t, add_special_tokens=False).ids + [2] for t in rows]
    for r, ids in zip(token_files.read_token_files(spark, files).orderBy("doc_id").collect(), want):
        assert (np.frombuffer(r.ids, "<u4").tolist(), r.start) == (ids, start)
        start += len(ids)
    counts = {r.doc_id: r.occurrences for r in token_files.count_token(spark, files, want[7][0]).collect()}
    assert counts == {i: ids.count(want[7][0]) for i, ids in enumerate(want) if want[7][0] in ids}
    assert token_files.read_token(spark, files, 7, 0).first().token_id == want[7][0]


def test_special_tokens_in_other_letter_cases_are_plain_text(spark, odd, scratch):
    path = tokenizer_path("word_bpe_49k.json")
    rows = ["a <|ENDOFTEXT|> b", "<|EndOfText|>", "x<|endoftext|>Y", "<|STARTOFTEXT|> <|startoftext|>", "", "same words", "same words"]
    docs = texts(spark, rows).unionByName(spark.createDataFrame([(7, None), (8, "long words " * 40_000)], "doc_id long, text string"))
    token_files.write_token_files(docs, os.path.join(scratch, "cases"), path, 2)
    found = token_files.with_checksum(token_files.read_token_files(spark, os.path.join(scratch, "cases"))).collect()
    start = 0
    for r, text in zip(sorted(found, key=lambda r: r.doc_id), [*rows, "", "long words " * 40_000], strict=True):
        ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_token_files(docs.limit(0), os.path.join(scratch, "none"), path, 2)
    assert token_files.read_token_files(spark, os.path.join(scratch, "none")).count() == 0


def test_words_encoded_together_have_their_own_ids():
    # Made-up words: letters of several scripts, some of which lower-casing or composing turns into more or fewer.
    words = ["plain", "stop.", "it's.", "x1", "İstanbul", "e\u0301a", "ﬁ", "ß,", "漢字.", "가", "ʰ", "٣", "ⅷ", "😀", "!!"]
    definition = bpe.read_definition(tokenizer_path("word_bpe_49k.json"))
    encode, tokenizer = token_files.TextEncoder(definition), bpe.load_tokenizer(definition)
    texts = [" ".join(words), *words, " ".join(reversed(words)), "", "\n"]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert list(ids) == tokenizer.encode(text, add_special_tokens=False).ids


def test_wavelet_matrix_answers_like_the_sequence():
    values = np.random.default_rng(5).integers(0, 40, 3000)
    matrix = WaveletMatrix.build(values)
    assert (matrix.values() == values).all()
    assert [matrix.access(i) for i in range(0, 3000, 97)] == values[::97].tolist()
    assert matrix.find(7) == np.flatnonzero(values == 7).tolist()
    assert matrix.count(7, 100, 2000) == (values[100:2000] == 7).sum()


def test_word_statistics_equal_plain_counts(spark):
    rng = random.Random(6)
    rows = ["".join(rng.choices(["a ", "b ", "c\n", "#", "$ ", "\n", " ", "d\t"], k=rng.randint(0, 60))) for _ in range(300)]
    for r in quality_outliers.word_statistics(texts(spark, rows)).collect():
        text = rows[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == \
            (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered))


def test_outliers_go_and_clean_texts_stay(spark):
    clean = [" ".join(prose(i, 40 + i % 90)) for i in range(200)]
    junk = [re.sub(" ", "### ", t) for t in clean[:10]]
    docs = texts(spark, clean + junk).withColumn("lang", F.lit("xx")).withColumn("source", F.lit("s"))
    assert {r.doc_id for r in quality_outliers.judge_quality(docs).where("not kept").collect()} == set(range(200, 210))


def test_outliers_of_small_sources_and_languages_go(spark):
    clean = [" ".join(prose(i, 40 + i % 90)) for i in range(200)]
    junk = [re.sub(" ", "### ", t) for t in clean[:10]]
    docs = texts(spark, clean + junk).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 20))
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 10 == 3, "yy").otherwise("xx"))
    assert {r.doc_id for r in quality_outliers.judge_quality(docs).where("not kept").collect()} == set(range(200, 210))


@pytest.mark.parametrize("small_node", [64, 6])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, small_node):
    """With small nodes of six sets, families branch on several levels, and what is left meets in blocks."""
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", small_node)
    monkeypatch.setattr(near_duplicates, "BLOCK", small_node)
    rng = random.Random(8)
    rows = []
    for family in range(12):
        base = prose(family, 120)
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            rows.append(" ".join(copy))
    sets = [set(shingle_set(t).tolist()) for t in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.component_id, r.n_shingles) for r in near_duplicates.near_duplicate_groups(texts(spark, rows)).collect()}
    assert got == {i: (root[i], len(s)) for i, s in enumerate(sets)}


def test_sketches_are_looked_up_once(spark):
    """Members of large groups are in many nodes; no step may join all of them with the sketches again."""
    members = spark.createDataFrame([], "node long, id long, sketch binary, component long, size long")
    for step in (near_duplicates._branched, near_duplicates._exhaustive_pairs):
        assert "Join" not in step(members)._jdf.queryExecution().analyzed().toString()
    assert near_duplicates._pivot_pairs(members)._jdf.queryExecution().analyzed().toString().count("Join") == 1


def test_benchmark_copies_are_found_with_edits(spark):
    items = [" ".join(prose(100 + i, 30)) for i in range(20)]
    edited = items[3].split()
    edited[5], edited[17] = "other", "words"
    rows = [" ".join(prose(300 + i, 200)) for i in range(30)]
    rows[4] += " " + items[0].upper()
    rows[9] += " " + " ".join(edited) + " more"
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for block_chars in (10**6, 1500):
        found = decontamination.find_benchmark_copies(texts(spark, rows), bench, block_chars=block_chars).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(4, 0), (9, 3)}


def test_benchmark_copies_are_found_with_every_sixth_or_seventh_word_replaced(spark):
    items = [" ".join(prose(100 + i, 50)) for i in range(8)]
    rows = [" ".join(prose(300 + i, 100)) for i in range(20)]
    for i, item in enumerate(items):
        words = item.split()
        words[i % 5::6 + i % 2] = [f"edit{k}" for k in range(len(words[i % 5::6 + i % 2]))]
        rows[i] += " " + " ".join(words)
    rows[15] += " " + items[0]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_benchmark_copies(texts(spark, rows), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [*((i, i) for i in range(8)), (15, 0)]


def test_secrets_are_told_from_checksums_and_redacted(spark):
    key = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(120)]
    rows = [f'see token = "{k}" here' if i % 2 else f"in commit {k} we did" for i, k in enumerate(key)]
    docs = texts(spark, rows).withColumn("source", F.lit("s"))
    assert {r.secret for r in secrets.scan_secrets(docs).collect()} == set(key[1::2])
    clean = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert clean == {i: r.replace(key[i], "[secret]") if i % 2 else r for i, r in enumerate(rows)}


def test_strict_personal_data_equals_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    rng = random.Random(9)
    parts = ["a", "b.", "@", "c@d.e", "1", "300", ".", "-", " ", "+1", "(", "4111111111111111", "+49 30 123456", "%", "é", "1.2.3.4"]
    for _ in range(3000):
        text, want = "".join(rng.choices(parts, k=rng.randint(1, 14))), []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1])) % 10 == 0
                if (True, all(int(p or 0) <= 255 for p in re.findall("[0-9]+", m[0])), 14 <= len(digits) <= 19 and luhn,
                        10 <= len(digits) <= 15)[kind]:
                    want.append((m.start(), kind, m.end()))
        spans = personal_data.find_spans(text, None)
        assert [(s.start, s.kind, s.end) for s in spans] == sorted(want), text
    assert personal_data.redact("to a@b.cd now", personal_data.find_spans("to a@b.cd now", None)) == "to [email] now"


def test_personal_data_is_learned_from_few_and_from_often_repeated_candidates(spark):
    good, bad = "4111 1111 1111 1111", "4111 1111 1111 1112"  # a card number for tests and one with a wrong digit
    few = [f"we wrote {n} there{'.' * i}" for i in range(8) for n in (good, bad)]
    many = [f"mail to a@b.cd {'and ' * (i % 7)}or +49 30 12 now" for i in range(3000)]
    for rows, size in ((few, 20_000), (few + many, 60)):
        scorer = personal_data.fit_scorer(texts(spark, rows), size)
        found = [personal_data.find_spans(f"we wrote {n.replace(' ', '.')} there", scorer) for n in (good, bad)]
        assert [[(s.start, s.end, s.base) for s in spans] for spans in found] == [[(9, 28, False)], []]


def test_personal_data_is_learned_from_all_candidates(spark, monkeypatch):
    learned = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, training):
            learned.append(training.groupBy("label").agg(F.count("*"), F.sum("weight")).orderBy("label").collect())
            return super().fit(training)

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    # Made up: 15,000 addresses of different lengths and digits, and as many numbers too short for a phone.
    rows = [f"{'a' * (i % 1500 + 1)}{'1' * (i // 1500)}@b.cd {'(' * (i % 1500)}+1{'-' * (i % 1500 + 1)}{'2' * (i // 1500 % 8 + 1)}" for i in range(15_000)]
    counts = texts(spark, rows).select("text").mapInArrow(personal_data._training_rows, "values array<double>, label double")
    distinct = {r.label: r["count"] for r in counts.distinct().groupBy("label").count().collect()}
    assert min(distinct.values()) > 10_000
    personal_data.fit_scorer(texts(spark, rows))
    once = counts.groupBy("values", "label").count()
    held = personal_data._held_back(once, 7).groupBy("label").agg(F.sum("count"), F.sum("held")).collect()
    assert all(h == (n + 2) // 4 for _, n, h in held)
    (negative, positive), = learned
    assert all(0.74 * distinct[r[0]] < r[1] <= distinct[r[0]] for r in (negative, positive))
    assert abs(negative[2] - positive[2]) < 1


def test_url_rules_equal_a_plain_search(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x/", "block"), ("a.b.com", "/x/", "allow"), ("net", "/", "block"), ("b.com", "/x/y", "allow")]
    rng = random.Random(10)
    urls = [None, "", "b.com/x/"] + ["http://" + ".".join(rng.choices(["a", "B", "c"], k=rng.randint(0, 3)) + [rng.choice(["com", "net", "org"])])
                                     + rng.choice(["", "/", "/x/", "/x/y", "?q=/x/"]) for _ in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect():
        fits = [(len(h + p), len(h), h + p, a) for h, p, a in rules if f".{r.host}".endswith(f".{h}") and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[2:] if fits else (None, "allow")), urls[r.page_id]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet")).where("n_chars > 100")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = languages.detect_languages(docs.where(held_out), languages.fit_languages(docs.where(~held_out)))
    right = found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_languages_are_learned_where_most_rows_are_copies(spark):
    rows = [("xx", "one and the same")] * 3000 + [(lang, " ".join(prose(i, 20))) for i in range(300) for lang in ("xx", "yy")]
    model = languages.fit_languages(spark.createDataFrame(rows, "lang string, text string"), 100)
    assert model.languages == ["xx", "yy"]
    assert len(model.landmarks) == 2 * languages.LANDMARKS_PER_LANGUAGE


def test_licences_follow_ordered_rules(spark):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this.\n\nThe above copyright notice and "
           "this permission notice shall be included in all copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND.")
    rows = [mit, "Released under the MIT License.", "Licensed under CC BY-NC 4.0.\nMore.", "nothing here", "a licence of some kind"]
    got = {(r.doc_id, r.license) for r in licenses.find_licenses(texts(spark, rows)).collect()}
    assert got == {(0, "MIT"), (1, "MIT"), (2, "CC-BY-NC-4.0")}


MIT_TEXT = """MIT License

Copyright (c) 2020 Someone. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in it.

The above copyright notice and this permission notice shall be included in all copies of the software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
BSD_TEXT = """Copyright (c) 2020, Someone
All rights reserved.

Redistribution and use in source and binary forms, with or without modification, are permitted:

1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
3. Neither the name of the holder may be used to endorse or promote products.

THIS SOFTWARE IS PROVIDED BY THE HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED."""
GPL_TEXT = """GNU GENERAL PUBLIC LICENSE
Version 3, 29 June 2007

The GNU General Public License is free. Use with the GNU Affero General Public License.
Else use the GNU Lesser General Public License."""


@pytest.mark.parametrize("text,licences", [
    (MIT_TEXT, {"MIT"}), (BSD_TEXT, {"BSD-3-Clause"}), (GPL_TEXT, {"GPL-3.0"}), ("MIT License", {"MIT"}),
    ("# SPDX-License-Identifier: MIT\nimport os", {"MIT"}),
    ("/* SPDX-License-Identifier: (GPL-2.0-only OR BSD-3-Clause OR MIT) */ int x;", {"GPL-2.0", "BSD-3-Clause", "MIT"}),
    ("SPDX-License-Identifier: LGPL-2.1-or-later.", {"LGPL"}), ("Apache License, Version 2.0", {"Apache-2.0"}),
    ("This is not licensed under the GNU General Public License.", set()), ("Acme 2020. All rights reserved.", {"Proprietary"}),
])
def test_whole_licences_titles_and_tags_give_one_licence_each(spark, text, licences):
    assert sorted(r.license for r in licenses.find_licenses(texts(spark, [text])).collect()) == sorted(licences)
