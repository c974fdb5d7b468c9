"""Licences stated in texts, recognised sentence by sentence.

Each sentence is normalised and named if it is a known licence sentence. The
names in their order are then matched against ordered rules: full licences ask
for several sentences, titles, tags and short statements for one. A rule uses up
the sentences it explains, so a notice that belongs to a longer licence is not
counted twice.

Everything happens within a row, in SQL expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Names of known licence sentences, and the pattern of each once it is in lower
# case with single spaces. The first pattern that fits names the sentence.
SENTENCES = {
    "mit-grant": "permission is hereby granted, free of charge, to any person obtaining a copy",
    "mit-notice": "copyright notice and this permission notice (\\(.*\\) )?shall be included in all copies",
    "as-is-software": "the software is provided .?as is.?, without warranty of any kind",
    "isc-grant": "permission to use, copy, modify, and/or distribute this software for any purpose",
    "bsd-grant": "redistribution and use in source and binary forms, with or without modification, are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright",
    "bsd-names": "neither the name of .* may be used to endorse or promote products",
    "as-is-holders": "this software is provided by the .* .?as is.? and any express",
    "gpl-3.0-text": "gnu general public license version 3, 29 june 2007",
    "gpl-2.0-text": "gnu general public license version 2, june 1991",
    "agpl-3.0-text": "gnu affero general public license version 3, 19 november 2007",
    "lgpl-text": "gnu lesser general public license version (3, 29 june 2007|2\\.1, february 1999)",
    "apache-2.0": "apache licen[sc]e,? (version |v\\.? ?)?2(\\.0)?",
    "apache-2.0-copy": "you may obtain a copy of the license at",
    "agpl-3.0": "gnu affero general public license",
    "lgpl-any": "gnu (lesser|library) general public license",
    "gpl-3.0": "gnu general public license,? (as published .* )?(version|v\\.?) ?3",
    "gpl-2.0": "gnu general public license,? (as published .* )?(version|v\\.?) ?2",
    "gpl-any": "gnu general public license",
    "mpl-2.0": "mozilla public license,? (version|v\\.?) ?2",
    "cc-by-nc-nd-4.0": "(cc by-nc-nd|creative commons attribution-noncommercial-noderivatives) 4\\.0",
    "cc-by-nc-sa-4.0": "(cc by-nc-sa|creative commons attribution-noncommercial-sharealike) 4\\.0",
    "cc-by-nc-4.0": "(cc by-nc|creative commons attribution-noncommercial) 4\\.0",
    "cc-by-sa-4.0": "(cc by-sa|creative commons attribution-sharealike) 4\\.0",
    "cc-by-nd-4.0": "(cc by-nd|creative commons attribution-noderivatives) 4\\.0",
    "cc-by-4.0": "(cc by|creative commons attribution) 4\\.0",
    "cc0-1.0": "cc0 1\\.0|dedicated .* to the public domain",
    "mit": "(under|of) (the )?mit licen[sc]e|^(the )?mit licen[sc]e( \\(mit\\))?([.:]|$| copyright)",
    "bsd-3": "bsd[ -]3[ -]clause|(3|three)[ -]clause bsd",
    "bsd-2": "bsd[ -]2[ -]clause|(2|two)[ -]clause bsd",
    "bsd": "(under|of) (the|a) bsd(-style)? licen[sc]e",
    "reserved": "all rights reserved",
}

# Licences with sequences of sentence names, in the order in which they are
# tried. Other licence sentences may stand between those of a rule.
RULES = [
    ("MIT", ["mit-grant", "mit-notice", "as-is-software"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names", "as-is-holders"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is-holders"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0", ["gpl-3.0-text"]),
    ("GPL-2.0", ["gpl-2.0-text"]),
    ("AGPL-3.0", ["agpl-3.0-text"]),
    ("LGPL", ["lgpl-text"]),
    ("Apache-2.0", ["apache-2.0"]),
    ("AGPL-3.0", ["agpl-3.0"]),
    ("LGPL", ["lgpl-any"]),
    ("GPL-3.0", ["gpl-3.0"]),
    ("GPL-2.0", ["gpl-2.0"]),
    ("GPL", ["gpl-any"]),
    ("MPL-2.0", ["mpl-2.0"]),
    ("CC-BY-NC-ND-4.0", ["cc-by-nc-nd-4.0"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa-4.0"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4.0"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4.0"]),
    ("CC-BY-4.0", ["cc-by-4.0"]),
    ("CC0-1.0", ["cc0-1.0"]),
    ("MIT", ["mit"]),
    ("BSD-3-Clause", ["bsd-3"]),
    ("BSD-2-Clause", ["bsd-2"]),
    ("BSD", ["bsd"]),
    ("Proprietary", ["reserved"]),
]

# Sentences that say no more once a licence is known: reserved rights stand in
# most notices, and the texts of the GNU licences speak of each other.
_GNU = ["agpl-3.0", "lgpl-any", "gpl-3.0", "gpl-2.0", "gpl-any"]
EXPLAINED = {
    "gpl-3.0-text": _GNU, "gpl-2.0-text": _GNU, "agpl-3.0-text": _GNU, "lgpl-text": _GNU,
    "agpl-3.0": ["gpl-any"], "lgpl-any": ["gpl-any"], "gpl-3.0": ["gpl-any"], "gpl-2.0": ["gpl-any"],
}

# A licence tag, ``SPDX-License-Identifier: MIT OR Apache-2.0``, becomes one
# sentence ``spdx=...;`` for each of its identifiers. Those are the names of the
# licences above, with or without a version and "only" or "or later"; of more than
# ``MAX_TAG_CHOICES`` alternatives, the first ones count.
_TAGGED = list(dict.fromkeys(licence for licence, _ in RULES if licence != "Proprietary"))
SENTENCES = {
    f"spdx-{licence.lower()}": f"^spdx={licence.lower()}(-[0-9][0-9.]+)?(-only|-or-later|[+])?[.]?;" for licence in _TAGGED
} | SENTENCES
RULES = [(licence, [f"spdx-{licence.lower()}"]) for licence in _TAGGED] + RULES
MAX_TAG_CHOICES = 4

# A sentence that denies a licence states none.
_DENIED = r"\b(not|never|no longer|isn.t|aren.t) (\w+ )?(under|subject to|covered by)\b"

# What every known sentence contains; others are passed over.
_HINT = "licen[sc]e|spdx=|permission|copyright|warranty|as is|redistribution|endorse|cc by|cc0|creative commons|public domain|all rights|clause bsd|bsd.[23]"


def find_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``license`` and ``sentences`` for every licence that a text states.

    ``sentences`` are the names of all licence sentences of the text, in
    order. A licence stated twice in a text is one row, and sentences that fit
    no rule give a row with the licence ``unknown``. Null, empty and
    unlicensed texts have no rows; repeated input rows are each reported.
    """
    name = "if(s rlike r'" + _DENIED + "', null, " + reduce(
        lambda rest, item: f"if(s rlike r'{item[1]}', '{item[0]}', {rest})", reversed(SENTENCES.items()), "cast(null as string)"
    ) + ")"
    # Sentences end at a full stop, colon or semicolon before a space, and at
    # an empty line. Comment signs at the start of lines are dropped.
    plain = r"regexp_replace(regexp_replace(lower(text), '\\n[ \\t/*#;-]*(?=\\n)', '. '), '\\s+([/*#;]+\\s+)*', ' ')"
    plain = f"regexp_replace({plain}, 'spdx-license-identifier: *[(]?', '; spdx=')"
    for _ in range(MAX_TAG_CHOICES - 1):
        plain = f"regexp_replace({plain}, '(spdx=[a-z0-9.+-]+) (or|and) ', '$1; spdx=')"
    plain = f"regexp_replace({plain}, '(spdx=[a-z0-9.+-]+)', '$1; ')"
    sentences = (
        docs.select("doc_id", "text").where(F.col("text").rlike(f"(?i){_HINT}"))
        .select("doc_id", F.expr(f"filter(split({plain}, '(?<=[.:;]) '), s -> s rlike '{_HINT}')").alias("sentences"))
        .select("doc_id", F.expr(f"filter(transform(sentences, s -> {name}), n -> n is not null)").alias("sentences"))
        .where(F.size("sentences") > 0)
    )
    # Names are kept as "<a><b>"; what a rule explains is taken out.
    matched = sentences.select(
        "doc_id", "sentences", F.expr("struct(concat('<', array_join(sentences, '><'), '>') as rest, cast(array() as array<string>) as found)").alias("state")
    )
    rules = ", ".join(
        "struct('{}' as license, r'{}' as pattern, '{}' as others, r'<({})>' as explained)".format(
            licence,
            "(.*?)".join(f"<{n}>".replace(".", "[.]") for n in names),
            "".join(f"${i}" for i in range(1, len(names))),
            "|".join(["reserved", *EXPLAINED.get(names[0], [])]).replace(".", "[.]"),
        )
        for licence, names in RULES
    )
    return matched.select(
        "doc_id", "sentences",
        F.expr(
            f"aggregate(array({rules}), state, (a, r) -> if(a.rest rlike r.pattern, "
            "struct(regexp_replace(regexp_replace(a.rest, r.pattern, r.others), r.explained, '') as rest, array_append(a.found, r.license) as found), a))"
        ).alias("state"),
    ).select(
        "doc_id",
        F.explode(F.expr("if(size(state.found) = 0, array('unknown'), array_distinct(state.found))")).alias("license"),
        "sentences",
    )
