"""Licences that documents state, recognised sentence by sentence.

A text is cut into sentences of plain lower-case words with one spelling for versions
and the like.  Each sentence is mapped to the identifiers of what it says: a known
sentence of a licence's own text, or that something is under a licence it names.  The
identifiers, in text order, are then matched against rules, each of which asks for
its own in a fixed order.  Other text may stand between.

A new licence needs a line in `NAMES`, or its sentences in `SENTENCES` and a line in `RULES`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.llm.common import table

# What a licence is called after "licensed under" or in a heading.
NAMES = {
    "MIT": ["MIT License", "Expat License", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "Apache-2.0": ["Apache License 2.0", "Apache Software License 2.0", "Apache 2.0", "Apache License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "BSL-1.0": ["Boost Software License 1.0", "Boost Software License", "BSL 1.0"],
    "Zlib": ["zlib License", "zlib/libpng License", "zlib"],
    "CC0-1.0": ["Creative Commons CC0", "CC0 1.0", "CC0"],
    "Unlicense": ["Unlicense"],
}
_GNU = {"GPL": ["General Public License", "GPL"], "AGPL": ["Affero General Public License", "AGPL"], "LGPL": ["Lesser General Public License", "Library General Public License", "LGPL"]}
for _family, _versions in {"GPL": ["2.0", "3.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["3.0"]}.items():
    for _version in _versions:
        _stated = [text for name in _GNU[_family] for text in (f"{name} {_version}", f"{name} license {_version}", f"{_version} of the {name}")]
        NAMES[f"{_family}-{_version}-only"] = _stated
        NAMES[f"{_family}-{_version}-or-later"] = [f"{text} or later" for text in _stated]
for _kind in ("Attribution", "Attribution-ShareAlike", "Attribution-NoDerivatives", "Attribution-NonCommercial", "Attribution-NonCommercial-ShareAlike", "Attribution-NonCommercial-NoDerivatives"):
    _short = _kind.replace("Attribution", "BY").replace("ShareAlike", "SA").replace("NoDerivatives", "ND").replace("NonCommercial", "NC")
    for _version in ("3.0", "4.0"):
        NAMES[f"CC-{_short}-{_version}"] = [f"Creative Commons {_kind} {_version}", f"CC {_kind} {_version}", f"Creative Commons {_short} {_version}", f"CC {_short} {_version}"]

# Sentences of the licences' own texts, or the part of them that never changes.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
    "mit-notice": "shall be included in all copies or substantial portions of the Software",
    "isc-grant": "for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "boost-grant": "to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "cc0-waiver": "waived all copyright and related or neighboring rights to",
    "cc0-dedication": "this work is dedicated to the public domain",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "reserved": "all rights reserved",
}

# The identifiers that each licence needs, in order.  A stated licence is its own identifier.
RULES = [
    *((name, [name]) for name in NAMES),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-names"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["boost-grant"]),
    ("CC0-1.0", ["cc0-waiver"]),
    ("CC0-1.0", ["cc0-dedication"]),
    ("Unlicense", ["unlicense"]),
    ("all-rights-reserved", ["reserved"]),
]

# Each known sentence or name holds one of these, so other texts need no search.
CUE = r"(?i)licen[sc]|reserved|redistribut|public\s+domain|cc0|cc.by|creative\s+commons|permission|copyright|gpl|apache|bsd|mpl"

# One spelling for what is written in several ways, applied in this order to lower-case text.
SPELLINGS = [
    (r"\n[\s#*/;%-]*\n|[.!?](?=\s|$)(?<!\bv\.)(?<!\bver\.)", "\n\n"),
    (r"(?:\b|(?<=gpl))v(?:er|ersion)?[.\s]*(?=\d)", " "),
    (r"(?:[^\p{L}\p{N}\n]|(?<!\n)\n(?!\n))+", " "),
    (r" *\n[ \n]*", "\n"),
    (r"\blicence", "license"),
    (r"(?<=\b\d) 0\b", ""),
    (r"\b(?:the|an?|gnu|either|as published by (?:the )?free software foundation) ", ""),
    (r"\bnon commercial", "noncommercial"),
    (r"\bshare alike", "sharealike"),
    (r"\b(?:noderivs|no derivatives|no derivs)", "noderivatives"),
    (r"(?<=\d)(?: of(?: [a-z]+){0,3} license)?(?: or)?(?: at your option)?(?: or)? (?:any later(?: version)?|later|newer)\b", " orlater"),
]

# How a sentence puts something under the licence that it names next, and how it denies that.
_UNDER = (
    r"(?:(?:licensed|released|distributed|available|published|provided|issued|shared|covered|offered|modify it|redistribute it) (?:under|by)"
    r"|subject to|under terms of|spdx license identifier)\b"
)
_NOT = r"\b(?:not|never|no longer|isn t|aren t|wasn t|cannot|unlike|instead of|rather than|formerly|previously)\b"


def _spelled(text: str) -> str:
    """A name or sentence of the lists above, in the spelling that texts are brought to."""
    text = text.lower()
    for pattern, other in SPELLINGS:
        text = re.sub(pattern.replace(r"[^\p{L}\p{N}\n]", r"[^\w\n]"), other, text)
    return text.strip()


_LICENSES = {_spelled(text): name for name, texts in NAMES.items() for text in texts}
# Longer names first, as some begin others.
_NAME = rf"(?:{'|'.join(sorted(_LICENSES, key=len, reverse=True))})\b(?! \d\b)"
_STATED = "|".join([
    # Under one licence or several.
    rf"^\+(?: [^ ]+){{0,4}}? {_NAME}(?:(?: [^ ]+){{0,2}}? (?:or|and)(?: [^ ]+){{0,3}}? {_NAME})*",
    # "MIT licensed", or the title of a licence with its date.
    rf"^(?!-).*\b{_NAME} (?:licensed\b|(?:\d+ )?[a-z]+ (?:19|20)\d\d\b)",
    # A heading that is nothing but a name.
    rf"^(?=.*license)(?:license )?{_NAME}(?: license)?$",
])


def _sentences(text: Column) -> Column:
    """The sentences of a text in plain words.  What follows "licensed under" starts with `+`, what is denied with `-`."""
    plain = F.lower(text)
    for pattern, other in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, other)
    for pattern, sign in ((rf"{_NOT}(?: [^ \n]+){{0,3}}? {_UNDER}", "-"), (rf"\b{_UNDER}", "+"), (_NOT, "-")):
        plain = F.regexp_replace(plain, pattern, f"\n{sign}")
    return F.transform(F.split(plain, "\n"), lambda sentence: F.trim(sentence))


def _identifiers(sentence: Column) -> Column:
    """What one sentence says: the licences it states and the known sentence it is."""
    names = F.create_map(*(F.lit(x) for pair in _LICENSES.items() for x in pair))
    stated = F.regexp_extract_all(F.regexp_substr(sentence, F.lit(_STATED)), F.lit(rf"\b{_NAME}"), F.lit(0))
    known = [F.when(F.contains(sentence, F.lit(_spelled(text))), F.lit(name)) for name, text in SENTENCES.items()]
    return F.concat(F.coalesce(F.transform(stated, lambda name: names[name]), F.array().cast("array<string>")), F.array_compact(F.array(*known)))


def _in_order(rule: list[str]) -> str:
    """Pattern of the rule's identifiers in a spaced list, with others between them or not."""
    return f" {' (?:.* )?'.join(map(re.escape, rule))} "


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted, distinct), sentences (identifiers in text order).

    Both lists are empty where nothing is known, also for null and empty texts.
    Where one rule's identifiers begin another's, the longer rule alone counts.
    Repeated rows each get their own row.  Very long texts are read whole, in one task each.
    """
    found = docs.select("doc_id", F.when(F.rlike("text", F.lit(CUE)), F.flatten(F.transform(_sentences(F.col("text")), _identifiers))).alias("sentences"))
    found = found.select("doc_id", F.coalesce("sentences", F.array().cast("array<string>")).alias("sentences"))
    text = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    matches = []
    for name, rule in RULES:
        if len(rule) == 1:
            met = F.array_contains("sentences", rule[0])
        else:
            met = F.rlike(text, F.lit(_in_order(rule)))
        for _, other in RULES:
            if len(other) > len(rule) and other[: len(rule)] == rule:
                met = met & ~F.rlike(text, F.lit(_in_order(other)))
        matches.append(F.when(met, F.lit(name)))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.array_compact(F.array(*matches)))).alias("licenses"), "sentences")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return scan_licenses(table(spark, folder, "documents"))
