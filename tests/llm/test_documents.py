"""Corpus operators on documents against brute force.  All texts are made up for the tests."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from perigee.llm.decontamination import contaminated, decontaminate
from perigee.llm.licenses import RULES, scan_licenses
from perigee.llm.line_dedup import deduplicate_lines
from perigee.llm.ngram_join import one_of_each, similar_groups
from perigee.llm.packing import bucket_lengths, pack
from perigee.llm.quality import keep_good
from perigee.llm.repeats import remove_repeats
from perigee.llm.sharding import hilbert_index, shard, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, name string, size string, rank string"


def words(seed, count):
    random.seed(seed)
    return [random.choice("amber brook cedar delta ember frost grove heron inlet jetty knoll larch".split()) + str(random.randrange(40)) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    base = words(1, 160)
    near = [[*base] for _ in range(12)]
    for i, copy in enumerate(near):
        for at in range(i % 4):
            copy[(i * 37 + at * 50) % 160] = f"edit{i}"
    other = words(2, 400)
    return {
        **{i: " ".join(copy) for i, copy in enumerate(near)},
        20: " ".join(other), 21: " ".join(other[:200]) + "\n" + " ".join(words(3, 90)), 22: "ab" * 300, 23: " ".join(base),
        24: None, 25: "", 26: " \n\t", 27: "one two", 28: "ONE two", 29: "é " * 150, 30: "one\nline\n" + " ".join(base[:30]) + "\nlast line",
    }


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, "s" if i % 3 else None, None, "n", "x", "r") for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_similar_groups_equal_pairwise_comparison(docs, texts):
    def grams(text):
        w = (text or "").lower().split()
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = {i: grams(t) for i, t in texts.items()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_groups(docs).distinct().collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in group if group[i] == i}


def test_one_row_of_each_group_stays(spark):
    text = " ".join(words(7, 60))
    rows = [(5, text), (5, text), (5, text + " more"), (5, "another text under the same number"), (9, text), (None, text), (6, None), (6, None), (7, "")]
    kept = one_of_each(spark.createDataFrame(rows, "doc_id long, text string").withColumn("_id", F.lit("clash"))).collect()
    near = [r for r in kept if (r.text or "").startswith(text)]
    assert [r.doc_id for r in near] == [5]
    assert sorted(map(str, (r.text for r in kept if r not in near))) == ["", "None", "None", "another text under the same number"]


def test_repeats_equal_bytewise_search(docs, texts):
    rows = [*texts.items(), (0, texts[0])]
    data = [(i, (t or "").encode()) for i, t in rows]
    seen = {}
    for _, b in data:
        for at in range(len(b) - 199):
            seen[b[at : at + 200]] = seen.get(b[at : at + 200], 0) + 1
    want = []
    for i, b in data:
        gone = {x for at in range(len(b) - 199) if seen[b[at : at + 200]] > 1 for x in range(at, at + 200)}
        want.append((i, hashlib.sha256(bytes(x for at, x in enumerate(b) if at not in gone)).hexdigest()))
    found = remove_repeats(docs).select("doc_id", F.sha2("kept", 256)).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_later_copies_of_line_runs_go(spark):
    run = "alpha beta gamma delta\nepsilon zeta eta theta\n\niota kappa lambda"
    rows = [(1, f"first words\n{run}\nend"), (2, f"{run}\nown end of this text"), (3, run), (4, "short line\nown"), (5, "short line"), (6, None), (7, ""), (7, "")]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    # The blank line between deleted ones goes with them.
    assert sorted((r.doc_id, r.text or "") for r in found.collect()) == [
        (1, f"first words\n{run}\nend"), (2, "own end of this text"), (4, "short line\nown"), (5, "short line"), (6, ""), (7, ""), (7, ""),
    ]


def test_short_lines_at_both_ends_of_a_repeat_go(spark):
    run = "Short start.\n" + " ".join(words(4, 30)) + "\nshort middle\n" + " ".join(words(5, 12)) + "\nShort\nend."
    rows = [(1, f"own first line\n{run}\nown last line"), (2, run), (3, f"other first line\n{run}\nother last line"), (4, "Short\nend.")]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 3: "other first line\nother last line", 4: "Short\nend."}


def test_deleted_lines_equal_a_search_for_all_repeated_runs(spark):
    random.seed(11)
    lines = ["red fox", "one two three four five", "Total            5", "a b c d e f g h i j k l", "old  oak", "six seven eight nine ten", ""]
    rows = [(i, "\n".join(random.choices(lines, k=random.randrange(1, 9)))) for i in range(60)]
    rows += [(70, "\n".join(["one more line of words"] * 4)), (71, "Total            5"), (72, "Total            5")]
    places = {}
    for i, text in rows:
        full = [(at, line.strip(" ")) for at, line in enumerate(text.split("\n")) if line.strip(" ")]
        for start in range(len(full)):
            for end in range(start + 1, len(full) + 1):
                run = tuple(line for _, line in full[start:end])
                if sum(len(line.split()) for line in run) >= 10:
                    places.setdefault(run, []).append((i, [at for at, _ in full[start:end]]))
    gone = set()
    for (first, stays), *later in places.values():
        # A copy may begin or end with blank lines between its own; those go with it.
        gone |= {(i, at) for i, run in later for at in range(run[0], run[-1] + 1) if i != first or at > stays[-1]}
    want = {i: "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) not in gone) for i, text in rows}
    touched = {i for i, _ in gone}
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {i: t for i, t in want.items() if i not in touched or t.strip()}
    assert want[70].count("\n") == 1 and want[72] == rows[-1][1]


def test_benchmark_items_are_found_with_other_values(spark):
    item = "A farmer named Tom packs 12 crates with 30 apples each and sells 5 crates before the market closes so how many are left"
    changed = item.replace("Tom", "Eve").replace("12", "15").replace("30", "44").replace("5 crates", "7 crates")
    rows = [(1, f"Some text. {changed} and more"), (2, item), (3, "A farmer packs crates with apples and sells them at the market"), (4, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (8, None), (7, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()} == {(1, 9), (2, 9)}
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == {3, 4, 5}


def test_benchmark_items_are_found_with_an_added_word_and_in_capitals(spark):
    item = "On the first day Tom and Eve and Max and Ida were asked to count the apples in the old garden behind the mill before it rained and then Tom and Eve and Max and Ida went home"
    rows = [(1, item.replace("the apples", "all the apples")), (2, item.upper()), (3, item.replace("Tom", "Ben")), (4, item[::-1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert {r.doc_id for r in contaminated(docs, benchmark).collect()} == {1, 2, 3}


def test_documents_without_id_or_spaces_are_judged_alike(spark):
    item = "First Tom gives 12 apples to Eve and then Eve gives 12 pears to Tom because Tom and Eve both like to share"
    mixed = "First Ann gives 31 apples to Bob and then Max gives 44 pears to Ida because Joe and Lea both like to share"
    unspaced = "\u5c0f\u660e\u4e70\u4e86\u82f9\u679c\u540e\u6765\u53c8\u9001\u7ed9\u670b\u53cb\u51e0\u4e2a"
    texts = [item, mixed, f"\u95ee{unspaced}\u3002", unspaced[::-1], None]
    docs = spark.createDataFrame([(i, t, "x", 0) for t in texts for i in (1, None)], "doc_id long, text string, _id string, version int")
    benchmark = spark.createDataFrame([(8, item), (9, unspaced)], "item_id long, text string")
    found = sorted((str(r.doc_id), r.item_id) for r in contaminated(docs, benchmark).collect())
    assert found == [("1", 8), ("1", 9), ("None", 8), ("None", 9)]
    kept = decontaminate(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), str(r.text)) for r in kept.collect()) == sorted((str(i), str(t)) for t in (mixed, unspaced[::-1], None) for i in (1, None))


def test_windows_common_to_all_items_add_no_pairs(spark):
    items = [(i, "Read the following question with care and answer it in one short sentence " + " ".join(words(100 + i, 30))) for i in range(40)]
    docs = [(i, text) for i, text in items[:5]] + [(50, "Read the following question with care and answer it in one short sentence"), (51, items[3][1] + " " + items[7][1])]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [*((i, i) for i in range(5)), (51, 3), (51, 7)]


def test_licences_need_their_sentences_in_order(spark):
    grant = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
    source = "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."
    rows = [(1, f"{grant}\n{source}"), (2, f"{source}\n{grant}"), (3, "Text.\nReleased under the MIT License."), (4, None), (5, "")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {1: ["BSD-2-Clause"], 2: [], 3: ["MIT"], 4: [], 5: []}


GNU = "This program is free software{0} you can redistribute it and/or modify\nit under the terms of the GNU {1}General Public License as published by\nthe Free Software Foundation{2}"
LATER = "either version {} of the License, or\n(at your option) any later version."
NOTICES = {
    "GPL-2.0-or-later": GNU.format(";", "", "; " + LATER.format("2")),
    "GPL-3.0-or-later": GNU.format(":", "", ", " + LATER.format("3")),
    "LGPL-2.0-or-later": GNU.format(";", "Library ", "; " + LATER.format("2")),
    "LGPL-2.1-or-later": GNU.format(";", "Lesser ", "; " + LATER.format("2.1")),
    "LGPL-3.0-or-later": GNU.format(":", "Lesser ", ", " + LATER.format("3")),
    "AGPL-3.0-or-later": GNU.format(":", "Affero ", ", " + LATER.format("3")),
    "GPL-2.0-only": GNU.format(";", "", "; version 2 of the License."),
    "GPL-3.0-only": GNU.format(":", "", ", version 3."),
    "LGPL-2.0-only": GNU.format(";", "Library ", "; version 2."),
    "LGPL-2.1-only": GNU.format(";", "Lesser ", "; version 2.1."),
    "LGPL-3.0-only": GNU.format(":", "Lesser ", ", version 3 of the License."),
    "AGPL-3.0-only": GNU.format(":", "Affero ", ", version 3."),
    "MPL-2.0": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "MIT": "This software is released under the MIT License.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.',
    "BSD-2-Clause": "This code is distributed under the 2-Clause BSD License.",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
        3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    **{f"CC-{short}-{n}.0": f"This work is licensed under a Creative Commons {name} {n}.0 {scope} License." for n, scope in ((4, "International"), (3, "Unported")) for short, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "EPL-1.0": "All rights to this program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution.",
    "EPL-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0\nwhich is available at https://www.eclipse.org/legal/epl-2.0/",
    "BSL-1.0": "// Distributed under the Boost Software License, Version 1.0.\n// (See accompanying file LICENSE_1_0.txt or copy at https://www.boost.org/LICENSE_1_0.txt)",
    "Zlib": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter it and redistribute it\nfreely, subject to the following restrictions:",
    "all-rights-reserved": "Copyright 2020 A. Writer, all rights reserved",
}


def test_every_licence_is_known_by_its_notice(spark):
    assert set(NOTICES) == {name for name, _ in RULES}
    rows = [(name, f"Some text.\n{notice}\nMore text.") for name, notice in NOTICES.items()]
    rows += [(f"{name} tag", f"// SPDX-License-Identifier: {name}\n") for name in NOTICES if name != "all-rights-reserved"]
    rows += [("none", "This text is not licensed under the MIT License. The GNU General Public License has a version 3.")]
    found = {r.doc_id: r.licenses for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {key: [] if key == "none" else [key.removesuffix(" tag")] for key, _ in rows}


def test_licences_are_stated_in_many_ways_and_denied_in_some(spark):
    texts = {
        "This project is MIT licensed.": ["MIT"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0-only"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999": ["LGPL-2.1-only"],
        "MIT License\n\nCopyright (c) 2020 A. Writer": ["MIT"],
        "Released under the GPLv3 or later.": ["GPL-3.0-or-later"],
        "Distributed under version 2 of the GNU General Public License.": ["GPL-2.0-only"],
        "This library is no longer licensed under the MIT License.": [],
        "It was never released under the GPL v2, but is now available under the ISC licence.": ["ISC"],
        "This code is not MIT licensed.": [],
        "Unlike the MIT License, ours asks for a fee.": [],
        "The students of MIT met under the bridge and read the Apache License.": [],
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.licenses for r in found} == texts


def test_packing_keeps_every_word_within_the_budget(docs, texts):
    found = pack(docs, max_length=100, buckets=3, budget=400).collect()
    assert sum(r.n_words for r in found) == sum(len((t or "").split()) for t in [*texts.values(), texts[0]])
    batches = {}
    for r in found:
        if r.n_words:
            assert r.n_words <= r.padded_length
            batches.setdefault((r.padded_length, r.batch), []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) * length <= 400 for (length, _), slots in batches.items())


def test_bucket_lengths_minimise_padding():
    assert bucket_lengths({1: 10, 2: 1, 9: 1, 10: 5}, 2) == [1, 10]
    assert bucket_lengths({}, 3) == []


def test_shards_are_gapless_and_even(docs):
    found = shard(docs, shards=5).collect()
    slots = [sorted(r.slot for r in found if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_hilbert_curve_moves_one_step_at_a_time():
    side = range(8)
    path = sorted(((x, y, z) for x in side for y in side for z in side), key=lambda cell: hilbert_index(cell, 3))
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_quality_is_learned(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet")
    held = F.col("doc_id") % 5 == 0
    judged = docs.join(labels, "doc_id").where(held)
    kept = {r.doc_id for r in keep_good(docs, labels.where(~held)).select("doc_id").collect()}
    rows = judged.select("doc_id", "quality").collect()
    assert sum((r.doc_id in kept) == bool(r.quality) for r in rows) >= 0.93 * len(rows)
    assert keep_good(docs, labels.limit(0)).count() == docs.count()


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (similar_groups(none), remove_repeats(none), deduplicate_lines(none), contaminated(none, benchmark), scan_licenses(none), pack(none), shard(none)):
        assert result.count() == 0


def test_sources_with_a_long_common_start_lie_apart(spark, tmp_path):
    rows = [(i, f"text {i}", "en", f"https://www.example.org/archive/part-{i % 16:02d}", i) for i in range(640)]
    table = spark.createDataFrame([*rows, (900, None, None, None, None)], "doc_id long, text string, lang string, source string, shard long")
    write_shards(table, f"{tmp_path}/shards", shards=4)
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted(tuple(r) for r in found.select("doc_id", "text", "shard").collect() if r.doc_id < 900) == [(i, t, i) for i, t, *_ in rows]
    sources = found.groupBy("shard_").agg(F.count_distinct("source").alias("n")).collect()
    assert len(sources) == 4 and all(r.n <= 8 for r in sources)
