"""Every corpus operator on small made-up rows: planted cases, odd rows, and no rows at all."""

from __future__ import annotations

import re
import textwrap

import numpy as np
import pytest

from reelrank.llm.decontamination import benchmark_overlap
from reelrank.llm.licenses import find_licenses
from reelrank.llm.mixing import mix_sources
from reelrank.llm.near_duplicates import dart_signatures, near_duplicate_classes, similar_texts
from reelrank.llm.personal_data import find_personal_data, mask_personal_data, personal_data_spans
from reelrank.llm.quality_model import score_quality
from reelrank.llm.quality_rules import judge_quality
from reelrank.llm.repeated_passages import remove_repeated_passages
from reelrank.llm.tokens import mix
from reelrank.llm.toxicity import isotonic, score_toxicity
from reelrank.llm.url_filter import judge_urls

PROSE = " ".join(f"word{i} and thing{i * 7 % 101}." for i in range(120))
NEAR = PROSE.replace("word60 ", "changed ")
OTHER = " ".join(f"other{i} but item{i * 5 % 97}." for i in range(120))

#: Made up for these tests: copies, a near copy, null, blank and very long texts, and column names that operators use themselves.
DOCS = [
    (1, PROSE, "a"), (2, PROSE, "a"), (3, NEAR, "b"), (4, OTHER, None), (5, None, "b"), (6, "", "b"), (7, " \n ", None),
    (8, "Released under the MIT License.\nshort", "c"), (9, " ".join(f"long{i}" for i in range(30_000)), "c"), (10, "héé " * 40, "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*d, 0, "x") for d in DOCS], "doc_id long, text string, source string, size int, doc string").cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (4, 1, 1), (10, 0, 0), (None, 1, 1), (77, None, None)], "doc_id long, quality int, toxic int")


def test_near_copies_share_a_class(docs):
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {i: 1 if i in (1, 2, 3) else i for i in range(1, 11)}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_a_lone_link_in_a_large_family_is_found(spark):
    # Made up for this test: texts around one template with three of 201 passages, no two of which any two texts share, but for one pair.
    def text(*passages):
        frame = [" ".join(f"t{n}x{i}" for i in range(15)) for n in range(4)]
        return " ".join(x for n, f in enumerate(frame) for x in (f, *(f"p{n}x{k} q{n}x{k}" for k in passages[n : n + 1])))

    rows = [(i * 67 + j, text(i, j, (i + j) % 67)) for i in range(67) for j in range(67)]
    rows += [(4724, text(*divmod(1166, 67))), (9999, "alone")]
    texts = spark.createDataFrame(rows, "doc long, text string").repartition(4)
    found = similar_texts(texts, texts.selectExpr("doc", "0L as band")).collect()
    assert [tuple(r) for r in found] == [(1166, 4724)]


def test_signatures_agree_as_often_as_weighted_sets_overlap():
    element = mix(np.arange(400, dtype=np.uint64))
    weight = np.concatenate([np.full(300, 1.5), np.full(300, 1.0)])
    doc = np.repeat([0, 1], 300)
    a, b = dart_signatures(np.concatenate([element[:300], element[100:]]), weight, doc, 2, 4000)
    assert abs((a == b).mean() - 200 / (300 * 1.5 + 100)) < 0.03


def test_benchmark_passages_are_found(spark, docs):
    passage = " ".join(PROSE.split()[20:32]).upper()
    items = spark.createDataFrame([("q1", passage), ("q2", "short"), ("q3", None), (None, "héé")], "item_id string, text string")
    found = {r.doc_id: r for r in benchmark_overlap(docs, items).collect()}
    assert [found[1].n_hit, found[1]["items"]] == [12, ["q1"]] and found[4].n_hit == 0
    assert found[8]["items"] == ["q2"] and (found[10].n_hit, found[10]["items"]) == (40, [])
    assert (found[5].n_words, found[7].n_hit) == (0, 0)
    assert benchmark_overlap(docs, items.limit(0)).where("n_hit > 0").isEmpty() and benchmark_overlap(docs.limit(0), items).isEmpty()


def test_personal_data(docs):
    # Addresses and numbers made up for this test.
    text = "é mail a.b@c-d.org, call +1 (555) 010-9999 from 10.0.0.256 or 10.0.0.25; password=hunter22 card 4111 1111 1111 1111"
    kinds = [(kind, text[a:b]) for kind, a, b in find_personal_data(text)]
    assert kinds == [
        ("email", "a.b@c-d.org"), ("phone", "+1 (555) 010-9999"), ("ip", "10.0.0.25"), ("secret", "hunter22"), ("card", "4111 1111 1111 1111"),
    ]
    assert mask_personal_data("x a@b.cd y") == "x [EMAIL] y" and mask_personal_data(None) is None
    assert find_personal_data("1" * 200_000 + "." * 200_000 + "@" * 1000) == []
    assert personal_data_spans(docs).where("size(spans) = 0").count() == 10


def test_mix_meets_targets_and_repeats(docs):
    mix_ = mix_sources(docs)
    rows = sorted(tuple(r) for r in mix_.collect())
    assert len(rows) == 10 and all(0 <= r[-1] <= 3 for r in rows) and rows == sorted(tuple(r) for r in mix_sources(docs).collect())
    targets = {r.source: r.target for r in mix_.collect()}
    sizes = {s: sum(len((t or "").split()) for _, t, x in DOCS if x == s) for s in ("a", "b", "c", None)}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values())) and all(targets[s] <= 3 * sizes[s] + 1e-6 for s in sizes)
    assert mix_sources(docs.limit(0)).isEmpty()


def test_small_sources_meet_targets_beside_a_large_one(spark):
    # Made up for this test: ten small sources with one very long text each, and one of more documents than a group of duels takes.
    rows = [(i, "a " * 10, "large") for i in range(5000)]
    rows += [(10_000 + 1000 * s + i, "a " * (600 if i == 0 else 10), f"small{s}") for s in range(10) for i in range(300)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = mixed.groupBy("source", "target").count().join(mixed.selectExpr("source", "copies * size as n").groupBy("source").sum("n"), "source")
    assert all(r.target - 10 <= r["sum(n)"] <= r.target + 1e-6 for r in taken.collect())


def test_quality_rules_count_exactly(docs):
    found = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert found[1].kept and found[4].kept and not found[5].kept and not found[10].kept
    assert (found[10].n_words, found[10].n_repeat_words, found[10].word_chars) == (40, 40, 120)
    assert found[9].n_words == 30_000 and found[9].n_repeat_words == 0
    assert judge_quality(docs.limit(0)).isEmpty()


def test_scores_cover_all_rows(docs, labels):
    for score in (score_quality, score_toxicity):
        assert score(docs, labels).where("score between 0 and 1").count() == 10
        assert score(docs, labels.limit(0)).count() == 10


def test_isotonic_levels_never_fall():
    x, y = np.array([0.0, 1, 2, 2, 3, 4]), np.array([0.0, 1, 0, 0, 1, 1])
    at, level = isotonic(x, y)
    assert (np.diff(at) >= 0).all() and (np.diff(level) >= 0).all() and level[-1] == 1


def test_repeated_bytes_go_from_later_documents(docs):
    found = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    size = len(PROSE)
    assert (found[1].n_removed, found[2].n_removed, found[2].n_spans, bytes(found[2].kept)) == (0, size, 1, b"")
    assert found[3].n_spans == 2 and found[10].n_removed == 0 and found[5].n_bytes == 0
    assert b"changed" in bytes(found[3].kept) and remove_repeated_passages(docs.limit(0)).isEmpty()


def test_repeated_bytes_equal_brute_force(spark):
    # Texts made up for this test: copies, shared passages, rows of one id with different texts, non-ASCII, runs of one letter.
    base = " ".join(f"word{i * i % 97}é" for i in range(60))
    texts = [(3, base), (1, base[:200]), (5, "x" + base[100:300] + "y"), (7, base), (7, "z" * 130), (8, "z" * 90), (8, base[50:99]), (9, "é" * 24), (9, None), (2, "q" * 50), (4, "q" * 49)]
    found = remove_repeated_passages(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    low = {}
    for doc, text in sorted((d, (t or "").encode()) for d, t in texts):
        for i in range(len(text) - 49):
            low.setdefault(text[i : i + 50], doc)
    expected = []
    for doc, text in texts:
        raw = (text or "").encode()
        gone = {j for i in range(len(raw) - 49) if low[raw[i : i + 50]] < doc for j in range(i, i + 50)}
        expected.append((doc, len(raw), len(gone), len([j for j in gone if j - 1 not in gone]), bytes(x for j, x in enumerate(raw) if j not in gone)))
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(expected)


def test_licences(docs):
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert found.pop(8) == ["MIT"] and not any(found.values())


@pytest.mark.parametrize("width", [60, 10_000])
def test_standard_notices_are_found_wrapped_and_unwrapped(spark, width):
    notices = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "GPL-3.0": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, ...",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    }
    rows = [(name, "Some words.\n" + "\n".join(f"# {line}" for line in textwrap.wrap(text, width))) for name, text in notices.items()]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.licenses for r in found} == {name: [name] for name in notices}


def test_short_notices_and_tags(spark):
    library = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published " \
        "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    notices = {
        "Licensed under the MIT License.": ["MIT"],
        "# Demo\n\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.": [],
        "# Demo\n\nThis project is licensed under the MIT License - see the LICENSE.md file for details.": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0\nint x;": ["Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0-or-later */": ["GPL-2.0"],
        library: ["LGPL-2.1"],
        library.replace("library", "program").replace("Lesser", "Affero").replace("2.1", "3"): ["AGPL-3.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
        "copyright notice and this permission notice appear in all copies.": ["ISC"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "Copyright (c) 2020, A. Holder\nAll rights reserved.\n\nRedistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met:": ["BSD"],
        "Copyright 2020 A. Holder.\nAll rights reserved.": ["proprietary"],
        "The park is open and the lake lies under ice.\nIt is not licensed under the MIT License.": [],
    }
    found = {r.doc_id: r.licenses for r in find_licenses(spark.createDataFrame([(t, t) for t in notices], "doc_id string, text string")).collect()}
    assert found == notices
    assert find_licenses(spark.createDataFrame([], "doc_id string, text string")).isEmpty()


def test_urls_of_unseen_sites(spark):
    # Site names made up for this test; none is in the table that the classifier learns from.
    unwanted = ["casino-win", "mega-slots", "buy-viagra-now", "hot-cams", "replica-bags", "spam-farm", "seo-backlinks", "xxx-tube", "fast-payday", "free-bets"]
    wanted = ["wooden-toys", "violin-lessons", "harbour-view", "quantum-notes", "solar-panels", "cadastre", "book-readers", "local-weather", "old-museum", "family-recipes"]
    urls = spark.createDataFrame([(f"{name}", f"https://{name}.example.org/en/77") for name in unwanted + wanted], "page_id string, url string")
    found = {r.page_id: r.verdict for r in judge_urls(urls).collect()}
    assert sum(found[x] == "block" for x in unwanted) >= 9 and sum(found[x] == "allow" for x in wanted) >= 9


def test_url_rules_and_classifier(spark):
    # URLs made up for this test.
    urls = {
        "http://WWW.Example.net/en/1?x": "example.net/en/", "http://a.net/": "net/", "http://a.net": None, "x.example.com/de/": None,
        "https://casino-win.example.com/en/5": None, "https://library.example.com/en/5": None, None: None, "": None,
    }
    found = {r.url: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).join(
        spark.createDataFrame(list(enumerate(urls)), "page_id int, url string"), "page_id").collect()}
    assert {u: r.rule for u, r in found.items()} == urls
    assert found["https://casino-win.example.com/en/5"].verdict == "block" and found["https://library.example.com/en/5"].verdict == "allow"
    assert re.fullmatch(r"www\.example\.net", found["http://WWW.Example.net/en/1?x"].host)
