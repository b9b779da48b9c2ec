"""Quality rules, secrets, licences and search against plain versions of the same rules."""

import random
import re

import numpy as np

from ripple.llm.licences import RULES, recognise
from ripple.llm.quality import judge
from ripple.llm.search import top_products
from ripple.llm.secrets import findings, scan

from .rows import documents, odd_documents, words


def test_counts_of_words_lines_and_windows(spark):
    pick = random.Random(1)
    texts = [" ".join(pick.choices(["a", "b", "c", "the", "of|", "x#", "\n", "\t"], k=pick.randrange(60))) for _ in range(200)]
    for r in judge(documents(spark, texts), ["doc_id", "text"]).collect():
        found = r.row.text.split()
        windows = list(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in r.row.text.split("\n") if x.strip()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(repeated))
        assert (r.n_symbols, r.n_lines, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", r.row.text)), len(lines), len(lines) - len(set(lines)))


def test_quality_verdicts(spark):
    good = " ".join(f"the {w} of" for w in words(1, 60).split())
    texts = [good, "too short", good.replace(" of", " ###"), " ".join(f"word{i}" for i in range(200)), None]
    assert [r.failed for r in judge(documents(spark, texts), ["doc_id"]).orderBy("row.doc_id").collect()] == [
        [], ["words", "stop words"], ["symbols"], ["stop words"], ["words", "word length", "stop words"]]


def test_secrets_and_ledger(spark):
    """All credentials here are made up for the test."""
    key = "AKIA" + "X7" * 9
    texts = ["🎉 password = hunter22 and " + "ab12" * 7, f"id {key}, token: short, TOKEN:'longer-one'", "nothing", None, "secret=token : abcdefg"]
    docs = documents(spark, texts)
    ledger = scan(docs).cache()
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in findings(docs, ledger).collect()}
    assert spans == {
        0: [("assign", 2, 21), ("hex", 26, 54)], 1: [("access", 3, 25), ("assign", 41, 58)], 2: [], 3: [], 4: []}

    more = documents(spark, ["nothing", "new secret: abcdef1"])
    assert [[tuple(s)[:3] for s in r.spans] for r in scan(more, ledger).collect()] == [[("assign", 4, 19)]]
    assert scan(docs, ledger).count() == 0


GNU = "This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU General Public License"
FSF = "as published by\n * the Free Software Foundation"
LATER = "of the License, or\n * (at your option) any later version."
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NOTICES = [
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal in the Software
without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""),
    ("MIT", "Licensed under the MIT License."),
    ("GPL-2.0-or-later", f"{GNU} {FSF}; either version 2 {LATER}"),
    ("GPL-3.0-or-later", f"{GNU} {FSF}, either version 3 {LATER}"),
    ("GPL-2.0-or-later", f"{GNU} {FSF}; version 2 {LATER}"),
    ("GPL-3.0-or-later", f"{GNU} {FSF}, version 3 {LATER}"),
    ("GPL-2.0-or-later", f"{GNU} version 2 {FSF}, or (at your option) any later version."),
    ("GPL-3.0-or-later", f"{GNU} version 3 {FSF}, or (at your option) any later version."),
    ("GPL-2.0-only", f"{GNU} version 2 {FSF}."),
    ("GPL-3.0-only", f"{GNU} version 3 {FSF}."),
    ("GPL-2.0-only", f"{GNU} {FSF}; version 2."),
    ("GPL-3.0-only", f"{GNU} {FSF}, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("CC-BY-4.0", "This work is licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("Public-Domain", "This is free and unencumbered software released into the public domain."),
]


def test_every_licence_is_recognised_by_its_standard_notice(spark):
    found = recognise(documents(spark, [text for _, text in NOTICES]), ["doc_id"]).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [[name] for name, _ in NOTICES]
    assert sorted(name for name, _ in NOTICES) == sorted(name for name, _ in RULES)


def test_licences(spark):
    texts = [
        "Some text |\nReleased under the MIT License.\nMore",
        "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted: Redistributions of source code must retain the above copyright notice; "
        "Redistributions in binary form must reproduce the above copyright notice.",
        "This program is free: under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
        "No licence here, but a permission.", None]
    found = recognise(documents(spark, texts), ["doc_id"]).orderBy("doc_id").collect()
    assert [r.licences for r in found] == [["MIT"], ["BSD-2-Clause"], ["GPL-2.0-or-later"], [], []]
    assert all(r.unmatched == [] for r in found)


def test_search_equals_all_products(spark):
    pick = np.random.default_rng(0)
    rows = np.concatenate([pick.normal(size=(400, 8)) + 3 * pick.normal(size=8), pick.normal(size=(300, 8)), np.ones((100, 8))]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    odd = spark.createDataFrame([(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)], frame.schema)
    found = top_products(frame.union(odd).union(frame.limit(3)), "vec_id % 20 = 0", k=7, block_rows=64, block_queries=8)
    whole = np.floor(64 * rows.astype(float)).astype(int)
    expected = []
    for q in range(0, len(rows), 20):
        score = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(len(rows)), -score)) if i != q][:7]
        expected += [(q, rank, int(i), int(score[i])) for rank, i in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert top_products(frame.limit(0), "vec_id % 20 = 0").count() == 0


def test_odd_rows(spark):
    docs = odd_documents(spark)
    for frame in (docs, docs.limit(0)):
        assert judge(frame, ["doc_id"]).count() == findings(frame, scan(frame)).count() == recognise(frame, docs.columns).count() == frame.count()


def test_findings_of_a_changed_rule_replace_the_old_ones(spark):
    """The secret is made up for the test."""
    from ripple.llm.secrets import RULES

    docs = documents(spark, ["a password=abcdef12345 and " + "0a" * 14, None])
    first = scan(docs)
    changed = [r._replace(least=11) if r.kind == "assign" else r for r in RULES]
    second = scan(docs, first, rules=changed)
    assert [len(r.versions) for r in second.collect()] == [1, 1]
    both = first.union(second).union(second).cache()
    for rules in (RULES, changed):
        found = findings(docs, both, rules=rules).orderBy("doc_id").collect()
        assert [[tuple(s) for s in r.spans] for r in found] == [[("assign", 2, 22), ("hex", 27, 55)], []]
