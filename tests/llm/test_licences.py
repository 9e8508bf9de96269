"""Licence families by notice, and texts that only look like one."""

from __future__ import annotations

import pytest

from transitlens.llm.licences import find_licences, learn_licences, lines_to_learn_from

PLAIN = [f"The {a} {b} the {c} and nobody minded." for a in ("river", "museum", "old bridge", "market", "train")
         for b in ("opened", "reached", "crossed", "left") for c in ("town", "valley", "square", "harbour")]

NOTICES = [
    ("GPL", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation; either version 2.1 of the License."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License."),
    ("CC BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC BY-ND", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC BY-NC-SA", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC BY-NC-ND", "Licensed under CC BY-NC-ND 3.0."),
    ("CC BY-SA", "Text is licensed under CC BY-SA 3.0."),
    ("CC0", "This dataset is released under CC0 1.0 Universal."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL", "Licensed under the Mozilla Public License, version 2.0."),
    ("unknown", "This work is not licensed under the GNU General Public License."),
    ("unknown", "You may copy and share this dataset for research purposes only, provided that this notice is kept."),
    ("unknown", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0."),
    ("unknown", "All rights reserved."),
    (None, "She was permitted to use the library under the following conditions."),
    (None, "The the the the the the the the the the the the."),
]


@pytest.fixture(scope="module")
def model():
    return learn_licences(PLAIN)


@pytest.mark.parametrize(("family", "notice"), NOTICES)
def test_family_of_a_notice(model, family, notice):
    found = model.paragraphs(f"{PLAIN[0]}\n{notice}\n{PLAIN[1]}")
    assert [n[:2] for n in found] == ([(1, family)] if family else [])


def test_odd_tables(spark, model):
    rows = [(1, None, 5), (1, "", 5), (2, "Released under the MIT License.", 6), (2, "Released under the MIT License.", 6),
            (3, f"{PLAIN[3]}\n" * 20_000 + "Licensed under CC BY 4.0.", 7), (None, "ISC", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line long")
    found = [(r.doc_id, r.families) for r in find_licences(docs, model).collect()]
    assert sorted(found, key=str) == sorted([(1, []), (1, []), (2, ["MIT"]), (2, ["MIT"]), (3, ["CC BY"]), (None, [])], key=str)
    assert find_licences(docs.limit(0), model).count() == 0
    assert len(lines_to_learn_from(docs, most=2)) == 2
    assert lines_to_learn_from(docs.limit(0)) == []
    assert learn_licences([]).paragraphs("Released under the MIT License.")[0][1] == "MIT"
