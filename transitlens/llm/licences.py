"""Finding licence notices in texts, whether on one line or wrapped over several.

A logistic regression on hashed words and word pairs names the licence family
of a line, and comparison with known notices confirms it.  A line that is not
close enough to a notice by itself is joined with its neighbours as long as that
brings it closer.  What looks like a licence but is not close to a notice of its
family even then is ``unknown``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens.llm.shingles import PLAIN, words_with_starts
from transitlens.sources.tables import read_table

#: Customary notices of each family.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
             "You should have received a copy of the GNU Affero General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
             "SPDX-License-Identifier: AGPL-3.0-or-later", "Licensed under the AGPL."],
    "Apache": ["Licensed under the Apache License, Version 2.0.",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
               "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Released under the BSD 3-Clause License.", "Use of this source code is governed by a BSD-style license.",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
              "Text is available under the Creative Commons Attribution License."],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC BY-NC-ND": ["Licensed under CC BY-NC-ND 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "CC BY-NC-SA": ["Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "CC BY-ND": ["Licensed under CC BY-ND 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC0": ["Released under CC0 1.0.", "This work is licensed under CC0 1.0 Universal.",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
            "SPDX-License-Identifier: CC0-1.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "ISC": ["Released under the ISC License.", "SPDX-License-Identifier: ISC",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 2.1.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "You should have received a copy of the GNU Lesser General Public License along with this library. If not, see <https://www.gnu.org/licenses/>.",
             "SPDX-License-Identifier: LGPL-2.1-or-later", "Licensed under the LGPL."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License, version 2.0."],
    "unknown": ["Licensed under the terms of the accompanying license agreement.", "All rights reserved under the publisher's own license.",
                "Released under a custom license, version 1.", "This work is licensed under the following license.",
                "All rights reserved.", "No part of this publication may be reproduced or distributed without prior written permission.",
                "You may use, copy and share this material for personal, academic or research purposes only.",
                "Commercial use and redistribution are prohibited without the consent of the copyright holder.",
                "This work is not licensed under the GNU General Public License.", "This file is not released under the MIT License.",
                "The code is not licensed under the Apache License.", "These texts are not available under a Creative Commons license."],
}
#: Sentences that use the words of licences for something else.
OTHER_USES = ["She was permitted to use the library under the following conditions.", "He did not receive a copy of the letter.",
              "The driver lost her license and was not allowed to use the car.", "All rights and duties of the members are listed below.",
              "You may use this door, but you may not use the other one.", "The software is free of charge for any person who asks.",
              "The public was granted free access to the source of the river.", "The general published his version of the work.",
              "A version of the program was released in May.", "Permission to build the bridge was granted in the following year."]
NONE = "none"
BITS = 22
OTHERS = 50       # so many unfamiliar words and pairs count as one familiar one in training
CLOSE = 0.7       # share of a notice's words and pairs that confirms it
MOST_JOINED = 6   # narrow lines are also judged by so many together
MOST_LINES = 40   # more than the words of any notice, so that one word a line is enough
#: Only letters and digits make words; line breaks stay, as pairs do not cross them.
LETTERS = bytes(10 if c == 10 else PLAIN[c] if c > 127 or chr(c).isalnum() else 32 for c in range(256))


def paragraph_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and neighbouring pairs of each line of a text, and the number of that line, in order."""
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(LETTERS), np.uint8)
    lines = np.cumsum(raw == 10)
    words, start = words_with_starts(np.where(raw == 10, np.uint8(32), raw))
    line = lines[start]
    pairs = (words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])[line[1:] == line[:-1]]
    features = np.r_[words, pairs] >> np.uint64(64 - BITS)
    where = np.r_[line, line[1:][line[1:] == line[:-1]]]
    both = np.sort((where.astype(np.uint64) << np.uint64(BITS) | features).astype(np.int64))
    both = both[np.r_[True, both[1:] != both[:-1]][:len(both)]]
    return both & (1 << BITS) - 1, both >> BITS


@dataclass
class LicenceModel:
    """Weights of the features of notices for each family, and when a paragraph counts as a licence.

    ``row`` has the row of ``weight`` and ``part`` for every hashed feature;
    those that no notice has share one.  ``part`` is what a feature makes up of
    each notice, and ``family`` the number of each notice's family.
    """

    names: list[str]
    row: np.ndarray
    weight: np.ndarray
    bias: np.ndarray
    least: float
    part: np.ndarray
    family: np.ndarray

    def likeness(self, features: np.ndarray) -> np.ndarray:
        """The share of each notice that distinct ``features`` hold."""
        return self.part[self.row[features]].sum(0)

    def paragraphs(self, text: str | None) -> list[tuple[int, str, float, float]]:
        """``first line, family, chance, likeness`` of the licence notices in a text."""
        features, where = paragraph_features(text)
        if not len(features):
            return []
        begin = np.flatnonzero(np.r_[True, where[1:] != where[:-1]])
        score = np.add.reduceat(self.weight[self.row[features]], begin)
        chance = _softmax(score + self.bias)
        alone = 1 - chance[:, 0] > self.least
        looks, total = alone.copy(), np.cumsum(np.r_[np.zeros((1, score.shape[1])), score], 0)
        for size in range(2, min(MOST_JOINED, len(begin)) + 1):
            for k in np.flatnonzero(1 - _softmax(total[size:] - total[:-size] + self.bias)[:, 0] > self.least).tolist():
                looks[k:k + size] = True
        found, whole, near = [], {}, {}
        for k in np.flatnonzero(alone).tolist():
            best = 1 + int(chance[k, 1:].argmax())
            own = features[begin[k]:begin[k + 1] if k + 1 < len(begin) else None]
            near[k] = float(self.likeness(own)[self.family == best].max())
            if near[k] >= CLOSE:
                whole[k] = self.names[best]
                found.append((int(where[begin[k]]), whole[k], float(1 - chance[k, 0]), near[k]))
        ends: dict[str, int] = {}
        rest = [k for k in np.flatnonzero(looks).tolist() if k not in whole]
        lines = text.split("\n") if rest else []
        for k in rest:
            before = min(k, MOST_LINES)
            joined = self._joined([lines[i] for i in where[begin[k - before:k + MOST_LINES + 1]]], before)
            if joined:
                first, last, family, sure, like = k + joined[0], k + joined[1], *joined[2:]
                # A line may also go on with a notice that is known already.
                if first > ends.get(family, -1) and all(whole.get(i) != family for i in range(first, last + 1)):
                    found.append((int(where[begin[first]]), family, sure, like))
                ends[family] = max(last, ends.get(family, -1))
            elif alone[k]:
                found.append((int(where[begin[k]]), "unknown", float(1 - chance[k, 0]), near[k]))
        return sorted(found, key=lambda notice: notice[0])

    def _joined(self, lines: list[str], k: int) -> tuple[int, int, str, float, float] | None:
        """The notice that line ``k`` is a part of: its first and last line counted from ``k``, family, chance, likeness."""
        known: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

        def share(notice: int, first: int, last: int) -> float:
            if first < 0 or last >= len(lines):
                return 0.0
            if (first, last) not in known:
                features = paragraph_features(" ".join(lines[first:last + 1]))[0]
                known[first, last] = features, self.likeness(features)
            return float(known[first, last][1][notice])

        close = []
        for notice, family in enumerate(self.family.tolist()):
            first, last, like = k, k, share(notice, k, k)
            least = max(0.03, 1.5 * float(self.part[:, notice].max()))  # more than one word in common
            while like >= least:
                up, down = share(notice, first - 1, last), share(notice, first, last + 1)
                if max(up, down) < like + least:
                    break
                first, last, like = (first - 1, last, up) if up > down else (first, last + 1, down)
            if like >= CLOSE:
                close.append((like, first, last, self.names[family]))
        for like, first, last, family in sorted(close, reverse=True):
            chance = _softmax((self.weight[self.row[known[first, last][0]]].sum(0) + self.bias)[None])[0]
            if 1 - chance[0] > self.least and self.names[1 + int(chance[1:].argmax())] == family:
                return first - k, last - k, family, float(1 - chance[0]), like
        return None


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def learn_licences(prose: list[str], steps: int = 150, seed: int = 5) -> LicenceModel:
    """Train on the notices, each also in altered and embedded forms, against lines of ``prose``.

    The least chance of being a licence is set above that of nearly all lines
    held back from training, which are half of them.
    """
    random = np.random.default_rng(seed)
    notices = [paragraph_features(text)[0] for texts in NOTICES.values() for text in texts]
    lines = [line for text in prose for line in text.split("\n") if line.strip()]
    plain = [f for f in (paragraph_features(line)[0] for line in lines) if len(f)]
    known = np.concatenate(notices)
    plain = [f for f in plain if np.isin(f, known).mean() < 0.3]  # the prose may hold notices itself
    random.shuffle(plain)
    held, plain = plain[:len(plain) // 2], plain[len(plain) // 2:]
    other = [paragraph_features(line)[0] for line in OTHER_USES] * 10
    names, rows, labels = [NONE, *NOTICES], plain + other, [0] * (len(plain) + len(other))
    for family, texts in NOTICES.items():
        for text in texts:
            features = paragraph_features(text)[0]
            for k in range(30):
                some = features[random.random(len(features)) > 0.02 * (k % 10)]
                around = plain[random.integers(len(plain))][:k] if plain else features[:0]
                rows.append(np.r_[some, around])
                labels.append(names.index(family))
    # Words and pairs that no notice has share one weight, so the table stays small and repeated nonsense is no licence.
    kinds = np.unique(known)
    size = np.array([len(r) for r in rows])
    flat, example = np.concatenate(rows), np.repeat(np.arange(len(rows)), size)
    column = np.minimum(np.searchsorted(kinds, flat), len(kinds) - 1)
    column = np.where(kinds[column] == flat, column, len(kinds))
    counts = np.bincount(example * (len(kinds) + 1) + column, minlength=len(rows) * (len(kinds) + 1))
    counts = counts.reshape(len(rows), -1).astype(np.float32)
    counts[:, -1] /= OTHERS
    target = np.eye(len(names), dtype=np.float32)[labels]
    share = (1 / np.bincount(labels, minlength=len(names))[labels][:, None] / len(names)).astype(np.float32)  # families count alike
    weight, bias = np.zeros((len(kinds) + 1, len(names)), np.float32), np.zeros(len(names), np.float32)
    scale = 1 / np.sqrt(1 + (counts ** 2 * share).sum(0) * 400)[:, None]
    for _ in range(steps):
        wrong = (target - _softmax(counts @ weight + bias)) * share
        weight += 20 * scale * (counts.T @ wrong) - 1e-3 * weight
        bias += 20 * wrong.sum(0)
    weight[-1] /= OTHERS
    row = np.full(1 << BITS, len(kinds), np.int16)
    row[kinds] = np.arange(len(kinds))
    part = np.zeros((len(kinds) + 1, len(notices)), np.float32)
    for k, notice in enumerate(notices):
        part[row[notice], k] = 1 / len(notice)
    family = np.array([names.index(family) for family, texts in NOTICES.items() for _ in texts])
    model = LicenceModel(names, row, weight, bias, 0.5, part, family)
    if held:
        worst = [1 - _softmax((weight[row[f]].sum(0) + bias)[None])[0, 0] for f in held]
        model.least = float(max(0.6, min(0.95, np.quantile(worst, 0.9995))))
    return model


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, families, notices`` of every row of ``docs(doc_id, text)``.

    ``notices`` has the first line (from 0), family, chance and likeness to the
    nearest known notice of each; ``families`` are the distinct ones in order.
    Both are empty for texts without notices, null and empty ones included.
    Repeated rows are all returned, each with the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.paragraphs(text) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"]} | {
                name: [[notice[k] for notice in notices] for notices in found]
                for k, name in enumerate(("line", "family", "chance", "likeness"))})

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        scan, "doc_id long, line array<int>, family array<string>, chance array<double>, likeness array<double>")
    return rows.select("doc_id", F.array_sort(F.array_distinct("family")).alias("families"),
                       F.arrays_zip("line", "family", "chance", "likeness").alias("notices"))


def lines_to_learn_from(docs: DataFrame, most: int = 8000, most_chars: int = 2000, most_docs: int = 2000) -> list[str]:
    """Up to ``most`` different lines, none longer than ``most_chars``, of ``most_docs`` rows of ``docs(doc_id, text)``.

    Both are chosen by hash.  Rows are chosen by doc_id alone, so that texts are not shuffled.
    """
    hashed = F.xxhash64("doc_id")
    last = docs.select(hashed.alias("hash")).orderBy("hash").limit(most_docs).agg(F.max("hash")).first()[0]
    lines = docs.where(hashed <= F.lit(last)).select(F.explode(F.split("text", "\n")).alias("line")).where(
        F.col("line").rlike(r"\S") & (F.char_length("line") <= most_chars))
    chosen = lines.distinct().orderBy(F.xxhash64("line"), "line").limit(most)
    return [row["line"] for row in chosen.collect()]


def licence_query(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all ``documents``; some of their lines show the model what prose looks like."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_licences(docs, learn_licences(lines_to_learn_from(docs)))
