"""Licence notices in texts: which paragraph names which licence.

A sparse logistic regression over hashed word 1- to 3-grams scores every
paragraph for each licence family, for notices of any other kind (family
``unknown``) and for ordinary text.  It learns from variations of the notices
below and from a bounded number of paragraphs of the corpus itself; its
temperature and the weight of ordinary text are calibrated on notices and
paragraphs held back.  A predicted
family counts only if the paragraph also holds most of the word pairs of one
of the family's notices; otherwise the notice is ``unknown`` too.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import read_table, ship_package
from .tables import some_texts
from .text_blocks import Runs, blocks, run_starts, word_hashes

#: Usual wordings of licence notices; digits stand for any version or year.
NOTICES = {
    "Apache": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0", "License: Apache 2.0", "Apache 2.0 licensed",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "BSD": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause", "BSD 2-Clause License", "BSD licensed",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "CC BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0-or-later",
            "License: GPL 3.0", "This program is free software: you can redistribute it and/or modify",
            "it under the terms of the GNU General Public License as published by",
            "You should have received a copy of the GNU General Public License",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "LGPL": ["This library is licensed under the GNU Lesser General Public License, version 2.1",
             "SPDX-License-Identifier: LGPL-2.1-only"],
    "MIT": ["Released under the MIT License", "SPDX-License-Identifier: MIT", "MIT License", "License: MIT", "This project is MIT licensed.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "Licensed under the Mozilla Public License, version 2.0"],
    "unknown": ["All rights reserved.", "Copyright (c) 2020 The Authors. All rights reserved.", "© 2020. All rights reserved.",
                "Alle Rechte vorbehalten.", "Tous droits réservés.", "Todos los derechos reservados.",
                "No part of this publication may be reproduced or distributed without the prior written permission of the publisher",
                "This software is proprietary and confidential. Unauthorized copying of this file is strictly prohibited",
                "This work is dedicated to the public domain", "This is free and unencumbered software released into the public domain",
                "Licensed under CC0 1.0 Universal", "Licensed under CC BY-ND 4.0", "Licensed under the ISC License",
                "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
                "Released under the zlib License", "Distributed under the Boost Software License, Version 1.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
                "Licensed under the European Union Public Licence, version 1.2", "Released under the Artistic License 2.0",
                "This work is licensed under the Open Data Commons Open Database License", "SPDX-License-Identifier: EPL-2.0",
                "This font is licensed under the SIL Open Font License, Version 1.1", "SPDX-License-Identifier: Unlicense",
                "This work is licensed under the GNU Free Documentation License, version 1.3",
                "Use of this software is governed by the Business Source License"],
}
FAMILIES = [*NOTICES, "none"]
DIMENSIONS = 4096
BACKGROUND = 2500
CONFIRMED = 0.6
#: A-Z to lower case, digits to one digit, other ASCII marks (but line ends) to blanks.
_PLAIN = bytes(c if c == 10 or c > 127 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 48 if 48 <= c < 58 else 32
               for c in range(256))


def plain_paragraphs(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_PLAIN).split(b"\n")


def _columns(paragraphs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(hashed n-gram, paragraph) of all different 1- to 3-grams."""
    words, offsets = word_hashes(paragraphs, lower=False)
    runs, columns, owners = Runs(words), [], []
    for width in (1, 2, 3):
        start, owner = run_starts(offsets, width)
        columns.append((runs.of(start, width) % np.uint64(DIMENSIONS)).astype(np.int64))
        owners.append(owner)
    owner, column = np.divmod(np.unique(np.concatenate(owners) * DIMENSIONS + np.concatenate(columns)), DIMENSIONS)
    return column, owner


def template_overlap(paragraph: bytes, family: str) -> float:
    """Largest share of a notice's word pairs that the paragraph holds."""
    pairs = lambda words: set(zip(words, words[1:]))
    held = pairs(paragraph.split())
    notices = [pairs(n.encode().translate(_PLAIN).split()) for n in NOTICES[family]]
    return max(len(held & n) / len(n) for n in notices)


@dataclass
class Classifier:
    weights: np.ndarray
    bias: np.ndarray
    heat: float = 1.0

    def probabilities(self, paragraphs: list[bytes]) -> np.ndarray:
        column, owner = _columns(paragraphs)
        n = np.bincount(owner, minlength=len(paragraphs))
        total = np.stack([np.bincount(owner, weights=w[column], minlength=len(paragraphs)) for w in self.weights.T], 1)
        z = (total / np.sqrt(np.maximum(n, 1))[:, None] + self.bias) / self.heat
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)


def fit(background: list[bytes]) -> Classifier:
    """Learn from varied notices and ordinary paragraphs (those that hold no notice), whole and cut as short as notices."""
    rng, texts, labels = np.random.default_rng(5), [], []
    ordinary = [p for p in background if p.strip() and max(template_overlap(p, f) for f in NOTICES) < CONFIRMED]
    some = [w for p in ordinary[:200] for w in p.split()[:20]] or [b"text"]
    for label, notices in enumerate(NOTICES.values()):
        for notice in notices:
            words = notice.encode().translate(_PLAIN).split()
            for _ in range(30):
                kept = [w for w in words if rng.random() > 0.05]
                around = [some[i] for i in rng.integers(0, len(some), rng.integers(0, 9))]
                cut = rng.integers(0, len(around) + 1)
                texts.append(b" ".join([*around[:cut], *kept, *around[cut:]]))
                labels.append(label)
    # Few paragraphs are cut more often, so that ordinary text is as well known in a small corpus.
    whole = [p.split() for p in ordinary] or [some]
    for i in range(BACKGROUND):
        words = whole[i % len(whole)]
        for n in rng.integers(0, (4, 16)):
            first = rng.integers(0, max(1, len(words) - n + 1))
            texts.append(b" ".join(words[first:first + n]))
    texts += ordinary
    labels = np.array(labels + [len(NOTICES)] * (2 * BACKGROUND + len(ordinary)))
    column, owner = _columns(texts)
    x = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
    x[owner, column] = 1
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    right, held = np.eye(len(FAMILIES), dtype=np.float32)[labels], rng.random(len(texts)) < 0.2
    model = Classifier(np.zeros((DIMENSIONS, len(FAMILIES)), np.float32), np.zeros(len(FAMILIES), np.float32))
    share = 1 / np.maximum(np.bincount(labels[~held], minlength=len(FAMILIES)), 1)[labels[~held]][:, None]
    share = share.astype(np.float32)
    seen, known = x[~held], right[~held]
    for _ in range(150):
        z = seen @ model.weights + model.bias
        z = np.exp(z - z.max(1, keepdims=True))
        slope = (z / z.sum(1, keepdims=True) - known) * share / len(FAMILIES)
        model.weights -= 20 * (seen.T @ slope + 1e-5 * model.weights)
        model.bias -= 20 * slope.sum(0)
    if held.any():
        z, true = x[held] @ model.weights + model.bias, right[held] > 0

        def loss(setting: tuple[float, float]) -> float:
            heat, ordinary = setting
            y = z / heat
            y[:, -1] += ordinary
            return float((np.log(np.exp(y - y.max(1, keepdims=True)).sum(1)) + y.max(1) - y[true]).mean())

        # Classes weigh the same in training; ordinary text is far more frequent than notices.
        model.heat, more = min(((h, o) for h in (0.25, 0.5, 0.75, 1, 1.5, 2, 3) for o in range(6)), key=loss)
        model.bias[-1] += more * model.heat
    return model


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each paragraph with a licence notice.

    Columns: doc_id, paragraph (number of the line, from 0), family,
    probability and overlap with the family's closest notice.  Null and empty
    texts have none; repeated rows are reported for each row.  Ordinary text
    is learned from the longest paragraphs of at most BACKGROUND documents,
    picked by a hash of their id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    data = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    few = some_texts(docs, key, text, BACKGROUND)
    held = spark.sparkContext.broadcast(fit([max(plain_paragraphs(t), key=len) for t in few]))

    def scan(batches):
        for batch in batches:
            ids, texts, out = batch["doc_id"].to_pylist(), batch["text"].to_pylist(), []
            for a, b in blocks(texts):
                parts = [plain_paragraphs(t) for t in texts[a:b]]
                flat = [p for ps in parts for p in ps]
                chance = held.value.probabilities(flat)
                owner = np.repeat(np.arange(a, b), [len(ps) for ps in parts])
                first = np.cumsum([0] + [len(ps) for ps in parts])
                for i in np.flatnonzero(chance[:, -1] < 0.5):
                    family = FAMILIES[int(chance[i, :-1].argmax())]
                    overlap = template_overlap(flat[i], family)
                    out.append((ids[owner[i]], int(i - first[owner[i] - a]),
                                family if overlap >= CONFIRMED else "unknown", float(1 - chance[i, -1]), overlap))
            columns = list(zip(*out)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.string(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["doc_id", "paragraph", "family", "probability", "overlap"])

    return data.mapInArrow(scan, "doc_id long, paragraph int, family string, probability double, overlap double")


def document_licenses(spark, base: str) -> DataFrame:
    """Licence notices in all documents."""
    return license_notices(read_table(spark, base, "documents"))
