"""Recognises licence notices with a trained paragraph classifier.

A paragraph is a line of text, or several lines that a notice is wrapped over. Its words and word pairs are the features of a sparse logistic regression that
tells licence families apart and knows an *unknown* class for ordinary prose. The classifier is trained on the
notices below, on parts of them and on sentences that merely speak of licences; its probabilities are calibrated
on variants it has not seen. A prediction counts only if the paragraph also repeats enough of one of that
family's notices, word by word.

Training takes place on the driver and does not depend on the corpus. Scoring consists of Spark functions only.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import reduce
from math import exp, log
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"

#: Notices that projects put into their files and pages, by licence family.
NOTICES = {
    "AGPL": ["This work is licensed under the GNU Affero General Public License, version 3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
             "License as published by the Free Software Foundation",
             "You should have received a copy of the GNU Affero General Public License along with this program"],
    "Apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License",
               "This project is distributed under the terms of the Apache License 2.0"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met",
            "Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license"],
    "CC0": ["Licensed under CC0 1.0", "This work is dedicated to the public domain under the CC0 1.0 Universal license",
            "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "CC-BY": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
            "Licensed under the Eclipse Public License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation",
            "You should have received a copy of the GNU General Public License along with this program"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "LGPL": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
             "License as published by the Free Software Foundation",
             "You should have received a copy of the GNU Lesser General Public License along with this library"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"],
    "Reserved": ["All rights reserved", "No part of this publication may be reproduced without the prior written permission of the publisher"],
}

#: Families' names in SPDX lines, and titles that stand alone on a line.
_SPDX_NAMES = {"AGPL": "AGPL", "Apache": "Apache", "BSD": "BSD", "CC0": "CC0", "CC-BY": "CC-BY-4.0", "CC-BY-NC": "CC-BY-NC",
               "CC-BY-SA": "CC-BY-SA", "EPL": "EPL", "GPL": "GPL", "ISC": "ISC", "LGPL": "LGPL", "MIT": "MIT", "MPL": "MPL"}
_TITLES = {"Apache": "Apache License", "ISC": "ISC License", "MIT": "MIT License"}
for _family, _name in _SPDX_NAMES.items():
    NOTICES[_family].append(f"SPDX-License-Identifier: {_name}")
for _family, _title in _TITLES.items():
    NOTICES[_family].append(_title)

#: Made-up sentences that use the vocabulary of licences without being notices.
_OTHER_TEXTS = [
    "He lost his driving license on the way to the station", "The license fee is due at the end of every year",
    "She is a licensed doctor and works under great pressure", "The court decided a case about copyright and music",
    "They asked for permission to use the hall for free", "The new version of the film was released this week",
    "Students may not use the library without a license", "The general public was free to visit the work in the museum",
    "All of the rights were sold to a publisher in this form", "The source of the river is in the north of the country",
    "The apache helicopter was seen over the city", "This is a copy of the terms that we discussed",
    "An international conference on creative writing and commons", "The table is reserved for all of us under the name of the file",
    "The university has a license to serve food", "The software was free of charge for a person with a ticket",
]

#: Every notice uses one of these; a paragraph without them is unknown at once.
_VOCABULARY = ("license", "licence", "redistribut", "permission", "reserved", "waived")

#: Part of a notice's three-word sequences that a paragraph must repeat.
CONFIRMED_PART = 0.6

#: Words of a notice that show, on both sides of a line break, that it goes on: five in a row, of which one may be
#: changed. Fewer would also tie "... is" to a notice that starts on the next line with "Licensed under the".
_TIES = ((0, 1, 2, 4), (0, 1, 3, 4), (0, 2, 3, 4))
#: The same for notices of fewer than five words.
_SHORT_TIE = (0, 1, 2)


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def _features(words: list[str]) -> list[str]:
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))})


def _runs(words: list[str]) -> list[str]:
    return sorted({" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))})


def _examples() -> tuple[list[tuple[list[str], str]], list[tuple[list[str], str]]]:
    """Training examples, and further variants of the same sentences for calibration."""
    train, calibrate = [], []
    others = [_words(t) for t in _OTHER_TEXTS]
    for family, notices in NOTICES.items():
        for i, notice in enumerate(notices):
            words, noise = _words(notice), others[i % len(others)]
            train += [(words, family), (words + noise[:4], family), (noise[-4:] + words, family), (words[:max(3, 3 * len(words) // 4)], family)]
            calibrate += [(noise[:6] + words, family), (words + noise[-6:], family)]
    for i, words in enumerate(others):
        train += [(words, UNKNOWN), (words[:len(words) // 2], UNKNOWN), (words[len(words) // 2:], UNKNOWN)]
        calibrate.append((words[2:] + others[i - 1][:5], UNKNOWN))
    return train, calibrate


def _probabilities(scores: list[float]) -> list[float]:
    top = max(scores)
    parts = [exp(s - top) for s in scores]
    return [p / sum(parts) for p in parts]


def train_classifier(rounds: int = 60) -> tuple[list[str], dict[str, list[float]]]:
    """Classes, and each feature's weight per class; the feature ``""`` holds the classes' biases."""
    classes = [*NOTICES, UNKNOWN]
    train, calibrate = _examples()
    weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(classes))
    for step in range(rounds):
        rate = 0.3 / (1 + step / 20)
        for words, family in train:
            features = ["", *_features(words)]
            p = _probabilities([sum(c) for c in zip(*(weights[f] for f in features))])
            for f in features:
                w = weights[f]
                for c, name in enumerate(classes):
                    w[c] += rate * ((name == family) - p[c] - 0.002 * w[c])

    def loss(scale: float) -> float:
        total = 0.0
        for words, family in calibrate:
            scores = [scale * sum(c) for c in zip(*(weights[f] for f in ["", *_features(words)] if f in weights))]
            total -= log(max(_probabilities(scores)[classes.index(family)], 1e-12))
        return total
    scale = min((s / 10 for s in range(2, 41)), key=loss)
    return classes, {f: [round(scale * x, 4) for x in w] for f, w in weights.items()}


def _sequences(words: Column, n: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - n + 1, F.lit(1))), lambda i: F.array_join(F.slice(words, i, n), " "))


def _speaks_of_licences(text: Column) -> Column:
    low = F.lower(text)
    return reduce(or_, (low.contains(w) for w in _VOCABULARY))


def _split_words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _paragraphs(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, content)`` with one row per line; lines that a notice is wrapped over are one row, at the first."""
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))

    def edges(line: Column, number: Column) -> Column:      # only words near a line break can tie lines together
        words = _split_words(line)
        near = F.when(F.size(words) > 8, F.concat(F.slice(words, 1, 4), F.array(F.lit("")), F.slice(words, -4, 4))).otherwise(words)
        return F.transform(near, lambda w: F.struct(w.alias("word"), number.alias("line")))

    edged = lines.withColumn("edges", F.flatten(F.transform("lines", edges)))

    def continued(tie: tuple[int, ...]) -> Column:
        known = {" ".join(words[i + j] for j in tie) for notices in NOTICES.values() for words in map(_words, notices)
                 if (len(words) < 5) == (tie == _SHORT_TIE) for i in range(len(words) - tie[-1])}

        def at(i: Column, j: int) -> Column:
            return F.get("edges", i + j)

        def later_lines(_: Column, i: Column) -> Column:
            tied = ((at(i, 0)["line"] < at(i, tie[-1])["line"])
                    & F.concat_ws(" ", *(at(i, j)["word"] for j in tie)).isin(sorted(known)))
            return F.when(tied, F.sequence(at(i, 0)["line"] + 1, at(i, tie[-1])["line"])).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform("edges", later_lines))

    tied = edged.withColumn("continued", F.array_distinct(F.concat(*map(continued, (*_TIES, _SHORT_TIE)))))
    first = tied.withColumn("first", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda i: ~F.array_contains("continued", i)))

    def paragraph(line: Column, i: Column) -> Column:
        end = F.coalesce(F.get("first", i + 1), F.size("lines"))
        return F.struct(line.alias("line"), F.array_join(F.slice("lines", line + 1, end - line), "\n").alias("content"))
    return first.select("doc_id", F.inline(F.transform("first", paragraph)))


def licence_notices(docs: DataFrame) -> DataFrame:
    """``(doc_id, line, family, probability)`` for every licence notice in ``docs(doc_id, text)``; lines count from 0.

    A notice that is wrapped over several lines has the number of the first one.
    Null and empty texts have none. Repeated rows give repeated notices; other columns are ignored.
    """
    classes, weights = train_classifier()
    paragraphs = _paragraphs(docs.filter(_speaks_of_licences(F.col("text"))))
    known = (paragraphs.filter(_speaks_of_licences(F.col("content"))).withColumn("words", _split_words(F.col("content"))).filter(F.size("words") > 0)
                  .withColumn("features", F.array_distinct(F.concat("words", F.when(F.size("words") > 1, _sequences(F.col("words"), 2))
                                                                             .otherwise(F.array().cast("array<string>"))))))
    # The model has a fixed number of features, so it fits into the expression.
    table = F.from_json(F.lit(json.dumps(weights)), "map<string, array<double>>")
    used = F.array_intersect("features", F.map_keys(table))
    scores = F.aggregate(F.transform(used, lambda f: F.element_at(table, f)), F.element_at(table, F.lit("")),
                         lambda total, w: F.zip_with(total, w, lambda a, b: a + b))
    scored = known.withColumn("scores", scores)
    total = F.aggregate("scores", F.lit(0.0), lambda t, s: t + F.exp(s - F.array_max("scores")))
    best = F.array_position("scores", F.array_max("scores")).cast("int")
    named = (scored.withColumn("family", F.element_at(F.array(*map(F.lit, classes)), best)).withColumn("probability", 1 / total)
                   .filter(F.col("family") != UNKNOWN).withColumn("runs", _sequences(F.col("words"), 3)))
    notices = F.from_json(F.lit(json.dumps({f: [_runs(_words(n)) for n in ns] for f, ns in NOTICES.items()})), "map<string, array<array<string>>>")
    confirmed = F.exists(F.element_at(notices, F.col("family")), lambda n: F.size(F.array_intersect("runs", n)) >= CONFIRMED_PART * F.size(n))
    return named.filter(confirmed).select("doc_id", F.col("line").cast("bigint").alias("line"), "family", "probability")


def document_licences(spark, base_dir: str) -> DataFrame:
    """Licence notices in all ``documents``, one row each: document, line, family and probability."""
    from tessera.session import read_table

    return licence_notices(read_table(spark, base_dir, "documents"))
