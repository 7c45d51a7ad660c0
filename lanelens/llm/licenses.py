"""Licence scan of a file tree.

Every line and paragraph of a file is compared with licence notices by the
cosine of sparse TF-IDF vectors.  A file without a notice of its own inherits
the licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelens.llm.store import saved

#: Notices by SPDX identifier: how sources name the licence, the heading of its text, and the passages that tell it from others.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "LGPL-2.1": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Mozilla Public License Version 2.0",
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        "derived from this software without specific prior written permission.",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0."],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0."],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0."],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal, dedicated to the public domain."],
    "EPL-2.0": ["Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."],
}
#: Licences whose whole text is also part of another one, which counts where both are found.
EXTENDED_BY = {"BSD-2-Clause": "BSD-3-Clause"}
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.\-_].*)?$"
_WORD = re.compile(r"[a-z]+(?:-[a-z]+)*\d*|\d+(?:\.\d+)*")


@dataclass(frozen=True)
class LicenceScan:
    """The smallest cosine at which a passage counts as a notice."""

    least: float = 0.6


def _templates() -> Iterator[tuple[str, list[str], bool]]:
    """Licence and words of every template, and whether a passage must have all of them.

    Identifiers differ in one word ('BSD-2-Clause'), so each word counts there.
    One without a version ('MIT') may be any word, and is a notice in a header only.
    """
    for name, texts in TEMPLATES.items():
        yield from ((name, _WORD.findall(text.lower()), False) for text in texts)
    for name in TEMPLATES:
        words = _WORD.findall(name.lower())
        yield name, ["spdx-license-identifier", *words], True
        if len(words) > 1:
            yield name, words, True


class Notices:
    """TF-IDF vectors of the templates, as a posting list per word.

    Every passage with a cosine of ``least`` or more has one of the words in
    ``telling``: the other words of a template weigh too little to reach it.
    """

    def __init__(self, documents: int, containing: dict[str, int], least: float) -> None:
        self.unknown = math.log(documents + 1) + 1  # the weight of a word that no document has
        self.idf = {w: math.log((documents + 1) / (n + 1)) + 1 for w, n in containing.items()}
        self.postings: dict[str, list[tuple[str, int, float]]] = defaultdict(list)
        self.needed: dict[tuple[str, int], int] = {}
        self.telling: set[str] = set()
        for i, (name, words, whole) in enumerate(_templates()):
            counts = Counter(words)
            norm = self.norm(counts)
            weights = {word: n * self.idf.get(word, self.unknown) / norm for word, n in counts.items()}
            for word, weight in weights.items():
                self.postings[word].append((name, i, weight))
            self.needed[name, i] = len(counts) if whole else 1
            rest = 0.0
            for word in sorted(weights, key=lambda w: (self.idf.get(w, self.unknown), w)):
                rest += weights[word] ** 2
                if rest >= least ** 2 - 1e-9:
                    self.telling.add(word)

    def norm(self, counts: Counter) -> float:
        return math.sqrt(sum((n * self.idf.get(w, self.unknown)) ** 2 for w, n in counts.items()))

    def best(self, counts: Counter) -> tuple[float, str | None]:
        """The highest cosine and its licence; the first by name of equal ones."""
        dots: dict[tuple[str, int], float] = defaultdict(float)
        shared: Counter = Counter()
        for word, n in counts.items():
            for name, i, weight in self.postings.get(word, ()):
                dots[name, i] += n * self.idf.get(word, self.unknown) * weight
                shared[name, i] += 1
        dots = {x: dot for x, dot in dots.items() if shared[x] >= self.needed[x]}
        if not dots:
            return 0.0, None
        (name, _), dot = min(dots.items(), key=lambda x: (-round(x[1], 9), x[0]))
        return dot / self.norm(counts), name


def vocabulary() -> set[str]:
    """The words of all templates."""
    return {w for _, words, _ in _templates() for w in words}


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, counts = vocabulary(), Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts[""] += 1
            counts.update(words.intersection(_WORD.findall((text or "").lower())))
    yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])


def _scan_rows(batches: Iterator[pa.RecordBatch], documents: int, containing: dict[str, int], least: float) -> Iterator[pa.RecordBatch]:
    notices = Notices(documents, containing, least)
    for batch in batches:
        names, scores = [], []
        for text in batch.column("text").to_pylist():
            found: dict[str | None, float] = {None: 0.0}
            if text and not notices.telling.isdisjoint(_WORD.findall(text.lower())):
                for paragraph in re.split(r"\n\s*\n", text.lower()):
                    lines = [x for x in map(_WORD.findall, paragraph.split("\n")) if not notices.telling.isdisjoint(x)]
                    whole = [_WORD.findall(paragraph)] if lines and "\n" in paragraph else []
                    for score, name in (notices.best(Counter(x)) for x in lines + whole):
                        found[name] = max(score, found.get(name, 0.0))
            for part, longer in EXTENDED_BY.items():
                if found.get(longer, 0.0) >= least:
                    found.pop(part, None)
            name = max(found, key=found.__getitem__)
            names.append(name if found[name] >= least else None)
            scores.append(found[name])
        rest = [batch.column(c) for c in ("doc_id", "path")]
        yield pa.RecordBatch.from_arrays([*rest, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                         ["doc_id", "path", "license", "score"])


def scan_licences(files: DataFrame, how: LicenceScan = LicenceScan()) -> DataFrame:
    """One row per file: ``doc_id, path, license, score, inherited_from``.

    ``files`` has ``doc_id``, ``path`` (parts joined by '/') and ``text``.
    ``score`` is the highest cosine in the file itself; passages that can't
    reach the least one are left out of it.  ``inherited_from`` is
    the directory whose licence applies where the file has no notice of its
    own ('' is the top); of several licence files in a directory the best
    match counts, then the first path.  A null path inherits nothing, a null
    text has no notice; repeated rows count as they stand, other columns are ignored.
    """
    rows = files.select(F.col("doc_id").cast("long"), "path", "text")
    counted = {r["word"]: r["n"] for r in rows.mapInArrow(_word_counts, "word string, n long")
               .groupBy("word").agg(F.sum("n").alias("n")).collect()}  # at most one row per word of the templates
    documents = counted.pop("", 0)
    folder, name = F.regexp_replace("path", "/?[^/]*$", ""), F.regexp_extract("path", "[^/]*$", 0)
    own = saved(rows.mapInArrow(lambda b: _scan_rows(b, documents, counted, how.least),
                                "doc_id long, path string, license string, score double")
                .withColumns({"folder": folder, "speaks": name.rlike(LICENCE_FILE)}), "licence-files")
    best = Window.partitionBy("folder").orderBy(F.col("score").desc(), "path")
    licensed = (own.where("speaks and license is not null").withColumn("n", F.row_number().over(best)).where("n = 1")
                .select(F.col("folder").alias("above"), F.col("license").alias("inherited")))
    # Each directory once, with all directories above it; the nearest one with a licence counts.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = (own.where("folder is not null").select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
               .join(licensed, "above").groupBy("folder")
               .agg(F.max(F.struct(F.length("above").alias("depth"), "above", "inherited")).alias("nearest")))
    mine = F.col("license").isNotNull()
    return own.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.inherited").alias("license"), "score",
        F.when(~mine, F.col("nearest.above")).alias("inherited_from"))
