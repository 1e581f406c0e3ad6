"""Licences of files: from their own header, or from the nearest licence file above them.

Each file as a whole, the comment it begins with, its paragraphs and its lines are compared
with licence templates by the cosine of sparse TF-IDF vectors.  Templates are full licence
texts, their titles, usual headers and one-line statements.  How rare a template's words are
is counted over all lines of all files.  SPDX tags are read as they are written.  A file
without a licence of its own inherits that of the licence file in its directory or else in
the nearest directory above, found by joining paths.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from posmart.llm.tables import written
from posmart.llm.words import hash_words, text_bytes

# The usual one-line statements, by SPDX identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at"""
_GNU = """This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2}General
Public License as published by the Free Software Foundation, either version {3} of the License, or (at your option)
any later version."""
# Titles and headers.  A title without a version comes last: any version of it may be meant.
HEADERS = (
    ("MIT", "MIT License"), ("MIT", "The MIT License (MIT)"), ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License - see the LICENSE file for details."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
    documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
    rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
    persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + """ http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
    writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
    ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
    under the License."""),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("ISC", "ISC License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
    not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"), ("GPL-2.0", _GNU.format("program", ";", "", "2")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("GPL-3.0", _GNU.format("program", ":", "", "3")),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"), ("LGPL-2.1", _GNU.format("library", ";", "Lesser ", "2.1")),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"), ("LGPL-3.0", _GNU.format("library", ":", "Lesser ", "3")),
    ("GPL-1.0-or-later", "GNU GENERAL PUBLIC LICENSE"), ("LGPL-2.0-or-later", "GNU LESSER GENERAL PUBLIC LICENSE"),
)
_ID = r"\(*[A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
SPDX = rf"(?i:SPDX-License-Identifier):[ \t]*(?P<id>{_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
# The comment that a file begins with: marked lines, or a block.
COMMENT = re.compile(r"\s*(?:/\*.*?\*/|<!--.*?-->|(?:[ \t]*(?:#|//|;|%|--)[^\n]*(?:\n\s*|$))+)", re.DOTALL)


def known_licenses() -> list[tuple[str, str]]:
    """SPDX identifiers and texts of all templates."""
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources("posmart.llm").joinpath("license_texts").iterdir()]
    return [*TEMPLATES.items(), *HEADERS, *sorted(texts)]


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, the first word of each line, and each line's row."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A) + 1
    edges = np.unique(np.concatenate([offsets, breaks]))
    words, first = hash_words(data, edges, punctuation=True)
    return words, first, np.searchsorted(offsets, edges[:-1], side="right") - 1


def _paragraphs(words: np.ndarray, first: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each paragraph, and its row.  Lines without words end one, and
    copyright lines stand alone."""
    notice = hash_words(*text_bytes(pa.array(["copyright"])))[0][0]
    begins = words[np.minimum(first[:-1], len(words) - 1)] if len(words) else np.zeros(len(row), np.uint64)
    apart = (np.diff(first) == 0) | (begins == notice)
    new = np.ones(len(row), dtype=bool)
    new[1:] = apart[1:] | apart[:-1] | (row[1:] != row[:-1])
    return np.append(first[:-1][new], first[-1]), row[new]


def _vectors(templates: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The templates' distinct words, and how often each template has each."""
    words, first = hash_words(*text_bytes(pa.array(templates)), punctuation=True)
    vocabulary = np.unique(words)
    counts = np.zeros((len(templates), len(vocabulary)))
    for k in range(len(templates)):
        np.add.at(counts[k], np.searchsorted(vocabulary, words[first[k]:first[k + 1]]), 1)
    return vocabulary, counts


def own_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``path``, ``license`` and ``score`` of each file that has an SPDX tag or a part whose
    cosine with a template reaches ``threshold``.  A tag comes first, then the whole file, the
    comment it begins with, its paragraphs and its lines.  NULL texts have no licence."""
    templates = known_licenses() if templates is None else templates
    names = [name for name, _ in templates]
    vocabulary, counts = _vectors([text for _, text in templates])

    def places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
        hit = np.flatnonzero(vocabulary[at] == words)
        return hit, at[hit]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, lines = np.zeros(len(vocabulary), dtype=np.int64), 0
        for batch in batches:
            words, first, _ = _lines(batch.column(0))
            hit, at = places(words)
            line = np.searchsorted(first, hit, side="right") - 1
            total += np.bincount(np.unique(line * len(vocabulary) + at) % len(vocabulary), minlength=len(total))
            lines += len(first) - 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total) + 1)), pa.array(np.append(total, lines))], names=["word", "n"])

    seen = np.zeros(len(vocabulary) + 1)
    for row in files.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect():
        seen[row["word"]] = row["n"]
    idf = np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1
    rare = np.log(1 + seen[-1]) + 1  # of a word that no template has
    weighted = counts * idf
    weighted /= np.sqrt((weighted ** 2).sum(axis=1, keepdims=True))

    heaviest = weighted.max(axis=0)

    def alike(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The parts that are like a template, which one, and their cosine."""
        hit, at = places(words)
        part, n = np.searchsorted(first, hit, side="right") - 1, len(first) - 1
        other = (np.diff(first) - np.bincount(part, minlength=n)) * rare ** 2
        # Repeated words only add to the norm, so other parts can't reach the threshold.
        least = np.sqrt(other + np.bincount(part, idf[at] ** 2, n))
        most = np.bincount(part, idf[at] * heaviest[at], n)
        able = (most > 0) & (most >= 0.999 * threshold * least)
        some, (part, at) = np.flatnonzero(able), (x[able[part]] for x in (part, at))
        part = np.searchsorted(some, part)
        cell, often = np.unique(part * len(vocabulary) + at, return_counts=True)
        part, at = np.divmod(cell, len(vocabulary))
        value = often * idf[at]
        norm = np.sqrt(other[some] + np.bincount(part, value ** 2, len(some)))
        best, top = np.zeros(len(some), dtype=np.int64), np.zeros(len(some))
        for k, template in enumerate(weighted):
            cosine = np.bincount(part, value * template[at], len(some)) / norm
            better = cosine > top + 1e-9
            best[better], top[better] = k, cosine[better]
        good = top >= threshold
        return some[good], best[good], top[good]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            words, first, row = _lines(texts)
            begun = [(k, m[0]) for k, t in enumerate(texts.to_pylist()) if t and (m := COMMENT.match(t))]
            comments = hash_words(*text_bytes(pa.array([c for _, c in begun], pa.string())), punctuation=True)
            whole = np.searchsorted(row, np.arange(len(texts) + 1))
            parts = [(words, first, row), (words, *_paragraphs(words, first, row)),
                     (*comments, np.array([k for k, _ in begun], dtype=np.int64)), (words, first[whole], np.arange(len(texts)))]
            for rank, (own, begins, of) in enumerate(parts):
                some, best, top = alike(own, begins)
                yield found(batch, of[some], [names[k] for k in best], top, rank)
            tags = pc.struct_field(pc.extract_regex(texts, SPDX), "id")
            tagged = np.flatnonzero(tags.is_valid().to_numpy(zero_copy_only=False))
            yield found(batch, tagged, tags.take(pa.array(tagged)).to_pylist(), np.ones(len(tagged)), len(parts))

    def found(batch: pa.RecordBatch, rows: np.ndarray, licenses: list[str], scores: np.ndarray, rank: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows)), pa.array(licenses, pa.string()), pa.array(scores, pa.float64()),
             pa.array(np.full(len(rows), rank), pa.int32())], names=["path", "license", "score", "rank"])

    rows = files.select("path", "text").mapInArrow(score, "path string, license string, score double, rank int")
    return rows.groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("m")).select("path", "m.license", "m.score")


def scan_licenses(files: DataFrame, file_names: tuple[str, ...] = ("LICENSE", "COPYING")) -> DataFrame:
    """``path, license, score, inherited_from`` for every path of ``files`` (``path, text``).

    A file's own licence counts first.  Else it takes that of a licence file (by its name)
    in the nearest directory that has one with a known licence.  Files with neither, and
    NULL paths, have NULLs.  Rows that repeat a path are the same file.
    """
    own = written(own_licenses(files.where("path IS NOT NULL")))
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = own.where(F.element_at(F.split("path", "/"), -1).isin(*file_names)).select(
        folder.alias("folder"), F.col("license").alias("given"), F.col("path").alias("source"))
    granted = granted.groupBy("folder").agg(F.min(F.struct("source", "given")).alias("g"))
    steps = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    # Folders, not files, look for their licence file, so large folders cost one search.
    folders = files.where("path IS NOT NULL").select(folder.alias("at"), above.alias("above")).distinct()
    nearest = (folders.select("at", F.explode("above").alias("folder")).join(granted, "folder")
               .groupBy("at").agg(F.max(F.struct(F.length("folder").alias("depth"), "g")).alias("n"))
               .select("at", "n.g.given", "n.g.source"))
    rows = files.select("path").withColumn("at", folder).join(own, "path", "left").join(nearest, "at", "left")
    return rows.select("path", F.coalesce("license", "given").alias("license"), "score",
                       F.when(F.col("license").isNull(), F.col("source")).alias("inherited_from"))
