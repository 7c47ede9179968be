"""Licences of files: headers and licence files matched to templates, then inherited from parent folders.

The comment that opens a file, every licence file, and each paragraph of both are
compared with licence texts and standard headers, single sentences anywhere with
short notices. The measure is the cosine of sparse TF-IDF vectors; the inverse
document frequencies come from all files. A file without a licence of its own takes
that of the nearest folder above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import stored

#: Short notices of common licences, found in any sentence.
NOTICES = {
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["licensed under the BSD 3-Clause License", "use of this source code is governed by a BSD-style license"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License", "licensed under the MIT License"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0"],
    "proprietary": ["All rights reserved"],
}
_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT
NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} as published by the
Free Software Foundation, either version {1} of the License, or (at your option) any later version."""
_GNU_NAMES = {"AGPL-3.0": ("Affero General Public License", "3", "19 November 2007"), "GPL-1.0": ("General Public License", "1", "February 1989"),
              "GPL-2.0": ("General Public License", "2", "June 1991"), "GPL-3.0": ("General Public License", "3", "29 June 2007"),
              "LGPL-2.0": ("Library General Public License", "2", "June 1991"), "LGPL-2.1": ("Lesser General Public License", "2.1", "February 1999"),
              "LGPL-3.0": ("Lesser General Public License", "3", "29 June 2007")}
#: Whole short licences; titles and standard headers of the long ones.
TEXTS = {
    "Apache-2.0": ["Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", """Licensed under the Apache License, Version 2.0
(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at"""],
    "BSD-2-Clause": [f"{_BSD_2} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [f"{_BSD_2} {_BSD_NAMES} {_BSD_DISCLAIMER}"],
    "ISC": ["""Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that
the above copyright notice and this permission notice appear in all copies."""],
    "MIT": ["""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:"""],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": ["Mozilla Public License Version 2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
    **{name: [f"GNU {title} Version {version}, {date}", _GNU_HEADER.format(title, version)] for name, (title, version, date) in _GNU_NAMES.items()},
}
#: Counts only where no other licence matches: most licence texts say it too.
LAST_RESORT = "proprietary"
MIN_COSINE = 0.75
#: Files named like this speak for their folder.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)(\.[a-z]+)?$"
_TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
_LINE_COMMENTS = ("#", "//", "--", ";", "%")
_BLOCK_COMMENTS = {"/*": "*/", "<!--": "-->", '"""': '"""', "(*": "*)"}


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def template_terms(*templates: dict[str, list[str]]) -> set[str]:
    return {t for group in templates for texts in group.values() for x in texts for t in terms(x)}


def term_frequencies(files: DataFrame, vocabulary: set[str]) -> tuple[int, dict[str, int]]:
    """The number of files, and in how many each word of ``vocabulary`` occurs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = Counter(), 0
        for pdf in batches:
            n += len(pdf)
            for text in pdf["text"]:
                seen.update(vocabulary.intersection(terms(text or "")))
        yield pd.DataFrame([("", n), *seen.items()], columns=["term", "n"])

    counts = {r["term"]: r["n"] for r in files.select("text").mapInPandas(run, "term string, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).collect()}  # one row for each word of the templates at most
    return counts.pop("", 0), counts


def opening_comment(text: str) -> str:
    """The comment that a text opens with; empty if it opens with anything else."""
    lines = []
    closing = None
    for line in text.lstrip("\ufeff").split("\n"):
        bare = line.strip()
        if closing is None and (mark := next((m for m in _BLOCK_COMMENTS if bare.startswith(m)), None)):
            closing, bare = _BLOCK_COMMENTS[mark], bare[len(mark):]
        elif closing is None and bare and not bare.startswith(_LINE_COMMENTS):
            break
        lines.append(bare)
        if closing and closing in bare:
            closing = None
    return "\n".join(lines)


def passages(text: str) -> list[str]:
    """A licence text or header as a whole, without its copyright lines, and each of its paragraphs; wrapped lines are joined."""
    lines = [line.strip(" \t\r#*/;-<>!\"'") for line in text.split("\n")]
    lines = [x for x in lines if not x.startswith(("copyright", "(c)", "all rights reserved"))]
    paragraphs = [" ".join(g) for full, g in groupby(lines, bool) if full]
    return [" ".join(paragraphs), *paragraphs] if len(paragraphs) > 1 else paragraphs


class LicenseMatcher:
    """Finds the template that a file is most like."""

    def __init__(self, notices: dict[str, list[str]], texts: dict[str, list[str]], n_files: int, frequencies: dict[str, int]):
        idf = lambda t: np.log((n_files + 1) / (frequencies.get(t, 0) + 1)) + 0.1
        self.idf = {t: float(idf(t)) for t in template_terms(notices, texts)}
        self.rare = float(idf(""))
        self.notices, self.texts = self._vectors(notices), self._vectors(texts)
        self.notice_terms, self.text_terms = (self._needed(v, frequencies) for v in (self.notices, self.texts))

    def _vectors(self, templates: dict[str, list[str]]) -> list[tuple[str, dict[str, float], float]]:
        out = []
        for name, texts in sorted(templates.items()):
            for x in texts:
                v = {t: n * self.idf[t] for t, n in Counter(terms(x)).items()}
                out.append((name, v, sum(w * w for w in v.values()) ** 0.5))
        return out

    @staticmethod
    def _needed(vectors: list[tuple[str, dict[str, float], float]], frequencies: dict[str, int]) -> list[str]:
        """The heaviest terms of each template: a text without any of them can't reach the least cosine."""
        needed = set()
        for _, v, norm in vectors:
            rest = norm**2
            for t, w in sorted(v.items(), key=lambda e: (-e[1], e[0])):
                if rest < (MIN_COSINE * norm) ** 2:
                    break
                needed.add(t)
                rest -= w * w
        return sorted(needed, key=lambda t: (frequencies.get(t, 0), t))

    def _compare(self, text: str, vectors: list[tuple[str, dict[str, float], float]], best: dict[bool, tuple[str | None, float]]) -> None:
        """Put the most similar template into ``best`` if it beats what is there; the last resort has a place of its own."""
        v = {t: n * self.idf.get(t, self.rare) for t, n in Counter(terms(text)).items()}
        norm = sum(w * w for w in v.values()) ** 0.5
        for name, u, size in vectors if v else ():
            cosine = sum(w * v.get(t, 0.0) for t, w in u.items()) / (norm * size)
            if cosine >= MIN_COSINE and cosine > best[name == LAST_RESORT][1] + 1e-12:
                best[name == LAST_RESORT] = (name, min(cosine, 1.0))

    def match(self, text: str | None, is_license: bool) -> tuple[str | None, float]:
        """Best template over the whole text, and its cosine; of equal ones the first in the text, then by name."""
        best, low = {False: (None, 0.0), True: (None, 0.0)}, (text or "").lower()
        header = low if is_license else opening_comment(low)
        if header and any(t in header for t in self.text_terms):
            for passage in passages(header):
                self._compare(passage, self.texts + self.notices, best)
        if any(t in low for t in self.notice_terms):
            for line in low.split("\n"):
                if any(t in line for t in self.notice_terms):
                    for sentence in re.split(r"(?<=[.!?])\s+(?=\w)", line):
                        self._compare(sentence, self.notices, best)
        return best[False] if best[False][0] else best[True]


def _folder(path: str) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: dict[str, list[str]] = TEXTS) -> DataFrame:
    """Licence of every row of ``files`` (path, text) and where it comes from.

    Returns the columns of ``files`` but ``text``, with ``license``, ``cosine`` and
    ``origin``: ``notice`` for the file's own, ``folder`` for an inherited one, null
    for neither. A licence file speaks for its folder and all below it, up to the
    next one; of several in one folder the best match counts, then the first name.
    Null and empty texts have no notice, files with a null path inherit nothing.
    Repeated rows stay; an empty table gives an empty one. Columns of ``files`` named
    like the added ones are replaced.
    """
    matcher = LicenseMatcher(notices, texts, *term_frequencies(files, template_terms(notices, texts)))
    match = F.pandas_udf(lambda texts, named: pd.DataFrame([matcher.match(*row) for row in zip(texts, named)], columns=["license", "cosine"]),
                         "license string, cosine double")
    is_license = F.coalesce(F.col("path").rlike(LICENSE_FILE), F.lit(False))
    rest = [c for c in files.columns if c not in ("text", "license", "cosine", "origin")]
    own = stored(files.withColumn("_own", match("text", is_license)).select(*rest, "_own.license", "_own.cosine"), "notices")
    folders = own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).groupBy(_folder("path").alias("folder")).agg(
        F.min(F.struct((-F.col("cosine")).alias("order"), "license")).alias("best")).select("folder", F.col("best.license").alias("inherited"))
    # Every folder with a file is joined to all folders above it; its number grows with folders, not files.
    steps = F.split("at", "/")
    above = own.where("path IS NOT NULL").select(_folder("path").alias("at")).distinct().select(
        "at", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.concat_ws("/", F.slice(steps, 1, n)))).alias("folder"))
    nearest = above.distinct().join(folders, "folder").groupBy("at").agg(F.max_by("inherited", F.length("folder")).alias("inherited"))
    return own.withColumn("_at", _folder("path")).join(nearest.withColumnRenamed("at", "_at"), "_at", "left").select(
        *rest, F.coalesce("license", "inherited").alias("license"), "cosine",
        F.when(F.col("license").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "folder").alias("origin"))
