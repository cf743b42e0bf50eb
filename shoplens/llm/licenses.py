"""License notices in texts, found by conditional compression.

The text around a mention of licensing is compressed once alone and once with each known notice as a raw
zstandard dictionary: the notice it was taken from saves most. In that order they are compared word by word,
except those that lack too many words to match, and the one that differs least is reported, with the exact
words that are missing or added, if it differs little.

Defined results: a NULL or empty text has no notices; repeated rows are scanned one by one; other columns
are ignored; equally good notices go by their order in the table of notices.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import Match, SequenceMatcher

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.staging import table

#: The wording of common notices, by SPDX identifier; several wordings may share one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
                     "conditions are met:"),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
]
HINT = re.compile(r"licen[cs]e|copyright|rights reserved|redistribut|permission is hereby|under cc|free software", re.IGNORECASE)
WORD = re.compile(r"[\w.+-]*\w")
#: Most words missing or added, as a share of the notice's.
MOST_CHANGED = 0.2

FOUND = "doc_id long, license string, start int, end int, saved double, missing string, added string"


def _densest(same: list[Match]) -> list[Match]:
    """The neighbouring blocks of ``same`` with the most words in common less the words between them."""
    best, score, first, chosen = 0, 0, 0, []
    for i, s in enumerate(same):
        score -= s.b - same[i - 1].b - same[i - 1].size if i else 0
        if score <= 0:
            score, first = 0, i
        score += s.size
        if score > best:
            best, chosen = score, same[first:i + 1]
    return chosen


class NoticeFinder:
    def __init__(self, notices: list[tuple[str, str]]):
        self.names = [n for n, _ in notices]
        self.words = [[w.lower() for w in WORD.findall(t)] for _, t in notices]
        self.counts = [Counter(w) for w in self.words]
        self.around = max(len(t) for _, t in notices)
        self.alone = zstandard.ZstdCompressor(level=3)
        self.given = [zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(t.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
                      for _, t in notices]

    def savings(self, block: str) -> list[tuple[float, int]]:
        """(share of the compressed size that knowing the notice saves, its position), best first."""
        data = block.encode("utf-8", "replace")
        plain = len(self.alone.compress(data))
        return sorted(((1 - len(c.compress(data)) / plain, k) for k, c in enumerate(self.given)), key=lambda x: (-x[0], x[1]))

    def find(self, text: str | None) -> Iterator[tuple]:
        """(license, start, end, saved, missing words, added words) of the notices in ``text``, in order."""
        done, text = 0, text or ""
        for hint in HINT.finditer(text):
            if hint.start() < done:
                continue
            best = None
            for saved, k in self.savings(text[max(done, hint.start() - self.around):hint.end() + self.around]):
                own = self.words[k]
                # the hint may be any part of the notice, which may go over several lines
                reach = sum(map(len, own)) * 2 + 40
                near = [(m.start(), m[0].lower(), m.end() - m.start()) for m in WORD.finditer(text, max(done, hint.start() - reach), hint.start() + reach)]
                there = [w for _, w, _ in near]
                if (self.counts[k] - Counter(there)).total() > MOST_CHANGED * len(own):
                    continue
                same = _densest([b for b in SequenceMatcher(None, own, there, autojunk=False).get_matching_blocks() if b.size])
                if not same:
                    continue
                a, b = same[0].b, same[-1].b + same[-1].size
                if near[a][0] >= hint.end() and HINT.search(text, near[a][0], near[b - 1][0] + near[b - 1][2]):
                    continue  # a later notice, with a hint of its own
                kept = {i for s in same for i in range(s.a, s.a + s.size)}
                used = {i for s in same for i in range(s.b, s.b + s.size)}
                missing = [w for i, w in enumerate(own) if i not in kept]
                added = [there[i] for i in range(a, b) if i not in used]
                if len(missing) + len(added) <= MOST_CHANGED * len(own):
                    found = (len(missing) + len(added), -len(own)), (
                        self.names[k], near[a][0], near[b - 1][0] + near[b - 1][2], saved, " ".join(missing), " ".join(added))
                    best = min(best, found, key=lambda x: x[0]) if best else found
            if best:
                yield best[1]
                done = best[1][2]


def find_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per license notice in ``docs`` (doc_id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        names = [c.split()[0] for c in FOUND.split(", ")]
        for batch in batches:
            yield pd.DataFrame([(d, *x) for d, t in zip(batch["doc_id"], batch["text"]) for x in finder.find(t)], columns=names)

    # ids go as text: pandas would round large ones beside a NULL
    found = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(run, FOUND.replace("doc_id long", "doc_id string"))
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices of all documents, with the words in which each differs from the usual notice."""
    return find_notices(table(spark, sf_dir, "documents"))
