"""Licence notices in documents, by word-pair overlap with licence templates.

Lines, sentences, paragraphs and the whole text of a document are candidates, and so are neighbouring
lines up to a template's length, since notices are often wrapped. The Dice coefficient of
two sets of word pairs can only reach a threshold t if the sizes differ by no more than a factor
(2 - t) / t, so a candidate is compared with the few templates of fitting size.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices and grants as licensors word them, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
                   "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
            "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
            "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                     "the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC0-1.0", "This work has been dedicated to the public domain."),
    ("LicenseRef-reserved", "All rights reserved."),
]
TEMPLATES += [
    (f"{licence}-{version}.0", f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU {name} "
                               f"as published by the Free Software Foundation{comma} either version {version} of the License, or (at your option) any later version.")
    for licence, version, work, name, mark, comma in [
        ("GPL", 2, "program", "General Public License", ";", ";"), ("AGPL", 3, "program", "Affero General Public License", ":", ","),
        ("LGPL", 3, "program", "Lesser General Public License", ":", ","), ("LGPL", 3, "library", "Lesser General Public License", ":", ",")]]
TEMPLATES.append(("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                              "License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."))
TEMPLATES += [
    (f"CC-BY-{short}-4.0", f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License.")
    for short, name in [("SA", "ShareAlike"), ("NC", "NonCommercial"), ("ND", "NoDerivatives"), ("NC-SA", "NonCommercial-ShareAlike"),
                        ("NC-ND", "NonCommercial-NoDerivatives")]]
TEMPLATES += [("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."), ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
              ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0.")]

_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_BREAK = re.compile(r"(?<=[.!?:])\s+|\n")
#: Words that tell licences of one family apart, one group for each meaning.
_TERMS = re.compile(r"\b(?:(lesser)|(affero)|(non[\s-]?commercial|(?<=by[\s-])nc)|(share[\s-]?alike|(?<=(?:by|nc)[\s-])sa)|(no[\s-]?deriv\w*|(?<=(?:by|nc)[\s-])nd))\b")
_VERSION = re.compile(r"(?:\b(?:version|licen[sc]e|attribution|by|nc|sa|nd)|gpl|commercial|alike|derivatives|derivs|\bv)[\s,-]*v?([0-9]+(?:\.[0-9]+)*)")
#: Signs that begin a line of a source comment.
_COMMENT = re.compile(r"^[ \t]*(?:#+|//+|/?\*+/?|;+|--+|%+|>+)(?=\s|$)", re.M)


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licences that whole documents name: ``doc_id``, ``n_notices`` and ``notices``.

    A notice has the template's ``licence``, its ``score`` (the Dice coefficient) and the ``passage``. A passage
    counts for its best template (the first in the list among equals), and a licence is listed once, with the
    passage that is closest to a template. Null and
    empty texts have none; one row comes back per input row, and other columns are ignored.
    """
    matcher = docs.sparkSession.sparkContext.broadcast(TemplateMatcher(TEMPLATES if templates is None else templates, threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("score", pa.float64()), ("passage", pa.string())]))
        for batch in batches:
            found = [matcher.value.notices(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(map(len, found), pa.int32()),
                 pa.array([[{"licence": a, "score": b, "passage": c} for a, b, c in row] for row in found], kind)],
                names=["doc_id", "n_notices", "notices"])

    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        run, "doc_id long, n_notices int, notices array<struct<licence:string,score:double,passage:string>>")


def word_pairs(text: str) -> set[tuple[str, str]]:
    """Neighbouring words of the normalised text; a single word pairs with nothing."""
    words = _WORD.findall(text.lower())
    return set(zip(words, words[1:])) or {(word, "") for word in words}


def terms(text: str) -> tuple[frozenset[int], frozenset[str]]:
    """The distinguishing words and the versions that a notice names."""
    text = text.lower()
    return (frozenset(found.lastindex for found in _TERMS.finditer(text)),
            frozenset(re.sub(r"(?:\.0)+$", "", version) for version in _VERSION.findall(text)))


class TemplateMatcher:
    """Templates sorted by size."""

    def __init__(self, templates: list[tuple[str, str]], threshold: float):
        sized = sorted(((len(pairs), place, licence, pairs) for place, (licence, text) in enumerate(templates) if (pairs := word_pairs(text))),
                       key=lambda entry: entry[:2])
        self.sizes = [size for size, *_ in sized]
        self.entries = [entry[1:] for entry in sized]
        self.terms = [terms(text) for _, text in templates]
        self.threshold = threshold
        self.factor = (2 - threshold) / threshold
        self.known = {pair for *_, pairs in sized for pair in pairs}

    def best(self, passage: str) -> tuple[str, float] | None:
        pairs = word_pairs(passage)
        if self.known.isdisjoint(pairs):
            return None
        low, high = bisect_left(self.sizes, len(pairs) / self.factor), bisect_right(self.sizes, len(pairs) * self.factor)
        scores = [(2 * len(pairs & other) / (len(pairs) + len(other)), -place, licence) for place, licence, other in self.entries[low:high]]
        scores = [entry for entry in scores if entry[0] >= self.threshold]
        if not scores:
            return None
        words, versions = terms(passage)
        # A notice without a version can be of any; one with a version has to name the template's.
        agreeing = [entry for entry in scores if self.terms[-entry[1]][0] == words and (not versions or versions == self.terms[-entry[1]][1])]
        score, _, licence = max(agreeing, default=(0.0, 0, ""))
        return (licence, score) if agreeing else None

    def notices(self, text: str) -> list[tuple[str, float, str]]:
        found: dict[str, tuple[str, float]] = {}
        words = _WORD.findall(text.lower())
        if self.known.isdisjoint(zip(words, [*words[1:], ""])) and self.known.isdisjoint((word, "") for word in words):
            return []
        for passage in dict.fromkeys([*passages(text), *self.wrapped(text)]):
            match = self.best(passage)
            if match and match[1] > found.get(match[0], ("", 0.0))[1]:
                found[match[0]] = (passage, match[1])
        return [(licence, score, passage) for licence, (passage, score) in found.items()]


    def wrapped(self, text: str) -> Iterator[str]:
        """Sentences and runs of lines of each paragraph, joined without line breaks and comment signs.

        A run begins and ends with a line that shares a word pair with a template, since others only lower its score.
        """
        if "\n" not in text:
            return
        longest = self.sizes[-1] * self.factor + 1
        for paragraph in re.split(r"\n\s*\n", _COMMENT.sub("", text)):
            lines = [line.strip() for line in paragraph.strip().split("\n")]
            if len(lines) < 2:
                continue
            yield from _BREAK.split(" ".join(lines))
            words = [_WORD.findall(line.lower()) for line in lines]
            begins = [not self.known.isdisjoint(zip(line, [*line[1:], *after[:1]])) for line, after in zip(words, [*words[1:], []])]
            ends = [not self.known.isdisjoint(zip([*before[-1:], *line], [*before[-1:], *line][1:])) for line, before in zip(words, [[], *words])]
            for start in range(len(lines)):
                distinct: set[tuple[str, str]] = set()
                last: list[str] = []
                for end in range(start, len(lines) if begins[start] else start):
                    joined = last + words[end]
                    distinct.update(zip(joined, joined[1:]))
                    last = joined[-1:]
                    if len(distinct) > longest:
                        break
                    if end > start and ends[end] and len(distinct & self.known) * 2 >= self.threshold * len(distinct):
                        yield " ".join(lines[start:end + 1])


def passages(text: str) -> dict[str, None]:
    """The distinct lines, sentences and paragraphs of a text and the text itself."""
    parts = [text, *text.split("\n\n"), *text.split("\n"), *_BREAK.split(text)]
    return dict.fromkeys(part for part in map(str.strip, parts) if part)
