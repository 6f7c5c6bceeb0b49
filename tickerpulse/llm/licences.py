"""Licence notices in documents, found by how well licence texts help to compress them."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict

import pandas as pd
import zstandard
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf

#: Customary notices by SPDX identifier, without version numbers where several are in use.
NOTICES = {
    "Apache": ("Licensed under the Apache License, Version 2.0.",
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "BSD": ("Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    "CC-BY": ("Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons "
                 "Attribution-ShareAlike 4.0 International License."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    "LGPL": ("This work is licensed under the GNU Lesser General Public License, version 3.",),
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any "
            "person obtaining a copy of this software and associated documentation files"),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
}
_SIGN = re.compile(r"licen[cs]|redistribut|\bpermission\b|\bCC\b", re.IGNORECASE)
#: A word; one that is broken after its hyphen goes on behind the next line's comment marks.
_WORD = re.compile(r"\w+(?:-(?:[ \t\r]*+\n\W*+)?+\w+)*")
_SENTENCE_END = re.compile(r"(?<=\w)[.!?][\"')\]]*\s")
#: What still belongs to a notice after its last word: punctuation and version numbers.
_TAIL = re.compile(r"(?:\s?\d[\w.]*|[^\w\s])*")
FOUND = "array<struct<licence:string,notice:string,saved:double,added:int,missing:int>>"


class Notice:
    """A known notice: its words, and a compressor that has them as its dictionary."""

    def __init__(self, licence: str, text: str, close: float):
        self.licence = licence
        words = [word for word, _, _ in words_of(text)]
        self.size, self.spare = len(words), int(len(words) * (1 - close) + 1e-9)
        self.places = defaultdict(list)
        for place in reversed(range(len(words))):
            self.places[words[place]].append(place)
        content = zstandard.ZstdCompressionDict(" ".join(words).encode("utf-8", "replace"),
                                                dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(level=3, dict_data=content, write_content_size=False)

    def find(self, words: list[str], sign: int) -> tuple[int, int, int, int] | None:
        """The run of words around ``sign`` that differs least from the notice.

        Gives the number of added and of missing words, the run's start and its end; none if
        more than the ``spare`` words are missing.
        """
        starts, best = {}, None  # the latest start by notice words passed and words missing
        for end, word in enumerate(words):
            for place in self.places.get(word, ()):
                for missing in range(self.spare + 1):
                    start = end if missing == place and end <= sign else -1
                    for gap in range(min(missing, place) + 1):
                        start = max(start, starts.get((place - gap, missing - gap), -1))
                    if start < 0:
                        continue
                    starts[place + 1, missing] = max(start, starts.get((place + 1, missing), -1))
                    lost = missing + self.size - place - 1
                    if end >= sign and lost <= self.spare:
                        found = end + 1 - start - (self.size - lost), lost, start, end + 1
                        best = min(best or found, found, key=lambda run: (run[0] + run[1], run))
        return best


def words_of(text: str) -> list[tuple[str, int, int]]:
    """The words of a text in lower case, without numbers, each with its start and end."""
    return [("-".join(re.findall(r"\w+", word.group().lower())), word.start(), word.end())
            for word in _WORD.finditer(text) if not word.group().isdigit()]


class Scanner:
    """Compresses the words around each sign of a licence with each notice as a dictionary."""

    def __init__(self, notices: dict[str, tuple[str, ...]], close: float):
        self.notices = [Notice(name, text, close) for name, texts in notices.items() for text in texts]
        self.reach = 2 * max((notice.size for notice in self.notices), default=0)
        self.plain = zstandard.ZstdCompressor(level=3, write_content_size=False)

    def _block(self, text: str, words: list[tuple[str, int, int]], sign: int) -> tuple[int, int]:
        """The words of the sign's sentence that lie within reach of it."""
        def joined(place: int) -> bool:
            return not _SENTENCE_END.search(text, words[place - 1][2], words[place][1])
        first, last = sign, sign + 1
        while first > max(0, sign - self.reach) and joined(first):
            first -= 1
        while last < min(len(words), sign + self.reach + 1) and joined(last):
            last += 1
        return first, last

    def _saved(self, words: list[str], notice: Notice) -> float:
        data = " ".join(words).encode("utf-8", "replace")
        return 1 - len(notice.packer.compress(data)) / len(self.plain.compress(data))

    def scan(self, text: str | None) -> list[dict]:
        signs = [sign.start() for sign in _SIGN.finditer(text or "")]
        if not signs:
            return []
        spans = words_of(text)
        words, ends, runs = [word for word, _, _ in spans], [end for _, _, end in spans], []
        for sign in sorted({bisect_right(ends, start) for start in signs}):
            first, last = self._block(text, spans, sign)
            block = words[first:last]
            for place, notice in enumerate(self.notices):
                run = notice.find(block, sign - first) if self._saved(block, notice) > 0 else None
                if run:
                    added, missing, start, end = run
                    runs.append((added + missing, first + start, first + end, added, missing, place))
        found, taken = [], set()
        # words belong to the notice that they differ least from
        for _, start, end, added, missing, place in sorted(runs):
            if taken.isdisjoint(range(start, end)):
                taken.update(range(start, end))
                notice = self.notices[place]
                found.append((start, {
                    "licence": notice.licence, "notice": text[spans[start][1]:_TAIL.match(text, ends[end - 1]).end()],
                    "saved": round(self._saved(words[start:end], notice), 4), "added": added, "missing": missing}))
        return [notice for _, notice in sorted(found, key=lambda item: item[0])]


def licence_notices(text: Column | str, notices: dict[str, tuple[str, ...]] = NOTICES,
                    close: float = 0.9) -> Column:
    """The licence notices of a text, in order, as an array of structs.

    Around each word that speaks of a licence, the words of its sentence, as far as twice the
    longest notice reaches, are compressed with each known notice as a zstandard raw
    dictionary. Line breaks and comment marks count as spaces. Every notice that saves bytes is
    compared word by word and reported if it occurs to at least ``close``; where two overlap,
    the one that differs in fewer words. ``saved`` is the share of bytes saved, ``added`` and
    ``missing`` the words that differ between the notice's first and last word; numbers and
    case do not count. A null or empty text has no notices.
    """
    scanner: list[Scanner] = []

    def scan(texts: pd.Series) -> pd.Series:
        if not scanner:
            scanner.append(Scanner(notices, close))
        return pd.Series([scanner[0].scan(text) for text in texts], dtype=object)
    return F.coalesce(pandas_udf(scan, FOUND)(text), F.array().cast(FOUND))
