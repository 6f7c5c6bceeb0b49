"""Linking against large alias tables, inside the JVM.

Testing every alias on every text takes too long beyond a few hundred aliases. Here each alias is
filed under its rarest group of four letters (whole, if it is shorter). A text is cut into such
groups once, and only the aliases filed under one of them are looked for in it. The index is a
literal of the plan: small maps in an array, found by a hash of the group.
"""

from __future__ import annotations

import json
from collections import Counter
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerpulse.functions.binding import let
from tickerpulse.functions.text import mentions

WIDTH = 4
_SLOTS = "array<map<string,array<struct<rank:int,alias:string,ticker:string>>>>"


def _groups(alias: str) -> set[str]:
    return {alias[at:at + WIDTH] for at in range(max(1, len(alias) - WIDTH + 1))}


def file_aliases(alias_list) -> dict[str, list[dict]]:
    """Each alias, with its rank, under the one of its letter groups that fewest aliases have."""
    first = {}
    for rank, (alias, ticker) in enumerate(alias_list):
        if alias:
            first.setdefault(alias, {"rank": rank, "alias": alias, "ticker": ticker})
    shared = Counter(group for alias in first for group in _groups(alias))
    index: dict[str, list[dict]] = {}
    for alias, entry in first.items():
        index.setdefault(min(_groups(alias), key=lambda group: (shared[group], group)), []).append(entry)
    return index


def _text_groups(text: Column, widths: list[int]) -> Column:
    """The distinct letter groups of a text, of each width."""
    def of_width(letters: Column, width: int) -> Column:
        return F.transform(letters, lambda _, at: F.concat(*[
            F.coalesce(F.get(letters, at + step), F.lit("")) for step in range(width)]))

    return let(F.split(text, ""), lambda letters: F.array_distinct(F.concat(*[of_width(letters, width) for width in widths])))


def find_alias(lower_text: Column, alias_list, whole_words: bool = False) -> Column:
    """Struct(rank, alias, ticker) of the first alias (by list order) that the text mentions, or null."""
    index = file_aliases(alias_list)
    slots: list[dict] = [{} for _ in range(len(index) // 4 + 1)]
    for group, entries in index.items():
        slots[crc32(group.encode()) % len(slots)][group] = entries
    table = F.from_json(F.lit(json.dumps(slots)), _SLOTS)
    widths = sorted({len(group) for group in index}) or [WIDTH]

    def search(text: Column) -> Column:
        filed = F.transform(_text_groups(text, widths), lambda group: F.try_element_at(
            F.get(table, F.pmod(F.crc32(group), F.lit(len(slots))).cast("int")), group))
        candidates = F.flatten(F.filter(filed, lambda entries: entries.isNotNull()))
        return F.array_min(F.filter(candidates, lambda entry: mentions(text, entry["alias"], whole_words)))

    return let(lower_text, search)
