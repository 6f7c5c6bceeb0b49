"""Stretches of a text that repeat a few words over and over, such as a model stuck in a loop.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are the same)
that covers several periods and that neither neighbouring word continues.

Runs come from the suffix automaton of the words. Its suffix links form a tree in which the
path from a prefix's state to the root holds every ending of that prefix. Each appended word
claims its path (the access operation of link-cut trees), so a path consists of a few pieces
whose words were all last seen ending at the same earlier place. If the distance from there is
no longer than the piece's longest ending, the two occurrences touch: a square, whose start is
the start of its run. The last word that confirms it is the run's end.

Most text repeats nothing nearby. The automaton is therefore built only over passages in which
every short word sequence recurs near enough to belong to a run; no run lies outside of them.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.functions import pandas_udf

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """Longest ending and suffix link of every state, and the state of every prefix. State 0 is the root."""
    longest, link, steps, prefixes = [0], [-1], [{}], []
    last = 0
    for word in words:
        state = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = state
            at = link[at]
        if at >= 0:
            target = steps[at][word]
            if longest[target] != longest[at] + 1:
                copy = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[target])
                steps.append(dict(steps[target]))
                link[target] = copy
                while at >= 0 and steps[at].get(word) == target:
                    steps[at][word] = copy
                    at = link[at]
                target = copy
            link[state] = target
        prefixes.append(state)
        last = state
    return longest, link, prefixes


class LastSeen:
    """Where the words of each tree path were last seen, kept per path piece in splay trees.

    ``upper`` and ``lower`` are the children towards the root and away from it; ``above`` is
    the parent in the splay tree or, from the top of a piece, the next piece up.
    """

    def __init__(self, parents: list[int]):
        # node 0 stands for "none", so tree node k is kept at k + 1
        self.above = [0] + [parent + 1 for parent in parents]
        self.upper = [0] * len(self.above)
        self.lower = [0] * len(self.above)
        self.seen = [-1] * len(self.above)

    def _rotate(self, node: int) -> None:
        above, upper, lower = self.above, self.upper, self.lower
        parent = above[node]
        top = above[parent]
        if upper[top] == parent:
            upper[top] = node
        elif lower[top] == parent:
            lower[top] = node
        above[node] = top
        if upper[parent] == node:
            moved = upper[parent] = lower[node]
            lower[node] = parent
        else:
            moved = lower[parent] = upper[node]
            upper[node] = parent
        above[parent] = node
        if moved:
            above[moved] = parent

    def _raise(self, node: int) -> None:
        """Make ``node`` the top of its piece; the top alone knows when the piece was seen."""
        above, upper, lower = self.above, self.upper, self.lower
        while True:
            parent = above[node]
            if not parent or (upper[parent] != node and lower[parent] != node):
                return
            top = above[parent]
            if top and (upper[top] == parent or lower[top] == parent):
                self.seen[node] = self.seen[top]
                self._rotate(parent if (upper[top] == parent) == (upper[parent] == node) else node)
            else:
                self.seen[node] = self.seen[parent]
            self._rotate(node)

    def claim(self, node: int, place: int) -> list[tuple[int, int]]:
        """Mark the path from ``node`` to the root as seen at ``place``.

        Gives the pieces it had until then, as (deepest node on the path, where last seen).
        """
        pieces, below, at = [], 0, node + 1
        while at:
            self._raise(at)
            pieces.append((at - 1, self.seen[at]))
            cut = self.lower[at]
            if cut:
                self.seen[cut] = self.seen[at]
            self.lower[at] = below
            below, at = at, self.above[at]
        self.seen[below] = place
        return pieces


def runs_of(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), by start and period."""
    longest, link, prefixes = suffix_automaton(words)
    tree, ends = LastSeen(link), {}
    for place, state in enumerate(prefixes):
        for deepest, seen in tree.claim(state, place):
            period = place - seen
            if seen >= 0 and longest[deepest] >= period:
                ends[seen - longest[deepest] + 1, period] = place
    runs = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((run for run in runs if run[1] >= max(min_words, min_periods * run[2])),
                  key=lambda run: (run[0], run[2]))


def repetitive_passages(words: list, min_words: int, min_periods: int) -> list[tuple[int, int]]:
    """Passages (start, end) that together hold every run whole.

    In a run, each sequence of ``width`` words recurs one period away. A passage is kept while
    its sequences recur within the longest period that a run of its length can have.
    """
    width = 1 + min(max(min_words, min_periods * q) - 2 * q for q in range(1, min_words + 1))
    if len(words) < min_words:
        return []
    codes = np.fromiter(map(crc32, words), dtype=np.uint64, count=len(words))
    marks = np.zeros(len(codes) - width + 1, dtype=np.uint64)
    for slot in range(width):
        marks = marks * _FACTOR + codes[slot:slot + len(marks)]
    order = np.argsort(marks, kind="stable")
    gaps = np.where(marks[order[1:]] == marks[order[:-1]], np.diff(order), len(words))
    if gaps.min(initial=len(words)) == len(words):
        return []
    nearest = np.full(len(marks), len(words))
    nearest[order[1:]] = gaps
    nearest[order[:-1]] = np.minimum(nearest[order[:-1]], gaps)
    kept = nearest < len(words)
    while True:
        edges = np.flatnonzero(np.diff(np.concatenate(([False], kept, [False])).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2] + width - 1
        sizes = ends - starts
        allowed = np.where(sizes >= min_words, sizes // min_periods, 0)
        fits = kept.copy()
        fits[kept] = nearest[kept] <= np.repeat(allowed, sizes - width + 1)
        if (fits == kept).all():
            return list(zip(starts.tolist(), ends.tolist()))
        kept = fits


def split_words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8, between ASCII white space."""
    return (text or "").encode("utf-8", "replace").split()


def find_runs(words: list, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """All runs of a word list, by start and period."""
    return [(start + first, length, period)
            for start, end in repetitive_passages(words, min_words, min_periods)
            for first, length, period in runs_of(words[start:end], min_words, min_periods)]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words, joined by spaces, with only the first period of each run left."""
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[place] for place in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "replace")


def repeated_passages(text: str | Column, min_words: int = 6, min_periods: int = 4) -> Column:
    """Find where a text repeats itself, and the text without the repeats.

    Gives ``runs``, each with its first word's number ``start``, ``length`` and ``period`` in
    words and sorted by start and period, and ``collapsed``: the words that remain, joined by
    single spaces, if each run keeps its first period only. Words are what stands between ASCII
    white space and must match exactly. A run has at least ``min_words`` words and
    ``min_periods`` periods (2 or more). A null or blank text has no runs and an empty
    ``collapsed``. Rows are judged one by one, so repeated rows get equal results.
    """
    if min_periods < 2 or min_words < 2:
        raise ValueError("a run has at least two words and two periods")

    @pandas_udf("runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    def passages(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for one in texts:
            words = split_words(one)
            runs = find_runs(words, min_words, min_periods)
            rows.append(([dict(zip(("start", "length", "period"), run)) for run in runs],
                         without_repeats(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return passages(F.col(text) if isinstance(text, str) else text)


def most_repetitive(runs: Column) -> Column:
    """The run with the most periods, compared exactly; the earliest, then shortest period, among equals."""
    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]),
                      run).otherwise(best)
    return F.reduce(runs, F.get(runs, F.lit(0)), better)
