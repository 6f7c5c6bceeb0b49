"""Benchmark items inside documents: MinHash containment search, then exact containment."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import pandas_udf

from .shingles import WIDTH, hash_family, word_runs, word_shingles

#: Hash functions of the search. An item that a document holds to three quarters shares
#: at least a sixth of its window's shingles, so all 64 minima differ once in 100,000 cases.
HASHES = 64
#: Items of up to so many shingles fill too little of a window and are looked up directly.
FEW = 2
#: Shingles of the smallest size class; each further class doubles it.
SMALLEST = 16
PREFIX_SHIFT = np.uint64(64 - 18)
FOUND = "array<struct<item_id:long,n_shared:int,n_shingles:int>>"


class ItemIndex:
    """The hash minima of benchmark items, by size class, and their full shingle sets."""

    def __init__(self, items: list[tuple[int, str]]):
        self.family = hash_family(HASHES, seed=5)
        self.sets, self.widths, sizes, few = {}, {}, defaultdict(list), defaultdict(list)
        for place, (_, text) in enumerate(items):
            found = np.unique(word_shingles(text))
            if not len(found):
                continue
            self.sets[place] = found
            self.widths[place] = min(WIDTH, len((text or "").encode("utf-8", "replace").split()))
            if len(found) <= FEW:
                few[self.widths[place]].append(place)
            else:
                sizes[max(0, int(np.ceil(np.log2(len(found) / SMALLEST))))].append(place)
        self.ids = [item_id for item_id, _ in items]
        self.few = {}
        for width, places in few.items():
            keys = np.concatenate([self.sets[place] for place in places])
            owners, order = np.repeat(places, [len(self.sets[place]) for place in places]), np.argsort(keys)
            self.few[width] = keys[order], owners[order]
        self.classes = {}
        for size, places in sizes.items():
            least = np.stack([self._hashed(self.sets[place]).min(axis=1) for place in places])
            keys, owners = least.ravel(), np.repeat(places, HASHES)
            order = np.argsort(keys, kind="stable")
            known = np.zeros(2 ** 18, dtype=bool)  # which leading bits occur at all
            known[keys >> PREFIX_SHIFT] = True
            self.classes[size] = keys[order], owners[order], known

    def _hashed(self, shingles: np.ndarray) -> np.ndarray:
        factors, offsets = self.family
        return np.multiply.outer(factors, shingles) + offsets[:, None]

    def _block_minima(self, shingles: np.ndarray) -> np.ndarray:
        """Minima of each run of ``SMALLEST`` shingles."""
        blocks = -(-len(shingles) // SMALLEST)
        padded = np.concatenate([shingles, np.repeat(shingles[-1:], blocks * SMALLEST - len(shingles))])
        padded, parts = padded.reshape(blocks, SMALLEST), []
        for start in range(0, blocks, 32):
            # first members of all blocks lie side by side, then the second ones, and so on
            members = np.ascontiguousarray(padded[start:start + 32].T)
            parts.append(self._hashed(members.ravel()).reshape(HASHES, *members.shape).min(axis=1))
        return np.concatenate(parts, axis=1)

    def candidates(self, shingles: np.ndarray) -> set[int]:
        """Items that share a minimum with a window of their own size class.

        Two neighbouring blocks form a window, so every run as long as a block lies in one.
        """
        least, found = self._block_minima(shingles), set()
        for size in range(max(self.classes, default=-1) + 1):
            if size:
                halves = least[:, ::2].copy()
                np.minimum(halves[:, :least.shape[1] // 2], least[:, 1::2],
                           out=halves[:, :least.shape[1] // 2])
                least = halves
            if size in self.classes:
                keys, owners, known = self.classes[size]
                # a window's minimum is the minimum of one of its blocks
                seen = least[known[least >> PREFIX_SHIFT]]
                first, last = (np.searchsorted(keys, seen, side) for side in ("left", "right"))
                for one in np.flatnonzero(last > first):
                    found.update(owners[first[one]:last[one]].tolist())
        return found

    def search(self, text: str | None, percent: int) -> list[tuple[int, int, int]]:
        """Items of which ``text`` holds ``percent`` of the shingles: id, shared, all."""
        shingles = word_shingles(text)
        if not len(shingles):
            return []
        found, places, whole = [], self.candidates(shingles), {}
        for width, (keys, owners) in self.few.items():
            whole[width] = np.unique(word_runs(text, width))
            places.update(owners[np.isin(keys, whole[width])].tolist())
        for place in sorted(places):
            item, width = self.sets[place], self.widths[place]
            if width not in whole:
                whole[width] = np.unique(shingles)
            shared = int(np.isin(item, whole[width], assume_unique=True).sum())
            if 100 * shared >= percent * len(item):
                found.append((self.ids[place], shared, len(item)))
        return found


def benchmark_items(text: Column | str, items: list[tuple[int, str]], percent: int = 75) -> Column:
    """The benchmark items that a text contains, as an array of structs."""
    index = ItemIndex(items)

    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("item_id", "n_shared", "n_shingles"), hit))
                           for hit in index.search(text, percent)] for text in texts], dtype=object)
    return pandas_udf(search, FOUND)(text)


def mark_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                      item_id_col: str = "item_id", item_text_col: str = "text",
                      percent: int = 75, items_per_scan: int = 20_000,
                      found_col: str = "benchmark_items") -> DataFrame:
    """Add to each document the benchmark items that it contains.

    An item counts when at least ``percent`` of its distinct five-word shingles occur in
    the document. Items are grouped into size classes that double; a document is cut into
    windows of each class, so short items inside long texts still share a good part of a
    window and one of 64 hash minima finds them. The full sets then decide. Items of one or
    two shingles are looked up directly; one of fewer than five words counts where all its
    words stand in a row.

    Documents are scanned in place, without a shuffle. The index travels to the tasks:
    a benchmark of over ``items_per_scan`` items is searched in several scans of that size.
    A null or blank text contains nothing. Items that are null or blank
    are never found; items that repeat are each reported. An existing column called
    ``found_col`` is replaced; all others pass through unchanged.
    """
    rows = benchmark.select(F.col(item_id_col).cast("long"), item_text_col).toLocalIterator()
    found, batch = [], []
    for row in rows:
        batch.append(tuple(row))
        if len(batch) == items_per_scan:
            found.append(benchmark_items(text_col, batch, percent))
            batch = []
    if batch or not found:
        found.append(benchmark_items(text_col, batch, percent))
    return docs.withColumn(found_col, F.concat(*found) if len(found) > 1 else found[0])
