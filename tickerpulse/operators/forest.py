"""Random forests for any number of classes, each tree grown from all rows.

Features are cut into at most ``BINS`` bins once, and rows that are equal then are kept once. Every tree counts each row as often as a bootstrap
sample would hold it. While a node holds more than ``GROUP_ROWS`` rows, tasks add up its classes per
feature and bin, and only its split reaches the driver. The rows of a smaller node go to one task, which
grows everything below it. Counts are whole numbers, which makes the trees repeatable.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerpulse.functions.tasks import ship_by_value
from tickerpulse.operators import boosting
from tickerpulse.operators.boosting import merge_equal, to_bins
from tickerpulse.operators.layout import place_for_training

BINS = 32
#: Nodes with at most so many rows are grown by one task.
GROUP_ROWS = 1_000_000


@dataclass
class Tree:
    """Nodes as arrays. A row goes to ``left``, or to the node after it if its bin of ``feature`` is above ``split``.

    A leaf has -1 - n in ``left``, where n is its row of ``shares``; a node yet to be grown has 0.
    """
    feature: np.ndarray
    split: np.ndarray
    left: np.ndarray
    shares: np.ndarray   # leaf, class


def reach(tree: Tree, bins: np.ndarray) -> np.ndarray:
    """The node at which each row (a column of ``bins``) ends."""
    node, rows = np.zeros(bins.shape[1], dtype=np.int32), np.arange(bins.shape[1])
    while len(rows):
        at = node[rows]
        inner = tree.left[at] > 0
        rows, at = rows[inner], at[inner]
        node[rows] = tree.left[at] + (bins[tree.feature[at], rows] > tree.split[at])
    return node


def _count_cells(key: np.ndarray, label: np.ndarray, times: np.ndarray, size: int, classes: int) -> tuple:
    """The distinct keys below ``size`` in order, and how often each class has them."""
    both = key * classes + label
    if size * classes <= 8 * len(key):
        table = np.bincount(both, times, minlength=size * classes).reshape(size, classes)
        found = np.flatnonzero(table.any(axis=1))
        return found, table[found]
    bits = int(times.max()).bit_length()
    packed = np.sort(both << bits | times)
    both, times = packed >> bits, packed & ((1 << bits) - 1)
    first = np.flatnonzero(np.diff(both, prepend=-1))
    both, times = both[first], np.add.reduceat(times, first)
    fresh = np.diff(both // classes, prepend=-1) > 0
    table = np.zeros((np.count_nonzero(fresh), classes))
    table[np.cumsum(fresh) - 1, both % classes] = times
    return both[fresh] // classes, table


def _purity(counts: np.ndarray) -> np.ndarray:
    """Rows times the chance that two of them are of one class."""
    return (counts * counts).sum(axis=1) / np.maximum(counts.sum(axis=1), 1e-300)


def _choose_features(seed: tuple, nodes: int, features: int) -> np.ndarray:
    """Random features for each node to be split by: as many as the root of their number."""
    tried = int(np.ceil(np.sqrt(features)))
    return np.random.default_rng(seed).random((nodes, features)).argsort(axis=1)[:, :tried]


def _best_splits(cells, totals: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> tuple:
    """The best feature and bin of each node, and the classes that go left; feature -1 if no split helps.

    ``cells`` has, for each place in ``chosen``, the distinct node * BINS + bin with rows by class.
    """
    nodes = len(totals)
    best, feature = _purity(totals * weights) * (1 + 1e-9), np.full(nodes, -1)
    split, lefts = np.zeros(nodes, dtype=np.int64), np.zeros_like(totals)
    earlier = np.cumsum(totals, axis=0) - totals
    for place, (key, counts) in enumerate(cells):
        node = key // BINS
        left = np.cumsum(counts, axis=0) - earlier[node]
        worth = _purity(left * weights) + _purity((totals[node] - left) * weights)
        first = np.flatnonzero(np.diff(node, prepend=-1))
        top = np.maximum.reduceat(worth, first)
        hit = np.flatnonzero(worth == np.repeat(top, np.diff(first, append=len(node))))
        hit = hit[np.diff(node[hit], prepend=-1) > 0]
        better = top > best[node[hit]]
        at, hit = node[hit][better], hit[better]
        best[at], feature[at], split[at], lefts[at] = top[better], chosen[at, place], key[hit] % BINS, left[hit]
    return feature, split, lefts


def grow_below(bins: np.ndarray, label: np.ndarray, times: np.ndarray, weights: np.ndarray, depth: int,
               seed: tuple) -> Tree:
    """The tree below a node, from its rows, level by level."""
    classes, (features, n) = len(weights), bins.shape
    # a row's bins lie side by side, and ``first`` has where they begin
    flat, first, node, nodes = bins.T.ravel(), np.arange(n) * features, np.zeros(n, dtype=np.int64), 1
    label, times, made, leaves, levels, shares = label.astype(np.int64), times.astype(np.int64), 1, 0, [], []
    for level in range(depth + 1):
        totals = np.bincount(node * classes + label, times, minlength=nodes * classes).reshape(nodes, classes)
        if level < depth:
            chosen = _choose_features((*seed, level), nodes, features)
            cells = (_count_cells(node * BINS + flat.take(first + tried.take(node)), label, times, nodes * BINS, classes)
                     for tried in np.ascontiguousarray(chosen.T))
            feature, split, _ = _best_splits(cells, totals, weights, chosen)
        else:
            feature, split = np.full(nodes, -1), np.zeros(nodes, dtype=np.int64)
        inner = feature >= 0
        number = np.cumsum(inner) - 1
        levels.append((np.maximum(feature, 0), split, np.where(inner, made + 2 * number, -leaves - np.cumsum(~inner))))
        ended = totals[~inner] * weights
        shares.append(ended / ended.sum(axis=1, keepdims=True))
        leaves, made, nodes = leaves + len(ended), made + 2 * np.count_nonzero(inner), 2 * np.count_nonzero(inner)
        if not nodes:
            break
        # rows of pure nodes need no further look
        on = inner[node]
        first, node, label, times = first[on], node[on], label[on], times[on]
        node = 2 * number.take(node) + (flat.take(first + feature.take(node)) > split.take(node))
    feature, split, left = map(np.concatenate, zip(*levels))
    return Tree(feature.astype(np.uint8), split.astype(np.uint8), left.astype(np.int32),
                np.concatenate(shares).astype(np.float32))


def attach(top: Tree, below: dict[int, Tree]) -> Tree:
    """The whole tree: ``below`` has what was grown under nodes of ``top``."""
    parts, made, leaves = [top], len(top.left), len(top.shares)
    for node, tree in sorted(below.items()):
        left = np.where(tree.left > 0, tree.left + (made - 1), tree.left - leaves).astype(np.int32)
        top.feature[node], top.split[node], top.left[node] = tree.feature[0], tree.split[0], left[0]
        parts.append(Tree(tree.feature[1:], tree.split[1:], left[1:], tree.shares))
        made, leaves = made + len(left) - 1, leaves + len(tree.shares)
    return Tree(*[np.concatenate([getattr(part, name) for part in parts]) for name in ("feature", "split", "left", "shares")])


@dataclass
class Forest:
    """A fitted model: where each feature's bins end, and the trees."""
    edges: list[list[float]]
    trees: list[Tree]

    def probabilities(self, features: Column) -> Column:
        """Each class's mean share over the trees, in class order, from an array of feature values."""
        ship_by_value(boosting)
        ship_by_value(sys.modules[__name__])
        edges, trees = self.edges, self.trees

        def predict(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=object)
            bins = to_bins(np.stack(rows.to_numpy()), edges)
            found = sum(tree.shares[-1 - tree.left[reach(tree, bins)]].astype(float) for tree in trees)
            return pd.Series(list(found / found.sum(axis=1, keepdims=True)))

        return F.pandas_udf(predict, "array<double>")(features)

    def as_rows(self) -> list[tuple]:
        return [(number, *[bytearray(part.tobytes()) for part in (tree.feature, tree.split, tree.left, tree.shares)])
                for number, tree in enumerate(self.trees)]

    @classmethod
    def from_rows(cls, edges: list[list[float]], rows: list) -> "Forest":
        trees = []
        for _, feature, split, left, shares in sorted(rows, key=lambda row: row[0]):
            left = np.frombuffer(left, dtype=np.int32)
            trees.append(Tree(np.frombuffer(feature, dtype=np.uint8), np.frombuffer(split, dtype=np.uint8), left,
                              np.frombuffer(shares, dtype=np.float32).reshape(np.count_nonzero(left < 0), -1)))
        return cls(edges, trees)


SAVED = "tree int, feature binary, split binary, left binary, shares binary"


def fit_forest(train: DataFrame, label_col: str, features, classes: int, trees: int = 100, depth: int = 20,
               seed: int = 42, group_rows: int = GROUP_ROWS) -> Forest:
    """Fit to rows with class numbers from 0 in ``label_col`` and numeric ``features`` without nulls.

    Classes weigh the same in all, however many rows they have.
    """
    ship_by_value(boosting)
    ship_by_value(sys.modules[__name__])
    features = list(features)
    cuts = train.approxQuantile(features, [at / BINS for at in range(1, BINS)], 0.001)
    edges = [sorted(set(found)) for found in cuts]
    counts = {int(row[label_col]): row["count"] for row in train.groupBy(label_col).count().collect()}
    total = sum(counts.values())
    weights = np.array([total / (classes * counts[at]) if at in counts else 0.0 for at in range(classes)])

    def bin_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"bins": [to_bins(frame[features].to_numpy(dtype=float), edges).tobytes()],
                                    "label": [frame[label_col].to_numpy(dtype=np.uint8).tobytes()]})

    def gather(packed) -> Iterator[tuple]:
        packed = list(packed)
        if packed:
            bins = np.concatenate([np.frombuffer(row["bins"], dtype=np.uint8).reshape(len(features), -1) for row in packed], axis=1)
            label = np.concatenate([np.frombuffer(row["label"], dtype=np.uint8) for row in packed])
            merged, place = merge_equal(np.vstack([bins, label]))
            yield merged[:-1], merged[-1], place

    blocks = (place_for_training(train.select(*features, label_col))
              .mapInPandas(bin_rows, "bins binary, label binary").rdd.mapPartitions(gather)
              .persist(StorageLevel.MEMORY_AND_DISK))

    def drawn(block: int, tree: int, place: np.ndarray) -> np.ndarray:
        """How often a tree counts each distinct row; every row is drawn by itself."""
        return np.bincount(place, np.random.default_rng((seed, tree, block)).poisson(1.0, len(place))).astype(np.uint32)

    tops = [Tree(np.zeros(1, np.uint8), np.zeros(1, np.uint8), np.zeros(1, np.int32), np.zeros((0, classes), np.float32))
            for _ in range(trees)]
    large = {tree: np.array([0]) for tree in range(trees)} if total > group_rows else {}
    level = 0
    while large and level < depth:
        large = _split_large(blocks, tops, large, drawn, weights, (seed, level), group_rows, level + 1 == depth)
        level += 1

    levels = [_levels(top) for top in tops]

    def deal(block: int, parts) -> Iterator[tuple]:
        for bins, label, place in parts:
            for tree, top in enumerate(tops):
                times = drawn(block, tree, place)
                rows = np.flatnonzero(times)
                node = reach(top, bins[:, rows])
                for at in np.flatnonzero(top.left == 0):
                    own = rows[node == at]
                    if len(own):
                        yield (tree, int(at)), (block, bins[:, own], label[own], times[own])

    def grow(item) -> tuple:
        (tree, node), parts = item
        _, bins, label, times = zip(*sorted(parts, key=lambda part: part[0]))
        return tree, node, grow_below(np.concatenate(bins, axis=1), np.concatenate(label), np.concatenate(times), weights,
                                      depth - int(levels[tree][node]), (seed, tree, node))

    open_nodes = sum(np.count_nonzero(top.left == 0) for top in tops)
    below: list[dict] = [{} for _ in tops]
    if open_nodes:
        # one number per node, so that nodes spread evenly over the tasks
        place = {key: at for at, key in enumerate((tree, int(node)) for tree, top in enumerate(tops)
                                                  for node in np.flatnonzero(top.left == 0))}
        grown = blocks.mapPartitionsWithIndex(deal).groupByKey(min(open_nodes, 2000), place.get).map(grow)
        for tree, node, found in grown.collect():
            below[tree][node] = found
    blocks.unpersist()
    return Forest(edges, [attach(top, found) for top, found in zip(tops, below)])


def _levels(top: Tree) -> np.ndarray:
    """How far each node is from the root."""
    level = np.zeros(len(top.left), dtype=np.int64)
    for node in np.flatnonzero(top.left > 0):   # parents come before their children
        level[top.left[node]:top.left[node] + 2] = level[node] + 1
    return level


def _split_large(blocks, tops: list[Tree], large: dict, drawn, weights: np.ndarray, seed: tuple, group_rows: int,
                 last: bool) -> dict:
    """Split the ``large`` nodes of all trees by sums over all blocks; gives the children that are large again."""
    classes = len(weights)

    def count(block: int, parts) -> Iterator[tuple]:
        for bins, label, place in parts:
            for tree, nodes in large.items():
                times = drawn(block, tree, place)
                number = np.full(len(tops[tree].left), -1)
                number[nodes] = np.arange(len(nodes))
                node = number[reach(tops[tree], bins)]
                rows = np.flatnonzero((node >= 0) & (times > 0))
                node, chosen = node[rows], _choose_features((*seed, tree), len(nodes), len(bins))
                yield tree, np.stack([np.bincount(
                    (node * BINS + bins[chosen[node, place], rows]) * classes + label[rows], times[rows],
                    minlength=len(nodes) * BINS * classes) for place in range(chosen.shape[1])])

    features = blocks.map(lambda block: len(block[0])).first()

    def choose(item) -> tuple:
        tree, sums = item
        nodes = len(large[tree])
        tables = sums.reshape(len(sums), nodes * BINS, classes)
        totals = tables[0].reshape(nodes, BINS, classes).sum(axis=1)
        cells = ((np.arange(nodes * BINS), table) for table in tables)
        return tree, totals, *_best_splits(cells, totals, weights, _choose_features((*seed, tree), nodes, features))

    left_over = {}
    for tree, totals, feature, split, lefts in blocks.mapPartitionsWithIndex(count).reduceByKey(operator.add).map(choose).collect():
        top, again = tops[tree], []
        for at, node in enumerate(large[tree]):
            sides = [(node, totals[at])]
            if feature[at] >= 0:
                made = len(top.left)
                top.feature[node], top.split[node], top.left[node] = feature[at], split[at], made
                top = Tree(np.append(top.feature, [0, 0]).astype(np.uint8), np.append(top.split, [0, 0]).astype(np.uint8),
                           np.append(top.left, [0, 0]).astype(np.int32), top.shares)
                sides = [(made, lefts[at]), (made + 1, totals[at] - lefts[at])]
            for side, found in sides:
                if feature[at] < 0 or last or np.count_nonzero(found) < 2:
                    top.left[side] = -1 - len(top.shares)
                    share = found * weights
                    top.shares = np.vstack([top.shares, share / share.sum()]).astype(np.float32)
                elif found.sum() > group_rows:
                    again.append(side)
        tops[tree] = top
        if again:
            left_over[tree] = np.array(again)
    return left_over
