"""Gradient-boosted trees for any number of classes, grown one level at a time.

Features are cut into at most ``BINS`` bins once, so a row is a few bytes, and rows that are equal
then are merged. Growing a level of all
classes' trees takes one pass: every task adds up gradients per class, tree node, feature and
bin, these sums are combined across tasks, and the driver picks the splits from them. Their size
depends on classes, features and depth, not on the rows. Gradients are counted in whole units,
which makes sums, and so the model, independent of how rows are spread. It also allows to add up only
the smaller child of each node: its sibling has what remains of the parent.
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
from tickerpulse.operators.layout import place_for_training

BINS = 128
#: Rows per task, 16 MB or so. Fewer rows grow all rounds in one task, without a job per tree level.
PARTITION_ROWS = 500_000
#: A gradient of one; the sums of 2 ** 33 rows stay exact.
UNIT = 1 << 20
#: Rows whose gradients are worked out at once.
CACHED_ROWS = 4096
#: Keeps leaves with few rows small.
SHRINK = 1.0
#: Rounds after which rows keep their scores instead of passing through all trees again.
KEEP_EVERY = 2


@dataclass
class Round:
    """One tree per class, each a complete binary tree in breadth-first order.

    A row goes right at a node if its bin of ``feature`` is above ``split``.
    """
    feature: np.ndarray   # class, node
    split: np.ndarray
    value: np.ndarray     # class, leaf


@dataclass
class Rows:
    """The rows of one partition: bins (feature, row), class numbers and scores so far (class, row).

    Where equal rows are merged, ``label`` has their number by class (class, row) instead.
    """
    bins: np.ndarray
    label: np.ndarray
    scores: np.ndarray


def merge_equal(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``bins`` as they first occur, and for each column its place among them."""
    padded = np.zeros((bins.shape[1], -(-len(bins) // 8) * 8), dtype=np.uint8)
    padded[:, :len(bins)] = bins.T
    words = padded.view(np.uint64).T
    order = np.lexsort(words)
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (words[:, order[1:]] != words[:, order[:-1]]).any(axis=0)
    # neighbours stay unlike each other: sums over runs of equal bins are slower
    first = order[fresh]
    rank, place = np.empty(len(first), dtype=np.int64), np.empty(len(order), dtype=np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    place[order] = rank[np.cumsum(fresh) - 1]
    return bins[:, np.sort(first)], place


def _node_of(bins: np.ndarray, feature: np.ndarray, split: np.ndarray, depth: int) -> np.ndarray:
    """The place among its level's nodes that each row reaches after ``depth`` steps."""
    node, rows, flat = np.zeros(bins.shape[1], dtype=np.int64), np.arange(bins.shape[1]), bins.ravel()
    for _ in range(depth):
        node = 2 * node + 1 + (flat[feature[node] * len(rows) + rows] > split[node])
    return node - (2 ** depth - 1)


def add_scores(bins: np.ndarray, scores: np.ndarray, rounds: list[Round]) -> np.ndarray:
    """Scores after further rounds."""
    scores = scores.copy()
    for trees in rounds:
        depth = trees.value.shape[1].bit_length() - 1
        for at in range(len(scores)):
            scores[at] += trees.value[at][_node_of(bins, trees.feature[at], trees.split[at], depth)]
    return scores


def as_shares(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _counted_together(bins: np.ndarray) -> list[list[int]]:
    """Groups of features: those of few values share a group as long as their combinations fit into ``BINS``."""
    widths = bins.max(axis=1).astype(int) + 1
    groups, size = [], BINS + 1
    for feature in np.argsort(widths, kind="stable"):
        if size * widths[feature] > BINS:
            groups.append([])
            size = 1
        groups[-1].append(int(feature))
        size *= widths[feature]
    return groups


def _coded(bins: np.ndarray) -> list[tuple]:
    """Each group of features that are counted together, with their widths and each row's combination of bins."""
    widths, coded = bins.max(axis=1).astype(int) + 1, []
    for group in _counted_together(bins):
        code = bins[group[0]]
        for feature in group[1:]:
            code = code * np.uint8(widths[feature]) + bins[feature]
        coded.append((group, [widths[feature] for feature in group], code))
    return coded


def _units(rows: Rows, scores: np.ndarray) -> np.ndarray:
    """Gradients and their slopes in whole units, as (class, side, row); equal rows are added up."""
    found = np.empty((len(scores), 2, scores.shape[1]))
    # few rows at a time, which stay within a core's cache
    for first in range(0, scores.shape[1], CACHED_ROWS):
        some = slice(first, first + CACHED_ROWS)
        label = rows.label[..., some]
        counts = (label if label.ndim == 2 else label == np.arange(len(scores))[:, None]).astype(float)
        together, shares = counts.sum(axis=0), as_shares(scores[:, some])
        found[:, 0, some] = counts * np.rint((1 - shares) * UNIT) + (together - counts) * np.rint(-shares * UNIT)
        found[:, 1, some] = together * np.rint(shares * (1 - shares) * UNIT)
    return found


def _add_up(coded: list[tuple], units: np.ndarray, nodes: list, level: int, fewer: np.ndarray | None) -> np.ndarray:
    """Sums of gradients and their slopes by class, node, feature and bin.

    ``nodes`` has the rows' places in the level, for each class. Below the root there is one node per
    parent: the child that ``fewer`` names (0 left, 1 right).
    """
    features, parents = sum(len(group) for group, _, _ in coded), 2 ** max(level - 1, 0)
    found = np.zeros((len(units), 2, parents, features, BINS), dtype=np.int64)
    whole = None if level else [code.astype(np.int64) for _, _, code in coded]
    for at, sides in enumerate(units):
        if level:
            node = nodes[at]
            picked = np.flatnonzero((node & 1) == fewer[at].take(node >> 1))
            first, sides = (node.take(picked) >> 1) * BINS, [side.take(picked) for side in sides]
        # one group at a time, which stays within a core's cache
        for place, (group, shape, code) in enumerate(coded):
            cells = first + code[picked] if level else whole[place]
            for side, values in enumerate(sides):
                table = np.bincount(cells, values, minlength=parents * BINS).reshape(parents, BINS)
                table = table[:, :int(np.prod(shape))].reshape(parents, *shape)
                for axis, feature in enumerate(group, 1):
                    others = tuple(other for other in range(1, len(group) + 1) if other != axis)
                    found[at, side, :, feature, :shape[axis - 1]] = table.sum(axis=others)
    return found


def _gradients(rows: Rows, rounds: list[Round], growing: Round, level: int, fewer: np.ndarray | None) -> np.ndarray:
    """The sums of one partition for a level of the trees that are growing."""
    nodes = [_node_of(rows.bins, *tree, level) for tree in zip(growing.feature, growing.split)]
    return _add_up(_coded(rows.bins), _units(rows, add_scores(rows.bins, rows.scores, rounds)), nodes, level, fewer)


def _with_siblings(counted: np.ndarray, above: np.ndarray | None, fewer: np.ndarray | None) -> np.ndarray:
    """The sums of all nodes of a level, from one child per parent and the parents' sums."""
    if above is None:
        return counted
    rest, right = above - counted, fewer[:, None, :, None, None] == 1
    both = np.stack([np.where(right, rest, counted), np.where(right, counted, rest)], axis=3)
    return both.reshape(*above.shape[:2], -1, *above.shape[3:])


def _grow(growing: Round, sums: np.ndarray, level: int, rate: float) -> np.ndarray:
    """Choose the best split of each node of a level; the last level also sets the leaves.

    Gives the child of each node that has less to add up (0 left, 1 right).
    """
    below = np.cumsum(sums / UNIT, axis=-1)
    gradient, slope = below[:, 0], below[:, 1]
    whole_gradient, whole_slope = gradient[..., :1, -1:], slope[..., :1, -1:]

    def worth(g, s):
        return g * g / (s + SHRINK)

    gain = worth(gradient, slope) + worth(whole_gradient - gradient, whole_slope - slope) - worth(whole_gradient, whole_slope)
    best = gain.reshape(*gain.shape[:2], -1).argmax(axis=-1)
    first, fewer = 2 ** level - 1, np.zeros(best.shape, dtype=np.int64)
    for at, node in np.ndindex(*best.shape):
        feature, split = divmod(int(best[at, node]), BINS)
        if gain[at, node, feature, split] <= 1e-9:
            feature, split = 0, BINS  # all rows go left
        growing.feature[at, first + node], growing.split[at, first + node] = feature, split
        fewer[at, node] = 2 * slope[at, node, feature, min(split, BINS - 1)] > slope[at, node, feature, -1]
        if 2 * (first + 1) == growing.value.shape[1]:
            left = np.array([gradient[at, node, feature, min(split, BINS - 1)], slope[at, node, feature, min(split, BINS - 1)]])
            right = np.array([gradient[at, node, feature, -1], slope[at, node, feature, -1]]) - left
            growing.value[at, 2 * node:2 * node + 2] = [rate * g / (s + SHRINK) for g, s in (left, right)]
    return fewer


def _new_round(classes: int, depth: int) -> Round:
    return Round(np.zeros((classes, 2 ** depth - 1), dtype=np.int64),
                 np.full((classes, 2 ** depth - 1), BINS, dtype=np.int64), np.zeros((classes, 2 ** depth)))


def _grow_in_place(rows: Rows, rounds: int, rate: float, depth: int) -> list[tuple]:
    """All rounds from the rows of one block, as plain arrays."""
    done, coded, scores = [], _coded(rows.bins), rows.scores.copy()
    flat, size = rows.bins.ravel(), rows.bins.shape[1]
    each = np.arange(size)
    for _ in range(rounds):
        growing, sums, fewer = _new_round(len(scores), depth), None, None
        units, nodes = _units(rows, scores), [np.zeros(size, dtype=np.int64) for _ in scores]
        for level in range(depth):
            sums = _with_siblings(_add_up(coded, units, nodes, level, fewer), sums, fewer)
            fewer = _grow(growing, sums, level, rate)
            own = slice(2 ** level - 1, 2 ** (level + 1) - 1)
            for at, node in enumerate(nodes):
                value = flat.take((growing.feature[at, own] * size).take(node) + each)
                nodes[at] = 2 * node + (value > growing.split[at, own].take(node))
        for at, node in enumerate(nodes):
            scores[at] += growing.value[at].take(node)
        done.append((growing.feature, growing.split, growing.value))
    return done


@dataclass
class BoostedTrees:
    """A fitted model: where each feature's bins end, the classes' starting scores and all rounds."""
    edges: list[list[float]]
    start: list[float]
    rounds: list[Round]

    def probabilities(self, features: Column) -> Column:
        """Each class's probability, in class order, from an array of feature values."""
        ship_by_value(sys.modules[__name__])
        # only values, as this class refers to modules that tasks may lack
        edges, first, rounds = self.edges, np.array(self.start), self.rounds

        def predict(rows: pd.Series) -> pd.Series:
            if not len(rows):
                return pd.Series([], dtype=object)
            bins = to_bins(np.stack(rows.to_numpy()), edges)
            start = np.repeat(first[:, None], len(rows), axis=1)
            return pd.Series(list(as_shares(add_scores(bins, start, rounds)).T))

        return F.pandas_udf(predict, "array<double>")(features)

    def as_dict(self) -> dict:
        return {"edges": self.edges, "start": self.start,
                "rounds": [[part.tolist() for part in (r.feature, r.split, r.value)] for r in self.rounds]}

    @classmethod
    def from_dict(cls, saved: dict) -> "BoostedTrees":
        return cls(saved["edges"], saved["start"], [Round(*map(np.array, parts)) for parts in saved["rounds"]])


def to_bins(values: np.ndarray, edges: list[list[float]]) -> np.ndarray:
    """The number of bin ends below each value, as (feature, row)."""
    return np.stack([np.searchsorted(ends, column) for ends, column in zip(edges, values.T)]).astype(np.uint8)


def fit_boosted_trees(train: DataFrame, label_col: str, features, classes: int, rounds: int = 100,
                      rate: float = 0.1, depth: int = 4, partition_rows: int = PARTITION_ROWS) -> BoostedTrees:
    """Fit to rows with class numbers from 0 in ``label_col`` and numeric ``features`` without nulls.

    Each level of a round sums up all partitions in one job. Rows that fill no more than one partition
    of ``partition_rows`` need no such sums: their task grows all rounds. The trees are the same.
    """
    ship_by_value(sys.modules[__name__])
    features = list(features)
    cuts = train.approxQuantile(features, [at / BINS for at in range(1, BINS)], 0.001)
    edges = [sorted(set(found)) for found in cuts]
    counts = {int(row[label_col]): row["count"] for row in train.groupBy(label_col).count().collect()}
    start = [float(np.log(counts.get(at, 0) + 1)) for at in range(classes)]

    def bin_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"bins": [to_bins(frame[features].to_numpy(dtype=float), edges).tobytes()],
                                    "label": [frame[label_col].to_numpy(dtype=np.uint8).tobytes()]})

    def gather(packed) -> Iterator[Rows]:
        packed = list(packed)
        if packed:
            label = np.concatenate([np.frombuffer(row["label"], dtype=np.uint8) for row in packed])
            bins, place = merge_equal(np.concatenate(
                [np.frombuffer(row["bins"], dtype=np.uint8).reshape(len(features), -1) for row in packed], axis=1))
            size = bins.shape[1]
            counts = np.bincount(label * np.int64(size) + place, minlength=classes * size).reshape(classes, size)
            yield Rows(bins, counts, np.repeat(np.array(start)[:, None], size, axis=1))

    placed = place_for_training(train.select(*features, label_col), partition_rows)
    blocks = placed.mapInPandas(bin_rows, "bins binary, label binary").rdd.mapPartitions(gather)
    if blocks.getNumPartitions() == 1:
        grown = blocks.map(lambda rows: _grow_in_place(rows, rounds, rate, depth)).first()
        return BoostedTrees(edges, start, [Round(*parts) for parts in grown])
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    done: list[Round] = []
    for number in range(rounds):
        fresh, earlier = done[number - number % KEEP_EVERY:], None
        if number and not fresh:
            # the first sums of this round also store the scores
            earlier, latest = blocks, done[-KEEP_EVERY:]
            blocks = blocks.map(lambda rows, latest=latest: Rows(rows.bins, rows.label, add_scores(rows.bins, rows.scores, latest)))
            blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
        growing, sums, fewer = _new_round(classes, depth), None, None
        for level in range(depth):
            counted = blocks.map(lambda rows: _gradients(rows, fresh, growing, level, fewer)).treeReduce(operator.add)
            sums = _with_siblings(counted, sums, fewer)
            fewer = _grow(growing, sums, level, rate)
            if earlier is not None and not level:
                earlier.unpersist()
        done.append(growing)
    blocks.unpersist()
    return BoostedTrees(edges, start, done)
