"""Nearest vectors by inner product with a forest of hash-prefix trees."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

BITS = 64


class PrefixForest:
    """Trees over the hash strings of vectors, each a sorted array.

    A tree hashes a vector to one bit for each of 64 random directions. Vectors that share
    a prefix lie side by side in the sorted array, so a prefix of any length is one slice.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.directions = draw.standard_normal((trees, vectors.shape[1], BITS))
        codes = [self._codes(vectors, tree) for tree in range(trees)]
        self.order = [np.argsort(code, kind="stable") for code in codes]
        self.sorted = [code[order] for code, order in zip(codes, self.order)]

    def _codes(self, vectors: np.ndarray, tree: int) -> np.ndarray:
        bits = np.packbits(vectors @ self.directions[tree] > 0, axis=1)
        return bits.view(">u8")[:, 0].astype(np.uint64)

    def candidates(self, queries: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """For each query, the vectors that share its longest prefixes, ``wanted`` or more.

        All trees start at the full hash and ascend together, one bit at a time, until
        their slices hold enough vectors.
        """
        codes = [self._codes(queries, tree) for tree in range(len(self.order))]
        size = len(self.order[0])
        open_, depth = np.ones(len(queries), dtype=bool), BITS
        low = np.zeros((len(self.order), len(queries)), dtype=np.int64)
        high = np.full_like(low, size)
        while depth and open_.any():
            rest = np.uint64(2 ** (BITS - depth) - 1)
            some = np.flatnonzero(open_)
            for tree, code in enumerate(codes):
                low[tree, some] = np.searchsorted(self.sorted[tree], code[some] & ~rest, "left")
                high[tree, some] = np.searchsorted(self.sorted[tree], code[some] | rest, "right")
            # slices of different trees overlap; count what they would hold by chance
            missed = np.prod(1 - (high - low)[:, some] / size, axis=0)
            open_[some[(1 - missed) * size >= wanted]] = False
            depth -= 1
        low[:, open_], high[:, open_] = 0, size
        for query in range(len(queries)):
            found = np.zeros(size, dtype=bool)
            for tree, order in enumerate(self.order):
                found[order[low[tree, query]:high[tree, query]]] = True
            yield np.flatnonzero(found)


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, share: float = 0.5, least: int = 1_000,
            trees: int = 32, block_rows: int = 16_384, query_rows: int = 4_096, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query row.

    ``vectors`` are dealt into blocks of about ``block_rows`` rows, each indexed by a forest
    of its own; queries visit every block in groups of ``query_rows``. From a block a query
    scores the candidates with which it shares the longest hash prefixes: at least ``share``
    of the block and ``least`` vectors. Scores are exact, in double precision. A larger share
    finds more: how much is needed depends on how the vectors cluster.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, nearest first, ties to
    the smaller id; fewer than ``k`` rows if there are no more candidates. A row is never its
    own neighbour. Vectors that are null, empty, all zero or hold null or non-finite
    components take no part, nor do rows with a null id. All vectors need the same length.
    """
    def usable(rows: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        return (rows.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("vector"))
                .where(_usable(F.col("vector")) & F.col("vec_id").isNotNull()).distinct())

    vectors, queries = usable(vectors), usable(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    groups = max(1, -(-queries.count() // query_rows))

    def spread(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {others - 1}L)"))))

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if not len(block) or not len(asked):
            return pd.DataFrame({name: [] for name in columns})
        block = block.sort_values("vec_id")
        ids, rows = block["vec_id"].to_numpy(), np.stack(block["vector"].to_numpy())
        wanted = max(share * len(ids), least)
        lines, found = np.stack(asked["vector"].to_numpy()), []
        for query, line, near in zip(asked["vec_id"], lines,
                                     PrefixForest(rows, trees).candidates(lines, wanted)):
            near = near[ids[near] != query]
            scores = rows[near] @ line
            if len(near) > k:
                bar = np.partition(scores, -k)[-k]
                near, scores = near[scores >= bar], scores[scores >= bar]
            best = np.argsort(-scores, kind="stable")[:k]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found, ignore_index=True)

    keys = ["block", "group"]
    found = (spread(vectors, "block", blocks, "group", groups).groupBy(*keys)
             .cogroup(spread(queries, "group", groups, "block", blocks).groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
