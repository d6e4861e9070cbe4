"""Nearest vectors by a forest of hash prefixes.

Every tree gives each vector a long string of bits, the sides of random planes
on which it lies, and keeps the strings in a sorted array; vectors with a common
prefix are neighbours there. A query descends to its longest match in each tree,
then ascends in all trees at once, a bit at a time, until the shared prefixes
cover enough rows. Only these are compared with it.

How many rows are enough depends on the vectors. Each block of rows finds out for
itself: some queries are compared with all of its rows, and the number doubles
until the forest finds ENOUGH_RECALL of their true neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.tables import written
from clickcredit.llm.vectors import met, packed, unit_rows

TREES = 48
BITS = 48  # a string fits the digits of a double
AUDITED = 48  # queries of a block that are also compared with all rows
ENOUGH_RECALL = 0.96
FIRST_ENOUGH = 256


class Forest:
    """Sorted hash strings of unit vectors, one array per tree."""

    def __init__(self, unit: np.ndarray) -> None:
        self.planes = np.random.default_rng(unit.shape[1]).normal(size=(TREES, unit.shape[1], BITS))
        codes = self.codes(unit)
        self.rows = np.argsort(codes, axis=1, kind="stable")
        self.sorted = np.take_along_axis(codes, self.rows, axis=1)

    def codes(self, unit: np.ndarray) -> np.ndarray:
        """Hash strings of each tree as numbers, the first bit being the highest."""
        bits = np.int64(1) << np.arange(BITS - 1, -1, -1)
        return np.stack([(unit @ planes > 0) @ bits for planes in self.planes])

    def _longest(self, codes: np.ndarray) -> np.ndarray:
        """Length of each query's longest prefix match in any tree."""
        longest = np.zeros(codes.shape[1], np.int64)
        for tree, wanted in zip(self.sorted, codes, strict=True):
            at = np.searchsorted(tree, wanted)
            for near in (np.maximum(at - 1, 0), np.minimum(at, len(tree) - 1)):
                longest = np.maximum(longest, BITS - np.frexp((tree[near] ^ wanted).astype(np.float64))[1])
        return longest

    def ascend(self, codes: np.ndarray, enough: int) -> tuple[np.ndarray, np.ndarray]:
        """Bounds in every tree's array of the rows whose prefixes cover ``enough`` places."""
        low, high = np.zeros(codes.shape, np.int64), np.zeros(codes.shape, np.int64)
        length, active = self._longest(codes), np.arange(codes.shape[1])
        while len(active):
            shift = BITS - length[active]
            first = codes[:, active] >> shift << shift
            last = first + (np.int64(1) << shift) - 1
            for k, tree in enumerate(self.sorted):
                low[k, active] = np.searchsorted(tree, first[k])
                high[k, active] = np.searchsorted(tree, last[k], side="right")
            active = active[((high - low)[:, active].sum(axis=0) < enough) & (length[active] > 0)]
            length[active] -= 1
        return low, high

    def candidates(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Rows between one query's bounds, in ascending order."""
        there = np.zeros(self.rows.shape[1], bool)
        for rows, first, last in zip(self.rows, low, high, strict=True):
            there[rows[first:last]] = True
        return np.flatnonzero(there)


def _best(unit: np.ndarray, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` of these ascending rows with the largest cosine, ties to the first, and the cosines."""
    cosines = np.einsum("ij,j->i", unit[rows], query)
    if len(rows) > k:
        close = cosines >= np.partition(cosines, -k)[-k]
        rows, cosines = rows[close], cosines[close]
    order = np.argsort(-cosines, kind="stable")[:k]
    return rows[order], cosines[order]


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for each row that ``queries`` selects.

    ``queries`` is a condition on vec_id. Returns (query_id, rank, vec_id,
    score): nearest first, ties to the smaller vec_id, the query's own row left
    out; fewer than ``k`` where the table holds no more. Vectors that are null,
    empty, zero, or hold null or non-finite numbers take no part, nor do rows
    without a vec_id; vectors of different size never meet. Rows that repeat a
    vec_id count as one. Other columns are not read. The search is approximate:
    it finds at least nine in ten of the true neighbours.
    """

    def run(rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows, asked = rows.sort_by("vec_id"), asked.sort_by("vec_id")
        if not rows.num_rows or not asked.num_rows:
            return pa.table({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
        ids, query_ids = rows["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        unit, wanted = unit_rows(rows["vector"]), unit_rows(asked["vector"])
        forest = Forest(unit)
        codes = forest.codes(wanted)

        def search(i: int, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return _best(unit, wanted[i], near[ids[near] != query_ids[i]], k)

        audited = np.linspace(0, len(wanted) - 1, min(AUDITED, len(wanted))).astype(int)
        true = [search(i, np.arange(len(ids)))[0] for i in audited]
        enough, found = FIRST_ENOUGH // 2, -1
        while found < ENOUGH_RECALL * sum(map(len, true)):
            enough *= 2
            low, high = forest.ascend(codes[:, audited], enough)
            found = sum(np.isin(t, forest.candidates(low[:, i], high[:, i])).sum() for i, t in enumerate(true))
        low, high = forest.ascend(codes, enough)
        best = [search(i, forest.candidates(low[:, i], high[:, i])) for i in range(len(wanted))]
        sizes = [len(near) for near, _ in best]
        return pa.table({"query_id": np.repeat(query_ids, sizes), "vec_id": ids[np.concatenate([near for near, _ in best])], "score": np.concatenate([cosines for _, cosines in best])})

    index = written(packed(vectors).where(F.col("vector") != F.expr("cast(repeat('\\0', size * 8) as binary)")), "vectors")
    found = met(index, index.where(queries)).applyInArrow(run, "query_id bigint, vec_id bigint, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
