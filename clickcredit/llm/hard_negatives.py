"""Hard negatives for contrastive training, by a vertical scan of the embeddings.

Vectors are laid out by dimension. An anchor reads the dimensions in descending
order of its own numbers' magnitude and adds up partial scores; the least and
largest number of each unread dimension bound what a row can still gain. Rows
that can no longer be among the wanted ones drop out, until the rest is exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickcredit.llm.tables import written
from clickcredit.llm.vectors import matrix, met, packed

STEP = 8  # dimensions that are read between two looks at the bounds


def vertical_scan(dimensions: np.ndarray, anchor: np.ndarray, rows: np.ndarray, possible: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows that stay possible to the end, and their inner products with the anchor.

    ``possible`` gets the least and the largest score that each row can still
    have and tells which rows to keep.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * dimensions.min(axis=1), anchor * dimensions.max(axis=1)])[:, order]
    rest = np.cumsum(np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1], axis=1)[:, ::-1]
    rest = np.concatenate([rest, np.zeros((2, 1), np.int64)], axis=1)
    scores = np.zeros(len(rows), np.int64)
    for start in range(0, len(order), STEP):
        for i in order[start : start + STEP]:
            scores += anchor[i] * dimensions[i, rows]
        least, largest = rest[:, min(start + STEP, len(order))]
        kept = possible(scores + least, scores + largest)
        if not kept.all():
            rows, scores = rows[kept], scores[kept]
    return rows, scores


def _top(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows that may be among the ``k`` of largest score."""
    return lambda least, largest: largest >= np.partition(least, -k)[-k] if len(least) > k else np.ones(len(least), bool)


def _top_of_windows(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Rows that may be among the ``k`` of largest score in any of the windows (lowest, highest)."""

    def possible(least: np.ndarray, largest: np.ndarray) -> np.ndarray:
        kept = np.zeros(len(least), bool)
        for lowest, highest in windows:
            inside = least[(least >= lowest) & (largest <= highest)]
            enough = np.partition(inside, -k)[-k] if len(inside) >= k else lowest
            kept |= (least <= highest) & (largest >= enough)
        return kept

    return possible


def _first(rows: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` rows of largest score, ties to the first row."""
    order = np.lexsort([rows, -scores])[:k]
    return rows[order], scores[order]


def _columns(names: list[str], parts: list[tuple]) -> pa.Table:
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *each]) for name, each in zip(names, zip(*parts, strict=True) if parts else [()] * len(names), strict=True)})


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """Labelled vectors whose numbers, as whole multiples of 1 / ``scale``, have scores that fit 8 bytes."""
    largest = F.array_max(F.transform(F.col("embedding").cast("array<double>"), lambda x: F.abs(x) * scale))
    fits = F.coalesce(largest < F.sqrt(F.lit(2.0**61) / F.size("embedding")), F.lit(False))
    return packed(vectors.where(fits), F.col("label").cast("bigint").alias("label")).where("label is not null")


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high as an anchor's positives.

    Each number x becomes floor(``scale`` * x); a row's score is its inner
    product with the anchor. ``anchors`` is a condition on vec_id. An anchor's
    positives are its ``positives`` best other rows of its label. For each of
    them, the ``negatives`` best rows of other labels are returned whose scores
    lie between ``percent`` hundredths of the positive's score and that score:
    (anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score). Ties go to the smaller vec_id. A positive below 0 has no
    such rows.

    Rows with a null vec_id, label or vector, an empty one, one with a null or
    non-finite number, or numbers so large that scores would not fit 8 bytes
    take no part; vectors of different size never meet. Rows that repeat a
    vec_id count as one. Other columns are not read.
    """

    def dimensions(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
        rows = rows.sort_by("vec_id")
        return rows, np.ascontiguousarray(np.floor(matrix(rows["vector"]) * scale).astype(np.int64).T)

    def best_of_label(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            rows, columns = dimensions(rows)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked, wanted = dimensions(asked)
            for anchor, label, numbers in zip(asked["vec_id"].to_numpy(), asked["label"].to_numpy(), wanted.T, strict=True):
                near, scores = _first(*vertical_scan(columns, numbers, np.flatnonzero((labels == label) & (ids != anchor)), _top(positives)), positives)
                found.append((np.full(len(near), anchor), ids[near], scores))
        return _columns(["anchor_id", "positive_id", "positive_score"], found)

    def best_of_others(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and asked.num_rows:
            rows, columns = dimensions(rows)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            asked, wanted = dimensions(asked)
            for anchor, label, highest, numbers in zip(asked["vec_id"].to_numpy(), asked["label"].to_numpy(), asked["scores"].to_pylist(), wanted.T, strict=True):
                windows = [(-(-percent * score // 100), score) for score in highest]
                near, scores = vertical_scan(columns, numbers, np.flatnonzero(labels != label), _top_of_windows(windows, negatives))
                for lowest, score in windows:
                    inside = (scores >= lowest) & (scores <= score)
                    some, theirs = _first(near[inside], scores[inside], negatives)
                    found.append((np.full(len(some), anchor), np.full(len(some), score), ids[some], theirs))
        return _columns(["anchor_id", "positive_score", "negative_id", "negative_score"], found)

    rows = written(_whole_numbers(vectors, scale), "vectors")
    asked = rows.where(anchors)
    every = met(rows, asked).applyInArrow(best_of_label, "anchor_id bigint, positive_id bigint, positive_score bigint")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.col("positive_score").desc(), "positive_id"))
    best = written(every.withColumn("place", place).where(F.col("place") <= positives).drop("place"), "positives")

    scores = best.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("scores"))
    others = met(rows, written(asked.join(scores, "vec_id"), "anchors")).applyInArrow(best_of_others, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_score").orderBy(F.col("negative_score").desc(), "negative_id"))
    others = others.withColumn("rank", rank).where(F.col("rank") <= negatives)
    return best.join(others, ["anchor_id", "positive_score"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
