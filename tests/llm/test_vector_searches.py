"""Searches over embeddings against brute force. All rows are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickcredit.llm import vectors as blocks
from clickcredit.llm.hard_negatives import hard_negatives
from clickcredit.llm.prefix_forest import nearest_vectors

SCHEMA = "label int, embedding array<double>, vec_id long, query_id string, score string"


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 60_000)


def _table(spark, vectors, labels):
    rows = [(label, v, i, "x", "y") for i, (v, label) in enumerate(zip(vectors, labels, strict=True))]
    return spark.createDataFrame(rows, SCHEMA)


def _odd(size):
    """Vectors that are null, empty or broken, and one of another size."""
    return [None, [], [math.nan] * size, [math.inf] + [1.0] * (size - 1), [None] + [1.0] * (size - 1), [1.0] * (size + 1)]


def test_neighbours_against_all_pairs(spark, small_blocks):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(2000, 24))
    vectors[300:500] = vectors[7]  # a hot group of equal vectors, a query among them
    vectors[500:520] *= 1e200
    given = vectors.tolist() + _odd(24) + [[0.0] * 24]
    found = nearest_vectors(_table(spark, given, [None] * len(given)), F.col("vec_id") % 50 == 0, k=5)
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        assert r.rank == len(near.setdefault(r.query_id, [])) + 1
        assert r.score == pytest.approx(unit[r.query_id] @ unit[r.vec_id], abs=1e-12)
        near[r.query_id].append(r.vec_id)
    assert set(near) == set(range(0, 2000, 50)) and all(len(n) == 5 for n in near.values())
    true = {q: [i for i in np.lexsort([np.arange(2000), -(unit @ unit[q]).round(12)]) if i != q][:5] for q in near}
    assert near[350] == true[350] == [7, 300, 301, 302, 303]
    assert sum(len(set(near[q]) & set(true[q])) for q in near) >= 0.9 * 5 * len(near)


def test_few_rows_have_few_neighbours(spark):
    found = nearest_vectors(_table(spark, [[1.0, 0.0], [1.0, 1.0], [0.0, 0.0]], [1, 1, 1]), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, pytest.approx(math.sqrt(0.5)))]
    assert nearest_vectors(_table(spark, [], []), F.col("vec_id") == 0).collect() == []


def _expected_negatives(vectors, labels, anchors, k=5):
    whole = np.floor(np.array(vectors) * 256).astype(int)
    rows = []
    for a in anchors:
        order = sorted((i for i in range(len(whole)) if i != a), key=lambda i: (-(whole[a] @ whole[i]), i))
        score = {i: int(whole[a] @ whole[i]) for i in order}
        for p in [i for i in order if labels[i] == labels[a]][:k]:
            hard = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:k]
            rows += [(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(hard, 1)]
    return sorted(rows)


def test_negatives_against_all_pairs(spark, small_blocks):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(1200, 16)).round(2)
    vectors[100:300] = vectors[20]
    labels = draw.integers(0, 3, 1200).tolist()
    given = vectors.tolist() + _odd(16) + [[1e30] * 16, [1.0] * 16]
    found = hard_negatives(_table(spark, given, [*labels, *[1] * 7, None]), F.col("vec_id") % 100 == 0)
    assert sorted(tuple(r) for r in found.collect()) == _expected_negatives(vectors, labels, range(0, 1200, 100))


def test_negatives_of_few_rows(spark):
    vectors, labels = [[1.0], [-1.0], [0.5], [0.9], [-2.0], [0.0]], [1, 1, 2, 2, 2, 1]
    found = hard_negatives(_table(spark, vectors, labels), F.col("vec_id") < 6)
    assert sorted(tuple(r) for r in found.collect()) == _expected_negatives(vectors, labels, range(6))
    assert hard_negatives(_table(spark, [], []), F.col("vec_id") < 6).collect() == []
