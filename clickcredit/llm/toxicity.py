"""Toxicity scores by a small bidirectional recurrent network, written in numpy.

Each word enters as three numbers: how strongly the word itself, and the
strongest and the average of its five-byte character runs, are tied to toxic
labels. Two gated recurrent passes read a window of words in both directions,
attention pools their states, and a logistic output scores the window. A text's
score is that of its most toxic window; windows overlap and cover all of it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.words import ALPHANUMERIC, utf8_column, word_blocks

WINDOW = 32
STRIDE = 16
HIDDEN = 8
INPUTS = 3
RUN_BYTES = 5
TABLE_BITS = 20
TRAINING_ROWS = 8_000  # labelled texts that a model is fitted on, at most
FOLDS = 4
STEPS = 300

Weights = dict[str, np.ndarray]


class Model(NamedTuple):
    words: np.ndarray  # evidence by hashed word
    runs: np.ndarray  # evidence by hashed character run
    network: Weights


def _slots(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of all words and character runs of the rows.

    Returns each word's slot, the words' bounds by row, each run's slot and the
    runs' bounds by word.
    """
    data, offsets = utf8_column(pc.utf8_lower(column.cast(pa.large_string())))
    words, starts, runs, counts = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
    for block in word_blocks(data, offsets, ALPHANUMERIC):
        words.append((block.hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
        starts.append(block.begin + block.at)
        counts.append(np.maximum(0, block.stop - block.begin + 2 - RUN_BYTES))
        if not counts[-1].any():
            continue
        one = block.data.astype(np.uint64)
        four = (two := one[:-1] << np.uint64(8) | one[1:])[:-2] << np.uint64(16) | two[2:]
        five = four[:-1] << np.uint64(8) | one[4:]
        where = np.repeat(block.begin - np.cumsum(counts[-1]) + counts[-1], counts[-1]) + np.arange(counts[-1].sum())
        runs.append(((five[where] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32))
    return np.concatenate(words), np.searchsorted(np.concatenate(starts), offsets), np.concatenate(runs), np.concatenate([[0], np.cumsum(np.concatenate(counts))])


def _count_rows(into: np.ndarray, slots: np.ndarray, rows: np.ndarray, toxic: np.ndarray, folds: np.ndarray) -> None:
    """Add, for each fold and slot, the rows and the toxic rows that hold it."""
    seen = np.unique(rows.astype(np.int64) << TABLE_BITS | slots)
    row, slot = seen >> TABLE_BITS, seen & ((1 << TABLE_BITS) - 1)
    np.add.at(into[0], (folds[row], slot), 1)
    np.add.at(into[1], (folds[row], slot), toxic[row])


def _evidence(seen: np.ndarray, chosen: np.ndarray, share: float, noise: float) -> np.ndarray:
    """Per slot, by how many standard errors its rows are toxic more often than most.

    Deviations up to ``noise`` count as none.
    """
    n, hits = seen[:, chosen].sum(axis=1)
    deviation = (hits - n * share) / np.sqrt(n * share * (1 - share) + 1)
    return (np.sign(deviation) * np.clip(np.abs(deviation) - noise, 0, 8) / 4).astype(np.float32)


def _inputs(slots: tuple, words: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Input numbers of every word."""
    word_slots, _, run_slots, bounds = slots
    found = np.zeros((len(word_slots), INPUTS), np.float32)
    found[:, 0] = words[word_slots]
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        evidence = runs[run_slots]
        found[some, 1] = np.maximum.reduceat(evidence, bounds[some])
        found[some, 2] = np.add.reduceat(evidence, bounds[some]) / np.diff(bounds)[some]
    return found


def _windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word of every window, and the row of each; a row without words has none."""
    counts = np.diff(bounds)
    each = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    owner = np.repeat(np.arange(len(counts)), each)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each)
    return bounds[:-1][owner] + step * STRIDE, owner


def _gather(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Windows' inputs (window, word, number); places past a text's end are zero."""
    at = starts[:, None] + np.arange(WINDOW)
    return np.where((at < ends[:, None])[:, :, None], inputs[np.minimum(at, len(inputs) - 1)], np.float32(0))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _pass(x: np.ndarray, net: Weights, side: str) -> tuple[np.ndarray, list]:
    """One gated recurrent pass over (word, window, number); states and what backward needs."""
    h, states, kept = np.zeros((x.shape[1], HIDDEN), np.float32), [], []
    w, u, b = net["w" + side], net["u" + side], net["b" + side]
    for step in x:
        a = step @ w + b
        gates = _sigmoid(a[:, : 2 * HIDDEN] + h @ u[:, : 2 * HIDDEN])
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        c = np.tanh(a[:, 2 * HIDDEN :] + (r * h) @ u[:, 2 * HIDDEN :])
        kept.append((h, z, r, c))
        h = (1 - z) * h + z * c
        states.append(h)
    return np.stack(states), kept


def _pass_back(x: np.ndarray, kept: list, grad: np.ndarray, net: Weights, side: str, into: Weights) -> None:
    """Add the gradients of one recurrent pass, given those of its states."""
    u = net["u" + side]
    carried = np.zeros_like(grad[0])
    for t in range(len(x) - 1, -1, -1):
        h, z, r, c = kept[t]
        dh = grad[t] + carried
        dc = dh * z * (1 - c * c)
        dz = dh * (c - h) * z * (1 - z)
        through = dc @ u[:, 2 * HIDDEN :].T
        dr = through * h * r * (1 - r)
        gates = np.concatenate([dz, dr], axis=1)
        into["w" + side] += x[t].T @ np.concatenate([gates, dc], axis=1)
        into["b" + side] += np.concatenate([gates, dc], axis=1).sum(axis=0)
        into["u" + side][:, : 2 * HIDDEN] += h.T @ gates
        into["u" + side][:, 2 * HIDDEN :] += (r * h).T @ dc
        carried = dh * (1 - z) + through * r + gates @ u[:, : 2 * HIDDEN].T


def _forward(windows: np.ndarray, net: Weights) -> tuple[np.ndarray, tuple]:
    x = windows.transpose(1, 0, 2)
    ahead, kept_ahead = _pass(x, net, "_ahead")
    back, kept_back = _pass(x[::-1], net, "_back")
    states = np.concatenate([ahead, back[::-1]], axis=2)
    weight = np.exp((logits := states @ net["attend"]) - logits.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = (weight[:, :, None] * states).sum(axis=0)
    return _sigmoid(pooled @ net["out"] + net["bias"][0]), (x, kept_ahead, kept_back, states, weight, pooled)


def _gradients(windows: np.ndarray, labels: np.ndarray, net: Weights) -> Weights:
    """Gradients of the mean logistic loss."""
    scores, (x, kept_ahead, kept_back, states, weight, pooled) = _forward(windows, net)
    into = {k: np.zeros_like(v) for k, v in net.items()}
    error = (scores - labels)[:, None] / len(labels)
    into["out"] = (pooled * error).sum(axis=0)
    into["bias"][0] = error.sum()
    dpooled = error * net["out"]
    dweight = (states * dpooled).sum(axis=2)
    dlogits = weight * (dweight - (weight * dweight).sum(axis=0))
    into["attend"] = np.einsum("tns,tn->s", states, dlogits)
    grad = weight[:, :, None] * dpooled + dlogits[:, :, None] * net["attend"]
    _pass_back(x, kept_ahead, grad[:, :, :HIDDEN], net, "_ahead", into)
    _pass_back(x[::-1], kept_back, grad[::-1, :, HIDDEN:], net, "_back", into)
    return into


def _train(windows: np.ndarray, labels: np.ndarray) -> Weights:
    """Fit the network with Adam on mini-batches."""
    draw = np.random.default_rng(7)
    shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for side in ("_ahead", "_back"):
        shapes |= {"w" + side: (INPUTS, 3 * HIDDEN), "u" + side: (HIDDEN, 3 * HIDDEN), "b" + side: (3 * HIDDEN,)}
    net = {k: draw.normal(0, 0.4, s).astype(np.float32) if len(s) > 1 or k in ("attend", "out") else np.zeros(s, np.float32) for k, s in shapes.items()}
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    for steps in range(1, STEPS + 1):
        chosen = draw.integers(0, len(labels), min(256, len(labels)))
        rate = 0.02 * (1 - steps / STEPS) + 0.001
        for k, g in _gradients(windows[chosen], labels[chosen], net).items():
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            net[k] = (net[k] - rate * (first[k] / (1 - 0.9**steps)) / (np.sqrt(second[k] / (1 - 0.99**steps)) + 1e-8)).astype(np.float32)
    return net


def fit(texts: pa.Array, toxic: np.ndarray) -> Model:
    """Fit a model on labelled texts.

    The words' evidence for a training text comes from the other folds' labels,
    as it will for texts that the model has never seen. A text is represented
    by its window with the most evidence.
    """
    toxic = toxic.astype(np.float32)
    share = float(toxic.mean()) if len(toxic) else 0.0
    folds = np.random.default_rng(3).permutation(len(texts)) % FOLDS
    parts = [(at, _slots(texts.slice(at, 250))) for at in range(0, len(texts), 250)]
    words, runs = (np.zeros((2, FOLDS, 1 << TABLE_BITS), np.float32) for _ in range(2))
    for at, (word_slots, bounds, run_slots, run_bounds) in parts:
        rows = np.repeat(np.arange(at, at + len(bounds) - 1), np.diff(bounds))
        _count_rows(words, word_slots, rows, toxic, folds)
        _count_rows(runs, run_slots, np.repeat(rows, np.diff(run_bounds)), toxic, folds)

    def tables(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _evidence(words, chosen, share, 3.0), _evidence(runs, chosen, share, 4.0)

    examples, labels = [np.zeros((1, WINDOW, INPUTS), np.float32)], [np.zeros(1, np.float32)]
    for fold in range(FOLDS):
        evidence = tables(np.arange(FOLDS) != fold)
        for at, slots in parts:
            inputs, bounds = _inputs(slots, *evidence), slots[1]
            starts, owner = _windows(bounds)
            strength = np.concatenate([[0], np.cumsum(np.maximum(inputs, 0).sum(axis=1), dtype=np.float64)])
            total = strength[np.minimum(starts + WINDOW, bounds[1:][owner])] - strength[starts]
            best = np.lexsort((-total, owner))
            best = best[np.diff(owner[best], prepend=-1) > 0]
            best = best[folds[at + owner[best]] == fold]
            if len(best):
                examples.append(_gather(inputs, starts[best], bounds[1:][owner[best]]))
                labels.append(toxic[at + owner[best]])
    return Model(*tables(np.ones(FOLDS, bool)), _train(np.concatenate(examples), np.concatenate(labels)))


def score(texts: pa.Array, model: Model) -> np.ndarray:
    """Score of each text: its highest window's; a text without words gets a blank window's."""
    slots = _slots(texts)
    inputs, bounds = _inputs(slots, model.words, model.runs), slots[1]
    blank = float(_forward(np.zeros((1, WINDOW, INPUTS), np.float32), model.network)[0][0])
    result = np.full(len(texts), blank)
    starts, owner = _windows(bounds)
    if not len(starts):
        return result
    # Windows in which no word carries evidence are blank: they share one score.
    marked = np.concatenate([[0], np.cumsum(inputs.any(axis=1))])
    ends = np.minimum(starts + WINDOW, bounds[1:][owner])
    some = np.flatnonzero(marked[ends] > marked[starts])
    scores = np.full(len(starts), blank)
    for at in range(0, len(some), 1024):
        part = some[at : at + 1024]
        scores[part] = _forward(_gather(inputs, starts[part], ends[part]), model.network)[0]
    only = np.flatnonzero(np.diff(bounds))
    first = np.searchsorted(owner, only)
    result[only] = np.maximum.reduceat(scores, first)
    return result


def train_on(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Fit a model on documents (doc_id, text) for which ``labels`` has a value of ``toxic``.

    At most ``rows`` labels are drawn, those with the smallest hash of their
    doc_id, so the one task that fits the model has a bounded input. Labels that are null or
    name no document are left out; a null text is empty. Without a single row
    of either label, every text gets the same score.
    """
    known = labels.select("doc_id", F.col("toxic").cast("double").alias("toxic")).dropna()
    drawn = known.orderBy(F.xxhash64("doc_id"), "toxic").limit(rows)
    sample = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic", F.xxhash64("doc_id").alias("draw"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (some := [b for b in batches if b.num_rows]):
            return
        given = pa.Table.from_batches(some).sort_by([("draw", "ascending"), ("text", "ascending")]).combine_chunks()
        model = fit(pa.concat_arrays(given["text"].chunks), given["toxic"].to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))], pa.binary())], names=["model"])

    fitted = sample.repartition(1).mapInArrow(run, "model binary").first()
    return Model(*pickle.loads(fitted[0])) if fitted else fit(pa.array([], pa.string()), np.zeros(0))


def toxicity_scores(documents: DataFrame, model: Model, threshold: float = 0.5) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1) and predicted (1 from ``threshold`` on).

    One row per row of ``documents``, also where doc_id is null or repeated; a
    null text is empty. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 1024) for k in range(0, batch.num_rows, 1024)):
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(score(part.column(1), shared.value), pa.float64())], names=["doc_id", "score"])

    found = documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, "doc_id bigint, score double")
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
