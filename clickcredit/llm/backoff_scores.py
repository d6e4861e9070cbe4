"""Stupid-backoff language-model scores of every document against all others.

Documents are dealt into blocks of text and n-grams into parts by hash. Each
block sends its distinct n-grams to their parts, which hold the corpus counts
and answer with one count per n-gram; the block then sums each document's
scores. Frequent n-grams are one entry per block, so no part is overloaded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.words import SPACED, hash_shingles, hash_words, utf8_column

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 12_000_000
# Bits of an n-gram's hash. Among 3 * 10^13 distinct n-grams, those of about 100 TB of
# text, one in 2400 shares its count with another; 8 more bits cost a sixth of the shuffle.
KEY_BITS = 56

SCORE_SCHEMA = "doc_id bigint, n_words bigint, n_backed_off bigint, log_score double"


def _size(documents: DataFrame) -> tuple[int, int]:
    """Bytes and words of all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column(0))
            words, _ = hash_words(data, offsets, SPACED)
            yield pa.RecordBatch.from_arrays([pa.array([len(data)]), pa.array([len(words)])], names=["bytes", "words"])

    found = documents.select("text").mapInArrow(run, "bytes bigint, words bigint").agg(F.sum("bytes"), F.sum("words")).first()
    return found[0] or 0, found[1] or 0


def _ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each row's first word, and for n from 1 to ``order`` the hash of the n-gram that ends at each word.

    Where a text has no n words yet, the hash is that of the longest n-gram there is.
    """
    words, rows = hash_words(*utf8_column(texts), SPACED)
    place = np.arange(len(words)) - np.repeat(rows[:-1], np.diff(rows))
    found = []
    for n in range(1, order + 1):
        grams = found[-1].copy() if found else np.zeros(len(words), np.uint64)
        grams[place >= n - 1] = hash_shingles(words, rows, n, whole_short=False)[0]
        found.append(grams)
    return rows, found


def _packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as their differences, without the bytes that are 0 in all of them."""
    steps = np.diff(keys, prepend=np.uint64(0))
    width = max(1, -(-int(steps[1:].max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(steps[1:].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return keys[:1].astype("<u8").tobytes() + bytes([width]) + pa.Codec("zstd").compress(planes, asbytes=True)


def _unpacked_keys(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` keys that ``_packed_keys`` was given."""
    width = packed[8]
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed[9:], (n - 1) * width), np.uint8).reshape(width, n - 1)
    steps = np.zeros((n, 8), np.uint8)
    steps[0] = np.frombuffer(packed[:8], np.uint8)
    steps[1:, :width] = planes.T
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def _packed_counts(counts: np.ndarray) -> bytes:
    """Counts byte by byte: the higher bytes are nearly always 0, and so are most counts elsewhere."""
    width = max(1, -(-int(counts.max(initial=0)).bit_length() // 8))
    planes = np.ascontiguousarray(counts.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :width].T)
    return bytes([width]) + pa.Codec("zstd").compress(planes, asbytes=True)


def _unpacked_counts(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` counts that ``_packed_counts`` was given."""
    planes = np.frombuffer(pa.Codec("zstd").decompress(packed[1:], n * packed[0]), np.uint8).reshape(packed[0], n)
    counts = np.zeros((n, 8), np.uint8)
    counts[:, : packed[0]] = planes.T
    return counts.view("<i8").ravel()


def _keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray, tuple]:
    """Distinct n-grams of a block, how often each occurs, and where."""
    rows, grams = _ngrams(texts, order)
    place = np.arange(len(grams[0])) - np.repeat(rows[:-1], np.diff(rows))
    real = [place >= n for n in range(order)]
    hashes = np.concatenate([g[r] for g, r in zip(grams, real, strict=True)]) >> np.uint64(64 - KEY_BITS)
    keys, index, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    return keys, counts, (rows, real, index)


def backoff_scores(documents: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Score every document with n-gram counts of all the other documents.

    A word's score is its n-gram's count over its context's, for the longest
    n-gram up to ``order`` that occurs elsewhere, times ``backoff`` for each
    shorter step; a word seen nowhere else counts half. Returns a row per row
    of ``documents``: doc_id, n_words, n_backed_off (words scored by less than
    the longest n-gram that their place allows) and log_score, the sum of the
    natural logarithms (0 for a null text or one without words). Repeated rows
    are separate documents. Other columns are not read.
    """
    n_bytes, n_words = _size(documents)
    blocks = max(1, -(-n_bytes // BLOCK_BYTES))
    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text"))
    dealt = texts.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)).cast("int")).repartition(blocks, "block")

    def ask(table: pa.Table) -> pa.Table:
        keys, counts, _ = _keys(table["text"].combine_chunks(), order)
        bounds = np.searchsorted(keys, [(part << KEY_BITS) // blocks for part in range(1, blocks)]) if blocks > 1 else np.zeros(0, np.int64)
        parts = zip(np.split(keys, bounds), np.split(counts, bounds), strict=True)
        rows = [(part, table["block"][0].as_py(), len(k), _packed_keys(k), _packed_counts(c)) for part, (k, c) in enumerate(parts) if len(k)]
        columns = zip(*rows, strict=True) if rows else [()] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["part", "block", "n", "keys", "counts"])

    def count(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_numpy()
        keys = np.concatenate([_unpacked_keys(k, n) for k, n in zip(table["keys"].to_pylist(), sizes, strict=True)])
        counts = np.concatenate([_unpacked_counts(c, n) for c, n in zip(table["counts"].to_pylist(), sizes, strict=True)])
        _, index = np.unique(keys, return_inverse=True)
        totals = np.bincount(index, weights=counts)[index].astype(np.int64)
        # What the other blocks hold: mostly 0, which takes next to no space.
        answers = [_packed_counts(part) for part in np.split(totals - counts, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table["block"], "part": table["part"], "n": table["n"], "others": pa.array(answers, pa.binary())})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        _, counts, (rows, real, index) = _keys(table["text"].combine_chunks(), order)
        answers = answers.sort_by("part")
        totals = counts + np.concatenate([np.zeros(0)] + [_unpacked_counts(c, n) for c, n in zip(answers["others"].to_pylist(), answers["n"].to_pylist(), strict=True)])
        owner = np.repeat(np.arange(table.num_rows), np.diff(rows))
        # Counts elsewhere: the corpus's less the document's own.
        pairs = np.concatenate([owner[r] for r in real]) * np.int64(len(totals) + 1) + index
        _, own, each = np.unique(pairs, return_inverse=True, return_counts=True)
        elsewhere = totals[index] - each[own]
        counts, at = [], 0
        for r in real:
            counts.append(np.zeros(len(owner)))
            counts[-1][r] = elsewhere[at : at + r.sum()]
            at += r.sum()
        allowed = np.minimum(np.arange(len(owner)) - rows[:-1][owner], order - 1)
        logs = np.log(np.maximum(counts[0], 0.5) / max(1, n_words)) + allowed * np.log(backoff)
        used = np.zeros(len(owner), np.int64)
        for n in range(1, order):
            context = np.concatenate([[0.0], counts[n - 1][:-1]])
            seen = counts[n] > 0
            logs[seen] = np.log(counts[n][seen] / context[seen]) + (allowed[seen] - n) * np.log(backoff)
            used[seen] = n
        short = np.bincount(owner, weights=used < allowed, minlength=table.num_rows).astype(np.int64)
        return pa.table({"doc_id": table["doc_id"], "n_words": np.diff(rows), "n_backed_off": short, "log_score": np.bincount(owner, weights=logs, minlength=table.num_rows)})

    asked = dealt.groupBy("block").applyInArrow(ask, "part int, block int, n bigint, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(count, "block int, part int, n bigint, others binary")
    return dealt.groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(score, SCORE_SCHEMA)
