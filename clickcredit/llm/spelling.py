"""Group spelling variants of words by a trie over letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters by
at most one letter too many and one too few. So words are arranged in a trie by
their length and then by how often each group of letters occurs in them. A
depth-first search visits only branches within that budget, and the words in the
leaves that it reaches are compared letter by letter.

The trie's first levels are Spark's keys: each word is stored under its own, and
looks for others under every key that one edit can lead to. Crowded keys are dealt
into parts of bounded size.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tables import written

WORD = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
COUNTED_WORDS = 500_000  # distinct words that a task counts before it hands them on

# Groups of letters by level; letters that are in none share the last level.
KEY_GROUPS = ("eé", "n")
GROUPS = (*KEY_GROUPS, *"aotirhsulcdfgbmwypvkzxqj")
LEAF_WORDS = 24
PART_BYTES = 4_000_000


def word_counts(documents: DataFrame) -> DataFrame:
    """Words of the column ``text`` and how often each occurs: (word, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or "").translate(LOWER)))
                if len(counts) > COUNTED_WORDS:
                    yield table()
                    counts.clear()
        yield table()

    return documents.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _occurrences(letters: str) -> Column:
    return (F.length("word") - F.length(F.translate("word", letters, ""))).cast("int")


def _edited_keys() -> Column:
    """Keys (length, counts of KEY_GROUPS) under which to look for a word's near words, its own key first.

    Of two keys that one edit leads between, only one is looked up from the other.
    """
    own = [F.length("word"), *map(_occurrences, KEY_GROUPS)]
    moves = [(0, 0, 0), (0, 1, 0), (0, 0, 1), (0, 1, -1), (1, 0, 0), (1, 1, 0), (1, 0, 1)]
    return F.array(*[F.struct(*[(o + F.lit(m)).alias(f"k{i}") for i, (o, m) in enumerate(zip(own, move, strict=True))]) for move in moves])


def _letters(words: pa.ChunkedArray) -> np.ndarray:
    """Words as rows of letters (all within Latin-1), filled up with 0."""
    spelled = np.array([w.encode("latin-1") for w in words.to_pylist()])
    return spelled.view(np.uint8).reshape(len(spelled), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    """How often each group of letters occurs in each row."""
    level = np.full(256, len(GROUPS), np.int64)
    for k, group in enumerate(GROUPS):
        level[[ord(c) for c in group]] = k
    level[0] = len(GROUPS) + 1
    places = np.arange(len(letters))[:, None] * (len(GROUPS) + 2) + level[letters]
    return np.bincount(places.ravel(), minlength=len(letters) * (len(GROUPS) + 2)).reshape(len(letters), -1)[:, :-1].astype(np.int32)


def one_edit(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one edit; all of ``left`` have one length, as have all of ``right``."""
    if left.shape[1] > right.shape[1]:
        left, right = right, left
    size = left.shape[1]
    unequal = left != right[:, :size]
    if size == right.shape[1]:
        return unequal.sum(axis=1) == 1
    first = np.where(unequal.any(axis=1), unequal.argmax(axis=1), size)
    return ~((left != right[:, 1:]) & (np.arange(size) >= first[:, None])).any(axis=1)


def _halves(letters: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A number for the first and one for the last ``size`` letters of each row."""
    powers = np.cumprod(np.full(size, 1_000_003, np.uint64))
    return letters[:, :size] @ powers, letters[:, letters.shape[1] - size :] @ powers


def trie_search(words: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``words``, row of ``wanted``) that differ by one edit.

    All rows of a table have one length, and the two lengths differ by one at most.
    """
    surplus = int(words.shape[1] >= wanted.shape[1])
    deficit = int(words.shape[1] <= wanted.shape[1])
    counts, asked = _counts(words), _counts(wanted)
    order = np.lexsort(counts.T[::-1])
    counts = counts[order]
    half = (min(words.shape[1], wanted.shape[1]) - 1) // 2
    heads, tails = _halves(words[order], half)
    asked_heads, asked_tails = _halves(wanted, half)

    # A branch: its words' bounds, its level, and the queries still within budget.
    branches = [(0, len(words), 0, np.arange(len(wanted)), np.full(len(wanted), surplus), np.full(len(wanted), deficit))]
    found = [np.zeros((2, 0), np.int64)]
    while branches:
        low, high, level, queries, more, fewer = branches.pop()
        if high - low <= LEAF_WORDS or level == counts.shape[1]:
            # An edit leaves the first or the last half of the shorter word as it is.
            same_half = (heads[low:high, None] == asked_heads[queries]) | (tails[low:high, None] == asked_tails[queries])
            leaf, at = np.nonzero(same_half)
            rows, near = leaf + low, queries[at]
            change = counts[rows, level:] - asked[near, level:]
            spent = np.maximum(change, 0).sum(axis=1)
            within = np.flatnonzero((spent <= more[at]) & (spent - change.sum(axis=1) <= fewer[at]))
            rows, near = order[rows[within]], near[within]
            equal = one_edit(words[rows], wanted[near])
            found.append(np.stack([rows[equal], near[equal]]))
            continue
        column = counts[low:high, level]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1), high - low]
        for start, end in zip(cuts, cuts[1:], strict=False):
            change = column[start] - asked[queries, level]
            left_more, left_fewer = more - np.maximum(change, 0), fewer + np.minimum(change, 0)
            alive = (left_more >= 0) & (left_fewer >= 0)
            if alive.any():
                branches.append((low + start, low + end, level + 1, queries[alive], left_more[alive], left_fewer[alive]))
    rows, near = np.concatenate(found, axis=1)
    return rows, near


def _near_words(words: DataFrame) -> DataFrame:
    """For words that have near ones: how many in each part searched, and the most frequent of them."""

    def nearest(words: pa.Table, n_near: np.ndarray, others: pa.Table, best: np.ndarray) -> pa.Table:
        some = np.flatnonzero(n_near)
        form = others.take(pa.array(best[some]))
        return pa.table({"word": words["word"].take(pa.array(some)), "n_near": n_near[some], "form": form["word"], "form_n": form["n"]})

    def run(stored: pa.Table, asked: pa.Table) -> pa.Table:
        # From the most frequent word to the rarest: the best near word is the first.
        stored, asked = (t.sort_by([("n", "descending"), ("word", "ascending")]) for t in (stored, asked))
        n_stored, n_asked = np.zeros(stored.num_rows, np.int64), np.zeros(asked.num_rows, np.int64)
        best_stored, best_asked = np.full(stored.num_rows, asked.num_rows), np.full(asked.num_rows, stored.num_rows)
        if stored.num_rows and asked.num_rows:
            letters, lengths = _letters(stored["word"]), pc.utf8_length(asked["word"]).to_numpy()
            own = asked["own"].to_numpy()
            for length in np.unique(lengths):
                those = np.flatnonzero(lengths == length)
                rows, near = trie_search(letters, _letters(asked["word"].take(pa.array(those))))
                near = those[near]
                np.add.at(n_asked, near, 1)
                np.minimum.at(best_asked, near, rows)
                # Words of one key find each other; across keys only one of them looks.
                across = ~own[near]
                np.add.at(n_stored, rows[across], 1)
                np.minimum.at(best_stored, rows[across], near[across])
        return pa.concat_tables([nearest(asked, n_asked, stored, best_asked), nearest(stored, n_stored, asked, best_stored)])

    stored = words.select("word", "n", _edited_keys()[0].alias("key"), F.lit(True).alias("own"))
    asked = words.select("word", "n", F.posexplode(_edited_keys()).alias("move", "key")).withColumn("own", F.col("move") == 0)
    bytes_of = F.count("*") * (F.first("key.k0") + 4 * len(GROUPS))
    parts = stored.groupBy("key").agg(F.ceil(bytes_of / PART_BYTES).cast("int").alias("parts"))
    chunks = asked.groupBy("key").agg(F.ceil(bytes_of / PART_BYTES).cast("int").alias("chunks"))
    sizes = written(parts.join(chunks, "key"), "sizes")

    def deal(table: DataFrame, own: str, n_own: str, other: str, n_other: str) -> DataFrame:
        dealt = table.join(sizes, "key").withColumn(own, F.pmod(F.xxhash64("word"), F.col(n_own)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(n_other) - 1))).select(*[F.col(c).alias(c) for c in ("key", "part", "chunk", "word", "n", "own")])

    keys = ["key", "part", "chunk"]
    pairs = deal(stored, "part", "parts", "chunk", "chunks").groupBy(keys).cogroup(deal(asked, "chunk", "chunks", "part", "parts").groupBy(keys))
    return pairs.applyInArrow(run, "word string, n_near bigint, form string, form_n bigint")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Words with their usual spelling.

    Words are runs of letters from A to Z and from U+00C0 to U+00FF, with A-Z as
    a-z; those with at least ``least_letters`` letters and ``least_count``
    occurrences count. Words are near if one inserted, deleted or replaced letter
    makes one the other. A word's form is its most frequent near word (ties: the
    first in code-point order), if that is at least ``ratio`` times as frequent;
    ``ratio`` must be above 1.

    Returns a row per word: word, form (or null), root (the end of the chain of
    forms; the word itself if it has none), n, n_near and form_n (the form's n or
    null). A null text has no words. Only the column ``text`` is read.
    """
    words = written(word_counts(documents).where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    near = _near_words(words).groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    usual = -F.col("best.n") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"), F.when(usual, -F.col("best.n")).alias("form_n")
    )
    formed = written(formed, "forms")
    # Each pass doubles the length of the chains that are followed.
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
