"""Token counts that follow edits without encoding a whole text again.

A text is cut before words, where a tokenizer never joins what stands on both
sides, into leaves of some hundred characters. A segment tree over the leaves
holds sums of their tokens. An edit encodes only the leaves that it touches,
with a neighbour where it comes near a cut, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tokens import encode, encoder, read_vocabulary

LEAF_CHARS = 512
# A space between two letters: the cut is before the space, which belongs to the second word.
CUT = regex.compile(r"(?<=\p{L}) (?=\p{L})")

Edit = tuple[int, int, str]  # start, length and replacement, in code points of the text before any edit


class CountTree:
    """A text's leaves and, in heap order, the sums of their tokens."""

    def __init__(self, text: str, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding
        cuts = [0]
        while len(text) - cuts[-1] > LEAF_CHARS and (found := CUT.search(text, cuts[-1] + LEAF_CHARS)):
            cuts.append(found.start())
        self.starts = cuts
        self.leaves = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)], strict=True)]
        self.size = 1 << (len(cuts) - 1).bit_length()
        self.sums = [0] * self.size + [self._count(leaf) for leaf in self.leaves] + [0] * (self.size - len(cuts))
        for node in range(self.size - 1, 0, -1):
            self.sums[node] = self.sums[2 * node] + self.sums[2 * node + 1]
        self.encoded = 0  # characters encoded for edits

    def _count(self, text: str) -> int:
        return len(encode(self.encoding, text))

    @property
    def tokens(self) -> int:
        return self.sums[1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    def _set(self, leaf: int, tokens: int) -> None:
        node = leaf + self.size
        by = tokens - self.sums[node]
        while node and by:
            self.sums[node] += by
            node >>= 1

    def apply(self, edits: list[Edit]) -> None:
        """Apply edits that don't overlap, all given in places of the first text; once per tree."""
        ends = [*self.starts[1:], self.starts[-1] + len(self.leaves[-1])]
        regions: list[list] = []  # first leaf, last leaf, edits
        for start, length, new in sorted(edits, key=lambda e: e[:2]):
            # A cut holds as long as the letter before it, its space and the letter after it stay.
            low = int(np.searchsorted(self.starts, start - 1, side="right")) - 1
            low = max(0, low - (low > 0 and start <= self.starts[low] + 1))
            high = min(int(np.searchsorted(ends, start + length, side="right")), len(ends) - 1)
            if regions and low <= regions[-1][1]:
                regions[-1][1] = max(high, regions[-1][1])
                regions[-1][2].append((start, length, new))
            else:
                regions.append([low, high, [(start, length, new)]])
        for low, high, inside in regions:
            old, at, pieces = "".join(self.leaves[low : high + 1]), 0, []
            for start, length, new in inside:
                pieces += [old[at : start - self.starts[low]], new]
                at = start - self.starts[low] + length
            changed = "".join(pieces) + old[at:]
            self.leaves[low : high + 1] = [changed] + [""] * (high - low)
            self.encoded += len(changed)
            self._set(low, self._count(changed))
            for leaf in range(low + 1, high + 1):
                self._set(leaf, 0)


def count_after_edits(documents: DataFrame, pattern: str, replacement: str, vocabulary_path: str | None = None) -> DataFrame:
    """Count each whole text's tokens before and after replacing every match of ``pattern``.

    Returns a row per row of ``documents``: doc_id, n_tokens, n_edits,
    n_tokens_after and n_chars_encoded (how much text the edits had encoded
    again). A null text is empty and has no tokens. Other columns are not read.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, find = encoder(vocabulary.value), regex.compile(pattern)
        for batch in batches:
            counts = []
            for text in batch.column(1):
                text = text.as_py() or ""
                tree = CountTree(text, encoding)
                before, edits = tree.tokens, [(m.start(), m.end() - m.start(), replacement) for m in find.finditer(text)]
                tree.apply(edits)
                counts.append((before, len(edits), tree.tokens, tree.encoded))
            columns = zip(*counts, strict=True) if counts else [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], names=["doc_id", "n_tokens", "n_edits", "n_tokens_after", "n_chars_encoded"])

    schema = "doc_id bigint, n_tokens bigint, n_edits bigint, n_tokens_after bigint, n_chars_encoded bigint"
    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, schema)
