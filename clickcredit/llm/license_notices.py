"""Fuzzy search for short licence notices: exact seeds, then bounded-error matching.

A notice that may hold k errors is split into k + 1 pieces; wherever it occurs,
one piece at least occurs unchanged. The pieces are looked up in the whole
text, and only around them does a regular expression that tolerates k edits
decide whether the notice is there.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.words import ALPHANUMERIC, utf8_column

# Phrase, label and allowed edits. The first three are the base phrases.
NOTICES = (
    ("mit license", "mit", 1),
    ("apache license", "apache", 1),
    ("general public license", "gpl", 2),
    ("lesser general public license", "lgpl", 2),
    ("mozilla public license", "mpl", 2),
    ("eclipse public license", "epl", 2),
    ("bsd 3 clause license", "bsd", 1),
    ("bsd 2 clause license", "bsd", 1),
    ("creative commons attribution", "cc-by", 2),
    ("licensed under cc by", "cc-by", 1),
    ("licensed under cc by nc", "cc-by-nc", 1),
    ("permission is hereby granted free of charge", "mit", 3),
    ("redistribution and use in source and binary forms", "bsd", 3),
)
BASE = 3

FOUND = "array<struct<label: string, phrase: string, word: bigint, start: bigint, length: bigint, errors: int>>"
_FOUND = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("word", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("errors", pa.int32())]))

_FOLD = np.where(ALPHANUMERIC, np.arange(256), 0x20).astype(np.uint8)
_FOLD[0x41:0x5B] += 0x20


@functools.cache
def _seeds(phrase: str, errors: int) -> tuple[tuple[int, bytes], ...]:
    """The phrase's pieces, of nearly equal length, with their places in it."""
    cuts = [len(phrase) * k // (errors + 1) for k in range(errors + 2)]
    return tuple((a, phrase[a:b].encode()) for a, b in zip(cuts, cuts[1:], strict=False))


@functools.cache
def _matcher(phrase: str, errors: int) -> regex.Pattern:
    return regex.compile(rb"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(phrase.encode()), errors))


def _folded(column: pa.Array) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """All rows' words in lower case, one space between them and two between rows.

    Also each folded byte's place in the column's data, every word's first byte
    in the folded text, and the rows' first words.
    """
    data, offsets = utf8_column(column)
    inside = ALPHANUMERIC[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    opens[heads] = inside[heads]
    begin = np.flatnonzero(opens)
    rows = np.searchsorted(begin, offsets)
    # Every word is led by a space, a row's first word by one more.
    kept = np.flatnonzero(inside)
    lead = np.ones(len(begin), np.int64)
    lead[rows[:-1][np.diff(rows) > 0]] = 2
    shift = np.cumsum(lead)
    place = np.arange(len(kept)) + np.repeat(shift, np.diff(np.concatenate([np.searchsorted(kept, begin), [len(kept)]])))
    folded = np.full(len(kept) + int(lead.sum()) + 2, 0x20, np.uint8)
    folded[place] = _FOLD[data[kept]]
    source = np.zeros(len(folded) + 1, np.int64)
    source[place] = kept
    return folded.tobytes(), source, place[np.searchsorted(kept, begin)] if len(begin) else begin, rows


def _search(folded: bytes, phrase: str, errors: int) -> dict[int, tuple[int, int]]:
    """Start of every match, with its length and number of edits."""
    found: dict[int, tuple[int, int]] = {}
    looked: set[int] = set()
    exact = b" " + phrase.encode() + b" "
    for offset, seed in _seeds(phrase, errors):
        at = folded.find(seed)
        while at >= 0:
            start = at - offset
            if folded[max(0, start - 1) : start + len(phrase) + 1] == exact:
                found[start] = (len(phrase), 0)
            elif errors and start not in looked:
                looked.add(start)
                low, high = max(0, start - errors - 1), start + len(phrase) + errors + 1
                match = _matcher(phrase, errors).search(folded, low, high)
                if match and b"  " not in match[0]:
                    found.setdefault(match.start(), (match.end() - match.start(), sum(match.fuzzy_counts)))
            at = folded.find(seed, at + 1)
    exact_places = sorted(start for start, (_, edits) in found.items() if not edits)
    for start in [s for s, (_, edits) in found.items() if edits]:  # an exact match nearby explains it
        k = np.searchsorted(exact_places, start)
        if any(abs(p - start) < len(phrase) for p in exact_places[max(0, k - 1) : k + 1]):
            del found[start]
    return found


def license_notices(documents: DataFrame) -> DataFrame:
    """Find licence notices in whole texts: doc_id, n_words and the notices found.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    as a-z; whatever stands between them doesn't matter. A notice has its label
    and phrase, the number of its first word, its first byte and length in the
    UTF-8 text, and its edits. One row per row of ``documents``, also where
    doc_id is null or repeated; a null text is empty. Other columns are not
    read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 1024) for b in batches for k in range(0, b.num_rows, 1024)):
            folded, source, begin, rows = _folded(batch.column(1))
            offsets = utf8_column(batch.column(1))[1]
            notices: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for phrase, label, errors in NOTICES:
                for start, (length, edits) in sorted(_search(folded, phrase, errors).items()):
                    word = int(np.searchsorted(begin, start))
                    row = int(np.searchsorted(rows, word, side="right")) - 1
                    first, last = int(source[start]), int(source[start + length - 1])
                    notices[row].append({"label": label, "phrase": phrase, "word": word - int(rows[row]), "start": first - int(offsets[row]), "length": last - first + 1, "errors": edits})
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(rows)), pa.array(notices, _FOUND)], names=["doc_id", "n_words", "notices"])

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, f"doc_id bigint, n_words bigint, notices {FOUND}")
