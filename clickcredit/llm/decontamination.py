"""Benchmark passages inside documents, by greedy string tiling.

Runs of five words that a document shares with a benchmark item are seeds. For
each pair that shares one, the longest common run of words is marked
again and again, never using a word twice, and then the runs of two words or
more near these. So an item whose parts come in another order, or with a few
words changed, still counts as covered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.words import ALPHANUMERIC, hash_shingles, hash_words, utf8_column

SEED_WORDS = 5  # shorter items are one seed each
SHORT_WORDS = 2  # the least run that counts near a longer one
FILTER_BITS = 24  # one bit for each value of a seed's first 24 bits: 2 MB, whatever the benchmark's size
BITMAP_ROW = 32768  # bits in a row of Spark's bitmap aggregate

MATCH_SCHEMA = "doc_id bigint, item_id bigint, coverage double, n_tiles int, first_word int, last_word int"


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return hash_words(*utf8_column(pc.utf8_lower(column.cast(pa.large_string()))), ALPHANUMERIC)


def _seeds(words: np.ndarray, rows: np.ndarray, widths: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, row and width of every run of words of these widths."""
    each = [hash_shingles(words, rows, width, whole_short=False) for width in widths]
    hashes, owners = (np.concatenate(part) for part in zip(*each, strict=True))
    return hashes, owners, np.repeat(widths, [len(found) for found, _ in each])


def tile(item: np.ndarray, document: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (item start, document start, length).

    Takes the longest common run of unmarked words first (ties: the earliest in
    the item, then in the document), down to runs of ``least`` words.
    """
    if len(item) < least or len(document) < least:
        return []
    seeds = [hash_shingles(words, np.array([0, len(words)]), least, whole_short=False)[0] for words in (item, document)]
    order = np.argsort(seeds[0], kind="stable")
    ranked = seeds[0][order]
    low, high = np.searchsorted(ranked, seeds[1], "left"), np.searchsorted(ranked, seeds[1], "right")
    there = np.repeat(np.arange(len(seeds[1])), high - low)
    here = order[np.arange(len(there)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + np.repeat(low, high - low)]
    by_run = np.lexsort((here, there - here))
    here, there = here[by_run], there[by_run]
    tiles = []
    while len(here):
        breaks = np.flatnonzero((np.diff(here) != 1) | (np.diff(there) != 1)) + 1
        starts = np.concatenate([[0], breaks])
        lengths = np.diff(np.concatenate([starts, [len(here)]]))
        best = np.lexsort((there[starts], here[starts], -lengths))[0]
        a, b, length = int(here[starts[best]]), int(there[starts[best]]), int(lengths[best]) + least - 1
        tiles.append((a, b, length))
        free = ((here + least <= a) | (here >= a + length)) & ((there + least <= b) | (there >= b + length))
        here, there = here[free], there[free]
    return tiles


def tile_with_gaps(item: np.ndarray, document: np.ndarray) -> list[tuple[int, int, int]]:
    """Tiles of at least SEED_WORDS words, then shorter ones no further from these than the item is long."""
    tiles = tile(item, document, min(SEED_WORDS, max(1, len(item))))
    free, near = np.ones(len(item), bool), np.zeros(len(document), bool)
    for _, b, length in tiles:
        near[max(0, b - len(item)) : b + length + len(item)] = True
    for a, b, length in tiles:
        free[a : a + length] = near[b : b + length] = False
    if not tiles or not free.any():
        return tiles
    # Words out of reach get numbers that match nothing on the other side.
    return tiles + tile(np.where(free, item, np.uint64(0)), np.where(near, document, np.uint64(1)), SHORT_WORDS)


def _seed_filter(seeds: DataFrame) -> np.ndarray:
    """Which values the first bits of the benchmark's seeds take; at most 512 rows are fetched."""
    slot = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    rows = seeds.groupBy(F.floor(slot / BITMAP_ROW).alias("row")).agg(F.bitmap_construct_agg(F.pmod(slot, F.lit(BITMAP_ROW))).alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // BITMAP_ROW * (BITMAP_ROW // 8), np.uint8)
    for row, found in rows.collect():
        bits[row * BITMAP_ROW // 8 : (row + 1) * BITMAP_ROW // 8] = np.frombuffer(found, np.uint8)
    return bits


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8) -> DataFrame:
    """Documents that hold at least ``coverage`` of a benchmark item's words.

    Words are runs of letters and digits, in lower case. Returns a row per
    document and item: the share of the item's words in tiles, the number of
    tiles, and the first and last word of the document that they touch. An item
    of fewer than five words counts where it stands whole. Texts or items that
    are null or without words match nothing, as do rows with a null doc_id or
    item_id; rows that repeat a doc_id or an item_id
    can each match. Other columns are not read.
    """

    def item_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = _words(batch.column(1))
            seeds, owners, widths = _seeds(words, rows, list(range(1, SEED_WORDS + 1)))
            # An item's seeds are as wide as it is long, up to SEED_WORDS.
            fitting = widths == np.minimum(np.diff(rows)[owners], SEED_WORDS)
            seeds, owners = seeds[fitting], owners[fitting]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), pa.array(seeds.view(np.int64))], names=["item_id", "seed"])

    def item_widths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.diff(_words(batch.column(0))[1])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.minimum(counts[counts > 0], SEED_WORDS)))], names=["width"])

    items = benchmark.select(F.col("item_id").cast("bigint"), F.col("text").alias("item_text")).dropna()
    seeds = items.mapInArrow(item_seeds, "item_id bigint, seed bigint")
    # Documents need seeds of those widths only that some item has.
    sizes = items.select("item_text").mapInArrow(item_widths, "width bigint").distinct()
    widths = sorted(r.width for r in sizes.collect()) or [SEED_WORDS]
    bits = documents.sparkSession.sparkContext.broadcast(_seed_filter(seeds))

    def document_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, rows = _words(batch.column(1))
            found, owners, _ = _seeds(words, rows, widths)
            slots = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            known = (bits.value[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners[known])), pa.array(found[known].view(np.int64))], names=["doc_id", "seed"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.col("text")).dropna()
    shared = texts.mapInArrow(document_seeds, "doc_id bigint, seed bigint").distinct().join(seeds, "seed")
    # One seed is enough: changed words can leave a short item no more than that.
    pairs = shared.select("doc_id", "item_id").distinct()
    wanted = pairs.join(items, "item_id").groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "item_text")).alias("items"))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for k in range(batch.num_rows):
                document, _ = _words(batch.column(1).slice(k, 1))
                for item in batch.column(2)[k].as_py():
                    words, _ = _words(pa.array([item["item_text"]]))
                    tiles = tile_with_gaps(words, document)
                    covered = sum(length for _, _, length in tiles) / max(1, len(words))
                    if covered >= coverage:
                        first, last = min(b for _, b, _ in tiles), max(b + length for _, b, length in tiles) - 1
                        found.append((batch.column(0)[k].as_py(), item["item_id"], covered, len(tiles), first, last))
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int32(), pa.int32(), pa.int32())
            columns = zip(*found, strict=True) if found else [()] * 6
            names = [part.split()[0] for part in MATCH_SCHEMA.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    return texts.join(wanted, "doc_id").select("doc_id", "text", "items").mapInArrow(tiled, MATCH_SCHEMA)
