"""Near-copies among documents: HyperMinHash sketches, banding and exact checks.

A document's shingles are hashed into buckets; each bucket keeps one 16-bit
register, the leading-zero count and the first mantissa bits of its smallest
hash. Documents that agree in a band of registers meet; a Jaccard estimate
corrected for accidental register matches picks the pairs worth checking, and
a link counts only after comparing the whole shingle sets.

Groups of copies stay cheap: equal sets are one class from the start, each
band's members are first compared with one of them, and only members that are
still in different components are compared with one another.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tables import written
from clickcredit.llm.words import SPACED, hash_shingles, hash_words, mix, utf8_column
from clickcredit.operators.components import components

BUCKETS = 128
MANTISSA_BITS = 10
BAND_REGISTERS = 4  # 32 bands: a pair at similarity 0.8 is missed once in 10 million, at 0.85 far less
ESTIMATE_SLACK = 4.5  # standard errors that an estimate may lie below the threshold
LOWEST_HASHES = 256  # of each set, for a closer look at pairs that the registers allow
BLOCK_MEMBERS = 1000  # members of a band group that one task compares with as many others

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, registers binary"


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, in ascending order."""
    data, offsets = utf8_column(column)
    words, rows = hash_words(data, offsets, SPACED)
    shingles, owners = hash_shingles(words, rows, width)
    bounds = np.searchsorted(owners, np.arange(len(column) + 1))
    for i in range(len(column)):
        found = np.sort(shingles[bounds[i] : bounds[i + 1]])
        if len(found) > 1:
            found = found[np.concatenate([[True], found[1:] != found[:-1]])]
        yield found


def _donors() -> np.ndarray:
    """For each bucket, the order in which it looks for a filled one when empty."""
    tries = np.arange(BUCKETS * BUCKETS, dtype=np.uint64) + np.uint64(1)
    return np.argsort(mix(tries * np.uint64(0x9E3779B97F4A7C15)).reshape(BUCKETS, BUCKETS), axis=1)


DONORS = _donors()


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a non-empty ascending set; empty buckets repeat a filled one's."""
    index_bits = np.uint64(BUCKETS.bit_length() - 1)
    buckets = (shingles >> (np.uint64(64) - index_bits)).astype(np.int64)
    first = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1])
    # The smallest hash of each bucket, as 46 bits that a double holds exactly.
    least = (shingles[first] << index_bits) >> np.uint64(18)
    exponent = np.frexp(least.astype(np.float64))[1].astype(np.int64)
    shift = exponent - 1 - MANTISSA_BITS
    mantissa = np.where(shift >= 0, least >> np.maximum(shift, 0).astype(np.uint64), least << np.maximum(-shift, 0).astype(np.uint64))
    values = ((46 - exponent) << MANTISSA_BITS) | (mantissa.astype(np.int64) & ((1 << MANTISSA_BITS) - 1))
    registers = np.zeros(BUCKETS, np.uint16)
    filled = np.zeros(BUCKETS, bool)
    registers[buckets[first]] = values
    filled[buckets[first]] = True
    if not filled.all():
        empty = np.flatnonzero(~filled)
        order = DONORS[empty]
        registers[empty] = registers[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    return registers


def _accidental(n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Chance that the registers of two disjoint sets of these sizes agree."""
    zeros = np.arange(0, 47)[:, None]
    share = []
    for n in (n_left, n_right):
        each = np.maximum(n / BUCKETS, 1.0)
        share.append((1 - 0.5 ** (zeros + 1.0)) ** each - (1 - 0.5**zeros) ** each)
    return (share[0] * share[1]).sum(axis=0) / (1 << MANTISSA_BITS)


def estimate(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (rows of pairs), less accidental matches."""
    chance = _accidental(n_left, n_right)
    return np.clip(((left == right).mean(axis=-1) - chance) / (1 - chance), 0, 1)


def lowest_estimate(similarity: float, samples: int = BUCKETS) -> float:
    """The estimate from ``samples`` below which a pair can't reasonably reach ``similarity``."""
    return similarity - ESTIMATE_SLACK * (similarity * (1 - similarity) / samples) ** 0.5


def _closer(one: np.ndarray, others: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets may reach ``similarity`` with ``one``, going by the lowest hashes of each.

    Up to the smaller of two sets' last known hashes both are known in full, so
    the answer is exact for sets of fewer than LOWEST_HASHES.
    """
    last = [s[-1] if len(s) == LOWEST_HASHES else np.uint64(0xFFFFFFFFFFFFFFFF) for s in (one, *others)]
    limits = np.minimum(last[0], np.array(last[1:], np.uint64))
    sizes = np.array([len(s) for s in others])
    values, bounds = np.concatenate(others), np.cumsum(sizes) - sizes
    known = values <= np.repeat(limits, sizes)
    there = one[np.minimum(np.searchsorted(one, values), len(one) - 1)] == values
    shared = np.add.reduceat((known & there).astype(np.int64), bounds)
    union = np.add.reduceat(known.astype(np.int64), bounds) + np.searchsorted(one, limits, side="right") - shared
    exact = limits == np.uint64(0xFFFFFFFFFFFFFFFF)
    return shared >= union * np.where(exact, similarity - 1e-9, lowest_estimate(similarity, LOWEST_HASHES))


def sketches(documents: DataFrame, width: int) -> DataFrame:
    """Set size, a 128-bit digest of the shingle set and its registers, per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_1", pa.int64()), ("set_2", pa.int64()), ("registers", pa.binary())])
        for batch in batches:
            sizes, ones, twos, registers = [], [], [], []
            for found in shingle_sets(batch.column(1), width):
                sizes.append(len(found))
                some = len(found) > 0
                sums = [int(mix(found + np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) if some else None for seed in (1, 2)]
                ones.append(sums[0])
                twos.append(sums[1])
                registers.append(sketch(found).tobytes() if some else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(ones, pa.int64()), pa.array(twos, pa.int64()), pa.array(registers, pa.binary())], schema=schema)

    return documents.select(F.col("doc_id").cast("bigint"), F.col("text")).mapInArrow(run, SKETCH_SCHEMA)


def _full_sets(documents: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """Shingle sets (node, shingles) of the documents named in ``ids``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.view(np.int64) for found in shingle_sets(batch.column(1), width)]
            ends = np.cumsum([0] + [len(s) for s in sets])
            values = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], names=["node", "shingles"])

    texts = documents.select(F.col("doc_id").cast("bigint").alias("node"), F.col("text")).join(ids, "node", "left_semi")
    return texts.mapInArrow(run, "node bigint, shingles array<bigint>")


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) whose registers allow the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, BUCKETS) for k in (2, 3))
                sizes = [batch.column(k).to_numpy().astype(np.float64) for k in (4, 5)]
                yield batch.select(["a", "b"]).filter(pa.array(estimate(left, right, *sizes) >= least))

    left = nodes.select(F.col("node").alias("a"), F.col("registers").alias("left"), F.col("n_shingles").alias("n_left"))
    right = nodes.select(F.col("node").alias("b"), F.col("registers").alias("right"), F.col("n_shingles").alias("n_right"))
    sides = pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right", "n_left", "n_right")
    return sides.mapInArrow(run, "a bigint, b bigint")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose whole sets reach ``percent`` hundredths of similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", shared.alias("shared"), (F.size("left") + F.size("right")).alias("total"))
    return both.where(F.col("shared") * 100 >= percent * (F.col("total") - F.col("shared"))).select("a", "b")


def _across(members: DataFrame, similarity: float) -> DataFrame:
    """Likely pairs of a band group's members that are in different components.

    A group of more than BLOCK_MEMBERS is cut into blocks, and each pair of
    blocks is one unit of work, so no task holds a whole large group.
    """

    def run(table: pa.Table) -> pa.Table:
        nodes, parts, blocks = (table[k].to_numpy() for k in ("node", "component", "block"))
        sizes = table["n_shingles"].to_numpy().astype(np.float64)
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, BUCKETS)
        lowest = [np.array(x, np.int64).view(np.uint64) for x in table["lowest"].to_pylist()]
        one, two = table["first"][0].as_py(), table["second"][0].as_py()
        least, found = lowest_estimate(similarity), []
        others = np.flatnonzero(blocks == two)
        for i in np.flatnonzero(blocks == one):
            with_i = others[(parts[others] != parts[i]) & ((nodes[others] > nodes[i]) | (one != two))]
            if len(with_i):
                near = with_i[estimate(registers[i], registers[with_i], sizes[i : i + 1], sizes[with_i]) >= least]
                near = near[_closer(lowest[i], [lowest[k] for k in near], similarity)] if len(near) else near
                found.append(np.stack([np.full(len(near), nodes[i]), nodes[near]]))
        pairs = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": pairs.min(axis=0), "b": pairs.max(axis=0)})

    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    placed = members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.withColumn("first", F.least("block", "other")).withColumn("second", F.greatest("block", "other"))
    grouped = dealt.select("band", "first", "second", "block", "node", "component", "n_shingles", "registers", "lowest").groupBy("band", "first", "second")
    return grouped.applyInArrow(run, "a bigint, b bigint").distinct()


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are nearly equal.

    Words are what lies between ASCII white space, with A-Z as a-z; a text of
    fewer words is one shingle, a text without words (or null) has none and is
    linked with nothing. Two documents are linked if their sets' Jaccard
    similarity is at least ``percent`` hundredths.

    Returns a row per row of ``documents``: doc_id, n_shingles, component_id
    (the smallest doc_id reachable by links, itself included) and kept (true
    for that document). Rows with a null doc_id are kept and linked with
    nothing; rows that repeat a doc_id get a row each. Other columns of
    ``documents`` are not read.
    """
    least = lowest_estimate(percent / 100)
    every = written(sketches(documents, width), "sketches")
    some = every.where("doc_id is not null and n_shingles > 0")
    classes = some.groupBy("set_1", "set_2").agg(F.min("doc_id").alias("node"))
    nodes = some.select(F.col("doc_id").alias("node"), "set_1", "set_2", "n_shingles", "registers").join(classes, ["set_1", "set_2", "node"], "left_semi").dropDuplicates(["node"])
    nodes = written(nodes.select("node", "n_shingles", "registers"), "classes")

    step = 2 * BAND_REGISTERS
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BUCKETS // BAND_REGISTERS - 1)), lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * step + 1, F.lit(step)))))
    bands = nodes.select("node", band.alias("band"))
    groups = bands.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    met = written(bands.join(groups, "band"), "bands")

    sets = written(_full_sets(documents, met.select("node").distinct(), width).dropDuplicates(["node"]), "sets")
    spokes = met.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = written(_confirmed(_likely(spokes, nodes, least), sets, percent), "spokes")
    joined = components(links, "a", "b")

    placed = met.join(joined, "node", "left").select("band", "members", "node", F.coalesce("component", "node").alias("component"))
    apart = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("band")
    lowest = sets.select("node", F.slice("shingles", 1, LOWEST_HASHES).alias("lowest"))
    across = _across(placed.join(apart, "band").join(nodes, "node").join(lowest, "node"), percent / 100)
    more = written(_confirmed(across, sets, percent), "across")
    # The new links only join whole components, which are far fewer than the nodes.
    for end in ("a", "b"):
        more = more.join(joined.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}")), end, "left").withColumn(f"part_{end}", F.coalesce(f"part_{end}", end))
    merged = components(more, "part_a", "part_b").select(F.col("node").alias("part"), F.col("component").alias("whole"))

    labels = classes.join(joined, "node", "left").withColumn("part", F.coalesce("component", "node")).join(merged, "part", "left")
    labels = labels.select("set_1", "set_2", F.coalesce("whole", "part").alias("component_id"))
    result = every.where("doc_id is not null").join(labels, ["set_1", "set_2"], "left")
    result = result.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    unnamed = every.where("doc_id is null").select("doc_id", "n_shingles", F.lit(None).cast("bigint").alias("component_id"))
    return result.unionByName(unnamed).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
