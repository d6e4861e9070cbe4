"""Links between nearly equal vectors of a label, by comparing all pairs.

The vectors of a label are dealt into blocks, and every two blocks are compared
in a task of their own, in double precision. So no link is missed, however rare
or many they are. A task returns each vector's number of links and the smallest
vector it reaches, never the pairs, which may be as many as the square of a
group's vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tables import written
from clickcredit.operators.components import components

# A block holds this many times the root of its group's vectors: tasks and copies both grow slowly.
BLOCK_ROOTS = 32
BLOCK_BYTES = 64_000_000
STRIP = 512  # vectors that are compared with a block at once


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of 8-byte floats as unit vectors."""
    rows = np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _valid(vectors: DataFrame) -> DataFrame:
    """Vectors that can link: a group per label and length, and their numbers as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed: list[bytes | None] = []
            for numbers in batch.column(2):
                row = np.array([np.nan if x is None else x for x in numbers.as_py()], np.float64)
                largest = np.abs(row).max() if len(row) and np.isfinite(row).all() else 0
                packed.append((row / largest).tobytes() if largest > 0 else None)
            sizes = pa.array([len(p or b"") // 8 for p in packed], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), sizes, pa.array(packed, pa.binary())], names=["node", "label", "size", "vector"])

    given = vectors.select(F.col("vec_id").cast("bigint").alias("node"), F.col("label").cast("bigint"), F.col("embedding").cast("array<double>")).dropna()
    valid = given.mapInArrow(run, "node bigint, label bigint, size int, vector binary").dropna().dropDuplicates(["node"])
    return valid.select("node", F.struct("label", "size").alias("group"), "vector")


def _tiles(vectors: DataFrame) -> DataFrame:
    """Deal each group into blocks, and copy every block to a tile (i, j) for each block, its own included."""
    fill = F.count("*") * F.first("group.size") * 8 / BLOCK_BYTES
    blocks = vectors.groupBy("group").agg(F.ceil(F.greatest(F.sqrt(F.count("*")) / BLOCK_ROOTS, fill)).alias("blocks"))
    dealt = vectors.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    copied = dealt.withColumn("against", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return copied.select("group", F.least("block", "against").alias("i"), F.greatest("block", "against").alias("j"), "block", "node", "vector")


def _links(tiles: DataFrame, cosine: float) -> DataFrame:
    """Compare all pairs of each tile's two blocks.

    Returns (node, n, root) for vectors with links in a tile: how many, and the
    smallest vector of the tile that they reach.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("node")
        i, j, nodes, unit = table["i"][0].as_py(), table["j"][0].as_py(), table["node"].to_numpy(), _unit(table["vector"])
        left, right = (np.flatnonzero(table["block"].to_numpy() == k) for k in (i, j))
        n, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for start in range(0, len(left), STRIP):
            rows = left[start : start + STRIP]
            others = right[start:] if i == j else right
            linked = unit[rows] @ unit[others].T >= cosine
            if i == j:  # each pair once, none with itself
                linked = np.triu(linked, 1)
            n[rows] += linked.sum(axis=1)
            n[others] += linked.sum(axis=0)
            for k in np.flatnonzero(linked.any(axis=1)):
                reached = root[others[linked[k]]]
                if (reached != root[rows[k]]).any():
                    merged = np.zeros(len(nodes), bool)
                    merged[reached] = merged[root[rows[k]]] = True
                    root[merged[root]] = merged.argmax()
        some = n > 0
        return pa.table({"node": nodes[some], "n": n[some], "root": nodes[root[some]]})

    return tiles.groupBy("group", "i", "j").applyInArrow(run, "node bigint, n bigint, root bigint")


def similar_vectors(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``.

    Returns a row per row of ``vectors``: vec_id, n_links (how many others it is
    linked with), component_id (the smallest vec_id that links reach, itself
    included) and kept (true for that vector). Vectors that are null, zero, or
    hold null or non-finite numbers, and those without a label or vec_id, link
    with nothing; so do vectors of different length. Rows that repeat a vec_id
    count as one vector. Other columns are not read.
    """
    links = written(_links(_tiles(written(_valid(vectors), "vectors")), cosine), "links")
    linked = links.groupBy("node").agg(F.sum("n").alias("n_links")).join(components(links, "node", "root"), "node")
    linked = linked.select(F.col("node").alias("vec_id"), "n_links", F.col("component").alias("component_id"))
    result = vectors.select(F.col("vec_id").cast("bigint")).join(linked, "vec_id", "left")
    result = result.select("vec_id", F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return result.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
