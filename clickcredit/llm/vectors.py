"""Embedding columns as packed numbers, and searches over blocks of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.types import StructType

BLOCK_BYTES = 8_000_000


def packed(vectors: DataFrame, *others: Column) -> DataFrame:
    """Usable vectors as (vec_id, size, vector, *others): ``vector`` holds 8-byte floats.

    Left out: a null vec_id, a null or empty vector, one with a null or
    non-finite number, and all but one of the rows that repeat a vec_id.
    """
    given = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), *others).where("vec_id is not null")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = lists.flatten().fill_null(np.nan).to_numpy(zero_copy_only=False)
            ends = np.concatenate([[0], np.cumsum(sizes)])
            odd = np.concatenate([[0], np.cumsum(~np.isfinite(numbers))])
            usable = (sizes > 0) & (odd[ends[1:]] == odd[ends[:-1]])
            data = pa.py_buffer(np.ascontiguousarray(numbers, "<f8").tobytes())
            vector = pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer((ends * 8).tobytes()), data]).filter(pa.array(usable)).cast(pa.binary())
            rest = batch.filter(pa.array(usable))
            columns = [rest.column(0), pa.array(sizes[usable], pa.int32()), vector, *rest.columns[2:]]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "size", "vector", *batch.schema.names[2:]])

    schema = StructType(given.schema.fields[:1]).add("size", "integer").add("vector", "binary")
    for field in given.schema.fields[2:]:
        schema.add(field)
    return given.mapInArrow(run, schema).dropDuplicates(["vec_id"])


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors of one size as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Packed vectors that aren't zero, at length 1."""
    rows = matrix(column)
    # Scaled by a power of two first, so that no square overflows or vanishes.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, initial=0))[1][:, None])
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _parts(rows: DataFrame) -> int:
    """How many blocks of about BLOCK_BYTES the vectors fill."""
    return max(1, -(-8 * (rows.agg(F.sum("size")).first()[0] or 0) // BLOCK_BYTES))


def met(rows: DataFrame, queries: DataFrame) -> PandasCogroupedOps:
    """Every query with all rows of its size, block by block.

    Both tables come from ``packed``. Each group holds a block of ``rows`` and
    a chunk of ``queries``, both of bounded size, so neither equal vectors nor a
    growing table fill a task.
    """
    blocks, chunks = _parts(rows), _parts(queries)

    def deal(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        dealt = table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["size", "block", "chunk"]
    return deal(rows, "block", blocks, "chunk", chunks).groupBy(keys).cogroup(deal(queries, "chunk", chunks, "block", blocks).groupBy(keys))
