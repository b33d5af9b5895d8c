"""Vector tables: rows that can be compared, and their blocks as matrices."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096


def comparable_vectors(table: DataFrame, id_column: str, vector_column: str, allow_zero: bool = True) -> DataFrame:
    """``(id, vector)`` with double components.

    Left out are null ids, null and empty vectors, vectors with null or
    non-finite components, those of another length than most (ties: the
    shorter), and zero vectors unless ``allow_zero``.
    """
    vector = F.col(vector_column).cast("array<double>")
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vector") > 0) & ~wrong)
    if not allow_zero:
        rows = rows.where(F.exists("vector", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def query_blocks(vectors: DataFrame, chosen: Column) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows where ``chosen`` holds, in blocks of about ``QUERIES_PER_BLOCK`` ids and vectors.

    One block is on the driver at a time.
    """
    queries = vectors.where(chosen)
    blocks = -(-queries.count() // QUERIES_PER_BLOCK)
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        if rows.num_rows:
            yield rows["id"].to_numpy(), matrix(rows["vector"])


def nearest_first(found: DataFrame, k: int, *order: Column) -> DataFrame:
    """``found`` with ``rank`` from 1, the first ``k`` rows of each query by ``order``."""
    best = F.slice(F.array_sort(F.collect_list(F.struct(*order, "id", "score"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("hit.id").alias("id"), F.col("hit.score").alias("score"))


def first_per_query(rank_by: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest of ``rank_by``, ties to the smaller id."""
    if len(ids) > 4 * k:
        limit = np.partition(rank_by, k - 1)[k - 1]
        near = np.flatnonzero(rank_by <= limit)
    else:
        near = np.arange(len(ids))
    return near[np.lexsort((ids[near], rank_by[near]))[:k]]
