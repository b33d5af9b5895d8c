"""Exact search for the highest inner products by histograms of all scores."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.vectors import comparable_vectors, first_per_query, matrix, nearest_first, query_blocks
from sparkwise.session import shared_dir

BINS = 64
ROWS_AT_ONCE = 1024
HITS = "query_id long, rank int, id long, score long"


def top_scores(table: DataFrame, queries: Column, k: int = 5, levels: int = 256, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query: ``query_id, rank, id, score``.

    Components count as ``floor(levels * x)``. ``queries`` is a condition on
    ``id``; every other row of the table is a candidate. Ties go to the smaller
    id; with fewer candidates, all come. Rows that cannot be compared (see
    ``comparable_vectors``) take no part; an empty table gives an empty result.

    All scores of a block of queries are computed in place and counted in a
    histogram for each query. The bin with the k-th highest score is split
    again until it is one value wide. A last pass returns the rows that
    reach it. No pass moves more than counts.
    """
    spark = table.sparkSession
    whole = F.transform("vector", lambda x: F.floor(x * levels).cast("double"))
    vectors = comparable_vectors(table, id_column, vector_column).select("id", whole.alias("vector"))
    path = shared_dir(spark, "top-scores")
    spark.createDataFrame([], HITS).write.parquet(path)
    for ids, block in query_blocks(vectors, queries):
        known = spark.sparkContext.broadcast((ids, block))
        least = _kth_scores(vectors, known, k)
        hits = vectors.mapInArrow(_hits(known, least, k), "query_id long, id long, score long")
        nearest_first(hits, k, -F.col("score")).write.mode("append").parquet(path)
        known.unpersist()
    return spark.read.schema(HITS).parquet(path)


def _scored(batches: Iterator[pa.RecordBatch], ids: np.ndarray, block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Candidate ids and their scores, one row per query; a query's own score is marked as missing."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = batch.slice(at, ROWS_AT_ONCE)
            candidates = rows.column(0).to_numpy()
            scores = block @ matrix(rows.column(1)).T
            scores[ids[:, None] == candidates] = np.nan
            yield candidates, scores


def _kth_scores(vectors: DataFrame, known, k: int) -> np.ndarray:
    """The k-th highest score of each query, or its lowest if it has fewer candidates."""

    def extremes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block = known.value
        low, high = np.full(len(ids), np.inf), np.full(len(ids), -np.inf)
        for _, scores in _scored(batches, ids, block):
            low, high = np.fmin(low, np.fmin.reduce(scores, 1)), np.fmax(high, np.fmax.reduce(scores, 1))
        some = np.flatnonzero(low <= high)
        yield pa.record_batch([pa.array(some), pa.array(low[some]), pa.array(high[some])], ["query", "low", "high"])

    count = len(known.value[0])
    ranges = vectors.mapInArrow(extremes, "query long, low double, high double").groupBy("query").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    low, width, above = np.zeros(count), np.ones(count), np.zeros(count)
    at = ranges["query"].to_numpy()
    low[at] = ranges["low"].to_numpy()
    width[at] = ranges["high"].to_numpy() - low[at] + 1
    while (width > 1).any():
        step = np.ceil(width / BINS)
        counts = _histogram(vectors, known, low, low + width, step)
        from_top = above[:, None] + np.cumsum(counts[:, ::-1], 1)
        reached = from_top >= k
        top = np.where(reached.any(1), reached.argmax(1), BINS - 1)
        above = np.where(top > 0, from_top[np.arange(count), np.maximum(top - 1, 0)], above)
        low, width = low + (BINS - 1 - top) * step, step
    return low


def _histogram(vectors: DataFrame, known, low: np.ndarray, end: np.ndarray, step: np.ndarray) -> np.ndarray:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block = known.value
        totals = np.zeros(len(ids) * BINS, np.int64)
        rows = np.arange(len(ids))[:, None] * BINS
        for _, scores in _scored(batches, ids, block):
            inside = (scores >= low[:, None]) & (scores < end[:, None])
            bins = np.floor((scores - low[:, None]) / step[:, None])
            totals += np.bincount((rows + np.where(inside, bins, 0).astype(np.int64))[inside], minlength=len(totals))
        some = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(some), pa.array(totals[some])], ["bin", "n"])

    found = vectors.mapInArrow(count, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(len(low) * BINS, np.int64)
    totals[found["bin"].to_numpy()] = found["n"].to_numpy()
    return totals.reshape(-1, BINS)


def _hits(known, least: np.ndarray, k: int):
    """Rows that reach a query's k-th score; of many equal ones, a batch passes on the ``k`` smallest ids."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block = known.value
        for candidates, scores in _scored(batches, ids, block):
            found = []
            for query in np.flatnonzero((scores >= least[:, None]).any(1)):
                good = np.flatnonzero(scores[query] >= least[query])
                good = good[first_per_query(-scores[query][good], candidates[good], k)]
                found += [(ids[query], candidates[g], int(scores[query][g])) for g in good]
            columns = np.array(found, np.int64).reshape(-1, 3)
            yield pa.record_batch([pa.array(c) for c in columns.T.copy()], ["query_id", "id", "score"])

    return find
