"""Approximate nearest neighbours with an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored
from sparkwise.llm.vectors import comparable_vectors, matrix, nearest_first, query_blocks
from sparkwise.session import shared_dir

FIT_VECTORS = 20_000
PROBES = 200
PAIRS_AT_ONCE = 20_000
HITS_AT_ONCE = 2_000_000
HITS = "query_id long, rank int, id long, score double"


def nearest_vectors(
    table: DataFrame, queries: Column, k: int = 10, recall: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id, rank, id, score``.

    ``score`` is the Euclidean distance in double precision on the original
    vectors; ties go to the smaller id. ``queries`` is a condition on ``id``;
    every other row is a candidate. Rows that cannot be compared and zero
    vectors take no part.

    Each half of a vector is quantised on its own, and the pair of centroids
    names the cell of the row. A query visits cells by the sum of its halves'
    distances until they hold a certain share of the distinct vectors; all
    rows of these cells are then compared exactly. Copies of one vector count
    once, so a crowd of them does not end a visit early. The codebooks are
    fitted on the ``FIT_VECTORS`` rows with the smallest hashes of their ids,
    and so is the share: it is what the share ``recall`` of the true neighbours
    within these rows needs. Among all rows neighbours are closer still.
    """
    spark = table.sparkSession
    vectors = comparable_vectors(table, id_column, vector_column, allow_zero=False)
    total = vectors.count()
    sample = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).toArrow()["vector"])
    path = shared_dir(spark, "nearest-vectors")
    spark.createDataFrame([], HITS).write.parquet(path)
    if total:
        half = sample.shape[1] // 2
        size = int(min(256, max(1, 2 ** round(np.log2(total) / 2 - 2)), len(sample)))
        books = spark.sparkContext.broadcast((_centroids(sample[:, :half], size), _centroids(sample[:, half:], size)))
        index = vectors.mapInArrow(_assign(books), "id long, vector array<double>, cell int")
        index = stored(index.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id"), "multi-index")
        held = index.groupBy("cell", F.xxhash64("vector")).agg(F.lit(1).alias("one")).groupBy("cell").agg(F.count("*").alias("n")).toArrow()
        population = np.zeros(size * size, np.int64)
        population[held["cell"].to_numpy()] = held["n"].to_numpy()
        enough = int(np.ceil(_share_needed(sample, *books.value, k, recall) * population.sum())) + k
        first, second = books.value
        for ids, block in query_blocks(vectors, queries):
            near = spark.sparkContext.broadcast((_distances(block[:, :half], first), _distances(block[:, half:], second)))
            visits = spark.range(0, len(ids), 1, 64).mapInArrow(_visit(near, population, enough), "at long, reach double").toArrow()
            reach = np.empty(len(ids))
            reach[visits["at"].to_numpy()] = visits["reach"].to_numpy()
            known = spark.sparkContext.broadcast((ids, block, reach))
            found = index.mapInArrow(_compare(known, near, k), "query_id long, id long, score double")
            nearest_first(found, k, F.col("score").alias("distance")).write.mode("append").parquet(path)
            known.destroy()
            near.destroy()
    return spark.read.schema(HITS).parquet(path)


def _distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (centroids**2).sum(1) - 2 * rows @ centroids.T + (rows**2).sum(1)[:, None]


def _centroids(sample: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from rows spread evenly over the sample; an empty cluster keeps its centroid."""
    centroids = sample[np.linspace(0, len(sample) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _share_needed(sample: np.ndarray, first: np.ndarray, second: np.ndarray, k: int, recall: float) -> float:
    """Share of the rows in the cells that a query must visit to meet the share ``recall`` of its ``k`` neighbours."""
    half = first.shape[1]
    cell = _distances(sample[:, :half], first).argmin(1) * len(second) + _distances(sample[:, half:], second).argmin(1)
    population = np.bincount(cell, minlength=len(first) * len(second))
    needed = []
    for at in range(min(PROBES, len(sample))):
        row = sample[at]
        near = np.argsort(((sample - row) ** 2).sum(1), kind="stable")[: k + 1]
        sums = _distances(row[None, :half], first).T + _distances(row[None, half:], second)
        order = np.argsort(sums.ravel(), kind="stable")
        met = np.empty(len(order))
        met[order] = np.cumsum(population[order]) / len(sample)
        needed.append(met[cell[near[near != at]]])
    return float(np.quantile(np.concatenate(needed), recall)) if len(sample) > 1 else 1.0


def _assign(books):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = books.value
        for batch in batches:
            rows = matrix(batch.column(1))
            half = first.shape[1]
            cell = np.zeros(len(rows), np.int32)
            if len(rows):
                cell = _distances(rows[:, :half], first).argmin(1) * len(second) + _distances(rows[:, half:], second).argmin(1)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(cell.astype(np.int32))], ["id", "vector", "cell"])

    return assign


def cells_by_distance(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of centroids by the sum of their distances, smallest first.

    A pair enters the heap when both the pair before it in its row and the one
    before it in its column have left it.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    left = set()
    while heap:
        _, i, j = heapq.heappop(heap)
        left.add((i, j))
        yield int(rows[i]), int(columns[j])
        if i + 1 < len(rows) and (j == 0 or (i + 1, j - 1) in left):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[j]], i + 1, j))
        if j + 1 < len(columns) and (i == 0 or (i - 1, j + 1) in left):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))


def _visit(near, population: np.ndarray, enough: int):
    """How far each query reaches: the summed distance of the last cell that it visits.

    One number names all its cells, so what leaves a task does not grow with them.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = near.value
        for batch in batches:
            reach = []
            for at in batch.column(0).to_pylist():
                seen, last = 0, np.inf
                for i, j in cells_by_distance(first[at], second[at]):
                    seen += population[i * second.shape[1] + j]
                    if seen >= enough:
                        last = first[at, i] + second[at, j]
                        break
                reach.append(last)
            yield pa.record_batch([batch.column(0), pa.array(reach, pa.float64())], ["at", "reach"])

    return visit


def _compare(known, near, k: int):
    """Exact distances between the rows of each cell and the queries that reach it; the ``k`` best of each query in a task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, block, reach = known.value
        first, second = (np.ascontiguousarray(part.T) for part in near.value)
        hits, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
        for batch in batches:
            candidates, rows, cell = batch.column(0).to_numpy(), matrix(batch.column(1)), batch.column(2).to_numpy()
            starts = np.flatnonzero(np.diff(cell, prepend=-1))
            for begin, end in zip(starts, [*starts[1:], len(cell)]):
                i, j = divmod(cell[begin], len(second))
                at = np.flatnonzero(first[i] + second[j] <= reach)
                for some in np.array_split(at, len(at) * (end - begin) // PAIRS_AT_ONCE + 1):
                    distance = np.sqrt(((rows[begin:end] - block[some, None]) ** 2).sum(2))
                    hits.append((np.repeat(some, end - begin), np.tile(candidates[begin:end], len(some)), distance.ravel()))
                    held += distance.size
                    if held > HITS_AT_ONCE:
                        hits, held = [_closest(hits, ids, k)], 0
        at, found, distance = _closest(hits, ids, k)
        yield pa.record_batch([pa.array(ids[at]), pa.array(found), pa.array(distance)], ["query_id", "id", "score"])

    return compare


def _closest(hits: list[tuple], ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest of each query's hits, without the query itself."""
    at, found, distance = map(np.concatenate, zip(*hits))
    order = np.lexsort((found, distance, at))
    order = order[ids[at[order]] != found[order]]
    place = np.arange(len(order)) - np.searchsorted(at[order], at[order])
    best = order[place < k]
    return at[best], found[best], distance[best]
