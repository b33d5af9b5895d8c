"""Removal of lines that many documents share."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

FILTER_BITS = 1 << 27
SLICES = 64
PROBES = 2


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 10, keep_first: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` without the lines whose key stands in at least ``min_docs`` documents.

    A line's key is the line without white space at its ends and with A-Z in
    lower case; lines with an empty key always stay. With ``keep_first`` the
    occurrence in the smallest document id stays. Returns one row per row of
    ``docs``: ``row`` (all its columns), ``lines`` (kept, an array), ``n_lines``
    (before dropping) and ``n_dropped``.

    Two Bloom filters find the lines worth shuffling: one holds keys seen
    once, the other keys seen twice. Lines that the second does not know are
    unique and stay where they are. The filters have a fixed size; a corpus
    too large for them only makes more lines suspect, never a wrong result,
    because suspects are counted exactly.

    A null or empty text is one empty line. Each row counts as a document, so
    repeated rows count twice; rows with one id and different texts are kept
    apart. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_column).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))
    seen_twice = docs.sparkSession.sparkContext.broadcast(repeated_keys_filter(texts))
    suspects = texts.mapInArrow(
        lambda batches: _suspect_lines(batches, seen_twice.value), "id long, version long, key string, line_numbers array<int>"
    )
    first = F.min(F.struct("id", F.element_at("line_numbers", 1).alias("line")))
    common = suspects.groupBy("key").agg(F.count("*").alias("docs"), first.alias("first")).where(F.col("docs") >= min_docs)
    common = stored(common, "common-lines")
    doomed = suspects.join(common, "key").select("id", "version", "first", F.explode("line_numbers").alias("line"))
    if keep_first:
        doomed = doomed.where(~(F.col("id").eqNullSafe(F.col("first.id")) & (F.col("line") == F.col("first.line"))))
    doomed = doomed.groupBy("id", "version").agg(F.collect_set("line").alias("doomed"))
    whole = docs.select(F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(text).alias("row_version"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version"))
    joined = whole.join(doomed, same, "left")
    lines = F.split(F.coalesce(F.col(f"row.`{text_column}`").cast("string"), F.lit("")), "\n", -1)
    kept = F.when(F.col("doomed").isNull(), lines).otherwise(_without(lines, F.col("doomed")))
    counted = joined.select("row", kept.alias("lines"), F.size(lines).cast("long").alias("n_lines"))
    return counted.withColumn("n_dropped", F.col("n_lines") - F.size("lines"))


def _without(lines: Column, doomed: Column) -> Column:
    """The lines at all other places, in time proportional to their number."""
    places = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), doomed)
    return F.transform(places, lambda at: F.get(lines, at))


def line_key(line: bytes) -> bytes:
    return line.strip().lower()


def _keys(text: str | None) -> list[bytes]:
    return [line_key(line) for line in (text or "").encode().split(b"\n")]


def _positions(keys: list[bytes]) -> np.ndarray:
    """The filter bits of each key, one row per key."""
    hashed = np.fromiter((xxhash.xxh64_intdigest(k) for k in keys), np.uint64, len(keys))
    low, high = hashed & np.uint64(0xFFFFFFFF), hashed >> np.uint64(32)
    return np.stack([(low + np.uint64(i) * high) % np.uint64(FILTER_BITS) for i in range(PROBES)], 1).astype(np.int64)


def repeated_keys_filter(texts: DataFrame) -> np.ndarray:
    """Bits of a Bloom filter that knows every key standing in two or more documents.

    Each task fills a pair of filters from its documents and passes on the
    positions of their bits, cut into slices. The tasks that merge a slice
    hold only its bits. The result has ``FILTER_BITS`` bits.
    """
    parts = texts.select("text").mapInArrow(_seen_once_and_twice, "slice int, once binary, twice binary")
    merged = parts.repartition(SLICES, "slice").mapInArrow(_merge_slices, "slice int, bits binary")
    bits = np.zeros((SLICES, FILTER_BITS // SLICES // 8), np.uint8)
    for part in merged.collect():
        bits[part["slice"]] = np.frombuffer(part["bits"], np.uint8)
    return bits.ravel()


def _seen_once_and_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        seen: Counter[bytes] = Counter()
        for text in batch.column(0).to_pylist():
            seen.update({k for k in _keys(text) if k})
        if not seen:
            continue
        positions = _positions(list(seen))
        again = np.fromiter(seen.values(), np.int64, len(seen)) > 1
        once, twice = np.unique(positions), np.unique(positions[again])
        width = FILTER_BITS // SLICES
        edges = np.arange(SLICES + 1) * width
        a, b = np.searchsorted(once, edges), np.searchsorted(twice, edges)
        rows = [
            (s, (once[a[s] : a[s + 1]] - s * width).astype(np.uint32).tobytes(), (twice[b[s] : b[s + 1]] - s * width).astype(np.uint32).tobytes())
            for s in range(SLICES)
        ]
        names, once_parts, twice_parts = zip(*rows)
        yield pa.record_batch([pa.array(names, pa.int32()), pa.array(once_parts, pa.binary()), pa.array(twice_parts, pa.binary())], ["slice", "once", "twice"])


def _merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = FILTER_BITS // SLICES
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for part in batch.to_pylist():
            once, twice = filters.setdefault(part["slice"], (np.zeros(width, bool), np.zeros(width, bool)))
            new = np.frombuffer(part["once"], np.uint32)
            twice[new[once[new]]] = True
            once[new] = True
            twice[np.frombuffer(part["twice"], np.uint32)] = True
    for name, (_, twice) in filters.items():
        yield pa.record_batch([pa.array([name], pa.int32()), pa.array([np.packbits(twice).tobytes()], pa.binary())], ["slice", "bits"])


def _suspect_lines(batches: Iterator[pa.RecordBatch], bits: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's keys that the filter has seen twice, with the numbers of their lines."""
    for batch in batches:
        owners, keys, numbers = [], [], []
        for at, text in enumerate(batch.column(1).to_pylist()):
            where: dict[bytes, list[int]] = {}
            for number, key in enumerate(_keys(text)):
                if key:
                    where.setdefault(key, []).append(number)
            owners += [at] * len(where)
            keys += where.keys()
            numbers += where.values()
        if not keys:
            continue
        positions = _positions(keys)
        known = np.flatnonzero(((bits[positions >> 3] >> (7 - (positions & 7))) & 1).all(1))
        yield pa.record_batch(
            [
                *(batch.column(c).take(pa.array(np.array(owners, np.int64)[known])) for c in ("id", "version")),
                pa.array([keys[i] for i in known], pa.binary()).cast(pa.string()),
                pa.array([numbers[i] for i in known], pa.list_(pa.int32())),
            ],
            ["id", "version", "key", "line_numbers"],
        )
