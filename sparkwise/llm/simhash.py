"""Near-duplicate groups by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.components import connected_components
from sparkwise.llm.storage import stored

SHARD_LIMIT = 4096


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``(id, fingerprint, component)`` for every row of ``docs``.

    Documents whose 64-bit fingerprints differ in at most ``max_bits`` bits are
    linked; ``component`` is the smallest id reachable over links, the row's own
    id if there are none. Equal fingerprints are one node of the search, so
    exact copies cost no comparisons. A null or empty text has fingerprint
    zero and is linked like any other. Rows with a null id join a group but
    never name it; a group of only such rows has a null component.
    """
    marked = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    kernel = partial(_fingerprint_batches, shingle_words=shingle_words)
    marked = stored(marked.mapInArrow(kernel, "id long, fingerprint long"), "fingerprints")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(close_pairs(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("hub")
    )
    named = grouped.groupBy("hub").agg(F.min("first_id").alias("component"))
    named = stored(grouped.join(named, "hub").select("fingerprint", "component"), "group-names")
    return marked.join(named, "fingerprint").select("id", "fingerprint", "component")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of ``text``, repeats included, A-Z in lower case.

    A bit is one if it is set in more than half of the shingles' hashes. A
    text with fewer words is one shingle; a text without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = list(map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), ">u8", len(shingles))
    total = np.zeros(64, np.uint64)
    for at in range(0, len(hashes), 65536):
        total += np.unpackbits(hashes[at : at + 65536].view(np.uint8)).reshape(-1, 64).sum(0)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        marks = [fingerprint(text, shingle_words) for text in batch.column(1).to_pylist()]
        yield pa.record_batch([batch.column(0), pa.array(np.array(marks, np.uint64).view(np.int64))], ["id", "fingerprint"])


def close_pairs(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``max_bits`` bits of each other.

    Two such fingerprints agree on at least one of ``max_bits + 1`` bands of
    bits, and within the other bits on at least one of as many smaller bands.
    Each combination of bands is a shard key: fingerprints that agree there
    meet in one shard, where a BK-tree finds those within the radius. Shards
    above ``SHARD_LIMIT`` are cut by a further band until they are small, so
    a large group of near copies is spread as well. Links that would close a
    circle within a shard are left out; the components are the same.
    """
    masks = _finer([0], max_bits)
    masks = _finer(masks, max_bits)
    found = None
    waiting = fingerprints
    while True:
        keyed = waiting.select("fingerprint", F.explode(F.array(*(F.lit(m) for m in masks))).alias("mask"))
        keyed = keyed.withColumn("shard", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "shard").agg(F.count("*").alias("members"))
        large = stored(sizes.where(F.col("members") > SHARD_LIMIT).drop("members"), "large-shards")
        last = large.isEmpty() or all(bin(m & (2**64 - 1)).count("1") > 63 - max_bits for m in masks)
        small = keyed if last else keyed.join(large, ["mask", "shard"], "left_anti")
        links = small.repartition("mask", "shard").sortWithinPartitions("mask", "shard", "fingerprint")
        links = links.select("mask", "shard", "fingerprint").mapInArrow(partial(_shard_links, max_bits=max_bits), "a long, b long")
        found = links if found is None else found.unionByName(links)
        if last:
            return found
        waiting = stored(keyed.join(large, ["mask", "shard"], "left_semi").select("fingerprint").distinct(), "crowded-fingerprints")
        masks = _finer(masks, max_bits)


def _finer(masks: list[int], max_bits: int) -> list[int]:
    """Every mask widened by each of ``max_bits + 1`` bands of its free bits."""
    out = set()
    for mask in masks:
        free = [b for b in range(64) if not mask >> b & 1]
        for band in np.array_split(free, max_bits + 1):
            wide = (mask & (2**64 - 1)) | sum(1 << int(b) for b in band)
            out.add(wide - 2**64 if wide >= 2**63 else wide)
    return sorted(out)


class BKTree:
    """Fingerprints keyed by their Hamming distance to their parent."""

    def __init__(self, root: int):
        self.root = (root, {})

    def add(self, value: int) -> None:
        node, children = self.root
        while True:
            distance = (node ^ value).bit_count()
            if distance not in children:
                children[distance] = (value, {})
                return
            node, children = children[distance]

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Stored values at most ``radius`` bits away; only edges that can lead there are followed."""
        waiting = [self.root]
        while waiting:
            node, children = waiting.pop()
            distance = (node ^ value).bit_count()
            if distance <= radius:
                yield node
            waiting += [child for edge, child in children.items() if abs(edge - distance) <= radius]


def _shard_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard; a shard may go on in the next batch."""
    rest = None
    for batch in batches:
        rows = batch.to_pandas()
        if rest is not None:
            rows = pd.concat([rest, rows], ignore_index=True)
        new = (rows["mask"].to_numpy()[1:] != rows["mask"].to_numpy()[:-1]) | (rows["shard"].to_numpy()[1:] != rows["shard"].to_numpy()[:-1])
        starts = np.concatenate([[0], np.flatnonzero(new) + 1])
        rest = rows.iloc[starts[-1] :]
        yield _linked(rows["fingerprint"].to_numpy(), starts, max_bits)
    if rest is not None:
        yield _linked(rest["fingerprint"].to_numpy(), np.array([0, len(rest)]), max_bits)


def _linked(values: np.ndarray, starts: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each shard but the last, which ``starts`` only begins."""
    links: list[tuple[int, int]] = []
    for k in np.flatnonzero(np.diff(starts) > 1):
        members = [int(v) & (2**64 - 1) for v in values[starts[k] : starts[k + 1]]]
        tree, group = BKTree(members[0]), {members[0]: members[0]}
        for value in members[1:]:
            group[value] = value
            for near in tree.within(value, max_bits):
                a, b = _top(group, near), _top(group, value)
                if a != b:
                    group[a] = b
                    links.append((near, value))
            tree.add(value)
    pairs = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _top(group: dict[int, int], value: int) -> int:
    while group[value] != value:
        group[value] = group[group[value]]
        value = group[value]
    return value
