"""Which tokens of two tokenizers cover the same bytes, and how often each pair meets in the corpus.

The pairs of all documents are counted outside memory. Each block of documents
writes its pair-document records as sorted, compressed runs, split by the second
tokenizer's id. Runs of the same ids are merged through a heap, which yields the
pairs in order of that id with their counts and so the highest count of each id;
then the runs are read once more, and what every pair adds to its documents
flows back to them.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.llm.packing import load_tokenizer
from sparkwise.llm.storage import stored

BLOCK_BYTES = 4 << 20
#: Runs are split by the second id modulo this number.
PARTS = 16
BLOCKS_PER_GROUP = 64
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = pa.schema(
    {"block": pa.int64(), "place": pa.int32(), "id": pa.int64()}
    | {name: pa.int64() for name in COUNTS}
    | {"groups_sha256": pa.string(), "part": pa.int32(), "pairs": pa.binary(), "totals": pa.binary(), "owners": pa.binary(), "times": pa.binary()}
)


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of a byte-level BPE (A) and of a piece model (B) meet in each document.

    Both read the text after one space. Two tokens are linked where their bytes
    overlap; where tokens of both end at the same byte, a group ends.

    Columns: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose
    pair of ids is the one most often linked with its B id in the whole corpus,
    ties included), ``count_sum`` (over the links, how often their pair is linked
    in the corpus) and ``groups_sha256`` (of ``a1,a2|b1;a3|b2,b3``, the ids of each
    group in order).

    Texts that are null, empty or not given back exactly by the tokens of A or B
    have no tokens: zeros and an empty string. Repeated rows count each time.
    Tasks hold a block of about ``BLOCK_BYTES`` of text, or one longer text.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kernel = partial(_align, ranks_file=ranks_file, pieces_file=pieces_file)
    aligned = stored(texts.mapInArrow(kernel, ", ".join(f"{f.name} {_sql_type(f.type)}" for f in ALIGNED)), "aligned")
    own = aligned.where("part is null").select("block", "place", "id", *COUNTS, "groups_sha256")
    salts = -(-aligned.select("block").distinct().count() // BLOCKS_PER_GROUP) or 1
    group = F.col("part") + PARTS * F.pmod(F.xxhash64("block"), F.lit(salts)).cast("int")
    runs = aligned.where("part is not null").withColumn("group", group)

    size_a = load_tokenizer(ranks_file).n_vocab
    counted = stored(runs.select("group", "pairs", "totals").groupBy("group").applyInArrow(_merge_runs, "group int, pair long, n long"), "pair-counts")
    totals = counted.groupBy("pair").agg(F.sum("n").alias("total"))
    highest = F.max("total").over(Window.partitionBy(F.expr(f"pair div {size_a}")))
    ranked = totals.withColumn("best", F.col("total") == highest)
    answers = counted.select("group", "pair").join(ranked, "pair").select("group", "pair", "total", "best")

    shares = runs.select("group", "block", "pairs", "totals", "owners", "times").groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _shares, "block long, places binary, n_best binary, count_sum binary"
    )
    return own.groupBy("block").cogroup(shares.groupBy("block")).applyInArrow(
        _add_shares, "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    )


def _sql_type(kind: pa.DataType) -> str:
    return {pa.int64(): "long", pa.int32(): "int", pa.string(): "string", pa.binary(): "binary"}[kind]


# Tokens and their links


class Vocabularies(NamedTuple):
    """Both tokenizers, the bytes of every id, their lengths, and how ids are written inside and at the end of a group."""

    a: tiktoken.Encoding
    b: sentencepiece.SentencePieceProcessor
    bytes_a: list[bytes]
    bytes_b: list[bytes]
    lengths_a: np.ndarray
    lengths_b: np.ndarray
    written: list[bytes]


@lru_cache(maxsize=1)
def load_vocabularies(ranks_file: str, pieces_file: str) -> Vocabularies:
    a, b = load_tokenizer(ranks_file), sentencepiece.SentencePieceProcessor(model_file=pieces_file)
    bytes_a = [a.decode_single_token_bytes(n) for n in range(a.n_vocab)]
    pieces = [b.id_to_piece(n) for n in range(b.get_piece_size())]
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(n) else p.replace("▁", " ").encode() for n, p in enumerate(pieces)]
    lengths = [np.array([len(x) for x in table]) for table in (bytes_a, bytes_b)]
    written = [f"{n}{mark}".encode() for table, last in ((bytes_a, "|"), (bytes_b, ";")) for mark in (",", last) for n in range(len(table))]
    return Vocabularies(a, b, bytes_a, bytes_b, *lengths, written)


class Links(NamedTuple):
    """All links of some documents, in order: the ids of both tokens and the document's place; and counts for each document."""

    a: np.ndarray
    b: np.ndarray
    place: np.ndarray
    counts: np.ndarray
    groups_sha256: list[str]


def link_tokens(texts: list[str], vocabularies: Vocabularies) -> Links:
    """The links between the tokens of both tokenizers in every text."""
    v = vocabularies
    ids_a, ids_b, sizes = [], [], []
    for text, b in zip(texts, v.b.encode(texts, num_threads=1)):
        a, whole = v.a.encode_ordinary(f" {text}"), f" {text}".encode()
        exact = text and b"".join(map(v.bytes_a.__getitem__, a)) == whole == b"".join(map(v.bytes_b.__getitem__, b))
        ids_a.append(a if exact else [])
        ids_b.append(b if exact else [])
        sizes.append(len(whole) if exact else 0)
    n_a, n_b = (np.array([len(x) for x in ids]) for ids in (ids_a, ids_b))
    a, b = (np.fromiter((t for x in ids for t in x), np.int64, n.sum()) for ids, n in ((ids_a, n_a), (ids_b, n_b)))

    # Every byte at which a token ends ends one link.
    marks = np.zeros(sum(sizes) + 1, np.uint8)
    marks[np.cumsum(v.lengths_a[a])] |= 1
    marks[np.cumsum(v.lengths_b[b])] |= 2
    ends = np.flatnonzero(marks)
    of_a, of_b, shared = marks[ends] & 1, marks[ends] >> 1, marks[ends] == 3
    place = np.searchsorted(np.cumsum(sizes), ends)
    group = np.cumsum(shared) - shared
    counts = np.stack([n_a, n_b, *(np.bincount(place[own], minlength=len(texts)) for own in (shared, slice(None)))], 1)

    # A group's A ids come before its B ids.
    group_a, group_b = group[of_a == 1], group[of_b == 1]
    last_a, last_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
    codes = np.empty(len(a) + len(b), np.int64)
    codes[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + last_a * len(v.bytes_a)
    codes[np.arange(len(b)) + np.searchsorted(group_a, group_b, "right")] = b + 2 * len(v.bytes_a) + last_b * len(v.bytes_b)
    stops = np.cumsum(n_a + n_b)
    digests = []
    for start, stop in zip(np.append(0, stops), stops):
        text = b"".join(map(v.written.__getitem__, codes[start:stop].tolist()))[:-1]
        digests.append(hashlib.sha256(text).hexdigest() if text else "")
    return Links(a[np.cumsum(of_a) - of_a], b[np.cumsum(of_b) - of_b], place, counts, digests)


def _align(batches: Iterator[pa.RecordBatch], ranks_file: str, pieces_file: str) -> Iterator[pa.RecordBatch]:
    vocabularies = load_vocabularies(ranks_file, pieces_file)
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        ends = np.cumsum(np.diff(np.frombuffer(batch["text"].buffers()[1], np.int32)[batch["text"].offset :][: batch.num_rows + 1]))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, "right")))
            links = link_tokens(batch["text"][start:stop].to_pylist(), vocabularies)
            yield _filled(
                {
                    "block": np.full(stop - start, block),
                    "place": np.arange(stop - start, dtype=np.int32),
                    "id": batch["id"][start:stop],
                    **dict(zip(COUNTS, links.counts.T)),
                    "groups_sha256": links.groups_sha256,
                }
            )
            yield _filled(_runs(links, block, len(vocabularies.bytes_a)))
            start, block = stop, block + 1


def _filled(columns: dict) -> pa.RecordBatch:
    """A batch of ``ALIGNED`` with nulls in all other columns."""
    rows = len(columns["block"])
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(rows, f.type) for f in ALIGNED], ALIGNED)


# Runs


def _pack(values: np.ndarray) -> bytes:
    """Integers as the compressed bytes of their steps, all lowest bytes first: sorted or small ones become short."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8").ravel())


def _runs(links: Links, block: int, size_a: int) -> dict[str, list]:
    """A run for each part: its distinct pairs in order, how often each is linked, and in which documents how many times."""
    runs: dict[str, list] = {name: [] for name in ("block", "part", "pairs", "totals", "owners", "times")}
    docs = len(links.counts)
    for part in range(PARTS):
        own = links.b % PARTS == part
        records, times = np.unique((links.b[own] * size_a + links.a[own]) * docs + links.place[own], return_counts=True)
        if len(records):
            pairs, first = np.unique(records // docs, return_index=True)
            packed = [pairs, np.add.reduceat(times, first), records - np.repeat(pairs, np.diff(first, append=len(records))) * docs, times]
            for name, value in zip(runs, [block, part, *map(_pack, packed)]):
                runs[name].append(value)
    return runs


def _merge_runs(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
    """Each pair of the runs once, in order, with its count."""
    heads = [((_unpack(p.as_py()) << 32) + _unpack(t.as_py())).tolist() for p, t in zip(runs["pairs"], runs["totals"])]
    pairs, counts, last = [], [], -1
    for entry in heapq.merge(*heads):
        pair = entry >> 32
        if pair == last:
            counts[-1] += entry & 0xFFFFFFFF
        else:
            pairs.append(pair)
            counts.append(entry & 0xFFFFFFFF)
            last = pair
    return pa.table({"group": pa.repeat(key[0].cast(pa.int32()), len(pairs)), "pair": pa.array(pairs, pa.int64()), "n": pa.array(counts, pa.int64())})


def _shares(runs: pa.Table, answers: pa.Table) -> pa.Table:
    """What the pairs of each run add to the documents of its block."""
    order = np.argsort(answers["pair"].to_numpy())
    known, totals, best = (answers[c].to_numpy()[order] for c in ("pair", "total", "best"))
    rows = []
    for row in range(runs.num_rows):
        pairs, linked, owners, times = (_unpack(runs[c][row].as_py()) for c in ("pairs", "totals", "owners", "times"))
        # The documents of a pair follow one another until their times add up to its total.
        pair = np.searchsorted(np.cumsum(linked), np.cumsum(times))
        at = np.searchsorted(known, pairs)[pair]
        places, where = np.unique(owners, return_inverse=True)
        sums = np.zeros((2, len(places)), np.int64)
        np.add.at(sums[0], where, times * best[at])
        np.add.at(sums[1], where, times * totals[at])
        rows.append((runs["block"][row].as_py(), *map(_pack, (places, *sums))))
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, [pa.int64()] + [pa.binary()] * 3)], ["block", "places", "n_best", "count_sum"])


def _add_shares(documents: pa.Table, shares: pa.Table) -> pa.Table:
    """The documents of a block with the sums of their shares."""
    place = documents["place"].to_numpy()
    sums = np.zeros((2, place.max(initial=-1) + 1), np.int64)
    for row in range(shares.num_rows):
        places = _unpack(shares["places"][row].as_py())
        for total, name in zip(sums, ("n_best", "count_sum")):
            total[places] += _unpack(shares[name][row].as_py())
    added = documents.append_column("n_best", pa.array(sums[0][place])).append_column("count_sum", pa.array(sums[1][place]))
    return added.select(["id", *COUNTS, "n_best", "count_sum", "groups_sha256"])
