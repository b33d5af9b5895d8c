"""Packing of tokenized documents into sequences of fixed capacity."""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

CAPACITY = 1024
END_ID = 2
PIECES_PER_GROUP = 50_000
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def pack_documents(
    docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end_id: int = END_ID, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    A document is its token ids and ``end_id``. Documents longer than
    ``capacity`` are cut into full pieces; only their first piece may be
    shorter. Columns: ``id``, ``piece`` (from 0), ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``sequence_id`` and ``offset`` (in the
    sequence, without gaps from 0).

    Full pieces are sequences of their own and aren't shuffled. The others, at
    most one of each document, are dealt at random to groups of about
    ``PIECES_PER_GROUP``, and each group is packed on its own; a group wastes at
    most a few sequences. Null and empty texts have one
    token, the end. Repeated rows are packed each time they occur.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kernel = partial(_pieces, ranks_file=ranks_file, capacity=capacity, end_id=end_id)
    pieces = stored(texts.mapInArrow(kernel, "id long, piece int, start long, length long, ids_crc32 long"), "pieces")
    full = F.col("length") == capacity
    # Below zero, numbers of full pieces can't meet those of the groups.
    alone = pieces.where(full).select("*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    groups = max(1, -(-pieces.where(~full).count() // PIECES_PER_GROUP))
    dealt = pieces.where(~full).withColumn("dealt_to", F.pmod(F.xxhash64("id", "ids_crc32", "start", F.monotonically_increasing_id()), F.lit(groups)).cast("int"))

    def pack_group(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
        bins, offsets = pack_lengths(pieces["length"].to_numpy(), capacity)
        places = pieces.drop_columns(["dealt_to"]).append_column("sequence_id", pa.array((key[0].as_py() << 40) + bins))
        return places.append_column("offset", pa.array(offsets))

    packed = dealt.groupBy("dealt_to").applyInArrow(
        pack_group,
        "id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
    return alone.unionByName(packed)


@lru_cache(maxsize=1)
def load_tokenizer(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens with their ranks; the id after the last is the end-of-text mark."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_ids(text: str, tokenizer: tiktoken.Encoding) -> np.ndarray:
    return np.array(tokenizer.encode(text, allowed_special="all"), "<u4")


def _pieces(batches: Iterator[pa.RecordBatch], ranks_file: str, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer = load_tokenizer(ranks_file)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = np.append(token_ids(text, tokenizer), np.uint32(end_id)).astype("<u4")
            begin, end = 0, (len(ids) - 1) % capacity + 1
            while begin < len(ids):
                rows.append((doc_id, -(-begin // capacity), begin, end - begin, zlib.crc32(ids[begin:end].tobytes())))
                begin, end = end, end + capacity
        names = ["id", "piece", "start", "length", "ids_crc32"]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kinds)], names)


def pack_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """A bin and an offset for each length, in few bins of ``capacity``.

    Lengths above a third of the capacity come first, two to a bin at most:
    from the longest down, each takes the longest other one that still fits.
    The rest, from the longest down, go where they leave the smallest gap.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    for at in np.argsort(-lengths, kind="stable")[::-1]:
        waiting[lengths[at]].append(int(at))
    present = _Lengths(capacity, [n for n in range(capacity + 1) if waiting[n]])
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = _Lengths(capacity, [])
    used = 0

    def take(length: int) -> int:
        item = waiting[length].pop()
        if not waiting[length]:
            present.remove(length)
        return item

    def leave(gap: int, name: int) -> None:
        if not gaps[gap]:
            open_gaps.add(gap)
        gaps[gap].append(name)

    while (length := present.at_most(capacity)) * 3 > capacity:
        bins[take(length)] = used
        gap = capacity - length
        partner = present.at_most(gap)
        if partner * 3 > capacity:
            item = take(partner)
            bins[item], offsets[item] = used, length
            gap -= partner
        leave(gap, used)
        used += 1
    while (length := present.at_most(capacity)) > 0:
        item, gap = take(length), open_gaps.at_least(length)
        if gap > capacity:
            name, gap, used = used, capacity, used + 1
        else:
            name = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps.remove(gap)
        bins[item], offsets[item] = name, capacity - gap
        leave(gap - length, name)
    return bins, offsets


class _Lengths:
    """A set of lengths from 0 to ``capacity``, as the bits of one integer."""

    def __init__(self, capacity: int, lengths: list[int]):
        self.capacity = capacity
        self.bits = sum(1 << n for n in lengths)

    def add(self, length: int) -> None:
        self.bits |= 1 << length

    def remove(self, length: int) -> None:
        self.bits &= ~(1 << length)

    def at_most(self, length: int) -> int:
        """The largest member up to ``length``, or -1."""
        return (self.bits & ((2 << length) - 1)).bit_length() - 1

    def at_least(self, length: int) -> int:
        """The smallest member from ``length`` on, or more than the capacity."""
        above = self.bits >> length
        return length + (above & -above).bit_length() - 1 if above else self.capacity + 1
