"""Fill-in-the-middle training texts, rearranged through piece tables.

A piece table holds a text as descriptors (buffer, start, end) over buffers that
never change. Cutting splits descriptors, rearranging permutes them, and hashes
read the buffers in descriptor order; no step copies the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, MIDDLE, SUFFIX = b"<P>", b"<M>", b"<S>"
SENTINELS = (PREFIX, MIDDLE, SUFFIX)
#: Which of the sections prefix (0), middle (1) and suffix (2) stands where.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
BATCH_BYTES = 8 << 20
REARRANGED = pa.schema(
    {
        "id": pa.int64(),
        "n": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
        "output": pa.string(),
        "output_sha256": pa.string(),
        "restored_sha256": pa.string(),
    }
)


class Piece(NamedTuple):
    buffer: memoryview
    start: int
    end: int


class PieceTable:
    """A text as sections, each a list of pieces."""

    def __init__(self, sections: list[list[Piece]]):
        self.sections = sections

    @classmethod
    def over(cls, text: bytes) -> PieceTable:
        return cls([[Piece(memoryview(text), 0, len(text))]])

    def cut(self, at: list[int]) -> PieceTable:
        """The same text with a section ending at each of the ascending byte positions ``at``, and one more after them."""
        rest = [piece for section in self.sections for piece in section]
        sections, done = [], 0
        for position in at:
            section = []
            while rest and done + rest[0].end - rest[0].start <= position:
                section.append(piece := rest.pop(0))
                done += piece.end - piece.start
            if rest and done < position:
                buffer, start, end = rest[0]
                middle = start + position - done
                section.append(Piece(buffer, start, middle))
                rest[0], done = Piece(buffer, middle, end), position
            sections.append(section)
        return PieceTable([*sections, rest])

    def permuted(self, order: tuple[int, ...]) -> PieceTable:
        return PieceTable([self.sections[k] for k in order])

    def parts(self) -> Iterator[memoryview]:
        return (buffer[start:end] for section in self.sections for buffer, start, end in section)

    def text(self) -> bytes:
        return b"".join(self.parts())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for part in self.parts():
            digest.update(part)
        return digest.hexdigest()


def inverse(order: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(order.index(k) for k in range(len(order)))


def arrange(text: bytes, cuts: tuple[int, int], form: str) -> PieceTable:
    """The sections of ``text`` between the byte positions ``cuts`` in the order of ``form``, each after its sentinel."""
    marked = [[Piece(memoryview(mark), 0, len(mark)), *own] for mark, own in zip(SENTINELS, PieceTable.over(text).cut(list(cuts)).sections)]
    return PieceTable(marked).permuted(ORDERS[form])


def restore(output: bytes, form: str) -> PieceTable:
    """The text that ``arrange`` turned into ``output``."""
    if form == "plain":
        return PieceTable.over(output)
    order = ORDERS[form]
    marks = [output.index(SENTINELS[k]) for k in order]
    sections = PieceTable.over(output).cut(marks).sections[1:]
    texts = [PieceTable([own]).cut([len(SENTINELS[k])]).sections[1] for k, own in zip(order, sections)]
    return PieceTable(texts).permuted(inverse(order))


def fill_in_middle(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every text with a run of its lines moved to the end, for models that fill gaps.

    A text is cut at two line ends into prefix, middle and suffix, and becomes
    ``<P>prefix<S>suffix<M>middle`` (form ``psm``) or ``<S>suffix<P>prefix<M>middle``
    (``spm``, for ``spm_percent`` of them). Cuts and form follow from a hash of
    ``seed`` and the id, so repeats of a job agree. Texts that are empty or hold a
    sentinel, and all but ``percent`` of the others, stay as they are (``plain``).

    Columns: ``id``, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars``
    (null if plain), ``output``, ``output_sha256`` and ``restored_sha256``, the
    hash of the text rebuilt from ``output`` and ``form``.

    A null text counts as empty, a null id as an empty string in the hash.
    Repeated rows give repeated results. A task holds one text and its output at
    a time besides a batch of ``BATCH_BYTES``.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kernel = partial(_rearrange, seed=seed, percent=percent, spm_percent=spm_percent)
    return texts.mapInArrow(kernel, "id long, n long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string, restored_sha256 string")


def _rearrange(batches: Iterator[pa.RecordBatch], **options: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, held = [], 0
        for doc_id, text in zip(batch["id"], batch["text"].cast(pa.binary())):
            rows.append(row := _rearranged(doc_id.as_py(), text.as_py(), **options))
            held += len(row[5])
            if held > BATCH_BYTES:
                yield _batch(rows)
                rows, held = [], 0
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [[]] * len(REARRANGED)
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, REARRANGED.types)], REARRANGED)


def _rearranged(doc_id: int | None, text: bytes, seed: int, percent: int, spm_percent: int) -> tuple:
    draws = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    first, second, gap, order = (int(draws[k : k + 8], 16) for k in range(0, 32, 8))
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == ord("\n")) + 1
    n = len(ends) + (text[-1:] not in (b"", b"\n"))
    if not text or any(mark in text for mark in SENTINELS) or gap % 100 >= percent:
        table = PieceTable.over(text)
        form, sizes = "plain", (None, None)
    else:
        places = np.append(0, ends) if len(ends) == n else np.concatenate([[0], ends, [len(text)]])
        low, high = (int(places[k]) for k in sorted((first % (n + 1), second % (n + 1))))
        form = "spm" if order % 100 < spm_percent else "psm"
        table = arrange(text, (low, high), form)
        # A code point has one byte that is no continuation byte.
        sizes = tuple(int(np.count_nonzero(part & 0xC0 != 0x80)) for part in (data[:low], data[low:high]))
    output = table.text()
    return doc_id, n, form, *sizes, output, table.sha256(), restore(output, form).sha256()
