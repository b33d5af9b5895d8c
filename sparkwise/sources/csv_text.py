"""Comma-separated files whose quoted fields may span lines.

``ingest_csv`` reads files with Spark's own reader. ``ingest_entries`` reads files
that arrive as a table of lines ``(file_id, line_no, line)``, each with the
columns that its own header names. Whether a line begins an entry or goes on
inside a quoted field depends on all lines before it; so every chunk of lines is
first read for both cases, the chunks of a file are then linked in order, and
only entries that cross a chunk's end are put together anew. A file of any
length is read by many tasks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import broadcast_if_small
from ..session import ship_package

CHUNK_LINES = 4096
NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
WHOLE_NUMBER = r"^[+-]?\d+$"
#: Where a quoted field was open before a chunk of lines, that is not known yet.
BEFORE = -1


def ingest_csv(spark: SparkSession, path: str, columns: T.StructType, root: str, **options: str) -> DataFrame:
    """Write the typed rows of headered CSV files (``entries``) and the rejected records (``rejected``) under ``root``; returns the typed rows.

    Quoted fields may hold commas, doubled quotes and line breaks. A record is
    rejected, with its text, for ``fields`` (too few or too many) or ``value`` (one
    that its column can't hold). Columns take the names of ``columns``, whatever
    the header calls them. ``options`` are passed on to Spark's reader.
    """
    record, quotes = "_record", {"quote": '"', "escape": '"'}
    reader = spark.read.options(header="true", multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord=record, **(quotes | options))
    parsed = reader.schema(T.StructType([*columns.fields, T.StructField(record, T.StringType())])).csv(path).persist()
    texts = ", ".join(f"c{n} string" for n in range(len(columns))) + ", bad string"
    as_text = F.from_csv(record, texts, {"columnNameOfCorruptRecord": "bad"} | quotes | options)
    reason = F.when(as_text["bad"].isNotNull(), "fields").otherwise("value")
    bad = F.col(record).isNotNull()
    parsed.where(bad).select(F.col(record).alias("record"), reason.alias("reason")).write.parquet(os.path.join(root, "rejected"))
    rows, path = parsed.where(~bad).drop(record), os.path.join(root, "entries")
    rows.write.parquet(path)
    parsed.unpersist()
    return spark.read.schema(rows.schema).parquet(path)


# Lines to entries


def _after_quote(text: str, at: int) -> int:
    """The place after the closing quote of the field whose text starts at ``at``; -1 if it isn't closed."""
    while (quote := text.find('"', at)) >= 0:
        if text[quote + 1 : quote + 2] != '"':
            return quote + 1
        at = quote + 2
    return -1


def leaves_open(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``, which starts ``inside`` one or not."""
    at = 0
    while True:
        if inside or line[at : at + 1] == '"':
            at = _after_quote(line, at if inside else at + 1)
            if at < 0:
                return True
        inside, at = False, line.find(",", at)
        if at < 0:
            return False
        at += 1


def split_entry(text: str) -> tuple[list[str], bool]:
    """The fields of an entry, and whether its quotes are in order."""
    fields, sound, at = [], True, 0
    while True:
        quoted = text[at : at + 1] == '"'
        end = _after_quote(text, at + 1) if quoted else at
        if end < 0:
            return fields, False
        stop = text.find(",", end)
        stop = len(text) if stop < 0 else stop
        fields.append(text[at + 1 : end - 1].replace('""', '"') if quoted else text[at:stop])
        sound = sound and (not quoted or stop == end)
        if stop == len(text):
            return fields, sound
        at = stop + 1


def _in_order(lines: pa.Table) -> dict[int, str]:
    """The lines of a chunk by number; of repeated rows one counts."""
    return dict(sorted(zip(lines["line_no"].to_pylist(), lines["line"].to_pylist())))


def _entry_starts(lines: dict[int, str], opened: int | None) -> Iterator[tuple[int, int | None, int | None]]:
    """For each line its number, the line where its entry starts, and the same again if the entry goes on after it.

    ``opened`` is where the entry starts that is open before the first line.
    Empty lines outside of entries belong to none.
    """
    for number, line in lines.items():
        start = opened if opened is not None else number if line else None
        opened = start if start is not None and leaves_open(line, opened is not None) else None
        yield number, start, opened


def _chunk_ends(key: tuple[pa.Scalar, ...], lines: pa.Table) -> pa.Table:
    """Where the entry starts that is open at the end of a chunk, if none or one was open before it."""
    held = _in_order(lines)
    ends = [next(reversed([opened for *_, opened in _entry_starts(held, before)])) for before in (None, BEFORE)]
    return pa.table([pa.array([k.as_py()], k.type) for k in key] + [pa.array([e], pa.int32()) for e in ends], ["file_id", "chunk", "after_none", "after_one"])


def _link_chunks(key: tuple[pa.Scalar, ...], chunks: pa.Table) -> pa.Table:
    """The entry that is open before each chunk of a file, and the one that is never closed."""
    rows = sorted(chunks.to_pylist(), key=lambda r: r["chunk"])
    before, opened = [], None
    for row in rows:
        before.append(opened)
        opened = row["after_none"] if opened is None else opened if row["after_one"] == BEFORE else row["after_one"]
    n = len(rows)
    return pa.table(
        [pa.array([key[0].as_py()] * n, key[0].type), pa.array([r["chunk"] for r in rows], pa.int32()), pa.array(before, pa.int32()), pa.array([opened] * n, pa.int32())],
        ["file_id", "chunk", "opened", "unclosed"],
    )


_PARTS = {"line_no": pa.int32(), "part": pa.int32(), "text": pa.string(), "whole": pa.bool_()}


def _entry_parts(key: tuple[pa.Scalar, ...], lines: pa.Table, before: pa.Table) -> pa.Table:
    """The entries of a chunk, whole or as far as they lie in it. One that is never closed has no text."""
    held, opened, unclosed = _in_order(lines), before["opened"][0].as_py(), before["unclosed"][0].as_py()
    parts: list[dict] = []
    for number, start, after in _entry_starts(held, opened):
        if start is None or start == unclosed and number != start:
            continue
        if not parts or parts[-1]["start"] != start:
            parts.append({"start": start, "part": number, "lines": [], "closed": start == unclosed})
        parts[-1]["lines"].append(held[number])
        parts[-1]["closed"] |= after is None
    rows = [(p["start"], p["part"], None if p["start"] == unclosed else "\n".join(p["lines"]), p["closed"] and p["part"] == p["start"]) for p in parts]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 4, _PARTS.values())]
    return pa.table([pa.array([key[0].as_py()] * len(rows), key[0].type), *columns], ["file_id", *_PARTS])


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        split = [([], False) if text is None else split_entry(text) for text in batch["text"].to_pylist()]
        fields = pa.array([f for f, _ in split], pa.list_(pa.string()))
        yield pa.record_batch([batch["file_id"], batch["line_no"], fields, pa.array([sound for _, sound in split], pa.bool_())], ["file_id", "line_no", "fields", "sound"])


def read_entries(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """``(file_id, line_no, fields, sound)`` for every entry, header included: its first line, its fields, and whether its quotes are in order."""
    ship_package(lines.sparkSession)
    kind = lines.schema["file_id"].dataType.simpleString()
    chunk = F.floor(F.col("line_no") / chunk_lines).cast("int")
    chunked = lines.select("file_id", chunk.alias("chunk"), F.col("line_no").cast("int").alias("line_no"), F.coalesce("line", F.lit("")).alias("line")).groupBy("file_id", "chunk")
    ends = chunked.applyInArrow(_chunk_ends, f"file_id {kind}, chunk int, after_none int, after_one int")
    before = ends.groupBy("file_id").applyInArrow(_link_chunks, f"file_id {kind}, chunk int, opened int, unclosed int")
    parts = chunked.cogroup(before.groupBy("file_id", "chunk")).applyInArrow(_entry_parts, f"file_id {kind}, line_no int, part int, text string, whole boolean")
    ordered = F.array_sort(F.collect_list(F.struct("part", "text")))
    joined = parts.where("not whole").groupBy("file_id", "line_no").agg(F.array_join(F.transform(ordered, lambda p: p["text"]), "\n").alias("text"))
    entries = parts.where("whole").select("file_id", "line_no", "text").unionByName(joined)
    return entries.mapInArrow(_split_batches, f"file_id {kind}, line_no int, fields array<string>, sound boolean")


# Entries to typed rows


def _misfit(text: Column, kind: T.DataType) -> Column:
    pattern = {T.DoubleType(): NUMBER, T.IntegerType(): WHOLE_NUMBER, T.LongType(): WHOLE_NUMBER}.get(kind)
    return F.lit(False) if pattern is None else F.coalesce((text != "") & (~text.rlike(pattern) | text.try_cast(kind).isNull()), F.lit(False))


def typed_entries(entries: DataFrame, columns: T.StructType) -> DataFrame:
    """Every entry below its file's header with its values and why it is rejected (null if it isn't).

    Reasons, the first that holds: ``quote`` (never closed, or text after a
    closing quote), ``fields`` (not as many as in the header), ``number``. Columns
    that a file doesn't have, and empty fields, are null.
    """
    header = entries.groupBy("file_id").agg(F.min_by("fields", "line_no").alias("names"), F.min("line_no").alias("header_line"))
    rows = entries.join(broadcast_if_small(header), "file_id").where("line_no > header_line")
    texts = [F.get("fields", (F.array_position("names", F.lit(c.name)) - 1).cast("int")) for c in columns]
    placed = rows.select(
        "file_id", "line_no", "sound", (F.size("fields") == F.size("names")).alias("even"),
        *[F.when(F.array_contains("names", c.name), text).alias(c.name) for c, text in zip(columns, texts)],
    )
    wrong = F.lit(False)
    for c in columns:
        wrong = wrong | _misfit(F.col(f"`{c.name}`"), c.dataType)
    reason = F.when(~F.col("sound"), "quote").when(~F.col("even"), "fields").when(wrong, "number")
    values = [F.when(F.col(f"`{c.name}`") != "", F.col(f"`{c.name}`").try_cast(c.dataType)).alias(c.name) for c in columns]
    return placed.select("file_id", "line_no", reason.alias("reason"), *values)


def ingest_entries(lines: DataFrame, columns: T.StructType, root: str) -> DataFrame:
    """Write the typed table (``entries``) and the rejected entries (``rejected``) under ``root``; returns the typed table."""
    parsed = typed_entries(read_entries(lines), columns).persist()
    parsed.where("reason is not null").select("file_id", "line_no", "reason").write.parquet(os.path.join(root, "rejected"))
    accepted, path = parsed.where("reason is null").drop("reason"), os.path.join(root, "entries")
    accepted.write.parquet(path)
    parsed.unpersist()
    return lines.sparkSession.read.schema(accepted.schema).parquet(path)
