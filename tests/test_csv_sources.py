"""CSV files and tables of CSV lines against a reader that sees a whole file at once."""

import random
import re

import pytest
from pyspark.sql import functions as F

from sparkwise.plans.tabular import catalogue_ingest
from sparkwise.sources import csv_text
from sparkwise.sources.tables import CATALOGUE_COLUMNS, read_table


def whole_file(lines):
    """``(line_no, fields or None)`` of every entry of a file, read character by character."""
    text, at, line, entries = "\n".join(lines), 0, 1, []
    while at < len(text):
        if text[at] == "\n":
            at, line = at + 1, line + 1
            continue
        start, fields, sound = line, [], True
        while True:
            value = ""
            if text[at : at + 1] == '"':
                at += 1
                while at < len(text) and (text[at] != '"' or text[at : at + 2] == '""'):
                    line += text[at] == "\n"
                    value += text[at]
                    at += 2 if text[at] == '"' else 1
                if at == len(text):
                    entries.append((start, None))
                    return entries
                at += 1
                sound = sound and text[at : at + 1] in ("", ",", "\n")
                while text[at : at + 1] not in ("", ",", "\n"):
                    at += 1
            else:
                while text[at : at + 1] not in ("", ",", "\n"):
                    value += text[at]
                    at += 1
            fields.append(value)
            if text[at : at + 1] != ",":
                break
            at += 1
        entries.append((start, fields if sound else None))
        at, line = at + 1, line + 1
    return entries


def entries_of(lines, **options):
    found = csv_text.read_entries(lines, **options).collect()
    return sorted((r["file_id"], r["line_no"], r["fields"] if r["sound"] else None) for r in found)


@pytest.mark.parametrize("chunk_lines", [1, 3, 4096])
def test_entries_do_not_depend_on_chunks(spark, chunk_lines):
    # Lines made up from characters that matter to a reader.
    rng = random.Random(chunk_lines)
    files = {n: ["".join(rng.choices('ab,"', (4, 2, 4, 3), k=rng.randrange(9))) for _ in range(40)] for n in range(30)}
    files[30] = ['a,"b']
    files[31] = ["", "", 'x,"", "y"']
    rows = [(n, k, line) for n, lines in files.items() for k, line in enumerate(lines, 1)]
    lines = spark.createDataFrame([*rows, *rows[:50]], "file_id long, line_no int, line string").repartition(5)
    expected = sorted((n, *entry) for n, lines in files.items() for entry in whole_file(lines))
    assert entries_of(lines, chunk_lines=chunk_lines) == expected
    assert csv_text.read_entries(lines.where(F.lit(False))).count() == 0


def test_catalogue_entries_are_typed_or_set_aside(spark, sf01, tmp_path):
    files = {}
    for r in read_table(spark, sf01, "catalogue_lines").orderBy("file_id", "line_no").collect():
        files.setdefault(r["file_id"], []).append(r["line"])
    expected, reasons = set(), set()
    for file_id, lines in files.items():
        (_, names), *entries = whole_file(lines)
        for line_no, fields in entries:
            if fields is None or len(fields) != len(names):
                reasons.add((file_id, line_no, "quote" if fields is None else "fields"))
                continue
            texts = dict(zip(names, fields))
            row = [texts.get(c.name) or None for c in CATALOGUE_COLUMNS]
            numbers = {"double": (r"[+-]?\d+(\.\d+)?", float), "int": (r"[+-]?\d+", int)}
            if any(t and not re.fullmatch(numbers[c.dataType.simpleString()][0], t) for t, c in zip(row, CATALOGUE_COLUMNS) if c.dataType.simpleString() in numbers):
                reasons.add((file_id, line_no, "number"))
                continue
            expected.add((file_id, line_no, *(t and numbers.get(c.dataType.simpleString(), (0, str))[1](t) for t, c in zip(row, CATALOGUE_COLUMNS))))
    lines = read_table(spark, sf01, "catalogue_lines")
    assert {tuple(r) for r in csv_text.ingest_entries(lines, CATALOGUE_COLUMNS, str(tmp_path / "out")).collect()} == expected
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/rejected")).collect()} == reasons and len(reasons) > 2
    assert catalogue_ingest(spark, sf01).count() == len(expected)


def test_files_are_typed_or_set_aside(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text('Name of it,n,share\n"one, with a comma",1,0.5\n"two\nlines ""quoted""",2,\nthree,word,1\nfour,4\n')
    schema = spark.createDataFrame([], "name string, n int, share double").schema
    rows = csv_text.ingest_csv(spark, str(tmp_path / "in"), schema, str(tmp_path / "out"))
    rejected = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert [tuple(r) for r in rows.orderBy("n").collect()] == [("one, with a comma", 1, 0.5), ('two\nlines "quoted"', 2, None)]
    assert {tuple(r) for r in rejected.collect()} == {("three,word,1", "value"), ("four,4", "fields")}
