"""Text survey files: a preamble, then records spread over two lines.

Each file has ``preamble`` header lines; after them, every pair of lines is
one record (11 fields on the first line, 3 on the second), separated by runs
of spaces or tabs. ``NA`` marks a missing field. A final unpaired line is
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import HOUSING_FIELDS

PREAMBLE_LINES = 22


def read_survey_files(spark: SparkSession, path: str) -> DataFrame:
    """Read many survey text files at once as ``(file_id, line_no, line)``.

    ``file_id`` is a stable hash of the file path; line numbers start at 1.
    Each file is read whole so its line order is exact.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.xxhash64(F.input_file_name()).alias("file_id"), F.col("value")
    )
    # A final newline ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("value"), "\r?\n$", "")
    lines = files.select("file_id", F.posexplode(F.split(body, "\r?\n")).alias("pos", "line"))
    return lines.select("file_id", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def parse_survey_lines(lines: DataFrame, preamble: int = PREAMBLE_LINES) -> DataFrame:
    """One typed record per two-line entry: ``(file_id, record_no, <14 fields>)``."""
    body = lines.where(F.col("line_no") > preamble).select(
        "file_id",
        F.floor((F.col("line_no") - preamble - 1) / 2).cast("int").alias("record_no"),
        ((F.col("line_no") - preamble - 1) % 2).alias("part"),
        F.split(F.trim(F.regexp_replace("line", "\t", " ")), " +").alias("tokens"),
    )
    pairs = body.groupBy("file_id", "record_no").agg(
        F.first(F.when(F.col("part") == 0, F.col("tokens")), ignorenulls=True).alias("a"),
        F.first(F.when(F.col("part") == 1, F.col("tokens")), ignorenulls=True).alias("b"),
    ).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    tokens = F.concat("a", "b")
    fields = [
        F.when(F.get(tokens, i) == "NA", F.lit(None)).otherwise(F.get(tokens, i)).try_cast("double").alias(name)
        for i, name in enumerate(HOUSING_FIELDS)
    ]
    return pairs.select("file_id", "record_no", *fields)
