"""Published hourly series: comma-separated text files with one column per area and measure.

The first line of a file is its header. Columns named ``<area_code>_<measure>``
may stand in any order, and a file may lack some of them, so each file's lines
are read by the layout of its own header. Lines arrive as
``(file_id, line_no, line)``, the form that ``read_survey_files`` gives.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from .tables import READING_MEASURES

TIME_COLUMN = "utc_timestamp"
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?$"
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
BLANKS = " \t\r"


def series_layout(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per file: the number of fields, the position of the time, and for
    each known area the positions of its measures (null where a file has none)."""
    headers = lines.where(F.col("line_no") == 1).dropDuplicates(["file_id"]).select(
        "file_id", F.transform(F.split("line", ",", -1), lambda n: F.btrim(n, F.lit(BLANKS + '"'))).alias("names")
    )
    pattern = f"^(.+)_({'|'.join(READING_MEASURES)})$"
    columns = headers.select("file_id", F.posexplode("names").alias("position", "name")).select(
        "file_id", "position", F.regexp_extract("name", pattern, 1).alias("area_code"),
        F.regexp_extract("name", pattern, 2).alias("measure"),
    )
    known = columns.join(broadcast_if_small(areas.select("area_code").distinct()), "area_code", "left_semi")
    per_area = known.groupBy("file_id", "area_code").agg(
        *[F.min(F.when(F.col("measure") == m, F.col("position"))).alias(m) for m in READING_MEASURES]
    )
    per_file = per_area.groupBy("file_id").agg(F.collect_list(F.struct("area_code", *READING_MEASURES)).alias("areas"))
    return headers.select(
        "file_id", F.size("names").alias("n_fields"), (F.array_position("names", TIME_COLUMN) - 1).cast("int").alias("time_at")
    ).join(per_file, "file_id", "left")


def _is_bad_number(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(BLANKS))
    return F.coalesce((trimmed != "") & ~trimmed.rlike(NUMBER_PATTERN), F.lit(False))


def _number(text: Column) -> Column:
    return F.btrim(text, F.lit(BLANKS)).try_cast("double")


def parse_series_lines(lines: DataFrame, areas: DataFrame) -> DataFrame:
    """Every data line with its hour, its values per area, and why it is rejected (null if it isn't).

    Reasons, the first that holds: ``fields`` (not as many as in the header, or
    the file has no header), ``timestamp``, ``number``.
    """
    layout = broadcast_if_small(series_layout(lines, areas))
    rows = lines.where(F.col("line_no") > 1).join(layout, "file_id", "left").withColumn("fields", F.split("line", ",", -1))
    fields = F.col("fields")
    time_text = F.btrim(F.get(fields, F.col("time_at")), F.lit(BLANKS))

    def any_bad(area: Column) -> Column:
        bad = F.lit(False)
        for m in READING_MEASURES:
            bad = bad | _is_bad_number(F.get(fields, area[m]))
        return bad

    hour = F.when(time_text.rlike(TIME_PATTERN), time_text.try_cast("timestamp"))
    reason = (
        F.when(~F.size(fields).eqNullSafe(F.col("n_fields")), "fields")
        .when(hour.isNull(), "timestamp")
        .when(F.exists("areas", any_bad), "number")
    )
    values = F.transform("areas", lambda a: F.struct(
        a["area_code"].alias("area_code"), *[_number(F.get(fields, a[m])).alias(m) for m in READING_MEASURES]
    ))
    return rows.select("file_id", "line_no", hour.alias("utc_timestamp"), reason.alias("reason"), values.alias("areas"))


def hourly_values(parsed: DataFrame) -> DataFrame:
    """One row per file, area and hour with any value; the last accepted line of an hour counts."""
    last = parsed.where(F.col("reason").isNull()).groupBy("file_id", "utc_timestamp").agg(
        F.max_by("areas", "line_no").alias("areas")
    )
    rows = last.select("file_id", "utc_timestamp", F.explode("areas").alias("a")).select(
        "file_id", "a.area_code", "utc_timestamp", *[f"a.{m}" for m in READING_MEASURES]
    )
    return rows.na.drop(how="all", subset=READING_MEASURES)


def ingest_series(lines: DataFrame, areas: DataFrame, root: str) -> DataFrame:
    """Write the typed table (``hours``) and the rejected lines (``rejected``) under ``root``; returns the typed table."""
    parsed = parse_series_lines(lines, areas)
    rejected = parsed.where(F.col("reason").isNotNull()).select("file_id", "line_no", "reason").distinct()
    rejected.write.mode("overwrite").parquet(os.path.join(root, "rejected"))
    hours = hourly_values(parsed)
    path = os.path.join(root, "hours")
    hours.write.mode("overwrite").parquet(path)
    return lines.sparkSession.read.schema(hours.schema).parquet(path)
