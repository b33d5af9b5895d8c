"""Validation, de-duplication and correction of hourly meter readings.

A feed delivers some messages twice, sends corrections as new messages with a
higher revision, and delivers late. The clean table holds one row per
(station_id, utc_timestamp): among the valid rows of that hour, the highest
revision, then the latest arrival, then the highest reading_id. The choice is
a per-key maximum, so it is independent of arrival order and of
partitioning, and it aggregates map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import season, utc_day
from ..sources.tables import READING_MEASURES, WIND_PARTS

CLEAN_COLUMNS = [
    "station_id", "utc_timestamp", "area_code", "reading_id", "revision", "received_at", "status",
    *READING_MEASURES,
]

# Allowed gap between the total wind and onshore plus offshore, in MW.
WIND_TOLERANCE_MW = 1.0


def negative_value() -> Column:
    """True when any present measure is below zero (nulls never count)."""
    return reduce(lambda a, b: a | b, [F.coalesce(F.col(m) < 0, F.lit(False)) for m in READING_MEASURES])


def wind_mismatch() -> Column:
    total, on, off = (F.col(c) for c in WIND_PARTS)
    present = total.isNotNull() & on.isNotNull() & off.isNotNull()
    return present & (F.abs(total - (on + off)) > F.lit(WIND_TOLERANCE_MW))


def rejection_reason() -> Column:
    """'negative_value', else 'wind_mismatch', else NULL for a valid row."""
    return F.when(negative_value(), "negative_value").when(wind_mismatch(), "wind_mismatch")


def quarantine(raw: DataFrame) -> DataFrame:
    """One row per distinct rejected reading_id, with the reason."""
    return (
        raw.select("reading_id", "station_id", "utc_timestamp", "received_at", rejection_reason().alias("reason"))
        .where(F.col("reason").isNotNull())
        .dropDuplicates(["reading_id"])
    )


def valid_rows(raw: DataFrame) -> DataFrame:
    return raw.where(~negative_value() & ~wind_mismatch())


def latest_per_hour(rows: DataFrame) -> DataFrame:
    """Keep one row per (station_id, utc_timestamp): highest revision, arrival, id."""
    payload = [c for c in CLEAN_COLUMNS if c not in ("station_id", "utc_timestamp")]
    order = F.struct("revision", "received_at", "reading_id")
    kept = rows.groupBy("station_id", "utc_timestamp").agg(
        F.max_by(F.struct(*payload), order).alias("row")
    )
    return kept.select("station_id", "utc_timestamp", *[F.col(f"row.{c}").alias(c) for c in payload])


def clean_readings(raw: DataFrame) -> DataFrame:
    """Valid, de-duplicated, corrected readings: one row per station and hour."""
    kept = latest_per_hour(valid_rows(raw))
    return kept.withColumn("status", F.lower(F.trim(F.col("status")))).select(*CLEAN_COLUMNS)


def drop_all_null_measures(df: DataFrame) -> DataFrame:
    return df.na.drop(how="all", subset=READING_MEASURES)


def rows_with_gaps(raw: DataFrame) -> DataFrame:
    """Rows missing at least one measure, with how many are missing."""
    n_missing = reduce(lambda a, b: a + b, [F.col(m).isNull().cast("int") for m in READING_MEASURES])
    return (
        raw.select("reading_id", "station_id", "utc_timestamp", n_missing.alias("n_missing"))
        .where(F.col("n_missing") > 0)
    )


def hourly_area_totals(clean: DataFrame) -> DataFrame:
    """Sum of each measure per area and hour; NULL where every station is NULL."""
    return clean.groupBy("area_code", "utc_timestamp").agg(
        F.count(F.lit(1)).alias("n_stations"), *[F.sum(m).alias(m) for m in READING_MEASURES]
    )


def station_day_completeness(raw: DataFrame) -> DataFrame:
    """Distinct clean hours and raw row count per station and UTC day.

    A station-hour is clean exactly when it has at least one valid row, so the
    hour set is a 24-bit mask OR-ed over valid raw rows: one map-side-combined
    aggregation over the raw table, with no join back to the clean table.
    """
    valid = ~negative_value() & ~wind_mismatch()
    hour_bit = F.expr("shiftleft(1, hour(utc_timestamp))")
    per_day = raw.groupBy("station_id", utc_day(F.col("utc_timestamp")).alias("day")).agg(
        F.bit_or(F.when(valid, hour_bit)).alias("mask"), F.count(F.lit(1)).alias("n_raw_rows")
    )
    return per_day.where(F.col("mask").isNotNull()).select(
        "station_id", "day", F.bit_count("mask").cast("int").alias("n_hours"), "n_raw_rows",
        (F.bit_count("mask") == 24).alias("complete"),
    )


def seasonal_profile(clean: DataFrame) -> DataFrame:
    """Mean non-null load per (season, hour of day)."""
    return (
        clean.where(F.col("load_actual").isNotNull())
        .groupBy(season(F.col("utc_timestamp")).alias("season"), F.hour("utc_timestamp").alias("hour"))
        .agg(F.avg("load_actual").alias("mean_load"), F.count(F.lit(1)).alias("n"))
    )


def calendar_labels(clean: DataFrame) -> DataFrame:
    return clean.select(
        "station_id", "utc_timestamp", utc_day(F.col("utc_timestamp")).alias("day"),
        F.hour("utc_timestamp").alias("hour"), season(F.col("utc_timestamp")).alias("season"),
    )
