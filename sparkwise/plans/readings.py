"""Jobs over the hourly meter-reading feed: ingest, quarantine, profiles.

Each job takes a session and the folder holding the tables, and returns a
DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables, as executable specifications for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DUCKDB_SEASON_CASE
from ..functions.solar import duckdb_sun_altitude
from ..operators import readings as R
from ..operators.solar_fill import night_flags, solar_night_fill as fill_night_solar
from ..operators.stats import approx_quantiles, pairwise_pearson
from ..session import shared_dir
from ..sources.readings_store import ingest_to_tables, read_clean, read_quarantine, upsert_quarantine
from ..sources.series_text import ingest_series
from ..sources.tables import READING_MEASURES, read_table


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "power_readings")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.clean_readings(_raw(spark, data_dir))


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading key plus every column whose name starts with ``wind_``."""
    raw = _raw(spark, data_dir)
    return raw.select("reading_id", "station_id", "utc_timestamp", raw.colRegex("`^wind_.*`"))


def rows_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rows_with_gaps(_raw(spark, data_dir))


def drop_all_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.drop_all_null_measures(_raw(spark, data_dir))


def readings_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, de-duplicate and correct the feed; write clean and quarantine tables."""
    tables = ingest_to_tables(spark, _raw(spark, data_dir))
    return read_clean(spark, tables.clean_path)


def readings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected readings with the reason, written to the quarantine table and read back."""
    path = shared_dir(spark, "quarantine")
    upsert_quarantine(R.quarantine(_raw(spark, data_dir)), path, "load")
    return read_quarantine(spark, path)


def series_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published series files as one typed table of hourly values per area; bad lines go to a table of their own."""
    lines, areas = read_table(spark, data_dir, "series_lines"), read_table(spark, data_dir, "grid_areas")
    return ingest_series(lines, areas, shared_dir(spark, "series"))


def hourly_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_area_totals(_clean(spark, data_dir))


def station_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_day_completeness(_raw(spark, data_dir))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.seasonal_profile(_clean(spark, data_dir))


def calendar_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.calendar_labels(_clean(spark, data_dir))


def solar_night_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "grid_areas")
    return night_flags(_raw(spark, data_dir), areas).select("reading_id", "utc_timestamp", "altitude", "is_night")


def solar_night_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    areas = read_table(spark, data_dir, "grid_areas")
    return fill_night_solar(_raw(spark, data_dir), areas).select(
        "reading_id", "utc_timestamp", "is_night", "solar_generation_actual"
    )


def readings_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return pairwise_pearson(_clean(spark, data_dir), READING_MEASURES)


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load percentiles per area; sketch-based so it stays one pass at any size."""
    clean = _clean(spark, data_dir).where(F.col("load_actual").isNotNull())
    return approx_quantiles(clean, "area_code", "load_actual", [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99])


# --- SQL statements of the same results -------------------------------------------------------

_MEASURES = ", ".join(READING_MEASURES)
_NEGATIVE = " OR ".join(f"coalesce({m} < 0, false)" for m in READING_MEASURES)
_MISMATCH = (
    "(wind_generation_actual IS NOT NULL AND wind_onshore_generation_actual IS NOT NULL "
    "AND wind_offshore_generation_actual IS NOT NULL AND abs(wind_generation_actual - "
    "(wind_onshore_generation_actual + wind_offshore_generation_actual)) > 1.0)"
)

CLEAN_READINGS_SQL = f"""
SELECT station_id, utc_timestamp, area_code, reading_id, revision, received_at,
       lower(trim(status)) AS status, {_MEASURES}
FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, utc_timestamp
                               ORDER BY revision DESC, received_at DESC, reading_id DESC) AS rn
  FROM (SELECT DISTINCT * FROM power_readings WHERE NOT ({_NEGATIVE}) AND NOT {_MISMATCH})
) WHERE rn = 1
"""

SELECT_WIND_COLUMNS_SQL = """
SELECT reading_id, station_id, utc_timestamp, wind_generation_actual, wind_onshore_generation_actual,
       wind_offshore_generation_actual
FROM power_readings
"""

ROWS_WITH_GAPS_SQL = f"""
SELECT reading_id, station_id, utc_timestamp, n_missing FROM (
  SELECT reading_id, station_id, utc_timestamp,
         CAST({' + '.join(f'CAST({m} IS NULL AS INTEGER)' for m in READING_MEASURES)} AS INTEGER) AS n_missing
  FROM power_readings) WHERE n_missing > 0
"""

DROP_ALL_MISSING_SQL = f"""
SELECT * FROM power_readings WHERE NOT ({' AND '.join(f'{m} IS NULL' for m in READING_MEASURES)})
"""

READINGS_QUARANTINE_SQL = f"""
SELECT DISTINCT reading_id, station_id, utc_timestamp, received_at,
       CASE WHEN {_NEGATIVE} THEN 'negative_value' ELSE 'wind_mismatch' END AS reason
FROM power_readings WHERE ({_NEGATIVE}) OR {_MISMATCH}
"""

HOURLY_AREA_TOTALS_SQL = f"""
SELECT area_code, utc_timestamp, count(*) AS n_stations, {', '.join(f'sum({m}) AS {m}' for m in READING_MEASURES)}
FROM ({CLEAN_READINGS_SQL}) GROUP BY area_code, utc_timestamp
"""

_UTC = "(utc_timestamp AT TIME ZONE 'UTC')"

STATION_DAY_COMPLETENESS_SQL = f"""
WITH raw AS (SELECT station_id, CAST({_UTC} AS DATE) AS day, count(*) AS n_raw_rows
             FROM power_readings GROUP BY ALL),
     hrs AS (SELECT station_id, CAST({_UTC} AS DATE) AS day, CAST(count(DISTINCT hour({_UTC})) AS INTEGER) AS n_hours
             FROM ({CLEAN_READINGS_SQL}) GROUP BY ALL)
SELECT hrs.station_id, hrs.day, n_hours, n_raw_rows, n_hours = 24 AS complete
FROM hrs JOIN raw USING (station_id, day)
"""

SEASONAL_PROFILE_SQL = f"""
SELECT {DUCKDB_SEASON_CASE.format(x=_UTC)} AS season, CAST(hour({_UTC}) AS INTEGER) AS hour,
       avg(load_actual) AS mean_load, count(*) AS n
FROM ({CLEAN_READINGS_SQL}) WHERE load_actual IS NOT NULL GROUP BY ALL
"""

CALENDAR_SEASON_SQL = f"""
SELECT station_id, utc_timestamp, CAST({_UTC} AS DATE) AS day, CAST(hour({_UTC}) AS INTEGER) AS hour,
       {DUCKDB_SEASON_CASE.format(x=_UTC)} AS season
FROM ({CLEAN_READINGS_SQL})
"""

_ALT = duckdb_sun_altitude("r.utc_timestamp", "a.latitude", "a.longitude")

SOLAR_NIGHT_FLAG_SQL = f"""
SELECT r.reading_id, r.utc_timestamp, {_ALT} AS altitude, {_ALT} < 0 AS is_night
FROM power_readings r LEFT JOIN grid_areas a ON r.area_code = a.area_code
"""

SOLAR_NIGHT_FILL_SQL = f"""
SELECT r.reading_id, r.utc_timestamp, {_ALT} < 0 AS is_night,
       CASE WHEN r.solar_generation_actual IS NULL AND {_ALT} < 0 THEN 0.0 ELSE r.solar_generation_actual END
         AS solar_generation_actual
FROM power_readings r LEFT JOIN grid_areas a ON r.area_code = a.area_code
"""

_PAIRS = [(a, b) for a in READING_MEASURES for b in READING_MEASURES]

READINGS_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS row_feature, '{b}' AS col_feature, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0
              OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL
            ELSE corr({a}, {b}) END AS r
FROM ({CLEAN_READINGS_SQL})"""
    for a, b in _PAIRS
)

_SERIES_NUMBER = "regexp_full_match(trim(v), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
SERIES_FILES_SQL = f"""
WITH l AS (SELECT DISTINCT * FROM series_lines),
h AS (SELECT file_id, len(string_split(line, ',')) AS n, unnest(string_split(line, ',')) AS name,
             generate_subscripts(string_split(line, ','), 1) AS i FROM l WHERE line_no = 1),
c AS (SELECT file_id, i, area_code, m AS measure FROM h, grid_areas, (SELECT unnest({READING_MEASURES}) AS m)
      WHERE trim(replace(name, '"', '')) = area_code || '_' || m),
t AS (SELECT file_id, n, i FROM h WHERE trim(replace(name, '"', '')) = 'utc_timestamp'),
d AS (SELECT l.file_id, line_no, string_split(line, ',') AS f, try_cast(f[t.i] AS TIMESTAMPTZ) AS utc_timestamp
      FROM l JOIN t USING (file_id) WHERE line_no > 1 AND len(string_split(line, ',')) = n),
x AS (SELECT file_id, line_no, utc_timestamp, area_code, measure, f[i] AS v FROM d JOIN c USING (file_id) WHERE utc_timestamp IS NOT NULL),
ok AS (SELECT * FROM x WHERE (file_id, line_no) NOT IN (
         SELECT (file_id, line_no) FROM x WHERE trim(v) <> '' AND NOT {_SERIES_NUMBER})),
w AS (SELECT * FROM ok QUALIFY line_no = max(line_no) OVER (PARTITION BY file_id, utc_timestamp))
SELECT file_id, area_code, utc_timestamp,
       {', '.join(f"max(try_cast(v AS DOUBLE)) FILTER (WHERE measure = '{m}') AS {m}" for m in READING_MEASURES)}
FROM w GROUP BY ALL HAVING count(try_cast(v AS DOUBLE)) > 0
"""
