"""Daily-window jobs: hourly readings to 24-hour windows and their layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import DUCKDB_SEASON_CASE
from ..functions.solar import duckdb_sun_altitude
from ..operators import timeseries as TS
from ..operators.readings import clean_readings
from ..session import shared_dir
from ..sources.tables import read_table
from .readings import CLEAN_READINGS_SQL


def windows_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete daily windows built from the clean, repaired readings (lazy)."""
    clean = clean_readings(read_table(spark, data_dir, "power_readings"))
    repaired = TS.repaired_readings(clean, read_table(spark, data_dir, "grid_areas"))
    return TS.daily_windows(repaired)


def write_windows(windows: DataFrame, path: str) -> None:
    """Store windows as a table partitioned by season."""
    windows.write.mode("overwrite").partitionBy("season").parquet(path)


def daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the windows, write them partitioned by season, and read the table back."""
    out = shared_dir(spark, "windows")
    write_windows(windows_of(spark, data_dir), out)
    return spark.read.parquet(out).select("station_id", "day", "season", "window")


def unnest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.unnest_windows(windows_of(spark, data_dir))


def reshape_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.reshape_features(windows_of(spark, data_dir))


def gramian_field(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.gramian_fields(TS.reshape_features(windows_of(spark, data_dir)))


# --- SQL statements ------------------------------------------------------------------------------

_ALT = duckdb_sun_altitude("c.utc_timestamp", "a.latitude", "a.longitude")
_UTC = "(utc_timestamp AT TIME ZONE 'UTC')"

DAILY_WINDOWS_SQL = f"""
WITH c AS ({CLEAN_READINGS_SQL}),
r AS (SELECT c.station_id, c.utc_timestamp, c.load_actual,
             CASE WHEN c.solar_generation_actual IS NULL AND {_ALT} < 0 THEN 0.0 ELSE c.solar_generation_actual END AS solar,
             c.wind_generation_actual AS wind
      FROM c LEFT JOIN grid_areas a ON c.area_code = a.area_code
      WHERE NOT (c.load_actual IS NULL AND c.solar_generation_actual IS NULL AND c.wind_generation_actual IS NULL
                 AND c.wind_onshore_generation_actual IS NULL AND c.wind_offshore_generation_actual IS NULL)),
d AS (SELECT station_id, CAST({_UTC} AS DATE) AS day, hour({_UTC}) AS hour, load_actual, solar, wind FROM r)
SELECT station_id, day, {DUCKDB_SEASON_CASE.format(x='day')} AS season,
       list([load_actual, solar, wind] ORDER BY hour) AS window
FROM d GROUP BY station_id, day
HAVING count(*) = 24 AND count(DISTINCT hour) = 24
   AND count(*) FILTER (WHERE load_actual IS NOT NULL AND solar IS NOT NULL AND wind IS NOT NULL) = 24
"""

UNNEST_WINDOWS_SQL = f"""
SELECT station_id, day, CAST(h - 1 AS INTEGER) AS hour, "window"[h][1] AS load, "window"[h][2] AS solar,
       "window"[h][3] AS wind, season
FROM ({DAILY_WINDOWS_SQL}), range(1, 25) t(h)
"""

RESHAPE_FEATURES_SQL = f"""
SELECT station_id, day, season,
       CASE season WHEN 'fall' THEN 0 WHEN 'spring' THEN 1 WHEN 'summer' THEN 2 ELSE 3 END AS label,
       flatten("window") AS flat,
       [list_transform("window", lambda h: h[1]), list_transform("window", lambda h: h[2]), list_transform("window", lambda h: h[3])] AS channels
FROM ({DAILY_WINDOWS_SQL})
"""

GRAMIAN_FIELD_SQL = f"""
WITH ch AS (SELECT station_id, day, CAST(c - 1 AS INTEGER) AS channel, channels[c] AS xs
            FROM ({RESHAPE_FEATURES_SQL}), range(1, 4) t(c)),
s AS (SELECT station_id, day, channel,
             CASE WHEN list_max(xs) = list_min(xs) THEN list_transform(xs, lambda x: 0.0)
                  ELSE list_transform(xs, lambda x: (2 * x - list_max(xs) - list_min(xs)) / (list_max(xs) - list_min(xs))) END AS z
      FROM ch)
SELECT station_id, day, channel,
       list_transform(z, lambda a: list_transform(z, lambda b: a * b - sqrt(greatest(0.0, 1 - a * a)) * sqrt(greatest(0.0, 1 - b * b)))) AS field
FROM s
"""
