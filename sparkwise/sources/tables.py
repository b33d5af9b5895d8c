"""Typed readers for the workload's tables.

Every table is read with an explicit schema (no inference), so a drifting
file fails loudly instead of silently changing types, and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _D, _S, _TS = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


READING_MEASURES = [
    "load_actual",
    "solar_generation_actual",
    "wind_generation_actual",
    "wind_onshore_generation_actual",
    "wind_offshore_generation_actual",
]
WIND_PARTS = ["wind_generation_actual", "wind_onshore_generation_actual", "wind_offshore_generation_actual"]

TUMOR_MEASURES = [
    f"{m}_{s}"
    for s in ("mean", "se", "worst")
    for m in (
        "radius", "texture", "perimeter", "area", "smoothness", "compactness",
        "concavity", "concave_points", "symmetry", "fractal_dimension",
    )
]
TUMOR_MEAN_MEASURES = [c for c in TUMOR_MEASURES if c.endswith("_mean")]

ADMISSION_FEATURES = ["gre_score", "toefl_score", "university_rating", "sop", "lor", "cgpa", "research"]

HOUSING_FIELDS = [
    "crime_rate", "zoned_share", "industry_share", "river_flag", "oxide_level", "rooms", "old_share",
    "work_distance", "road_index", "tax_rate", "pupil_ratio", "index_b", "low_income_share", "median_value",
]

CATALOGUE_COLUMNS = _schema(
    ("name", _S), ("classification", _S), ("type1", _S), ("type2", _S), ("height_m", _D), ("weight_kg", _D),
    ("percentage_male", _D), ("generation", _I), ("is_legendary", _I), ("note", _S),
)

SCHEMAS: dict[str, T.StructType] = {
    "grid_areas": _schema(
        ("area_code", _S), ("area_name", _S), ("parent_area", _S), ("latitude", _D), ("longitude", _D),
        ("solar_capacity_mw", _D), ("wind_capacity_mw", _D),
    ),
    "power_readings": _schema(
        ("reading_id", _L), ("station_id", _L), ("area_code", _S), ("utc_timestamp", _TS),
        *[(m, _D) for m in READING_MEASURES],
        ("status", _S), ("revision", _I), ("received_at", _TS),
    ),
    "passengers": _schema(
        ("passenger_id", _L), ("survived", _I), ("pclass", _I), ("name", _S), ("sex", _S), ("age", _D),
        ("sibsp", _I), ("parch", _I), ("ticket", _S), ("fare", _D), ("cabin", _S), ("embarked", _S),
    ),
    "creatures": _schema(
        ("creature_id", _L), ("name", _S), ("classification", _S), ("type1", _S), ("type2", _S),
        ("height_m", _D), ("weight_kg", _D), ("percentage_male", _D), ("generation", _I),
        ("hp", _I), ("attack", _I), ("defense", _I), ("sp_attack", _I), ("sp_defense", _I), ("speed", _I),
        ("base_total", _I), ("capture_rate", _S), ("is_legendary", _I),
    ),
    "admissions": _schema(
        ("applicant_id", _L), ("gre_score", _I), ("toefl_score", _I), ("university_rating", _I),
        ("sop", _D), ("lor", _D), ("cgpa", _D), ("research", _I), ("chance_of_admit", _D),
    ),
    "tumor_samples": _schema(("sample_id", _L), ("diagnosis", _I), *[(m, _D) for m in TUMOR_MEASURES]),
    "images": _schema(
        ("image_id", _L), ("collection", _S), ("split", _S), ("label", _I), ("channels", _I), ("height", _I),
        ("width", _I), ("pixels", T.ArrayType(_I, True)),
    ),
    "housing_lines": _schema(("file_id", _L), ("line_no", _I), ("line", _S)),
    "catalogue_lines": _schema(("file_id", _L), ("line_no", _I), ("line", _S)),
    "series_lines": _schema(("file_id", _L), ("line_no", _I), ("line", _S)),
    "curve_points": _schema(("point_id", _L), ("x_train", _D), ("y_train", _D), ("x_test", _D), ("y_test", _D)),
    "predictions": _schema(
        ("prediction_id", _L), ("task", _S), ("model_name", _S), ("run", _I), ("example_id", _L),
        ("actual", _I), ("predicted", _I), ("scores", T.ArrayType(_D, True)), ("sample_weight", _D),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def ensure_utc(spark: SparkSession) -> None:
    """Calendar logic (days, hours, seasons) is defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    ensure_utc(spark)
    path = table_path(data_dir, name)
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical repeated rows kept once (a delivery artefact, not data)."""
    return df.dropDuplicates()
