"""A fitted preparation unit expressed as one SQL projection.

Fitting collects model-sized constants (modes, medians, vocabularies,
means and deviations) from training rows; the fitted unit is a single
``SELECT`` over ``__THIS__`` with those constants inlined. It runs as a
narrow projection on any table, and it is saved and reloaded with Spark ML
persistence as a ``PipelineModel`` holding a ``SQLTransformer``.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer


def sql_literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("'", "''") + "'"
    return repr(float(v)) if isinstance(v, float) else str(v)


def as_pipeline(select_list: list[str]) -> PipelineModel:
    stmt = "SELECT " + ", ".join(select_list) + " FROM __THIS__"
    return PipelineModel(stages=[SQLTransformer(statement=stmt)])


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    model.write().overwrite().save(path)
    return PipelineModel.load(path)
