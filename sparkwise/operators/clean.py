"""Missing-value handling and value normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quantiles import exact_quantiles


def norm_lower(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def norm_upper(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.trim(col))


def once_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key, for tables whose rows sharing a key are identical copies."""
    return df.dropDuplicates([key] if isinstance(key, str) else key)


def fit_mean_median(df: DataFrame, mean_cols: list[str], median_cols: list[str]) -> dict[str, float]:
    """Column means and exact medians (mean of the two middle values) over non-null values."""
    medians = {c: q[0] for c, q in exact_quantiles(df, median_cols, [0.5]).items()} if median_cols else {}
    means = df.agg(*[F.avg(c).alias(c) for c in mean_cols]).first().asDict() if mean_cols else {}
    return means | medians


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value of each column; ties go to the smallest value."""
    row = df.agg(*[F.mode(F.col(c), True).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def fill_with(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of each column with its fitted constant (None leaves it)."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
    return out
