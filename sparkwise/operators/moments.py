"""First and second moments of numeric columns in one distributed pass.

Each partition reduces its rows to (count, mean vector, centred cross-product
matrix) with NumPy; the small partial results are merged with the pairwise
update of Chan, Golub and LeVeque, which is numerically stable. Covariance,
correlation, least squares, ridge, VIF and PCA all start from this state, so
a table is scanned once however many of them are derived.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .partials import tree_reduce


@dataclass
class Moments:
    columns: list[str]
    n: float
    mean: np.ndarray
    m2: np.ndarray  # centred cross products, sum (x - mean)(x - mean)'

    def cov(self, ddof: int = 1) -> np.ndarray:
        return self.m2 / (self.n - ddof)

    def only(self, columns: list[str]) -> "Moments":
        """The moments of some of the columns."""
        at = [self.columns.index(c) for c in columns]
        return Moments(list(columns), self.n, self.mean[at], self.m2[np.ix_(at, at)])

    def merge(self, other: "Moments") -> "Moments":
        if other.n == 0:
            return self
        if self.n == 0:
            return other
        n = self.n + other.n
        delta = other.mean - self.mean
        mean = self.mean + delta * (other.n / n)
        m2 = self.m2 + other.m2 + np.outer(delta, delta) * (self.n * other.n / n)
        return Moments(self.columns, n, mean, m2)

    def remove(self, part: "Moments") -> "Moments":
        """The moments of the rows not in ``part`` (inverse of ``merge``)."""
        n = self.n - part.n
        if n <= 0:
            d = len(self.columns)
            return Moments(self.columns, 0.0, np.zeros(d), np.zeros((d, d)))
        rest_mean = (self.mean * self.n - part.mean * part.n) / n
        delta = part.mean - rest_mean
        m2 = self.m2 - part.m2 - np.outer(delta, delta) * (n * part.n / self.n)
        return Moments(self.columns, n, rest_mean, m2)


_PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.StringType()),
        T.StructField("n", T.DoubleType()),
        T.StructField("mean", T.ArrayType(T.DoubleType())),
        T.StructField("m2", T.ArrayType(T.DoubleType())),
    ]
)


def _partials(cols: list[str], group: str | None):
    def run(batches):
        acc: dict[str, list] = {}
        for pdf in batches:
            if len(pdf) == 0:
                continue
            keys = pdf["__grp"].astype(str) if group else pd.Series(["*"] * len(pdf))
            x_all = pdf[cols].to_numpy(dtype=np.float64)
            for key in keys.unique():
                x = x_all[(keys == key).to_numpy()]
                if len(x) == 0:
                    continue
                mean = x.mean(axis=0)
                xc = x - mean
                part = Moments(cols, float(len(x)), mean, xc.T @ xc)
                acc[key] = [part] if key not in acc else [acc[key][0].merge(part)]
        for key, (m,) in acc.items():
            yield pd.DataFrame(
                {"grp": [key], "n": [m.n], "mean": [m.mean.tolist()], "m2": [m.m2.ravel().tolist()]}
            )

    return run


def _merge_rows(cols: list[str]):
    d = len(cols)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for key, g in pdf.groupby("grp", sort=False):
            acc = None
            for n, mean, m2 in zip(g["n"], g["mean"], g["m2"]):
                m = Moments(cols, float(n), np.asarray(mean), np.asarray(m2).reshape(d, d))
                acc = m if acc is None else acc.merge(m)
            out.append({"grp": key, "n": acc.n, "mean": acc.mean.tolist(), "m2": acc.m2.ravel().tolist()})
        return pd.DataFrame(out, columns=["grp", "n", "mean", "m2"])

    return merge


def _collect(df: DataFrame, cols: list[str], group: str | None) -> dict[str, Moments]:
    ship_package(df.sparkSession)
    d = len(cols)
    proj = [F.col(c).cast("double").alias(c) for c in cols]
    if group:
        proj.append(F.col(group).cast("string").alias("__grp"))
    src = df.select(*proj).na.drop(subset=cols)
    parts = src.mapInPandas(_partials(cols, group), _PARTIAL_SCHEMA)
    out: dict[str, Moments] = {}
    for row in tree_reduce(parts, src.rdd.getNumPartitions(), "grp", _merge_rows(cols)):
        m = Moments(cols, row["n"], np.array(row["mean"]), np.array(row["m2"]).reshape(d, d))
        out[row["grp"]] = out[row["grp"]].merge(m) if row["grp"] in out else m
    return out


def column_moments(df: DataFrame, cols: list[str]) -> Moments:
    """Moments over rows where every column in ``cols`` is non-null."""
    got = _collect(df, cols, None)
    if "*" in got:
        return got["*"]
    d = len(cols)
    return Moments(cols, 0.0, np.zeros(d), np.zeros((d, d)))


def grouped_moments(df: DataFrame, group: str, cols: list[str]) -> dict[str, Moments]:
    """Moments per value of ``group`` (a low-cardinality column such as a fold)."""
    return _collect(df, cols, group)


def matrix_frame(spark, names: list[str], matrix: np.ndarray, value: str = "value") -> DataFrame:
    """A d x d matrix as a long DataFrame ``(row_feature, col_feature, value)``."""
    rows = [(a, b, float(matrix[i, j])) for i, a in enumerate(names) for j, b in enumerate(names)]
    return spark.createDataFrame(rows, f"row_feature string, col_feature string, {value} double")
