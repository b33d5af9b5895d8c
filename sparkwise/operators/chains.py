"""Scaling, principal components and logistic regression as stages of a Spark ML pipeline, and a search over whole chains.

The stages work on ``array<double>`` columns. Fitted stages are SQL transformers,
so a fitted pipeline is saved and loaded by Spark alone.

``search_chains`` scores every combination of components and penalty on every
fold as if each chain were fitted on its own, but reads the table only as often
as the slowest fit needs: one pass gives the moments of all folds, and each
Newton step of all logistic fits is one more.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .glm import fit_logistic
from .moments import Moments, column_moments, grouped_moments
from .partials import sum_merge, tree_reduce
from .pca import pca_from_moments


def _numbers(values: np.ndarray) -> str:
    return f"array({', '.join(f'{float(v)!r}D' for v in values)})"


def _dot(column: str, values: np.ndarray) -> str:
    return f"aggregate(zip_with({column}, {_numbers(values)}, (a, b) -> a * b), 0D, (s, v) -> s + v)"


def _with_column(expression: str, name: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expression} AS `{name}` FROM __THIS__")


def _array_moments(df: DataFrame, column: str) -> Moments:
    size = len(df.select(column).first()[0])
    names = [f"x{n}" for n in range(size)]
    return column_moments(df.select(*(F.get(column, n).alias(name) for n, name in enumerate(names))), names)


class _Stage(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """An estimator that reads one column of arrays and adds another column."""


class Standardize(_Stage):
    """Subtracts the mean of each value and divides by its population deviation (by one where that is zero)."""

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "scaled"):
        super().__init__()
        self._setDefault(inputCol="features", outputCol="scaled")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        m = _array_moments(dataset, self.getInputCol())
        deviation = np.sqrt(np.diag(m.m2) / m.n)
        column = f"`{self.getInputCol()}`"
        centred = f"zip_with({column}, {_numbers(m.mean)}, (a, b) -> a - b)"
        return _with_column(f"zip_with({centred}, {_numbers(np.where(deviation > 0, deviation, 1))}, (a, b) -> a / b)", self.getOutputCol())


class Components(_Stage):
    """The first ``k`` principal components of the values, by falling variance."""

    k = Param(Params._dummy(), "k", "number of components", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, inputCol: str = "scaled", outputCol: str = "components", k: int = 2):
        super().__init__()
        self._setDefault(inputCol="scaled", outputCol="components", k=2)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        m = _array_moments(dataset, self.getInputCol())
        fit = pca_from_moments(m, standardize=False)
        column = f"zip_with(`{self.getInputCol()}`, {_numbers(fit.center)}, (a, b) -> a - b)"
        return _with_column(f"array({', '.join(_dot(column, v) for v in fit.components[: self.getOrDefault(self.k)])})", self.getOutputCol())


class PenalisedLogistic(_Stage, HasLabelCol):
    """Probability of label 1 under logistic regression with strength ``c``; the intercept is not penalised."""

    c = Param(Params._dummy(), "c", "inverse strength of the penalty", TypeConverters.toFloat)
    l1Ratio = Param(Params._dummy(), "l1Ratio", "share of the L1 penalty", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCol: str = "components", outputCol: str = "p", labelCol: str = "label", c: float = 1.0, l1Ratio: float = 0.0):
        super().__init__()
        self._setDefault(inputCol="components", outputCol="p", labelCol="label", c=1.0, l1Ratio=0.0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> SQLTransformer:
        fit = fit_logistic(dataset, self.getInputCol(), self.getLabelCol(), self.getOrDefault(self.c), self.getOrDefault(self.l1Ratio))
        return _with_column(f"1D / (1D + exp(-({fit.intercept!r}D + {_dot(f'`{self.getInputCol()}`', fit.coef)})))", self.getOutputCol())


def logistic_chain(k: int, c: float, features: str = "features", label: str = "label") -> Pipeline:
    return Pipeline(stages=[Standardize(inputCol=features), Components(k=k), PenalisedLogistic(labelCol=label, c=c)])


# Search


@dataclass
class _Projection:
    """How rows turn into components, with a leading one for the intercept, when ``fold`` is held out."""

    fold: int
    center: np.ndarray
    scale: np.ndarray
    components: np.ndarray

    def rows(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.center) / self.scale @ self.components.T])


def _losses(margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, margin) - y * margin


def _newton_sums(projections: list[_Projection], fits: dict[int, tuple[int, np.ndarray]], features: list[str]):
    """Loss, gradient and second derivatives of each fit over the rows outside its fold."""

    def run(batches):
        totals = {n: [0.0, np.zeros(len(w)), np.zeros((len(w), len(w)))] for n, (_, w) in fits.items()}
        for rows in batches:
            x, y, fold = rows[features].to_numpy(float), rows["label"].to_numpy(float), rows["fold"].to_numpy()
            for at, projection in enumerate(projections):
                own = fold != projection.fold
                z, label = projection.rows(x[own]), y[own]
                for n in (n for n, (p, _) in fits.items() if p == at):
                    weights, total = fits[n][1], totals[n]
                    used = z[:, : len(weights)]
                    margin = used @ weights
                    p = 0.5 * (1 + np.tanh(margin / 2))
                    total[0] += _losses(margin, label).sum()
                    total[1] += used.T @ (p - label)
                    total[2] += (used * (p * (1 - p))[:, None]).T @ used
        yield pd.DataFrame([(n, loss, g.tolist(), h.ravel().tolist()) for n, (loss, g, h) in totals.items()], columns=["fit", "loss", "slope", "curve"])

    return run


def _held_out_sums(projections: list[_Projection], fits: dict[int, tuple[int, np.ndarray]], features: list[str]):
    """Rows, right answers and loss of each fit within its fold."""

    def run(batches):
        totals = {n: np.zeros(3) for n in fits}
        for rows in batches:
            x, y, fold = rows[features].to_numpy(float), rows["label"].to_numpy(float), rows["fold"].to_numpy()
            for at, projection in enumerate(projections):
                own = fold == projection.fold
                z, label = projection.rows(x[own]), y[own]
                for n in (n for n, (p, _) in fits.items() if p == at):
                    margin = z[:, : len(fits[n][1])] @ fits[n][1]
                    totals[n] += len(label), ((margin > 0) == (label == 1)).sum(), _losses(margin, label).sum()
        yield pd.DataFrame([(n, *map(float, t)) for n, t in totals.items()], columns=["fit", "n", "right", "loss"])

    return run


def search_chains(df: DataFrame, features: list[str], ks: list[int], cs: list[float], steps: int = 100) -> pd.DataFrame:
    """``(k, c, fold, accuracy, log_loss)`` of every chain on every fold, fitted on the other folds.

    ``df`` has the ``features``, a ``label`` of 0 or 1 and a ``fold``. Scaling and
    components are part of what is fitted. Memory on the driver follows the
    number of fits times the square of their components, not the rows.
    """
    ship_package(df.sparkSession)
    data = df.select(*(F.col(f).cast("double").alias(f) for f in features), F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold"))
    data = data.na.drop().persist()
    inputs = data.rdd.getNumPartitions()
    by_fold = grouped_moments(data, "fold", features)
    whole = column_moments(data, features)
    projections = []
    for fold in sorted(by_fold, key=int):
        fit = pca_from_moments(whole.remove(by_fold[fold]), standardize=True)
        projections.append(_Projection(int(fold), fit.center, fit.scale, fit.components))
    chains = [(at, k, c) for at in range(len(projections)) for k in ks for c in cs]
    weights = [np.zeros(k + 1) for _, k, _ in chains]
    before, lowest, live = list(weights), [np.inf] * len(chains), set(range(len(chains)))
    for _ in range(steps):
        fits = {n: (chains[n][0], weights[n]) for n in live}
        parts = data.mapInPandas(_newton_sums(projections, fits, features), "fit int, loss double, slope array<double>, curve array<double>")
        sums: dict[int, list] = {}
        for row in tree_reduce(parts, inputs, "fit", sum_merge("fit", ["loss"], ["slope", "curve"])):
            own = sums.setdefault(row["fit"], [0.0, 0.0, 0.0])
            for at, value in enumerate((row["loss"], np.array(row["slope"]), np.array(row["curve"]))):
                own[at] = own[at] + value
        for n, (loss, slope, curve) in sums.items():
            w, penalty = weights[n], np.append(0, np.full(chains[n][1], 1 / chains[n][2]))
            loss += penalty @ w**2 / 2
            if loss > lowest[n] + 1e-12 * abs(lowest[n]):
                weights[n] = (w + before[n]) / 2
                continue
            move = np.linalg.solve(curve.reshape(len(w), -1) + np.diag(penalty), slope + penalty * w)
            if np.abs(move).max() <= 1e-9 * max(1, np.abs(w).max()):
                live.discard(n)
            before[n], lowest[n], weights[n] = w, loss, w - move
        if not live:
            break
    fits = {n: (chain[0], weights[n]) for n, chain in enumerate(chains)}
    parts = data.mapInPandas(_held_out_sums(projections, fits, features), "fit int, n double, right double, loss double")
    scores = pd.DataFrame([r.asDict() for r in tree_reduce(parts, inputs, "fit", sum_merge("fit", ["n", "right", "loss"], []))]).groupby("fit").sum()
    data.unpersist()
    rows = [(k, c, projections[at].fold, scores.right[n] / scores.n[n], scores.loss[n] / scores.n[n]) for n, (at, k, c) in enumerate(chains)]
    return pd.DataFrame(rows, columns=["k", "c", "fold", "accuracy", "log_loss"])
