"""Boosted decision stumps.

They are a loop of one grouped aggregation per round over a cached
table of pre-binned features; row weights are recomputed from the stumps so
far, so the lineage never grows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import ship_package
from .partials import sum_merge, tree_reduce


@dataclass
class Stump:
    feature: int
    threshold: float
    left: int  # +1 or -1 for x <= threshold
    right: int
    alpha: float
    bin: int = -1  # index of the threshold among the feature's candidate cuts

    def predict(self, x: Column) -> Column:
        return F.when(x[self.feature] <= F.lit(self.threshold), F.lit(self.left)).otherwise(F.lit(self.right))


def _histograms(stumps: list[Stump], dim: int, width: int):
    """Per-partition weighted class histograms of every (feature, bin) under the current ensemble."""

    def run(batches):
        pos = np.zeros((dim, width))
        neg = np.zeros((dim, width))
        for pdf in batches:
            if len(pdf) == 0:
                continue
            bins = np.stack(pdf["bins"].to_numpy()).astype(np.int64)
            y = pdf["y"].to_numpy(dtype=np.float64)
            score = np.zeros(len(y))
            for s in stumps:
                score += s.alpha * np.where(bins[:, s.feature] <= s.bin, s.left, s.right)
            w = np.exp(-y * score)
            for f in range(dim):
                pos[f] += np.bincount(bins[:, f], weights=w * (y > 0), minlength=width)[:width]
                neg[f] += np.bincount(bins[:, f], weights=w * (y < 0), minlength=width)[:width]
        yield pd.DataFrame({"k": [0], "pos": [pos.ravel().tolist()], "neg": [neg.ravel().tolist()]})

    return run


@dataclass
class BoostedStumps:
    """AdaBoost with depth-1 trees on weighted rows.

    Each round picks the stump with the smallest weighted error over candidate
    thresholds (feature quantiles), sets its weight to ln(acc / (1 - acc)) / 2
    with acc clamped to [1e-10, 1 - 1e-10], and reweights rows by
    exp(-w y h(x)), normalised. The ensemble predicts the sign of the weighted
    sum, 0 counting as -1.
    """

    rounds: int = 100
    candidates: int = 32
    stumps: list[Stump] = field(default_factory=list)

    def score(self, x: Column) -> Column:
        total = F.lit(0.0)
        for s in self.stumps:
            total = total + F.lit(s.alpha) * s.predict(x)
        return total

    def fit(self, df: DataFrame, x_col: str, y_col: str) -> "BoostedStumps":
        """``x_col`` is array<double>, ``y_col`` is +1 / -1."""
        dim = len(df.select(x_col).first()[0])
        probs = [i / self.candidates for i in range(1, self.candidates)]
        qs = df.select(*[F.col(x_col)[i].alias(f"f{i}") for i in range(dim)]).approxQuantile(
            [f"f{i}" for i in range(dim)], probs, 0.001
        )
        cuts = [sorted(set(q)) for q in qs]
        def bin_of(i: int) -> Column:
            arr = F.array(*[F.lit(float(c)) for c in cuts[i]]) if cuts[i] else F.array().cast("array<double>")
            xi = F.col(x_col)[i]
            return F.size(F.filter(arr, lambda c: xi > c))

        base = df.select(
            F.col(x_col).alias("x"), F.col(y_col).cast("int").alias("y"),
            F.array(*[bin_of(i) for i in range(dim)]).alias("bins"),
        ).persist()
        ship_package(df.sparkSession)
        width = max(len(c) for c in cuts) + 1
        schema = T.StructType([
            T.StructField("k", T.IntegerType()), T.StructField("pos", T.ArrayType(T.DoubleType())),
            T.StructField("neg", T.ArrayType(T.DoubleType())),
        ])
        n_parts = base.rdd.getNumPartitions()
        for _ in range(self.rounds):
            hists = base.select("bins", "y").mapInPandas(_histograms(list(self.stumps), dim, width), schema)
            parts = tree_reduce(hists, n_parts, "k", sum_merge("k", [], ["pos", "neg"]))
            pos = np.sum([np.array(r["pos"]) for r in parts], axis=0).reshape(dim, width)
            neg = np.sum([np.array(r["neg"]) for r in parts], axis=0).reshape(dim, width)
            hist = [{"f": f, "b": b, "pos": pos[f, b], "neg": neg[f, b]} for f in range(dim) for b in range(width)]
            stump = self._best(hist, cuts)
            if stump is None:
                break
            stump.bin = cuts[stump.feature].index(stump.threshold)
            self.stumps.append(stump)
        base.unpersist()
        return self

    def _best(self, hist, cuts) -> Stump | None:
        by_f: dict[int, dict[int, tuple[float, float]]] = {}
        for r in hist:
            by_f.setdefault(r["f"], {})[r["b"]] = (r["pos"], r["neg"])
        best = None
        for f, bins in by_f.items():
            nb = len(cuts[f]) + 1
            pos = np.array([bins.get(b, (0.0, 0.0))[0] for b in range(nb)])
            neg = np.array([bins.get(b, (0.0, 0.0))[1] for b in range(nb)])
            total = pos.sum() + neg.sum()
            cp, cn = np.cumsum(pos), np.cumsum(neg)
            for t in range(nb - 1):
                lp, ln_ = cp[t], cn[t]
                rp, rn = pos.sum() - lp, neg.sum() - ln_
                left = 1 if lp >= ln_ else -1
                right = 1 if rp >= rn else -1
                err = (ln_ if left == 1 else lp) + (rn if right == 1 else rp)
                if best is None or err < best[0] - 1e-15:
                    best = (err, total, f, cuts[f][t], left, right)
        if best is None:
            return None
        err, total, f, thr, left, right = best
        acc = min(max(1.0 - err / total, 1e-10), 1.0 - 1e-10)
        return Stump(f, float(thr), left, right, 0.5 * math.log(acc / (1.0 - acc)))

    def predict(self, x: Column) -> Column:
        return F.when(self.score(x) > 0, F.lit(1)).otherwise(F.lit(0))
