"""Diagnosis models against conditions and solutions computed with NumPy."""

import hashlib

import numpy as np
import pandas as pd
from sparkwise.plans import models
from sparkwise.sources.tables import TUMOR_MEASURES


def _tumors(folder):
    t = pd.read_parquet(f"{folder}/tumor_samples.parquet").sort_values("sample_id", ignore_index=True)
    return t, t[TUMOR_MEASURES].to_numpy(float)


def test_linear_svm_is_optimal(spark, sf01):
    """A solution is optimal exactly if row weights in [0, 1] explain it: 1 beyond the margin, 0 well inside."""
    t, x = _tumors(sf01)
    x = (x - x.mean(0)) / x.std(0)
    y = np.where(t["diagnosis"] == 1, 1.0, -1.0)
    got = models.linear_svm(spark, sf01).toPandas().sort_values("sample_id", ignore_index=True)
    score = got["score"].to_numpy()
    plane = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), score, rcond=None)[0]
    margin = y * score
    on, beyond = np.abs(margin - 1) < 1e-5, margin < 1 - 1e-5
    # w = sum(weight * y * x) and sum(weight * y) = 0 must hold for some weights of the rows on the margin.
    signed = np.hstack([np.ones((len(x), 1)), x]) * y[:, None]
    target = np.concatenate([[0.0], plane[1:]]) - signed[beyond].sum(0)
    weight, *_ = np.linalg.lstsq(signed[on].T, target, rcond=None)
    assert np.allclose(signed[on].T @ weight, target, atol=1e-4)
    assert weight.min() > -1e-4 and weight.max() < 1 + 1e-4
    assert (got["is_support"] == (margin <= 1 + 1e-6)).all()
