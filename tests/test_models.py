"""Fitted models against NumPy solutions of the same problems."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.operators import linear as L
from sparkwise.operators.moments import column_moments, grouped_moments
from sparkwise.plans import regression
from sparkwise.sources.tables import ADMISSION_FEATURES, TUMOR_MEAN_MEASURES, TUMOR_MEASURES


def _frame(spark, x, y=None):
    cols = [f"x{i}" for i in range(x.shape[1])]
    rows = [tuple(map(float, r)) + ((float(v),) if y is not None else ()) for r, v in zip(x, y if y is not None else x)]
    schema = ", ".join(f"{c} double" for c in cols) + (", y double" if y is not None else "")
    return spark.createDataFrame(rows, schema), cols


def test_moments_match_numpy_and_survive_repartitioning(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(500, 4)) * [1, 10, 100, 1000] + [5, -3, 1e4, 2]
    df, cols = _frame(spark, x)
    for parts in (1, 7, 100):  # 100 partitions go through the two-level merge
        m = column_moments(df.repartition(parts), cols)
        assert np.allclose(m.mean, x.mean(0))
        assert np.allclose(m.cov(), np.cov(x, rowvar=False))


def test_fold_moments_remove_equals_rest(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    df, cols = _frame(spark, x)
    df = df.withColumn("g", (F.monotonically_increasing_id() % 3).cast("int"))
    per = grouped_moments(df, "g", cols)
    total = per["0"].merge(per["1"]).merge(per["2"])
    rest = total.remove(per["0"])
    both = per["1"].merge(per["2"])
    assert np.allclose(rest.mean, both.mean) and np.allclose(rest.m2, both.m2)


def test_ols_ridge_lasso_against_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(400, 3)) * [1, 5, 0.1]
    y = 2 + x @ [1.5, -0.3, 4.0] + rng.normal(scale=0.5, size=400)
    df, cols = _frame(spark, x, y)
    m = column_moments(df, cols + ["y"])
    xa = np.hstack([np.ones((400, 1)), x])
    ols = np.linalg.lstsq(xa, y, rcond=None)[0]
    fit = L.ols_from_moments(m, cols, "y")
    assert np.allclose([fit.intercept, *fit.coef], ols)
    # Ridge: penalise only the slopes.
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + 10 * np.eye(3), xc.T @ yc)
    assert np.allclose(L.ridge_from_moments(m, cols, "y", 10).coef, beta)
    # Lasso optimality: |gradient| <= alpha on zero coefficients, = alpha sign(b) elsewhere.
    alpha = 0.2
    las = L.lasso_from_moments(m, cols, "y", alpha)
    resid = y - las.intercept - x @ las.coef
    g = x.T @ resid / len(y)
    for gj, bj in zip(g, las.coef):
        if abs(bj) > 1e-10:
            assert gj == pytest.approx(alpha * np.sign(bj), abs=1e-6)
        else:
            assert abs(gj) <= alpha + 1e-6


def test_linear_regression_residuals_sum_to_zero(spark, sf01):
    from sparkwise.operators.clean import once_per_key
    from sparkwise.sources.tables import read_table

    coef = dict(regression.linear_regression(spark, sf01).collect())
    adm = once_per_key(read_table(spark, sf01, "admissions"), "applicant_id").na.drop(subset=ADMISSION_FEATURES).toPandas()
    x = adm[ADMISSION_FEATURES].to_numpy(float)
    pred = coef["intercept"] + x @ np.array([coef[f] for f in ADMISSION_FEATURES])
    want = np.linalg.lstsq(np.hstack([np.ones((len(x), 1)), x]), adm["chance_of_admit"].to_numpy(), rcond=None)[0]
    assert abs((adm["chance_of_admit"] - pred).sum()) < 1e-8
    assert np.allclose([coef["intercept"], *[coef[f] for f in ADMISSION_FEATURES]], want)


def test_pca_against_numpy_and_round_trip(spark, sf01):
    from sparkwise.sources.tables import read_table

    pdf = read_table(spark, sf01, "tumor_samples").toPandas()
    x = pdf[TUMOR_MEASURES].to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    rows = regression.pca_fit(spark, sf01).where(F.col("feature") == TUMOR_MEASURES[0]).orderBy("component").collect()
    assert np.allclose([r["eigenvalue"] for r in rows], vals)
    assert rows[-1]["cumulative"] == pytest.approx(1.0)
    full = regression.pca_reconstruct(spark, sf01, k=10).toPandas()
    assert np.allclose(full["original"], full["reconstructed"], atol=1e-8)


def test_vif_against_numpy(spark, sf01):
    from sparkwise.sources.tables import read_table

    pdf = read_table(spark, sf01, "tumor_samples").toPandas()
    x = pdf[TUMOR_MEAN_MEASURES].to_numpy()
    r = np.corrcoef(x, rowvar=False)
    want = np.diag(np.linalg.inv(r))
    got = {row["feature"]: row["vif"] for row in regression.vif_table(spark, sf01).collect()}
    assert np.allclose([got[f] for f in TUMOR_MEAN_MEASURES], want, rtol=1e-6)


def test_cross_validation_matches_explicit_refits(spark, sf01):
    from sparkwise.operators.clean import once_per_key
    from sparkwise.sources.tables import read_table

    adm = once_per_key(read_table(spark, sf01, "admissions"), "applicant_id").na.drop(subset=ADMISSION_FEATURES)
    pdf = adm.toPandas().sort_values("applicant_id").reset_index(drop=True)
    n, k = len(pdf), 5
    sizes = [n // k + (1 if i < n % k else 0) for i in range(k)]
    bounds = np.cumsum([0] + sizes)
    x = np.hstack([np.ones((n, 1)), pdf[ADMISSION_FEATURES].to_numpy(float)])
    y = pdf["chance_of_admit"].to_numpy()
    want = []
    for f in range(k):
        te = np.zeros(n, bool)
        te[bounds[f]:bounds[f + 1]] = True
        b = np.linalg.lstsq(x[~te], y[~te], rcond=None)[0]
        res = y[te] - x[te] @ b
        want.append(1 - (res @ res) / ((y[te] - y[te].mean()) ** 2).sum())
    got = {r["fold"]: r for r in regression.cross_validate(spark, sf01).collect()}
    assert np.allclose([got[f]["r2"] for f in range(k)], want)
    assert got[-1]["std"] == pytest.approx(np.std(want))
