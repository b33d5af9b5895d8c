"""Regression, regularisation, inflation-factor and principal-component jobs.

All fits start from one distributed moments pass (``operators.moments``);
scoring is a projection with fitted constants.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket
from ..operators import linear as L
from ..operators.clean import once_per_key
from ..operators.moments import Moments, column_moments, grouped_moments
from ..operators.pca import fit_pca, loadings_frame, pca_from_moments
from ..operators.readings import clean_readings
from ..operators.sampling import contiguous_folds
from ..session import shared_dir
from ..sources.survey_text import parse_survey_lines
from ..sources.tables import ADMISSION_FEATURES, HOUSING_FIELDS, TUMOR_MEAN_MEASURES, TUMOR_MEASURES, WIND_PARTS, read_table

TARGET = "chance_of_admit"
HOUSING_FEATURES = HOUSING_FIELDS[:-1]
HOUSING_TARGET = HOUSING_FIELDS[-1]


def _admissions(spark, data_dir):
    df = once_per_key(read_table(spark, data_dir, "admissions"), "applicant_id")
    return df.na.drop(subset=ADMISSION_FEATURES)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE, RMSE, MAE and R2 of least squares fitted on the training bucket."""
    df = _admissions(spark, data_dir).withColumn("is_train", hash_bucket("applicant_id") < 80)
    fit = L.ols_from_moments(column_moments(df.where("is_train"), [*ADMISSION_FEATURES, TARGET]), ADMISSION_FEATURES, TARGET)
    return score_regression(df.where(~F.col("is_train")), TARGET, fit.predict())


def score_regression(df: DataFrame, target: str, pred) -> DataFrame:
    """n_test, mse, rmse, mae and r2 (SST around the scored rows' mean) in one pass."""
    y = F.col(target).cast("double")
    err = y - pred
    agg = df.agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("sse"), F.var_pop(y).alias("vp"),
    )
    return agg.select(
        "n_test", "mse", F.sqrt("mse").alias("rmse"), "mae",
        (F.lit(1.0) - F.col("sse") / (F.col("vp") * F.col("n_test"))).alias("r2"),
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _admissions(spark, data_dir)
    fit = L.ols_from_moments(column_moments(df, [*ADMISSION_FEATURES, TARGET]), ADMISSION_FEATURES, TARGET)
    return spark.createDataFrame(fit.terms(), "term string, coefficient double")


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Contiguous k-fold R2 of least squares, from one pass of per-fold moments."""
    df = contiguous_folds(_admissions(spark, data_dir), "applicant_id", k)
    folds = grouped_moments(df, "fold", [*ADMISSION_FEATURES, TARGET])
    total = None
    for m in folds.values():
        total = m if total is None else total.merge(m)
    rows, scores = [], []
    for f in range(k):
        part = folds[str(f)]
        fit = L.ols_from_moments(total.remove(part), ADMISSION_FEATURES, TARGET)
        r2 = L.r2_from_moments(part, fit, TARGET)
        scores.append(r2)
        rows.append((f, int(part.n), r2, None))
    rows.append((-1, int(total.n), float(np.mean(scores)), float(np.std(scores))))
    return spark.createDataFrame(rows, "fold int, n bigint, r2 double, std double")


# --- polynomial degree search on the curve -----------------------------------------------------

MAX_DEGREE = 10


def _poly_frame(df: DataFrame, x: str, y: str, x_max: float = 5.0) -> DataFrame:
    t = F.col(x).cast("double") / F.lit(x_max) * 2.0 - 1.0
    return df.select("*", *L.legendre_columns(t, MAX_DEGREE, "p"), F.col(y).cast("double").alias("_y"))


def _poly_names(degree: int) -> list[str]:
    return [f"p{k}" for k in range(1, degree + 1)]


def degree_search(spark: SparkSession, data_dir: str, folds: int = 8):
    """Mean validation MSE per degree 2..10 over contiguous folds; the chosen degree."""
    pts = read_table(spark, data_dir, "curve_points").where(F.col("x_train").isNotNull() & F.col("y_train").isNotNull())
    framed = contiguous_folds(_poly_frame(pts, "x_train", "y_train"), "point_id", folds)
    cols = [*_poly_names(MAX_DEGREE), "_y"]
    per_fold = grouped_moments(framed, "fold", cols)
    total = None
    for m in per_fold.values():
        total = m if total is None else total.merge(m)
    results = []
    for deg in range(2, MAX_DEGREE + 1):
        names = _poly_names(deg)
        errs = []
        for f in range(folds):
            part = per_fold[str(f)]
            fit = L.ols_from_moments(total.remove(part), names, "_y")
            errs.append(L.sse_from_moments(part, fit, "_y") / part.n)
        results.append((deg, float(np.mean(errs))))
    best = min(results, key=lambda r: (r[1], r[0]))[0]
    return results, best, total


def polynomial_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    results, best, _ = degree_search(spark, data_dir)
    return spark.createDataFrame(
        [(d, e, d == best) for d, e in results], "degree int, cv_mse double, chosen boolean"
    )


def curve_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test errors of a straight line and of the degree chosen by 8-fold search."""
    results, best, total = degree_search(spark, data_dir)
    pts = read_table(spark, data_dir, "curve_points")
    line_m = column_moments(pts, ["x_train", "y_train"])
    line = L.ols_from_moments(line_m, ["x_train"], "y_train")
    poly = L.ols_from_moments(total, _poly_names(best), "_y")
    test = _poly_frame(pts.where(F.col("x_test").isNotNull() & F.col("y_test").isNotNull()), "x_test", "y_test")
    lin_pred = F.lit(line.intercept) + F.col("x_test") * F.lit(float(line.coef[0]))
    a = score_regression(test, "y_test", lin_pred).select(F.lit("linear").alias("model"), F.lit(1).alias("degree"), "*")
    b = score_regression(test, "y_test", poly.predict()).select(F.lit("polynomial").alias("model"), F.lit(best).alias("degree"), "*")
    return a.unionByName(b).select("model", "degree", "mse", "rmse", "mae", "r2")


# --- housing survey: ridge, lasso and their path --------------------------------------------------


def housing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_survey_lines(read_table(spark, data_dir, "housing_lines").dropDuplicates(["file_id", "line_no"]))


def housing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all survey files at once and write the records as a typed table."""
    out = shared_dir(spark, "housing")
    housing_records(spark, data_dir).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _housing_complete(spark, data_dir):
    return housing_records(spark, data_dir).na.drop()


def ridge_fit(spark: SparkSession, data_dir: str, alpha: float = 1.0) -> DataFrame:
    m = column_moments(_housing_complete(spark, data_dir), HOUSING_FIELDS)
    fit = L.ridge_from_moments(m, HOUSING_FEATURES, HOUSING_TARGET, alpha)
    return spark.createDataFrame(fit.terms(), "term string, coefficient double")


def lasso_fit(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    m = column_moments(_housing_complete(spark, data_dir), HOUSING_FIELDS)
    fit = L.lasso_from_moments(m, HOUSING_FEATURES, HOUSING_TARGET, alpha)
    scale = max(1.0, float(np.max(np.abs(fit.coef))))
    rows = [(t, c, bool(abs(c) <= 1e-8 * scale)) for t, c in fit.terms()]
    return spark.createDataFrame(rows, "term string, coefficient double, is_zero boolean")


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MSE of ridge and lasso over a penalty grid from one moments pass per split."""
    recs = _housing_complete(spark, data_dir).withColumn(
        "is_train", hash_bucket(F.col("file_id") * 100000 + F.col("record_no")) < 80
    )
    per = grouped_moments(recs, "is_train", HOUSING_FIELDS)
    train, val = per["true"], per["false"]
    sd = np.sqrt(np.diag(train.m2) / train.n)
    sd = np.where(sd > 0, sd, 1.0)
    idx = [HOUSING_FIELDS.index(f) for f in HOUSING_FEATURES]
    scale = np.ones(len(HOUSING_FIELDS))
    scale[idx] = sd[idx]

    def standardized(m):
        # Standardising features by training constants rescales moments linearly.
        shift = np.zeros(len(HOUSING_FIELDS))
        shift[idx] = train.mean[idx]
        return Moments(m.columns, m.n, (m.mean - shift) / scale, m.m2 / np.outer(scale, scale))

    tr, va = standardized(train), standardized(val)
    rows = []
    for model in ("ridge", "lasso"):
        for alpha in (0.001, 0.01, 0.1, 1.0, 10.0, 100.0):
            fit = (L.ridge_from_moments if model == "ridge" else L.lasso_from_moments)(tr, HOUSING_FEATURES, HOUSING_TARGET, alpha)
            mse = L.sse_from_moments(va, fit, HOUSING_TARGET) / va.n
            rows.append([model, alpha, mse, int(np.sum(np.abs(fit.coef) > 1e-8)), False])
    for model in ("ridge", "lasso"):
        cand = [r for r in rows if r[0] == model]
        min(cand, key=lambda r: (r[2], r[1]))[4] = True
    return spark.createDataFrame([tuple(r) for r in rows], "model string, alpha double, val_mse double, n_nonzero int, best boolean")


# --- inflation factors --------------------------------------------------------------------------


def _vif(m, features: list[str]) -> dict[str, tuple[float, float, float]]:
    out = {}
    for f in features:
        others = [o for o in features if o != f]
        fit = L.ols_from_moments(m, others, f)
        sst = L.sst_from_moments(m, f)
        sse = max(L.sse_from_moments(m, fit, f), 0.0)
        tol = sse / sst if sst > 0 else 0.0
        if tol < 1e-12:
            tol = 0.0
        out[f] = (1.0 - tol, tol, float("inf") if tol == 0.0 else 1.0 / tol)
    return out


def vif_table(spark: SparkSession, data_dir: str) -> DataFrame:
    m = column_moments(read_table(spark, data_dir, "tumor_samples"), TUMOR_MEAN_MEASURES)
    v = _vif(m, TUMOR_MEAN_MEASURES)
    return spark.createDataFrame(
        [(f, *v[f]) for f in TUMOR_MEAN_MEASURES], "feature string, r2 double, tolerance_value double, vif double"
    )


def prune_by_vif(m: Moments, features: list[str], limit: float) -> tuple[list[str], dict[str, tuple[int, float]]]:
    """Drop the feature with the highest VIF (ties: the first name) until none exceeds ``limit``.

    Returns the features left, and the order and VIF at which each other one went.
    """
    remaining = list(features)
    dropped: dict[str, tuple[int, float]] = {}
    while len(remaining) > 1:
        v = _vif(m, remaining)
        top = max(v[f][2] for f in remaining)
        worst = min(f for f in remaining if v[f][2] == top)
        if not top > limit:
            break
        dropped[worst] = (len(dropped) + 1, top)
        remaining.remove(worst)
    return remaining, dropped


def vif_prune(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """Which tumour features stay when the highest VIF goes first until none exceeds ``limit``; one data pass."""
    m = column_moments(read_table(spark, data_dir, "tumor_samples"), TUMOR_MEASURES)
    remaining, dropped = prune_by_vif(m, TUMOR_MEASURES, limit)
    final = _vif(m, remaining) if len(remaining) > 1 else {f: (0.0, 1.0, 1.0) for f in remaining}
    rows = [
        (f, f not in dropped, dropped[f][0] if f in dropped else None, dropped[f][1] if f in dropped else final[f][2])
        for f in TUMOR_MEASURES
    ]
    return spark.createDataFrame(rows, "feature string, kept boolean, drop_order int, vif double")


# --- principal components --------------------------------------------------------------------------


def _tumor_pca(spark, data_dir):
    return fit_pca(read_table(spark, data_dir, "tumor_samples"), TUMOR_MEASURES, standardize=True)


def pca_fit(spark: SparkSession, data_dir: str, k: int | float | None = None) -> DataFrame:
    """Components with their loadings and variance shares: all, the first ``k``, or
    for a fraction ``k`` the fewest that hold this share of the variance."""
    fit = _tumor_pca(spark, data_dir)
    kept = len(fit.features) if k is None else fit.n_for_fraction(k) if isinstance(k, float) else k
    return loadings_frame(spark, fit).where(F.col("component") <= kept)


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = _tumor_pca(spark, data_dir)
    df = read_table(spark, data_dir, "tumor_samples")
    return df.select("sample_id", fit.score(0).alias("pc1"), fit.score(1).alias("pc2"))


def pca_reconstruct(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    df = read_table(spark, data_dir, "tumor_samples")
    fit = fit_pca(df, TUMOR_MEAN_MEASURES, standardize=False)
    wide = df.select(
        "sample_id",
        *[F.struct(F.col(f).alias("original"), fit.reconstruct(f, k).alias("reconstructed")).alias(f) for f in TUMOR_MEAN_MEASURES],
    )
    long = wide.select("sample_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f"{f}.original").alias("original"), F.col(f"{f}.reconstructed").alias("reconstructed"))
        for f in TUMOR_MEAN_MEASURES])).alias("r"))
    return long.select("sample_id", "r.feature", "r.original", "r.reconstructed")


def pca_top_loadings(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    from pyspark.sql import Window

    loadings = pca_fit(spark, data_dir).where(F.col("component") <= k)
    w = Window.partitionBy("component").orderBy(F.desc(F.abs("loading")), "feature")
    return loadings.withColumn("position", F.row_number().over(w)).where(F.col("position") <= 4).select(
        "component", "position", "feature", "loading"
    )


def wind_pca_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First principal component of the three wind columns per clean reading."""
    rows = clean_readings(read_table(spark, data_dir, "power_readings")).na.drop(subset=WIND_PARTS)
    rows = rows.select("station_id", "utc_timestamp", *WIND_PARTS).persist()
    fit = pca_from_moments(column_moments(rows, WIND_PARTS), standardize=True)
    return rows.select("station_id", "utc_timestamp", fit.score(0).alias("wind_pca"))


# --- SQL statements --------------------------------------------------------------------------------

HOUSING_SCAN_SQL = f"""
WITH l AS (SELECT DISTINCT file_id, line_no, line FROM housing_lines WHERE line_no > 22),
t AS (SELECT file_id, (line_no - 23) // 2 AS record_no, (line_no - 23) % 2 AS part,
             string_split_regex(trim(replace(line, chr(9), ' ')), ' +') AS tok FROM l),
p AS (SELECT file_id, record_no, max(tok) FILTER (WHERE part = 0) AS a, max(tok) FILTER (WHERE part = 1) AS b
      FROM t GROUP BY ALL HAVING a IS NOT NULL AND b IS NOT NULL)
SELECT file_id, CAST(record_no AS INTEGER) AS record_no,
  {', '.join(f"TRY_CAST(NULLIF(list_concat(a, b)[{i + 1}], 'NA') AS DOUBLE) AS {n}" for i, n in enumerate(HOUSING_FIELDS))}
FROM p
"""
