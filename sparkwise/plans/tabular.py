"""Cleaning, profiling, encoding, scaling and sampling jobs on the record tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame. ``*_SQL`` constants state the same results in plain SQL over the
raw tables, as executable specifications for tests.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.hashing import duckdb_hash_bucket, duckdb_hash_key, hash_bucket, hash_key
from ..operators import sampling as S
from ..operators import stats
from ..operators.clean import fill_with, fit_mean_median, fit_modes, norm_lower, norm_upper, once_per_key
from ..operators.encode import OneHotEncoder, VocabularyTable
from ..operators.impurity import impurity, information_gain
from ..operators.scale import MinMaxScaler, StandardScaler
from ..session import shared_dir
from ..sources.csv_text import ingest_entries
from ..sources.tables import ADMISSION_FEATURES, CATALOGUE_COLUMNS, SCHEMAS, TUMOR_MEASURES, read_table

ADMISSION_NUMERIC = [*ADMISSION_FEATURES, "chance_of_admit"]
BOX_COLUMNS = ["gre_score", "toefl_score", "university_rating", "sop", "lor", "cgpa", "chance_of_admit"]


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# --- cleaning ---------------------------------------------------------------------------------


def impute_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creature height and weight filled with their mean, male share with its median."""
    df = _t(spark, data_dir, "creatures")
    fitted = fit_mean_median(df, ["height_m", "weight_kg"], ["percentage_male"])
    return fill_with(df, fitted).select("creature_id", "height_m", "weight_kg", "percentage_male")


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passenger sex and port filled with the training rows' most frequent value."""
    df = once_per_key(_t(spark, data_dir, "passengers"), "passenger_id").select(
        "passenger_id", (hash_bucket("passenger_id") < 80).alias("is_train"),
        norm_lower("sex").alias("sex"), norm_lower("embarked").alias("embarked"),
    )
    modes = fit_modes(df.where("is_train"), ["sex", "embarked"])
    return fill_with(df, modes)


def catalogue_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published creature catalogue files as one typed table; bad entries go to a table of their own."""
    return ingest_entries(read_table(spark, data_dir, "catalogue_lines"), CATALOGUE_COLUMNS, shared_dir(spark, "catalogue"))


def admissions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant records read with a fixed schema, exact repeats dropped, written as a typed table."""
    raw = spark.read.schema(SCHEMAS["admissions"]).parquet(f"{data_dir}/admissions.parquet")
    out = shared_dir(spark, "admissions")
    raw.dropDuplicates().write.mode("overwrite").parquet(out)
    return spark.read.schema(SCHEMAS["admissions"]).parquet(out)


# --- profiles ---------------------------------------------------------------------------------


def describe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe(_t(spark, data_dir, "admissions"), ADMISSION_NUMERIC)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [stats.null_profile(_t(spark, data_dir, n), n) for n in ("passengers", "creatures", "power_readings")]
    return reduce(DataFrame.unionByName, parts)


LABELLED = [
    ("passengers", "passenger_id", "survived"),
    ("creatures", "creature_id", "is_legendary"),
    ("tumor_samples", "sample_id", "diagnosis"),
    ("images", "image_id", "label"),
]


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        stats.class_balance(once_per_key(_t(spark, data_dir, t).select(k, lab), k), lab, t) for t, k, lab in LABELLED
    ]
    return reduce(DataFrame.unionByName, parts)


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.class_histogram(_t(spark, data_dir, "tumor_samples"), TUMOR_MEASURES, "diagnosis", 40)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.box_stats(_t(spark, data_dir, "admissions"), BOX_COLUMNS).select(
        "column_name", "q1", "median", "q3", "lower_whisker", "upper_whisker", "n_outliers"
    )


def covariance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.covariance_matrix(_t(spark, data_dir, "tumor_samples"), TUMOR_MEASURES)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.pairwise_pearson(_t(spark, data_dir, "admissions"), ADMISSION_NUMERIC)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.spearman_matrix(_t(spark, data_dir, "tumor_samples"), "sample_id", TUMOR_MEASURES)


def select_by_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tumour features whose |r| with the diagnosis is strictly above 0.6, ranked.

    One moments pass over (diagnosis, features) gives every r at once.
    """
    from ..operators.moments import column_moments

    df = _t(spark, data_dir, "tumor_samples")
    corr = stats.correlation_from_moments(column_moments(df, ["diagnosis", *TUMOR_MEASURES]))
    rows = [(f, float(corr[0, i + 1])) for i, f in enumerate(TUMOR_MEASURES) if abs(corr[0, i + 1]) > 0.6]
    rows.sort(key=lambda fr: (-abs(fr[1]), fr[0]))
    return spark.createDataFrame(
        [(f, r, abs(r), i + 1) for i, (f, r) in enumerate(rows)], "feature string, r double, abs_r double, rank int"
    )


def impurity_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers"), "passenger_id").withColumn("embarked", norm_upper("embarked"))
    return impurity(df, ["pclass", "embarked"], "survived")


def information_gain_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers"), "passenger_id").select(
        "survived", "pclass", norm_lower("sex").alias("sex"), norm_upper("embarked").alias("embarked")
    )
    return information_gain(df, ["pclass", "sex", "embarked"], "survived")


# --- encoding and scaling ---------------------------------------------------------------------


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _t(spark, data_dir, "creatures")
    vocabulary = VocabularyTable("type1").fit(df)
    indexed = vocabulary.transform(df.select("creature_id", "type1"), "type_index")
    return vocabulary.decode(indexed, "type_index", "decoded")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers"), "passenger_id").select(
        "passenger_id", norm_lower("sex").alias("sex"), norm_lower("embarked").alias("embarked")
    )
    df = fill_with(df, fit_modes(df, ["sex", "embarked"]))
    return OneHotEncoder(["sex", "embarked"], drop_first=True).fit(df).transform(df)


def _admissions_split(spark, data_dir):
    df = once_per_key(_t(spark, data_dir, "admissions"), "applicant_id")
    return df.withColumn("is_train", hash_bucket("applicant_id") < 80)


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["gre_score", "toefl_score", "cgpa"]
    df = _admissions_split(spark, data_dir)
    scaler = MinMaxScaler(cols).fit(df.where("is_train"))
    return scaler.transform(df).select("applicant_id", "is_train", *cols)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["gre_score", "toefl_score", "sop", "lor", "cgpa"]
    df = _admissions_split(spark, data_dir)
    scaler = StandardScaler(cols).fit(df.where("is_train"))
    return scaler.transform(df).select("applicant_id", "is_train", *cols)


def polynomial_features(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    df = _t(spark, data_dir, "curve_points")
    return df.select("point_id", *[F.pow(F.col("x_train"), F.lit(float(p))).alias(f"x_{p}") for p in range(1, degree + 1)])


# --- splits and samples -----------------------------------------------------------------------


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers").select("passenger_id"), "passenger_id")
    return S.holdout_split(df, "passenger_id")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers").select("passenger_id", "survived"), "passenger_id")
    out = S.stratified_split(df.withColumnRenamed("survived", "class"), "passenger_id", "class")
    return out.select("passenger_id", "class", "split")


def kfold_assign(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    adm = once_per_key(_t(spark, data_dir, "admissions").select("applicant_id"), "applicant_id")
    cre = _t(spark, data_dir, "creatures").select("creature_id", "is_legendary")
    a = S.contiguous_folds(adm, "applicant_id", k).select(
        F.lit("admissions").alias("table_name"), F.col("applicant_id").alias("id"), "fold")
    c = S.stratified_folds(cre, "creature_id", "is_legendary", k).select(
        F.lit("creatures").alias("table_name"), F.col("creature_id").alias("id"), "fold")
    return a.unionByName(c)


def class_ratio_sample(spark: SparkSession, data_dir: str, ratio: float = 0.2) -> DataFrame:
    df = once_per_key(_t(spark, data_dir, "passengers").select("passenger_id", "survived"), "passenger_id")
    return S.class_ratio_sample(df, "passenger_id", "survived", ratio)


def bootstrap_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return S.bootstrap_counts(_t(spark, data_dir, "tumor_samples").select("sample_id"), "sample_id", seed)


def preview_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    from pyspark.sql import Window

    df = _t(spark, data_dir, "creatures").select("creature_id", "name", "type1")
    head = S.first_rows(df, ["creature_id"], n)
    rnd = S.first_rows(df.withColumn("_h", hash_key("creature_id")), ["_h", "creature_id"], n)
    # Both inputs hold n rows, so numbering them in one partition is harmless.
    w1 = Window.partitionBy(F.lit(1)).orderBy("creature_id")
    w2 = Window.partitionBy(F.lit(1)).orderBy("_h", "creature_id")
    return head.select(F.lit("head").alias("kind"), F.row_number().over(w1).alias("position"), "creature_id", "name", "type1").unionByName(
        rnd.select(F.lit("random").alias("kind"), F.row_number().over(w2).alias("position"), "creature_id", "name", "type1"))


# --- SQL statements of the same results -------------------------------------------------------

_PB = duckdb_hash_bucket("passenger_id")
_PK = duckdb_hash_key("passenger_id")
_AB = duckdb_hash_bucket("applicant_id")

IMPUTE_MEAN_MEDIAN_SQL = """
SELECT creature_id, coalesce(height_m, (SELECT avg(height_m) FROM creatures)) AS height_m,
       coalesce(weight_kg, (SELECT avg(weight_kg) FROM creatures)) AS weight_kg,
       coalesce(percentage_male, (SELECT median(percentage_male) FROM creatures)) AS percentage_male
FROM creatures
"""

IMPUTE_MODE_SQL = f"""
WITH p AS (SELECT DISTINCT passenger_id, {_PB} < 80 AS is_train, lower(trim(sex)) AS sex,
                  lower(trim(embarked)) AS embarked FROM passengers),
ms AS (SELECT sex FROM p WHERE is_train AND sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
me AS (SELECT embarked FROM p WHERE is_train AND embarked IS NOT NULL GROUP BY embarked
       ORDER BY count(*) DESC, embarked LIMIT 1)
SELECT passenger_id, is_train, coalesce(p.sex, (SELECT sex FROM ms)) AS sex,
       coalesce(p.embarked, (SELECT embarked FROM me)) AS embarked FROM p
"""

ADMISSIONS_LOAD_SQL = "SELECT DISTINCT * FROM admissions"

DESCRIBE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM admissions"""
    for c in ADMISSION_NUMERIC
)


def _null_sql(table: str) -> str:
    return "\nUNION ALL\n".join(
        f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows,
       count(*) FILTER (WHERE {c} IS NULL) AS n_null,
       count(*) FILTER (WHERE {c} IS NULL) / count(*) AS null_share FROM {table}"""
        for c in SCHEMAS[table].fieldNames()
    )


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_sql(t) for t in ("passengers", "creatures", "power_readings"))

CLASS_BALANCE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, label, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, label) AS INTEGER) AS rank
FROM (SELECT {lab} AS label, count(*) AS n FROM (SELECT DISTINCT {k}, {lab} FROM {t})
      WHERE {lab} IS NOT NULL GROUP BY 1)"""
    for t, k, lab in LABELLED
)

CLASS_HISTOGRAM_SQL = f"""
WITH long AS (UNPIVOT (SELECT diagnosis, {', '.join(TUMOR_MEASURES)} FROM tumor_samples)
              ON {', '.join(TUMOR_MEASURES)} INTO NAME feature VALUE x),
rng AS (SELECT feature, diagnosis, min(x) AS lo, max(x) AS hi FROM long GROUP BY ALL),
binned AS (SELECT l.feature, l.diagnosis,
             CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / ((hi - lo) / 40.0)) AS INTEGER) + 1, 40) END AS bin
           FROM long l JOIN rng USING (feature, diagnosis)),
cnt AS (SELECT feature, diagnosis, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT feature, diagnosis, lo, hi, CAST(b AS INTEGER) AS bin FROM rng, range(1, 41) t(b))
SELECT g.feature, g.diagnosis, g.bin, lo + (g.bin - 1) * ((hi - lo) / 40.0) AS bin_lo,
       lo + g.bin * ((hi - lo) / 40.0) AS bin_hi, coalesce(n, 0) AS n
FROM grid g LEFT JOIN cnt USING (feature, diagnosis, bin)
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, med AS median, q3,
       (SELECT CAST(min({c}) AS DOUBLE) FROM admissions WHERE {c} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       (SELECT CAST(max({c}) AS DOUBLE) FROM admissions WHERE {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       (SELECT count(*) FROM admissions WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med, quantile_cont({c}, 0.75) AS q3
      FROM admissions)"""
    for c in BOX_COLUMNS
)

_TUMOR_LONG = f"""long AS (UNPIVOT (SELECT sample_id, {', '.join(TUMOR_MEASURES)} FROM tumor_samples)
                ON {', '.join(TUMOR_MEASURES)} INTO NAME feature VALUE v)"""

COVARIANCE_MATRIX_SQL = f"""
WITH {_TUMOR_LONG}
SELECT a.feature AS row_feature, b.feature AS col_feature, covar_samp(a.v, b.v) AS value
FROM long a JOIN long b USING (sample_id) GROUP BY ALL
"""

PEARSON_MATRIX_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS row_feature, '{b}' AS col_feature,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN stddev_samp({a}) FILTER (WHERE {b} IS NOT NULL) = 0
              OR stddev_samp({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL ELSE corr({a}, {b}) END AS r
FROM admissions"""
    for a in ADMISSION_NUMERIC for b in ADMISSION_NUMERIC
)

_RANKS = ", ".join(f"rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2.0 AS {c}" for c in TUMOR_MEASURES)
SPEARMAN_MATRIX_SQL = f"""
WITH r AS MATERIALIZED (SELECT sample_id, {_RANKS} FROM tumor_samples),
long AS (UNPIVOT r ON {', '.join(TUMOR_MEASURES)} INTO NAME feature VALUE v)
SELECT a.feature AS row_feature, b.feature AS col_feature, corr(a.v, b.v) AS rho
FROM long a JOIN long b USING (sample_id) GROUP BY ALL
"""

SELECT_BY_CORRELATION_SQL = f"""
SELECT feature, r, abs_r, CAST(row_number() OVER (ORDER BY abs_r DESC, feature) AS INTEGER) AS rank FROM (
  SELECT feature, r, abs(r) AS abs_r FROM (
    {' UNION ALL '.join(f"SELECT '{c}' AS feature, corr(diagnosis, {c}) AS r FROM tumor_samples" for c in TUMOR_MEASURES)}
  ) WHERE abs(r) > 0.6)
"""

IMPURITY_BY_GROUP_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, pclass, upper(trim(embarked)) AS embarked, survived FROM passengers),
c AS (SELECT pclass, embarked, survived, count(*) AS c FROM p GROUP BY ALL)
SELECT pclass, embarked, sum(c) AS n, 1 - sum(c * c) / (sum(c) * sum(c)) AS gini,
       log2(sum(c)) - sum(c * log2(c)) / sum(c) AS entropy
FROM c GROUP BY pclass, embarked
"""

INFORMATION_GAIN_SPLITS_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, survived, CAST(pclass AS VARCHAR) AS pclass, lower(trim(sex)) AS sex,
                  upper(trim(embarked)) AS embarked FROM passengers),
long AS (SELECT 'pclass' AS feature, pclass AS branch, survived FROM p UNION ALL
         SELECT 'sex', sex, survived FROM p UNION ALL SELECT 'embarked', embarked, survived FROM p),
bc AS (SELECT feature, branch, survived, count(*) AS c FROM long GROUP BY ALL),
be AS (SELECT feature, branch, sum(c) AS n, log2(sum(c)) - sum(c * log2(c)) / sum(c) AS h FROM bc GROUP BY ALL),
pc AS (SELECT survived, count(*) AS c FROM p GROUP BY ALL),
pe AS (SELECT log2(sum(c)) - sum(c * log2(c)) / sum(c) AS h FROM pc)
SELECT feature, CAST(count(*) AS INTEGER) AS n_branches, (SELECT h FROM pe) - sum(n * h) / sum(n) AS gain,
       CAST(row_number() OVER (ORDER BY (SELECT h FROM pe) - sum(n * h) / sum(n) DESC, feature) AS INTEGER) AS rank
FROM be GROUP BY feature
"""

ORDINAL_ENCODE_SQL = """
WITH v AS (SELECT type1, CAST(row_number() OVER (ORDER BY type1) - 1 AS INTEGER) AS type_index
           FROM (SELECT DISTINCT type1 FROM creatures))
SELECT creature_id, c.type1, type_index, v.type1 AS decoded FROM creatures c JOIN v USING (type1)
"""

ONE_HOT_ENCODE_SQL = """
WITH p AS (SELECT DISTINCT passenger_id, lower(trim(sex)) AS sex, lower(trim(embarked)) AS embarked FROM passengers),
ms AS (SELECT sex FROM p WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1),
me AS (SELECT embarked FROM p WHERE embarked IS NOT NULL GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1),
f AS (SELECT passenger_id, coalesce(sex, (SELECT sex FROM ms)) AS sex,
             coalesce(embarked, (SELECT embarked FROM me)) AS embarked FROM p)
SELECT passenger_id, CAST(sex = 'male' AS INTEGER) AS sex_male, CAST(embarked = 'q' AS INTEGER) AS embarked_q,
       CAST(embarked = 's' AS INTEGER) AS embarked_s FROM f
"""

MINMAX_SCALE_SQL = f"""
WITH a AS (SELECT DISTINCT *, {_AB} < 80 AS is_train FROM admissions),
s AS (SELECT min(gre_score) g0, max(gre_score) g1, min(toefl_score) t0, max(toefl_score) t1, min(cgpa) c0,
             max(cgpa) c1 FROM a WHERE is_train)
SELECT applicant_id, is_train,
  CASE WHEN g1 = g0 THEN 0.0 ELSE (gre_score - g0) / CAST(g1 - g0 AS DOUBLE) END AS gre_score,
  CASE WHEN t1 = t0 THEN 0.0 ELSE (toefl_score - t0) / CAST(t1 - t0 AS DOUBLE) END AS toefl_score,
  CASE WHEN c1 = c0 THEN 0.0 ELSE (cgpa - c0) / (c1 - c0) END AS cgpa
FROM a, s
"""

_SC = ["gre_score", "toefl_score", "sop", "lor", "cgpa"]
STANDARD_SCALE_SQL = f"""
WITH a AS (SELECT DISTINCT *, {_AB} < 80 AS is_train FROM admissions),
s AS (SELECT {', '.join(f'avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}' for c in _SC)}
      FROM a WHERE is_train)
SELECT applicant_id, is_train, {', '.join(f'({c} - m_{c}) / s_{c} AS {c}' for c in _SC)} FROM a, s
"""

POLYNOMIAL_FEATURES_SQL = "SELECT point_id, x_train AS x_1, pow(x_train, 2) AS x_2, pow(x_train, 3) AS x_3 FROM curve_points"

HOLDOUT_SPLIT_SQL = f"""
SELECT passenger_id, bucket, CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split
FROM (SELECT DISTINCT passenger_id, {_PB} AS bucket FROM passengers)
"""

STRATIFIED_SPLIT_SQL = f"""
SELECT passenger_id, class,
  CASE WHEN pos <= floor(0.7 * n) THEN 'train' WHEN pos <= floor(0.7 * n) + floor(0.15 * n) THEN 'validation'
       ELSE 'test' END AS split
FROM (SELECT passenger_id, survived AS class,
             row_number() OVER (PARTITION BY survived ORDER BY {_PK}, passenger_id) AS pos,
             count(*) OVER (PARTITION BY survived) AS n
      FROM (SELECT DISTINCT passenger_id, survived FROM passengers))
"""

KFOLD_ASSIGN_SQL = """
WITH a AS (SELECT applicant_id, row_number() OVER (ORDER BY applicant_id) - 1 AS p, count(*) OVER () AS n
           FROM (SELECT DISTINCT applicant_id FROM admissions)),
b AS (SELECT applicant_id, p, n // 8 AS q, n % 8 AS r FROM a)
SELECT 'admissions' AS table_name, applicant_id AS id,
       CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INTEGER) AS fold FROM b
UNION ALL
SELECT 'creatures', creature_id,
       CAST((row_number() OVER (PARTITION BY is_legendary ORDER BY creature_id) - 1) % 8 AS INTEGER) FROM creatures
"""

CLASS_RATIO_SAMPLE_SQL = f"""
WITH p AS (SELECT DISTINCT passenger_id, survived FROM passengers),
n0 AS (SELECT count(*) AS n0 FROM p WHERE survived = 0)
SELECT passenger_id, survived FROM p WHERE survived = 0
UNION ALL
SELECT passenger_id, survived FROM (
  SELECT passenger_id, survived, row_number() OVER (ORDER BY {_PK}, passenger_id) AS pos FROM p WHERE survived = 1)
WHERE pos <= (SELECT CAST(floor(n0 * 0.2) AS BIGINT) FROM n0)
"""

PREVIEW_SAMPLE_SQL = f"""
SELECT 'head' AS kind, CAST(row_number() OVER (ORDER BY creature_id) AS INTEGER) AS position, creature_id, name, type1
FROM (SELECT * FROM creatures ORDER BY creature_id LIMIT 5)
UNION ALL
SELECT 'random', CAST(row_number() OVER (ORDER BY h, creature_id) AS INTEGER), creature_id, name, type1
FROM (SELECT *, {duckdb_hash_key('creature_id')} AS h FROM creatures ORDER BY h, creature_id LIMIT 5)
"""
