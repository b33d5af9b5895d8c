"""Evaluation jobs over logged model predictions.

Predictions arrive with repeats; each ``prediction_id`` is used once. Rows
with no known ``actual`` are left out of the metrics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.hashing import duckdb_hash_bucket, hash_bucket
from ..operators import evaluation as E
from ..operators.clean import once_per_key
from ..operators.joins import broadcast_if_small
from ..session import shared_dir
from ..sources.tables import read_table

MODEL = ["task", "model_name", "run"]
BINARY_TASKS = ["survival", "legendary"]
THRESHOLDS = [round(0.1 * i, 1) for i in range(1, 10)]


def _predictions(spark, data_dir, known_actual: bool = True) -> DataFrame:
    df = once_per_key(read_table(spark, data_dir, "predictions"), "prediction_id")
    return df.where(F.col("actual").isNotNull()) if known_actual else df


def n_classes(task: F.Column) -> F.Column:
    """Number of classes of a task: ten digits, otherwise binary."""
    return F.when(task == "digit", F.lit(10)).otherwise(F.lit(2))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _predictions(spark, data_dir).where(F.col("task").isin(BINARY_TASKS))
    return E.binary_scores(df, MODEL, weight="sample_weight")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.confusion_counts(_predictions(spark, data_dir), MODEL, n_classes(F.col("task")))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    conf = E.confusion_counts(_predictions(spark, data_dir), MODEL, n_classes(F.col("task")))
    return E.class_report(conf, MODEL)


def classwise_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.classwise_accuracy(_predictions(spark, data_dir), MODEL)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _predictions(spark, data_dir).where(F.col("task").isin(BINARY_TASKS))
    return E.threshold_sweep(df, MODEL, F.element_at("scores", 2), THRESHOLDS)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.log_loss(_predictions(spark, data_dir), MODEL)


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking quality and calibration of every logged model's class probabilities."""
    return E.score_quality(_predictions(spark, data_dir), MODEL)


def _latest_run(df: DataFrame) -> DataFrame:
    """Rows of each (task, model_name)'s highest run (the run table is model-sized)."""
    runs = df.groupBy("task", "model_name").agg(F.max("run").alias("run"))
    return df.join(broadcast_if_small(runs), ["task", "model_name", "run"], "left_semi")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    acc = _latest_run(_predictions(spark, data_dir)).groupBy("task", "model_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy")
    )
    # One row per model: these windows span a handful of rows per task.
    lowest = F.min("accuracy").over(Window.partitionBy("task"))
    rank = F.row_number().over(Window.partitionBy("task").orderBy(F.desc("accuracy"), "model_name"))
    return acc.select(
        "task", "model_name", "n", "accuracy", (F.col("accuracy") - lowest).alias("gain"),
        F.when(lowest != 0, (F.col("accuracy") - lowest) / lowest).alias("relative_gain"), rank.alias("rank"),
    )


def _latest_outputs(spark, data_dir) -> DataFrame:
    """Each model's last output for every example: highest run, then highest prediction id."""
    return _predictions(spark, data_dir, known_actual=False).groupBy("task", "model_name", "example_id").agg(
        F.max_by(F.struct("predicted", "actual", "scores"), F.struct("run", "prediction_id")).alias("r")
    ).select("task", "model_name", "example_id", "r.predicted", "r.actual", "r.scores")


def ensemble_vote(spark: SparkSession, data_dir: str, soft: bool = False) -> DataFrame:
    """Majority vote of every model of a task on each example.

    A ``soft`` vote takes the class with the highest mean score instead, and
    returns that mean in ``score`` in place of the number of votes.
    """
    latest = _latest_outputs(spark, data_dir)
    if soft:
        return E.soft_vote(latest, ["task", "example_id"])
    votes = E.majority_vote(latest, ["task", "example_id"])
    actual = latest.groupBy("task", "example_id").agg(F.max("actual").alias("actual"))
    return votes.join(actual, ["task", "example_id"]).select("task", "example_id", "n_models", "votes", "voted", "actual")


def voting_study(spark: SparkSession, data_dir: str, weigh_share: int = 50) -> DataFrame:
    """Hard, soft and weighted votes of a task's models beside its best single model.

    ``weigh_share`` percent of the examples give each model its weight, the
    accuracy there; the votes are compared on the others. The examples and the
    weights are written as tables.
    """
    root = shared_dir(spark, "voting")
    # One list entry per model of the task.
    _latest_outputs(spark, data_dir).groupBy("task", "example_id").agg(
        F.min("actual").alias("actual"), F.collect_list(F.struct("model_name", "predicted", "scores")).alias("outputs")
    ).where(F.col("actual").isNotNull()).withColumn("weighs", hash_bucket("example_id") < weigh_share).write.parquet(f"{root}/examples")
    examples = spark.read.parquet(f"{root}/examples")
    E.model_weights(examples).write.parquet(f"{root}/weights")
    weights = spark.read.parquet(f"{root}/weights")
    return E.compare_votes(examples.where(~F.col("weighs")), weights)


# --- SQL statements ------------------------------------------------------------------------------

_P = "(SELECT DISTINCT * FROM predictions WHERE actual IS NOT NULL)"
_K = "CASE WHEN task = 'digit' THEN 10 ELSE 2 END"

BINARY_METRICS_SQL = f"""
SELECT task, model_name, run, n, accuracy, weighted_accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM (SELECT task, model_name, run, count(*) AS n, avg(CAST(actual = predicted AS DOUBLE)) AS accuracy,
        sum(coalesce(sample_weight, 1.0) * CAST(actual = predicted AS INTEGER)) / sum(coalesce(sample_weight, 1.0)) AS weighted_accuracy,
        CASE WHEN count(*) FILTER (WHERE predicted = 1) = 0 THEN 0.0 ELSE
          count(*) FILTER (WHERE predicted = 1 AND actual = 1) / count(*) FILTER (WHERE predicted = 1) END AS precision,
        CASE WHEN count(*) FILTER (WHERE actual = 1) = 0 THEN 0.0 ELSE
          count(*) FILTER (WHERE predicted = 1 AND actual = 1) / count(*) FILTER (WHERE actual = 1) END AS recall
      FROM {_P} WHERE task IN ('survival', 'legendary') GROUP BY ALL)
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS {_P},
m AS (SELECT DISTINCT task, model_name, run, {_K} AS k FROM p),
g AS (SELECT task, model_name, run, CAST(a AS INTEGER) AS actual, CAST(b AS INTEGER) AS predicted
      FROM m, range(0, 10) ra(a), range(0, 10) rb(b) WHERE a < k AND b < k),
c AS (SELECT task, model_name, run, actual, predicted, count(*) AS n FROM p GROUP BY ALL)
SELECT task, model_name, run, actual, predicted, coalesce(n, 0) AS n
FROM g LEFT JOIN c USING (task, model_name, run, actual, predicted)
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
pc AS (SELECT task, model_name, run, actual AS cls, sum(n) FILTER (WHERE predicted = actual) AS tp, sum(n) AS support
       FROM cm GROUP BY ALL),
pp AS (SELECT task, model_name, run, predicted AS cls, sum(n) AS pp FROM cm GROUP BY ALL),
s AS (SELECT task, model_name, run, cls, support,
             CASE WHEN pp = 0 THEN 0.0 ELSE tp / pp END AS precision,
             CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall
      FROM pc JOIN pp USING (task, model_name, run, cls)),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM s)
SELECT task, model_name, run, CAST(cls AS VARCHAR) AS class_name, precision, recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL
SELECT task, model_name, run, 'macro avg', avg(precision), avg(recall), avg(f1), CAST(sum(support) AS BIGINT) FROM f GROUP BY ALL
UNION ALL
SELECT task, model_name, run, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1 * support) / sum(support), CAST(sum(support) AS BIGINT) FROM f GROUP BY ALL
"""

CLASSWISE_ACCURACY_SQL = f"""
SELECT task, model_name, run, actual, count(*) AS total, count(*) FILTER (WHERE actual = predicted) AS correct,
       count(*) FILTER (WHERE actual = predicted) / count(*) AS accuracy
FROM {_P} GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = f"""
WITH e AS (SELECT task, model_name, run, actual, t.threshold, CAST(scores[2] > t.threshold AS INTEGER) AS predicted
           FROM {_P} p, (SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS threshold) t
           WHERE task IN ('survival', 'legendary')),
s AS (SELECT task, model_name, run, threshold, avg(CAST(actual = predicted AS DOUBLE)) AS accuracy,
        CASE WHEN count(*) FILTER (WHERE predicted = 1) = 0 THEN 0.0 ELSE
          count(*) FILTER (WHERE predicted = 1 AND actual = 1) / count(*) FILTER (WHERE predicted = 1) END AS precision,
        CASE WHEN count(*) FILTER (WHERE actual = 1) = 0 THEN 0.0 ELSE
          count(*) FILTER (WHERE predicted = 1 AND actual = 1) / count(*) FILTER (WHERE actual = 1) END AS recall
      FROM e GROUP BY ALL)
SELECT task, model_name, run, threshold, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       row_number() OVER (PARTITION BY task, model_name, run ORDER BY precision DESC, threshold) = 1 AS best_precision
FROM s
"""

LOG_LOSS_SQL = f"""
SELECT task, model_name, run, count(*) AS n, avg(-ln(least(greatest(scores[actual + 1], 1e-15), 1.0))) AS mean_loss,
       avg(CAST(list_position(scores, list_max(scores)) - 1 = actual AS DOUBLE)) AS argmax_accuracy
FROM {_P} GROUP BY ALL
"""

MODEL_COMPARISON_SQL = f"""
WITH p AS {_P},
l AS (SELECT * FROM p WHERE (task, model_name, run) IN (SELECT task, model_name, max(run) FROM p GROUP BY ALL)),
a AS (SELECT task, model_name, count(*) AS n, avg(CAST(actual = predicted AS DOUBLE)) AS accuracy FROM l GROUP BY ALL)
SELECT task, model_name, n, accuracy, accuracy - min(accuracy) OVER (PARTITION BY task) AS gain,
       CASE WHEN min(accuracy) OVER (PARTITION BY task) = 0 THEN NULL
            ELSE (accuracy - min(accuracy) OVER (PARTITION BY task)) / min(accuracy) OVER (PARTITION BY task) END AS relative_gain,
       CAST(row_number() OVER (PARTITION BY task ORDER BY accuracy DESC, model_name) AS INTEGER) AS rank
FROM a
"""

ENSEMBLE_VOTE_SQL = """
WITH p AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task, model_name, example_id
                                                 ORDER BY run DESC, prediction_id DESC) AS rn FROM p) WHERE rn = 1),
v AS (SELECT task, example_id, predicted, count(*) AS v FROM l GROUP BY ALL),
w AS (SELECT task, example_id, predicted, v, sum(v) OVER (PARTITION BY task, example_id) AS n_models,
             row_number() OVER (PARTITION BY task, example_id ORDER BY v DESC, predicted) AS rk FROM v),
a AS (SELECT task, example_id, max(actual) AS actual FROM l GROUP BY ALL)
SELECT task, example_id, CAST(n_models AS INTEGER) AS n_models, CAST(v AS INTEGER) AS votes, predicted AS voted, actual
FROM w JOIN a USING (task, example_id) WHERE rk = 1
"""

VOTING_STUDY_SQL = f"""
WITH l AS (SELECT * FROM (SELECT DISTINCT * FROM predictions)
           QUALIFY row_number() OVER (PARTITION BY task, model_name, example_id ORDER BY run DESC, prediction_id DESC) = 1),
e AS (SELECT task, example_id, min(actual) AS truth, {duckdb_hash_bucket('example_id')} < 50 AS weighs FROM l GROUP BY ALL
      HAVING truth IS NOT NULL),
o AS (SELECT l.*, truth, weighs FROM l JOIN e USING (task, example_id)),
w AS (SELECT task, model_name, coalesce(avg(CAST(predicted = truth AS DOUBLE)) FILTER (WHERE weighs), 0) AS weight FROM o GROUP BY ALL),
b AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY task ORDER BY weight DESC, model_name) = 1),
t AS (SELECT o.*, weight FROM o JOIN w USING (task, model_name) WHERE NOT weighs),
hard AS (SELECT task, example_id, truth, predicted AS voted FROM (SELECT task, example_id, truth, predicted, count(*) AS v FROM t GROUP BY ALL)
         QUALIFY row_number() OVER (PARTITION BY task, example_id ORDER BY v DESC, predicted) = 1),
s AS (SELECT task, example_id, truth, c, avg(score) AS soft, sum(score * weight) / greatest(sum(weight), 1e-300) AS weighted
      FROM (SELECT task, example_id, truth, weight, unnest(scores) AS score, generate_subscripts(scores, 1) - 1 AS c FROM t) GROUP BY ALL),
m AS (SELECT *, max(soft) OVER p AS top_soft, max(weighted) OVER p AS top_weighted FROM s WINDOW p AS (PARTITION BY task, example_id)),
v AS (SELECT task, 'hard' AS method, truth, voted FROM hard
      UNION ALL SELECT task, 'soft', truth, min(c) FROM m WHERE soft >= top_soft - 1e-9 GROUP BY task, example_id, truth
      UNION ALL SELECT task, 'weighted', truth, min(c) FROM m WHERE weighted >= top_weighted - 1e-9 GROUP BY task, example_id, truth
      UNION ALL SELECT e.task, 'single', truth, predicted FROM e JOIN b USING (task)
                LEFT JOIN l ON l.task = e.task AND l.example_id = e.example_id AND l.model_name = b.model_name WHERE NOT weighs)
SELECT task, method, count(*) AS n, count(*) FILTER (WHERE voted = truth) AS n_correct, n_correct / n AS accuracy FROM v GROUP BY task, method
"""

SCORE_QUALITY_SQL = """
WITH p AS (SELECT DISTINCT ON (prediction_id) * FROM predictions),
s AS (
  SELECT task, model_name, run, (c - 1)::INT AS class, scores[c] AS score, (actual = c - 1)::INT AS hit
  FROM p, LATERAL (SELECT unnest(range(1, len(scores) + 1)) AS c) WHERE actual IS NOT NULL AND scores[c] IS NOT NULL
),
r AS (
  SELECT *, sum(hit) OVER higher AS hits, count(*) OVER higher AS seen, sum(hit) OVER same AS equal_hits
  FROM s WINDOW
    higher AS (PARTITION BY task, model_name, run, class ORDER BY score DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    same AS (PARTITION BY task, model_name, run, class, score)
),
b AS (
  SELECT task, model_name, run, class, abs(avg(score) - avg(hit)) * count(*) AS gap
  FROM s GROUP BY task, model_name, run, class, greatest(0, least(9, floor(score * 10)))
),
g AS (SELECT task, model_name, run, class, sum(gap) AS gap FROM b GROUP BY ALL)
SELECT task, model_name, run, class, count(*)::BIGINT AS n, sum(hit)::BIGINT AS n_positive,
  CASE WHEN sum(hit) > 0 AND sum(hit) < count(*)
    THEN sum((1 - hit) * (hits - equal_hits / 2.0))::DOUBLE / (sum(hit) * (count(*) - sum(hit))) END AS auc,
  CASE WHEN sum(hit) > 0 THEN sum(hit * hits / seen::DOUBLE) / sum(hit) END AS average_precision,
  avg((score - hit) ** 2) AS brier, any_value(gap) / count(*) AS calibration_error
FROM r JOIN g USING (task, model_name, run, class) GROUP BY task, model_name, run, class
"""
