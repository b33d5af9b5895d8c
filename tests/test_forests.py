"""Bagged trees and random forests give the same votes wherever their nodes are split."""

import numpy as np
from pyspark.sql import functions as F

from sparkwise.operators.forests import forest_votes
from sparkwise.plans import models


def _rows(spark, first, x, labels):
    return spark.createDataFrame([(first + i, int(y), [int(v) for v in row]) for i, (row, y) in enumerate(zip(x, labels))], "id long, label int, x array<int>")


def test_votes_do_not_depend_on_the_rows_per_task(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 9, (400, 6))
    x[300:] = x[0]  # equal rows with different labels can't be told apart
    labels = (x[:, 0] + x[:, 1] > 8) + rng.integers(0, 2, 400) * (np.arange(400) % 5 == 0)
    train, test = _rows(spark, 0, x[:350], labels[:350]), _rows(spark, 1000, x[150:], labels[150:])
    for tried in (None, 2):
        whole = sorted(forest_votes(train, test, 7, tried).collect())
        parts = sorted(forest_votes(train.repartition(5), test, 7, tried, rows_per_task=40).collect())
        assert whole == parts and len(whole) == 250


def test_trees_are_grown_until_they_separate_all_classes(spark):
    # Alternating labels: a tree is right about each row only if it has a leaf for it.
    x, labels = np.repeat(np.arange(60), 8)[:, None], np.repeat(np.arange(60) % 2, 8)
    votes = forest_votes(_rows(spark, 0, x, labels), _rows(spark, 1000, x, labels), 15).collect()
    assert all(r["predicted"] == r["label"] and r["votes"] >= 14 for r in votes)


def test_bagged_trees_tell_digits_apart(spark, sf01):
    votes = models.bagged_trees(spark, sf01)
    assert votes.columns == ["image_id", "label", "predicted", "votes"]
    assert votes.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0] >= 0.25


def test_random_forest_classifies_every_test_image_once(spark, sf01):
    votes = models.random_forest(spark, sf01)
    assert votes.columns == ["image_id", "label", "predicted"]
    n, images, accuracy = votes.agg(F.count(F.lit(1)), F.countDistinct("image_id"), F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()
    assert n == images > 0 and accuracy >= 0.25
