"""Feature maps against exact kernels, and kernel classifiers against a linear one."""

import numpy as np
from pyspark.sql import functions as F
from sparkwise.operators.arrays import random_tensor_sketch
from sparkwise.plans import models


def test_sketched_products_match_the_polynomial_kernel():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(60, 20))
    for degree in (1, 2, 3):
        exact = (0.05 * x @ x.T + 1) ** degree
        size = np.sqrt(np.outer(np.diag(exact), np.diag(exact)))
        sketches = [z @ z.T for seed in range(40) for z in [random_tensor_sketch(20, 1024, degree, 0.05, seed)(x)]]
        errors = np.array([(s - exact) / size for s in sketches])
        assert np.sqrt((errors**2).mean()) < np.sqrt(2**degree / 1024) and np.abs(errors.mean(0)).max() < 0.05


def test_kernels_separate_what_a_line_cannot(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-1, 1, size=(400, 2))
    rows = [(n, "train" if n % 4 else "test", int(a * b > 0), [float(a), float(b)]) for n, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "image_id long, split string, label int, pixels array<double>").repartition(2)
    right = lambda found: found.agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).first()[0]
    curved = models._one_vs_rest(models.map_matrix(df, "pixels", "z", random_tensor_sketch(2, 64, 2, 4.0, 3)))
    assert right(curved) > 0.9 > 0.75 > right(models._one_vs_rest(df.withColumn("z", F.col("pixels"))))


def test_kernel_classifiers_know_digits(spark, sf01):
    found = models.kernel_svm(spark, sf01).groupBy("kernel").agg(F.avg((F.col("label") == F.col("predicted")).cast("double"))).collect()
    assert len(found) == 2 and all(accuracy > 0.4 for _, accuracy in found), found
