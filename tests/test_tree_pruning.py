"""The pruning path of a large tree."""

import numpy as np
import pandas as pd
import pytest

from sparkwise.functions.hashing import hash_bucket
from sparkwise.plans import models
from sparkwise.sources.tables import TUMOR_MEASURES


def test_a_tree_with_hundreds_of_leaves_is_pruned_to_its_root(spark, tmp_path):
    rng = np.random.default_rng(0)
    rows = pd.DataFrame(rng.random((6000, 30)), columns=TUMOR_MEASURES)
    rows.insert(0, "sample_id", range(6000))
    rows.insert(1, "diagnosis", ((rows["radius_mean"] > 0.4) ^ (rng.random(6000) < 0.3)).astype("int32"))
    rows.to_parquet(tmp_path / "tumor_samples.parquet")
    path = models.tree_pruning(spark, str(tmp_path)).toPandas()
    assert path["n_leaves"].iloc[0] > 200 and path["n_leaves"].is_monotonic_decreasing and path["ccp_alpha"].is_monotonic_increasing
    split = spark.createDataFrame(rows[["sample_id", "diagnosis"]]).withColumn("is_train", hash_bucket("sample_id") < 67).toPandas()
    train, test = split[split["is_train"]]["diagnosis"], split[~split["is_train"]]["diagnosis"]
    assert path["n_leaves"].iloc[-1] == 1
    assert path["test_accuracy"].iloc[-1] == pytest.approx((test == train.mode()[0]).mean())
    full = models.tree_classifier(spark, str(tmp_path), max_depth=10).toPandas()
    assert path["test_accuracy"].iloc[0] == pytest.approx((full["predicted"] == full["diagnosis"]).mean())
