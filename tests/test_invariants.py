"""Laws the jobs must keep: complete splits, exact counts, partition independence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.operators.sampling import bootstrap_counts, contiguous_folds, stratified_split
from sparkwise.plans import models, regression, tabular
from sparkwise.session import shared_dir
from sparkwise.sources.survey_text import parse_survey_lines, read_survey_files


def test_stratified_split_counts(spark, sf01):
    out = tabular.stratified_split(spark, sf01).groupBy("class", "split").count().collect()
    per = {}
    for r in out:
        per.setdefault(r["class"], {})[r["split"]] = r["count"]
    for counts in per.values():
        n = sum(counts.values())
        assert counts["train"] == 70 * n // 100
        assert counts["validation"] == 15 * n // 100


def test_splits_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("pid"), (F.col("id") % 3).cast("int").alias("c"))
    a = {r[0]: r[1] for r in stratified_split(df.repartition(1), "pid", "c").select("pid", "split").collect()}
    b = {r[0]: r[1] for r in stratified_split(df.repartition(13), "pid", "c").select("pid", "split").collect()}
    assert a == b
    f = contiguous_folds(df.repartition(5), "pid", 7).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in f] == [286, 286, 286, 286, 286, 285, 285]


def test_bootstrap_sums_to_n_and_is_layout_free(spark):
    df = spark.range(0, 20000).select(F.col("id").alias("sid"))
    a = bootstrap_counts(df.repartition(3), "sid", 7)
    b = bootstrap_counts(df.repartition(11), "sid", 7)
    assert a.agg(F.sum("copies")).first()[0] == 20000
    assert a.where("copies < 1").count() == 0
    share = a.count() / 20000
    assert abs(share - 0.632) < 0.01
    assert sorted(a.collect()) == sorted(b.collect())


def test_survey_files_are_read_whole(spark, tmp_path):
    # Made-up survey files for the test: 22 header lines, two records, one stray line.
    body = ["header"] * 22 + [
        " 0.1 0 2.5 0 0.4 6.1 50 4.2 1 300 15", "   390.1 5.2 24.0",
        "0.2\t1 3.5 1 0.5 5.9 NA 3.1 2 310 16 ", " 380.0 6.0 22.5", "0.3 0 1 0 0.4 6 40 3 1 290 14",
    ]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(body) + "\n")
    recs = parse_survey_lines(read_survey_files(spark, str(tmp_path / "*.txt")))
    rows = recs.collect()
    assert len(rows) == 4
    second = [r for r in rows if r["record_no"] == 1][0]
    assert second["old_share"] is None and second["median_value"] == 22.5


def test_resize_keeps_constant_images_constant(spark):
    from sparkwise.operators.images import bilinear

    img = np.full((3, 8, 8), 7.0)
    assert np.allclose(bilinear(img, 5, 11), 7.0)
    ramp = np.arange(4.0)[None, None, :].repeat(2, 1)
    out = bilinear(ramp, 2, 8)
    assert out.min() >= 0 and out.max() <= 3


def test_vif_prune_leaves_no_large_factor(spark, sf01):
    rows = regression.vif_prune(spark, sf01).collect()
    kept = [r for r in rows if r["kept"]]
    assert all(r["vif"] <= 5 for r in kept)
    orders = sorted(r["drop_order"] for r in rows if not r["kept"])
    assert orders == list(range(1, len(orders) + 1))


def test_trees_and_boosting_reach_quality(spark, sf01):
    tree = models.tree_classifier(spark, sf01).toPandas()
    assert (tree.diagnosis == tree.predicted).mean() >= 0.8
    boost = models.adaboost(spark, sf01, rounds=30).toPandas()
    assert (boost.diagnosis == boost.predicted).mean() >= 0.8


def test_model_store_round_trip_is_exact(spark, sf01):
    out = models.model_store_roundtrip(spark, sf01)
    assert out.where(~F.col("same")).count() == 0


def test_approx_quantiles_within_one_percent_rank(spark, sf01, con01):
    from sparkwise.plans import readings

    got = readings.approx_quantile_profile(spark, sf01).collect()
    clean = con01.execute(f"SELECT area_code, load_actual FROM ({readings.CLEAN_READINGS_SQL}) WHERE load_actual IS NOT NULL").df()
    for r in got:
        vals = np.sort(clean.loc[clean.area_code == r["area_code"], "load_actual"].to_numpy())
        n = len(vals)
        assert r["n"] == n and r["value"] in set(vals)
        lo, hi = np.searchsorted(vals, r["value"], "left"), np.searchsorted(vals, r["value"], "right")
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_stratified_split_counts_are_exact(spark):
    rows = spark.range(90).selectExpr("id", "'a' as kind")
    counts = {r["split"]: r["count"] for r in stratified_split(rows, "id", "kind").groupBy("split").count().collect()}
    assert counts == {"train": 63, "validation": 13, "test": 14}


def test_principal_components_by_count_and_share(spark, sf01):
    shares = {r["component"]: r["cumulative"] for r in regression.pca_fit(spark, sf01).collect()}
    kept = {r["component"] for r in regression.pca_fit(spark, sf01, 0.85).select("component").collect()}
    assert kept == {c for c in shares if c == 1 or shares[c - 1] < 0.85}
    assert regression.pca_fit(spark, sf01, 2).select("component").distinct().count() == 2


def test_writing_without_a_shared_folder_says_so():
    class Session:
        conf = {}

    with pytest.raises(ValueError, match="shared_path"):
        shared_dir(Session, "anything")
