"""Class impurity of groups and information gain of candidate splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def impurity(df: DataFrame, group_cols: list[str], label: str) -> DataFrame:
    """Gini ``1 - sum p^2`` and entropy ``-sum p log2 p`` of ``label`` per group."""
    counts = df.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(*group_cols).agg(
        F.sum("c").alias("n"), F.sum(F.col("c") * F.col("c")).alias("sq"),
        F.sum(F.col("c") * F.log2("c")).alias("clogc"),
    ).select(
        *group_cols, "n",
        (F.lit(1.0) - F.col("sq") / (F.col("n") * F.col("n"))).alias("gini"),
        (F.log2("n") - F.col("clogc") / F.col("n")).alias("entropy"),
    )


def information_gain(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Parent entropy minus size-weighted branch entropy, per feature, ranked.

    One aggregation over (feature, branch, label) for all features at once:
    the features are unpivoted into one long column of branch values.
    """
    long = df.select(
        label, F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("branch"))
                                   for f in features])).alias("fb")
    ).select("fb.feature", "fb.branch", label)
    branch = impurity(long, ["feature", "branch"], label)
    per_feature = branch.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_branches"), F.sum("n").alias("n_all"),
        F.sum(F.col("n") * F.col("entropy")).alias("wsum"),
    )
    parent = impurity(df.withColumn("_all", F.lit(1)), ["_all"], label).first()["entropy"]
    gain = per_feature.select(
        "feature", "n_branches", (F.lit(parent) - F.col("wsum") / F.col("n_all")).alias("gain")
    )
    # One row per feature: the window covers only this small table.
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("gain"), F.asc("feature"))
    return gain.withColumn("rank", F.row_number().over(w))
