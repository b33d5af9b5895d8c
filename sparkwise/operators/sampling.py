"""Seeded splits, folds and samples that do not depend on partitioning.

Every decision is a function of a row's id (through ``hash_key``) or of its
exact position in a stated order (through ``positions``), so the same seed
gives the same rows on any cluster layout, and re-running a lost task
reproduces its output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.hashing import hash_bucket, hash_key
from .ranking import positions


def holdout_split(df: DataFrame, id_col: str, fractions=(0.7, 0.15, 0.15), seed: int = 42,
                  names=("train", "validation", "test")) -> DataFrame:
    """Adds ``bucket`` (0-99) and ``split`` by cumulative percentage cut points."""
    bucket = hash_bucket(id_col, seed)
    cuts, acc = [], 0.0
    for f in fractions[:-1]:
        acc += f
        cuts.append(int(round(acc * 100)))
    split: Column = F.lit(names[len(fractions) - 1])
    for cut, name in reversed(list(zip(cuts, names))):
        split = F.when(F.col("bucket") < cut, F.lit(name)).otherwise(split)
    return df.withColumn("bucket", bucket).withColumn("split", split)


def stratified_split(df: DataFrame, id_col: str, class_col: str, fractions=(0.7, 0.15, 0.15), seed: int = 42,
                     names=("train", "validation", "test")) -> DataFrame:
    """Within each class, rows ordered by (hash, id); the first floor(f1 n_c) go to
    the first split, the next floor(f2 n_c) to the second, the rest to the last."""
    keyed = df.withColumn("_h", hash_key(id_col, seed))
    ranked = positions(keyed, [class_col], ["_h", id_col])
    n, pos = F.col("_n"), F.col("_pos")
    split: Column = F.lit(names[len(fractions) - 1])
    bounds, acc = [], F.lit(0)
    for f in fractions[:-1]:
        # Whole numbers first: 90 * 0.7 in floating point is just below 63.
        acc = acc + F.floor(n * F.lit(round(f * 1_000_000)) / F.lit(1_000_000))
        bounds.append(acc)
    for bound, name in reversed(list(zip(bounds, names))):
        split = F.when(pos <= bound, F.lit(name)).otherwise(split)
    return ranked.withColumn("split", split).drop("_h", "_pos", "_n")


def contiguous_folds(df: DataFrame, id_col: str, k: int) -> DataFrame:
    """Folds of consecutive ids; the first n mod k folds are one row larger."""
    ranked = positions(df.withColumn("_g", F.lit(0)), ["_g"], [id_col])
    p = F.col("_pos") - 1
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") % k
    big = r * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1))).otherwise(r + F.floor((p - big) / q))
    return ranked.withColumn("fold", fold.cast("int")).drop("_g", "_pos", "_n")


def stratified_folds(df: DataFrame, id_col: str, class_col: str, k: int) -> DataFrame:
    """Within each class, the i-th row by id (from 0) goes to fold i mod k."""
    ranked = positions(df, [class_col], [id_col])
    return ranked.withColumn("fold", ((F.col("_pos") - 1) % k).cast("int")).drop("_pos", "_n")


def class_ratio_sample(df: DataFrame, id_col: str, label: str, ratio: float = 0.2, seed: int = 42,
                       majority=0, minority=1) -> DataFrame:
    """All majority rows plus the first int(n0 * ratio) minority rows by (hash, id)."""
    n0 = df.where(F.col(label) == majority).count()
    keep = int(n0 * ratio)
    minor = positions(df.where(F.col(label) == minority).withColumn("_h", hash_key(id_col, seed)), [label], ["_h", id_col])
    minor = minor.where(F.col("_pos") <= keep).drop("_h", "_pos", "_n")
    return df.where(F.col(label) == majority).unionByName(minor)


def bootstrap_counts(df: DataFrame, id_col: str, seed: int = 42) -> DataFrame:
    """n draws with replacement (n = row count): ``(id, copies)`` for ids drawn.

    Draw j picks the row at position xxhash64(seed, j) mod n in id order, so the
    copies sum to exactly n and the result is independent of partitioning.
    """
    spark = df.sparkSession
    ranked = positions(df.select(id_col).withColumn("_g", F.lit(0)), ["_g"], [id_col])
    n = df.count()
    draws = spark.range(n).select(F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(n)).alias("_idx"))
    copies = draws.groupBy("_idx").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    return ranked.join(copies, ranked["_pos"] - 1 == copies["_idx"]).select(id_col, "copies")


def first_rows(df: DataFrame, order: list, n: int) -> DataFrame:
    """The first n rows in ``order`` (a top-k, kept on the executors until the final merge)."""
    return df.orderBy(*order).limit(n)
