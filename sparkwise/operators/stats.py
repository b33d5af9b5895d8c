"""Profiles and statistics of table columns, as aggregations.

Results are small long-format tables (one row per column, per pair or per
bin). Each statistic is one aggregation with map-side partial results;
per-column values are unpivoted afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .joins import broadcast_if_small
from .moments import column_moments, matrix_frame
from .quantiles import exact_quantiles

QUARTILES = (0.25, 0.5, 0.75)


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Wide to long: one row per (ids..., column) with the value as double."""
    return df.select(*ids, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(ids, cols, name, value)


def _explode_rows(agg_row: DataFrame, per_col: list[Column]) -> DataFrame:
    return agg_row.select(F.explode(F.array(*per_col)).alias("r")).select("r.*")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column."""
    quartiles = exact_quantiles(df, cols, QUARTILES)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
        ]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__count").alias("count"), F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"), F.col(f"{c}__min").alias("min"),
            *(F.lit(q).cast("double").alias(name) for name, q in zip(("p25", "p50", "p75"), quartiles[c])), F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return _explode_rows(one, rows)


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Row count and NULL count of every column (empty strings are not NULL)."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col("__n").alias("n_rows"),
            F.col(f"`{c}`").alias("n_null"),
            F.try_divide(F.col(f"`{c}`").cast("double"), F.col("__n")).alias("null_share"),
        )
        for c in cols
    ]
    return _explode_rows(one, rows)


def class_balance(df: DataFrame, label: str, table_name: str) -> DataFrame:
    """Count, share and frequency rank of each non-null label value."""
    counts = df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per distinct label, so these windows are tiny.
    everything = F.lit(1)
    from pyspark.sql import Window as W

    total = F.sum("n").over(W.partitionBy(everything))
    rank = F.row_number().over(W.partitionBy(everything).orderBy(F.desc("n"), F.asc("label")))
    return counts.select(
        F.lit(table_name).alias("table_name"), "label", "n", (F.col("n") / total).alias("share"),
        rank.alias("rank"),
    )


def class_histogram(df: DataFrame, features: list[str], label: str, bins: int = 40) -> DataFrame:
    """Equal-width bins of each feature per class, each class on its own range."""
    long = unpivot(df, [label], features, "feature", "x").where(F.col("x").isNotNull())
    ranges = long.groupBy("feature", label).agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    ranges = broadcast_if_small(ranges)
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    binned = long.join(ranges, ["feature", label]).select(
        "feature", label,
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("x") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int").alias("bin"),
    )
    counts = binned.groupBy("feature", label, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("feature", label, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["feature", label, "bin"], "left").select(
        "feature", F.col(label).alias(label), "bin",
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per column."""
    long = unpivot(df, [], cols, "column_name", "x").where(F.col("x").isNotNull())
    found = [(c, *q) for c, q in exact_quantiles(df, cols, QUARTILES).items() if q[0] is not None]
    quart = df.sparkSession.createDataFrame(found, "column_name string, q1 double, median double, q3 double").withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = broadcast_if_small(
        quart.withColumn("lo_f", F.col("q1") - 1.5 * F.col("iqr")).withColumn("hi_f", F.col("q3") + 1.5 * F.col("iqr"))
    )
    x = F.col("x")
    return (
        long.join(fences, "column_name")
        .groupBy("column_name", "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= F.col("lo_f"), x)).alias("lower_whisker"),
            F.max(F.when(x <= F.col("hi_f"), x)).alias("upper_whisker"),
            F.count_if((x < F.col("lo_f")) | (x > F.col("hi_f"))).alias("n_outliers"),
        )
    )


def pairwise_pearson(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r of every ordered pair over pairwise-complete rows, with n.

    r is NULL when either column is constant over those rows.
    """
    aggs = []
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    for i, j in pairs:
        a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
        sa = F.stddev_samp(F.when(b.isNotNull(), a))
        sb = F.stddev_samp(F.when(a.isNotNull(), b))
        cov = F.covar_samp(a, b)
        r = F.when((sa > 0) & (sb > 0), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cov / (sa * sb))))
        aggs += [F.count_if(a.isNotNull() & b.isNotNull()).alias(f"n_{i}_{j}"), r.alias(f"r_{i}_{j}")]
    one = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        for a, b in {(i, j), (j, i)}:
            rows.append(
                F.struct(
                    F.lit(cols[a]).alias("row_feature"), F.lit(cols[b]).alias("col_feature"),
                    F.col(f"n_{i}_{j}").alias("n"), F.col(f"r_{i}_{j}").alias("r"),
                )
            )
    return _explode_rows(one, rows)


def covariance_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) of every ordered pair, complete rows."""
    m = column_moments(df, cols)
    return matrix_frame(df.sparkSession, cols, m.cov(ddof=1))


def correlation_from_moments(m) -> np.ndarray:
    sd = np.sqrt(np.diag(m.m2))
    with np.errstate(divide="ignore", invalid="ignore"):
        r = m.m2 / np.outer(sd, sd)
    r[~np.isfinite(r)] = np.nan
    return np.clip(r, -1.0, 1.0)


def approx_quantiles(df: DataFrame, group: str, col: str, qs: list[float], accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles per group (rank error about 1 / accuracy), exact n."""
    agg = df.groupBy(group).agg(
        F.count(F.col(col)).alias("n"),
        F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy).alias("vals"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(group, "n", F.posexplode("vals").alias("i", "value")).select(
        group, qarr[F.col("i")].alias("q"), "n", "value"
    )


def spearman_matrix(df: DataFrame, id_col: str, cols: list[str], buckets: int = 64) -> DataFrame:
    """Spearman rho of every ordered pair; tied values share their mean rank.

    Ranks come from a distributed prefix sum: distinct (feature, value) counts
    are range-partitioned, each partition's per-feature total is collected
    (a buckets x features table), and offsets are added back by a broadcast
    join, so no feature's values are ever gathered into one task.
    """
    from pyspark.sql import Window as W

    spark = df.sparkSession
    long = unpivot(df, [id_col], cols, "feature", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("c"))
    parts = counts.repartitionByRange(buckets, "feature", "value").withColumn("pid", F.spark_partition_id())
    parts = parts.persist()
    totals = parts.groupBy("feature", "pid").agg(F.sum("c").alias("t"))
    offsets = totals.withColumn(
        "offset", F.sum("t").over(W.partitionBy("feature").orderBy("pid").rowsBetween(W.unboundedPreceding, -1))
    ).select("feature", "pid", F.coalesce(F.col("offset"), F.lit(0)).alias("offset"))
    local = W.partitionBy("feature", "pid").orderBy("value").rowsBetween(W.unboundedPreceding, -1)
    ranked = parts.join(broadcast_if_small(offsets), ["feature", "pid"]).select(
        "feature", "value",
        (F.col("offset") + F.coalesce(F.sum("c").over(local), F.lit(0)) + (F.col("c") + 1) / 2.0).alias("rank"),
    )
    ranks = long.join(ranked, ["feature", "value"]).groupBy(id_col).pivot("feature", cols).agg(F.first("rank"))
    m = column_moments(ranks, cols)
    parts.unpersist()
    return matrix_frame(spark, cols, correlation_from_moments(m), value="rho")
