"""Exact positions within groups without gathering a group into one task.

A window partitioned by class would send a whole class (possibly a third of
the table) to one task. Instead rows are range-partitioned on
(group, order), each range's per-group count is collected (ranges x groups
numbers), running offsets are broadcast back, and the position is the offset
plus the row number inside the range, which is bounded by the range size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import broadcast_if_small


def positions(df: DataFrame, group_cols: list[str], order_cols: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``_pos`` (1-based position within the group in ``order_cols`` order)
    and ``_n`` (group size). Ties in ``order_cols`` must be broken by the caller.
    """
    spark = df.sparkSession
    ranges = ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df.repartitionByRange(ranges, *group_cols, *order_cols).withColumn("_pid", F.spark_partition_id())
    keyed = keyed.persist()
    totals = keyed.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_t"))
    w_prev = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    w_all = Window.partitionBy(*group_cols)
    offsets = totals.select(
        *group_cols, "_pid",
        F.coalesce(F.sum("_t").over(w_prev), F.lit(0)).alias("_off"),
        F.sum("_t").over(w_all).alias("_n"),
    )
    local = F.row_number().over(Window.partitionBy(*group_cols, "_pid").orderBy(*order_cols))
    joined = keyed.join(broadcast_if_small(offsets), [*group_cols, "_pid"])
    return joined.withColumn("_pos", F.col("_off") + local).drop("_pid", "_off")
