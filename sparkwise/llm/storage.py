"""Intermediate results in the cluster's shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sparkwise.session import shared_dir


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder and read it back.

    Later steps then start from files that every executor can read: a lost
    executor costs no recomputation, and Spark knows the table's true size
    when it chooses between a broadcast and a shuffled join.
    """
    path = shared_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
