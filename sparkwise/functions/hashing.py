"""Seeded, partition-independent row hashing.

Splits, folds and samples are decided by a hash of ``seed:id`` rather than by
``rand()``, so a row lands in the same place whatever the partitioning, on
any engine that can compute MD5. The integer is the first 8 hex digits of
the MD5 digest.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hash_key(id_col: str | Column, seed: int = 42) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as a non-negative bigint."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), _col(id_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(id_col: str | Column, seed: int = 42, buckets: int = 100) -> Column:
    """``hash_key`` modulo ``buckets`` (an int in 0..buckets-1)."""
    return (hash_key(id_col, seed) % F.lit(buckets)).cast("int")


def duckdb_hash_key(id_sql: str, seed: int = 42) -> str:
    """The same key as DuckDB SQL text, for oracle queries."""
    return f"('0x' || substr(md5('{seed}:' || CAST({id_sql} AS VARCHAR)), 1, 8))::BIGINT"


def duckdb_hash_bucket(id_sql: str, seed: int = 42, buckets: int = 100) -> str:
    return f"CAST({duckdb_hash_key(id_sql, seed)} % {buckets} AS INTEGER)"
