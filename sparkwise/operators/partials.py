"""Tree merging of per-partition partial results before they reach the driver.

Fitting loops compute one small partial (a gradient, a Hessian, a moment
matrix) per partition. With thousands of partitions, collecting them all
would grow the driver's input with the data; instead they are merged in a
second map stage over about sqrt(P) tasks, so the driver receives
O(sqrt(P)) partials per key.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

# Below this many partitions the partials are collected directly.
DIRECT_LIMIT = 64


def tree_reduce(parts: DataFrame, n_inputs: int, key: str, merge: Callable[[pd.DataFrame], pd.DataFrame], keys: int | None = None) -> list:
    """Collect ``parts`` (rows keyed by ``key``) after merging groups of them on executors.

    ``merge`` receives a pandas frame of partial rows and returns one merged
    row per key with the same schema. For large partials, give the number of
    ``keys``: they are then merged until one row is left for each.
    """
    def run(batches):
        frames = [b for b in batches if len(b)]
        if frames:
            yield merge(pd.concat(frames, ignore_index=True))

    if n_inputs > DIRECT_LIMIT:
        fan = max(1, int(math.ceil(math.sqrt(n_inputs))))
        parts = parts.repartition(fan).mapInPandas(run, parts.schema)
    if keys is not None:
        parts = parts.repartition(keys, key).mapInPandas(run, parts.schema)
    return parts.collect()


def sum_merge(key: str, scalar_cols: list[str], array_cols: list[str]) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Merge by summing scalars and element-wise summing arrays within each key."""
    import numpy as np

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for k, g in pdf.groupby(key, sort=False):
            row = {key: k}
            for c in scalar_cols:
                row[c] = g[c].sum()
            for c in array_cols:
                row[c] = np.sum(np.stack(g[c].to_numpy()), axis=0).tolist()
            rows.append(row)
        return pd.DataFrame(rows, columns=[key, *scalar_cols, *array_cols])

    return merge
