"""Vectorised NumPy maps over an array column, in Arrow batches.

Used where a row needs a dense linear-algebra step (distances to many centres,
a random feature map) that would be a very large expression if unrolled into
Spark SQL.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..session import ship_package


def map_matrix(df: DataFrame, in_col: str, out_col: str, fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Apply ``fn`` to the (rows x d) matrix of ``in_col`` batch by batch; keep every other column."""
    ship_package(df.sparkSession)
    schema = T.StructType([f for f in df.schema.fields] + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf[in_col].to_numpy()).astype(np.float64)
            y = fn(x)
            out = pdf.copy()
            out[out_col] = list(y)
            yield out

    return df.mapInPandas(run, schema)


def packed_rows(df: DataFrame, column: str, rows_per_block: int = 4096) -> DataFrame:
    """The arrays of ``column`` in matrices of some thousand rows, one binary ``block`` each; ``unpacked`` reads them.

    A fit that passes over the same rows many times keeps these, so that no pass converts single rows.
    """
    ship_package(df.sparkSession)

    def run(batches):
        for pdf in batches:
            for start in range(0, len(pdf), rows_per_block):
                rows = np.stack(pdf[column].iloc[start:start + rows_per_block].to_numpy()).astype(np.float64)
                yield pd.DataFrame({"size": [rows.shape[1]], "block": [rows.tobytes()]})

    return df.select(column).mapInPandas(run, "size int, block binary")


def unpacked(batches):
    """Every matrix of batches that ``packed_rows`` made."""
    for pdf in batches:
        for size, block in zip(pdf["size"], pdf["block"]):
            yield np.frombuffer(block).reshape(-1, size)


def random_fourier(w: np.ndarray, b: np.ndarray, scale: float = 1.0) -> Callable[[np.ndarray], np.ndarray]:
    """x -> sqrt(2 / D) cos(W x / scale + b): random features of an RBF kernel."""
    d = len(b)

    def fn(x: np.ndarray) -> np.ndarray:
        return np.sqrt(2.0 / d) * np.cos((x / scale) @ w.T + b)

    return fn


def tensor_sketch(places: np.ndarray, signs: np.ndarray, buckets: int, gamma: float, shift: float = 1.0) -> Callable[[np.ndarray], np.ndarray]:
    """x -> ``buckets`` values whose products approximate the kernel (gamma x.y + shift)^degree.

    Each of the ``degree`` rows of ``places`` and ``signs`` (random, one value for
    each input and one more) adds every input to one bucket. Such count sketches
    are convolved, which their Fourier transforms do by a plain product.
    The standard error of a product is about sqrt(2^degree / buckets) of the
    kernel's own size.
    """

    def fn(x: np.ndarray) -> np.ndarray:
        inputs = np.column_stack([x * np.sqrt(gamma), np.full(len(x), np.sqrt(shift))])
        product = np.ones((len(x), buckets // 2 + 1), complex)
        for place, sign in zip(places, signs):
            sketch = np.zeros((buckets, inputs.shape[1]))
            sketch[place, np.arange(inputs.shape[1])] = sign
            product *= np.fft.rfft(inputs @ sketch.T)
        return np.fft.irfft(product, buckets)

    return fn


def random_tensor_sketch(inputs: int, buckets: int, degree: int, gamma: float, seed: int) -> Callable[[np.ndarray], np.ndarray]:
    rng = np.random.default_rng(seed)
    places, signs = rng.integers(0, buckets, (degree, inputs + 1)), rng.choice([-1.0, 1.0], (degree, inputs + 1))
    return tensor_sketch(places, signs, buckets, gamma)
