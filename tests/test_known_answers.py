"""Small inputs with answers worked out by hand from the formulas."""

import datetime as dt
import math

import numpy as np
import pytest

from sparkwise.functions.hashing import hash_bucket
from sparkwise.operators.impurity import impurity, information_gain


def test_impurity_of_uneven_even_and_pure_groups(spark):
    labels = {"uneven": [0, 0, 0, 1], "even": [0, 1, 2, 3] * 2, "pure": [5] * 3}
    df = spark.createDataFrame([(g, label) for g, own in labels.items() for label in own], "g string, label int")
    found = {r["g"]: (r["gini"], r["entropy"]) for r in impurity(df, ["g"], "label").collect()}
    # Three quarters and a quarter: 1 - 9/16 - 1/16, and 2 - 3/4 log2(3).
    expected = {"uneven": (0.375, 2 - 0.75 * math.log2(3)), "even": (0.75, 2.0), "pure": (0.0, 0.0)}
    assert found.keys() == expected.keys() and all(found[g] == pytest.approx(expected[g], abs=1e-9) for g in expected)


def test_information_gain_of_an_imperfect_split(spark):
    # Of 7 and 9 rows, one branch gets 6 and 2, the other 1 and 7.
    counts = {("west", 0): 6, ("west", 1): 2, ("east", 0): 1, ("east", 1): 7}
    df = spark.createDataFrame([key for key, n in counts.items() for _ in range(n)], "branch string, label int")
    r = information_gain(df, ["branch"], "label").first()
    bits = lambda *ns: -sum(n / sum(ns) * math.log2(n / sum(ns)) for n in ns)
    assert r["gain"] == pytest.approx(bits(7, 9) - (bits(6, 2) + bits(1, 7)) / 2, abs=1e-9)
    assert r["gain"] == pytest.approx(0.3113, abs=1e-4) and r["n_branches"] == 2 and r["rank"] == 1


def test_hash_bucket_is_stable_and_matches_md5(spark):
    import hashlib

    ids = [1, 42, 120000000001, 9_000_000_000_000]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "id long").select(hash_bucket("id")).collect()]
    want = [int(hashlib.md5(f"42:{i}".encode()).hexdigest()[:8], 16) % 100 for i in ids]
    assert got == want
