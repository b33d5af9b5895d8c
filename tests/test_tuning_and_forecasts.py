"""Chain search against separate fits, and load forecasts against NumPy's least squares."""

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from sparkwise.operators.chains import logistic_chain, search_chains
from sparkwise.plans import forecasts, readings, tuning


def test_search_matches_chains_fitted_one_by_one(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 5)) @ rng.normal(size=(5, 5)) * [1, 10, 100, 1, 1] + 7
    label = (x[:, 0] + x[:, 1] / 10 + rng.normal(size=400) * 2 > 14).astype(int)
    names = [f"m{n}" for n in range(5)]
    df = spark.createDataFrame([(*map(float, row), int(y), n % 2) for n, (row, y) in enumerate(zip(x, label))], ", ".join(f"{n} double" for n in names) + ", label int, fold int").repartition(3)
    found = search_chains(df, names, [2, 5], [0.1, 100.0]).set_index(["k", "c", "fold"])
    assert len(found) == 8
    arrays = df.select("label", "fold", F.array(*names).alias("features"))
    for k, c, fold in ((2, 0.1, 0), (5, 100.0, 1)):
        logistic_chain(k, c).save(path := str(tmp_path / f"{k}"))
        held_out = Pipeline.load(path).fit(arrays.where(F.col("fold") != fold)).transform(arrays.where(F.col("fold") == fold)).select("label", "p").toPandas()
        loss = -np.log(np.where(held_out.label == 1, held_out.p, 1 - held_out.p)).mean()
        assert found.log_loss[k, c, fold] == pytest.approx(loss, rel=1e-6)
        assert found.accuracy[k, c, fold] == pytest.approx(((held_out.p > 0.5) == (held_out.label == 1)).mean())


def test_the_best_chain_is_scored_on_the_test_rows(spark, sf01):
    table = tuning.chain_search(spark, sf01).toPandas().sort_values("rank")
    assert len(table) == 24 and list(table["rank"]) == list(range(1, 25)) and table.mean_accuracy.is_monotonic_decreasing
    assert table.test_accuracy.notna().tolist() == [True] + [False] * 23 and table.test_accuracy.iloc[0] > 0.85


HISTORY_SQL = f"""
WITH c AS (SELECT station_id, utc_timestamp, area_code, load_actual FROM ({readings.CLEAN_READINGS_SQL}) WHERE load_actual IS NOT NULL),
h AS (
  SELECT c.*, a.load_actual AS yesterday, b.load_actual AS before
  FROM c JOIN c AS a ON a.station_id = c.station_id AND a.utc_timestamp = c.utc_timestamp - INTERVAL 24 HOUR
  JOIN c AS b ON b.station_id = c.station_id AND b.utc_timestamp = c.utc_timestamp - INTERVAL 48 HOUR
)
SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY utc_timestamp) > n - n // 5 AS test
FROM (SELECT *, count(*) OVER (PARTITION BY station_id) AS n FROM h)
"""


@pytest.mark.parametrize("tables", ["sf01", "odd"])
def test_forecast_errors_match_least_squares(spark, request, tables):
    from tests.oracle import duck

    folder = request.getfixturevalue(tables)
    history = duck(folder).execute(HISTORY_SQL).df()
    expected = {}
    for area, hours in history.groupby("area_code"):
        train, test = hours[~hours.test], hours[hours.test]
        if not len(test):
            continue
        inputs = lambda rows: np.column_stack([np.ones(len(rows)), rows.yesterday, rows.before])
        off = {"yesterday": test.yesterday - test.load_actual}
        if len(train) >= 30:
            off["linear"] = inputs(test) @ np.linalg.lstsq(inputs(train), train.load_actual, rcond=None)[0] - test.load_actual
        expected |= {(area, method): (len(test), abs(e).mean(), np.sqrt((e**2).mean())) for method, e in off.items()}
    found = {(r["area_code"], r["method"]): tuple(r)[2:] for r in forecasts.load_forecast_study(spark, folder).collect()}
    assert found.keys() == expected.keys() and all(found[key] == pytest.approx(expected[key], rel=1e-6) for key in expected)
