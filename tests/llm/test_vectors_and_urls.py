"""Vector searches against brute force, and URL verdicts against hand-worked ones."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkwise.llm.multi_index import _visit, cells_by_distance, nearest_vectors
from sparkwise.llm.top_scores import top_scores
from sparkwise.llm.url_filter import judge_urls


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    rows = rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(12, 16))[rng.integers(0, 12, 1500)]
    rows[100:400] = rows[100]  # copies of one vector
    return rows / np.linalg.norm(rows, axis=1)[:, None]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(9000, None), (9050, [1.0]), (9100, [None] * 16), (9150, [float("nan")] * 16), (9200, [float("inf")] * 16)]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + odd
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_highest_scores_are_exact(spark, table, vectors):
    found = top_scores(table, F.col("id") % 50 == 0, k=5).toPandas()
    whole = np.floor(256 * vectors)
    assert found["query_id"].nunique() == 30
    for query, rows in found.groupby("query_id"):
        scores = whole @ whole[query]
        order = [n for n in np.lexsort((np.arange(len(scores)), -scores)) if n != query][:5]
        rows = rows.sort_values("rank")
        assert rows["id"].tolist() == order and rows["score"].tolist() == scores[order].astype(int).tolist()
    few = top_scores(table.where("vec_id in (0, 1, 2)"), F.col("id") == 0, k=5)
    assert few.count() == 2 and top_scores(table.limit(0), F.lit(True)).count() == 0


def test_most_true_neighbours_are_found(table, vectors):
    found = nearest_vectors(table, F.col("id") % 50 == 0, k=10).toPandas()
    right = 0
    for query, rows in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        order = [n for n in np.lexsort((np.arange(len(distance)), distance)) if n != query][:10]
        assert rows["score"].to_numpy() == pytest.approx(distance[rows["id"]], abs=1e-12) and len(rows) == 10
        right += len(set(order) & set(rows["id"]))
    assert right / 300 >= 0.9
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0


def test_cells_come_by_summed_distance():
    first, second = np.array([3.0, 1.0, 2.0]), np.array([5.0, 0.5])
    sums = [first[i] + second[j] for i, j in cells_by_distance(first, second)]
    assert sums == sorted(sums) and len(sums) == 6


def test_a_query_keeps_one_number_for_all_its_cells(spark):
    rng = np.random.default_rng(1)
    first, second, population = rng.random((5, 8)), rng.random((5, 8)), rng.integers(0, 9, 64)
    near = spark.sparkContext.broadcast((first, second))
    reach = spark.range(5).mapInArrow(_visit(near, population, 100), "at long, reach double").toPandas().set_index("at")["reach"]
    assert len(reach) == 5
    for at in range(5):
        sums = (first[at][:, None] + second[at]).ravel()
        assert population[sums <= reach[at]].sum() >= 100 > population[sums < reach[at]].sum()


def test_url_verdicts(spark):
    urls = {
        1: "https://WWW.Example.org/es/1?x=1",
        2: "http://example.org/en/19",
        3: "http://a.com/de/1",
        4: "http://a.com/fr",
        5: None,
        6: "no scheme",
        7: "https://b.org",
        8: "http://borg/x",
        9: "https://c.net/de/5#top",
    }
    more = [(100 + n, f"http://h{n}.com/{'de' if n % 2 else 'fr'}/{n}") for n in range(60)]
    pages = spark.createDataFrame([*urls.items(), *more], "page_id long, url string")
    found = judge_urls(pages, ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"])
    rows = {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()}
    assert rows[1] == ("www.example.org", "/es/1", "example.org/es/", "block")
    assert rows[2] == ("example.org", "/en/19", "example.org/en/1", "block")
    assert rows[3][2:] == ("com/de/", "block") and rows[4][:3] == ("a.com", "/fr", None)
    assert rows[5] == rows[6] == ("", "", None, "allow")
    assert rows[7][:3] == ("b.org", "", None) and rows[8][2] is None
    assert rows[9][2:] == (None, "block")  # the folder "de" goes with blocked addresses elsewhere
    assert judge_urls(pages.limit(0), ["org/"], []).count() == 0
