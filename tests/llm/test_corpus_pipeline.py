"""Stages of the corpus pipeline one after the other."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Texts made up for these tests.
LONG = " ".join(f"word{n}" for n in range(60))
ROWS = [
    (5, LONG, "a"),
    (5, "another text that shares its id and stands nowhere else", "a"),
    (6, LONG, "a"),
    (None, LONG, "b"),
    (7, "a row that is delivered twice, exactly as it was", "b"),
    (7, "a row that is delivered twice, exactly as it was", "b"),
    (None, "a text without an id, and no copy of it anywhere", None),
    (8, None, "a"),
    (9, "", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    # "row" clashes with a name that the stages use themselves.
    return spark.createDataFrame([(n, t, s, len(t or ""), "x") for n, t, s in ROWS], "doc_id long, text string, source string, n_chars long, row string")


def test_one_copy_of_each_text_stays_whatever_its_id(spark, docs):
    kept = Counter(r["text"] or "" for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect())
    assert kept == Counter({t or "" for _, t, _ in ROWS})


def test_each_row_is_judged_toxic_by_its_own_text(spark, docs, monkeypatch):
    from sparkwise.llm.toxicity import fit_toxicity

    graded = spark.createDataFrame([(n, f"filler {'kind' if n % 5 else 'vile'} filler", int(n % 5 == 0)) for n in range(200)], "doc_id long, text string, grade int")
    model = fit_toxicity(graded, graded.select(F.col("doc_id").alias("id"), "grade"))
    monkeypatch.setattr(corpus_pipeline, "fitted_toxicity", lambda *_: model)
    bad = spark.createDataFrame([(5, "vile filler", "a", 11, "x"), (None, "vile filler", "b", 11, "x")], docs.schema)
    kept = corpus_pipeline.drop_toxic(spark, docs.unionByName(bad), "")
    assert kept.columns == docs.columns and sorted(kept.collect(), key=str) == sorted(docs.collect(), key=str)


def test_every_stage_takes_odd_rows_and_an_empty_table(spark, docs, sf01):
    for rows, empty in ((docs, False), (docs.where(F.lit(False)), True)):
        columns = rows.columns
        for name, stage in corpus_pipeline.STAGES:
            rows = stage(spark, rows, sf01)
            assert name == "packing" or rows.columns == columns
            rows = spark.createDataFrame(rows.collect(), rows.schema)
        assert rows.isEmpty() == empty


def test_one_copy_of_a_text_with_many_copies_stays(spark):
    # Texts made up for this test.
    copied = "\n".join(f"line {n} of a text that was copied many times" for n in range(8))
    rows = [(n, copied if n % 2 else f"text {n} stands here once, with words{n} of its{n} own{n}") for n in range(24)]
    docs = spark.createDataFrame([(n, t, len(t)) for n, t in rows], "doc_id long, text string, n_chars long")
    for stage in (corpus_pipeline.drop_shared_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    kept = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert kept[1] == copied and list(kept.values()).count(copied) == 1
    assert all(kept[n] == t for n, t in rows if n % 2 == 0)
