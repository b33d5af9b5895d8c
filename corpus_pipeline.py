"""From raw documents to packed training sequences.

``STAGES`` run in order. Each takes ``(spark, docs, data_dir)`` and returns the
documents it keeps, with the columns it was given; the last returns the place
of every piece of every document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.jobs import fitted_toxicity, ranks_file
from sparkwise.llm.line_dedup import drop_repeated_lines
from sparkwise.llm.mixing import mix_documents
from sparkwise.llm.packing import pack_documents
from sparkwise.llm.simhash import near_duplicate_groups
from sparkwise.llm.storage import stored
from sparkwise.llm.toxicity import toxicity_severity


def _with_text(rows: DataFrame, text: F.Column, columns: list[str]) -> DataFrame:
    """The columns of ``row`` with a new text, and its length in ``n_chars``."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic. Each row is judged by its own text, whatever its id."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    graded = toxicity_severity(rows, fitted_toxicity(spark, data_dir), id_column="row")
    return graded.where("not toxic").select("id.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, but for each line's first occurrence.

    As that one stays, a text with many copies keeps its lines in the first of them.
    """
    kept = drop_repeated_lines(docs, min_docs=10, keep_first=True)
    return _with_text(kept, F.array_join("lines", "\n"), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Rows are told apart by a hash of all their columns, so ids may be missing
    or repeated. The row with the smallest hash stays; of exact repeats of it,
    one does.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    row_hash = F.xxhash64(*columns, *(c.isNull() for c in columns))
    rows = docs.select(F.struct("*").alias("row"), row_hash.alias("row_hash"), "text")
    groups = near_duplicate_groups(rows, shingle_words=3, max_bits=3, id_column="row_hash")
    found = stored(groups.groupBy("id").agg(F.count("*").alias("n"), F.first("component").alias("first")), "row-groups")
    repeated = found.where("id = first and n > 1").select(F.col("id").alias("row_hash"))
    extra = found.where("id <> first or n > 1").select(F.col("id").alias("row_hash"))
    once = rows.join(extra, "row_hash", "left_anti")
    one_each = rows.join(repeated, "row_hash", "left_semi").dropDuplicates(["row_hash"])
    return once.unionByName(one_each).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """What the mix takes of the documents; a document may come twice."""
    mixed = mix_documents(docs, weights=(5, 2, 1))
    return _with_text(mixed, F.col("text"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, ranks_file(), capacity=1024, end_id=2).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
