"""The jobs over document, page and vector tables: each takes ``(spark, data_dir)`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwise.llm.fill_in_middle import fill_in_middle
from sparkwise.llm.line_dedup import drop_repeated_lines
from sparkwise.llm.lm_scoring import score_documents
from sparkwise.llm.mixing import words_taken
from sparkwise.llm.multi_index import nearest_vectors
from sparkwise.llm.packing import pack_documents
from sparkwise.llm.personal_data import KINDS, find_personal_data, span_list
from sparkwise.llm.simhash import near_duplicate_groups
from sparkwise.llm.token_alignment import align_tokens
from sparkwise.llm.top_scores import top_scores
from sparkwise.llm.toxicity import OrdinalModel, fit_toxicity, toxicity_severity
from sparkwise.llm.url_filter import judge_urls
from sparkwise.llm.web_archives import read_archives, write_archives
from sparkwise.session import shared_dir
from sparkwise.sources.tables import read_table


def fitted_toxicity(spark: SparkSession, data_dir: str) -> OrdinalModel:
    """Severity model of the labelled documents.

    Grade 0 is not toxic, 1 toxic, 2 toxic and of low quality besides.
    """
    labels = read_table(spark, data_dir, "labels")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1))
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels.select(F.col("doc_id").alias("id"), grade.alias("grade")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document."""
    graded = toxicity_severity(read_table(spark, data_dir, "documents"), fitted_toxicity(spark, data_dir))
    return graded.withColumnRenamed("id", "doc_id")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and byte model scores of every document; a seventh of them, by a hash of the id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(docs, ~held_out)
    return scores.select(
        F.col("id").alias("doc_id"), (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    kept = drop_repeated_lines(read_table(spark, data_dir, "documents"), min_docs=10)
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.array_join("lines", "\n"), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=3)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select(F.col("id").alias("doc_id"), digits.alias("fingerprint"), F.col("component").alias("component_id"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    taken = words_taken(read_table(spark, data_dir, "documents"), weights=(5, 2, 1))
    return taken.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), ranks_file(), capacity=1024, end_id=2)
    return packed.withColumnRenamed("id", "doc_id")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 vectors with the highest integer inner product for every fiftieth vector id."""
    found = top_scores(read_table(spark, data_dir, "embeddings"), F.col("id") % 50 == 0, k=5, levels=256)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector id."""
    found = nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds mail addresses, network addresses, card and phone numbers."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("certain", lambda s: s["kind"])
    counts = [F.size(F.filter(kinds, F.lit(n).eqNullSafe)).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(span_list(F.col("certain")), 256).alias("base_sha256"), span_list(F.concat("certain", "added")).alias("spans")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to keep every page, judged by its address."""
    allow, block = ["org/", "com/fr/"], ["example.org/es/", "example.org/en/1", "com/de/"]
    return judge_urls(read_table(spark, data_dir, "pages"), allow, block).withColumnRenamed("id", "page_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in new web archives tells it: repeated payloads are stored once and revisited."""
    packages = write_archives(read_table(spark, data_dir, "pages"), shared_dir(spark, "web-archives"), least_bytes=100)
    return read_archives(packages).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    pieces_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, data_dir, "documents"), ranks_file(), pieces_file).withColumnRenamed("id", "doc_id")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling gaps, as the hashes of the new text and of the one restored from it."""
    moved = fill_in_middle(read_table(spark, data_dir, "documents"), seed=7, percent=100, spm_percent=50)
    return moved.drop("output").withColumnRenamed("id", "doc_id")
