"""URL verdicts from hand-written rules and from token combinations mined from them."""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERDICT = "verdict:"
LEAST_SUPPORT = 0.005
LEAST_CONFIDENCE = 0.8
MOST_RULES = 10_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null and for text without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, parts, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then path) that fits the host or a parent of it and the path's beginning; else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        chosen = F.when(fits, F.lit(rule)).otherwise(chosen)
    return chosen


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """Distinct tokens: domain endings, first host name, directories, file ending and argument names."""
    names = F.split(host, r"\.")
    endings = F.array(*(F.concat(F.lit("domain:"), F.substring_index(host, ".", -n)) for n in (1, 2)))
    folders = F.filter(F.split(path, "/"), lambda x: x.rlike("^[A-Za-z_-]+$"))
    endings_of_file = F.regexp_extract_all(path, F.lit(r"\.([A-Za-z0-9]+)$"), F.lit(1))
    arguments = F.regexp_extract_all(F.coalesce(url, F.lit("")), F.lit(r"[?&]([A-Za-z0-9_.-]+)="), F.lit(1))

    def named(parts: Column, kind: str) -> Column:
        return F.transform(parts, lambda x: F.concat(F.lit(f"{kind}:"), x))

    rest = [named(folders, "folder"), named(endings_of_file, "file"), named(arguments, "argument")]
    return F.array_distinct(F.concat(endings, F.array(F.concat(F.lit("name:"), names[0])), *rest))


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, confidence`` for every row of ``pages``.

    Where a hand-written rule fits, its verdict holds. These URLs are the
    labels from which FP-growth mines token combinations that imply a
    verdict. The others get the verdict of the most confident combination
    they contain, and ``allow`` if they contain none. Null and malformed URLs
    have an empty host and path and are judged alike.
    """
    url = F.col(url_column).cast("string")
    host, path = host_and_path(url)
    rows = pages.select(F.col(id_column).alias("id"), url.alias("url"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), [*allow, *block]))
    ruled = F.when(F.col("rule").isin(list(allow)), "allow").when(F.col("rule").isNotNull(), "block")
    rows = rows.select("id", "host", "path", "rule", ruled.alias("ruled"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens"))
    mined = mine_rules(rows.where("ruled is not null").select("tokens", F.col("ruled").alias("label")))
    by_token = rows.sparkSession.sparkContext.broadcast(inverted_index(mined))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, ruled = batch.column("tokens").to_pylist(), batch.column("ruled").to_pylist()
            found = [(r, 1.0) if r else best_match(set(t), by_token.value) for t, r in zip(tokens, ruled)]
            columns = [batch.column(c) for c in ("id", "host", "path", "rule")]
            verdicts = pa.array([v for v, _ in found], pa.string()), pa.array([c for _, c in found], pa.float64())
            yield pa.record_batch([*columns, *verdicts], ["id", "host", "path", "rule", "verdict", "confidence"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"id {kind}, host string, path string, rule string, verdict string, confidence double")


def mine_rules(labelled: DataFrame) -> list[tuple[frozenset[str], str, float, float]]:
    """Token combinations that imply a label: ``(tokens, label, confidence, support)``.

    Of those with enough support and confidence, the ``MOST_RULES`` best are
    kept: the most confident, then the most frequent.
    """
    if labelled.isEmpty():
        return []
    items = labelled.select(F.concat("tokens", F.array(F.concat(F.lit(VERDICT), "label"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=LEAST_SUPPORT, minConfidence=LEAST_CONFIDENCE).fit(items).associationRules
    label = F.col("consequent")[0]
    found = found.where(label.startswith(VERDICT)).select(F.array_sort("antecedent").alias("tokens"), label.alias("label"), "confidence", "support")
    best = found.orderBy(F.desc("confidence"), F.desc("support"), "tokens", "label").limit(MOST_RULES).collect()
    return [(frozenset(r["tokens"]), r["label"].removeprefix(VERDICT), r["confidence"], r["support"]) for r in best]


def inverted_index(rules: list[tuple[frozenset[str], str, float, float]]) -> dict[str, list[tuple[frozenset[str], str, float, float]]]:
    """Each rule under the one of its tokens that the fewest rules have."""
    common: dict[str, int] = defaultdict(int)
    for tokens, *_ in rules:
        for token in tokens:
            common[token] += 1
    index = defaultdict(list)
    for rule in rules:
        index[min(rule[0], key=lambda t: (common[t], t))].append(rule)
    return dict(index)


def best_match(tokens: set[str], by_token: dict[str, list[tuple[frozenset[str], str, float, float]]]) -> tuple[str, float]:
    fitting = [rule for t in tokens & by_token.keys() for rule in by_token[t] if rule[0] <= tokens]
    if not fitting:
        return "allow", 0.0
    best = max(fitting, key=lambda r: (r[2], r[3], r[1] == "block", sorted(r[0])))
    return best[1], best[2]
