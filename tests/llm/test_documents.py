"""Operators on documents against brute force, round trips and held-out texts."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkwise.llm import context_tree, line_dedup, lm_scoring, mixing, packing, personal_data, simhash, toxicity

# Texts made up for these tests; numbers and addresses in them are invented.
ODD = [
    (1, None, "a", "x"),
    (2, "", "a", "x"),
    (3, "One line\nshared line\n  SHARED line ", "a", "x"),
    (4, "shared line\nother", None, "x"),
    (4, "shared line\nother", None, "x"),
    (5, "word " * 3000, "b", "x"),
    (6, "\n\n \t\n", "b", "x"),
    (None, "no id here\nshared line", "b", "x"),
]
SCHEMA = "doc_id long, text string, source string, row string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_lines_shared_by_enough_documents_go(odd_docs, no_docs):
    rows = line_dedup.drop_repeated_lines(odd_docs, min_docs=3).select("row.doc_id", F.array_join("lines", "\n").alias("kept"), "n_lines", "n_dropped").collect()
    assert len(rows) == len(ODD)
    kept = {r["doc_id"]: (r["kept"], r["n_lines"], r["n_dropped"]) for r in rows}
    assert kept[3] == ("One line", 3, 2) and kept[4] == ("other", 2, 1) and kept[None] == ("no id here", 2, 1)
    assert kept[1] == ("", 1, 0) and kept[6] == ("\n\n \t\n", 4, 0)
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_the_first_occurrence_can_stay(spark):
    docs = spark.createDataFrame([(n, f"same\nown {n}") for n in range(6)], "doc_id long, text string")
    rows = line_dedup.drop_repeated_lines(docs, min_docs=2, keep_first=True).select("row.doc_id", "lines").collect()
    assert {r["doc_id"]: r["lines"] for r in rows} == {0: ["same", "own 0"], **{n: [f"own {n}"] for n in range(1, 6)}}


def test_near_duplicate_groups_match_all_pairs(spark, no_docs):
    rng = np.random.default_rng(3)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(40):
        text = list(rng.choice(words, 300))
        for _ in range(int(rng.integers(1, 8))):
            texts.append(" ".join(text))
            text[int(rng.integers(300))] = "changed"
    texts += [None, "", "one", "one two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    marks = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # the smallest id spreads over links until nothing changes
        new = [min(group[b] for b in range(len(texts)) if (marks[a] ^ marks[b]).bit_count() <= 3) for a in range(len(texts))]
        if new == group:
            break
        group = new
    found = {r["id"]: r["component"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == dict(enumerate(group)) and len(set(group)) < len(texts) - 20
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_crowded_shards_are_cut_finer(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD_LIMIT", 8)
    center = 0x0123456789ABCDEF
    values = [center] + [center ^ (1 << a) ^ (1 << b) for a in range(0, 60, 3) for b in range(a + 1, 63, 7)]
    signed = [(v,) for v in values]
    links = simhash.close_pairs(spark.createDataFrame(signed, "fingerprint long"), 2).collect()
    links = [tuple(link) for link in links]
    reached, waiting = {center}, [center]
    while waiting:
        at = waiting.pop()
        for link in links:
            if at in link and not set(link) <= reached:
                waiting += set(link) - reached
                reached |= set(link)
    assert reached == set(values)


def test_bk_tree_finds_what_a_scan_finds():
    rng = np.random.default_rng(5)
    values = [int(v) for v in rng.integers(0, 1 << 12, 300)]
    tree = simhash.BKTree(values[0])
    for value in values[1:]:
        tree.add(value)
    for value in values[:20]:
        assert set(tree.within(value, 2)) == {v for v in values if (v ^ value).bit_count() <= 2}


def test_packed_pieces_give_back_the_token_ids(odd_docs, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = os.path.join(folder, "byte_bpe_50k.tiktoken")
    pieces = [r.asDict() for r in packing.pack_documents(odd_docs, ranks, capacity=256).collect()]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for doc_id, text, *_ in ODD:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = {p["piece"]: p for p in pieces if p["id"] == doc_id}
        assert sum(p["length"] for p in own.values()) == len(ids)
        for piece in own.values():
            part = ids[piece["start"] : piece["start"] + piece["length"]]
            assert zlib.crc32(part.tobytes()) == piece["ids_crc32"]
            assert piece["length"] == 256 or piece["piece"] == 0
    for name in {p["sequence_id"] for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p["sequence_id"] == name), key=lambda p: p["offset"]):
            assert piece["offset"] == end
            end += piece["length"]
        assert end <= 256
    assert packing.pack_documents(no_docs, ranks).count() == 0


def test_packing_wastes_little():
    lengths = np.random.default_rng(1).integers(1, 1025, 20_000)
    bins, offsets = packing.pack_lengths(lengths, 1024)
    assert np.bincount(bins, lengths).max() <= 1024
    assert bins.max() + 1 <= 1.01 * lengths.sum() / 1024
    large = np.bincount(bins[lengths * 3 > 1024])
    assert large.max() == 2


def test_mix_meets_its_targets(spark, odd_docs, no_docs):
    rng = np.random.default_rng(2)
    rows = [(n, " ".join(["w"] * int(rng.integers(0, 900))), None if n % 7 == 0 else f"s{min(n % 7, 4)}") for n in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = mixing.words_taken(docs).toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 2 * taken["size"]).all()
    sizes = {n: len(t.split()) for n, t, _ in rows}
    assert dict(zip(taken["id"], taken["size"])) == sizes
    for _, source in taken.groupby("source", dropna=False):
        assert abs(source["taken"].sum() / source["target"].iloc[0] - 1) < 0.02
    targets = taken.drop_duplicates("source")
    assert abs(targets["target"].sum() / (1.5 * sum(sizes.values())) - 1) < 1e-9
    again = mixing.words_taken(docs.repartition(5)).toPandas()
    assert dict(zip(taken["id"], taken["taken"])) == dict(zip(again["id"], again["taken"]))
    mixed = mixing.mix_documents(docs).select("row.doc_id", "text").toPandas()
    words = mixed["text"].str.split().str.len().groupby(mixed["doc_id"]).sum()
    assert words.to_dict() == {n: t for n, t in zip(taken["id"], taken["taken"]) if t}
    assert mixing.words_taken(odd_docs).count() == len(ODD) and mixing.words_taken(no_docs).count() == 0


def test_small_sources_come_near_their_targets(spark):
    sizes = {"a": 5000, "b": 20, "c": 40, "d": 7000, "e": 100, "f": 1}
    docs = spark.createDataFrame([(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())], "doc_id long, text string, source string")
    for row in mixing.words_taken(docs).collect():
        assert 0 < row["taken"] <= 2 * row["size"] and abs(row["taken"] - row["target"]) <= mixing.BLOCK_WORDS / 2
        assert row["size"] > 100 or row["taken"] == row["target"] == 2 * row["size"]
    assert mixing.mix_documents(docs).select("row.source").distinct().count() == len(sizes)


def test_toxic_words_decide_the_grade(spark, no_docs):
    rng = np.random.default_rng(4)
    plain, bad, worse = [f"w{n}" for n in range(300)], ["nasty", "mean"], ["vile", "cruel"]
    rows = []
    for n in range(600):
        grade = n % 3
        text = list(rng.choice(plain, 60)) + list(rng.choice(bad, 2)) * (grade > 0) + list(rng.choice(worse, 2)) * (grade > 1)
        rows.append((n, " ".join(rng.permutation(text)), grade))
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 400").select(F.col("doc_id").alias("id"), "grade"))
    held_out = docs.where("doc_id >= 400").unionByName(spark.createDataFrame([(900, None, 0), (901, "", 0)], docs.schema))
    found = {r["id"]: r for r in toxicity.toxicity_severity(held_out, model).collect()}
    right = [found[n]["grade"] == grade for n, _, grade in rows[400:]]
    assert np.mean(right) > 0.98 and not found[900]["toxic"] and not found[901]["toxic"]
    assert toxicity.toxicity_severity(no_docs, model).count() == 0
    assert toxicity.fit_toxicity(no_docs, no_docs.select(F.col("doc_id").alias("id"), F.lit(1).alias("grade"))).weights == {}


def whole_trees(texts):
    """The byte model of a few texts, weighted in one piece."""
    keys, n = np.unique(context_tree.grams(texts)[0], return_counts=True)
    return context_tree.predict(context_tree.weigh(keys, n, context_tree.DEPTH, 0)[0], 0)


def test_scores_match_a_direct_count_and_the_tree_is_a_distribution(spark, odd_docs, no_docs):
    rows = lm_scoring.score_documents(odd_docs, F.col("doc_id") < 5).collect()
    counts = Counter(w for n, t, *_ in ODD if n and n < 5 for w in [*(t or "").lower().split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    by_id = {r["id"]: r for r in rows}
    for doc_id, text, *_ in ODD:
        words = [*(text or "").lower().split(), ""]
        base = sum(np.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        row = by_id[doc_id]
        assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(w in counts for w in words)
        assert row["n_tokens"] == len(words) and row["train_tokens"] == total and row["score"] < 0
    trained = [(t or "").lower().encode() + b"\0" for n, t, *_ in ODD if n and n < 5]
    trees, contexts = whole_trees(trained), np.unique(context_tree.grams(trained)[0] >> 8)
    every_byte = (contexts[:, None] << 8 | np.arange(256)).ravel()
    assert np.exp2(context_tree.score(every_byte, trees)).reshape(-1, 256).sum(1) == pytest.approx(1, abs=1e-4)
    for doc_id, text, *_ in ODD:
        keys = context_tree.grams([(text or "").lower().encode() + b"\0"])[0]
        assert by_id[doc_id]["score"] == pytest.approx(context_tree.score(keys, trees).sum() * np.log10(2), rel=1e-5)
    assert lm_scoring.score_documents(no_docs, F.lit(True)).count() == 0


def test_the_byte_model_learns_its_language():
    rng = np.random.default_rng(6)
    syllables = ["ba", "ko", "ri", "tu", "sen"]
    text = lambda: " ".join("".join(rng.choice(syllables, 3)) for _ in range(200))
    trees = whole_trees([text().encode() + b"\0" for _ in range(50)])
    keys = lambda t: context_tree.grams([t.encode()])[0]
    own, other = text(), "".join(rng.permutation(list(text())))
    assert -context_tree.score(keys(own), trees).mean() < 1.3 < 3 < -context_tree.score(keys(other), trees).mean()


def test_rare_words_are_learnt_from_a_large_corpus_too(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 4000)
    rng = np.random.default_rng(8)
    letters = list("abcdefghij ")
    rare = "zyxwvutsrq" * 3
    rows = [(n, "".join(rng.choice(letters, 4000))) for n in range(300)] + [(1000 + n, rare) for n in range(4)]
    found = lm_scoring.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") != 1003)
    assert found.where("id = 1003").first()["bits_per_byte"] < 3


def test_words_of_a_large_block_are_counted_piece_by_piece():
    texts = [f"Größe {n} word{n % 7} " * 40 for n in range(6000)]
    trains = [n % 3 > 0 for n in range(6000)]
    block = pa.table({"block": pa.array([0] * 6000, pa.int32()), "trains": trains, "text": texts})
    assert block.nbytes > 2 * lm_scoring.SLICE_BYTES
    found = lm_scoring._block_words(block).select(["word", "n"]).to_pylist()
    counts = Counter({w: 0 for t in texts for w in t.lower().split()})
    counts.update(w for t, known in zip(texts, trains) if known for w in [*t.lower().split(), ""])
    assert len(found) == len(counts) and {r["word"]: r["n"] for r in found} == counts


def test_personal_data_spans(spark, odd_docs, no_docs):
    texts = {
        1: "é mail a@b.com_c@d.org and x@y@z.de, not a@b",
        2: "ip 1.2.3.4.5.6.7.8 or 1.2.3.256 or 001.2.3.4",
        3: "card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        4: "+1 (555) 010-9999 and +12 34",
        5: "a" * 200_000,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["id"]: r["spans"] for r in personal_data.find_personal_data(docs).select("id", personal_data.span_list(F.col("certain")).alias("spans")).collect()}
    assert found[1] == "email:7:14,email:14:22,email:29:35"
    assert found[2] == "ip:3:10,ip:11:18,ip:35:44"
    assert found[3] == "card:5:24" and found[4] == "phone:0:17" and found[5] == ""
    assert personal_data.find_personal_data(odd_docs).count() == len(ODD) and personal_data.find_personal_data(no_docs).count() == 0


WRITTEN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + at % 2), 10)) for at, d in enumerate(reversed(digits))) % 10 == 0


def spans_by_search(text):
    """The certain spans, by a plain search from the left."""
    spans = []
    for kind, pattern in WRITTEN.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            holds = {
                "email": True,
                "ip": all(int(part) <= 255 for part in match[0].split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and luhn(digits),
                "phone": 8 <= len(digits) <= 15,
            }
            if holds[kind]:
                spans.append(f"{kind}:{match.start()}:{match.end()}")
    return ",".join(spans)


def test_certain_spans_equal_a_plain_search(spark):
    """Random strings made up for this test, from the characters that matter to the patterns."""
    draw = random.Random(5)
    alphabets = ["0123456789.", "01 -4", "+0123456789 ()-.", "ab@.-1", "a@. +1(\u00e9\U0001f600"]
    texts = ["".join(draw.choices(draw.choice(alphabets), k=draw.randint(0, 120))) for _ in range(3000)]
    texts += [" ".join(draw.choice(texts) for _ in range(300))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(rows).select("id", personal_data.span_list(F.col("certain")).alias("spans")).collect()
    wrong = [(texts[r["id"]], r["spans"]) for r in found if r["spans"] != spans_by_search(texts[r["id"]])]
    assert not wrong[:3] and len(found) == len(texts)


def test_added_spans_touch_no_certain_one(spark):
    """Addresses and numbers made up for this test; thousands of matches stand in one text."""
    text = "mail ann.b(at)example.com or ann@example.org, call 212-555-0143 or +1 212-555-0143, " * 1500
    found = personal_data.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    certain = [tuple(s) for s in found["certain"]]
    added = [tuple(s) for s in found["added"]]
    assert len(certain) == 3000
    assert {text[start:end] for _, start, end in added} <= {"ann.b(at)example.com", "212-555-0143"}
    taken = np.zeros(len(text), bool)
    for _, start, end in certain:
        taken[start:end] = True
    assert not any(taken[start:end].any() for _, start, end in added)


def test_announced_numbers_join_the_certain_ones(spark):
    rows = [(n, f"please call phone +1 (555) 010-{1000 + n}") for n in range(60)]
    rows += [(100 + n, f"my phone: (555) 010-{1000 + n}") for n in range(20)]
    added = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("id >= 100").select(F.size("added").alias("n"))
    assert added.agg(F.min("n")).first()[0] == 1


