"""Web archives, token alignment and rearranged texts against plain versions and round trips."""

import hashlib
import io
import os
import re
import zipfile
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkwise.llm import fill_in_middle, token_alignment, web_archives

SENTENCE = "The café – “quoted” — costs 12,50 €; naïve 日本語 text\n"
# Texts made up for these tests, sentinels and special tokens included on purpose.
TEXTS = [
    (1, None),
    (2, ""),
    (3, SENTENCE),
    (4, SENTENCE * 40),
    (4, SENTENCE * 40),
    (5, "no line end"),
    (6, "\n\n\n"),
    (7, "holds <S> itself\nand more\n"),
    (8, "an <|endoftext|> inside, </s> too\n  spaces   and\ttabs \r\n"),
    (9, "underlined ▁ block and 🙂 faces"),
    (10, "word " * 60000 + "\nlast"),
    (None, "a text\nwithout an id\n"),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The clashing column names must not disturb the operators.
    return spark.createDataFrame([(n, t, "x", 1) for n, t in TEXTS], "doc_id long, text string, id string, n int")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Rearranged texts


def moved(doc_id, text, seed=7, percent=100, spm=50):
    """The same result with plain strings."""
    digits = sha(f"{seed}:{'' if doc_id is None else doc_id}")
    h = [int(digits[k : k + 8], 16) for k in (0, 8, 16, 24)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return n, "plain", None, None, text
    low, high = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
    form = "spm" if h[3] % 100 < spm else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return n, form, len(prefix), len(middle), output


@pytest.mark.parametrize("options", [{}, {"seed": 3, "percent": 80, "spm_percent": 30}])
def test_rearranged_texts_match_plain_slices(docs, options):
    rows = fill_in_middle.fill_in_middle(docs, **options).collect()
    expected = [(n, *moved(n, t or "", *options.values()), sha(t or "")) for n, t in TEXTS]
    found = [(r["id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"], r["restored_sha256"]) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert all(r["output_sha256"] == sha(r["output"]) for r in rows)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_cutting_a_piece_table_twice_splits_its_pieces():
    table = fill_in_middle.PieceTable.over(b"abcdefgh").cut([3, 3, 5])
    assert [b"".join(b[s:e] for b, s, e in section) for section in table.sections] == [b"abc", b"", b"de", b"fgh"]
    turned = table.permuted((3, 1, 2, 0))
    assert turned.text() == b"fghdeabc" and turned.cut([1, 4]).text() == b"fghdeabc"
    assert [sum(e - s for _, s, e in section) for section in turned.cut([1, 4]).sections] == [1, 3, 4]
    assert turned.permuted(fill_in_middle.inverse((3, 1, 2, 0))).text() == b"abcdefgh"


# Web archives

HTML = "<p>a page that stands here more than once, with ümlauts</p>" * 3
PAGES = [
    (5, "https://one.example/a b", HTML),
    (3, "https://one.example/ü\nline", HTML),
    (9, None, HTML),
    (None, "https://none.example/", HTML),
    (7, "https://two.example/", None),
    (8, "https://two.example/x", ""),
    (1, "https://three.example/", "short"),
    (2, "https://three.example/", "short"),
    (4, "", "x" * 300_000),
    (6, "u", "Content-Length: 3\r\n\r\n" * 50),
    (6, "u", "Content-Length: 3\r\n\r\n" * 50),
]


def test_archived_pages_come_back_whole(spark, tmp_path, monkeypatch):
    pages = spark.createDataFrame([(n, u, h, "x") for n, u, h in PAGES], "page_id long, url string, html string, payload string").repartition(3)
    packages = web_archives.write_archives(pages, f"file://{tmp_path}/archives")
    rows = web_archives.read_archives(packages).collect()
    expected = []
    for n, url, html in PAGES:
        revisits = html == HTML and n != 3
        text = (html or "").encode()
        expected.append((n, url, "revisit" if revisits else "response", 3 if revisits else None, len(text), hashlib.sha256(text).hexdigest(), None if revisits else text))
    found = [(r["id"], r["url"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in rows]
    key = lambda r: (str(r[0]), str(r[1]))
    assert [r[:6] for r in sorted(found, key=key)] == [r[:6] for r in sorted(expected, key=key)]
    assert [r[6] or b"" for r in sorted(found, key=key)] == [r[6] or b"" for r in sorted(expected, key=key)]
    for (name,) in packages.select("package").collect():
        with zipfile.ZipFile(name.removeprefix("file://")) as package:
            assert package.testzip() is None and package.namelist() == [web_archives.ARCHIVE, web_archives.INDEX]


def test_no_pages_give_no_archives(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    packages = web_archives.write_archives(pages, f"file://{tmp_path}/none")
    assert packages.count() == 0 and web_archives.read_archives(packages).count() == 0


def test_directories_are_read_in_both_zip_forms(monkeypatch):
    def read(comment):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as package:
            for name in ("archive/a", "indexes/ü"):
                package.writestr(name, f"data of {name}")
            package.writestr(zipfile.ZipInfo("packed"), "z" * 99, zipfile.ZIP_DEFLATED)
            package.comment = comment
        file = pa.BufferReader(buffer.getvalue())
        members = web_archives.zip_members(file)
        stored = {n: file.read_at(m.size, web_archives.member_start(file, m)).decode() for n, m in members.items() if m.method == 0}
        assert stored == {n: f"data of {n}" for n in ("archive/a", "indexes/ü")}
        with pytest.raises(ValueError):
            web_archives.member_start(file, members["packed"])
        return buffer.getvalue()

    assert b"PK\6\6" not in read(b"a comment with PK\5\6 inside, which ends no file")
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    assert b"PK\6\6" in read(b"")
    with pytest.raises(ValueError):
        web_archives.zip_members(pa.BufferReader(b"no directory here"))


# Token alignment


def plain_alignment(texts):
    """All pairs of token occurrences of each text, compared byte by byte."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe, pieces = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bpe.encode_special_tokens = True
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in visible)}
    documents, counts = [], Counter()
    for text in texts:
        a = bpe.encode(f" {text or ''}", add_special_tokens=False).ids
        b = pieces.encode(text or "")
        parts_a = [bytes(letters[c] for c in bpe.id_to_token(t)) for t in a]
        parts_b = [bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p := pieces.id_to_piece(t)) else p.replace("▁", " ").encode() for t in b]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            documents.append(None)
            continue
        owner_a, owner_b = ([k for k, p in enumerate(parts) for _ in p] for parts in (parts_a, parts_b))
        links = sorted(set(zip(owner_a, owner_b)))
        groups = [([], [])]
        for at, (i, j) in enumerate(zip(owner_a, owner_b)):
            end_a, end_b = (owner[at + 1 : at + 2] != [k] for owner, k in ((owner_a, i), (owner_b, j)))
            groups[-1][0].extend([a[i]] * end_a)
            groups[-1][1].extend([b[j]] * end_b)
            if end_a and end_b:
                groups.append(([], []))
        documents.append((len(a), len(b), groups[:-1], pairs := [(a[i], b[j]) for i, j in links]))
        counts.update(pairs)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for found in documents:
        if found is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        n_a, n_b, groups, pairs = found
        written = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield n_a, n_b, len(groups), len(pairs), sum(counts[p] == best[p[1]] for p in pairs), sum(counts[p] for p in pairs), sha(written)


def test_alignment_matches_all_pairs_of_tokens(docs, monkeypatch):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    rows = token_alignment.align_tokens(docs, *files).collect()
    expected = [(n, *counts) for (n, _), counts in zip(TEXTS, plain_alignment([t for _, t in TEXTS]))]
    found = [(r["id"], *(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))) for r in rows]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert token_alignment.align_tokens(docs.where(F.lit(False)), *files).count() == 0
