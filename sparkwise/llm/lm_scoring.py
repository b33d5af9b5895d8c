"""Language-model scores of documents: a byte model and a word baseline."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkwise.llm.context_tree import DEPTH, STEM, Nodes, Predictions, predict, score, summed, weigh
from sparkwise.llm.storage import stored

BLOCK_BYTES = 20 << 20
#: A block's grams are handled in as many parts, by their last two bytes.
RANGES = 32
SUBTREE_PARTS_PER_BLOCK = 4
SLICE_BYTES = 2 << 20
#: Words are never empty, so the empty string can stand for the end of a text.
END = ""
ASKED = "block int, bucket int, words binary, grams binary, times binary"
ASKED_ARROW = pa.schema({"block": pa.int32(), "bucket": pa.int32()} | {name: pa.binary() for name in ("words", "grams", "times")})


def score_documents(docs: DataFrame, trains: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Scores of every document under models learnt from those where ``trains`` holds.

    Columns: ``id``, ``trains``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under word frequencies
    with one added to each), ``score`` (log10 probability of the text's bytes by
    context-tree weighting) and ``bits_per_byte``.

    Both models read A-Z in lower case. A text ends with one more token, and
    one more byte, the end; null and empty texts consist of it alone. Where
    ``trains`` is null the document is only scored.

    Both models grow with the corpus, so they are joined to the documents, not
    broadcast: documents are dealt to blocks of about ``BLOCK_BYTES`` of text, and
    each block asks once for the counts of its distinct words and for the
    probabilities of its distinct grams (a byte with its context). Both travel
    packed, by bucket of a hash. A task holds a block of texts, and the grams of
    one range at a time; a longer text is held as a whole.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_column).cast("string")))).first()[0]
    blocks = max(1, -(-(size or 0) // BLOCK_BYTES))
    texts = docs.select(
        F.pmod(F.xxhash64(id_column, text_column), F.lit(blocks)).cast("int").alias("block"),
        F.col(id_column).cast("long").alias("id"),
        F.coalesce(trains, F.lit(False)).alias("trains"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = pa.Table.from_batches(batches)
        yield from _packed_words(documents, blocks)
        yield from _block_grams(documents, blocks)

    asked = stored(texts.groupBy("block").applyInArrow(ask, ASKED), "asked")
    words = asked.where("words is not null").select("block", "bucket", "words", "times").groupBy("bucket")
    counts = stored(words.applyInArrow(_total_words, "block int, words binary, totals binary, tokens long, distinct long"), "word-counts")
    train_tokens, distinct = counts.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))).first()
    chances = gram_chances(asked.where("grams is not null").select("block", "bucket", "grams", "times"), blocks)
    answers = counts.drop("tokens", "distinct").unionByName(chances, allowMissingColumns=True)

    def score_block(documents: pa.Table, found: pa.Table) -> pa.Table:
        return _score_block(documents, found, train_tokens, distinct, blocks)

    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score_block,
        "id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double",
    )


def _words(texts: pa.ChunkedArray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of the texts and an end for each text, with the number of the text each stands in."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.cast(pa.large_string()))).combine_chunks()
    owners, found = pc.list_parent_indices(lists), pc.list_flatten(lists)
    real = pc.not_equal(found, "")
    ends = pa.array([END] * len(texts), pa.large_string())
    encoded = pa.concat_arrays([found.filter(real), ends]).dictionary_encode()
    return encoded, np.concatenate([owners.filter(real).to_numpy(), np.arange(len(texts))])


def _slices(documents: pa.Table) -> Iterator[pa.Table]:
    """Runs of documents with a few megabytes of text; a longer text is a run of its own."""
    ends = np.cumsum(pc.binary_length(documents["text"]).to_numpy().astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        # A copy: splitting texts of a slice that shares its buffers gives broken words.
        yield documents.slice(start, end - start).take(pa.array(np.arange(end - start)))
        start = end


def _block_words(documents: pa.Table) -> pa.Table:
    """The distinct words of a block, each with its count in the training documents."""
    found = []
    for some in _slices(documents):
        encoded, owners = _words(some["text"])
        trains = some["trains"].to_numpy()[owners]
        counts = np.bincount(encoded.indices.to_numpy()[trains], minlength=len(encoded.dictionary))
        found.append(pa.table({"word": encoded.dictionary.cast(pa.string()), "n": counts.astype(np.int64)}))
    return pa.concat_tables(found).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])


def _packed_words(documents: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct words of a block by bucket, each with its count in the training documents."""
    found = _block_words(documents)
    words, times = found["word"].cast(pa.binary()).to_pylist(), found["n"].to_numpy()
    bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
    order = np.argsort(bucket, kind="stable")
    names, starts = np.unique(bucket[order], return_index=True)
    for name, some in zip(names, np.split(order, starts[1:])):
        packed = zstandard.compress(b"\n".join([words[k] for k in some]), 3)
        row = {"block": documents["block"][0].as_py(), "bucket": int(name), "words": packed, "times": _pack(times[some])}
        yield pa.RecordBatch.from_pylist([row], ASKED_ARROW)


def _unpack_words(packed: pa.Scalar) -> pa.Array:
    return pa.array(zstandard.decompress(packed.as_py()).split(b"\n"), pa.string())


def _total_words(packed: pa.Table) -> pa.Table:
    """For the words of each row how often the training documents hold them; in the first row the sums over the bucket."""
    words = [_unpack_words(w) for w in packed["words"]]
    encoded = pa.chunked_array(words).combine_chunks().dictionary_encode()
    at = encoded.indices.to_numpy()
    totals = np.bincount(at, np.concatenate([_unpack(t.as_py()) for t in packed["times"]]), len(encoded.dictionary)).astype(np.int64)
    rest = [0] * (len(words) - 1)
    own = np.split(totals[at], np.cumsum([len(w) for w in words])[:-1])
    return pa.table(
        {
            "block": packed["block"],
            "words": packed["words"],
            "totals": pa.array(map(_pack, own), pa.binary()),
            "tokens": pa.array([int(totals.sum()), *rest], pa.int64()),
            "distinct": pa.array([int((totals > 0).sum()), *rest], pa.int64()),
        }
    )


def _pack(values: np.ndarray) -> bytes:
    """Integers as the compressed bytes of their steps, all lowest bytes first: sorted or small ones become short."""
    return zstandard.compress(np.diff(values, prepend=0).astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<i8").ravel())


def _hashed(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)


def _range(last: np.ndarray, before: np.ndarray) -> np.ndarray:
    """The range of grams by their last byte and the one before it, both as unsigned bytes."""
    return (last * np.uint8(77) + before * np.uint8(151)) // np.uint8(256 // RANGES)


def _buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of each gram; the grams of a range have buckets of their own."""
    own = _range(keys.astype(np.uint8), (keys >> 8).astype(np.uint8)).astype(np.int32)
    return own + RANGES * _hashed(keys, -(-buckets // RANGES))


class _Block:
    """The bytes of a block's texts, each with an end byte, from which grams are read range by range."""

    def __init__(self, documents: pa.Table):
        texts = documents["text"]
        self.lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        self.ends = np.cumsum(self.lengths + DEPTH)
        self.data = np.zeros(self.ends[-1], np.uint8)
        self.ranges = np.full(self.ends[-1], RANGES, np.uint8)
        for end, length, text in zip(self.ends, self.lengths, texts):
            own = slice(end - length, end)
            self.data[end - length : end - 1] = np.frombuffer(text.as_buffer().to_pybytes().lower(), np.uint8)
            self.ranges[own] = _range(self.data[own], self.data[end - length - 1 : end - 1])

    def grams(self, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Every gram of a range as one integer, with the place of its document."""
        at = np.flatnonzero(self.ranges == own).astype(np.int32 if len(self.data) < 2**31 else np.int64)
        keys = self.data[at].astype(np.int64)
        for back in range(1, DEPTH + 1):
            keys |= self.data[at - back].astype(np.int64) << (8 * back)
        return keys, np.searchsorted(self.ends, at, "right")


def _block_grams(documents: pa.Table, buckets: int) -> Iterator[pa.RecordBatch]:
    """The distinct grams of a block by bucket, each with its count in the training documents."""
    block, trains = _Block(documents), documents["trains"].to_numpy()
    for own in range(RANGES):
        keys, owners = block.grams(own)
        marked, n = np.unique(keys << 1 | trains[owners], return_counts=True)
        keys, times = summed(marked >> 1, n * (marked & 1))
        bucket = _hashed(keys, -(-buckets // RANGES))
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        for name, some in zip(names, np.split(order, starts[1:])):
            row = {"block": documents["block"][0].as_py(), "bucket": own + RANGES * int(name), "grams": _pack(keys[some]), "times": _pack(times[some])}
            yield pa.RecordBatch.from_pylist([row], ASKED_ARROW)


def _score_block(documents: pa.Table, found: pa.Table, train_tokens: int, distinct: int, buckets: int) -> pa.Table:
    counts, chances = found.filter(pc.is_valid(found["words"])), found.filter(pc.is_valid(found["log2p"]))
    words = pa.chunked_array([_unpack_words(w) for w in counts["words"]]).combine_chunks()
    totals = np.concatenate([_unpack(t.as_py()) for t in counts["totals"]])
    scored = []
    for some in _slices(documents):
        encoded, owners = _words(some["text"])
        at = pc.index_in(encoded.dictionary.cast(pa.string()), words).to_numpy()
        seen = totals[at][encoded.indices.to_numpy()]
        rows = some.num_rows
        scored.append(
            pa.table(
                {
                    "id": some["id"],
                    "trains": some["trains"],
                    "n_tokens": np.bincount(owners, minlength=rows).astype(np.int64),
                    "n_known": np.bincount(owners[seen > 0], minlength=rows).astype(np.int64),
                    "train_tokens": np.full(rows, train_tokens, np.int64),
                    "base_score": np.bincount(owners, np.log10((seen + 1) / (train_tokens + distinct + 1)), rows),
                }
            )
        )
    bits, lengths = _code_lengths(documents, chances, buckets)
    return pa.concat_tables(scored).append_column("score", pa.array(-bits * np.log10(2))).append_column("bits_per_byte", pa.array(bits / lengths))


def _code_lengths(documents: pa.Table, chances: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bits that the byte model needs for each text, and the texts' lengths in bytes, ends included."""
    block, answers = _Block(documents), dict(zip(chances["bucket"].to_pylist(), chances["log2p"]))
    bits = np.zeros(documents.num_rows)
    for own in range(RANGES):
        keys, owners = block.grams(own)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.diff(keys, prepend=-1) != 0
        bucket = _hashed(keys[first], -(-buckets // RANGES))
        log2p = np.empty(len(bucket))
        log2p[np.argsort(bucket, kind="stable")] = np.frombuffer(b"".join(answers[own + RANGES * int(k)].as_py() for k in np.unique(bucket)), "<f4")
        bits -= np.bincount(owners[order], log2p[np.cumsum(first) - 1], len(bits))
    return bits, block.lengths


def _merged(runs: Iterator[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all runs with their summed counts. A run waits until as much has gathered as was merged before."""
    keys, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for run in runs:
        waiting.append(run)
        if sum(len(k) for k, _ in waiting) > max(len(keys), 1 << 20):
            keys, times = summed(*(np.concatenate(x) for x in zip((keys, times), *waiting)))
            waiting = []
    return summed(*(np.concatenate(x) for x in zip((keys, times), *waiting)))


def gram_chances(asked: DataFrame, buckets: int) -> DataFrame:
    """``(block, bucket, log2p)``: for the packed grams of each row of ``asked`` their log2 probabilities, in the same order.

    Counts are summed by bucket. Subtrees of the context trees are weighted in
    parts, each with all contexts that end in the same ``STEM`` bytes. The
    driver joins them at the stem, whose size does not follow the corpus, and
    hands the stem's predictions to the subtrees.
    """
    parts = buckets * SUBTREE_PARTS_PER_BLOCK

    def total(packed: pa.Table) -> pa.Table:
        keys, times = _merged((_unpack(k.as_py()), _unpack(t.as_py())) for k, t in zip(packed["grams"], packed["times"]))
        return pa.table({"part": _hashed(keys >> 8 & ((1 << 8 * STEM) - 1), parts), "gram": keys, "n": times})

    counted = asked.select("bucket", "grams", "times").groupBy("bucket").applyInArrow(total, "part int, gram long, n long")
    subtrees = stored(counted.groupBy("part").applyInArrow(_subtree, "grams binary, times binary, bit int, node long, log_p double, zeros double, ones double"), "subtrees")
    ends = subtrees.where("bit is not null").groupBy("bit", "node").agg(*(F.sum(c).alias(c) for c in ("log_p", "zeros", "ones")))
    stem = asked.sparkSession.sparkContext.broadcast(_stem(ends.toArrow()))

    def score_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, t in zip(batch["grams"], batch["times"]):
                keys, times = _unpack(k.as_py()), _unpack(t.as_py())
                seen = times > 0
                weights, _ = weigh(keys[seen], times[seen], DEPTH, STEM)
                log2p = score(keys, predict(weights, STEM, stem.value)).astype(np.float32)
                yield pa.record_batch([pa.array(_buckets(keys, buckets)), pa.array(keys), pa.array(log2p)], ["bucket", "gram", "log2p"])

    scored = subtrees.where("grams is not null").select("grams", "times").mapInArrow(score_subtrees, "bucket int, gram long, log2p float")

    def answer(packed: pa.Table, scores: pa.Table) -> pa.Table:
        keys = scores["gram"].to_numpy()
        order = np.argsort(keys)
        keys, log2p = keys[order], scores["log2p"].to_numpy()[order]
        found = [log2p[np.searchsorted(keys, _unpack(k.as_py()))].astype("<f4").tobytes() for k in packed["grams"]]
        return pa.table({"block": packed["block"], "bucket": packed["bucket"], "log2p": pa.array(found, pa.binary())})

    questions = asked.select("block", "bucket", "grams").groupBy("bucket")
    return questions.cogroup(scored.groupBy("bucket")).applyInArrow(answer, "block int, bucket int, log2p binary")


def _subtree(counted: pa.Table) -> pa.Table:
    """The packed grams of a part, then what the stem needs of them.

    For bits 0 to 7 these are the sums over the shortest nodes by the node one
    byte shorter; as bit 8 come the counts of the grams of the stem, in ``ones``.
    """
    keys, times = summed(counted["gram"].to_numpy(), counted["n"].to_numpy())
    seen = times > 0
    _, nodes = weigh(keys[seen], times[seen], DEPTH, STEM)
    bits, names, sums = [], [], []
    for bit, (own, *values) in enumerate(nodes):
        shorter, at = np.unique(own & ((1 << (8 * (STEM - 1) + bit)) - 1), return_inverse=True)
        names.append(shorter)
        sums.append([np.bincount(at, v, len(shorter)) for v in values])
        bits.append(np.full(len(shorter), bit, np.int32))
    short, n = summed(keys[seen] & ((1 << 8 * STEM) - 1), times[seen])
    names.append(short)
    sums.append([np.zeros(len(short)), np.zeros(len(short)), n.astype(float)])
    bits.append(np.full(len(short), 8, np.int32))
    log_p, zeros, ones = (np.concatenate(x) for x in zip(*sums))
    rows = len(log_p)
    packed = [pa.array([p] + [None] * rows, pa.binary()) for p in (_pack(keys), _pack(times))]
    rest = [pa.concat_arrays([pa.nulls(1, a.type), a]) for a in map(pa.array, (np.concatenate(bits), np.concatenate(names), log_p, zeros, ones))]
    return pa.table([*packed, *rest], ["grams", "times", "bit", "node", "log_p", "zeros", "ones"])


def _stem(ends: pa.Table) -> list[list[Predictions]]:
    """Predictions for the contexts shorter than ``STEM`` bytes."""
    bit, *columns = (ends[c].to_numpy() for c in ("bit", "node", "log_p", "zeros", "ones"))
    above = [Nodes(*(c[bit == b] for c in columns)) for b in range(8)]
    short = bit == 8
    weights, _ = weigh(columns[0][short], columns[3][short].astype(np.int64), STEM - 1, 0, above)
    return predict(weights, 0)
