"""Mixing of sources to target weights, in blocks of words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkwise.llm.storage import stored

BLOCK_WORDS = 64
SHARDS = 4096
BUCKETS = 1024
SLOTS_PER_ROW = 16384
STEP = 2147483647  # a prime; steps of this size visit every block of a source before any comes again
WORD = r"[^\x20\x09-\x0D]++"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, weight, target)``: how many words the mix takes from each source.

    ``sizes`` holds ``source`` and ``size``. The sources, by code point and null
    last, get ``weights`` in turn and share ``share`` times all words. No
    target exceeds ``most`` times its source's size; what is above goes to the
    other sources by weight. All that is windowed here is one row per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = totals.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    everything = Window.partitionBy()
    fullest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    capacity = F.lit(most) * F.col("source_size")
    left = F.lit(share) * F.sum("source_size").over(everything) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / weight_left)
    full = level.withColumn("full", F.col("level") * F.col("weight") >= capacity)
    rate = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    return full.select("source", "source_size", "weight", F.coalesce(F.least(capacity, rate * F.col("weight")), capacity).alias("target"))


def _placed(docs: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Where each document's words stand in its source: ``start`` and ``size``.

    Documents follow each other by bucket of a hash of their id. Offsets are
    summed within a bucket and over the buckets, so no task sorts a source.
    """
    sizes = docs.select(
        F.col(id_column).alias("id"),
        F.col(source_column).cast("string").alias("source"),
        F.xxhash64(text_column).alias("version"),
        word_count(F.col(text_column).cast("string")).alias("size"),
    )
    sizes = stored(sizes.withColumn("bucket", F.pmod(F.xxhash64("id"), F.lit(BUCKETS)).cast("int")), "sizes")
    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col("source").alias("of"), F.col("bucket").alias("in_bucket"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("bucket_start")
    )
    inside = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("id", "version"), "id", "version")
    placed = sizes.withColumn("place", F.row_number().over(inside)).withColumn(
        "start", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    )
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in_bucket"))
    return placed.join(buckets, same).withColumn("start", F.col("start") + F.col("bucket_start")).drop("of", "in_bucket", "bucket_start")


def draw_blocks(targets: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 7) -> DataFrame:
    """``(source, block, shard, slot)``: the blocks that the mix takes, and the output shard of each.

    A source of ``source_size`` words has blocks of ``block_words`` and perhaps
    a shorter last one. It gets the number of slots whose words come nearest
    to its target, and at least one if it has a target at all. Each slot draws
    its shard, so the counts of a source over the shards are multinomial while
    their total is exact. A slot's number, mapped through the source's
    permutation, is the block it takes: the full blocks come first, then the
    short one, and no block comes again before all others of its source came.
    """
    size, target = F.col("source_size"), F.col("target")
    full, short = F.floor(size / block_words), size % block_words
    blocks = full + F.when(short > 0, 1).otherwise(0)
    rounds = F.floor(target / size)
    rest = target - rounds * size
    last_too = (short > 0) & (rest >= full * block_words + short / 2)
    more = F.when(last_too, blocks).otherwise(F.least(F.round(rest / block_words).cast("long"), full))
    slots = F.greatest(rounds * blocks + more, F.lit(1)).cast("long")
    planned = targets.where("source_size > 0 and target > 0").select("source", full.alias("full"), blocks.alias("blocks"), slots.alias("slots"))
    rows = planned.withColumn("from", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(SLOTS_PER_ROW))))
    rows = rows.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source", "from")
    last = F.least(F.col("from") + SLOTS_PER_ROW, F.col("slots")) - 1
    slots = rows.select("source", "full", "blocks", F.explode(F.sequence(F.col("from"), last)).alias("slot"))
    turn, full = F.col("slot") % F.col("blocks"), F.greatest("full", F.lit(1))
    turned = turn + F.pmod(F.xxhash64(F.lit(seed), "source"), full)
    block = (turned.cast("decimal(20,0)") * F.lit(STEP).cast("decimal(10,0)")) % full.cast("decimal(20,0)")
    stride = F.when(turn == F.col("full"), turn).when(full % STEP == 0, turned % full).otherwise(block.cast("long"))
    shard = F.pmod(F.xxhash64(F.lit(seed), "source", "slot"), F.lit(shards)).cast("int")
    return slots.select("source", stride.alias("block"), shard.alias("shard"), "slot")


def _passages(placed: DataFrame, targets: DataFrame, block_words: int) -> DataFrame:
    """Each document's share of each block it touches, with the number of times the mix takes that block."""
    uses = draw_blocks(targets, block_words).groupBy("source", "block").agg(F.count("*").alias("uses"))
    uses = uses.select(F.col("source").alias("of"), F.col("block").alias("taken_block"), "uses")
    end = F.col("start") + F.col("size")
    touched = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, touched)))
    same = F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("taken_block"))
    begin = F.greatest(F.col("start"), F.col("block") * block_words)
    words = F.least(end, (F.col("block") + 1) * block_words) - begin
    # The blocks taken grow with the corpus, although Spark expects few rows from a list of sources.
    return pieces.join(uses.hint("merge"), same, "left").select(
        *placed.columns, (begin - F.col("start")).alias("begin"), words.alias("words"), F.coalesce("uses", F.lit(0)).alias("uses")
    )


def words_taken(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """One row per row of ``docs``: ``id, source, size, source_size, target, taken``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included, at most twice its size. Null sources are one source; null and
    empty texts have no words and give none. The same table gives the same mix.
    """
    placed = _placed(docs, id_column, text_column, source_column)
    targets = stored(source_targets(placed, weights), "targets")
    passages = _passages(placed, targets, block_words)
    taken = passages.groupBy("source", "bucket", "place", "id", "size").agg(
        F.sum(F.coalesce(F.col("words") * F.col("uses"), F.lit(0))).cast("long").alias("taken")
    )
    named = targets.select(F.col("source").alias("of"), "source_size", "target")
    return taken.join(named, F.col("source").eqNullSafe(F.col("of"))).select("id", "source", "size", "source_size", "target", "taken")


def mix_documents(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), block_words: int = BLOCK_WORDS, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source"
) -> DataFrame:
    """The mix itself: ``docs`` with the words taken as their texts.

    A document comes once for each time the mix reaches it, up to twice; each
    copy holds the blocks taken that time, in the text's order with its own
    white space. Documents of which nothing is taken are not returned.
    Columns: ``row`` (all columns of ``docs``) and ``text``.
    """
    placed = _placed(docs, id_column, text_column, source_column)
    targets = stored(source_targets(placed, weights), "targets")
    passages = _passages(placed, targets, block_words).where("uses > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("uses"))))
    spans = F.array_sort(F.collect_list(F.struct("begin", "words")))
    copies = passages.groupBy("source", "bucket", "place", "id", "version", "copy").agg(spans.alias("spans"))
    numbered = docs.select(
        F.struct("*").alias("row"), F.col(id_column).alias("row_id"), F.xxhash64(text_column).alias("row_version"), F.col(source_column).cast("string").alias("row_source")
    )
    # Repeated rows have places of their own: one of them stands for all, once for each place.
    numbered = numbered.dropDuplicates(["row_id", "row_version", "row_source"])
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_version") == F.col("version")) & F.col("row_source").eqNullSafe(F.col("source"))
    words = F.regexp_extract_all(F.col(f"row.`{text_column}`").cast("string"), F.lit(rf"{WORD}[\x20\x09-\x0D]*+"), F.lit(0))

    def taken(all_words: Column) -> Column:
        return F.array_join(F.flatten(F.transform("spans", lambda s: F.slice(all_words, s["begin"].cast("int") + 1, s["words"].cast("int")))), "")

    # As the element of an array, the list of words is made once for a text, not once for each span.
    return numbered.join(copies.hint("merge"), same).select("row", F.element_at(F.transform(F.array(words), taken), 1).alias("text"))
