"""Benchmark passages in a corpus, found by spaced seeds, with DataFrame functions only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import with_computed_once

#: Words looked at (1) and ignored (0). Among 15 aligned words with any three replaced, one of the masks fits somewhere.
MASKS = ("10100100111", "1110111", "11101000011")
#: An overlap is this many aligned words of which at least ``MIN_EQUAL`` are equal.
OVERLAP_WORDS = 15
MIN_EQUAL = 12
#: A window around a seed starts at most this many words before it.
BEFORE = OVERLAP_WORDS - min(map(len, MASKS))
#: Benchmark words searched for at once; each block of this size is broadcast and the corpus read again.
BLOCK_WORDS = 200_000


def words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(array: Column, at: Column) -> Column:
    """The hash of each mask at a position, with the mask's number."""
    hashes = [F.xxhash64(F.lit(number), *[F.get(array, at + k) for k, bit in enumerate(mask) if bit == "1"]) for number, mask in enumerate(MASKS)]
    return F.array(*hashes)


def _whole(array: Column, at: Column, size: int) -> Column:
    """The hash of all words of a short item."""
    return F.xxhash64(F.lit(-size), *[F.get(array, at + k) for k in range(size)])


def _equal_words(item: Column, doc: Column, seed: Column, at: Column) -> Column:
    """Which words around a seed are equal in item and document, as bits; the first stands for the word ``BEFORE`` places ahead of it."""
    same = lambda k: F.get(item, seed + (k - BEFORE)) == F.get(doc, at + (k - BEFORE))
    return reduce(Column.__add__, [F.when(same(k), F.lit(1 << k)).otherwise(F.lit(0)) for k in range(BEFORE + OVERLAP_WORDS)])


def _best_overlap(same: Column, size: Column, seed: Column) -> Column:
    """(equal words, minus the start in the item) of the best window of ``OVERLAP_WORDS`` item words around a seed."""
    width = F.least(F.lit(OVERLAP_WORDS), size)

    def window(k: int) -> Column:
        start = seed + (k - BEFORE)
        equal = F.bit_count(F.shiftright(same, k).bitwiseAND(F.lit((1 << OVERLAP_WORDS) - 1)))
        return F.when((start >= 0) & (start <= size - width), F.struct(equal.alias("equal"), (-start).alias("back")))

    return F.greatest(*[window(k) for k in range(BEFORE + 1)])


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a passage of a benchmark item, up to replaced words.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``end_word`` (the stretch
    of the document in which overlaps lie, in words) and ``equal_words`` (of the best window of 15). Every
    position of every text is hashed under each mask and joined to the hashes
    of the benchmark; around a hit, the aligned words are compared. Items of
    fewer than 12 words are found where all their words stand in a row. Null texts hold nothing. Repeated rows
    are reported once per ``doc_id``.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("item")).where(F.size("item") > 0).distinct()
    items = items.withColumn("key", F.xxhash64("item_id", "item"))
    short = sorted(r.n for r in items.where(F.size("item") < MIN_EQUAL).select(F.size("item").alias("n")).distinct().collect())
    blocks = -(-(items.agg(F.sum(F.size("item"))).first()[0] or 0) // BLOCK_WORDS) or 1

    texts = docs.select(F.col("doc_id").cast("long"), words(F.col("text")).alias("doc")).where(F.size("doc") > 0)
    places = texts.select("doc_id", "doc", F.posexplode("doc").alias("at", "_word"))
    probes = places.select("doc_id", "doc", "at", F.explode(F.concat(_seeds(F.col("doc"), F.col("at")), *[F.array(_whole(F.col("doc"), F.col("at"), n)) for n in short])).alias("seed"))

    def search(block: int) -> DataFrame:
        # At most about BLOCK_WORDS words, or one item.
        part = items.where(F.pmod("key", F.lit(blocks)) == block)
        starts = part.select("key", "item", F.posexplode("item").alias("item_at", "_word"))
        long = starts.where((F.size("item") >= MIN_EQUAL) & (F.col("item_at") <= F.size("item") - min(map(len, MASKS))))
        seeds = long.select("key", "item_at", F.explode(_seeds(F.col("item"), F.col("item_at"))).alias("seed"))
        for n in short:
            exact = starts.where((F.size("item") == n) & (F.col("item_at") == 0))
            seeds = seeds.unionByName(exact.select("key", "item_at", _whole(F.col("item"), F.col("item_at"), n).alias("seed")))
        hits = probes.join(F.broadcast(seeds), "seed").join(F.broadcast(part), "key")
        # Words are compared in generated code, without a function of array elements, so that no hit holds a copy of its document.
        compared = with_computed_once(hits, _same=_equal_words(F.col("item"), F.col("doc"), F.col("item_at"), F.col("at"))).select(
            "doc_id", "item_id", "item_at", "_same", (F.col("at") - F.col("item_at")).alias("shift"), F.size("item").alias("n"))
        found = with_computed_once(compared, best=_best_overlap(F.col("_same"), F.col("n"), F.col("item_at")))
        needed = F.least(F.lit(MIN_EQUAL), F.col("n"))
        start = (F.col("shift") - F.col("best.back")).alias("first_word")
        return found.where(F.col("best.equal") >= needed).select(
            "doc_id", "item_id", start, F.least(F.lit(OVERLAP_WORDS), "n").alias("width"), F.col("best.equal").alias("equal"))

    found = reduce(DataFrame.unionByName, [search(block) for block in range(blocks)])
    return found.groupBy("doc_id", "item_id").agg(
        F.greatest(F.lit(0), F.min("first_word")).alias("first_word"), F.max(F.col("first_word") + F.col("width")).alias("end_word"),
        F.max("equal").alias("equal_words"))
