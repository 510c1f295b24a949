"""Collocations: phrases whose words occur together far more often than apart, counted by sorting suffixes.

Every word starts a suffix: its language, then up to four words of its piece of
text. A phrase is a prefix of all suffixes that start with it, so its occurrences lie
together in sorted order. Suffixes are routed to tasks by ranges of their
leading words. There a three-way quicksort splits pointers to suffixes by one word
after another: suffixes that equal the pivot share a phrase, and their number is
its count. Parts too small to hold a frequent phrase are abandoned unsorted.

Most suffixes start with a rare pair of words. A first pass counts pairs by their hashes, and these
suffixes are cut to their first word before they are routed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from urllib.parse import quote_from_bytes, unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .staging import lookup, staged

MAX_WORDS = 4
MIN_COUNT = 30
#: A phrase is only a part of a longer one that makes up this percentage of its occurrences.
PART_PERCENT = 80
#: Reported phrases of each language.
TOP = 2000
#: Language of documents that name none.
NO_LANG = "und"

#: Text whose equal suffixes are merged before they are routed; a task holds about twenty times as much.
MERGED_BYTES = 4 << 20
#: Bits, as a power of two, of the set that says which pairs of words may be frequent: 16 MB in each task. A fuller set
#: lets more rare pairs through, which costs time but changes no count.
PAIR_BITS = 27
#: Suffixes that one task sorts, about 150 MB of them.
TASK_SUFFIXES = 1_000_000
#: Frequent phrases that are sent to every task at most; about 300 bytes each there.
BROADCAST_PHRASES = 1_000_000
#: Parts that the phrases of a language are ranked in before the last ranking.
RANKING_PARTS = 64

# Pieces end at these characters; all become full stops. The null byte, which sorts before all others, stands
# between words, so one within a word becomes a byte that UTF-8 doesn't have.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_GAP, _NULL = b"\x00", b"\xff"
_LETTERS = bytes.maketrans(_ENDS + bytes(range(65, 91)) + b"\t" + _GAP, b"." * len(_ENDS) + bytes(range(97, 123)) + b" " + _NULL)

_PAIR = pa.schema([("pair", pa.int64()), ("n", pa.int64())])
_SUFFIX = pa.schema([("suffix", pa.binary()), ("n", pa.int64())])
_PHRASE = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])


def _parts(text: bytes, size: int) -> Iterator[bytes]:
    """The text in lower case, cut at ends of pieces into parts of at least ``size`` bytes."""
    text, start = text.translate(_LETTERS), 0
    while start < len(text):
        end = text.find(b".", start + size) + 1 or len(text)
        yield text[start:end]
        start = end


def _words(text: bytes, words: int) -> tuple[np.ndarray, pa.Array, int]:
    """Word numbers of a text that ``_parts`` made, with ``words`` ends of pieces after it; the words in order; the number of an end."""
    split = pc.split_pattern(pa.array([text.replace(b".", b" . ") + b" ." * words], pa.binary()), b" ").flatten()
    tokens = split.filter(pc.not_equal(pc.binary_length(split), 0)).dictionary_encode()
    by_name = pc.sort_indices(tokens.dictionary)
    number = np.empty(len(by_name), np.int64)
    number[by_name.to_numpy()] = np.arange(len(by_name))
    return number[tokens.indices.to_numpy()], tokens.dictionary.take(by_name), int(number[tokens.dictionary.index(b".").as_py()])


def _pair_keys(lang: str, names: pa.Array, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each pair of words in its language."""
    seed = xxhash.xxh32_intdigest(lang.encode())
    hashes = np.array([xxhash.xxh3_64_intdigest(name, seed) for name in names.to_pylist()], np.uint64)
    return hashes[first] * np.uint64(0x9E3779B97F4A7C15) + hashes[second]


def pairs(lang: str, text: bytes) -> pa.RecordBatch:
    """The different pairs of neighbouring words in a text that ``_parts`` made, by their hashes, and how often each occurs."""
    at, names, end = _words(text, 2)
    inside = (at[:-1] != end) & (at[1:] != end)
    keys, n = np.unique(_pair_keys(lang, names, at[:-1][inside], at[1:][inside]), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n, pa.int64())], schema=_PAIR)


def suffixes(lang: str, text: bytes, words: int, may_be_frequent: np.ndarray) -> pa.RecordBatch:
    """The different suffixes of a text that ``_parts`` made, in order, and how often each occurs."""
    at, names, end = _words(text, words)
    starts = np.flatnonzero(at[:len(at) - words] != end)
    slots = _pair_keys(lang, names, at[starts], at[starts + 1]) >> np.uint64(64 - PAIR_BITS)
    paired = (may_be_frequent[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)

    inside, order, columns = np.ones(len(starts), bool), np.zeros(len(starts), np.int64), []
    for k in range(words):
        word = at[starts + k]
        inside = inside & (word != end) & (paired if k else True)
        columns.append(np.where(inside, word, -1))
        # Suffixes that are equal up to here have equal numbers, in the order of their words.
        order = np.unique(order * (len(names) + 1) + columns[-1] + 1, return_inverse=True)[1]
    _, first, n = np.unique(order, return_index=True, return_counts=True)
    parts = [names.take(pa.array(c[first], mask=c[first] < 0)) for c in columns]
    head = pa.array([quote_from_bytes(lang.encode()).encode()] * len(first), pa.binary())
    joined = pc.binary_join_element_wise(head, *parts, pa.scalar(_GAP, pa.binary()), null_handling="skip")
    return pa.RecordBatch.from_arrays([joined, pa.array(n, pa.int64())], schema=_SUFFIX)


def _codes(suffix: pa.Array, depth: int) -> tuple[np.ndarray, pa.Array]:
    """A row of word numbers for each suffix, -1 after its last word, and the words."""
    split = pc.split_pattern(suffix, _GAP)
    words = split.flatten().dictionary_encode()
    lengths = pc.list_value_length(split).to_numpy()
    row = np.repeat(np.arange(len(suffix)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes = np.full((len(suffix), depth), -1, np.int32, order="F")
    codes[row, column] = words.indices.to_numpy()
    return codes, words.dictionary


def frequent_prefixes(codes: np.ndarray, n: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(a row that has it, its length, its count) of every prefix that ``least`` or more suffixes start with."""
    parts = [(np.arange(len(codes)), 0)]
    while parts:
        rows, depth = parts.pop()
        if n[rows].sum() < least:
            continue
        words = codes[rows, depth]
        pivot = words[len(words) // 2]
        parts += [(rows[words < pivot], depth), (rows[words > pivot], depth)]
        equal = rows[words == pivot]
        count = int(n[equal].sum())
        if pivot >= 0 and count >= least:
            yield int(equal[0]), depth + 1, count
            if depth + 1 < codes.shape[1]:
                parts.append((equal, depth + 1))


def _rare_prefixes(codes: np.ndarray, n: np.ndarray, edges: set[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Prefixes of the first and last suffix that are rare here; the ranges beside this one may hold more of them."""
    seen = set()
    for edge in edges:
        rows = np.arange(len(codes))
        for depth, word in enumerate(codes[edge].tolist()):
            rows = rows[codes[rows, depth] == word]
            prefix, count = tuple(codes[edge, :depth + 1].tolist()), int(n[rows].sum())
            if word >= 0 and count < least and prefix not in seen:
                seen.add(prefix)
                yield edge, depth + 1, count


def _frequent_pairs(counted: DataFrame, least: int) -> np.ndarray:
    """A set of bits that holds the upper bits of every frequent pair's hash; its size is fixed."""
    slot = F.shiftrightunsigned("pair", 64 - PAIR_BITS)
    often = counted.groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int"))
    filled = often.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << PAIR_BITS - 6, np.uint64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return bits


def phrase_counts(docs: DataFrame, words: int = MAX_WORDS, least: int = MIN_COUNT, merged_bytes: int = MERGED_BYTES, task_suffixes: int = TASK_SUFFIXES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of every phrase of up to ``words`` words that occurs ``least`` times or more.

    The empty phrase has the number of words of its language.
    """
    def merged(count: Callable[[str, bytes], pa.RecordBatch]) -> Callable:
        """Apply ``count`` to the texts of a task, ``merged_bytes`` of them at a time."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            texts, held = defaultdict(list), 0
            for batch in batches:
                for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    for part in _parts(text.as_py(), merged_bytes):
                        texts[lang].append(part)
                        held += len(part)
                        if held >= merged_bytes:
                            yield from (count(name, b".".join(parts)) for name, parts in texts.items())
                            texts, held = defaultdict(list), 0
            yield from (count(name, b".".join(parts)) for name, parts in texts.items())

        return run

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _SUFFIX).combine_chunks()
        if not len(rows):
            return
        suffix, n = rows["suffix"].chunk(0), rows["n"].to_numpy()
        codes, names = _codes(suffix, words + 1)
        ends = pc.min_max(suffix)
        edges = {suffix.index(ends[side]).as_py() for side in ("min", "max")}
        found = [*frequent_prefixes(codes, n, least), *_rare_prefixes(codes, n, edges, least)]
        for start in range(0, len(found), 10_000):
            batch = []
            for row, depth, count in found[start:start + 10_000]:
                lang, *phrase = (names[code].as_py() for code in codes[row, :depth].tolist())
                batch.append((unquote(lang.decode()), b" ".join(phrase).replace(_NULL, _GAP).decode(), count))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*batch), _PHRASE.types)], schema=_PHRASE)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    frequent = _frequent_pairs(texts.mapInArrow(merged(pairs), "pair long, n long"), least)
    routed = staged(texts.mapInArrow(merged(lambda lang, text: suffixes(lang, text, words, frequent)), "suffix binary, n long"))
    tasks = routed.count() // task_suffixes + 1
    found = routed.repartitionByRange(tasks, "suffix").mapInArrow(count, "lang string, phrase string, n long")
    return found.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _phrase(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def collocations(
    docs: DataFrame, words: int = MAX_WORDS, least: int = MIN_COUNT, part_percent: int = PART_PERCENT, top: int = TOP, **sizes: int
) -> DataFrame:
    """The ``top`` phrases of two to ``words`` words of each language, by how much their words stick together.

    ``a`` counts the phrase. Of all ways to cut it in two, the one with the lowest ``score``, 2,000,000 a / (l + r),
    counts, and of equal ones the first; ``l`` and ``r`` count its two parts, ``n`` all words of the language. Phrases that
    are part of a longer one in ``part_percent`` of their occurrences are left out. Equal scores are ranked by
    ``a``, then by the phrase's bytes.

    Null and empty texts have no words; a null language is ``und``. Repeated rows count as often as they occur. Texts
    may have any length. Other columns are ignored. Without a frequent phrase there are no rows.
    """
    counted = lookup(phrase_counts(docs, words, least, **sizes), BROADCAST_PHRASES)
    split = F.split("phrase", " ")
    several = counted.withColumns({"words": split, "size": F.size(split)}).where("size > 1")

    cuts = several.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", F.col("n").alias("a"), "k", _phrase("words", 1, F.col("k")).alias("left"), _phrase("words", F.col("k") + 1, F.col("size")).alias("right"))
    for part, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counted.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # Decimals hold the product whatever the counts are.
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: _phrase("words", start, length))))
    longer = several.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    own = weakest.join(longer, ["lang", "phrase"], "left").where(
        f"longer is null or 100 * cast(longer as decimal(20, 0)) < {int(part_percent)} * cast(a as decimal(20, 0))")

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = own.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS)).alias("part"))
    for group in (["lang", "part"], ["lang"]):
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best)).cast("long")).where(F.col("rank") <= top)
    total = counted.where("phrase = ''").select("lang", "n")
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
