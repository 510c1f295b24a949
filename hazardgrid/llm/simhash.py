"""Near-duplicate documents by SimHash, found through Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .staging import lookup, staged, without_ids

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints whose classes are sent to every task at most, about 10 MB.
BROADCAST_CLASSES = 100_000

_GENERATOR = 0b101011100011  # of the perfect binary Golay code: 23 bits, 12 of them data, distance 7
_FINGERPRINTS = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
_KEYS = pa.schema([("fingerprint", pa.int64()), ("key", pa.int64())])


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: each bit is the majority over the hashes of its word shingles.

    A to Z are lower-cased and words are what ASCII white space separates. A
    text of fewer words is one shingle; a text without words gives zero.
    """
    import xxhash

    parts = text.lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[k:] for k in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), shingles), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    # Byte-wide sums of up to 255 rows each are much faster than wide ones over all rows.
    full = len(bits) // 255 * 255
    counts = bits[full:].sum(axis=0, dtype=np.int64)
    if full:
        counts += np.add.reduce(bits[:full].reshape(-1, 255, 64), axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(bits), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the fingerprint, as a signed long, of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], schema=_FINGERPRINTS)

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return source.mapInArrow(run, "doc_id long, fingerprint long")


class GolayKeys:
    """Nearby codewords of 23-bit words.

    The code is perfect: a word lies within three bits of exactly one codeword,
    the nearest. If two words differ in one bit at most, the nearest codeword of
    one lies within four bits of the other, and a word has six such codewords at most.
    """

    def __init__(self):
        single = []
        for bit in range(23):
            value = 1 << bit
            for high in range(22, 10, -1):
                if value >> high & 1:
                    value ^= _GENERATOR << high - 11
            single.append(value)
        self.tables = [np.zeros(256, np.int64) for _ in range(3)]
        for bit, syndrome in enumerate(single):
            table = self.tables[bit // 8]
            table[np.arange(256) >> bit % 8 & 1 == 1] ^= syndrome
        near: list[list[int]] = [[] for _ in range(2048)]
        for weight in range(5):
            for bits in combinations(range(23), weight):
                near[reduce(xor, (single[b] for b in bits), 0)].append(sum(1 << b for b in bits))
        # Missing entries repeat the nearest codeword.
        self.errors = np.array([(e + e[:1] * 6)[:6] for e in near], np.int64)

    def indices(self, words: np.ndarray) -> np.ndarray:
        """Data bits of the codewords within four bits of each word, the nearest first (repeats fill up to six)."""
        syndromes = self.tables[0][words & 255] ^ self.tables[1][words >> 8 & 255] ^ self.tables[2][words >> 16]
        return (words[:, None] ^ self.errors[syndromes]) >> 11


def fuzzy_keys(values: np.ndarray, golay: GolayKeys) -> np.ndarray:
    """Keys of 64-bit fingerprints, shape (n, 8, 6), the nearest codeword's first.

    Of four blocks of 16 bits, three differing bits leave one equal. They leave
    one of the two halves of the other 48 bits with one differing bit at most. So
    two such fingerprints share an equal block and a codeword near 23 bits of a half:
    the first key of one is among the six of the other.
    """
    values = values.view(np.uint64)
    keys = []
    for block in range(4):
        equal = (values >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)
        low = values & np.uint64((1 << 16 * block) - 1)
        rest = low | (values >> np.uint64(16 * block) >> np.uint64(16)) << np.uint64(16 * block)
        for half in range(2):
            word = (rest >> np.uint64(24 * half) & np.uint64((1 << 23) - 1)).astype(np.int64)
            keys.append((2 * block + half << 28) + (equal[:, None] << 12) + golay.indices(word))
    return np.stack(keys, axis=1)


def _keyed(prints: DataFrame, probe: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                values = batch.column(0).slice(at, 4096).to_numpy()
                keys = fuzzy_keys(values, golay)
                if probe:
                    new = np.ones(keys.shape, bool)
                    new[:, :, 1:] = keys[:, :, 1:] != keys[:, :, :1]
                    owner = np.broadcast_to(values[:, None, None], keys.shape)[new]
                    keys = keys[new]
                else:
                    keys, owner = keys[:, :, 0].ravel(), np.repeat(values, 8)
                yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(keys)], schema=_KEYS)

    return prints.select("fingerprint").mapInArrow(run, "fingerprint long, key long")


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in ``max_bits`` (at most 3) bits or fewer."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the keys find up to three differing bits")
    one = _keyed(prints, probe=False).withColumnRenamed("fingerprint", "a")
    other = _keyed(prints, probe=True).withColumnRenamed("fingerprint", "b")
    near = (F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    found = one.join(other.hint("merge"), "key").where(near)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _classes(docs: DataFrame, words: int, max_bits: int) -> DataFrame:
    """``doc_id``, ``fingerprint``, ``root`` (the fingerprint that names the class) and ``component_id`` of every row."""
    prints = staged(fingerprints(docs, words))
    groups = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(fingerprint_links(groups, max_bits))
    linked = groups.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left")
    linked = linked.withColumn("root", F.coalesce("root", "fingerprint"))
    least = linked.groupBy("root").agg(F.min("first").alias("component_id"))
    classes = linked.join(least.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return prints.join(lookup(classes, BROADCAST_CLASSES), "fingerprint")


def near_duplicate_classes(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id``, the least id reachable over links, for every row.

    Two documents are linked if their fingerprints differ in ``max_bits`` bits
    or fewer; documents without words share fingerprint zero. Equal
    fingerprints are joined as one, so copies cost no pairs. Repeated rows are
    returned each; a null ``doc_id`` never names a component unless it is alone
    in it. Only ``doc_id`` and ``text`` of ``docs`` are read.
    """
    return _classes(docs, words, max_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_class(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the least id.

    Rows that share an id are told apart by their texts: one of each class stays, so different texts are both kept.
    Rows without an id stay.
    """
    classes = staged(_classes(docs, words, max_bits))
    repeated = staged(classes.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return without_ids(docs, classes.where("doc_id != component_id"))
    kept = without_ids(docs, classes.where("doc_id != component_id").unionByName(repeated, allowMissingColumns=True))
    # The few rows with a shared id get fingerprints of their own again, by the hash of their texts.
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    shared = docs.join(repeated, "doc_id", "left_semi").withColumn("_text", text).dropDuplicates(["doc_id", "_text"])
    prints = fingerprints(shared.select(F.col("_text").alias("doc_id"), "text"), words).select(F.col("doc_id").alias("_text"), F.col("fingerprint").alias("_print")).distinct()
    first = classes.where("doc_id = component_id").select("doc_id", F.col("fingerprint").alias("_print"), F.col("root").alias("_root")).distinct()
    own = shared.join(prints, "_text").join(first, ["doc_id", "_print"]).dropDuplicates(["doc_id", "_root"])
    return kept.unionByName(own.select(docs.columns))
