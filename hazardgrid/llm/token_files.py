"""Token files of directly addressable codes: any token is read without decoding its neighbours.

An id is cut into chunks of eight bits, the lowest first. Level ``k`` holds the
``k``-th chunks of all ids that have one, and a bitmap that says which of them
continue on the next level. The rank of a set bit, the number of set bits
before it, is the place of the next chunk; a directory of counts makes that rank a
constant-time lookup. Frequent small ids take one byte.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import shared_root
from .tokens import END_ID, document_encoder

CHUNK_BITS = 8
#: Bits of a continuation bitmap covered by one entry of its rank directory.
RANK_BITS = 512
#: Ids per stored block. A longer document has a block of its own.
BLOCK_TOKENS = 1 << 20
#: Chunks of text whose ids a Python worker remembers, about 170 MB of them.
CACHED_CHUNKS = 800_000

BLOCK_SCHEMA = (
    "part long, block long, part_start long, n_tokens long, doc_ids array<long>, doc_ends array<long>, "
    "chunks array<binary>, continues array<binary>, ranks array<binary>"
)
_BLOCK = pa.schema([
    ("part", pa.int64()), ("block", pa.int64()), ("part_start", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("doc_ends", pa.list_(pa.int64())),
    ("chunks", pa.list_(pa.binary())), ("continues", pa.list_(pa.binary())), ("ranks", pa.list_(pa.binary())),
])
_READ = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])


def encode_levels(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """Chunks, continuation bitmaps and rank directories of unsigned 32-bit ids, one of each per level."""
    chunks, continues, ranks = [], [], []
    rest = ids.astype(np.uint32)
    while True:
        chunks.append(rest.astype(np.uint8).tobytes())
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        words = np.pad(bits, (0, -len(bits) % (RANK_BITS // 8))).reshape(-1, RANK_BITS // 8)
        before = np.cumsum(np.bitwise_count(words).sum(axis=1, dtype=np.uint32), dtype=np.uint32)
        continues.append(bits.tobytes())
        ranks.append(np.concatenate([np.zeros(1, np.uint32), before[:-1]])[: len(before)].tobytes())
        rest = rest[more] >> CHUNK_BITS
        if not len(rest):
            return chunks, continues, ranks


def decode_levels(chunks: list[bytes], continues: list[bytes]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for chunk, bitmap in zip(reversed(chunks), reversed(continues)):
        here = np.frombuffer(chunk, np.uint8).astype(np.uint32)
        if len(ids):
            more = np.unpackbits(np.frombuffer(bitmap, np.uint8), count=len(here), bitorder="little").view(bool)
            here[more] |= ids << CHUNK_BITS
        ids = here
    return ids


def token_at(chunks: list[bytes], continues: list[bytes], ranks: list[bytes], index: int) -> int:
    """The id at one place of a block, reading one chunk and at most one directory range per level."""
    value = 0
    for level, chunk in enumerate(chunks):
        value |= chunk[index] << CHUNK_BITS * level
        bitmap = continues[level]
        if not bitmap[index >> 3] >> (index & 7) & 1:
            break
        entry = index // RANK_BITS
        before = int.from_bytes(ranks[level][4 * entry:4 * entry + 4], "little")
        first = entry * RANK_BITS // 8
        part = int.from_bytes(bitmap[first:(index >> 3) + 1], "little")
        index = before + (part & (1 << index - entry * RANK_BITS) - 1).bit_count()
    return value


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = END_ID) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    A null or empty text is ``end_id`` alone. Repeated ids keep all their rows,
    ordered by text; a null id comes first. Other columns are ignored. Parts of
    the range-partitioned corpus are encoded and written independently. A
    Parquet row holds one block, so that a failed task leaves nothing behind
    and any store that Spark knows can hold the files.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = document_encoder(tokenizer, end_id, CACHED_CHUNKS)
        part, block, start = TaskContext.get().partitionId(), 0, 0
        names, ends, texts, held = [], [], [], 0

        def flush():
            levels = encode_levels(np.frombuffer(b"".join(texts), "<u4"))
            row = [part, block, start, held, names, ends, *levels]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, _BLOCK.types)], schema=_BLOCK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py())
                if names and held + len(ids) // 4 > BLOCK_TOKENS:
                    yield flush()
                    block, start = block + 1, start + held
                    names, ends, texts, held = [], [], [], 0
                held += len(ids) // 4
                names.append(doc_id)
                ends.append(held)
                texts.append(ids)
        if names:
            yield flush()

    source = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ordered = source.repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, BLOCK_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit ids. Only one total per part of
    the files meets in the running sum of the starts.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    starts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, names, ends, chunks, continues = (c[row].as_py() for c in batch.columns)
                ids = decode_levels(chunks, continues).astype("<u4")
                first = [0, *ends[:-1]]
                texts = [ids[a:b].tobytes() for a, b in zip(first, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array([start + a for a in first], pa.int64()), pa.array(texts, pa.binary())], schema=_READ)

    # One row per part of the files, so the blocks stay where they are.
    placed = blocks.join(F.broadcast(starts), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "doc_ends", "chunks", "continues")
    return placed.mapInArrow(run, "doc_id long, start long, ids binary")


def new_token_folder(spark: SparkSession) -> str:
    """A fresh folder for token files under the cluster's shared folder."""
    return f"{shared_root(spark)}/token-files/{uuid.uuid4().hex}"
