"""Quality rules for documents and the hosts they come from."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import lookup, staged

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED = 0.5
#: A host is dropped if more than this share of its documents fails, after shrinking.
MAX_HOST_FAILURES = 0.5

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbols, repeated lines and repeated words of a UTF-8 text.

    Words are what ASCII white space separates. A line with a word is repeated
    if an equal one came before. A word is repeated if it lies in a window of three
    words that the text has twice or more, the first time included.
    """
    words = text.split()
    chars = sum(map(len, map(bytes.decode, words)))
    symbols = sum(map(text.count, (SYMBOLS[k:k + 1] for k in range(len(SYMBOLS)))))
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        times, end = Counter(windows), 0
        for at, window in enumerate(windows):
            if times[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


def document_counts(docs: DataFrame, host: str = "source") -> DataFrame:
    """``doc_id``, the host and the counts of ``text_counts`` for every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = zip(*[text_counts(t.as_py()) for t in batch.column(2)]) if batch.num_rows else [[]] * 5
            columns = [pa.array(c, pa.int64()) for c in counts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "host", *_COUNTS])

    text = F.coalesce("text", F.lit("")).cast("binary")
    source = docs.select(F.col("doc_id").cast("long"), F.col(host).cast("string").alias("host"), text.alias("text"))
    return source.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{c} long" for c in _COUNTS))


def fails(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether a document has too few words or repeats more than half of them."""
    return (n_words < MIN_WORDS) | (n_repeat_words > MAX_REPEATED * n_words)


def host_verdicts(counted: DataFrame) -> DataFrame:
    """``host``, ``failure_rate`` and ``host_kept`` from ``host`` and ``base_failed`` of all documents.

    The rates of all hosts give the mean and variance of a beta prior; a host's rate is
    the mean of its posterior. So a host with few documents is judged mostly
    by what is usual, and a large one by its own. A single host, or hosts of one rate, are taken as they are.
    """
    hosts = counted.where("host is not null").groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    rate = F.col("failed") / F.col("n")
    spread = hosts.agg(F.avg(rate).alias("m"), F.var_pop(rate).alias("v"))
    weight = F.when((F.col("v") > 0) & (F.col("m") * (1 - F.col("m")) > F.col("v")), F.col("m") * (1 - F.col("m")) / F.col("v") - 1)
    prior = spread.select("m", F.coalesce(weight, F.lit(0.0)).alias("w"))
    shrunk = (F.col("failed") + F.col("m") * F.col("w")) / (F.col("n") + F.col("w"))
    return hosts.join(F.broadcast(prior)).select(
        "host", shrunk.alias("failure_rate"), (shrunk <= MAX_HOST_FAILURES).alias("host_kept"))


def quality_verdicts(docs: DataFrame, host: str = "source") -> DataFrame:
    """Counts and verdicts of every row of ``docs``.

    ``base_failed`` is the document's own failure. ``kept`` is false for it and
    for all documents of a host that mostly fails. A null host is not judged,
    and a null text counts as empty. Repeated rows count each. The texts are read once; what is
    grouped and joined are counts.
    """
    counted = staged(document_counts(docs, host).withColumn("base_failed", fails(F.col("n_words"), F.col("n_repeat_words"))))
    joined = counted.join(lookup(host_verdicts(counted)), "host", "left")
    return joined.select(
        "doc_id", *_COUNTS, "base_failed", (~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).alias("kept"),
        F.col("host"), "failure_rate")
