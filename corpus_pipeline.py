"""The training corpus: documents cleaned, deduplicated and packed, stage by stage.

Each stage is written as Parquet and read again by the next, so a stage that
fails is the only one to repeat.

Null and empty texts are kept by all filters and packed as an end token; of several, one stays as they are copies of
each other. Rows without an id are never removed. Rows that share an id are one document to the toxicity and
benchmark stages, and go together; the duplicate stage tells them apart by their texts. Columns beside those of
documents are carried along. An empty table gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardgrid.llm.decontamination import benchmark_overlaps
from hazardgrid.llm.packing import packed_sequences
from hazardgrid.llm.queries import training_row
from hazardgrid.llm.secret_scan import redacted
from hazardgrid.llm.simhash import one_of_each_class
from hazardgrid.llm.staging import staged, without_ids
from hazardgrid.llm.toxicity import train, without_toxic

#: Equal words, in their order, that show a benchmark item in a document.
LEAK_WORDS = 12


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the labelled ones, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return without_toxic(docs, train(docs, labels, training_row))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate class."""
    return one_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark.

    Ordinary texts hold a benchmark's short items, such as a name, by chance; only ``LEAK_WORDS`` words or more count as a leak.
    """
    overlaps = benchmark_overlaps(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return without_ids(docs, overlaps.where(F.col("equal_words") >= LEAK_WORDS))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    return redacted(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training windows, token ids included."""
    return packed_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
