"""Reports of the corpus operators over a data folder, one function per report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .archives import new_archive_folder, read_archives, write_archives
from .decontamination import benchmark_overlaps
from .license_scan import license_matches
from .manifest import folded, manifest, row_digest, witness_digest
from .packing import packed_sequences
from .phrases import collocations
from .quality_rules import quality_verdicts
from .secret_scan import KINDS, PATTERN_KINDS, secret_spans
from .simhash import near_duplicate_classes
from .token_files import new_token_folder, read_token_files, write_token_files
from .toxicity import THRESHOLD, toxicity_scores, train
from .wrappers import extract_text


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets per document: how many each pattern finds, the digest of those spans, and all spans."""
    found = secret_spans(_table(spark, data_dir, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_span_text(of(*PATTERN_KINDS)), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"),
        F.size(of(*KINDS[len(PATTERN_KINDS):])).cast("long").alias("n_structural"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licences and notices in documents, with where they stand."""
    return license_matches(_table(spark, data_dir, "documents"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training windows, with a checksum of its ids."""
    pieces = packed_sequences(_table(spark, data_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def _fold(doc_id: Column) -> Column:
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(3))


def training_row(doc_id: Column) -> Column:
    """Two of three documents, by a checksum of their id; the third is held out."""
    return _fold(doc_id) != 1


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of the held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = train(docs, _table(spark, data_dir, "labels"), training_row)
    scored = toxicity_scores(docs, model)
    return scored.select(
        "doc_id", F.coalesce(_fold(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "rejected")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and list where each document lies."""
    path = new_token_folder(spark)
    write_token_files(_table(spark, data_dir, "documents"), path)
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and the verdict for every document, its host's included."""
    return quality_verdicts(_table(spark, data_dir, "documents"))


def _tampered(doc_id: Column) -> Column:
    """One of seven rows, by a checksum of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 0


def manifest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, and whether each row, some of them with a changed length, still leads to its root."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    changed = [*fields[:3], F.col("n_chars") + 1, fields[4]]
    leaves = _table(spark, data_dir, "documents").select(
        "doc_id", "lang", row_digest(*fields).alias("leaf"), F.when(_tampered(F.col("doc_id")), row_digest(*changed)).alias("changed"))
    proved = manifest(leaves, "lang", "doc_id").withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("witness")))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", witness_digest(F.col("witness")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"))


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, read them back, and list what each record holds."""
    def page(uri: str) -> Column:
        return F.regexp_extract(uri, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    archives = write_archives(_table(spark, data_dir, "pages"), new_archive_folder(spark))
    return read_archives(archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem")


def phrase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return collocations(_table(spark, data_dir, "documents"))
