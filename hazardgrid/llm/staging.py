"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_root


def staged(df: DataFrame) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and return the written rows.

    The plan behind ``df`` then runs once however often the result is used, and
    a lost executor costs no recomputation, because the files are shared.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/staged/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Ids that are broadcast at most: about 100 MB in each executor.
BROADCAST_IDS = 1_000_000


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``ids``; rows with a null id stay.

    The ids are written first and counted: up to ``BROADCAST_IDS`` of them go to
    every task, so that the texts stay where they are; beyond, both sides are joined by id.
    """
    rejected = staged(ids.select("doc_id").where("doc_id is not null").distinct())
    return docs.join(sized(rejected, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def sized(written: DataFrame, most: int) -> DataFrame:
    """``written`` for a join: sent to every task if it has at most ``most`` rows, else sorted and merged by its keys.

    Rows are counted, because Spark would go by the size of the files: repeated values hardly take space there, but
    each row takes memory once it is sent, in Spark's driver too.
    """
    return F.broadcast(written) if written.count() <= most else written.hint("merge")


def lookup(df: DataFrame, most: int = BROADCAST_IDS) -> DataFrame:
    """``df`` written once, for a join: sent to every task if it has at most ``most`` rows, else joined by its keys."""
    return sized(staged(df), most)
