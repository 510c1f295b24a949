"""Change feed of the hazard table: the inserted, updated and deleted rows of a refresh.

Successive table versions are diffed with a null-safe full outer join on the
natural key (``source_id``, or ``id`` for rows without one). The change rows
are appended as files to a folder that ``follow_changes`` reads as a stream,
so clients follow the table without polling it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.sinks import commit_version, version_path
from ..sources.tables import HAZARD_COLUMNS

CHANGE_SCHEMA = T.StructType([
    T.StructField("change", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("severity", T.IntegerType()),
    T.StructField("expires_at", T.TimestampType()),
    T.StructField("id", T.StringType()),
])


def _keyed(df: DataFrame, prefix: str) -> DataFrame:
    key = F.coalesce(F.concat(F.lit("s:"), F.col("source_id")), F.concat(F.lit("i:"), F.col("id")))
    return df.select(key.alias("_key"), *[F.col(c).alias(f"{prefix}{c}") for c in HAZARD_COLUMNS])


def hazard_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """INSERT, UPDATE or DELETE per changed key; unchanged rows are absent.

    Columns carry the after values, or the before values for a DELETE.
    """
    joined = _keyed(before, "b_").join(_keyed(after, "a_"), "_key", "full_outer")
    in_before = F.col("_key").isNotNull() & F.col("b_id").isNotNull()
    in_after = F.col("a_id").isNotNull()
    differs = reduce(lambda x, y: x | y, [~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")) for c in HAZARD_COLUMNS])
    change = (
        F.when(in_after & ~in_before, F.lit("INSERT"))
        .when(in_before & ~in_after, F.lit("DELETE"))
        .when(differs, F.lit("UPDATE"))
    )

    def side(c: str):
        return F.when(in_after, F.col(f"a_{c}")).otherwise(F.col(f"b_{c}"))

    return joined.select(
        change.alias("change"), side("source_id").alias("source_id"), side("type").alias("type"),
        side("severity").alias("severity"), side("expires_at").alias("expires_at"), side("id").alias("id"),
    ).where(F.col("change").isNotNull())


def append_changes(spark: SparkSession, changes: DataFrame, run: str, root: str | None = None) -> DataFrame:
    """Append a refresh's change rows to the change feed folder (once per run key)."""
    return commit_version(spark, changes.select(*CHANGE_SCHEMA.fieldNames()), "hazard_changes", run, root)[0]


def follow_changes(spark: SparkSession, root: str | None = None) -> DataFrame:
    """A stream of change rows as refreshes append them."""
    folder = version_path(spark, "hazard_changes", "x", root).rsplit("/", 1)[0]
    return spark.readStream.schema(CHANGE_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)
