"""Shared pieces of the query plans: defaults, table loading and run keys."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.hazards import active_hazards, ts
from ..sources.tables import read_table

# The instant every query is evaluated at unless told otherwise.
DEFAULT_AS_OF = "2026-03-27T13:30:00Z"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of the data folder; the plans evaluate instants in UTC, so the session is set to it."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return read_table(spark, data_dir, name)


def live_hazards(spark: SparkSession, data_dir: str, as_of: str, min_severity: int = 1) -> DataFrame:
    return active_hazards(table(spark, data_dir, "hazard_snapshot"), as_of, min_severity)


def unexpired_hazards(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    """Every stored hazard that has not expired, whatever its type and severity."""
    return table(spark, data_dir, "hazard_snapshot").where(F.col("expires_at") > ts(as_of))


def run_key(*parts) -> str:
    """A version key of the folders (named by path) and the parameters of a run.

    Inputs may change under a run's folder; the run that a key names stays the same.
    """
    folders = [str(p).rstrip("/") for p in parts if "/" in str(p)]
    digest = hashlib.sha256("\n".join(folders).encode()).hexdigest()[:16]
    return "-".join([digest, *[str(p) for p in parts if "/" not in str(p)]])


def commit_with_report(
    spark: SparkSession,
    df: DataFrame,
    table_name: str,
    key: str,
    metrics: dict,
    root: str | None = None,
    extra: Callable[[], dict] | None = None,
    drop: tuple[str, ...] = (),
    keep=None,
) -> tuple[DataFrame, dict]:
    """Write ``df`` as a new table version and store its run counts.

    The counts are collected by ``observe`` during the write itself, so they
    cost no extra pass; ``keep`` filters rows after they are counted (a purge).
    ``extra`` adds counts that need a query of their own. A replayed run reuses
    the committed version and its stored counts. If a run stopped between its version
    and its report, the replay counts the rows again.
    """
    import uuid

    from pyspark.sql import Observation

    from ..sources.sinks import commit_version, observed_counts, read_report, write_report

    obs = Observation(f"{table_name}-{uuid.uuid4().hex[:8]}")
    observed = df.observe(obs, *[c.alias(k) for k, c in metrics.items()])
    if keep is not None:
        observed = observed.where(keep)
    observed = observed.drop(*drop)
    committed, wrote = commit_version(spark, observed, table_name, key, root)
    report = None if wrote else read_report(spark, table_name, key, root)
    if report is None:
        if not wrote:
            observed.write.format("noop").mode("overwrite").save()
        report = write_report(spark, table_name, key, observed_counts(obs, metrics) | (extra() if extra else {}), root)
    return committed, report
