"""Writing table versions, reject outputs and exports.

A job never writes over the table it reads. Each run writes a new version
folder named by a key of the run (for example its ``as_of`` or batch id), so a
replayed run finds its version already committed and reuses it. Versions live
under a store: the folder that the caller names as ``root``, or one of the
Spark application's own under ``hazardgrid.session.shared_root``.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession

from ..session import shared_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a run report) through the Hadoop file system."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def safe_key(key: str) -> str:
    return re.sub(r"[^A-Za-z0-9_.=-]+", "_", key)


def default_store(spark: SparkSession) -> str:
    """The table store of this Spark application; jobs that build on earlier runs name a store of their own."""
    return f"{shared_root(spark)}/{spark.sparkContext.applicationId}"


def version_path(spark: SparkSession, table: str, key: str, root: str | None = None) -> str:
    return f"{(root or default_store(spark)).rstrip('/')}/tables/{table}/v={safe_key(key)}"


def version_key(path: str) -> str:
    """The key that a version folder was written under, whichever attempt wrote it."""
    return path.rstrip("/").rsplit("/v=", 1)[1].split(".attempt-")[0]


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove what a write shuffled as soon as it ends; else jobs of many writes fill the local disks."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written_once(df: DataFrame) -> DataFrame:
    """Write ``df`` to the store as an intermediate table and return the written rows.

    The plan behind ``df`` then runs once, however often and in however many rounds the result is used.
    """
    return Rounds().written(df)


class Rounds:
    """An intermediate table that each round of a job writes anew; only its newest state is kept.

    What a round returned can be read until the next one is written.
    """

    def __init__(self) -> None:
        self._path: str | None = None

    def written(self, df: DataFrame) -> DataFrame:
        """Write the rows of this round, remove those of the last one, and return the written rows."""
        spark, last = df.sparkSession, self._path
        path = f"{default_store(spark)}/intermediate/{uuid.uuid4().hex}"
        with shuffles_released(spark):
            df.write.parquet(path)
        self._path = path
        if last:
            fs, folder = _fs(spark, last)
            fs.delete(folder, True)
        return spark.read.schema(df.schema).parquet(path)


def commit_version(
    spark: SparkSession, df: DataFrame, table: str, key: str, root: str | None = None, fmt: str = "parquet"
) -> tuple[DataFrame, bool]:
    """Commit ``df`` as version ``key`` of ``table``; returns (committed rows, written now).

    A version that any earlier attempt committed (its ``_SUCCESS`` marker
    exists) is reused as is, so replays are harmless. A folder left by a failed attempt is never
    removed: the new attempt writes beside it under a fresh name.
    """
    for path in committed_versions(spark, table, key, root):
        if version_key(path) == safe_key(key):
            return spark.read.format(fmt).load(path), False
    path = version_path(spark, table, key, root)
    if path_exists(spark, path):
        path = f"{path}.attempt-{uuid.uuid4().hex[:8]}"
    with shuffles_released(df.sparkSession):
        df.write.format(fmt).mode("errorifexists").save(path)
    return spark.read.format(fmt).load(path), True


def write_version(
    spark: SparkSession, df: DataFrame, table: str, key: str, root: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """Commit ``df`` as version ``key`` of ``table`` and return the committed rows."""
    return commit_version(spark, df, table, key, root, fmt)[0]


def write_report(spark: SparkSession, table: str, key: str, report: dict, root: str | None = None) -> dict:
    """Store a run's counts as JSON beside its table version."""
    path = version_path(spark, table, key, root) + ".report.json"
    write_text(spark, path, json.dumps(report, default=str, sort_keys=True))
    return report


def observed_counts(observation: Observation, names: Iterable[str]) -> dict:
    """What an observation counted during a write. Spark drops the counting from a plan that turns out to be empty; then all counts are 0."""
    try:
        return observation.get
    except Py4JJavaError:
        return dict.fromkeys(names, 0)


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, null if there is none; read through the Hadoop file system, without a Spark job."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        scanner = spark.sparkContext._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A")
        return scanner.next() if scanner.hasNext() else ""
    finally:
        stream.close()


def read_report(spark: SparkSession, table: str, key: str, root: str | None = None) -> dict | None:
    """The stored counts of a committed run, if any."""
    text = read_text(spark, version_path(spark, table, key, root) + ".report.json")
    return None if text is None else json.loads(text)


def committed_versions(spark: SparkSession, table: str, key_prefix: str, root: str | None = None) -> list[str]:
    """One path for each committed version of ``table`` whose key starts with ``key_prefix``."""
    pattern = version_path(spark, table, key_prefix, root) + "*/_SUCCESS"
    fs, jpath = _fs(spark, pattern)
    paths = sorted(str(s.getPath().getParent().toString()) for s in fs.globStatus(jpath) or [])
    return list({version_key(p): p for p in reversed(paths)}.values())[::-1]
