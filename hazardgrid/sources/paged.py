"""Paged scan of an open-data dataset as a Python data source.

Pages of ``page_size`` records are fetched by the tasks, never through the
driver. Transient failures (HTTP 429, 500, 502, 503, 504 or a connection
error) are retried with a growing wait; any other status raises; running out
of attempts fails the task, so Spark's own task retry applies on top.

The service answers at ``<base_url>/<dataset>.json`` and is queried with
``$limit``, ``$offset``, ``$order``, ``$select`` and ``$where``. Without the
``limit`` option the whole dataset is read: each of ``readers`` tasks takes
every so many-th page until one comes back short. More than one page needs
``order``, or pages could repeat or skip records. Simple comparisons on
columns move into ``$where``, unless there is a ``limit``, which counts
records before Spark filters them.

Pages that an earlier fetch has landed as JSON lines are read with
``transport="file"`` from any storage that Spark reads.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

TRANSIENT_STATUS = {429, 500, 502, 503, 504}
DEFAULT_ATTEMPTS = 3
DEFAULT_WAIT_S = 10.0


class TransientError(Exception):
    pass


class PageFetchError(Exception):
    pass


class Pages(InputPartition):
    """Every ``step``-th page from page ``first`` on."""

    def __init__(self, first: int, step: int):
        super().__init__(first)
        self.first = first
        self.step = step


def with_retries(fetch, attempts: int, wait_s: float, sleep=time.sleep):
    """Call ``fetch`` until it succeeds, waiting ``wait_s * attempt`` after each transient failure."""
    for attempt in range(1, attempts + 1):
        try:
            return fetch()
        except TransientError:
            if attempt == attempts:
                raise PageFetchError(f"page still failing after {attempts} attempts")
            sleep(wait_s * attempt)
    raise PageFetchError("no attempts made")


def _quote(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def soql_condition(f) -> str | None:
    """SoQL text of one pushed Spark filter, or None when it cannot be expressed."""
    from pyspark.sql.datasource import EqualTo, GreaterThan, GreaterThanOrEqual, In, IsNotNull, IsNull, LessThan, LessThanOrEqual

    column = ".".join(f.attribute) if hasattr(f, "attribute") else None
    ops = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<", LessThanOrEqual: "<="}
    for cls, op in ops.items():
        if isinstance(f, cls):
            return f"{column} {op} {_quote(f.value)}"
    if isinstance(f, In):
        return f"{column} IN ({', '.join(_quote(v) for v in f.value)})"
    if isinstance(f, IsNull):
        return f"{column} IS NULL"
    if isinstance(f, IsNotNull):
        return f"{column} IS NOT NULL"
    return None


class PagedFeedReader(DataSourceReader):
    def __init__(self, schema, options):
        self.schema = schema
        self.options = options
        self.page_size = int(options.get("page_size", "1000"))
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.where = [options["where"]] if options.get("where") else []
        if not options.get("order") and (self.limit is None or self.limit > self.page_size):
            raise ValueError("give the 'order' option: pages without an order may repeat or skip records")

    def partitions(self):
        readers = int(self.options.get("readers", "8"))
        if self.limit is not None:
            readers = min(readers, max(1, -(-self.limit // self.page_size)))
        return [Pages(first, readers) for first in range(readers)]

    def _url(self, offset: int, size: int) -> str:
        params = {"$limit": str(size), "$offset": str(offset), "$select": ",".join(self.schema.fieldNames())}
        if self.options.get("order"):
            params["$order"] = self.options["order"]
        if self.where:
            params["$where"] = " AND ".join(f"({w})" for w in self.where)
        return f"{self.options['base_url'].rstrip('/')}/{self.options['dataset']}.json?{urllib.parse.urlencode(params)}"

    def fetch(self, url: str) -> list[dict]:
        try:
            with urllib.request.urlopen(url, timeout=float(self.options.get("timeout_s", "30"))) as resp:
                return json.loads(resp.read().decode("utf-8"))
        except urllib.error.HTTPError as e:
            if e.code in TRANSIENT_STATUS:
                raise TransientError(str(e.code))
            raise
        except (urllib.error.URLError, ConnectionError, TimeoutError) as e:
            raise TransientError(str(e))

    def read(self, partition: Pages):
        import pyarrow as pa

        attempts, wait_s = int(self.options.get("attempts", DEFAULT_ATTEMPTS)), float(self.options.get("retry_wait_s", DEFAULT_WAIT_S))
        names, page = self.schema.fieldNames(), partition.first
        while True:
            offset = page * self.page_size
            size = self.page_size if self.limit is None else min(self.page_size, self.limit - offset)
            if size <= 0:
                return
            records = with_retries(lambda: self.fetch(self._url(offset, size)), attempts, wait_s)
            yield pa.RecordBatch.from_arrays([pa.array([_text(r.get(n)) for r in records], pa.string()) for n in names], names=names)
            if len(records) < size:
                return
            page += partition.step


def _text(value):
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value) if isinstance(value, (dict, list)) else str(value)


class PushdownPagedFeedReader(PagedFeedReader):
    """The reader that also moves simple column comparisons into ``$where``."""

    def pushFilters(self, filters):
        for f in filters:
            text = soql_condition(f)
            if text is None:
                yield f
            else:
                self.where.append(text)


class PagedFeedSource(DataSource):
    """Open-data dataset read page by page; every field arrives as text."""

    @classmethod
    def name(cls):
        return "paged_feed"

    def schema(self):
        fields = self.options.get("fields")
        if not fields:
            raise ValueError("give a schema or the 'fields' option")
        return ", ".join(f"{f.strip()} string" for f in fields.split(","))

    def reader(self, schema):
        if self.options.get("pushdown") == "true" and not self.options.get("limit"):
            return PushdownPagedFeedReader(schema, self.options)
        return PagedFeedReader(schema, self.options)


def read_paged_feed(spark, schema, **options):
    """Read a paged dataset with a declared all-text schema.

    Filters are pushed to an HTTP service when the session enables Python
    data source filter pushdown. The source's classes are shipped to the
    Python workers by value, so the workers need not have this package
    installed.
    """
    if options.get("transport") == "file":
        return spark.read.schema(schema).json(options["base_url"])

    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedSource)
    enabled = spark.conf.get("spark.sql.python.filterPushdown.enabled", "false").lower() == "true"
    options = {"pushdown": "true" if enabled else "false", **options}
    return spark.read.format("paged_feed").schema(schema).options(**options).load()
