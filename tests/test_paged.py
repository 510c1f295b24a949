"""The paged reader against a made-up service that answers from a list."""

from urllib.parse import parse_qs, urlparse

import pytest
from pyspark.sql.types import StructType

from hazardgrid.sources.paged import PageFetchError, PagedFeedReader, TransientError, with_retries

RECORDS = [{"id": k, "place": {"x": k}} for k in range(25)]


class Service(PagedFeedReader):
    def fetch(self, url):
        query = {k: v[0] for k, v in parse_qs(urlparse(url).query).items()}
        start = int(query["$offset"])
        return RECORDS[start:start + int(query["$limit"])]


def read(**options):
    schema = StructType().add("id", "string").add("place", "string")
    reader = Service(schema, {"base_url": "https://data.example", "dataset": "d", "page_size": "5", "order": "id", **options})
    return sorted(int(r["id"]) for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist())


@pytest.mark.parametrize("readers", ["1", "2", "7", "9"])
def test_reads_until_a_page_comes_back_short(readers):
    assert read(readers=readers) == list(range(25))
    assert read(readers=readers, limit="12") == list(range(12))
    assert read(readers=readers, limit="40") == list(range(25))


def test_pages_need_an_order():
    assert read(order="", limit="5") == list(range(5))
    with pytest.raises(ValueError, match="order"):
        read(order="")


def test_retries_then_fails():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise TransientError("503")
        return ["ok"]

    assert with_retries(flaky, 3, 10.0, sleep=waits.append) == ["ok"]
    assert waits == [10.0, 20.0]

    def down():
        raise TransientError("429")

    with pytest.raises(PageFetchError):
        with_retries(down, 3, 0.0, sleep=lambda s: None)
