"""Walking paths against a search of every network by itself, and the parts that the search is made of."""

import heapq
import random

import pytest
from hazardgrid.sources.sinks import Rounds, path_exists

AS_OF = "2026-03-27T13:30:00Z"


def least_costs(edges, start):
    """Dijkstra's search over ``{node: [(other, cost)]}``."""
    best, queue = {start: 0.0}, [(0.0, start)]
    while queue:
        cost, node = heapq.heappop(queue)
        if cost > best[node]:
            continue
        for other, more in edges[node]:
            if cost + more < best.get(other, float("inf")):
                best[other] = cost + more
                heapq.heappush(queue, (cost + more, other))
    return best


def test_rounds_keep_only_their_newest_state(spark):
    """Files of earlier rounds are gone once a round is written."""
    rounds, rows = Rounds(), spark.range(100)
    folders = []
    for _ in range(3):
        rows = rounds.written(rows.groupBy((rows["id"] + 1).alias("id")).count().select("id"))
        folders.append(rows.inputFiles()[0].rsplit("/", 1)[0])
    assert [path_exists(spark, folder) for folder in folders] == [False, False, True]
    assert sorted(r["id"] for r in rows.collect()) == list(range(3, 103))
