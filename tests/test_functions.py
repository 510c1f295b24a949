"""Scalar rules: scores, levels, messages, bands, clock, parsing and projection."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hazardgrid.functions import bands
from hazardgrid.functions.geo import project_point
from hazardgrid.operators.routing import score_routes, with_route_length
from hazardgrid.sources.routes import load_routes
from hazardgrid.sources.tables import ROUTE_REQUESTS

def test_scores_are_exact_sums(spark):
    """A hazard weighs severity times its share of the buffer left between it and the route; five full points fill a fifth."""
    # Tenths of metres, so that the expected score is exact: some sums hit a level's edge, some miss it by one tenth.
    cases = {f"s{severity}-d{d}": (180, [(severity, d)]) for severity in range(1, 6) for d in (0, 1, 90, 179, 180, 181)}
    cases |= {"forty": (200, [(4, 0), (4, 0)]), "under_forty": (200, [(4, 0), (4, 1)]), "seventy": (350, [(5, 0)] * 2 + [(4, 0)]), "under_seventy": (350, [(5, 0)] * 2 + [(4, 1)]),
              "full": (70, [(2, 7 * k) for k in range(10)] * 3), "nothing": (120, [])}
    routes = spark.createDataFrame([(k, b / 10) for k, (b, _) in cases.items()], "request_id string, buffer_meters double")
    near = [(k, d / 10, severity, b / 10) for k, (b, hazards) in cases.items() for severity, d in hazards]
    matches = spark.createDataFrame(near, "request_id string, distance_m double, severity int, buffer_meters double")
    got = {r["request_id"]: (r["risk_score"], r["risk_level"], r["hazard_count"]) for r in score_routes(routes, matches).collect()}
    for name, (b, hazards) in cases.items():
        score = min(100, 5 * sum(severity * max(0, b - d) for severity, d in hazards) // b)
        level = "HIGH" if score >= 70 else "MODERATE" if score >= 40 else "LOW"
        assert got[name] == (score, level, len(hazards)), name
    assert [got[n][0] for n in ("forty", "under_forty", "seventy", "under_seventy", "full")] == [40, 39, 70, 69, 100]


def test_every_level_has_its_message(spark):
    levels = [(level, n) for level in ("HIGH", "MODERATE", "LOW") for n in (0, 2)]
    got = [r[0] for r in spark.createDataFrame(levels, "level string, n int").select(bands.risk_message(F.col("level"), F.col("n"))).collect()]
    assert got == [bands.NO_HAZARDS_MESSAGE if n == 0 else bands.RISK_MESSAGES[level] for level, n in levels]


def test_aqi_bands_at_each_edge(spark):
    lowest = {51: (2, "Moderate"), 101: (3, "Unhealthy for Sensitive Groups"), 151: (4, "Unhealthy"), 201: (5, "Very Unhealthy"), 301: (5, "Hazardous")}
    got = {r[0]: (r[1], r[2]) for r in spark.range(-2, 420).select("id", bands.aqi_severity(F.col("id")), bands.aqi_category(F.col("id"))).collect()}
    for aqi, band in got.items():
        assert band == lowest.get(max((edge for edge in lowest if edge <= aqi), default=None), (1, "Good")), aqi


def test_wind_rises_between_its_edges(spark):
    speeds = [None, -3.0, 14.99, 15.6, 18.0, 21.75, 29.7, 31.0]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in speeds], "v double").select(bands.wind_multiplier(F.col("v"))).collect()]
    assert got == [1.0, 1.0, 1.0, 1.04, 1.2, 1.45, 1.98, 2.0]


CLOCK_CASES = [
    # UTC instant, expected period, expected next peak (UTC); city time is UTC-5 in late March 2026.
    ("2026-03-27T11:59:59Z", "off_peak", "2026-03-27T12:00:00Z"),
    ("2026-03-27T12:00:00Z", "morning_dropoff", "2026-03-27T19:00:00Z"),
    ("2026-03-27T13:30:00Z", "morning_dropoff", "2026-03-27T19:00:00Z"),
    ("2026-03-27T14:00:00Z", "off_peak", "2026-03-27T19:00:00Z"),
    ("2026-03-27T19:00:00Z", "afternoon_pickup", "2026-03-30T12:00:00Z"),
    ("2026-03-27T21:00:00Z", "off_peak", "2026-03-30T12:00:00Z"),
    ("2026-03-28T15:00:00Z", "weekend", "2026-03-30T12:00:00Z"),
    ("2026-03-29T23:00:00Z", "weekend", "2026-03-30T12:00:00Z"),
    # The Monday after daylight saving began (2026-03-08): 07:00 CDT is 12:00 UTC.
    ("2026-03-09T12:00:00Z", "morning_dropoff", "2026-03-09T19:00:00Z"),
    # The Friday before it: 07:00 CST is 13:00 UTC, and the next peak is Monday 07:00 CDT.
    ("2026-03-06T12:59:59Z", "off_peak", "2026-03-06T13:00:00Z"),
    ("2026-03-06T22:00:00Z", "off_peak", "2026-03-09T12:00:00Z"),
]


def _requests(spark, rows):
    return spark.createDataFrame(rows, ROUTE_REQUESTS)


def test_route_loading_and_rejects(spark):
    at = dt.datetime(2026, 3, 1)
    line = "LINESTRING(-87.7 41.7, -87.71 41.7, -87.71 41.72)"
    rows = [
        (11, at, [[-87.7, 41.7], [-87.71, 41.7]], None, None, None, None),
        (12, at, [[-87.7, 41.7], [-87.71, 41.7], [-87.7, 41.7]], None, 80.0, 4, None),
        (13, at, [[-87.7, 41.7]], None, None, None, None),
        (14, at, None, line, None, None, None),
        (15, at, None, " LineString  (-87.7\t41.7 ,  -87.71 41.75)  ", None, None, None),
        (16, at, None, "LINESTRING(-87.7, 41.7 -87.71 41.75)", None, None, None),
        (17, at, None, None, None, None, None),
        (18, at, None, "POLYGON((-87.7 41.7, -87.71 41.7))", None, None, None),
        (19, at, [[-87.7, float("inf")], [-87.71, 41.7]], line, None, None, None),
        (14, at, None, line, None, None, None),
    ]
    valid, rejects = load_routes(_requests(spark, rows))
    got = {r["request_id"]: r for r in valid.collect()}
    assert sorted(got) == [11, 12, 14, 15]
    assert (got[12]["buffer_meters"], got[12]["min_severity"]) == (80.0, 4)
    assert (got[11]["buffer_meters"], got[11]["min_severity"]) == (25.0, 1)
    assert [tuple(p) for p in got[15]["route"]] == [(-87.7, 41.7), (-87.71, 41.75)]
    reasons = {r["request_id"]: r["reason"] for r in rejects.collect()}
    assert reasons == {13: "too_few_points", 16: "malformed_wkt", 17: "no_input", 18: "malformed_wkt", 19: "bad_coordinates"}


def test_route_lengths(spark):
    at = dt.datetime(2026, 3, 1)
    path = [[-87.7, 41.7], [-87.71, 41.7], [-87.71, 41.72], [-87.71, 41.72]]
    valid, _ = load_routes(_requests(spark, [(1, at, path, None, None, None, None), (2, at, path[::-1], None, None, None, None), (3, at, path[2:], None, None, None, None)]))
    got = {r[0]: r[1] for r in with_route_length(valid).select("request_id", "route_length_km").collect()}
    points = [project_point(*p) for p in path]
    length = round(sum(math.dist(a, b) for a, b in zip(points, points[1:])) / 1000, 2)
    assert got == {1: length, 2: length, 3: 0.0}


def test_projection_origin_and_scale():
    assert project_point(-(88 + 20 / 60), 36 + 40 / 60) == pytest.approx((300000.0, 0.0), abs=1e-6)
    x0, y0 = project_point(-87.63, 41.88)
    x1, y1 = project_point(-87.63, 41.89)
    # One hundredth of a degree of latitude is about 1.11 km at this latitude.
    assert 1100 < abs(y1 - y0) < 1120
    # Grid north turns about half a degree from true north 0.7 degrees east of the central meridian.
    assert 5.0 < abs(x1 - x0) < 15.0
