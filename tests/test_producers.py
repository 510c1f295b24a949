"""Hazard producers on small made-up feeds with the expected rows written out."""

import json

from hazardgrid.operators import hazards

AS_OF = "2026-03-27T13:30:00Z"
LON, LAT = -87.7, 41.8


def test_air_quality_hazards(spark):
    rows = [
        ("North Side", "O3", 160, 10, 1, LAT), ("North Side", "O3", 120, 11, 1, LAT), ("North Side", "O3", 130, 11, 0, LAT),
        ("North Side", "PM10", 100, 11, 1, LAT), ("Loop", "O3", 101, 9, 1, LAT), ("Lake", "O3", 400, 9, 1, 0.0), ("Bay", "O3", 400, 9, 1, None)]
    feed = spark.createDataFrame(rows, "reporting_area string, parameter string, aqi int, observed_at int, landed_at int, latitude double")
    feed = feed.selectExpr("*", f"{LON}D as longitude", "'2026-03-27' as date_observed")
    got = {r["source_id"]: r for r in hazards.aqi_hazards(feed, AS_OF).collect()}
    assert {k: (r["type"], r["severity"]) for k, r in got.items()} == {"AQI-North_Side-O3": ("AQI", 3), "AQI-Loop-O3": ("AQI", 3)}
    north = got["AQI-North_Side-O3"]
    assert north["description"] == "Air Quality: Unhealthy for Sensitive Groups (AQI 120, O3) - North Side"
    assert json.loads(north["metadata"])["aqi_value"] == 120
