"""Ingest jobs on small inputs: an empty feed, and congestion near and far from a school."""

import json

import pytest
from pyspark.sql import functions as F

from hazardgrid.plans import hazards
from hazardgrid.plans.common import DEFAULT_AS_OF, commit_with_report, run_key
from hazardgrid.sources.sinks import read_report


def _inputs(spark, source, folder, traffic):
    for table in ("hazard_snapshot", "school_feed"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    traffic.write.parquet(f"{folder}/traffic_feed.parquet")
    return folder


def _report(spark, folder, root):
    return read_report(spark, "hazards", run_key(folder, "traffic", DEFAULT_AS_OF), root)


def test_empty_traffic_feed(spark, sf0001, root):
    feed = spark.read.parquet(f"{sf0001}/traffic_feed.parquet")
    folder = _inputs(spark, sf0001, f"{root}/in", feed.limit(0))
    merged = hazards.traffic_hazard_ingest(spark, folder, root=root)
    before = spark.read.parquet(f"{sf0001}/hazard_snapshot.parquet")
    assert merged.count() == before.where(f"type != 'TRAFFIC' or expires_at >= timestamp'{DEFAULT_AS_OF}'").count()
    report = _report(spark, folder, root)
    assert report["segments_classified"] == report["segments_dropped_near_schools"] == report["segments_written"] == 0


def test_segments_near_schools_are_counted(spark, sf0001, root):
    feed = spark.read.parquet(f"{sf0001}/traffic_feed.parquet")
    school = hazards.active_schools(spark, sf0001, DEFAULT_AS_OF).select("longitude", "latitude").first()
    # Made up: two crawling segments, one at a school's door and one far outside the city.
    row = feed.first().asDict() | {"time": "2026-03-27T08:20:00", "current_speed": "3"}
    near = row | {"segmentid": "near", "start_lon": str(school[0]), "start_lat": str(school[1])}
    far = row | {"segmentid": "far", "start_lon": "-88.5", "start_lat": "41.0"}
    folder = _inputs(spark, sf0001, f"{root}/in", spark.createDataFrame([near, far, far], feed.schema))
    added = hazards.traffic_hazard_ingest(spark, folder, root=root).where("source_id in ('TRAFFIC-near', 'TRAFFIC-far')").collect()
    assert [(r["source_id"], r["severity"], r["longitude"]) for r in added] == [("TRAFFIC-far", 5, -88.5)]
    assert json.loads(added[0]["metadata"])
    report = _report(spark, folder, root)
    assert (report["segments_classified"], report["segments_dropped_near_schools"], report["segments_written"]) == (2, 1, 1)


def test_school_job_merges_at_a_peak_and_removes_off_peak(spark, sf0001, root):
    before = spark.read.parquet(f"{sf0001}/hazard_snapshot.parquet")
    others = before.where("type != 'SCHOOL'").count()
    schools = hazards.active_schools(spark, sf0001).count()
    merged = hazards.school_zone_hazard_job(spark, sf0001, root=root)
    assert merged.where("type = 'SCHOOL' and severity = 5").count() >= schools > 0
    assert merged.where("type != 'SCHOOL'").count() == others
    report = read_report(spark, "hazards", run_key(sf0001, "school", DEFAULT_AS_OF), root)
    assert (report["period"], report["school_hazards"]) == ("morning_dropoff", schools) and "next_peak" not in report

    night = "2026-03-28T03:00:00Z"
    assert hazards.school_zone_hazard_job(spark, sf0001, night, root).where("type = 'SCHOOL'").count() == 0
    report = read_report(spark, "hazards", run_key(sf0001, "school", night), root)
    # Friday night in the city: the next peak is Monday's drop-off.
    assert report["next_peak"].startswith("2026-03-30 12:") and report["school_hazards_removed"] == before.where("type = 'SCHOOL'").count()


def test_a_run_that_stopped_before_its_report_gets_one_on_replay(spark, sf0001, root):
    rows = spark.range(5)

    def stops():
        raise InterruptedError

    with pytest.raises(InterruptedError):
        commit_with_report(spark, rows, "t", "k", {"rows": F.count("*")}, root, extra=stops)
    out, report = commit_with_report(spark, rows, "t", "k", {"rows": F.count("*")}, root, extra=lambda: {"more": 1})
    assert out.count() == 5 and report == {"rows": 5, "more": 1} == read_report(spark, "t", "k", root)
