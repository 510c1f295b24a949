"""Grid distance joins against brute force over every pair."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hazardgrid.functions.geo import project_point
from hazardgrid.operators import alerts as A
from hazardgrid.operators.spatial import lines_points_within, nearest_within, points_points_within
from hazardgrid.plans import alerts as AP
from hazardgrid.plans import hazards as HP
from hazardgrid.plans.common import live_hazards


def _seg_dist(px, py, ax, ay, bx, by):
    dx, dy = bx - ax, by - ay
    l2 = dx * dx + dy * dy
    with np.errstate(invalid="ignore", divide="ignore"):
        t = np.where(l2 > 0, ((px - ax) * dx + (py - ay) * dy) / np.where(l2 > 0, l2, 1), 0.0)
    t = np.clip(t, 0, 1)
    return np.hypot(px - (ax + t * dx), py - (ay + t * dy))


def _brute_route_hazards(routes, hazards):
    hx = np.array([project_point(h["longitude"], h["latitude"])[0] for h in hazards])
    hy = np.array([project_point(h["longitude"], h["latitude"])[1] for h in hazards])
    out = {}
    for r in routes:
        pts = [project_point(p["lon"], p["lat"]) for p in r["route"]]
        best = np.full(len(hazards), np.inf)
        for (ax, ay), (bx, by) in zip(pts[:-1], pts[1:]):
            best = np.minimum(best, _seg_dist(hx, hy, ax, ay, bx, by))
        for i, h in enumerate(hazards):
            if best[i] <= r["buffer_meters"] and h["severity"] >= r["min_severity"]:
                out[(r["request_id"], h["id"])] = best[i]
    return out


def test_validated_permits_match_brute_force(spark, sf001):
    permits = HP.demolition_permits(spark, sf001).collect()
    complaints = HP.relevant_complaints(spark, sf001).collect()
    cx = np.array([project_point(c["longitude"], c["latitude"]) for c in complaints])
    want = {}
    for p in permits:
        px, py = project_point(p["longitude"], p["latitude"])
        d = np.hypot(cx[:, 0] - px, cx[:, 1] - py)
        cands = sorted((d[i], complaints[i]["service_request_id"]) for i in range(len(complaints)) if d[i] <= 200)
        if cands:
            want[p["permit_number"]] = cands[0]
    got = {r["permit_number"]: (r["distance_to_complaint"], r["service_request_id"]) for r in HP.validated_permits(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, (d, srid) in want.items():
        assert got[k][1] == srid
        assert abs(got[k][0] - d) < 1e-6


coords = st.floats(min_value=-87.70, max_value=-87.60, allow_nan=False)
lats = st.floats(min_value=41.85, max_value=41.90, allow_nan=False)


@settings(max_examples=15, deadline=None)
@given(
    pts=st.lists(st.tuples(coords, lats), min_size=1, max_size=30),
    probes=st.lists(st.tuples(coords, lats), min_size=1, max_size=10),
    cell=st.sampled_from([7.0, 50.0, 333.0]),
    radius=st.sampled_from([25.0, 200.0, 800.0]),
)
def test_point_join_equals_cross_join_at_any_cell_size(spark, pts, probes, cell, radius):
    p_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, longitude double, latitude double")
    q_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(probes)], "qid int, longitude double, latitude double")
    got = {(r["qid"], r["pid"]) for r in points_points_within(q_df, p_df, ["qid"], ["pid"], radius, cell_m=cell).collect()}
    want = set()
    for qi, (qa, qb) in enumerate(probes):
        qx, qy = project_point(qa, qb)
        for pi, (pa, pb) in enumerate(pts):
            px, py = project_point(pa, pb)
            if math.hypot(px - qx, py - qy) <= radius:
                want.add((qi, pi))
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    pts=st.lists(st.tuples(coords, lats), min_size=1, max_size=25),
    line=st.lists(st.tuples(coords, lats), min_size=2, max_size=6),
    cell=st.sampled_from([10.0, 50.0, 400.0]),
)
def test_line_join_equals_cross_join_at_any_cell_size(spark, pts, line, cell):
    p_df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pts)], "pid int, longitude double, latitude double")
    l_df = spark.createDataFrame([(1, [(a, b) for a, b in line])], "lid int, route array<struct<lon:double,lat:double>>")
    got = {r["pid"] for r in lines_points_within(l_df, p_df, ["lid"], ["pid"], 300.0, cell_m=cell).collect()}
    lxy = [project_point(a, b) for a, b in line]
    want = set()
    for pi, (pa, pb) in enumerate(pts):
        px, py = project_point(pa, pb)
        d = min(float(_seg_dist(np.array(px), np.array(py), ax, ay, bx, by)) for (ax, ay), (bx, by) in zip(lxy[:-1], lxy[1:]))
        if d <= 300.0:
            want.add(pi)
    assert got == want


def test_sent_pairs_come_to_the_matches(spark, sf001, monkeypatch):
    """Whether few or many pairs were sent, the matches aren't moved and the answer is the same."""
    for query in (AP.cooldown_filter, AP.alert_cycle_replay):
        few = query(spark, sf001)
        with monkeypatch.context() as patch:
            patch.setattr(A, "BROADCAST_PAIRS", 0)
            many = query(spark, sf001)
        for found in (few, many):
            plan = found._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in plan[:plan.index("SortMergeJoin [_place")]
        assert "ShuffledHashJoin [_place" in many._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(str, few.collect())) == sorted(map(str, many.collect())) != []


def test_a_line_meets_a_point_once_at_the_least_distance(spark):
    point = "struct<lon:double,lat:double>"
    # Made-up bends around one place: every segment is near the point, some of them twice in its cell.
    bends = [(-87.63 + 0.0001 * (k % 3), 41.88 + 0.0001 * (k % 2)) for k in range(9)]
    lines = spark.createDataFrame([(1, bends), (2, bends[:2])], f"lid long, route array<{point}>")
    points = spark.createDataFrame([(7, -87.63, 41.88), (8, -87.0, 41.0)], "pid long, longitude double, latitude double")
    found = lines_points_within(lines, points, ["lid"], ["pid"], 25.0).collect()
    assert sorted((r["lid"], r["pid"]) for r in found) == [(1, 7), (2, 7)]
    assert all(r["distance"] < 1e-6 for r in found)


def test_rank_within_a_hot_group_spread_over_partitions(spark):
    from hazardgrid.operators.reports import rank_within

    rows = [("hot", i) for i in range(3000)] + [("cold", i) for i in range(5)] + [(None, 1), (None, 2)]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {(r["g"], r["v"]): r["rank"] for r in rank_within(df, "g", [F.col("v").desc()]).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert got[("hot", 2999)] == 1 and got[("hot", 0)] == 3000
    assert got[("cold", 4)] == 1 and got[(None, 2)] == 1 and got[(None, 1)] == 2
    assert len(got) == len(rows)


def test_far_running_segment_is_clipped_not_exploded(spark):
    # One vertex far outside the city: without clipping this segment would list millions of cells.
    line = spark.createDataFrame(
        [(1, [(-87.6300, 41.8800), (-60.0, 41.8800)]), (2, [(-10.0, 10.0), (-10.1, 10.1)])],
        "lid int, route array<struct<lon:double,lat:double>>",
    )
    pts = spark.createDataFrame(
        [(1, -87.6290, 41.8801), (2, -87.6250, 41.8850), (3, -87.5000, 41.8801)], "pid int, longitude double, latitude double"
    )
    got = {(r["lid"], r["pid"]) for r in lines_points_within(line, pts, ["lid"], ["pid"], 25.0, cell_m=50.0).collect()}
    want = set()
    for lid, verts in [(1, [(-87.6300, 41.8800), (-60.0, 41.8800)]), (2, [(-10.0, 10.0), (-10.1, 10.1)])]:
        (ax, ay), (bx, by) = (project_point(*v) for v in verts)
        for pid, lon, lat in [(1, -87.6290, 41.8801), (2, -87.6250, 41.8850), (3, -87.5000, 41.8801)]:
            px, py = project_point(lon, lat)
            if float(_seg_dist(np.array(px), np.array(py), ax, ay, bx, by)) <= 25.0:
                want.add((lid, pid))
    assert got == want and (1, 1) in got


@settings(max_examples=6, deadline=None)
@given(st.integers(0, 2**31), st.integers(1, 5))
def test_nearest_points_equal_brute_force_in_dense_and_empty_places(spark, seed, limit):
    rng = np.random.default_rng(seed)
    # Made up: half of all points within 30 m of each other, the others spread over 4 km, some at one place.
    spread = np.where(np.arange(120) % 2, 0.0002, 0.02)[:, None]
    at = np.round(rng.uniform(-1, 1, (120, 2)) * spread, 5) + [-87.63, 41.88]
    rows = [(f"p{i:03}", float(x), float(y)) for i, (x, y) in enumerate(at)] + [("nowhere", None, 41.88)]
    points = spark.createDataFrame(rows, "point string, longitude double, latitude double")
    probes = points.withColumnRenamed("point", "probe").where("probe < 'p040' or longitude is null")
    found = {(r["probe"], r["rank"]): (round(r["distance"], 6), r["point"]) for r in nearest_within(probes, points, "probe", "point", 300, limit).collect()}
    xy = {name: project_point(x, y) for name, x, y in rows if x is not None}
    want = {}
    for probe in sorted(xy)[:40]:
        near = sorted((round(math.dist(xy[probe], place), 6), name) for name, place in xy.items() if math.dist(xy[probe], place) <= 300)
        want |= {(probe, rank): pair for rank, pair in enumerate(near[:limit], 1)}
    assert {k: v[0] for k, v in found.items()} == {k: v[0] for k, v in want.items()}


def test_a_dense_place_makes_few_pairs(spark):
    rng = np.random.default_rng(3)
    points = spark.createDataFrame(
        [(i, float(x), float(y)) for i, (x, y) in enumerate(rng.uniform(-0.002, 0.002, (3000, 2)) + [-87.63, 41.88])], "id int, longitude double, latitude double")
    found = nearest_within(points.withColumnRenamed("id", "probe"), points, "probe", "id", 500, 1)
    assert found.where("id = probe and rank = 1").count() == 3000
    pairs = []

    def walk(node):
        if node.nodeName().startswith("SortMergeJoin"):
            pairs.append(node.metrics().apply("numOutputRows").value())
        children = node.children() if not node.nodeName().startswith("AdaptiveSparkPlan") else None
        for child in [node.executedPlan()] if children is None else [children.apply(k) for k in range(children.size())]:
            walk(child)
        if node.nodeName().endswith("QueryStage"):
            walk(node.plan())

    frame = found.select("probe", "id")
    frame.collect()
    walk(frame._jdf.queryExecution().executedPlan())
    # All pairs within the radius would be about nine million.
    assert 0 < max(pairs) < 900_000
