"""Keyed merges: column policies, idempotence, ownership, cascades, call order."""

import datetime as dt

from pyspark.sql import functions as F

from hazardgrid.operators import merges as M
from hazardgrid.operators.hazards import purge_hazards
from hazardgrid.sources.tables import API_CALLS, ALERT_LOG, HAZARDS, SUBSCRIPTIONS

AS_OF = "2026-03-27T13:30:00Z"
T0 = dt.datetime(2026, 3, 1, 12, 0)
NOW = dt.datetime(2026, 3, 27, 13, 30)


def _hazards(spark, rows):
    return spark.createDataFrame(rows, HAZARDS)


def _batch(spark, rows):
    return spark.createDataFrame(
        rows, "source_id string, type string, severity int, longitude double, latitude double, description string, expires_at timestamp, metadata string"
    )


def test_hazard_upsert_policies(spark):
    current = _hazards(spark, [
        ("h1", "PERMIT", 3, -87.60, 41.80, "old", "PERMIT-1", T0, T0, T0, "{}"),
        ("h2", "TRAFFIC", 4, -87.61, 41.81, "old", "TRAFFIC-9", T0, T0, T0, "{}"),
        ("h3", "AQI", 2, -87.62, 41.82, "keyless", None, T0, T0, T0, None),
        ("h4", "SCHOOL", 5, -87.63, 41.83, "untouched", "SCHOOL-7", T0, T0, T0, "{}"),
    ])
    exp = NOW + dt.timedelta(hours=1)
    batch = _batch(spark, [
        ("PERMIT-1", "PERMIT", 4, -87.70, 41.90, "moved permit", exp, '{"a":1}'),
        ("TRAFFIC-9", "TRAFFIC", 5, -87.71, 41.91, "moved segment", exp, '{"b":2}'),
        ("AQI-New_Area-O3", "AQI", 3, -87.72, 41.92, "new", exp, '{"c":3}'),
    ])
    out = {r["source_id"] or r["id"]: r for r in M.upsert_hazards(current, batch, AS_OF).collect()}
    assert len(out) == 5
    p = out["PERMIT-1"]
    assert (p["id"], p["longitude"], p["latitude"], p["severity"], p["created_at"], p["updated_at"]) == ("h1", -87.70, 41.90, 4, T0, NOW)
    t = out["TRAFFIC-9"]
    assert (t["id"], t["longitude"], t["latitude"], t["severity"], t["description"]) == ("h2", -87.61, 41.81, 5, "moved segment")
    n = out["AQI-New_Area-O3"]
    assert n["created_at"] == NOW and n["updated_at"] == NOW and n["_change"] == "inserted" and len(n["id"]) == 36
    assert out["h3"]["description"] == "keyless" and out["h3"]["_change"] == "kept"
    assert out["SCHOOL-7"]["updated_at"] == T0


def test_hazard_upsert_is_idempotent_at_one_instant(spark):
    current = _hazards(spark, [("h1", "PERMIT", 3, -87.60, 41.80, "old", "PERMIT-1", T0, T0, T0, "{}")])
    batch = _batch(spark, [
        ("PERMIT-1", "PERMIT", 4, -87.70, 41.90, "x", NOW, "{}"),
        ("PERMIT-2", "PERMIT", 3, -87.71, 41.91, "y", NOW, "{}"),
    ])
    once = M.upsert_hazards(current, batch, AS_OF).drop("_change")
    twice = M.upsert_hazards(once, batch, AS_OF).drop("_change")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert once.count() == 2


def test_purge_boundaries(spark):
    at = NOW
    rows = [
        ("a", "PERMIT", 3, 0.0, 0.0, None, "PERMIT-a", T0, T0, at - dt.timedelta(seconds=1), None),
        ("b", "PERMIT", 3, 0.0, 0.0, None, "PERMIT-b", T0, T0, at, None),
        ("c", "TRAFFIC", 3, 0.0, 0.0, None, "TRAFFIC-c", T0, T0, at - dt.timedelta(minutes=1), None),
        ("d", "SCHOOL", 5, 0.0, 0.0, None, "SCHOOL-d", T0, T0, at + dt.timedelta(minutes=10), None),
    ]
    df = _hazards(spark, rows)
    assert sorted(r["id"] for r in purge_hazards(df, AS_OF, "expired").collect()) == ["b", "d"]
    assert sorted(r["id"] for r in purge_hazards(df, AS_OF, "traffic").collect()) == ["a", "b", "d"]
    # 13:30 UTC on a Friday is 08:30 in the city: a peak, so no school purge.
    assert sorted(r["id"] for r in purge_hazards(df, AS_OF, "school_offpeak").collect()) == ["a", "b", "c", "d"]
    assert sorted(r["id"] for r in purge_hazards(df, "2026-03-27T16:00:00Z", "school_offpeak").collect()) == ["a", "b", "c"]


def _subs(spark, rows):
    return spark.createDataFrame(rows, SUBSCRIPTIONS)


def _call(call_id, at, action, user, **kw):
    base = {f.name: None for f in API_CALLS.fields}
    base.update(call_id=call_id, called_at=at, action=action, user_id=user, **kw)
    return tuple(base[f.name] for f in API_CALLS.fields)


WKT_A = "LINESTRING(-87.63 41.88, -87.64 41.89)"
WKT_B = "LINESTRING(-87.65 41.88, -87.66 41.89)"


def test_subscription_calls_in_order(spark):
    current = _subs(spark, [
        ("s1", "u1", WKT_A, "tok1", False, 3, "Commute", T0, T0),
        ("s2", "u2", WKT_A, "tok2", True, 2, "Park", T0, T0),
    ])
    t = [T0 + dt.timedelta(days=i) for i in range(10)]
    calls = spark.createDataFrame([
        _call(1, t[1], "subscribe", "u1", route_wkt=WKT_B, route_name="Commute", push_token=None, severity_threshold=4),
        _call(2, t[2], "set_alerts", "u1", subscription_id="s2", alert_enabled=False),  # not the owner
        _call(3, t[3], "set_alerts", "u2", subscription_id="s2", alert_enabled=False),
        _call(4, t[4], "unsubscribe", "u2", subscription_id="s2"),
        _call(5, t[5], "subscribe", "u2", route_wkt=WKT_B, route_name="Park", push_token="tok9", severity_threshold=None),
        _call(6, t[6], "subscribe", "u3", route_wkt="LINESTRING(1 2)", route_name=None, severity_threshold=3),
        _call(7, t[7], "subscribe", "u3", route_wkt=WKT_A, route_name=None, severity_threshold=9),
        _call(8, t[8], "subscribe", "u3", route_wkt=WKT_A, route_name=None, push_token=None, severity_threshold=None),
        _call(8, t[8], "subscribe", "u3", route_wkt=WKT_A, route_name=None, push_token=None, severity_threshold=None),
    ], API_CALLS)
    history = spark.createDataFrame([
        ("a1", "u2", "s2", "PERMIT-1", T0, "sent", None),
        ("a2", "u1", "s1", "PERMIT-1", T0, "sent", None),
    ], ALERT_LOG)
    out = M.apply_api_calls(current, calls, history)
    routes = {(r["user_id"], r["route_name"]): r for r in out["subscriptions"].collect()}
    assert set(routes) == {("u1", "Commute"), ("u2", "Park"), ("u3", "My Route")}
    s1 = routes[("u1", "Commute")]
    assert (s1["id"], s1["route_wkt"], s1["push_token"], s1["alert_enabled"], s1["severity_threshold"], s1["updated_at"]) == (
        "s1", WKT_B, "tok1", False, 4, t[1])
    park = routes[("u2", "Park")]
    assert park["id"] != "s2" and park["alert_enabled"] is True and park["created_at"] == t[5]
    assert park["severity_threshold"] == 3 and park["push_token"] == "tok9"
    mine = routes[("u3", "My Route")]
    assert mine["push_token"] is None and mine["severity_threshold"] == 3 and mine["created_at"] == t[8]
    assert [r["id"] for r in out["alert_history"].collect()] == ["a2"]
    assert sorted(r["call_id"] for r in out["rejects"].collect()) == [6, 7]


def test_routes_without_a_line_are_rejected(spark):
    routes = [None, "", "LINESTRING(-87.7 41.7)", "LINESTRING(-87.7 x, -87.6 41.7)", "POINT(-87.7 41.7)", "LINESTRING(-87.7 41.7, -87.6 41.7)"]
    calls = spark.createDataFrame([_call(k, T0, "subscribe", "u", route_wkt=r, route_name=str(k)) for k, r in enumerate(routes)], API_CALLS)
    accepted, rejected = M.subscribe_calls(calls)
    assert [r["call_id"] for r in accepted.collect()] == [5]
    assert {r["call_id"]: r["reason"] for r in rejected.collect()} == {k: "invalid_route" for k in range(5)}


def test_toggle_and_delete_need_the_owner(spark):
    current = _subs(spark, [("s1", "u1", WKT_A, "tok1", True, 3, "R", T0, T0)])
    calls = spark.createDataFrame([
        _call(1, T0 + dt.timedelta(hours=1), "set_alerts", "u2", subscription_id="s1", alert_enabled=False),
        _call(2, T0 + dt.timedelta(hours=2), "set_alerts", "u1", subscription_id="s1", alert_enabled=None),
        _call(3, T0 + dt.timedelta(hours=3), "unsubscribe", "u2", subscription_id="s1"),
        _call(4, T0 + dt.timedelta(hours=4), "unsubscribe", "u1", subscription_id="nope"),
    ], API_CALLS)
    nxt, report = M.toggle_subscriptions(current, calls)
    row = nxt.first()
    assert row["alert_enabled"] is None and row["updated_at"] == T0 + dt.timedelta(hours=2)
    assert {r["call_id"]: r["matched"] for r in report.collect()} == {1: False, 2: True}
    history = spark.createDataFrame([("a1", "u1", "s1", "PERMIT-1", T0, "sent", None)], ALERT_LOG)
    remaining, kept, deleted = M.delete_subscriptions(current, calls, history)
    assert remaining.count() == 1 and kept.count() == 1
    assert {r["call_id"]: r["deleted"] for r in deleted.collect()} == {3: False, 4: False}


def test_push_endpoints_first_owner_keeps_the_endpoint(spark):
    t = [T0 + dt.timedelta(hours=i) for i in range(5)]
    calls = spark.createDataFrame([
        _call(1, t[0], "register_push", "u1", endpoint="e1", p256dh_key="k1", auth_secret="a1", user_agent="x"),
        _call(2, t[1], "register_push", "u2", endpoint="e1", p256dh_key="k2", auth_secret="a2", user_agent="y"),
        _call(3, t[2], "register_push", "u1", endpoint="e1", p256dh_key="k3", auth_secret="a3", user_agent=None),
        _call(4, t[3], "register_push", "u3", endpoint=None, p256dh_key="k", auth_secret="a"),
    ], API_CALLS)
    table, rejects = M.upsert_push_endpoints(calls)
    rows = table.collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["user_id"], r["p256dh_key"], r["auth_secret"], r["user_agent"], r["created_at"], r["last_used_at"]) == (
        "u1", "k3", "a3", None, t[0], t[2])
    assert sorted((x["call_id"], x["reason"]) for x in rejects.collect()) == [
        (2, "endpoint_owned_by_other_user"), (4, "missing_field")]


def test_constraint_rules(spark):
    rows = [
        ("s1", "u1", WKT_A, "t", True, 3, "R", T0, T0),
        ("s2", "u1", WKT_A, "t", True, 3, "R", T0, T0),
        ("s3", None, "LINESTRING(1 2)", "t", True, 7, "x" * 300, T0, T0),
        ("s4", "u9", WKT_A, "t", True, None, None, T0, T0),
        ("s4", "u8", WKT_A, "t", True, 1, None, T0, T0),
    ]
    got = {(r["id"], r["user_id"]): r["failed_rules"] for r in M.subscription_rule_failures(_subs(spark, rows)).collect()}
    assert got == {
        ("s1", "u1"): ["user_route_unique"],
        ("s2", "u1"): ["user_route_unique"],
        ("s3", None): ["route_name_length", "route_required", "threshold_range", "user_id_required"],
        ("s4", "u9"): ["id_unique"],
        ("s4", "u8"): ["id_unique"],
    }


def test_school_merge_keeps_radius_and_flag(spark):
    current = spark.createDataFrame(
        [("k1", "Old", "ES", "a", -87.6, 41.8, 200, False, T0, T0)], M.SCHOOL_TABLE
    )
    batch = spark.createDataFrame(
        [("k1", "New", "HS", "b", -87.7, 41.9), ("k2", "Other", "Public", "", -87.5, 41.7)],
        "school_id string, school_name string, school_type string, address string, longitude double, latitude double",
    )
    got = {r["school_id"]: r for r in M.upsert_schools(current, batch, AS_OF).collect()}
    k1 = got["k1"]
    assert (k1["school_name"], k1["zone_radius_meters"], k1["is_active"], k1["created_at"], k1["updated_at"]) == ("New", 200, False, T0, NOW)
    k2 = got["k2"]
    assert (k2["zone_radius_meters"], k2["is_active"], k2["created_at"]) == (150, True, NOW)
    again = M.upsert_schools(M.upsert_schools(current, batch, AS_OF), batch, "2026-03-28T00:00:00Z")
    assert again.where(F.col("school_name") == "New").count() == 1


def test_validated_permit_exports_read_back_exactly(spark, sf001, root):
    from hazardgrid.plans import hazards as HP

    want = HP.validated_permits(spark, sf001)
    for suffix in (".json", ".csv"):
        got = HP.permit_validation_export(spark, sf001, output_path=f"{root}/export{suffix}")
        assert got.drop("geometry_wkt").exceptAll(want.select(*got.drop("geometry_wkt").columns)).count() == 0
        assert got.count() == want.count()
        row = got.first()
        assert row["geometry_wkt"] == f"POINT({row['longitude']!r} {row['latitude']!r})"
