"""Alert cycle: cooldown edges, payloads, replays and the multi-cycle replay."""

import datetime as dt
import json

from pyspark.sql import functions as F

from hazardgrid.operators import alerts as A
from hazardgrid.plans import alerts as AP
from hazardgrid.sources.tables import ALERT_LOG, HAZARDS, SUBSCRIPTIONS

AS_OF = "2026-03-27T13:30:00Z"
NOW = dt.datetime(2026, 3, 27, 13, 30)
T0 = dt.datetime(2026, 3, 1)
WKT = "LINESTRING(-87.6300 41.8800, -87.6300 41.8850)"


def _hazard(i, lon, lat, severity=4, hazard_type="PERMIT"):
    return (f"h{i}", hazard_type, severity, lon, lat, f"hazard {i}", f"{hazard_type}-{i}", T0, T0, NOW + dt.timedelta(hours=2), "{}")


def _scene(spark):
    hazards = spark.createDataFrame(
        [_hazard(i, -87.6300, 41.8800 + 0.0005 * i) for i in range(7)] + [_hazard(9, -87.6300, 41.8810, 5, "TRAFFIC")],
        HAZARDS,
    )
    subs = spark.createDataFrame([
        ("s1", "u1", WKT, "tok", True, 3, None, T0, T0),
        ("s2", "u1", WKT, "tok", True, 5, "", T0, T0),
        ("s3", "u2", WKT, "", True, 1, "Empty token", T0, T0),
        ("s4", "u3", WKT, "tok", None, 1, "Null flag", T0, T0),
    ], SUBSCRIPTIONS)
    return hazards, subs


def test_cooldown_edges_and_two_routes_of_one_user(spark):
    hazards, subs = _scene(spark)
    matches = A.subscription_matches(A.alertable(subs), hazards)
    assert {r["subscription_id"] for r in matches.collect()} == {"s1", "s2"}
    assert {r["source_id"] for r in matches.where("subscription_id = 's2'").collect()} == {"TRAFFIC-9"}
    history = spark.createDataFrame([
        ("a1", "u1", "s9", "PERMIT-0", NOW - dt.timedelta(hours=4), "sent", None),
        ("a2", "u1", "s9", "PERMIT-1", NOW - dt.timedelta(hours=4) + dt.timedelta(seconds=1), "failed", "x"),
        ("a3", "u2", "s3", "PERMIT-2", NOW, "sent", None),
    ], ALERT_LOG)
    kept = A.apply_cooldown(matches, history, AS_OF)
    sources = {r["source_id"] for r in kept.where("subscription_id = 's1'").collect()}
    assert "PERMIT-0" in sources and "PERMIT-1" not in sources and "PERMIT-2" in sources
    alerts = {r["subscription_id"]: r for r in A.route_alerts(kept).collect()}
    assert alerts["s1"]["route_name"] == "My Route" and alerts["s2"]["route_name"] == "My Route"
    assert [h["severity"] for h in alerts["s1"]["hazards"]][0] == 5
    payload = {r["subscription_id"]: r for r in A.alert_payloads(A.route_alerts(kept)).collect()}
    top = json.loads(payload["s1"]["top_hazards_json"])
    assert len(top) == 5 and set(top[0]) == {"source_id", "type", "severity", "description", "distance_meters"}
    assert payload["s1"]["body"].startswith(f"{alerts['s1']['hazard_count']} hazards detected: ")
    assert payload["s2"]["body"] == "1 hazard detected: \U0001f697 Traffic"
    assert payload["s1"]["tag"] == "route-s1"


def test_hazards_of_a_user_are_found_once(spark, sf001):
    """However many routes of a user pass a hazard, it comes once, without moving and sorting out all matches."""
    hazards, subs = _scene(spark)
    # Made up for the test: two rows share a key, one lies elsewhere.
    twin = spark.createDataFrame([_hazard(0, -87.6300, 41.8845), _hazard(8, -87.7, 41.9)], HAZARDS).withColumn("id", F.concat(F.lit("twin-"), "id"))
    found = A.users_alertable_hazards(A.alertable(subs), hazards.unionByName(twin)).collect()
    assert sorted((r["user_id"], r["source_id"]) for r in found) == [("u1", f"PERMIT-{i}") for i in range(7)] + [("u1", "TRAFFIC-9")]

    saved, live = A.alertable(spark.read.parquet(f"{sf001}/route_subscriptions.parquet")), AP.live_hazards(spark, sf001, AS_OF)
    pairs = A.users_alertable_hazards(saved, live)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("SortMergeJoin [_place")]
    want = A.subscription_matches(saved, live).select("user_id", "source_id").distinct()
    assert sorted(map(tuple, pairs.collect())) == sorted(map(tuple, want.collect())) != []


def test_alert_cycle_replay_and_cooldown_on_real_tables(spark, sf001, root):
    first = AP.run_alert_cycle(spark, sf001, run_id="r1", root=root)
    n_out = first["outbox"].count()
    n_hist = first["history"].count()
    assert n_out == first["alerts"].count() > 0
    assert first["summary"]["history_rows"] == n_hist
    again = AP.run_alert_cycle(spark, sf001, run_id="r1", root=root)
    assert again["outbox"].count() == n_out and again["history"].count() == n_hist
    keys = again["outbox"].select("run_id", "subscription_id").distinct().count()
    assert keys == n_out
    second = AP.run_alert_cycle(spark, sf001, run_id="r2", as_of="2026-03-27T13:45:00Z", root=root)
    sent_before = {(r["user_id"], r["hazard_source_id"]) for r in first["history"].collect()}
    resent = {(r["user_id"], r["hazard_source_id"]) for r in second["history"].collect()} & sent_before
    assert resent == set()


def test_changed_inputs_keep_the_cooldown(spark, sf001, root):
    """The history belongs to the store, so new input files don't send alerts again, and neither does a replay."""
    inputs = {}
    for name in ("first", "second"):
        inputs[name] = f"{root}/{name}"
        for table in ("hazard_snapshot", "route_subscriptions", "alert_log"):
            spark.read.parquet(f"{sf001}/{table}.parquet").write.parquet(f"{inputs[name]}/{table}.parquet")
    sent = AP.run_alert_cycle(spark, inputs["first"], run_id="r1", root=root)["outbox"].count()
    assert sent > 0
    assert AP.run_alert_cycle(spark, inputs["second"], run_id="r1", root=root)["outbox"].count() == sent
    later = AP.run_alert_cycle(spark, inputs["second"], run_id="r2", as_of="2026-03-27T13:31:00Z", root=root)
    assert later["outbox"].count() == later["history"].count() == 0


def test_interrupted_write_is_settled_by_one_retry(spark, root):
    from hazardgrid.sources.sinks import commit_version, committed_versions, version_path, write_text

    write_text(spark, version_path(spark, "t", "k-b1", root) + "/part-0", "left by a failed attempt")
    rows = spark.range(3)
    assert [commit_version(spark, rows, "t", "k-b1", root)[1] for _ in range(3)] == [True, False, False]
    commit_version(spark, rows, "t", "k-b10", root)
    assert len(committed_versions(spark, "t", "k-b", root)) == 2
    assert commit_version(spark, rows, "t", "k-b1", root)[0].count() == 3


def test_dry_run_ignores_cooldown_and_writes_nothing(spark, sf001, root):
    dry = AP.run_alert_cycle(spark, sf001, run_id="dry", dry_run=True, root=root)
    real = AP.run_alert_cycle(spark, sf001, run_id="real", root=root)
    assert dry["history"] is None
    assert dry["outbox"].count() >= real["outbox"].count()


def _simulate(matches, log, ticks, cooldown):
    """Run the cycles one tick at a time in plain Python."""
    sends = {}
    for r in log:
        if r["sent_at"] is not None:
            sends.setdefault((r["user_id"], r["hazard_source_id"]), []).append(r["sent_at"])
    out = set()
    for t in ticks:
        fired = set()
        for m in matches:
            if not (m["expires_at"] > t):
                continue
            key = (m["user_id"], m["source_id"])
            if any(t - cooldown < s <= t for s in sends.get(key, [])):
                continue
            fired.add(key)
            out.add((t, m["subscription_id"], m["source_id"]))
        for key in fired:
            sends.setdefault(key, []).append(t)
    return out


def test_multi_cycle_replay_equals_tick_by_tick(spark, sf001):
    start, end = "2026-03-27T00:00:00Z", "2026-03-27T13:30:00Z"
    got = {(r["tick"], r["subscription_id"], r["source_id"]) for r in AP.alert_cycle_replay(spark, sf001, start, end).collect()}
    subs = A.alertable(spark.read.parquet(f"{sf001}/route_subscriptions.parquet"))
    hazards = spark.read.parquet(f"{sf001}/hazard_snapshot.parquet").where(F.col("expires_at") > F.lit(start).cast("timestamp"))
    matches = A.subscription_matches(subs, hazards).join(hazards.select("source_id", "expires_at"), "source_id").collect()
    log = spark.read.parquet(f"{sf001}/alert_log.parquet").collect()
    t0 = dt.datetime(2026, 3, 27)
    ticks = [t0 + dt.timedelta(minutes=15 * k) for k in range(55)]
    want = _simulate(matches, log, ticks, dt.timedelta(hours=4))
    assert got == want
    assert len(got) > 0


def test_outbox_sender_runs_in_the_tasks(spark):
    hazards, subs = _scene(spark)
    alerts = A.route_alerts(A.subscription_matches(A.alertable(subs), hazards))

    def sender(pdf):
        # Made up for the test: every other message fails.
        return ["sent" if i % 2 == 0 else "failed" for i in range(len(pdf))]

    out = A.delivered(A.outbox(A.alert_payloads(alerts), "run-x"), sender).collect()
    assert {r["delivery_status"] for r in out} <= {"sent", "failed"} and len(out) == 2
    rows = A.history_rows(alerts, spark.createDataFrame(out, A.OUTBOX_SCHEMA), "run-x", AS_OF).collect()
    failed = [r for r in rows if r["delivery_status"] == "failed"]
    assert all(r["error_message"] is not None for r in failed)
