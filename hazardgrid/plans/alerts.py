"""Alert queries and the alert cycle job over a data folder.

A cycle matches every alertable saved route against live hazards, applies the
per-user cooldown against the alert history, builds one notification per
route, queues it in an outbox keyed by (run_id, subscription_id) and appends
one history row per alert and hazard. Route alerts are materialised once, so
the outbox and the history are derived from the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..operators import alerts as A
from ..operators import reports as RP
from ..operators import running as R
from ..operators.hazards import ts
from ..operators.spatial import PLACE, by_line
from ..sources.parts import PartedTable
from ..sources.routes import with_wkt_route
from ..sources.sinks import commit_version, read_report, write_report
from .common import DEFAULT_AS_OF, live_hazards, run_key, table
from ..functions.parse import NUMBER_PATTERN, WKT_LINESTRING_PATTERN
from .sql_text import AS_OF_SQL, xy

def default_run_id(as_of: str) -> str:
    return f"alerts-{as_of}"


def alertable_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved routes with alerts enabled and a usable push token."""
    return A.alertable(table(spark, data_dir, "route_subscriptions")).select(
        "id", "user_id", "route_wkt", "push_token", "severity_threshold", "route_name"
    )


def _matches(spark: SparkSession, data_dir: str, as_of: str) -> DataFrame:
    subs = A.alertable(table(spark, data_dir, "route_subscriptions"))
    return A.subscription_matches(subs, live_hazards(spark, data_dir, as_of))


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.user_places(A.alertable(table(spark, data_dir, "route_subscriptions")))


def subscription_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Live hazards within 25 m of each alertable route at or above its threshold."""
    return _matches(spark, data_dir, as_of).select(
        "subscription_id", "user_id", "source_id", "type", "severity", "description", "distance_m"
    )


def _cycle_key(data_dir: str, run_id: str, root: str | None) -> str:
    """A named store serves one alert service, whatever folder its inputs lie in; the default store serves any folder."""
    return run_id if root else run_key(data_dir, run_id)


def alert_history(spark: SparkSession, data_dir: str, root: str | None = None) -> PartedTable:
    """The alert history of a store, in days; it starts with the stored log, and every cycle adds its rows."""
    history = R.history_table(spark, root, "alert_history" if root else _cycle_key(data_dir, "alert_history", root))
    R.start_history(history, table(spark, data_dir, "alert_log"))
    return history


def recent_alert_keys(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = A.COOLDOWN_H) -> DataFrame:
    """Distinct (user, hazard) pairs sent in the last ``hours``."""
    return A.recent_keys(table(spark, data_dir, "alert_log"), as_of, hours)


def cooldown_filter(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Subscription matches minus hazards sent to the same user in the last 4 h."""
    kept = A.apply_cooldown(_matches(spark, data_dir, as_of), table(spark, data_dir, "alert_log"), as_of, places=_places(spark, data_dir))
    return kept.select("subscription_id", "user_id", "source_id", "type", "severity", "description", "distance_m")


def was_recently_alerted(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, hours: int = A.COOLDOWN_H) -> DataFrame:
    """For each matched (user, hazard): was it sent within the last ``hours``."""
    pairs = A.users_alertable_hazards(A.alertable(table(spark, data_dir, "route_subscriptions")), live_hazards(spark, data_dir, as_of))
    return A.recently_alerted(pairs, table(spark, data_dir, "alert_log"), as_of, hours)


def _route_alerts(spark: SparkSession, data_dir: str, as_of: str, history: DataFrame | None = None, exclude_run: str | None = None) -> DataFrame:
    history = history if history is not None else table(spark, data_dir, "alert_log")
    kept = A.apply_cooldown(_matches(spark, data_dir, as_of), history, as_of, exclude_run=exclude_run, places=_places(spark, data_dir))
    return A.route_alerts(kept)


def route_alerts(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One alert per subscription with hazards left after the cooldown."""
    return _route_alerts(spark, data_dir, as_of).drop("push_token")


def alert_payloads(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Notification title, body, tag and top hazards of each route alert."""
    return A.alert_payloads(_route_alerts(spark, data_dir, as_of)).select(
        "subscription_id", "title", "body", "tag", "risk_score", "risk_level", "hazard_count", "highest_severity",
        "top_hazards_json",
    )


def run_alert_cycle(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    as_of: str = DEFAULT_AS_OF,
    dry_run: bool = False,
    sender: Callable | None = None,
    root: str | None = None,
) -> dict:
    """Run one alert cycle; returns its outbox, new history rows, alerts and summary.

    A dry run ignores the cooldown and writes nothing. Otherwise the route
    alerts are committed once under the run's key, the outbox and the history
    rows are derived from them and committed too, and a replay of the same
    ``run_id`` reuses all three, adding nothing. Messages are committed as pending before
    ``sender`` gets them, each with an id that a repeated task gives again.
    """
    run_id = run_id or default_run_id(as_of)
    subs = A.alertable(table(spark, data_dir, "route_subscriptions"))
    if dry_run:
        alerts = A.route_alerts(_matches(spark, data_dir, as_of))
        out = A.outbox(A.alert_payloads(alerts), run_id)
        return {"outbox": out, "alerts": alerts, "history": None, "summary": None}
    key = _cycle_key(data_dir, run_id, root)
    history = alert_history(spark, data_dir, root)
    alerts = _route_alerts(spark, data_dir, as_of, R.recent_history(history, as_of), exclude_run=run_id)
    alerts, _ = commit_version(spark, alerts, "route_alerts", key, root)
    out, _ = commit_version(spark, A.outbox(A.alert_payloads(alerts), run_id), "alert_outbox", key, root)
    if sender:
        out, _ = commit_version(spark, A.delivered(out, sender), "alert_deliveries", key, root)
    added = history.append(key, A.history_rows(alerts, out, run_id, as_of))
    new_rows = history.read(added, [as_of[:10]]).where(F.col("run_id") == run_id)
    summary = read_report(spark, "alert_runs", key, root)
    if summary is None:
        counts = RP.counts_row(
            spark,
            run_id=F.lit(run_id),
            subscriptions_checked=subs.select(F.count(F.lit(1))).scalar(),
            alerts_generated=alerts.select(F.count(F.lit(1))).scalar(),
            history_rows=new_rows.select(F.count(F.lit(1))).scalar(),
            sent=out.select(F.count_if(F.col("delivery_status") == "sent")).scalar(),
            failed=out.select(F.count_if(F.col("delivery_status") == "failed")).scalar(),
        ).first().asDict()
        summary = write_report(spark, "alert_runs", key, counts, root)
    return {"outbox": out, "alerts": alerts, "history": new_rows, "summary": summary}


def alert_cycle(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF, dry_run: bool = False, root: str | None = None) -> DataFrame:
    """Alert job: the outbox rows of one cycle (history and summary are written beside it)."""
    return run_alert_cycle(spark, data_dir, run_id, as_of, dry_run, root=root)["outbox"]


def notification_outbox(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """One outgoing message per alert of a run, keyed by (run_id, subscription_id)."""
    return run_alert_cycle(spark, data_dir, run_id, as_of, root=root)["outbox"]


def alert_history_append(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The history rows a cycle appends (none more on replay)."""
    rows = run_alert_cycle(spark, data_dir, run_id, as_of, root=root)["history"]
    return rows.select("run_id", "user_id", "subscription_id", "hazard_source_id", "sent_at", "delivery_status", "error_message")


def run_summary(spark: SparkSession, data_dir: str, run_id: str | None = None, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """One row accounting a cycle: subscriptions checked, alerts, history rows, sends, failures."""
    s = run_alert_cycle(spark, data_dir, run_id, as_of, root=root)["summary"]
    cols = ["run_id", "subscriptions_checked", "alerts_generated", "history_rows", "sent", "failed"]
    return spark.createDataFrame(
        [tuple(s[c] for c in cols)],
        "run_id string, subscriptions_checked bigint, alerts_generated bigint, history_rows bigint, sent bigint, failed bigint",
    )


# ---------------------------------------------------------------- replay over a period


def alert_cycle_replay(
    spark: SparkSession,
    data_dir: str,
    start: str = "2026-03-27T00:00:00Z",
    end: str = "2026-03-27T13:30:00Z",
    step_minutes: int = 15,
    cooldown_h: int = A.COOLDOWN_H,
) -> DataFrame:
    """Every (tick, subscription, hazard) alerted when cycles run every ``step_minutes``.

    Set-at-a-time: corridor matches do not depend on the tick, and a hazard is
    live for a prefix of the ticks. Per (user, hazard) the ticks blocked by
    the stored log are listed, then a fold over at most one period's ticks
    decides the firing ticks (fire when not blocked and at least the cooldown
    after the last firing). All matches of a user and hazard fire together, so each
    finds its ticks by itself and stays with its route. Nothing per tick runs on the driver.
    """
    step_us = step_minutes * 60 * 1_000_000
    start_us = F.unix_micros(ts(start))
    n_ticks = F.floor((F.unix_micros(ts(end)) - start_us) / step_us).cast("int") + 1
    cooldown_ticks = -(-cooldown_h * 60 // step_minutes)

    subs = A.alertable(table(spark, data_dir, "route_subscriptions"))
    hazards = table(spark, data_dir, "hazard_snapshot")
    live_at_start = hazards.where(F.col("expires_at") > ts(start))
    matches = A.subscription_matches(subs, live_at_start, details=("source_id", "expires_at"))
    last_tick = F.least(
        n_ticks - 1, (F.ceil((F.unix_micros(F.col("expires_at")) - start_us) / step_us) - 1).cast("int")
    )
    matches = matches.select(PLACE, "subscription_id", "user_id", "source_id", "severity", "distance_m", last_tick.alias("_last"))

    log = table(spark, data_dir, "alert_log").where(F.col("sent_at").isNotNull())
    sent_us = F.unix_micros(F.col("sent_at")) - start_us
    lo = F.greatest(F.lit(0), F.ceil(sent_us / step_us).cast("int"))
    hi = F.least(n_ticks - 1, (F.ceil((sent_us + cooldown_h * 3600 * 1_000_000) / step_us) - 1).cast("int"))
    blocked = (
        log.select(F.col("user_id"), F.col("hazard_source_id").alias("source_id"), lo.alias("_lo"), hi.alias("_hi"))
        .where(F.col("_lo") <= F.col("_hi"))
        .select("user_id", "source_id", F.explode(F.sequence("_lo", "_hi")).alias("_k"))
        .groupBy("user_id", "source_id")
        .agg(F.collect_set("_k").alias("_blocked"))
    )
    init = F.struct(F.lit(-(10**9)).alias("last"), F.array().cast("array<int>").alias("fires"))
    fold = F.aggregate(
        F.sequence(F.lit(0), F.col("_last")),
        init,
        lambda acc, k: F.when(
            ~F.array_contains(F.col("_b"), k) & (k - acc["last"] >= cooldown_ticks),
            F.struct(k.alias("last"), F.array_append(acc["fires"], k).alias("fires")),
        ).otherwise(acc),
    )
    fires = (
        A.join_sent(matches.where(F.col("_last") >= 0), blocked, "left", A.user_places(subs))
        .withColumn("_b", F.coalesce(F.col("_blocked"), F.array().cast("array<int>")))
        .select(PLACE, "subscription_id", "user_id", "source_id", "severity", "distance_m", F.explode(fold["fires"]).alias("_k"))
    )
    b_dm = bands.decimetres(F.lit(A.ALERT_BUFFER_M))
    weight = bands.hazard_weight(F.col("severity"), bands.decimetres(F.col("distance_m")), b_dm)
    alert = Window.partitionBy(*by_line(fires, "subscription_id"), "_k")
    return fires.withColumn("_w", F.sum(weight).over(alert)).select(
        F.timestamp_micros(start_us + F.col("_k").cast("long") * step_us).alias("tick"), "subscription_id", "user_id", "source_id", "severity",
        bands.risk_score_from_sum(F.col("_w"), b_dm).alias("risk_score"))


# ---------------------------------------------------------------- history reports


def alert_stats(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Alert history rows, distinct users and rows of the last 24 h."""
    return RP.alert_stats(table(spark, data_dir, "alert_log"), as_of)


def alerted_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: alerts sent, failures, approximate distinct users."""
    return RP.alerted_users_daily(table(spark, data_dir, "alert_log"))


def delivery_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and error: failed deliveries and the day's failure rate."""
    return RP.delivery_failure_report(table(spark, data_dir, "alert_log"))


def alert_history_purge(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30, root: str | None = None) -> DataFrame:
    """Alert history left after removing rows older than the retention period; the count removed is in the version's report.

    The history of a named store is purged in place of its newest version; without one, the stored log is.
    """
    if root:
        history = alert_history(spark, data_dir, root)
    else:
        history = R.history_table(spark, None, run_key(data_dir, "retention", days, as_of))
        R.start_history(history, table(spark, data_dir, "alert_log"))
    return history.read(R.purge_history(history, as_of, days, f"purge-{days}-{as_of}")).drop("run_id")


def subscriber_exposure(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per user: routes, alertable routes, highest current risk score, exposed hazards, recent alerts."""
    from ..operators.routing import route_hazards, score_routes

    subs = table(spark, data_dir, "route_subscriptions")
    users = subs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("routes"),
        F.count_if(
            F.coalesce(F.col("alert_enabled"), F.lit(False)) & F.col("push_token").isNotNull() & (F.col("push_token") != "")
        ).alias("alertable_routes"),
    )
    routes = with_wkt_route(subs.select("id", "user_id", "route_wkt")).where(F.col("route").isNotNull()).drop("route_wkt")
    matches = route_hazards(
        routes, live_hazards(spark, data_dir, as_of), key="id", buffer=A.ALERT_BUFFER_M, min_severity=1, details=("source_id",))
    scores = score_routes(routes, matches, key="id", buffer=A.ALERT_BUFFER_M).join(routes.select("id", "user_id"), "id")
    best = scores.groupBy("user_id").agg(F.max("risk_score").alias("max_risk_score"))
    near = A.hazards_of_users(routes, live_hazards(spark, data_dir, as_of))
    exposed = near.groupBy("user_id").agg(
        (F.count_if(~F.col("repeated")) + F.countDistinct(F.when(F.col("repeated"), F.col("source_id")))).alias("exposed_hazards"))
    now = ts(as_of)
    recent = table(spark, data_dir, "alert_log").where(
        (F.col("sent_at") > now - F.make_dt_interval(F.lit(1))) & (F.col("sent_at") <= now)
    ).groupBy("user_id").agg(F.count(F.lit(1)).alias("alerts_last_24h"))
    return (
        users.join(best, "user_id", "left").join(exposed, "user_id", "left").join(recent, "user_id", "left")
        .select(
            "user_id", "routes", "alertable_routes",
            F.coalesce(F.col("max_risk_score"), F.lit(0)).alias("max_risk_score"),
            F.coalesce(F.col("exposed_hazards"), F.lit(0)).alias("exposed_hazards"),
            F.coalesce(F.col("alerts_last_24h"), F.lit(0)).alias("alerts_last_24h"),
        )
    )


# ---------------------------------------------------------------- SQL statements of the answers

ALERTABLE_SUBSCRIPTIONS_SQL = """
SELECT id, user_id, route_wkt, push_token, severity_threshold, route_name FROM route_subscriptions
WHERE alert_enabled IS TRUE AND push_token IS NOT NULL AND push_token <> ''
"""

RECENT_ALERT_KEYS_SQL = f"""
SELECT DISTINCT user_id, hazard_source_id FROM alert_log
WHERE sent_at > {AS_OF_SQL} - INTERVAL 4 HOUR AND sent_at <= {AS_OF_SQL}
"""

ALERT_STATS_SQL = f"""
SELECT count(*) AS total_alerts, count(DISTINCT user_id) AS unique_users,
       count(*) FILTER (WHERE sent_at > {AS_OF_SQL} - INTERVAL 24 HOUR AND sent_at <= {AS_OF_SQL}) AS alerts_last_24h
FROM alert_log
"""

ALERT_HISTORY_PURGE_SQL = f"""
SELECT * FROM alert_log WHERE sent_at IS NULL OR sent_at >= {AS_OF_SQL} - INTERVAL 30 DAY
"""

DELIVERY_FAILURE_REPORT_SQL = """
WITH dated AS (SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, * FROM alert_log WHERE sent_at IS NOT NULL),
totals AS (SELECT day, count(*) AS day_total FROM dated GROUP BY day)
SELECT d.day, d.error_message, count(*) AS failures, t.day_total, count(*) / t.day_total AS failure_rate
FROM dated d JOIN totals t USING (day) WHERE d.delivery_status = 'failed'
GROUP BY d.day, d.error_message, t.day_total
"""

_SX, _SY = xy("p[1]", "p[2]")
_HX, _HY = xy("longitude", "latitude")
_NUMBER = NUMBER_PATTERN[1:-1]
_WKT = WKT_LINESTRING_PATTERN[1:-1]

SUBSCRIPTION_HAZARDS_SQL = f"""
WITH s AS (
  SELECT id AS subscription_id, user_id, coalesce(severity_threshold, 3) AS threshold,
    CASE WHEN regexp_full_match(route_wkt, '{_WKT}') THEN
      list_transform(string_split(regexp_extract(route_wkt, '{_WKT}', 1), ','),
        lambda t: list_transform(regexp_split_to_array(regexp_replace(t, '^\\s+|\\s+$', '', 'g'), '\\s+'),
          lambda v: CASE WHEN regexp_full_match(v, '{_NUMBER}') THEN CAST(v AS DOUBLE) END))
    END AS pts
  FROM ({ALERTABLE_SUBSCRIPTIONS_SQL})),
ok AS (SELECT * FROM s WHERE len(pts) >= 2 AND list_bool_and(list_transform(pts, lambda p: len(p) = 2 AND p[1] IS NOT NULL AND p[2] IS NOT NULL))),
r AS (SELECT subscription_id, user_id, threshold, list_transform(pts, lambda p: {{'x': {_SX}, 'y': {_SY}}}) AS v FROM ok),
seg AS (SELECT subscription_id, user_id, threshold, v[i].x AS x1, v[i].y AS y1, v[i + 1].x AS x2, v[i + 1].y AS y2
        FROM (SELECT *, unnest(range(1, len(v))) AS i FROM r)),
h AS (SELECT source_id, type, severity, description, {_HX} AS hx, {_HY} AS hy
      FROM hazard_snapshot WHERE expires_at > {AS_OF_SQL} AND source_id IS NOT NULL),
pairs AS (
  SELECT seg.subscription_id, seg.user_id, h.*, x1, y1, x2, y2,
         CASE WHEN (x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1) = 0 THEN 0.0
              ELSE greatest(0.0, least(1.0, ((hx - x1) * (x2 - x1) + (hy - y1) * (y2 - y1))
                                            / ((x2 - x1) * (x2 - x1) + (y2 - y1) * (y2 - y1)))) END AS t
  FROM seg, h WHERE h.severity >= seg.threshold),
dist AS (SELECT *, sqrt((hx - (x1 + t * (x2 - x1))) ** 2 + (hy - (y1 + t * (y2 - y1))) ** 2) AS d FROM pairs)
SELECT subscription_id, user_id, source_id, type, severity, description, round(min(d), 1) AS distance_m
FROM dist WHERE d <= 25 GROUP BY subscription_id, user_id, source_id, type, severity, description
"""

COOLDOWN_FILTER_SQL = f"""
SELECT m.* FROM ({SUBSCRIPTION_HAZARDS_SQL}) m
WHERE NOT EXISTS (SELECT 1 FROM ({RECENT_ALERT_KEYS_SQL}) k WHERE k.user_id = m.user_id AND k.hazard_source_id = m.source_id)
"""

WAS_RECENTLY_ALERTED_SQL = f"""
SELECT DISTINCT m.user_id, m.source_id,
       EXISTS (SELECT 1 FROM ({RECENT_ALERT_KEYS_SQL}) k WHERE k.user_id = m.user_id AND k.hazard_source_id = m.source_id)
         AS recently_alerted
FROM ({SUBSCRIPTION_HAZARDS_SQL}) m
"""
