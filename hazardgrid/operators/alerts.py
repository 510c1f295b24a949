"""Subscriber alerts: corridor matches per saved route, cooldown, notifications.

One alert cycle is one corridor join of every alertable route against live
hazards, one anti join against the recent alert history, and one aggregate
per route. The cooldown is per user and hazard, across all of a user's
routes, and restarts only when an alert is sent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import bands
from ..sources.routes import with_wkt_route
from .hazards import ts
from .merges import DEFAULT_ROUTE_NAME, DEFAULT_THRESHOLD, stable_uuid
from .routing import HAZARD_DETAILS, listed_hazard, route_hazards
from .spatial import PLACE, by_line, groups_points_within, line_places

ALERT_BUFFER_M = 25.0
COOLDOWN_H = 4
#: Recent (user, hazard) pairs that are sent to every task at most: about 100 MB.
BROADCAST_PAIRS = 500_000
TOP_HAZARDS = 5
ICON = "/icons/icon-192.png"
BADGE = "/icons/icon-72.png"

OUTBOX_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()), T.StructField("subscription_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("push_token", T.StringType()),
    T.StructField("title", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("tag", T.StringType()), T.StructField("payload_json", T.StringType()),
    T.StructField("delivery_status", T.StringType()),
])


def alertable(subscriptions: DataFrame) -> DataFrame:
    """Routes with alerts enabled (exactly true) and a non-empty push token."""
    return subscriptions.where(
        F.coalesce(F.col("alert_enabled"), F.lit(False))
        & F.col("push_token").isNotNull()
        & (F.col("push_token") != "")
    )


def _saved_lines(subs: DataFrame, *columns: str | Column) -> DataFrame:
    lines = with_wkt_route(subs.select(F.col("id").alias("subscription_id"), *columns, "route_wkt"))
    return lines.where(F.col("route").isNotNull()).drop("route_wkt")


def user_places(subs: DataFrame) -> DataFrame:
    """In which places the matches of each user's saved routes lie."""
    return line_places(_saved_lines(subs, "user_id"), ["subscription_id"], ["user_id"])


def subscription_matches(
    subs: DataFrame, live_hazards: DataFrame, buffer_m: float = ALERT_BUFFER_M, details: tuple[str, ...] = HAZARD_DETAILS
) -> DataFrame:
    """Live hazards within the buffer of each saved route at or above its own threshold.

    Output per (subscription_id, source_id): user_id, route_name, push_token,
    type, severity, description, distance_m; or the hazard columns ``details`` instead of the usual ones.
    """
    threshold = F.coalesce(F.col("severity_threshold"), F.lit(DEFAULT_THRESHOLD)).alias("_threshold")
    routes = _saved_lines(subs, "user_id", "route_name", "push_token", threshold)
    keyed = live_hazards.where(F.col("source_id").isNotNull())
    return route_hazards(
        routes, keyed, key="subscription_id", buffer=buffer_m, min_severity="_threshold",
        carry=["user_id", "route_name", "push_token"], details=details,
    ).drop("_threshold", "hazard_id")


def hazards_of_users(lines: DataFrame, live_hazards: DataFrame, least: str | None = None) -> DataFrame:
    """Hazards near any saved route of a user: ``user_id``, ``source_id`` and ``repeated``.

    Each hazard row counts once for a user; only ``source_id`` values that several rows share, told by ``repeated``, can come again.
    """
    keyed = live_hazards.where(F.col("source_id").isNotNull())
    shared = keyed.groupBy("source_id").count().where("count > 1").select("source_id", F.lit(True).alias("_shared"))
    points = keyed.join(shared, "source_id", "left").withColumn("repeated", F.col("_shared").isNotNull())
    return groups_points_within(lines, points, "user_id", ["source_id", "repeated"], ALERT_BUFFER_M, least=least)


def users_alertable_hazards(subs: DataFrame, live_hazards: DataFrame) -> DataFrame:
    """Each user and hazard once that ``subscription_matches`` has for any of the user's routes."""
    threshold = F.coalesce(F.col("severity_threshold"), F.lit(DEFAULT_THRESHOLD)).alias("_threshold")
    found = hazards_of_users(_saved_lines(subs, "user_id", threshold), live_hazards, "_threshold")
    pair = ["user_id", "source_id"]
    again = found.where("repeated").select(*pair).distinct()
    return found.where("not repeated").select(*pair).unionByName(again)


def recent_keys(history: DataFrame, as_of: str, hours: int = COOLDOWN_H, exclude_run: str | None = None) -> DataFrame:
    """Distinct (user_id, hazard_source_id) sent in (as_of - hours, as_of].

    ``exclude_run`` leaves out the rows a run itself recorded, so a replayed
    run is not blocked by its own first attempt.
    """
    now = ts(as_of)
    window = (F.col("sent_at") > now - F.make_dt_interval(F.lit(0), F.lit(hours))) & (F.col("sent_at") <= now)
    if exclude_run is not None and "run_id" in history.columns:
        window = window & ~F.coalesce(F.col("run_id") == exclude_run, F.lit(False))
    return history.where(window).select("user_id", "hazard_source_id").distinct()


def join_sent(matches: DataFrame, sent: DataFrame, how: str, places: DataFrame | None = None) -> DataFrame:
    """Join matches with pairs of ``user_id`` and ``source_id``, of which there can be far fewer, so that the matches stay where they are.

    Up to ``BROADCAST_PAIRS`` pairs go to every task. More of them go to the ``places`` of their users (see ``user_places``).
    """
    pair = ["user_id", "source_id"]
    if sent.limit(BROADCAST_PAIRS + 1).count() <= BROADCAST_PAIRS:
        return matches.join(F.broadcast(sent), pair, how)
    if places is None or PLACE not in matches.columns:
        return matches.join(sent, pair, how)
    return matches.join(sent.join(places, "user_id").hint("shuffle_hash"), [PLACE, *pair], how)


def apply_cooldown(
    matches: DataFrame, history: DataFrame, as_of: str, hours: int = COOLDOWN_H, exclude_run: str | None = None, places: DataFrame | None = None
) -> DataFrame:
    """Drop matches whose hazard was sent to the same user within the cooldown."""
    recent = recent_keys(history, as_of, hours, exclude_run).withColumnRenamed("hazard_source_id", "source_id")
    return join_sent(matches, recent, "left_anti", places)


def recently_alerted(pairs: DataFrame, history: DataFrame, as_of: str, hours: int = COOLDOWN_H) -> DataFrame:
    """Flag each (user_id, source_id) pair sent within the last ``hours`` (never null)."""
    recent = recent_keys(history, as_of, hours).select(
        "user_id", F.col("hazard_source_id").alias("source_id"), F.lit(True).alias("_hit")
    )
    return join_sent(pairs, recent, "left").select(
        "user_id", "source_id", F.coalesce(F.col("_hit"), F.lit(False)).alias("recently_alerted")
    )


def route_alerts(filtered: DataFrame, buffer_m: float = ALERT_BUFFER_M) -> DataFrame:
    """One alert per subscription with hazards left, scored on those hazards only."""
    b_dm = bands.decimetres(F.lit(buffer_m))
    grouped = filtered.groupBy(*by_line(filtered, "subscription_id")).agg(
        F.first("user_id").alias("user_id"),
        F.first("route_name", ignorenulls=True).alias("_name"),
        F.first("push_token").alias("push_token"),
        F.count(F.lit(1)).cast("int").alias("hazard_count"),
        F.max("severity").alias("highest_severity"),
        F.sum(bands.hazard_weight(F.col("severity"), bands.decimetres(F.col("distance_m")), b_dm)).alias("_w"),
        F.sort_array(F.collect_list(F.struct(
            (-F.col("severity")).alias("less_severe"), "distance_m", "source_id", "type", "description"))).alias("_sorted"),
    )
    score = bands.risk_score_from_sum(F.col("_w"), b_dm)
    return grouped.select(
        "subscription_id",
        "user_id",
        F.when(F.coalesce(F.col("_name"), F.lit("")) == "", F.lit(DEFAULT_ROUTE_NAME)).otherwise(F.col("_name")).alias("route_name"),
        score.alias("risk_score"),
        bands.risk_level(score).alias("risk_level"),
        "hazard_count",
        "highest_severity",
        F.transform("_sorted", listed_hazard).alias("hazards"),
        "push_token",
    )


def _top_hazards(hazards: Column) -> Column:
    return F.transform(
        F.slice(hazards, 1, TOP_HAZARDS),
        lambda h: F.struct(
            h["source_id"].alias("source_id"), h["type"].alias("type"), h["severity"].alias("severity"),
            h["description"].alias("description"), h["distance_m"].alias("distance_meters"),
        ),
    )


def alert_payloads(alerts: DataFrame) -> DataFrame:
    """Notification title, body, tag and data of each route alert."""
    labels = F.array_join(F.array_sort(F.array_distinct(F.transform("hazards", lambda h: bands.type_label(h["type"])))), ", ")
    body = F.concat(
        F.col("hazard_count").cast("string"), F.lit(" hazard"),
        F.when(F.col("hazard_count") > 1, F.lit("s")).otherwise(F.lit("")), F.lit(" detected: "), labels,
    )
    top_json = F.to_json(_top_hazards(F.col("hazards")), {"ignoreNullFields": "false"})
    return alerts.select(
        "subscription_id",
        "user_id",
        "route_name",
        "push_token",
        bands.alert_title(F.col("risk_level"), F.col("route_name")).alias("title"),
        body.alias("body"),
        F.concat(F.lit("route-"), F.col("subscription_id")).alias("tag"),
        "risk_score",
        "risk_level",
        "hazard_count",
        "highest_severity",
        top_json.alias("top_hazards_json"),
    )


def outbox(payloads: DataFrame, run_id: str) -> DataFrame:
    """One pending message per alert, keyed by (run_id, subscription_id)."""
    payload = F.to_json(
        F.struct(
            "title", "body",
            F.struct(
                F.lit("hazard_alert").alias("type"), "route_name", "risk_score", "risk_level", "hazard_count",
                "highest_severity", F.col("top_hazards_json").alias("hazards"),
            ).alias("data"),
            F.lit(ICON).alias("icon"), F.lit(BADGE).alias("badge"), "tag", F.lit(True).alias("renotify"),
        ),
        {"ignoreNullFields": "false"},
    )
    return payloads.select(
        F.lit(run_id).alias("run_id"), "subscription_id", "user_id", "push_token", "title", "body", "tag",
        payload.alias("payload_json"), F.lit("pending").alias("delivery_status"),
    )


def delivered(messages: DataFrame, sender: Callable) -> DataFrame:
    """Messages with the delivery status that ``sender`` reports.

    A sender is a function of a pandas DataFrame (message_id, push_token,
    payload_json) returning a sequence of 'sent'/'failed'; it runs inside the
    tasks. A repeated task passes the same ``message_id``, by which the service can drop a second delivery.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def send(batches):
        for pdf in batches:
            if len(pdf):
                keyed = pdf.assign(message_id=pdf["run_id"] + ":" + pdf["subscription_id"])
                pdf = pdf.assign(delivery_status=list(sender(keyed[["message_id", "push_token", "payload_json"]])))
            yield pdf

    return messages.mapInPandas(send, OUTBOX_SCHEMA)


def history_rows(alerts: DataFrame, sent: DataFrame, run_id: str, as_of: str) -> DataFrame:
    """One history row per alert and hazard; failed sends are recorded as 'failed'."""
    status = sent.select("subscription_id", F.col("delivery_status").alias("_status"))
    # The status is joined to whole alerts, of which there are far fewer than hazards in them.
    per_hazard = alerts.join(status, "subscription_id", "left").select("subscription_id", "user_id", "_status", F.explode("hazards").alias("h"))
    failed = F.col("_status") == "failed"
    return per_hazard.select(
        F.lit(run_id).alias("run_id"),
        stable_uuid(F.lit(run_id), F.col("subscription_id"), F.col("h.source_id")).alias("id"),
        "user_id",
        "subscription_id",
        F.col("h.source_id").alias("hazard_source_id"),
        ts(as_of).alias("sent_at"),
        F.when(failed, F.lit("failed")).otherwise(F.lit("sent")).alias("delivery_status"),
        F.when(failed, F.lit("delivery failed")).alias("error_message"),
    )
