"""Keyed merges of stored tables as pure ``(current, changes) -> next`` plans.

Each merge is a full outer join on the natural key with a per-column policy
(replace, keep, or replace unless null). Batches that may repeat a key are
collapsed first with ordered-struct aggregates, so every merge is a bounded
number of shuffles whatever the batch size. Call logs applied "one by one"
are expressed through their order key ``(called_at, call_id)``: the first or
last call of a key is a ``min``/``max`` over that struct, never a loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parse import with_computed_once, wkt_points
from ..sources.tables import HAZARD_COLUMNS, SUBSCRIPTION_COLUMNS
from .hazards import ts

DEFAULT_ROUTE_NAME = "My Route"
DEFAULT_THRESHOLD = 3
DEFAULT_ZONE_RADIUS_M = 150
MAX_TEXT_LENGTH = 255

SCHOOL_TABLE = T.StructType([
    T.StructField("school_id", T.StringType()), T.StructField("school_name", T.StringType()),
    T.StructField("school_type", T.StringType()), T.StructField("address", T.StringType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("zone_radius_meters", T.IntegerType()), T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampType()), T.StructField("updated_at", T.TimestampType()),
])


def stable_uuid(*parts: Column) -> Column:
    """A UUID-formatted id derived from the natural key, so reruns agree."""
    h = F.sha2(F.concat_ws("\u0001", *[p.cast("string") for p in parts]), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


# ---------------------------------------------------------------- hazards


def upsert_hazards(current: DataFrame, batch: DataFrame, as_of: str) -> DataFrame:
    """Merge a batch of hazard rows into the hazard table by ``source_id``.

    A matched key updates severity, description, expiry, metadata and
    ``updated_at``; keeps id, type and ``created_at``; moves only when the
    batch row is a PERMIT. New keys are inserted with a key-derived id.
    Rows without ``source_id`` pass through.
    """
    now = ts(as_of)
    keyed = current.where(F.col("source_id").isNotNull())
    unkeyed = current.where(F.col("source_id").isNull()).select(*HAZARD_COLUMNS)
    c = keyed.alias("c")
    b = batch.select(*[F.col(x).alias(f"b_{x}") for x in batch.columns]).alias("b")
    joined = c.join(b, F.col("c.source_id") == F.col("b.b_source_id"), "full_outer")
    in_batch = F.col("b_source_id").isNotNull()
    in_current = F.col("c.source_id").isNotNull()
    moves = in_batch & (~in_current | (F.col("b_type") == "PERMIT"))

    def pick(col: str) -> Column:
        return F.when(in_batch, F.col(f"b_{col}")).otherwise(F.col(f"c.{col}"))

    merged = joined.select(
        F.when(in_current, F.col("c.id")).otherwise(stable_uuid(F.lit("hazard"), F.col("b_source_id"))).alias("id"),
        F.when(in_current, F.col("c.type")).otherwise(F.col("b_type")).alias("type"),
        pick("severity").cast("int").alias("severity"),
        F.when(moves, F.col("b_longitude")).otherwise(F.col("c.longitude")).alias("longitude"),
        F.when(moves, F.col("b_latitude")).otherwise(F.col("c.latitude")).alias("latitude"),
        pick("description").alias("description"),
        F.coalesce(F.col("c.source_id"), F.col("b_source_id")).alias("source_id"),
        F.when(in_current, F.col("c.created_at")).otherwise(now).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("c.updated_at")).alias("updated_at"),
        pick("expires_at").alias("expires_at"),
        pick("metadata").alias("metadata"),
        F.when(in_batch & in_current, F.lit("updated")).when(in_batch, F.lit("inserted")).otherwise(F.lit("kept")).alias("_change"),
    )
    return merged.unionByName(unkeyed.withColumn("_change", F.lit("kept")))


# ---------------------------------------------------------------- schools


def empty_schools(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHOOL_TABLE)


def upsert_schools(current: DataFrame, batch: DataFrame, as_of: str) -> DataFrame:
    """Merge scanned schools by ``school_id``, keeping radius, active flag and creation time."""
    now = ts(as_of)
    c = current.alias("c")
    b = batch.select(*[F.col(x).alias(f"b_{x}") for x in batch.columns]).alias("b")
    joined = c.join(b, F.col("c.school_id") == F.col("b.b_school_id"), "full_outer")
    in_batch = F.col("b_school_id").isNotNull()
    in_current = F.col("c.school_id").isNotNull()

    def pick(col: str) -> Column:
        return F.when(in_batch, F.col(f"b_{col}")).otherwise(F.col(f"c.{col}"))

    return joined.select(
        F.coalesce(F.col("c.school_id"), F.col("b_school_id")).alias("school_id"),
        pick("school_name").alias("school_name"),
        pick("school_type").alias("school_type"),
        pick("address").alias("address"),
        pick("longitude").alias("longitude"),
        pick("latitude").alias("latitude"),
        F.when(in_current, F.col("c.zone_radius_meters")).otherwise(F.lit(DEFAULT_ZONE_RADIUS_M)).alias("zone_radius_meters"),
        F.when(in_current, F.col("c.is_active")).otherwise(F.lit(True)).alias("is_active"),
        F.when(in_current, F.col("c.created_at")).otherwise(now).alias("created_at"),
        F.when(in_batch, now).otherwise(F.col("c.updated_at")).alias("updated_at"),
    )


# ---------------------------------------------------------------- weather


def latest_weather(observations: DataFrame) -> DataFrame:
    """Latest observation per city (ties: latest landing, fastest wind, greatest description)."""
    cols = ["observed_at", "wind_speed_mph", "wind_deg", "wind_gust_mph", "temp_f", "humidity", "description", "landed_at"]
    best = observations.groupBy("city").agg(
        F.max(F.struct(
            F.col("observed_at").alias("k1"), F.col("landed_at").alias("k2"), F.col("wind_speed_mph").alias("k3"),
            F.col("description").alias("k4"), F.struct(*cols).alias("r"),
        )).alias("_m")
    )
    return best.select("city", *[F.col(f"_m.r.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- subscriptions


def _order(called_at: str = "called_at", call_id: str = "call_id") -> Column:
    return F.struct(F.col(called_at).alias("t"), F.col(call_id).alias("n"))


def calls_of(calls: DataFrame, action: str) -> DataFrame:
    """Distinct calls of one action (repeated rows share a ``call_id``)."""
    return calls.where(F.col("action") == action).dropDuplicates(["call_id"])


def subscribe_calls(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted subscribe calls with ``name`` and ``threshold``, rejected calls with reason)."""
    subs = calls_of(calls, "subscribe").withColumns({
        "name": F.coalesce(F.col("route_name"), F.lit(DEFAULT_ROUTE_NAME)),
        "threshold": F.coalesce(F.col("severity_threshold"), F.lit(DEFAULT_THRESHOLD)),
    })
    subs = with_computed_once(subs, _n_points=F.coalesce(F.size(wkt_points(F.col("route_wkt"))), F.lit(0)))
    reason = (
        F.when(F.col("_n_points") < 2, F.lit("invalid_route"))
        .when((F.col("threshold") < 1) | (F.col("threshold") > 5), F.lit("threshold_out_of_range"))
    )
    tagged = subs.withColumn("reason", reason).drop("_n_points")
    return tagged.where(F.col("reason").isNull()).drop("reason"), tagged.where(F.col("reason").isNotNull())


def _subscribe_state(subs: DataFrame) -> DataFrame:
    """Per (user_id, name): first and last call, last non-null token."""
    return subs.groupBy("user_id", "name").agg(
        F.min(_order()).alias("first_ord"),
        F.max(F.struct(_order().alias("o"), "route_wkt", "threshold")).alias("last"),
        F.max(F.when(F.col("push_token").isNotNull(), F.struct(_order().alias("o"), "push_token"))).alias("last_token"),
    )


def upsert_subscriptions(current: DataFrame, subs: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Apply accepted subscribe calls keyed by (user_id, route name).

    ``after`` optionally maps a current row id to the order struct of its
    deletion (from ``subscriptions_deleted``): calls after it create a new row
    instead of updating the deleted one.
    """
    cur = current.select(*SUBSCRIPTION_COLUMNS)
    if after is not None:
        cur = cur.join(after.select(F.col("id"), F.col("del_ord")), "id", "left")
        gone = cur.where(F.col("del_ord").isNotNull()).select("user_id", F.col("route_name").alias("name"), "del_ord")
        subs = subs.join(gone, ["user_id", "name"], "left").where(
            F.col("del_ord").isNull() | (_order() > F.col("del_ord"))
        ).drop("del_ord")
        cur = cur.where(F.col("del_ord").isNull()).drop("del_ord")
    state = _subscribe_state(subs)
    c = cur.alias("c")
    s = state.alias("s")
    joined = c.join(
        s, (F.col("c.user_id") == F.col("s.user_id")) & (F.col("c.route_name") == F.col("s.name")), "full_outer"
    )
    in_calls = F.col("s.name").isNotNull()
    in_current = F.col("c.id").isNotNull()
    user = F.coalesce(F.col("c.user_id"), F.col("s.user_id"))
    return joined.select(
        F.when(in_current, F.col("c.id")).otherwise(stable_uuid(F.lit("subscription"), F.col("s.user_id"), F.col("s.name"), F.col("first_ord.t"))).alias("id"),
        user.alias("user_id"),
        F.coalesce(F.col("c.route_name"), F.col("s.name")).alias("route_name"),
        F.when(in_calls, F.col("last.route_wkt")).otherwise(F.col("c.route_wkt")).alias("route_wkt"),
        F.when(in_calls, F.coalesce(F.col("last_token.push_token"), F.col("c.push_token"))).otherwise(F.col("c.push_token")).alias("push_token"),
        F.when(in_current, F.col("c.alert_enabled")).otherwise(F.lit(True)).alias("alert_enabled"),
        F.when(in_calls, F.col("last.threshold")).otherwise(F.col("c.severity_threshold")).cast("int").alias("severity_threshold"),
        F.when(in_current, F.col("c.created_at")).otherwise(F.col("first_ord.t")).alias("created_at"),
        F.when(in_calls, F.col("last.o.t")).otherwise(F.col("c.updated_at")).alias("updated_at"),
    )


def toggle_subscriptions(current: DataFrame, calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply set_alerts calls by owner. Returns (next table, calls with ``matched``)."""
    toggles = calls_of(calls, "set_alerts")
    owners = current.select(F.col("id").alias("subscription_id"), F.col("user_id"))
    report = toggles.join(owners.withColumn("matched", F.lit(True)), ["subscription_id", "user_id"], "left").select(
        "call_id", "called_at", "user_id", "subscription_id", F.coalesce(F.col("matched"), F.lit(False)).alias("matched")
    )
    last = (
        toggles.join(owners, ["subscription_id", "user_id"], "left_semi")
        .groupBy(F.col("subscription_id").alias("id"))
        .agg(F.max(F.struct(_order().alias("o"), F.col("alert_enabled").alias("v"))).alias("_t"))
    )
    nxt = current.join(last, "id", "left").select(
        *[
            F.when(F.col("_t").isNotNull(), F.col("_t.v")).otherwise(F.col("alert_enabled")).alias(c) if c == "alert_enabled"
            else F.when(F.col("_t").isNotNull(), F.col("_t.o.t")).otherwise(F.col("updated_at")).alias(c) if c == "updated_at"
            else F.col(c)
            for c in SUBSCRIPTION_COLUMNS
        ]
    )
    return nxt, report


def subscriptions_deleted(current: DataFrame, calls: DataFrame) -> DataFrame:
    """Current row ids deleted by unsubscribe calls of their owner, with the deleting call's order."""
    unsubs = calls_of(calls, "unsubscribe")
    owners = current.select(F.col("id").alias("subscription_id"), "user_id")
    return (
        unsubs.join(owners, ["subscription_id", "user_id"], "left_semi")
        .groupBy(F.col("subscription_id").alias("id"))
        .agg(F.min(_order()).alias("del_ord"))
    )


def delete_subscriptions(current: DataFrame, calls: DataFrame, history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Apply unsubscribe calls by owner, cascading to the alert history.

    Returns (remaining subscriptions, remaining history, calls with ``deleted``).
    """
    deleted = subscriptions_deleted(current, calls)
    remaining = current.join(deleted, "id", "left_anti")
    kept_history = history.join(deleted.select(F.col("id").alias("subscription_id")), "subscription_id", "left_anti")
    unsubs = calls_of(calls, "unsubscribe")
    report = unsubs.join(deleted.withColumnRenamed("id", "subscription_id"), "subscription_id", "left").select(
        "call_id", "called_at", "user_id", "subscription_id",
        F.coalesce(_order() == F.col("del_ord"), F.lit(False)).alias("deleted"),
    )
    return remaining.select(*current.columns), kept_history.select(*history.columns), report


def upsert_push_endpoints(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the push endpoint table from register_push calls. Returns (table, rejected calls)."""
    regs = calls_of(calls, "register_push")
    complete = F.col("endpoint").isNotNull() & F.col("p256dh_key").isNotNull() & F.col("auth_secret").isNotNull()
    usable = regs.where(complete)
    owners = usable.groupBy("endpoint").agg(F.min(F.struct(_order().alias("o"), "user_id")).alias("_first")).select(
        "endpoint", F.col("_first.user_id").alias("owner")
    )
    tagged = usable.join(owners, "endpoint")
    accepted = tagged.where(F.col("user_id") == F.col("owner"))
    table = accepted.groupBy("endpoint").agg(
        F.first("owner").alias("user_id"),
        F.max(F.struct(_order().alias("o"), "p256dh_key", "auth_secret", "user_agent")).alias("_last"),
        F.min("called_at").alias("created_at"),
    ).select(
        "endpoint", "user_id", "_last.p256dh_key", "_last.auth_secret", "_last.user_agent",
        F.lit(True).alias("is_active"), "created_at", F.col("_last.o.t").alias("last_used_at"),
    )
    rejects = regs.where(~complete).withColumn("reason", F.lit("missing_field")).unionByName(
        tagged.where(F.col("user_id") != F.col("owner")).drop("owner").withColumn("reason", F.lit("endpoint_owned_by_other_user"))
    )
    return table, rejects


def apply_api_calls(current: DataFrame, calls: DataFrame, history: DataFrame) -> dict[str, DataFrame]:
    """Apply a whole call log in (called_at, call_id) order.

    Deletions happen at their call's position: subscribe calls on a deleted
    route's (user, name) after the deletion create a new route; set_alerts
    calls on a deleted route vanish with it. New routes have key-derived ids
    no call can name, so only stored routes can be toggled or deleted.
    """
    deleted = subscriptions_deleted(current, calls)
    toggled, toggle_report = toggle_subscriptions(current, calls)
    accepted, rejected = subscribe_calls(calls)
    routes = upsert_subscriptions(toggled, accepted, after=deleted)
    # updated_at is the latest of the route's subscribe and set_alerts calls.
    last_toggle = toggle_report.where("matched").groupBy(F.col("subscription_id").alias("id")).agg(
        F.max("called_at").alias("_tu")
    )
    routes = routes.join(last_toggle, "id", "left").withColumn(
        "updated_at", F.greatest(F.col("updated_at"), F.col("_tu"))
    ).drop("_tu")
    kept_history = history.join(deleted.select(F.col("id").alias("subscription_id")), "subscription_id", "left_anti")
    endpoints, endpoint_rejects = upsert_push_endpoints(calls)
    return {
        "subscriptions": routes,
        "alert_history": kept_history,
        "push_endpoints": endpoints,
        "rejects": rejected.select("call_id", "action", "user_id", "reason").unionByName(
            endpoint_rejects.select("call_id", "action", "user_id", "reason")
        ),
        "toggles": toggle_report,
    }


def alert_age_condition(as_of: str, days: int = 30) -> Column:
    """True for history rows older than the retention period (``sent_at < as_of - days``); never null."""
    return F.coalesce(F.col("sent_at") < ts(as_of) - F.make_dt_interval(F.lit(days)), F.lit(False))


def purge_alert_history(history: DataFrame, as_of: str, days: int = 30) -> DataFrame:
    """Rows that survive retention: ``sent_at >= as_of - days`` or null."""
    return history.where(~alert_age_condition(as_of, days))


# ---------------------------------------------------------------- constraints


def subscription_rule_failures(subs: DataFrame) -> DataFrame:
    """Rows of the saved-route table that break a table rule, with the sorted rule names."""
    from pyspark.sql import Window

    pts = wkt_points(F.col("route_wkt"))
    pair_count = F.count(F.lit(1)).over(Window.partitionBy("user_id", "route_name"))
    id_count = F.count(F.lit(1)).over(Window.partitionBy("id"))
    rules = [
        ("user_id_required", F.col("user_id").isNull()),
        ("route_required", pts.isNull() | (F.size(pts) < 2)),
        ("user_id_length", F.length("user_id") > MAX_TEXT_LENGTH),
        ("route_name_length", F.length("route_name") > MAX_TEXT_LENGTH),
        ("threshold_range", F.col("severity_threshold").isNotNull() & ~F.col("severity_threshold").between(1, 5)),
        ("user_route_unique", F.col("user_id").isNotNull() & F.col("route_name").isNotNull() & (F.col("_pairs") > 1)),
        ("id_unique", F.col("id").isNotNull() & (F.col("_ids") > 1)),
    ]
    flagged = subs.withColumn("_pairs", pair_count).withColumn("_ids", id_count).withColumn(
        "failed_rules",
        F.array_sort(F.filter(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules]), lambda x: x.isNotNull())),
    )
    return flagged.where(F.size("failed_rules") > 0).select("id", "user_id", "route_name", "failed_rules")
