"""Saved-route and push-endpoint table changes driven by the API call log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import merges as M
from ..operators import reports as RP
from ..sources.sinks import write_version
from ..sources.tables import SUBSCRIPTION_COLUMNS
from .common import run_key, table

UPSERT_COLUMNS = [
    "id", "user_id", "route_name", "route_wkt", "push_token", "alert_enabled", "severity_threshold", "created_at", "updated_at",
]


def _subs(spark, data_dir):
    return table(spark, data_dir, "route_subscriptions")


def _calls(spark, data_dir):
    return table(spark, data_dir, "api_calls")


def subscriptions_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Saved routes after the subscribe calls, keyed by (user, route name); rejects are written."""
    accepted, rejected = M.subscribe_calls(_calls(spark, data_dir))
    write_version(spark, rejected.select("call_id", "user_id", "route_wkt", "severity_threshold", "reason"),
                  "subscribe_rejects", run_key(data_dir, "subscribe"), root)
    return M.upsert_subscriptions(_subs(spark, data_dir), accepted).select(*UPSERT_COLUMNS)


def subscriptions_toggle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Saved routes after set_alerts calls by their owners; the per-call match report is written."""
    nxt, report = M.toggle_subscriptions(_subs(spark, data_dir), _calls(spark, data_dir))
    write_version(spark, report, "toggle_reports", run_key(data_dir, "toggle"), root)
    return nxt.select(*SUBSCRIPTION_COLUMNS)


def subscriptions_delete(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Saved routes after unsubscribe calls by their owners, history cascaded and written."""
    remaining, history, report = M.delete_subscriptions(
        _subs(spark, data_dir), _calls(spark, data_dir), table(spark, data_dir, "alert_log")
    )
    key = run_key(data_dir, "unsubscribe")
    write_version(spark, history, "alert_history_after_unsubscribe", key, root)
    write_version(spark, report, "unsubscribe_reports", key, root)
    return remaining.select(*SUBSCRIPTION_COLUMNS)


def push_endpoints_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The push endpoint table built from register_push calls; rejected calls are written."""
    endpoints, rejects = M.upsert_push_endpoints(_calls(spark, data_dir))
    write_version(spark, rejects.select("call_id", "user_id", "endpoint", "reason"), "push_rejects", run_key(data_dir, "push"), root)
    return endpoints


def subscription_api_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the whole API call log in order; writes every resulting table, returns saved routes."""
    out = M.apply_api_calls(_subs(spark, data_dir), _calls(spark, data_dir), table(spark, data_dir, "alert_log"))
    key = run_key(data_dir, "api")
    write_version(spark, out["push_endpoints"], "push_endpoints", key, root)
    write_version(spark, out["alert_history"], "alert_history_after_api", key, root)
    write_version(spark, out["rejects"], "api_rejects", key, root)
    return write_version(spark, out["subscriptions"].select(*UPSERT_COLUMNS), "subscriptions", key, root)


def constraint_rejects(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Saved-route rows breaking a table rule, with the rules broken; written to quarantine."""
    return write_version(spark, M.subscription_rule_failures(_subs(spark, data_dir)), "subscription_quarantine",
                         run_key(data_dir, "rules"), root)


def owned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved routes owned by the users appearing in the call log."""
    return owned_by(_subs(spark, data_dir), _calls(spark, data_dir)).select(*SUBSCRIPTION_COLUMNS)


def user_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's saved routes, newest first."""
    return RP.user_subscriptions(_subs(spark, data_dir))


def recent_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most recently created saved routes."""
    return RP.recent_subscriptions(_subs(spark, data_dir))


def owned_by(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Rows whose ``user_id`` is in ``users`` (a data filter, not access control)."""
    return rows.join(users.select("user_id").distinct(), "user_id", "left_semi")


# ---------------------------------------------------------------- SQL statements of the answers

OWNED_ROWS_SQL = """
SELECT * FROM route_subscriptions WHERE user_id IN (SELECT user_id FROM api_calls)
"""

RECENT_SUBSCRIPTIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, user_id, route_name, alert_enabled, severity_threshold, created_at
FROM route_subscriptions ORDER BY rank LIMIT 100
"""

USER_SUBSCRIPTIONS_SQL = """
SELECT id, user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id) AS INTEGER) AS position,
       route_name, route_wkt, alert_enabled, severity_threshold, created_at
FROM route_subscriptions
"""
