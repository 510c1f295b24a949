"""The tables of a running service: parts that are rewritten, read and dropped alone, and alerts on new hazards."""

import datetime as dt
import time

import pytest
from hazardgrid.operators.merges import upsert_hazards
from hazardgrid.plans import alerts as AP
from hazardgrid.sources.tables import HAZARD_COLUMNS

T0 = dt.datetime(2026, 3, 1)
NOW = dt.datetime(2026, 3, 27, 12)
ROUTE = "LINESTRING(-87.6300 41.8800, -87.6300 41.8850)"


def _hazard(name, lat=41.8810, lon=-87.63, severity=4, hours=6, kind="PERMIT"):
    return (f"id-{name}", kind, severity, lon, lat, f"hazard {name}", name, T0, T0, NOW + dt.timedelta(hours=hours), None)


def _rows(df):
    return sorted(map(tuple, df.select(*HAZARD_COLUMNS).collect()), key=str)


def _sent(run, at):
    return (f"{run}-{at}", "u1", "s1", "PERMIT-0", at, "sent", None)


def test_purge_equals_the_row_filter(spark, sf0001, root):
    left = AP.alert_history_purge(spark, sf0001, days=12, root=root)
    log = spark.read.parquet(f"{sf0001}/alert_log.parquet")
    want = log.where("sent_at is null or sent_at >= timestamp'2026-03-15T13:30:00Z'")
    assert 0 < left.count() == want.count() < log.count() and left.exceptAll(want.select(left.columns)).isEmpty()
