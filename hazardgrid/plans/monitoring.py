"""Monitoring queries: hazard summaries, the map and details lists, trends, feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hazards as H
from ..operators import reports as RP
from ..sources import feeds
from ..sources.sinks import write_version
from .common import DEFAULT_AS_OF, live_hazards, run_key, table, unexpired_hazards
from .hazards import CITY_NAME, active_schools, weather_upsert
from .sql_text import AS_OF_SQL, local_date


def hazard_summary(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Count, mean and highest severity of live hazards per type, plus 'ALL'."""
    return RP.hazard_summary(live_hazards(spark, data_dir, as_of))


def severity_distribution(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Live hazards per severity, ascending."""
    return RP.severity_distribution(unexpired_hazards(spark, data_dir, as_of))


def map_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, min_severity: int = 1, limit: int = RP.MAP_LIMIT) -> DataFrame:
    """The top live hazards for the map, most severe and newest first."""
    return RP.map_hazards(live_hazards(spark, data_dir, as_of, min_severity), limit)


def hazard_details(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, min_severity: int = 1, types=H.HAZARD_TYPES) -> DataFrame:
    """Every filtered live hazard in map order, with a consecutive rank."""
    return RP.hazard_details(H.active_hazards(table(spark, data_dir, "hazard_snapshot"), as_of, min_severity, types))


def hazard_trend_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New hazards per local day and type."""
    return RP.hazard_trend_daily(table(spark, data_dir, "hazard_snapshot"))


def persistent_poor_air_areas(spark: SparkSession, data_dir: str, city: str = CITY_NAME) -> DataFrame:
    """Per area and pollutant: observed days, unhealthy days and their share, peak index."""
    return RP.persistent_poor_air(feeds.scan_aqi(table(spark, data_dir, "aqi_feed"), city))


def segment_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile speed per segment."""
    return RP.segment_speed_quantiles(feeds.scan_traffic(table(spark, data_dir, "traffic_feed")))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, unusable coordinates, unparseable and late times per landed feed."""
    return RP.feed_quality(
        table(spark, data_dir, "permit_feed"), table(spark, data_dir, "complaint_feed"), table(spark, data_dir, "traffic_feed")
    )


def _figure(name: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(name).alias("figure"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value_json"))


def monitoring_dashboard(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Refresh every monitoring figure as one long table (figure, value_json), written as a version.

    Figures: hazard summary, severity mix, alert stats, weather per city,
    live hazard and active school counts, the map and details lists and the
    recent saved routes.
    """
    live = live_hazards(spark, data_dir, as_of)
    subs = table(spark, data_dir, "route_subscriptions")
    figures = [
        _figure("hazard_summary", RP.hazard_summary(live)),
        _figure("severity_distribution", RP.severity_distribution(unexpired_hazards(spark, data_dir, as_of))),
        _figure("alert_stats", RP.alert_stats(table(spark, data_dir, "alert_log"), as_of)),
        _figure("weather", weather_upsert(spark, data_dir)),
        _figure("active_hazards", live.agg(F.count(F.lit(1)).alias("live_hazards"))),
        _figure("active_schools", active_schools(spark, data_dir, as_of).agg(F.count(F.lit(1)).alias("active_schools"))),
        _figure("map_hazards", RP.map_hazards(live).select("rank", "source_id", "type", "severity")),
        _figure("hazard_details", RP.hazard_details(live)),
        _figure("recent_subscriptions", RP.recent_subscriptions(subs)),
    ]
    out = figures[0]
    for f in figures[1:]:
        out = out.unionByName(f)
    return write_version(spark, out, "dashboard", run_key(data_dir, as_of), root)


# ---------------------------------------------------------------- SQL statements of the answers

LIVE_SQL = f"SELECT * FROM hazard_snapshot WHERE expires_at > {AS_OF_SQL}"

HAZARD_SUMMARY_SQL = f"""
WITH live AS ({LIVE_SQL})
SELECT type, count(*) AS hazard_count, avg(severity) AS avg_severity, max(severity) AS max_severity
FROM live GROUP BY type
UNION ALL
SELECT 'ALL', count(*), avg(severity), max(severity) FROM live
"""

SEVERITY_DISTRIBUTION_SQL = f"""
SELECT severity, count(*) AS hazard_count FROM ({LIVE_SQL}) GROUP BY severity ORDER BY severity
"""

MAP_HAZARDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY severity DESC, created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       id, type, severity, longitude, latitude, description, source_id, created_at, expires_at
FROM ({LIVE_SQL}) ORDER BY rank LIMIT 500
"""

HAZARD_DETAILS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY severity DESC, created_at DESC NULLS LAST, id) AS INTEGER) AS rank,
       type, severity, description, source_id, strftime(expires_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M') AS expires
FROM ({LIVE_SQL})
"""

HAZARD_TREND_DAILY_SQL = f"""
SELECT {local_date('created_at')} AS day, type, count(*) AS new_hazards, avg(severity) AS avg_severity,
       max(severity) AS max_severity
FROM hazard_snapshot WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

PERSISTENT_POOR_AIR_AREAS_SQL = """
WITH obs AS (
  SELECT coalesce(reporting_area, 'Lakeport') AS reporting_area, coalesce(parameter_name, 'Unknown') AS parameter,
         coalesce(aqi, 0) AS aqi, date_observed
  FROM aqi_feed)
SELECT reporting_area, parameter, count(DISTINCT date_observed) AS observed_days,
       count(DISTINCT CASE WHEN aqi >= 101 THEN date_observed END) AS poor_days, max(aqi) AS peak_aqi,
       count(DISTINCT CASE WHEN aqi >= 101 THEN date_observed END) / count(DISTINCT date_observed) AS poor_share
FROM obs GROUP BY 1, 2
"""
