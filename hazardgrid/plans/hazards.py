"""Hazard queries and ingest jobs over a data folder.

Scans normalise the landed feeds; producers turn them into hazard rows; the
ingest jobs merge a batch into the stored hazard table, purge it, and write
the next table version with its run counts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.calendar import is_peak, next_peak as next_peak_expr, peak_period as peak_period_expr
from ..functions.geo import with_xy
from ..functions.parse import local_wall_time
from ..operators import hazards as H
from ..operators import merges as M
from ..operators import permits as P
from ..operators import traffic as TR
from ..sources import feeds
from ..sources.tables import HAZARD_COLUMNS
from .common import DEFAULT_AS_OF, commit_with_report, run_key, table
from .sql_text import AS_OF_SQL, CITY_ZONE_SQL, iso_date, iso_local, local_date, num, xy

# The city the feeds cover; air-quality rows without a reporting area belong to it.
CITY_NAME = "Lakeport"


# ---------------------------------------------------------------- scans


def permits_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, located row per permit number from its latest landing."""
    return feeds.scan_permits(table(spark, data_dir, "permit_feed"))


def complaints_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, located row per 311 request with its current status."""
    return feeds.scan_complaints(table(spark, data_dir, "complaint_feed"))


def schools_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One located school per id, name and type defaulted, address comma-joined."""
    return feeds.scan_schools(table(spark, data_dir, "school_feed"))


def traffic_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed traffic readings; readings without a start point are dropped."""
    return feeds.scan_traffic(table(spark, data_dir, "traffic_feed"))


def aqi_scan(spark: SparkSession, data_dir: str, city: str = CITY_NAME) -> DataFrame:
    """Typed air-quality observations with defaults for index, parameter and area."""
    return feeds.scan_aqi(table(spark, data_dir, "aqi_feed"), city).drop("date_observed")


def weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat current-weather responses with zero or empty defaults."""
    return feeds.scan_weather(table(spark, data_dir, "weather_feed"))


# ---------------------------------------------------------------- hazards


def active_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, min_severity: int = 1, types=H.HAZARD_TYPES) -> DataFrame:
    """Live hazards at ``as_of`` at or above a severity, of chosen types."""
    return H.active_hazards(table(spark, data_dir, "hazard_snapshot"), as_of, min_severity, types)


def project_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored hazard point with its metric state-plane coordinates."""
    return with_xy(table(spark, data_dir, "hazard_snapshot").select("id", "longitude", "latitude"))


def peak_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The school-zone period of every distinct hazard creation instant."""
    instants = table(spark, data_dir, "hazard_snapshot").where(F.col("created_at").isNotNull()).select(
        F.col("created_at").alias("instant")
    ).distinct()
    period = peak_period_expr(F.col("instant"))
    return instants.select(
        "instant", local_wall_time(F.col("instant")).alias("local_time"), period.alias("period"), is_peak(period).alias("is_peak")
    )


def next_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next school peak start after every distinct hazard creation instant."""
    instants = table(spark, data_dir, "hazard_snapshot").where(F.col("created_at").isNotNull()).select(
        F.col("created_at").alias("instant")
    ).distinct()
    return instants.select("instant", next_peak_expr(F.col("instant")).alias("next_peak"))


def hazards_purge(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, mode: str = "expired", root: str | None = None) -> DataFrame:
    """Stored hazards left after a purge, written as a version with the number of rows removed."""
    marked = table(spark, data_dir, "hazard_snapshot").withColumn("_removed", H.purge_condition(as_of, mode))
    out, _ = commit_with_report(
        spark, marked, "hazards_purged", run_key(data_dir, mode, as_of),
        {"rows_removed": F.count_if(F.col("_removed")), "rows_kept": F.count_if(~F.col("_removed"))},
        root, drop=("_removed",), keep=~F.col("_removed"),
    )
    return out


# ---------------------------------------------------------------- permits


def demolition_permits(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent wrecking or demolition permits with coordinates."""
    return P.demolition_permits(permits_scan(spark, data_dir), as_of)


def relevant_complaints(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent complaints that can confirm construction activity."""
    return P.relevant_complaints(complaints_scan(spark, data_dir), as_of)


def validated_permits(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each recent demolition permit with its nearest relevant complaint within 200 m."""
    return P.validated_permits(demolition_permits(spark, data_dir, as_of), relevant_complaints(spark, data_dir, as_of))


def permit_complaint_pairs(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every recent demolition permit and SVR/NOI complaint pair within 200 m."""
    return P.permit_complaint_pairs(
        demolition_permits(spark, data_dir, as_of), P.coded_complaints(complaints_scan(spark, data_dir), as_of)
    )


def permit_severity(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Severity of each confirmed permit graded by its nearby complaint count."""
    return P.permit_severity(demolition_permits(spark, data_dir, as_of), relevant_complaints(spark, data_dir, as_of))


def permit_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """PERMIT hazard rows of the validated permits."""
    return H.permit_hazards(validated_permits(spark, data_dir, as_of), as_of)


def permit_validation_rate(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recent demolition permits, how many the complaint check confirms, and the share removed."""
    recent = demolition_permits(spark, data_dir, as_of).select(F.count(F.lit(1))).scalar()
    validated = validated_permits(spark, data_dir, as_of).select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        recent.alias("recent_permits"),
        validated.alias("validated"),
        F.when(recent > 0, F.lit(1.0) - validated / recent).alias("removed_share"),
    )


# ---------------------------------------------------------------- schools


def school_table(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return M.upsert_schools(M.empty_schools(spark), schools_scan(spark, data_dir), as_of)


def schools_upsert(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The school table after merging the scanned registry into an empty table, written with its count."""
    out, _ = commit_with_report(
        spark, school_table(spark, data_dir, as_of), "schools_merged", run_key(data_dir, as_of),
        {"schools_written": F.count(F.lit(1))}, root,
    )
    return out


def active_schools(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Active, located schools with their zone radius."""
    return school_table(spark, data_dir, as_of).where(
        F.coalesce(F.col("is_active"), F.lit(False)) & F.col("longitude").isNotNull() & F.col("latitude").isNotNull()
    ).select("school_id", "school_name", "school_type", "longitude", "latitude", "zone_radius_meters")


def school_registry_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """School job: merge the registry into the school table and write it with its count."""
    nxt = school_table(spark, data_dir, as_of)
    out, _ = commit_with_report(
        spark, nxt, "schools", run_key(data_dir, as_of), {"schools_written": F.count(F.lit(1))}, root
    )
    return out


def school_zone_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One SCHOOL hazard per active school at a peak ``as_of``; none off-peak."""
    return H.school_zone_hazards(active_schools(spark, data_dir, as_of), [as_of])


def school_zone_hazard_job(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """School-zone job: merge SCHOOL hazards at a peak, or remove them all off-peak."""
    current = table(spark, data_dir, "hazard_snapshot")
    batch = school_zone_hazards(spark, data_dir, as_of)
    merged = M.upsert_hazards(current, batch, as_of)
    removed = H.purge_condition(as_of, "school_offpeak")

    def period() -> dict:
        now = spark.range(1).select(peak_period_expr(H.ts(as_of)).alias("p"), next_peak_expr(H.ts(as_of)).alias("n")).first()
        peak = now["p"] in ("morning_dropoff", "afternoon_pickup")
        return {"period": now["p"]} | ({} if peak else {"next_peak": str(now["n"])})

    out, _ = commit_with_report(
        spark, merged.withColumn("_removed", removed), "hazards", run_key(data_dir, "school", as_of),
        {
            "school_hazards": F.count_if(F.col("_change") != "kept"),
            "school_hazards_removed": F.count_if(F.col("_removed")),
        },
        root, extra=period, drop=("_change", "_removed"), keep=~F.col("_removed"),
    )
    return out


# ---------------------------------------------------------------- traffic


def traffic_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congested readings (severity 3 and up) with speed ratio and level."""
    return TR.classify_congestion(traffic_scan(spark, data_dir))


def traffic_outside_school_zones(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Congested readings, minus those starting near an active school at a peak."""
    return TR.outside_school_zones(traffic_congestion(spark, data_dir), active_schools(spark, data_dir, as_of), as_of)


def traffic_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """TRAFFIC hazard rows, the newest congested reading per segment winning."""
    return H.traffic_hazards(traffic_outside_school_zones(spark, data_dir, as_of), as_of)


def collapse_batch_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congested readings collapsed to one row per segment (first vs last values)."""
    return TR.collapse_by_segment(traffic_congestion(spark, data_dir))


def latest_traffic(spark: SparkSession, data_dir: str, n: int = TR.LATEST_READINGS) -> DataFrame:
    """The newest ``n`` typed readings."""
    return TR.latest_readings(traffic_scan(spark, data_dir), n).select(
        "segment_id", "reading_time", "street", "direction", "current_speed", "start_lon", "start_lat", "landed_at"
    )


# ---------------------------------------------------------------- air quality


def aqi_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity and category of every distinct index value observed."""
    values = aqi_scan(spark, data_dir).select("aqi").distinct()
    return values.select("aqi", bands.aqi_severity(F.col("aqi")).alias("severity"), bands.aqi_category(F.col("aqi")).alias("category"))


def aqi_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, city: str = CITY_NAME) -> DataFrame:
    """AQI hazard rows of unhealthy observations, latest per area and pollutant."""
    return H.aqi_hazards(feeds.scan_aqi(table(spark, data_dir, "aqi_feed"), city), as_of)


# ---------------------------------------------------------------- unified batch and merges


def unified_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One hazard batch from the permit, traffic, air-quality and school producers."""
    return H.unified_hazards(
        permit_hazards(spark, data_dir, as_of),
        traffic_hazards(spark, data_dir, as_of),
        aqi_hazards(spark, data_dir, as_of),
        school_zone_hazards(spark, data_dir, as_of),
    )


def merged_hazards(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The stored hazard table after merging the unified batch (a plan, nothing written)."""
    merged = M.upsert_hazards(table(spark, data_dir, "hazard_snapshot"), unified_hazards(spark, data_dir, as_of), as_of)
    return merged.select(*HAZARD_COLUMNS)


def hazards_upsert(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Merge the unified batch into the stored hazard table; write the next version with rows inserted and updated."""
    merged = M.upsert_hazards(table(spark, data_dir, "hazard_snapshot"), unified_hazards(spark, data_dir, as_of), as_of)
    out, _ = commit_with_report(
        spark, merged, "hazards_merged", run_key(data_dir, as_of),
        {"rows_inserted": F.count_if(F.col("_change") == "inserted"), "rows_updated": F.count_if(F.col("_change") == "updated")},
        root, drop=("_change",),
    )
    return out.select(*HAZARD_COLUMNS)


def merge_metrics() -> dict:
    """Run counts of a merge-and-purge: inserted, updated, purged and written rows."""
    return {
        "rows_inserted": F.count_if(F.col("_change") == "inserted"),
        "rows_updated": F.count_if(F.col("_change") == "updated"),
        "rows_purged": F.count_if(F.col("_removed")),
        "rows_written": F.count_if(~F.col("_removed")),
    }


def _ingest(spark, data_dir, batch, as_of, job, purge_mode, root, extra_metrics=None, extra=None):
    merged = M.upsert_hazards(table(spark, data_dir, "hazard_snapshot"), batch, as_of)
    removed = H.purge_condition(as_of, purge_mode) if purge_mode else F.lit(False)
    out, report = commit_with_report(
        spark, merged.withColumn("_removed", removed), "hazards", run_key(data_dir, job, as_of),
        {**merge_metrics(), **(extra_metrics or {})}, root, extra, drop=("_change", "_removed"), keep=~F.col("_removed"),
    )
    return out


def permit_hazard_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Permit job: confirm permits by complaints, merge PERMIT hazards, purge expired, write."""
    batch = permit_hazards(spark, data_dir, as_of)
    return _ingest(
        spark, data_dir, batch, as_of, "permits", "expired", root,
        {"permits_validated": F.count_if(F.col("_change") != "kept")},
    )


def traffic_hazard_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Traffic job: merge TRAFFIC hazards of congested segments, purge expired traffic, write.

    Besides the merge counts, the report holds the congested segments and how
    many of them have no reading outside school zones.
    """
    classified = traffic_congestion(spark, data_dir)
    outside = TR.outside_school_zones(classified, active_schools(spark, data_dir, as_of), as_of)

    def segments() -> dict:
        found, left = (rows.select(F.countDistinct("segment_id")).first()[0] for rows in (classified, outside))
        return {"segments_classified": found, "segments_dropped_near_schools": found - left}

    return _ingest(
        spark, data_dir, H.traffic_hazards(outside, as_of), as_of, "traffic", "traffic", root,
        {"segments_written": F.count_if(F.col("_change") != "kept")}, segments,
    )


def aqi_hazard_ingest(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Air-quality job: merge AQI hazards of unhealthy observations (no purge), write."""
    batch = aqi_hazards(spark, data_dir, as_of)
    return _ingest(spark, data_dir, batch, as_of, "aqi", None, root,
                   {"hazards_written": F.count_if(F.col("_change") != "kept")})


def permit_validation_export(spark: SparkSession, data_dir: str, output_path: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Dry run of the permit job: write validated permits with WKT points, read them back.

    JSON records when the path ends in '.json', else CSV with a header. The
    hazard table is neither read nor written.
    """
    from ..sources.export import export_validated_permits
    from ..sources.sinks import version_path

    rows = validated_permits(spark, data_dir, as_of)
    path = output_path or version_path(spark, "permit_exports", run_key(data_dir, as_of, uuid.uuid4().hex)) + ".csv"
    return export_validated_permits(spark, rows, path)


# ---------------------------------------------------------------- weather


def weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest weather observation per city."""
    return M.latest_weather(weather_scan(spark, data_dir))


def wind_amplifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wind multiplier per city from its latest weather (reported, not applied)."""
    from ..operators.reports import wind_amplifier as amplifier

    return amplifier(weather_upsert(spark, data_dir))


def weather_lookup(spark: SparkSession, data_dir: str, cities: list[str] | None = None) -> DataFrame:
    """Stored weather of each requested city (default: every known city plus 'Nowhere')."""
    from ..operators.reports import weather_lookup as lookup

    if cities is None:
        requested = table(spark, data_dir, "weather_feed").select("city").unionByName(
            spark.range(1).select(F.lit("Nowhere").alias("city"))
        )
    else:
        requested = spark.createDataFrame([(c,) for c in cities], "city string")
    return lookup(weather_upsert(spark, data_dir), requested)


def weather_context_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Weather job: latest observation per city with its wind multiplier, written as the weather table."""
    latest = weather_upsert(spark, data_dir)
    nxt = latest.withColumn("multiplier", bands.wind_multiplier(F.col("wind_speed_mph"))).drop("landed_at")
    out, _ = commit_with_report(spark, nxt, "weather", run_key(data_dir, "weather"), {"cities_written": F.count(F.lit(1))}, root)
    return out


# ---------------------------------------------------------------- SQL statements of the answers

_PX, _PY = xy("longitude", "latitude")
_CX, _CY = xy("c_longitude", "c_latitude")

ACTIVE_HAZARDS_SQL = f"""
SELECT * FROM hazard_snapshot
WHERE expires_at > {AS_OF_SQL} AND severity >= 1 AND type IN ('PERMIT', 'TRAFFIC', 'SCHOOL', 'AQI')
"""

HAZARDS_PURGE_SQL = f"""
SELECT * FROM hazard_snapshot WHERE NOT coalesce(expires_at < {AS_OF_SQL}, false)
"""

PROJECT_POINTS_SQL = f"""
SELECT id, longitude, latitude, {_PX} AS x, {_PY} AS y FROM hazard_snapshot
"""

PERMITS_SCAN_SQL = f"""
WITH latest AS (
  SELECT * FROM permit_feed QUALIFY row_number() OVER (PARTITION BY permit_ ORDER BY landed_at DESC, id) = 1),
typed AS (
  SELECT permit_ AS permit_number, permit_type, work_description,
         trim(concat_ws(' ', coalesce(street_number, ''), coalesce(street_direction, ''), coalesce(street_name, ''))) AS address,
         {num('longitude')} AS longitude, {num('latitude')} AS latitude, {iso_date('issue_date')} AS issue_date, landed_at
  FROM latest)
SELECT * FROM typed WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

COMPLAINTS_SCAN_SQL = f"""
WITH latest AS (
  SELECT * FROM complaint_feed QUALIFY row_number() OVER (PARTITION BY sr_number ORDER BY landed_at DESC) = 1),
typed AS (
  SELECT sr_number AS service_request_id, sr_short_code AS complaint_type, sr_type AS description,
         {num('longitude')} AS longitude, {num('latitude')} AS latitude, {iso_local('created_date')} AS created_date,
         status, street_address, landed_at
  FROM latest)
SELECT * FROM typed WHERE longitude IS NOT NULL AND latitude IS NOT NULL
"""

DEMOLITION_PERMITS_SQL = f"""
SELECT * FROM ({PERMITS_SCAN_SQL})
WHERE (contains(permit_type, 'WRECKING') OR contains(permit_type, 'DEMOLITION'))
  AND issue_date >= {local_date(AS_OF_SQL)} - 365
"""

RELEVANT_COMPLAINTS_SQL = f"""
SELECT * FROM ({COMPLAINTS_SCAN_SQL})
WHERE created_date >= {AS_OF_SQL} - INTERVAL 48 HOUR
  AND (coalesce(complaint_type IN ('SVR', 'NOI'), false)
       OR coalesce(regexp_matches(upper(description), 'DUST|DEMOLITION|CONSTRUCTION|DEBRIS'), false))
"""

VALIDATED_PERMITS_SQL = f"""
WITH p AS (SELECT *, {_PX} AS px, {_PY} AS py FROM ({DEMOLITION_PERMITS_SQL})),
c AS (SELECT service_request_id, complaint_type, longitude AS c_longitude, latitude AS c_latitude FROM ({RELEVANT_COMPLAINTS_SQL})),
cp AS (SELECT *, {_CX} AS cx, {_CY} AS cy FROM c),
pairs AS (
  SELECT p.permit_number, p.permit_type, p.address, p.issue_date, p.longitude, p.latitude,
         cp.service_request_id, cp.complaint_type, sqrt((p.px - cp.cx) * (p.px - cp.cx) + (p.py - cp.cy) * (p.py - cp.cy)) AS d
  FROM p, cp)
SELECT permit_number, permit_type, address, issue_date, longitude, latitude, service_request_id, complaint_type,
       d AS distance_to_complaint
FROM pairs WHERE d <= 200
QUALIFY row_number() OVER (PARTITION BY permit_number ORDER BY d, service_request_id) = 1
"""

WEATHER_SCAN_SQL = """
SELECT city, to_timestamp(dt) AS observed_at, coalesce(wind.speed, 0.0) AS wind_speed_mph,
       coalesce(wind.deg, 0.0) AS wind_deg, coalesce(wind.gust, 0.0) AS wind_gust_mph,
       coalesce(main.temp, 0.0) AS temp_f, coalesce(main.humidity, 0.0) AS humidity,
       coalesce(weather[1].description, '') AS description, landed_at
FROM weather_feed
"""

WEATHER_UPSERT_SQL = f"""
SELECT * FROM ({WEATHER_SCAN_SQL})
QUALIFY row_number() OVER (PARTITION BY city ORDER BY observed_at DESC, landed_at DESC, wind_speed_mph DESC, description DESC) = 1
"""

WIND_AMPLIFIER_SQL = f"""
SELECT city, wind_speed_mph,
       CASE WHEN wind_speed_mph IS NULL OR wind_speed_mph <= 15 THEN 1.0
            ELSE round(CAST(1 + least(1.0, (wind_speed_mph - 15) / 15) AS DECIMAL(18, 6)), 2)::DOUBLE END AS multiplier
FROM ({WEATHER_UPSERT_SQL})
"""

AQI_BANDS_SQL = """
SELECT DISTINCT coalesce(aqi, 0) AS aqi,
  CASE WHEN coalesce(aqi, 0) >= 201 THEN 5 WHEN coalesce(aqi, 0) >= 151 THEN 4 WHEN coalesce(aqi, 0) >= 101 THEN 3
       WHEN coalesce(aqi, 0) >= 51 THEN 2 ELSE 1 END AS severity,
  CASE WHEN coalesce(aqi, 0) >= 301 THEN 'Hazardous' WHEN coalesce(aqi, 0) >= 201 THEN 'Very Unhealthy'
       WHEN coalesce(aqi, 0) >= 151 THEN 'Unhealthy' WHEN coalesce(aqi, 0) >= 101 THEN 'Unhealthy for Sensitive Groups'
       WHEN coalesce(aqi, 0) >= 51 THEN 'Moderate' ELSE 'Good' END AS category
FROM aqi_feed
"""

PEAK_PERIODS_SQL = f"""
WITH i AS (SELECT DISTINCT created_at AS instant FROM hazard_snapshot WHERE created_at IS NOT NULL),
l AS (SELECT instant, timezone({CITY_ZONE_SQL}, instant) AS local_time FROM i),
p AS (
  SELECT instant, local_time,
    CASE WHEN isodow(local_time) >= 6 THEN 'weekend'
         WHEN CAST(local_time AS TIME) >= TIME '07:00:00' AND CAST(local_time AS TIME) < TIME '09:00:00' THEN 'morning_dropoff'
         WHEN CAST(local_time AS TIME) >= TIME '14:00:00' AND CAST(local_time AS TIME) < TIME '16:00:00' THEN 'afternoon_pickup'
         ELSE 'off_peak' END AS period
  FROM l)
SELECT instant, local_time, period, period IN ('morning_dropoff', 'afternoon_pickup') AS is_peak FROM p
"""

TRAFFIC_SCAN_SQL = f"""
SELECT segmentid AS segment_id, {iso_local('"time"')} AS reading_time, coalesce(street, 'Unknown Street') AS street,
       _direction AS direction, _fromst AS from_street, _tost AS to_street, {num('current_speed')} AS current_speed,
       {num('start_lon')} AS start_lon, {num('start_lat')} AS start_lat, {num('end_lon')} AS end_lon,
       {num('end_lat')} AS end_lat, landed_at
FROM traffic_feed
WHERE {num('start_lon')} IS NOT NULL AND {num('start_lat')} IS NOT NULL
"""

AQI_SCAN_SQL = f"""
SELECT coalesce(reporting_area, 'Lakeport') AS reporting_area, coalesce(parameter_name, 'Unknown') AS parameter,
       coalesce(aqi, 0) AS aqi, latitude, longitude,
       timezone({CITY_ZONE_SQL}, CAST(TRY_CAST(date_observed AS DATE) AS TIMESTAMP) + to_hours(hour_observed)) AS observed_at,
       category_name, landed_at
FROM aqi_feed
"""

SCHOOLS_SCAN_SQL = f"""
WITH typed AS (
  SELECT school_id,
         coalesce(regexp_replace(long_name, '^\\s+|\\s+$', '', 'g'), 'Unknown School') AS school_name,
         coalesce(primary_category, 'Public') AS school_type,
         concat_ws(', ', nullif(address, ''), nullif(city, ''), nullif(state, ''), nullif(zip, '')) AS address,
         {num('longitude')} AS t_lon, {num('latitude')} AS t_lat,
         CASE WHEN isfinite(the_geom.coordinates[1]) THEN the_geom.coordinates[1] END AS g_lon,
         CASE WHEN isfinite(the_geom.coordinates[2]) THEN the_geom.coordinates[2] END AS g_lat
  FROM school_feed WHERE school_id IS NOT NULL),
located AS (
  SELECT school_id, school_name, school_type, address,
         CASE WHEN t_lon IS NOT NULL AND t_lat IS NOT NULL THEN t_lon WHEN g_lon IS NOT NULL AND g_lat IS NOT NULL THEN g_lon END AS longitude,
         CASE WHEN t_lon IS NOT NULL AND t_lat IS NOT NULL THEN t_lat WHEN g_lon IS NOT NULL AND g_lat IS NOT NULL THEN g_lat END AS latitude
  FROM typed)
SELECT school_id, school_name, school_type, address, longitude, latitude FROM located WHERE longitude IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id ORDER BY school_name DESC, address DESC, longitude DESC, latitude DESC, school_type DESC) = 1
"""

PERMIT_COMPLAINT_PAIRS_SQL = f"""
WITH p AS (SELECT *, {_PX} AS px, {_PY} AS py FROM ({DEMOLITION_PERMITS_SQL})),
c AS (SELECT service_request_id, complaint_type, longitude AS c_longitude, latitude AS c_latitude
      FROM ({COMPLAINTS_SCAN_SQL})
      WHERE complaint_type IN ('SVR', 'NOI') AND created_date > {AS_OF_SQL} - INTERVAL 48 HOUR),
cp AS (SELECT *, {_CX} AS cx, {_CY} AS cy FROM c)
SELECT permit_number, address, service_request_id, complaint_type, d AS distance_m
FROM (SELECT p.permit_number, p.address, cp.service_request_id, cp.complaint_type,
             sqrt((p.px - cp.cx) * (p.px - cp.cx) + (p.py - cp.cy) * (p.py - cp.cy)) AS d FROM p, cp)
WHERE d <= 200
"""
