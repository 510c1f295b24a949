"""The hazard table: liveness, producers of hazard rows, and purges.

A hazard is live while ``expires_at > as_of``; it is purged once
``expires_at < as_of``. At ``expires_at == as_of`` it is neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.calendar import is_peak, peak_period
from ..functions.geo import round_half_up

HAZARD_TYPES = ("PERMIT", "TRAFFIC", "SCHOOL", "AQI")
BATCH_COLUMNS = ["source_id", "type", "severity", "longitude", "latitude", "description", "expires_at", "metadata"]

PERMIT_SEVERITY = 3
PERMIT_LIFETIME_H = 168
TRAFFIC_LIFETIME_MIN = 30
AQI_LIFETIME_MIN = 60
SCHOOL_SEVERITY = 5
SCHOOL_LIFETIME_MIN = 30


def ts(value: str) -> Column:
    """A UTC instant literal from ISO text such as '2026-03-27T13:30:00Z'."""
    return F.lit(value).cast("timestamp")


def plus_minutes(instant: Column, minutes: int) -> Column:
    return instant + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def active_hazards(hazards: DataFrame, as_of: str, min_severity: int = 1, types=HAZARD_TYPES) -> DataFrame:
    """Live hazards at ``as_of`` at or above a severity, of the chosen types."""
    return hazards.where(
        (F.col("expires_at") > ts(as_of)) & (F.col("severity") >= min_severity) & F.col("type").isin(list(types))
    )


def purge_condition(as_of: str, mode: str = "expired") -> Column:
    """True for rows a purge removes (never null).

    'expired' removes rows with ``expires_at < as_of``; 'traffic' does so for
    TRAFFIC rows only; 'school_offpeak' removes every SCHOOL row when
    ``as_of`` is off-peak or a weekend, and nothing at a peak.
    """
    now = ts(as_of)
    if mode == "expired":
        cond = F.col("expires_at") < now
    elif mode == "traffic":
        cond = (F.col("type") == "TRAFFIC") & (F.col("expires_at") < now)
    elif mode == "school_offpeak":
        cond = ~is_peak(peak_period(now)) & (F.col("type") == "SCHOOL")
    else:
        raise ValueError(f"unknown purge mode {mode!r}")
    return F.coalesce(cond, F.lit(False))


def purge_hazards(hazards: DataFrame, as_of: str, mode: str = "expired") -> DataFrame:
    """The rows that survive a purge (see ``purge_condition``)."""
    return hazards.where(~purge_condition(as_of, mode))


def permit_hazards(validated: DataFrame, as_of: str) -> DataFrame:
    """PERMIT hazard rows from validated permits: one-week expiry, address and metadata."""
    meta = F.to_json(
        F.struct(
            F.col("permit_number"),
            F.col("permit_type"),
            F.col("address"),
            F.date_format("issue_date", "yyyy-MM-dd").alias("issue_date"),
            F.col("service_request_id").alias("validating_complaint"),
            F.col("complaint_type"),
            round_half_up(F.col("distance_to_complaint"), 2).alias("distance_to_complaint_m"),
        ),
        {"ignoreNullFields": "false"},
    )
    return validated.select(
        F.concat(F.lit("PERMIT-"), F.col("permit_number")).alias("source_id"),
        F.lit("PERMIT").alias("type"),
        F.lit(PERMIT_SEVERITY).alias("severity"),
        "longitude",
        "latitude",
        F.concat(F.lit("Active demolition at "), F.col("address")).alias("description"),
        plus_minutes(ts(as_of), PERMIT_LIFETIME_H * 60).alias("expires_at"),
        meta.alias("metadata"),
    )


def traffic_hazards(readings: DataFrame, as_of: str) -> DataFrame:
    """TRAFFIC hazard rows: the newest reading per segment wins.

    Ties go to the latest landing, then the highest severity, then the smallest
    start longitude. A max over an ordered struct keeps this a partial
    aggregate rather than a sort of each segment's readings.
    """
    newest = readings.groupBy("segment_id").agg(
        F.max(
            F.struct(
                F.col("reading_time").alias("k1"),
                F.col("landed_at").alias("k2"),
                F.col("severity").alias("k3"),
                (-F.col("start_lon")).alias("k4"),
                F.struct("street", "direction", "current_speed", "congestion_level", "severity", "start_lon", "start_lat").alias("r"),
            )
        ).alias("_m")
    ).select("segment_id", "_m.r.*")
    meta = F.to_json(
        F.struct("segment_id", "street", "direction", "current_speed", "congestion_level"), {"ignoreNullFields": "false"}
    )
    return newest.select(
        F.concat(F.lit("TRAFFIC-"), F.col("segment_id")).alias("source_id"),
        F.lit("TRAFFIC").alias("type"),
        F.col("severity").cast("int").alias("severity"),
        F.col("start_lon").alias("longitude"),
        F.col("start_lat").alias("latitude"),
        F.concat(
            F.lit("Traffic congestion on "), F.col("street"), F.lit(" ("), F.coalesce(F.col("direction"), F.lit("")),
            F.lit(") - "), F.col("congestion_level"),
        ).alias("description"),
        plus_minutes(ts(as_of), TRAFFIC_LIFETIME_MIN).alias("expires_at"),
        meta.alias("metadata"),
    )


def aqi_hazards(observations: DataFrame, as_of: str) -> DataFrame:
    """AQI hazard rows for unhealthy observations, keyed by area and pollutant.

    The latest observation per key wins (ties: latest landing, then highest
    index).
    """
    usable = observations.where(
        (F.col("aqi") >= bands.AQI_MIN_HAZARD)
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
        & (F.col("latitude") != 0) & (F.col("longitude") != 0)
    ).withColumn(
        "source_id",
        F.replace(F.concat(F.lit("AQI-"), F.col("reporting_area"), F.lit("-"), F.col("parameter")), F.lit(" "), F.lit("_")),
    )
    latest = usable.groupBy("source_id").agg(
        F.max(
            F.struct(
                F.col("observed_at").alias("k1"), F.col("landed_at").alias("k2"), F.col("aqi").alias("k3"),
                F.struct("aqi", "parameter", "reporting_area", "latitude", "longitude", "date_observed").alias("r"),
            )
        ).alias("_m")
    ).select("source_id", "_m.r.*")
    category = bands.aqi_category(F.col("aqi"))
    meta = F.to_json(
        F.struct(
            F.col("aqi").alias("aqi_value"), category.alias("category"), F.col("parameter"),
            F.col("reporting_area"), F.col("date_observed").alias("observation_time"),
        ),
        {"ignoreNullFields": "false"},
    )
    return latest.select(
        "source_id",
        F.lit("AQI").alias("type"),
        bands.aqi_severity(F.col("aqi")).alias("severity"),
        "longitude",
        "latitude",
        F.concat(
            F.lit("Air Quality: "), category, F.lit(" (AQI "), F.col("aqi").cast("string"), F.lit(", "),
            F.col("parameter"), F.lit(") - "), F.col("reporting_area"),
        ).alias("description"),
        plus_minutes(ts(as_of), AQI_LIFETIME_MIN).alias("expires_at"),
        meta.alias("metadata"),
    )


def school_zone_hazards(schools: DataFrame, instants: list[str], keep_instant: bool = False) -> DataFrame:
    """One severity-5 SCHOOL hazard per active school and peak instant.

    ``instants`` is the run's clock (one tick, or several for a backfill); each
    school row generates its ticks, off-peak ticks are dropped, so no join is
    needed. With ``keep_instant`` the tick is kept as column ``instant``.
    """
    ticked = schools.withColumn("_instant", F.explode(F.array(*[ts(i) for i in instants])))
    ticked = ticked.withColumn("_period", peak_period(F.col("_instant"))).where(is_peak(F.col("_period")))
    meta = F.to_json(
        F.struct(
            "school_id", "school_name", "school_type", F.col("_period").alias("period"),
            F.col("zone_radius_meters").alias("zone_radius_m"),
        ),
        {"ignoreNullFields": "false"},
    )
    extra = [F.col("_instant").alias("instant")] if keep_instant else []
    return ticked.select(
        *extra,
        F.concat(F.lit("SCHOOL-"), F.col("school_id")).alias("source_id"),
        F.lit("SCHOOL").alias("type"),
        F.lit(SCHOOL_SEVERITY).alias("severity"),
        "longitude",
        "latitude",
        F.concat(F.lit("School Zone - "), F.col("school_name"), F.lit(" ("), F.col("_period"), F.lit(")")).alias("description"),
        plus_minutes(F.col("_instant"), SCHOOL_LIFETIME_MIN).alias("expires_at"),
        meta.alias("metadata"),
    )


def unified_hazards(*batches: DataFrame) -> DataFrame:
    """One batch of hazard rows from several producers, kept apart by key prefix."""
    out = None
    for b in batches:
        b = b.select(*BATCH_COLUMNS)
        out = b if out is None else out.unionByName(b)
    return out
