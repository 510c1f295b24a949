"""Normalising landed city feeds into typed tables.

Feeds are landed as-is (numbers and times as text, records landing more than
once). Each scan is a projection of native expressions plus, where a feed
repeats records, a keyed "latest landing wins" aggregate. Choosing a
representative per key is an ordered-struct ``min``/``max``, which Spark
computes with partial aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parse import finite, parse_double, parse_iso_date, parse_iso_local

UNKNOWN_SCHOOL = "Unknown School"
DEFAULT_SCHOOL_TYPE = "Public"
UNKNOWN_STREET = "Unknown Street"
UNKNOWN_PARAMETER = "Unknown"


def latest_per_key(df: DataFrame, key: str, order: list[Column], columns: list[str]) -> DataFrame:
    """One row per ``key``: the row whose ``order`` struct is smallest.

    Put negated instants first for "latest wins"; later fields break ties.
    """
    keyed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.struct(*columns).alias("_r"))
    return df.groupBy(key).agg(F.min(keyed).alias("_m")).select(F.col("_m._r.*"))


def _neg_micros(ts: Column) -> Column:
    return -F.unix_micros(ts)


def scan_permits(feed: DataFrame) -> DataFrame:
    """One typed row per permit number, from its latest landing (ties: smallest id).

    Rows whose chosen landing lacks usable coordinates are dropped.
    """
    latest = latest_per_key(
        feed, "permit_", [_neg_micros(F.col("landed_at")), F.col("id")],
        ["permit_", "permit_type", "work_description", "street_number", "street_direction", "street_name",
         "latitude", "longitude", "issue_date", "landed_at"],
    )
    address = F.trim(
        F.concat_ws(
            " ",
            F.coalesce(F.col("street_number"), F.lit("")),
            F.coalesce(F.col("street_direction"), F.lit("")),
            F.coalesce(F.col("street_name"), F.lit("")),
        )
    )
    typed = latest.select(
        F.col("permit_").alias("permit_number"),
        "permit_type",
        "work_description",
        address.alias("address"),
        parse_double(F.col("longitude")).alias("longitude"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_iso_date(F.col("issue_date")).alias("issue_date"),
        "landed_at",
    )
    return typed.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def scan_complaints(feed: DataFrame) -> DataFrame:
    """One typed row per service request, from its latest landing (current status)."""
    latest = latest_per_key(
        feed, "sr_number", [_neg_micros(F.col("landed_at"))],
        ["sr_number", "sr_type", "sr_short_code", "latitude", "longitude", "created_date", "status",
         "street_address", "landed_at"],
    )
    typed = latest.select(
        F.col("sr_number").alias("service_request_id"),
        F.col("sr_short_code").alias("complaint_type"),
        F.col("sr_type").alias("description"),
        parse_double(F.col("longitude")).alias("longitude"),
        parse_double(F.col("latitude")).alias("latitude"),
        parse_iso_local(F.col("created_date")).alias("created_date"),
        "status",
        "street_address",
        "landed_at",
    )
    return typed.where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def _strip(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def scan_schools(feed: DataFrame) -> DataFrame:
    """One located school per id with name, type and comma-joined address.

    Coordinates come from the latitude/longitude texts when both parse, else
    from the GeoJSON point; differing rows of one id keep the greatest
    (name, address, longitude, latitude).
    """
    text_lon = parse_double(F.col("longitude"))
    text_lat = parse_double(F.col("latitude"))
    geo = F.col("the_geom.coordinates")
    geo_lon = finite(F.try_element_at(geo, F.lit(1)))
    geo_lat = finite(F.try_element_at(geo, F.lit(2)))
    use_text = text_lon.isNotNull() & text_lat.isNotNull()
    use_geo = geo_lon.isNotNull() & geo_lat.isNotNull()
    address = F.concat_ws(", ", *[F.nullif(F.col(c), F.lit("")) for c in ("address", "city", "state", "zip")])
    typed = feed.where(F.col("school_id").isNotNull()).select(
        "school_id",
        F.coalesce(_strip(F.col("long_name")), F.lit(UNKNOWN_SCHOOL)).alias("school_name"),
        F.coalesce(F.col("primary_category"), F.lit(DEFAULT_SCHOOL_TYPE)).alias("school_type"),
        address.alias("address"),
        F.when(use_text, text_lon).when(use_geo, geo_lon).alias("longitude"),
        F.when(use_text, text_lat).when(use_geo, geo_lat).alias("latitude"),
    ).where(F.col("longitude").isNotNull())
    best = typed.groupBy("school_id").agg(
        F.max(F.struct("school_name", "address", "longitude", "latitude", "school_type")).alias("_m")
    )
    return best.select("school_id", "_m.school_name", "_m.school_type", "_m.address", "_m.longitude", "_m.latitude")


def scan_traffic(feed: DataFrame) -> DataFrame:
    """Typed traffic readings, one per landed row; readings without a start point are dropped."""
    typed = feed.select(
        F.col("segmentid").alias("segment_id"),
        parse_iso_local(F.col("time")).alias("reading_time"),
        F.coalesce(F.col("street"), F.lit(UNKNOWN_STREET)).alias("street"),
        F.col("_direction").alias("direction"),
        F.col("_fromst").alias("from_street"),
        F.col("_tost").alias("to_street"),
        parse_double(F.col("current_speed")).alias("current_speed"),
        parse_double(F.col("start_lon")).alias("start_lon"),
        parse_double(F.col("start_lat")).alias("start_lat"),
        parse_double(F.col("end_lon")).alias("end_lon"),
        parse_double(F.col("end_lat")).alias("end_lat"),
        "landed_at",
    )
    return typed.where(F.col("start_lon").isNotNull() & F.col("start_lat").isNotNull())


def local_hour_instant(date_text: Column, hour: Column, zone: str = "America/Chicago") -> Column:
    """UTC instant of a local date plus whole hours."""
    day = date_text.try_cast("date")
    return F.to_utc_timestamp(day.cast("timestamp") + F.make_dt_interval(F.lit(0), hour), zone)


def scan_aqi(feed: DataFrame, default_area: str) -> DataFrame:
    """Typed air-quality observations with defaults for missing index, parameter and area."""
    return feed.select(
        F.coalesce(F.col("reporting_area"), F.lit(default_area)).alias("reporting_area"),
        F.coalesce(F.col("parameter_name"), F.lit(UNKNOWN_PARAMETER)).alias("parameter"),
        F.coalesce(F.col("aqi"), F.lit(0)).alias("aqi"),
        "latitude",
        "longitude",
        local_hour_instant(F.col("date_observed"), F.col("hour_observed")).alias("observed_at"),
        "category_name",
        "landed_at",
        "date_observed",
    )


def scan_weather(feed: DataFrame) -> DataFrame:
    """One flat row per weather response; missing numbers are 0.0, a missing description ''."""
    zero = F.lit(0.0)
    first = F.try_element_at(F.col("weather"), F.lit(1))
    return feed.select(
        "city",
        F.timestamp_seconds(F.col("dt")).alias("observed_at"),
        F.coalesce(F.col("wind.speed"), zero).alias("wind_speed_mph"),
        F.coalesce(F.col("wind.deg"), zero).alias("wind_deg"),
        F.coalesce(F.col("wind.gust"), zero).alias("wind_gust_mph"),
        F.coalesce(F.col("main.temp"), zero).alias("temp_f"),
        F.coalesce(F.col("main.humidity"), zero).alias("humidity"),
        F.coalesce(first["description"], F.lit("")).alias("description"),
        "landed_at",
    )
