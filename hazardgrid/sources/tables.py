"""Declared schemas of the stored tables and landed feeds, and their readers.

Every table is read with its declared schema: nothing is inferred, and feed
fields that carry numbers or times arrive as text to be parsed leniently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B, TS = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


HAZARDS = _schema(
    ("id", S), ("type", S), ("severity", I), ("longitude", D), ("latitude", D), ("description", S),
    ("source_id", S), ("created_at", TS), ("updated_at", TS), ("expires_at", TS), ("metadata", S),
)
HAZARD_COLUMNS = [f.name for f in HAZARDS.fields]

PERMIT_FEED = _schema(
    ("id", S), ("permit_", S), ("permit_type", S), ("work_description", S), ("street_number", S),
    ("street_direction", S), ("street_name", S), ("latitude", S), ("longitude", S), ("issue_date", S),
    ("landed_at", TS),
)

COMPLAINT_FEED = _schema(
    ("sr_number", S), ("sr_type", S), ("sr_short_code", S), ("latitude", S), ("longitude", S),
    ("created_date", S), ("status", S), ("street_address", S), ("city", S), ("state", S), ("landed_at", TS),
)

TRAFFIC_FEED = _schema(
    ("time", S), ("segmentid", S), ("street", S), ("_direction", S), ("_fromst", S), ("_tost", S),
    ("current_speed", S), ("start_lon", S), ("start_lat", S), ("end_lon", S), ("end_lat", S), ("landed_at", TS),
)

SCHOOL_FEED = _schema(
    ("school_id", S), ("long_name", S), ("primary_category", S), ("address", S), ("city", S), ("state", S),
    ("zip", S), ("latitude", S), ("longitude", S),
    ("the_geom", _schema(("type", S), ("coordinates", T.ArrayType(D)))),
)

AQI_FEED = _schema(
    ("date_observed", S), ("hour_observed", I), ("local_time_zone", S), ("reporting_area", S),
    ("state_code", S), ("latitude", D), ("longitude", D), ("parameter_name", S), ("aqi", I),
    ("category_number", I), ("category_name", S), ("landed_at", TS),
)

WEATHER_FEED = _schema(
    ("city", S), ("dt", L),
    ("wind", _schema(("speed", D), ("deg", D), ("gust", D))),
    ("main", _schema(("temp", D), ("humidity", D))),
    ("weather", T.ArrayType(_schema(("id", I), ("description", S)))),
    ("landed_at", TS),
)

ROUTE_REQUESTS = _schema(
    ("request_id", L), ("requested_at", TS), ("coordinates", T.ArrayType(T.ArrayType(D))), ("route_wkt", S),
    ("buffer_meters", D), ("min_severity", I), ("mode", S),
)

ROUTER_RESPONSES = _schema(
    ("trip_id", L), ("requested_at", TS), ("code", S),
    ("routes", T.ArrayType(_schema(
        ("geometry", _schema(("coordinates", T.ArrayType(T.ArrayType(D))), ("type", S))),
        ("distance", D), ("duration", D),
    ))),
)

SUBSCRIPTIONS = _schema(
    ("id", S), ("user_id", S), ("route_wkt", S), ("push_token", S), ("alert_enabled", B),
    ("severity_threshold", I), ("route_name", S), ("created_at", TS), ("updated_at", TS),
)
SUBSCRIPTION_COLUMNS = [f.name for f in SUBSCRIPTIONS.fields]

API_CALLS = _schema(
    ("call_id", L), ("called_at", TS), ("action", S), ("user_id", S), ("subscription_id", S), ("route_wkt", S),
    ("route_name", S), ("push_token", S), ("severity_threshold", I), ("alert_enabled", B), ("endpoint", S),
    ("p256dh_key", S), ("auth_secret", S), ("user_agent", S),
)

ALERT_LOG = _schema(
    ("id", S), ("user_id", S), ("subscription_id", S), ("hazard_source_id", S), ("sent_at", TS),
    ("delivery_status", S), ("error_message", S),
)
ALERT_LOG_COLUMNS = [f.name for f in ALERT_LOG.fields]

SCHEMAS = {
    "hazard_snapshot": HAZARDS,
    "permit_feed": PERMIT_FEED,
    "complaint_feed": COMPLAINT_FEED,
    "traffic_feed": TRAFFIC_FEED,
    "school_feed": SCHOOL_FEED,
    "aqi_feed": AQI_FEED,
    "weather_feed": WEATHER_FEED,
    "route_requests": ROUTE_REQUESTS,
    "router_responses": ROUTER_RESPONSES,
    "route_subscriptions": SUBSCRIPTIONS,
    "api_calls": API_CALLS,
    "alert_log": ALERT_LOG,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table or landed feed of ``data_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
