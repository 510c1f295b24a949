"""Banding rules as ``when`` chains: air quality, congestion, wind, route risk."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Air-quality index bands: inclusive lower edge, hazard severity, category.
AQI_BANDS = [
    (301, 5, "Hazardous"),
    (201, 5, "Very Unhealthy"),
    (151, 4, "Unhealthy"),
    (101, 3, "Unhealthy for Sensitive Groups"),
    (51, 2, "Moderate"),
]
AQI_DEFAULT_BAND = (1, "Good")
AQI_MIN_HAZARD = 101

# Congestion bands on speed / limit: exclusive upper edge, level, severity.
SPEED_LIMIT_MPH = 30.0
CONGESTION_BANDS = [
    (0.25, "severe", 5),
    (0.5, "heavy", 4),
    (0.75, "moderate", 3),
    (0.9, "light", 2),
]
CONGESTION_DEFAULT = ("free_flow", 1)
CONGESTION_UNKNOWN_RATIO = 0.5
MIN_TRAFFIC_SEVERITY = 3

# Wind multiplier: 1 up to the threshold, rising linearly to 2 one threshold later.
WIND_THRESHOLD_MPH = 15.0

# Route risk levels: inclusive lower edges of the 0-100 score.
RISK_HIGH = 70
RISK_MODERATE = 40

# Route report messages.
RISK_MESSAGES = {
    "HIGH": "High pollution risk — consider an alternate route",
    "MODERATE": "Moderate pollution risk — be aware of hazards",
    "LOW": "Low pollution risk — route is relatively clear",
}
NO_HAZARDS_MESSAGE = "No hazards detected along this route"

# Notification titles by risk level, followed by the route name.
ALERT_TITLES = {
    "HIGH": "⚠️ High Risk Alert: ",
    "MODERATE": "⚡ Hazard Alert: ",
    "LOW": "ℹ️ Route Update: ",
}

# Notification labels of hazard types; other types show their own name.
TYPE_LABELS = {
    "PERMIT": "\U0001f3d7️ Demolition",
    "TRAFFIC": "\U0001f697 Traffic",
    "SCHOOL": "\U0001f3eb School Zone",
    "AQI": "\U0001f32b️ Air Quality",
}


def aqi_severity(aqi: Column) -> Column:
    expr = None
    for edge, severity, _ in AQI_BANDS:
        expr = (F.when(aqi >= edge, F.lit(severity)) if expr is None else expr.when(aqi >= edge, F.lit(severity)))
    return expr.otherwise(F.lit(AQI_DEFAULT_BAND[0]))


def aqi_category(aqi: Column) -> Column:
    expr = None
    for edge, _, name in AQI_BANDS:
        expr = (F.when(aqi >= edge, F.lit(name)) if expr is None else expr.when(aqi >= edge, F.lit(name)))
    return expr.otherwise(F.lit(AQI_DEFAULT_BAND[1]))


def congestion_level(ratio: Column) -> Column:
    """Level of a speed ratio; unknown (null) or non-positive ratios are severe."""
    expr = F.when(ratio.isNull() | (ratio <= 0), F.lit(CONGESTION_BANDS[0][1]))
    for edge, level, _ in CONGESTION_BANDS:
        expr = expr.when(ratio < edge, F.lit(level))
    return expr.otherwise(F.lit(CONGESTION_DEFAULT[0]))


def congestion_severity(level: Column) -> Column:
    expr = None
    for _, name, severity in CONGESTION_BANDS:
        expr = F.when(level == name, F.lit(severity)) if expr is None else expr.when(level == name, F.lit(severity))
    return expr.otherwise(F.lit(CONGESTION_DEFAULT[1]))


def wind_multiplier(speed_mph: Column, threshold: float = WIND_THRESHOLD_MPH) -> Column:
    rise = F.least(F.lit(1.0), (speed_mph - F.lit(threshold)) / F.lit(threshold))
    return F.when(speed_mph.isNull() | (speed_mph <= threshold), F.lit(1.0)).otherwise(
        F.round(F.lit(1.0) + rise, 2)
    )


def risk_level(score: Column) -> Column:
    return (
        F.when(score >= RISK_HIGH, F.lit("HIGH"))
        .when(score >= RISK_MODERATE, F.lit("MODERATE"))
        .otherwise(F.lit("LOW"))
    )


def risk_message(level: Column, hazard_count: Column) -> Column:
    return (
        F.when(hazard_count == 0, F.lit(NO_HAZARDS_MESSAGE))
        .when(level == "HIGH", F.lit(RISK_MESSAGES["HIGH"]))
        .when(level == "MODERATE", F.lit(RISK_MESSAGES["MODERATE"]))
        .otherwise(F.lit(RISK_MESSAGES["LOW"]))
    )


def alert_title(level: Column, route_name: Column) -> Column:
    prefix = (
        F.when(level == "HIGH", F.lit(ALERT_TITLES["HIGH"]))
        .when(level == "MODERATE", F.lit(ALERT_TITLES["MODERATE"]))
        .otherwise(F.lit(ALERT_TITLES["LOW"]))
    )
    return F.concat(prefix, route_name)


def type_label(hazard_type: Column) -> Column:
    expr = None
    for code, label in TYPE_LABELS.items():
        expr = F.when(hazard_type == code, F.lit(label)) if expr is None else expr.when(hazard_type == code, F.lit(label))
    return expr.otherwise(hazard_type)


def decimetres(metres: Column) -> Column:
    """Whole decimetres, half-up, as a long."""
    return F.floor(metres * 10 + 0.5).cast("long")


def risk_score_from_sum(weighted_sum: Column, buffer_dm: Column) -> Column:
    """min(100, floor(5 * sum / b)) in exact integer arithmetic; 0 without hazards."""
    numerator = (F.coalesce(weighted_sum, F.lit(0)) * 5).cast("long")
    raw = F.when(buffer_dm > 0, F.floor(numerator / buffer_dm))
    return F.least(F.lit(100), F.coalesce(raw, F.lit(0))).cast("int")


def hazard_weight(severity: Column, distance_dm: Column, buffer_dm: Column) -> Column:
    """severity * max(0, b - d), both in decimetres; missing severity counts 1."""
    return F.coalesce(severity, F.lit(1)).cast("long") * F.greatest(F.lit(0), buffer_dm - F.coalesce(distance_dm, F.lit(0)))
