"""Route inputs: requested routes and landed router answers, as vertex arrays.

A route is ``array<struct<lon: double, lat: double>>``; WKT appears only on
input and output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parse import as_lonlat_structs, coordinate_points_valid, with_computed_once, wkt_points

DEFAULT_BUFFER_M = 25.0
DEFAULT_MIN_SEVERITY = 1
MAX_ALTERNATIVES = 3


def load_routes(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Normalise route requests; returns (valid routes, rejected requests with reason).

    Coordinates win over WKT. Repeated request rows count once. Valid rows
    carry ``route``, ``buffer_meters`` (default 25) and ``min_severity``
    (default 1). The WKT is parsed once into a column that the checks reuse.
    """
    deduped = with_computed_once(
        requests.dropDuplicates(["request_id"]).select(
            "request_id", "coordinates", "route_wkt", "buffer_meters", "min_severity"
        ),
        _wkt_pts=wkt_points(F.col("route_wkt")),
    )
    coords, wkt_pts = F.col("coordinates"), F.col("_wkt_pts")
    use_coords = coords.isNotNull()
    checked = deduped.select(
        "request_id", "buffer_meters", "min_severity",
        F.when(use_coords, coords).otherwise(wkt_pts).alias("_pts"),
        F.when(coords.isNull() & F.col("route_wkt").isNull(), F.lit("no_input"))
        .when(use_coords & ~F.coalesce(coordinate_points_valid(coords), F.lit(False)), F.lit("bad_coordinates"))
        .when(~use_coords & wkt_pts.isNull(), F.lit("malformed_wkt"))
        .alias("_bad"),
    )
    reason = F.coalesce(F.col("_bad"), F.when(F.size("_pts") < 2, F.lit("too_few_points")))
    parsed = checked.select(
        "request_id",
        F.when(reason.isNull(), as_lonlat_structs(F.col("_pts"))).alias("route"),
        reason.alias("reason"),
        F.coalesce(F.col("buffer_meters"), F.lit(DEFAULT_BUFFER_M)).alias("buffer_meters"),
        F.coalesce(F.col("min_severity"), F.lit(DEFAULT_MIN_SEVERITY)).alias("min_severity"),
    )
    valid = parsed.where(F.col("reason").isNull()).drop("reason")
    rejects = parsed.where(F.col("reason").isNotNull()).select("request_id", "reason")
    return valid, rejects


def with_wkt_route(df: DataFrame, wkt: str = "route_wkt", out: str = "route") -> DataFrame:
    """Add the parsed route of a WKT column, parsed once per row."""
    parsed = with_computed_once(df, _wkt_pts=wkt_points(F.col(wkt)))
    return parsed.withColumn(out, F.when(F.size("_wkt_pts") >= 2, as_lonlat_structs(F.col("_wkt_pts")))).drop("_wkt_pts")


def route_alternatives(responses: DataFrame, max_alternatives: int = MAX_ALTERNATIVES) -> DataFrame:
    """Candidate routes of router answers with code 'Ok': the first few, in router order.

    An entry without geometry or with fewer than 2 points is skipped but keeps
    its position, so ``alt_index`` is always the router's index.
    """
    ok = responses.dropDuplicates(["trip_id"]).where(F.col("code") == "Ok")
    exploded = ok.select("trip_id", F.posexplode(F.slice(F.col("routes"), 1, max_alternatives)).alias("alt_index", "r"))
    coords = F.col("r.geometry.coordinates")
    return exploded.where(F.col("r").isNotNull() & coords.isNotNull() & (F.size(coords) >= 2)).select(
        "trip_id",
        F.col("alt_index").cast("int").alias("alt_index"),
        as_lonlat_structs(coords).alias("route"),
        F.col("r.distance").alias("distance_m"),
        F.col("r.duration").alias("duration_s"),
    )
