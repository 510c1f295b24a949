"""Route corridor analytics: corridor and radius joins, scoring, reports, ranking.

All routes of a table are matched against all live hazards in one plan; the
corridor is never built as a polygon, it is the predicate ``distance <= buffer``
evaluated after a grid-cell equi-join (see ``operators.spatial``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import bands
from ..functions.geo import round_half_up
from .spatial import PLACE, by_line, lines_points_within, nearest_within, route_segments

ROUTE_BUFFER_M = 25.0
NEARBY_RADIUS_M = 500.0
NEARBY_LIMIT = 20

HAZARD_STRUCT = "struct<source_id:string,type:string,severity:int,description:string,distance_m:double>"


#: What a match tells of its hazard, besides its severity.
HAZARD_DETAILS = ("source_id", "type", "description")


def hazard_points(hazards: DataFrame, details: tuple[str, ...] = ()) -> DataFrame:
    """The columns of hazard rows that distance joins carry."""
    return hazards.select(F.col("id").alias("hazard_id"), "severity", *details, "longitude", "latitude")


def route_hazards(
    routes: DataFrame,
    live_hazards: DataFrame,
    key: str = "request_id",
    buffer: str | float = "buffer_meters",
    min_severity: str | int | None = "min_severity",
    cell_m: float = 50.0,
    carry: list[str] | None = None,
    details: tuple[str, ...] = HAZARD_DETAILS,
) -> DataFrame:
    """Live hazards within each route's buffer, one row per (route, hazard).

    ``buffer`` and ``min_severity`` are column names of ``routes`` or
    constants. ``distance_m`` is the least planar distance to the polyline,
    rounded half-up to 0.1 m. The columns ``details`` of hazards and ``carry`` of routes
    go through the join with their rows, so that the matches, of which there can be many more than rows, stay where they are found.
    """
    floor = None
    if min_severity is not None:
        floor = F.col("severity") >= (F.col(min_severity) if isinstance(min_severity, str) else F.lit(int(min_severity)))
    matches = lines_points_within(
        routes,
        hazard_points(live_hazards, details),
        line_keys=[key],
        point_keys=["hazard_id"],
        radius=buffer,
        cell_m=cell_m,
        condition=floor,
        line_carry=([min_severity] if isinstance(min_severity, str) else []) + list(carry or []),
        point_carry=["severity", *details],
    )
    extra = ([buffer] if isinstance(buffer, str) else []) + list(carry or [])
    return matches.select(
        key, "hazard_id", *details[:2], "severity", *details[2:], round_half_up(F.col("distance"), 1).alias("distance_m"), *extra, PLACE)


def listed_hazard(found: Column) -> Column:
    """A hazard as reports and alerts list it, from a struct that sorts by ``less_severe``, the negative severity."""
    return F.struct(
        found["source_id"].alias("source_id"), found["type"].alias("type"), (-found["less_severe"]).alias("severity"),
        found["description"].alias("description"), found["distance_m"].alias("distance_m"))


def score_routes(routes: DataFrame, matches: DataFrame, key: str = "request_id", buffer: str | float = "buffer_meters", **sums_too: Column) -> DataFrame:
    """Per route: hazard_count, highest_severity, risk_score and risk_level, and further aggregates of its matches by name.

    ``matches`` carries the route's buffer column when ``buffer`` names one, so
    the weighted sum is one partial/final aggregate over the matches, then joined
    to every route so that clear routes score 0.
    """
    buffer_col = F.col(buffer) if isinstance(buffer, str) else F.lit(float(buffer))
    b_dm = bands.decimetres(buffer_col)
    sums = matches.groupBy(*by_line(matches, key)).agg(
        F.count(F.lit(1)).cast("int").alias("hazard_count"),
        F.max("severity").alias("highest_severity"),
        F.sum(bands.hazard_weight(F.col("severity"), bands.decimetres(F.col("distance_m")), b_dm)).alias("_w"),
        *[value.alias(name) for name, value in sums_too.items()],
    )
    scored = routes.select(key, b_dm.alias("_b_dm")).join(sums, key, "left").select(
        key,
        F.coalesce(F.col("hazard_count"), F.lit(0)).alias("hazard_count"),
        F.coalesce(F.col("highest_severity"), F.lit(0)).alias("highest_severity"),
        bands.risk_score_from_sum(F.col("_w"), F.col("_b_dm")).alias("risk_score"),
        *sums_too,
    )
    return scored.withColumn("risk_level", bands.risk_level(F.col("risk_score")))


def with_route_length(df: DataFrame, key: str = "request_id", route_col: str = "route", out: str = "route_length_km") -> DataFrame:
    """Add the projected polyline length in km, rounded half-up to 2 decimals.

    The length is the sum of the route's projected segments, aggregated per
    route (a partial/final aggregate) and joined back.
    """
    segs = route_segments(df, [key], route=route_col)
    lengths = segs.groupBy(key).agg(F.sum(F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))).alias("_m"))
    return df.join(lengths, key, "left").withColumn(
        out, round_half_up(F.coalesce(F.col("_m"), F.lit(0.0)) / 1000.0, 2)
    ).drop("_m")


def assess_routes(routes: DataFrame, matches: DataFrame, as_of: str, key: str = "request_id") -> DataFrame:
    """Full report per route: length, score, level, message, counts and ordered hazards.

    Count, highest severity, weighted sum and the ordered hazard list come
    from one aggregate over the matches; routes without matches keep zeros
    and an empty list.
    """
    b_dm = bands.decimetres(F.col("buffer_meters"))
    per_route = matches.groupBy(*by_line(matches, key)).agg(
        F.count(F.lit(1)).cast("int").alias("_count"),
        F.max("severity").alias("_highest"),
        F.sum(bands.hazard_weight(F.col("severity"), bands.decimetres(F.col("distance_m")), b_dm)).alias("_w"),
        F.sort_array(
            F.collect_list(
                F.struct("distance_m", (-F.col("severity")).alias("less_severe"), "source_id", "hazard_id", "type", "description")
            )
        ).alias("_sorted"),
    )
    score = bands.risk_score_from_sum(F.col("_w"), bands.decimetres(F.col("buffer_meters")))
    count = F.coalesce(F.col("_count"), F.lit(0))
    return (
        with_route_length(routes.select(key, "buffer_meters", "route"), key)
        .drop("route")
        .join(per_route, key, "left")
        .select(
            key,
            F.lit(as_of).cast("timestamp").alias("checked_at"),
            "buffer_meters",
            "route_length_km",
            score.alias("risk_score"),
            bands.risk_level(score).alias("risk_level"),
            bands.risk_message(bands.risk_level(score), count).alias("message"),
            count.alias("hazard_count"),
            F.coalesce(F.col("_highest"), F.lit(0)).alias("highest_severity"),
            F.coalesce(F.transform("_sorted", listed_hazard), F.array().cast(f"array<{HAZARD_STRUCT}>")).alias(
                "hazards"
            ),
        )
    )


def rank_alternatives(alternatives: DataFrame, live_hazards: DataFrame, trips: DataFrame, cell_m: float = 50.0) -> DataFrame:
    """Score each trip's alternatives and rank them safest first.

    Ties keep router order. Trips without a usable alternative get one row with
    the error 'No routes found'.
    """
    alts = alternatives.withColumn("alt_key", F.struct("trip_id", "alt_index"))
    matches = route_hazards(alts, live_hazards, key="alt_key", buffer=ROUTE_BUFFER_M, min_severity=1, cell_m=cell_m, details=())
    scores = score_routes(alts, matches, key="alt_key", buffer=ROUTE_BUFFER_M)
    w = Window.partitionBy("trip_id").orderBy("risk_score", "alt_index")
    ranked = (
        alts.join(scores, "alt_key", "left")
        .withColumn("rank", F.row_number().over(w))
        .select(
            "trip_id", "alt_index", "rank", "risk_score", "risk_level", "hazard_count", "distance_m", "duration_s",
            (F.col("rank") == 1).alias("recommended"), F.lit(None).cast("string").alias("error"),
        )
    )
    missing = trips.select("trip_id").distinct().join(alternatives.select("trip_id"), "trip_id", "left_anti").select(
        "trip_id",
        F.lit(None).cast("int").alias("alt_index"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("int").alias("risk_score"),
        F.lit(None).cast("string").alias("risk_level"),
        F.lit(None).cast("int").alias("hazard_count"),
        F.lit(None).cast("double").alias("distance_m"),
        F.lit(None).cast("double").alias("duration_s"),
        F.lit(False).alias("recommended"),
        F.lit("No routes found").alias("error"),
    )
    return ranked.unionByName(missing)


def nearby(
    query_points: DataFrame,
    live_hazards: DataFrame,
    key: str = "request_id",
    radius: float = NEARBY_RADIUS_M,
    limit: int = NEARBY_LIMIT,
) -> DataFrame:
    """Up to ``limit`` nearest live hazards within ``radius`` of each query point, nearest first."""
    nearest = nearest_within(query_points, live_hazards.withColumnRenamed("id", "hazard_id"), key, "hazard_id", radius, limit)
    return nearest.join(live_hazards.select(F.col("id").alias("hazard_id"), "source_id", "type", "severity"), "hazard_id").select(
        key, F.col("rank").cast("int").alias("rank"), "hazard_id", "source_id", "type", "severity",
        round_half_up(F.col("distance"), 1).alias("distance_m"),
    )
