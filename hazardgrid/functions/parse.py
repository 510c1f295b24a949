"""Lenient parsing of landed feed text into typed columns.

Feeds deliver numbers and times as text that may be empty, ``NaN`` or junk.
Every helper here is a native expression that yields null instead of failing,
so a bad record never aborts a task under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CITY_ZONE = "America/Chicago"

# ISO local date-time text with an optional fraction: 2026-03-25T22:26:33.000
ISO_LOCAL_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"

# A plain decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

# A LINESTRING in WKT: the keyword, then a parenthesised list of points.
WKT_LINESTRING_PATTERN = r"^\s*(?i:LINESTRING)\s*\(([^()]*)\)\s*$"


def finite(value: Column) -> Column:
    """Null for NaN and infinities, the value otherwise."""
    return F.when(F.isnan(value) | (F.abs(value) == float("inf")), F.lit(None).cast("double")).otherwise(value)


def parse_double(text: Column) -> Column:
    """Double from text; empty, NaN, infinite or non-numeric text is null.

    A pattern test gates the cast, so no NaN or infinity can come out of it.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def parse_iso_local(text: Column, zone: str = CITY_ZONE) -> Column:
    """UTC instant of ISO local date-time text read in ``zone``; null when malformed."""
    naive = F.when(text.rlike(ISO_LOCAL_PATTERN), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    return F.to_utc_timestamp(naive.cast("timestamp"), zone)


def parse_iso_date(text: Column) -> Column:
    """Calendar date of ISO date-time text; any other text is null."""
    return F.when(text.rlike(ISO_LOCAL_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def local_date(instant: Column, zone: str = CITY_ZONE) -> Column:
    """Local calendar date of a UTC instant."""
    return F.to_date(F.from_utc_timestamp(instant, zone))


def local_wall_time(instant: Column, zone: str = CITY_ZONE) -> Column:
    """Zone-less local wall-clock time of a UTC instant (daylight saving applied)."""
    return F.from_utc_timestamp(instant, zone).cast("timestamp_ntz")


def wkt_points(wkt: Column) -> Column:
    """Array of [lon, lat] double arrays from LINESTRING text, or null when malformed.

    Case-insensitive keyword, white space around tokens ignored; every point
    must be exactly two finite numbers.
    """
    inner = F.regexp_extract(wkt, WKT_LINESTRING_PATTERN, 1)
    matched = wkt.rlike(WKT_LINESTRING_PATTERN)
    tokens = F.transform(F.split(inner, ","), lambda p: F.split(F.regexp_replace(p, r"^\s+|\s+$", ""), r"\s+"))
    numbers = F.transform(tokens, lambda t: F.transform(t, lambda v: F.when(v.rlike(NUMBER_PATTERN), v.cast("double"))))
    well_formed = F.forall(
        numbers, lambda p: (F.size(p) == 2) & F.get(p, 0).isNotNull() & F.get(p, 1).isNotNull()
    )
    return F.when(matched & well_formed, numbers)


def coordinate_points_valid(points: Column) -> Column:
    """True when every point of a coordinate array is two finite numbers."""
    return F.forall(
        points,
        lambda p: p.isNotNull()
        & (F.size(p) == 2)
        & finite(F.get(p, 0)).isNotNull()
        & finite(F.get(p, 1)).isNotNull(),
    )


def as_lonlat_structs(points: Column) -> Column:
    """[lon, lat] arrays to (lon, lat) structs."""
    return F.transform(points, lambda p: F.struct(F.get(p, 0).alias("lon"), F.get(p, 1).alias("lat")))


def with_computed_once(df, **named: Column):
    """Add expensive columns that later filters cannot re-evaluate.

    Catalyst pushes a filter below the projection that defines its columns by
    inlining their expressions, so a filter on a parsed value would parse
    again. Values produced by a generator (``inline`` of a one-element array)
    are a barrier: filters on them stay above it, and each row is parsed once.
    """
    packed = F.array(F.struct(*[expr.alias(name) for name, expr in named.items()]))
    return df.select("*", F.inline(packed))
