"""SQL text builders shared by the SQL statements that state what queries return.

The statements are plain SQL over the stored tables and landed feeds,
registered as views under their names; they compute each answer by brute
force (every pair for distance joins), so they test the Spark plans rather
than mirror them.
"""

from __future__ import annotations

from ..functions.geo import project_sql
from ..functions.parse import ISO_LOCAL_PATTERN, NUMBER_PATTERN

AS_OF_SQL = "TIMESTAMPTZ '2026-03-27 13:30:00+00'"
CITY_ZONE_SQL = "'America/Chicago'"


def num(text: str) -> str:
    """Lenient number: a pattern-gated cast of trimmed text."""
    return f"(CASE WHEN regexp_full_match(trim({text}), '{NUMBER_PATTERN[1:-1]}') THEN CAST(trim({text}) AS DOUBLE) END)"


def iso_local(text: str) -> str:
    """UTC instant of ISO local text read in the city zone, null when malformed."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '{ISO_LOCAL_PATTERN[1:-1]}') "
        f"THEN timezone({CITY_ZONE_SQL}, TRY_CAST(replace({text}, 'T', ' ') AS TIMESTAMP)) END)"
    )


def iso_date(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '{ISO_LOCAL_PATTERN[1:-1]}') THEN TRY_CAST(substr({text}, 1, 10) AS DATE) END)"


def xy(lon: str, lat: str) -> tuple[str, str]:
    return project_sql(lon, lat)


def local_date(instant: str) -> str:
    return f"CAST(timezone({CITY_ZONE_SQL}, {instant}) AS DATE)"
