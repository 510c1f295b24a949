"""Planar geometry as native Spark column expressions.

Points are projected once to a metric state plane so that every distance test
is a few multiplications inside whole-stage codegen. The projection is the
ellipsoidal transverse Mercator series (Snyder, "Map Projections: A Working
Manual", USGS Professional Paper 1395, 1987, pp. 60-64), parameterised by a
zone; the default zone is EPSG:26971 (NAD83 / Illinois East).

The same formula is also rendered as SQL text (``project_sql``) so that SQL
test queries compute identical coordinates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TransverseMercator:
    """Parameters of one transverse Mercator zone (angles in degrees)."""

    a: float
    inv_f: float
    lat0: float
    lon0: float
    k0: float
    false_easting: float
    false_northing: float

    @property
    def e2(self) -> float:
        f = 1.0 / self.inv_f
        return 2 * f - f * f

    @property
    def ep2(self) -> float:
        return self.e2 / (1 - self.e2)

    def meridian_coefficients(self) -> tuple[float, float, float, float]:
        e2 = self.e2
        e4 = e2 * e2
        e6 = e4 * e2
        return (
            1 - e2 / 4 - 3 * e4 / 64 - 5 * e6 / 256,
            3 * e2 / 8 + 3 * e4 / 32 + 45 * e6 / 1024,
            15 * e4 / 256 + 45 * e6 / 1024,
            35 * e6 / 3072,
        )

    def meridian_arc(self, phi: float) -> float:
        c0, c2, c4, c6 = self.meridian_coefficients()
        return self.a * (c0 * phi - c2 * math.sin(2 * phi) + c4 * math.sin(4 * phi) - c6 * math.sin(6 * phi))


# EPSG:26971 NAD83 / Illinois East: GRS80 ellipsoid, origin 36°40'N 88°20'W,
# scale 0.999975, false easting 300000 m, false northing 0 m.
ILLINOIS_EAST = TransverseMercator(
    a=6378137.0,
    inv_f=298.257222101,
    lat0=36.0 + 40.0 / 60.0,
    lon0=-(88.0 + 20.0 / 60.0),
    k0=0.999975,
    false_easting=300000.0,
    false_northing=0.0,
)


def project(lon: Column, lat: Column, zone: TransverseMercator = ILLINOIS_EAST) -> tuple[Column, Column]:
    """Return (x, y) metre columns for longitude/latitude degree columns.

    Works on plain columns and on lambda variables inside higher-order
    functions such as ``F.transform``.
    """
    e2, ep2, a, k0 = zone.e2, zone.ep2, zone.a, zone.k0
    c0, c2, c4, c6 = zone.meridian_coefficients()
    m0 = zone.meridian_arc(math.radians(zone.lat0))
    phi = F.radians(lat)
    sin_phi = F.sin(phi)
    cos_phi = F.cos(phi)
    tan_phi = F.tan(phi)
    n = F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * sin_phi * sin_phi)
    t = tan_phi * tan_phi
    c = F.lit(ep2) * cos_phi * cos_phi
    aa = (F.radians(lon) - F.lit(math.radians(zone.lon0))) * cos_phi
    m = F.lit(a) * (
        F.lit(c0) * phi
        - F.lit(c2) * F.sin(phi * 2)
        + F.lit(c4) * F.sin(phi * 4)
        - F.lit(c6) * F.sin(phi * 6)
    )
    a2 = aa * aa
    a3 = a2 * aa
    a4 = a2 * a2
    a5 = a4 * aa
    a6 = a3 * a3
    x = F.lit(zone.false_easting) + F.lit(k0) * n * (
        aa
        + (F.lit(1.0) - t + c) * a3 / 6.0
        + (F.lit(5.0) - t * 18.0 + t * t + c * 72.0 - F.lit(58.0 * ep2)) * a5 / 120.0
    )
    y = F.lit(zone.false_northing) + F.lit(k0) * (
        m
        - F.lit(m0)
        + n
        * tan_phi
        * (
            a2 / 2.0
            + (F.lit(5.0) - t + c * 9.0 + c * c * 4.0) * a4 / 24.0
            + (F.lit(61.0) - t * 58.0 + t * t + c * 600.0 - F.lit(330.0 * ep2)) * a6 / 720.0
        )
    )
    return x, y


def project_sql(lon: str, lat: str, zone: TransverseMercator = ILLINOIS_EAST) -> tuple[str, str]:
    """The same projection as SQL text over the given column expressions."""
    e2, ep2, a, k0 = zone.e2, zone.ep2, zone.a, zone.k0
    c0, c2, c4, c6 = zone.meridian_coefficients()
    m0 = zone.meridian_arc(math.radians(zone.lat0))
    phi = f"radians({lat})"
    n = f"({a!r} / sqrt(1.0 - {e2!r} * sin({phi}) * sin({phi})))"
    t = f"(tan({phi}) * tan({phi}))"
    c = f"({ep2!r} * cos({phi}) * cos({phi}))"
    aa = f"((radians({lon}) - {math.radians(zone.lon0)!r}) * cos({phi}))"
    m = f"({a!r} * ({c0!r} * {phi} - {c2!r} * sin(2 * {phi}) + {c4!r} * sin(4 * {phi}) - {c6!r} * sin(6 * {phi})))"
    x = (
        f"({zone.false_easting!r} + {k0!r} * {n} * ({aa} + (1.0 - {t} + {c}) * pow({aa}, 3) / 6.0"
        f" + (5.0 - 18.0 * {t} + {t} * {t} + 72.0 * {c} - {58.0 * ep2!r}) * pow({aa}, 5) / 120.0))"
    )
    y = (
        f"({zone.false_northing!r} + {k0!r} * ({m} - {m0!r} + {n} * tan({phi}) * (pow({aa}, 2) / 2.0"
        f" + (5.0 - {t} + 9.0 * {c} + 4.0 * {c} * {c}) * pow({aa}, 4) / 24.0"
        f" + (61.0 - 58.0 * {t} + {t} * {t} + 600.0 * {c} - {330.0 * ep2!r}) * pow({aa}, 6) / 720.0)))"
    )
    return x, y


def project_point(lon: float, lat: float, zone: TransverseMercator = ILLINOIS_EAST) -> tuple[float, float]:
    """Plain-Python projection of one point, for tests and small constants."""
    e2, ep2, a, k0 = zone.e2, zone.ep2, zone.a, zone.k0
    phi = math.radians(lat)
    n = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = ep2 * math.cos(phi) ** 2
    aa = (math.radians(lon) - math.radians(zone.lon0)) * math.cos(phi)
    m = zone.meridian_arc(phi)
    m0 = zone.meridian_arc(math.radians(zone.lat0))
    x = zone.false_easting + k0 * n * (
        aa + (1 - t + c) * aa**3 / 6 + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * aa**5 / 120
    )
    y = zone.false_northing + k0 * (
        m
        - m0
        + n
        * math.tan(phi)
        * (aa**2 / 2 + (5 - t + 9 * c + 4 * c * c) * aa**4 / 24 + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * aa**6 / 720)
    )
    return x, y


def with_xy(df, lon: str = "longitude", lat: str = "latitude", x: str = "x", y: str = "y", zone=ILLINOIS_EAST):
    """Add projected metre columns ``x``, ``y`` to a table of points.

    The series is evaluated in four chained projections of small
    expressions (angles, trigonometry, series terms, coordinates). Each
    intermediate is used several times by the next, so Catalyst keeps the
    steps apart, every step compiles to compact generated code, and nothing
    is evaluated twice.
    """
    e2, ep2, a, k0 = zone.e2, zone.ep2, zone.a, zone.k0
    c0, c2, c4, c6 = zone.meridian_coefficients()
    m0 = zone.meridian_arc(math.radians(zone.lat0))
    tmp = [f"_{x}_{k}" for k in ("phi", "lam", "sin", "cos", "tan", "n", "t", "c", "a", "m")]
    phi, lam, sn, cs, tn, n, t, c, aa, m = (F.col(k) for k in tmp)
    out = df.withColumns({tmp[0]: F.radians(F.col(lat)), tmp[1]: F.radians(F.col(lon)) - F.lit(math.radians(zone.lon0))})
    out = out.withColumns({tmp[2]: F.sin(phi), tmp[3]: F.cos(phi), tmp[4]: F.tan(phi)})
    out = out.withColumns({
        tmp[5]: F.lit(a) / F.sqrt(F.lit(1.0) - F.lit(e2) * sn * sn),
        tmp[6]: tn * tn,
        tmp[7]: F.lit(ep2) * cs * cs,
        tmp[8]: lam * cs,
        tmp[9]: F.lit(a) * (
            F.lit(c0) * phi - F.lit(c2) * F.sin(phi * 2) + F.lit(c4) * F.sin(phi * 4) - F.lit(c6) * F.sin(phi * 6)
        ),
    })
    a2 = aa * aa
    out = out.withColumns({
        x: F.lit(zone.false_easting) + F.lit(k0) * n * aa * (
            F.lit(1.0)
            + (F.lit(1.0) - t + c) * a2 / 6.0
            + (F.lit(5.0) - t * 18.0 + t * t + c * 72.0 - F.lit(58.0 * ep2)) * a2 * a2 / 120.0
        ),
        y: F.lit(zone.false_northing) + F.lit(k0) * (
            m - F.lit(m0) + n * tn * a2 * (
                F.lit(0.5)
                + (F.lit(5.0) - t + c * 9.0 + c * c * 4.0) * a2 / 24.0
                + (F.lit(61.0) - t * 58.0 + t * t + c * 600.0 - F.lit(330.0 * ep2)) * a2 * a2 / 720.0
            )
        ),
    })
    return out.drop(*tmp)


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Distance from P to segment AB; a zero-length segment is its end point."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 <= 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - ax) * dx + (py - ay) * dy) / len2))
    )
    return F.hypot(px - (ax + t * dx), py - (ay + t * dy))


def round_half_up(value: Column, digits: int) -> Column:
    """Half-up rounding of the shortest decimal text of a double (0.15 -> 0.2).

    Spark's ``round`` on doubles already rounds the decimal representation
    half-up, unlike Python's binary-exact ``round``.
    """
    return F.round(value, digits)
