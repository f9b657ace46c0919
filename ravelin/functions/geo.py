"""Great-circle distance as a Column expression."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Mean Earth radius in metres (IUGG), the radius the trip report uses.
EARTH_RADIUS_M = 6371008.8


def _valid_lat(c: Column) -> Column:
    return c.between(-90.0, 90.0)


def _valid_lon(c: Column) -> Column:
    return c.between(-180.0, 180.0)


def haversine_m(lat1: Column | str, lon1: Column | str,
                lat2: Column | str, lon2: Column | str,
                radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees.

    ``h = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2)`` is capped at 1 (rounding
    can push it just above) and the distance is ``2R·asin(√h)``.  A null
    coordinate, a latitude outside [-90, 90] or a longitude outside
    [-180, 180] gives null.
    """
    lat1, lon1, lat2, lon2 = (F.col(c) if isinstance(c, str) else c
                              for c in (lat1, lon1, lat2, lon2))
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = (F.pow(F.sin(dphi / 2), 2)
         + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlam / 2), 2))
    # when/otherwise rather than least(): least() skips nulls.
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    ok = _valid_lat(lat1) & _valid_lat(lat2) & _valid_lon(lon1) & _valid_lon(lon2)
    return F.when(ok, 2.0 * radius_m * F.asin(F.sqrt(h)))


def grid_cube(latitude: Column | str, longitude: Column | str, edge_m: float,
              radius_m: float = EARTH_RADIUS_M) -> Column:
    """``x, y, z`` of the cube with edges of ``edge_m`` metres that a point on the globe is in.

    A straight line is never longer than the way over the surface, so points within
    ``edge_m`` of each other are in the same or in touching cubes.
    """
    phi, lam = F.radians(latitude), F.radians(longitude)
    axes = {"x": F.cos(phi) * F.cos(lam), "y": F.cos(phi) * F.sin(lam), "z": F.sin(phi)}
    return F.struct(*[F.floor(value * (radius_m / edge_m)).alias(name) for name, value in axes.items()])
