"""Great-circle distance, unit vectors and point geometry as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# The dashboard map extent: lon 4 to 32, lat 57 to 72, bounds inclusive.
MAP_EXTENT = {"lon_min": 4.0, "lon_max": 32.0, "lat_min": 57.0, "lat_max": 72.0}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Haversine distance in km between two points given in degrees."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dphi = p2 - p1
    dlam = F.radians(_col(lon2)) - F.radians(_col(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat, lon) -> list[Column]:
    """3-D unit vector (x, y, z) of a point on the sphere."""
    phi, lam = F.radians(_col(lat)), F.radians(_col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere for a great-circle distance in km."""
    import math
    return 2.0 * math.sin(min(math.pi, km / radius) / 2.0)


def valid_coordinates(lat, lon) -> Column:
    """Both present, not NaN, lat in [-90, 90] and lon in [-180, 180]."""
    la, lo = _col(lat), _col(lon)
    return (la.isNotNull() & lo.isNotNull() & ~F.isnan(la) & ~F.isnan(lo)
            & la.between(-90.0, 90.0) & lo.between(-180.0, 180.0))


def in_map_extent(lon, lat, extent: dict | None = None) -> Column:
    """Inside the dashboard map extent, bounds inclusive; NULL never passes."""
    e = extent or MAP_EXTENT
    lo, la = _col(lon), _col(lat)
    return (F.coalesce(lo.between(e["lon_min"], e["lon_max"]), F.lit(False))
            & F.coalesce(la.between(e["lat_min"], e["lat_max"]), F.lit(False)))
