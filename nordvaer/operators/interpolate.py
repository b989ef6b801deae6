"""Interpolation in time (short gaps of a station's series) and in space (a regular grid)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_coordinates
from nordvaer.functions.timeutil import hour_index, index_to_date, index_to_hour, label_exists


def fill_short_gaps(hourly: DataFrame, value: str = "Temperature", min_gap: int = 2,
                    max_gap: int = 4) -> DataFrame:
    """Linear interpolation of the missing hours between two close readings of a name.

    Two consecutive rows of a name with a non-NULL ``value``, ``min_gap`` to
    ``max_gap`` wall-clock hours apart, fill every whole hour strictly between
    them; labels that do not exist locally (the skipped spring hour) are left
    out.  The window runs over the hourly table, which has at most one row per
    name and hour, so one name's partition is bounded by the calendar.
    """
    rows = (hourly.filter(F.col("name").isNotNull() & F.col(value).isNotNull())
                  .select("name", hour_index("Date_LTC", "Hour_LTC").alias("t2"), F.col(value).alias("v2")))
    w = Window.partitionBy("name").orderBy("t2")
    gaps = (rows.withColumn("t1", F.lag("t2").over(w))
                .withColumn("v1", F.lag("v2").over(w))
                .filter((F.col("t2") - F.col("t1")).between(min_gap, max_gap)))
    hours = gaps.select("name", "t1", "t2", "v1", "v2",
                        F.explode(F.sequence(F.col("t1") + 1, F.col("t2") - 1)).alias("t"))
    frac = (F.col("t") - F.col("t1")).cast("double") / (F.col("t2") - F.col("t1")).cast("double")
    return (hours.select("name", index_to_date("t").alias("Date_LTC"), index_to_hour("t").alias("Hour_LTC"),
                         (F.col("v1") + (F.col("v2") - F.col("v1")) * frac).alias(value.lower()))
                 .filter(label_exists("Date_LTC", "Hour_LTC")))


# The interpolation grid: lat 57.0 to 72.0 and lon 4.0 to 32.0 in steps of 0.5.
GRID = {"lat_min": 57.0, "lat_max": 72.0, "lon_min": 4.0, "lon_max": 32.0, "step": 0.5}


def _index_range(lo, hi, start: float, step: float, count: int):
    first = F.greatest(F.lit(0), F.ceil((lo - F.lit(start)) / F.lit(step)).cast("int"))
    last = F.least(F.lit(count - 1), F.floor((hi - F.lit(start)) / F.lit(step)).cast("int"))
    return first, last


def idw_grid(points: DataFrame, value: str = "Temperature", radius_km: float = 100.0,
             grid: dict | None = None, radius: float = EARTH_RADIUS_KM) -> DataFrame:
    """Inverse-distance-squared interpolation of ``value`` onto grid points, per local hour.

    ``points`` has ``Date_LTC``, ``Hour_LTC``, ``lat_api``, ``lon_api`` and
    ``value``.  Each point is expanded only to the grid points of its bounding
    box on the sphere (latitude +- the angular radius, longitude +- asin(sin
    r / cos lat)), then kept when the haversine distance is within
    ``radius_km``; a point with coordinates outside the valid range is tested
    against the whole grid.  The sums are combined map-side before the shuffle
    on (date, hour, grid point).  A grid point with points at distance 0 takes
    their mean instead of the weighted mean.
    """
    g = grid or GRID
    step = g["step"]
    n_lat = int(round((g["lat_max"] - g["lat_min"]) / step)) + 1
    n_lon = int(round((g["lon_max"] - g["lon_min"]) / step)) + 1
    delta = radius_km / radius
    margin = 1e-9
    dlat = math.degrees(delta) + margin
    lat, lon = F.col("lat_api"), F.col("lon_api")
    valid = valid_coordinates(lat, lon)
    cos_lat = F.cos(F.radians(lat))
    wraps = cos_lat <= F.lit(math.sin(delta))
    dlon = F.degrees(F.asin(F.lit(math.sin(delta)) / cos_lat)) + F.lit(margin)
    lat0, lat1 = _index_range(lat - F.lit(dlat), lat + F.lit(dlat), g["lat_min"], step, n_lat)
    lon0, lon1 = _index_range(lon - dlon, lon + dlon, g["lon_min"], step, n_lon)
    whole_lat = ~valid
    whole_lon = ~valid | wraps
    cands = (points.filter(F.col(value).isNotNull() & lat.isNotNull() & lon.isNotNull()
                           & ~F.isnan(F.col(value)) & ~F.isnan(lat) & ~F.isnan(lon))
                   .select("Date_LTC", "Hour_LTC", "lat_api", "lon_api", F.col(value).alias("v"),
                           F.when(whole_lat, 0).otherwise(lat0).alias("i0"),
                           F.when(whole_lat, n_lat - 1).otherwise(lat1).alias("i1"),
                           F.when(whole_lon, 0).otherwise(lon0).alias("j0"),
                           F.when(whole_lon, n_lon - 1).otherwise(lon1).alias("j1"))
                   .filter((F.col("i0") <= F.col("i1")) & (F.col("j0") <= F.col("j1")))
                   .withColumn("i", F.explode(F.sequence("i0", "i1")))
                   .withColumn("j", F.explode(F.sequence("j0", "j1")))
                   .withColumn("grid_lat", F.lit(g["lat_min"]) + F.col("i") * F.lit(step))
                   .withColumn("grid_lon", F.lit(g["lon_min"]) + F.col("j") * F.lit(step))
                   .withColumn("d", haversine_km("lat_api", "lon_api", "grid_lat", "grid_lon", radius))
                   .filter(F.col("d") <= F.lit(radius_km)))
    w = F.lit(1.0) / F.pow(F.col("d"), 2)
    at_zero = F.col("d") == 0
    sums = (cands.groupBy("Date_LTC", "Hour_LTC", "grid_lat", "grid_lon")
                 .agg(F.count(F.when(at_zero, 1)).alias("n0"),
                      F.sum(F.when(at_zero, F.col("v"))).alias("v0"),
                      F.sum(F.when(~at_zero, w)).alias("sw"),
                      F.sum(F.when(~at_zero, w * F.col("v"))).alias("swv"),
                      F.count(F.lit(1)).alias("stations_used")))
    estimate = F.when(F.col("n0") > 0, F.col("v0") / F.col("n0")).otherwise(F.col("swv") / F.col("sw"))
    return sums.select("Date_LTC", "Hour_LTC", "grid_lat", "grid_lon",
                       estimate.alias(value.lower()), "stations_used")
