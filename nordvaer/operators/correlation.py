"""Pairwise Pearson correlation of hourly series between stations.

Pairing rows hour by hour would emit every pair of stations reporting in an
hour.  Instead each station's hours are packed into one row, and stations with
too few hours to share are left out before anything is paired.

The others are hashed into ``B`` blocks.  Every two blocks form one tile of the
station-by-station result, for which a station's row is copied to ``B`` tiles.
A tile holds the whole series of its stations, so it takes the sums behind each
correlation (common hours, sums of x, y, x², y² and xy over them) as matrix
products, some hours at a time, and returns finished correlations: no sums of
pairs are stored or shuffled.

Values are centred on each station's overall mean before the sums are taken,
which keeps the variance arithmetic well conditioned.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordvaer.functions.geo import haversine_km
from nordvaer.functions.timeutil import hour_index
from nordvaer.session import run_dir

# Stations and readings per block: one tile holds at most about two blocks.
STATIONS_PER_BLOCK = 1000
READINGS_PER_BLOCK = 8_000_000
HOURS_AT_ONCE = 2048
# Where the variance over the common hours is below this share of the mean
# square around the station mean, rounding could hide it in the sums.
LEAST_CLEAR_VARIANCE = 1e-6

CORRELATION_SCHEMA = "name_a string, name_b string, common_hours long, r double"


def _pair_sums(hour: np.ndarray, station: np.ndarray, x: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Common hours and sums of x, y, x², y² and xy over them, of every left with every right station."""
    hour = np.unique(hour, return_inverse=True)[1]
    order = np.argsort(hour, kind="stable")
    hour, station, x = hour[order], station[order], x[order]
    sums, stations = np.zeros((6, len(left), len(right))), station.max() + 1
    for start in range(0, int(hour[-1]) + 1, HOURS_AT_ONCE):
        a, b = np.searchsorted(hour, [start, start + HOURS_AT_ONCE])
        values, present = np.zeros((2, stations, HOURS_AT_ONCE))
        values[station[a:b], hour[a:b] - start] = x[a:b]
        present[station[a:b], hour[a:b] - start] = 1
        xl, ml, xr, mr = values[left], present[left], values[right].T, present[right].T
        for total, p, q in zip(sums, (ml, xl, ml, xl * xl, ml, xl), (mr, mr, xr, mr, xr * xr, xr)):
            total += p @ q
    return sums


def _direct_correlation(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Correlation of two (hours, values) from their paired hours; NaN where either is constant."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][i], b[1][j]
    if x.min() == x.max() or y.min() == y.max():
        return np.nan
    x, y = x - x.mean(), y - y.mean()
    spread = math.sqrt((x @ x) * (y @ y))
    return x @ y / spread if spread else np.nan


def _correlate(min_common: int):
    def correlate(tile: pa.Table) -> pa.Table:
        tile = tile.take(pc.sort_indices(tile["name"]))
        block = tile["block"].to_numpy()
        low, high = tile["low"][0].as_py(), tile["high"][0].as_py()
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        ends = np.cumsum(pc.list_value_length(tile["hours"]).to_numpy())
        starts = np.append(0, ends[:-1])
        hour, v = (pc.list_flatten(tile[c]).to_numpy() for c in ("hours", "values"))
        constant = np.minimum.reduceat(v, starts) == np.maximum.reduceat(v, starts)
        x = v - np.repeat(np.add.reduceat(v, starts) / (ends - starts), ends - starts)
        sums = _pair_sums(hour, np.repeat(np.arange(len(block)), ends - starts), x, left, right)
        i, j = np.nonzero(sums[0] >= max(min_common, 1))
        if low == high:
            i, j = i[i < j], j[i < j]
        n, sx, sy, sxx, syy, sxy = sums[:, i, j]
        i, j = left[i], right[j]
        var_x, var_y = sxx / n - (sx / n) ** 2, syy / n - (sy / n) ** 2
        unclear = (var_x <= LEAST_CLEAR_VARIANCE * sxx / n) | (var_y <= LEAST_CLEAR_VARIANCE * syy / n) | constant[i] | constant[j]
        with np.errstate(invalid="ignore", divide="ignore"):
            r = np.where(unclear, np.nan, (sxy / n - sx / n * (sy / n)) / np.sqrt(var_x * var_y))
        for k in np.flatnonzero(unclear & ~constant[i] & ~constant[j]):
            r[k] = _direct_correlation(*((hour[starts[s]:ends[s]], v[starts[s]:ends[s]]) for s in (i[k], j[k])))
        return pa.table({"name_a": tile["name"].take(pa.array(np.minimum(i, j))), "name_b": tile["name"].take(pa.array(np.maximum(i, j))),
                         "common_hours": n.astype(np.int64), "r": pa.array(np.clip(r, -1, 1), mask=np.isnan(r))})

    return correlate


def pairwise_correlation(series: DataFrame, value: str, min_common: int = 48,
                         stations_per_block: int = STATIONS_PER_BLOCK) -> DataFrame:
    """Correlation of ``value`` between every two names over their common hours.

    ``series`` has one row per (name, Date_LTC, Hour_LTC).  Rows with a NULL name
    or value are ignored.  Returns ``name_a < name_b``, ``common_hours`` (at least
    ``min_common``) and ``r``, NULL when either series is constant over the
    common hours.

    The few pairs whose sums cannot tell a constant series from one that
    hardly varies are settled on their own common hours.
    """
    path = run_dir(series.sparkSession, "packed-series")
    hour = hour_index("Date_LTC", "Hour_LTC").cast("int").alias("hour")
    (series.filter(F.col("name").isNotNull() & F.col(value).isNotNull())
           .groupBy("name").agg(F.collect_list(F.struct(hour, F.col(value).alias("v"))).alias("s"))
           .filter(F.size("s") >= min_common)
           .select("name", F.col("s.hour").alias("hours"), F.col("s.v").alias("values")).write.parquet(path))
    packed = series.sparkSession.read.parquet(path)
    stations, readings = packed.agg(F.count(F.lit(1)), F.sum(F.size("hours"))).first()
    blocks = max(1, math.ceil(stations / stations_per_block), math.ceil((readings or 0) / READINGS_PER_BLOCK))
    tiles = (packed.withColumn("block", F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int"))
                   .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                   .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other"))
    return tiles.groupBy("low", "high").applyInArrow(_correlate(min_common), CORRELATION_SCHEMA)


def correlation_by_distance(pairs: DataFrame, locations: DataFrame, bin_km: float = 25.0) -> DataFrame:
    """How correlation falls off with distance: pairs binned by great-circle distance.

    ``pairs`` has ``name_a``, ``name_b`` and ``r``; ``locations`` has one
    ``name``, ``lat_api``, ``lon_api`` per name.  Pairs with a NULL ``r`` or a
    name without both coordinates are left out.  A pair at ``d`` km falls in
    the bin ``[k * bin_km, (k + 1) * bin_km)`` with ``k = floor(d / bin_km)``.
    Only bins holding a pair are returned.  The locations, one row per name, go
    to the pairs, which are far more and so never shuffled.
    """
    loc = locations.select("name", "lat_api", "lon_api") \
                   .filter(F.col("lat_api").isNotNull() & F.col("lon_api").isNotNull())
    a = loc.select(F.col("name").alias("name_a"), F.col("lat_api").alias("lat_a"), F.col("lon_api").alias("lon_a"))
    b = loc.select(F.col("name").alias("name_b"), F.col("lat_api").alias("lat_b"), F.col("lon_api").alias("lon_b"))
    dist = haversine_km("lat_a", "lon_a", "lat_b", "lon_b")
    binned = (pairs.filter(F.col("r").isNotNull())
                   .join(F.broadcast(a), "name_a").join(F.broadcast(b), "name_b")
                   .select(F.floor(dist / F.lit(bin_km)).alias("k"), dist.alias("d"), "r"))
    return (binned.groupBy("k")
                  .agg(F.count("*").alias("pairs"), F.avg("d").alias("mean_distance_km"),
                       F.avg("r").alias("mean_r"), F.min("r").alias("min_r"), F.max("r").alias("max_r"))
                  .select((F.col("k") * F.lit(bin_km)).cast("double").alias("distance_from_km"),
                          ((F.col("k") + 1) * F.lit(bin_km)).cast("double").alias("distance_to_km"),
                          "pairs", "mean_distance_km", "mean_r", "min_r", "max_r"))
