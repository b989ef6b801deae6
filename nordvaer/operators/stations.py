"""What counts as one station: by the spelling of its name, by its place, and against its neighbours."""

from __future__ import annotations

import math
import re
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.functions.geo import EARTH_RADIUS_KM, chord_for_km, in_map_extent, valid_coordinates
from nordvaer.functions.timeutil import epoch_to_utc, local_date, local_hour, to_local_time
from nordvaer.operators.hourly import null_nan
from nordvaer.operators.spatial import merge_nearby
from nordvaer.schemas import CURATED_SCHEMA

#: Characters with Unicode's White_Space property, as a range of a pattern.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WHITE_SPACE = re.compile(f"[{SPACES}]+")

#: Compared at a time with the other stations of their hour.
STATIONS_AT_ONCE = 64

POINT_MEASURES = ["Temperature", "Pressure", "Humidity", "Wind_speed", "Wind_Deg", "Rain_1h"]


def plain_name(name: str) -> str:
    """Single spaces, none at the ends, lower case, Unicode form NFC."""
    return unicodedata.normalize("NFC", WHITE_SPACE.sub(" ", name).strip(" ").lower())


def name_registry(observations: DataFrame) -> DataFrame:
    """Each stored spelling with the one shown for its station, and its number of readings.

    Spellings of one station differ in case, white space or Unicode form only.
    The most frequent is shown, the smallest on a tie.  Readings are counted per
    exact spelling first, so Python sees every distinct name once.
    """
    counted = observations.filter("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("readings"))
    plain = F.pandas_udf(lambda names: names.map(plain_name) if len(names) else names.astype("object"), "string")
    shown = F.min(F.struct(-F.col("readings"), F.col("name").alias("name"))).over(Window.partitionBy("station"))
    return (counted.withColumn("station", plain("name")).withColumn("shown", shown)
            .select("name", F.col("shown.name").alias("station_name"), "readings"))


def analysis_ready_hours(observations: DataFrame) -> DataFrame:
    """Hourly values per station and UTC hour, free of what distorts the plain hourly means.

    Spellings of a station are joined, rows stored again count once, both autumn
    02:00 hours stay apart, and the wind direction is a mean on the circle (NULL
    when the directions cancel out).  Rows without ``dt`` or a name are left out.
    The rows move once: copies of a row lie in one station hour.
    """
    measures = [f.name for f in CURATED_SCHEMA.fields if f.dataType.typeName() == "double"]
    named = observations.withColumns({c: null_nan(c) for c in measures}).filter("dt is not null and name is not null")
    shown = name_registry(observations).filter(F.col("station_name").rlike(f"[^{SPACES}]")).select("name", "station_name")
    hour = F.floor(F.col("dt") / 3600) * 3600
    rows = named.join(shown, "name").drop("name").withColumn("hour", hour).repartition("station_name", "hour").dropDuplicates()
    rad = F.radians("Wind_Deg")
    means = rows.groupBy("station_name", "hour").agg(
        F.count(F.lit(1)).alias("readings"), *(F.avg(c).alias(c) for c in ("Temperature", "Pressure", "Humidity", "Wind_speed")),
        F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c"), F.max("Wind_Gust").alias("Wind_Gust"), F.avg("Rain_1h").alias("Rain_1h"))
    direction = F.when(F.hypot("_s", "_c") >= 1e-9, F.pmod(F.degrees(F.atan2("_s", "_c")), F.lit(360.0)))
    local = to_local_time("hour")
    return means.select("station_name", epoch_to_utc("hour").alias("hour_utc"), local_date(local).alias("Date_LTC"),
                        local_hour(local).cast("int").alias("Hour_LTC"), "readings", "Temperature", "Pressure", "Humidity", "Wind_speed",
                        direction.alias("wind_dir"), "Wind_Gust", "Rain_1h")


def clean_station_list(points: DataFrame) -> DataFrame:
    """Every listed point with usable coordinates and the point to poll in its place.

    Coordinates that lie on the map only when exchanged are exchanged
    (``swapped``).  ``poll_point_id`` is the smallest id of the points within a
    chain of kilometre steps; NULL marks an entry that cannot be polled.
    """
    lat, lon = null_nan("lat"), null_nan("lon")
    swapped = ~in_map_extent(lon, lat) & in_map_extent(lat, lon)
    listed = points.select("point_id", F.when(swapped, lon).otherwise(lat).alias("lat"), F.when(swapped, lat).otherwise(lon).alias("lon"),
                           swapped.alias("swapped"))
    groups = merge_nearby(listed).select("point_id", F.col("group_id").alias("poll_point_id"))
    return listed.join(groups, "point_id", "left")


def nearby_hourly_means(points: DataFrame, observations: DataFrame, threshold_km: float = 1.0) -> DataFrame:
    """Hourly means over groups of nearly identical requested points.

    A reading belongs to the group of the listed points with exactly its
    requested coordinates and counts once, however often these are listed.
    Readings are summed per point and hour before they meet the groups, so a
    busy point costs one row an hour, and a group's points need no distinct count.
    """
    groups = merge_nearby(points, threshold_km).select("point_id", "group_id").join(points.select("point_id", "lat", "lon"), "point_id")
    places = groups.groupBy(F.col("lat").alias("lat_provided"), F.col("lon").alias("lon_provided")).agg(F.min("group_id").alias("group_id"))
    parts = [f(null_nan(c)).alias(f"{c}_{part}") for c in POINT_MEASURES for part, f in (("sum", F.sum), ("count", F.count))]
    by_point = (observations.filter("Date_LTC is not null and Hour_LTC is not null")
                .groupBy("lat_provided", "lon_provided", "Date_LTC", "Hour_LTC").agg(F.count(F.lit(1)).alias("readings"), *parts))
    means = [(F.sum(f"{c}_sum") / F.nullif(F.sum(f"{c}_count"), F.lit(0))).alias(c) for c in POINT_MEASURES]
    return (by_point.join(places, ["lat_provided", "lon_provided"]).groupBy("group_id", "Date_LTC", "Hour_LTC")
            .agg(F.count(F.lit(1)).alias("points"), F.sum("readings").alias("readings"), *means))


def _beside_neighbours(within_km: float, least: int):
    reach, degrees = chord_for_km(within_km), math.degrees(within_km / EARTH_RADIUS_KM) + 1e-9

    def beside(hour: pa.Table) -> pa.Table:
        """The rows of one hour that have enough neighbours, with their number and median temperature."""
        hour = hour.take(pc.sort_indices(hour["lat_api"]))
        lat, lon, temperature = (hour[c].to_numpy() for c in ("lat_api", "lon_api", "Temperature"))
        phi, lam = np.radians(lat), np.radians(lon)
        place = np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)
        count, median = np.zeros(len(lat), np.int64), np.zeros(len(lat))
        for start in range(0, len(lat), STATIONS_AT_ONCE):
            some = np.arange(start, min(start + STATIONS_AT_ONCE, len(lat)))
            low, high = np.searchsorted(lat, [lat[some[0]] - degrees, lat[some[-1]] + degrees])
            others = low + np.argsort(temperature[low:high])
            near = sum((axis[some, None] - axis[others]) ** 2 for axis in place) <= reach**2
            near &= others != some[:, None]
            count[some] = n = near.sum(axis=1)
            # Each station's neighbours stand in order of temperature.
            found, first, judged = temperature[others[np.nonzero(near)[1]]], np.cumsum(n) - n, n >= least
            n, first = n[judged], first[judged]
            median[some[judged]] = (found[first + (n - 1) // 2] + found[first + n // 2]) / 2
        judged = count >= least
        return (hour.select(["name", "Date_LTC", "Hour_LTC", "Temperature"]).filter(pa.array(judged))
                .append_column("neighbours", pa.array(count[judged])).append_column("neighbour_median", pa.array(median[judged])))

    return beside


def check_against_neighbours(hourly: DataFrame, within_km: float = 200.0, least: int = 3, most_difference: float = 8.0) -> DataFrame:
    """Hourly temperatures beside the median of the other stations around.

    ``hourly`` has one row per name and hour, and an hour's rows meet in one
    group.  There some stations at a time are compared with those of the latitudes
    around them, so that pairs of stations never become rows.  Rows with fewer
    than ``least`` neighbours, which is at least 1, are left out.
    """
    rows = hourly.filter(F.col("name").isNotNull() & F.col("Temperature").isNotNull() & valid_coordinates("lat_api", "lon_api"))
    return (rows.select("name", "Date_LTC", "Hour_LTC", "Temperature", "lat_api", "lon_api").groupBy("Date_LTC", "Hour_LTC")
            .applyInArrow(_beside_neighbours(within_km, max(least, 1)), "name string, Date_LTC date, Hour_LTC int, Temperature double, "
                                                                        "neighbours long, neighbour_median double")
            .withColumn("suspect", F.abs(F.col("Temperature") - F.col("neighbour_median")) > most_difference))
