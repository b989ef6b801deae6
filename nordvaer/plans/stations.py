"""Jobs about the identity and trustworthiness of stations, each with reference SQL where it can state the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nordvaer.operators import stations
from nordvaer.operators.hourly import hourly_means
from nordvaer.plans.dashboard import HOURLY_STATION_MEANS_SQL
from nordvaer.plans.sqlparts import nn
from nordvaer.session import run_dir
from nordvaer.sources.tables import read_observations, read_station_points


def station_name_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spelling of a station name with the one to show for it."""
    return stations.name_registry(read_observations(spark, tables_dir))


def analysis_ready_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly station values with replays, spellings, clock changes and wind directions put right."""
    return stations.analysis_ready_hours(read_observations(spark, tables_dir))


def station_list_cleanup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the station list; write the points to poll as a station file and the unusable entries beside it."""
    out = out_dir or run_dir(spark, "station_list_cleanup")
    stations.clean_station_list(read_station_points(spark, tables_dir)).write.parquet(f"{out}/points")
    cleaned = spark.read.parquet(f"{out}/points")
    (cleaned.filter("poll_point_id = point_id").select("point_id", "lat", "lon").coalesce(1)
     .write.option("header", True).csv(f"{out}/stations"))
    cleaned.filter("poll_point_id is null").write.parquet(f"{out}/unusable")
    return cleaned


def nearby_points_hourly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means of requested points that lie within a kilometre of each other."""
    return stations.nearby_hourly_means(read_station_points(spark, tables_dir), read_observations(spark, tables_dir))


def neighbour_temperature_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly temperatures more than 8 K off the median of the stations within 200 km are suspect."""
    return stations.check_against_neighbours(hourly_means(read_observations(spark, tables_dir)))


STATION_NAME_REGISTRY_SQL = r"""
WITH counted AS (
  SELECT name, count(*) AS readings,
    nfc_normalize(lower(trim(regexp_replace(name,
      '[\x{09}-\x{0D} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), ' '))) AS station
  FROM observations WHERE name IS NOT NULL GROUP BY name)
SELECT name, first_value(name) OVER (PARTITION BY station ORDER BY readings DESC, name) AS station_name, readings
FROM counted
"""

_MEASURES = ["lat_provided", "lon_provided", "lat_api", "lon_api", "Temperature", "Pressure", "Humidity",
             "Wind_speed", "Wind_Deg", "Wind_Gust", "Rain_1h"]

ANALYSIS_READY_HOURLY_SQL = f"""
WITH readings AS (
  SELECT DISTINCT station_name, dt, Date_LTC, Hour_LTC, Weather_description, {', '.join(f"{nn(c)} AS {c}" for c in _MEASURES)}
  FROM observations JOIN ({STATION_NAME_REGISTRY_SQL}) r USING (name)
  WHERE dt IS NOT NULL AND regexp_matches(station_name, '[^\\x{{09}}-\\x{{0D}} \\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}]')),
hours AS (
  SELECT station_name, to_timestamp(floor(dt / 3600) * 3600) AS hour_utc, count(*) AS readings, avg(Temperature) AS Temperature,
    avg(Pressure) AS Pressure, avg(Humidity) AS Humidity, avg(Wind_speed) AS Wind_speed, avg(sin(radians(Wind_Deg))) AS s,
    avg(cos(radians(Wind_Deg))) AS c, max(Wind_Gust) AS Wind_Gust, avg(Rain_1h) AS Rain_1h
  FROM readings GROUP BY ALL)
SELECT station_name, hour_utc, CAST(timezone('Europe/Oslo', hour_utc) AS DATE) AS Date_LTC,
  CAST(hour(timezone('Europe/Oslo', hour_utc)) AS INTEGER) AS Hour_LTC, readings, Temperature, Pressure, Humidity, Wind_speed,
  CASE WHEN sqrt(s * s + c * c) >= 1e-9 THEN ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS wind_dir, Wind_Gust, Rain_1h
FROM hours
"""

NEIGHBOUR_TEMPERATURE_CHECK_SQL = f"""
WITH h AS (
  SELECT name, Date_LTC, Hour_LTC, Temperature, radians(lat_api) AS lat, radians(lon_api) AS lon
  FROM ({HOURLY_STATION_MEANS_SQL}) m
  WHERE name IS NOT NULL AND Temperature IS NOT NULL AND lat_api IS NOT NULL AND lon_api IS NOT NULL),
near AS (
  SELECT a.name, a.Date_LTC, a.Hour_LTC, a.Temperature, count(*) AS neighbours, median(b.Temperature) AS neighbour_median
  FROM h a JOIN h b ON a.Date_LTC = b.Date_LTC AND a.Hour_LTC = b.Hour_LTC AND a.name <> b.name
  WHERE 2 * 6371.0 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
          + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 200
  GROUP BY ALL)
SELECT *, abs(Temperature - neighbour_median) > 8 AS suspect FROM near WHERE neighbours >= 3
"""
