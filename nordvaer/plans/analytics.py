"""Station analytics jobs over the curated observations, the raw layer and the station list.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; the reference
SQL beside each one states the same result for DuckDB, with the tables
registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.operators import climate, quality, series, spatial
from nordvaer.operators.hourly import hourly_means
from nordvaer.plans.sqlparts import ALL_HOURS_WHERE, hourly_select, nn
from nordvaer.schemas import CURATED_COLUMNS
from nordvaer.sources.tables import read_observations, read_raw_table, read_station_points

# The day the retention window ends on unless another is given.
RETENTION_AS_OF = "2025-07-27"
RETENTION_DAYS = 30


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_observations(spark, tables_dir)


def _hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hourly_means(_obs(spark, tables_dir))


# ---------------------------------------------------------------------------
# Daily, monthly and hour-of-day summaries.

def daily_station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name and local date: readings, temperature range and mean, top gust, rain total."""
    return climate.daily_station_summary(_obs(spark, tables_dir))


def station_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each local day's hours in which a name reported."""
    return climate.station_uptime(_obs(spark, tables_dir))


def diurnal_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature and wind per name and local hour of day."""
    return climate.diurnal_profile(_obs(spark, tables_dir))


def monthly_climatology(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly climate summary per name."""
    return climate.monthly_climatology(_obs(spark, tables_dir))


def condition_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings and share of each description per name."""
    return climate.condition_frequency(_obs(spark, tables_dir))


def wind_vector_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Circular mean wind direction per station hour."""
    return climate.wind_vector_mean(_obs(spark, tables_dir))


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings more than four standard deviations from their name's mean."""
    return climate.temperature_outliers(_obs(spark, tables_dir))


def top_windy_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five windiest names of each local date, ties kept."""
    return climate.top_windy_stations(_obs(spark, tables_dir)).orderBy("Date_LTC", "rank", "name")


def warm_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more consecutive warm local dates per name."""
    return climate.warm_spells(_obs(spark, tables_dir))


def autumn_merged_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names whose repeated autumn 02:00 bucket holds readings of both UTC hours."""
    return climate.autumn_merged_hours(_obs(spark, tables_dir))


def retention_window(spark: SparkSession, tables_dir: str, as_of=RETENTION_AS_OF) -> DataFrame:
    """Observations of the last 30 local dates up to ``as_of``."""
    return climate.retention_window(_obs(spark, tables_dir), as_of, RETENTION_DAYS)


# ---------------------------------------------------------------------------
# Hourly series.

def hourly_temperature_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour-over-hour change of each name's hourly mean temperature."""
    return series.value_change(_hourly(spark, tables_dir), "Temperature", 1, "delta")


def pressure_tendency_3h(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-hour pressure tendency per name and hour."""
    return series.value_change(_hourly(spark, tables_dir), "Pressure", 3, "tendency")


def rolling_24h_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing 24-hour mean of each name's hourly mean temperature."""
    return series.trailing_mean(_hourly(spark, tables_dir), "Temperature", 24,
                                "temp_24h", "hours_used")


def rain_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of consecutive rainy hours per name."""
    return series.rain_events(_hourly(spark, tables_dir))


def condition_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of hourly condition changes to the next hour's condition."""
    return series.condition_transitions(_hourly(spark, tables_dir))


def missing_hour_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of three or more silent UTC hours inside each name's span."""
    return series.missing_hour_gaps(_obs(spark, tables_dir))


# ---------------------------------------------------------------------------
# Station identities, places and quality.

def provider_snap_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from each requested point to the point the provider reports."""
    return spatial.snap_offsets(_obs(spark, tables_dir))


def points_sharing_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names returned for more than one requested point."""
    return spatial.names_over_points(_obs(spark, tables_dir))


def name_changes_per_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested points returned under more than one name."""
    return spatial.points_over_names(_obs(spark, tables_dir))


def grid_cell_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean temperature and station count per one-degree cell."""
    return spatial.grid_cells(_obs(spark, tables_dir))


def nearest_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed point's nearest other listed point."""
    return spatial.nearest_points(read_station_points(spark, tables_dir))


def merge_nearby_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of listed points chained by links of at most 1 km."""
    return spatial.merge_nearby(read_station_points(spark, tables_dir), 1.0)


def coordinate_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed points with missing, impossible, off-map or repeated coordinates."""
    return quality.coordinate_issues(read_station_points(spark, tables_dir))


def duplicate_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated rows stored more than once, with their number of copies."""
    return quality.duplicate_rows(_obs(spark, tables_dir), CURATED_COLUMNS)


def data_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness and cardinality of every curated column."""
    return quality.column_profile(_obs(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw fields each ingest day carried."""
    return quality.fields_per_day(read_raw_table(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_T = nn("Temperature")
_HOURLY_NAMED = f"SELECT * FROM ({hourly_select(ALL_HOURS_WHERE)}) h WHERE name IS NOT NULL"
_IDX = "(date_diff('day', DATE '1970-01-01', Date_LTC) * 24 + Hour_LTC)"

DAILY_STATION_SUMMARY_SQL = f"""
WITH h AS (
  SELECT name, Date_LTC, Hour_LTC, count(*) AS n, min({_T}) AS tmin, max({_T}) AS tmax,
         sum({_T}) AS tsum, count({_T}) AS tcnt, max({nn('Wind_Gust')}) AS gmax,
         avg({nn('Rain_1h')}) AS rain
  FROM observations WHERE name IS NOT NULL AND Date_LTC IS NOT NULL
  GROUP BY name, Date_LTC, Hour_LTC)
SELECT name, Date_LTC, sum(n) AS readings, min(tmin) AS min_temperature,
       max(tmax) AS max_temperature, sum(tsum) / nullif(sum(tcnt), 0) AS mean_temperature,
       max(gmax) AS max_gust, sum(rain) AS rain_total
FROM h GROUP BY name, Date_LTC
"""

STATION_UPTIME_SQL = """
WITH d AS (SELECT name, Date_LTC, count(DISTINCT Hour_LTC) AS hours_reporting
           FROM observations
           WHERE name IS NOT NULL AND Date_LTC IS NOT NULL AND Hour_LTC IS NOT NULL
           GROUP BY name, Date_LTC)
SELECT name, Date_LTC, hours_reporting,
       CAST(CASE WHEN Date_LTC = DATE '2025-03-30' THEN 23 ELSE 24 END AS INTEGER) AS hours_possible,
       hours_reporting / CASE WHEN Date_LTC = DATE '2025-03-30' THEN 23 ELSE 24 END AS uptime
FROM d
"""

DIURNAL_PROFILE_SQL = f"""
SELECT name, Hour_LTC, count(*) AS readings, avg({_T}) AS mean_temperature,
       avg({nn('Wind_speed')}) AS mean_wind
FROM observations WHERE name IS NOT NULL AND Hour_LTC IS NOT NULL
GROUP BY name, Hour_LTC
"""

MONTHLY_CLIMATOLOGY_SQL = f"""
SELECT name, CAST(date_trunc('month', Date_LTC) AS DATE) AS month, count(*) AS readings,
       avg({_T}) AS mean_temperature, min({_T}) AS min_temperature, max({_T}) AS max_temperature,
       avg({nn('Pressure')}) AS mean_pressure, avg({nn('Humidity')}) AS mean_humidity,
       count(*) FILTER (WHERE Rain_1h > 0) AS rain_readings
FROM observations WHERE name IS NOT NULL AND Date_LTC IS NOT NULL
GROUP BY 1, 2
"""

CONDITION_FREQUENCY_SQL = """
SELECT name, Weather_description, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY name) AS share
FROM observations WHERE name IS NOT NULL AND Weather_description IS NOT NULL
GROUP BY name, Weather_description
"""

WIND_VECTOR_MEAN_SQL = f"""
WITH g AS (
  SELECT name, Date_LTC, Hour_LTC, avg(sin(radians({nn('Wind_Deg')}))) AS s,
         avg(cos(radians({nn('Wind_Deg')}))) AS c
  FROM observations WHERE Date_LTC IS NOT NULL AND Hour_LTC IS NOT NULL
  GROUP BY name, Date_LTC, Hour_LTC)
SELECT name, Date_LTC, Hour_LTC,
       CASE WHEN sqrt(s * s + c * c) >= 1e-9
            THEN ((degrees(atan2(s, c)) % 360) + 360) % 360 END AS wind_dir,
       sqrt(s * s + c * c) AS steadiness
FROM g
"""

TEMPERATURE_OUTLIERS_SQL = f"""
WITH r AS (SELECT name, dt, {_T} AS Temperature FROM observations WHERE name IS NOT NULL),
r2 AS (SELECT * FROM r WHERE Temperature IS NOT NULL),
s AS (SELECT name, avg(Temperature) AS mu, stddev_pop(Temperature) AS sigma FROM r2 GROUP BY name)
SELECT r2.name, r2.dt, r2.Temperature, (r2.Temperature - s.mu) / s.sigma AS z
FROM r2 JOIN s ON r2.name = s.name
WHERE s.sigma > 0 AND abs(r2.Temperature - s.mu) > 4 * s.sigma
"""

TOP_WINDY_STATIONS_DAILY_SQL = f"""
WITH m AS (SELECT Date_LTC, name, avg({nn('Wind_speed')}) AS mean_wind
           FROM observations
           WHERE name IS NOT NULL AND Date_LTC IS NOT NULL AND {nn('Wind_speed')} IS NOT NULL
           GROUP BY Date_LTC, name),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY Date_LTC ORDER BY mean_wind DESC) AS INTEGER) AS rank FROM m)
SELECT Date_LTC, name, rank, mean_wind FROM r WHERE rank <= 5
"""

WARM_SPELLS_SQL = f"""
WITH d AS (SELECT name, Date_LTC FROM observations
           WHERE name IS NOT NULL AND Date_LTC IS NOT NULL AND {_T} IS NOT NULL
           GROUP BY name, Date_LTC HAVING max({_T}) >= 298.15),
i AS (SELECT name, Date_LTC,
             date_diff('day', DATE '1970-01-01', Date_LTC)
               - row_number() OVER (PARTITION BY name ORDER BY Date_LTC) AS island FROM d)
SELECT name, min(Date_LTC) AS start_date, max(Date_LTC) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM i GROUP BY name, island HAVING count(*) >= 3
"""

AUTUMN_MERGED_HOURS_SQL = f"""
SELECT name,
       count(*) FILTER (WHERE dt >= 1761436800 AND dt < 1761440400) AS summer_rows,
       count(*) FILTER (WHERE dt >= 1761440400 AND dt < 1761444000) AS winter_rows,
       avg({_T}) AS mean_temperature
FROM observations
WHERE name IS NOT NULL AND Date_LTC = DATE '2025-10-26' AND Hour_LTC = 2
GROUP BY name
HAVING summer_rows > 0 AND winter_rows > 0
"""

RETENTION_WINDOW_SQL = f"""
SELECT * FROM observations
WHERE Date_LTC BETWEEN DATE '{RETENTION_AS_OF}' - INTERVAL {RETENTION_DAYS - 1} DAY
                   AND DATE '{RETENTION_AS_OF}'
"""

HOURLY_TEMPERATURE_CHANGE_SQL = f"""
WITH h AS (SELECT *, {_IDX} AS idx FROM ({_HOURLY_NAMED}) x)
SELECT a.name, a.Date_LTC, a.Hour_LTC, a.Temperature, a.Temperature - b.Temperature AS delta
FROM h a LEFT JOIN h b ON a.name = b.name AND b.idx = a.idx - 1
"""

PRESSURE_TENDENCY_3H_SQL = f"""
WITH h AS (SELECT *, {_IDX} AS idx FROM ({_HOURLY_NAMED}) x)
SELECT a.name, a.Date_LTC, a.Hour_LTC, a.Pressure, a.Pressure - b.Pressure AS tendency
FROM h a LEFT JOIN h b ON a.name = b.name AND b.idx = a.idx - 3
"""

ROLLING_24H_TEMPERATURE_SQL = f"""
WITH h AS (SELECT *, {_IDX} AS idx FROM ({_HOURLY_NAMED}) x)
SELECT a.name, a.Date_LTC, a.Hour_LTC, avg(b.Temperature) AS temp_24h,
       count(b.Temperature) AS hours_used
FROM h a JOIN h b ON a.name = b.name AND b.idx BETWEEN a.idx - 23 AND a.idx
GROUP BY a.name, a.Date_LTC, a.Hour_LTC
"""

RAIN_EVENTS_SQL = f"""
WITH h AS (SELECT *, {_IDX} AS idx FROM ({_HOURLY_NAMED}) x WHERE Rain_1h > 0),
i AS (SELECT *, idx - row_number() OVER (PARTITION BY name ORDER BY idx) AS island FROM h)
SELECT name, CAST(arg_min(Date_LTC, idx) AS TIMESTAMP) + to_hours(CAST(arg_min(Hour_LTC, idx) AS BIGINT)) AS start,
       count(*) AS hours, sum(Rain_1h) AS total_rain, max(Rain_1h) AS peak_rain
FROM i GROUP BY name, island
"""

CONDITION_TRANSITIONS_SQL = f"""
WITH h AS (SELECT *, {_IDX} AS idx FROM ({_HOURLY_NAMED}) x WHERE Weather_description IS NOT NULL)
SELECT a.Weather_description AS from_condition, b.Weather_description AS to_condition,
       count(*) AS transitions
FROM h a JOIN h b ON a.name = b.name AND b.idx = a.idx + 1
GROUP BY 1, 2
"""

MISSING_HOUR_GAPS_SQL = """
WITH s AS (SELECT DISTINCT name, CAST(floor(dt / 3600) AS BIGINT) AS slot
           FROM observations WHERE name IS NOT NULL AND dt IS NOT NULL),
n AS (SELECT name, slot, lead(slot) OVER (PARTITION BY name ORDER BY slot) AS nxt FROM s)
SELECT name, to_timestamp((slot + 1) * 3600) AS gap_start, nxt - slot - 1 AS gap_hours
FROM n WHERE nxt - slot - 1 >= 3
"""

_HAV = """2 * 6371.0 * asin(least(1.0, sqrt(
    pow(sin((radians({la2}) - radians({la1})) / 2), 2)
    + cos(radians({la1})) * cos(radians({la2})) * pow(sin((radians({lo2}) - radians({lo1})) / 2), 2))))"""

PROVIDER_SNAP_OFFSET_SQL = f"""
WITH r AS (SELECT *, {_HAV.format(la1='lat_provided', lo1='lon_provided', la2='lat_api', lo2='lon_api')} AS off
           FROM observations
           WHERE lat_provided IS NOT NULL AND lon_provided IS NOT NULL
             AND lat_api IS NOT NULL AND lon_api IS NOT NULL)
SELECT lat_provided, lon_provided, count(*) AS readings, avg(off) AS mean_offset_km,
       max(off) AS max_offset_km, count(DISTINCT (lat_api, lon_api)) AS api_points
FROM r GROUP BY lat_provided, lon_provided
"""

POINTS_SHARING_NAMES_SQL = """
SELECT name, count(DISTINCT (lat_provided, lon_provided)) AS points, count(*) AS readings
FROM observations
WHERE name IS NOT NULL AND lat_provided IS NOT NULL AND lon_provided IS NOT NULL
GROUP BY name HAVING count(DISTINCT (lat_provided, lon_provided)) >= 2
"""

NAME_CHANGES_PER_POINT_SQL = """
SELECT lat_provided, lon_provided, count(DISTINCT name) AS names,
       list_sort(list(DISTINCT name)) AS name_list
FROM observations
WHERE name IS NOT NULL AND lat_provided IS NOT NULL AND lon_provided IS NOT NULL
GROUP BY lat_provided, lon_provided HAVING count(DISTINCT name) >= 2
"""

GRID_CELL_MEANS_SQL = f"""
SELECT CAST(floor(lat_api) AS INTEGER) AS cell_lat, CAST(floor(lon_api) AS INTEGER) AS cell_lon,
       Date_LTC, Hour_LTC, count(*) AS readings, avg({_T}) AS mean_temperature,
       count(DISTINCT name) AS stations
FROM observations
WHERE lat_api IS NOT NULL AND lon_api IS NOT NULL AND Date_LTC IS NOT NULL AND Hour_LTC IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

_VALID_POINTS = """SELECT * FROM station_points
  WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
    AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"""

NEAREST_STATION_SQL = f"""
WITH v AS ({_VALID_POINTS}),
p AS (SELECT a.point_id, b.point_id AS neighbour_id,
             {_HAV.format(la1='a.lat', lo1='a.lon', la2='b.lat', lo2='b.lon')} AS distance_km
      FROM v a JOIN v b ON NOT (a.lat = b.lat AND a.lon = b.lon))
SELECT point_id, arg_min(neighbour_id, (distance_km, neighbour_id)) AS neighbour_id,
       min(distance_km) AS distance_km
FROM p GROUP BY point_id
"""

COORDINATE_VALIDATION_SQL = """
WITH f AS (
  SELECT point_id,
         (lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon)) AS missing,
         lat, lon FROM station_points),
g AS (SELECT *, NOT missing AND NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) AS oor FROM f)
SELECT point_id, 'missing_coordinate' AS issue FROM g WHERE missing
UNION ALL SELECT point_id, 'out_of_range' FROM g WHERE oor
UNION ALL SELECT point_id, 'outside_extent' FROM g
  WHERE NOT missing AND NOT oor AND NOT (lon BETWEEN 4 AND 32 AND lat BETWEEN 57 AND 72)
UNION ALL SELECT a.point_id, 'duplicate_point' FROM station_points a
  WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL AND EXISTS (
    SELECT 1 FROM station_points b
    WHERE b.point_id < a.point_id AND b.lat = a.lat AND b.lon = a.lon)
"""

DUPLICATE_OBSERVATIONS_SQL = (
    f"SELECT {', '.join(CURATED_COLUMNS)}, count(*) AS copies FROM observations\n"
    f"GROUP BY ALL HAVING count(*) >= 2"
)

_PROFILE_PARTS = []
for _c, _is_double in [(c, c not in ("name", "dt", "Date_LTC", "Hour_LTC", "Weather_description"))
                       for c in CURATED_COLUMNS]:
    _nan = f"count(*) FILTER (WHERE isnan({_c}))" if _is_double else "0"
    _PROFILE_PARTS.append(
        f"SELECT '{_c}' AS \"column\", count(*) - count({_c}) AS nulls, count({_c}) AS non_null, "
        f"CAST({_nan} AS BIGINT) AS nans, count(DISTINCT {_c}) AS distinct_values FROM observations")
DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_PROFILE_PARTS)

SCHEMA_DRIFT_REPORT_SQL = """
WITH c AS (SELECT ingest_date,
                  coalesce('v' || CAST(COLUMNS(* EXCLUDE ingest_date) AS VARCHAR), 'n')
           FROM raw_readings)
SELECT ingest_date, "column", count(*) AS rows, count(*) FILTER (WHERE v <> 'n') AS non_null
FROM (UNPIVOT c ON COLUMNS(* EXCLUDE ingest_date) INTO NAME "column" VALUE v) u
GROUP BY 1, 2
"""
