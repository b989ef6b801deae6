"""Column lists and schemas of the stored tables and the dashboard views."""

from __future__ import annotations

from pyspark.sql import types as T

# The sixteen curated observation columns, in their stored order.
CURATED_COLUMNS = [
    "name", "dt", "Date_LTC", "Hour_LTC", "lat_provided", "lon_provided",
    "lat_api", "lon_api", "Temperature", "Pressure", "Humidity",
    "Wind_speed", "Wind_Deg", "Wind_Gust", "Rain_1h", "Weather_description",
]

CURATED_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dt", T.LongType()),
    T.StructField("Date_LTC", T.DateType()),
    T.StructField("Hour_LTC", T.IntegerType()),
    T.StructField("lat_provided", T.DoubleType()),
    T.StructField("lon_provided", T.DoubleType()),
    T.StructField("lat_api", T.DoubleType()),
    T.StructField("lon_api", T.DoubleType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Pressure", T.DoubleType()),
    T.StructField("Humidity", T.DoubleType()),
    T.StructField("Wind_speed", T.DoubleType()),
    T.StructField("Wind_Deg", T.DoubleType()),
    T.StructField("Wind_Gust", T.DoubleType()),
    T.StructField("Rain_1h", T.DoubleType()),
    T.StructField("Weather_description", T.StringType()),
])

# Measures averaged per station hour by the dashboard, in output order.
HOURLY_MEANS = [
    "Temperature", "Pressure", "Humidity", "Wind_speed", "Wind_Deg",
    "Rain_1h", "lat_api", "lon_api",
]

HOURLY_COLUMNS = ["name", "Date_LTC", "Hour_LTC", *HOURLY_MEANS, "Weather_description"]

HOURLY_SCHEMA = T.StructType(
    [T.StructField("name", T.StringType()),
     T.StructField("Date_LTC", T.DateType()),
     T.StructField("Hour_LTC", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in HOURLY_MEANS]
    + [T.StructField("Weather_description", T.StringType())]
)

# Series plotted per station, in chart order.
SERIES_VARIABLES = ["Temperature", "Pressure", "Humidity", "Rain_1h"]

STATION_POINTS_SCHEMA = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("added_on", T.DateType()),
])

RESPONSES_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("point_id", T.LongType()),
    T.StructField("lat_provided", T.DoubleType()),
    T.StructField("lon_provided", T.DoubleType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
])

# Rejection reasons of the response triage, in the order they are tested.
REJECT_REASONS = ["transport_error", "http_error", "bad_json", "no_condition"]

# Declared raw-layer types; discovered leaves not listed here are widened.
RAW_DECLARED_TYPES = {
    "coord_lon": T.DoubleType(), "coord_lat": T.DoubleType(),
    "main_temp": T.DoubleType(), "main_feels_like": T.DoubleType(),
    "main_pressure": T.DoubleType(), "main_humidity": T.DoubleType(),
    "wind_speed": T.DoubleType(), "wind_deg": T.DoubleType(),
    "wind_gust": T.DoubleType(), "rain_1h": T.DoubleType(),
    "clouds_all": T.DoubleType(), "dt": T.LongType(), "name": T.StringType(),
    "weather_description": T.StringType(),
}

# Raw columns that are always present, in this order, before discovered ones.
RAW_CORE_COLUMNS = [
    "coord_lon", "coord_lat", "main_temp", "main_pressure", "main_humidity",
    "wind_speed", "wind_deg", "wind_gust", "rain_1h", "dt", "name",
    "weather_description",
]
