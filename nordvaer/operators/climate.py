"""Per-station climate summaries over the curated observations.

All of these are single aggregations keyed by the station name and a time
bucket.  Spark runs them as a partial (map-side) aggregate followed by a
final one, so a station holding a large share of the rows is pre-combined in
every task before anything is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.functions.timeutil import hours_in_local_day
from nordvaer.operators.hourly import null_nan

# Warm-day threshold in kelvin (25 degrees Celsius); the provider's unit is kept.
WARM_DAY_KELVIN = 298.15


def _named(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.col("name").isNotNull()
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def daily_station_summary(obs: DataFrame) -> DataFrame:
    """Per name and local date: readings, temperature extremes and mean, top gust, rain.

    ``rain_total`` sums the hourly means of the date's rain readings, so
    repeated readings in one hour count once; it is NULL when the date has no
    rain reading.  The hourly rain means are folded into the daily row by a
    second aggregate over the (name, date, hour) partials; the first aggregate
    already has one row per station hour, which bounds the second.
    """
    t, g, r = null_nan("Temperature"), null_nan("Wind_Gust"), null_nan("Rain_1h")
    per_hour = (_named(obs, "Date_LTC")
                .groupBy("name", "Date_LTC", "Hour_LTC")
                .agg(F.count(F.lit(1)).alias("n"),
                     F.min(t).alias("tmin"), F.max(t).alias("tmax"),
                     F.sum(t).alias("tsum"), F.count(t).alias("tcnt"),
                     F.max(g).alias("gmax"), F.avg(r).alias("rain")))
    return (per_hour.groupBy("name", "Date_LTC")
                    .agg(F.sum("n").alias("readings"),
                         F.min("tmin").alias("min_temperature"),
                         F.max("tmax").alias("max_temperature"),
                         F.try_divide(F.sum("tsum"), F.sum("tcnt")).alias("mean_temperature"),
                         F.max("gmax").alias("max_gust"),
                         F.sum("rain").alias("rain_total")))


def station_uptime(obs: DataFrame, zone: str = "Europe/Oslo") -> DataFrame:
    """Share of the local date's hour labels in which a name reported at least once.

    The spring clock change leaves 23 labels; the repeated autumn hour is one
    label, so that day still has 24.
    """
    hours = (_named(obs, "Date_LTC", "Hour_LTC")
             .select("name", "Date_LTC", "Hour_LTC").distinct())
    return (hours.groupBy("name", "Date_LTC")
                 .agg(F.count(F.lit(1)).alias("hours_reporting"))
                 .withColumn("hours_possible", hours_in_local_day("Date_LTC", zone))
                 .withColumn("uptime", F.col("hours_reporting") / F.col("hours_possible")))


def diurnal_profile(obs: DataFrame) -> DataFrame:
    """Mean temperature and wind speed per name and local hour of day."""
    return (_named(obs, "Hour_LTC")
            .groupBy("name", "Hour_LTC")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(null_nan("Temperature")).alias("mean_temperature"),
                 F.avg(null_nan("Wind_speed")).alias("mean_wind")))


def monthly_climatology(obs: DataFrame) -> DataFrame:
    """Monthly summary per name; ``month`` is the first day of the local month."""
    t = null_nan("Temperature")
    return (_named(obs, "Date_LTC")
            .groupBy("name", F.trunc("Date_LTC", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(t).alias("mean_temperature"),
                 F.min(t).alias("min_temperature"),
                 F.max(t).alias("max_temperature"),
                 F.avg(null_nan("Pressure")).alias("mean_pressure"),
                 F.avg(null_nan("Humidity")).alias("mean_humidity"),
                 F.count(F.when(F.col("Rain_1h") > 0, 1)).alias("rain_readings")))


def condition_frequency(obs: DataFrame) -> DataFrame:
    """Readings and share of each exact description per name.

    The per-name total is a second aggregate over the (name, description)
    counts, joined back on name; both sides are already small per name.
    """
    counts = (_named(obs, "Weather_description")
              .groupBy("name", "Weather_description")
              .agg(F.count(F.lit(1)).alias("readings")))
    totals = counts.groupBy("name").agg(F.sum("readings").alias("_total"))
    return (counts.join(totals, "name")
                  .select("name", "Weather_description", "readings",
                          (F.col("readings") / F.col("_total")).alias("share")))


def wind_vector_mean(obs: DataFrame) -> DataFrame:
    """Circular mean wind direction and its steadiness per station hour.

    ``steadiness`` is the length of the mean unit vector (1 for a constant
    direction, near 0 for opposed ones); the direction is NULL below 1e-9.
    """
    rad = F.radians(null_nan("Wind_Deg"))
    means = (obs.filter(F.col("Date_LTC").isNotNull() & F.col("Hour_LTC").isNotNull())
                .groupBy("name", "Date_LTC", "Hour_LTC")
                .agg(F.avg(F.sin(rad)).alias("_s"), F.avg(F.cos(rad)).alias("_c")))
    steady = F.sqrt(F.col("_s") * F.col("_s") + F.col("_c") * F.col("_c"))
    direction = F.pmod(F.degrees(F.atan2(F.col("_s"), F.col("_c"))), F.lit(360.0))
    return (means.withColumn("steadiness", steady)
                 .withColumn("wind_dir", F.when(F.col("steadiness") >= 1e-9, direction))
                 .select("name", "Date_LTC", "Hour_LTC", "wind_dir", "steadiness"))


def temperature_outliers(obs: DataFrame, z_limit: float = 4.0) -> DataFrame:
    """Readings more than ``z_limit`` population standard deviations from the name's mean.

    The per-name mean and deviation come from one partial-then-final
    aggregate; the rows are then joined back to them on name.  AQE plans the
    join as a broadcast when the statistics are small at run time and splits
    the partition of a name holding a large share of the rows otherwise.
    """
    rows = _named(obs).withColumn("Temperature", null_nan("Temperature")) \
                      .filter(F.col("Temperature").isNotNull())
    stats = rows.groupBy("name").agg(F.avg("Temperature").alias("_mu"),
                                     F.stddev_pop("Temperature").alias("_sigma"))
    z = (F.col("Temperature") - F.col("_mu")) / F.col("_sigma")
    return (rows.select("name", "dt", "Temperature")
                .join(stats.filter(F.col("_sigma") > 0), "name")
                .withColumn("z", z)
                .filter(F.abs(F.col("Temperature") - F.col("_mu")) > F.lit(z_limit) * F.col("_sigma"))
                .select("name", "dt", "Temperature", "z"))


def top_windy_stations(obs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` windiest names of each local date by mean wind speed, ties kept.

    ``rank`` counts the names with a strictly higher mean, plus one.  The
    window runs over the per-(date, name) means, one row per name and date.
    """
    means = (_named(obs, "Date_LTC")
             .withColumn("_w", null_nan("Wind_speed"))
             .filter(F.col("_w").isNotNull())
             .groupBy("Date_LTC", "name").agg(F.avg("_w").alias("mean_wind")))
    w = Window.partitionBy("Date_LTC").orderBy(F.desc("mean_wind"))
    return (means.withColumn("rank", F.rank().over(w).cast("int"))
                 .filter(F.col("rank") <= k)
                 .select("Date_LTC", "name", "rank", "mean_wind"))


def warm_spells(obs: DataFrame, threshold: float = WARM_DAY_KELVIN, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive warm local dates per name.

    A date is warm when its largest temperature reaches ``threshold``.  Runs
    are found by the gaps-and-islands rule: within a name, consecutive dates
    keep ``date - row_number`` constant.  The window holds one row per warm
    day of one name, so its size is bounded by the calendar.
    """
    t = null_nan("Temperature")
    warm = (_named(obs, "Date_LTC")
            .filter(t.isNotNull())
            .groupBy("name", "Date_LTC").agg(F.max(t).alias("_tmax"))
            .filter(F.col("_tmax") >= threshold))
    w = Window.partitionBy("name").orderBy("Date_LTC")
    island = F.unix_date("Date_LTC") - F.row_number().over(w)
    return (warm.withColumn("_island", island)
                .groupBy("name", "_island")
                .agg(F.min("Date_LTC").alias("start_date"),
                     F.max("Date_LTC").alias("end_date"),
                     F.count(F.lit(1)).cast("int").alias("days"))
                .filter(F.col("days") >= min_days)
                .select("name", "start_date", "end_date", "days"))


# The autumn clock change of 2025 in Europe/Oslo: local 02:00 occurs twice.
AUTUMN_CHANGE_DATE = _dt.date(2025, 10, 26)
AUTUMN_SUMMER_HOUR = (1761436800, 1761440400)  # first 02:00 (summer time), epoch seconds
AUTUMN_WINTER_HOUR = (1761440400, 1761444000)  # second 02:00 (winter time), epoch seconds


def autumn_merged_hours(obs: DataFrame, date=AUTUMN_CHANGE_DATE, hour: int = 2,
                        first=AUTUMN_SUMMER_HOUR, second=AUTUMN_WINTER_HOUR) -> DataFrame:
    """Names whose repeated local hour holds readings from both of its UTC hours."""
    dt = F.col("dt")
    rows = _named(obs).filter((F.col("Date_LTC") == F.lit(date)) & (F.col("Hour_LTC") == hour))
    return (rows.groupBy("name")
                .agg(F.count(F.when((dt >= first[0]) & (dt < first[1]), 1)).alias("summer_rows"),
                     F.count(F.when((dt >= second[0]) & (dt < second[1]), 1)).alias("winter_rows"),
                     F.avg(null_nan("Temperature")).alias("mean_temperature"))
                .filter((F.col("summer_rows") > 0) & (F.col("winter_rows") > 0)))


def retention_window(obs: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows of the last ``days`` local dates up to and including ``as_of``.

    A plain range on the partition column, so a table partitioned by
    ``Date_LTC`` reads only those dates.
    """
    end = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(str(as_of))
    start = end - _dt.timedelta(days=days - 1)
    return obs.filter(F.col("Date_LTC").between(F.lit(start), F.lit(end)))
