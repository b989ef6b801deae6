"""Hourly station means: the aggregate every dashboard view is built on.

Groups are (name, local date, local hour).  Names are compared exactly, NULL
names form their own group, and both autumn 02:00 hours share one bucket
because grouping is on the local labels, not on a UTC window.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nordvaer.schemas import HOURLY_COLUMNS, HOURLY_MEANS


def null_nan(c) -> Column:
    """NaN as NULL, so a single NaN cannot turn a mean into NaN."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def hourly_means(df: DataFrame) -> DataFrame:
    """Mean of every measure and the smallest description per station hour.

    ``Wind_Deg`` is a plain arithmetic mean of degrees (350 and 10 give 180),
    not a circular mean; see :func:`nordvaer.operators.analytics.wind_vector_mean`.
    ``Weather_description`` is the smallest non-NULL text in code-point order.
    Rows with a NULL date or hour are left out.  The aggregate runs partial
    (map-side) then final, so a station holding most rows is pre-combined
    before the shuffle.
    """
    aggs = [F.avg(null_nan(c)).alias(c) for c in HOURLY_MEANS]
    aggs.append(F.min("Weather_description").alias("Weather_description"))
    return (df.filter(F.col("Date_LTC").isNotNull() & F.col("Hour_LTC").isNotNull())
              .groupBy("name", "Date_LTC", "Hour_LTC")
              .agg(*aggs)
              .select(*HOURLY_COLUMNS))


def _as_date(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return F.lit(d)


def filter_hour_range(df: DataFrame, start_date, start_hour: int,
                      end_date, end_hour: int) -> DataFrame:
    """Rows between two (local date, hour) bounds, both inclusive, date first.

    Written as AND/OR comparisons on the two columns so that Spark can derive
    ``Date_LTC`` bounds for partition pruning and Parquet filter pushdown.  A
    NULL date or hour never matches; a start after the end matches nothing.
    """
    sd, ed = _as_date(start_date), _as_date(end_date)
    date, hour = F.col("Date_LTC"), F.col("Hour_LTC")
    after_start = (date > sd) | ((date == sd) & (hour >= F.lit(int(start_hour))))
    before_end = (date < ed) | ((date == ed) & (hour <= F.lit(int(end_hour))))
    bounds = (date >= sd) & (date <= ed)
    return df.filter(bounds & after_start & before_end)


def order_hourly(hourly: DataFrame) -> DataFrame:
    """Name ascending with NULL names last, then date, then hour."""
    return hourly.orderBy(F.asc_nulls_last("name"), F.asc("Date_LTC"), F.asc("Hour_LTC"))


def hourly_range(observations: DataFrame, start_date, start_hour: int,
                 end_date, end_hour: int) -> DataFrame:
    """The dashboard's main table for one range, unordered."""
    return hourly_means(filter_hour_range(observations, start_date, start_hour,
                                          end_date, end_hour))
