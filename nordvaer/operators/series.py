"""Per-station time-series operators over the hourly table.

The hourly table has one row per (name, local date, hour), so a station's
series holds at most one row per local hour of the history: a window
partitioned by name is bounded by the calendar, however many raw readings a
busy station sends.  Time steps are local wall-clock hours (see
:func:`nordvaer.functions.timeutil.hour_index`): the hour before 03:00 on the
spring clock change is the absent 02:00, so its lookup finds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordvaer.functions.timeutil import hour_index, hour_timestamp

IDX = "_idx"


def named_hours(hourly: DataFrame) -> DataFrame:
    """Hourly rows with a name, plus their wall-clock hour index."""
    return (hourly.filter(F.col("name").isNotNull())
                  .withColumn(IDX, hour_index("Date_LTC", "Hour_LTC")))


def _by_name() -> Window:
    return Window.partitionBy("name").orderBy(IDX)


def value_change(hourly: DataFrame, column: str, hours: int, alias: str) -> DataFrame:
    """``column`` minus its value ``hours`` wall-clock hours earlier for the same name.

    NULL when that hour has no row or either value is NULL.  A range frame of
    exactly one offset finds the row ``hours`` back without assuming the
    series has no holes.
    """
    w = _by_name().rangeBetween(-hours, -hours)
    back = F.first(F.col(column)).over(w)
    return (named_hours(hourly)
            .withColumn(alias, F.col(column) - back)
            .select("name", "Date_LTC", "Hour_LTC", column, alias))


def trailing_mean(hourly: DataFrame, column: str, hours: int, alias: str,
                  count_alias: str) -> DataFrame:
    """Mean of ``column`` over the same name's rows in the last ``hours`` hours.

    The window is ``(t - hours, t]`` on the wall-clock hour index; missing
    hours are not filled, so the count tells how many values were used.
    """
    w = _by_name().rangeBetween(-(hours - 1), 0)
    return (named_hours(hourly)
            .withColumn(count_alias, F.count(F.col(column)).over(w))
            .withColumn(alias, F.avg(F.col(column)).over(w))
            .select("name", "Date_LTC", "Hour_LTC", alias, count_alias))


def rain_events(hourly: DataFrame) -> DataFrame:
    """Runs of consecutive rainy hours (``Rain_1h > 0``) per name.

    Gaps and islands: among a name's rainy hours, ``index - row_number`` is
    constant exactly along a run of consecutive hours.
    """
    rainy = named_hours(hourly).filter(F.col("Rain_1h") > 0)
    island = F.col(IDX) - F.row_number().over(_by_name())
    return (rainy.withColumn("_island", island)
                 .groupBy("name", "_island")
                 .agg(F.min(F.struct(IDX, "Date_LTC", "Hour_LTC")).alias("_first"),
                      F.count(F.lit(1)).alias("hours"),
                      F.sum("Rain_1h").alias("total_rain"),
                      F.max("Rain_1h").alias("peak_rain"))
                 .select("name",
                         hour_timestamp("_first.Date_LTC", "_first.Hour_LTC").alias("start"),
                         "hours", "total_rain", "peak_rain"))


def condition_transitions(hourly: DataFrame) -> DataFrame:
    """How often one hour's condition is followed by another's in the next hour.

    Each name's row is paired with its row exactly one wall-clock hour later;
    counts are summed over all names.  The final aggregate is keyed by the
    pair of descriptions, and partial aggregation combines each task's pairs
    before the shuffle.
    """
    w = _by_name().rangeBetween(1, 1)
    nxt = F.first(F.col("Weather_description")).over(w)
    pairs = (named_hours(hourly)
             .withColumn("to_condition", nxt)
             .filter(F.col("Weather_description").isNotNull() & F.col("to_condition").isNotNull()))
    return (pairs.groupBy(F.col("Weather_description").alias("from_condition"), "to_condition")
                 .agg(F.count(F.lit(1)).alias("transitions")))


def missing_hour_gaps(obs: DataFrame, min_hours: int = 3) -> DataFrame:
    """Runs of at least ``min_hours`` UTC hours with no reading, inside a name's span.

    Hour slots are ``floor(dt / 3600)`` in UTC, so clock changes make no gaps.
    The distinct slots of a name are bounded by the hours of the history; the
    next reported slot comes from ``lead`` over them.
    """
    slots = (obs.filter(F.col("name").isNotNull() & F.col("dt").isNotNull())
                .select("name", F.floor(F.col("dt") / 3600).alias("_slot"))
                .distinct())
    w = Window.partitionBy("name").orderBy("_slot")
    gaps = (slots.withColumn("_next", F.lead("_slot").over(w))
                 .withColumn("gap_hours", (F.col("_next") - F.col("_slot") - 1).cast("long"))
                 .filter(F.col("gap_hours") >= min_hours))
    return gaps.select("name",
                       F.timestamp_seconds((F.col("_slot") + 1) * 3600).alias("gap_start"),
                       "gap_hours")
