"""Keep the last local days in the live observations table and the older ones in an archive.

Both are managed catalog tables partitioned by ``Date_LTC``.  The dashboard
reads them as one, so that its range may reach back into the archive.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordvaer.operators.hourly import hourly_range, order_hourly
from nordvaer.plans.maintenance import archive_closed_days

RETENTION_DAYS = 30


def first_live_date(as_of, days: int = RETENTION_DAYS) -> _dt.date:
    """The earliest of the last ``days`` local dates up to and including ``as_of``."""
    return _dt.date.fromisoformat(str(as_of)) - _dt.timedelta(days=days - 1)


def roll_over(spark: SparkSession, live: str, archive: str, as_of, days: int = RETENTION_DAYS) -> DataFrame:
    """Move the dates before the last ``days`` from ``live`` to ``archive``, each verified before it leaves.

    Rows without a date and those after ``as_of`` stay live.  A late row for an
    archived date joins that date's archived rows at the next run.  Returns what
    :func:`nordvaer.plans.maintenance.archive_closed_days` reports.
    """
    return archive_closed_days(spark, live, archive, first_live_date(as_of, days), "Date_LTC")


def hourly_range_with_archive(spark: SparkSession, live: str, archive: str, rng, as_of, days: int = RETENTION_DAYS) -> DataFrame:
    """Hourly means of a dashboard range over both tables, and ``stored_in``: where a date belongs, 'live' or 'archive'.

    Readings are joined before they are averaged, so that late rows that are still
    live count in the hours of their archived date.  Only the range's partitions are
    read.  Finish an interrupted :func:`roll_over` first: until then, dates that it
    copied are in both tables.
    """
    rows = spark.table(live)
    if spark.catalog.tableExists(archive):
        rows = rows.unionByName(spark.table(archive))
    where = F.when(F.col("Date_LTC") < F.lit(first_live_date(as_of, days)), "archive").otherwise("live")
    return order_hourly(hourly_range(rows, *rng).withColumn("stored_in", where))
