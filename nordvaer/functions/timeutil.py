"""Time helpers that do not depend on the session time zone.

Observation times arrive as epoch seconds (UTC).  Local time is computed as a
zone-less wall-clock timestamp (TIMESTAMP_NTZ): the epoch plus ``dt`` seconds
gives the UTC wall time, and ``convert_timezone`` moves it to the station's
zone with daylight saving.  ``cast('date')`` and ``hour`` of an NTZ value are
independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Oslo"


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-less timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_utc(dt) -> Column:
    """Epoch seconds as an instant (TIMESTAMP)."""
    return F.timestamp_seconds(_col(dt))


def utc_wall_time(dt) -> Column:
    """Epoch seconds as the UTC wall-clock time, without a zone."""
    return F.timestamp_add("SECOND", _col(dt), epoch_ntz())


def to_local_time(dt, zone: str = DEFAULT_ZONE) -> Column:
    """Epoch seconds as local wall-clock time in ``zone`` (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_time(dt))


def instant_to_local(ts, zone: str = DEFAULT_ZONE) -> Column:
    """A TIMESTAMP instant as local wall-clock time in ``zone``."""
    return to_local_time(F.unix_seconds(_col(ts)), zone)


def local_date(local_ts) -> Column:
    return _col(local_ts).cast("date")


def local_hour(local_ts) -> Column:
    """Hour 0-23 of a local wall time, truncated rather than rounded."""
    return F.hour(_col(local_ts))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP instant, whatever the session zone."""
    return utc_wall_time(F.unix_seconds(_col(ts))).cast("date")


def hour_timestamp(date, hour) -> Column:
    """Local date and hour as a zone-less timestamp at minute 0."""
    return F.timestamp_add("HOUR", _col(hour), _col(date).cast("timestamp_ntz"))


def try_hour_timestamp(date, hour) -> Column:
    """As :func:`hour_timestamp`, but NULL for a missing date or an hour outside 0-23."""
    h = _col(hour)
    return F.when(h.between(0, 23), hour_timestamp(date, h))


def hour_index(date, hour) -> Column:
    """Whole local wall-clock hours since 1970-01-01 00:00 (no zone).

    Consecutive local labels differ by one; on the spring clock change the
    absent 02:00 label still occupies its slot, and both autumn 02:00 hours
    share one.  Suits range frames over hourly series.
    """
    return F.unix_date(_col(date)).cast("long") * 24 + _col(hour).cast("long")


def index_to_date(index) -> Column:
    return F.date_from_unix_date(F.floor(_col(index) / 24).cast("int"))


def index_to_hour(index) -> Column:
    return F.pmod(_col(index), F.lit(24)).cast("int")


def label_exists(date, hour, zone: str = DEFAULT_ZONE) -> Column:
    """Whether a local (date, hour) label exists in ``zone``.

    A label skipped by the spring clock change does not survive a round trip
    through UTC and back.
    """
    wall = hour_timestamp(date, hour)
    back = F.convert_timezone(F.lit("UTC"), F.lit(zone),
                              F.convert_timezone(F.lit(zone), F.lit("UTC"), wall))
    return back == wall


def hours_in_local_day(date, zone: str = DEFAULT_ZONE) -> Column:
    """Distinct hour labels on a local date: 23 on the spring change, else 24.

    The autumn change repeats a label, so it still counts 24.
    """
    d = _col(date)
    skipped = sum(
        (F.when(label_exists(d, F.lit(h), zone), 0).otherwise(1) for h in range(24)),
        F.lit(0),
    )
    return (F.lit(24) - skipped).cast("int")
