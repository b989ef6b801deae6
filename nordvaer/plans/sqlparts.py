"""Reusable fragments of the DuckDB reference SQL kept beside each job."""

from __future__ import annotations

from nordvaer.schemas import HOURLY_MEANS


def nn(c: str) -> str:
    """A DOUBLE column with NaN read as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def hourly_select(where: str) -> str:
    means = ",\n  ".join(f"avg({nn(c)}) AS {c}" for c in HOURLY_MEANS)
    return (
        "SELECT name, Date_LTC, Hour_LTC,\n  " + means
        + ",\n  min(Weather_description) AS Weather_description\n"
        + f"FROM observations\nWHERE {where}\nGROUP BY name, Date_LTC, Hour_LTC"
    )


def range_where(sd: str, sh: int, ed: str, eh: int) -> str:
    return (f"Hour_LTC IS NOT NULL AND (Date_LTC > DATE '{sd}' OR (Date_LTC = DATE '{sd}' AND Hour_LTC >= {sh})) "
            f"AND (Date_LTC < DATE '{ed}' OR (Date_LTC = DATE '{ed}' AND Hour_LTC <= {eh}))")


ALL_HOURS_WHERE = "Date_LTC IS NOT NULL AND Hour_LTC IS NOT NULL"


def hour_ts(date: str = "Date_LTC", hour: str = "Hour_LTC") -> str:
    return f"(CAST({date} AS TIMESTAMP) + to_hours(CAST({hour} AS BIGINT)))"
