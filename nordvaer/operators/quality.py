"""Data-quality reports over the stored tables.

Each report is one scan and one aggregation: per-column counts are computed
side by side in a single ``agg`` and only then turned into long rows, so no
report scans a table once per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordvaer.functions.geo import in_map_extent


def duplicate_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Groups of rows equal in ``columns`` (NULL equal to NULL), with ``copies`` >= 2.

    Hashes of the rows are counted first, which takes little memory however many
    rows differ.  Only rows whose hash occurs again are then grouped by all columns.
    """
    cols = columns or df.columns
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_hash")
    return (hashed.join(again, "_hash", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
                  .filter(F.col("copies") >= 2))


def _value(field: T.StructField) -> Column:
    """A column's value as whole number, double or text, whichever holds it exactly."""
    c, kind = F.col(f"`{field.name}`"), field.dataType
    whole = F.unix_date(c) if isinstance(kind, T.DateType) else F.unix_micros(c) if isinstance(kind, T.TimestampType) else c
    parts = {"whole": isinstance(kind, (T.IntegralType, T.DateType, T.TimestampType)), "real": isinstance(kind, T.FractionalType)
             and not isinstance(kind, T.DecimalType)}
    parts["text"] = not any(parts.values())
    return F.struct(*((whole if held else F.lit(None)).cast(t).alias(part)
                      for (part, held), t in zip(parts.items(), ("long", "double", "string"))))


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: nulls, non-nulls, NaNs and distinct non-NULL values.

    All counts come from one scan, which counts each column's values by
    themselves: a group holds one value and not a whole row.  The distinct counts
    are exact.  NaN is a value here (non-NULL, and one distinct value).
    """
    fields = df.schema.fields
    values = df.select(F.posexplode(F.array(*(_value(f) for f in fields))).alias("at", "value")).select("at", "value.*")
    counted = values.groupBy("at", "whole", "real", "text").agg(F.count(F.lit(1)).alias("n"))
    filled = F.coalesce(F.col("whole").isNotNull() | F.col("real").isNotNull() | F.col("text").isNotNull(), F.lit(False))
    found = counted.groupBy("at").agg(
        F.sum(F.when(~filled, F.col("n")).otherwise(0)).alias("nulls"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.isnan("real"), F.col("n")).otherwise(0)).alias("nans"), F.count_if(filled).alias("distinct_values"))
    names = df.sparkSession.range(len(fields)).select(
        F.col("id").cast("int").alias("at"), F.element_at(F.array(*(F.lit(f.name) for f in fields)), F.col("id").cast("int") + 1).alias("column"))
    counts = ["nulls", "non_null", "nans", "distinct_values"]
    return names.join(found, "at", "left").select("column", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts))


def fields_per_day(raw: DataFrame, day: str = "ingest_date") -> DataFrame:
    """Per day and stored column: the day's rows and how many carry the column."""
    cols = [c for c in raw.columns if c != day]
    wide = raw.groupBy(day).agg(F.count(F.lit(1)).alias("_rows"),
                                *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}")
                                  for i, c in enumerate(cols)])
    rows = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("_rows").alias("rows"),
                 F.col(f"_nn{i}").alias("non_null"))
        for i, c in enumerate(cols)])
    return wide.select(day, F.inline(rows))


# Issue labels of the coordinate check, in the order they are tested.
COORDINATE_ISSUES = ["missing_coordinate", "out_of_range", "outside_extent", "duplicate_point"]


def coordinate_issues(points: DataFrame) -> DataFrame:
    """One row per (point_id, issue) for listed points with bad coordinates.

    A repeated point is one whose exact non-NULL coordinates already belong to
    a smaller ``point_id``; the smallest id per coordinate pair comes from one
    aggregate joined back on the pair.
    """
    lat, lon = F.col("lat"), F.col("lon")
    missing = lat.isNull() | lon.isNull() | F.isnan(lat) | F.isnan(lon)
    out_of_range = ~missing & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0))
    outside = ~missing & ~out_of_range & ~in_map_extent("lon", "lat")
    present = points.filter(lat.isNotNull() & lon.isNotNull())
    first_id = present.groupBy("lat", "lon").agg(F.min("point_id").alias("_first"))
    repeated = (present.join(first_id, ["lat", "lon"])
                       .filter(F.col("point_id") > F.col("_first"))
                       .select("point_id", F.lit("duplicate_point").alias("issue")))
    flags = points.select(
        "point_id",
        F.explode(F.array_compact(F.array(
            F.when(missing, F.lit("missing_coordinate")),
            F.when(out_of_range, F.lit("out_of_range")),
            F.when(outside, F.lit("outside_extent"))))).alias("issue"))
    return flags.unionByName(repeated)
