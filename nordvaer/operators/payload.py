"""Provider responses: triage, parsing, flattening and curation.

A stored response row carries the requested point, the poll time, the HTTP
status, the raw body text and any transport error.  The body is parsed once
into a VARIANT column; every later step reads fields from that column with
``try_variant_get``, so an absent or oddly typed member gives NULL instead of
failing the row or the batch.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordvaer.functions.text import redact_keys
from nordvaer.functions.timeutil import local_date, local_hour, to_local_time, utc_date
from nordvaer.schemas import (
    CURATED_COLUMNS,
    RAW_CORE_COLUMNS,
    RAW_DECLARED_TYPES,
)

# Curated column -> (JSON path in the body, type).
CURATED_PATHS = {
    "name": ("$.name", "string"),
    "dt": ("$.dt", "bigint"),
    "lat_api": ("$.coord.lat", "double"),
    "lon_api": ("$.coord.lon", "double"),
    "Temperature": ("$.main.temp", "double"),
    "Pressure": ("$.main.pressure", "double"),
    "Humidity": ("$.main.humidity", "double"),
    "Wind_speed": ("$.wind.speed", "double"),
    "Wind_Deg": ("$.wind.deg", "double"),
    "Wind_Gust": ("$.wind.gust", "double"),
    "Rain_1h": ("$.rain['1h']", "double"),
    "Weather_description": ("$.weather[0].description", "string"),
}

# Leaves stored as whole numbers in the raw layer.
RAW_WHOLE_NUMBER_LEAVES = {"visibility": T.LongType(), "timezone": T.LongType(),
                           "cod": T.LongType(), "weather_id": T.LongType()}


def parsed_payload(responses: DataFrame, body: str = "body") -> DataFrame:
    """Add ``payload``: the body as a VARIANT, or NULL when it is not exactly one JSON object.

    The parser stops after the first complete value.  Inside two pairs of
    brackets that value is the whole text, so anything beside the object makes
    it invalid or gives a second element.

    The payload leaves an ``explode`` of one element, which Spark does not merge
    into later steps, so a body is parsed once however many fields are read.
    """
    def one_object(whole: Column) -> Column:
        one = (F.col(body).rlike(r"^\s*\{")  # in valid JSON, this makes the first value an object
               & F.try_variant_get(whole, "$[0][1]", "variant").isNull()
               & F.try_variant_get(whole, "$[1]", "variant").isNull())
        return F.when(one, F.try_variant_get(whole, "$[0][0]", "variant"))

    wrapped = F.try_parse_json(F.concat(F.lit("[["), F.col(body), F.lit("]]")))
    return responses.select("*", F.explode(F.transform(F.array(wrapped), one_object)).alias("payload"))


def number_at(payload, path: str, dtype: str) -> Column:
    """A member that is a JSON number; text, booleans and absent members give NULL.

    A DOUBLE is read from the member's JSON text, where only a number is free of
    quotes and letters: Spark converts text much faster than a VARIANT's decimals.
    """
    leaf = F.try_variant_get(payload, path, "variant")
    is_number = F.schema_of_variant(leaf).rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
    exact = F.when(is_number, F.try_variant_get(payload, path, dtype))
    if dtype != "double":
        return exact
    text = F.to_json(leaf)  # a number too large for a DOUBLE is written as "Infinity", in quotes
    return F.when(text.endswith('Infinity"'), exact).otherwise(text.try_cast("double"))


def with_triage(responses: DataFrame) -> DataFrame:
    """Add ``payload`` (parsed body), ``reason`` and ``accepted``.

    The first reason that applies wins: ``transport_error`` (no status or a
    transport error), ``http_error`` (status outside 200-299), ``bad_json``
    (no body, or not one JSON object) and ``no_condition`` (no ``weather``
    array whose first element is an object).  Nothing else is checked.

    A member given twice is valid JSON, and the last one counts: the session's
    ``spark.sql.variant.allowDuplicateKeys`` is set to true and stays so.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    status, error = F.col("status"), F.col("error")
    first_condition = F.try_variant_get(F.col("payload"), "$.weather[0]", "map<string,variant>")
    reason = (F.when(status.isNull() | error.isNotNull(), F.lit("transport_error"))
               .when((status < 200) | (status > 299), F.lit("http_error"))
               .when(F.col("payload").isNull(), F.lit("bad_json"))
               .when(first_condition.isNull(), F.lit("no_condition")))
    return (parsed_payload(responses)
                     .withColumn("reason", reason)
                     .withColumn("accepted", F.col("reason").isNull()))


def triage_report(triaged: DataFrame) -> DataFrame:
    """One row per response: id, accepted flag and reason."""
    return triaged.select("response_id", "accepted", "reason")


def quarantine_rows(triaged: DataFrame) -> DataFrame:
    """Rejected responses with their reason; access keys in errors redacted."""
    return (triaged.filter(~F.col("accepted"))
                   .select("response_id", "point_id", "polled_at", "status", "body",
                           redact_keys("error").alias("error"), "reason"))


def accepted_rows(triaged: DataFrame) -> DataFrame:
    return triaged.filter(F.col("accepted"))


def curate(accepted: DataFrame, zone: str = "Europe/Oslo", keep: tuple = ()) -> DataFrame:
    """The ``keep`` columns and the sixteen curated ones from parsed, accepted responses.

    Local date and hour come from ``dt`` in ``zone`` with daylight saving;
    both autumn 02:00 hours give hour 2.  A missing ``dt`` gives NULL date
    and hour.  Values keep the provider's units.
    """
    v = F.col("payload")
    cols = {c: (F.try_variant_get(v, p, t) if t == "string" else number_at(v, p, t)).alias(c)
            for c, (p, t) in CURATED_PATHS.items()}
    local = to_local_time(number_at(v, "$.dt", "bigint"))
    cols["Date_LTC"] = local_date(local).alias("Date_LTC")
    cols["Hour_LTC"] = local_hour(local).cast("int").alias("Hour_LTC")
    cols["lat_provided"] = F.col("lat_provided").cast("double").alias("lat_provided")
    cols["lon_provided"] = F.col("lon_provided").cast("double").alias("lon_provided")
    return accepted.select(*keep, *[cols[c] for c in CURATED_COLUMNS])


# ---------------------------------------------------------------------------
# Raw layer: every leaf of the body as a column named by its path.

def discover_leaves(accepted: DataFrame) -> list[tuple[list[str], T.DataType]]:
    """Leaf paths of all accepted bodies, with the type Spark merged for each.

    One aggregate (``schema_of_variant_agg``, partial then final) returns the
    merged schema as text; Spark's own type reader turns it into a struct.
    Only ``weather``'s element type is expanded; other arrays stay whole.
    """
    leaves: list[tuple[list[str], T.DataType]] = []

    def walk(dtype: T.DataType, path: list[str]) -> None:
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(f.dataType, [*path, f.name])
        elif isinstance(dtype, T.ArrayType) and path == ["weather"]:
            if isinstance(dtype.elementType, T.StructType):
                for f in dtype.elementType.fields:
                    walk(f.dataType, ["weather", "[0]", f.name])
        elif not isinstance(dtype, T.NullType):
            leaves.append((path, dtype))
            if isinstance(dtype, T.VariantType):
                mixed.append(path)

    open_paths: list[list[str]] = [[]]
    while open_paths:
        # A member that is an object in some bodies only is looked into separately.
        mixed: list[list[str]] = []
        inside = [F.try_variant_get("payload", _json_path(p), "variant") if p else F.col("payload") for p in open_paths]
        objects = [F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v) if p else v for p, v in zip(open_paths, inside)]
        for path, text in zip(open_paths, accepted.agg(*(F.schema_of_variant_agg(o) for o in objects)).first()):
            if text is not None:
                walk(T._parse_datatype_string(text.replace("OBJECT<", "STRUCT<")), path)
        open_paths = mixed
    return leaves


def _json_path(path: list[str]) -> str:
    parts = []
    for p in path:
        if p == "[0]":
            parts.append("[0]")
        else:
            parts.append("['" + p.replace("'", "\\'") + "']")
    return "$" + "".join(parts)


def _core_path(name: str) -> str:
    head, _, member = name.partition("_")
    return _json_path(["weather", "[0]", member] if head == "weather" else [head, member] if member else [head])


#: Columns by path that every raw layer has.
CORE_PATHS = {_core_path(name): (name, RAW_DECLARED_TYPES[name].simpleString()) for name in RAW_CORE_COLUMNS}
RAW_PLACE_COLUMNS = ["lat_provided", "lon_provided", "ingest_date"]


def raw_columns(leaves: list[tuple[list[str], T.DataType]], known: dict[str, tuple[str, str]]) -> dict[str, tuple[str, str]]:
    """Column and type of each path, as ``known`` from earlier batches or newly chosen.

    A column is named by its path, in its own spelling.  Where another path has
    that name already, but for case, the new one gets a mark made from its path.
    A field first seen with numbers only is DOUBLE, any other text.  When a number
    field brings other values later, these go to a text column of their own,
    ``<name>_text``, kept under the path with ``#text`` added.
    """
    columns = CORE_PATHS | known
    taken = {name.lower() for name, _ in columns.values()} | set(RAW_PLACE_COLUMNS)

    def add(key: str, name: str, dtype: str) -> None:
        if name.lower() in taken:
            name = f"{name}_{zlib.crc32(key.encode()):08x}"
        taken.add(name.lower())
        columns[key] = name, dtype

    for path, merged in sorted(leaves, key=lambda leaf: (-len(leaf[0]), leaf[0])):
        key, name = _json_path(path), "_".join(p for p in path if p != "[0]")
        is_number = isinstance(merged, T.NumericType)
        if key not in columns:
            declared = RAW_DECLARED_TYPES.get(name) or RAW_WHOLE_NUMBER_LEAVES.get(name)
            add(key, name, declared.simpleString() if declared else "double" if is_number else "string")
        if columns[key][1] != "string" and not is_number and f"{key}#text" not in columns:
            add(f"{key}#text", f"{columns[key][0]}_text", "string")
    return columns


def flatten_payload(accepted: DataFrame, columns: dict[str, tuple[str, str]]) -> DataFrame:
    """Raw-layer rows: the core columns first, then the others, then the request point.

    ``columns`` come from :func:`raw_columns`; each keeps its path as comment.  Only
    the first ``weather`` element is kept, as ``weather_<member>``.  Other arrays
    are stored as JSON text.  ``ingest_date`` is the UTC date of the poll.
    """
    v = F.col("payload")

    def value(key: str, dtype: str) -> Column:
        path = key.removesuffix("#text")
        if dtype != "string":
            return number_at(v, path, dtype)
        # Objects have columns of their own; arrays give their JSON text.
        as_text = F.when(F.try_variant_get(v, path, "map<string,variant>").isNull(), F.try_variant_get(v, path, "string"))
        return F.when(number_at(v, path, "double").isNull(), as_text) if key.endswith("#text") else as_text

    return accepted.select(
        *(value(key, dtype).alias(name, metadata={"comment": key}) for key, (name, dtype) in columns.items()),
        F.col("lat_provided").cast("double").alias("lat_provided"),
        F.col("lon_provided").cast("double").alias("lon_provided"),
        utc_date("polled_at").alias("ingest_date"),
    )


def fields_by_day(accepted: DataFrame) -> DataFrame:
    """Per UTC day and field: its numbers, texts and booleans, and the kind of its first value.

    A field is a path of member names joined by dots.  Of ``weather`` the first
    element counts; other arrays and nulls are no values.
    """
    def value(path: list[str]) -> Column:
        kind = F.schema_of_variant(F.try_variant_get("payload", _json_path(path), "variant"))
        return F.struct(F.lit(".".join(p for p in path if p != "[0]")).alias("field"),
                        F.when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"), F.lit("number"))
                         .when(kind == "STRING", F.lit("text")).when(kind == "BOOLEAN", F.lit("boolean")).alias("kind"))

    values = [value(path) for path, dtype in discover_leaves(accepted) if not isinstance(dtype, T.ArrayType)]
    found = (accepted.select(utc_date("polled_at").alias("day"), "response_id", F.inline(F.array(*values)) if values else
                             F.inline(F.expr("cast(array() as array<struct<field: string, kind: string>>)"))).filter("kind is not null"))
    return found.groupBy("day", "field").agg(
        F.min(F.struct("response_id", "kind")).alias("first"),
        *(F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in ("number", "text", "boolean")))


def field_registry(days: DataFrame) -> DataFrame:
    """Each field's type at first sight, its days, and how many values are of another kind."""
    values = F.sum(F.col("number") + F.col("text") + F.col("boolean"))
    kind = F.min(F.struct("day", "first.response_id", "first.kind"))["kind"]
    fields = days.groupBy("field").agg(kind.alias("type"), F.min("day").alias("first_day"), F.max("day").alias("last_day"),
                                       values.alias("values"), *(F.sum(k).alias(f"_{k}") for k in ("number", "text", "boolean")))
    fitting = F.when(F.col("type") == "number", F.col("_number")).when(F.col("type") == "text", F.col("_text")).otherwise(F.col("_boolean"))
    return fields.select("field", "type", "first_day", "last_day", "values", (F.col("values") - fitting).alias("misfits"))


def curate_raw(raw: DataFrame, zone: str = "Europe/Oslo", keep: tuple = ()) -> DataFrame:
    """Curated rows from the raw layer, columns taken by name.

    ``ingest_date`` and the other raw columns are dropped unless named in
    ``keep``, which are passed through after the curated columns.  A raw layer
    that lacks a leaf gives a NULL column.
    """
    present = set(raw.columns)

    def col(name: str, dtype: str) -> Column:
        return F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)

    local = to_local_time(col("dt", "bigint"))
    cols = {
        "name": col("name", "string"),
        "dt": col("dt", "bigint"),
        "Date_LTC": local_date(local),
        "Hour_LTC": local_hour(local).cast("int"),
        "lat_provided": col("lat_provided", "double"),
        "lon_provided": col("lon_provided", "double"),
        "lat_api": col("coord_lat", "double"),
        "lon_api": col("coord_lon", "double"),
        "Temperature": col("main_temp", "double"),
        "Pressure": col("main_pressure", "double"),
        "Humidity": col("main_humidity", "double"),
        "Wind_speed": col("wind_speed", "double"),
        "Wind_Deg": col("wind_deg", "double"),
        "Wind_Gust": col("wind_gust", "double"),
        "Rain_1h": col("rain_1h", "double"),
        "Weather_description": col("weather_description", "string"),
    }
    return raw.select(*[cols[c].alias(c) for c in CURATED_COLUMNS], *keep)


def observation_lag(accepted: DataFrame) -> DataFrame:
    """Accepted responses whose ``dt`` is a number, with ``lag_s`` = poll second - dt."""
    dt = number_at(F.col("payload"), "$.dt", "bigint")
    return (accepted.filter(dt.isNotNull())
                    .withColumn("dt", dt)
                    .withColumn("lag_s", F.unix_seconds("polled_at") - F.col("dt")))
